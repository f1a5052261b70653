"""spendlens: cloud billing analytics on Spark.

The package turns a daily-sharded billing export into spend reports, anomaly
verdicts, budget checks and alert rows, and turns remediation requests into
policy-checked decisions and step plans. Every operator is a function from
DataFrames to a DataFrame; the jobs in :mod:`spendlens.plans` wire them to
tables on disk and :mod:`spendlens.streaming` keeps them current from streams.
"""

from spendlens.settings import Settings

__all__ = ["Settings"]
