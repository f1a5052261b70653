"""Reference SQL (DuckDB dialect) for what the streams hold once the whole table arrived.

A stream that has seen every file must equal the batch result over the
table, so most streams share their batch job's SQL.
"""

from spendlens.plans.checks_sql import STREAM_COST_MONITOR_SQL
from spendlens.plans.remediation_sql import ACTION_ADMISSION_SQL, ACTION_REQUEST_DECISIONS_SQL
from spendlens.plans.reports_sql import PRELUDE

STREAM_HOURLY_SPEND_SQL = PRELUDE + """
SELECT project_id, date_trunc('hour', start_ts) AS window_start, CAST(SUM(cost) AS DOUBLE) AS hourly_spend
FROM lines WHERE cost > 0 GROUP BY project_id, date_trunc('hour', start_ts)
"""

STREAM_DAILY_SPEND_SQL = PRELUDE + """
SELECT project_id, usage_date AS date, CAST(dayofweek(usage_date) + 1 AS INTEGER) AS day_of_week,
       CAST(SUM(cost) AS DOUBLE) AS daily_spend
FROM lines WHERE cost > 0 GROUP BY project_id, usage_date
"""

STREAM_ACTION_ADMISSION_SQL = ACTION_ADMISSION_SQL
STREAM_REQUEST_DECISIONS_SQL = ACTION_REQUEST_DECISIONS_SQL

__all__ = [
    "STREAM_ACTION_ADMISSION_SQL",
    "STREAM_COST_MONITOR_SQL",
    "STREAM_DAILY_SPEND_SQL",
    "STREAM_HOURLY_SPEND_SQL",
    "STREAM_REQUEST_DECISIONS_SQL",
]
