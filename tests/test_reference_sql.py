"""Every job with reference SQL returns the rows DuckDB computes over the same tables."""

from __future__ import annotations

import pytest

import oracle
from spendlens.plans import checks, checks_sql, remediation, remediation_sql, reports, reports_sql
from spendlens.streaming import admission, monitor, spend, streaming_sql

BATCH = [(reports, reports_sql), (checks, checks_sql), (remediation, remediation_sql)]
STREAMS = {
    "stream_action_admission": admission.stream_action_admission,
    "stream_request_decisions": admission.stream_request_decisions,
    "stream_cost_monitor": monitor.stream_cost_monitor,
    "stream_daily_spend": spend.stream_daily_spend,
    "stream_hourly_spend": spend.stream_hourly_spend,
}


def _cases():
    for jobs, sqls in BATCH:
        for const in sorted(dir(sqls)):
            if const.endswith("_SQL") and not const.startswith("_") and hasattr(jobs, const[:-4].lower()):
                name = const[:-4].lower()
                yield pytest.param(getattr(jobs, name), getattr(sqls, const), id=name)
    for name, job in STREAMS.items():
        yield pytest.param(job, getattr(streaming_sql, name.upper() + "_SQL"), id=name)


CASES = list(_cases())


def _compare(spark, job, sql, folder):
    got = oracle.rows_of_spark(job(spark, folder))
    want = oracle.rows_of_sql(oracle.duck(folder), sql)
    problems = oracle.diff(got, want)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("job, sql", CASES)
def test_matches_reference_sql(spark, small, job, sql):
    _compare(spark, job, sql, small)


@pytest.mark.parametrize("job, sql", CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    """Nulls, repeated rows and repeated keys."""
    _compare(spark, job, sql, odd)
