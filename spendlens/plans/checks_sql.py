"""Reference SQL (DuckDB dialect) stating what each check job returns.

Built on the report prelude: the check time is the end of the newest usage
hour; ``win30`` holds the trailing thirty days of shards and ``mtd`` the month.
"""

from spendlens.plans.reports_sql import (
    CLOCK_LATEST_EXPORT,
    LINES,
    PRELUDE,
    VERDICT_DEV,
    VERDICT_REST,
    VERDICT_Z,
    prelude,
)


def project_scores(start: str) -> str:
    """Per project: month total, today's charges, verdict, budget and message."""
    return start + _PROJECT_SCORES_BODY


_PROJECT_SCORES_BODY = """,
series AS (
  SELECT project_id,
         COALESCE(CAST(SUM(CASE WHEN shard_date >= (SELECT month_start FROM clock) AND cost > 0 THEN cost END)
                       AS DOUBLE), 0.0) AS month_total,
         COALESCE(CAST(SUM(CASE WHEN is_today AND cost > 0 THEN cost END) AS DOUBLE), 0.0) AS cur
  FROM win30 GROUP BY project_id
),
stats AS (
  SELECT project_id, COUNT(*) AS n, AVG(daily_spend) AS m, STDDEV_SAMP(daily_spend) AS s,
         MIN(daily_spend) = MAX(daily_spend) AS flat
  FROM (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY date DESC) AS rn
        FROM daily30 WHERE date < (SELECT day FROM clock))
  WHERE rn <= 7 GROUP BY project_id
),
joined AS (
  SELECT a.*, b.n, b.m, b.s, b.flat FROM series a LEFT JOIN stats b ON a.project_id IS NOT DISTINCT FROM b.project_id
),
scored AS (SELECT *, """ + VERDICT_Z + " AS z, " + VERDICT_DEV + """ AS dev FROM joined),
budgeted AS (
  SELECT s.*, COALESCE(p.budget_limit, 100.0) AS lim, COALESCE(p.alert_fraction, 0.75) AS frac,
         p.alert_email
  FROM scored s LEFT JOIN project_budgets p ON p.project_id = s.project_id
),
checks AS (
  SELECT project_id, month_total, round_even(cur, 2) AS today_spend,
         """ + VERDICT_REST + """,
         lim AS budget_limit, month_total > lim * frac AS budget_exceeded,
         CASE WHEN lim <= 0 THEN 0.0 ELSE month_total / lim * 100 END AS budget_percent,
         CASE WHEN COALESCE(n, 0) >= 3 THEN 2.5 END AS threshold,
         CASE WHEN COALESCE(n, 0) = 0 THEN 'Insufficient baseline data'
              WHEN n < 3 THEN 'Need at least 3 days of data'
              WHEN NOT (z > 2.5) THEN 'Spending is within normal range'
              ELSE printf('Spending is %.0f%% above normal - %s', round_even(dev, 0),
                          CASE WHEN dev > 200 THEN 'investigate immediately'
                               WHEN dev > 100 THEN 'significant anomaly'
                               WHEN dev > 50 THEN 'moderate anomaly'
                               ELSE 'minor anomaly' END) END AS message,
         alert_email
  FROM budgeted
)
"""

_PROJECT_SCORES = project_scores(PRELUDE)

_CHECK_COLUMNS = """
SELECT project_id, month_total, today_spend, baseline, z_score, deviation_percent, is_anomaly, severity,
       budget_limit, budget_exceeded, budget_percent
FROM checks
"""

PROJECT_COST_CHECK_SQL = _PROJECT_SCORES + _CHECK_COLUMNS

ANOMALY_SCORES_SQL = _PROJECT_SCORES + """
SELECT project_id, today_spend AS current, baseline, z_score, deviation_percent, is_anomaly, severity,
       threshold, message
FROM checks
"""

SAVINGS_ESTIMATES_SQL = _PROJECT_SCORES + """
SELECT project_id, today_spend AS current, baseline, greatest(0.0, today_spend - baseline) AS estimated_savings
FROM checks WHERE is_anomaly
"""

ACCOUNT_COST_CHECK_SQL = PRELUDE + """,
series AS (
  SELECT COALESCE(CAST(SUM(CASE WHEN shard_date >= (SELECT month_start FROM clock) AND cost > 0 THEN cost END)
                       AS DOUBLE), 0.0) AS month_total,
         COALESCE(CAST(SUM(CASE WHEN is_today AND cost > 0 THEN cost END) AS DOUBLE), 0.0) AS cur
  FROM win30
),
daily AS (
  SELECT usage_date AS date, CAST(SUM(cost) AS DOUBLE) AS v FROM win30
  WHERE cost > 0 AND usage_date < (SELECT day FROM clock) GROUP BY usage_date
),
stats AS (
  SELECT COUNT(*) AS n, AVG(v) AS m, STDDEV_SAMP(v) AS s, MIN(v) = MAX(v) AS flat
  FROM (SELECT *, row_number() OVER (ORDER BY date DESC) AS rn FROM daily) WHERE rn <= 7
),
joined AS (SELECT * FROM series, stats),
scored AS (SELECT *, """ + VERDICT_Z + " AS z, " + VERDICT_DEV + """ AS dev FROM joined)
SELECT month_total, round_even(cur, 2) AS today_spend, """ + VERDICT_REST + """,
       month_total > 75.0 AS budget_exceeded, month_total / 100.0 * 100 AS budget_percent
FROM scored
"""

BUDGET_STATUS_SQL = PRELUDE + """,
totals AS (SELECT project_id, CAST(SUM(cost) AS DOUBLE) AS month_total FROM mtd WHERE cost > 0 GROUP BY project_id),
b AS (
  SELECT t.project_id, t.month_total, COALESCE(p.budget_limit, 100.0) AS budget_limit,
         COALESCE(p.alert_fraction, 0.75) AS alert_fraction
  FROM totals t LEFT JOIN project_budgets p ON p.project_id = t.project_id
)
SELECT project_id, month_total, budget_limit, alert_fraction, month_total > budget_limit * alert_fraction AS budget_exceeded,
       CASE WHEN budget_limit <= 0 THEN 0.0 ELSE month_total / budget_limit * 100 END AS budget_percent
FROM b
"""

# Alert rows of anomalous checks, with their top services and target VM.
_OUTBOX = _PROJECT_SCORES + """,
top_services AS (
  SELECT project_id,
         list(struct_pack(service_name := service_name, total_cost := total_cost)
              ORDER BY total_cost DESC, service_name ASC NULLS LAST) AS contributors
  FROM (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY total_cost DESC, service_name ASC NULLS LAST) AS rn
        FROM service_shares WHERE total_cost IS NOT NULL)
  WHERE rn <= 5 GROUP BY project_id
),
targets AS (
  SELECT project_id, resource_name
  FROM (SELECT project_id, resource_name,
               row_number() OVER (PARTITION BY project_id ORDER BY SUM(cost) DESC, resource_name ASC NULLS LAST) AS rn
        FROM named GROUP BY project_id, resource_name)
  WHERE rn = 1
),
outbox AS (
  SELECT date_trunc('hour', (SELECT t FROM clock)) AS check_hour, c.project_id, c.alert_email AS recipient,
         CASE c.severity WHEN 'critical' THEN 'CRITICAL' WHEN 'high' THEN 'HIGH' ELSE 'MODERATE' END AS badge,
         c.severity, c.month_total, c.budget_percent, COALESCE(s.contributors, []) AS contributors,
         COALESCE(g.resource_name, 'unknown') AS target_resource,
         greatest(0.0, c.today_spend - c.baseline) AS estimated_savings
  FROM checks c
  LEFT JOIN top_services s ON s.project_id IS NOT DISTINCT FROM c.project_id
  LEFT JOIN targets g ON g.project_id IS NOT DISTINCT FROM c.project_id
  WHERE c.is_anomaly
)
"""

COST_ALERT_OUTBOX_SQL = _OUTBOX + "SELECT * FROM outbox"

REMEDIATION_GRANTS_SQL = _OUTBOX + """
SELECT sha256(concat_ws('|', strftime(check_hour, '%Y-%m-%dT%H:%M:%S'),
                        COALESCE('p:' || project_id, 'none'), a.action)) AS grant_id,
       project_id, target_resource AS resource_id, 'instance' AS resource_type, a.action,
       estimated_savings, recipient AS user_email,
       (SELECT t FROM clock) AS issued_at, (SELECT t FROM clock) + INTERVAL 4 HOUR AS expires_at
FROM outbox, (SELECT unnest(['stop', 'snapshot', 'ignore']) AS action) a
"""

BASELINE_SNAPSHOT_SQL = PRELUDE + """
SELECT project_id, date, day_of_week, daily_spend, (SELECT t FROM clock) AS last_updated FROM daily30
"""

DAILY_BUDGET_HISTORY_SQL = PRELUDE + """,
projects AS (SELECT DISTINCT project_id FROM mtd WHERE cost > 0),
days AS (
  SELECT CAST(unnest(generate_series(CAST(month_start AS TIMESTAMP), CAST(day AS TIMESTAMP), INTERVAL 1 DAY))
              AS DATE) AS date
  FROM clock
),
totals AS (
  SELECT p.project_id, d.date, COALESCE(CAST(SUM(m.cost) AS DOUBLE), 0.0) AS month_total
  FROM projects p CROSS JOIN days d
  LEFT JOIN mtd m ON m.project_id IS NOT DISTINCT FROM p.project_id AND m.cost > 0
       AND m.shard_date <= d.date AND m.start_ts < d.date + INTERVAL 1 DAY
  GROUP BY p.project_id, d.date
),
b AS (
  SELECT t.*, COALESCE(p.budget_limit, 100.0) AS lim, COALESCE(p.alert_fraction, 0.75) AS frac
  FROM totals t LEFT JOIN project_budgets p ON p.project_id = t.project_id
)
SELECT project_id, date, month_total, month_total > lim * frac AS budget_exceeded,
       CASE WHEN lim <= 0 THEN 0.0 ELSE month_total / lim * 100 END AS budget_percent
FROM b
"""

# The check a stream has produced once the whole table arrived: as of the newest export time.
STREAM_COST_MONITOR_SQL = project_scores(prelude(CLOCK_LATEST_EXPORT)) + _CHECK_COLUMNS

# Replays, stated by brute force: every check hour of the default period (the day of
# hours ending at the newest usage hour) joined to the lines it can see.
_REPLAY = "WITH " + LINES + """,
hours AS (
  SELECT unnest(generate_series(e - INTERVAL 23 HOUR, e, INTERVAL 1 HOUR)) AS h
  FROM (SELECT date_trunc('hour', max(start_ts)) AS e FROM lines)
),
clock AS (
  SELECT h, h + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND AS t, CAST(h AS DATE) AS day,
         CAST(date_trunc('month', h) AS DATE) AS month_start
  FROM hours
),
seen AS (
  SELECT c.h, c.day, c.month_start, l.*
  FROM clock c JOIN lines l ON l.shard_date BETWEEN c.day - 30 AND c.day AND l.start_ts <= c.t
),
series AS (
  SELECT h, project_id,
         COALESCE(CAST(SUM(CASE WHEN shard_date >= month_start AND cost > 0 THEN cost END) AS DOUBLE), 0.0)
           AS month_total,
         COALESCE(CAST(SUM(CASE WHEN usage_date = day AND cost > 0 THEN cost END) AS DOUBLE), 0.0) AS cur
  FROM seen GROUP BY h, project_id
),
daily AS (
  SELECT h, project_id, usage_date AS date, CAST(SUM(cost) AS DOUBLE) AS v
  FROM seen WHERE cost > 0 AND usage_date < day GROUP BY h, project_id, usage_date
),
stats AS (
  SELECT h, project_id, COUNT(*) AS n, AVG(v) AS m, STDDEV_SAMP(v) AS s, MIN(v) = MAX(v) AS flat
  FROM (SELECT *, row_number() OVER (PARTITION BY h, project_id ORDER BY date DESC) AS rn FROM daily)
  WHERE rn <= 7 GROUP BY h, project_id
),
joined AS (
  SELECT a.*, b.n, b.m, b.s, b.flat FROM series a
  LEFT JOIN stats b ON a.h = b.h AND a.project_id IS NOT DISTINCT FROM b.project_id
),
scored AS (SELECT *, """ + VERDICT_Z + " AS z, " + VERDICT_DEV + """ AS dev FROM joined),
checks AS (
  SELECT s.h AS check_hour, s.project_id, s.month_total, round_even(s.cur, 2) AS today_spend,
         """ + VERDICT_REST.replace("COALESCE(n, 0)", "COALESCE(s.n, 0)").replace("(m, 2)", "(s.m, 2)") + """,
         COALESCE(p.budget_limit, 100.0) AS budget_limit,
         s.month_total > COALESCE(p.budget_limit, 100.0) * COALESCE(p.alert_fraction, 0.75) AS budget_exceeded,
         CASE WHEN COALESCE(p.budget_limit, 100.0) <= 0 THEN 0.0
              ELSE s.month_total / COALESCE(p.budget_limit, 100.0) * 100 END AS budget_percent,
         p.alert_email
  FROM scored s LEFT JOIN project_budgets p ON p.project_id = s.project_id
)
"""

HOURLY_CHECK_REPLAY_SQL = _REPLAY + """
SELECT check_hour, project_id, month_total, today_spend, baseline, z_score, deviation_percent, is_anomaly,
       severity, budget_limit, budget_exceeded, budget_percent
FROM checks
"""

ALERT_HISTORY_REPLAY_SQL = _REPLAY + """,
month_seen AS (SELECT * FROM seen WHERE shard_date >= month_start AND cost > 0),
top_services AS (
  SELECT h, project_id,
         list(struct_pack(service_name := service_name, total_cost := total_cost)
              ORDER BY total_cost DESC, service_name ASC NULLS LAST) AS contributors
  FROM (SELECT h, project_id, service_name, CAST(SUM(cost) AS DOUBLE) AS total_cost,
               row_number() OVER (PARTITION BY h, project_id ORDER BY SUM(cost) DESC, service_name ASC NULLS LAST) AS rn
        FROM month_seen GROUP BY h, project_id, service_name)
  WHERE rn <= 5 GROUP BY h, project_id
),
targets AS (
  SELECT h, project_id, resource_name
  FROM (SELECT m.h, m.project_id, struct_extract(u.l, 'value') AS resource_name,
               row_number() OVER (PARTITION BY m.h, m.project_id
                                  ORDER BY SUM(m.cost) DESC, struct_extract(u.l, 'value') ASC NULLS LAST) AS rn
        FROM month_seen m, LATERAL (SELECT unnest(m.labels) AS l) u
        WHERE struct_extract(u.l, 'key') = 'goog-compute-instance-name'
        GROUP BY m.h, m.project_id, struct_extract(u.l, 'value'))
  WHERE rn = 1
)
SELECT c.check_hour, c.project_id, c.alert_email AS recipient,
       CASE c.severity WHEN 'critical' THEN 'CRITICAL' WHEN 'high' THEN 'HIGH' ELSE 'MODERATE' END AS badge,
       c.severity, c.month_total, c.budget_percent, COALESCE(s.contributors, []) AS contributors,
       COALESCE(g.resource_name, 'unknown') AS target_resource,
       greatest(0.0, c.today_spend - c.baseline) AS estimated_savings
FROM checks c
LEFT JOIN top_services s ON s.h = c.check_hour AND s.project_id IS NOT DISTINCT FROM c.project_id
LEFT JOIN targets g ON g.h = c.check_hour AND g.project_id IS NOT DISTINCT FROM c.project_id
WHERE c.is_anomaly
"""
