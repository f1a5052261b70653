"""Reference SQL (DuckDB dialect) stating what each report job returns.

Each constant is a complete query over tables registered as views under their
own names (``billing_export``, ``vm_inventory``, ...). The check time is the
end of the newest usage hour, as in the jobs' default. Tests run these next to
the Spark jobs and compare the rows.
"""

# Check clocks: the end of the newest usage hour (the jobs' default) and the
# newest export time (what a stream has seen once the whole table arrived).
CLOCK_LATEST_USAGE_HOUR = """SELECT date_trunc('hour', max(timezone('UTC', usage_start_time)))
               + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND AS t
        FROM billing_export"""
CLOCK_LATEST_EXPORT = "SELECT max(timezone('UTC', export_time)) AS t FROM billing_export"


# Flat billing lines with UTC usage times and dates.
LINES = """lines AS (
  SELECT billing_account_id, project.id AS project_id, project.name AS project_name,
         service.description AS service_name, sku.description AS sku_name,
         location.region AS region, location.zone AS zone, labels,
         timezone('UTC', usage_start_time) AS start_ts, timezone('UTC', usage_end_time) AS end_ts,
         CAST(timezone('UTC', usage_start_time) AS DATE) AS usage_date,
         cost, cost_type, shard_date
  FROM billing_export
)"""


def prelude(clock: str) -> str:
    """Check time, flat lines and the period windows every report starts from."""
    return PRELUDE_TEMPLATE.replace("{clock}", clock).replace("{lines}", LINES)


PRELUDE_TEMPLATE = """
WITH clock AS (
  SELECT t, CAST(t AS DATE) AS day, CAST(date_trunc('month', t) AS DATE) AS month_start
  FROM ({clock})
),
{lines},
mtd AS (
  SELECT l.*, l.usage_date = c.day AS is_today FROM lines l, clock c
  WHERE l.shard_date BETWEEN c.month_start AND c.day AND l.start_ts <= c.t
),
win30 AS (
  SELECT l.*, l.usage_date = c.day AS is_today FROM lines l, clock c
  WHERE l.shard_date BETWEEN c.day - 30 AND c.day AND l.start_ts <= c.t
),
win7 AS (
  SELECT l.* FROM lines l, clock c
  WHERE l.shard_date BETWEEN c.day - 7 AND c.day AND l.start_ts <= c.t
),
named AS (
  SELECT m.*, struct_extract(u.l, 'value') AS resource_name
  FROM mtd m, LATERAL (SELECT unnest(m.labels) AS l) u
  WHERE struct_extract(u.l, 'key') = 'goog-compute-instance-name' AND m.cost > 0
),
sku_spend AS (
  SELECT project_id, service_name, sku_name,
         CAST(SUM(cost) AS DOUBLE) AS total_cost,
         CAST(COALESCE(SUM(CASE WHEN is_today THEN cost END), 0) AS DOUBLE) AS today_cost,
         MIN(start_ts) AS first_seen, MAX(end_ts) AS last_seen
  FROM mtd WHERE cost > 0 GROUP BY project_id, service_name, sku_name
),
sku_rates AS (
  SELECT s.*, (epoch_us((SELECT t FROM clock)) - epoch_us(first_seen)) // 3600000000 AS hours_running
  FROM sku_spend s
),
resource_spend AS (
  SELECT project_id, service_name, sku_name, resource_name, region,
         CAST(SUM(cost) AS DOUBLE) AS total_cost, COUNT(DISTINCT usage_date) AS days_active
  FROM named GROUP BY project_id, service_name, sku_name, resource_name, region
),
daily30 AS (
  SELECT project_id, usage_date AS date, CAST(dayofweek(usage_date) + 1 AS INTEGER) AS day_of_week,
         CAST(SUM(cost) AS DOUBLE) AS daily_spend
  FROM win30 WHERE cost > 0 GROUP BY project_id, usage_date
),
hourly7 AS (
  SELECT project_id, date_trunc('hour', start_ts) AS hour, CAST(SUM(cost) AS DOUBLE) AS hourly_spend
  FROM win7 WHERE cost > 0 GROUP BY project_id, date_trunc('hour', start_ts)
),
velocity7 AS (
  SELECT *,
         AVG(hourly_spend) OVER w AS rolling_24h_avg,
         STDDEV_SAMP(hourly_spend) OVER w AS rolling_24h_stddev
  FROM hourly7
  WINDOW w AS (PARTITION BY project_id ORDER BY hour ROWS BETWEEN 24 PRECEDING AND CURRENT ROW)
),
service_parts AS (
  SELECT project_id, service_name, SUM(CASE WHEN cost > 0 THEN cost END) AS gross, SUM(cost) AS net_part
  FROM mtd GROUP BY project_id, service_name
),
service_shares AS (
  SELECT project_id, service_name, CAST(gross AS DOUBLE) AS total_cost,
         round(CAST(gross AS DOUBLE)
               / NULLIF(CAST(SUM(net_part) OVER (PARTITION BY project_id) AS DOUBLE), 0) * 100, 2)
           AS percentage_of_total
  FROM service_parts
)
"""

PRELUDE = prelude(CLOCK_LATEST_USAGE_HOUR)

# The anomaly verdict over columns cur (current), n (baseline rows), m (mean),
# s (sample deviation) and flat (all baseline values equal).
VERDICT_Z = """CASE WHEN COALESCE(n, 0) < 3 THEN 0.0
     WHEN flat THEN CASE WHEN cur > m THEN 5.0 ELSE 0.0 END
     ELSE (cur - m) / s END"""
VERDICT_DEV = "CASE WHEN COALESCE(n, 0) >= 3 AND m > 0 THEN (cur - m) / m * 100 ELSE 0.0 END"
VERDICT_REST = """CASE WHEN COALESCE(n, 0) >= 3 THEN round_even(m, 2) ELSE 0.0 END AS baseline,
       round_even(z, 2) AS z_score,
       round_even(dev, 1) AS deviation_percent,
       COALESCE(n, 0) >= 3 AND z > 2.5 AS is_anomaly,
       CASE WHEN COALESCE(n, 0) < 3 THEN 'unknown'
            WHEN NOT (z > 2.5) THEN 'normal'
            WHEN z > 3 THEN 'critical' WHEN z > 2.5 THEN 'high' WHEN z > 2 THEN 'medium'
            ELSE 'low' END AS severity"""
VERDICT_OUT = "round_even(cur, 2) AS current,\n       " + VERDICT_REST

CURRENT_MONTH_TOTAL_SQL = PRELUDE + """
SELECT COALESCE(CAST(SUM(cost) AS DOUBLE), 0.0) AS month_total FROM mtd WHERE cost > 0
"""

PROJECT_MONTH_TOTALS_SQL = PRELUDE + """
SELECT project_id, CAST(SUM(cost) AS DOUBLE) AS month_total FROM mtd WHERE cost > 0 GROUP BY project_id
"""

PROJECT_SKU_SPEND_SQL = PRELUDE + "SELECT * FROM sku_spend"

SKU_BURN_RATES_SQL = PRELUDE + """
SELECT project_id, service_name, sku_name, total_cost, first_seen, hours_running,
       CASE WHEN hours_running <> 0 THEN total_cost / hours_running END AS cost_per_hour
FROM sku_rates
"""

PROJECT_HOURLY_SPEND_SQL = PRELUDE + "SELECT * FROM hourly7"

PROJECT_RESOURCE_SPEND_SQL = PRELUDE + "SELECT * FROM resource_spend"

PROJECT_DAILY_SPEND_SQL = PRELUDE + "SELECT * FROM daily30"

PROJECT_SERVICE_SHARES_SQL = PRELUDE + "SELECT * FROM service_shares WHERE total_cost IS NOT NULL"

PROJECT_TODAY_SPEND_SQL = PRELUDE + """
SELECT project_id, CAST(COALESCE(SUM(CASE WHEN is_today THEN cost END), 0) AS DOUBLE) AS today_spend
FROM mtd WHERE cost > 0 GROUP BY project_id
"""

PROJECT_TODAY_SPEND_TOP10_SQL = PRELUDE + """
SELECT project_id, SUM(today_cost) AS today_spend_top10
FROM (SELECT *, row_number() OVER (PARTITION BY project_id
                                   ORDER BY total_cost DESC, service_name ASC NULLS LAST, sku_name ASC NULLS LAST) AS rn
      FROM sku_spend)
WHERE rn <= 10 GROUP BY project_id
"""

RECENT_BASELINE_STATS_SQL = PRELUDE + """
SELECT project_id, CAST(COUNT(*) AS INTEGER) AS baseline_days, AVG(daily_spend) AS mean_spend,
       STDDEV_SAMP(daily_spend) AS stddev_spend, MIN(daily_spend) AS min_spend, MAX(daily_spend) AS max_spend
FROM (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY date DESC) AS rn
      FROM daily30 WHERE date < (SELECT day FROM clock))
WHERE rn <= 7 GROUP BY project_id
"""

WEEKDAY_BASELINE_SQL = PRELUDE + """
SELECT project_id, day_of_week, CAST(COUNT(*) AS INTEGER) AS samples,
       CASE WHEN COUNT(*) >= 2 THEN AVG(daily_spend) END AS mean_spend
FROM daily30 GROUP BY project_id, day_of_week
"""

PROJECT_COST_VELOCITY_SQL = PRELUDE + "SELECT * FROM velocity7"

PROJECT_LATEST_VELOCITY_SQL = PRELUDE + """
SELECT project_id, hour, hourly_spend, rolling_24h_avg, rolling_24h_stddev
FROM (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY hour DESC) AS rn FROM velocity7)
WHERE rn <= 168
"""


def _history_sql(keys: str, lower: str, upper: str) -> str:
    """Verdict history over series ``keys``; baseline dates in [date-lower, date-upper]."""
    join = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in keys.split(", "))
    join2 = " AND ".join(f"d.{k} IS NOT DISTINCT FROM s.{k}" for k in keys.split(", "))
    return PRELUDE + f""",
dall AS (
  SELECT {keys}, usage_date AS date, CAST(SUM(cost) AS DOUBLE) AS spend
  FROM lines WHERE cost > 0 GROUP BY {keys}, usage_date
),
pairs AS (
  SELECT {", ".join("a." + k for k in keys.split(", "))}, a.date, b.spend AS v,
         row_number() OVER (PARTITION BY {", ".join("a." + k for k in keys.split(", "))}, a.date
                            ORDER BY b.date DESC) AS rn
  FROM dall a JOIN dall b ON {join} AND b.date BETWEEN a.date - {lower} AND a.date - {upper}
),
stats AS (
  SELECT {keys}, date, COUNT(*) AS n, AVG(v) AS m, STDDEV_SAMP(v) AS s, MIN(v) = MAX(v) AS flat
  FROM pairs WHERE rn <= 7 GROUP BY {keys}, date
),
joined AS (
  SELECT {", ".join("d." + k for k in keys.split(", "))}, d.date, d.spend AS cur, s.n, s.m, s.s, s.flat
  FROM dall d LEFT JOIN stats s ON {join2} AND d.date = s.date
),
scored AS (SELECT *, {VERDICT_Z} AS z, {VERDICT_DEV} AS dev FROM joined)
SELECT {keys}, date, round_even(cur, 2) AS current, CAST(COALESCE(n, 0) AS INTEGER) AS baseline_days,
       {VERDICT_REST}
FROM scored
"""


DAILY_ANOMALY_HISTORY_SQL = _history_sql("project_id", "30", "1")
DAILY_ANOMALY_HISTORY_WITH_TODAY_SQL = _history_sql("project_id", "30", "0")
SERVICE_ANOMALY_HISTORY_SQL = _history_sql("project_id, service_name", "30", "1")

PROJECT_TOP_SKUS_SQL = PRELUDE + """
SELECT project_id, CAST(rn AS INTEGER) AS rank, service_name, sku_name, total_cost, today_cost,
       first_seen, last_seen, COALESCE(hours_running, 0) AS hours_running,
       COALESCE(CASE WHEN hours_running <> 0 THEN total_cost / hours_running END, 0.0) AS cost_per_hour
FROM (SELECT *, row_number() OVER (PARTITION BY project_id
                                   ORDER BY total_cost DESC, service_name ASC NULLS LAST, sku_name ASC NULLS LAST) AS rn
      FROM sku_rates)
WHERE rn <= 10
"""

PROJECT_TOP_RESOURCES_SQL = PRELUDE + """
SELECT project_id, CAST(rn AS INTEGER) AS rank, service_name, sku_name, resource_name, region, total_cost, days_active
FROM (SELECT *, row_number() OVER (PARTITION BY project_id
                                   ORDER BY total_cost DESC, service_name ASC NULLS LAST, sku_name ASC NULLS LAST,
                                            resource_name ASC NULLS LAST, region ASC NULLS LAST) AS rn
      FROM resource_spend)
WHERE rn <= 20
"""

PROJECT_TOP_CONTRIBUTORS_SQL = PRELUDE + """
SELECT project_id, CAST(rn AS INTEGER) AS rank, service_name, total_cost, percentage_of_total
FROM (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY total_cost DESC, service_name ASC NULLS LAST) AS rn
      FROM service_shares WHERE total_cost IS NOT NULL)
WHERE rn <= 5
"""

REMEDIATION_TARGETS_SQL = PRELUDE + """,
totals AS (SELECT DISTINCT project_id FROM mtd WHERE cost > 0),
per_resource AS (
  SELECT project_id, resource_name, SUM(cost) AS cost,
         row_number() OVER (PARTITION BY project_id ORDER BY SUM(cost) DESC, resource_name ASC NULLS LAST) AS rn
  FROM named GROUP BY project_id, resource_name
)
SELECT t.project_id, COALESCE(r.resource_name, 'unknown') AS target_resource,
       COALESCE(CAST(r.cost AS DOUBLE), 0.0) AS target_cost
FROM totals t LEFT JOIN per_resource r ON t.project_id IS NOT DISTINCT FROM r.project_id AND r.rn = 1
"""

SKU_ANOMALY_SCORES_SQL = PRELUDE + """,
series AS (
  SELECT project_id, service_name, sku_name,
         COALESCE(CAST(SUM(CASE WHEN is_today AND cost > 0 THEN cost END) AS DOUBLE), 0.0) AS cur
  FROM win30 GROUP BY project_id, service_name, sku_name
),
daily AS (
  SELECT project_id, service_name, sku_name, usage_date AS date, CAST(SUM(cost) AS DOUBLE) AS v
  FROM win30 WHERE cost > 0 AND usage_date < (SELECT day FROM clock)
  GROUP BY project_id, service_name, sku_name, usage_date
),
stats AS (
  SELECT project_id, service_name, sku_name, COUNT(*) AS n, AVG(v) AS m, STDDEV_SAMP(v) AS s, MIN(v) = MAX(v) AS flat
  FROM (SELECT *, row_number() OVER (PARTITION BY project_id, service_name, sku_name ORDER BY date DESC) AS rn FROM daily)
  WHERE rn <= 7 GROUP BY project_id, service_name, sku_name
),
joined AS (
  SELECT a.*, b.n, b.m, b.s, b.flat FROM series a LEFT JOIN stats b
    ON a.project_id IS NOT DISTINCT FROM b.project_id AND a.service_name IS NOT DISTINCT FROM b.service_name
   AND a.sku_name IS NOT DISTINCT FROM b.sku_name
),
scored AS (SELECT *, """ + VERDICT_Z + " AS z, " + VERDICT_DEV + """ AS dev FROM joined)
SELECT project_id, service_name, sku_name, """ + VERDICT_OUT + """
FROM scored
"""

TEAM_LABEL_COSTS_SQL = PRELUDE + """,
teams AS (
  SELECT project_id, cost, list_filter(labels, lambda x: struct_extract(x, 'key') = 'team') AS t
  FROM mtd WHERE cost > 0
),
rows AS (
  SELECT project_id, cost,
         unnest(CASE WHEN len(t) > 0 THEN list_transform(t, lambda x: struct_extract(x, 'value'))
                     ELSE [NULL::VARCHAR] END) AS team
  FROM teams
)
SELECT project_id, team, CAST(SUM(cost) AS DOUBLE) AS total_cost, COUNT(*) AS lines
FROM rows GROUP BY project_id, team
"""

REGION_MONTH_COSTS_SQL = PRELUDE + """
SELECT region, service_name, CAST(SUM(cost) AS DOUBLE) AS total_cost, COUNT(DISTINCT project_id) AS projects
FROM mtd WHERE cost > 0 GROUP BY region, service_name
"""

WEEKDAY_ADJUSTED_SCORES_SQL = PRELUDE + """,
w AS (
  SELECT project_id,
         COALESCE(SUM(CASE WHEN date = (SELECT day FROM clock) THEN daily_spend END), 0.0) AS today_spend,
         CAST(COUNT(CASE WHEN date < (SELECT day FROM clock)
                          AND day_of_week = dayofweek((SELECT day FROM clock)) + 1 THEN 1 END) AS INTEGER)
           AS weekday_samples,
         AVG(CASE WHEN date < (SELECT day FROM clock)
                   AND day_of_week = dayofweek((SELECT day FROM clock)) + 1 THEN daily_spend END) AS mean_all
  FROM daily30 GROUP BY project_id
)
SELECT project_id, today_spend, weekday_samples,
       CASE WHEN weekday_samples >= 2 THEN mean_all END AS weekday_mean,
       CASE WHEN weekday_samples >= 2 AND mean_all > 0
            THEN (today_spend - mean_all) / mean_all * 100 END AS deviation_percent
FROM w
"""

NON_RUNNING_INSTANCE_COSTS_SQL = PRELUDE + """,
per_vm AS (
  SELECT project_id, zone, resource_name, CAST(SUM(cost) AS DOUBLE) AS total_cost, COUNT(*) AS lines
  FROM named GROUP BY project_id, zone, resource_name
)
SELECT p.project_id, p.zone, p.resource_name, COALESCE(i.status, 'absent') AS inventory_status,
       p.total_cost, p.lines
FROM per_vm p LEFT JOIN vm_inventory i
  ON i.project_id = p.project_id AND i.zone = p.zone AND i.instance_name = p.resource_name
WHERE i.status IS NULL OR i.status <> 'RUNNING'
"""

LATE_SHARD_LINES_SQL = PRELUDE + """
SELECT shard_date, COUNT(*) AS lines,
       COUNT(CASE WHEN usage_date < shard_date THEN 1 END) AS late_lines,
       COUNT(CASE WHEN date_trunc('month', usage_date) < date_trunc('month', shard_date) THEN 1 END)
         AS prior_month_lines,
       COALESCE(CAST(SUM(CASE WHEN date_trunc('month', usage_date) < date_trunc('month', shard_date)
                               AND cost > 0 THEN cost END) AS DOUBLE), 0.0) AS prior_month_cost,
       CAST(MAX(shard_date - usage_date) AS INTEGER) AS max_lag_days
FROM lines GROUP BY shard_date
"""

INSTANCE_LABEL_LINES_SQL = PRELUDE + """
SELECT l.project_id, l.service_name, l.sku_name, l.zone, struct_extract(u.e, 'value') AS resource_name,
       l.start_ts AS usage_start_time, l.cost, l.shard_date
FROM lines l, LATERAL (SELECT unnest(l.labels) AS e) u
WHERE struct_extract(u.e, 'key') = 'goog-compute-instance-name'
"""

MONTH_TO_DATE_SKU_COSTS_SQL = PRELUDE + """,
s AS (
  SELECT service_name, sku_name, CAST(SUM(cost) AS DOUBLE) AS total_cost,
         CAST(COALESCE(SUM(CASE WHEN is_today THEN cost END), 0) AS DOUBLE) AS today_cost,
         MIN(start_ts) AS first_seen, MAX(end_ts) AS last_seen
  FROM mtd WHERE cost > 0 GROUP BY service_name, sku_name
),
r AS (SELECT *, (epoch_us((SELECT t FROM clock)) - epoch_us(first_seen)) // 3600000000 AS hours_running FROM s)
SELECT service_name, sku_name, total_cost, today_cost, first_seen, last_seen, hours_running,
       CASE WHEN hours_running <> 0 THEN total_cost / hours_running ELSE 0.0 END AS cost_per_hour
FROM r ORDER BY total_cost DESC, service_name ASC NULLS LAST, sku_name ASC NULLS LAST LIMIT 10
"""

COST_VELOCITY_LAST_WEEK_SQL = PRELUDE + """,
h AS (
  SELECT date_trunc('hour', start_ts) AS hour, CAST(SUM(cost) AS DOUBLE) AS hourly_spend
  FROM win7 WHERE cost > 0 GROUP BY date_trunc('hour', start_ts)
),
v AS (
  SELECT *, AVG(hourly_spend) OVER w AS rolling_24h_avg, STDDEV_SAMP(hourly_spend) OVER w AS rolling_24h_stddev
  FROM h WINDOW w AS (ORDER BY hour ROWS BETWEEN 24 PRECEDING AND CURRENT ROW)
)
SELECT * FROM v ORDER BY hour DESC LIMIT 168
"""

TOP_RESOURCE_COSTS_SQL = PRELUDE + """
SELECT * FROM resource_spend
ORDER BY total_cost DESC, project_id ASC NULLS LAST, service_name ASC NULLS LAST, sku_name ASC NULLS LAST,
         resource_name ASC NULLS LAST, region ASC NULLS LAST
LIMIT 20
"""

DAILY_SPEND_PATTERN_SQL = PRELUDE + """
SELECT usage_date AS date, CAST(dayofweek(usage_date) + 1 AS INTEGER) AS day_of_week,
       CAST(SUM(cost) AS DOUBLE) AS daily_spend
FROM win30 WHERE cost > 0 GROUP BY usage_date
"""

TOP_COST_CONTRIBUTORS_SQL = PRELUDE + """,
s AS (SELECT service_name, SUM(CASE WHEN cost > 0 THEN cost END) AS gross FROM mtd GROUP BY service_name),
n AS (SELECT CAST(SUM(cost) AS DOUBLE) AS net FROM mtd)
SELECT service_name, CAST(gross AS DOUBLE) AS total_cost,
       round(CAST(gross AS DOUBLE) / NULLIF(n.net, 0) * 100, 2) AS percentage_of_total
FROM s, n WHERE gross IS NOT NULL
ORDER BY total_cost DESC, service_name ASC NULLS LAST LIMIT 5
"""

BILLING_SHARD_INGEST_SQL = PRELUDE + """
SELECT billing_account_id, project_id, project_name, service_name, sku_name, region, zone,
       struct_extract(list_extract(list_filter(labels,
           lambda x: struct_extract(x, 'key') = 'goog-compute-instance-name'), 1), 'value') AS resource_name,
       start_ts AS usage_start_time, end_ts AS usage_end_time, cost, cost_type, shard_date
FROM lines
"""
