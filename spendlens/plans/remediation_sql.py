"""Reference SQL (DuckDB dialect) stating what each remediation job returns.

The ordered rate limit is a recurrence, written here as a recursive walk over
each user's requests in time order that carries the newest three admission
times (a1 newest, a3 oldest).
"""

# One row per request with its grant, resolved instance and protection reason.
_RESOLVED = """
WITH RECURSIVE r AS (SELECT DISTINCT ON (request_id) * FROM action_requests),
granted AS (
  SELECT r.request_id, r.request_ts, r.action, r.grant_id, g.action AS grant_action, g.project_id,
         g.resource_id, g.estimated_savings, g.user_email, g.issued_at, g.expires_at,
         string_split(g.resource_id, '/') AS parts
  FROM r LEFT JOIN action_grants g ON g.grant_id = r.grant_id
),
parsed AS (
  SELECT *, parts[len(parts)] AS instance_name,
         CASE WHEN list_position(parts, 'zones') IS NOT NULL AND list_position(parts, 'zones') < len(parts)
              THEN parts[list_position(parts, 'zones') + 1] ELSE 'us-central1-a' END AS zone
  FROM granted
),
protection AS (
  SELECT instance_id,
         COALESCE(
           CASE WHEN list_contains(list_transform(map_keys(labels), lambda k: lower(k)), 'production')
                THEN 'Resource has blocklisted label: production'
                WHEN list_contains(list_transform(map_values(labels), lambda v: lower(v)), 'production')
                THEN 'Resource has blocklisted label value: production' END,
           CASE WHEN list_contains(list_transform(map_keys(labels), lambda k: lower(k)), 'prod')
                THEN 'Resource has blocklisted label: prod'
                WHEN list_contains(list_transform(map_values(labels), lambda v: lower(v)), 'prod')
                THEN 'Resource has blocklisted label value: prod' END,
           CASE WHEN list_contains(list_transform(map_keys(labels), lambda k: lower(k)), 'critical')
                THEN 'Resource has blocklisted label: critical'
                WHEN list_contains(list_transform(map_values(labels), lambda v: lower(v)), 'critical')
                THEN 'Resource has blocklisted label value: critical' END,
           CASE WHEN lower(CASE WHEN map_contains(labels, 'env') THEN map_extract(labels, 'env')[1]
                                ELSE map_extract(labels, 'environment')[1] END) IN ('prod', 'production')
                THEN 'Resource is marked as production environment' END) AS reason
  FROM vm_inventory
),
resolved AS (
  SELECT p.*, i.instance_id, i.status, i.disks, pr.reason AS protection_reason,
         CASE WHEN p.action NOT IN ('stop', 'snapshot', 'ignore') THEN 'invalid_action'
              WHEN p.grant_action IS NULL OR p.grant_action <> p.action THEN 'invalid_token'
              WHEN p.request_ts >= p.expires_at THEN 'expired'
              WHEN p.action = 'ignore' THEN 'dismissed'
              WHEN i.instance_id IS NULL THEN 'not_found'
              WHEN pr.reason IS NOT NULL THEN 'blocked' END AS pre_status
  FROM parsed p
  LEFT JOIN vm_inventory i ON i.project_id = p.project_id AND i.zone = p.zone AND i.instance_name = p.instance_name
  LEFT JOIN protection pr ON pr.instance_id = i.instance_id
)"""


def _walk(source: str, quota: str) -> str:
    """Recursive admission walk over ``source`` (request_id, user_email, request_ts, quota flag)."""
    refused = "(w.a3 IS NOT NULL AND w.a3 > e.t - 3600000000)"
    take = f"(NOT {refused} AND e.q)"
    return f""",
e AS (
  SELECT request_id, user_email, request_ts, epoch_us(request_ts) AS t, {quota} AS q,
         row_number() OVER (PARTITION BY user_email ORDER BY request_ts, request_id) AS rn
  FROM {source}
),
walk(user_email, rn, request_id, limited, a1, a2, a3) AS (
  SELECT user_email, rn, request_id, FALSE, CASE WHEN q THEN t END, NULL::BIGINT, NULL::BIGINT FROM e WHERE rn = 1
  UNION ALL
  SELECT e.user_email, e.rn, e.request_id, {refused},
         CASE WHEN {take} THEN e.t ELSE w.a1 END,
         CASE WHEN {take} THEN w.a1 ELSE w.a2 END,
         CASE WHEN {take} THEN w.a2 ELSE w.a3 END
  FROM walk w JOIN e ON e.user_email = w.user_email AND e.rn = w.rn + 1
)"""


def _decisions(dry_run: bool) -> str:
    if dry_run:
        return _RESOLVED + """,
decided AS (
  SELECT *, COALESCE(pre_status, CASE WHEN status = 'TERMINATED' THEN 'already_stopped' ELSE 'dry_run' END) AS decision
  FROM resolved
)"""
    return _RESOLVED + _walk("resolved WHERE pre_status IS NULL", "status <> 'TERMINATED'") + """,
decided AS (
  SELECT r.*, COALESCE(r.pre_status, CASE WHEN w.limited THEN 'rate_limited'
                                          WHEN r.status = 'TERMINATED' THEN 'already_stopped'
                                          ELSE 'approved' END) AS decision
  FROM resolved r LEFT JOIN walk w ON w.request_id = r.request_id
)"""


_DECIDED_DRY = _decisions(True)
_DECIDED_LIVE = _decisions(False)

REQUEST_VALIDATION_SQL = _RESOLVED + """
SELECT request_id, timezone('UTC', request_ts) AS request_ts, action,
       CASE WHEN action NOT IN ('stop', 'snapshot', 'ignore') THEN 'invalid_action'
            WHEN grant_action IS NULL OR grant_action <> action THEN 'invalid_token'
            WHEN request_ts >= expires_at THEN 'expired'
            WHEN action = 'ignore' THEN 'dismissed' ELSE 'valid' END AS validation
FROM resolved
"""

INSTANCE_RESOLUTION_SQL = _RESOLVED + """
SELECT request_id, project_id, zone, instance_name, instance_id, status FROM resolved WHERE grant_action IS NOT NULL
"""

PROTECTED_INSTANCES_SQL = _RESOLVED + """
SELECT instance_id, reason IS NOT NULL AS is_protected, reason FROM protection
"""

RECENT_ACTION_COUNTS_SQL = _RESOLVED + """,
audit AS (
  SELECT DISTINCT * FROM action_audit
  WHERE result_status = 'success' AND action IN ('stop', 'snapshot_and_stop') AND user_email IS NOT NULL
),
pending AS (SELECT * FROM resolved WHERE action IN ('stop', 'snapshot') AND grant_action IS NOT NULL)
SELECT p.request_id, p.user_email, COUNT(a.timestamp) AS recent_count, COUNT(a.timestamp) >= 3 AS limited
FROM pending p LEFT JOIN audit a ON a.user_email = p.user_email
     AND a.timestamp > p.request_ts - INTERVAL 1 HOUR AND a.timestamp <= p.request_ts
GROUP BY p.request_id, p.user_email
"""

_ADMISSION = _RESOLVED + """,
eligible AS (
  SELECT * FROM resolved
  WHERE action IN ('stop', 'snapshot') AND grant_action = action AND request_ts < expires_at
)""" + _walk("eligible", "TRUE") + """,
admission AS (
  SELECT e.request_id, e.user_email, timezone('UTC', e.request_ts) AS request_ts, NOT w.limited AS admitted
  FROM e JOIN walk w ON w.request_id = e.request_id
)"""

ACTION_ADMISSION_SQL = _ADMISSION + "SELECT * FROM admission"

USER_ADMISSION_LOAD_SQL = _ADMISSION + """
SELECT user_email, date_trunc('hour', request_ts) AS hour,
       COUNT(CASE WHEN admitted THEN 1 END) AS admitted, COUNT(CASE WHEN NOT admitted THEN 1 END) AS refused
FROM admission GROUP BY user_email, date_trunc('hour', request_ts)
"""

HIGH_COST_FLAGS_SQL = _RESOLVED + """
SELECT request_id, estimated_savings, estimated_savings >= 100 AS needs_confirmation,
       CASE WHEN estimated_savings >= 100
            THEN printf('High-cost action: $%.2f/month requires confirmation', round_even(estimated_savings, 2))
       END AS confirmation_reason
FROM resolved WHERE grant_action IS NOT NULL
"""

ACTION_REQUEST_DECISIONS_SQL = _DECIDED_DRY + """
SELECT request_id, user_email, instance_id, decision AS status FROM decided
"""

SAFETY_CHECKS_SQL = _DECIDED_DRY + """
SELECT request_id,
       decision NOT IN ('blocked', 'rate_limited') AS is_safe,
       CASE decision WHEN 'blocked' THEN protection_reason WHEN 'rate_limited' THEN 'Rate limit exceeded'
            ELSE 'All safety checks passed' END AS reason,
       CASE decision WHEN 'blocked' THEN []::VARCHAR[] WHEN 'rate_limited' THEN ['blocklist']
            ELSE ['blocklist', 'rate_limit', 'high_cost'] END AS checks_passed,
       CASE decision WHEN 'blocked' THEN ['blocklist'] WHEN 'rate_limited' THEN ['rate_limit']
            ELSE []::VARCHAR[] END AS checks_failed,
       decision NOT IN ('blocked', 'rate_limited') AND COALESCE(estimated_savings >= 100, FALSE) AS needs_confirmation,
       TRUE AS dry_run
FROM decided WHERE decision IN ('blocked', 'rate_limited', 'already_stopped', 'dry_run', 'approved')
"""

SNAPSHOT_PLAN_SQL = _DECIDED_DRY + """
SELECT d.request_id, CAST(u.i AS INTEGER) AS step_no, string_split(u.disk, '/')[-1] AS disk_name,
       'spendlens-' || string_split(u.disk, '/')[-1] || '-' || strftime(timezone('UTC', d.request_ts), '%Y%m%d-%H%M%S')
         AS snapshot_name
FROM decided d, unnest(d.disks) WITH ORDINALITY AS u(disk, i)
WHERE d.action = 'snapshot' AND d.decision IN ('approved', 'dry_run')
"""

# Outcomes of approved requests from their reported steps (repeats count once).
_OUTCOMES = _DECIDED_LIVE + """,
steps AS (SELECT DISTINCT ON (request_id, step_no) * FROM step_results),
rolled AS (
  SELECT request_id,
         min(CASE WHEN step = 'snapshot' AND NOT success THEN step_no END) AS failed_step,
         max(CASE WHEN step = 'stop' THEN step_no END) AS stop_step,
         CAST(COUNT(*) AS INTEGER) AS steps_reported
  FROM steps GROUP BY request_id
),
outcome AS (
  SELECT d.request_id,
         CASE WHEN r.failed_step IS NOT NULL THEN 'failed'
              WHEN r.stop_step IS NOT NULL THEN CASE WHEN st.success THEN 'success' ELSE 'failed' END END
           AS result_status,
         CASE WHEN r.failed_step IS NOT NULL THEN fs.target
              WHEN r.stop_step IS NOT NULL AND NOT st.success THEN st.target END AS failed_target,
         COALESCE(r.steps_reported, 0) AS steps_reported
  FROM decided d
  LEFT JOIN rolled r ON r.request_id = d.request_id
  LEFT JOIN steps fs ON fs.request_id = d.request_id AND fs.step_no = r.failed_step
  LEFT JOIN steps st ON st.request_id = d.request_id AND st.step_no = r.stop_step
  WHERE d.decision = 'approved'
)"""

ACTION_OUTCOME_ROLLUP_SQL = _OUTCOMES + "SELECT * FROM outcome"

AUDIT_TRAIL_APPEND_SQL = _OUTCOMES + """
SELECT timezone('UTC', d.request_ts) AS timestamp, d.project_id, d.resource_id, d.action, d.estimated_savings,
       CASE WHEN d.decision = 'approved' THEN COALESCE(o.result_status, 'pending') ELSE d.decision END
         AS result_status,
       d.user_email, timezone('UTC', d.issued_at) AS token_issued_at
FROM decided d LEFT JOIN outcome o ON o.request_id = d.request_id
WHERE d.grant_action IS NOT NULL
"""

DECISION_STATUS_COUNTS_SQL = _DECIDED_DRY + """
SELECT CAST(timezone('UTC', request_ts) AS DATE) AS date, decision AS status, COUNT(*) AS requests,
       COUNT(DISTINCT user_email) AS users
FROM decided GROUP BY 1, 2
"""

GRANT_CLICK_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM action_requests)
SELECT g.grant_id, g.action, COUNT(r.request_id) AS clicks,
       COUNT(CASE WHEN r.request_ts >= g.expires_at THEN 1 END) AS expired_clicks,
       COUNT(CASE WHEN r.action <> g.action THEN 1 END) AS mismatched_clicks,
       timezone('UTC', MIN(r.request_ts)) AS first_click, timezone('UTC', MAX(r.request_ts)) AS last_click
FROM action_grants g LEFT JOIN r ON r.grant_id = g.grant_id
GROUP BY g.grant_id, g.action
"""
