"""Remediation jobs over a data folder with action_requests, action_grants,
vm_inventory, step_results and action_audit.

They turn clicks on alert links into checked, ordered decisions, snapshot
plans, outcomes and audit rows. ``dry_run`` defaults to true: nothing is
approved, so nothing uses quota.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import policy
from spendlens.plans.common import table
from spendlens.session import run_dir, shuffled
from spendlens.settings import DEFAULT_ZONE, Settings
from spendlens.sources.sinks import append_audit


def _requests(spark, data_dir):
    return table(spark, data_dir, "action_requests")


def _grants(spark, data_dir):
    return table(spark, data_dir, "action_grants")


def _inventory(spark, data_dir):
    return table(spark, data_dir, "vm_inventory")


def decisions(
    spark: SparkSession, data_dir: str, dry_run: bool | None = None, settings: Settings = Settings()
) -> DataFrame:
    """Every request with its grant, instance, protection and final ``decision``.

    ``settings`` give the protected tags, the hourly limit, the default zone and, unless ``dry_run`` is given, the mode.
    """
    return policy.decide_actions(
        _requests(spark, data_dir), _grants(spark, data_dir), _inventory(spark, data_dir),
        settings.dry_run if dry_run is None else dry_run, settings.actions_per_hour, settings.protected_tags, settings.default_zone,
    )


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's action and token check: invalid action or token, expired, dismissed or valid."""
    checked = policy.validate_requests(_requests(spark, data_dir), _grants(spark, data_dir))
    return checked.select("request_id", "request_ts", "action", "validation")


def instance_resolution(spark: SparkSession, data_dir: str, settings: Settings = Settings()) -> DataFrame:
    """The instance each granted request targets, found in the inventory (null when absent)."""
    granted = policy.with_grants(_requests(spark, data_dir), _grants(spark, data_dir)).where(
        F.col("grant_action").isNotNull()
    )
    resolved = policy.resolve_instances(granted, _inventory(spark, data_dir), settings.default_zone)
    return resolved.select("request_id", "project_id", "zone", "instance_name", "instance_id", "status")


def protected_instances(spark: SparkSession, data_dir: str, settings: Settings = Settings()) -> DataFrame:
    """Inventory instances whose labels protect them from automated actions, with the reason."""
    return policy.flag_protected(_inventory(spark, data_dir), settings.protected_tags)


def recent_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each granted stop or snapshot request, the user's successful stops in the hour before it."""
    granted = policy.with_grants(_requests(spark, data_dir), _grants(spark, data_dir))
    pending = granted.where(F.col("action").isin(*policy.STOPPING_ACTIONS) & F.col("grant_action").isNotNull())
    counted = policy.recent_action_counts(
        pending.select("request_id", "user_email", "request_ts"), table(spark, data_dir, "action_audit")
    )
    return counted.select("request_id", "user_email", "recent_count", "limited")


def admissions(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    granted = policy.with_grants(_requests(spark, data_dir), _grants(spark, data_dir))
    eligible = policy.eligible_for_admission(granted).select("request_id", "user_email", "request_ts")
    return policy.admit_in_order(eligible, None, limit).select(
        "request_id", "user_email", "request_ts", (~F.col("limited")).alias("admitted")
    )


def action_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit stop and snapshot requests in time order, at most three per user in any hour."""
    return admissions(spark, data_dir)


def user_admission_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and hour, eligible requests admitted and refused by the rate limit."""
    admitted = admissions(spark, data_dir)
    return admitted.groupBy("user_email", F.date_trunc("hour", "request_ts").alias("hour")).agg(
        F.count(F.when(F.col("admitted"), F.lit(1))).alias("admitted"),
        F.count(F.when(~F.col("admitted"), F.lit(1))).alias("refused"),
    )


def high_cost_flags(spark: SparkSession, data_dir: str, settings: Settings = Settings()) -> DataFrame:
    """Granted requests whose claimed savings ask for a confirmation (a warning, never a block)."""
    granted = policy.with_grants(_requests(spark, data_dir), _grants(spark, data_dir)).where(
        F.col("grant_action").isNotNull()
    )
    return policy.flag_high_cost(granted, settings.confirmation_threshold).select(
        "request_id", "estimated_savings", "needs_confirmation", "confirmation_reason"
    )


def action_request_decisions(
    spark: SparkSession, data_dir: str, dry_run: bool | None = None, settings: Settings = Settings()
) -> DataFrame:
    """One final status per request after token checks, lookup, protection, rate limit and dry run."""
    return decisions(spark, data_dir, dry_run, settings).select(
        "request_id", "user_email", "instance_id", F.col("decision").alias("status")
    )


def safety_checks(
    spark: SparkSession, data_dir: str, dry_run: bool | None = None, settings: Settings = Settings()
) -> DataFrame:
    """Blocklist, rate limit and high-cost checks of requests that reached them."""
    return policy.check_safety(decisions(spark, data_dir, dry_run, settings), settings.confirmation_threshold)


def policy_change_impact(
    spark: SparkSession, data_dir: str, tags: str = "production,prod,critical, Staging", max_actions: int = 2,
    confirmation_threshold: float = 50.0, default_zone: str = DEFAULT_ZONE, settings: Settings = Settings(),
) -> DataFrame:
    """The requests that would end differently, or ask for another confirmation, under proposed safety settings.

    Every request is decided twice as outside a dry run: with ``settings``, and with the proposed values in
    their place. ``tags`` are separated by commas.
    """
    proposed = replace(
        settings, protected_tags=tuple(tag.strip() for tag in tags.split(",") if tag.strip()), actions_per_hour=max_actions,
        confirmation_threshold=confirmation_threshold, default_zone=default_zone,
    )
    before, after = (
        policy.flag_high_cost(decisions(spark, data_dir, False, own), own.confirmation_threshold).select(
            "request_id", F.col("decision").alias(f"status_{name}"), F.col("needs_confirmation").alias(f"needs_confirmation_{name}")
        )
        for name, own in (("before", settings), ("after", proposed))
    )
    changed = (F.col("status_before") != F.col("status_after")) | (
        F.col("needs_confirmation_before") != F.col("needs_confirmation_after")
    )
    return before.join(shuffled(after), "request_id").where(changed).select(
        "request_id", "status_before", "status_after", "needs_confirmation_before", "needs_confirmation_after"
    )


def snapshot_plan(spark: SparkSession, data_dir: str, dry_run: bool = True, prefix: str = "spendlens") -> DataFrame:
    """One snapshot step per attached disk of each snapshot request that passed the checks."""
    return policy.plan_snapshots(decisions(spark, data_dir, dry_run), prefix)


def outcomes(spark: SparkSession, data_dir: str, decided: DataFrame) -> DataFrame:
    approved = decided.where(F.col("decision") == "approved")
    return policy.action_outcomes(approved, table(spark, data_dir, "step_results"))


def action_outcome_rollup(spark: SparkSession, data_dir: str, dry_run: bool = False) -> DataFrame:
    """One outcome per approved request from its reported steps."""
    return outcomes(spark, data_dir, decisions(spark, data_dir, dry_run))


def audit_rows(spark: SparkSession, data_dir: str, dry_run: bool = False) -> DataFrame:
    """The audit row of every decided request with a known grant."""
    decided = decisions(spark, data_dir, dry_run).where(F.col("grant_action").isNotNull())
    rolled = outcomes(spark, data_dir, decided).select("request_id", F.col("result_status").alias("outcome"))
    joined = decided.join(shuffled(rolled), "request_id", "left")
    status = F.when(F.col("decision") == "approved", F.coalesce("outcome", F.lit("pending"))).otherwise(
        F.col("decision")
    )
    return joined.select(
        "request_id",
        F.col("request_ts").alias("timestamp"),
        "project_id",
        "resource_id",
        "action",
        "estimated_savings",
        status.alias("result_status"),
        "user_email",
        F.col("issued_at").alias("token_issued_at"),
    )


def audit_trail_append(
    spark: SparkSession, data_dir: str, dry_run: bool = False, audit_table: str | None = None
) -> DataFrame:
    """Append one audit row per decided request to the append-only history; return those rows.

    Without ``audit_table`` a new table is started from the folder's existing
    history. Rows already in the table are not appended again.
    """
    if audit_table is None:
        audit_table = f"{run_dir(spark, 'audit_trail_append')}/audit"
        table(spark, data_dir, "action_audit").write.parquet(audit_table)
    return append_audit(audit_rows(spark, data_dir, dry_run), audit_table)


def decision_status_counts(spark: SparkSession, data_dir: str, dry_run: bool = True) -> DataFrame:
    """Daily request counts per final status, with distinct users."""
    decided = decisions(spark, data_dir, dry_run)
    return decided.groupBy(F.to_date("request_ts").alias("date"), F.col("decision").alias("status")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("user_email").alias("users")
    )


def grant_click_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per issued grant: clicks, clicks after expiry, clicks with another action, first and last."""
    grants = _grants(spark, data_dir)
    clicks = policy.distinct_requests(_requests(spark, data_dir)).join(
        shuffled(grants.select("grant_id", F.col("action").alias("grant_action"), "expires_at")), "grant_id"
    )
    per_grant = clicks.groupBy("grant_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count(F.when(F.col("request_ts") >= F.col("expires_at"), F.lit(1))).alias("expired_clicks"),
        F.count(F.when(F.col("action") != F.col("grant_action"), F.lit(1))).alias("mismatched_clicks"),
        F.min("request_ts").alias("first_click"),
        F.max("request_ts").alias("last_click"),
    )
    zero = F.lit(0).cast("bigint")
    return grants.select("grant_id", "action").join(shuffled(per_grant), "grant_id", "left").select(
        "grant_id",
        "action",
        F.coalesce("clicks", zero).alias("clicks"),
        F.coalesce("expired_clicks", zero).alias("expired_clicks"),
        F.coalesce("mismatched_clicks", zero).alias("mismatched_clicks"),
        "first_click",
        "last_click",
    )
