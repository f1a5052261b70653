"""Remediation policy over tables: grants, request checks, instance lookup,
protection, rate limits and the final decision per request.

Decisions and plans are data; nothing here touches a cloud resource. Requests
may be delivered twice (identical rows), so each job first keeps one row per
``request_id``.

Rate limits are per user, and one user may send a large share of all
requests. Counting recent actions therefore splits each user's timeline into
hour buckets, and ordered admission splits it into independent segments at
every gap of an hour or more and after every hour where the limit cannot
bind, so no single task has to hold a whole user.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.clock import as_of_from
from spendlens.functions.columns import MICROS_PER_HOUR, ts_lit
from spendlens.session import shuffled, written
from spendlens.settings import ACTIONS, DEFAULT_ZONE, PRODUCTION_ENV_VALUES, PROTECTED_TAGS

# Actions that stop a VM and so use a user's hourly quota.
STOPPING_ACTIONS = ("stop", "snapshot")

# Audit actions recorded for a stop.
AUDITED_STOPS = ("stop", "snapshot_and_stop")

# Reasons given by the safety checks, and the confirmation warning.
KEY_REASON = "Resource has blocklisted label: {tag}"
VALUE_REASON = "Resource has blocklisted label value: {tag}"
PRODUCTION_REASON = "Resource is marked as production environment"
RATE_LIMIT_REASON = "Rate limit exceeded"
ALL_PASSED_REASON = "All safety checks passed"
CONFIRMATION = "High-cost action: $%.2f/month requires confirmation"

# Safety checks, in the order they run.
SAFETY_CHECKS = ("blocklist", "rate_limit", "high_cost")

# Final statuses of a request, in the order they are tested.
STATUSES = (
    "invalid_action",
    "invalid_token",
    "expired",
    "dismissed",
    "not_found",
    "blocked",
    "rate_limited",
    "already_stopped",
    "dry_run",
    "approved",
)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; repeated deliveries are identical copies."""
    return requests.dropDuplicates(["request_id"])


def issue_grants(alerts: DataFrame, as_of, ttl_hours: int = 4) -> DataFrame:
    """Fan each alert out to ``stop``, ``snapshot`` and ``ignore`` grants.

    The grant id is a hash of check hour, project and action: a row key that is
    the same on a rerun, not a credential.
    """
    as_of = as_of_from(as_of)
    fanned = alerts.select(
        "check_hour",
        "project_id",
        "target_resource",
        "estimated_savings",
        "recipient",
        F.explode(F.array(*[F.lit(a) for a in ACTIONS])).alias("action"),
    )
    key = F.concat_ws(
        "|",
        F.date_format("check_hour", "yyyy-MM-dd'T'HH:mm:ss"),
        F.coalesce(F.concat(F.lit("p:"), F.col("project_id")), F.lit("none")),
        F.col("action"),
    )
    return fanned.select(
        F.sha2(key, 256).alias("grant_id"),
        "project_id",
        F.col("target_resource").alias("resource_id"),
        F.lit("instance").alias("resource_type"),
        "action",
        "estimated_savings",
        F.col("recipient").alias("user_email"),
        ts_lit(as_of.at).alias("issued_at"),
        ts_lit(as_of.at + timedelta(hours=ttl_hours)).alias("expires_at"),
    )


def with_grants(requests: DataFrame, grants: DataFrame) -> DataFrame:
    """Requests (one per id) with their grant's claims; a missing grant gives nulls."""
    return join_grants(distinct_requests(requests), grants)


def join_grants(requests: DataFrame, grants: DataFrame) -> DataFrame:
    """Requests with their grant's claims (grant columns renamed where they clash)."""
    g = grants.select(
        "grant_id",
        "project_id",
        "resource_id",
        F.col("action").alias("grant_action"),
        "estimated_savings",
        "user_email",
        "issued_at",
        "expires_at",
    )
    return requests.join(shuffled(g), "grant_id", "left")


def validation_status(granted: DataFrame) -> DataFrame:
    """Adds ``validation``: the first failing token check, ``dismissed`` or ``valid``.

    The grant's action must equal the request's, so a link cannot be reused
    for another action; it may be used many times before expiry.
    """
    action = F.col("action")
    status = (
        F.when(~F.coalesce(action.isin(*ACTIONS), F.lit(False)), F.lit("invalid_action"))
        .when(F.col("grant_action").isNull() | (F.col("grant_action") != action), F.lit("invalid_token"))
        .when(F.col("request_ts") >= F.col("expires_at"), F.lit("expired"))
        .when(action == "ignore", F.lit("dismissed"))
        .otherwise(F.lit("valid"))
    )
    return granted.withColumn("validation", status)


def validate_requests(requests: DataFrame, grants: DataFrame) -> DataFrame:
    return validation_status(with_grants(requests, grants))


def parse_resource(granted: DataFrame, default_zone: str = DEFAULT_ZONE) -> DataFrame:
    """Instance name (last path segment) and zone (segment after ``zones``, else the default)."""
    parts = F.split(F.col("resource_id"), "/")
    at = F.array_position(parts, "zones")
    zone = F.when((at > 0) & (at < F.size(parts)), F.try_element_at(parts, (at + 1).cast("int"))).otherwise(
        F.lit(default_zone)
    )
    return granted.withColumn("instance_name", F.substring_index("resource_id", "/", -1)).withColumn("zone", zone)


INSTANCE_KEY = ("project_id", "zone", "instance_name")


def one_instance_per_name(inventory: DataFrame) -> DataFrame:
    """One inventory row per (project, zone, name): the latest listed, then highest id.

    Only the instance id is unique in an inventory; a name listed twice must
    still resolve to a single instance, so each request keeps one row.
    """
    w = Window.partitionBy(*INSTANCE_KEY).orderBy(F.desc("listed_at"), F.desc("instance_id"))
    return inventory.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def resolve_instances(granted: DataFrame, inventory: DataFrame, default_zone: str = DEFAULT_ZONE) -> DataFrame:
    """Find each request's instance in the inventory by the grant's project, zone and name.

    A plain equi-join against one row per name; both sides are dealt by key,
    since the inventory grows with the projects.
    """
    inv = one_instance_per_name(inventory).select(
        *INSTANCE_KEY, "instance_id", "status", F.col("labels").alias("instance_labels"), "disks",
    )
    return parse_resource(granted, default_zone).join(shuffled(inv), list(INSTANCE_KEY), "left")


def protection_reason(labels, tags=PROTECTED_TAGS):
    """Why labels protect an instance, or null.

    Tags are tried in order, a whole key before a whole value, ignoring case.
    Failing that, ``env`` (or ``environment`` when ``env`` is absent; exact-case
    keys) equal to a production value, ignoring case, protects it.
    """
    keys = F.transform(F.map_keys(labels), lambda k: F.lower(k))
    values = F.transform(F.map_values(labels), lambda v: F.lower(v))
    reasons = []
    for tag in map(str.lower, tags):
        reasons.append(
            F.when(F.array_contains(keys, F.lit(tag)), F.lit(KEY_REASON.format(tag=tag))).when(
                F.array_contains(values, F.lit(tag)), F.lit(VALUE_REASON.format(tag=tag))
            )
        )
    env = F.when(F.map_contains_key(labels, F.lit("env")), F.try_element_at(labels, F.lit("env"))).otherwise(
        F.try_element_at(labels, F.lit("environment"))
    )
    reasons.append(
        F.when(F.lower(env).isin(*PRODUCTION_ENV_VALUES), F.lit(PRODUCTION_REASON))
    )
    return F.coalesce(*reasons)


def flag_protected(inventory: DataFrame, tags=PROTECTED_TAGS) -> DataFrame:
    reason = protection_reason(F.col("labels"), tags)
    return inventory.select("instance_id", reason.isNotNull().alias("is_protected"), reason.alias("reason"))


def flag_high_cost(granted: DataFrame, threshold: float = 100.0) -> DataFrame:
    """A confirmation warning when claimed savings reach the threshold; it never blocks."""
    flagged = F.col("estimated_savings") >= threshold
    return granted.withColumn("needs_confirmation", F.coalesce(flagged, F.lit(False))).withColumn(
        "confirmation_reason",
        F.when(
            flagged,
            F.format_string(CONFIRMATION, F.bround("estimated_savings", 2)),
        ),
    )


def _running_counts(events: DataFrame, queries: DataFrame, width: int) -> DataFrame:
    """For each query point (user, x): the user's events at or before x.

    Hour buckets make both windows small: a running total over the user's
    buckets (one row per active hour) and a running count inside one bucket.
    At equal times an event sorts before the query, so it is counted.
    """
    rows = events.select(
        "user_email", "x", F.lit(1).alias("is_event"),
        F.lit(None).cast("bigint").alias("request_id"), F.lit(None).cast("int").alias("side"),
    ).unionByName(queries.select("user_email", "x", F.lit(0).alias("is_event"), "request_id", "side"))
    rows = rows.withColumn("bucket", F.floor(F.col("x") / F.lit(width)))
    per_bucket = rows.groupBy("user_email", "bucket").agg(F.sum("is_event").alias("n"))
    earlier = Window.partitionBy("user_email").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(
        "user_email", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("prefix")
    )
    in_bucket = (
        Window.partitionBy("user_email", "bucket")
        .orderBy("x", F.desc("is_event"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    counted = rows.withColumn("inside", F.sum("is_event").over(in_bucket)).where(F.col("is_event") == 0)
    return counted.join(shuffled(prefix), ["user_email", "bucket"]).select(
        "request_id", "user_email", "side", (F.col("prefix") + F.col("inside")).alias("through")
    )


def recent_action_counts(pending: DataFrame, audit: DataFrame, limit: int = 3, window_hours: int = 1) -> DataFrame:
    """Per pending request, the user's successful stops recorded in ``(t - 1 h, t]``.

    ``pending`` has request_id, user_email and request_ts. The count is
    C(t) - C(t - 1 h), where C(x) counts the user's audit rows at or before x,
    so no request is paired with audit rows one by one. Exact repeats in the
    audit count once; audit rows without a user match nobody. ``limited`` is
    set when the count reaches ``limit``.
    """
    width = window_hours * MICROS_PER_HOUR
    events = (
        audit.where(
            (F.col("result_status") == "success")
            & F.col("action").isin(*AUDITED_STOPS)
            & F.col("user_email").isNotNull()
        )
        .distinct()
        .select("user_email", F.unix_micros("timestamp").alias("x"))
    )
    points = pending.select("request_id", "user_email", F.unix_micros("request_ts").alias("t"))
    queries = points.select("request_id", "user_email", F.col("t").alias("x"), F.lit(1).alias("side")).unionByName(
        points.select("request_id", "user_email", (F.col("t") - width).alias("x"), F.lit(0).alias("side"))
    )
    through = _running_counts(events, queries.where(F.col("user_email").isNotNull()), width)
    counts = through.groupBy("request_id").agg(
        (F.sum(F.when(F.col("side") == 1, F.col("through"))) - F.sum(F.when(F.col("side") == 0, F.col("through"))))
        .cast("bigint")
        .alias("recent_count")
    )
    out = pending.select("request_id", "user_email").join(shuffled(counts), "request_id", "left")
    out = out.withColumn("recent_count", F.coalesce("recent_count", F.lit(0).cast("bigint")))
    return out.withColumn("limited", F.col("recent_count") >= limit)


def _segments(candidates: DataFrame, width: int, limit: int) -> DataFrame:
    """Cut each user's requests into segments whose admissions can be decided apart.

    A quota row is refused only when ``limit`` earlier quota rows of the user
    lie within the hour before it. Call hour bucket ``b`` free when buckets
    ``b - 1`` and ``b`` together hold at most ``limit`` quota rows (forced rows
    included): then every quota row in ``b`` is admitted whatever came before,
    so the admissions that can reach bucket ``b + 1`` are exactly the quota
    rows of ``b``. A segment starts after a free bucket, after an empty hour
    and at a gap of ``width`` or more. Segments that start after a free bucket
    carry its quota rows as seeds (``__seed``: admitted, not reported), so at
    most one bucket per segment is copied. Only per-hour rows are windowed;
    a busy user's requests spread over as many tasks as it has segments.
    """
    with_bucket = candidates.withColumn("__bucket", F.floor(F.col("__t") / F.lit(width)))
    spans = with_bucket.groupBy("__user", "__bucket").agg(
        F.min("__t").alias("lo"),
        F.max("__t").alias("hi"),
        F.sum((F.col("__quota") | F.col("__forced")).cast("int")).alias("nq"),
    )
    w = Window.partitionBy("__user").orderBy("__bucket")
    prev_bucket, prev_nq = F.lag("__bucket").over(w), F.lag("nq").over(w)
    earlier_nq = F.when(F.lag("__bucket", 2).over(w) == F.col("__bucket") - 2, F.lag("nq", 2).over(w)).otherwise(0)
    adjacent = prev_bucket == F.col("__bucket") - 1
    gap = F.col("lo") - F.lag("hi").over(w) >= width
    prev_free = adjacent & (earlier_nq + prev_nq <= limit)
    starts = spans.select(
        "__user",
        "__bucket",
        (prev_bucket.isNull() | ~adjacent | gap | prev_free).cast("int").alias("__new"),
        (adjacent & ~gap & prev_free & (prev_nq > 0)).alias("__seeded"),
    )
    numbered = starts.select(
        "__user", "__bucket", "__seeded",
        F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("__segment"),
    )
    own = with_bucket.join(shuffled(numbered.drop("__seeded")), ["__user", "__bucket"]).withColumn("__seed", F.lit(False))
    seed_of = numbered.where("__seeded").select(
        "__user", (F.col("__bucket") - 1).alias("__bucket"), "__segment"
    )
    seeds = (
        with_bucket.where(F.col("__quota") | F.col("__forced"))
        .join(shuffled(seed_of), ["__user", "__bucket"])
        .withColumn("__forced", F.lit(True))
        .withColumn("__seed", F.lit(True))
    )
    return own.unionByName(seeds).drop("__bucket")


# A chunk of a segment: the rows of one user and segment in one span of hours.
CHUNK_KEYS = ("__user", "__segment", "__chunk")

_CHUNK_OUT = (
    "request_id bigint, limited boolean, __user string, __segment bigint, __chunk bigint, "
    "__start array<bigint>, __exit array<bigint>"
)


def _admit_batches(limit: int, width: int, span: int):
    """Admit rows sorted by stretch, chunk, time and id, carrying at most ``limit`` times.

    A stretch is one chunk or several in a row. It starts from the ``__enter`` times of its first chunk:
    admissions in the hour before. Where a later chunk of it was already decided from the very
    admissions that reach it now (``__used``), that result stands and the rest of the stretch is passed over.
    Forced rows were admitted earlier (for example by a stream before a restart): they are kept
    admitted and use quota. Seed rows are forced rows copied from the hour before a segment; they are
    not reported. For each chunk one more row tells the admissions it started from and its exit:
    those in its last hour, which the next chunk starts from.
    """

    def frame(decided: list[tuple], chunks: list[tuple]) -> pd.DataFrame:
        rows = [(*d, None, None) for d in decided] + [(None, None, *c) for c in chunks]
        out = pd.DataFrame(rows, columns=["request_id", "limited", "__user", "__segment", "__chunk", "__start", "__exit"], dtype=object)
        return out.astype({"request_id": "Int64", "limited": "boolean", "__segment": "Int64", "__chunk": "Int64"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stretch = key = None
        recent: list[int] = []
        start: list[int] = []
        settled = False
        names = ["request_id", "__user", "__segment", "__first", "__chunk", "__t", "__quota", "__forced", "__seed", "__enter", "__used"]

        def leaving() -> list[int]:
            return [t for t in recent if t >= (key[2] + 1) * span - width]

        for pdf in batches:
            decided, chunks = [], []
            for request_id, user, segment, first, chunk, t, uses, forced, seed, enter, used in zip(*(pdf[n].tolist() for n in names)):
                if (user, segment, chunk) != key or (user, segment, first) != stretch:
                    carried = leaving() if key else []
                    if key and not settled:
                        chunks.append((*key, start, carried))
                    if (user, segment, first) != stretch:
                        stretch, settled, carried = (user, segment, first), False, [int(x) for x in enter]
                    elif not settled:
                        settled = used is not None and carried == [int(x) for x in used]
                    key, recent, start = (user, segment, chunk), list(carried), carried
                if settled:
                    continue
                refused = not forced and len(recent) >= limit and recent[-limit] > t - width
                if not seed:
                    decided.append((request_id, refused, *key))
                if not refused and (uses or forced):
                    recent.append(t)
                    del recent[:-limit]
            yield frame(decided, chunks)
        if key and not settled:
            yield frame([], [(*key, start, leaving())])

    return run


def _run_chunks(rows: DataFrame, limit: int, width: int, span: int) -> DataFrame:
    """All stretches in parallel, each in order; ``__first`` is the chunk that a row's stretch starts with."""
    stretch = ["__user", "__segment", "__first"]
    ordered = rows.repartition(*stretch).sortWithinPartitions(*stretch, "__chunk", "__t", "request_id")
    return ordered.mapInPandas(_admit_batches(limit, width, span), _CHUNK_OUT)


def _admit_chunks(rows: DataFrame, limit: int, width: int, span: int, max_rounds: int, stretch: int) -> DataFrame:
    """Exact admission of segments cut into chunks of ``span``, run in parallel.

    Round one runs every chunk as if no admission preceded it. Each later round runs only the chunks
    whose predecessor has reported another exit than they started from. A segment's first chunk has no
    predecessor, so it is right in round one, and a chunk that started from the exit of a right one is right
    too. When no chunk has to run again, all are decided as one ordered pass would decide them; bursts
    usually settle in one or two rounds. Requests at a steady period can keep chunks out of step
    for long, so after ``max_rounds`` a segment goes on from its first chunk that is not settled, up to
    ``stretch`` chunks in order, and stops where it meets a chunk that started from the same admissions.
    Only emptiness tests reach the driver; each round's result is written to the shared folder.
    """
    keys, times = list(CHUNK_KEYS), "array<bigint>"
    todo = rows.withColumns({"__first": F.col("__chunk"), "__enter": F.array().cast(times), "__used": F.lit(None).cast(times)})
    rounds, chunks = [], None
    while True:
        out = written(_run_chunks(todo, limit, width, span), "admission")
        rounds.append(out.where("request_id is not null").withColumn("__round", F.lit(len(rounds))))
        ran = out.where("request_id is null").select(*keys, "__start", "__exit", F.lit(len(rounds) - 1).alias("__round"))
        chunks = ran if chunks is None else written(chunks.join(shuffled(ran), keys, "left_anti").unionByName(ran), "admission")
        exits = chunks.select("__user", "__segment", (F.col("__chunk") + 1).alias("__chunk"), F.col("__exit").alias("__enter"))
        changed = chunks.join(shuffled(exits), keys).where("__enter != __start").select(*keys, "__enter", F.col("__start").alias("__used"))
        if changed.isEmpty():
            break
        if len(rounds) == 1:
            rows = written(rows, "admission")
        if len(rounds) < max_rounds:
            todo = rows.join(shuffled(changed.withColumn("__first", F.col("__chunk"))), keys)
            continue
        first = changed.groupBy("__user", "__segment").agg(F.min(F.struct("__chunk", "__enter")).alias("__from"))
        first = first.select("__user", "__segment", F.col("__from.__chunk").alias("__first"), "__from.__enter")
        near = F.col("__chunk").between(F.col("__first"), F.col("__first") + stretch - 1)
        used = chunks.select(*keys, F.col("__start").alias("__used"))
        todo = rows.join(shuffled(first), ["__user", "__segment"]).where(near).join(shuffled(used), keys)
    decided = reduce(DataFrame.unionByName, rounds)
    return decided.join(shuffled(chunks.select(*keys, "__round")), [*keys, "__round"], "left_semi").select("request_id", "limited")


def admit_in_order(
    candidates: DataFrame,
    uses_quota: str | None = None,
    limit: int = 3,
    window_hours: int = 1,
    user: str = "user_email",
    ts: str = "request_ts",
    forced: str | None = None,
    chunk_hours: int = 24,
    max_rounds: int = 4,
    stretch: int = 30,
) -> DataFrame:
    """Adds ``limited``: refused because ``limit`` earlier admissions of the user fall in the hour.

    Requests are taken per user in time, then request id, order. A request is
    refused when ``limit`` earlier admitted requests that use quota lie in
    ``(t - 1 h, t]``; refused requests and those whose ``uses_quota`` column is
    false use none. This is a recurrence: each user's requests are cut into
    independent segments (:func:`_segments`), segments into chunks of
    ``chunk_hours``, and every chunk runs in order in parallel, streamed in
    Arrow batches with at most ``limit`` times of state, until the chunks
    agree at their borders. Chunks that still differ after ``max_rounds`` are run in
    order, at most ``stretch`` of a segment in one task (:func:`_admit_chunks`).
    Rows whose ``forced`` column is true are earlier admissions that seed the
    limit.
    """
    width = window_hours * MICROS_PER_HOUR
    quota = F.lit(True) if uses_quota is None else F.coalesce(F.col(uses_quota), F.lit(False))
    slim = candidates.select(
        "request_id",
        F.col(user).alias("__user"),
        F.unix_micros(ts).alias("__t"),
        quota.alias("__quota"),
        (F.lit(False) if forced is None else F.coalesce(F.col(forced), F.lit(False))).alias("__forced"),
    )
    span = chunk_hours * width
    segments = _segments(slim, width, limit)
    # Seeds lie in the hour before their segment and belong to its first chunk.
    shift = F.when(F.col("__seed"), F.lit(width)).otherwise(F.lit(0))
    rows = segments.withColumn("__chunk", F.floor((F.col("__t") + shift) / F.lit(span)))
    decided = _admit_chunks(rows, limit, width, span, max_rounds, stretch)
    return candidates.join(shuffled(decided), "request_id", "left")


def eligible_for_admission(granted: DataFrame) -> DataFrame:
    """Stop and snapshot requests with a matching, unexpired grant."""
    return granted.where(
        F.col("action").isin(*STOPPING_ACTIONS)
        & (F.col("grant_action") == F.col("action"))
        & (F.col("request_ts") < F.col("expires_at"))
    )


def stage_decisions(
    validated: DataFrame,
    inventory: DataFrame,
    tags=PROTECTED_TAGS,
    default_zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Row-wise steps of a decision: lookup and protection; ``pre_status`` is the
    status when one of them (or the token check) already decides the request,
    else null. Works on batch and streaming requests alike.
    """
    resolved = resolve_instances(validated, inventory, default_zone)
    reason = protection_reason(F.col("instance_labels"), tags)
    pre = (
        F.when(F.col("validation") != "valid", F.col("validation"))
        .when(F.col("instance_id").isNull(), F.lit("not_found"))
        .when(reason.isNotNull(), F.lit("blocked"))
    )
    return resolved.withColumn("protection_reason", reason).withColumn("pre_status", pre)


def final_status(limited, dry_run: bool):
    """Status after the row-wise steps: rate limit, already stopped, dry run or approved."""
    return F.coalesce(
        F.col("pre_status"),
        F.when(limited, F.lit("rate_limited"))
        .when(F.col("status") == "TERMINATED", F.lit("already_stopped"))
        .when(F.lit(dry_run), F.lit("dry_run"))
        .otherwise(F.lit("approved")),
    )


def decide_actions(
    requests: DataFrame,
    grants: DataFrame,
    inventory: DataFrame,
    dry_run: bool = True,
    limit: int = 3,
    tags=PROTECTED_TAGS,
    default_zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """One final status per request; the first matching status in :data:`STATUSES` wins.

    Token checks, instance lookup and protection are row-wise. Only requests
    that pass them enter the ordered rate limit, and only approvals use quota,
    so in a dry run nothing is limited and no ordered pass runs at all.
    """
    staged = stage_decisions(validation_status(with_grants(requests, grants)), inventory, tags, default_zone)
    if dry_run:
        decided = staged.withColumn("limited", F.lit(False))
    else:
        candidates = staged.where(F.col("pre_status").isNull()).withColumn(
            "__uses_quota", F.col("status") != "TERMINATED"
        )
        limited = admit_in_order(candidates.select("request_id", "user_email", "request_ts", "__uses_quota"),
                                 "__uses_quota", limit)
        decided = staged.join(shuffled(limited.select("request_id", "limited")), "request_id", "left")
    return decided.withColumn("decision", final_status(F.col("limited"), dry_run)).withColumn(
        "dry_run", F.lit(dry_run)
    )


def check_safety(decisions: DataFrame, threshold: float = 100.0) -> DataFrame:
    """The safety checks of requests that reached them: blocklist, rate limit, high cost.

    Stops at the first failure. ``high_cost`` never fails; it only asks for a
    confirmation when the checks passed.
    """
    reached = decisions.where(F.col("decision").isin("blocked", "rate_limited", "already_stopped", "dry_run", "approved"))
    blocked = F.col("decision") == "blocked"
    limited = F.col("decision") == "rate_limited"
    blocklist, rate_limit, _ = SAFETY_CHECKS
    none = F.array().cast("array<string>")
    passed = (
        F.when(blocked, none)
        .when(limited, F.array(F.lit(blocklist)))
        .otherwise(F.array(*[F.lit(c) for c in SAFETY_CHECKS]))
    )
    failed = F.when(blocked, F.array(F.lit(blocklist))).when(limited, F.array(F.lit(rate_limit))).otherwise(none)
    reason = (
        F.when(blocked, F.col("protection_reason"))
        .when(limited, F.lit(RATE_LIMIT_REASON))
        .otherwise(F.lit(ALL_PASSED_REASON))
    )
    safe = ~(blocked | limited)
    return reached.select(
        "request_id",
        safe.alias("is_safe"),
        reason.alias("reason"),
        passed.alias("checks_passed"),
        failed.alias("checks_failed"),
        (safe & F.coalesce(F.col("estimated_savings") >= threshold, F.lit(False))).alias("needs_confirmation"),
        "dry_run",
    )


def plan_snapshots(decisions: DataFrame, prefix: str = "spendlens") -> DataFrame:
    """One ordered snapshot step per attached disk of each snapshot request that passed.

    Protected, expired, missing and rate-limited requests get no steps.
    """
    passing = decisions.where((F.col("action") == "snapshot") & F.col("decision").isin("approved", "dry_run"))
    steps = passing.select("request_id", "request_ts", F.posexplode("disks").alias("pos", "disk"))
    disk_name = F.substring_index("disk", "/", -1)
    return steps.select(
        "request_id",
        (F.col("pos") + 1).cast("int").alias("step_no"),
        disk_name.alias("disk_name"),
        F.concat_ws("-", F.lit(prefix), disk_name, F.date_format("request_ts", "yyyyMMdd-HHmmss")).alias(
            "snapshot_name"
        ),
    )


def action_outcomes(approved: DataFrame, step_results: DataFrame) -> DataFrame:
    """Roll reported steps up to one outcome per approved request.

    The failed snapshot with the lowest step number fails the request and
    names its disk; otherwise the stop step's result decides; with neither the
    outcome is not known yet (null). Repeated reports count once.
    """
    steps = step_results.dropDuplicates(["request_id", "step_no"])
    failed_snapshot = F.min(
        F.when((F.col("step") == "snapshot") & ~F.col("success"), F.struct("step_no", "target"))
    )
    stop = F.max(F.when(F.col("step") == "stop", F.struct("step_no", "success", "target")))
    rolled = steps.groupBy("request_id").agg(
        failed_snapshot.alias("fs"), stop.alias("st"), F.count(F.lit(1)).cast("int").alias("steps_reported")
    )
    joined = approved.select("request_id").join(shuffled(rolled), "request_id", "left")
    status = (
        F.when(F.col("fs").isNotNull(), F.lit("failed"))
        .when(F.col("st").isNotNull(), F.when(F.col("st.success"), F.lit("success")).otherwise(F.lit("failed")))
    )
    target = F.when(F.col("fs").isNotNull(), F.col("fs.target")).when(
        F.col("st").isNotNull() & ~F.col("st.success"), F.col("st.target")
    )
    return joined.select(
        "request_id",
        status.alias("result_status"),
        target.alias("failed_target"),
        F.coalesce("steps_reported", F.lit(0)).alias("steps_reported"),
    )
