"""The per-user hourly action limit, and request decisions, on the live request stream.

Clicks arrive out of event-time order (up to about half an hour late) and
may repeat. Repeats are dropped within the watermark. Each user's requests
wait in keyed state until the watermark passes them, so every earlier request
of that user has arrived; they are then decided in time order against the
user's last admissions, which stay in state across batches and restarts. Each
waiting request is an entry of its own with a timer, so a busy user's requests
are never read or written together. Admission times stay for as long as they
can still limit a request, and at most ``limit`` of them.

When a finite replay ends, the watermark stops short of the last requests.
``finish=True`` then decides the rest in one batch pass seeded with the
admissions already made, which gives the same rows as deciding the whole
table in one batch. These decisions are provisional: they are kept apart from the
stream's own, and the next ``finish`` works them out anew, since requests that
have come in by then may change them. So a stream can be finished, go on and be
finished again. Requests that arrived too late for the stream are decided there too.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from spendlens.functions.columns import MICROS_PER_HOUR
from spendlens.operators import policy
from spendlens.plans.common import table
from spendlens.schemas import REQUESTS
from spendlens.session import run_dir
from spendlens.sources.sinks import append_audit
from spendlens.streaming.common import read_batches, read_stream, run_stream, stream_source, write_batch

DEFAULT_DELAY = "30 minutes"

#: Folder of the decisions made once input has ended, beside those of the stream.
PROVISIONAL = "provisional"

_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

_WAITING = "requests array<struct<t: bigint, request_id: bigint, quota: boolean, payload: string>>"

_DECIDED = StructType(
    [
        StructField("request_id", LongType()),
        StructField("limited", BooleanType()),
        StructField("payload", StringType()),
    ]
)


class OrderedAdmission(StatefulProcessor):
    """Holds each request of a user until no earlier one can arrive, then decides it.

    Requests are held by the first millisecond after their own, and a timer fires once the
    watermark reaches it. Timers fire in time order, so requests are decided in that order.
    """

    def __init__(self, limit: int, width: int):
        self.limit, self.width = limit, width

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "due bigint", _WAITING)
        self.recent = handle.getValueState("recent", "times array<bigint>")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        arrived = defaultdict(list)
        for pdf in rows:
            for request in zip(*(pdf[c].tolist() for c in ("t", "request_id", "quota", "payload")), strict=True):
                arrived[request[0] // 1000 + 1].append(request)
        for due, requests in arrived.items():
            held = self.waiting.getValue((due,))
            self.waiting.updateValue((due,), ([*(held[0] if held else []), *requests],))
            self.handle.registerTimer(due)
        return iter([])

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        due = expiredTimerInfo.getExpiryTimeInMs()
        held, times = self.waiting.getValue((due,)), self.recent.get()
        recent, decided = list(times[0]) if times else [], []
        for t, request_id, uses_quota, payload in sorted(held[0]) if held else []:
            refused = len(recent) >= self.limit and recent[-self.limit] > t - self.width
            if uses_quota and not refused:
                recent = [*recent, t][-self.limit :]
            decided.append((request_id, refused, payload))
        if held:
            self.waiting.removeKey((due,))
        if recent and recent[-1] + self.width < due * 1000:  # no later request can meet them
            self.recent.clear()
        elif decided and recent:
            self.recent.update((recent,))
            self.handle.registerTimer((recent[-1] + self.width) // 1000 + 1)
        if decided:
            yield pd.DataFrame(decided, columns=["request_id", "limited", "payload"])

    def close(self) -> None:
        pass


def admit_stream(
    candidates: DataFrame,
    payload_cols: list[str],
    uses_quota: str | None = None,
    limit: int = 3,
    window_hours: int = 1,
) -> DataFrame:
    """Decide a watermarked stream of (request_id, user_email, request_ts, ...) per user in time order.

    Returns request_id, limited and a JSON ``payload`` of ``payload_cols``.
    """
    width = window_hours * MICROS_PER_HOUR
    quota = F.lit(True) if uses_quota is None else F.coalesce(F.col(uses_quota), F.lit(False))
    prepared = candidates.select(
        "user_email",
        "request_ts",
        "request_id",
        F.unix_micros("request_ts").alias("t"),
        quota.alias("quota"),
        F.to_json(F.struct(*payload_cols), _JSON).alias("payload"),
    )
    return prepared.groupBy("user_email").transformWithStateInPandas(OrderedAdmission(limit, width), _DECIDED, "append", "eventTime")


def _unpack(decided: DataFrame, schema: StructType) -> DataFrame:
    return decided.select("request_id", "limited", F.from_json("payload", schema, _JSON).alias("p")).select(
        "request_id", "limited", "p.*"
    )


def _deduped_requests(spark: SparkSession, source: str, delay: str, max_files: int | None) -> DataFrame:
    stream = read_stream(spark, source, REQUESTS, max_files)
    return stream.withWatermark("request_ts", delay).dropDuplicatesWithinWatermark(["request_id"])


_ADMISSION_PAYLOAD = StructType(
    [StructField("user_email", StringType()), StructField("request_ts", TimestampType())]
)
ADMISSIONS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("user_email", StringType()),
        StructField("request_ts", TimestampType()),
        StructField("admitted", BooleanType()),
    ]
)


def run_admission(
    spark: SparkSession,
    source: str,
    grants: DataFrame,
    state_dir: str,
    limit: int = 3,
    delay: str = DEFAULT_DELAY,
    max_files: int | None = None,
    finish: bool = False,
    all_requests: DataFrame | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Admit what has arrived at ``source``; return every admission decided so far.

    ``state_dir`` holds the checkpoint (per-user state) and the decisions;
    running again resumes. With ``finish`` the requests still held are decided
    from ``all_requests`` (every request so far) as if input had ended. That may be
    repeated as more requests arrive.
    With a ``trigger`` such as ``{"processingTime": "1 minute"}`` the stream
    keeps running and its StreamingQuery is returned instead.
    """
    requests = _deduped_requests(spark, source, delay, max_files)
    eligible = policy.eligible_for_admission(policy.join_grants(requests, grants))
    decided = admit_stream(eligible, ["user_email", "request_ts"], None, limit)
    log = f"{state_dir}/admissions"

    def write(batch: DataFrame, batch_id: int) -> None:
        out = _unpack(batch, _ADMISSION_PAYLOAD).select(
            "request_id", "user_email", "request_ts", (~F.col("limited")).alias("admitted")
        )
        write_batch(out, log, batch_id)

    query = run_stream(decided.writeStream.foreachBatch(write), spark, f"{state_dir}/checkpoint", trigger)
    if query is not None:
        return query
    done = read_batches(spark, log, ADMISSIONS).drop("batch_id")
    if not finish or all_requests is None:
        return done
    everything = policy.eligible_for_admission(policy.with_grants(all_requests, grants))
    held = _decide_held(done, everything.select("request_id", "user_email", "request_ts"), limit)
    held = held.select("request_id", "user_email", "request_ts", (~F.col("limited")).alias("admitted"))
    return done.unionByName(spark.read.schema(ADMISSIONS).parquet(write_batch(held, f"{state_dir}/{PROVISIONAL}", 0)))


def _decide_held(done: DataFrame, candidates: DataFrame, limit: int, uses_quota: str | None = None) -> DataFrame:
    """The candidates that the stream has not decided, with ``limited``.

    ``done`` has the stream's decisions (request_id, user_email, request_ts, admitted). Its admissions
    from the hour before a user's first undecided request seed the limit.
    """
    remaining = candidates.join(done.select("request_id"), "request_id", "left_anti")
    first = remaining.groupBy("user_email").agg(F.min("request_ts").alias("__first"))
    quota = F.lit(True) if uses_quota is None else F.col(uses_quota)
    seed = (
        done.where(F.col("admitted"))
        .join(first, "user_email")
        .where(F.col("request_ts") >= F.col("__first") - F.expr("INTERVAL 1 HOUR"))
        .select("request_id", "user_email", "request_ts", F.lit(True).alias("__quota"), F.lit(True).alias("__forced"))
    )
    rest = remaining.select("request_id", "user_email", "request_ts", quota.alias("__quota"), F.lit(False).alias("__forced"))
    decided = policy.admit_in_order(seed.unionByName(rest), "__quota", limit, forced="__forced")
    return decided.where(~F.col("__forced")).drop("__forced", "__quota")


def stream_action_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly action limit applied to the request stream, replayed over the whole table."""
    return run_admission(
        spark,
        stream_source(data_dir, "action_requests"),
        table(spark, data_dir, "action_grants"),
        run_dir(spark, "stream_action_admission"),
        finish=True,
        all_requests=table(spark, data_dir, "action_requests"),
    )


_DECISION_PAYLOAD = StructType(
    [
        StructField("user_email", StringType()),
        StructField("instance_id", LongType()),
        StructField("status", StringType()),
        StructField("request_ts", TimestampType()),
        StructField("project_id", StringType()),
        StructField("resource_id", StringType()),
        StructField("action", StringType()),
        StructField("estimated_savings", DoubleType()),
        StructField("issued_at", TimestampType()),
        StructField("grant_action", StringType()),
        StructField("pre_status", StringType()),
    ]
)

DECISIONS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("user_email", StringType()),
        StructField("instance_id", LongType()),
        StructField("status", StringType()),
        StructField("request_ts", TimestampType()),
    ]
)

_DECISION_COLUMNS = ["request_id", "user_email", "instance_id", "status", "request_ts", "project_id",
                     "resource_id", "action", "estimated_savings", "issued_at", "grant_action"]


def _audit_rows(decided: DataFrame) -> DataFrame:
    """Audit rows of decided requests with a known grant; approvals await their outcome."""
    status = F.when(F.col("status") == "approved", F.lit("pending")).otherwise(F.col("status"))
    return decided.where(F.col("grant_action").isNotNull()).select(
        "request_id", F.col("request_ts").alias("timestamp"), "project_id", "resource_id", "action", "estimated_savings",
        status.alias("result_status"), "user_email", F.col("issued_at").alias("token_issued_at"),
    )


def run_decisions(
    spark: SparkSession,
    source: str,
    grants: DataFrame,
    inventory: DataFrame,
    state_dir: str,
    audit_table: str,
    dry_run: bool = True,
    limit: int = 3,
    delay: str = DEFAULT_DELAY,
    max_files: int | None = None,
    finish: bool = False,
    all_requests: DataFrame | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Decide what has arrived at ``source``; return every decision so far.

    Token checks, lookup and protection decide a request as soon as it
    arrives. Requests that pass them wait for the ordered rate limit (only when
    not a dry run). Each batch writes its decisions and appends their audit
    rows; both writes are idempotent, so a replayed batch changes nothing.
    With ``finish`` the requests still held are decided as if input had ended, as in
    :func:`run_admission`. The audit keeps the first decision on each request.
    """
    requests = _deduped_requests(spark, source, delay, max_files)
    staged = policy.stage_decisions(policy.validation_status(policy.join_grants(requests, grants)), inventory)
    with_status = F.col("decision").alias("status")
    if dry_run:
        decided = staged.withColumn("decision", policy.final_status(F.lit(False), True)).select(
            *[with_status if c == "status" else c for c in _DECISION_COLUMNS]
        )
    else:
        immediate = staged.where(F.col("pre_status").isNotNull()).withColumn("decision", F.col("pre_status"))
        immediate = immediate.select(*[with_status if c == "status" else c for c in _DECISION_COLUMNS])
        candidates = staged.where(F.col("pre_status").isNull()).withColumn(
            "__uses_quota", F.col("status") != "TERMINATED"
        )
        held = _unpack(admit_stream(candidates, list(_DECISION_PAYLOAD.fieldNames()), "__uses_quota", limit),
                       _DECISION_PAYLOAD)
        held = held.withColumn("decision", policy.final_status(F.col("limited"), False))
        decided = immediate.unionByName(held.select(*[with_status if c == "status" else c for c in _DECISION_COLUMNS]))
    log = f"{state_dir}/decisions"

    def write(batch: DataFrame, batch_id: int) -> None:
        written = spark.read.parquet(write_batch(batch, log, batch_id))
        append_audit(_audit_rows(written), audit_table)

    query = run_stream(decided.writeStream.foreachBatch(write), spark, f"{state_dir}/checkpoint", trigger)
    if query is not None:
        return query
    done, result = read_batches(spark, log, DECISIONS), DECISIONS.fieldNames()[:4]
    if not finish or all_requests is None:
        return done.select(*result)
    staged = policy.stage_decisions(policy.validation_status(policy.with_grants(all_requests, grants)), inventory)
    remaining = staged.join(done.select("request_id"), "request_id", "left_anti").withColumn("limited", F.lit(False))
    if not dry_run:
        approved = done.withColumn("admitted", F.col("status") == "approved")
        undecided = remaining.where(F.col("pre_status").isNull())
        undecided = undecided.select("request_id", "user_email", "request_ts", (F.col("status") != "TERMINATED").alias("uses_quota"))
        limited = _decide_held(approved, undecided, limit, "uses_quota").select("request_id", "limited")
        remaining = remaining.drop("limited").join(limited, "request_id", "left")
    held = remaining.withColumn("decision", policy.final_status(F.col("limited"), dry_run)).select(
        *[with_status if c == "status" else c for c in _DECISION_COLUMNS]
    )
    provisional = spark.read.parquet(write_batch(held, f"{state_dir}/{PROVISIONAL}", 0))
    append_audit(_audit_rows(provisional), audit_table)
    return done.select(*result).unionByName(provisional.select(*result))


def stream_request_decisions(spark: SparkSession, data_dir: str, dry_run: bool = True) -> DataFrame:
    """Requests decided as they arrive, replayed over the whole table, with audit rows appended."""
    state_dir = run_dir(spark, "stream_request_decisions")
    audit_table = f"{state_dir}/audit"
    table(spark, data_dir, "action_audit").write.parquet(audit_table)
    return run_decisions(
        spark,
        stream_source(data_dir, "action_requests"),
        table(spark, data_dir, "action_grants"),
        table(spark, data_dir, "vm_inventory"),
        state_dir,
        audit_table,
        dry_run=dry_run,
        finish=True,
        all_requests=table(spark, data_dir, "action_requests"),
    )
