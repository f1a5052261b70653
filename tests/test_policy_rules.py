"""Remediation policy on hand-built grants, requests and inventory.

Users, projects and instances below are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings as hsettings, strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import GRANTS, INVENTORY, REQUESTS, STEP_RESULTS, frame
from spendlens.operators import policy
from spendlens.plans import remediation
from spendlens.settings import Settings

T0 = datetime(2026, 2, 1, 9, 0)


def grant(gid, action="stop", resource="vm1", project="p1", user="u@example.com", savings=10.0, issued=T0):
    return (gid, project, resource, "instance", action, savings, user, issued, issued + timedelta(hours=4))


def request(rid, gid, action="stop", at=T0 + timedelta(minutes=5)):
    return (rid, at, gid, action, None, at)


def vm(iid, name="vm1", zone="us-central1-a", project="p1", status="RUNNING", labels=None, disks=None):
    return (iid, project, zone, name, status, "n1", labels, disks or [], T0, T0)


def decide(spark, grants, requests, inventory, dry_run=False):
    out = policy.decide_actions(
        frame(spark, REQUESTS, requests), frame(spark, GRANTS, grants), frame(spark, INVENTORY, inventory), dry_run
    )
    return {r.request_id: r for r in out.collect()}


def test_token_checks(spark):
    grants = [grant("g1"), grant("g2", action="ignore")]
    requests = [
        request(1, "g1", at=T0 + timedelta(hours=4)),
        request(2, "g2", action="stop"),
        request(3, "g1", action="STOP"),
        request(4, None),
        request(5, "g2", action="ignore"),
        request(6, "g1"),
        request(6, "g1"),
    ]
    out = decide(spark, grants, requests, [vm(1)])
    assert {k: v.decision for k, v in out.items()} == {
        1: "expired", 2: "invalid_token", 3: "invalid_action", 4: "invalid_token", 5: "dismissed", 6: "approved",
    }


def test_resource_ids_resolve_zone_and_name(spark):
    grants = [
        grant("a", resource="vm1"),
        grant("b", resource="zones/z9/instances/vm2"),
        grant("c", resource="projects/p1/zones/z9/instances/vm3"),
    ]
    resolved = policy.parse_resource(policy.join_grants(frame(spark, REQUESTS, [request(1, "a"), request(2, "b"), request(3, "c")]),
                                                        frame(spark, GRANTS, grants)))
    got = {r.request_id: (r.zone, r.instance_name) for r in resolved.collect()}
    assert got == {1: ("us-central1-a", "vm1"), 2: ("z9", "vm2"), 3: ("z9", "vm3")}


@pytest.mark.parametrize(
    "labels, reason",
    [
        ({"Critical": "x"}, "Resource has blocklisted label: critical"),
        ({"tier": "PROD"}, "Resource has blocklisted label value: prod"),
        ({"env": "preprod"}, None),
        ({}, None),
        (None, None),
        ({"environment": "Prod"}, "Resource has blocklisted label value: prod"),
        ({"env": " prod"}, None),
        ({"production": "no", "x": "critical"}, "Resource has blocklisted label: production"),
    ],
)
def test_protection_reasons(spark, labels, reason):
    out = policy.flag_protected(frame(spark, INVENTORY, [vm(1, labels=labels)])).collect()[0]
    assert out.reason == reason and out.is_protected is (reason is not None)


def test_environment_fallback_with_custom_tags(spark):
    inv = frame(spark, INVENTORY, [vm(1, labels={"environment": "Prod"}), vm(2, labels={"env": "dev", "environment": "prod"})])
    out = {r.instance_id: r.reason for r in policy.flag_protected(inv, tags=("critical",)).collect()}
    assert out == {1: "Resource is marked as production environment", 2: None}


def _minutes(spark, minutes, dry_run=False, user="u@example.com"):
    grants = [grant(f"g{m}", user=user) for m in minutes]
    requests = [request(i, f"g{m}", at=T0 + timedelta(minutes=m)) for i, m in enumerate(minutes)]
    out = decide(spark, grants, requests, [vm(1)], dry_run)
    return [out[i].decision for i in range(len(minutes))]


def test_rate_limit_in_time_order(spark):
    got = _minutes(spark, [0, 10, 20, 30, 60, 61, 70])
    ok = [s == "approved" for s in got]
    assert ok == [True, True, True, False, True, False, True]


def test_dry_run_limits_nothing(spark):
    assert set(_minutes(spark, [0, 10, 20, 30, 60, 61, 70], dry_run=True)) == {"dry_run"}


def test_rate_limit_comes_before_already_stopped(spark):
    grants = [grant(f"g{i}", resource=f"vm{i}") for i in range(4)]
    requests = [request(i, f"g{i}", at=T0 + timedelta(minutes=i)) for i in range(4)]
    inventory = [vm(i, name=f"vm{i}") for i in range(3)] + [vm(3, name="vm3", status="TERMINATED")]
    out = decide(spark, grants, requests, inventory)
    assert out[3].decision == "rate_limited"


def test_high_cost_is_flagged_from_one_hundred(spark):
    grants = [grant("a", savings=99.99), grant("b", savings=100.0)]
    granted = policy.with_grants(frame(spark, REQUESTS, [request(1, "a"), request(2, "b")]), frame(spark, GRANTS, grants))
    out = {r.request_id: r for r in policy.flag_high_cost(granted).collect()}
    assert out[1].needs_confirmation is False and out[1].confirmation_reason is None
    assert out[2].needs_confirmation is True
    assert out[2].confirmation_reason == "High-cost action: $100.00/month requires confirmation"


def test_snapshot_steps_only_for_passing_requests(spark):
    grants = [grant("a", "snapshot", "vm1"), grant("b", "snapshot", "vm2"), grant("c", "snapshot", "vm3")]
    inventory = [
        vm(1, "vm1", disks=["projects/p1/zones/z/disks/boot", "projects/p1/zones/z/disks/data"]),
        vm(2, "vm2", disks=[]),
        vm(3, "vm3", labels={"env": "production"}, disks=["projects/p1/zones/z/disks/x"]),
    ]
    requests = [request(1, "a", "snapshot"), request(2, "b", "snapshot"), request(3, "c", "snapshot")]
    decided = policy.decide_actions(frame(spark, REQUESTS, requests), frame(spark, GRANTS, grants),
                                    frame(spark, INVENTORY, inventory), dry_run=False)
    steps = policy.plan_snapshots(decided, "snap").orderBy("request_id", "step_no").collect()
    assert [(s.request_id, s.step_no, s.disk_name) for s in steps] == [(1, 1, "boot"), (1, 2, "data")]
    assert steps[0].snapshot_name == "snap-boot-20260201-090500"


def test_first_failed_disk_fails_the_request(spark):
    approved = spark.createDataFrame([(1,), (2,), (3,)], "request_id bigint")
    steps = frame(spark, STEP_RESULTS, [
        (1, 1, "snapshot", "d1", True, "ok", T0),
        (1, 2, "snapshot", "d2", False, "quota", T0),
        (1, 2, "snapshot", "d2", False, "quota", T0),
        (2, 1, "snapshot", "d1", True, "ok", T0),
        (2, 2, "stop", "vm2", True, "ok", T0),
    ])
    out = {r.request_id: r for r in policy.action_outcomes(approved, steps).collect()}
    assert (out[1].result_status, out[1].failed_target, out[1].steps_reported) == ("failed", "d2", 2)
    assert (out[2].result_status, out[2].failed_target) == ("success", None)
    assert out[3].result_status is None and out[3].steps_reported == 0


def _brute_force(times, limit=3, width=60):
    admitted, out = [], []
    for t in sorted(times):
        recent = [a for a in admitted if t - width < a <= t]
        ok = len(recent) < limit
        out.append(ok)
        if ok:
            admitted.append(t)
    return out


@hsettings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=600), min_size=1, max_size=25, unique=True))
def test_admission_matches_a_plain_replay(spark, minutes):
    """Any request times: the ordered pass equals a one-user replay, and no hour holds more than three."""
    rows = [(i, "u@example.com", T0 + timedelta(minutes=m)) for i, m in enumerate(sorted(minutes))]
    df = spark.createDataFrame(rows, "request_id bigint, user_email string, request_ts timestamp")
    got = {r.request_id: not r.limited for r in policy.admit_in_order(df).collect()}
    assert [got[i] for i in range(len(rows))] == _brute_force(sorted(minutes))


def _brute_force_rows(rows, limit=3, width=60):
    """rows: (request_id, minute, uses_quota, forced), replayed one by one in time, then id, order."""
    admitted, out = [], {}
    for rid, t, uses, forced in sorted(rows, key=lambda r: (r[1], r[0])):
        refused = not forced and sum(1 for a in admitted if t - width < a <= t) >= limit
        out[rid] = refused
        if not refused and (uses or forced):
            admitted.append(t)
    return out


# Bursts of requests (several in a few minutes) separated by idle stretches,
# so both the limit and the free-hour cuts are exercised.
bursty_minutes = st.lists(
    st.tuples(st.integers(min_value=0, max_value=900), st.integers(min_value=0, max_value=6)),
    min_size=1, max_size=12,
).map(lambda bursts: [start + step * off for start, n in bursts for step, off in [(1, k) for k in range(n + 1)]])


@hsettings(max_examples=20, deadline=None)
@given(bursty_minutes, st.randoms(use_true_random=False))
def test_admission_with_quota_and_forced_rows_matches_a_plain_replay(spark, minutes, rnd):
    """Mixed rows (some use no quota, some were admitted before, equal times): split pass equals one replay."""
    rows = [(i, m, rnd.random() < 0.8, rnd.random() < 0.1) for i, m in enumerate(minutes)]
    df = spark.createDataFrame(
        [(i, "u@example.com", T0 + timedelta(minutes=m), q, f) for i, m, q, f in rows],
        "request_id bigint, user_email string, request_ts timestamp, uses boolean, forced boolean",
    )
    want = _brute_force_rows(rows)
    for hours, rounds in ((24, 4), (2, 4), (1, 1)):
        got = policy.admit_in_order(df, "uses", forced="forced", chunk_hours=hours, max_rounds=rounds).collect()
        assert {r.request_id: r.limited for r in got} == want


def test_free_hours_split_a_busy_user(spark):
    """A burst, two hours with one request each, then another burst, with no gap of an hour:
    the second free hour ends a segment and seeds the next."""
    minutes = [0, 1, 2, 3, 4, 50, 100, 150, 185, 186, 187, 188]
    rows = [(i, "u@example.com", T0 + timedelta(minutes=m)) for i, m in enumerate(minutes)]
    slim = spark.createDataFrame(rows, "request_id bigint, __user string, request_ts timestamp").select(
        "request_id", "__user", F.unix_micros("request_ts").alias("__t"),
        F.lit(True).alias("__quota"), F.lit(False).alias("__forced"),
    )
    segments = policy._segments(slim, 3_600_000_000, 3)
    own = {r["request_id"]: r["__segment"] for r in segments.where(~F.col("__seed")).collect()}
    seeds = {(r["request_id"], r["__segment"]) for r in segments.where("__seed").collect()}
    assert len({own[i] for i in range(8)}) == 1 and len({own[i] for i in range(8, 12)}) == 1
    assert own[8] != own[0]
    assert seeds == {(7, own[8])}
    df = spark.createDataFrame(rows, "request_id bigint, user_email string, request_ts timestamp")
    got = {r.request_id: r.limited for r in policy.admit_in_order(df).collect()}
    assert got == _brute_force_rows([(i, m, True, False) for i, m in enumerate(minutes)])


@pytest.mark.parametrize("every, hours, rounds", [(7, 1, 4), (13, 1, 2), (17, 3, 1), (11, 2, 30)])
def test_a_limit_that_never_stops_binding_splits_into_chunks(spark, every, hours, rounds):
    """Requests every few minutes for two days: no free hour, so only chunks split the
    user. Whether the chunks settle within the rounds or the rest runs as one ordered
    pass, the admissions equal one ordered pass over everything."""
    minutes = list(range(0, 48 * 60, every))
    rows = [(i, "u@example.com", T0 + timedelta(minutes=m)) for i, m in enumerate(minutes)]
    df = spark.createDataFrame(rows, "request_id bigint, user_email string, request_ts timestamp")
    out = policy.admit_in_order(df, chunk_hours=hours, max_rounds=rounds).collect()
    assert len(out) == len(rows)
    assert {r.request_id: r.limited for r in out} == _brute_force_rows([(i, m, True, False) for i, m in enumerate(minutes)])


def test_recent_action_counts_use_the_half_open_hour(spark):
    from builders import AUDIT

    audit = frame(spark, AUDIT, [
        (T0, "p1", "vm1", "stop", 1.0, "success", "u@example.com", T0),
        (T0, "p1", "vm1", "stop", 1.0, "success", "u@example.com", T0),
        (T0 + timedelta(minutes=30), "p1", "vm1", "snapshot_and_stop", 1.0, "success", "u@example.com", T0),
        (T0 + timedelta(minutes=40), "p1", "vm1", "stop", 1.0, "failed", "u@example.com", T0),
        (T0 + timedelta(minutes=45), "p1", "vm1", "stop", 1.0, "success", None, T0),
    ])
    pending = spark.createDataFrame(
        [(1, "u@example.com", T0 + timedelta(hours=1)), (2, "u@example.com", T0 + timedelta(minutes=30)),
         (3, "other@example.com", T0)],
        "request_id bigint, user_email string, request_ts timestamp",
    )
    out = {r.request_id: r.recent_count for r in policy.recent_action_counts(pending, audit).collect()}
    assert out == {1: 1, 2: 2, 3: 0}


def test_a_name_listed_twice_resolves_to_one_instance(spark):
    later = vm(2, status="TERMINATED")
    later = later[:8] + (T0, T0 + timedelta(hours=1))
    out = decide(spark, [grant("g1")], [request(1, "g1")], [vm(1), later])
    assert len(out) == 1
    assert (out[1].instance_id, out[1].decision) == (2, "already_stopped")


def test_no_user_exceeds_the_limit_in_any_hour(spark, medium):
    """Over real requests (one user sends a large share): at most three admissions in any (t - 1 h, t]."""
    from spendlens.plans import remediation

    admitted = remediation.action_admission(spark, medium).where("admitted").select(
        "user_email", F.unix_micros("request_ts").alias("t")
    )
    w = Window.partitionBy("user_email").orderBy("t").rangeBetween(-3_599_999_999, 0)
    worst = admitted.select(F.max(F.count(F.lit(1)).over(w)).over(Window.partitionBy()).alias("m")).first()
    assert worst is None or worst.m <= 3
    requests = policy.distinct_requests(spark.read.schema(REQUESTS).parquet(f"{medium}/action_requests.parquet"))
    live = (
        remediation.action_request_decisions(spark, medium, dry_run=False)
        .join(requests.select("request_id", "request_ts"), "request_id")
        .where(F.col("status") == "approved")
        .select("user_email", F.unix_micros("request_ts").alias("t"))
    )
    worst_live = live.select(F.max(F.count(F.lit(1)).over(w)).over(Window.partitionBy()).alias("m")).first()
    assert worst_live is None or worst_live.m <= 3


def test_settings_change_decisions(spark, medium):
    """Each policy setting has its effect, and the impact report lists exactly the requests it changes."""
    now = {r["request_id"]: r["status"] for r in remediation.action_request_decisions(spark, medium, dry_run=False).collect()}
    for proposed, settings in (
        ({"tags": "etl, Batch"}, Settings(protected_tags=("etl", "batch"))),
        ({"max_actions": 1}, Settings(actions_per_hour=1)),
        ({"default_zone": "nowhere"}, Settings(default_zone="nowhere")),
    ):
        then = {r["request_id"]: r["status"] for r in remediation.action_request_decisions(spark, medium, False, settings).collect()}
        current = {"tags": "production,prod,critical", "max_actions": 3, "confirmation_threshold": 100.0}
        impact = remediation.policy_change_impact(spark, medium, **{**current, **proposed}).collect()
        assert {r["request_id"]: (r["status_before"], r["status_after"]) for r in impact} == {i: (now[i], then[i]) for i in now if now[i] != then[i]}
        assert impact
    assert remediation.policy_change_impact(spark, medium, " Critical,PROD, production", 3, 100.0).count() == 0
    flags = remediation.policy_change_impact(spark, medium, "production,prod,critical", 3, 50.0).collect()
    assert flags and all(r["needs_confirmation_after"] and not r["needs_confirmation_before"] for r in flags)


def test_a_request_without_an_action_is_invalid(spark):
    requests = frame(spark, REQUESTS, [(1, T0, None, None, None, T0)])
    assert policy.validate_requests(requests, frame(spark, GRANTS, [])).first()["validation"] == "invalid_action"
