"""Edge semantics: clock-boundary durations, latest-row NULLs, three-valued
flags, padded codes, ties, and a failing input for each check."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from funnelkit.functions import hour_boundaries, minute_boundaries
from funnelkit.operators import checks
from funnelkit.operators.eventlog import funnel_stages
from funnelkit.operators.marts import application_fact, event_fact
from funnelkit.operators.staging import stage_applications, stage_events, stage_products
from funnelkit.schemas import LOAN_APPLICATIONS, LOAN_PRODUCTS, STATUS_EVENTS

T = dt.datetime


def ev(spark, rows):
    """Made-up raw events: (event_id, app, status, time, outcome, reason)."""
    full = [(e, a, s, t, o, r, "src", t or T(2026, 6, 1)) for e, a, s, t, o, r in rows]
    return stage_events(spark.createDataFrame(full, STATUS_EVENTS))


def test_boundaries_in_any_session_zone(spark):
    df = spark.createDataFrame(
        [(T(2026, 3, 8, 1, 59), T(2026, 3, 8, 3, 1)), (T(2026, 6, 1, 10, 59), T(2026, 6, 1, 11, 1))], "a timestamp_ntz, b timestamp_ntz"
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [tuple(r) for r in df.select(hour_boundaries("a", "b"), minute_boundaries("a", "b")).collect()]
            assert got == [(2, 62), (1, 2)], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_padded_codes_and_blank_outcome(spark):
    raw = spark.createDataFrame(
        [("E1", "A1", "  decisioned ", T(2026, 6, 1), "   ", " credit_score_low", "s", T(2026, 6, 1))], STATUS_EVENTS
    )
    r = stage_events(raw).collect()[0]
    assert (r["status"], r["decision_outcome"], r["decline_reason_code"]) == ("DECISIONED", None, "CREDIT_SCORE_LOW")
    again = stage_events(stage_events(raw).select(*raw.columns)).collect()[0]
    assert again == r


def test_tie_broken_by_event_id_and_null_times_rank_lowest(spark):
    e = ev(
        spark,
        [
            ("E2", "A1", "SUBMITTED", T(2026, 6, 1, 9), None, None),
            ("E1", "A1", "WITHDRAWN", T(2026, 6, 1, 9), None, None),
            ("E3", "A1", "FUNDED", None, None, None),
        ],
    )
    f = funnel_stages(e).collect()[0]
    assert (f["current_status"], f["current_status_at"]) == ("SUBMITTED", T(2026, 6, 1, 9))
    seq = {r["event_id"]: r["event_sequence_number"] for r in event_fact(e, e.limit(0).select("application_id", F.lit("x").alias("product_type"), F.lit("y").alias("channel"))).collect()}
    assert seq == {"E1": 1, "E2": 2, "E3": 3}


def test_no_decision_gives_null_count_and_flag(spark):
    e = ev(spark, [("E1", "A1", "SUBMITTED", T(2026, 6, 1), None, None), ("E2", "A1", "FUNDED", T(2026, 6, 2), None, None)])
    apps = stage_applications(spark.createDataFrame([("A1", "C1", "p", "web", None, T(2026, 6, 1), None)], LOAN_APPLICATIONS))
    prods = stage_products(spark.createDataFrame([("p", "P", "c", 1, 2, True)], LOAN_PRODUCTS))
    fact = application_fact(apps, funnel_stages(e), prods, "2026-07-01 00:00:00")
    r = fact.collect()[0]
    assert r["decision_count"] is None and r["is_declined"] is None and r["was_redecisioned"] is False
    assert checks.check_funded_not_declined(fact).count() == 0


def test_application_without_events(spark):
    apps = stage_applications(spark.createDataFrame([("A9", "C1", "zzz", "web", None, T(2026, 6, 1), None)], LOAN_APPLICATIONS))
    prods = stage_products(spark.createDataFrame([("p", "P", "c", 1, 2, True)], LOAN_PRODUCTS))
    e = ev(spark, [("E1", "A1", "SUBMITTED", T(2026, 6, 1), None, None)])
    r = application_fact(apps, funnel_stages(e), prods, "2026-07-01 00:00:00").collect()[0]
    assert (r["furthest_stage_reached"], r["is_terminal"], r["is_stale"], r["product_name"]) == ("UNKNOWN", False, None, None)


def test_each_check_reports_its_failure(spark):
    e = ev(
        spark,
        [
            ("E1", "A1", "DECISIONED", T(2026, 6, 1), None, None),
            ("E1", "A1", "DECISIONED", T(2026, 6, 1), None, None),
            ("E2", "A2", "SOMETHING", T(2026, 6, 1), "MAYBE", None),
            ("E3", None, None, None, None, None),
        ],
    )
    assert checks.check_unique(e, "event_id").collect()[0]["n_records"] == 2
    assert [r[0] for r in checks.check_accepted_values(e, "status", ["DECISIONED"]).collect()] == ["SOMETHING"]
    assert checks.check_accepted_values(e, "decision_outcome", ["APPROVED", "DECLINED"]).count() == 1
    assert checks.check_not_null(e, "application_id").count() == 1
    assert checks.check_decision_has_outcome(e).count() == 2
    parent = e.where(F.col("application_id") == "A1")
    assert [r["event_id"] for r in checks.check_relationship(e, "application_id", parent, "application_id").collect()] == ["E2"]


def test_anomaly_uses_observed_rows_not_calendar_days(spark):
    def days(counts, gap_at=None):
        rows = []
        d = dt.date(2026, 1, 1)
        for i, n in enumerate(counts):
            if gap_at is not None and i == gap_at:
                d += dt.timedelta(days=1)
            rows += [(T(d.year, d.month, d.day, 12),)] * n
            d += dt.timedelta(days=1)
        return spark.createDataFrame(rows, "t timestamp_ntz")

    flagged = checks.check_volume_anomaly(days([9, 11, 10, 10, 50]), "t").collect()
    assert [r["row_count"] for r in flagged] == [50]
    assert checks.check_volume_anomaly(days([10, 10, 10, 50]), "t").count() == 0
    assert checks.check_volume_anomaly(days([9, 11, 10, 10, 50], gap_at=4), "t").count() == 1


def test_batched_report_equals_individual_checks(spark, data_root):
    from funnelkit.plans import jobs
    from funnelkit.plans.inputs import Inputs

    d = f"{data_root}/odd"
    inp = Inputs(spark, d)
    report = {r["check_name"]: r["failures"] for r in jobs.quality_check_report(spark, d).collect()}
    tables = {
        "stage_applications": inp.apps,
        "stage_status_events": inp.events,
        "application_fact": inp.fact(),
        "event_fact": inp.event_fact(),
    }
    for chk in checks.declared_checks():
        if chk.relation not in tables:
            continue
        t = tables[chk.relation]
        if chk.unique:
            want = checks.check_unique(t, chk.unique).count()
        elif chk.accepted:
            want = checks.check_accepted_values(t, chk.accepted[0], chk.accepted[1]).count()
        elif chk.violates is not None:
            want = t.where(F.coalesce(chk.violates, F.lit(False))).count()
        else:
            want = chk.violations(dict(tables, product_dimension=inp.products, collapse_status_events=inp.collapsed())).count()
        assert report[chk.name] == want, chk.name
    assert sum(1 for v in report.values() if v) >= 10


def test_creation_gap_tolerance(spark):
    from funnelkit.operators.eventlog import collapse_status_events

    created = T(2026, 6, 1, 9, 0)
    rows = [("A5", T(2026, 6, 1, 9, 5)), ("A6", T(2026, 6, 1, 9, 6)), ("AM6", T(2026, 6, 1, 8, 54))]
    apps = stage_applications(
        spark.createDataFrame([(a, "C", "p", "web", None, created, None) for a, _ in rows], LOAN_APPLICATIONS)
    )
    e = ev(spark, [(f"E{a}", a, "SUBMITTED", t, None, None) for a, t in rows])
    got = {r["application_id"]: r["gap_minutes"] for r in checks.check_created_matches_submitted(apps, collapse_status_events(e)).collect()}
    assert got == {"A6": 6, "AM6": -6}


def test_exit_contradictions_are_reported(spark):
    e = ev(
        spark,
        [
            ("E1", "F1", "DECISIONED", T(2026, 6, 1), "DECLINED", "FRAUD_FLAG"),
            ("E2", "F1", "FUNDED", T(2026, 6, 2), None, None),
            ("E3", "W1", "DECISIONED", T(2026, 6, 1), "DECLINED", None),
            ("E4", "W1", "WITHDRAWN", T(2026, 6, 2), None, None),
            ("E5", "R1", "DECISIONED", T(2026, 6, 1), "DECLINED", "DTI_TOO_HIGH"),
            ("E6", "R1", "DECISIONED", T(2026, 6, 3), "DECLINED", None),
        ],
    )
    apps = stage_applications(
        spark.createDataFrame([(a, "C", "p", "web", None, T(2026, 6, 1), None) for a in ("F1", "W1", "R1")], LOAN_APPLICATIONS)
    )
    prods = stage_products(spark.createDataFrame([("p", "P", "c", 1, 2, True)], LOAN_PRODUCTS))
    fact = application_fact(apps, funnel_stages(e), prods, "2026-07-01 00:00:00")
    assert [r["application_id"] for r in checks.check_funded_not_declined(fact).collect()] == ["F1"]
    assert [r["application_id"] for r in checks.check_exclusive_exits(fact).collect()] == ["W1"]
    # R1's latest decision has no reason, although an earlier one had.
    assert sorted(r["application_id"] for r in checks.check_decline_has_reason(fact).collect()) == ["R1", "W1"]


def test_aging_bucket_boundaries(spark):
    from funnelkit.operators import reports

    now = "2026-07-15 00:00:00"
    # Made-up in-flight rows: latest activity exactly on and just past bucket edges.
    times = [T(2026, 7, 15), T(2026, 7, 14), T(2026, 7, 13, 23, 59), T(2026, 7, 1), T(2026, 6, 30, 23), T(2026, 7, 16), None]
    fact = spark.createDataFrame(
        [(f"A{i}", "UNDERWRITING", t, False, None) for i, t in enumerate(times)],
        "application_id string, current_status string, current_status_at timestamp_ntz, is_terminal boolean, requested_amount decimal(18,3)",
    )
    got = {r["age_bucket"]: r["applications"] for r in reports.in_flight_aging(fact, now).collect()}
    # Lower bounds are inclusive: exactly 1 day old is 1-3d, exactly 14 days 14d+.
    assert got == {"0-1d": 1, "1-3d": 2, "14d+": 2, "future": 1, "no_activity": 1}
