"""Hand-derived results on the 14-application scenario set."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from funnelkit.operators import checks, reports
from funnelkit.operators.eventlog import collapse_status_events, funnel_stages, latest_event
from funnelkit.operators.incremental import recently_active
from funnelkit.operators.marts import application_fact, event_fact
from funnelkit.operators.staging import stage_applications, stage_events, stage_products
from funnelkit.plans import jobs
from tests import scenarios

AS_OF = "2025-04-01 12:00:00"


@pytest.fixture(scope="module")
def staged(spark):
    a, e, p = scenarios.frames(spark)
    return stage_applications(a), stage_events(e), stage_products(p)


@pytest.fixture(scope="module")
def fact(staged):
    apps, events, products = staged
    return application_fact(apps, funnel_stages(events), products, AS_OF)


def by_id(df):
    return {r["application_id"]: r for r in df.collect()}


def test_row_counts(staged, fact):
    apps, events, products = staged
    assert collapse_status_events(events).count() == 44
    assert funnel_stages(events).count() == 14
    assert fact.count() == 14
    assert event_fact(events, apps).count() == 46
    assert products.count() == 2


def test_flags_and_furthest_stage(fact):
    rows = by_id(fact)
    assert sum(r["is_funded"] for r in rows.values()) == 5
    assert sum(bool(r["is_declined"]) for r in rows.values()) == 3
    assert sum(r["is_withdrawn"] for r in rows.values()) == 2
    assert sum(r["is_expired"] for r in rows.values()) == 1
    assert sum(r["is_terminal"] for r in rows.values()) == 11
    assert [k for k, r in rows.items() if r["was_redecisioned"]] == ["APP-0003"]
    assert all(rows[scenarios.app_id(n)]["is_declined"] is None for n in (5, 6, 10, 11))
    stages = {}
    for r in rows.values():
        stages[r["furthest_stage_reached"]] = stages.get(r["furthest_stage_reached"], 0) + 1
    assert stages == {"FUNDED": 5, "DECISIONED": 5, "UNDERWRITING": 2, "SUBMITTED": 2}


def test_hours_count_clock_boundaries(fact):
    rows = by_id(fact)
    cols = [
        "hours_submitted_to_underwriting",
        "hours_underwriting_to_decision",
        "hours_decision_to_funded",
        "hours_submitted_to_funded",
    ]
    expected = {
        1: (3, 53, 17, 73),
        2: (21, 6, None, None),
        3: (0, 25, 9, 127),
        5: (None, None, None, None),
        7: (4, 45, 28, 77),
        8: (4, 23, -2, 25),
    }
    for n, want in expected.items():
        assert tuple(rows[scenarios.app_id(n)][c] for c in cols) == want, n


def test_current_status_funded_before_decision(staged):
    _, events, _ = staged
    latest = by_id(latest_event(events))
    assert latest["APP-0008"]["current_status"] == "DECISIONED"
    assert latest["APP-0003"]["current_status"] == "FUNDED"


def test_appeal_clears_reason(fact):
    row = by_id(fact)["APP-0003"]
    assert row["final_decision_outcome"] == "APPROVED"
    assert row["final_decline_reason_code"] is None
    assert row["decision_count"] == 2


def test_funnel_conversion(fact):
    r = reports.funnel_conversion(fact).collect()[0]
    assert tuple(r) == (14, 12, 85.7, 10, 83.3, 5, 50.0, 35.7)


def test_cycle_time_by_channel(fact):
    rows = [tuple(r) for r in reports.cycle_time_by_channel(fact).collect()]
    assert rows == [
        ("mobile", 1, 127.0, 127.0, 25.0),
        ("web", 2, 75.0, 75.0, 49.0),
        ("branch", 1, 49.0, 49.0, 25.0),
        ("partner", 1, 25.0, 25.0, 23.0),
    ]


def test_decline_reasons(fact):
    rows = [tuple(r) for r in reports.decline_reasons(fact).collect()]
    assert rows == [("DTI_TOO_HIGH", 2, 66.7), ("FRAUD_FLAG", 1, 33.3)]


def test_in_flight_queue_and_staleness(fact):
    rows = reports.in_flight_queue(fact).collect()
    assert [r["application_id"] for r in rows] == ["APP-0012", "APP-0011", "APP-0010"]
    assert [r["is_stale"] for r in rows] == [True, False, False]


def test_timeline(staged):
    apps, events, _ = staged
    rows = reports.application_timeline(event_fact(events, apps), "APP-0003").collect()
    assert [r["event_sequence_number"] for r in rows] == [1, 2, 3, 4, 5]
    assert [r["status"] for r in rows] == ["SUBMITTED", "UNDERWRITING", "DECISIONED", "DECISIONED", "FUNDED"]


def test_recently_active_keys(staged):
    _, events, _ = staged
    target = funnel_stages(events)
    keys = sorted(r[0] for r in recently_active(events, target, dt.timedelta(days=3)).collect())
    assert keys == ["APP-0010", "APP-0011"]


def test_stage_order_and_created_gap(staged, fact):
    apps, events, _ = staged
    order = [tuple(r) for r in checks.check_stage_order(fact).collect()]
    assert order == [("APP-0008", "hours_decision_to_funded", -2)]
    gaps = checks.check_created_matches_submitted(apps, collapse_status_events(events)).collect()
    assert [(r["application_id"], r["gap_minutes"]) for r in gaps] == [("APP-0013", 95)]


def test_volume_anomaly_quiet(fact):
    assert checks.check_volume_anomaly(fact, "submitted_at").count() == 0


@pytest.mark.parametrize("stored", [False, True])
def test_check_report_two_warnings(spark, workdir, stored):
    from funnelkit.plans import builds

    folder = scenarios.write_tables(spark, f"{workdir}/raw")
    marts = None
    if stored:
        marts = f"{workdir}/marts"
        builds.full_build(spark, folder, out_dir=marts, as_of=AS_OF)
    report = jobs.quality_check_report(spark, folder, as_of=AS_OF, marts_dir=marts).collect()
    assert len(report) == 50
    status = {}
    for r in report:
        status[r["status"]] = status.get(r["status"], 0) + 1
    assert status == {"pass": 48, "warn": 2}
    warned = sorted(r["check_name"] for r in report if r["status"] == "warn")
    assert warned == ["created_at_matches_first_submitted_event", "non_negative_hours_decision_to_funded"]


def test_empty_fact_gives_zero_counts_and_null_rates(fact):
    r = reports.funnel_conversion(fact.where(F.lit(False))).collect()[0]
    assert tuple(r) == (0, 0, None, 0, None, 0, None, None)
