"""Laws between reports, and the refresh-drift and stale-restatement jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from funnelkit.operators import reports
from funnelkit.plans import jobs
from funnelkit.plans.inputs import Inputs
from funnelkit.schemas import STATUS_EVENTS
from tests import scenarios


@pytest.fixture(scope="module")
def fact(spark, data_root):
    return Inputs(spark, f"{data_root}/sf0.01").fact()


def test_funding_curve_is_monotone(fact):
    for r in reports.time_to_fund_curve(fact).collect():
        assert r["funded_1d"] <= r["funded_7d"] <= r["funded_14d"] <= r["funded_30d"] <= r["funded_ever"] <= r["applications"]


def test_segment_counts_sum_to_overall(fact):
    overall = reports.funnel_conversion(fact).collect()[0]
    seg = reports.conversion_by_product_channel(fact).agg(
        *[F.sum(c).alias(c) for c in ("submitted", "reached_underwriting", "reached_decision", "funded")]
    ).collect()[0]
    for c in ("submitted", "reached_underwriting", "reached_decision", "funded"):
        assert seg[c] == overall[c]


def test_open_inventory_balances(fact):
    rows = reports.open_inventory_by_day(fact, "2026-01-01", "2026-07-14").orderBy("day").collect()
    assert len(rows) == 195
    assert all(r["open_applications"] >= 0 for r in rows)


def test_drift_and_restated_flags(spark, workdir):
    apps, events, products = scenarios.frames(spark)
    # A made-up late event: status time inside the old window, arriving long after.
    late = spark.createDataFrame(
        [("EVT-99999", "APP-0005", "FUNDED", scenarios.ts("23 10:00"), None, None, "core_banking", scenarios.ts("30 12:00"))],
        STATUS_EVENTS,
    )
    # All rows land before the job's default cut.
    folder = scenarios.write_tables(spark, f"{workdir}/raw", events=events.unionByName(late))
    drift = {
        r["application_id"]: r
        for r in jobs.refresh_drift_applications(spark, folder, out_dir=f"{workdir}/d").collect()
    }
    # With everything received before the cut, the refresh equals a rebuild.
    assert drift == {} or all(r["in_refreshed"] and r["in_rebuild"] for r in drift.values())
    stored = Inputs(spark, folder).fact("2025-04-01 12:00:00")
    restated = reports.restate_stale_flags(stored, "2025-05-01 00:00:00")
    got = {r["application_id"]: (r["stored_is_stale"], r["is_stale"]) for r in restated.collect()}
    assert got["APP-0010"] == (False, True)
    assert set(got) <= {scenarios.app_id(n) for n in scenarios.CASES}


def test_drift_matches_brute_force_diff(spark, data_root, workdir):
    from funnelkit.plans.builds import FUNNEL_TABLE
    from funnelkit.sources.tables import TableStore
    from funnelkit.spec import FUNNEL_COLUMNS

    d = f"{data_root}/sf0.01"
    got = {r["application_id"]: r for r in jobs.refresh_drift_applications(spark, d, out_dir=f"{workdir}/x").collect()}
    refreshed = {r["application_id"]: r for r in TableStore(spark, f"{workdir}/x").read(FUNNEL_TABLE).collect()}
    rebuilt = {r["application_id"]: r for r in Inputs(spark, d).funnel().collect()}
    want = {}
    for k in set(refreshed) | set(rebuilt):
        a, b = refreshed.get(k), rebuilt.get(k)
        if a is None or b is None:
            want[k] = list(FUNNEL_COLUMNS[1:])
        else:
            diff = [c for c in FUNNEL_COLUMNS[1:] if a[c] != b[c]]
            if diff:
                want[k] = diff
    assert {k: list(v["differing_columns"]) for k, v in got.items()} == want
    assert len(want) > 0


def test_repeat_rate_same_when_frequent_applicants_are_split(fact):
    plain = sorted(map(tuple, reports.applicant_repeat_rate(fact).fillna("").collect()))
    split = sorted(map(tuple, reports.applicant_repeat_rate(fact, hot_rows=5).fillna("").collect()))
    assert plain == split
