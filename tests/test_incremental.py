"""Incremental refresh: the cutoff rule, idempotence, first runs, agreement with
a rebuild for in-window appends, and restart after a stop between writes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from funnelkit.operators.eventlog import funnel_stages
from funnelkit.operators.incremental import recently_active, refresh_funnel
from funnelkit.operators.marts import application_fact
from funnelkit.operators.staging import stage_applications, stage_events, stage_products
from funnelkit.plans.builds import FACT_TABLE, FUNNEL_TABLE, refresh_tables, write_marts
from funnelkit.schemas import STATUS_EVENTS
from funnelkit.sources.tables import TableStore
from funnelkit.sources.upsert import sync_columns
from funnelkit.schemas import APPLICATION_FACT
from tests import scenarios

AS_OF = "2025-04-01 12:00:00"
LOOKBACK = dt.timedelta(days=3)


@pytest.fixture(scope="module")
def staged(spark):
    a, e, p = scenarios.frames(spark)
    return stage_applications(a), stage_events(e), stage_products(p)


def extra_events(spark, rows):
    """Made-up additional events: (event_id, application_id, status, 'dd hh:mm')."""
    out = [
        (eid, app, status, scenarios.ts(when), "APPROVED" if status == "DECISIONED" else None, None, scenarios.SRC, scenarios.ts(when))
        for eid, app, status, when in rows
    ]
    return stage_events(spark.createDataFrame(out, STATUS_EVENTS))


def rows(df, key="application_id"):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: str(r))


def test_late_event_at_cutoff_is_picked_up_and_before_is_missed(spark, staged):
    _, events, _ = staged
    target = funnel_stages(events)  # mark 27 10:10, cutoff 24 10:10
    late = extra_events(
        spark,
        [("EVT-90001", "APP-0002", "WITHDRAWN", "24 10:10"), ("EVT-90002", "APP-0004", "FUNDED", "24 10:09")],
    )
    keys = {r[0] for r in recently_active(events.unionByName(late), target, LOOKBACK).collect()}
    assert "APP-0002" in keys and "APP-0004" not in keys
    refreshed = {r["application_id"]: r for r in refresh_funnel(events.unionByName(late), target, LOOKBACK).collect()}
    assert refreshed["APP-0002"]["withdrawn_at"] == scenarios.ts("24 10:10")
    assert refreshed["APP-0004"]["funded_at"] is None


def test_refreshing_twice_changes_nothing(spark, staged):
    _, events, _ = staged
    once = refresh_funnel(events, funnel_stages(events.where(F.col("status_at") < F.lit("2025-03-20").cast("timestamp_ntz"))), LOOKBACK)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = refresh_funnel(events, once, LOOKBACK)
    assert rows(once) == rows(twice)


def test_empty_or_missing_target_is_a_first_run(spark, staged):
    _, events, _ = staged
    full = funnel_stages(events)
    assert rows(refresh_funnel(events, None, LOOKBACK)) == rows(full)
    assert rows(refresh_funnel(events, full.where(F.lit(False)), LOOKBACK)) == rows(full)


def test_in_window_appends_equal_a_rebuild(spark, staged, workdir):
    apps, events, products = staged
    new = extra_events(
        spark,
        [("EVT-90010", "APP-0011", "DECISIONED", "26 10:00"), ("EVT-90011", "APP-0010", "UNDERWRITING", "27 12:00")],
    )
    store = TableStore(spark, workdir)
    write_marts(store, apps, events, products, AS_OF, with_event_fact=False)
    refreshed = refresh_tables(store, apps, events.unionByName(new), products, AS_OF, LOOKBACK)
    rebuilt = application_fact(apps, funnel_stages(events.unionByName(new)), products, AS_OF)
    assert rows(refreshed) == rows(rebuilt)


def test_rerun_after_stop_between_writes(spark, staged, workdir):
    apps, events, products = staged
    old = events.where(F.col("status_at") < F.lit("2025-03-21").cast("timestamp_ntz"))
    clean, stopped = TableStore(spark, f"{workdir}/a"), TableStore(spark, f"{workdir}/b")
    for s in (clean, stopped):
        write_marts(s, apps, old, products, AS_OF, with_event_fact=False)
    expected = refresh_tables(clean, apps, events, products, AS_OF, LOOKBACK)
    # The stopped run wrote the refreshed funnel but never the fact.
    stopped.write(FUNNEL_TABLE, refresh_funnel(events, stopped.read(FUNNEL_TABLE), LOOKBACK))
    resumed = refresh_tables(stopped, apps, events, products, AS_OF, LOOKBACK)
    assert rows(resumed) == rows(expected)
    assert rows(stopped.read(FUNNEL_TABLE)) == rows(clean.read(FUNNEL_TABLE))


def test_sync_columns_adds_nulls_and_drops_removed(spark, staged):
    apps, events, products = staged
    fact = application_fact(apps, funnel_stages(events), products, AS_OF)
    drifted = fact.drop("hours_submitted_to_funded").withColumn("legacy_segment", F.lit("x"))
    synced = sync_columns(drifted, APPLICATION_FACT)
    assert synced.schema == APPLICATION_FACT or [f.name for f in synced.schema] == list(APPLICATION_FACT.names)
    assert synced.where(F.col("hours_submitted_to_funded").isNotNull()).count() == 0
    assert "legacy_segment" not in synced.columns


def test_fact_refresh_keeps_untouched_rows_and_stale_flags(spark, staged, workdir):
    apps, events, products = staged
    store = TableStore(spark, workdir)
    write_marts(store, apps, events, products, "2025-03-01 00:00:00", with_event_fact=False)
    before = {r["application_id"]: r for r in store.read(FACT_TABLE).collect()}
    after = {r["application_id"]: r for r in refresh_tables(store, apps, events, products, AS_OF, LOOKBACK).collect()}
    # Only the keys active near the mark are rebuilt with the new as-of.
    assert after["APP-0012"]["is_stale"] == before["APP-0012"]["is_stale"]
    assert after["APP-0011"]["is_stale"] is False


@pytest.mark.parametrize("empty", [False, True])
def test_first_refresh_equals_a_full_build(spark, staged, workdir, empty):
    apps, events, products = staged
    silent = apps.limit(1).withColumn("application_id", F.lit("APP-9999"))  # an application without events
    apps = apps.unionByName(silent)
    store = TableStore(spark, workdir)
    if empty:
        write_marts(store, apps.limit(0), events.limit(0), products, AS_OF, with_event_fact=False)
    refreshed = refresh_tables(store, apps, events, products, AS_OF, LOOKBACK)
    assert rows(refreshed) == rows(application_fact(apps, funnel_stages(events), products, AS_OF))
    assert refreshed.where("application_id = 'APP-9999'").count() == 1
