"""Stored tables with changes over them, and the refresh of all marts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from funnelkit.functions import as_of_literal
from funnelkit.operators.eventlog import funnel_stages
from funnelkit.operators.marts import event_fact
from funnelkit.plans import builds
from funnelkit.plans.inputs import AS_OF, Inputs
from funnelkit.sources import tables
from funnelkit.sources.tables import SnapshotTable, TableStore
from tests.compare import diff_rows, rows_of_spark


def rows(df):
    return sorted(map(str, map(tuple, df.collect())))


def frame(spark, pairs):
    return spark.createDataFrame(pairs, "k string, v int")


def test_changes_replace_whole_keys(spark, workdir):
    table = SnapshotTable(spark, workdir, "t")
    table.write(frame(spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)]))
    table.change("k", frame(spark, [("a", 0), (None, 0), ("new", 0)]), lambda keys: frame(spark, [("a", 5), ("new", 6)]))
    assert rows(table.read()) == rows(frame(spark, [("a", 5), ("b", 3), ("new", 6)]))
    table.change("k", frame(spark, [("a", 0), ("b", 0)]), lambda keys: frame(spark, [("b", 7), ("b", 8)]))
    assert rows(SnapshotTable(spark, workdir, "t").read()) == rows(frame(spark, [("new", 6), ("b", 7), ("b", 8)]))


def test_many_changes_become_a_complete_version(spark, workdir, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGES", 2)
    monkeypatch.setattr(tables, "MAX_CHANGED_SHARE", 1e9)
    table = SnapshotTable(spark, workdir, "t")
    table.write(frame(spark, [("a", 0), ("b", 0)]))
    for n in range(1, 4):
        table.change("k", frame(spark, [("a", 0)]), lambda keys: frame(spark, [("a", n)]))
        assert rows(table.read()) == rows(frame(spark, [("a", n), ("b", 0)]))
    assert [name[0] for name in table.current()] == ["v"]
    other = SnapshotTable(spark, workdir, "t")
    assert len(other.remove_outdated()) == 4  # made by another run, so they stay
    assert table.remove_outdated() == [] and len(table.folders()) == 1


def test_failed_change_leaves_the_table(spark, workdir):
    table = SnapshotTable(spark, workdir, "t")
    table.write(frame(spark, [("a", 1)]))
    with pytest.raises(Exception, match="made up"):
        table.change("k", frame(spark, [("a", 0)]), lambda keys: keys.select("k", F.raise_error(F.lit("made up")).cast("int").alias("v")))
    assert rows(table.read()) == rows(frame(spark, [("a", 1)]))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refresh_brings_all_marts_up_to_date(spark, data_root, workdir, scale):
    data_dir = f"{data_root}/{scale}"
    report = {r["mart"]: r for r in builds.refresh_all_marts(spark, data_dir, out_dir=workdir).collect()}
    inp, store = Inputs(spark, data_dir), TableStore(spark, workdir)
    expected = builds.incremental_refresh(spark, data_dir)
    assert diff_rows(rows_of_spark(store.read("application_fact")), rows_of_spark(expected)) is None
    assert rows(store.read("application_funnel_stages")) == rows(builds.refreshed_funnel_stages(spark, data_dir))
    events = rows(event_fact(inp.events, inp.apps))
    assert rows(store.read("event_fact")) == events
    assert rows(store.read("product_dimension")) == rows(inp.products)
    assert report["event_fact"]["stored_rows"] == len(events) > report["event_fact"]["previous_rows"]
    active = inp.events.where("application_id is not null")
    previous = funnel_stages(inp.events_received_before(builds.PREVIOUS_RECEIVED_BEFORE))
    mark = previous.agg(F.max("current_status_at")).first()[0]
    ids = active.where(F.col("status_at") >= as_of_literal(mark) - F.expr("interval 3 days")).select("application_id").distinct()
    assert report["funnel_stages"]["refreshed_applications"] == ids.count()
    # A second run on the same input changes nothing.
    before = {name: rows(store.read(name)) for name, _ in builds.REFRESHED_MARTS.values()}
    again = builds.refresh_all_marts(spark, data_dir, out_dir=workdir).collect()
    assert all(r["previous_rows"] == r["stored_rows"] for r in again)
    assert before == {name: rows(store.read(name)) for name, _ in builds.REFRESHED_MARTS.values()}


def test_event_fact_follows_late_events_and_corrected_records(spark, data_root, workdir, monkeypatch):
    inp, store = Inputs(spark, f"{data_root}/sf0.001"), TableStore(spark, workdir)
    builds.write_event_fact(store, inp.events_received_before("2026-06-01 00:00:00"), inp.apps)
    corrected = inp.apps.withColumn("channel", F.when(F.col("application_id") == "APP-000000000007", "fax").otherwise(F.col("channel")))
    builds.refresh_event_fact(store, inp.events, corrected)
    assert rows(store.read("event_fact")) == rows(event_fact(inp.events, corrected))
    # One more event rewrites its application, and that of the last arrival before it.
    few = inp.events.limit(1).withColumns(
        {
            "event_id": F.lit("EVT-X"),
            "application_id": F.lit("APP-000000000009"),
            "received_at": F.lit("2027-01-01 00:00:00").cast("timestamp_ntz"),
        }
    )
    monkeypatch.setattr(tables, "MAX_CHANGED_SHARE", 1e9)
    builds.refresh_event_fact(store, inp.events.unionByName(few), corrected)
    newest = store.table("event_fact").current()[-1]
    assert newest.startswith("c")
    assert 0 < spark.read.parquet(f"{workdir}/event_fact/{newest}/rows").count() < store.read("event_fact").count() / 4
    builds.refresh_event_fact(store, inp.events.unionByName(few), corrected)
    assert rows(store.read("event_fact")) == rows(event_fact(inp.events.unionByName(few), corrected))


def test_event_fact_changed_in_most_rows_is_written_once(spark, data_root, workdir):
    inp, store = Inputs(spark, f"{data_root}/sf0.001"), TableStore(spark, workdir)
    builds.write_event_fact(store, inp.events_received_before(builds.PREVIOUS_RECEIVED_BEFORE), inp.apps)
    builds.refresh_event_fact(store, inp.events, inp.apps)
    assert [name[0] for name in store.table("event_fact").folders()] == ["v", "v"]
    assert rows(store.read("event_fact")) == rows(event_fact(inp.events, inp.apps))


def test_only_corrected_records_are_compared_anew(spark, workdir):
    day = "timestamp_ntz'2026-01-0%d 00:00:00'"
    sources = [
        f"select concat('E', id) event_id, if(id = 9, null, concat('A', id)) application_id, 'SUBMITTED' status, {day % 1} status_at, "
        f"'' decision_outcome, '' decline_reason_code, 'x' event_source, {day % 2} + make_dt_interval(0, 0, int(id)) received_at from range(10)",
        "select concat('A', id) application_id, 'card' product_type, if(id = 2, null, 'web') channel from range(9)",
    ]
    events, apps = map(spark.sql, sources)
    store = TableStore(spark, workdir)
    builds.write_event_fact(store, events, apps)
    builds.refresh_event_fact(store, events, apps)
    assert [name[0] for name in store.table(builds.EVENT_FACT_RECORDS).folders()] == ["v"]
    corrected = apps.withColumn("channel", F.coalesce("channel", F.lit("branch"))).where("application_id != 'A3'")
    builds.refresh_event_fact(store, events, corrected)
    assert rows(store.read("event_fact")) == rows(event_fact(events, corrected))
    assert rows(store.read(builds.EVENT_FACT_RECORDS)) == rows(builds._record_digests(corrected))
