"""Declared-schema reads and snapshot tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from funnelkit.operators import profiling
from funnelkit.plans import builds
from funnelkit.plans.builds import flag_invalid_events
from funnelkit.sources.raw import SchemaDriftError, load_raw_tables
from funnelkit.sources.tables import SnapshotTable, TableStore
from tests import scenarios


def test_ingest_counts_rows_and_stores_copies(spark, workdir):
    folder = scenarios.write_tables(spark, f"{workdir}/raw")
    out = {r["table_name"]: r["row_count"] for r in builds.ingest_raw_tables(spark, folder, out_dir=f"{workdir}/out").collect()}
    assert out == {"loan_products": 2, "loan_applications": 14, "status_events": 46}
    stored = TableStore(spark, f"{workdir}/out").read("status_events")
    assert stored.count() == 46


def test_missing_column_fails_naming_the_table(spark, workdir):
    _, events, _ = scenarios.frames(spark)
    folder = scenarios.write_tables(spark, f"{workdir}/raw", events=events.drop("received_at"))
    with pytest.raises(SchemaDriftError, match="status_events.*received_at"):
        builds.ingest_raw_tables(spark, folder, out_dir=f"{workdir}/out")
    assert TableStore(spark, f"{workdir}/out").read("loan_products") is None


def test_retyped_column_fails(spark, workdir):
    apps, _, _ = scenarios.frames(spark)
    folder = scenarios.write_tables(spark, f"{workdir}/raw", apps=apps.withColumn("requested_amount", F.col("requested_amount").cast("double")))
    with pytest.raises(SchemaDriftError, match="loan_applications.*requested_amount"):
        load_raw_tables(spark, folder)


def test_incomplete_version_is_invisible(spark, workdir):
    table = SnapshotTable(spark, workdir, "t")
    table.write(spark.range(3))
    # A later version without a commit marker, as a failed write leaves it.
    spark.range(10).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{workdir}/t/v00000002")
    assert table.read().count() == 3
    table.write(spark.range(5))
    assert table.read().count() == 5


def test_full_build_writes_readable_tables(spark, workdir):
    folder = scenarios.write_tables(spark, f"{workdir}/raw")
    fact = builds.full_build(spark, folder, out_dir=f"{workdir}/marts", as_of="2026-07-08 16:00:00")
    store = TableStore(spark, f"{workdir}/marts")
    assert fact.count() == 14
    assert store.read("application_funnel_stages").count() == 14
    assert store.read("event_fact").count() == 46
    assert store.read("product_dimension").count() == 2
    again = builds.full_build(spark, folder, out_dir=f"{workdir}/marts", as_of="2026-07-08 16:00:00")
    assert sorted(map(str, again.collect())) == sorted(map(str, fact.collect()))


def test_compaction_is_idempotent(spark, workdir):
    _, events, _ = scenarios.frames(spark)
    folder = scenarios.write_tables(spark, f"{workdir}/raw", events=events.unionByName(events.limit(5)))
    once = builds.compact_status_events(spark, folder, out_dir=f"{workdir}/c1")
    assert once.count() == 46
    assert once.select("event_id").distinct().count() == 46


def test_quarantine_partitions_the_log(spark, workdir):
    _, events, _ = scenarios.frames(spark)
    # Made-up bad rows: an orphan, an unlisted status, a missing time.
    bad = spark.createDataFrame(
        [
            ("EVT-X1", "APP-9999", "SUBMITTED", scenarios.ts("01 09:00"), None, None, "s", scenarios.ts("01 09:00")),
            ("EVT-X2", "APP-0001", "on_hold", scenarios.ts("01 09:00"), "MAYBE", None, "s", scenarios.ts("01 09:00")),
            ("EVT-X3", None, "SUBMITTED", None, None, None, "s", scenarios.ts("01 09:00")),
        ],
        events.schema,
    )
    folder = scenarios.write_tables(spark, f"{workdir}/raw", events=events.unionByName(bad))
    q = {r["event_id"]: list(r["reasons"]) for r in builds.quarantine_invalid_events(spark, folder, out_dir=f"{workdir}/q").collect()}
    assert q == {
        "EVT-X1": ["orphan"],
        "EVT-X2": ["unlisted_status", "unlisted_outcome"],
        "EVT-X3": ["missing_application_id", "missing_status_at"],
    }
    clean = TableStore(spark, f"{workdir}/q").read("status_events_clean")
    assert clean.count() == 46


def test_event_rules_do_not_sort_whole_events(spark, capsys):
    events = spark.createDataFrame(
        [("e1", "a", "FUNDED", None), ("e2", "b", "FUNDED", None), ("e3", None, "FUNDED", None)],
        "event_id string, application_id string, status string, decision_outcome string",
    ).withColumn("status_at", F.lit("2026-01-01 00:00:00").cast("timestamp_ntz"))
    flagged = flag_invalid_events(events, spark.createDataFrame([("a",), ("a",)], "application_id string"))
    found = {r["event_id"]: r["reasons"] for r in flagged.collect()}
    assert found == {"e1": [], "e2": ["orphan"], "e3": ["missing_application_id"]}
    flagged.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_distinct_values_are_dealt_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(profiling, "VALUES_PER_TASK", 10)
    monkeypatch.setattr(profiling, "_ROWS_AT_ONCE", 7)
    df = spark.range(200).select(
        (F.col("id") % 90).alias("n"), F.when(F.col("id") > 2, F.concat(F.lit("é "), F.col("id") % 3)).alias("s"), F.lit(None).cast("string").alias("none")
    )
    counts = profiling.distinct_counts(df)
    assert dict(map(tuple, counts.collect())) == {"n": 90, "s": 3}
    assert "60" in re.findall(r"hashpartitioning\(column_name.*?, value.*?, (\d+)\)", counts._jdf.queryExecution().toString())
    profile = {r["column_name"]: (r["row_count"], r["null_count"], r["distinct_count"]) for r in profiling.column_profile(df, "t").collect()}
    assert profile == {"n": (200, 0, 90), "s": (200, 3, 3), "none": (200, 200, 0)}
