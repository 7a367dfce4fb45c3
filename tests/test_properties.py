"""Properties of the reductions: the fused funnel equals pivot(collapse) joined
with the latest event, input order does not matter, CSV sources read typed."""

from __future__ import annotations

from pyspark.sql import functions as F

from funnelkit.operators.eventlog import (
    collapse_status_events,
    funnel_stages,
    latest_event,
    pivot_stages,
    sequence_events,
)
from funnelkit.plans.inputs import Inputs
from funnelkit.schemas import STATUS_EVENTS
from funnelkit.sources import load_csv, publish_view
from funnelkit.spec import FUNNEL_COLUMNS


def rows(df):
    return sorted(str(tuple(r)) for r in df.collect())


def test_fused_funnel_equals_pivot_of_collapse_with_latest(spark, data_root):
    events = Inputs(spark, f"{data_root}/odd").events
    fused = funnel_stages(events)
    staged = pivot_stages(collapse_status_events(events)).join(latest_event(events), "application_id")
    assert rows(fused) == rows(staged.select(*FUNNEL_COLUMNS))


def test_funnel_ignores_input_order(spark, data_root):
    events = Inputs(spark, f"{data_root}/odd").events
    shuffled = events.repartition(7).orderBy(F.rand(11))
    assert rows(funnel_stages(events)) == rows(funnel_stages(shuffled))


def test_sequence_numbers_cover_each_application(spark, data_root):
    events = Inputs(spark, f"{data_root}/sf0.001").events
    seq = sequence_events(events, hot_rows=100)
    check = seq.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("event_sequence_number").alias("hi"), F.count_distinct("event_sequence_number").alias("d")
    )
    assert check.where((F.col("n") != F.col("hi")) | (F.col("n") != F.col("d"))).count() == 0


def test_csv_source_reads_typed_and_publishes(spark, workdir):
    path = f"{workdir}/events.csv"
    with open(path, "w") as f:
        # Made-up rows; an empty field is NULL.
        f.write("event_id,application_id,status,status_at,decision_outcome,decline_reason_code,event_source,received_at\n")
        f.write("EVT-1,APP-1,SUBMITTED,2026-06-01 09:00:00,,,web,2026-06-01 09:00:01\n")
        f.write("EVT-2,APP-1,DECISIONED,2026-06-02T10:00:00,DECLINED,FRAUD_FLAG,web,2026-06-02 10:00:05\n")
    df = load_csv(spark, path, STATUS_EVENTS)
    view = publish_view(df, "raw_status_events")
    got = spark.sql("select event_id, decision_outcome, status_at from raw_status_events order by event_id").collect()
    assert [r["event_id"] for r in got] == ["EVT-1", "EVT-2"]
    assert got[0]["decision_outcome"] is None
    assert str(got[1]["status_at"]) == "2026-06-02 10:00:00"
    assert view.schema == STATUS_EVENTS


def test_scale_conf_sizes_partitions():
    from funnelkit.session import scale_conf

    small = scale_conf(10 * 1024**2, cores=8)
    big = scale_conf(100 * 1024**4, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "8"
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_command_line_runs_a_job(spark, data_root, workdir, capsys):
    from funnelkit.__main__ import available, main

    assert {"full_build", "report_funnel_conversion", "quality_check_report"} <= set(available())
    assert main(["report_funnel_conversion", f"{data_root}/sf0.001"]) == 0
    assert "pct_overall_conversion" in capsys.readouterr().out
    out = f"{workdir}/result"
    assert main(["unlisted_channels", f"{data_root}/sf0.001", "--write", out]) == 0
    assert spark.read.parquet(out).columns == ["channel", "n_records"]
