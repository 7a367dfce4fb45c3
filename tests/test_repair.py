"""Repair of stored marts, and the metrics and paths built from small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from funnelkit.operators.eventlog import funnel_stages
from funnelkit.operators.marts import application_fact
from funnelkit.operators.reports import dashboard_metrics
from funnelkit.plans import jobs, repair
from funnelkit.plans.inputs import Inputs
from funnelkit.sources.tables import TableStore
from tests.test_periods import at
from tests.test_stored_changes import rows


def frame(spark, pairs):
    return spark.createDataFrame(pairs, "application_id string, v int")


def test_rows_are_compared_as_often_as_they_occur(spark):
    stored = frame(spark, [("same", None), ("twice", 1), ("twice", 1), ("gone", 1), ("null", None), (None, 1)])
    rebuilt = frame(spark, [("same", None), ("twice", 1), ("new", 1), ("null", 0), (None, 1)])
    found = dict(map(tuple, repair.compare_by_application(stored, rebuilt).collect()))
    assert found == {"same": "kept", "twice": "replaced", "gone": "removed", "new": "added", "null": "replaced", None: "kept"}


def test_comparison_shuffles_ids_and_sums_only(spark, capsys):
    schema = "application_id string, a string, b string"
    stored = spark.createDataFrame([("moved", "x", None), ("same", None, "x")], schema)
    rebuilt = spark.createDataFrame([("moved", None, "x"), ("same", None, "x")], schema)
    compared = repair.compare_by_application(stored, rebuilt)
    compared.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert dict(map(tuple, compared.collect())) == {"moved": "replaced", "same": "kept"}


def test_repair_gives_the_rebuilt_marts_and_can_be_repeated(spark, data_root, workdir, monkeypatch):
    data_dir = f"{data_root}/odd"
    inp, store = Inputs(spark, data_dir), TableStore(spark, workdir)
    funnel = funnel_stages(inp.events)
    fact = application_fact(inp.apps, funnel, inp.products, repair.REPAIR_AS_OF)
    # Stop the first run after the funnel.
    whole = repair.repair_table

    def stopping(store, name, rebuilt):
        if name == "application_fact":
            raise RuntimeError("stopped")
        return whole(store, name, rebuilt)

    monkeypatch.setattr(repair, "repair_table", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        repair.repair_stored_marts(spark, data_dir, out_dir=workdir)
    assert rows(store.read("application_funnel_stages")) == rows(funnel)
    assert store.read("application_fact").count() > 0
    monkeypatch.undo()
    for run in range(2):
        report = {(r["mart"], r["action"]): r["applications"] for r in repair.repair_stored_marts(spark, data_dir, out_dir=workdir).collect()}
        assert len(report) == 8
        assert rows(store.read("application_funnel_stages")) == rows(funnel)
        assert rows(store.read("application_fact")) == rows(fact)
        for mart, table in repair.REPAIRED_MARTS.items():
            ids = store.read(table).agg(F.count_distinct("application_id")).first()[0]
            changed = sum(n for (m, action), n in report.items() if m == mart and action != "kept")
            assert report[mart, "kept"] + report[mart, "added"] + report[mart, "replaced"] == ids
            assert (changed > 0) == (run == 0 and mart == "application_fact")


def test_metrics_come_from_the_stored_fact_alone(spark, data_root, workdir):
    first = jobs.publish_dashboard_metrics(spark, f"{data_root}/sf0.001", out_dir=workdir)
    # The folder of raw tables does not exist, so reading one would fail.
    again = jobs.publish_dashboard_metrics(spark, f"{workdir}/none", out_dir=f"{workdir}/other", marts_dir=workdir)
    assert rows(first) == rows(again)
    empty = dashboard_metrics(Inputs(spark, "", workdir).fact().limit(0))
    assert {(r["report"], r["value"]) for r in empty.collect()} == {("funnel_conversion", 0.0), ("funnel_conversion", None)}
