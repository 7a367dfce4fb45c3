"""Erased applicants leave every stored file."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from funnelkit.plans import builds, erasure
from funnelkit.plans.inputs import AS_OF, Inputs
from funnelkit.sources.tables import TableStore, rows_of
from tests.test_stored_changes import rows

APPLICANTS = ["CUST-0000000001", "CUST-0000000002"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_no_stored_file_holds_an_erased_row(spark, data_root, workdir, scale):
    data_dir = f"{data_root}/{scale}"
    report = {r["table_name"]: r for r in erasure.erase_applicants(spark, data_dir, out_dir=workdir).collect()}
    assert set(report) == {"loan_applications", "status_events", "funnel_stages", "application_fact", "event_fact"}
    assert all(r["rows_before"] == r["rows_erased"] + r["rows_left"] for r in report.values())
    inp = Inputs(spark, data_dir)
    gone = [r[0] for r in inp.raw_apps.where(F.col("applicant_id").isin(APPLICANTS)).select("application_id").distinct().collect()]
    assert gone and report["loan_applications"]["rows_erased"] >= len(gone)
    files = spark.read.option("recursiveFileLookup", True).option("mergeSchema", True).parquet(workdir)
    assert files.where(F.col("application_id").isin(gone)).count() == 0
    # Marts built from what is left are the marts that are left.
    left = ~F.coalesce(F.col("application_id").isin(gone), F.lit(False))
    store, other = TableStore(spark, workdir), TableStore(spark, f"{workdir}-rebuilt")
    builds.write_marts(other, inp.apps.where(left), inp.events.where(left), inp.products, AS_OF)
    for table in ("application_fact", "application_funnel_stages", "event_fact"):
        assert rows(store.read(table)) == rows(other.read(table))
    again, outdated = erasure.erase_from_store(store, [*APPLICANTS, "CUST-unknown"])
    assert not outdated and all(n[1] == 0 for n in again.values())


def test_erased_ids_are_found_once(spark, data_root, workdir, monkeypatch):
    store, used = TableStore(spark, workdir), []
    for name in ("loan_applications", "status_events"):
        store.write(name, Inputs(spark, f"{data_root}/sf0.001").table(name))

    def seen(df, keys, *args):
        used.append((keys, keys.storageLevel.useMemory))
        return rows_of(df, keys, *args)

    monkeypatch.setattr(erasure, "rows_of", seen)
    erasure.erase_from_store(store, APPLICANTS)
    assert len(used) == 4 and all(cached for _, cached in used)
    assert not used[0][0].storageLevel.useMemory


def test_versions_of_earlier_runs_are_named(spark, data_root, workdir):
    inp = Inputs(spark, f"{data_root}/sf0.001")
    TableStore(spark, workdir).write("loan_applications", inp.raw_apps)
    _, outdated = erasure.erase_from_store(TableStore(spark, workdir), APPLICANTS)
    assert outdated == [f"{workdir}/loan_applications/v00000001"]
