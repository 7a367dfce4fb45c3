"""Erasing applicants from stored raw copies and marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.plans.builds import EVENT_FACT_RECORDS, EVENT_FACT_TABLE, FUNNEL_TABLE, store_raw_tables, write_marts
from funnelkit.plans.inputs import AS_OF, FACT_TABLE, Inputs
from funnelkit.sources.tables import TableStore, new_run_root, rows_of

# Tables that hold application ids, by their name in the report. The application records
# come last: they say which applications to erase, so a stopped run can be repeated.
ERASED_TABLES = {
    "status_events": "status_events",
    "funnel_stages": FUNNEL_TABLE,
    "application_fact": FACT_TABLE,
    "event_fact": EVENT_FACT_TABLE,
    EVENT_FACT_RECORDS: EVENT_FACT_RECORDS,
    "loan_applications": "loan_applications",
}


def erase_from_store(store: TableStore, applicants: Sequence[str]) -> tuple[dict[str, tuple[int, int, int]], list[str]]:
    """Remove every row of the applications that have a record of one of ``applicants``.

    Returns, per table, the rows before, erased and left, and the folders of older versions
    that earlier runs made. These may still hold erased rows and are left for their owner to
    remove; older versions of this run are gone. A table without such rows is not written."""
    records = store.read("loan_applications")
    # Cached ids have a known size, so Spark broadcasts a few of them and no table is shuffled.
    erased = records.where(F.col("applicant_id").isin(list(applicants))).select("application_id").distinct().persist()
    counts, outdated = {}, []
    try:
        erased.count()
        for name, table in ERASED_TABLES.items():
            stored = store.read(table)
            if stored is None:
                continue
            before, gone = stored.count(), rows_of(stored, erased, "application_id").count()
            if gone:
                store.write(table, rows_of(stored, erased, "application_id", "left_anti"))
            outdated += store.table(table).remove_outdated()
            counts[name] = before, gone, before - gone
    finally:
        erased.unpersist()
    return counts, outdated


def erase_applicants(
    spark: SparkSession,
    data_dir: str,
    applicants: Sequence[str] = ("CUST-0000000001", "CUST-0000000002"),
    out_dir: str | None = None,
    as_of: str = AS_OF,
) -> DataFrame:
    """Store typed copies of the raw tables and the marts built from them, erase
    ``applicants`` from all of them, and return the rows before, erased and left per table."""
    store = TableStore(spark, out_dir or new_run_root(spark, "erasure"))
    store_raw_tables(store, data_dir)
    inp = Inputs(spark, data_dir)
    write_marts(store, inp.apps, inp.events, inp.products, as_of)
    counts, _ = erase_from_store(store, applicants)
    rows = [(name, *n) for name, n in counts.items() if name != EVENT_FACT_RECORDS]
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_erased long, rows_left long")
