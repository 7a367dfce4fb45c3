"""Repair of stored marts that incremental refreshes left behind the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators.eventlog import funnel_stages
from funnelkit.operators.marts import application_fact
from funnelkit.plans.builds import FUNNEL_TABLE, incremental_refresh
from funnelkit.plans.inputs import FACT_TABLE, Inputs
from funnelkit.sources.tables import TableStore, new_run_root, remove_run_root, rows_of
from funnelkit.sources.upsert import sync_columns

REPAIR_AS_OF = "2026-08-01 00:00:00"
ACTIONS = ("added", "removed", "replaced", "kept")

# Names of the marts in the report of a repair.
REPAIRED_MARTS = {"funnel_stages": FUNNEL_TABLE, "application_fact": FACT_TABLE}


def compare_by_application(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """One row per application_id (NULL is one) with what turns its stored rows into the
    rebuilt ones: "added", "removed", "replaced" or "kept".

    Rows are equal if all columns are, NULL to NULL, and count as often as they occur. A row
    goes into one aggregation as a 64-bit hash, added on one side and taken off on the other,
    so only ids and sums are shuffled. Among 10^9 differing applications, the odds that one
    passes for kept are below one in 10^9."""
    columns = rebuilt.columns
    # The hash skips NULLs, so it also gets which columns are NULL.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    row = F.xxhash64(nulls, *columns).cast("decimal(20,0)")
    was = stored.select("application_id", F.lit(1).alias("was"), F.lit(0).alias("now"), row.alias("row"))
    now = rebuilt.select("application_id", F.lit(0).alias("was"), F.lit(1).alias("now"), (-row).alias("row"))
    per_application = was.unionByName(now).groupBy("application_id").agg(
        F.sum("was").alias("was"), F.sum("now").alias("now"), (F.sum("row") != 0).alias("differs")
    )
    action = F.when(F.col("was") == 0, "added").when(F.col("now") == 0, "removed").when(F.col("differs"), "replaced")
    return per_application.select("application_id", action.otherwise("kept").alias("action"))


def repair_table(store: TableStore, name: str, rebuilt: DataFrame) -> DataFrame:
    """Make the stored table ``name`` equal to ``rebuilt`` and return what was done, as
    ``compare_by_application`` gives it.

    Only the rows of differing applications are written. A table that is missing, or that
    was stored with other columns, is written as a whole."""
    table = store.table(name)
    stored = table.read()
    known = sync_columns(stored, rebuilt.schema) if stored is not None else rebuilt.limit(0)
    actions = store.write(f"{name}_repair", compare_by_application(known, rebuilt))
    differing = actions.where("action != 'kept'")
    if stored is None or stored.dtypes != rebuilt.dtypes:
        table.write(rebuilt)
    elif not differing.isEmpty():
        table.change("application_id", differing, lambda keys: rows_of(rebuilt, keys, "application_id"))
    return actions


def repair_stored_marts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: str = REPAIR_AS_OF
) -> DataFrame:
    """Bring the stored funnel stages and application fact to what a full rebuild gives, and
    count the applications per mart and action.

    A refresh reads only recently active applications, so it misses late events of old
    ones, edited records and rows that have become stale. Marts already stored in
    ``out_dir`` are repaired; without them an incremental refresh stores them first. The
    rebuilt marts are kept aside until both tables have changed. Each change is visible
    once it is complete, so a stopped run leaves both readable, and the next one repairs
    what is left."""
    inp = Inputs(spark, data_dir)
    store = TableStore(spark, out_dir or new_run_root(spark, "repair"))
    if not all(store.table(table).exists() for table in REPAIRED_MARTS.values()):
        incremental_refresh(spark, data_dir, out_dir=store.root)
    aside = TableStore(spark, new_run_root(spark, "rebuilt"))
    try:
        funnel = aside.write(FUNNEL_TABLE, funnel_stages(inp.events))
        fact = aside.write(FACT_TABLE, application_fact(inp.apps, funnel, inp.products, as_of))
        done = {FUNNEL_TABLE: repair_table(store, FUNNEL_TABLE, funnel), FACT_TABLE: repair_table(store, FACT_TABLE, fact)}
    finally:
        remove_run_root(spark, aside.root)
    counts = [
        done[table].groupBy("action").agg(F.count("application_id").alias("applications")).withColumn("mart", F.lit(mart))
        for mart, table in REPAIRED_MARTS.items()
    ]
    pairs = spark.createDataFrame([(mart, action) for mart in REPAIRED_MARTS for action in ACTIONS], "mart string, action string")
    found = pairs.join(counts[0].unionByName(counts[1]), ["mart", "action"], "left")
    return found.select("mart", "action", F.coalesce("applications", F.lit(0)).cast("long").alias("applications"))
