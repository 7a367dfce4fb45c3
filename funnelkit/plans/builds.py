"""Builds that store tables: ingestion, the full build of the marts, the
incremental refresh, log compaction and event quarantine.

Every write is a new version or a change of a stored table (see ``sources.tables``), so
a run that stops part way leaves each table complete and readable. Downstream steps read what was just written instead of recomputing it,
which also cuts the lineage between steps.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions import as_of_literal
from funnelkit.operators.eventlog import funnel_stages
from funnelkit.operators.incremental import (
    funnel_for_keys,
    high_water_mark,
    recently_active,
    refresh_application_fact,
)
from funnelkit.operators.marts import application_fact, event_fact
from funnelkit.plans.inputs import AS_OF, EVENT_FACT_TABLE, FACT_TABLE, Inputs
from funnelkit.sources.csv import import_csv_tables
from funnelkit.sources.raw import load_raw_tables
from funnelkit.schemas import APPLICATION_FACT
from funnelkit.sources.tables import TableStore, new_run_root, rows_of
from funnelkit.spec import DEFAULT_SPEC, FunnelSpec

FUNNEL_TABLE = "application_funnel_stages"
PRODUCT_TABLE = "product_dimension"
# What the stored event fact was built from: a digest of each application's records, and
# when the last event arrived.
EVENT_FACT_RECORDS = "event_fact_records"
EVENT_FACT_ARRIVALS = "event_fact_arrivals"

# Arrival moment that separates the stored previous state from new events in
# the refresh jobs.
PREVIOUS_RECEIVED_BEFORE = "2026-05-01 00:00:00"


def _store(spark: SparkSession, out_dir: str | None, label: str) -> TableStore:
    return TableStore(spark, out_dir or new_run_root(spark, label))


def store_raw_tables(store: TableStore, data_dir: str) -> dict[str, DataFrame]:
    """Store typed copies of the three raw tables. A missing or retyped column in any of
    their files fails before anything is written."""
    return {name: store.write(name, df) for name, df in load_raw_tables(store.spark, data_dir).items()}


def ingest_raw_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store typed copies of the three raw tables and return the row count of each copy."""
    copies = store_raw_tables(_store(spark, out_dir, "ingest"), data_dir)
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in copies.items()]
    return reduce(DataFrame.unionByName, counts)


def write_marts(
    store: TableStore,
    apps: DataFrame,
    events: DataFrame,
    products: DataFrame,
    as_of: str,
    spec: FunnelSpec = DEFAULT_SPEC,
    with_event_fact: bool = True,
) -> DataFrame:
    """Write funnel stages, product dimension and application fact, in that
    order, and (unless ``with_event_fact`` is false) the event fact, and return
    the stored application fact.

    The event fact depends on none of the others, so its job runs concurrently
    with the funnel-to-fact chain; each table still commits on its own, and an
    error in either is raised after both have finished."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        side = None
        if with_event_fact:
            side = pool.submit(write_event_fact, store, events, apps)
        funnel = store.write(FUNNEL_TABLE, funnel_stages(events, spec))
        dim = store.write(PRODUCT_TABLE, products)
        fact = store.write(FACT_TABLE, application_fact(apps, funnel, dim, as_of, spec))
        if side is not None:
            side.result()
    return fact


def full_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: str = AS_OF,
    received_before: str | None = None,
) -> DataFrame:
    """Build all marts from the raw tables and return the stored application
    fact. ``received_before`` rebuilds the state as it was when only the events
    that had landed before that moment were known."""
    inp = Inputs(spark, data_dir)
    events = inp.events if received_before is None else inp.events_received_before(received_before)
    store = _store(spark, out_dir, "full-build")
    return write_marts(store, inp.apps, events, inp.products, as_of)


def build_from_csv(spark: SparkSession, csv_dir: str, out_dir: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Build all marts from CSV extracts of the three raw tables and return the stored
    application fact. Nothing is stored if an extract is malformed."""
    return full_build(spark, import_csv_tables(spark, csv_dir), out_dir=out_dir, as_of=as_of)


def refresh_funnel_table(
    store: TableStore, events: DataFrame, lookback: timedelta = DEFAULT_SPEC.lookback, spec: FunnelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Recompute the stored funnel rows of recently active applications, and return the
    rows written. Without a stored row that has a time, all applications are written."""
    table = store.table(FUNNEL_TABLE)
    stored = table.read()
    if high_water_mark(stored) is None:
        return store.write(FUNNEL_TABLE, funnel_stages(events, spec))
    active = recently_active(events, stored, lookback)
    return table.change("application_id", active, lambda keys: funnel_for_keys(events, keys, spec))


def refresh_fact_table(
    store: TableStore,
    apps: DataFrame,
    events: DataFrame,
    products: DataFrame,
    as_of: str,
    lookback: timedelta = DEFAULT_SPEC.lookback,
    spec: FunnelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Rebuild the stored fact rows of recently active applications from their current
    records and the stored funnel, and return the rows written.

    A fact stored with other columns than today's is written anew as a whole."""
    table, funnel = store.table(FACT_TABLE), store.read(FUNNEL_TABLE)
    stored = table.read()
    as_declared = stored is not None and [(f.name, f.dataType) for f in stored.schema] == [
        (f.name, f.dataType) for f in APPLICATION_FACT
    ]
    if not as_declared or high_water_mark(stored) is None:
        fact = refresh_application_fact(apps, events, funnel, products, stored, as_of, lookback, spec)
        return store.write(FACT_TABLE, fact)

    def rebuilt(keys: DataFrame) -> DataFrame:
        chosen = [rows_of(df, keys, "application_id") for df in (apps, funnel)]
        return application_fact(*chosen, products, as_of, spec)

    return table.change("application_id", recently_active(events, stored, lookback), rebuilt)


def refresh_tables(
    store: TableStore,
    apps: DataFrame,
    events: DataFrame,
    products: DataFrame,
    as_of: str,
    lookback: timedelta = DEFAULT_SPEC.lookback,
    spec: FunnelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """One incremental run over stored funnel and fact tables; returns the stored fact.

    The funnel is refreshed by its own high-water mark and written first; the
    fact then picks its keys by its own (older or equal) mark and reads the
    written funnel. If the run stops between the two writes, a rerun selects
    the same fact keys again, so it ends in the same state. Missing or empty
    tables are a first run."""
    refresh_funnel_table(store, events, lookback, spec)
    refresh_fact_table(store, apps, events, products, as_of, lookback, spec)
    return store.read(FACT_TABLE)


def _digest_of_record() -> Column:
    """A digest of what one application record gives to the event fact."""
    return F.xxhash64(*[F.coalesce(c, F.lit("\0")) for c in ("product_type", "channel")]).cast("decimal(38,0)")


def _record_digests(apps: DataFrame) -> DataFrame:
    """One row per application: a digest of what its records give to the event fact."""
    return apps.where("application_id is not null").groupBy("application_id").agg(F.sum(_digest_of_record()).alias("records"))


def _changed_applications(events: DataFrame, apps: DataFrame, seen: DataFrame, received: datetime) -> DataFrame:
    """The applications with an event that arrived at or after ``received``, or whose records
    differ from the digests in ``seen``: their number of events, and if records differ
    (``corrected``). Only ids and sums are shuffled, in one step."""
    # Rows that arrived at the very moment of the last run may have missed it.
    arrived = F.col("received_at") >= as_of_literal(received)
    none = F.lit(0).cast("decimal(38,0)")
    parts = [
        events.select("application_id", F.lit(1).alias("events"), arrived.alias("arrived"), none.alias("records")),
        apps.where("application_id is not null").select(
            "application_id", F.lit(0).alias("events"), F.lit(False).alias("arrived"), _digest_of_record().alias("records")
        ),
        seen.select("application_id", F.lit(0).alias("events"), F.lit(False).alias("arrived"), (-F.col("records")).alias("records")),
    ]
    sums = [F.sum("events").alias("events"), F.max("arrived").alias("arrived"), (F.sum("records") != 0).alias("corrected")]
    per_application = reduce(DataFrame.unionByName, parts).groupBy("application_id").agg(*sums)
    return per_application.where("arrived or corrected").select("application_id", "events", "corrected")


def write_event_fact(store: TableStore, events: DataFrame, apps: DataFrame) -> None:
    """Write the whole event fact, and what a refresh compares its sources with."""
    store.write(EVENT_FACT_TABLE, event_fact(events, apps))
    store.write(EVENT_FACT_RECORDS, _record_digests(apps))
    store.write(EVENT_FACT_ARRIVALS, events.agg(F.max("received_at").alias("received_at")))


def refresh_event_fact(store: TableStore, events: DataFrame, apps: DataFrame) -> None:
    """Bring the stored event fact up to date with ``events`` and ``apps``.

    Applications with an event that arrived since the last run, or whose records differ
    from then, are numbered anew from their whole history. So late events count however
    old they are. If they hold so much of the table that it would be written anew after the
    change, it is built as a whole at once: that moves each event once, while picking out
    the events of many applications and merging them moves most of them several times.

    What the next run compares with is written last: after a stop, a rerun finds the same
    applications again."""
    arrivals, seen = store.read(EVENT_FACT_ARRIVALS), store.read(EVENT_FACT_RECORDS)
    received = arrivals.first()["received_at"] if arrivals is not None else None
    table = store.table(EVENT_FACT_TABLE)
    if received is None or not table.exists():
        return write_event_fact(store, events, apps)

    def numbered(keys: DataFrame) -> DataFrame:
        return event_fact(rows_of(events, keys, "application_id"), rows_of(apps, keys, "application_id"))

    changed = _changed_applications(events, apps, seen, received).persist()
    try:
        size = changed.agg(F.coalesce(F.sum("events"), F.lit(0)).alias("events"), F.count_if("corrected").alias("corrected")).first()
        if table.outgrown_by(size["events"]):
            return write_event_fact(store, events, apps)
        table.change("application_id", changed, numbered)
        if size["corrected"]:
            now = _record_digests(apps)
            corrected = store.table(EVENT_FACT_RECORDS)
            corrected.change("application_id", changed.where("corrected"), lambda keys: rows_of(now, keys, "application_id"))
    finally:
        changed.unpersist()
    store.write(EVENT_FACT_ARRIVALS, events.agg(F.max("received_at").alias("received_at")))


def refresh_marts(
    store: TableStore,
    apps: DataFrame,
    events: DataFrame,
    products: DataFrame,
    as_of: str,
    lookback: timedelta = DEFAULT_SPEC.lookback,
    spec: FunnelSpec = DEFAULT_SPEC,
) -> dict[str, DataFrame]:
    """The scheduled refresh of all four marts, the funnel before the fact. Returns the
    funnel and fact rows that it wrote, by table name."""
    written = {FUNNEL_TABLE: refresh_funnel_table(store, events, lookback, spec)}
    written[FACT_TABLE] = refresh_fact_table(store, apps, events, products, as_of, lookback, spec)
    refresh_event_fact(store, events, apps)
    store.write(PRODUCT_TABLE, products)
    return written


# Names of the marts in the report of a refresh, with their column of latest activity.
REFRESHED_MARTS = {
    "funnel_stages": (FUNNEL_TABLE, "current_status_at"),
    "application_fact": (FACT_TABLE, "current_status_at"),
    "event_fact": (EVENT_FACT_TABLE, "status_at"),
    "product_dimension": (PRODUCT_TABLE, None),
}


def refresh_all_marts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: str = AS_OF,
    lookback: timedelta = DEFAULT_SPEC.lookback,
    previous_received_before: str = PREVIOUS_RECEIVED_BEFORE,
) -> DataFrame:
    """Store all marts as they were built from events received before
    ``previous_received_before``, refresh them with the whole log, and report per mart the
    rows before and after, the applications whose rows were written, and the latest
    activity. Marts already stored in ``out_dir`` are refreshed as they are."""
    inp = Inputs(spark, data_dir)
    store = _store(spark, out_dir, "all-marts")
    if not all(store.table(table).exists() for table, _ in REFRESHED_MARTS.values()):
        write_marts(store, inp.apps, inp.events_received_before(previous_received_before), inp.products, as_of)
    before = {table: store.read(table).count() for table, _ in REFRESHED_MARTS.values()}
    written = refresh_marts(store, inp.apps, inp.events, inp.products, as_of, lookback)
    rows = []
    for mart, (table, activity) in REFRESHED_MARTS.items():
        latest = F.max(activity) if activity else F.lit(None).cast("timestamp_ntz")
        stored = store.read(table).agg(F.count(F.lit(1)), latest).first()
        refreshed = written[table].select("application_id").distinct().count() if table in written else None
        rows.append((mart, before[table], stored[0], refreshed, stored[1]))
    schema = "mart string, previous_rows long, stored_rows long, refreshed_applications long, latest_activity_at timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: str = AS_OF,
    lookback: timedelta = DEFAULT_SPEC.lookback,
    previous_received_before: str = PREVIOUS_RECEIVED_BEFORE,
) -> DataFrame:
    """Store the marts as they were built from events received before
    ``previous_received_before``, then refresh them incrementally with the whole
    log and return the refreshed application fact."""
    inp = Inputs(spark, data_dir)
    store = _store(spark, out_dir, "incremental")
    previous = inp.events_received_before(previous_received_before)
    # This refresh reads only the funnel and the fact.
    write_marts(store, inp.apps, previous, inp.products, as_of, with_event_fact=False)
    return refresh_tables(store, inp.apps, inp.events, inp.products, as_of, lookback)


def refreshed_funnel_stages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lookback: timedelta = DEFAULT_SPEC.lookback,
    previous_received_before: str = PREVIOUS_RECEIVED_BEFORE,
) -> DataFrame:
    """Store the funnel built from events received before
    ``previous_received_before``, refresh it with the whole log by its
    high-water mark and lookback, store and return the refreshed funnel."""
    inp = Inputs(spark, data_dir)
    store = _store(spark, out_dir, "funnel-refresh")
    store.write(FUNNEL_TABLE, funnel_stages(inp.events_received_before(previous_received_before)))
    refresh_funnel_table(store, inp.events, lookback)
    return store.read(FUNNEL_TABLE)


def compact_status_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the raw log with one row per event id (whole-row replays dropped,
    retries kept, text untouched) and return the stored table. Rows sharing an
    id are copies, so keeping any one of them is exact; the deduplication is a
    partial aggregation on the id."""
    raw = load_raw_tables(spark, data_dir)["status_events"]
    compacted = raw.dropDuplicates(["event_id"])
    return _store(spark, out_dir, "compact").write("status_events_compacted", compacted)


# Rule names of the event quarantine, in reporting order.
QUARANTINE_RULES = (
    "missing_application_id",
    "missing_status",
    "unlisted_status",
    "missing_status_at",
    "orphan",
    "unlisted_outcome",
)


def flag_invalid_events(events: DataFrame, apps: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Staged events with ``reasons``: the names of the rules each row fails, in
    rule order (empty when valid). Orphans come from an anti join and the others from
    a semi join, whose tasks adaptive execution can split where a key is hot. Both look
    up the ids of the records in a hash table, so no task has to sort whole events."""
    known = apps.select("application_id").hint("shuffle_hash")
    matched = events.join(known, "application_id", "left_semi").withColumn("__known", F.lit(True))
    unmatched = events.join(known, "application_id", "left_anti").withColumn("__known", F.lit(None).cast("boolean"))
    joined = matched.unionByName(unmatched).select(*events.columns, "__known")
    c = F.col
    checks = [
        c("application_id").isNull(),
        c("status").isNull(),
        c("status").isNotNull() & ~c("status").isin(list(spec.statuses)),
        c("status_at").isNull(),
        c("application_id").isNotNull() & c("__known").isNull(),
        c("decision_outcome").isNotNull() & ~c("decision_outcome").isin(list(spec.outcomes)),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in zip(QUARANTINE_RULES, checks)]),
        lambda x: x.isNotNull(),
    )
    return joined.withColumn("reasons", reasons).drop("__known")


def quarantine_invalid_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the staged log into a clean events table and a quarantine table of
    failing rows with their reasons (warnings such as decisions without outcome
    stay clean); return the stored quarantine rows."""
    inp = Inputs(spark, data_dir)
    store = _store(spark, out_dir, "quarantine")
    flagged = store.write("status_events_flagged", flag_invalid_events(inp.events, inp.apps))
    store.write("status_events_clean", flagged.where(F.size("reasons") == 0).drop("reasons"))
    quarantined = store.write("status_events_quarantine", flagged.where(F.size("reasons") > 0))
    return quarantined.select("event_id", "application_id", "reasons")

