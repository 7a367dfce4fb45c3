"""Source profiling and event-log health: column profiles, per-source health,
late arrivals, hot applications, JSON attributes and approximate statistics."""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelkit.functions import elapsed_seconds, is_blank

RETRY_SUFFIX = "_retry"


# Values that one task of the distinct count compares at most, on average.
VALUES_PER_TASK = 4_000_000
# Rows whose repeated values are dropped together before they are shuffled.
_ROWS_AT_ONCE = 1 << 18


def distinct_counts(df: DataFrame) -> DataFrame:
    """``column_name`` and ``distinct_count`` of every column with a non-NULL value, exact.

    Values repeated within a run of rows are dropped where they are read, so a common one
    does not gather in a task. The others are dealt out over as many tasks as their number
    asks for. So the memory of a task does not grow with the table."""
    names = df.columns

    def drop_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def values_once(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            for name in names:
                values = table[name].unique().drop_null()
                yield pa.record_batch([pa.repeat(name, len(values)), values], ["column_name", "value"])

        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= _ROWS_AT_ONCE:
                yield from values_once(held)
                held, rows = [], 0
        if held:
            yield from values_once(held)

    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(parts, math.ceil(df.count() * len(names) / VALUES_PER_TASK))
    texts = df.select(*[F.col(c).cast("string").cast("binary").alias(c) for c in names])
    values = texts.mapInArrow(drop_repeats, "column_name string, value binary")
    once = values.repartition(parts, "column_name", "value").distinct()
    return once.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, NULLs, blank strings (empty or only U+0020) and
    distinct non-NULL values (see ``distinct_counts``)."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"{f.name}__nulls"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(is_blank(c)).alias(f"{f.name}__blanks"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"{f.name}__blanks"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.col("__rows").cast("long").alias("row_count"),
                F.col(f"{f.name}__nulls").cast("long").alias("null_count"),
                F.col(f"{f.name}__blanks").cast("long").alias("blank_count"),
            )
            for f in df.schema.fields
        ]
    )
    counts = wide.select(F.explode(rows).alias("r")).select("r.*")
    return counts.join(distinct_counts(df), "column_name", "left").select(
        *counts.columns, F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count")
    )


def source_name(c: str = "event_source") -> Column:
    """The sending system: the source with a trailing ``_retry`` removed."""
    return F.regexp_replace(F.col(c), f"{RETRY_SUFFIX}$", "")


def event_source_health(raw_events: DataFrame, lookback: timedelta = timedelta(days=3)) -> DataFrame:
    """Per sending system: rows, distinct events, replays, retries, late,
    beyond-lookback, future-stamped and untimed rows. Distinct event ids are
    counted on ids pre-reduced per (source, id), so a replayed id costs one row."""
    lag = F.col("received_at") - F.col("status_at")
    per_id = raw_events.select(
        source_name().alias("source"),
        "event_id",
        F.coalesce(F.col("event_source").endswith(RETRY_SUFFIX), F.lit(False)).alias("retry"),
        F.coalesce(lag > F.lit(timedelta(hours=1)), F.lit(False)).alias("late"),
        F.coalesce(lag > F.lit(lookback), F.lit(False)).alias("beyond"),
        F.coalesce(F.col("status_at") > F.col("received_at"), F.lit(False)).alias("future"),
        F.col("status_at").isNull().alias("untimed"),
    )
    return per_id.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_id").alias("distinct_events"),
        (F.count(F.lit(1)) - F.count_distinct("event_id")).alias("replayed_rows"),
        F.count_if("retry").cast("long").alias("retry_rows"),
        F.count_if("late").cast("long").alias("late_rows"),
        F.count_if("beyond").cast("long").alias("beyond_lookback_rows"),
        F.count_if("future").cast("long").alias("future_rows"),
        F.count_if("untimed").cast("long").alias("missing_time_rows"),
    )


def late_arrivals_by_day(raw_events: DataFrame, lookback: timedelta = timedelta(days=3)) -> DataFrame:
    """Per arrival day: rows, rows late by over an hour and over the lookback,
    and the largest lag in whole seconds (floor; negative when stamped ahead)."""
    lag = F.col("received_at") - F.col("status_at")
    lag_us = F.timestamp_diff("MICROSECOND", F.col("status_at"), F.col("received_at"))
    return (
        raw_events.where(F.col("status_at").isNotNull())
        .groupBy(F.to_date("received_at").alias("arrival_day"))
        .agg(
            F.count(F.lit(1)).alias("arrived"),
            F.count_if(lag > F.lit(timedelta(hours=1))).cast("long").alias("late_1h"),
            F.count_if(lag > F.lit(lookback)).cast("long").alias("late_3d"),
            F.floor(F.max(lag_us) / F.lit(1_000_000)).cast("long").alias("max_lag_seconds"),
        )
    )


def busiest_applications(staged_events: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` applications with the most event rows (ties by id).

    Row counts, decisions and first/last times are one partial aggregation per
    application, and the ranking keeps only the top rows (a top-k, not a sort
    of all applications). Distinct event ids, which need a shuffle of every id,
    are then counted only for the ``top`` winners, whose ids (a list of ``top``
    values) filter the log."""
    timed = staged_events.where(F.col("application_id").isNotNull())
    per_app = timed.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("status") == F.lit("DECISIONED")).cast("long").alias("decisions"),
        F.min("status_at").alias("first_status_at"),
        F.max("status_at").alias("last_status_at"),
    )
    ranked = per_app.orderBy(F.desc("events"), F.asc("application_id")).limit(top)
    # At most ``top`` rows: collected once so the log is aggregated only once.
    winners = staged_events.sparkSession.createDataFrame(ranked.collect(), ranked.schema)
    ids = [r["application_id"] for r in winners.collect()]
    distinct = (
        timed.where(F.col("application_id").isin(ids))
        .groupBy("application_id")
        .agg(F.count_distinct("event_id").alias("distinct_events"))
    )
    w = Window.orderBy(F.desc("events"), F.asc("application_id"))
    return winners.join(distinct, "application_id", "left").select(
        F.row_number().over(w).cast("int").alias("position"),
        "application_id",
        "events",
        F.coalesce(F.col("distinct_events"), F.lit(0)).cast("long").alias("distinct_events"),
        "decisions",
        "first_status_at",
        "last_status_at",
    )


# Top-level attribute keys extracted from the application JSON, with their types.
ATTRIBUTE_FIELDS = (
    ("employment_status", "string"),
    ("annual_income", "bigint"),
    ("term_months", "int"),
    ("collateral_type", "string"),
    ("promo_code", "string"),
    ("co_applicant", "boolean"),
)

# Variant schemas that count as each declared JSON type.
_JSON_KINDS = {
    "string": ("STRING",),
    "bigint": ("BIGINT", "INT", "SMALLINT", "TINYINT"),
    "int": ("BIGINT", "INT", "SMALLINT", "TINYINT"),
    "boolean": ("BOOLEAN",),
}


def application_attributes(raw_apps: DataFrame) -> DataFrame:
    """Typed product fields from the free-form JSON attributes of each record.

    The text is parsed once into a VARIANT (``try_parse_json`` gives NULL for
    malformed text). It is parsed as the only element of an array, since the parser
    would ignore whatever follows a complete object. ``attributes_valid`` is whether
    it is one JSON object without repeated keys. A field
    is kept only when its top-level value has the declared JSON type (and fits
    it); otherwise, when absent, or when the text is invalid, it is NULL. Key
    names are case-sensitive."""
    # Parse once per row; the typed fields below read the parsed value.
    parsed = raw_apps.select(
        "application_id",
        F.col("attributes").isNull().alias("__missing"),
        F.try_parse_json(F.concat(F.lit("["), "attributes", F.lit("]"))).alias("__array"),
    )
    alone = F.variant_get("__array", "$[1]", "variant").isNull()
    parsed = parsed.withColumn("__v", F.when(alone, F.variant_get("__array", "$[0]", "variant")))
    v = F.col("__v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))
    valid = F.when(~F.col("__missing"), is_object)
    cols: list[Column] = [F.col("application_id"), valid.alias("attributes_valid")]
    for name, dtype in ATTRIBUTE_FIELDS:
        path = f"$.{name}"
        kind = F.schema_of_variant(F.variant_get(v, path, "variant"))
        value = F.when(
            is_object & kind.isin(list(_JSON_KINDS[dtype])), F.try_variant_get(v, path, dtype)
        )
        cols.append(value.alias(name))
    return parsed.select(*cols)


def approx_cycle_time_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per channel: exact funded count and approximate 50/90/99th percentiles of
    hours to fund. ``percentile_approx`` returns observed values with rank error
    about 1/accuracy and merges partial sketches, so it is one partial
    aggregation whatever the group sizes."""
    q = F.percentile_approx("hours_submitted_to_funded", [0.5, 0.9, 0.99], accuracy)
    return (
        fact.where(F.col("is_funded") & F.col("hours_submitted_to_funded").isNotNull())
        .groupBy("channel")
        .agg(F.count(F.lit(1)).alias("funded_applications"), q.alias("q"))
        .select(
            "channel",
            "funded_applications",
            F.col("q")[0].cast("double").alias("p50_hours"),
            F.col("q")[1].cast("double").alias("p90_hours"),
            F.col("q")[2].cast("double").alias("p99_hours"),
        )
    )


def approx_arrival_lag_quantiles(raw_events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per sending system: exact row count and approximate 50/95/99th
    percentiles of arrival lag in seconds (negative when stamped ahead)."""
    lag = elapsed_seconds("status_at", "received_at")
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return (
        raw_events.where(F.col("status_at").isNotNull())
        .groupBy(source_name().alias("source"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select(
            "source",
            "rows",
            F.col("q")[0].alias("p50_lag_seconds"),
            F.col("q")[1].alias("p95_lag_seconds"),
            F.col("q")[2].alias("p99_lag_seconds"),
        )
    )


def approx_daily_distinct_applicants(raw_apps: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per creation day: exact record count and a HyperLogLog++ estimate of
    distinct applicants (relative standard deviation ``rsd``), at least 1 when
    the day has any applicant."""
    est = F.approx_count_distinct("applicant_id", rsd)
    return (
        raw_apps.where(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("records"), F.greatest(est, F.lit(1)).alias("approx_applicants"))
    )


def retry_storm_profile(staged_events: DataFrame, top: int = 20) -> DataFrame:
    """Daily profile of the ``top`` busiest applications (most event rows, ties
    by id): per application and calendar day of ``status_at`` (NULL its own
    day), rows, retried sends (source ending in ``_retry``), distinct event ids
    and decision rows. The ranking is the same top-k as ``busiest_applications``;
    its ``top`` ids, collected once, filter the log before the daily
    aggregation."""
    timed = staged_events.where(F.col("application_id").isNotNull())
    ranked = (
        timed.groupBy("application_id")
        .agg(F.count(F.lit(1)).alias("__events"))
        .orderBy(F.desc("__events"), F.asc("application_id"))
        .limit(top)
    )
    ids = [r["application_id"] for r in ranked.collect()]
    retry = F.coalesce(F.col("event_source").endswith(RETRY_SUFFIX), F.lit(False))
    return (
        timed.where(F.col("application_id").isin(ids))
        .groupBy("application_id", F.to_date("status_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(retry).cast("long").alias("retried"),
            F.count_distinct("event_id").alias("distinct_events"),
            F.count_if(F.col("status") == F.lit("DECISIONED")).cast("long").alias("decisions"),
        )
    )
