"""The application fact, the event fact and the product dimension, plus the
derived measures of the fact (outcome flags, furthest stage, terminality, stage
durations, staleness), each a column-only transformation of the joined rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions import as_of_literal, event_sequence_key, hour_boundaries
from funnelkit.operators.sequencing import hot_keys, sequence_within
from funnelkit.spec import DEFAULT_SPEC, FACT_COLUMNS, FunnelSpec


def enrich_applications(apps: DataFrame, funnel: DataFrame, products: DataFrame) -> DataFrame:
    """Staged application records with their funnel columns and product name and
    category. Records without events or with an unknown product are kept. The
    funnel is already clustered on the application key by its aggregation, so
    only the application side moves; the catalogue is broadcast when small."""
    prod = products.select("product_type", "product_name", "product_category")
    joined = apps.join(funnel, on="application_id", how="left").join(
        prod, on="product_type", how="left"
    )
    return joined


def outcome_flags(df: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """``is_funded``/``is_withdrawn``/``is_expired`` when that stage time is set;
    ``is_declined`` from the final outcome (NULL without one); ``was_redecisioned``
    when more than one decision was logged."""
    t = spec.stage_time
    return df.withColumns(
        {
            "is_funded": F.col(t[spec.funded_status]).isNotNull(),
            "is_declined": F.col("final_decision_outcome") == F.lit(spec.declined),
            "is_withdrawn": F.col(t["WITHDRAWN"]).isNotNull(),
            "is_expired": F.col(t["EXPIRED"]).isNotNull(),
            "was_redecisioned": F.coalesce(F.col("decision_count") > F.lit(1), F.lit(False)),
        }
    )


def furthest_stage(df: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Highest happy-path stage with a time, whatever the exit; else UNKNOWN."""
    expr = F.lit("UNKNOWN")
    for status, col in spec.stages:
        expr = F.when(F.col(col).isNotNull(), F.lit(status)).otherwise(expr)
    return df.withColumn("furthest_stage_reached", expr)


def terminal_flag(df: DataFrame) -> DataFrame:
    """Funded, withdrawn, expired or finally declined; never NULL."""
    return df.withColumn(
        "is_terminal",
        F.col("is_funded")
        | F.col("is_withdrawn")
        | F.col("is_expired")
        | F.coalesce(F.col("is_declined"), F.lit(False)),
    )


def stage_durations(df: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Signed clock-hour durations of the funnel steps (NULL if an end is NULL)."""
    return df.withColumns({name: hour_boundaries(a, b) for name, a, b in spec.durations})


def stale_expr(as_of: str | datetime, stale_after: timedelta):
    """Not terminal and the latest event strictly before ``as_of - stale_after``;
    NULL for a non-terminal row without events."""
    cutoff = as_of_literal(as_of) - F.lit(stale_after)
    return F.when(~F.col("is_terminal"), F.col("current_status_at") < cutoff).otherwise(F.lit(False))


def stale_flag(df: DataFrame, as_of: str | datetime, stale_after: timedelta = DEFAULT_SPEC.stale_after) -> DataFrame:
    return df.withColumn("is_stale", stale_expr(as_of, stale_after))


def derive_fact(
    joined: DataFrame, as_of: str | datetime, spec: FunnelSpec = DEFAULT_SPEC, keep: tuple[str, ...] = ()
) -> DataFrame:
    """All derived measures on application rows joined to their funnel, in fact
    column order, followed by the ``keep`` columns."""
    out = (
        joined.transform(outcome_flags, spec)
        .transform(furthest_stage, spec)
        .transform(terminal_flag)
        .transform(stage_durations, spec)
        .transform(stale_flag, as_of, spec.stale_after)
    )
    return out.select(*FACT_COLUMNS, *keep)


def application_fact(
    apps: DataFrame,
    funnel: DataFrame,
    products: DataFrame,
    as_of: str | datetime,
    spec: FunnelSpec = DEFAULT_SPEC,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per staged application record (repeats stay repeated) with funnel
    times, product attributes, outcome flags, furthest stage, durations and the
    stale flag at ``as_of``. ``keep`` names extra joined columns to retain."""
    return derive_fact(enrich_applications(apps, funnel, products), as_of, spec, keep)


def event_fact(events: DataFrame, apps: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Every staged event with its application's product and channel and its
    1-based position in the application's sequence (time ascending, NULL times
    last, then event id).

    An event joins every application record of its id. Copies of one event are
    numbered by the record's (product_type, channel), NULLs first, so the result is
    deterministic up to identical rows. Hot applications are found on the events alone:
    an aggregation over the joined rows would keep the join of a hot one in one task.
    """
    hot = hot_keys(events, "application_id", hot_rows)
    records = apps.select("application_id", "product_type", "channel").where(F.col("application_id").isNotNull())
    joined = sequence_within(
        events.join(records, on="application_id", how="left"),
        "application_id",
        F.struct(event_sequence_key().alias("event"), "product_type", "channel"),
        seq_col="event_sequence_number",
        hot=hot,
    )
    return joined.select(
        "event_id",
        "application_id",
        "product_type",
        "channel",
        "status",
        "status_at",
        "decision_outcome",
        "decline_reason_code",
        "event_source",
        "event_sequence_number",
    )
