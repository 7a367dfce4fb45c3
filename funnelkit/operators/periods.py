"""Intervals in an application's life: the statuses it held, and when it was open."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions import event_sequence_key
from funnelkit.operators.sequencing import sequence_within
from funnelkit.sources.tables import work_root


def status_periods(events: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """One row per stretch of an application's events with the same status.

    Events are taken by time, then event id; those without application, status or time are
    left out. A retry or replay opens no period, and a status that comes back opens a new
    one. ``valid_to`` is the start of the next period, NULL for the last; ``events`` counts
    event ids. A period has no length where times tie.

    Sequencing the events finds where the status changes. Sequencing these rows backwards
    shows each one the next. Both split a hot application over many tasks."""
    known = events.where("application_id is not null and status is not null and status_at is not null")
    log = known.select("application_id", "status", "status_at", "event_id").dropDuplicates()
    placed = sequence_within(
        log, "application_id", event_sequence_key(), "place", carry=["status"], size_col="n_events", hot_rows=hot_rows
    )
    starts = placed.where("place = 1 or status != prev_status").select(
        "application_id", "status", "place", "n_events", F.col("status_at").alias("valid_from")
    )
    work_root(events.sparkSession)
    starts = starts.checkpoint()
    backwards = sequence_within(
        starts, "application_id", -F.col("place"), "back", carry=["place", "valid_from"], size_col="n_periods", hot_rows=hot_rows
    )
    return backwards.select(
        "application_id",
        (F.col("n_periods") - F.col("back") + 1).alias("period_number"),
        "status",
        "valid_from",
        F.col("prev_valid_from").alias("valid_to"),
        (F.coalesce("prev_place", F.col("n_events") + 1) - F.col("place")).alias("events"),
    )


def concurrent_applications(fact: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Applicants with several applications open at one moment, and when they had most.

    An application is open from its submission to its first closing: funded, withdrawn,
    expired or finally declined. Closings come before submissions of the same moment.
    Openings and closings are laid in order and summed up, so applications are never paired
    with each other, and a broker's many rows are split over tasks."""
    declined_at = F.when(F.col("is_declined"), F.col("final_decision_at"))
    spans = (
        fact.where("applicant_id is not null and submitted_at is not null")
        .select("applicant_id", "application_id", "submitted_at", F.least("funded_at", "withdrawn_at", "expired_at", declined_at).alias("closed_at"))
        .dropDuplicates(["applicant_id", "application_id"])
    )
    never_open = F.coalesce(F.col("closed_at") <= F.col("submitted_at"), F.lit(False))
    opening = F.struct(F.col("submitted_at").alias("at"), F.when(never_open, 0).otherwise(1).alias("step"))
    closing = F.struct(F.col("closed_at").alias("at"), F.lit(-1).alias("step"))
    closes = F.col("closed_at").isNotNull() & ~never_open
    steps = spans.select(
        "applicant_id", "application_id", F.explode(F.when(closes, F.array(opening, closing)).otherwise(F.array(opening))).alias("e")
    ).select("applicant_id", "application_id", "e.*")
    order = F.struct("at", "step", "application_id")
    counted = sequence_within(steps, "applicant_id", order, sum_before=["step"], hot_rows=hot_rows)
    n_open = F.col("sum_before_step") + F.col("step")
    # The smallest of (minus the number open, moment) is the first moment with most open.
    peak = F.min(F.struct((-n_open).alias("minus_open"), "at"))
    return (
        counted.groupBy("applicant_id")
        .agg(F.count_if(F.col("step") >= 0).alias("applications"), peak.alias("peak"))
        .select("applicant_id", "applications", (-F.col("peak.minus_open")).alias("peak_open"), F.col("peak.at").alias("peak_from"))
        .where("peak_open >= 2")
    )
