"""Reductions of the status-event log to per-application rows.

All of them are single ``groupBy`` aggregations on the application key. Spark
aggregates partially before the shuffle, so a retry-storm application with a
large share of the log costs one partial row per map task, not one giant group.
"Latest" is always decided by ``max_by`` over the event order key (time, NULL
times lowest, then event id as text), which keeps the latest row's value even
when that value is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions import event_order_key, event_sequence_key
from funnelkit.operators.sequencing import sequence_within
from funnelkit.spec import DEFAULT_SPEC, FunnelSpec


def collapse_status_events(events: DataFrame) -> DataFrame:
    """One row per (application, status): first and last time, occurrence count
    (repeats counted) and the latest row's outcome, reason and source."""
    key = event_order_key()
    return events.groupBy("application_id", "status").agg(
        F.min("status_at").alias("first_status_at"),
        F.max("status_at").alias("last_status_at"),
        F.count(F.lit(1)).alias("occurrence_count"),
        F.max_by("decision_outcome", key).alias("latest_decision_outcome"),
        F.max_by("decline_reason_code", key).alias("latest_decline_reason_code"),
        F.max_by("event_source", key).alias("latest_event_source"),
    )


def latest_event(events: DataFrame) -> DataFrame:
    """Each application's current status: status and time of its latest row."""
    return (
        events.where(F.col("application_id").isNotNull())
        .groupBy("application_id")
        .agg(
            F.max_by("status", event_order_key()).alias("current_status"),
            F.max("status_at").alias("current_status_at"),
        )
    )


def pivot_stages(collapsed: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Funnel columns from collapsed (application, status) rows: first entry time
    of each listed status and, for decisions, the last time, count, final
    outcome and reason. Unlisted statuses get no column; NULL applications are
    dropped. Without the current status (see ``latest_event``)."""
    status = F.col("status")
    t = spec.stage_time

    def of(s: str, col: str) -> Column:
        return F.max(F.when(status == F.lit(s), F.col(col)))

    cols = {t[s]: of(s, "first_status_at") for s in spec.statuses}
    d = spec.decision_status
    cols["final_decision_at"] = of(d, "last_status_at")
    cols["decision_count"] = of(d, "occurrence_count").cast("long")
    cols["final_decision_outcome"] = of(d, "latest_decision_outcome")
    cols["final_decline_reason_code"] = of(d, "latest_decline_reason_code")
    order = [c for c in funnel_column_order(spec)[1:] if c in cols]
    return (
        collapsed.where(F.col("application_id").isNotNull())
        .groupBy("application_id")
        .agg(*[cols[c].alias(c) for c in order])
    )


def funnel_aggregates(spec: FunnelSpec = DEFAULT_SPEC) -> list[Column]:
    """The aggregate expressions of the funnel row, generated from ``spec``."""
    status = F.col("status")
    is_decision = status == F.lit(spec.decision_status)
    decision_key = F.when(is_decision, event_order_key())
    stage_time = spec.stage_time

    def first_time(s: str) -> Column:
        return F.min(F.when(status == F.lit(s), F.col("status_at"))).alias(stage_time[s])

    aggs: dict[str, Column] = {stage_time[s]: first_time(s) for s in spec.statuses}
    aggs["final_decision_at"] = F.max(F.when(is_decision, F.col("status_at"))).alias("final_decision_at")
    aggs["decision_count"] = F.nullif(F.count_if(is_decision), F.lit(0)).cast("long").alias("decision_count")
    aggs["final_decision_outcome"] = F.max_by("decision_outcome", decision_key).alias("final_decision_outcome")
    aggs["final_decline_reason_code"] = F.max_by("decline_reason_code", decision_key).alias(
        "final_decline_reason_code"
    )
    aggs["current_status"] = F.max_by("status", event_order_key()).alias("current_status")
    aggs["current_status_at"] = F.max("status_at").alias("current_status_at")
    return [aggs[c] for c in funnel_column_order(spec)[1:]]


def funnel_column_order(spec: FunnelSpec = DEFAULT_SPEC) -> list[str]:
    t = spec.stage_time
    stages = [c for _, c in spec.stages]
    return (
        ["application_id"]
        + stages[:3]
        + ["final_decision_at", "decision_count", "final_decision_outcome", "final_decline_reason_code"]
        + stages[3:]
        + [t[s] for s, _ in spec.exits]
        + ["current_status", "current_status_at"]
    )


def sequence_events(events: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Each event numbered from 1 within its application (``event_sequence_number``)
    by time ascending, NULL times last, then event id; repeats included. Skew-safe
    (see ``operators.sequencing``)."""
    return sequence_within(
        events, "application_id", event_sequence_key(), seq_col="event_sequence_number", hot_rows=hot_rows
    )


def funnel_stages(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """One funnel row per application with any event: first entry time of each
    listed status, last decision time, decision count (NULL without one), final
    outcome and reason, and the current status. Collapse, pivot and current
    status are fused into one aggregation, so the log is scanned and shuffled
    once."""
    return (
        events.where(F.col("application_id").isNotNull())
        .groupBy("application_id")
        .agg(*funnel_aggregates(spec))
    )
