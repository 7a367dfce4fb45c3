"""Reports, checks and analyses as runnable jobs.

Each job takes the session and the folder holding ``loan_applications``,
``status_events`` and ``loan_products`` and returns a lazy DataFrame over the
whole tables. Parameters that the reports are defined against (reporting
moment, timeline id, date range) are keyword arguments with their defaults.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators import checks, models, periods, profiling, reports, transitions
from funnelkit.operators.eventlog import collapse_status_events, funnel_stages, latest_event
from funnelkit.operators.incremental import recently_active
from funnelkit.operators.marts import application_fact as build_application_fact
from funnelkit.operators.marts import event_fact as build_event_fact
from funnelkit.plans.builds import (
    EVENT_FACT_TABLE,
    FACT_TABLE,
    FUNNEL_TABLE,
    PREVIOUS_RECEIVED_BEFORE,
    PRODUCT_TABLE,
    incremental_refresh,
    refreshed_funnel_stages,
)
from funnelkit.sources.tables import TableStore, new_run_root
from funnelkit.plans.inputs import AS_OF, Inputs
from funnelkit.spec import DEFAULT_SPEC, FUNNEL_COLUMNS

TIMELINE_APPLICATION = "APP-000000000002"
TIMELINE_SPLIT_ROWS = 5_000_000
KNOWN_AT = "2026-04-01 00:00:00"
RESTATE_AS_OF = "2026-08-01 00:00:00"
INVENTORY_FIRST_DAY = "2026-01-01"
INVENTORY_LAST_DAY = "2026-07-14"


# --- staging and marts -------------------------------------------------------


def stage_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).apps


def stage_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).events


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).products


def collapsed_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return collapse_status_events(Inputs(spark, data_dir).events)


def latest_application_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_event(Inputs(spark, data_dir).events)


def application_funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).funnel()


def application_fact(spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return Inputs(spark, data_dir, marts_dir).fact(as_of)


def event_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).event_fact()


# --- reports -----------------------------------------------------------------


def report_funnel_conversion(spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return reports.funnel_conversion(Inputs(spark, data_dir, marts_dir).fact(as_of))


def report_cycle_time_by_channel(spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return reports.cycle_time_by_channel(Inputs(spark, data_dir, marts_dir).fact(as_of))


def report_decline_reasons(spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return reports.decline_reasons(Inputs(spark, data_dir, marts_dir).fact(as_of))


def report_in_flight_queue(spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return reports.in_flight_queue(Inputs(spark, data_dir, marts_dir).fact(as_of))


def report_application_timeline(
    spark: SparkSession, data_dir: str, application_id: str = TIMELINE_APPLICATION, marts_dir: str | None = None
) -> DataFrame:
    """One application's events in order, from the stored event fact if ``marts_dir`` names
    one. Otherwise its rows are numbered here; the numbers depend on no other application,
    so the id is filtered first, which reaches the Parquet scans."""
    inp = Inputs(spark, data_dir, marts_dir)
    if marts_dir is not None:
        return reports.application_timeline(inp.event_fact(), application_id)
    one = F.col("application_id") == F.lit(application_id)
    efact = build_event_fact(inp.events.where(one), inp.apps.where(one), hot_rows=TIMELINE_SPLIT_ROWS)
    return reports.application_timeline(efact, application_id)


def conversion_by_product_channel(spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return reports.conversion_by_product_channel(Inputs(spark, data_dir, marts_dir).fact(as_of))


def funnel_by_product_category(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return reports.funnel_by_product_category(inp.fact(as_of), inp.products)


def weekly_cohort_conversion(spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return reports.weekly_cohort_conversion(Inputs(spark, data_dir, marts_dir).fact(as_of))


def time_to_fund_curve(spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return reports.time_to_fund_curve(Inputs(spark, data_dir, marts_dir).fact(as_of))


def stage_duration_stats(spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return reports.stage_duration_stats(Inputs(spark, data_dir, marts_dir).fact(as_of))


def decline_reason_trend(spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return reports.decline_reason_trend(Inputs(spark, data_dir, marts_dir).fact(as_of))


def open_inventory_by_day(
    spark: SparkSession,
    data_dir: str,
    as_of: str = AS_OF, marts_dir: str | None = None,
    first_day: str = INVENTORY_FIRST_DAY,
    last_day: str = INVENTORY_LAST_DAY,
) -> DataFrame:
    return reports.open_inventory_by_day(Inputs(spark, data_dir, marts_dir).fact(as_of), first_day, last_day)


def stale_backlog_by_status(spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return reports.stale_backlog_by_status(Inputs(spark, data_dir, marts_dir).fact(as_of))


def applicant_history(spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return reports.applicant_history(Inputs(spark, data_dir, marts_dir).fact(as_of))


def current_status_distribution(spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return reports.current_status_distribution(Inputs(spark, data_dir, marts_dir).fact(as_of))


def withdrawals_after_approval(spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return reports.withdrawals_after_approval(Inputs(spark, data_dir, marts_dir).fact(as_of))


def in_flight_aging(spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return reports.in_flight_aging(Inputs(spark, data_dir, marts_dir).fact(as_of), as_of)


def decision_turnaround_by_product(spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return reports.decision_turnaround_by_product(Inputs(spark, data_dir, marts_dir).fact(as_of))


def concurrent_applications(spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return periods.concurrent_applications(Inputs(spark, data_dir, marts_dir).fact(as_of))


def conversion_change_drivers(spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return reports.conversion_change_drivers(Inputs(spark, data_dir, marts_dir).fact(as_of))


def decision_latency_sla(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None, hours: float = 48
) -> DataFrame:
    return reports.decision_latency(Inputs(spark, data_dir, marts_dir).fact(as_of), timedelta(hours=hours))


def applicant_repeat_rate(spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return reports.applicant_repeat_rate(Inputs(spark, data_dir, marts_dir).fact(as_of))


def daily_submissions_by_channel(spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return reports.daily_submissions_by_channel(Inputs(spark, data_dir, marts_dir).fact(as_of))


def amount_capture_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.amount_capture_by_channel(Inputs(spark, data_dir).apps)


def restate_stale_flags(
    spark: SparkSession, data_dir: str, as_of: str = RESTATE_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Stale flags of the stored in-flight rows, restated at a later moment. The
    stored fact is the one an incremental refresh leaves behind."""
    stored = incremental_refresh(spark, data_dir, out_dir=out_dir)
    return reports.restate_stale_flags(stored, as_of)


def publish_dashboard_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, marts_dir: str | None = None
) -> DataFrame:
    """Store the dashboard's reports as one metrics table and return it. They are computed
    from the stored fact in ``marts_dir``; without one, an incremental refresh stores it
    first. A failed run leaves the metrics published before it."""
    out_dir = out_dir or new_run_root(spark, "dashboard")
    if marts_dir is None:
        incremental_refresh(spark, data_dir, out_dir=out_dir)
    fact = Inputs(spark, data_dir, marts_dir or out_dir).fact()
    return TableStore(spark, out_dir).write("dashboard_metrics", reports.dashboard_metrics(fact))


# --- event log ---------------------------------------------------------------


def status_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return transitions.transition_matrix(Inputs(spark, data_dir).events)


def invalid_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return transitions.invalid_transitions(Inputs(spark, data_dir).events)


def redecision_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return transitions.redecision_outcomes(Inputs(spark, data_dir).events)


def stage_outcome_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return transitions.outcome_probabilities(Inputs(spark, data_dir).events)


def recently_active_applications(
    spark: SparkSession,
    data_dir: str,
    previous_received_before: str = PREVIOUS_RECEIVED_BEFORE,
) -> DataFrame:
    """Keys an incremental run would reprocess against a funnel built from the
    events received before ``previous_received_before``."""
    inp = Inputs(spark, data_dir)
    previous = funnel_stages(inp.events_received_before(previous_received_before))
    return recently_active(inp.events, previous, DEFAULT_SPEC.lookback)


def refresh_funnel_stages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return refreshed_funnel_stages(spark, data_dir, out_dir=out_dir)


def funnel_as_known_at(spark: SparkSession, data_dir: str, moment: str = KNOWN_AT) -> DataFrame:
    """The funnel as known at ``moment``: only events that had happened and
    landed by then."""
    t = F.lit(moment).cast("timestamp_ntz")
    ev = Inputs(spark, data_dir).events.where((F.col("received_at") <= t) & (F.col("status_at") <= t))
    return funnel_stages(ev)


def refresh_drift_applications(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Applications whose incrementally refreshed funnel row differs from a full
    rebuild, with the differing columns. Both sides have one row per key, so a
    full outer join on the key compares them."""
    refreshed = refreshed_funnel_stages(spark, data_dir, out_dir=out_dir)
    rebuilt = Inputs(spark, data_dir).funnel()
    cols = list(FUNNEL_COLUMNS[1:])
    a = refreshed.select(F.col("application_id"), F.struct(*cols).alias("r"), F.lit(True).alias("in_refreshed"))
    b = rebuilt.select(F.col("application_id"), F.struct(*cols).alias("b"), F.lit(True).alias("in_rebuild"))
    j = a.join(b, "application_id", "full")
    both = F.col("in_refreshed").isNotNull() & F.col("in_rebuild").isNotNull()
    diff = F.filter(
        F.array(
            *[
                F.when(~both | ~F.col(f"r.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c))
                for c in cols
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return j.select(
        "application_id",
        F.coalesce(F.col("in_refreshed"), F.lit(False)).alias("in_refreshed"),
        F.coalesce(F.col("in_rebuild"), F.lit(False)).alias("in_rebuild"),
        diff.alias("differing_columns"),
    ).where(F.size("differing_columns") > 0)


def event_source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.event_source_health(Inputs(spark, data_dir).raw_events)


def late_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.late_arrivals_by_day(Inputs(spark, data_dir).raw_events)


def busiest_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.busiest_applications(Inputs(spark, data_dir).events)


def retry_storm_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.retry_storm_profile(Inputs(spark, data_dir).events)


def application_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.status_periods(Inputs(spark, data_dir).events)


def funnel_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return transitions.funnel_paths(Inputs(spark, data_dir).events)


def month_end_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.month_end_restatements(Inputs(spark, data_dir).events)


def application_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.application_attributes(Inputs(spark, data_dir).raw_apps)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    out = None
    for name in ("loan_products", "loan_applications", "status_events"):
        part = profiling.column_profile(inp.raw[name], name)
        out = part if out is None else out.unionByName(part)
    return out


def approx_cycle_time_quantiles(spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return profiling.approx_cycle_time_quantiles(Inputs(spark, data_dir, marts_dir).fact(as_of))


def approx_daily_distinct_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_daily_distinct_applicants(Inputs(spark, data_dir).raw_apps)


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_arrival_lag_quantiles(Inputs(spark, data_dir).raw_events)


# --- data-quality checks -----------------------------------------------------


def missing_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the ten required staged columns, one aggregation per table."""
    inp = Inputs(spark, data_dir)
    required = {
        "stage_applications": (inp.apps, ["application_id", "applicant_id", "product_type", "channel", "created_at"]),
        "stage_status_events": (inp.events, ["event_id", "application_id", "status", "status_at"]),
        "product_dimension": (inp.products, ["product_type"]),
    }
    out = None
    for rel, (df, cols) in required.items():
        wide = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])
        rows = F.array(
            *[F.struct(F.lit(rel).alias("relation"), F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols]
        )
        part = wide.select(F.explode(rows).alias("r")).select("r.*")
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_unique(Inputs(spark, data_dir).raw_events, "event_id")


def duplicate_application_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_unique(Inputs(spark, data_dir).raw_apps, "application_id")


def unlisted_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_accepted_values(Inputs(spark, data_dir).apps, "channel", DEFAULT_SPEC.channels)


def unlisted_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_accepted_values(Inputs(spark, data_dir).events, "status", DEFAULT_SPEC.statuses)


def unlisted_decision_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_accepted_values(
        Inputs(spark, data_dir).events, "decision_outcome", DEFAULT_SPEC.outcomes
    )


def orphan_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return checks.check_relationship(inp.events, "application_id", inp.apps, "application_id")


def unknown_product_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return checks.check_relationship(inp.apps, "product_type", inp.products, "product_type")


def negative_requested_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_range(Inputs(spark, data_dir).apps, "requested_amount", min_value=0)


def decisions_without_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_decision_has_outcome(Inputs(spark, data_dir).events)


def stage_order_violations(spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return checks.check_stage_order(Inputs(spark, data_dir, marts_dir).fact(as_of))


def funded_but_declined(spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return checks.check_funded_not_declined(Inputs(spark, data_dir, marts_dir).fact(as_of))


def declined_and_withdrawn(spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return checks.check_exclusive_exits(Inputs(spark, data_dir, marts_dir).fact(as_of))


def declines_without_reason(spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return checks.check_decline_has_reason(Inputs(spark, data_dir, marts_dir).fact(as_of))


def created_vs_submitted_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return checks.check_created_matches_submitted(inp.apps, inp.collapsed())


def submission_volume_anomalies(spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return checks.check_volume_anomaly(Inputs(spark, data_dir, marts_dir).fact(as_of), "submitted_at")


def event_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_volume_anomaly(Inputs(spark, data_dir).events, "status_at")


def applications_never_submitted(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Fact rows without a submission or current status; ``has_events`` is
    whether a funnel row exists (the application has any event)."""
    inp = Inputs(spark, data_dir)
    funnel = inp.funnel().withColumn("has_events", F.lit(True))
    fact = build_application_fact(inp.apps, funnel, inp.products, as_of, keep=("has_events",))
    return fact.where(F.col("submitted_at").isNull() | F.col("current_status").isNull()).select(
        "application_id",
        "current_status",
        "furthest_stage_reached",
        F.coalesce(F.col("has_events"), F.lit(False)).alias("has_events"),
    )


def amount_outside_product_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    prod = inp.products.select("product_type", "min_amount", "max_amount", "is_active")
    amt = F.col("requested_amount")
    return (
        inp.apps.join(prod, "product_type", "inner")
        .where(amt.isNotNull() & ((amt < F.col("min_amount")) | (amt > F.col("max_amount"))))
        .select("application_id", "product_type", "requested_amount", "min_amount", "max_amount", "is_active")
    )


def inactive_product_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    inactive = inp.products.where(~F.col("is_active")).select("product_type").distinct()
    return inp.apps.join(inactive, "product_type", "left_semi").select(
        "application_id", "product_type", "channel", "created_at", "requested_amount"
    )


def quality_check_report(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None
) -> DataFrame:
    """All fifty declared checks over the staged tables and marts: failures and
    pass/warn/error per check.

    With ``marts_dir`` (the folder a build wrote), the marts are read from their
    stored snapshots, as after a build. Without it they stay lazy: each check
    plans only the columns it reads, so most checks need just the cheap key and
    time aggregates of the event log rather than a whole mart."""
    inp = Inputs(spark, data_dir)
    tables = {
        "stage_applications": inp.apps,
        "stage_status_events": inp.events,
        "stage_products": inp.products,
        "collapse_status_events": inp.collapsed(),
    }
    if marts_dir is None:
        tables.update(
            {
                "application_funnel_stages": inp.funnel(),
                "application_fact": inp.fact(as_of),
                "event_fact": inp.event_fact(),
                "product_dimension": inp.products,
            }
        )
    else:
        store = TableStore(spark, marts_dir)
        tables.update(
            {
                "application_funnel_stages": store.read(FUNNEL_TABLE),
                "application_fact": store.read(FACT_TABLE),
                "event_fact": store.read(EVENT_FACT_TABLE),
                "product_dimension": store.read(PRODUCT_TABLE),
            }
        )
    return checks.check_report(tables, checks.declared_checks())


# --- models ------------------------------------------------------------------


def funding_propensity_scores(spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return models.funding_propensity(Inputs(spark, data_dir, marts_dir).fact(as_of))


def daily_submission_forecast(spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return models.daily_submission_forecast(Inputs(spark, data_dir, marts_dir).fact(as_of), as_of=as_of)


def stratified_audit_sample(spark: SparkSession, data_dir: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return models.stratified_audit_sample(Inputs(spark, data_dir, marts_dir).fact(as_of))
