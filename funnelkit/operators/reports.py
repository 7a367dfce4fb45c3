"""Reports over the application fact and the event fact.

Every report is an aggregation with partial (map-side) aggregation followed by a
shuffle of at most one row per group and map task, so none of them depends on
the distribution of applications over groups. Windows without a partition key
run only over already-aggregated rows (one per reason, month or day).
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions import as_of_literal, pct, round1
from funnelkit.operators.sequencing import sequence_within
from funnelkit.spec import DEFAULT_SPEC, FunnelSpec


def _n_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def funnel_conversion(fact: DataFrame) -> DataFrame:
    """One row: stage counts, step rates and overall rate. Each stage is counted
    on its own, so a step rate may exceed 100; a zero denominator gives NULL."""
    counts = fact.agg(
        F.count(F.lit(1)).alias("submitted"),
        _n_if(F.col("underwriting_started_at").isNotNull()).alias("reached_underwriting"),
        _n_if(F.col("first_decisioned_at").isNotNull()).alias("reached_decision"),
        _n_if(F.col("is_funded")).alias("funded"),
    )
    c = F.col
    return counts.select(
        "submitted",
        "reached_underwriting",
        pct(c("reached_underwriting"), c("submitted")).alias("pct_to_underwriting"),
        "reached_decision",
        pct(c("reached_decision"), c("reached_underwriting")).alias("pct_underwriting_to_decision"),
        "funded",
        pct(c("funded"), c("reached_decision")).alias("pct_decision_to_funded"),
        pct(c("funded"), c("submitted")).alias("pct_overall_conversion"),
    )


def cycle_time_by_channel(fact: DataFrame) -> DataFrame:
    """Funded applications per channel with mean and exact median hours to fund
    and mean underwriting hours; slowest mean first."""
    return (
        fact.where(F.col("is_funded"))
        .groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("funded_applications"),
            round1(F.avg("hours_submitted_to_funded")).alias("avg_hours_submitted_to_funded"),
            round1(F.median("hours_submitted_to_funded")).alias("median_hours_submitted_to_funded"),
            round1(F.avg("hours_underwriting_to_decision")).alias("avg_hours_underwriting_to_decision"),
        )
        .orderBy(F.desc_nulls_last("avg_hours_submitted_to_funded"))
    )


def decline_reasons(fact: DataFrame) -> DataFrame:
    """Final declines per reason (NULL its own group) with their share."""
    per_reason = (
        fact.where(F.col("is_declined"))
        .groupBy("final_decline_reason_code")
        .agg(F.count(F.lit(1)).alias("declined_applications"))
    )
    total = F.sum("declined_applications").over(Window.partitionBy())
    return per_reason.withColumn("pct_of_declines", pct(F.col("declined_applications"), total)).orderBy(
        F.desc("declined_applications")
    )


def in_flight_queue(fact: DataFrame) -> DataFrame:
    """Non-terminal applications with their stale flag, oldest activity first."""
    return (
        fact.where(~F.col("is_terminal"))
        .select(
            "application_id",
            "applicant_id",
            "channel",
            "current_status",
            "current_status_at",
            "requested_amount",
            "is_stale",
        )
        .orderBy(F.asc_nulls_last("current_status_at"))
    )


def application_timeline(event_fact: DataFrame, application_id: str) -> DataFrame:
    """One application's events in sequence."""
    return (
        event_fact.where(F.col("application_id") == F.lit(application_id))
        .select(
            "event_sequence_number",
            "status",
            "status_at",
            "decision_outcome",
            "decline_reason_code",
            "event_source",
        )
        .orderBy("event_sequence_number")
    )


def _stage_counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("submitted"),
        _n_if(F.col("underwriting_started_at").isNotNull()).alias("reached_underwriting"),
        _n_if(F.col("first_decisioned_at").isNotNull()).alias("reached_decision"),
        _n_if(F.col("is_funded")).alias("funded"),
    ]


def conversion_by_product_channel(fact: DataFrame) -> DataFrame:
    """Stage counts, declines and overall conversion per (product, channel)."""
    return (
        fact.groupBy("product_type", "channel")
        .agg(*_stage_counts(), _n_if(F.col("is_declined")).alias("declined"))
        .withColumn("pct_overall_conversion", pct(F.col("funded"), F.col("submitted")))
    )


def funnel_by_product_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Stage counts and overall conversion per (category, active flag); unknown
    products form the (NULL, NULL) group."""
    dim = products.select("product_type", "product_category", F.col("is_active"))
    joined = fact.drop("product_category").join(dim, on="product_type", how="left")
    return (
        joined.groupBy("product_category", "is_active")
        .agg(*_stage_counts())
        .withColumn("pct_overall_conversion", pct(F.col("funded"), F.col("submitted")))
    )


def weekly_cohort_conversion(fact: DataFrame) -> DataFrame:
    """Funnel progress of weekly submission cohorts (weeks start on Monday)."""
    return (
        fact.where(F.col("submitted_at").isNotNull())
        .groupBy(F.trunc(F.to_date("submitted_at"), "week").alias("cohort_week"))
        .agg(
            F.count(F.lit(1)).alias("submitted"),
            _n_if(F.col("underwriting_started_at").isNotNull()).alias("reached_underwriting"),
            _n_if(F.col("first_decisioned_at").isNotNull()).alias("reached_decision"),
            _n_if(F.col("is_funded")).alias("funded"),
            _n_if(F.col("is_withdrawn")).alias("withdrawn"),
            _n_if(F.col("is_expired")).alias("expired"),
            _n_if(F.col("is_declined")).alias("declined"),
            _n_if(~F.col("is_terminal")).alias("still_open"),
        )
        .withColumn("pct_funded", pct(F.col("funded"), F.col("submitted")))
    )


def time_to_fund_curve(fact: DataFrame, days: tuple[int, ...] = (1, 7, 14, 30)) -> DataFrame:
    """Per monthly submission cohort, applications funded within each number of
    days of submission (exact elapsed time), and funded at all."""
    elapsed = F.col("funded_at") - F.col("submitted_at")
    within = {
        f"funded_{d}d": _n_if(F.col("funded_at").isNotNull() & (elapsed <= F.lit(timedelta(days=d))))
        for d in days
    }
    return (
        fact.where(F.col("submitted_at").isNotNull())
        .groupBy(F.trunc(F.to_date("submitted_at"), "month").alias("cohort_month"))
        .agg(
            F.count(F.lit(1)).alias("applications"),
            *[v.alias(k) for k, v in within.items()],
            _n_if(F.col("is_funded")).alias("funded_ever"),
        )
    )


def stage_duration_stats(fact: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Count, mean, exact median, exact interpolated 90th percentile, min and max
    of each step duration. The four steps are unpivoted into one column so that
    one aggregation computes all of them."""
    steps = [name for name, _, _ in spec.durations]
    long = fact.select(
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("step"), F.col(s).alias("hours")) for s in steps])
        ).alias("d")
    ).select("d.step", "d.hours")
    stats = (
        long.where(F.col("hours").isNotNull())
        .groupBy("step")
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.avg("hours").alias("avg_hours"),
            F.median("hours").alias("median_hours"),
            F.percentile("hours", 0.9).alias("p90_hours"),
            F.min("hours").alias("min_hours"),
            F.max("hours").alias("max_hours"),
        )
    )
    all_steps = fact.sparkSession.createDataFrame([(s,) for s in steps], "step string")
    return all_steps.join(stats, "step", "left").select(
        "step",
        F.coalesce(F.col("applications"), F.lit(0)).cast("long").alias("applications"),
        F.col("avg_hours").cast("double"),
        F.col("median_hours").cast("double"),
        F.col("p90_hours").cast("double"),
        F.col("min_hours").cast("long"),
        F.col("max_hours").cast("long"),
    )


def decline_reason_trend(fact: DataFrame) -> DataFrame:
    """Final declines per decision month and reason, with the share of the month."""
    per = (
        fact.where(F.col("is_declined") & F.col("final_decision_at").isNotNull())
        .groupBy(
            F.trunc(F.to_date("final_decision_at"), "month").alias("decision_month"),
            "final_decline_reason_code",
        )
        .agg(F.count(F.lit(1)).alias("declined_applications"))
    )
    month_total = F.sum("declined_applications").over(Window.partitionBy("decision_month"))
    return per.withColumn("pct_of_month", pct(F.col("declined_applications"), month_total))


def open_inventory_by_day(fact: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Applications open at the end of each calendar day in [first_day, last_day].

    An application is open at the end of day d when submitted before the next
    midnight and not closed before it: open on days [open_day, close_day). It
    adds +1 to a running balance on its submission day and -1 on
    max(submission day, closing day); changes before the first day fold into
    it. One pass over the fact emits these few change rows per application, one
    aggregation turns them into a daily series, and a running sum over that
    (small) series gives the balance, so no application is compared with days.
    """
    closed_at = F.least(
        F.col("funded_at"),
        F.col("withdrawn_at"),
        F.col("expired_at"),
        F.when(F.col("is_declined"), F.col("final_decision_at")),
    )
    first = F.lit(first_day).cast("date")
    open_day = F.to_date("submitted_at")
    close_day = F.to_date(closed_at)

    def change(day: Column, plus: int, opened: int, closed: int) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(plus).alias("plus"),
            F.lit(opened).alias("opened"),
            F.lit(closed).alias("closed"),
        )

    changes = F.array(
        change(F.greatest(open_day, first), 1, 0, 0),
        change(open_day, 0, 1, 0),
        change(F.when(close_day.isNotNull(), F.greatest(open_day, close_day, first)), -1, 0, 0),
        change(close_day, 0, 0, 1),
    )
    daily = (
        fact.where(F.col("submitted_at").isNotNull())
        .select(F.explode(changes).alias("c"))
        .where(F.col("c.day").isNotNull())
        .groupBy(F.col("c.day").alias("day"))
        .agg(
            F.sum("c.plus").alias("net"),
            F.sum("c.opened").alias("opened"),
            F.sum("c.closed").alias("closed"),
        )
    )
    days = fact.sparkSession.range(1).select(
        F.explode(F.sequence(first, F.lit(last_day).cast("date"))).alias("day")
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(daily, "day", "left").select(
        "day",
        F.sum(F.coalesce(F.col("net"), F.lit(0))).over(running).cast("long").alias("open_applications"),
        F.coalesce(F.col("opened"), F.lit(0)).cast("long").alias("opened"),
        F.coalesce(F.col("closed"), F.lit(0)).cast("long").alias("closed"),
    )


def stale_backlog_by_status(fact: DataFrame) -> DataFrame:
    """In-flight backlog by current status and stale flag, with oldest activity."""
    return (
        fact.where(~F.col("is_terminal"))
        .groupBy("current_status", "is_stale")
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.min("current_status_at").alias("oldest_activity_at"),
            F.sum("requested_amount").cast("decimal(28,3)").alias("requested_total"),
        )
    )


def applicant_history(fact: DataFrame) -> DataFrame:
    """Per applicant: distinct applications, funded and declined ones, and first
    and last creation time. Repeated records of one application count once: the
    rows are first reduced to one per (applicant, application)."""
    per_app = (
        fact.where(F.col("applicant_id").isNotNull())
        .groupBy("applicant_id", "application_id")
        .agg(
            F.max(F.coalesce(F.col("is_funded"), F.lit(False))).alias("f"),
            F.max(F.coalesce(F.col("is_declined"), F.lit(False))).alias("d"),
            F.min("created_at").alias("c0"),
            F.max("created_at").alias("c1"),
        )
    )
    return per_app.groupBy("applicant_id").agg(
        F.count("application_id").alias("applications"),
        F.count_if(F.col("application_id").isNotNull() & F.col("f")).cast("long").alias("funded_applications"),
        F.count_if(F.col("application_id").isNotNull() & F.col("d")).cast("long").alias("declined_applications"),
        F.min("c0").alias("first_created_at"),
        F.max("c1").alias("last_created_at"),
    )


def current_status_distribution(fact: DataFrame) -> DataFrame:
    return fact.groupBy("current_status", "furthest_stage_reached").agg(
        F.count(F.lit(1)).alias("applications"),
        _n_if(F.col("is_terminal")).alias("terminal"),
        _n_if(F.col("is_stale")).alias("stale"),
    )


def withdrawals_after_approval(fact: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Approved applications withdrawn (not before the final decision) and not
    funded, per (channel, product)."""
    approved = fact.where(F.col("final_decision_outcome") == F.lit(spec.approved))
    cond = (
        F.col("withdrawn_at").isNotNull()
        & (F.col("withdrawn_at") >= F.col("final_decision_at"))
        & F.col("funded_at").isNull()
    )
    return (
        approved.groupBy("channel", "product_type")
        .agg(F.count(F.lit(1)).alias("approved"), _n_if(cond).alias("withdrawn_after_approval"))
        .withColumn("pct_withdrawn", pct(F.col("withdrawn_after_approval"), F.col("approved")))
    )


def daily_submissions_by_channel(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("submitted_at").isNotNull())
        .groupBy(F.to_date("submitted_at").alias("day"), "channel")
        .agg(
            F.count(F.lit(1)).alias("submitted"),
            _n_if(F.col("is_funded")).alias("funded"),
            F.sum("requested_amount").cast("decimal(28,3)").alias("requested_total"),
        )
    )


def amount_capture_by_channel(apps: DataFrame) -> DataFrame:
    """Per cleaned channel: records, amounts present, negatives, total and mean."""
    amt = F.col("requested_amount")
    return apps.groupBy("channel").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(amt).alias("with_amount"),
        _n_if(amt < F.lit(0)).alias("negative_amounts"),
        F.sum(amt).cast("decimal(28,3)").alias("total_amount"),
        F.avg(amt).cast("double").alias("avg_amount"),
    )


def restate_stale_flags(
    fact: DataFrame, as_of: str | datetime, stale_after: timedelta = DEFAULT_SPEC.stale_after
) -> DataFrame:
    """Stored in-flight rows with their stored flag and the flag at a new as-of."""
    cutoff = as_of_literal(as_of) - F.lit(stale_after)
    return fact.where(~F.col("is_terminal")).select(
        "application_id",
        "current_status",
        "current_status_at",
        F.col("is_stale").alias("stored_is_stale"),
        (F.col("current_status_at") < cutoff).alias("is_stale"),
    )


# Age buckets of the in-flight queue: (label, lower bound in days, upper bound).
AGING_BUCKETS = (("0-1d", 0, 1), ("1-3d", 1, 3), ("3-7d", 3, 7), ("7-14d", 7, 14), ("14d+", 14, None))


def in_flight_aging(fact: DataFrame, as_of: str | datetime) -> DataFrame:
    """The operations queue by age: non-terminal applications per current status
    and days since their latest event at ``as_of`` (buckets 0-1, 1-3, 3-7, 7-14
    and 14+ days, lower bound inclusive; ``no_activity`` without events), with
    requested totals and the oldest activity."""
    age = F.col("current_status_at")
    now = as_of_literal(as_of)
    bucket = F.when(age.isNull(), F.lit("no_activity"))
    for label, lo, hi in AGING_BUCKETS:
        cond = age <= now - F.lit(timedelta(days=lo))
        if hi is not None:
            cond = cond & (age > now - F.lit(timedelta(days=hi)))
        bucket = bucket.when(cond, F.lit(label))
    bucket = bucket.otherwise(F.lit("future"))
    return (
        fact.where(~F.col("is_terminal"))
        .groupBy("current_status", bucket.alias("age_bucket"))
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.sum("requested_amount").cast("decimal(28,3)").alias("requested_total"),
            F.min("current_status_at").alias("oldest_activity_at"),
        )
    )


def decision_turnaround_by_product(fact: DataFrame) -> DataFrame:
    """Per product and month of first decision: decided applications and the mean
    and exact median clock hours from underwriting to first decision, to 1
    decimal."""
    hours = F.col("hours_underwriting_to_decision")
    return (
        fact.where(F.col("first_decisioned_at").isNotNull())
        .groupBy(
            "product_type",
            F.trunc(F.to_date("first_decisioned_at"), "month").alias("decision_month"),
        )
        .agg(
            F.count(F.lit(1)).alias("decided_applications"),
            F.count(hours).alias("with_underwriting"),
            round1(F.avg(hours)).alias("avg_hours_underwriting_to_decision"),
            round1(F.median(hours)).alias("median_hours_underwriting_to_decision"),
        )
    )


def applicant_repeat_rate(
    fact: DataFrame, within: timedelta = timedelta(days=90), hot_rows: int | None = None
) -> DataFrame:
    """Per channel of the declined record: final declines (with a decision time
    and an applicant), how many were followed by an application record of the
    same applicant created after the decision and at most ``within`` later, and
    that share.

    Creations and declines of an applicant form one time line; ordered from the
    latest event backwards (a creation at the very decision time does not count
    as later), the earliest later creation of each decline is a running minimum
    over the rows before it. ``sequence_within`` computes it without putting a
    frequent applicant (a broker) in one task and without pairing records."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    people = fact.where(F.col("applicant_id").isNotNull())
    creates = people.where(F.col("created_at").isNotNull()).select(
        "applicant_id",
        F.col("created_at").alias("t"),
        F.lit(0).alias("kind"),
        F.lit(None).cast("string").alias("channel"),
        F.col("created_at").alias("create_t"),
    )
    declines = people.where(F.col("is_declined") & F.col("final_decision_at").isNotNull()).select(
        "applicant_id",
        F.col("final_decision_at").alias("t"),
        F.lit(1).alias("kind"),
        "channel",
        F.lit(None).cast("timestamp_ntz").alias("create_t"),
    )
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col("t"))
    latest_first = F.struct((-micros).alias("neg_t"), (-F.col("kind")).alias("neg_kind"))
    timeline = sequence_within(
        creates.unionByName(declines), "applicant_id", latest_first, min_before=["create_t"], hot_rows=hot_rows
    )
    later = F.col("min_before_create_t")
    reapplied = later.isNotNull() & (later <= F.col("t") + F.lit(within))
    return (
        timeline.where(F.col("kind") == 1)
        .groupBy("channel")
        .agg(F.count(F.lit(1)).alias("declined"), _n_if(reapplied).alias("reapplied_90d"))
        .withColumn("pct_reapplied", pct(F.col("reapplied_90d"), F.col("declined")))
    )


def month_end_restatements(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per month and status, the applications that entered the status in that month, as
    known when the month ended and as known now.

    One aggregation per application and status gives both. Of the months with an event
    that arrived in time, only the first can have counted the application. It did unless
    an event of an earlier month had come in late by then."""
    month = F.trunc(F.to_date("status_at"), "month")
    arrived = F.trunc(F.to_date("received_at"), "month")
    listed = events.where(
        F.col("application_id").isNotNull() & F.col("status_at").isNotNull() & F.col("status").isin(list(spec.statuses))
    )
    entered = listed.groupBy("application_id", "status").agg(
        F.min(month).alias("now"),
        F.min(F.when(arrived <= month, month)).alias("in_time"),
        F.min(F.when(arrived > month, arrived)).alias("late_since"),
    )
    then = F.when(F.col("late_since").isNull() | (F.col("late_since") > F.col("in_time")), F.col("in_time"))
    counted = entered.withColumn("then", then).select("status", "now", "then", F.explode(F.array_distinct(F.array("now", "then"))).alias("month"))
    was, is_now = (F.coalesce(F.col(c) == F.col("month"), F.lit(False)) for c in ("then", "now"))
    return (
        counted.where("month is not null")
        .groupBy("month", "status")
        .agg(
            F.count_if(was).alias("at_month_end"),
            F.count_if(is_now).alias("known_now"),
            F.count_if(is_now & ~was).alias("added"),
            F.count_if(was & ~is_now).alias("removed"),
        )
    )


def conversion_change_drivers(fact: DataFrame) -> DataFrame:
    """Each month's change in overall conversion, split by product and channel: what comes
    from the segment's share of the applications, and what from its own conversion.

    A month needs applications in the month before it. The effects of a month add up to
    its change in percentage points, rounding aside."""
    segment = ["product_type", "channel"]
    months = (
        fact.where("submitted_at is not null")
        .groupBy(F.trunc(F.to_date("submitted_at"), "month").alias("cohort_month"), *segment)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_funded").alias("funded"))
    )
    none = F.lit(0).cast("long")
    now = months.withColumns({"n0": none, "funded0": none})
    before = months.select(
        F.add_months("cohort_month", 1).alias("cohort_month"), *segment, none.alias("n"), none.alias("funded"), F.col("n").alias("n0"), F.col("funded").alias("funded0")
    )
    counts = ["n", "funded", "n0", "funded0"]
    both = now.unionByName(before).groupBy("cohort_month", *segment).agg(*[F.sum(c).alias(c) for c in counts])
    # One row per month and segment is left, so a window per month is small.
    month = Window.partitionBy("cohort_month")
    both = both.withColumns({f"all_{c}": F.sum(c).over(month) for c in counts}).where("all_n > 0 and all_n0 > 0")

    def percent(part: str, whole: str) -> Column:
        return F.try_divide(F.lit(100.0) * F.col(part), F.col(whole))

    share, share0 = F.col("n") / F.col("all_n"), F.col("n0") / F.col("all_n0")
    overall0 = percent("all_funded0", "all_n0")
    rate0 = F.coalesce(percent("funded0", "n0"), overall0)
    mix = (share - share0) * (rate0 - overall0)
    rate = F.coalesce(share * (percent("funded", "n") - rate0), F.lit(0.0))
    return both.select(
        "cohort_month",
        *segment,
        F.col("n").alias("submitted"),
        F.col("n0").alias("previous_submitted"),
        F.round(mix, 4).alias("mix_effect"),
        F.round(rate, 4).alias("rate_effect"),
    )


def decision_latency(fact: DataFrame, within: timedelta) -> DataFrame:
    """Per product and week of the first decision, the decided applications and those whose
    decision came more than ``within`` after underwriting started, in exact time."""
    decided = fact.where("underwriting_started_at is not null and first_decisioned_at is not null")
    late = F.count_if(F.col("first_decisioned_at") > F.col("underwriting_started_at") + F.lit(within))
    week = F.trunc(F.to_date("first_decisioned_at"), "week").alias("decision_week")
    return decided.groupBy("product_type", week).agg(
        F.count(F.lit(1)).alias("decided_applications"),
        late.alias("late_applications"),
        pct(late, F.count(F.lit(1))).alias("pct_late"),
    )


def dashboard_metrics(fact: DataFrame) -> DataFrame:
    """The dashboard's reports in one long table: a row per report, segment and metric.

    Funnel conversion has no segment; the others have their channel, decline reason or
    current status, where NULL is a segment of its own."""
    in_flight = fact.where(~F.col("is_terminal")).groupBy("current_status").agg(F.count(F.lit(1)).alias("applications"))
    sources = [
        ("funnel_conversion", funnel_conversion(fact), None),
        ("cycle_time_by_channel", cycle_time_by_channel(fact), "channel"),
        ("decline_reasons", decline_reasons(fact), "final_decline_reason_code"),
        ("in_flight", in_flight, "current_status"),
    ]
    parts = []
    for name, report, segment in sources:
        metrics = [c for c in report.columns if c != segment]
        of = F.lit(None) if segment is None else F.col(segment)
        wide = report.select(
            F.lit(name).alias("report"), of.cast("string").alias("segment"), *[F.col(c).cast("double").alias(c) for c in metrics]
        )
        parts.append(wide.unpivot(["report", "segment"], metrics, "metric", "value"))
    return reduce(DataFrame.unionByName, parts)
