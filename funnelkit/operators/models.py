"""Models over the application fact: funding propensity, a daily submission
forecast and a stratified audit sample. Training and scoring run on Spark
(MLlib pipelines, aggregations), never on collected rows."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


_CATEGORICAL = ("channel", "product_type", "current_status")

# The columns of the fact that tell how far an application has come.
_PROGRESS = ("underwriting_started_at", "hours_submitted_to_underwriting", "final_decision_outcome", "decision_count")


def open_moments(closed: DataFrame) -> DataFrame:
    """Closed applications as they looked when they entered each open status.

    Each gives a row for SUBMITTED, UNDERWRITING and DECISIONED, as far as it got;
    what only happened later is NULL there. ``is_funded`` stays the final outcome, so
    a model learns from the same view of an application that it will score."""
    entered = {"SUBMITTED": "submitted_at", "UNDERWRITING": "underwriting_started_at", "DECISIONED": "final_decision_at"}
    known = {"SUBMITTED": (), "UNDERWRITING": _PROGRESS[:2], "DECISIONED": _PROGRESS}
    views = F.array(
        *[
            F.when(
                F.col(at).isNotNull(),
                F.struct(F.lit(status).alias("current_status"), *[(F.col(c) if c in known[status] else F.lit(None).cast(closed.schema[c].dataType)).alias(c) for c in _PROGRESS]),
            )
            for status, at in entered.items()
        ]
    )
    seen = closed.withColumn("view", F.explode(F.array_compact(views))).drop("current_status", *_PROGRESS)
    return seen.select("*", "view.*").drop("view")


def _features(fact: DataFrame) -> DataFrame:
    amt = F.col("requested_amount").cast("double")
    return fact.select(
        "application_id",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in _CATEGORICAL],
        F.coalesce(F.log1p(F.greatest(amt, F.lit(0.0))), F.lit(0.0)).alias("log_amount"),
        amt.isNull().cast("double").alias("amount_missing"),
        F.coalesce(F.col("hours_submitted_to_underwriting").cast("double"), F.lit(-1.0)).alias("uw_hours"),
        F.coalesce(F.col("decision_count").cast("double"), F.lit(0.0)).alias("decisions"),
        F.coalesce((F.col("final_decision_outcome") == F.lit("APPROVED")).cast("double"), F.lit(0.0)).alias("approved"),
        F.coalesce(F.col("is_funded").cast("double"), F.lit(0.0)).alias("label"),
    )


def fit_funding_model(closed: DataFrame, max_iter: int = 50, reg: float = 0.01) -> PipelineModel:
    """Fit the funding model (logistic regression in an MLlib pipeline) on closed
    applications as they looked on entering each open status. Features are channel,
    product and status (one-hot), log amount and its absence, underwriting hours,
    decision count and whether the latest decision is an approval."""
    indexer = StringIndexer(
        inputCols=list(_CATEGORICAL), outputCols=[f"{c}_ix" for c in _CATEGORICAL], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in _CATEGORICAL], outputCols=[f"{c}_oh" for c in _CATEGORICAL], handleInvalid="keep"
    )
    numeric = ["log_amount", "amount_missing", "uw_hours", "decisions", "approved"]
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in _CATEGORICAL] + numeric, outputCol="features")
    lr = LogisticRegression(maxIter=max_iter, regParam=reg, labelCol="label", featuresCol="features")
    # Every stage that learns reads the features, so the fact is built for them only once.
    features = _features(open_moments(closed)).drop("application_id").persist()
    try:
        return Pipeline(stages=[indexer, encoder, assembler, lr]).fit(features)
    finally:
        features.unpersist()


def score_funding(model: PipelineModel, fact: DataFrame) -> DataFrame:
    """``application_id``, ``current_status``, ``label`` and ``p_funded`` for
    each fact row."""
    scored = model.transform(_features(fact))
    return scored.select(
        "application_id", "current_status", "label", vector_to_array("probability")[1].alias("p_funded")
    )


def funding_propensity(fact: DataFrame, max_iter: int = 50, reg: float = 0.01) -> DataFrame:
    """Train on closed (terminal) applications and score every in-flight one:
    ``application_id``, ``current_status``, ``p_funded``."""
    known = fact.where(F.col("application_id").isNotNull())
    model = fit_funding_model(known.where(F.col("is_terminal")), max_iter, reg)
    return score_funding(model, known.where(~F.col("is_terminal"))).drop("label")


def daily_submission_forecast(
    fact: DataFrame, horizon: int = 14, as_of: str | None = None, half_life_weeks: float = 3.0, z: float = 1.96
) -> DataFrame:
    """Forecast daily submissions for ``horizon`` days after the last observed day.

    The series is the count of fact rows per submission day (days without any are
    zero). Submissions stamped later than ``as_of`` come from a wrong clock and are
    left out. The forecast for a day is the median of all earlier counts of the same
    weekday, weighted to halve every ``half_life_weeks``, which ignores one-off spikes
    and outages; the interval is the median +- ``z`` times that weekday's weighted
    residual standard deviation, floored at 0. Output: ``day``, ``weekday``,
    ``forecast``, ``lower``, ``upper``, ``history_days``."""
    known = fact.where(F.col("submitted_at").isNotNull())
    if as_of is not None:
        known = known.where(F.col("submitted_at") <= F.lit(as_of).cast("timestamp_ntz"))
    daily = known.groupBy(F.to_date("submitted_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    bounds = daily.agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    last_day = bounds.select("d1").scalar()
    calendar = bounds.select(F.explode(F.sequence("d0", "d1")).alias("day"))
    weeks_ago = F.datediff(last_day, "day") / F.lit(7.0)
    recent = calendar.join(daily, "day", "left").select(
        F.dayofweek("day").alias("weekday"),
        F.coalesce("n", F.lit(0)).alias("n"),
        F.ceil(F.lit(1e6) * F.pow(F.lit(0.5), weeks_ago / F.lit(half_life_weeks))).cast("long").alias("weight"),
    )
    medians = recent.groupBy("weekday").agg(
        F.percentile("n", F.lit(0.5), F.col("weight")).alias("med"), F.count(F.lit(1)).alias("history_days")
    )
    spread = (
        recent.join(medians, "weekday")
        .groupBy("weekday", "med", "history_days")
        .agg(
            F.sqrt(F.sum(F.col("weight") * (F.col("n") - F.col("med")) ** 2) / F.sum("weight")).alias("sd")
        )
    )
    future = bounds.select(
        F.explode(F.sequence(F.date_add("d1", 1), F.date_add("d1", horizon))).alias("day")
    )
    return (
        future.withColumn("weekday", F.dayofweek("day"))
        .join(spread, "weekday", "left")
        .select(
            "day",
            "weekday",
            F.col("med").cast("double").alias("forecast"),
            F.greatest(F.col("med") - F.lit(z) * F.col("sd"), F.lit(0.0)).alias("lower"),
            (F.col("med") + F.lit(z) * F.col("sd")).alias("upper"),
            "history_days",
        )
        .orderBy("day")
    )


def stratified_audit_sample(fact: DataFrame, per_stratum: int = 25, seed: int = 20260715) -> DataFrame:
    """A reproducible sample of closed applications, about ``per_stratum`` per
    (channel, outcome) stratum. Each record gets a uniform draw from a hash of
    its id and the seed, so the same seed gives the same sample whatever the
    partitioning. A stratum keeps its draws below ``per_stratum / size``; the
    stratum sizes are one small aggregation, so no stratum is sorted or
    gathered in one task. Repeated records of an application count once. Outcome is
    funded, withdrawn, expired or declined."""
    outcome = (
        F.when(F.col("is_funded"), F.lit("FUNDED"))
        .when(F.col("is_withdrawn"), F.lit("WITHDRAWN"))
        .when(F.col("is_expired"), F.lit("EXPIRED"))
        .when(F.col("is_declined"), F.lit("DECLINED"))
    )
    values = F.struct(*[c for c in fact.columns if c != "application_id"])
    # Of several records of an application, one is taken by its values, not by chance.
    once = fact.where(F.col("is_terminal")).groupBy("application_id").agg(F.max(values).alias("v")).select("application_id", "v.*")
    closed = once.withColumn("outcome", outcome)
    draw = F.xxhash64(F.col("application_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    sizes = closed.groupBy("channel", "outcome").agg(F.count(F.lit(1)).alias("stratum_size")).select(
        F.col("channel").alias("__s_channel"), F.col("outcome").alias("__s_outcome"), "stratum_size"
    )
    keep = F.least(F.lit(1.0), F.lit(float(per_stratum)) / F.col("stratum_size"))
    joined = closed.withColumn("draw", draw).join(
        sizes,
        F.col("channel").eqNullSafe(F.col("__s_channel")) & F.col("outcome").eqNullSafe(F.col("__s_outcome")),
    )
    return joined.where(F.col("draw") < keep).select(
        "channel",
        "outcome",
        "application_id",
        "applicant_id",
        "product_type",
        "requested_amount",
        "final_decision_outcome",
        "final_decline_reason_code",
        "current_status_at",
        "stratum_size",
        "draw",
    )

