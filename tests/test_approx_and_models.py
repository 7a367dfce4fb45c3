"""Approximate statistics stay within their stated error of the exact values;
the models give sane, reproducible outputs."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from funnelkit.functions import elapsed_seconds
from funnelkit.operators import models, profiling
from funnelkit.plans.inputs import Inputs


def _rank_ok(values, v, q, tol=0.01):
    """Within the rank tolerance, or equal to the exact nearest-rank percentile
    (the smallest value with at least q * n values at or below it)."""
    values = np.sort(np.asarray(values, float))
    n = len(values)
    below = np.searchsorted(values, v, side="right")
    nearest = values[max(int(np.ceil(q * n)) - 1, 0)]
    return abs(below - q * n) <= tol * n + 1e-9 or v == nearest


def test_cycle_time_quantiles_rank_error(spark, data_root):
    fact = Inputs(spark, f"{data_root}/sf0.01").fact()
    got = profiling.approx_cycle_time_quantiles(fact).collect()
    funded = fact.where(F.col("is_funded") & F.col("hours_submitted_to_funded").isNotNull())
    for r in got:
        vals = [x[0] for x in funded.where(F.col("channel").eqNullSafe(F.lit(r["channel"]))).select("hours_submitted_to_funded").collect()]
        assert r["funded_applications"] == len(vals)
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")):
            assert r[col] in vals and _rank_ok(vals, r[col], q)


def test_arrival_lag_quantiles_rank_error(spark, data_root):
    raw = Inputs(spark, f"{data_root}/sf0.01").raw_events.where(F.col("status_at").isNotNull())
    got = profiling.approx_arrival_lag_quantiles(raw).collect()
    lags = raw.select(profiling.source_name().alias("s"), elapsed_seconds("status_at", "received_at").alias("l"))
    for r in got:
        vals = [x[0] for x in lags.where(F.col("s").eqNullSafe(F.lit(r["source"]))).select("l").collect()]
        assert r["rows"] == len(vals)
        for q, col in ((0.5, "p50_lag_seconds"), (0.95, "p95_lag_seconds"), (0.99, "p99_lag_seconds")):
            assert min(vals) <= r[col] <= max(vals) and _rank_ok(vals, r[col], q)


def test_distinct_applicants_within_five_percent(spark, data_root):
    raw = Inputs(spark, f"{data_root}/sf0.01").raw_apps
    got = {r["day"]: r["approx_applicants"] for r in profiling.approx_daily_distinct_applicants(raw).collect()}
    exact = {
        r["day"]: r["n"]
        for r in raw.where(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.count_distinct("applicant_id").alias("n"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n + 1e-9 or (n == 0 and got[d] == 1)


def test_propensity_scores_are_probabilities_for_open_work(spark, data_root):
    fact = Inputs(spark, f"{data_root}/sf0.01").fact()
    scores = models.funding_propensity(fact)
    open_rows = fact.where(~F.col("is_terminal") & F.col("application_id").isNotNull()).count()
    vals = [r["p_funded"] for r in scores.collect()]
    assert len(vals) == open_rows
    assert all(0.0 <= v <= 1.0 for v in vals)
    # Approved applications should look more fundable than untouched submissions.
    by_status = {r[0]: r[1] for r in scores.groupBy("current_status").agg(F.avg("p_funded")).collect()}
    assert by_status["DECISIONED"] > by_status["SUBMITTED"]


def test_forecast_shape(spark, data_root):
    # The unfiltered fact has submissions stamped a year ahead.
    out = models.daily_submission_forecast(Inputs(spark, f"{data_root}/sf0.01").fact(), as_of="2026-07-15 00:00:00").collect()
    assert len(out) == 14
    assert min(r["day"] for r in out) == dt.date(2026, 7, 1)
    assert all(r["forecast"] > 0 for r in out)
    assert all(r["lower"] <= r["forecast"] <= r["upper"] for r in out)


def test_sample_is_reproducible_and_stratified(spark, data_root):
    fact = Inputs(spark, f"{data_root}/sf0.01").fact()
    a = sorted(r["application_id"] for r in models.stratified_audit_sample(fact, per_stratum=10).collect())
    b = sorted(r["application_id"] for r in models.stratified_audit_sample(fact.repartition(3), per_stratum=10).collect())
    assert a == b and len(a) > 0
    strata = models.stratified_audit_sample(fact, per_stratum=10).groupBy("channel", "outcome").count().collect()
    assert all(r["count"] <= 40 for r in strata)


def test_funding_model_is_calibrated_per_status(spark, data_root):
    fact = Inputs(spark, f"{data_root}/sf0.01").fact().where(F.col("is_terminal") & F.col("application_id").isNotNull())
    fold = F.abs(F.xxhash64("application_id")) % 5
    model = models.fit_funding_model(fact.where(fold != 0))
    held_out = models.score_funding(model, models.open_moments(fact.where(fold == 0)))
    by_status = held_out.groupBy("current_status").agg(F.avg("p_funded").alias("p"), F.avg("label").alias("y")).collect()
    assert len(by_status) == 3
    assert all(abs(r["p"] - r["y"]) < 0.05 for r in by_status)


def test_no_application_is_sampled_twice(spark, data_root):
    fact = Inputs(spark, f"{data_root}/sf0.01").fact()
    ids = [r["application_id"] for r in models.stratified_audit_sample(fact, per_stratum=10_000).collect()]
    assert len(ids) == len(set(ids))


def test_forecast_held_out_error(spark, data_root):
    fact = Inputs(spark, f"{data_root}/sf0.1").fact()
    train = fact.where(F.col("submitted_at") < F.lit("2026-06-01").cast("timestamp_ntz"))
    forecast = {r["day"]: r["forecast"] for r in models.daily_submission_forecast(train).collect()}
    actual = {
        r["day"]: r["n"]
        for r in fact.where(F.col("submitted_at").isNotNull())
        .groupBy(F.to_date("submitted_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    errors = [abs(forecast[d] - actual.get(d, 0)) / max(actual.get(d, 0), 1) for d in forecast]
    assert len(errors) == 14
    assert float(np.median(errors)) < 0.2


def test_training_builds_its_features_once(spark):
    built = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            built.add(batch.num_rows)
            yield batch

    # Made-up closed applications; every second one was funded.
    closed = spark.range(40).selectExpr(
        "cast(id as string) application_id", "if(id % 3 = 0, 'web', 'branch') channel", "'loan' product_type",
        "'FUNDED' current_status", "cast(id as decimal(18,3)) requested_amount", "timestamp_ntz'2026-01-01' submitted_at",
        "cast(null as timestamp_ntz) underwriting_started_at", "cast(null as timestamp_ntz) final_decision_at",
        "cast(null as bigint) hours_submitted_to_underwriting", "cast(null as string) final_decision_outcome",
        "cast(null as bigint) decision_count", "id % 2 = 0 is_funded",
    )
    models.fit_funding_model(closed.mapInArrow(counted, closed.schema), max_iter=3)
    assert built.value == 40
