"""Status periods, overlapping applications and sequencing sums on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from funnelkit.operators.checks import check_expression
from funnelkit.operators.periods import concurrent_applications, status_periods
from funnelkit.plans.inputs import Inputs
from tests.test_stored_changes import rows


def at(hour: int | None) -> dt.datetime | None:
    return None if hour is None else dt.datetime(2026, 1, 1) + dt.timedelta(hours=hour)


def test_periods_are_the_same_when_a_busy_application_is_split(spark, data_root):
    events = Inputs(spark, f"{data_root}/sf0.001").events
    plain = status_periods(events, hot_rows=10**9)
    assert rows(plain) == rows(status_periods(events, hot_rows=20)) == rows(status_periods(events.repartition(3)))


def test_periods_of_one_application(spark):
    log = [("1", "S", 0), ("2", "S", 1), ("2", "S", 1), ("3", "U", 1), ("4", "S", 5), ("5", None, 6), ("6", "D", None)]
    events = spark.createDataFrame([("A", e, s, at(h)) for e, s, h in log], "application_id string, event_id string, status string, status_at timestamp_ntz")
    found = sorted(map(tuple, status_periods(events).collect()))
    assert found == [("A", 1, "S", at(0), at(1), 2), ("A", 2, "U", at(1), at(5), 1), ("A", 3, "S", at(5), None, 1)]
    assert status_periods(events.limit(0)).count() == 0


@pytest.mark.parametrize("hot_rows", [None, 1])
def test_overlapping_applications(spark, hot_rows):
    spans = [
        ("touching", "a", 0, 5), ("touching", "b", 5, 9),
        ("two", "a", 0, 5), ("two", "b", 4, None), ("two", "b", 4, None), ("two", "c", 4, 4), ("two", "d", 7, 8),
        ("three", "a", 1, None), ("three", "b", 1, None), ("three", "c", 2, 3), ("three", "d", 4, 5),
        (None, "a", 0, None), (None, "b", 0, None),
    ]
    schema = "applicant_id string, application_id string, submitted_at timestamp_ntz, funded_at timestamp_ntz"
    none = F.lit(None).cast("timestamp_ntz")
    fact = spark.createDataFrame([(a, b, at(s), at(f)) for a, b, s, f in spans], schema).withColumns(
        {"withdrawn_at": none, "expired_at": none, "final_decision_at": F.col("submitted_at"), "is_declined": F.lit(None).cast("boolean")}
    )
    found = sorted(map(tuple, concurrent_applications(fact, hot_rows).collect()))
    assert found == [("three", 4, 3, at(2)), ("two", 4, 2, at(4))]


def test_an_expression_left_open_by_null_passes(spark):
    df = spark.createDataFrame([(1,), (-1,), (None,)], "v int")
    assert check_expression(df, F.col("v") > 0).collect() == [(-1,)]
