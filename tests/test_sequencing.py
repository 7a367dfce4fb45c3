"""The skew-safe sequencing equals a plain window whatever the hot-key split,
input order or partitioning, and handles NULL keys, ties and flags."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from funnelkit.functions import event_sequence_key
from funnelkit.operators.sequencing import sequence_within


def made_up_events(spark, n_hot=600, n_cold=40, seed=7):
    """Made-up rows: one hot key, a few ordinary keys, a NULL key, NULL times,
    exact duplicates and time ties."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n_hot):
        t = None if i % 97 == 0 else rnd.randint(0, 50)
        rows.append(("HOT", f"E{i:05d}", t, rnd.choice(["A", "B", "C", None]), i % 13 == 0))
    for k in range(n_cold):
        for j in range(rnd.randint(1, 6)):
            rows.append((f"K{k}", f"E9{k:03d}{j}", rnd.randint(0, 5), rnd.choice(["A", "B"]), j == 2))
    for j in range(5):
        rows.append((None, f"EN{j}", j % 2, "A", False))
    rows += rows[:7]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, event_id string, t int, status string, flag boolean")
    return df.withColumn("status_at", F.timestamp_seconds(F.col("t").cast("long") * 3600).cast("timestamp_ntz"))


def plain_window(df):
    w = Window.partitionBy("k").orderBy(event_sequence_key())
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    return df.select(
        "k",
        "event_id",
        "status_at",
        "status",
        F.row_number().over(w).cast("long").alias("seq"),
        F.lag("status").over(w).alias("prev_status"),
        F.coalesce(F.max("flag").over(earlier), F.lit(False)).alias("before_flag"),
        F.count(F.lit(1)).over(Window.partitionBy("k")).cast("long").alias("n"),
        F.min("t").over(earlier).alias("min_before_t"),
    )


def as_set(df):
    # Exact duplicates may swap numbers; compare per (key, id, time, number).
    return sorted(
        (r["k"] or "", r["event_id"], str(r["status_at"]), r["seq"], r["prev_status"] or "", r["before_flag"], r["n"], str(r["min_before_t"]))
        for r in df.collect()
    )


@pytest.mark.parametrize("hot_rows", [None, 50, 10])
@pytest.mark.parametrize("pieces", [3, 8])
def test_matches_plain_window(spark, hot_rows, pieces):
    df = made_up_events(spark)
    got = sequence_within(
        df,
        "k",
        event_sequence_key(),
        carry=["status"],
        any_before=["flag"],
        size_col="n",
        hot_rows=hot_rows,
        num_pieces=pieces,
        min_before=["t"],
    ).select("k", "event_id", "status_at", "status", "seq", "prev_status", "before_flag", "n", "min_before_t")
    assert as_set(got) == as_set(plain_window(df))


def test_input_order_and_partitioning_do_not_matter(spark):
    df = made_up_events(spark)
    a = sequence_within(df, "k", event_sequence_key(), hot_rows=20)
    b = sequence_within(df.repartition(5).orderBy(F.rand(3)), "k", event_sequence_key(), hot_rows=20)
    cols = ["k", "event_id", "seq"]
    assert sorted(map(tuple, a.select(cols).fillna("").collect())) == sorted(
        map(tuple, b.select(cols).fillna("").collect())
    )


def test_numbers_are_a_permutation_per_key(spark):
    df = made_up_events(spark)
    out = sequence_within(df, "k", event_sequence_key(), size_col="n", hot_rows=30).groupBy("k").agg(
        F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count_distinct("seq").alias("d"), F.first("n").alias("n")
    )
    for r in out.collect():
        assert (r["lo"], r["hi"], r["d"]) == (1, r["n"], r["n"])
