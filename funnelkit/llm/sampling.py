"""Bounded samples of labelled rows to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RANGE = 2**31


def balanced_sample(df: DataFrame, by: str, each: int, key: str = "doc_id") -> DataFrame:
    """About ``each`` rows per value of ``by``, or all if there are fewer.

    A row is taken by a hash of ``key``, so the sample is the same in every run and
    under any partitioning. Values of ``by`` must be few; rows where it is null are
    left out."""
    counts = {r[by]: r["n"] for r in df.where(F.col(by).isNotNull()).groupBy(by).agg(F.count("*").alias("n")).collect()}
    draw: Column = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(_RANGE))
    taken = F.lit(False)
    for value, n in counts.items():
        taken = taken | ((F.col(by) == F.lit(value)) & (draw < int(min(1.0, each / n) * _RANGE)))
    return df.where(taken)
