"""Skew-safe ordering within groups: sequence numbers, the preceding row's values,
"anything earlier?" flags and group sizes.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task; one
retry-storm application holding a large share of the log would then be a single
straggler task that also has to sort all of its rows. Here the groups are split
in two:

* Hot keys, those with more rows than an even share of a shuffle partition (all
  rows divided by the partitions), are range-partitioned on ``(key, order)``, which
  cuts each into contiguous pieces of bounded size. The piece ids are checkpointed
  once, each piece is windowed on its own, and a small per-piece summary (row count,
  last row's values, any-flags), one row per piece, is broadcast back to stitch the
  pieces into exact group-wide results.
* All other keys use the plain window; none holds more rows than a hot key.

The hot-key list collected to the driver and the broadcast piece summary both
have a proven size bound: fewer keys than partitions, and partitions plus hot keys.
When no key is hot, the plain window is the whole plan and its output stays
hash-partitioned on the key, so a following join or aggregation on the same key
needs no new shuffle. The NULL key is an ordinary group value throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.sources.tables import work_root

_ORD = "__ord"
_PIECE = "__piece"


def _keyed_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str) -> DataFrame:
    """Join on ``cols`` with NULL matching NULL. The right side's key columns are
    renamed first so that joins between frames of one lineage stay unambiguous;
    the renamed copies are dropped from the result."""
    renamed = right.select(
        *[F.col(c).alias(f"__r{c}") if c in cols else F.col(c) for c in right.columns]
    )
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"__r{c}"))
        cond = term if cond is None else (cond & term)
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[f"__r{c}" for c in cols])


def hot_keys(df: DataFrame, key: str, hot_rows: int | None = None) -> list:
    """The values of ``key`` with more rows than an even share of a shuffle partition (or
    than ``hot_rows``). There are fewer of them than partitions."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    share = F.lit(hot_rows) if hot_rows is not None else counts.agg(F.sum("__n") / F.lit(parts)).scalar()
    return [r[0] for r in counts.where(F.col("__n") > share).select(key).collect()]


def sequence_within(
    df: DataFrame,
    key: str,
    order: Column,
    seq_col: str = "seq",
    carry: Sequence[str] = (),
    any_before: Sequence[str] = (),
    size_col: str | None = None,
    hot_rows: int | None = None,
    num_pieces: int | None = None,
    min_before: Sequence[str] = (),
    hot: list | None = None,
    sum_before: Sequence[str] = (),
) -> DataFrame:
    """Number the rows of each ``key`` group from 1 in ascending ``order``.

    ``order`` is one sortable expression (use a struct for several sort fields);
    rows equal in key and order get consecutive numbers in an unspecified order.
    Adds ``seq_col`` (long), ``prev_<c>`` for every column in ``carry`` (its value
    on the preceding row of the group, NULL on the first), ``before_<c>`` for
    every boolean column in ``any_before`` (whether any strictly earlier row of
    the group has it true), ``min_before_<c>`` for every column in
    ``min_before`` (its smallest non-NULL value on strictly earlier rows, NULL if
    none), ``sum_before_<c>`` for every column in ``sum_before`` (the sum over strictly
    earlier rows, 0 if none) and, when ``size_col`` is given, the group's row count. ``hot`` lists the keys
    to split if they are known already (see ``hot_keys``).
    """
    spark = df.sparkSession
    parts = num_pieces or int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = df.withColumn(_ORD, order)

    if hot is None:
        hot = hot_keys(base, key, hot_rows)
    if not hot:
        plain = _window_part(base, Window.partitionBy(key), seq_col, carry, any_before, size_col, min_before, sum_before)
        return plain.drop(_ORD)

    is_hot = _in_keys(F.col(key), hot)
    cold_out = _window_part(
        base.where(~is_hot), Window.partitionBy(key), seq_col, carry, any_before, size_col, min_before, sum_before
    )
    hot_out = _hot_part(base.where(is_hot), key, parts, seq_col, carry, any_before, size_col, min_before, sum_before)

    return cold_out.unionByName(hot_out).drop(_ORD)


def _in_keys(c: Column, keys: list) -> Column:
    """NULL-safe membership in a short literal key list (never NULL itself)."""
    present = [k for k in keys if k is not None]
    cond = c.isin(present) if present else F.lit(False)
    if any(k is None for k in keys):
        cond = cond | c.isNull()
    return F.coalesce(cond, F.lit(False))


def _window_part(
    df: DataFrame,
    part: Window,
    seq_col: str,
    carry: Sequence[str],
    any_before: Sequence[str],
    size_col: str | None,
    min_before: Sequence[str] = (),
    sum_before: Sequence[str] = (),
) -> DataFrame:
    w = part.orderBy(F.col(_ORD))
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    cols: dict[str, Column] = {seq_col: F.row_number().over(w).cast("long")}
    for c in carry:
        cols[f"prev_{c}"] = F.lag(c).over(w)
    for c in any_before:
        cols[f"before_{c}"] = F.coalesce(F.max(F.col(c).cast("boolean")).over(earlier), F.lit(False))
    for c in min_before:
        cols[f"min_before_{c}"] = F.min(c).over(earlier)
    for c in sum_before:
        cols[f"sum_before_{c}"] = F.coalesce(F.sum(c).over(earlier), F.lit(0))
    if size_col:
        cols[size_col] = F.count(F.lit(1)).over(part).cast("long")
    return df.withColumns(cols)


def _hot_part(
    df: DataFrame,
    key: str,
    parts: int,
    seq_col: str,
    carry: Sequence[str],
    any_before: Sequence[str],
    size_col: str | None,
    min_before: Sequence[str] = (),
    sum_before: Sequence[str] = (),
) -> DataFrame:
    # Contiguous pieces of each hot key, in order: piece i of a key holds only
    # rows ordered before those of piece i + 1. The piece ids are checkpointed
    # to the shared checkpoint folder so that the per-piece windows and the
    # piece summary below read the same assignment; a recomputation would
    # sample new range bounds. Only hot keys' rows take this path.
    work_root(df.sparkSession)
    pieces = (
        df.repartitionByRange(parts, F.col(key), F.col(_ORD))
        .withColumn(_PIECE, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = _window_part(
        pieces, Window.partitionBy(key, _PIECE), "__lseq", carry, any_before, None, min_before, sum_before
    )

    # One summary row per (key, piece): bounded by partitions + hot keys.
    summary_aggs = [F.count(F.lit(1)).alias("__pn")]
    if carry:
        last = F.struct(*[F.col(c).alias(c) for c in carry])
        summary_aggs.append(F.max_by(last, F.col(_ORD)).alias("__plast"))
    summary_aggs += [F.max(F.col(c).cast("boolean")).alias(f"__pany_{c}") for c in any_before]
    summary_aggs += [F.min(c).alias(f"__pmin_{c}") for c in min_before]
    summary_aggs += [F.sum(c).alias(f"__psum_{c}") for c in sum_before]
    summary = pieces.groupBy(key, _PIECE).agg(*summary_aggs)
    by_piece = Window.partitionBy(key).orderBy(_PIECE)
    prior = by_piece.rowsBetween(Window.unboundedPreceding, -1)
    stitched = {"__offset": F.coalesce(F.sum("__pn").over(prior), F.lit(0)).cast("long")}
    if carry:
        stitched["__prevlast"] = F.lag("__plast").over(by_piece)
    for c in any_before:
        stitched[f"__anyprior_{c}"] = F.coalesce(F.max(f"__pany_{c}").over(prior), F.lit(False))
    for c in min_before:
        stitched[f"__minprior_{c}"] = F.min(f"__pmin_{c}").over(prior)
    for c in sum_before:
        stitched[f"__sumprior_{c}"] = F.coalesce(F.sum(f"__psum_{c}").over(prior), F.lit(0))
    if size_col:
        stitched["__size"] = F.sum("__pn").over(Window.partitionBy(key)).cast("long")
    summary = summary.withColumns(stitched).select(key, _PIECE, *stitched.keys())

    # Broadcast bound: one row per (hot key, piece), and a hot key's pieces are
    # range partitions, so at most ``parts + len(hot keys)`` <= 2 * parts rows.
    joined = _keyed_join(local, F.broadcast(summary), [key, _PIECE], "inner")
    first_in_piece = F.col("__lseq") == F.lit(1)
    cols: dict[str, Column] = {seq_col: (F.col("__lseq") + F.col("__offset")).cast("long")}
    for c in carry:
        cols[f"prev_{c}"] = F.when(first_in_piece, F.col("__prevlast").getField(c)).otherwise(F.col(f"prev_{c}"))
    for c in any_before:
        cols[f"before_{c}"] = F.col(f"__anyprior_{c}") | F.col(f"before_{c}")
    for c in min_before:
        cols[f"min_before_{c}"] = F.least(F.col(f"__minprior_{c}"), F.col(f"min_before_{c}"))
    for c in sum_before:
        cols[f"sum_before_{c}"] = F.col(f"__sumprior_{c}") + F.col(f"sum_before_{c}")
    if size_col:
        cols[size_col] = F.col("__size")
    return joined.withColumns(cols).drop("__lseq", _PIECE, *stitched.keys())
