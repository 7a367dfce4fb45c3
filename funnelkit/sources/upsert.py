"""Keyed upsert and schema alignment for stored tables (which are plain Parquet,
so a merge is expressed as an anti-join plus a union and written as a new
snapshot)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sync_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Align ``df`` to ``schema``: missing columns become typed NULLs, extra
    columns are dropped and the rest are cast, in the schema's order."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(
                f.name
            )
            for f in schema.fields
        ]
    )


def merge_upsert(target: DataFrame, updates: DataFrame, key: str, replace_keys: DataFrame | None = None) -> DataFrame:
    """Rows of ``target`` whose key is not replaced, plus all of ``updates``.

    Every target row whose key appears in ``replace_keys`` (default: the keys of
    ``updates``) is removed, so an update replaces all stored rows of its key;
    nothing else is deleted. Both sides are shuffled on the key unless adaptive
    execution sees that the key set is small enough to broadcast.
    """
    keys = (replace_keys if replace_keys is not None else updates).select(key).distinct()
    kept = target.join(keys, on=key, how="left_anti")
    return kept.unionByName(updates.select(*target.columns) if set(updates.columns) == set(target.columns) else updates)
