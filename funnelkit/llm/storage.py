"""Intermediate tables that several steps read.

They are written as Parquet to the shared folder of the session
(``spark.checkpoint.dir``), so a lost executor costs no recomputation and later
steps start from a short plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from funnelkit.sources.tables import new_run_root


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder and read back."""
    path = new_run_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
