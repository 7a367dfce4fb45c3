"""Typed reads of the three raw source tables.

The declared schema is authoritative: a file whose column is missing or carries
another type fails the read with an error naming the table, before any job runs.
Only footers are consulted for the check, so it costs no data scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from funnelkit.schemas import RAW_TABLES

FOOTERS_AT_ONCE = 16


class SchemaDriftError(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def raw_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaDriftError`` naming ``name`` if ``found`` lacks a declared
    field or types one differently. Extra columns are ignored."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {have[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaDriftError(f"table {name}: " + "; ".join(problems))


def read_raw_table(
    spark: SparkSession, path: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read one raw Parquet table with its declared schema (nothing inferred):
    the stored column types must equal the declared ones, and the result has
    exactly the declared columns in the declared order."""
    declared = schema if schema is not None else RAW_TABLES[name]
    check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


def check_files(spark: SparkSession, path: str, name: str, declared: T.StructType) -> None:
    """Check every file of a table, as ``check_schema`` does. Spark alone looks at one of
    them and reads a column that another one lacks as NULL. The footers are read by small
    jobs that run side by side."""
    files = [unquote(f) for f in spark.read.schema(declared).parquet(path).inputFiles()]
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for found in pool.map(lambda f: spark.read.parquet(f).schema, files):
            check_schema(name, found, declared)


def load_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three raw inputs under ``data_dir`` as typed DataFrames, with every file checked."""
    for name, declared in RAW_TABLES.items():
        check_files(spark, raw_table_path(data_dir, name), name, declared)
    return {
        name: read_raw_table(spark, raw_table_path(data_dir, name), name)
        for name in RAW_TABLES
    }
