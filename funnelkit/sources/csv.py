"""CSV extracts of the raw tables, the form in which the source systems deliver them.

Every file has a header. Text is quoted where it needs to be, with quotes doubled, so commas,
backslashes, line breaks and outer spaces survive. An empty field is NULL.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from funnelkit.schemas import RAW_TABLES
from funnelkit.sources.raw import SchemaDriftError, raw_table_path
from funnelkit.sources.tables import COMPRESSION, new_run_root, remove_run_root

_FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.csv"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV files, one per partition. They are compressed: quoted line
    breaks keep a file from being split anyway."""
    df.write.options(**_FORMAT, compression="gzip", timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS", emptyValue="", quoteAll=False, escapeQuotes=True).csv(path)


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The headed CSV files at ``path`` with typed columns.

    Spark compares the header of every file with ``schema`` where it reads the file. A
    header that differs, a row with too few or too many fields and a value that does not
    fit its type fail the job. As quoted text may hold line breaks, a file is read by one
    task; large tables come as many files."""
    return (
        spark.read.schema(schema)
        .options(**_FORMAT, timestampNTZFormat="yyyy-MM-dd[ ]['T']HH:mm:ss[.SSSSSS]")
        .options(mode="FAILFAST", enforceSchema=False, multiLine=True, lineSep="\n", maxCharsPerColumn=-1)
        .csv(path)
    )


def import_csv_tables(spark: SparkSession, csv_dir: str) -> str:
    """Load the extracts of all raw tables in ``csv_dir`` and store them as typed tables in
    a new folder, which every job can read. Returns that folder.

    If a table fails, the error names it and nothing stays stored."""
    target = new_run_root(spark, "csv-import")
    for name, schema in RAW_TABLES.items():
        try:
            load_csv(spark, csv_path(csv_dir, name), schema).write.parquet(raw_table_path(target, name), compression=COMPRESSION)
        except (PySparkException, Py4JJavaError) as error:
            remove_run_root(spark, target)
            raise SchemaDriftError(f"table {name}: {error}") from error
    return target
