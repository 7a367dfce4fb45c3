"""CSV extracts: exact round trips, and files that must be refused. All values are made up."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal
from pathlib import Path

import pytest

from funnelkit.plans import builds
from funnelkit.schemas import LOAN_APPLICATIONS, LOAN_PRODUCTS, RAW_TABLES
from funnelkit.sources.csv import csv_path, import_csv_tables, load_csv, write_csv
from funnelkit.sources.raw import SchemaDriftError, load_raw_tables, raw_table_path
from tests import scenarios
from tests.test_stored_changes import rows

ODD_TEXTS = ["a,b", 'say "x"', '"', "\\", "a\\", '\\"', "two\nlines", "win\r\ndows", "mac\rline", "  outer  ", " ", "#no comment", "é, ü", "'", '","']


def test_texts_times_and_nulls_survive(spark, workdir):
    at = dt.datetime(2026, 3, 1, 23, 59, 59, 123456)
    data = [(f"APP-{k}", None if k % 3 else text, text, "web", Decimal("1.250"), at, text) for k, text in enumerate(ODD_TEXTS)]
    data.append((None,) * 7)
    data.append(("APP-99", "", "x", "web", None, None, ""))
    df = spark.createDataFrame(data, LOAN_APPLICATIONS).repartition(3)
    write_csv(df, f"{workdir}/apps.csv")
    assert len(list(Path(f"{workdir}/apps.csv").glob("*.csv.gz"))) == 3
    wanted = df.na.replace("", None)
    assert rows(load_csv(spark, f"{workdir}/apps.csv", LOAN_APPLICATIONS)) == rows(wanted)


@pytest.fixture()
def extracts(spark, workdir) -> str:
    folder = scenarios.write_tables(spark, f"{workdir}/raw")
    for name, df in load_raw_tables(spark, folder).items():
        write_csv(df.repartition(3), csv_path(f"{workdir}/csv", name))
    return f"{workdir}/csv"


def test_build_equals_the_one_from_tables(spark, extracts, workdir):
    built = builds.build_from_csv(spark, extracts, out_dir=f"{workdir}/marts")
    assert rows(built) == rows(builds.full_build(spark, f"{workdir}/raw"))


HEADER = ",".join(LOAN_PRODUCTS.names)


@pytest.mark.parametrize(
    "content",
    [
        HEADER.replace("min_amount,max_amount", "max_amount,min_amount") + "\nx,X,c,1,2,true\n",
        HEADER.replace("is_active", "active") + "\nx,X,c,1,2,true\n",
        HEADER + "\nx,X,c,1,2\n",
        HEADER + "\nx,X,c,1,2,true,3\n",
        HEADER + "\nx,X,c,one,2,true\n",
    ],
)
def test_one_bad_file_stores_nothing(spark, extracts, content):
    Path(csv_path(extracts, "loan_products"), "more.csv").write_text(content)
    root = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(root))
    with pytest.raises(SchemaDriftError, match="table loan_products"):
        import_csv_tables(spark, extracts)
    assert set(os.listdir(root)) == before


def test_every_file_of_a_table_is_checked(spark, workdir):
    folder = scenarios.write_tables(spark, f"{workdir}/raw")
    path = raw_table_path(folder, "status_events")
    more = spark.read.parquet(path)
    more.drop("decision_outcome").write.mode("append").parquet(path)
    with pytest.raises(SchemaDriftError, match="status_events: missing column decision_outcome"):
        builds.ingest_raw_tables(spark, folder, out_dir=f"{workdir}/out")
    assert not os.path.exists(f"{workdir}/out")
