"""Groups of equal texts against a dictionary of normalised texts. All texts are made up."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from funnelkit.llm.exact_dedup import group_equal_texts, merge_runs

TEXTS = [None, "", "a b", "a  b", "a\t\nb", " a b", "a b ", "a b", "ä", "x" * 70_000, "x" * 70_000 + "y", "\x0b"]


@pytest.mark.parametrize("parts", [1, 7, 40])
def test_groups_equal_a_dictionary(spark, parts):
    rows = [(k, TEXTS[k % len(TEXTS)], "clash") for k in range(60)] + [(None, f"only {k % 3}", "x") for k in range(6)]
    rows += [(200 + k, "everywhere", None) for k in range(300)] + [(5, "twice", "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, size string").repartition(parts)
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    wanted = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        wanted += [(i, keep, len(ids), digest) for i in ids]
    found = group_equal_texts(docs).collect()
    assert sorted(map(str, wanted)) == sorted(str((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"])) for r in found)
    kept = [r for r in found if r["kept"]]
    assert len(kept) == len({r["text_sha256"] for r in kept}) == len(groups)
    assert all(r["doc_id"] == r["keep_id"] for r in kept)


def test_equal_short_hashes_do_not_join_texts(spark):
    rows = [(run, 7, bytes([run % 2]), run, 1) for run in range(40)]
    frame = spark.createDataFrame(rows, "run long, short long, digest binary, first long, size long")
    assert sorted(map(tuple, merge_runs(frame, 40).collect())) == [(7, b"\0", 0, 20), (7, b"\1", 1, 20)]


def test_no_documents(spark):
    assert group_equal_texts(spark.createDataFrame([], "doc_id long, text string").withColumn("row", F.lit(1))).count() == 0
