"""Rearranged texts: exact round trips, and cuts against a plain split into units. All
texts are made up."""

from __future__ import annotations

import hashlib
import re

from hypothesis import given
from hypothesis import strategies as st

from funnelkit.llm.fill_in_middle import draws, fill_in_middle, rearrange, restore

PIECES = st.lists(st.sampled_from(["ab", "C", " ", "\n", "é", "1", "<", "P>", "<S", ">", "M", "🙂", "́"])).map("".join)


@given(PIECES, st.integers(0, 10_000))
def test_texts_are_cut_between_units_and_come_back(text, doc_id):
    draw = draws(doc_id, 1)
    n, form, before, moved, output = rearrange(text, draw, 90, 20)
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    assert n == len(units) and restore(output, form) == text
    plain = not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draw[2] % 100 >= 90
    assert (form == "plain") == plain == (before is None)
    if not plain:
        a, b = sorted((draw[0] % (n + 1), draw[1] % (n + 1)))
        assert (before, moved) == (len("".join(units[:a])), len("".join(units[a:b])))
        assert form == ("spm" if draw[3] % 100 < 20 else "psm")


def test_draws_are_groups_of_the_digest():
    digest = hashlib.sha256(b"1:42").hexdigest()
    assert draws(42, 1) == [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]


def test_documents_keep_their_text(spark):
    texts = [None, "", "one two", "<P> marked", "x " * 400_000, "one two", "é\n"]
    rows = [(k if k else None, t, "clash") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    found = {r["doc_id"]: r for r in fill_in_middle(docs).collect()}
    assert len(found) == len(texts)
    for doc_id, text, _ in rows:
        r = found[doc_id]
        assert restore(r["output"], r["form"]) == (text or "")
        assert r["restored_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
        assert r["output_sha256"] == hashlib.sha256(r["output"].encode()).hexdigest()
    assert fill_in_middle(docs.limit(0)).count() == 0
