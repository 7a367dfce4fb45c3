"""Aligned tokens against a comparison of all byte ranges. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from funnelkit.llm.queries import ALIGNED_FILES
from funnelkit.llm.token_alignment import Aligner, align_tokenizers
from funnelkit.llm.vocabulary import byte_characters

ODD = "a the \x20 \x20\x20 \n \t é 🙂 1 23 's <|endoftext|> <s> ▁ \x1c \xa0 \x85 漢 fi ﬁ ... \r \0 ́ word".split(" ") + [" ", "  "]


@pytest.fixture(scope="module")
def files() -> tuple[str, bytes]:
    a, b = (Path(os.environ["TOKENIZER_DIR"], name).read_bytes() for name in ALIGNED_FILES)
    return a.decode(), b


@pytest.fixture(scope="module")
def tokens_of(files):
    """(first byte, end byte, id) of the tokens of both vocabularies in a text."""
    a, b = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    byte_of = {c: k for k, c in enumerate(byte_characters())}

    def placed(spelled: list[tuple[int, bytes]], text: str) -> list[tuple[int, int, int]]:
        out, at = [], 0
        for i, data in spelled:
            out.append((at, at + len(data), i))
            at += len(data)
        return out if b"".join(data for _, data in spelled) == f" {text}".encode() else []

    def find(text: str):
        ids = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        ours = placed([(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in ids], text)
        pieces = [(i, b.id_to_piece(i)) for i in b.encode(text or "")]
        theirs = placed([(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces], text)
        return (ours, theirs) if ours and theirs else ([], [])

    return find


def described(ours, theirs) -> tuple[str, list[tuple[int, int]]]:
    """The groups as text, and every pair of tokens whose byte ranges overlap."""
    groups, start = [], 0
    for end in sorted({t[1] for t in ours} & {t[1] for t in theirs}):
        groups.append("|".join(",".join(str(i) for s, _, i in side if start <= s < end) for side in (ours, theirs)))
        start = end
    return ";".join(groups), [(x[2], y[2]) for x in ours for y in theirs if x[0] < y[1] and y[0] < x[1]]


def test_odd_texts_align_like_all_ranges(files, tokens_of):
    rng = random.Random(3)
    texts = ["".join(rng.choice(ODD) for _ in range(rng.randrange(25))) for _ in range(3_000)]
    aligner = Aligner(*files)
    aligned = 0
    for text, (n_a, n_b, n_groups, n_links, groups, links) in zip(texts, aligner.align(texts)):
        ours, theirs = tokens_of(text)
        wanted, pairs = described(ours, theirs)
        assert (n_a, n_b, n_links, groups) == (len(ours), len(theirs), len(pairs), wanted), text
        assert n_groups == (wanted.count(";") + 1 if wanted else 0)
        assert links == Counter(i * aligner.width + j for i, j in pairs)
        aligned += n_a > 0
    assert aligned > 500


@pytest.mark.parametrize("at_hand", [250_000, 4])
def test_counts_cover_all_documents(spark, files, tokens_of, at_hand):
    rng = random.Random(5)
    texts = [None, "", "▁", "one word", "one word", *(" ".join(rng.choice(["one", "words", "étude", "x1\n"]) for _ in range(9)) for _ in range(30))]
    rows = [(k if k else None, t, "clash") for k, t in enumerate(texts)] + [(500 + k, "one word", "x") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copies string").repartition(5)
    held, links = Counter(), {}
    for doc_id, text, _ in rows:
        links[doc_id] = described(*tokens_of(text or ""))
        held.update(set(links[doc_id][1]))
    most = Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    found = align_tokenizers(docs, *files, at_hand=at_hand).collect()
    assert len(found) == len(rows)
    for r in found:
        groups, pairs = links[r["doc_id"]]
        assert r["n_links"] == len(pairs)
        assert r["count_sum"] == sum(held[p] for p in pairs)
        assert r["n_best"] == sum(held[p] == most[p[0]] for p in pairs)
        assert r["groups_sha256"] == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")


def test_no_documents(spark, files):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
