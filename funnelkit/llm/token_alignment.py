"""How the tokens of two tokenizers lie against each other in the same texts.

A is a byte-level BPE vocabulary, B one of sentence pieces. A token of A and one of B are
linked where they cover a common byte. Pairs that are linked in many documents show which
tokens stand for each other, for example to carry embeddings over to a new vocabulary.

Texts are shuffled by their full content, and each distinct text is encoded and aligned
once. A pair counts as often as its text occurs. The measures then go back to the
documents over a digest of the text.
"""

from __future__ import annotations

import gc
import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from funnelkit.llm.storage import stored
from funnelkit.llm.vocabulary import text_groups

# Pairs whose counts every task has at hand. Pairs that hold at least this fraction of all
# counts cannot be more; the others are joined.
AT_HAND = 250_000

# Aligned stretches that a Python worker keeps, and characters of text aligned together.
CACHED = 250_000
GROUP_CHARS = 500_000
LONGEST_CACHED = 100

# A stretch begins with the spaces before a word. Neither tokenizer has a token that
# crosses from a printed character to a space after it. White space that isn't a space
# belongs to the stretch, and so do spaces at the end of the text.
_STRETCHES = re.compile(r" +(?:[^ ]++(?<=\s) +)*+(?:[^ ]++(?: +\Z)?)?").findall

Aligned = tuple[int, int, int, str, list[int]]


class Aligner:
    """Encodes texts with both vocabularies and aligns their tokens.

    ``a`` is the content of a ``tokenizers`` JSON file, ``b`` that of a sentencepiece
    model. A pair of ids is one number: A's id times ``width``, plus B's id."""

    def __init__(self, a: str, b: bytes):
        self.a = Tokenizer.from_str(a)
        self.a.encode_special_tokens = True
        self.a.no_padding()
        self.a.no_truncation()
        self.b = SentencePieceProcessor(model_proto=b)
        if self.a.normalizer is not None:
            raise ValueError("a byte-level vocabulary that leaves texts as they are is needed")
        special = {i: t.content.encode() for i, t in self.a.get_added_tokens_decoder().items()}
        self.a_sizes = np.zeros(self.a.get_vocab_size(), dtype=np.int64)
        for token, i in self.a.get_vocab().items():  # a character stands for a byte
            self.a_sizes[i] = len(special.get(i, token))
        self.width = self.b.get_piece_size()
        pieces = map(self.b.id_to_piece, range(self.width))
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        if any(re.search("[^ ] ", piece.decode(errors="replace")) for piece in self.b_bytes):
            raise ValueError("a piece vocabulary whose words begin with their space is needed")
        self.known: dict[str, Aligned | None] = {}
        self.link_names: dict[int, str] = {}

    def align_stretches(self, stretches: list[str]) -> dict[str, Aligned | None]:
        """(tokens of A, tokens of B, groups, the groups as text, linked pairs) of each
        stretch by itself, or None where the tokens of B do not spell it.

        All begin with a space, which B adds itself. The stretches are laid end to end.
        Then the ends of all tokens cut the whole into parts that one token of A and one of
        B cover, and each part is a link."""
        b_of = dict(zip(stretches, self.b.encode([s[1:] for s in stretches], num_threads=1)))
        out: dict[str, Aligned | None] = {}
        closed, opened = [], []
        for s, ids in b_of.items():
            if b"".join([self.b_bytes[i] for i in ids]) != s.encode():
                out[s] = None
            else:
                (opened if s[-1].isspace() else closed).append(s)
        # Only a printed character at its end keeps a stretch apart from the next one.
        a_ids = self.a.encode("".join(closed), add_special_tokens=False).ids
        for s in opened:
            a_ids += self.a.encode(s, add_special_tokens=False).ids
        order = closed + opened
        if not order:
            return out
        b_ids = list(chain.from_iterable(map(b_of.__getitem__, order)))
        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        both = ends[1:] == ends[:-1]
        ends = ends[np.append(~both, True)]
        a_at, b_at = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        pairs = (np.array(a_ids)[a_at] * self.width + np.array(b_ids)[b_at]).tolist()
        shared = np.flatnonzero((a_ends[a_at] == ends) & (b_ends[b_at] == ends))
        # Most groups are a single link, and there are few different ones.
        first = np.append(0, shared[:-1] + 1)
        groups = list(map(self.link_names.get, map(pairs.__getitem__, shared.tolist())))
        unnamed = np.fromiter((name is None for name in groups), dtype=bool, count=len(groups))
        odd = np.flatnonzero(unnamed | (first < shared))
        spans = (x.tolist() for x in (odd, a_at[first[odd]], a_at[shared[odd]] + 1, b_at[first[odd]], b_at[shared[odd]] + 1))
        for g, i, j, k, m in zip(*spans):
            if j - i == m - k == 1:
                groups[g] = self.link_names[a_ids[i] * self.width + b_ids[k]] = f"{a_ids[i]}|{b_ids[k]}"
            else:
                groups[g] = f"{','.join(map(str, a_ids[i:j]))}|{','.join(map(str, b_ids[k:m]))}"
        stops = np.cumsum([len(s.encode()) for s in order])
        cuts = np.stack([np.searchsorted(e, stops) + 1 for e in (a_ends, b_ends, ends[shared], ends)], axis=1)
        before = (0, 0, 0, 0)
        for s, after in zip(order, cuts.tolist()):
            n_a, n_b, n_groups, _ = (y - x for x, y in zip(before, after))
            out[s] = n_a, n_b, n_groups, ";".join(groups[before[2] : after[2]]), pairs[before[3] : after[3]]
            before = after
        return out

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, str, Counter]]:
        """(tokens of A, tokens of B, groups, links, the groups as text, links per pair) of
        each text with a space before it. An empty text, or one that the tokens do not
        spell, has none."""
        split = [_STRETCHES(" " + t) if t else [] for t in texts]
        wanted = set(chain.from_iterable(split))
        new = [s for s in wanted if s not in self.known]
        if len(self.known) + len(new) > CACHED:
            self.known.clear()
            new = list(wanted)
        known = self.known
        known.update(self.align_stretches(new))
        for text, stretches in zip(texts, split):
            found = [known[s] for s in stretches]
            if None in found:  # what single stretches fail to spell may still join to the text
                found = list(self.align_stretches([" " + text]).values())
            if not found or None in found:
                yield 0, 0, 0, 0, "", Counter()
                continue
            n_a, n_b, n_groups = (sum(map(itemgetter(k), found)) for k in range(3))
            links = Counter(chain.from_iterable(map(itemgetter(4), found)))
            yield n_a, n_b, n_groups, links.total(), ";".join(map(itemgetter(3), found)), links
        for s in new:
            if len(s) > LONGEST_CACHED:
                del known[s]


_MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def align_texts(texts: DataFrame, a: str, b: bytes) -> DataFrame:
    """Align each row's whole ``text``; its ``key`` and ``copies`` stay.

    Adds n_a, n_b, n_groups, n_links, groups_sha256 ('' without tokens), and the linked
    pairs with the number of links of each (pairs, times)."""
    schema = "key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
    names = [column.split()[0] for column in schema.split(", ")]
    lists = [pa.list_(pa.int64()), pa.list_(pa.int32())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(a, b)
        # Nothing here refers to itself, and the collector would visit all kept stretches each time.
        gc.disable()
        for batch in batches:
            keys, copies, texts = batch.columns
            done = 0
            for group in text_groups((t.as_py() or "" for t in texts), GROUP_CHARS):
                rows = []
                for *measures, groups, links in aligner.align(group):
                    pairs = sorted(links)
                    digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                    rows.append((*measures, digest, pairs, [links[p] for p in pairs]))
                *plain, pairs, times = zip(*rows)
                columns = [keys.slice(done, len(group)), copies.slice(done, len(group)), *map(pa.array, plain)]
                columns += [pa.array(c, kind) for c, kind in zip((pairs, times), lists)]
                done += len(group)
                yield pa.RecordBatch.from_arrays(columns, names)
        gc.enable()

    return texts.select("key", "copies", "text").mapInArrow(run, schema)


def pair_counts(aligned: DataFrame, width: int) -> DataFrame:
    """(pair, documents, best) of every linked pair: how many documents hold it, and
    whether no other pair of its A id has more."""
    held = aligned.select("copies", F.explode("pairs").alias("pair"))
    counts = stored(held.groupBy("pair").agg(F.sum("copies").alias("documents")), "pair-counts")
    counts = counts.withColumn("a", F.expr(f"pair div {width}"))
    # One row per id of A, which its vocabulary bounds.
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(F.broadcast(most), "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def link_measures(aligned: DataFrame, counts: DataFrame, at_hand: int = AT_HAND) -> DataFrame:
    """(row, n_best, count_sum) of the texts in ``aligned`` (row, pairs, times)."""
    total = counts.agg(F.sum("documents").alias("n")).first()["n"] or 0
    frequent = F.col("documents") >= F.lit(total / at_hand)
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    links = links.withColumnRenamed("pairs", "pair")
    looked_up = links.join(F.broadcast(counts.where(frequent)), "pair", "left")
    rest = looked_up.where("documents is null").select("row", "times", "pair").join(counts.where(~frequent), "pair")
    both = looked_up.where("documents is not null").unionByName(rest)
    return both.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    )


def align_tokenizers(docs: DataFrame, a: str, b: bytes, at_hand: int = AT_HAND) -> DataFrame:
    """Align the tokens of two tokenizers in the whole text of every document.

    ``a`` and ``b`` are as for ``Aligner``. Returns doc_id, n_a and n_b (tokens), n_groups
    (stretches between places where tokens of both end), n_links (linked tokens), n_best
    (links whose pair no other pair of the same A id exceeds in documents), count_sum
    (documents of the pair, over all links) and groups_sha256.

    A text that is null, empty or not spelled by its tokens has zeros and an empty
    groups_sha256. Repeated rows count as documents and are returned each, null ids too;
    other columns are ignored."""
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    key = F.unhex(F.sha2("text", 256)).alias("key")
    texts = keyed.groupBy("text").agg(F.count("*").alias("copies")).select(key, "copies", "text")
    aligned = stored(align_texts(texts, a, b).withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    width = SentencePieceProcessor(model_proto=b).get_piece_size()
    counts = stored(pair_counts(aligned, width), "pairs")
    sums = link_measures(aligned, counts, at_hand)
    none = F.lit(0).cast("long")
    measures = stored(
        aligned.join(sums, "row", "left").select(
            "key", *_MEASURES, F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256"
        ),
        "alignment-measures",
    )
    return keyed.select("doc_id", key).join(measures, "key").select("doc_id", *_MEASURES, "n_best", "count_sum", "groups_sha256")
