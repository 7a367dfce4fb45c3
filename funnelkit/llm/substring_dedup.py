"""Removal of word sequences that an earlier document, or the same one, already has.

Seeds: of every window of 20 words, the 5 consecutive words with the smallest hash
are its anchor. Equal windows have equal anchors, and neighbouring windows mostly
share one, so few positions need to be compared over all documents. Extension: where
an anchor occurs more than once, the windows around it are hashed and compared, which
extends each match word by word to both sides until it ends. A word goes if a window
over it has an earlier occurrence.

Both comparisons work alike. A task first settles what repeats within its own batch
and sends on one row for each key, so a passage that a third of all documents share
arrives as one row from each batch. Rows then meet by key, sorted, and are read as a
stream.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.words import gram_hashes, hashed_texts

WINDOW = 20
ANCHOR = 5

# A row's place: the first word's position, whether the row is known to repeat, and a
# mark of the text, which tells rows apart that share a doc_id.
_MARK_BITS = 12
_KNOWN = 1 << _MARK_BITS
_SHIFT = _MARK_BITS + 1

# The key of rows that need no comparison; no hash is likely to have it.
_NO_KEY = 0

_KEYED = "key long, doc long, at long"

# Bytes of text, packed or not, that are compared within themselves first.
SETTLED_TOGETHER = 2_000_000


def anchors_of_windows(words: np.ndarray) -> np.ndarray:
    """The position of each window's anchor, from the words' hashes."""
    if len(words) < WINDOW:
        return np.zeros(0, dtype=np.int64)
    grams = np.lib.stride_tricks.sliding_window_view(gram_hashes(words, ANCHOR), WINDOW - ANCHOR + 1)
    return grams.argmin(1) + np.arange(len(grams))


def _parts(batches: Iterator[pd.DataFrame], column: str = "packed") -> Iterator[pd.DataFrame]:
    """The batches in parts of bounded size; a longer text is a part of its own."""
    for b in batches:
        part = np.cumsum([0, *map(len, b[column])])[:-1] // SETTLED_TOGETHER
        for _, rows in b.groupby(part, sort=False):
            yield rows


def _mark(text: bytes) -> int:
    return zlib.crc32(text) % _KNOWN


def _rows(b: pd.DataFrame) -> Iterator[tuple[int, int, bytes, np.ndarray, np.ndarray, np.ndarray, int]]:
    texts = [zlib.decompress(t) for t in b["packed"]] if "packed" in b else list(b["text"])
    for k, text, starts, ends, words in hashed_texts(texts):
        yield int(b["doc"].iat[k]), _mark(text), text, starts, ends, words, k


def _after_first(key: np.ndarray, doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Of rows sorted by key, doc and place: whether each starts later than the first
    row with its key. Rows of one document that start at the same place do not."""
    starts = np.r_[True, key[1:] != key[:-1]][: len(key)]
    first = np.maximum.accumulate(np.where(starts, np.arange(len(key)), 0))
    return (doc != doc[first]) | (at >> _SHIFT != at[first] >> _SHIFT)


def _settled(keys: list[np.ndarray], docs: list[np.ndarray], places: list[np.ndarray], spread: bool) -> pd.DataFrame:
    """The rows of a part with what the part itself tells about them.

    Of equal keys the first row goes to where the key is compared, and so do other texts
    that start at the same place; equal rows go once. Later ones are known to repeat;
    they lose their key and go anywhere. With ``spread``, the first
    one is known to repeat as well."""
    if not keys:
        return pd.DataFrame({"key": [], "doc": [], "at": []})
    key, doc, at = (np.concatenate(x) for x in (keys, docs, places))
    order = np.lexsort((at, doc, key))
    key, doc, at = key[order], doc[order], at[order]
    new = np.r_[True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1]) | (at[1:] != at[:-1])]
    key, doc, at = key[new], doc[new], at[new]
    later = _after_first(key, doc, at)
    known = later | np.r_[later[1:], False] if spread else later
    return pd.DataFrame({"key": np.where(later, _NO_KEY, key), "doc": doc, "at": at | known * _KNOWN})


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in _parts(batches, "text"):
        keys, docs, places = [], [], []
        for doc, mark, _, _, _, words, _ in _rows(b):
            at = np.unique(anchors_of_windows(words))
            if len(at):
                keys.append(gram_hashes(words, ANCHOR)[at].view(np.int64))
                docs.append(np.full(len(at), doc))
                places.append(at << _SHIFT | mark)
        yield _settled(keys, docs, places, spread=True)


def _window_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in _parts(batches):
        keys, docs, places = [], [], []
        b = b[b["found"].notna()]
        for doc, mark, _, _, _, words, k in _rows(b):
            repeated = np.zeros(len(words), dtype=bool)
            repeated[_positions(b["found"].iat[k])] = True
            at = np.flatnonzero(repeated[anchors_of_windows(words)])
            if len(at):
                keys.append(gram_hashes(words, WINDOW)[at].view(np.int64))
                docs.append(np.full(len(at), doc))
                places.append(at << _SHIFT | mark)
        yield _settled(keys, docs, places, spread=False)


def _positions(parts: list[bytes] | None) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype="<i4"), *(np.frombuffer(p, dtype="<i4") for p in (parts if parts is not None else []))])


def _repeated(first_too: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Reads rows sorted by key, doc and place; gives the positions whose key occurs
    again (``first_too``) or has occurred before, packed by document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[np.ndarray] = []  # the last row, whose successor may share its key
        for b in batches:
            passing = b["key"].to_numpy() == _NO_KEY
            yield _packed(b["doc"].to_numpy()[passing], b["at"].to_numpy()[passing])
            rows = [b[c].to_numpy()[~passing] for c in ("key", "doc", "at")]
            key, doc, at = [np.r_[w, x] for w, x in zip(waiting, rows)] if waiting else rows
            if not len(key):
                continue
            same = key[1:] == key[:-1]
            if first_too:
                at[1:][same] |= _KNOWN
                at[:-1][same] |= _KNOWN
            else:  # a known first row is one that waited, so all with its key are later
                at[_after_first(key, doc, at) | (key == key[0]) & (at[0] & _KNOWN > 0)] |= _KNOWN
            found = at & _KNOWN > 0
            found[-1] = False
            waiting = [x[-1:] for x in (key, doc, at)]
            yield _packed(doc[found], at[found])
        if waiting and waiting[2][0] & _KNOWN:
            yield _packed(*waiting[1:])

    return run


def _packed(doc: np.ndarray, at: np.ndarray) -> pd.DataFrame:
    mark = at & (_KNOWN - 1)
    order = np.lexsort((at, mark, doc))
    doc, mark, at = doc[order], mark[order], (at[order] >> _SHIFT).astype("<i4")
    cuts = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (mark[1:] != mark[:-1])]) if len(doc) else np.zeros(0, dtype=int)
    return pd.DataFrame({"doc": doc[cuts], "mark": mark[cuts], "found": [p.tobytes() for p in np.split(at, cuts[1:])] if len(cuts) else []})


def _compare(rows: DataFrame, first_too: bool) -> DataFrame:
    together = rows.repartition(F.when(F.col("key") == _NO_KEY, F.xxhash64("doc", "at")).otherwise(F.col("key"))).sortWithinPartitions("key", "doc", "at")
    found = together.mapInPandas(_repeated(first_too), "doc long, mark long, found binary")
    return found.groupBy("doc", "mark").agg(F.collect_list("found").alias("found"))


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        texts = [t.encode() for t in b["text"]]
        packed = [zlib.compress(t, 1) for t in texts]
        yield pd.DataFrame({"doc_id": b["doc_id"].array, "doc": b["doc"], "mark": list(map(_mark, texts)), "packed": packed})


def remove_repeated_passages(docs: DataFrame, keep_texts: bool = True) -> DataFrame:
    """Whole texts without the words that a repeated window of 20 words covers.

    A window counts as repeated if its words also start earlier: in a document with a
    smaller doc_id, or earlier in the same one. All windows are judged on the input.
    Returns doc_id, n_words, n_removed and kept_sha256 (of the kept words joined by
    one space), and with ``keep_texts`` those words as ``kept``.

    A null text has no words. A null doc_id counts as the smallest. Rows that share a
    doc_id count as one document whose texts start at the same place, so equal rows
    leave each other alone. Other columns of ``docs`` are ignored."""
    doc: Column = F.coalesce("doc_id", F.lit(-(2**63)))
    rows = docs.select("doc_id", doc.alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    packed = rows.mapInPandas(_pack, "doc_id long, doc long, mark long, packed binary")
    anchors = _compare(rows.select("doc", "text").mapInPandas(_anchor_rows, _KEYED), first_too=True)
    # Both joins take the same rows of ``packed``, so that its shuffle is used twice.
    windows = _compare(packed.join(anchors, ["doc", "mark"], "left").mapInPandas(_window_rows, _KEYED), first_too=False)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in _parts(batches):
            out = []
            for _, _, text, starts, ends, words, k in _rows(b):
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                at = _positions(b["found"].iat[k])
                np.add.at(edges, at, 1)
                np.add.at(edges, at + WINDOW, -1)
                stays = np.flatnonzero(np.cumsum(edges)[:-1] == 0)
                kept = b" ".join([text[s:e] for s, e in zip(starts[stays].tolist(), ends[stays].tolist())])
                out.append((len(words), len(words) - len(stays), hashlib.sha256(kept).hexdigest(), kept.decode()))
            result = pd.DataFrame(out, columns=["n_words", "n_removed", "kept_sha256", "kept"])
            result.insert(0, "doc_id", b["doc_id"].array)
            yield result if keep_texts else result.drop(columns="kept")

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept string" * keep_texts
    return packed.join(windows, ["doc", "mark"], "left").mapInPandas(run, schema)
