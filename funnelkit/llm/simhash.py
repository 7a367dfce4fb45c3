"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

Every table keeps the fingerprint bits that one mask selects. The masks come from
a linear code: give each bit a non-zero vector of radius + 1 binary digits, and let
mask t keep the bits whose vector has an odd product with t. The vectors of any
``radius`` bits leave some t that is orthogonal to all of them, so two fingerprints
that differ in those bits alone agree in table t. No pair within the radius is
missed, and the tables number 2 ** (radius + 1) - 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.components import connected_components
from funnelkit.llm.storage import stored

SEED = 42

# Distinct fingerprints of one table entry that are compared in one step. Larger
# entries are linked through the values between two fingerprints instead.
COMPARED_TOGETHER = 8_000

_BITS = np.array([[v >> k & 1 for k in range(8)] for v in range(256)])
_BYTE_OFFSETS = np.arange(8) * 256


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text: each bit is 1 if it is set in over half of the
    hashes of all shingles, repeats included. A text without words gives 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(n))))
    count = len(words) - n + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8", count=count)
    values = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(), minlength=2048)
    ones = (values.reshape(8, 256) @ _BITS).ravel()
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``docs`` with the column ``fingerprint`` (the 64 bits as a long) in place of
    ``text``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [fingerprint(t, shingle_words) for t in batch["text"]]
            yield batch.drop(columns="text").assign(fingerprint=found)

    return docs.mapInPandas(run, docs.drop("text").withColumn("fingerprint", F.lit(0).cast("long")).schema)


def covering_masks(radius: int, bits: int = 64) -> list[int]:
    """Masks such that any two values of ``bits`` bits that differ in at most
    ``radius`` of them agree under at least one mask."""
    tables = 2 ** (radius + 1) - 1
    vectors = [i % tables + 1 for i in range(bits)]
    return [sum(1 << i for i, v in enumerate(vectors) if (v & t).bit_count() % 2) for t in range(1, tables + 1)]


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def near_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within the radius that join the same groups as all such links do."""
    left, out = prints, []
    while len(left):
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            at = waiting.pop()
            near = np.bitwise_count((left ^ at).view(np.uint64)) <= radius
            found = left[near]
            out += [(int(at), int(x)) for x in found]
            waiting += list(found)
            left = left[~near]
    return out


def _links_of_entries(entries: DataFrame, radius: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [x for prints in batch["prints"] for x in near_links(np.asarray(prints, dtype=np.int64), radius)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    grouped = entries.groupBy("table", "key").agg(F.collect_list("fingerprint").alias("prints"))
    return grouped.select("prints").mapInPandas(run, "a long, b long")


def _links_through_middles(entries: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Links of large entries without comparing all their pairs.

    Two values within the radius have a value between them: up to half of the
    radius from one and the rest from the other. Each fingerprint names the values
    around it that agree with its table entry; whoever names the same value as a
    fingerprint in its near half is linked to that one. A value can be named only
    by as many fingerprints as lie around it, so no group is large."""
    near, far = radius // 2, radius - radius // 2
    flips = []
    for mask in masks:
        free = [1 << i for i in range(64) if not mask >> i & 1]
        flips.append([(n, _signed(sum(c))) for n in range(far + 1) for c in combinations(free, n)])
    table = F.array(*[F.from_json(F.lit(str([{"n": n, "x": x} for n, x in f]).replace("'", '"')), "array<struct<n:int,x:long>>") for f in flips])
    around = entries.select("table", "fingerprint", F.explode(F.element_at(table, F.col("table") + 1)).alias("f")).select(
        "table", "fingerprint", F.col("f.n").alias("n"), F.col("fingerprint").bitwiseXOR(F.col("f.x")).alias("middle")
    )
    hubs = around.groupBy("table", "middle").agg(
        F.min(F.when(F.col("n") <= near, F.col("fingerprint"))).alias("a"), F.collect_set("fingerprint").alias("others")
    )
    return hubs.where("a is not null and size(others) > 1").select("a", F.explode("others").alias("b")).where("a != b")


def fingerprint_links(prints: DataFrame, radius: int, together: int = COMPARED_TOGETHER) -> DataFrame:
    """Links (a, b) that join the distinct values of ``prints`` (fingerprint long)
    into the groups that all links within ``radius`` bits make."""
    masks = covering_masks(radius)
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(_signed(m))) for m in masks])
    keyed = prints.select("fingerprint", F.posexplode(keys).alias("table", "key"))
    shared = keyed.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1")
    entries = stored(keyed.join(shared, ["table", "key"]), "simhash-entries")
    small = _links_of_entries(entries.where(F.col("n") <= together), radius)
    return small.unionByName(_links_through_middles(entries.where(F.col("n") > together), masks, radius))


def group_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Fingerprint and group of every document.

    Returns doc_id, fingerprint (16 lowercase hex digits) and component_id, the
    smallest doc_id that links of at most ``radius`` differing bits reach from the
    row. Texts without words, null included, share the fingerprint zero and are
    linked like others. Repeated rows stay; a null doc_id never names a group
    unless all ids of the group are null. Other columns of ``docs`` are ignored."""
    rows = stored(with_fingerprints(docs.select("doc_id", "text"), shingle_words), "simhash-rows")
    groups = _grouped(rows.select("fingerprint", F.col("doc_id").alias("first")), radius)
    first = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = groups.join(first, "component").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _grouped(rows: DataFrame, radius: int) -> DataFrame:
    """Each fingerprint of ``rows`` (fingerprint, first) with its smallest ``first``
    and the component, named by one of the fingerprints in it."""
    prints = stored(rows.groupBy("fingerprint").agg(F.min("first").alias("first")), "simhash-prints")
    found = connected_components(fingerprint_links(prints, radius)).withColumnRenamed("node", "fingerprint")
    return prints.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates: the one with
    the smallest doc_id, or one of them if that id repeats. A null id comes last. Groups
    are told apart by their fingerprints, so ids may repeat or be null. Null and empty
    texts are near duplicates of each other. All columns stay, whatever their names."""
    # Two hashes tell rows apart, so the texts are fingerprinted once and moved once.
    hashes = [F.xxhash64(F.lit(seed), "doc_id", "text").alias(name) for seed, name in enumerate(("h1", "h2"))]
    rows = stored(with_fingerprints(docs.select("doc_id", "text", *hashes), shingle_words), "simhash-rows")
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "h1", "h2").alias("first")
    groups = _grouped(rows.select("fingerprint", first), radius)
    kept = groups.groupBy("component").agg(F.min("first").alias("first")).select("first.h1", "first.h2")
    whole = docs.select(F.struct("*").alias("row"), *hashes)
    return whole.join(kept, ["h1", "h2"]).dropDuplicates(["h1", "h2"]).select("row.*")
