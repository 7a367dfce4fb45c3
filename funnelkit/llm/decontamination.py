"""Documents that hold passages of a benchmark, found with spaced seeds.

A spaced seed hashes some of the words in a short stretch and ignores the others at
fixed places, so one changed word in an ignored place leaves the hash as it was.
Several seeds ignore different places. The hashes of all benchmark positions are
joined with those of all document positions; each hit fixes how the two texts lie against
each other. They are then compared word by word along their whole overlap, and the stretch
with most agreeing words counts, so foreign words beside an excerpt don't hide it.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.storage import stored

# The words that count for each seed, by their places in the stretch. All seeds share the
# first and the last one.
SEEDS = [(0, 1, 2, 4, 5, 7), (0, 1, 3, 4, 6, 7), (0, 2, 3, 5, 6, 7)]
SPAN = 8

# A passage has at least this share of agreeing words, and as many of them as the share of
# LEAST_WORDS words (or of all of a shorter item).
LEAST_WORDS = 13
LEAST_AGREEING = 0.8

# Bits of a filter per benchmark hash in it, and at most. The filters spare document hashes
# without a partner the join; a full one lets more of them through.
FILTER_BITS_EACH = 256
FILTER_BITS = 2**28


def _words(text: str) -> Column:
    """Lower-cased runs of letters and digits; none for a null text."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " ", -1))


def _end_hashes(hashed: str) -> Column:
    """A hash of the first and the last word of the stretch at every position, from the
    words' hashes."""
    n = F.greatest(F.size(hashed) - (SPAN - 1), F.lit(0))
    return F.zip_with(F.slice(hashed, 1, n), F.slice(hashed, SPAN, n), lambda x, y: F.xxhash64(x, y))


def _seed_hashes(hashed: str, positions: Column) -> Column:
    """Structs (at, hash) for every seed at the given positions."""

    def at(i: Column) -> Column:
        picked = [[F.get(hashed, i + k) for k in seed] for seed in SEEDS]
        return F.array(*[F.struct(i.alias("at"), F.xxhash64(F.lit(n), *p).alias("hash")) for n, p in enumerate(picked)])

    return F.flatten(F.transform(positions, at))


class _Filter:
    """The bits that a table of hashes sets, in a column of longs."""

    def __init__(self, hashes: DataFrame, name: str):
        """``hashes`` has one column, hash."""
        wanted = max(64, FILTER_BITS_EACH * hashes.count())
        self.bits, self.name = min(FILTER_BITS, 2 ** math.ceil(math.log2(wanted))), name
        slot, bit = self._place(F.col("hash"))
        places = hashes.select(slot.alias("slot"), bit.alias("bit")).distinct()
        filled = places.groupBy("slot").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
        every = hashes.sparkSession.range(self.bits // 64).select(F.col("id").cast("int").alias("slot"))
        longs = every.join(filled, "slot", "left").select(F.struct("slot", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")).alias("s"))
        self.longs = longs.agg(F.transform(F.array_sort(F.collect_list("s")), lambda s: s["bits"])).scalar()

    def _place(self, hashed: Column) -> tuple[Column, Column]:
        """The long, and the bit in it, that stand for a hash."""
        place = hashed.bitwiseAND(F.lit(self.bits - 1))
        return F.shiftright(place, 6).cast("int"), place.bitwiseAND(F.lit(63)).cast("int")

    def may_hold(self, hashed: Column) -> Column:
        slot, bit = self._place(hashed)
        return F.getbit(F.get(self.name, slot), bit) == 1


def _best_stretch() -> Column:
    """The stretch with most agreeing words as a struct (n_agreeing, n_words), or null if
    none suffices. Reads ``same`` (whether the words agree) and ``least`` (words).

    A best stretch begins and ends with a run of agreeing words. Most passages agree as a
    whole, which spares the search."""
    enough = f"s.n_agreeing >= {LEAST_AGREEING} * greatest(least, s.n_words)"
    sums = "aggregate(same, array(0), (sums, x) -> concat(sums, array(element_at(sums, -1) + int(x))))"
    firsts = "filter(sequence(0, size(same) - 1), i -> same[i] and (i = 0 or not same[greatest(i - 1, 0)]))"
    ends = "filter(sequence(1, size(same)), j -> same[j - 1] and (j = size(same) or not same[least(j, size(same) - 1)]))"
    part = "named_struct('n_agreeing', sums[j] - sums[i], 'n_words', j - i)"
    # transform over one element names the sums for use in the pairs below.
    parts = f"flatten(transform(array({sums}), sums -> flatten(transform({firsts}, i -> transform(filter({ends}, j -> j > i), j -> {part})))))"
    whole = "named_struct('n_agreeing', agreeing, 'n_words', size(same))"
    return F.expr(f"array_max(filter(if(agreeing >= {LEAST_AGREEING} * size(same), array({whole}), {parts}), s -> {enough}))")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents and the benchmark items (item_id, text) that they hold.

    Returns doc_id, item_id, n_words (of the best stretch) and n_agreeing, one
    row for each pair. Case and punctuation do not count. Texts and items that are
    null or shorter than a seed match nothing. Repeated rows add no pairs; a null
    doc_id is a document like others; further columns are ignored."""
    word_hashes = F.transform("words", lambda w: F.xxhash64(w)).alias("hashed")
    items = stored(
        benchmark.select("item_id", _words("text").alias("words")).select(
            F.monotonically_increasing_id().alias("item"), "item_id", F.col("words").alias("item_words"), word_hashes
        ),
        "benchmark-items",
    )
    long_enough = items.where(F.size("hashed") >= SPAN)
    seed = F.explode(_seed_hashes("hashed", F.sequence(F.lit(0), F.size("hashed") - SPAN)))
    seeds = stored(long_enough.select("item", seed.alias("seed")).select("item", "seed.hash", F.col("seed.at").alias("item_at")), "benchmark-seeds")
    ends = _Filter(long_enough.select(F.explode(_end_hashes("hashed")).alias("hash")), "known_ends")
    known = _Filter(seeds.select("hash"), "known_seeds")

    # Every position is looked at. Where no seed of the benchmark has both end words, none can match.
    positions = F.filter(
        F.transform(_end_hashes("hashed"), lambda x, i: F.when(ends.may_hold(x), i).otherwise(-1)), lambda i: i >= 0
    )
    candidates = stored(
        docs.select("doc_id", _words("text").alias("words"))
        .select("doc_id", "words", word_hashes)
        .withColumns({ends.name: ends.longs, known.name: known.longs})
        .select(
            # Numbered before the filter, or Spark would move the filter down and evaluate all of this anew in it.
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "words",
            F.filter(_seed_hashes("hashed", positions), lambda s: known.may_hold(s["hash"])).alias("hits"),
        )
        .where(F.size("hits") > 0),
        "benchmark-candidates",
    )
    hits = candidates.select("row", F.explode("hits").alias("hit")).select("row", "hit.at", "hit.hash")
    # How far the item's first word lies behind that of the document.
    laid = hits.join(seeds, "hash").select("row", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    ours = F.expr("slice(words, greatest(shift, 0) + 1, size(words))")
    theirs = F.expr("slice(item_words, greatest(-shift, 0) + 1, size(item_words))")
    compared = (
        laid.join(items.select("item", "item_id", "item_words"), "item")
        .join(candidates.select("row", "doc_id", "words"), "row")
        .select("doc_id", "item_id", F.least(F.lit(LEAST_WORDS), F.size("item_words")).alias("least"), ours.alias("ours"), theirs.alias("theirs"))
        .withColumn("overlap", F.expr("least(size(ours), size(theirs))"))
        .where("overlap >= least")
        .withColumn("same", F.expr("zip_with(slice(ours, 1, overlap), slice(theirs, 1, overlap), (a, b) -> a = b)"))
        .withColumn("agreeing", F.size(F.filter("same", lambda x: x)))
        .where(F.col("agreeing") >= LEAST_AGREEING * F.col("least"))
    )
    best = compared.groupBy("doc_id", "item_id").agg(F.max(_best_stretch()).alias("best")).where("best is not null")
    return best.select("doc_id", "item_id", "best.n_words", "best.n_agreeing")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage. All columns stay, and so do
    rows with a null or empty text.

    Rows are told apart by a hash of doc_id and text, as ids may be null or repeat."""
    row = F.xxhash64(docs["doc_id"], docs["text"])
    found = find_benchmark_passages(docs.select(row.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("found_row")).distinct()
    return docs.join(found, row == found["found_row"], "left_anti")
