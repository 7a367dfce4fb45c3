"""Groups of documents whose texts are equal up to white space.

Texts are compared by digests, which are merged in a tree. Every input partition
begins with its own run of digests. In each round, FAN_IN runs exchange rows: runs whose
numbers differ in one digit send each digest to the run that has the digest's own digit
there. After the last round a run's number follows from its digests alone, so equal
texts have met. A run holds a digest once, with the smallest document seen so far, so
the copies of a text that is everywhere shrink by FAN_IN per round and never meet in one
task.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.storage import stored

# Runs that are merged into one, and so the base of their numbers' digits.
FAN_IN = 16


def normalised(text: str | Column) -> Column:
    """The text with each run of white space as one space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _exchanged(round_: int) -> Column:
    """The run that a row goes to: digit ``round_`` of its run's number becomes that
    digit of its digest."""
    place = FAN_IN**round_
    digit = F.expr(f"pmod(shiftright(short, {8 * round_}), {FAN_IN})")
    return F.col("run") + (digit - F.expr(f"run div {place} % {FAN_IN}")) * place


def merge_runs(rows: DataFrame, runs: int) -> DataFrame:
    """One row per distinct (short, digest) of ``rows`` (run, short, digest, first, size):
    the smallest ``first`` and the sum of ``size``. ``short`` orders the digests of a run;
    it is a hash of 64 bits, so every merge also compares the whole digests.

    ``runs`` is the number of runs at the start; their numbers are below it."""
    round_ = 0
    while round_ == 0 or FAN_IN**round_ < runs:
        rows = (
            rows.withColumn("run", _exchanged(round_))
            .groupBy("run", "short", "digest")
            .agg(F.min("first").alias("first"), F.sum("size").alias("size"))
        )
        round_ += 1
    return rows.drop("run")


def group_equal_texts(docs: DataFrame) -> DataFrame:
    """The group of equal texts of every document, and which document of it stays.

    Returns a row for each row of ``docs``: doc_id, keep_id (smallest doc_id of the
    group), group_size, kept, and text_sha256 of the normalised text. A null text equals
    an empty one. Exactly one row of a group is kept: null ids come after all others, and
    among rows with equal ids any one stays. Other columns are ignored."""
    text = normalised("text")
    hashed = stored(
        docs.select("doc_id", text.alias("text")).select(
            "doc_id",
            F.xxhash64("text").alias("short"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.spark_partition_id().cast("long").alias("part"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "text-digests",
    )
    me = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    # As many runs as tasks of a shuffle; input partitions beyond that share a run.
    runs = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    leaves = hashed.select(
        (F.col("part") % runs).alias("run"), "short", "digest", me.alias("first"), F.lit(1).cast("long").alias("size")
    )
    copied = merge_runs(leaves, runs).where("size > 1").withColumnsRenamed({"short": "group_short", "digest": "group_digest"})
    groups = stored(copied, "text-groups")
    # Most texts have no copy. The others look their group up; adaptive execution splits
    # the rows of a large group over several tasks.
    same = (hashed["short"] == groups["group_short"]) & (hashed["digest"] == groups["group_digest"])
    alone = F.col("first").isNull()
    return hashed.join(groups, same, "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("first.row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
