"""From raw documents to encoded training text.

``STAGES`` run in order. Each reads what the one before it kept, and its result is
stored as Parquet before the next one starts, so a lost executor costs at most a part
of one stage. All but the last return the columns of ``documents``.

Stages that hand texts to Python lower the session's Arrow batch size to
``BATCH_ROWS``: a batch of Spark's default size holds tens of megabytes of text, several
times over, in the executor and in each of its Python workers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.bpe import encode_documents
from funnelkit.llm.decontamination import drop_contaminated
from funnelkit.llm.personal_data import mask_personal_data
from funnelkit.llm.queries import TOXICITY_CATEGORIES, table, toxicity_labels, vocabulary
from funnelkit.llm.simhash import keep_one_of_each_group
from funnelkit.llm.storage import stored
from funnelkit.llm.toxicity import drop_toxic


BATCH_ROWS = 1_000
# Python workers still hold memory of earlier stages when the last one starts.
CACHED_WORDS = 80_000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def short_batches(spark: SparkSession) -> None:
    """Hand at most ``BATCH_ROWS`` rows to Python at once; a lower setting stays."""
    rows = int(spark.conf.get(BATCH_SETTING))
    if not 0 < rows <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity chain rejects."""
    short_batches(spark)
    return drop_toxic(docs, toxicity_labels(table(spark, sf_dir, "labels")), TOXICITY_CATEGORIES)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    short_batches(spark)
    return keep_one_of_each_group(docs, shingle_words=3, radius=3)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    short_batches(spark)
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts that are left; the ids are the training input."""
    short_batches(spark)
    return encode_documents(docs, vocabulary(), keep=("ids",), cached=CACHED_WORDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("personal_data", mask_private),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the encoded documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
