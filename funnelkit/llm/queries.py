"""The text operators applied to the tables of a data folder.

Every function takes (spark, data_dir) and works on all rows and whole texts of the
table it reads: ``documents``, or ``pages`` for the main text of web pages. The
vocabulary comes from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.bpe import encode_documents
from funnelkit.llm.decontamination import find_benchmark_passages
from funnelkit.llm.exact_dedup import group_equal_texts
from funnelkit.llm.fill_in_middle import fill_in_middle
from funnelkit.llm.html_text import extract_main_text
from funnelkit.llm.language_id import identify_languages
from funnelkit.llm.personal_data import find_personal_data
from funnelkit.llm.quality_forest import judge_quality
from funnelkit.llm.simhash import group_near_duplicates
from funnelkit.llm.substring_dedup import remove_repeated_passages
from funnelkit.llm.token_alignment import align_tokenizers
from funnelkit.llm.token_counts import count_tokens
from funnelkit.llm.toxicity import classify_toxicity

VOCABULARY_FILE = "word_bpe_49k.json"
ALIGNED_FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"

# The chain's order: whether a text is toxic, then whether it is toxic junk.
TOXICITY_CATEGORIES = ["toxic", "toxic_junk"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary() -> str:
    """The content of the vocabulary file."""
    return Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_text(encoding="utf-8")


def toxicity_labels(labels: DataFrame) -> DataFrame:
    """doc_id and the labels of ``TOXICITY_CATEGORIES``."""
    return labels.select("doc_id", "toxic", (F.col("toxic") * (1 - F.col("quality"))).alias("toxic_junk"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity verdict and category probabilities of every document."""
    labels = toxicity_labels(table(spark, data_dir, "labels"))
    return classify_toxicity(table(spark, data_dir, "documents"), labels, TOXICITY_CATEGORIES)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data spans of every document."""
    return find_personal_data(table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document remains without passages that stand earlier too."""
    return remove_repeated_passages(table(spark, data_dir, "documents"), keep_texts=False)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's encoding and decoding."""
    return encode_documents(table(spark, data_dir, "documents"), vocabulary(), keep=())


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy longest-match token count of every document."""
    return count_tokens(table(spark, data_dir, "documents"), vocabulary())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return group_near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, radius=3)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    return judge_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return find_benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(table(spark, data_dir, "pages"))


def equal_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return group_equal_texts(table(spark, data_dir, "documents"))


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training."""
    return fill_in_middle(table(spark, data_dir, "documents"), keep_output=False)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of the two files ``ALIGNED_FILES`` lie against each other in every document."""
    a, b = (Path(os.environ["TOKENIZER_DIR"], name).read_bytes() for name in ALIGNED_FILES)
    return align_tokenizers(table(spark, data_dir, "documents"), a.decode(), b)
