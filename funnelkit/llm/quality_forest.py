"""Quality rules on whole texts, with an isolation forest over their statistics.

Fixed rules reject texts that are too short or repeat themselves too much. The
forest looks at all statistics together: random splits part an unusual document
from the others after few steps, so a short path marks an anomaly. Trees grow on many
good rows and a few bad ones, and those that part the bad ones soonest are kept. How
short is too short is set on labelled rows of both kinds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.sampling import balanced_sample
from funnelkit.llm.storage import stored
from funnelkit.llm.words import gram_hashes, hashed_texts

LEAST_WORDS = 20
WINDOW = 8
MOST_REPEATED_PERCENT = 30

TREES = 100
# Trees that are grown to choose from.
CANDIDATES = 1_000
ROWS_PER_TREE = 64
# Bad rows among them: few, so that they remain the unusual ones.
BAD_PER_TREE = 3
# Labelled rows of each quality, about, that grow the trees and set the threshold.
ROWS_EACH = 4_000
# The share of good labelled rows that the threshold may reject if no bad one is known.
GOOD_LOST = 0.002

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), range(65, 91))
_CONTINUES = np.arange(256) >> 6 == 2


def text_statistics(texts: list[str | None]) -> pd.DataFrame:
    """The statistics of each text, in the order of ``STATISTICS``."""
    rows = []
    for _, text, starts, ends, hashes in hashed_texts(texts):
        data = np.frombuffer(text, dtype=np.uint8)
        chars = int((ends - starts).sum() - _CONTINUES[data].sum())
        lines = [line for line in text.split(b"\n") if line.strip()]
        repeated = _words_in_repeated_windows(hashes)
        rows.append((len(starts), chars, int(_SYMBOLS[data].sum()), len(lines) - len(set(lines)), repeated, int(_CAPITALS[data].sum())))
    return pd.DataFrame(rows, columns=STATISTICS, dtype="int64")


def _words_in_repeated_windows(words: np.ndarray) -> int:
    grams = gram_hashes(words, WINDOW)
    order = np.argsort(grams, kind="stable")
    same = grams[order][1:] == grams[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(grams), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, np.flatnonzero(twice), 1)
    np.add.at(edges, np.flatnonzero(twice) + WINDOW, -1)
    return int((np.cumsum(edges)[:-1] > 0).sum())


def features(stats: pd.DataFrame) -> np.ndarray:
    """Shares that do not depend on a text's length."""
    words, chars = np.maximum(stats["n_words"], 1), np.maximum(stats["word_chars"], 1)
    columns = [stats["n_symbols"] / chars, stats["n_dup_lines"] / words, stats["n_repeat_words"] / words, stats["n_capitals"] / chars, chars / words]
    return np.column_stack(columns).astype(float)


def _usual_path(n: int) -> float:
    """The mean path length of a search for a missing value among ``n``."""
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


@dataclass
class IsolationForest:
    """Trees as arrays with a row for each node: the feature and value of its split,
    and the path length where it ends. Node i has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray
    value: np.ndarray
    length: np.ndarray
    depth: int

    @classmethod
    def grow(cls, x: np.ndarray, good: np.ndarray, seed: int = 11) -> IsolationForest:
        """The trees that tell good and bad rows apart best; without bad rows, the first ones."""
        rng = np.random.default_rng(seed)
        depth = int(np.ceil(np.log2(ROWS_PER_TREE)))
        usual, unusual = np.flatnonzero(good), np.flatnonzero(~good)
        n_bad = min(BAD_PER_TREE, len(unusual))
        n_good = min(ROWS_PER_TREE - n_bad, len(usual))
        trees = CANDIDATES if n_bad else TREES
        shape = trees, 2 ** (depth + 1) - 1
        forest = cls(np.full(shape, -1), np.zeros(shape), np.zeros(shape), depth)
        for tree in range(trees):
            rows = x[np.r_[rng.choice(usual, n_good, replace=False), rng.choice(unusual, n_bad, replace=False)]]
            waiting = [(0, 0, rows)]
            while waiting:
                node, level, rows = waiting.pop()
                spread = np.flatnonzero(np.ptp(rows, axis=0)) if len(rows) > 1 else []
                if level == depth or not len(spread):
                    forest.length[tree, node] = level + _usual_path(len(rows))
                    continue
                k = rng.choice(spread)
                at = rng.uniform(rows[:, k].min(), rows[:, k].max())
                forest.feature[tree, node], forest.value[tree, node] = k, at
                left = rows[:, k] <= at
                waiting += [(2 * node + 1, level + 1, rows[left]), (2 * node + 2, level + 1, rows[~left])]
        if not n_bad:
            return forest
        gaps = [(p[good].mean() - p[~good].mean()) / (p[good].std() + p[~good].std() + 1e-9) for p in forest.paths(x)]
        best = np.argsort(-np.array(gaps), kind="stable")[:TREES]
        return cls(forest.feature[best], forest.value[best], forest.length[best], depth)

    def paths(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the path length of every row."""
        rows = np.arange(len(x))
        for feature, value, length in zip(self.feature, self.value, self.length):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                k = feature[node]
                node = np.where(k < 0, node, 2 * node + 1 + (x[rows, k] > value[node]))
            yield length[node]

    def anomaly(self, x: np.ndarray) -> np.ndarray:
        """From near 0 (usual) to 1 (isolated at once)."""
        total = sum(self.paths(x), np.zeros(len(x)))
        return 2.0 ** (-total / TREES / max(_usual_path(ROWS_PER_TREE), 1))


def calibrate(scores: np.ndarray, good: np.ndarray) -> float:
    """The anomaly score above which rows are rejected.

    It has the best F1 for bad rows, which count as if they were as rare as in a tree.
    Without bad rows it leaves all but a share of ``GOOD_LOST`` of the good ones."""
    if not good.any():
        return 1.0
    if good.all():
        return float(np.quantile(scores, 1 - GOOD_LOST, method="higher"))
    values = np.unique(scores)
    above = lambda s: 1 - np.searchsorted(np.sort(s), values, side="right") / len(s)
    rare = BAD_PER_TREE / ROWS_PER_TREE
    caught, lost = rare * above(scores[~good]), (1 - rare) * above(scores[good])
    return float(values[np.argmax(2 * caught / (caught + lost + rare))])


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of every whole text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.concat([b[["doc_id"]].reset_index(drop=True), text_statistics(list(b["text"]))], axis=1)

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, " + ", ".join(f"{c} long" for c in STATISTICS))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every whole text.

    Returns doc_id, the statistics, base_failed (fewer than 20 words, or over 30
    percent of the words in repeated windows), anomaly (the forest's score) and
    kept: neither base_failed nor more anomalous than the threshold that parts good and
    bad labelled rows (``labels``: doc_id, quality 0 or 1). Null counts as a text without words, which fails.
    Without good labelled rows the fixed rules decide alone. Repeated rows get equal
    results; other columns are ignored."""
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    stats = stored(with_statistics(docs).withColumn("base_failed", failed), "quality-statistics")
    known = labels.where("quality in (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"])
    # The sample has a bounded number of rows, so it may be broadcast.
    sample = stats.where("not base_failed").join(F.broadcast(balanced_sample(known, "quality", ROWS_EACH)), "doc_id").toPandas()
    sample = sample.sort_values(list(sample.columns)).reset_index(drop=True)
    good = (sample["quality"] == 1).to_numpy()
    forest, threshold = None, 1.0
    if good.any():
        x = features(sample)
        forest = IsolationForest.grow(x, good)
        threshold = calibrate(forest.anomaly(x), good)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            scores = forest.anomaly(features(b)) if forest else np.zeros(len(b))
            yield b.assign(anomaly=scores, kept=~b["base_failed"].to_numpy(bool) & (scores <= threshold))

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in STATISTICS)
    return stats.mapInPandas(run, schema + ", base_failed boolean, anomaly double, kept boolean")
