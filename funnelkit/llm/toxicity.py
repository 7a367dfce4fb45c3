"""Toxicity categories predicted by a chain of linear classifiers.

The categories come in a fixed order. Each has a logistic model over the words and
word stems of a document and over the probabilities of all earlier categories. While a model is
fitted, those probabilities come from models that did not see the row (out of
fold), so that it learns to trust them as far as they deserve on new documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.sampling import balanced_sample

# Labelled documents with and without the first category that models are fitted
# on, about, and the words they may use.
ROWS_EACH = 3_000
MAX_WORDS = 300
# Twice the log-likelihood ratio from which a word counts as linked to a category.
LEAST_EVIDENCE = 30.0
# Lengths in bytes of the word beginnings that are used as stems.
STEMS = range(4, 9)
FOLDS = 5
RIDGE = 0.3

# Odd factors; each puts hashes in another order.
_ORDERS = np.random.default_rng(7).integers(2**63, size=8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# ASCII letters in lower case and digits stay, and so do bytes beyond ASCII.
_TABLE = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def distinct_words(text: str | None) -> set[bytes]:
    """The different words of the whole text, without case and punctuation."""
    return set((text or "").encode().translate(_TABLE).split())


def with_stems(words: set[bytes]) -> Counter[bytes]:
    """How many different words of a text are, or begin with, each word or stem.
    A stem is written with a star."""
    out = Counter(words)
    for k in STEMS:
        out.update([w[:k] + b"*" for w in words if len(w) > k])
    return out


def sketch(words: set[bytes], labels: tuple[int, ...]) -> int:
    """The labels and the word that comes first in each of several random orders, as
    one number. Near copies with equal labels mostly share it; texts that merely have
    common words do not."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    first = (hashes[:, None] * _ORDERS).min(0) if len(words) else _ORDERS
    return xxhash.xxh64_intdigest(first.tobytes() + bytes(labels)) >> 1


def fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a ridge-penalised logistic model; the last column of ``x`` is
    constant and isn't penalised."""
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], RIDGE)
    penalty[-1] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * w
        curve = (x * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        w -= step * min(1.0, 3.0 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return w


@dataclass
class ChainModel:
    """``words`` numbers the features; ``weights`` has a model for each category."""

    categories: list[str]
    words: dict[bytes, int]
    weights: list[np.ndarray] = field(default_factory=list)
    thresholds: list[float] = field(default_factory=list)
    heads: set[bytes] = field(default_factory=set)

    def row(self, words: set[bytes]) -> np.ndarray:
        """The features of a text with these words."""
        out = np.zeros(len(self.words))
        shortest = STEMS[0]
        for w in words & self.words.keys():
            out[self.words[w]] += 1
        for w in words:
            if w[:shortest] in self.heads and len(w) > shortest:
                for k in STEMS:
                    if len(w) > k and (i := self.words.get(w[:k] + b"*")) is not None:
                        out[i] += 1
        return out

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability of each category, in their order."""
        self.heads = {w[: STEMS[0]] for w in self.words if w.endswith(b"*")}
        return self.score_rows(np.array([self.row(distinct_words(t)) for t in texts]).reshape(len(texts), -1))

    def score_rows(self, x: np.ndarray) -> np.ndarray:
        found = np.zeros((len(x), 0))
        for w in self.weights:
            found = np.column_stack([found, _predict(_inputs(x, found), w)])
        return found


def _inputs(x: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    return np.column_stack([x, earlier, np.ones(len(x))])


def _predict(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))


def _best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The threshold with the best F1 on out-of-fold probabilities, set in the
    middle of the gap below it."""
    order = np.argsort(-p, kind="stable")
    right, p = np.cumsum(y[order]), p[order]
    f1 = 2 * right / (np.arange(1, len(p) + 1) + max(y.sum(), 1))
    f1[:-1][p[1:] == p[:-1]] = 0  # equal probabilities fall on the same side
    k = int(f1.argmax())
    return float((p[k] + (p[k + 1] if k + 1 < len(p) else 0)) / 2)


def fit_chain(model: ChainModel, x: np.ndarray, y: np.ndarray) -> ChainModel:
    """Fit the categories (columns of ``y``) one after the other."""
    held_out = np.zeros((len(x), 0))
    fold = np.arange(len(x)) % FOLDS
    for k in range(y.shape[1]):
        inputs, p = _inputs(x, held_out), np.zeros(len(x))
        for f in range(FOLDS):
            p[fold == f] = _predict(inputs[fold == f], fit_logistic(inputs[fold != f], y[fold != f, k]))
        model.weights.append(fit_logistic(inputs, y[:, k]))
        model.thresholds.append(_best_threshold(p, y[:, k]))
        held_out = np.column_stack([held_out, p])
    return model


def _evidence(n: str, k: str, rows: int, positives: int) -> str:
    """SQL for twice the log-likelihood ratio of a word that is in ``n`` rows, ``k``
    of them positive; 0 unless it is more frequent in positive rows."""
    part = lambda a, b: f"if({a} > 0, {a} * ln({a} / ({b})), 0)"
    inside = part(k, f"{n} * {positives / rows}") + " + " + part(f"({n} - {k})", f"{n} * {1 - positives / rows}")
    return f"if({k} * {rows} > {n} * {positives}, 2 * ({inside}), 0)"


def train(docs: DataFrame, labels: DataFrame, categories: list[str]) -> ChainModel:
    """Fit the chain on documents with labels (doc_id and a 0/1 column for each
    category; rows with a null label are left out).

    Near copies with equal labels count once, or the rare words of a copied text would seem to
    explain its label."""
    model = ChainModel(categories, {})
    known = labels.select("doc_id", *[F.col(c).cast("int").alias(c) for c in categories]).dropna().dropDuplicates(["doc_id"])
    # The sample has a bounded number of rows, so it may be broadcast.
    sample = F.broadcast(balanced_sample(known, categories[0], ROWS_EACH))

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [distinct_words(t) for t in b["text"]]
            sketches = [sketch(w, labels) for w, labels in zip(found, b[categories].itertuples(index=False, name=None))]
            yield b.drop(columns="text").assign(sketch=sketches, words=[dict(with_stems(w)) for w in found])

    labelled = docs.select("doc_id", "text").join(sample, "doc_id")
    schema = "doc_id long, " + "".join(f"{c} int, " for c in categories) + "sketch long, words map<binary, int>"
    rows = labelled.select("doc_id", *categories, "text").mapInPandas(words, schema)
    totals = rows.groupBy("sketch").agg(*[F.max(c).alias(c) for c in categories]).agg(F.count("*"), *[F.sum(c) for c in categories]).first()
    if not totals[0]:
        return model
    evidence = [_evidence("n", f"k{i}", totals[0], t) for i, t in enumerate(totals[1:]) if 0 < t < totals[0]]
    if evidence:
        once = rows.select(F.explode(F.map_keys("words")).alias("word"), "sketch", *categories).groupBy("word", "sketch").agg(
            *[F.max(c).alias(c) for c in categories]
        )
        counts = once.groupBy("word").agg(
            F.count("*").cast("double").alias("n"), *[F.sum(c).cast("double").alias(f"k{i}") for i, c in enumerate(categories)]
        )
        ranked = counts.select("word", F.greatest(F.lit(0.0), *map(F.expr, evidence)).alias("evidence"))
        top = ranked.where(F.col("evidence") >= LEAST_EVIDENCE).orderBy(F.desc("evidence"), "word").limit(MAX_WORDS)
        model.words = {bytes(r["word"]): i for i, r in enumerate(top.collect())}
    chosen = F.array(*[F.lit(w) for w in model.words]).cast("array<binary>")
    kept = F.map_filter("words", lambda word, _: F.array_contains(chosen, word))
    found = [(r["doc_id"], r["sketch"], {bytes(w): n for w, n in r["words"].items()}, r) for r in rows.withColumn("words", kept).collect()]
    found.sort(key=lambda f: (f[0], sorted(f[2].items())), reverse=True)
    found = list({f[1]: f for f in found}.values())  # of near copies, the first
    x = np.zeros((len(found), len(model.words)))
    for row, f in zip(x, found):
        for w, n in f[2].items():
            row[model.words[w]] = n
    return fit_chain(model, x, np.array([[f[3][c] for c in categories] for f in found], dtype=float))


def classify_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str]) -> DataFrame:
    """Toxicity of every whole text.

    Returns doc_id, toxic (whether the first category reaches the threshold found
    on held-out labelled rows) and ``p_<category>`` for each category. A text that
    is null or has no words, and every text if no label is known, is judged by the
    base rates and never toxic. Repeated rows get equal results; other columns are
    ignored."""
    model = train(docs, labels, categories)
    names = [f"p_{c}" for c in categories]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            toxic, p = judge(model, list(b["text"]))
            yield pd.DataFrame({"doc_id": b["doc_id"].array, "toxic": toxic} | {n: p[:, k] for k, n in enumerate(names)})

    schema = "doc_id long, toxic boolean, " + ", ".join(f"{n} double" for n in names)
    return docs.select("doc_id", "text").mapInPandas(run, schema)


def judge(model: ChainModel, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Whether each text is toxic, and the probabilities of all categories."""
    if not model.weights:
        return np.zeros(len(texts), dtype=bool), np.zeros((len(texts), len(model.categories)))
    p = model.score(texts)
    return (p[:, 0] >= model.thresholds[0]) & (p[:, 0] > model.score_rows(np.zeros((1, len(model.words))))[0, 0]), p


def drop_toxic(docs: DataFrame, labels: DataFrame, categories: list[str]) -> DataFrame:
    """``docs`` without the rows that ``classify_toxicity`` calls toxic."""
    model = train(docs, labels, categories)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b[~judge(model, list(b["text"]))[0]]

    return docs.mapInPandas(run, docs.schema)
