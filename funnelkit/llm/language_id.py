"""Language identification with error-correcting output codes.

Every language has a codeword. For each bit of the codewords a linear classifier
over letter n-grams is trained to tell the languages with a 1 from those with a 0.
A text gets the language whose codeword is nearest to the classifiers' outputs,
each bit counting by how well its classifier did on rows it was not fitted on. A
few wrong bits do not change the nearest codeword; a text near two codewords is
flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.sampling import balanced_sample

# Whole texts per language that the classifiers are fitted on, about.
ROWS_PER_LANGUAGE = 400
FEATURES = 4096
RIDGE = 0.05
AMBIGUOUS_BELOW = 0.6
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}").search
# Letters keep their bytes, and so does whatever lies beyond ASCII; the rest is a gap.
_KEPT = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint32)


def letter_ngrams(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams of the lower-cased text,
    scaled to length 1. Gaps alone do not count."""
    data = _KEPT[np.frombuffer(f" {text.lower()} ".encode(), dtype=np.uint8)]
    grams = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    places = grams * np.uint32(2654435761) >> np.uint32(20)
    counts = np.bincount(places, minlength=FEATURES).astype(np.float32)
    counts[(0x202020 * 2654435761) % 2**32 >> 20] = 0
    total = counts.sum()
    return np.sqrt(counts / total) if total else counts


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language, as far apart as the best of many draws."""
    bits = max(7, 4 * int(np.ceil(np.log2(max(languages, 2)))) - 1)
    best, apart = None, -1
    rng = np.random.default_rng(7)
    for _ in range(500):
        code = rng.choice([-1, 1], (languages, bits))
        distance = (code[:, None] != code[None]).sum(2) + bits * np.eye(languages, dtype=int)
        mixed = (np.abs(code.sum(0)) < languages).all() if languages > 1 else True
        if mixed and distance.min() > apart:
            best, apart = code, distance.min()
    return best if best is not None else np.ones((languages, bits), dtype=int)


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # features x bits
    trust: np.ndarray  # of each bit

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, score from 0 to 1, whether it is ambiguous)."""
        if not text or not self.languages or not _LETTER(text):
            return UNDETERMINED, 0.0, True
        outputs = letter_ngrams(text) @ self.weights
        losses = (np.maximum(0, 1 - self.code * outputs) ** 2) @ self.trust
        likely = np.exp(-8 * (losses - losses.min()))
        k = int(losses.argmin())
        score = float(likely[k] / likely.sum())
        return self.languages[k], score, score < AMBIGUOUS_BELOW


def _fit(x: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Ridge classifiers of all bits, solved over rows, which are fewer than features."""
    return x.T @ np.linalg.solve(x @ x.T + RIDGE * len(x) / 100 * np.eye(len(x), dtype=x.dtype), targets)


def train(rows: DataFrame) -> LanguageModel:
    """Fit on ``rows`` (doc_id, text, lang), a bounded sample of which is used."""
    sample = balanced_sample(rows.where("text is not null"), "lang", ROWS_PER_LANGUAGE)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "lang": b["lang"], "x": [letter_ngrams(t).astype("<f4").tobytes() for t in b["text"]]})

    found = sample.select("doc_id", "lang", "text").mapInPandas(features, "doc_id long, lang string, x binary").toPandas()
    found = found.sort_values(["doc_id", "lang"]).reset_index(drop=True)
    languages = sorted(found["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((FEATURES, 1)), np.ones(1))
    code = codewords(len(languages))
    x = np.stack([np.frombuffer(v, dtype="<f4") for v in found["x"]])
    targets = code[[languages.index(v) for v in found["lang"]]].astype(np.float32)
    fold = np.arange(len(x)) % 4 == 0
    right = ((x[fold] @ _fit(x[~fold], targets[~fold]) > 0) == (targets[fold] > 0)).mean(0) if len(x) > 8 else np.ones(code.shape[1])
    trust = np.maximum(right - 0.5, 0.01)
    return LanguageModel(languages, code, _fit(x, targets), trust / trust.sum())


def identify_languages(docs: DataFrame) -> DataFrame:
    """Language of every whole text.

    Learns from text and non-null ``lang`` of the documents whose
    crc32(doc_id as text) mod 4 is not 2; the others are held out. Returns doc_id,
    held_out, lang_pred, score (0 to 1) and ambiguous. A text that is null or has no
    letters gets ``und`` and score 0. A null doc_id is neither held out nor learned
    from. Repeated rows get equal results; other columns are ignored."""
    part = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4))
    model = train(docs.where(part != 2).select("doc_id", "text", "lang"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = pd.DataFrame([model.predict(t) for t in b["text"]], columns=["lang_pred", "score", "ambiguous"])
            yield pd.concat([b[["doc_id", "held_out"]].reset_index(drop=True), found], axis=1)

    rows = docs.select("doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"), "text")
    return rows.mapInPandas(run, "doc_id long, held_out boolean, lang_pred string, score double, ambiguous boolean")
