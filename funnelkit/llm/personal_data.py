"""Personal data in whole texts: patterns, and a character tagger for the rest.

Patterns find addresses and numbers of strict form. A bidirectional LSTM with a
conditional random field over its tags (BiLSTM-CRF) adds what they miss: numbers
that a pattern reads together with their neighbours' digits, phone numbers without a
plus sign, and the like.
It is trained on the spans that the patterns find in a sample of the texts, and on
varied forms set into sentences of that sample.

All four kinds contain a digit or an at sign, so the tagger reads the surroundings
of those characters. Windows overlap by half; each is decoded alone, and the spans
of all windows of a text are then reconciled.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm import lstm

KINDS = ["email", "ip", "card", "phone"]

# Documents that training material is taken from, about, and the windows used.
SAMPLED_DOCS = 20_000
TRAINING_WINDOWS = 1_500

WINDOW = 64
STEP = WINDOW // 2
AROUND = 20  # characters of context on each side of a digit or an at sign
HIDDEN = 20
EMBEDDED = 12
EPOCHS = 6
BATCH = 50
DECODED_TOGETHER = 512

Span = tuple[str, int, int]

_EMAIL_TAIL = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A number that starts inside a run of digits cannot be the leftmost match.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]+")


def _luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


# A number that begins with a date, is a range of years, or has three short parts like a
# score. No telephone number is read there.
_YEAR = r"(?:19|20)[0-9]{2}"
_NO_PHONE = re.compile(
    rf"{_YEAR}([-/.])[0-9]{{1,2}}\1[0-9]{{1,2}}(?![0-9])|[0-9]{{1,2}}([-/.])[0-9]{{1,2}}\2{_YEAR}(?![0-9])"
    rf"|{_YEAR}\W{{1,3}}{_YEAR}\Z|[0-9]{{1,3}}(?:-[0-9]{{1,3}}){{2}}\Z"
)


def _valid_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")]
    return all(len(p) < 4 and int(p or 0) <= 255 for p in parts)


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _emails(text: str) -> Iterator[Span]:
    """Matches of name@domain from left to right, in time linear in the text."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _EMAIL_CHARS:
            start -= 1
        tail = _EMAIL_TAIL.match(text, at) if start < at else None
        if tail:
            end = tail.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The valid matches of all kinds in order, and the matches that fail a check."""
    found, failed = list(_emails(text)), []
    if not _TRIGGER.search(text):
        return found, failed
    for m in _IP.finditer(text):
        (found if _valid_ip(m[0]) else failed).append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19:
            (found if _luhn(digits) else failed).append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        (found if 9 <= len(_digits(m[0])) <= 15 else failed).append(("phone", *m.span()))
    return sorted(found, key=_order), failed


def _order(span: Span) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def span_text(spans: list[Span]) -> str:
    return ",".join([f"{kind}:{start}:{end}" for kind, start, end in spans])


# Tags: 0 outside, then the first character and the others of each kind.
TAGS = 1 + 2 * len(KINDS)


def _forbidden() -> np.ndarray:
    """The transitions that no labelling has: into a span other than at its start."""
    out = np.zeros((TAGS, TAGS), dtype=np.float32)
    for k in range(len(KINDS)):
        inside = 2 * k + 2
        out[:, inside] = -1e4
        out[[inside - 1, inside], inside] = 0
    return out


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character codes (time, window) and the mask; all beyond ASCII is one code."""
    codes = np.full((WINDOW, len(texts)), 129)
    for k, t in enumerate(texts):
        found = np.frombuffer(t.encode("utf-32-le"), dtype="<u4")
        codes[: len(found), k] = np.minimum(found, 128)
    return codes, (codes < 129).astype(np.float32)


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


@dataclass
class Tagger:
    p: lstm.Arrays

    def _moves(self) -> np.ndarray:
        return self.p["moves"] + _forbidden()

    def decode(self, texts: list[str]) -> list[list[Span]]:
        """The most likely spans of each window (Viterbi)."""
        codes, mask = _codes(texts)
        scores = lstm.forward(self.p, self.p["letters"][codes], mask)
        scores[0, :, 2::2] -= 1e4
        moves, best = self._moves(), scores[0]
        back = np.zeros((WINDOW, len(texts), TAGS), dtype=np.int8)
        for t in range(1, WINDOW):
            ways = best[:, :, None] + moves
            came = ways.argmax(1)
            step = np.take_along_axis(ways, came[:, None], 1)[:, 0] + scores[t]
            on = mask[t][:, None] > 0
            best = np.where(on, step, best)
            back[t] = np.where(on, came, np.arange(TAGS))
        tags = np.zeros((WINDOW, len(texts)), dtype=np.int64)
        tags[-1] = best.argmax(1)
        for t in range(WINDOW - 1, 0, -1):
            tags[t - 1] = back[t, np.arange(len(texts)), tags[t]]
        return [_spans_of_tags(tags[: len(t), k]) for k, t in enumerate(texts)]

    def learn(self, texts: list[str], tags: np.ndarray, optimizer: lstm.Adam) -> float:
        """One step on the likelihood of ``tags`` (time, window)."""
        codes, mask = _codes(texts)
        keep: dict = {}
        scores = lstm.forward(self.p, self.p["letters"][codes], mask, keep)
        moves, n = self._moves(), len(texts)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, WINDOW):
            step = _logsumexp(ahead[t - 1][:, :, None] + moves, 1) + scores[t]
            ahead[t] = np.where(mask[t][:, None] > 0, step, ahead[t - 1])
        for t in range(WINDOW - 2, -1, -1):
            step = _logsumexp(moves + (behind[t + 1] + scores[t + 1])[:, None, :], 2)
            behind[t] = np.where(mask[t + 1][:, None] > 0, step, behind[t + 1])
        total = _logsumexp(ahead[-1], 1)
        rows = np.arange(n)
        dscores = np.exp(ahead + behind - total[:, None])
        dmoves = np.zeros((TAGS, TAGS), dtype=np.float32)
        for t in range(1, WINDOW):
            joint = np.exp(ahead[t - 1][:, :, None] + moves + (scores[t] + behind[t])[:, None, :] - total[:, None, None])
            dmoves += (joint * mask[t][:, None, None]).sum(0)
            np.add.at(dmoves, (tags[t - 1], tags[t]), -mask[t])
        for t in range(WINDOW):
            dscores[t, rows, tags[t]] -= 1
        dscores *= mask[:, :, None] / n
        grads, dletters = lstm.backward(self.p, dscores.astype(np.float32), keep)
        grads["moves"] = dmoves / n
        grads["letters"] = np.zeros_like(self.p["letters"])
        np.add.at(grads["letters"], codes, dletters)
        optimizer.step(grads)
        return float(total.mean())


def _spans_of_tags(tags: np.ndarray) -> list[Span]:
    out: list[Span] = []
    for t in np.flatnonzero(tags % 2 == 1):
        end = t + 1
        while end < len(tags) and tags[end] == tags[t] + 1:
            end += 1
        out.append((KINDS[tags[t] // 2], int(t), end))
    return out


def _varied(rng: np.random.Generator) -> tuple[str, str]:
    """An invented address or number and its kind, in one of many forms."""
    kind = KINDS[rng.integers(len(KINDS))]
    d = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    word = lambda: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(2, 10)))
    if kind == "email":
        name = word() + rng.choice(["", ".", "_", "."]) + (d(rng.integers(1, 4)) if rng.random() < 0.5 else word())
        at = rng.choice(["@", "@", "@", " @ "])
        return kind, f"{name}{at}{word()}{d(1) if rng.random() < 0.4 else ''}.{rng.choice(['example.com', 'com', 'org', 'net', 'de'])}"
    if kind == "ip":
        return kind, ".".join(str(x) for x in rng.integers(0, 256, 4))
    if kind == "card":
        return kind, rng.choice(["", "", " ", "-"]).join([rng.choice(list("3456")) + d(3), d(4), d(4), d(4)])
    area, a, b = d(3), d(3), d(4)
    return kind, rng.choice([f"+1 ({area}) {a}-{b}", f"({area}) {a}-{b}", f"{area}-{a}-{b}", f"+{d(2)} {area} {a}{b}", f"+1 {area} {a} {b}"])


def _training_window(text: str) -> tuple[str, str] | None:
    """A window of ``text`` with the spans that patterns find in it, placed at the
    text's first digit or at sign, or at its middle. None where a match fails a
    check or crosses the edge, as the right tags are unknown there."""
    trigger = _TRIGGER.search(text)
    at = trigger.start() if trigger else len(text) // 2
    start = max(0, at - len(text) * 7 % (WINDOW - AROUND))
    found, failed = pattern_spans(text[max(0, start - WINDOW) : start + 2 * WINDOW])
    shift = start - max(0, start - WINDOW)
    near = [(k, a - shift, b - shift) for k, a, b in found]
    if any(a - shift < WINDOW and b - shift > 0 for _, a, b in failed) or any(a < 0 < b or a < WINDOW < b for _, a, b in near):
        return None
    return text[start : start + WINDOW], span_text([s for s in near if 0 <= s[1] and s[2] <= WINDOW])


def train(docs: DataFrame) -> Tagger:
    """Fit the tagger on a bounded sample of windows of ``docs`` (doc_id, text)."""
    share = min(1.0, SAMPLED_DOCS / max(docs.count(), 1))
    draw = F.pmod(F.xxhash64(F.lit("personal data"), "doc_id"), F.lit(2**31))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [(r, bool(_TRIGGER.search(t)), _training_window(t)) for r, t in zip(b["draw"], b["text"]) if t]
            rows = [(r, seen, *w) for r, seen, w in found if w]
            yield pd.DataFrame(rows, columns=["draw", "seen", "text", "spans"])

    rows = docs.where("text is not null").select(draw.alias("draw"), "text").where(F.col("draw") < int(share * 2**31))
    rows = rows.mapInPandas(windows, "draw long, seen boolean, text string, spans string")
    order = ["draw", "text"]
    real = rows.where("seen").orderBy(*order).limit(TRAINING_WINDOWS // 2).collect()
    plain = rows.where("not seen").orderBy(*order).limit(TRAINING_WINDOWS // 2).collect()
    examples = [(r["text"], [(k, int(a), int(b)) for k, a, b in (s.split(":") for s in r["spans"].split(",") if s)]) for r in real]
    rng = np.random.default_rng(5)
    for r in plain:
        kind, value = _varied(rng)
        cut = int(rng.integers(0, WINDOW - len(value))) if len(value) < WINDOW - 2 else 0
        before = r["text"][:cut].rsplit(" ", 1)[0]
        before += " " * bool(before)
        text = f"{before}{value} {r['text'][cut:]}"[:WINDOW]
        if len(before) + len(value) <= len(text):
            examples.append((text, [(kind, len(before), len(before) + len(value))]))
    return fit(examples)


def fit(examples: list[tuple[str, list[Span]]]) -> Tagger:
    """Fit the tagger on texts of at most a window's length and their spans."""
    rng = np.random.default_rng(3)
    p = lstm.new_parameters(EMBEDDED, HIDDEN, TAGS, rng)
    p["letters"] = rng.normal(0, 0.5, (130, EMBEDDED)).astype(np.float32)
    p["moves"] = np.zeros((TAGS, TAGS), dtype=np.float32)
    tagger, optimizer = Tagger(p), lstm.Adam(p, 0.02)
    tags = np.zeros((WINDOW, len(examples)), dtype=np.int64)
    for k, (_, spans) in enumerate(examples):
        for kind, a, b in spans:
            first = 2 * KINDS.index(kind) + 1
            tags[a:b, k] = first + 1
            tags[a, k] = first
    for epoch in range(EPOCHS):
        optimizer.rate = 0.02 * 0.6**epoch
        order = rng.permutation(len(examples))
        for part in (order[i : i + BATCH] for i in range(0, len(order), BATCH)):
            tagger.learn([examples[i][0] for i in part], tags[:, part], optimizer)
    return tagger


def _window_starts(text: str) -> list[int]:
    """Starts of windows that overlap by half and cover every digit and at sign with
    its surroundings."""
    out: list[int] = []
    covered = -1
    for m in _TRIGGER.finditer(text):
        need = min(len(text), m.end() + AROUND)
        if covered < need:
            start = max(0, m.start() - AROUND) if not out or covered < m.start() else out[-1] + STEP
            while True:
                out.append(start)
                covered = start + WINDOW
                if covered >= need:
                    break
                start += STEP
    return out


def reconcile(text: str, base: list[Span], windows: list[tuple[int, list[Span]]]) -> list[Span]:
    """The pattern spans plus those decoded ones that stand up to the others: of
    overlapping spans the one that lies deepest inside its window stays."""
    found = []
    for start, spans in windows:
        end = min(len(text), start + WINDOW)
        for kind, a, b in spans:
            a, b = a + start, b + start
            depth = min(a - start if start else WINDOW, end - b if end < len(text) else WINDOW)
            alone = not text[max(0, a - 1) : a].isalnum() and not text[b : b + 1].isalnum()
            if depth and alone and _plausible(kind, text[a:b]):
                found.append((-depth, a, b, kind))
    taken = list(base)
    for _, a, b, kind in sorted(set(found)):
        if all(b <= s or e <= a for _, s, e in taken):
            taken.append((kind, a, b))
    return sorted(taken, key=_order)


def _plausible(kind: str, value: str) -> bool:
    """Whether a decoded span has the makings of its kind at all."""
    digits = _digits(value)
    if value != value.strip() or (kind != "email" and re.search(r"[^\W\d_]", value)):
        return False
    if kind == "email":
        return "@" in value and "." in value
    if kind == "ip":
        return _valid_ip(value) and value.count(".") == 3
    if kind == "card":
        return 12 <= len(digits) <= 19 and _luhn(digits)
    return 7 <= len(digits) <= 15 and value != digits and not _NO_PHONE.match(value)


def find_spans(tagger: Tagger, texts: list[str]) -> Iterator[tuple[list[Span], list[Span]]]:
    """Of each whole text, the pattern spans and all spans."""
    base = [pattern_spans(t)[0] for t in texts]
    windows = [(k, s) for k, t in enumerate(texts) for s in _window_starts(t)]
    decoded: list[list[tuple[int, list[Span]]]] = [[] for _ in texts]
    for i in range(0, len(windows), DECODED_TOGETHER):
        part = windows[i : i + DECODED_TOGETHER]
        for (k, s), spans in zip(part, tagger.decode([texts[k][s : s + WINDOW] for k, s in part])):
            if spans:
                decoded[k].append((s, spans))
    for text, found, more in zip(texts, base, decoded):
        yield found, reconcile(text, found, more)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every whole text.

    Returns doc_id; n_email, n_ip, n_card and n_phone, the pattern spans of each
    kind; base_sha256 of those spans written as kind:start:end, by start and then
    kind, joined by commas; and spans, where the tagger's spans are added. Positions
    count code points, the end is exclusive. A null text counts as empty. Repeated
    rows get equal results; other columns are ignored."""
    tagger = train(docs.select("doc_id", "text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for base, spans in find_spans(tagger, [t or "" for t in b["text"]]):
                counts = [sum(s[0] == kind for s in base) for kind in KINDS]
                rows.append((*counts, hashlib.sha256(span_text(base).encode()).hexdigest(), span_text(spans)))
            out = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])
            out.insert(0, "doc_id", b["doc_id"].array)
            yield out

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInPandas(run, schema)


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets."""
    out, end = [], 0
    for kind, a, b in spans:
        if a >= end:
            out += [text[end:a], f"<{kind}>"]
        end = max(end, b)
    return "".join([*out, text[end:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by ``<kind>``. All rows
    and columns stay, and so does a null text."""
    tagger = train(docs.select("doc_id", "text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts = [t or "" for t in b["text"]]
            masked = [mask(t, spans) for t, (_, spans) in zip(texts, find_spans(tagger, texts))]
            yield b.assign(text=[m if t is not None else None for t, m in zip(b["text"], masked)])

    return docs.mapInPandas(run, docs.schema)
