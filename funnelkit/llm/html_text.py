"""The main text of web pages, chosen block by block with a recurrent network.

A page is read as the sequence of its text blocks. Each block is described by the
elements around it (names, classes, ids), by its hashed words and by its length. A
bidirectional LSTM reads the whole sequence and says for each block whether it
belongs to the article, so a block is judged by what stands before and after it too.

Pages come without labels. The network is trained on pages composed here: article
parts and parts around articles in varied markup, filled with words from a sample of
the real pages.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm import lstm
from funnelkit.llm.words import hashed_texts

SAMPLED_PAGES = 200
COMPOSED_PAGES = 1_000
UNNAMED_ARTICLES = 0.4
HIDDEN = 16
EPOCHS = 8
BATCH = 30
# Pages that are labelled side by side, and the blocks they may have together, each page
# counted as long as the longest of them. A longer page is labelled alone.
LABELLED_TOGETHER = 128
BLOCKS_TOGETHER = 60_000
PATH_SIZE, WORD_SIZE = 48, 16

# Elements that start a new block, those without an end tag, and those whose content
# is never text of the page.
BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main nav ol option p pre section select summary table tbody td tfoot th thead title tr ul".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
SILENT = frozenset("script style noscript template textarea button iframe object svg".split())
# Elements that the start of another one of their group ends.
_ENDS = {t: g for g in (("li",), ("dt", "dd"), ("td", "th"), ("tr",), ("option",)) for t in g}

Block = tuple[tuple[str, ...], str]


class BlockReader(HTMLParser):
    """Splits a page into its text blocks, each with the path of elements around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, str]] = []
        self.text: list[str] = []
        self.silent = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((tuple(names for tag, names in self.open if tag in BLOCKS), text))
        self.text = []

    def _close(self, tags: tuple[str, ...], within: frozenset[str] = frozenset()) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] in tags:
                del self.open[k:]
                return
            if self.open[k][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            self._close(("p",), BLOCKS - {"p"})
            if tag in _ENDS:
                self._close(_ENDS[tag], frozenset(("ul", "ol", "dl", "table", "select")))
        elif tag == "br":
            self.text.append(" ")
        if tag not in EMPTY:
            names = " ".join(f"{k}={w.lower()}" for k, v in attrs if k in ("class", "id", "role") for w in (v or "").replace("-", " ").replace("_", " ").split())
            self.open.append((tag, f"{tag} {names}".strip()))
            self.silent += tag in SILENT

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY and tag in SILENT:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        if any(t == tag for t, _ in self.open):
            self._close((tag,))
            self.silent = sum(t in SILENT for t, _ in self.open)

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)


def read_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, white space reduced to single spaces."""
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader._end_block()
    return reader.blocks


# Markup that articles stand in, and markup of what stands around or between them.
_ARTICLES = ["article", "main", 'div id="content"', 'div class="post"', 'div class="article-body"', 'div class="entry-content"', 'div class="story"', "main article"]
_OTHERS = (
    ["nav", "header", "footer", "aside", "form", 'div id="footer"', 'div id="header"', 'section class="comments"', 'div id="comments"', 'ul class="comment-list"']
    + [f'div class="{c}"' for c in "ad ads advert advertisement banner sponsored promo sidebar menu breadcrumb navigation".split()]
    + [f'div class="{c}"' for c in "cookie notice alert popup modal newsletter subscribe share social related comment login widget".split()]
)
# Other classes and ids say nothing about a block, so they are left out.
_KNOWN = BLOCKS.union(*(m.replace('"', " ").replace("-", " ").split() for m in _ARTICLES + _OTHERS)) - {"html", "body", "div", "class=", "id="}


@lru_cache(maxsize=20_000)
def _name_vector(name: str) -> np.ndarray:
    return np.random.default_rng(zlib.crc32(name.encode())).normal(0, 1, PATH_SIZE).astype(np.float32)


@lru_cache(maxsize=20_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    names = {word for element in path for word in element.replace("class=", "").replace("id=", "").split()}
    return sum((_name_vector(n) for n in sorted(names & _KNOWN)), np.zeros(PATH_SIZE, dtype=np.float32)) / 3


def describe(blocks: list[Block]) -> np.ndarray:
    """A row for each block: its path, its hashed words and its length."""
    out = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + 1), dtype=np.float32)
    for k, _, _, _, hashes in hashed_texts([text for _, text in blocks]):
        counts = np.bincount((hashes % np.uint64(WORD_SIZE)).astype(np.int64), minlength=WORD_SIZE)
        out[k, :PATH_SIZE] = _path_vector(blocks[k][0])
        out[k, PATH_SIZE:-1] = counts / max(len(hashes), 1)
        out[k, -1] = np.log1p(len(hashes)) / 4
    return out


def _side_by_side(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, rows))
    x = np.zeros((steps, len(rows), PATH_SIZE + WORD_SIZE + 1), dtype=np.float32)
    mask = np.zeros((steps, len(rows)), dtype=np.float32)
    for k, r in enumerate(rows):
        x[: len(r), k], mask[: len(r), k] = r, 1
    return x, mask


def label(p: lstm.Arrays, pages: list[list[Block]]) -> list[np.ndarray]:
    """Of each page, which blocks belong to the article. Pages of like length are
    labelled together."""
    out: list[np.ndarray] = [np.zeros(0, dtype=bool)] * len(pages)
    parts: list[list[int]] = [[]]
    for k in sorted((k for k, b in enumerate(pages) if b), key=lambda k: len(pages[k])):
        if parts[-1] and (len(parts[-1]) == LABELLED_TOGETHER or (len(parts[-1]) + 1) * len(pages[k]) > BLOCKS_TOGETHER):
            parts.append([])
        parts[-1].append(k)
    for part in filter(None, parts):
        scores = lstm.forward(p, *_side_by_side([describe(pages[k]) for k in part]))[:, :, 0]
        for column, k in enumerate(part):
            out[k] = scores[: len(pages[k]), column] > 0
    return out


def compose_page(words: np.ndarray, rng: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """The blocks of an invented page, and which of them are its article."""
    html, labels = [], []

    def some(low: int, high: int) -> str:
        return " ".join(rng.choice(words, rng.integers(low, high)))

    def leaf(tag: str, low: int, high: int, main: bool) -> None:
        html.append(f"<{tag}>{some(low, high)}</{tag}>")
        labels.append(main)

    def other() -> None:
        markup = str(rng.choice(_OTHERS))
        html.append(f"<{markup}>")
        kind = rng.integers(4)
        if kind == 0:
            html.append(some(3, 25))
            labels.append(False)
        else:
            tag = ("li", "p", "p")[kind - 1]
            for _ in range(rng.integers(1, 7)):
                leaf(tag, 1, 4 if kind == 1 else 40, False)
        html.append(f"</{markup.split()[0]}>")

    if rng.random() < 0.8:
        html.append("<head>")
        leaf("title", 2, 12, False)
        html.append("</head>")
    html.append("<body>")
    for _ in range(rng.integers(0, 4)):
        other()
    markup = str(rng.choice(_ARTICLES))
    opened = markup.split() if markup == "main article" else [markup]
    if rng.random() < UNNAMED_ARTICLES:
        opened = [["div"], ["div", "div"], ["section"], ["table", "tr", "td"], []][rng.integers(5)]
    html += [f"<{m}>" for m in opened]
    if rng.random() < 0.85:
        leaf("h1", 1, 14, True)
    between = rng.random() < 0.5
    for _ in range(rng.integers(0, 12)):
        leaf(str(rng.choice(["p", "p", "p", "p", "p", "h2", "li", "blockquote", "pre", "div"])), 1, int(rng.choice([5, 30, 120])), True)
        if between and rng.random() < 0.25:
            other()
    html += [f"</{m.split()[0]}>" for m in reversed(opened)]
    for _ in range(rng.integers(0, 4)):
        other()
    return read_blocks("".join(html)), np.array(labels)


def train(pages: DataFrame) -> lstm.Arrays:
    """Fit the network on composed pages with words from a sample of ``pages``."""
    share = min(1.0, 2 * SAMPLED_PAGES / max(pages.count(), 1))
    draw = F.pmod(F.xxhash64(F.lit("pages"), "page_id"), F.lit(2**31))

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [" ".join(t for _, t in read_blocks(h)).split()[:400] for h in b["html"]]
            yield pd.DataFrame({"draw": b["draw"].array, "words": found})

    sample = pages.where("html is not null").select(draw.alias("draw"), "html").where(F.col("draw") < int(share * 2**31))
    rows = sample.mapInPandas(texts, "draw long, words array<string>").orderBy("draw", "words").limit(SAMPLED_PAGES).collect()
    # The words are set into markup here, so they must not bring any of their own.
    words = np.array(sorted({w.translate({ord(c): None for c in "<>&"}) for r in rows for w in r["words"]} - {""}) or ["text"])
    rng = np.random.default_rng(13)
    made = [compose_page(words, rng) for _ in range(COMPOSED_PAGES)]
    return fit([(blocks, main) for blocks, main in made if blocks], rng)


def fit(pages: list[tuple[list[Block], np.ndarray]], rng: np.random.Generator) -> lstm.Arrays:
    """Fit the network on pages and the labels of their blocks."""
    p = lstm.new_parameters(PATH_SIZE + WORD_SIZE + 1, HIDDEN, 1, rng)
    optimizer = lstm.Adam(p, 0.01)
    rows = [describe(blocks) for blocks, _ in pages]
    for epoch in range(EPOCHS):
        optimizer.rate = 0.02 * 0.7**epoch
        # Pages of like length go together, which spares steps without a block.
        order = sorted(rng.permutation(len(pages)), key=lambda k: len(rows[k]) // 8)
        parts = [order[i : i + BATCH] for i in range(0, len(order), BATCH)]
        for part in (parts[i] for i in rng.permutation(len(parts))):
            x, mask = _side_by_side([rows[k] for k in part])
            wanted = np.zeros((*mask.shape, 1), dtype=np.float32)
            for column, k in enumerate(part):
                wanted[: len(rows[k]), column, 0] = pages[k][1]
            keep: dict = {}
            scores = lstm.forward(p, x, mask, keep)
            error = (0.5 * np.tanh(0.5 * scores) + 0.5 - wanted) * mask[:, :, None] / len(part)
            optimizer.step(lstm.backward(p, error, keep)[0])
    return p


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page, from its whole html.

    Returns page_id, url, text and n_chars (code points). The blocks of the article
    are joined by an empty line, in page order; character references are decoded. A
    page that is null, empty or without an article gets an empty text. Repeated rows
    get equal results; other columns are ignored."""
    p = train(pages.select("page_id", "html"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            blocks = [read_blocks(h or "") for h in b["html"]]
            found = ["\n\n".join([t for (_, t), main in zip(page, mains) if main]) for page, mains in zip(blocks, label(p, blocks))]
            yield pd.DataFrame({"page_id": b["page_id"].array, "url": b["url"].array, "text": found, "n_chars": list(map(len, found))})

    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id long, url string, text string, n_chars long")
