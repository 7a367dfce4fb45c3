"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

The encoding of a word is fixed by one token per prefix: the last token of that
prefix's own encoding. So the distinct words of a batch form a trie, the trie is
walked depth first, and each node takes its last token from the nodes above it.
Words that share a prefix share the work for it. A word's tokens are then read
off backwards from its last node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from funnelkit.llm.vocabulary import Vocabulary, text_groups

# Encoded texts between white space, encoded words, and tested pairs of tokens, that a Python worker keeps for later
# texts before it starts anew.
CACHED = 300_000
CACHED_PAIRS = 500_000

# Characters of text whose distinct words are put into one trie.
TRIE_CHARS = 500_000

_NEVER = 1 << 60


class WordEncoder(Vocabulary):
    """Encodes texts with a vocabulary and its merges."""

    def __init__(self, definition: str, cached: int = CACHED):
        super().__init__(definition)
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for k, (a, b) in enumerate(m.split(" ") if isinstance(m, str) else m for m in self.spec.pop("model")["merges"]):
            pair = self.ids[a], self.ids[b]
            self.rank.setdefault(pair, k)
            self.parts.setdefault(self.ids[a + b], (*pair, k))
        # An automaton over what tokens begin with finds the tokens that end at a node.
        self.begun = ["", *sorted({t[:k] for t in self.spelled for k in range(1, len(t) + 1)})]
        self.states = {t: i for i, t in enumerate(self.begun)}
        self.moves: list[dict[str, int]] = [{} for _ in self.begun]
        self.ending: dict[int, list[tuple[int, int]]] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.edges: tuple[dict, dict] = {}, {}
        self.cached = cached
        self.encoded: dict[str, tuple[str, str]] = {}
        self.known: dict[str, tuple[str, ...]] = {name: (str(i), name) for name, i in self.special.items()}

    def _edge(self, token: int, right: int) -> list[tuple[int, int]]:
        """The tokens that stand at one edge of ``token`` while it is merged
        together, each with the rank of the merge that ends it."""
        if token not in self.edges[right]:
            out, ends = [], _NEVER
            at = token
            while True:
                out.append((at, ends))
                if at not in self.parts:
                    break
                ends = self.parts[at][2]
                at = self.parts[at][right]
            self.edges[right][token] = out[::-1]
        return self.edges[right][token]

    def adjacent(self, a: int, b: int) -> bool:
        """Whether merging leaves ``a`` and ``b`` apart when they stand side by side."""
        left, right = self._edge(a, 1), self._edge(b, 0)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = left[i], right[j]
            merged = self.rank.get((x, y), _NEVER)
            if merged < x_ends and merged <= y_ends and merged != _NEVER:
                return False
            if x_ends == y_ends == _NEVER:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def _step(self, state: int, letter: str) -> int:
        """The state after one more character: the longest end of what was read
        that some token begins with."""
        text = self.begun[state] + letter
        while text not in self.states:
            text = text[1:]
        self.moves[state][letter] = self.states[text]
        return self.states[text]

    def _tokens_ending(self, state: int) -> list[tuple[int, int]]:
        """The tokens that end where ``state`` was reached, the longest first,
        with their lengths in characters of the word."""
        text = self.begun[state]
        ends = ((text[k:], len(text) - k - text.endswith("\n")) for k in range(len(text)))
        self.ending[state] = [(self.spelled[t], n) for t, n in ends if t in self.spelled and n]
        return self.ending[state]

    def encode_words(self, words: set[str]) -> dict[str, tuple[str, str]]:
        """The ids and the tokens of each word, both joined by spaces.

        Sorted words visit their trie depth first: what stays of the previous
        word is the path to the node where the next one branches off."""
        moves, ending, fits, adjacent = self.moves, self.ending, self.fits, self.adjacent
        names, out = self.tokens, {}
        order = sorted([(self.spell(w), w) for w in words])
        before = ""
        # Of each prefix on the path: the automaton's state, the last token, its length.
        states, last, size = [0], [-1], [0]
        if len(fits) > CACHED_PAIRS:
            fits.clear()
        for chars, word in order:
            shared, n = 0, len(chars)
            for x, y in zip(before, chars[:-1]):
                if x != y:
                    break
                shared += 1
            del states[shared + 1 :], last[shared + 1 :], size[shared + 1 :]
            state = states[shared]
            for end in range(shared + 1, n + 1):
                letter = chars[end - 1]
                state = moves[state].get(letter) or self._step(state, letter)
                if end == n:  # the last character comes with the end mark
                    state = moves[state].get("\n") or self._step(state, "\n")
                for token, length in ending.get(state) or self._tokens_ending(state):
                    start = end - length
                    if start:
                        pair = last[start], token
                        fit = fits.get(pair)
                        if fit is None:
                            fit = fits[pair] = adjacent(*pair)
                        if not fit:
                            continue
                    states.append(state)
                    last.append(token)
                    size.append(length)
                    break
                else:
                    raise ValueError(f"the vocabulary cannot spell {word!r}")
            tokens, at = [], n
            while at:
                tokens.append(last[at])
                at -= size[at]
            tokens.reverse()
            out[word] = " ".join(map(str, tokens)), " ".join([names[t] for t in tokens])
            before = chars[:-1]
            del states[n:], last[n:], size[n:]
        return out

    def encode_runs(self, runs: set[str]) -> None:
        """Put the encodings of ``runs``, texts without white space, into ``known``;
        a run without tokens has an empty one."""
        order = list(runs)
        # No character combines with a line feed, so all runs are normalised at once.
        split = [[r] if r.isalpha() else self.pieces(r) for r in self.normal("\n".join(order)).split("\n")]
        words = set(chain.from_iterable(split))
        new = words - self.encoded.keys()
        if len(self.encoded) + len(new) > self.cached:
            self.encoded.clear()
            new = words
        self.encoded.update(self.encode_words(new))
        encoded, known = self.encoded, self.known
        for run, pieces in zip(order, split):
            if len(pieces) == 1:
                known[run] = encoded[pieces[0]]
            else:
                known[run] = tuple(map(" ".join, zip(*[encoded[w] for w in pieces])))

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str, int]]:
        """Of each text: its ids joined by spaces, the decoded text and the
        number of ids. The distinct words of all texts are encoded first."""
        known = self.known
        runs: set[str] = set()
        for t in texts:
            runs.update(self.runs(t))
        new = runs - known.keys()
        if len(known) + len(new) > self.cached:
            known.clear()
            known.update({name: (str(i), name) for name, i in self.special.items()})
            new = runs - known.keys()
        self.encode_runs(new)
        for t in texts:
            found = list(filter(None, map(known.__getitem__, self.runs(t))))
            ids = " ".join(map(itemgetter(0), found))
            yield ids, " ".join(map(itemgetter(1), found)), ids.count(" ") + bool(ids)


def encode_documents(
    docs: DataFrame, definition: str, keep: tuple[str, ...] = ("ids", "decoded"), cached: int = CACHED
) -> DataFrame:
    """Encode and decode the whole text of every document.

    ``definition`` is the content of a ``tokenizers`` JSON file. Returns doc_id,
    n_tokens, ids_sha256 (of the decimal ids joined by one space) and
    decoded_sha256 (of the decoded text in UTF-8), and of these two strings
    themselves those named in ``keep``. A null text counts as empty: no tokens and an
    empty decoded text. Repeated rows are encoded each; other columns of ``docs`` are
    ignored.

    A Python worker keeps up to ``cached`` encoded words for later texts. Fewer take
    less memory and more time; the result is the same."""

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += "".join(f", {k} string" for k in keep)
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition, cached)
        for batch in batches:
            ids_of, texts = batch.columns
            done = 0
            for group in text_groups((t.as_py() or "" for t in texts), TRIE_CHARS):
                rows = []
                for ids, decoded, n in encoder.encode(group):
                    strings = {"ids": ids, "decoded": decoded}
                    digests = [hashlib.sha256(s.encode()).hexdigest() for s in strings.values()]
                    rows.append((n, *digests, *(strings[k] for k in keep)))
                columns = [ids_of.slice(done, len(group)).cast(pa.int64()), *map(pa.array, zip(*rows))]
                done += len(group)
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
