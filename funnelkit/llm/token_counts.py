"""Token counts by greedy longest match, without building the tokens.

The vocabulary is a trie. Where a word leaves the trie, the tokens that greedy
matching would cut off by then are already settled, and so is the node that holds
what is left over. Both are worked out once per node: how many tokens are popped,
and the failure link to the node of the rest. A word then takes one pass over its
characters, however often it backs out of a long partial match.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from funnelkit.llm.vocabulary import Vocabulary

# Counted runs that a Python worker keeps for later texts before it starts anew.
CACHED_RUNS = 1_000_000

_NOWHERE = -1


class PieceCounter(Vocabulary):
    """Counts the pieces of words: at each position the longest token of the
    vocabulary is taken. The last character of a word differs from the same
    character inside one, as the vocabulary has tokens of its own for word ends."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self.next: list[dict[str, int]] = [{}]
        whole = [False]
        for token in self.spelled:
            node = 0
            for symbol in self._symbols(token.removesuffix("\n"), token.endswith("\n")):
                if symbol not in self.next[node]:
                    self.next[node][symbol] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                node = self.next[node][symbol]
            whole[node] = True
        self.popped, self.rest = [0] * len(self.next), [_NOWHERE] * len(self.next)
        queue = [0]
        for node in queue:
            for symbol, child in self.next[node].items():
                queue.append(child)
                if whole[child]:
                    self.popped[child], self.rest[child] = 1, 0
                    continue
                at, popped = self.rest[node], self.popped[node]
                while at != _NOWHERE and symbol not in self.next[at]:
                    at, popped = self.rest[at], popped + self.popped[at]
                if at != _NOWHERE:
                    self.popped[child], self.rest[child] = popped, self.next[at][symbol]
        self.known: dict[str, int] = {}

    @staticmethod
    def _symbols(letters: str, ends: bool = True) -> list[str]:
        return [*letters[:-1], letters[-1] + "\n"] if ends else list(letters)

    def count_word(self, word: str) -> int:
        """The number of pieces of one word."""
        moves, rest, popped = self.next, self.rest, self.popped
        node = count = 0
        for symbol in self._symbols(self.spell(word)):
            while symbol not in moves[node]:
                count += popped[node]
                node = rest[node]
                if node == _NOWHERE:
                    raise ValueError(f"the vocabulary cannot spell {word!r}")
            node = moves[node][symbol]
        while node:
            count += popped[node]
            node = rest[node]
        return count

    def count_run(self, run: str) -> int:
        """The number of pieces of a text without white space."""
        if len(self.known) >= CACHED_RUNS:
            self.known.clear()
        self.known[run] = n = 1 if run in self.special else sum(map(self.count_word, self.words(run)))
        return n

    def count(self, text: str) -> int:
        """The number of pieces of a text."""
        known, total = self.known, 0
        for run in self.runs(text):
            n = known.get(run)
            total += self.count_run(run) if n is None else n
        return total


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """Greedy longest-match token counts of whole texts.

    ``definition`` is the content of a ``tokenizers`` JSON file. Returns doc_id and
    n_tokens; a null or empty text has none. Each row is counted by itself, so
    repeated rows give repeated results; other columns of ``docs`` are ignored."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(definition)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "n_tokens": [counter.count(t or "") for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n_tokens long")
