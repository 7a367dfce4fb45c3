"""Fill-in-the-middle training texts: a text is cut in three, and its middle moves to the end.

The cuts lie between units: words of Latin letters, and single other characters. One
match of a repeated group over the whole text keeps where every repetition ended. That
gives the number of units and both cuts at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_UNITS = regex.compile(r"([A-Za-z]++|[^A-Za-z])*+")


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2**32 that follow from the document's id; a null id counts as
    an empty one."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[k : k + 4], "big") for k in range(0, 16, 4)]


def rearrange(text: str, draw: list[int], changed: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """(number of units, form, characters of prefix and middle, output) of one text.

    The form is psm (prefix, suffix, middle), spm (suffix before prefix) or plain (as it
    was). ``changed`` percent of the texts are rearranged, ``suffix_first`` percent of
    these as spm. Empty texts and those that hold a marker stay plain."""
    ends = _UNITS.fullmatch(text).ends(1) if text else []
    n = len(ends)
    if not text or draw[2] % 100 >= changed or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    a, b = (ends[cut - 1] if cut else 0 for cut in sorted(d % (n + 1) for d in draw[:2]))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draw[3] % 100 < suffix_first:
        return n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def restore(output: str, form: str) -> str:
    """The text that ``rearrange`` was given."""
    if form == "plain":
        return output
    rest, middle = output.split(MIDDLE)
    first, second = rest[len(PREFIX) :].split(PREFIX if form == "spm" else SUFFIX)
    return second + middle + first if form == "spm" else first + middle + second


def fill_in_middle(
    docs: DataFrame, changed: int = 90, suffix_first: int = 20, seed: int = 1, keep_output: bool = True
) -> DataFrame:
    """Rearrange the whole text of every document.

    Returns doc_id, n (units), form, prefix_chars and middle_chars (null if plain),
    output_sha256, restored_sha256 (of the text rebuilt from output and form) and, with
    ``keep_output``, the output itself. A null text counts as empty. What happens to a text
    depends on its doc_id alone, so repeated rows give equal results; other columns are
    ignored. See ``rearrange`` for the percentages."""
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    if keep_output:
        schema += ", output string"
        kinds.append(pa.string())
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(*batch.columns):
                doc_id = doc_id.as_py()
                n, form, before, moved, output = rearrange(text.as_py() or "", draws(doc_id, seed), changed, suffix_first)
                digests = [hashlib.sha256(t.encode()).hexdigest() for t in (output, restore(output, form))]
                rows.append((doc_id, n, form, before, moved, *digests, output)[: len(kinds)])
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
