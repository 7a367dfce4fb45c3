"""A published subword vocabulary and the way its tokenizer cuts texts into words."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator

import regex

END = "</w>"

_SPACE = regex.compile(r"\s+")
_CONTROL = regex.compile("[\x1c-\x1f]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: printable Latin-1
    characters stand for themselves, the others follow from U+0100 on."""
    out, extra = [], 0
    for b in range(256):
        if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255:
            out.append(chr(b))
        else:
            out.append(chr(256 + extra))
            extra += 1
    return out


class Vocabulary:
    """The tokens of a ``tokenizers`` JSON file whose words end in ``</w>``.

    ``spelled`` maps each token, as characters of bytes with one newline for the
    end of a word, to its id."""

    def __init__(self, definition: str):
        self.spec = json.loads(definition)
        model = self.spec["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != END or self.spec.get("decoder"):
            raise ValueError("a BPE vocabulary with word ends and no decoder is needed")
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in self.spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        special = set(self.special.values())
        self.spelled = {t.removesuffix(END) + "\n" * t.endswith(END): i for t, i in self.ids.items() if i not in special}
        self.letters = dict(enumerate(byte_characters()))
        self.pieces = regex.compile(self.spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        if self.pieces("ab\u00e9\u03c3\u05d0") != ["ab\u00e9\u03c3\u05d0"]:
            raise ValueError("a vocabulary that keeps letters together is needed")
        names = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self._split_special = regex.compile(f"({names})").split

    def runs(self, text: str) -> list[str]:
        """The text cut at white space, which no token crosses; special tokens
        stand among the runs as they are."""
        out: list[str] = []
        for k, part in enumerate(self._split_special(text) if any(s in text for s in self.special) else [text]):
            # str.split() also cuts at four control characters that aren't white space here.
            out += [part] if k % 2 else _SPACE.split(part) if _CONTROL.search(part) else part.split()
        return out

    @staticmethod
    def normal(text: str) -> str:
        """Composed characters in lower case. It goes character by character: a final
        sigma stays a plain one."""
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def words(self, run: str) -> list[str]:
        """The words of a run, normalised."""
        return self.pieces(self.normal(run))

    def spell(self, word: str) -> str:
        """The word as characters of its bytes."""
        letters = self.letters
        return "".join([letters[b] for b in word.encode()])


def text_groups(texts: Iterable[str], chars: int) -> Iterator[list[str]]:
    """``texts`` in groups of about ``chars`` characters; no text is cut."""
    group, size = [], 0
    for t in texts:
        group.append(t)
        size += len(t)
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group
