"""Token ids of whole texts, encoded piecewise with a memory of recurring words.

Both supported kinds of tokenizer split a text at white space before they look
up merges, so a text's ids are the ids of its words in order.  Prose repeats
its words, and looking up a word's ids is several times faster than merging its
characters again.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

# White space as the tokenizers' own patterns define it.
WHITE = "\t-\r \x85\xa0  -     　"
WORDS = re.compile(f"[^{WHITE}]+")
SPACED_WORDS = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
WHITE_EDGE = re.compile(f"^[{WHITE}]|[{WHITE}]$")
# Latin letters with trailing punctuation, which always are tokens of their own.
LATIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?;:]*)")
LATIN_LETTERS = [chr(c) for c in range(0x41, 0x100) if chr(c).isalpha() and chr(c) not in "ªµº"]
# Two words with a line end between them, which is a token of its own where white space is kept.
LINE_END = re.compile(f"([^{WHITE}]+)\n([^{WHITE}]+)")

# Words remembered per Python worker, twice: as many again from before.  About 180 MB when full.
MEMORY_WORDS = 400_000
# Longer words hardly recur.
MEMORY_LETTERS = 60


class _WhiteRun(Exception):
    """White space that isn't a single space or line end between words."""


class _Words(dict):
    """Ids of words that follow ``lead``, found when first asked for."""

    def __init__(self, tokenizer, spelling: dict[int, str], lead: str, keeps_space: bool, bare: _Words | None = None):
        super().__init__()
        self._tokenizer, self._spelling, self._lead, self._keeps_space = tokenizer, spelling, lead, keeps_space
        self._merge = tokenizer.model.tokenize
        self._bare = self if bare is None else bare
        self._older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            ids = self._find(word)
        if len(word) <= MEMORY_LETTERS:
            if len(self) >= MEMORY_WORDS:
                self._older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def _find(self, word: str) -> bytes:
        if latin := LATIN_WORD.fullmatch(word):
            letters, marks = latin.groups()
            if marks:
                return self[letters] + self._mark(marks)
            # Plain letters go straight to the merges, which is the quicker way.
            return array("I", [t.id for t in self._merge((self._lead + letters).translate(self._spelling))]).tobytes()
        if not self._keeps_space:
            parts = WORDS.findall(word)
            if parts != [word]:
                return b"".join(map(self.__getitem__, parts))
        elif line := LINE_END.fullmatch(word):
            return self[line[1]] + self._mark("\n") + self._bare[line[2]]
        elif not word or WHITE_EDGE.search(word):
            raise _WhiteRun
        return self.library(self._lead + word)

    @lru_cache(maxsize=1000)
    def _mark(self, marks: str) -> bytes:
        return self.library(marks)

    def library(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __hash__(self) -> int:
        return id(self)


class WordwiseEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with a ``tokenizers`` file.

    ``keeps_space`` says whether the tokenizer's ids cover white space
    (byte-level BPE) or drop it.  The ids equal those of encoding each whole
    text with ``add_special_tokens=False``.
    """

    def __init__(self, path: str, keeps_space: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        tokenizer = Tokenizer.from_file(path)
        # How the model spells letters: lower case if the tokenizer asks for it, then bytes as characters.
        normal = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        spelling = {ord(c): spell(normal(c))[0][0] for c in LATIN_LETTERS} | {ord(" "): spell(" ")[0][0]}
        self._first = _Words(tokenizer, spelling, "", keeps_space)
        self._others = _Words(tokenizer, spelling, " ", True, self._first) if keeps_space else self._first

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        return [self._encode(text) if text else b"" for text in texts]

    def _encode(self, text: str) -> bytes:
        words = text.split(" ")
        try:
            return self._first[words[0]] + b"".join(map(self._others.__getitem__, words[1:]))
        except _WhiteRun:
            return b"".join(map(self._spaced, SPACED_WORDS.findall(text)))

    def _spaced(self, word: str) -> bytes:
        if WHITE_EDGE.search(word[1:] or word):
            return self._first.library(word)
        return self._others[word[1:]] if word[0] == " " else self._first[word]


@lru_cache(maxsize=4)
def encoder(path: str, keeps_space: bool) -> WordwiseEncoder:
    """One encoder per Python worker and tokenizer, kept between tasks."""
    return WordwiseEncoder(path, keeps_space)
