"""Token ids of whole texts, with the ids of repeated words looked up instead of recomputed.

Splitting a text where the tokenizer itself always splits and encoding the parts one by
one gives the ids of the whole text.  Words repeat a lot, so a bounded cache of parts makes
this several times faster than encoding every text from scratch.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

CACHED_WORDS = 1_000_000
#: Unicode white space, which is what \s means to the tokenizers library.
SPACE = "\t-\r \x85\xa0  -     　"
#: A run of other characters takes one space before it; of longer white space, the last character stands alone.
PART = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Letters, then marks: split between the two by word-level and byte-level tokenizers alike.
#: Apostrophes (contractions) and < (special strings) are left to the library.
PLAIN = re.compile(f"( ?)([{LETTERS}]+)([!-&(-/:;=>?@\\[-`{{-~]*)")


class WordIds(dict):
    """Maps a part of a text to its ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.drops_space = not self.tokenizer.encode(" ", add_special_tokens=False).ids
        self.folds_case = self.ids("A") == self.ids("a")
        self.space_mark = "" if self.drops_space else self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]
        self.spelling = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xC0, 0x100)) if c.isalpha()}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.stems: dict[str, bytes] = {}

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def stem(self, stem: str) -> bytes:
        """Ids of text that the tokenizer takes as one word, in the form its vocabulary has."""
        found = self.stems.get(stem)
        if found is None:
            if len(self.stems) >= CACHED_WORDS:
                self.stems.clear()
            found = self.stems[stem] = np.array([t.id for t in self.tokenizer.model.tokenize(stem)], "<u4").tobytes()
        return found

    def __missing__(self, part: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if plain := PLAIN.fullmatch(part):
            space, letters, marks = plain.groups()
            letters = letters.lower() if self.folds_case else letters
            found = self.stem((self.space_mark if space else "") + (letters if letters.isascii() else letters.translate(self.spelling)))
            if marks:
                found += self.stem(marks)
        else:
            found = np.array(self.ids(part), "<u4").tobytes()
        if len(part) <= 64:
            self[part] = found
        return found

    def parts(self, text: str) -> list[str]:
        """The text cut where the tokenizer always cuts; joined, the parts are the text."""
        if self.at_special and any(s in text for s in self.special):
            return [p for i, s in enumerate(self.at_special.split(text)) for p in ([s] if i % 2 else PART.findall(s))]
        return PART.findall(text)

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; a missing text counts as empty."""
        text = text or ""
        parts = text.split() if self.drops_space and not any(c in text for c in "\x1c\x1d\x1e\x1f") else self.parts(text)
        return b"".join(map(self.__getitem__, parts))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One cache for each tokenizer and Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(path)
