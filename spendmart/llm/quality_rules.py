"""Quality rules as a cascade that stops at the first rule a text fails.

The order doesn't change which texts are kept, only how much work it takes.  So every rule's
cost and rejections are measured on a sample, and the rules run by rejections per cost.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from spendmart.llm.samples import sample_texts

SAMPLE_TEXTS = 400
SAMPLE_CHARS = 20_000
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


class Text:
    """A text and what the rules look at, each worked out when first asked for."""

    def __init__(self, text: str | None):
        self.raw = (text or "").encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()

    @cached_property
    def bytes(self) -> np.ndarray:
        return np.bincount(np.frombuffer(self.raw, "u1"), minlength=256)

    @cached_property
    def word_chars(self) -> int:
        """Code points outside white space; bytes 128 to 191 only continue one."""
        return int(self.bytes.sum() - self.bytes[128:192].sum() - self.count(b" \t\n\x0b\f\r"))

    @cached_property
    def lines(self) -> list[bytes]:
        return [x for x in self.raw.split(b"\n") if x and not x.isspace()]

    @cached_property
    def dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeat_words(self) -> int:
        """Words inside windows of eight that the text holds twice or more, the first time included."""
        seen: dict[bytes, int] = {}
        ranks = np.array([seen.setdefault(w, len(seen)) for w in self.words])
        step = 1
        while step < WINDOW:  # ranks of windows of 2, 4, 8 words from those of half the length
            if len(ranks) <= step:
                return 0
            _, ranks, counts = np.unique(ranks[:-step] * (len(self.words) + 1) + ranks[step:], return_inverse=True, return_counts=True)
            if counts.max() == 1:
                return 0
            step *= 2
        edges = np.zeros(len(self.words) + 1, int)
        again = np.flatnonzero(counts[ranks] > 1)
        np.add.at(edges, again, 1)
        np.add.at(edges, again + WINDOW, -1)
        return int((edges.cumsum() > 0).sum())

    def count(self, chars: bytes) -> int:
        return int(self.bytes[list(chars)].sum())


def shouting(t: Text) -> bool:
    capitals, small = t.bytes[65:91].sum(), t.bytes[97:123].sum()
    return bool(capitals > 2 * small)


def symbols(t: Text) -> bool:
    return 2 * t.count(b"#*$%&|<>") > len(t.words)


def few_letters(t: Text) -> bool:
    return 2 * (t.bytes[65:91].sum() + t.bytes[97:123].sum() + t.bytes[192:].sum()) < t.word_chars


def word_length(t: Text) -> bool:
    return not 2 * len(t.words) <= t.word_chars <= 20 * len(t.words)


def repeated_lines(t: Text) -> bool:
    return 2 * t.dup_lines > len(t.lines)


def one_word(t: Text) -> bool:
    """One word makes up over a quarter of the text."""
    return 4 * Counter(t.words).most_common(1)[0][1] > len(t.words)


def stutter(t: Text) -> bool:
    """Over a fifth of the words only repeat the word before."""
    return 5 * sum(a == b for a, b in zip(t.words, t.words[1:], strict=False)) > len(t.words)


Rule = Callable[[Text], bool]
RULES: tuple[Rule, ...] = (shouting, symbols, few_letters, word_length, repeated_lines, one_word, stutter)


def base_failed(t: Text) -> bool:
    return len(t.words) < MIN_WORDS or 100 * t.repeat_words > MAX_REPEAT_PERCENT * len(t.words)


def order_rules(texts: Sequence[str], rules: Sequence[Rule] = RULES) -> list[Rule]:
    """The rules by rejections per second over ``texts``, most first."""
    worth = {}
    for rule in rules:
        fresh = [t for t in map(Text, texts) if t.words]
        began = time.perf_counter()
        rejected = sum(map(rule, fresh))
        worth[rule] = (rejected + 0.01) / (time.perf_counter() - began + 1e-9)
    return sorted(rules, key=worth.get, reverse=True)


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` (doc_id, text) -> doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept.

    One row for each row.  A missing text has no words and fails, as all texts under
    MIN_WORDS words do.
    """
    ordered = order_rules(sample_texts(docs, SAMPLE_TEXTS, SAMPLE_CHARS), rules)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in map(Text, batch["text"]):
                failed = base_failed(text)
                rows.append((len(text.words), text.word_chars, text.count(b"#*$%&|<>"), text.dup_lines, text.repeat_words, failed, not failed and not any(rule(text) for rule in ordered)))
            columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
            yield pd.DataFrame(rows, columns=columns).assign(doc_id=batch["doc_id"].values)

    return docs.select("doc_id", "text").mapInPandas(
        measure, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"
    )
