"""Language-agnostic labelling functions for junk text. The heuristics overlap and are individually noisy."""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Callable, Sequence
from operator import eq
from typing import NamedTuple

JUNK, ABSTAIN, PROSE = -1, 0, 1

_LETTERS = string.ascii_letters.encode() + bytes(range(0x80, 0x100))
_CAPITALS = string.ascii_uppercase.encode()
_SPACES = string.whitespace.encode()
_SYMBOLS = b"#*$%&|<>{}=~^\\"


class ParsedText:
    """A document parsed for labelling: its UTF-8 `data`, its `words`, and their `counts`."""

    def __init__(self, data: bytes) -> None:
        self.data, self.words = data, data.split()
        self.counts = Counter(self.words)

    def count(self, characters: bytes) -> int:
        return len(self.data) - len(self.data.translate(None, characters))

    def per_word(self, total: float) -> float:
        return total / len(self.words)


class Labeller(NamedTuple):
    """A junk heuristic that abstains on texts with fewer than `min_words` words. `min_words` must be at least 1."""

    is_junk: Callable[[ParsedText], bool]
    min_words: int


def many_symbols(text: ParsedText) -> bool:
    return text.per_word(text.count(_SYMBOLS)) > 0.25


def doubled_marks(text: ParsedText) -> bool:
    punctuation = set(
        text.data.translate(None, _LETTERS + _SPACES + string.digits.encode())
    )
    return (
        text.per_word(sum(text.data.count(bytes([char, char])) for char in punctuation))
        > 0.25
    )


def shouting(text: ParsedText) -> bool:
    return text.count(_CAPITALS) > 0.5 * text.count(_LETTERS)


def words_without_letters(text: ParsedText) -> bool:
    letters_only = text.data.translate(
        None, (string.digits + string.punctuation).encode()
    )
    return text.per_word(len(letters_only.split())) < 0.7


def stutter(text: ParsedText) -> bool:
    return text.per_word(sum(map(eq, text.words, text.words[1:]))) > 0.3


def few_letters(text: ParsedText) -> bool:
    return text.count(_LETTERS) < 0.75 * (len(text.data) - text.count(_SPACES))


def one_word_dominates(text: ParsedText) -> bool:
    return text.per_word(max(text.counts.values())) > 0.3


def repeated_phrases(text: ParsedText) -> bool:
    return (
        text.per_word(len(set(zip(text.words, text.words[1:], text.words[2:])))) < 0.5
    )


def small_vocabulary(text: ParsedText) -> bool:
    return len(text.counts) < 1.4 * len(text.words) ** 0.66


def no_short_words(text: ParsedText) -> bool:
    """Detect keyword lists, which lack the short articles and prepositions found in most languages."""
    short_counts = (
        n
        for word, n in text.counts.items()
        if len(word) <= 4 and not word.translate(None, _LETTERS)
    )
    return text.per_word(sum(short_counts)) < 0.08


def no_sentences(text: ParsedText) -> bool:
    return text.per_word(text.count(b".!?")) < 0.005


def repeated_lines(text: ParsedText) -> bool:
    lines = text.data.split(b"\n")
    return sum(map(len, set(lines))) < 0.5 * sum(map(len, lines))


LABELLERS = (
    Labeller(many_symbols, 3),
    Labeller(doubled_marks, 3),
    Labeller(shouting, 5),
    Labeller(words_without_letters, 10),
    Labeller(stutter, 10),
    Labeller(few_letters, 20),
    Labeller(one_word_dominates, 20),
    Labeller(repeated_phrases, 20),
    Labeller(small_vocabulary, 20),
    Labeller(no_short_words, 20),
    Labeller(no_sentences, 80),
    Labeller(repeated_lines, 20),
)


def apply_labellers(data: bytes, labellers: Sequence[Labeller]) -> list[int]:
    text = ParsedText(data)
    return [
        ABSTAIN if len(text.words) < min_words else JUNK if is_junk(text) else PROSE
        for is_junk, min_words in labellers
    ]
