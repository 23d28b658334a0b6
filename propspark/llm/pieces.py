"""Texts cut into the pieces that a byte-level tokenizer encodes one by one."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import regex

# Contractions, words, numbers, other signs, and blanks; a blank before a word belongs to it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Python counts the separators U+001C to U+001F as blanks, the tokenizers do not.
_SPLIT = regex.compile(SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
# Characters of known pieces that a worker keeps, unless told otherwise.
KNOWN_CHARS = 4_000_000


class Known:
    """What ``work`` gives for each of many pieces; repeated pieces are worked on once.

    ``work`` takes a list of distinct pieces.  Words repeat, so what it gave is
    kept until ``limit`` characters are known.
    """

    def __init__(self, work: Callable[[list[str]], list], limit: int = KNOWN_CHARS):
        self.work, self.limit = work, limit
        self.known: dict[str, Any] = {}
        self.chars = 0

    def look_up(self, texts: list[list[str]]) -> Iterator[list]:
        """For every text, given as its pieces, what belongs to each piece."""
        if self.chars > self.limit:
            self.known, self.chars = {}, 0
        new = list(set().union(*texts) - self.known.keys())
        self.known.update(zip(new, self.work(new)))
        self.chars += sum(map(len, new))
        return (list(map(self.known.__getitem__, pieces)) for pieces in texts)


def split(text: str) -> list[str]:
    return _SPLIT.findall(text)
