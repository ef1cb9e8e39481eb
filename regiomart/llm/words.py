"""Words as rows of hashed embedding tables, so that models need no vocabulary."""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np

WORD = re.compile(r"\w+")
KNOWN_WORDS = 30_000
TABLE = 1 << 16
PREFIXES = (None, 4, 5)  # whole words, and the beginnings that inflected forms share


class WordRows:
    """Numbers the words of texts and keeps each one's table rows; forgets them all when there are too many."""

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.rows = np.zeros((0, len(PREFIXES)), np.uint16)

    def learn(self, words: list[str]) -> None:
        """Take in words that have no number yet."""
        rows = [[crc32(w[:n].encode("utf-8", "replace"), i) % TABLE for i, n in enumerate(PREFIXES)] for w in words]
        self.numbers |= zip(words, range(len(self.numbers), len(self.numbers) + len(words)), strict=False)
        self.rows = np.concatenate([self.rows, np.array(rows, np.uint16)])

    def number(self, texts: list[str | None]) -> list[np.ndarray]:
        """For each text the numbers of its words, in order and in lower case."""
        if len(self.numbers) > KNOWN_WORDS:
            self.forget()
        words = [WORD.findall((t or "").lower()) for t in texts]
        new = {w for part in words for w in part}.difference(self.numbers)
        if new:
            self.learn(sorted(new))
        return [np.fromiter(map(self.numbers.__getitem__, part), np.int64, len(part)) for part in words]
