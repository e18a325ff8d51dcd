"""Words and runs of words as 64-bit codes, for operators that compare texts word by word."""

from __future__ import annotations

import numpy as np
import xxhash

ODD = np.uint64(0x9E3779B97F4A7C15)


class WordCodes(dict):
    """64-bit codes of words; A-Z count as lower case, and ``marks`` around a word don't count."""

    def __init__(self, marks: bytes = b"", size: int = 300_000):
        super().__init__()
        self.marks, self.size = marks, size

    def __missing__(self, word: bytes) -> int:
        if len(self) > self.size:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word.strip(self.marks) if self.marks else word) | 1
        return code

    def of(self, text: bytes) -> np.ndarray:
        """The codes of a UTF-8 text's words, which ASCII white space sets apart."""
        words = text.lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def run_codes(words: np.ndarray, length: int) -> np.ndarray:
    """One code for every run of ``length`` words."""
    out = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for i in range(length):
        out = (out ^ words[i : i + len(out)]) * ODD
        out ^= out >> np.uint64(29)
    return out
