"""Words and their 64-bit hashes, shared by the operators that compare word sequences."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

#: Odd multiplier that gives each place in a window its own weight.
STEP = 0x9E3779B97F4A7C15
_WRAP = (1 << 64) - 1


def split_words(text: str | None) -> list[bytes]:
    """Maximal runs without space, tab, line feed, vertical tab, form feed or carriage return.

    ``bytes.split`` cuts at exactly these six characters; ``str.split`` would also cut at
    no-break spaces and other Unicode separators.
    """
    return text.encode("utf-8", "surrogatepass").split() if text else []


class WordHashes(dict):
    """Word to 64-bit hash, each distinct word hashed once; forgets all at ``limit`` words."""

    def __init__(self, limit: int = 1_000_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: Sequence[bytes]) -> np.ndarray:
        """Hashes of a word sequence, in order."""
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every window of ``width`` consecutive words; empty when there are fewer words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, weight = np.zeros(n, np.uint64), 1
    for i in range(width):
        weight = weight * STEP & _WRAP
        out += words[i:i + n] * np.uint64(weight)
    return out
