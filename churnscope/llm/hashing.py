"""Hash the words of many texts at once with numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Bytes of UTF-8: A-Z to a-z, other ASCII but digits and a-z to a space, the rest unchanged.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
WHITE = np.isin(np.arange(256), [32, *range(9, 14)])
BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def words(text: str) -> list[bytes]:
    """The normalised words of a text, as UTF-8."""
    return text.encode("utf-8", "replace").translate(NORMAL).split()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each pair, equal for equal runs wherever they stand."""
    n = len(values) + 1
    power = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, BASE, np.uint64)]))
    inverse = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, pow(BASE, -1, 2**64), np.uint64)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * power[:-1], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


@dataclass
class WordHashes:
    """Hashes of all words of some texts, one text after the other; text d has words[edges[d]:edges[d + 1]]."""

    words: np.ndarray
    edges: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        """The number of the text of each word."""
        return np.repeat(np.arange(len(self.edges) - 1), np.diff(self.edges))


def hash_words(texts: list[bytes]) -> WordHashes:
    """Hash the words between white space of texts in UTF-8."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    white = WHITE[data]
    starts = np.flatnonzero(white[:-1] & ~white[1:]) + 1
    ends = np.flatnonzero(~white[:-1] & white[1:]) + 1
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return WordHashes(run_hashes(BYTE_CODES[data], starts, ends), np.searchsorted(starts, begins))
