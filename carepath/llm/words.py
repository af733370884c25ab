"""Words of whole texts as numpy arrays of 64-bit hashes.

Texts are read as UTF-8 bytes.  A word is a maximal run of word bytes, where
every byte from 0x80 up counts as one, so letters outside ASCII never split a
word.  A-Z are lower-cased first; nothing else is normalised.

The hash of a word is a polynomial over 2^64 with an odd base and one
pseudo-random value per byte, so it is the same in every process.  Two given
words share a hash with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text that are turned into words at once; a longer text is one piece.
PIECE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose output bits all depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _values(separators: str) -> np.ndarray:
    """The hash value of each byte: 0 for separators, that of a-z for A-Z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
    values[65:91] = values[97:123]
    values[[ord(c) for c in separators]] = 0
    return values


#: Words are runs of anything but space and the control characters from tab to carriage return.
BY_SPACE = _values(" \t\n\v\f\r")
#: Words are runs of digits, letters a-z and anything outside ASCII.
BY_SYMBOL = _values("".join(chr(c) for c in range(128) if not (chr(c).isdigit() or chr(c).isalpha())))


@dataclass
class Words:
    """Words of some consecutive texts: their hashes, and where each text's words begin."""

    hashes: np.ndarray
    first: np.ndarray  # one entry more than texts

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i] : self.first[i + 1]]


def text_pieces(texts: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of an Arrow text column of about ``piece_bytes`` each.

    Yields the index of the slice's first text, the bytes of the slice, and
    where each text begins in them (one entry more than texts).  NULL is empty.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    wide = texts.cast(pa.large_string())
    bounds = np.frombuffer(wide.buffers()[1], np.int64)[wide.offset : wide.offset + len(wide) + 1]
    data = np.frombuffer(wide.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + piece_bytes, "right")) - 1)
        yield at, data[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at]
        at = end


def word_starts(inside: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where words begin, given which bytes belong to words and where texts begin."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cut = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[cut] = inside[cut]
    return np.flatnonzero(begins)


def hash_words(data: np.ndarray, bounds: np.ndarray, values: np.ndarray) -> Words:
    """The words of the texts that lie one after another in ``data``."""
    value = values[data]
    starts = word_starts(value != 0, bounds)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    value = value[starts[0] :]
    within = np.arange(len(value)) - np.repeat(starts - starts[0], np.diff(np.append(starts, len(data))))
    powers = np.multiply.accumulate(np.full(int(within.max()) + 1, BASE, np.uint64))
    hashes = mix(np.add.reduceat(value * powers[within], starts - starts[0]))
    return Words(hashes, np.searchsorted(starts, bounds))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words; fewer words, but not none, are one run."""
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    total = words[:count].copy()
    for i in range(1, size):
        total = total * BASE + words[i : i + count]
    return mix(total + np.uint64(size))
