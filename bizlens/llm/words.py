"""Words of texts as 64-bit hashes in NumPy arrays, for work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: White space and all ASCII characters other than letters and digits: words end at punctuation.
BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
RANDOM_BYTES = np.random.default_rng(11).integers(0, 2 ** 64, 256, np.uint64)
LOWER_ASCII = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))
PRIME = np.uint64(0x9E3779B97F4A7C15)
CHUNK_BYTES = 1_000_000


class Words(NamedTuple):
    """Hashes of all words of some texts, their places in ``data``, and for every text its first word (and the end)."""

    codes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    data: np.ndarray


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(data: np.ndarray, lower: bool = False, breaks: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, first bytes and ends of the words in UTF-8 ``data``.

    Words are runs of bytes not in ``breaks``, which holds white space unless given; ``lower`` treats A-Z as a-z.  A word's hash is a
    polynomial over random numbers that stand for its bytes.
    """
    inside = np.concatenate([[False], ~breaks[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begins, ends = edges[::2], edges[1::2]
    if not len(begins):
        return np.empty(0, np.uint64), begins, ends
    lengths = ends - begins
    letters = data[inside[1:-1]]
    firsts = np.cumsum(lengths) - lengths
    places = np.arange(len(letters)) - np.repeat(firsts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), PRIME, np.uint64))
    numbers = RANDOM_BYTES[LOWER_ASCII] if lower else RANDOM_BYTES
    return scramble(np.add.reduceat(numbers[letters] * powers[places], firsts)), begins, ends


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts with at most ``size`` bytes each; a longer text has a range of its own."""
    offsets = _offsets(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield start, stop
        start = stop


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def words_of(texts: pa.Array, lower: bool = False, breaks: np.ndarray = SPACES) -> Words:
    """Words of an Arrow array of strings, read from its memory; null texts have none."""
    texts = texts.fill_null("")
    if not len(texts):
        empty = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), empty, empty, np.zeros(1, np.int64), np.empty(0, np.uint8))
    offsets = _offsets(texts)
    raw = texts.buffers()[2]
    raw = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.empty(0, np.uint8)
    # A space after each text keeps its last word apart from the next text.
    offsets = offsets - offsets[0]
    data = np.insert(raw, offsets[1:], 32)
    offsets = offsets + np.arange(len(offsets))
    codes, begins, ends = hash_words(data, lower, breaks)
    return Words(codes, begins, ends, np.searchsorted(begins, offsets), data)


def run_hashes(codes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A hash for every run of ``length`` neighbouring words; none if there are fewer words."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    factors = np.random.default_rng(seed + 1).integers(1, 2 ** 63, length, np.uint64) * np.uint64(2) + np.uint64(1)
    total = codes[:n] * factors[0]
    for i, factor in enumerate(factors[1:], 1):
        total += codes[i:i + n] * factor
    return scramble(total)


def start_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which words are longer than ``length`` bytes, and hashes of their first ``length`` bytes with A-Z as a-z."""
    longer = np.flatnonzero(words.ends - words.begins > length)
    letters = LOWER_ASCII[words.data[words.begins[longer, None] + np.arange(length)]]
    return longer, scramble((RANDOM_BYTES[letters] * np.cumprod(np.full(length, PRIME, np.uint64))).sum(1, dtype=np.uint64) + np.uint64(length))
