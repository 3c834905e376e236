"""Sets of five-word shingles as 64-bit hashes, computed on whole buffers of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from tarmac.llm.buffers import runs_of_strings, text_bytes

WIDTH = 5
PIECE = 1 << 20
#: Odd multipliers of the words of a shingle, and a value for every byte.
RANDOM = np.random.default_rng(20)
PLACES = RANDOM.integers(0, 2**63, WIDTH, np.uint64) * np.uint64(2) + np.uint64(1)
BYTES = RANDOM.integers(0, 2**63, 256, np.uint64)
BYTES[65:91] = BYTES[97:123]  # A-Z count as a-z
STEP = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def closed_text(text: Column) -> Column:
    """A text with a line end after it, which keeps it apart from the next text in a buffer."""
    return F.concat(F.coalesce(text, F.lit("")), F.lit("\n"))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * STEP
    return x ^ (x >> np.uint64(29))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions, hashes) of the words in a buffer that ends with white space."""
    positions, hashes, low = [], [], 0
    while low < len(data):
        high = min(low + PIECE, len(data))
        while high < len(data) and not SPACE[data[high - 1]]:
            gap = np.flatnonzero(SPACE[data[high : high + PIECE]])
            high = high + int(gap[0]) + 1 if len(gap) else min(high + PIECE, len(data))
        piece = data[low:high]
        inside = ~SPACE[piece]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        if len(starts):
            first = np.cumsum(lengths) - lengths
            place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
            powers = np.cumprod(np.full(int(lengths.max()), STEP, np.uint64))
            hashes.append(mixed(np.add.reduceat(BYTES[piece[inside]] * powers[place], first)))
            positions.append(starts + low)
        low = high
    if not hashes:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(positions), np.concatenate(hashes)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For each closed text its distinct shingles in ascending order.

    A text of fewer words than a shingle has its whole sequence as the only one; without a word it has none.
    """
    data, offsets = text_bytes(column)
    for first, last in runs_of_strings(offsets, PIECE):
        at = offsets[first : last + 1]
        positions, words = word_hashes(data[at[0] : at[-1]])
        ends = np.searchsorted(positions, at - at[0])
        sums = np.zeros(max(len(words) - WIDTH + 1, 0), np.uint64)
        for k in range(WIDTH):
            sums += words[k : k + len(sums)] * PLACES[k]
        hashes = mixed(sums)
        for low, high in zip(ends[:-1], ends[1:]):
            if high - low >= WIDTH:
                yield np.unique(hashes[low : high - WIDTH + 1])
            else:
                yield mixed((words[low:high] * PLACES[: high - low]).sum(keepdims=True))[: int(high > low)]
