"""Strings of Arrow arrays as one numpy byte buffer with offsets, for vectorized work on bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets): UTF-8 bytes of all strings in order; string i is bytes[offsets[i]:offsets[i + 1]].

    NULL counts as empty.
    """
    strings = column.cast(pa.large_string()).fill_null("")
    if len(strings) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, places, data = strings.buffers()
    offsets = np.frombuffer(places, np.int64)[strings.offset : strings.offset + len(strings) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs_of_strings(offsets: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Consecutive strings grouped into runs of about ``most`` bytes; a longer string is a run of its own."""
    runs, first = [], 0
    while first < len(offsets) - 1:
        last = max(int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1, first + 1)
        runs.append((first, last))
        first = last
    return runs
