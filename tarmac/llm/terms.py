"""Words of texts as UTF-8 bytes: runs of ASCII letters and digits and of all characters beyond ASCII."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
GAP = re.compile(rb"[^0-9a-z\x80-\xff]")
PIECE = 1 << 20


def texts_of(column: pa.Array) -> Iterator[bytes]:
    """The texts of a column one by one; NULL counts as empty."""
    return (text.as_py() or b"" for text in column.cast(pa.large_string()).cast(pa.large_binary()))


def term_runs(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, about a megabyte of text at a time. Only A-Z are made lower case."""
    data, start = text.lower(), 0
    while start < len(data):
        gap = GAP.search(data, start + PIECE)
        stop = gap.start() if gap else len(data)
        yield TERM.findall(data, start, stop)
        start = stop
