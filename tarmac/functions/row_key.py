"""Fingerprints of whole rows, by which rows are compared without reading them again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.schema import CURATED_COLUMNS, quote_name

ROW_KEY = ("row_key", "row_check")


def with_row_key(df: DataFrame, columns: Sequence[str] = CURATED_COLUMNS) -> DataFrame:
    """Add two 64-bit hashes over ``columns``; equal rows have equal hashes, with NULL equal to NULL.

    Different rows share both by chance only: that any two of 10**12 rows do has odds of about 1 in 10**15.
    The hash function passes over NULLs, so which columns are NULL is hashed as well.
    """
    names = [quote_name(c) for c in columns]
    values = ", ".join(names + [f"{c} IS NULL" for c in names])
    return df.withColumns({name: F.expr(f"xxhash64({seed}, {values})") for seed, name in enumerate(ROW_KEY)})
