"""Raw CSV files whose columns stand in different orders, read as one feed.

Every file is matched by its own header line.  One pass over the text finds the headers, and the files
whose values hold line breaks.  Files that share a header are then read together by Spark's CSV reader,
which parses only the columns needed.  A file without line breaks in its values is split among many tasks; one
with them can only be read from its start.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.schema import RAW_COLUMNS, quote_name
from tarmac.sources.raw import MissingColumnsError, normalize_name

#: Stands for an absent value while parsing, so that quoted empty text stays text.
ABSENT = "\u0001"
FILES = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}


class Layout(NamedTuple):
    """Files that start with the same header line; ``multiline`` tells whether their values hold line breaks."""

    header: str
    multiline: bool
    files: list[str]
    lines: int


def scan_files(spark: SparkSession, path: str) -> DataFrame:
    """Per CSV file below ``path``: its header line, its number of lines, and whether values hold line breaks.

    A quoted value that goes on in the next line leaves an odd number of quotes in the line it starts in.
    """
    lines = spark.read.options(**FILES).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.expr("CASE WHEN _metadata.file_block_start = 0 AND trim(value) <> '' THEN monotonically_increasing_id() END").alias("nth"),
        "value",
        F.expr("(octet_length(value) - octet_length(replace(value, '\"', ''))) % 2 = 1").alias("open"),
    )
    # With a collected set among them, Spark aggregates in a hash table; for text alone it would sort all lines.
    found = lines.groupBy("file").agg(
        F.min_by("value", "nth").alias("header"), F.collect_set("open").alias("open"), F.count("value").alias("lines")
    )
    return found.select("file", "header", F.array_contains("open", True).alias("multiline"), "lines")


def file_layouts(spark: SparkSession, path: str) -> list[Layout]:
    """The layouts of all CSV files below ``path``.

    Like Spark's own file listing, the result grows with the number of files, not with their rows.
    """
    known = scan_files(spark, path).where("header IS NOT NULL").groupBy("header", "multiline")
    found = known.agg(F.sort_array(F.collect_list("file")).alias("files"), F.sum("lines").alias("lines"))
    rows = found.orderBy("header", "multiline").collect()
    return [Layout(row.header, row.multiline, [unquote(f) for f in row.files], row.lines) for row in rows]


def read_csv_feed(
    spark: SparkSession, path: str, columns: Sequence[str] = RAW_COLUMNS, found: Sequence[Layout] | None = None
) -> DataFrame:
    """All rows of the CSV files below ``path`` as text columns, each file's values matched by its header.

    Header names count trimmed and in lower case; of equal names in one file the first counts.  A column
    that a file lacks is NULL in its rows; one that every file lacks is an error.  Quotes inside values
    are doubled; values may hold line breaks.  ``found`` are the files' layouts, if known already.
    """
    layouts, present = [], set()
    for header, multiline, files, _ in file_layouts(spark, path) if found is None else found:
        names = [normalize_name(name) for name in next(csv.reader([header]))]
        present.update(names)
        rows = (
            spark.read.schema(", ".join(f"c{i} string" for i in range(len(names))))
            .options(header=True, multiLine=multiline, quote='"', escape='"', nullValue=ABSENT, emptyValue="", maxCharsPerColumn=-1)
            .options(**FILES)
            .csv(files)
        )
        layouts.append(
            rows.selectExpr(
                *(f"{f'c{names.index(c)}' if c in names else 'CAST(NULL AS STRING)'} AS {quote_name(c)}" for c in columns)
            )
        )
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"raw columns missing from every file: {missing}")
    return reduce(DataFrame.union, layouts)
