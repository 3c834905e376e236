"""Raw flight feed: read any layout by column name into one table of strings.

The feed has been delivered in more than one layout (header case, order and
extra columns differ).  Columns are always matched by their normalized name
(trimmed, lower-cased), never by position, so a re-ordered file can never
shift values into the wrong column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.schema import RAW_COLUMNS, quote_name

# Name of each raw table inside a data folder (one Parquet dataset per table).
RAW_TABLES: tuple[str, ...] = ("flight_records", "flight_archive")
CARRIER_TABLE = "carrier_names"


class MissingColumnsError(ValueError):
    """A required raw column is absent from every input layout."""


def normalize_name(name: str) -> str:
    return name.strip().lower()


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lower-case every column name; values are untouched.

    When two names become equal, the later column wins.  Spark appends
    partition columns after the file's own columns, so a ``year=2023`` folder
    takes precedence over a ``Year`` column inside the file.
    """
    names = [normalize_name(c) for c in df.columns]
    last = {n: i for i, n in enumerate(names)}
    if len(last) == len(names):
        return df.toDF(*names)
    positional = df.toDF(*[f"_c{i}" for i in range(len(names))])
    keep = sorted(last.values())
    return positional.select(*[F.col(f"_c{i}").alias(names[i]) for i in keep])


def select_raw_columns(
    df: DataFrame, columns: Sequence[str] = RAW_COLUMNS, extra: Sequence[str] = ()
) -> DataFrame:
    """Project one layout onto the raw column list by name.

    Columns this layout lacks become NULL strings; values are passed through as
    text, exactly as stored.  ``extra`` names further columns to keep as they are
    (for example delivery metadata).  The projection is sent to Spark as one
    list of SQL expressions, so building it costs one call however wide the
    layout is.
    """
    df = normalize_column_names(df)
    have = set(df.columns)
    exprs: list[str] = []
    for name in columns:
        source = quote_name(name) if name in have else "NULL"
        exprs.append(f"CAST({source} AS STRING) AS {quote_name(name)}")
    exprs += [quote_name(normalize_name(e)) for e in extra]
    return df.selectExpr(*exprs)


def check_layouts(layouts: Iterable[DataFrame], columns: Sequence[str] = RAW_COLUMNS) -> None:
    """Fail when a required column is missing from every layout."""
    seen: set[str] = set()
    for df in layouts:
        seen |= {normalize_name(c) for c in df.columns}
    missing = [c for c in columns if c not in seen]
    if missing:
        raise MissingColumnsError(f"raw columns missing from every input layout: {missing}")


def union_by_name(
    layouts: Sequence[DataFrame], columns: Sequence[str] = RAW_COLUMNS, extra: Sequence[str] = ()
) -> DataFrame:
    """Read several raw layouts into one string table of ``columns`` (plus ``extra``)."""
    if not layouts:
        raise ValueError("no raw input")
    check_layouts(layouts, columns)
    parts = [select_raw_columns(df, columns, extra) for df in layouts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_raw_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = RAW_TABLES
) -> list[DataFrame]:
    """The raw layouts stored as Parquet datasets ``<data_dir>/<table>.parquet``."""
    return [spark.read.parquet(f"{data_dir.rstrip('/')}/{t}.parquet") for t in tables]


def input_state(spark: SparkSession, data_dir: str, tables: Sequence[str] = RAW_TABLES) -> tuple:
    """File count, bytes and latest change of the stored tables; it differs once new data has arrived.

    Only the file listing is read, never a file's content.
    """
    paths = [f"{data_dir.rstrip('/')}/{t}.parquet" for t in tables]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    return tuple(files.agg(F.count("path"), F.sum("length"), F.max("modificationTime").cast("string")).first())


def read_raw_by_name(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = RAW_TABLES,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Both raw layouts as one table of the 35 raw columns, all strings, repeats kept."""
    return union_by_name(read_raw_tables(spark, data_dir, tables), RAW_COLUMNS, extra)


def read_raw_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Scan raw CSV files (with a header) as strings, checking each header by name.

    ``enforceSchema=false`` makes Spark validate each file's header against the
    column names instead of applying a schema by position, so files whose
    headers are in another order fail loudly rather than shifting columns.
    Partition folders such as ``year=2023`` are discovered as columns; a
    ``year=`` folder wins over a ``Year`` column inside the file.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .option("multiLine", False)
        .csv(paths)
    )


def discover_schema(spark: SparkSession, path: str) -> DataFrame:
    """Crawl raw CSV files: header names and inferred column types, with partition folders.

    Returns one row per column: ``column_name`` (normalized) and ``data_type``
    as Spark infers it from the values.
    """
    df = normalize_column_names(spark.read.option("header", True).option("inferSchema", True).csv(path))
    rows = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    return spark.createDataFrame(rows, "column_name string, data_type string")


def read_carrier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier code -> display name lookup."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{CARRIER_TABLE}.parquet")
    return df.select(F.col("carrier_code").cast("string"), F.col("carrier_name").cast("string"))
