"""Data-quality checks on the raw feed and on the curated fact.

Raw checks take the string table of ``read_raw_by_name`` (plus ``source_file``
and ``delivered_at`` where they need delivery metadata) and cast ``year`` and
``month`` exactly as the curation does.  Every check is one aggregation pass
with partial aggregation before the shuffle; results are at most one row per
calendar month, column, carrier or file.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

from tarmac.functions.parse import (
    DECIMAL_NUMBER,
    ISO_DATE,
    date_sql,
    integer_sql,
    number_sql,
    parse_integer,
)
from tarmac.schema import CURATED_COLUMNS, RAW_COLUMNS, RENAMES, TYPED_COLUMNS, quote_name


def _raw_year_month(raw: DataFrame) -> DataFrame:
    return raw.withColumns(
        {"year": parse_integer("year"), "month": parse_integer("month")}
    )


def rows_by_year(raw: DataFrame) -> DataFrame:
    """Raw rows per year (cast as in the curation; NULL is a group), ascending, NULL last."""
    return (
        _raw_year_month(raw)
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("flight_count"))
        .orderBy(F.asc_nulls_last("year"))
    )


def null_profile(raw: DataFrame) -> DataFrame:
    """One row: total rows and NULL counts of the raw depdelay, arrdelay, cancelled, distance.

    Present but unparseable text is not NULL.  Empty input gives zeros.
    """
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("depdelay").isNull()).alias("null_dep_delay"),
        F.count_if(F.col("arrdelay").isNull()).alias("null_arr_delay"),
        F.count_if(F.col("cancelled").isNull()).alias("null_cancelled"),
        F.count_if(F.col("distance").isNull()).alias("null_distance"),
    )


def carriers_by_year(raw: DataFrame) -> DataFrame:
    """Exact number of distinct raw carrier codes per year (text compared exactly)."""
    return (
        _raw_year_month(raw)
        .groupBy("year")
        .agg(F.count_distinct("reporting_airline").alias("carrier_count"))
        .orderBy(F.asc_nulls_last("year"))
    )


def rows_by_month(raw: DataFrame) -> DataFrame:
    """Raw rows per (year, month) present, in order; missing months are absent rows."""
    return (
        _raw_year_month(raw)
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("flights"))
        .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))
    )


#: Missing months that one generated array lists at most.
MONTHS_AT_ONCE = 60_000


def missing_months(raw: DataFrame) -> DataFrame:
    """Calendar months between the first and last raw month that have no raw rows.

    Months are numbered ``year * 12 + month - 1``.  Each month present is compared with the one before it,
    and only the gaps between them are filled.
    """
    number = F.col("year").cast("bigint") * 12 + F.col("month") - 1
    present = _raw_year_month(raw).where("year IS NOT NULL AND month BETWEEN 1 AND 12").select(number.alias("m")).distinct()
    # One row per month reaches the window, which therefore needs no partitions.
    before = F.lag("m").over(Window.orderBy("m"))
    gaps = present.select((before + 1).alias("low"), (F.col("m") - 1).alias("high")).where("low <= high")
    runs = gaps.select("high", F.explode(F.sequence("low", "high", F.lit(MONTHS_AT_ONCE).cast("bigint"))).alias("low"))
    run = F.sequence("low", F.least("high", F.col("low") + MONTHS_AT_ONCE - 1))
    return (
        runs.select(F.explode(run).alias("m"))
        .select(F.floor(F.col("m") / 12).cast("int").alias("year"), (F.pmod("m", F.lit(12)) + 1).cast("int").alias("month"))
        .orderBy("year", "month")
    )


def null_fill_audit(typed: DataFrame, fill: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """carrier_delay NULLs after casting and after ``fill``, as one row from one pass."""
    return fill(typed.withColumn("_unfilled", F.col("carrier_delay"))).agg(
        F.count_if(F.col("_unfilled").isNull()).alias("null_before"),
        F.count_if(F.col("carrier_delay").isNull()).alias("null_after"),
    )


def dedup_audit(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows before curation, curated rows, and the difference, as one row."""
    both = raw.select(F.lit(1).alias("_before"), F.lit(0).alias("_after")).unionByName(
        fact.select(F.lit(0).alias("_before"), F.lit(1).alias("_after"))
    )
    return both.agg(
        F.sum("_before").cast("bigint").alias("rows_before"),
        F.sum("_after").cast("bigint").alias("rows_after"),
    ).select(
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
        (F.coalesce("rows_before", F.lit(0)) - F.coalesce("rows_after", F.lit(0))).alias("rows_removed"),
    )


def table_shape(spark: SparkSession, layouts: Sequence[DataFrame], stages: dict[str, int]) -> DataFrame:
    """Raw row count, distinct raw column names, and the column counts of the curation stages."""
    names: dict[str, None] = {}
    for df in layouts:
        for c in df.columns:
            names.setdefault(c.strip().lower(), None)
    counts = None
    for df in layouts:
        part = df.select(F.lit(1).alias("_one"))
        counts = part if counts is None else counts.unionByName(part)
    return counts.agg(F.count(F.lit(1)).alias("raw_rows")).select(
        "raw_rows",
        F.lit(len(names)).alias("raw_columns"),
        F.lit(stages["selected"]).alias("selected_columns"),
        F.lit(stages["enriched"]).alias("enriched_columns"),
        F.lit(stages["final"]).alias("final_columns"),
    )


def _cast_sql(raw_name: str) -> str | None:
    """SQL of the curation's cast of one raw column, or None for text columns."""
    if raw_name == "flightdate":
        return date_sql("flightdate")
    curated = RENAMES.get(raw_name, raw_name)
    type_name = dict(TYPED_COLUMNS)[curated]
    if type_name in ("int", "bigint"):
        return integer_sql(raw_name, type_name)
    if type_name == "double":
        return number_sql(raw_name)
    return None


def unparseable_values(raw: DataFrame) -> DataFrame:
    """Per numeric or date raw column: values present as text whose cast is NULL.

    One global aggregate over the feed; its counts are written as SQL so the
    plan over some thirty columns is built in one call to Spark.
    """
    checks = [(c, _cast_sql(c)) for c in RAW_COLUMNS]
    checks = [(c, e) for c, e in checks if e is not None]
    agg = raw.selectExpr(
        *[f"count_if({quote_name(c)} IS NOT NULL AND ({e}) IS NULL) AS {quote_name(c)}" for c, e in checks]
    )
    return _unpivot(agg, [c for c, _ in checks], "column_name", "bad_values")


#: Raw columns without which a flight can't be used.
REQUIRED_COLUMNS = ("dest", "flightdate", "origin", "reporting_airline")


def with_faults(raw: DataFrame) -> DataFrame:
    """Add ``unreadable`` and ``missing``: each row's faulty columns in alphabetical order, NULL when there are none.

    Unreadable is a value present as text whose cast is NULL; missing is a required column that is NULL.
    """
    have = set(raw.columns)
    casts = [(c, _cast_sql(c)) for c in sorted(RAW_COLUMNS) if c in have]
    unreadable = [f"IF({quote_name(c)} IS NOT NULL AND ({e}) IS NULL, '{c}', NULL)" for c, e in casts if e is not None]
    missing = [f"IF({quote_name(c) if c in have else 'NULL'} IS NULL, '{c}', NULL)" for c in REQUIRED_COLUMNS]
    return raw.selectExpr(
        "*",
        f"nullif(concat_ws(',', {', '.join(unreadable)}), '') AS unreadable",
        f"nullif(concat_ws(',', {', '.join(missing)}), '') AS missing",
    )


def _unpivot(one_row: DataFrame, columns: Sequence[str], name: str, value: str) -> DataFrame:
    return one_row.unpivot([], list(columns), name, value)


#: Types a text value may fit, the narrowest first.
FITTING_TYPES = ((1, "int"), (2, "bigint"), (4, "double"), (8, "date"))


def _fitting_types(text: Column) -> Column:
    """Sum of the bits of the types that a trimmed text fits; NULL for NULL.

    Casts run only on text that already has the right shape.
    """
    whole = F.when(text.try_cast("int").isNotNull(), 7).when(text.try_cast("bigint").isNotNull(), 6).otherwise(4)
    return (
        F.when(text.isNull(), None)
        .when(text.rlike(r"^[+-]?[0-9]+$"), whole)
        .when(text.rlike(DECIMAL_NUMBER), 4)
        .when(text.rlike(ISO_DATE) & F.try_to_date(text, "yyyy-MM-dd").isNotNull(), 8)
        .otherwise(0)
    )


def infer_raw_schema(tables: dict[str, DataFrame]) -> DataFrame:
    """Infer a type for every raw column of each table from its values.

    Non-NULL values with blanks trimmed decide: 'int' when all are integers in
    32-bit range, else 'bigint' in 64-bit range, else 'double' when all are
    decimal numbers, else 'date' when all are ``yyyy-MM-dd`` dates, else
    'string'; a column without values is 'string'; timestamp columns are
    'timestamp'.  Every value is reduced to the set of types it fits, as bits; one
    aggregate per table intersects these sets and counts the values.
    """
    out = None
    for table_name, df in tables.items():
        aggregates, rows = [], []
        for i, field in enumerate(df.schema.fields):
            column, inferred = F.col(quote_name(field.name)), F.lit(field.dataType.simpleString())
            aggregates.append(F.count(column).alias(f"n{i}"))
            if isinstance(field.dataType, StringType):
                aggregates.append(F.bit_and(_fitting_types(F.trim(column))).alias(f"t{i}"))
                inferred = F.lit("string")
                for bit, name in reversed(FITTING_TYPES):
                    inferred = F.when(F.col(f"t{i}").bitwiseAND(bit) != 0, name).otherwise(inferred)
            elif isinstance(field.dataType, (TimestampType, TimestampNTZType)):
                inferred = F.lit("timestamp")
            rows.append(
                F.struct(
                    F.lit(table_name).alias("table_name"),
                    F.lit(field.name.strip().lower()).alias("column_name"),
                    inferred.alias("inferred_type"),
                    F.col(f"n{i}").alias("non_null"),
                )
            )
        part = df.agg(*aggregates).select(F.inline(F.array(*rows)))
        out = part if out is None else out.unionByName(part)
    return out


def raw_column_presence(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Which normalized column names each raw table carries, and at which 1-based position."""
    positions = {
        t: {c.strip().lower(): i for i, c in enumerate(df.columns, start=1)} for t, df in tables.items()
    }
    every: dict[str, None] = {}
    for pos in positions.values():
        for name in pos:
            every.setdefault(name, None)
    rows = [
        (t, name, name in pos, pos.get(name)) for t, pos in positions.items() for name in every
    ]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, present boolean, position int"
    )


def delivery_by_month(raw_with_delivery: DataFrame) -> DataFrame:
    """Per raw (year, month): rows, distinct files, first and last delivery time."""
    return (
        _raw_year_month(raw_with_delivery)
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("source_file").alias("file_count"),
            F.min("delivered_at").alias("first_delivered"),
            F.max("delivered_at").alias("last_delivered"),
        )
    )


def rows_per_file(raw_with_delivery: DataFrame) -> DataFrame:
    """Per delivered file: rows (repeats included), first and last delivery time."""
    return raw_with_delivery.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("delivered_at").alias("delivered_first"),
        F.max("delivered_at").alias("delivered_last"),
    )


def approx_distinct_by_year(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per fact year: exact rows, and sketch estimates of distinct carriers, routes, airports.

    HyperLogLog sketches (2^14 buckets, about 0.8 % standard error) are built
    per partition and merged, so memory per group is fixed whatever the data
    size.  Airports merge the origin and destination sketches.
    """
    return fact.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("carrier_code", lg_config_k)).alias("carriers"),
        F.hll_sketch_estimate(F.hll_sketch_agg("route", lg_config_k)).alias("routes"),
        F.hll_sketch_estimate(
            F.hll_union(F.hll_sketch_agg("origin", lg_config_k), F.hll_sketch_agg("dest", lg_config_k))
        ).alias("airports"),
    )


def cause_sum_mismatch(fact: DataFrame) -> DataFrame:
    """Late flights per (year, carrier) whose cause minutes do not add up to the arrival delay."""
    late = fact.where(F.col("arr_delay_minutes") > F.lit(0))
    return late.groupBy("year", "carrier_code").agg(
        F.count(F.lit(1)).alias("late_flights"),
        F.count_if(F.col("total_delay_minutes") != F.col("arr_delay_minutes")).alias("mismatched"),
        F.count_if(F.col("total_delay_minutes") == F.lit(0)).alias("no_cause"),
    )



def _curated_with_revision_flag(raw_with_delivery: DataFrame, revision_marker: str) -> DataFrame:
    """The distinct curated rows with ``_only_rev`` and ``_rev_lines``.

    A raw line comes from a revision file when its ``source_file`` contains
    ``revision_marker``.  ``_only_rev`` is 1 for a curated row that no original
    file carries, ``_rev_lines`` counts its copies from revision files; both ride
    along the one deduplicating aggregate of the curation.
    """
    from tarmac.operators import cleanse

    flagged = raw_with_delivery.withColumn(
        "_rev", F.coalesce(F.col("source_file").contains(revision_marker), F.lit(False)).cast("int")
    )
    keep = ("_rev",)
    curated = cleanse.drop_staging_columns(
        cleanse.enrich(cleanse.fill_nulls(cleanse.cast_types(cleanse.select_flight_columns(flagged, keep)))),
        keep,
    )
    return curated.groupBy(*CURATED_COLUMNS).agg(F.min("_rev").alias("_only_rev"), F.sum("_rev").alias("_rev_lines"))


def revision_impact(raw_with_delivery: DataFrame, revision_marker: str = "_rev") -> DataFrame:
    """Per curated (year, month): how much of the month only revision files supply.

    ``rows`` counts distinct curated rows, ``only_in_revisions`` the curated
    rows that no original file carries, and ``revision_lines`` the raw lines
    read from revision files.  This costs the one curation shuffle plus an
    aggregate over months.
    """
    return _curated_with_revision_flag(raw_with_delivery, revision_marker).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("_only_rev").cast("bigint").alias("only_in_revisions"),
        F.sum("_rev_lines").cast("bigint").alias("revision_lines"),
    )


def _shift(after: str, before: str) -> Column:
    """How far a published two-decimal figure moved, computed on decimals so it is exact."""
    return (F.col(after).cast("decimal(20,2)") - F.col(before).cast("decimal(20,2)")).cast("double")


def late_file_kpi_shift(raw_with_delivery: DataFrame, revision_marker: str = "_rev") -> DataFrame:
    """Per curated flight month: how much on-time share and mean arrival delay moved with revisions.

    *Before* is the month as the original files alone curate it (distinct rows
    some original file carries); *after* is the month with the revision files
    added (all distinct curated rows).  For each: flights, on-time share (%)
    and mean arrival delay minutes, both with 2 decimals, and the shift
    ``after - before``.  The before figures and the shifts are NULL for a month
    that only revision files supply.  One curation shuffle plus one aggregate
    over months, whose row count is bounded by the calendar.
    """
    from tarmac.functions.ratios import exact_ratio

    per_row = _curated_with_revision_flag(raw_with_delivery, revision_marker)
    original = F.col("_only_rev") == F.lit(0)
    arr = F.col("arr_delay_minutes")
    per_month = per_row.groupBy("year", "month").agg(
        F.count_if(original).alias("flights_before"),
        F.count(F.lit(1)).alias("flights_after"),
        F.count_if(original & F.col("is_on_time")).alias("_on_time_before"),
        F.count_if(F.col("is_on_time")).alias("_on_time_after"),
        F.sum(F.when(original, arr)).alias("_arr_before"),
        F.sum(arr).alias("_arr_after"),
    )
    figures = per_month.select(
        "year", "month", "flights_before", "flights_after",
        exact_ratio(F.col("_on_time_before"), F.col("flights_before"), 2, 100).alias("on_time_pct_before"),
        exact_ratio(F.col("_on_time_after"), F.col("flights_after"), 2, 100).alias("on_time_pct_after"),
        exact_ratio(F.coalesce(F.col("_arr_before"), F.lit(0.0)), F.col("flights_before"), 2)
        .alias("avg_arr_delay_before"),
        exact_ratio(F.coalesce(F.col("_arr_after"), F.lit(0.0)), F.col("flights_after"), 2)
        .alias("avg_arr_delay_after"),
    )
    return figures.select(
        "year", "month", "flights_before", "flights_after",
        "on_time_pct_before", "on_time_pct_after",
        _shift("on_time_pct_after", "on_time_pct_before").alias("on_time_pct_shift"),
        "avg_arr_delay_before", "avg_arr_delay_after",
        _shift("avg_arr_delay_after", "avg_arr_delay_before").alias("avg_arr_delay_shift"),
    )
