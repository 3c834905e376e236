"""Star-schema dimensions built from the fact, and checks on them.

Every dimension is a ``distinct`` over a few fact columns.  Spark deduplicates
with a partial aggregate on each partition before the shuffle, so the shuffle
carries at most one row per distinct value per task; the dimensions are
bounded by the calendar, the carriers and the airports, not by the fact.
Joins between the fact's aggregates and the dimensions use a broadcast only
after checking the dimension's size (``broadcast_if_small``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.derive import city_name, week_of_year
from tarmac.schema import DIMENSION_WIDTHS

# Largest lookup that is broadcast to every task; bigger ones are joined by shuffle.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even when
    the lookup turns out to be large.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def dim_date(wfact: DataFrame) -> DataFrame:
    """Distinct calendar attributes of every observed date (no gap filling); numbers out of range are NULL."""
    return (
        wfact.where(F.col("date_key").isNotNull())
        .select(
            F.col("date_key").cast("int"),
            F.col("flight_date").alias("full_date"),
            F.col("year").try_cast("smallint"),
            F.col("quarter").try_cast("smallint"),
            F.col("month").try_cast("smallint"),
            F.col("month_name"),
            F.col("dayofmonth").try_cast("smallint").alias("day_of_month"),
            F.col("dayofweek").try_cast("smallint").alias("day_of_week"),
            F.col("day_name"),
            F.col("is_weekend"),
            week_of_year("flight_date").cast("smallint").alias("week_of_year"),
        )
        .distinct()
    )


def carrier_codes(fact: DataFrame) -> DataFrame:
    """Distinct non-NULL carrier codes of the fact."""
    return fact.where(F.col("carrier_code").isNotNull()).select("carrier_code").distinct()


def dim_carrier(fact: DataFrame, names: DataFrame) -> DataFrame:
    """Observed carrier codes with their display name (exact code match), else NULL.

    ``names`` must have unique codes; lookup codes never observed are not added.
    """
    lookup = names.select("carrier_code", "carrier_name")
    return carrier_codes(fact).join(broadcast_if_small(lookup), "carrier_code", "left")


def with_carrier_name(df: DataFrame, dim: DataFrame) -> DataFrame:
    """Left join ``carrier_name`` onto ``df`` by ``carrier_code``; unmatched rows get NULL."""
    return df.join(broadcast_if_small(dim.select("carrier_code", "carrier_name")), "carrier_code", "left")


def _airports(fact: DataFrame, code: str, city: str, state: str) -> DataFrame:
    return (
        fact.where(F.col(code).isNotNull())
        .select(
            F.col(code).alias("airport_code"),
            F.lit(None).cast("string").alias("airport_name"),
            city_name(city).alias("city"),
            F.col(state).alias("state"),
        )
        .distinct()
    )


def destination_only_airports(fact: DataFrame) -> DataFrame:
    """Destinations never seen as an origin, with their city and state spellings.

    A left anti join against the distinct origin codes; both sides exclude
    NULL codes, so this equals ``NOT IN``.
    """
    origins = fact.where(F.col("origin").isNotNull()).select(F.col("origin").alias("airport_code")).distinct()
    dests = _airports(fact, "dest", "dest_city", "dest_state")
    return dests.join(origins, "airport_code", "left_anti")


def dim_airport(fact: DataFrame) -> DataFrame:
    """Origin airports, then airports seen only as destinations; no further deduplication.

    Both ends of every flight go through one aggregate; a spelling seen only at destinations
    stays when its airport is never an origin.
    """
    ends = [
        F.struct(F.col(end).alias("code"), F.col(f"{end}_city").alias("place"), F.col(f"{end}_state").alias("state"), F.lit(end == "origin").alias("departs"))
        for end in ("origin", "dest")
    ]
    spellings = (
        fact.select(F.explode(F.array(*ends)).alias("end"))
        .where("end.code IS NOT NULL")
        .groupBy(F.col("end.code").alias("airport_code"), city_name("end.place").alias("city"), F.col("end.state").alias("state"))
        .agg(F.max("end.departs").alias("_departs"))
    )
    any_departs = F.max("_departs").over(Window.partitionBy("airport_code"))
    return spellings.withColumn("_any", any_departs).where("_departs = _any").select(
        "airport_code", F.lit(None).cast("string").alias("airport_name"), "city", "state"
    )


def dimension_counts(dims: dict[str, DataFrame]) -> DataFrame:
    """One row per dimension: ``tbl`` and its row count."""
    out = None
    for name, df in dims.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("tbl"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


# Declared key and NOT NULL columns of each dimension.
DIMENSION_KEYS = {"dim_date": "date_key", "dim_carrier": "carrier_code", "dim_airport": "airport_code"}
REQUIRED_COLUMNS = {"dim_date": ("full_date", "year", "quarter", "month")}


def check_constraints(name: str, df: DataFrame, key: str, required=(), widths=None) -> DataFrame:
    """Violations of a declared key, NOT NULL columns and text widths, as one row.

    ``duplicate_keys`` counts distinct non-NULL keys held by more than one row.
    """
    widths = widths or {}
    required_null = F.lit(False)
    for c in required:
        required_null = required_null | F.col(c).isNull()
    too_long = F.lit(False)
    for c, w in widths.items():
        too_long = too_long | F.coalesce(F.length(c) > F.lit(w), F.lit(False))
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(required_null).alias("_null_required"),
        F.count_if(too_long).alias("_too_long"),
    )
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1)).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum("_null_required"), F.lit(0)).cast("bigint").alias("null_required"),
        F.coalesce(F.sum("_too_long"), F.lit(0)).cast("bigint").alias("too_long"),
    ).select(F.lit(name).alias("tbl"), "rows", "duplicate_keys", "null_keys", "null_required", "too_long")


def check_dimension_keys(dims: dict[str, DataFrame]) -> DataFrame:
    """``check_constraints`` for each of dim_date, dim_carrier and dim_airport."""
    out = None
    for name, df in dims.items():
        part = check_constraints(
            name, df, DIMENSION_KEYS[name], REQUIRED_COLUMNS.get(name, ()), DIMENSION_WIDTHS[name]
        )
        out = part if out is None else out.unionByName(part)
    return out


def fact_dimension_orphans(wfact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-NULL carrier, origin, dest or date key is missing from its dimension.

    The fact is first reduced to (key, rows) per check, so each anti join
    compares distinct keys, not fact rows.
    """
    checks = (
        ("carrier", "carrier_code", "dim_carrier", "carrier_code"),
        ("origin", "origin", "dim_airport", "airport_code"),
        ("dest", "dest", "dim_airport", "airport_code"),
        ("date", "date_key", "dim_date", "date_key"),
    )
    out = None
    for check, fact_col, dim_name, dim_key in checks:
        counts = (
            wfact.where(F.col(fact_col).isNotNull())
            .groupBy(F.col(fact_col).alias("_k"))
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        keys = dims[dim_name].select(F.col(dim_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        orphans = counts.join(keys, "_k", "left_anti")
        part = orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows")).select(
            F.lit(check).alias("check_name"), "orphan_rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


def airport_spelling_conflicts(fact: DataFrame) -> DataFrame:
    """Airport codes whose (city text, state) is not the same on every row, origin or dest."""
    sides = fact.select(
        F.explode(
            F.array(
                F.struct(F.col("origin").alias("c"), F.col("origin_city").alias("t"), F.col("origin_state").alias("s")),
                F.struct(F.col("dest").alias("c"), F.col("dest_city").alias("t"), F.col("dest_state").alias("s")),
            )
        ).alias("a")
    ).select("a.c", "a.t", "a.s")
    spellings = sides.where(F.col("c").isNotNull()).distinct()
    return (
        spellings.groupBy(F.col("c").alias("airport_code"))
        .agg(F.count(F.lit(1)).alias("spellings"))
        .where(F.col("spellings") > 1)
    )
