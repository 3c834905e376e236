"""Column names and types of the raw feed, the curated fact and the dimensions."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

# The 35 raw columns the curation uses, by normalized (trimmed, lower-cased) name.
RAW_COLUMNS: tuple[str, ...] = (
    "year", "quarter", "month", "dayofmonth", "dayofweek", "flightdate",
    "reporting_airline", "origin", "origincityname", "originstate",
    "dest", "destcityname", "deststate", "crsdeptime", "deptime",
    "depdelay", "depdelayminutes", "depdel15", "crsarrtime", "arrtime",
    "arrdelay", "arrdelayminutes", "arrdel15", "cancelled", "cancellationcode",
    "diverted", "crselapsedtime", "actualelapsedtime", "airtime", "distance",
    "carrierdelay", "weatherdelay", "nasdelay", "securitydelay", "lateaircraftdelay",
)

# Raw name -> curated name for the 24 columns that are renamed.
RENAMES: dict[str, str] = {
    "reporting_airline": "carrier_code",
    "origincityname": "origin_city",
    "originstate": "origin_state",
    "destcityname": "dest_city",
    "deststate": "dest_state",
    "crsdeptime": "scheduled_dep_time",
    "deptime": "actual_dep_time",
    "depdelay": "dep_delay",
    "depdelayminutes": "dep_delay_minutes",
    "depdel15": "dep_delayed_15",
    "crsarrtime": "scheduled_arr_time",
    "arrtime": "actual_arr_time",
    "arrdelay": "arr_delay",
    "arrdelayminutes": "arr_delay_minutes",
    "arrdel15": "arr_delayed_15",
    "cancellationcode": "cancellation_code",
    "crselapsedtime": "scheduled_elapsed_time",
    "actualelapsedtime": "actual_elapsed_time",
    "airtime": "air_time",
    "carrierdelay": "carrier_delay",
    "weatherdelay": "weather_delay",
    "nasdelay": "nas_delay",
    "securitydelay": "security_delay",
    "lateaircraftdelay": "late_aircraft_delay",
}

# Target type of every selected column after casting (curated names).
# Text columns stay strings; flight_date is parsed separately from flightdate.
TYPED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("year", "int"), ("quarter", "int"), ("month", "int"), ("dayofmonth", "int"),
    ("dayofweek", "int"), ("flightdate", "string"), ("carrier_code", "string"),
    ("origin", "string"), ("origin_city", "string"), ("origin_state", "string"),
    ("dest", "string"), ("dest_city", "string"), ("dest_state", "string"),
    ("scheduled_dep_time", "bigint"), ("actual_dep_time", "bigint"),
    ("dep_delay", "double"), ("dep_delay_minutes", "double"), ("dep_delayed_15", "double"),
    ("scheduled_arr_time", "bigint"), ("actual_arr_time", "bigint"),
    ("arr_delay", "double"), ("arr_delay_minutes", "double"), ("arr_delayed_15", "double"),
    ("cancelled", "double"), ("cancellation_code", "string"), ("diverted", "double"),
    ("scheduled_elapsed_time", "double"), ("actual_elapsed_time", "double"),
    ("air_time", "double"), ("distance", "int"),
    ("carrier_delay", "double"), ("weather_delay", "double"), ("nas_delay", "double"),
    ("security_delay", "double"), ("late_aircraft_delay", "double"),
)

# The five delay-cause columns and their display labels, in tie-break order.
CAUSES: tuple[tuple[str, str], ...] = (
    ("carrier_delay", "Carrier"),
    ("weather_delay", "Weather"),
    ("nas_delay", "NAS"),
    ("security_delay", "Security"),
    ("late_aircraft_delay", "Late Aircraft"),
)
CAUSE_COLUMNS: tuple[str, ...] = tuple(c for c, _ in CAUSES)

# Columns set to 0 when missing, before any derived column is computed.
ZERO_FILLED: tuple[str, ...] = CAUSE_COLUMNS + ("dep_delay_minutes", "arr_delay_minutes")
STATUS_FILLED: tuple[str, ...] = ("cancelled", "diverted")

# Columns dropped after enrichment.
STAGING_COLUMNS: tuple[str, ...] = ("flightdate", "cancelled", "diverted")

# The curated fact, in stored column order (year and month are the partition columns).
CURATED_FIELDS: tuple[tuple[str, str], ...] = (
    ("quarter", "int"), ("dayofmonth", "int"), ("dayofweek", "int"), ("carrier_code", "string"),
    ("origin", "string"), ("origin_city", "string"), ("origin_state", "string"),
    ("dest", "string"), ("dest_city", "string"), ("dest_state", "string"),
    ("scheduled_dep_time", "bigint"), ("actual_dep_time", "bigint"),
    ("dep_delay", "double"), ("dep_delay_minutes", "double"), ("dep_delayed_15", "double"),
    ("scheduled_arr_time", "bigint"), ("actual_arr_time", "bigint"),
    ("arr_delay", "double"), ("arr_delay_minutes", "double"), ("arr_delayed_15", "double"),
    ("cancellation_code", "string"), ("scheduled_elapsed_time", "double"),
    ("actual_elapsed_time", "double"), ("air_time", "double"), ("distance", "int"),
    ("carrier_delay", "double"), ("weather_delay", "double"), ("nas_delay", "double"),
    ("security_delay", "double"), ("late_aircraft_delay", "double"), ("flight_date", "date"),
    ("is_on_time", "boolean"), ("is_cancelled", "boolean"), ("is_diverted", "boolean"),
    ("delay_category", "string"), ("primary_delay_cause", "string"), ("day_name", "string"),
    ("is_weekend", "boolean"), ("dep_hour", "int"), ("route", "string"),
    ("total_delay_minutes", "double"), ("date_key", "int"), ("month_name", "string"),
    ("year", "int"), ("month", "int"),
)

_TYPES = {
    "int": IntegerType(), "bigint": LongType(), "double": DoubleType(), "string": StringType(),
    "date": DateType(), "boolean": BooleanType(), "smallint": ShortType(),
}


def struct_of(fields: tuple[tuple[str, str], ...]) -> StructType:
    """A nullable StructType from (name, type name) pairs."""
    return StructType([StructField(n, _TYPES[t], True) for n, t in fields])


def ddl_of(fields: tuple[tuple[str, str], ...]) -> str:
    """The same fields as a DDL column list."""
    return ", ".join(f"{n} {t}" for n, t in fields)


CURATED_SCHEMA: StructType = struct_of(CURATED_FIELDS)
CURATED_DDL = ddl_of(CURATED_FIELDS)
CURATED_COLUMNS: tuple[str, ...] = tuple(n for n, _ in CURATED_FIELDS)
PARTITION_COLUMNS: tuple[str, ...] = ("year", "month")

DIM_DATE_DDL = (
    "date_key int, full_date date, year smallint, quarter smallint, month smallint, "
    "month_name string, day_of_month smallint, day_of_week smallint, day_name string, "
    "is_weekend boolean, week_of_year smallint"
)
DIM_CARRIER_DDL = "carrier_code string, carrier_name string"
DIM_AIRPORT_DDL = "airport_code string, airport_name string, city string, state string"

# Declared text widths of the dimension columns (characters).
DIMENSION_WIDTHS: dict[str, dict[str, int]] = {
    "dim_date": {"month_name": 10, "day_name": 10},
    "dim_carrier": {"carrier_code": 5, "carrier_name": 100},
    "dim_airport": {"airport_code": 5, "airport_name": 200, "city": 100, "state": 50},
}

# Default year of the one-year exploratory queries.
DEFAULT_YEAR = 2023


def quote_name(name: str) -> str:
    """A column name as a SQL identifier, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"
