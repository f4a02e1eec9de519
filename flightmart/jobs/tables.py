"""Jobs that apply the generic table operators to the flight tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions import parse_number, safe_add, safe_divide, safe_subtract
from flightmart.jobs import common
from flightmart.jobs.sqlparts import number_sql, with_core
from flightmart.operators import tables
from flightmart.schemas import RAW_COLUMNS, STAGED_COLUMNS
from flightmart.schemas import CORE_COLUMNS

# Core columns left out of the prefixed projection (matched case-insensitively).
STAR_EXCLUDE = ["ID", "Dep_Time", "arr_time"]
STAR_PREFIX = "f_"


def star_core_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core columns except id and the two datetimes, renamed with the prefix 'f_'."""
    return tables.star(common.core(spark, tables_dir), exclude=STAR_EXCLUDE, prefix=STAR_PREFIX)


STAR_CORE_COLUMNS_SQL = with_core("SELECT " + ", ".join(
    f"{c} AS {STAR_PREFIX}{c}" for c in CORE_COLUMNS if c.lower() not in {e.lower() for e in STAR_EXCLUDE}
) + " FROM core")


def nullcheck_raw_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw flight records with '' turned into NULL in every text column."""
    return tables.nullcheck_table(common.flight_records(spark, tables_dir))


def _nullcheck_sql() -> str:
    from flightmart.schemas import RAW_INT_COLUMNS

    cols = [c if c in RAW_INT_COLUMNS else f"nullif({c}, '') AS {c}" for c in RAW_COLUMNS]
    return f"SELECT {', '.join(cols)} FROM flight_records"


NULLCHECK_RAW_FLIGHTS_SQL = _nullcheck_sql()

# Delay statuses, in column order of the pivot: none, departure, arrival, both.
DELAY_STATUSES = ["nd", "dd", "ad", "ddad"]


def pivot_delay_status_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier, usable flights by delay status, one column per status (0 when none)."""
    return tables.pivot(common.core(spark, tables_dir), ["carrier_code"], "delay_status", DELAY_STATUSES)


PIVOT_DELAY_STATUS_BY_CARRIER_SQL = with_core("SELECT carrier_code, " + ", ".join(
    f"CAST(sum(CASE WHEN delay_status = '{v}' THEN 1 ELSE 0 END) AS BIGINT) AS {v}" for v in DELAY_STATUSES
) + " FROM core GROUP BY 1")

# Core measures turned into rows by the unpivot job.
UNPIVOT_MEASURES = ["dep_delay", "arr_delay", "airtime", "actual_elapsed_time"]


def unpivot_flight_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core flight measures in long form: (id, field_name, value as text)."""
    core = common.core(spark, tables_dir).select("id", *UNPIVOT_MEASURES)
    return tables.unpivot(core, cast_to="string", exclude=["id"])


UNPIVOT_FLIGHT_MEASURES_SQL = with_core(" UNION ALL ".join(
    f"SELECT id, '{m}' AS field_name, CAST({m} AS VARCHAR) AS value FROM core" for m in UNPIVOT_MEASURES))

# Columns that identify one scheduled flight across re-sent yearly files.
FLIGHT_IDENTITY = ["Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "Dest", "CRSDepTime"]


def deduplicate_flight_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw record per scheduled flight: a row from the latest yearly file that carries it."""
    raw = common.flight_records(spark, tables_dir)
    # Few flights are delivered twice, so sorting records to thin them out before the shuffle would only cost memory and disk.
    return tables.deduplicate(raw.repartition(*FLIGHT_IDENTITY), FLIGHT_IDENTITY, [F.col("file_year").desc()])


def carrier_column_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct carrier codes of the raw records with their row counts, most frequent first."""
    return tables.get_column_values(common.flight_records(spark, tables_dir), "UniqueCarrier")


CARRIER_COLUMN_VALUES_SQL = """SELECT UniqueCarrier AS value, CAST(count(*) AS BIGINT) AS num_rows
FROM flight_records GROUP BY 1 ORDER BY num_rows DESC, value"""

# Yearly files from this year on carry the ten extra cause and cancellation columns.
LATE_ERA_FIRST_YEAR = 2003


def union_flight_file_eras(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema-aligning union of the early (19 columns + file_year) and late (all 30 columns) files."""
    raw = common.flight_records(spark, tables_dir)
    early = raw.where(F.col("file_year") < LATE_ERA_FIRST_YEAR).select(*STAGED_COLUMNS, "file_year")
    late = raw.where(F.col("file_year") >= LATE_ERA_FIRST_YEAR)
    return tables.union_relations([("early_files", early), ("late_files", late)], source_column_name="source_relation")


def _eras_sql() -> str:
    from flightmart.schemas import DROPPED_COLUMNS, RAW_INT_COLUMNS

    order = STAGED_COLUMNS + ["file_year"] + DROPPED_COLUMNS
    early = ", ".join(c if c not in DROPPED_COLUMNS else
                      f"CAST(NULL AS {'INTEGER' if c in RAW_INT_COLUMNS else 'VARCHAR'}) AS {c}" for c in order)
    return (f"SELECT 'early_files' AS source_relation, {early} FROM flight_records WHERE file_year < {LATE_ERA_FIRST_YEAR} "
            f"UNION ALL SELECT 'late_files', {', '.join(order)} FROM flight_records WHERE file_year >= {LATE_ERA_FIRST_YEAR}")


UNION_FLIGHT_FILE_ERAS_SQL = _eras_sql()


def total_delay_safe_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure plus arrival delay per core flight, a missing delay counting as 0."""
    return common.core(spark, tables_dir).select("id", safe_add(["dep_delay", "arr_delay"]).alias("total_delay"))


TOTAL_DELAY_SAFE_ADD_SQL = with_core("SELECT id, coalesce(dep_delay, 0) + coalesce(arr_delay, 0) AS total_delay FROM core")

# Raw columns carried by the per-record arithmetic jobs.
RECORD_KEY = ["Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "Dest"]


def ground_time_safe_subtract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elapsed minutes not explained by air and taxi time, per raw record (missing parts as 0)."""
    raw = common.flight_records(spark, tables_dir)
    parts = [parse_number(c, "double") for c in ("ActualElapsedTime", "AirTime", "TaxiIn", "TaxiOut")]
    return raw.select(*RECORD_KEY, safe_subtract(parts).alias("unexplained_minutes"))


GROUND_TIME_SAFE_SUBTRACT_SQL = ("SELECT " + ", ".join(RECORD_KEY) + ", " + " - ".join(
    f"coalesce({number_sql(c)}, 0)" for c in ("ActualElapsedTime", "AirTime", "TaxiIn", "TaxiOut")
) + " AS unexplained_minutes FROM flight_records")


def flight_speed_safe_divide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average ground speed in miles per hour per raw record, NULL without a usable air time."""
    raw = common.flight_records(spark, tables_dir)
    mph = safe_divide(parse_number("Distance", "double") * 60, parse_number("AirTime", "double"))
    return raw.select(*RECORD_KEY, mph.alias("mph"))


FLIGHT_SPEED_SAFE_DIVIDE_SQL = ("SELECT " + ", ".join(RECORD_KEY) + f", {number_sql('Distance')} * 60 / "
                                f"nullif({number_sql('AirTime')}, 0) AS mph FROM flight_records")


def pivot_yearly_flights_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per year, one column for each carrier code that occurs in the data."""
    facts = common.flights_data(spark, tables_dir).select(F.col("Year").alias("year"), "CarrierCode")
    # At most as many values as the carrier lookup has codes.
    codes = [r["value"] for r in tables.get_column_values(facts, "CarrierCode", order_by="value").collect()]
    return tables.pivot(facts, ["year"], "CarrierCode", codes)
