"""Data-quality check jobs over the flight tables.

Each returns the violations of one rule (empty when it holds), except the two
row-count comparisons, which return every group with its delta.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.jobs import common
from flightmart.jobs.sqlparts import with_core, with_enriched, with_stg
from flightmart.operators import checks
from flightmart.operators.joins import checked_broadcast
from flightmart.plans import marts
from flightmart.plans.flights import valid_times
from flightmart.functions import local_datetime
from flightmart.session import checkpoint_dir


def check_equal_rowcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per origin in the staging view against the core table, with their absolute difference."""
    stg = common.staged_flights(spark, tables_dir)
    core = common.core(spark, tables_dir)
    return checks.equal_rowcount(stg, core, ["origin"])


_COUNTS_SQL = """, a AS (SELECT origin AS origin_a, CAST(count(*) AS BIGINT) AS count_a FROM {a} GROUP BY 1),
b AS (SELECT origin AS origin_b, CAST(count(*) AS BIGINT) AS count_b FROM {b} GROUP BY 1)
SELECT origin_a, origin_b, count_a, count_b, {delta} FROM a FULL JOIN b ON origin_a = origin_b"""

CHECK_EQUAL_ROWCOUNT_SQL = with_core("SELECT 1").replace("\nSELECT 1", "") + _COUNTS_SQL.format(
    a="stg", b="core", delta="abs(count_a - count_b) AS diff_count")


def check_fewer_rows_than(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per origin in the core table against the staging view; a delta above 0 fails."""
    core = common.core(spark, tables_dir)
    stg = common.staged_flights(spark, tables_dir)
    return checks.fewer_rows_than(core, stg, ["origin"])


CHECK_FEWER_ROWS_THAN_SQL = (with_core("SELECT 1").replace("\nSELECT 1", "") + _COUNTS_SQL.format(
    a="core", b="stg",
    delta="CAST(CASE WHEN count_a > count_b THEN count_a - count_b WHEN count_a = count_b THEN 1 ELSE 0 END AS BIGINT) "
          "AS row_count_delta")
).replace("SELECT origin_a, origin_b, count_a, count_b,",
          "SELECT origin_a, origin_b, count_a AS count_our_model, count_b AS count_comparison_model,")


def check_equality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set difference between the carrier dimension and the carrier lookup."""
    dim = marts.dim_carriers(common.core(spark, tables_dir))
    lookup = common.carrier_codes(spark, tables_dir).select(
        F.col("Code").alias("carrier_code"), F.col("Description").alias("carrier_desc"))
    return checks.equality(dim, lookup)


CHECK_EQUALITY_SQL = with_core("""SELECT 'a_minus_b' AS which_diff, * FROM (
  SELECT carrier_code, carrier_desc FROM core EXCEPT SELECT Code, Description FROM carrier_codes)
UNION ALL SELECT 'b_minus_a', * FROM (
  SELECT Code, Description FROM carrier_codes EXCEPT SELECT carrier_code, carrier_desc FROM core)""")


def check_expression_is_true(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged flights whose arrival datetime is earlier than their departure datetime."""
    return checks.expression_is_true(common.staged_flights(spark, tables_dir), "arr_time >= dep_time")


CHECK_EXPRESSION_IS_TRUE_SQL = with_stg("SELECT * FROM stg WHERE NOT (arr_time >= dep_time)")

# Fixed evaluation time of the recency check, for repeatable results.
RECENCY_NOW = "2008-01-01 00:00:00"


def check_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers whose latest usable flight is more than 30 days before 2008-01-01."""
    return checks.recency(common.core(spark, tables_dir), "flight_date", "day", 30, RECENCY_NOW, by=["carrier_code"])


CHECK_RECENCY_SQL = with_core("""SELECT carrier_code, max(flight_date) AS most_recent, DATE '2007-12-02' AS threshold
FROM core GROUP BY 1 HAVING max(flight_date) < DATE '2007-12-02'""")


def check_at_least_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers in the fact table that never report a tail number."""
    return checks.at_least_one(common.flights_data(spark, tables_dir), "TailNum", by=["UniqueCarrier"])


CHECK_AT_LEAST_ONE_SQL = with_enriched("""SELECT UniqueCarrier, CAST(count(TailNum) AS BIGINT) AS non_null_count
FROM enriched GROUP BY 1 HAVING count(TailNum) = 0""")


def check_not_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origins whose core flights all share one departure delay value."""
    return checks.not_constant(common.core(spark, tables_dir), "dep_delay", by=["origin"])


CHECK_NOT_CONSTANT_SQL = with_core("""SELECT origin, CAST(count(DISTINCT dep_delay) AS BIGINT) AS num_distinct
FROM core GROUP BY 1 HAVING count(DISTINCT dep_delay) = 1""")


def check_not_empty_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records whose tail number is empty once spaces are trimmed."""
    return checks.not_empty_string(common.flight_records(spark, tables_dir), "TailNum", trim_whitespace=True)


CHECK_NOT_EMPTY_STRING_SQL = "SELECT TailNum FROM flight_records WHERE trim(TailNum, ' ') = ''"


def check_cardinality_equality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport codes whose departures and arrivals in core differ: (value, count) pairs on one side only."""
    core = common.core(spark, tables_dir)
    return checks.cardinality_equality(core, "origin", core, "destination")


CHECK_CARDINALITY_EQUALITY_SQL = with_core("""
, a AS (SELECT origin AS value, CAST(count(*) AS BIGINT) AS num_rows FROM core GROUP BY 1),
b AS (SELECT destination AS value, CAST(count(*) AS BIGINT) AS num_rows FROM core GROUP BY 1)
SELECT * FROM (SELECT * FROM a EXCEPT SELECT * FROM b) UNION ALL SELECT * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
""".strip("\n")).replace("\n\n, a AS", "\n, a AS")


def check_not_null_proportion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years in which fewer than 97 percent of fact-table rows carry a departure delay."""
    return checks.not_null_proportion(common.flights_data(spark, tables_dir), "DepDelay", 0.97, 1.0, by=["Year"])


CHECK_NOT_NULL_PROPORTION_SQL = with_enriched("""SELECT Year, p AS not_null_proportion FROM (
  SELECT Year, CAST(count(DepDelay) AS DOUBLE) / count(*) AS p FROM enriched GROUP BY 1)
WHERE p < 0.97 OR p > 1""")

# Origin codes that must never occur in the raw records.
FORBIDDEN_ORIGINS = ["QQX", "XQQ", "NA", ""]


def check_not_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forbidden origin codes that occur in the raw records."""
    return checks.not_accepted_values(common.flight_records(spark, tables_dir), "Origin", FORBIDDEN_ORIGINS)


CHECK_NOT_ACCEPTED_VALUES_SQL = ("SELECT DISTINCT Origin AS value_field FROM flight_records WHERE Origin IN ("
                                 + ", ".join(f"'{v}'" for v in FORBIDDEN_ORIGINS) + ")")


def check_relationships_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operated raw flights whose origin is missing from the domestic airports of the lookup."""
    return checks.relationships_where(
        common.flight_records(spark, tables_dir), "Origin", common.airport_codes(spark, tables_dir), "iata",
        from_condition=F.col("Cancelled") == 0, to_condition=F.col("country") == "USA")


CHECK_RELATIONSHIPS_WHERE_SQL = """SELECT f.Origin AS id, CAST(NULL AS VARCHAR) AS right_id
FROM flight_records f WHERE f.Cancelled = 0 AND f.Origin IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM airport_codes a WHERE a.country = 'USA' AND a.iata = f.Origin)"""


def tail_rotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airborne interval per flight of a registered aircraft: departure to arrival clock.

    Rows of the fact table that pass the staging time filter and whose TailNum
    is in the aircraft registry; an arrival clock earlier than departure is on
    the next day.
    """
    facts = valid_times(common.flights_data(spark, tables_dir))
    registry = checked_broadcast(common.plane_data(spark, tables_dir).select(F.col("tailnum").alias("_registry_tail")))
    flown = facts.join(registry, facts["TailNum"] == registry["_registry_tail"], "left_semi")
    dep = local_datetime("FlightDate", "DepTimeFormatted")
    arr = local_datetime("FlightDate", "ArrTimeFormatted")
    upper = F.when(arr < dep, F.timestamp_add("DAY", F.lit(1), arr)).otherwise(arr)
    return flown.select("TailNum", dep.alias("lower_bound"), upper.alias("upper_bound"))


def check_mutually_exclusive_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights of one aircraft whose airborne intervals overlap or are empty.

    The three-column rotation table feeds both the bucketed window and its
    bucket-edge table, so it is checkpointed once (reliable, in the session's
    checkpoint folder) instead of being derived from the raw records twice.
    """
    checkpoint_dir(spark)
    rotations = tail_rotations(spark, tables_dir).checkpoint()
    return checks.mutually_exclusive_ranges(
        rotations, "lower_bound", "upper_bound", partition_by=["TailNum"], gaps="allowed",
        zero_length_range_allowed=False, bucket=F.date_trunc("month", F.col("lower_bound")))


CHECK_MUTUALLY_EXCLUSIVE_RANGES_SQL = with_stg("SELECT 1").replace("\nSELECT 1", "") + """
, r AS (
  SELECT e.TailNum,
    e.FlightDate + TRY_CAST(e.DepTimeFormatted || ':00' AS TIME) AS lo,
    e.FlightDate + TRY_CAST(e.ArrTimeFormatted || ':00' AS TIME) AS hi0
  FROM enriched e
  WHERE e.DepTimeFormatted IS NOT NULL AND e.ArrTimeFormatted IS NOT NULL
    AND TRY_CAST(split_part(e.DepTimeFormatted, ':', 1) AS INTEGER) < 24
    AND TRY_CAST(split_part(e.DepTimeFormatted, ':', 2) AS INTEGER) < 60
    AND TRY_CAST(split_part(e.ArrTimeFormatted, ':', 1) AS INTEGER) < 24
    AND TRY_CAST(split_part(e.ArrTimeFormatted, ':', 2) AS INTEGER) < 60
    AND e.TailNum IN (SELECT tailnum FROM plane_data)
), w AS (
  SELECT TailNum, lo AS lower_bound, CASE WHEN hi0 < lo THEN hi0 + INTERVAL 1 DAY ELSE hi0 END AS upper_bound
  FROM r
), n AS (
  SELECT *, lead(lower_bound) OVER (PARTITION BY TailNum ORDER BY lower_bound NULLS FIRST, upper_bound NULLS FIRST) AS nxt,
    lead(1) OVER (PARTITION BY TailNum ORDER BY lower_bound NULLS FIRST, upper_bound NULLS FIRST) IS NULL AS is_last
  FROM w
)
SELECT TailNum, lower_bound, upper_bound,
  coalesce(lower_bound < upper_bound, false) AS lower_bound_to_upper_bound_okay,
  is_last OR coalesce(upper_bound <= nxt, false) AS upper_bound_to_next_lower_bound_okay
FROM n
WHERE NOT coalesce(lower_bound < upper_bound, false) OR (NOT is_last AND NOT coalesce(upper_bound <= nxt, false))"""


def check_sequential_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps in the calendar of observed flight dates."""
    dates = marts.dim_dates(common.core(spark, tables_dir))
    return checks.sequential_values(dates, "flight_date", 1, "day", bucket=F.year("flight_date"))


CHECK_SEQUENTIAL_VALUES_SQL = with_core("""SELECT flight_date, previous_flight_date FROM (
  SELECT flight_date, lag(flight_date) OVER (ORDER BY flight_date) AS previous_flight_date
  FROM (SELECT DISTINCT flight_date FROM core WHERE flight_date IS NOT NULL))
WHERE previous_flight_date IS NOT NULL AND flight_date <> previous_flight_date + INTERVAL 1 DAY""")

# Columns that identify a scheduled flight in the raw records.
SCHEDULED_FLIGHT_KEY = ["Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin"]


def check_unique_combination_of_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled flights reported more than once, by date, carrier, flight number and origin."""
    return checks.unique_combination_of_columns(common.flight_records(spark, tables_dir), SCHEDULED_FLIGHT_KEY)


CHECK_UNIQUE_COMBINATION_OF_COLUMNS_SQL = (
    f"SELECT {', '.join(SCHEDULED_FLIGHT_KEY)}, CAST(count(*) AS BIGINT) AS n_records FROM flight_records "
    f"GROUP BY ALL HAVING count(*) > 1")


def check_accepted_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged flights whose rounded departure delay is below -10 or above 300 minutes."""
    return checks.accepted_range(common.staged_flights(spark, tables_dir), "dep_delay", -10, 300)


CHECK_ACCEPTED_RANGE_SQL = with_stg("SELECT * FROM stg WHERE dep_delay < -10 OR dep_delay > 300")
