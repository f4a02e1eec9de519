"""Jobs for the flight model: staging view, core table, dimensions and marts.

Each job computes its table from the raw tables in ``tables_dir``; the stored
versions are written by :func:`flightmart.jobs.load.build_warehouse`, and the
core table also by :func:`core_flights` here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightmart.functions.keys import NULL_KEY_TEXT
from flightmart.jobs import common
from flightmart.jobs.sqlparts import with_core, with_enriched, with_stg
from flightmart.plans import flights as model
from flightmart.plans import marts
from flightmart.plans.warehouse import materialize


def stg_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staging view of the flight fact table (valid clock times only)."""
    return common.staged_flights(spark, tables_dir)


STG_FLIGHTS_SQL = with_stg("SELECT * FROM stg")


def core_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core flight table, stored (replacing it whole) under the warehouse and read back."""
    core = common.core(spark, tables_dir)
    return materialize(core, "core_flights", "table", common.job_dir(spark, "core_flights"))


CORE_FLIGHTS_SQL = with_core("SELECT * FROM core")


def stg_flights_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier staging form with integer date parts and unrounded delays."""
    return model.stg_flights_date_parts(common.flights_data(spark, tables_dir))


STG_FLIGHTS_DATE_PARTS_SQL = with_enriched(f"""SELECT
  md5(concat_ws('-', coalesce(CAST(FlightDate AS VARCHAR), '{NULL_KEY_TEXT}'),
    coalesce(CAST(FlightNum AS VARCHAR), '{NULL_KEY_TEXT}'),
    coalesce(Origin, '{NULL_KEY_TEXT}'))) AS id,
  FlightDate AS flight_date,
  CAST(year(FlightDate) AS INTEGER) AS flight_year,
  CAST(month(FlightDate) AS INTEGER) AS flight_month,
  CAST(day(FlightDate) AS INTEGER) AS flight_day,
  DepTimeFormatted AS dep_time, ArrTimeFormatted AS arr_time, FlightNum AS flight_num,
  ActualElapsedTime AS actual_elapsed_time, ArrDelay AS arr_delay, DepDelay AS dep_delay,
  Origin AS origin, Dest AS destination, CarrierCode AS carrier_code, CarrierDescription AS carrier_desc
FROM enriched
WHERE DepTimeFormatted IS NOT NULL AND ArrTimeFormatted IS NOT NULL""")


def _store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return materialize(df, name, "table", common.job_dir(spark, name))


def dim_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport dimension: every airport lookup row, stored whole."""
    return _store(spark, marts.dim_airports(common.airport_codes(spark, tables_dir)), "dim_airports")


DIM_AIRPORTS_SQL = """SELECT iata AS airport_code, airport AS airport_name, city, state, country FROM airport_codes"""


def dim_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier dimension: distinct code and description pairs of core flights, stored."""
    return _store(spark, marts.dim_carriers(common.core(spark, tables_dir)), "dim_carriers")


DIM_CARRIERS_SQL = with_core("SELECT DISTINCT carrier_code, carrier_desc FROM core")


def dim_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension over observed flight dates, stored."""
    return _store(spark, marts.dim_dates(common.core(spark, tables_dir)), "dim_dates")


DIM_DATES_SQL = with_core("""SELECT flight_date,
  CAST(year(flight_date) AS INTEGER) AS year,
  CAST(quarter(flight_date) AS INTEGER) AS quarter,
  CAST(month(flight_date) AS INTEGER) AS month,
  CAST(day(flight_date) AS INTEGER) AS day,
  CAST(strftime(flight_date, '%U') AS INTEGER) AS week,
  CAST(dayofweek(flight_date) + 1 AS INTEGER) AS day_of_week,
  CASE WHEN dayofweek(flight_date) + 1 IN (1, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_type
FROM (SELECT DISTINCT flight_date FROM core)""")


def fact_departures_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable departures per calendar year, stored; returned in year order."""
    stored = _store(spark, marts.fact_departures_yearly(common.core(spark, tables_dir)), "fact_departures_yearly")
    return stored.orderBy("year")


FACT_DEPARTURES_YEARLY_SQL = with_core("""SELECT CAST(year(flight_date) AS INTEGER) AS year,
  CAST(count(*) AS BIGINT) AS num_departures FROM core GROUP BY 1 ORDER BY 1""")


def fact_departures_by_airport_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable departures per origin code over all years, stored."""
    return _store(spark, marts.fact_departures_by_airport_year(common.core(spark, tables_dir)),
                  "fact_departures_by_airport_year")


FACT_DEPARTURES_BY_AIRPORT_YEAR_SQL = with_core("""SELECT origin AS airport_code,
  CAST(count(*) AS BIGINT) AS num_departures FROM core GROUP BY 1""")


def fact_departures_by_airport_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable departures per origin code and calendar year, stored."""
    return _store(spark, marts.fact_departures_by_airport_year(common.core(spark, tables_dir), by_year=True),
                  "fact_departures_by_airport_by_year")


def fact_departure_delays_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean delays and row count per departure airport name, stored; largest count first."""
    stored = _store(spark, marts.fact_departure_delays_by_airport(common.core(spark, tables_dir)),
                    "fact_departure_delays_by_airport")
    return stored.orderBy(stored["delay_count"].desc(), stored["dep_airport"].asc())


FACT_DEPARTURE_DELAYS_BY_AIRPORT_SQL = with_core("""SELECT dep_airport,
  avg(dep_delay) AS average_dep_delay, avg(arr_delay) AS average_arr_delay,
  CAST(count(*) AS BIGINT) AS delay_count
FROM core WHERE dep_delay IS NOT NULL GROUP BY 1 ORDER BY delay_count DESC, dep_airport""")


def fact_delays_by_flight_num(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay totals, means and extremes per flight number, stored."""
    return _store(spark, marts.fact_delays_by_flight_num(common.core(spark, tables_dir)), "fact_delays_by_flight_num")


FACT_DELAYS_BY_FLIGHT_NUM_SQL = with_core("""SELECT flight_num,
  CAST(count(*) AS BIGINT) AS total_flights_with_delays,
  CAST(sum(dep_delay) AS BIGINT) AS total_dep_delay, CAST(sum(arr_delay) AS BIGINT) AS total_arr_delay,
  avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay,
  min(dep_delay) AS min_dep_delay, min(arr_delay) AS min_arr_delay,
  max(dep_delay) AS max_dep_delay, max(arr_delay) AS max_arr_delay
FROM core WHERE arr_delay > 0 OR dep_delay > 0 GROUP BY 1""")


def fact_most_departures_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures per airport name, city and state (matched by name), stored; largest first."""
    core = common.core(spark, tables_dir)
    dim = marts.dim_airports(common.airport_codes(spark, tables_dir))
    stored = _store(spark, marts.fact_most_departures_airport(core, dim), "fact_most_departures_airport")
    return stored.orderBy(stored["num_departures"].desc(), "airport_name", "city", "state")


FACT_MOST_DEPARTURES_AIRPORT_SQL = with_core("""SELECT d.airport AS airport_name, d.city, d.state,
  CAST(count(*) AS BIGINT) AS num_departures
FROM core c JOIN airport_codes d ON c.dep_airport = d.airport
GROUP BY 1, 2, 3 ORDER BY num_departures DESC, 1, 2, 3""")


def fact_delay_status_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per departure airport name and delay status, over known departure delays."""
    return marts.fact_delay_status_by_airport(common.core(spark, tables_dir))


FACT_DELAY_STATUS_BY_AIRPORT_SQL = with_core("""SELECT dep_airport, delay_status, CAST(count(*) AS BIGINT) AS delay_count
FROM core WHERE dep_delay IS NOT NULL GROUP BY 1, 2 ORDER BY delay_count DESC, 1, 2""")
