"""Jobs on flights that follow each other, at an airport or with the same aircraft."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightmart.jobs import common
from flightmart.jobs.sqlparts import CORE_CTE, ENRICHED_CTE, valid_clock_sql
from flightmart.plans import connections


def hub_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which hubs connect which airports, how often, and how many connections delays broke."""
    return connections.hub_connections(common.core(spark, tables_dir))


HUB_CONNECTIONS_SQL = f"""WITH {CORE_CTE},
departures AS (
  SELECT *, flight_date + CAST(dep_time - to_minutes(dep_delay) AS TIME) + to_minutes(dep_delay) AS departure, CAST(arr_time AS TIME) AS arr_clock
  FROM core WHERE flight_date IS NOT NULL AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL
),
moments AS (
  SELECT *, CAST(departure AS DATE) + arr_clock + to_days(CAST(arr_clock < CAST(departure AS TIME) AS INTEGER)) AS arrival FROM departures
),
planned AS (
  SELECT *, departure - to_minutes(dep_delay) AS planned_departure, arrival - to_minutes(arr_delay) AS planned_arrival FROM moments
)
SELECT a.origin, a.destination AS hub, b.destination, CAST(count(*) AS BIGINT) AS num_connections,
  CAST(count(*) FILTER (WHERE b.departure < a.arrival) AS BIGINT) AS num_missed
FROM planned a JOIN planned b ON a.destination = b.origin AND b.destination <> a.origin
  AND b.planned_departure BETWEEN a.planned_arrival + INTERVAL 45 MINUTE AND a.planned_arrival + INTERVAL 180 MINUTE
GROUP BY 1, 2, 3"""


def delay_carried_over(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each airport's departure delay came in with the aircraft."""
    return connections.delay_carried_over(common.flights_data(spark, tables_dir), common.plane_data(spark, tables_dir))


DELAY_CARRIED_OVER_SQL = f"""WITH {ENRICHED_CTE},
flown AS (
  SELECT row_number() OVER () AS n, TailNum, Origin, CAST(round(DepDelay) AS BIGINT) AS dep_delay, CAST(round(ArrDelay) AS BIGINT) AS arr_delay,
    FlightDate, CAST(DepTimeFormatted || ':00' AS TIME) AS dep_clock, CAST(ArrTimeFormatted || ':00' AS TIME) AS arr_clock
  FROM enriched WHERE FlightDate IS NOT NULL AND {valid_clock_sql('DepTimeFormatted')} AND {valid_clock_sql('ArrTimeFormatted')}
    AND TailNum IN (SELECT tailnum FROM plane_data WHERE tailnum IS NOT NULL)
),
departures AS (
  SELECT *, to_minutes(coalesce(dep_delay, 0)) AS late, FlightDate + CAST(FlightDate + dep_clock - late AS TIME) + late AS departure FROM flown
),
moments AS (
  SELECT *, CAST(departure AS DATE) + arr_clock + to_days(CAST(arr_clock < CAST(departure AS TIME) AS INTEGER)) AS arrival FROM departures
),
followed AS (
  SELECT a.Origin, a.dep_delay, b.arrival, b.arr_delay
  FROM moments a LEFT JOIN moments b ON a.TailNum = b.TailNum AND b.arrival < a.departure AND b.arrival >= a.departure - INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY a.n ORDER BY b.arrival DESC NULLS LAST, b.arr_delay DESC NULLS LAST) = 1
)
SELECT Origin AS airport_code, CAST(count(*) AS BIGINT) AS num_flights, CAST(count(arrival) AS BIGINT) AS num_followed,
  CAST(coalesce(sum(dep_delay) FILTER (WHERE dep_delay > 0), 0) AS BIGINT) AS delay_minutes,
  CAST(coalesce(sum(least(dep_delay, arr_delay)) FILTER (WHERE dep_delay > 0 AND arr_delay > 0), 0) AS BIGINT) AS inherited_minutes
FROM followed GROUP BY 1"""
