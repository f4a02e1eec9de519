"""Dashboard and network report jobs over the core flight table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.jobs import common
from flightmart.jobs.sqlparts import with_core, with_enriched
from flightmart.plans import reports
from flightmart.plans.warehouse import materialize
from flightmart.sources.files import read_parquet_table


def flights_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable flights per calendar month, in time order."""
    return reports.flights_per_month(common.core(spark, tables_dir))


FLIGHTS_PER_MONTH_SQL = with_core("""SELECT CAST(year(flight_date) AS INTEGER) AS year,
  CAST(month(flight_date) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS num_flights
FROM core WHERE flight_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2""")


def delays_by_time_and_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, delayed flights and mean departure delay per year and departure state."""
    return reports.delays_by_time_and_location(common.core(spark, tables_dir), grain="year", location="dep_state")


DELAYS_BY_TIME_AND_LOCATION_SQL = with_core("""SELECT CAST(date_trunc('year', flight_date) AS DATE) AS period_start,
  dep_state, CAST(count(*) AS BIGINT) AS num_flights,
  CAST(count(*) FILTER (WHERE dep_delay > 0) AS BIGINT) AS num_delayed, avg(dep_delay) AS avg_dep_delay
FROM core WHERE flight_date IS NOT NULL GROUP BY 1, 2""")


def delays_by_time_and_location_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, delayed flights and mean departure delay per month and departure city."""
    return reports.delays_by_time_and_location(common.core(spark, tables_dir), grain="month", location="dep_city")


def top_delayed_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten origins with the most departures delayed by more than zero minutes."""
    return reports.top_delayed_airports(common.core(spark, tables_dir), k=10)


TOP_DELAYED_AIRPORTS_SQL = with_core("""SELECT CAST(row_number() OVER (ORDER BY n DESC, origin) AS INTEGER) AS rank,
  origin AS airport_code, n AS num_delayed
FROM (SELECT origin, CAST(count(*) AS BIGINT) AS n FROM core WHERE dep_delay > 0 GROUP BY 1)
ORDER BY n DESC, origin LIMIT 10""")


def top_departure_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten origins with the most usable departures."""
    return reports.top_departure_airports(common.core(spark, tables_dir), k=10)


TOP_DEPARTURE_AIRPORTS_SQL = with_core("""SELECT CAST(row_number() OVER (ORDER BY n DESC, origin) AS INTEGER) AS rank,
  origin AS airport_code, n AS num_departures
FROM (SELECT origin, CAST(count(*) AS BIGINT) AS n FROM core GROUP BY 1)
ORDER BY n DESC, origin LIMIT 10""")


def top_average_delay_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten origins with the highest mean departure delay, with mean arrival delay too."""
    return reports.top_average_delay_airports(common.core(spark, tables_dir), k=10, by="departure")


TOP_AVERAGE_DELAY_AIRPORTS_SQL = with_core("""SELECT CAST(row_number() OVER (ORDER BY d DESC, origin) AS INTEGER) AS rank,
  origin AS airport_code, d AS average_dep_delay, a AS average_arr_delay, n AS num_flights
FROM (SELECT origin, avg(dep_delay) AS d, avg(arr_delay) AS a, CAST(count(*) AS BIGINT) AS n
      FROM core GROUP BY 1) WHERE d IS NOT NULL
ORDER BY d DESC, origin LIMIT 10""")


def top_average_arrival_delay_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten origins with the highest mean arrival delay, with mean departure delay too."""
    return reports.top_average_delay_airports(common.core(spark, tables_dir), k=10, by="arrival")


def top_hub_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten airport codes with the most departures plus arrivals."""
    return reports.top_hub_airports(common.core(spark, tables_dir), k=10)


TOP_HUB_AIRPORTS_SQL = with_core("""SELECT CAST(row_number() OVER (ORDER BY total DESC, code) AS INTEGER) AS rank,
  code AS airport_code, departures, arrivals, total
FROM (SELECT code, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
             CAST(sum(d) + sum(a) AS BIGINT) AS total
      FROM (SELECT origin AS code, 1 AS d, 0 AS a FROM core UNION ALL SELECT destination, 0, 1 FROM core)
      GROUP BY 1)
ORDER BY total DESC, code LIMIT 10""")


def busiest_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty busiest directed routes with mean delays."""
    return reports.busiest_routes(common.core(spark, tables_dir), k=20)


BUSIEST_ROUTES_SQL = with_core("""SELECT CAST(row_number() OVER (ORDER BY n DESC, origin, destination) AS INTEGER) AS rank,
  origin, destination, n AS num_flights, d AS avg_dep_delay, a AS avg_arr_delay
FROM (SELECT origin, destination, CAST(count(*) AS BIGINT) AS n, avg(dep_delay) AS d, avg(arr_delay) AS a
      FROM core GROUP BY 1, 2)
ORDER BY n DESC, origin, destination LIMIT 20""")


def route_great_circle_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle distance of every flown route in miles and kilometres."""
    return reports.route_great_circle_distance(common.core(spark, tables_dir), common.airport_codes(spark, tables_dir))


ROUTE_GREAT_CIRCLE_DISTANCE_SQL = with_core("""SELECT r.origin, r.destination,
  2 * 3961 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS distance_mi,
  2 * 3961 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) * 1.60934 AS distance_km
FROM (SELECT DISTINCT origin, destination FROM core) r
JOIN airport_codes a ON r.origin = a.iata JOIN airport_codes b ON r.destination = b.iata""")


def delay_percentiles_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile departure delay per origin."""
    return reports.delay_percentiles_by_airport(common.core(spark, tables_dir))


def carrier_yearly_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and carrier: usable flights, share departing late, mean arrival delay."""
    return reports.carrier_yearly_performance(common.core(spark, tables_dir))


CARRIER_YEARLY_PERFORMANCE_SQL = with_core("""SELECT CAST(year(flight_date) AS INTEGER) AS year, carrier_code, carrier_desc,
  CAST(count(*) AS BIGINT) AS num_flights,
  CAST(count(*) FILTER (WHERE dep_delay > 0) AS DOUBLE) / nullif(count(dep_delay), 0) AS delayed_share,
  avg(arr_delay) AS avg_arr_delay
FROM core WHERE flight_date IS NOT NULL GROUP BY 1, 2, 3""")


def delays_by_day_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend versus weekday flights, delayed flights and mean delay per year."""
    return reports.delays_by_day_type(common.core(spark, tables_dir))


DELAYS_BY_DAY_TYPE_SQL = with_core("""SELECT CAST(year(flight_date) AS INTEGER) AS year,
  CASE WHEN dayofweek(flight_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
  CAST(count(*) AS BIGINT) AS num_flights, CAST(count(*) FILTER (WHERE dep_delay > 0) AS BIGINT) AS num_delayed,
  avg(dep_delay) AS avg_dep_delay
FROM core WHERE flight_date IS NOT NULL GROUP BY 1, 2""")


def departures_by_hour_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures per actual departure hour, all 24 hours present."""
    return reports.departures_by_hour_series(spark, common.core(spark, tables_dir))


DEPARTURES_BY_HOUR_SERIES_SQL = with_core("""SELECT CAST(h.generate_series - 1 AS INTEGER) AS hour,
  CAST(coalesce(c.n, 0) AS BIGINT) AS num_departures
FROM generate_series(1, 24) h
LEFT JOIN (SELECT hour(dep_time) AS hr, count(*) AS n FROM core WHERE dep_time IS NOT NULL GROUP BY 1) c
  ON h.generate_series - 1 = c.hr ORDER BY 1""")


def daily_flights_date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per day on an unbroken calendar from the first to the last flight date."""
    return reports.daily_flights_date_spine(common.core(spark, tables_dir))


DAILY_FLIGHTS_DATE_SPINE_SQL = with_core("""SELECT CAST(d.day AS DATE) AS date_day, CAST(coalesce(c.n, 0) AS BIGINT) AS num_flights
FROM (SELECT unnest(generate_series(min(flight_date), max(flight_date), INTERVAL 1 DAY)) AS day FROM core) d
LEFT JOIN (SELECT flight_date, count(*) AS n FROM core WHERE flight_date IS NOT NULL GROUP BY 1) c
  ON CAST(d.day AS DATE) = c.flight_date ORDER BY 1""")


def delay_histogram_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure-delay histogram: 30 buckets of 10 minutes from -60 to 240, plus under- and overflow."""
    return reports.delay_histogram_buckets(spark, common.core(spark, tables_dir), -60, 240, 30)


DELAY_HISTOGRAM_BUCKETS_SQL = with_core("""SELECT CAST(b.generate_series AS INTEGER) AS bucket,
  CAST(CASE WHEN b.generate_series >= 1 THEN -60 + 10 * (b.generate_series - 1) END AS INTEGER) AS lower_bound,
  CAST(coalesce(c.n, 0) AS BIGINT) AS num_flights
FROM generate_series(0, 31) b
LEFT JOIN (SELECT CASE WHEN dep_delay < -60 THEN 0 WHEN dep_delay >= 240 THEN 31
                       ELSE CAST(floor((dep_delay + 60) / 10) AS BIGINT) + 1 END AS bucket, count(*) AS n
           FROM core WHERE dep_delay IS NOT NULL GROUP BY 1) c ON b.generate_series = c.bucket
ORDER BY 1""")


def route_hub_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of airports over the flight-weighted directed route graph."""
    return reports.route_hub_rank(common.core(spark, tables_dir))


def cancellations_by_airport_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled and diverted flights per origin and month, with the cancelled share, from all records."""
    raw = common.flight_records(spark, tables_dir)
    return raw.groupBy(F.col("Origin").alias("origin"), F.col("Year").alias("year"), F.col("Month").alias("month")).agg(
        F.count(F.lit(1)).alias("num_flights"),
        F.count_if(F.col("Cancelled") == 1).alias("num_cancelled"),
        F.count_if(F.col("Diverted") == 1).alias("num_diverted"),
    ).withColumn("cancelled_share", F.col("num_cancelled") / F.col("num_flights"))


CANCELLATIONS_BY_AIRPORT_MONTH_SQL = """SELECT Origin AS origin, Year AS year, Month AS month,
  CAST(count(*) AS BIGINT) AS num_flights, CAST(count(*) FILTER (WHERE Cancelled = 1) AS BIGINT) AS num_cancelled,
  CAST(count(*) FILTER (WHERE Diverted = 1) AS BIGINT) AS num_diverted,
  CAST(count(*) FILTER (WHERE Cancelled = 1) AS DOUBLE) / count(*) AS cancelled_share
FROM flight_records GROUP BY 1, 2, 3"""


def cancellation_reasons_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellations per year and reason code, with each reason's share of the year's cancellations."""
    from pyspark.sql import Window

    code = F.col("CancellationCode")
    reason = F.when((code != "NA") & (F.trim(code) != ""), code)
    rows = common.flight_records(spark, tables_dir).where(F.col("Cancelled") == 1)
    counts = rows.groupBy(F.col("Year").alias("year"), reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("num_cancelled"))
    year_total = F.sum("num_cancelled").over(Window.partitionBy("year"))
    return counts.withColumn("share_of_year", F.col("num_cancelled") / year_total)


CANCELLATION_REASONS_BY_YEAR_SQL = """SELECT year, reason, n AS num_cancelled,
  CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY year) AS share_of_year
FROM (SELECT Year AS year,
        CASE WHEN CancellationCode = 'NA' OR trim(CancellationCode) = '' THEN NULL ELSE CancellationCode END AS reason,
        CAST(count(*) AS BIGINT) AS n
      FROM flight_records WHERE Cancelled = 1 GROUP BY 1, 2)"""


def delay_causes_by_carrier_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes of arrival delay by cause per carrier and year, from all records."""
    from flightmart.functions import parse_number
    from flightmart.schemas import DELAY_CAUSE_COLUMNS

    raw = common.flight_records(spark, tables_dir)
    causes = raw.select(
        F.col("Year").alias("year"), F.col("UniqueCarrier").alias("carrier_code"),
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("cause"), parse_number(c, "double").alias("minutes")) for c in DELAY_CAUSE_COLUMNS
        ])),
    )
    return causes.where(F.col("minutes").isNotNull()).groupBy("year", "carrier_code", "cause").agg(
        F.sum("minutes").alias("total_minutes"),
        F.count_if(F.col("minutes") > 0).alias("num_flights"),
        F.count(F.lit(1)).alias("num_reported"),
    )


def _cause_sql() -> str:
    from flightmart.jobs.sqlparts import number_sql
    from flightmart.schemas import DELAY_CAUSE_COLUMNS

    parts = [f"SELECT Year AS year, UniqueCarrier AS carrier_code, '{c}' AS cause, {number_sql(c)} AS minutes "
             f"FROM flight_records" for c in DELAY_CAUSE_COLUMNS]
    return ("SELECT year, carrier_code, cause, sum(minutes) AS total_minutes, "
            "CAST(count(*) FILTER (WHERE minutes > 0) AS BIGINT) AS num_flights, CAST(count(*) AS BIGINT) AS num_reported "
            "FROM (" + " UNION ALL ".join(parts) + ") WHERE minutes IS NOT NULL GROUP BY 1, 2, 3")


DELAY_CAUSES_BY_CARRIER_YEAR_SQL = _cause_sql()


def flights_by_aircraft_maker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, distinct aircraft and mean departure delay per manufacturer (operated flights)."""
    from flightmart.functions import parse_number
    from flightmart.operators.joins import checked_broadcast

    raw = common.flight_records(spark, tables_dir).where(F.col("Cancelled") == 0)
    planes = checked_broadcast(read_parquet_table(spark, tables_dir, "plane_data").select(
        F.col("tailnum").alias("_registry_tail"), "manufacturer"))
    joined = raw.select("TailNum", parse_number("DepDelay", "double").alias("dep_delay")).join(
        planes, F.col("TailNum") == F.col("_registry_tail"), "inner")
    return joined.groupBy("manufacturer").agg(
        F.count(F.lit(1)).alias("num_flights"),
        F.count_distinct("TailNum").alias("num_aircraft"),
        F.avg("dep_delay").alias("avg_dep_delay"),
    )


def _maker_sql() -> str:
    from flightmart.jobs.sqlparts import number_sql

    return ("SELECT p.manufacturer, CAST(count(*) AS BIGINT) AS num_flights, "
            "CAST(count(DISTINCT f.TailNum) AS BIGINT) AS num_aircraft, "
            f"avg({number_sql('f.DepDelay')}) AS avg_dep_delay "
            "FROM flight_records f JOIN plane_data p ON f.TailNum = p.tailnum WHERE f.Cancelled = 0 GROUP BY 1")


FLIGHTS_BY_AIRCRAFT_MAKER_SQL = _maker_sql()


def dashboard_delay_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store flights and delays for every month, carrier and origin, with all subtotals, for the dashboard's filters."""
    cube = reports.dashboard_delay_cube(common.core(spark, tables_dir))
    return materialize(cube, "dashboard_delay_cube", "table", common.job_dir(spark, "dashboard_delay_cube"))


def airport_period_comparison(spark: SparkSession, tables_dir: str, start: str = "2001-09-01", end: str = "2001-12-31") -> DataFrame:
    """Departures and delays per airport in a period, by default the last months of 2001, and one year earlier."""
    return reports.airport_period_comparison(common.core(spark, tables_dir), start, end)
