"""Dimensions and fact marts built from the core flight table.

Every mart is one aggregation: Spark combines partial aggregates on each
executor before the shuffle, so hub skew (one airport on a tenth of rows) only
ever moves one partial row per task and key.  Marts return a sorted DataFrame
where a reading order is part of the result; a stored table promises no order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.operators.joins import checked_broadcast


def dim_airports(airports: DataFrame) -> DataFrame:
    """Every airport lookup row renamed to code, name, city, state and country (no dedup)."""
    return airports.select(
        F.col("iata").alias("airport_code"), F.col("airport").alias("airport_name"), "city", "state", "country",
    )


def dim_carriers(core: DataFrame) -> DataFrame:
    """Distinct (carrier_code, carrier_desc) pairs among core flights."""
    return core.select("carrier_code", "carrier_desc").distinct()


def week_of_year_sunday(date: Column) -> Column:
    """Week number with weeks starting on Sunday; days before the first Sunday are week 0."""
    return F.floor((F.dayofyear(date) + 7 - F.dayofweek(date)) / 7).cast("int")


def day_type(day_of_week: Column) -> Column:
    """'Weekend' for Sunday (1) and Saturday (7), else 'Weekday' (NULL included)."""
    return F.when(day_of_week.isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def date_attributes(date: Column) -> list[Column]:
    """Calendar columns of the date dimension for a date column."""
    return [
        F.year(date).alias("year"),
        F.quarter(date).alias("quarter"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day"),
        week_of_year_sunday(date).alias("week"),
        F.dayofweek(date).alias("day_of_week"),
        day_type(F.dayofweek(date)).alias("day_type"),
    ]


def dim_dates(core: DataFrame) -> DataFrame:
    """One row per distinct flight_date (NULL included) with calendar parts and day type."""
    dates = core.select("flight_date").distinct()
    return dates.select("flight_date", *date_attributes(F.col("flight_date")))


def fact_departures_yearly(core: DataFrame) -> DataFrame:
    """Usable departures per calendar year, in year order."""
    return (
        core.groupBy(F.year("flight_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("num_departures"))
        .orderBy("year")
    )


def fact_departures_by_airport_year(core: DataFrame, by_year: bool = False) -> DataFrame:
    """Usable departures per origin code over all years (per year too with ``by_year``)."""
    keys = [F.col("origin").alias("airport_code")]
    if by_year:
        keys.append(F.year("flight_date").alias("year"))
    return core.groupBy(*keys).agg(F.count(F.lit(1)).alias("num_departures"))


def fact_departure_delays_by_airport(core: DataFrame) -> DataFrame:
    """Mean departure and arrival delay and row count per departure airport name.

    Over rows with a known departure delay; early and on-time flights count too.
    """
    return (
        core.where(F.col("dep_delay").isNotNull())
        .groupBy("dep_airport")
        .agg(
            F.avg("dep_delay").alias("average_dep_delay"),
            F.avg("arr_delay").alias("average_arr_delay"),
            F.count(F.lit(1)).alias("delay_count"),
        )
        .orderBy(F.desc("delay_count"), F.asc("dep_airport"))
    )


def fact_delays_by_flight_num(core: DataFrame) -> DataFrame:
    """Delay totals, means and extremes per flight number, over flights late on either side."""
    return (
        core.where((F.col("arr_delay") > 0) | (F.col("dep_delay") > 0))
        .groupBy("flight_num")
        .agg(
            F.count(F.lit(1)).alias("total_flights_with_delays"),
            F.sum("dep_delay").alias("total_dep_delay"),
            F.sum("arr_delay").alias("total_arr_delay"),
            F.avg("dep_delay").alias("avg_dep_delay"),
            F.avg("arr_delay").alias("avg_arr_delay"),
            F.min("dep_delay").alias("min_dep_delay"),
            F.min("arr_delay").alias("min_arr_delay"),
            F.max("dep_delay").alias("max_dep_delay"),
            F.max("arr_delay").alias("max_arr_delay"),
        )
    )


def fact_most_departures_airport(core: DataFrame, airports_dim: DataFrame, join_on: str = "name") -> DataFrame:
    """Departures per airport name, city and state, matching flights to airports by name.

    Same-named airports each receive the combined count of their name.  The
    flights are counted per departure airport first, so the join only sees one
    row per name.  ``join_on="code"`` matches by airport code instead.
    """
    if join_on == "name":
        counts = core.groupBy(F.col("dep_airport").alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
        key = "airport_name"
    elif join_on == "code":
        counts = core.groupBy(F.col("origin").alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
        key = "airport_code"
    else:
        raise ValueError("join_on must be 'name' or 'code'")
    dim = checked_broadcast(airports_dim.select(key, "airport_name", "city", "state"))
    joined = counts.join(dim, counts["_key"] == dim[key], "inner")
    return (
        joined.groupBy("airport_name", "city", "state")
        .agg(F.sum("_n").alias("num_departures"))
        .orderBy(F.desc("num_departures"), "airport_name", "city", "state")
    )


def fact_delay_status_by_airport(core: DataFrame) -> DataFrame:
    """Row counts per departure airport name and delay status, over known departure delays."""
    return (
        core.where(F.col("dep_delay").isNotNull())
        .groupBy("dep_airport", "delay_status")
        .agg(F.count(F.lit(1)).alias("delay_count"))
        .orderBy(F.desc("delay_count"), "dep_airport", "delay_status")
    )
