"""The flight model: staged rows -> flight fact table -> staging view -> core table.

Every step is a narrow transformation of the large flight table plus joins to
small lookups, so the whole chain runs as one map-side stage per input split;
the lookups are broadcast behind a size check (:mod:`flightmart.operators.joins`).
Each layer drops rows by the rules below, so later layers count usable flights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions import (
    airtime_minutes,
    clean_text,
    delay_status,
    flight_date,
    flight_month,
    format_hhmm,
    generate_surrogate_key,
    local_datetime,
    round_to_long,
    valid_clock,
)
from flightmart.operators.joins import checked_broadcast, fits_broadcast
from flightmart.schemas import DROPPED_COLUMNS, PARSED_TYPES, RAW_INT_COLUMNS, STAGED_COLUMNS

# Columns of the flight fact table, in stored order.
FLIGHT_FACT_COLUMNS = STAGED_COLUMNS + [
    "FlightDate", "DepTimeFormatted", "ArrTimeFormatted", "CarrierCode", "CarrierDescription", "FlightMonth",
]

STG_COLUMNS = [
    "id", "flight_date", "flight_month", "dep_time", "arr_time", "flight_num", "actual_elapsed_time",
    "dep_delay", "arr_delay", "origin", "destination", "carrier_code", "carrier_desc", "delay_status",
]


def drop_unused_columns(raw: DataFrame) -> DataFrame:
    """Drop the ten taxi, cancellation, diversion and delay-cause columns; keep every row.

    Fails when any of them is missing, so a file with an unexpected header is
    never staged silently.
    """
    missing = [c for c in DROPPED_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"cannot stage: columns to drop are missing: {missing}")
    return raw.drop(*DROPPED_COLUMNS)


def parse_staged(staged: DataFrame, *extra: Column) -> DataFrame:
    """The 19 staged columns with missing markers removed and numbers parsed.

    Text 'NA', '' or only spaces becomes NULL and a trailing '.0' is dropped;
    the number columns then parse (unparseable gives NULL) and text columns keep
    the cleaned text.  Integer source columns pass unchanged, and ``extra`` columns follow.
    """
    exprs = []
    for name in STAGED_COLUMNS:
        c = F.col(name)
        if name in RAW_INT_COLUMNS:
            exprs.append(c.cast("int").alias(name))
        elif name in PARSED_TYPES:
            exprs.append(clean_text(c).try_cast(PARSED_TYPES[name]).alias(name))
        else:
            exprs.append(clean_text(c).alias(name))
    return staged.select(*exprs, *extra)


def carrier_lookup(carrier_codes: DataFrame) -> DataFrame:
    """The carrier lookup table (Code, Description) as CarrierCode, CarrierDescription."""
    return carrier_codes.select(F.col("Code").alias("CarrierCode"), F.col("Description").alias("CarrierDescription"))


def enrich_flights(staged: DataFrame, carriers: DataFrame, by_month: bool = False) -> DataFrame:
    """The flight fact table: parsed rows with date, formatted clocks, carrier name and month.

    ``carriers`` has CarrierCode and CarrierDescription.  The join is inner and
    exact, so unknown carriers drop and a repeated code gives one row per
    description.  FlightDate is NULL for impossible days.

    With ``by_month`` rows are first spread by range over month, origin, date and flight number, as storing
    them by month needs; the derived columns are added after that and do not cross the network.
    """
    # The lookup is joined on the code as delivered: 'NA' is a carrier there, not a missing value.
    parsed = parse_staged(staged, F.col("UniqueCarrier").alias("delivered_carrier"))
    if by_month:
        date = flight_date("Year", "Month", "DayofMonth")
        parsed = parsed.repartitionByRange(flight_month(date), "Origin", date, "FlightNum")
    with_parts = parsed.select(
        *STAGED_COLUMNS,
        flight_date("Year", "Month", "DayofMonth").alias("FlightDate"),
        format_hhmm("DepTime").alias("DepTimeFormatted"),
        format_hhmm("ArrTime").alias("ArrTimeFormatted"),
        "delivered_carrier",
    )
    joined = with_parts.join(
        checked_broadcast(carriers.select("CarrierCode", "CarrierDescription")),
        F.col("delivered_carrier") == F.col("CarrierCode"),
        "inner",
    )
    return joined.select(
        *STAGED_COLUMNS, "FlightDate", "DepTimeFormatted", "ArrTimeFormatted",
        "CarrierCode", "CarrierDescription", flight_month("FlightDate").alias("FlightMonth"),
    )


def midnight_records(raw: DataFrame) -> DataFrame:
    """Records with a clock time of one or two digits (00:00 to 00:59), which are filled up to four.

    Such a time is unreadable to :func:`enrich_flights` as it is delivered, so none of
    these records reaches the core table otherwise.
    """
    short = {name: clean_text(name).rlike(r"^[0-9]{1,2}\z") for name in ("DepTime", "ArrTime")}
    return raw.where(short["DepTime"] | short["ArrTime"]).withColumns(
        {name: F.when(found, F.lpad(clean_text(name), 4, "0")).otherwise(F.col(name)) for name, found in short.items()})


def valid_times(flights_data: DataFrame) -> DataFrame:
    """Rows whose two formatted clock times are present with hour < 24 and minute < 60."""
    return flights_data.where(valid_clock("DepTimeFormatted") & valid_clock("ArrTimeFormatted"))


def stg_flights(flights_data: DataFrame) -> DataFrame:
    """Typed staging view: valid clock times only, surrogate id, local datetimes, rounded delays.

    ``id`` hashes date, flight number and origin but not the carrier, so it is
    not unique and must never be used to deduplicate.  Departure and arrival
    datetimes both use the flight date.  ``delay_status`` uses the unrounded delays.
    """
    return valid_times(flights_data).select(
        generate_surrogate_key(["FlightDate", "FlightNum", "Origin"]).alias("id"),
        F.col("FlightDate").alias("flight_date"),
        F.col("FlightMonth").alias("flight_month"),
        local_datetime("FlightDate", "DepTimeFormatted").alias("dep_time"),
        local_datetime("FlightDate", "ArrTimeFormatted").alias("arr_time"),
        F.col("FlightNum").cast("long").alias("flight_num"),
        round_to_long("ActualElapsedTime").alias("actual_elapsed_time"),
        round_to_long("DepDelay").alias("dep_delay"),
        round_to_long("ArrDelay").alias("arr_delay"),
        F.col("Origin").alias("origin"),
        F.col("Dest").alias("destination"),
        F.col("CarrierCode").alias("carrier_code"),
        F.col("CarrierDescription").alias("carrier_desc"),
        delay_status("DepDelay", "ArrDelay").alias("delay_status"),
    )


def stg_flights_date_parts(flights_data: DataFrame) -> DataFrame:
    """Earlier staging form: integer date parts, formatted clock text, unrounded delays.

    Drops only rows missing a formatted time; no range check on the clocks.
    """
    return flights_data.where(F.col("DepTimeFormatted").isNotNull() & F.col("ArrTimeFormatted").isNotNull()).select(
        generate_surrogate_key(["FlightDate", "FlightNum", "Origin"]).alias("id"),
        F.col("FlightDate").alias("flight_date"),
        F.year("FlightDate").alias("flight_year"),
        F.month("FlightDate").alias("flight_month"),
        F.dayofmonth("FlightDate").alias("flight_day"),
        F.col("DepTimeFormatted").alias("dep_time"),
        F.col("ArrTimeFormatted").alias("arr_time"),
        F.col("FlightNum").alias("flight_num"),
        F.col("ActualElapsedTime").alias("actual_elapsed_time"),
        F.col("ArrDelay").alias("arr_delay"),
        F.col("DepDelay").alias("dep_delay"),
        F.col("Origin").alias("origin"),
        F.col("Dest").alias("destination"),
        F.col("CarrierCode").alias("carrier_code"),
        F.col("CarrierDescription").alias("carrier_desc"),
    )


def airport_lookup(airports: DataFrame) -> DataFrame:
    """The airport columns the core table carries: iata, airport, city, state, country."""
    return airports.select("iata", "airport", "city", "state", "country")


def core_flights(stg: DataFrame, airports: DataFrame) -> DataFrame:
    """Core table: staged flights with both airports known, with each end's name and place.

    Two exact inner joins to the airport lookup (origin, then destination); a
    repeated code yields one row per matching airport row.  ``airtime`` is the
    clock difference in minutes, 0..1439.
    """
    lookup = airport_lookup(airports)
    small = fits_broadcast(lookup)
    dep = lookup.select(
        F.col("iata").alias("_dep_iata"), F.col("airport").alias("dep_airport"), F.col("city").alias("dep_city"),
        F.col("state").alias("dep_state"), F.col("country").alias("dep_country"),
    )
    arr = lookup.select(
        F.col("iata").alias("_arr_iata"), F.col("airport").alias("arr_airport"), F.col("city").alias("arr_city"),
        F.col("state").alias("arr_state"), F.col("country").alias("arr_country"),
    )
    joined = (
        stg.join(F.broadcast(dep) if small else dep, F.col("origin") == F.col("_dep_iata"), "inner")
        .join(F.broadcast(arr) if small else arr, F.col("destination") == F.col("_arr_iata"), "inner")
    )
    return joined.select(
        "id", "flight_date", "flight_month", "dep_time", "arr_time",
        airtime_minutes("dep_time", "arr_time").alias("airtime"),
        "flight_num", "actual_elapsed_time", "dep_delay", "arr_delay",
        "origin", "dep_airport", "dep_city", "dep_state", "dep_country",
        "destination", "arr_airport", "arr_city", "arr_state", "arr_country",
        "carrier_code", "carrier_desc", "delay_status",
    )

