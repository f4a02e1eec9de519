"""Column lists and types of the flight tables.

The names follow the yearly on-time source files, whose column header is
fixed; the lists below are those names in file order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 source columns kept by staging, in file order.
STAGED_COLUMNS = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime",
    "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime",
    "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay", "Origin", "Dest", "Distance",
]

# The ten taxi, cancellation, diversion and delay-cause columns staging drops.
DROPPED_COLUMNS = [
    "TaxiIn", "TaxiOut", "Cancelled", "CancellationCode", "Diverted", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]

# The five delay-cause columns, minutes of arrival delay per cause.
DELAY_CAUSE_COLUMNS = ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]

# All 29 source columns in file order, then the delivering file's year.
SOURCE_COLUMNS = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime",
    "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime",
    "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay", "Origin", "Dest", "Distance",
    "TaxiIn", "TaxiOut", "Cancelled", "CancellationCode", "Diverted", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]
RAW_COLUMNS = SOURCE_COLUMNS + ["file_year"]

# Source columns that are integers in the delivered files; every other source
# column is text, numbers included, with 'NA' for a missing value.
RAW_INT_COLUMNS = {"Year", "Month", "DayofMonth", "DayOfWeek", "FlightNum", "Cancelled", "Diverted", "file_year"}

RAW_SCHEMA = T.StructType([
    T.StructField(name, T.IntegerType() if name in RAW_INT_COLUMNS else T.StringType(), True)
    for name in RAW_COLUMNS
])

# Types of the staged columns once parsed for the flight fact table.
PARSED_TYPES = {
    "ActualElapsedTime": "float",
    "CRSElapsedTime": "int",
    "ArrDelay": "float",
    "DepDelay": "float",
    "Distance": "float",
}

CARRIER_SCHEMA = T.StructType([
    T.StructField("CarrierCode", T.StringType(), True),
    T.StructField("CarrierDescription", T.StringType(), True),
])

CORE_COLUMNS = [
    "id", "flight_date", "flight_month", "dep_time", "arr_time", "airtime", "flight_num",
    "actual_elapsed_time", "dep_delay", "arr_delay", "origin", "dep_airport", "dep_city",
    "dep_state", "dep_country", "destination", "arr_airport", "arr_city", "arr_state",
    "arr_country", "carrier_code", "carrier_desc", "delay_status",
]
