"""SQL text that restates the flight model over the raw tables, for cross-engine tests.

The CTEs below compute the fact table (``enriched``), the staging view
(``stg``) and the core table (``core``) from ``flight_records``,
``carrier_codes`` and ``airport_codes`` in portable SQL (run by DuckDB in the
tests).  Query modules append a final SELECT over them.
"""

from __future__ import annotations

from flightmart.functions.keys import NULL_KEY_TEXT
from flightmart.schemas import PARSED_TYPES, RAW_INT_COLUMNS, STAGED_COLUMNS


def clean_sql(col: str) -> str:
    """SQL for :func:`flightmart.functions.clean_text`."""
    return (f"CASE WHEN {col} = 'NA' OR trim({col}) = '' THEN NULL "
            f"WHEN {col} LIKE '%.0' THEN substr({col}, 1, length({col}) - 2) ELSE {col} END")


def number_sql(col: str, sql_type: str = "DOUBLE") -> str:
    return f"TRY_CAST({clean_sql(col)} AS {sql_type})"


_SQL_TYPES = {"float": "FLOAT", "int": "INTEGER", "double": "DOUBLE"}


def _parsed_columns() -> str:
    out = []
    for name in STAGED_COLUMNS:
        if name in RAW_INT_COLUMNS:
            out.append(name)
        elif name in PARSED_TYPES:
            out.append(f"{number_sql(name, _SQL_TYPES[PARSED_TYPES[name]])} AS {name}")
        else:
            out.append(f"{clean_sql(name)} AS {name}")
    return ",\n    ".join(out)


def hhmm_sql(col: str) -> str:
    return (f"CASE length({col}) WHEN 3 THEN '0' || substr({col}, 1, 1) || ':' || substr({col}, 2, 2) "
            f"WHEN 4 THEN substr({col}, 1, 2) || ':' || substr({col}, 3, 2) END")


def valid_clock_sql(col: str) -> str:
    return (f"{col} IS NOT NULL AND TRY_CAST(split_part({col}, ':', 1) AS INTEGER) < 24 "
            f"AND TRY_CAST(split_part({col}, ':', 2) AS INTEGER) < 60")


def _key(col: str) -> str:
    return f"coalesce(CAST({col} AS VARCHAR), '{NULL_KEY_TEXT}')"


ENRICHED_CTE = f"""parsed AS (
  SELECT
    {_parsed_columns()},
    flight_records.UniqueCarrier AS delivered_carrier
  FROM flight_records
),
dated AS (
  SELECT *,
    TRY_CAST(printf('%04d-%02d-%02d', Year, Month, DayofMonth) AS DATE) AS FlightDate,
    {hhmm_sql('DepTime')} AS DepTimeFormatted,
    {hhmm_sql('ArrTime')} AS ArrTimeFormatted
  FROM parsed
),
enriched AS (
  SELECT d.* EXCLUDE (delivered_carrier), c.Code AS CarrierCode, c.Description AS CarrierDescription,
    CAST(date_trunc('month', d.FlightDate) AS DATE) AS FlightMonth
  FROM dated d JOIN carrier_codes c ON d.delivered_carrier = c.Code
)"""

STG_CTE = ENRICHED_CTE + f""",
stg AS (
  SELECT
    md5(concat_ws('-', {_key('FlightDate')}, {_key('FlightNum')}, {_key('Origin')})) AS id,
    FlightDate AS flight_date,
    FlightMonth AS flight_month,
    FlightDate + TRY_CAST(DepTimeFormatted || ':00' AS TIME) AS dep_time,
    FlightDate + TRY_CAST(ArrTimeFormatted || ':00' AS TIME) AS arr_time,
    CAST(FlightNum AS BIGINT) AS flight_num,
    CAST(round(ActualElapsedTime) AS BIGINT) AS actual_elapsed_time,
    CAST(round(DepDelay) AS BIGINT) AS dep_delay,
    CAST(round(ArrDelay) AS BIGINT) AS arr_delay,
    Origin AS origin,
    Dest AS destination,
    CarrierCode AS carrier_code,
    CarrierDescription AS carrier_desc,
    CASE WHEN DepDelay > 0 AND ArrDelay > 0 THEN 'ddad' WHEN DepDelay > 0 THEN 'dd'
         WHEN ArrDelay > 0 THEN 'ad' ELSE 'nd' END AS delay_status
  FROM enriched
  WHERE {valid_clock_sql('DepTimeFormatted')} AND {valid_clock_sql('ArrTimeFormatted')}
)"""

CORE_CTE = STG_CTE + """,
core AS (
  SELECT s.id, s.flight_date, s.flight_month, s.dep_time, s.arr_time,
    CASE WHEN s.arr_time >= s.dep_time THEN date_diff('minute', s.dep_time, s.arr_time)
         ELSE date_diff('minute', s.dep_time, s.arr_time) + 1440 END AS airtime,
    s.flight_num, s.actual_elapsed_time, s.dep_delay, s.arr_delay,
    s.origin, a.airport AS dep_airport, a.city AS dep_city, a.state AS dep_state, a.country AS dep_country,
    s.destination, b.airport AS arr_airport, b.city AS arr_city, b.state AS arr_state, b.country AS arr_country,
    s.carrier_code, s.carrier_desc, s.delay_status
  FROM stg s
  JOIN airport_codes a ON s.origin = a.iata
  JOIN airport_codes b ON s.destination = b.iata
)"""


def with_enriched(select: str) -> str:
    return f"WITH {ENRICHED_CTE}\n{select}"


def with_stg(select: str) -> str:
    return f"WITH {STG_CTE}\n{select}"


def with_core(select: str) -> str:
    return f"WITH {CORE_CTE}\n{select}"
