"""Load jobs: yearly staging, streaming staging, seeds, the fact table, the warehouse build.

Every job that stores data writes under ``<warehouse>/<job name>`` and returns
what it stored, read back from storage.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.jobs import common
from flightmart.jobs.sqlparts import ENRICHED_CTE, with_enriched
from flightmart.plans import audits
from flightmart.plans.deliveries import Warehouse
from flightmart.plans.flights import carrier_lookup, core_flights, enrich_flights, midnight_records, stg_flights
from flightmart.plans.warehouse import build_warehouse as build_warehouse_tables
from flightmart.plans.warehouse import materialize, store_flight_facts
from flightmart.schemas import STAGED_COLUMNS
from flightmart.sources import staging
from flightmart.sources.files import read_table
from flightmart.streaming.board import read_delay_board, start_delay_board
from flightmart.streaming.staging import stream_stage_flights as run_staging_stream

# The year loaded by the single-year staging job and the range of the backfill job.
STAGE_YEAR = 2001
BACKFILL_FIRST_YEAR, BACKFILL_LAST_YEAR = 1990, 1995


def stage_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the 2001 yearly file into the staged store, replacing that year only."""
    raw = common.flight_records(spark, tables_dir)
    return staging.stage_year(spark, raw, common.job_dir(spark, "staged_flights"), STAGE_YEAR)


STAGE_YEAR_SQL = f"SELECT {', '.join(STAGED_COLUMNS)} FROM flight_records WHERE file_year = {STAGE_YEAR}"


def backfill_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the yearly files of 1990 to 1995 in one job, replacing those years only."""
    raw = common.flight_records(spark, tables_dir)
    return staging.backfill_years(spark, raw, common.job_dir(spark, "staged_flights"),
                                  BACKFILL_FIRST_YEAR, BACKFILL_LAST_YEAR)


BACKFILL_YEARS_SQL = (f"SELECT {', '.join(STAGED_COLUMNS)}, file_year FROM flight_records "
                      f"WHERE file_year BETWEEN {BACKFILL_FIRST_YEAR} AND {BACKFILL_LAST_YEAR}")


def source_uri(folder: str) -> str:
    """One spelling of a folder's address: URIs as they are, local paths absolute, without a slash at the end."""
    return (folder if re.match(r"[a-z][a-z0-9+.-]*:/", folder) else f"file:{os.path.abspath(folder)}").rstrip("/")


def stream_stage_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage arriving flight files with a restartable stream; returns the staged store.

    The stream's progress and output live under the warehouse, so running the
    job again resumes from the recorded progress and adds nothing twice.
    """
    # Progress belongs to one source, so each source folder gets its own store and progress.
    source_key = hashlib.md5(source_uri(tables_dir).encode()).hexdigest()[:12]
    root = os.path.join(common.job_dir(spark, "stream_stage_flights"), source_key)
    # A glob naming exactly the flight_records file: a file stream reads folders or globs.
    source = os.path.join(tables_dir, "flight_record[s].parquet")
    return run_staging_stream(spark, source, os.path.join(root, "staged"), os.path.join(root, "_progress"),
                              base_path=tables_dir)


def stream_airport_delay_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the board of departures and delays up to date with all flight files that have arrived; returns the board.

    Running the job again goes on from the recorded progress.
    """
    source_key = hashlib.md5(source_uri(tables_dir).encode()).hexdigest()[:12]
    root = os.path.join(common.job_dir(spark, "stream_airport_delay_board"), source_key)
    query = start_delay_board(spark, os.path.join(tables_dir, "flight_file[s].parquet"), carrier_lookup(common.carrier_codes(spark, tables_dir)),
                              common.airport_codes(spark, tables_dir), os.path.join(root, "board"), os.path.join(root, "_progress"), base_path=tables_dir)
    query.awaitTermination()
    return read_delay_board(spark, os.path.join(root, "board"))


STREAM_STAGE_FLIGHTS_SQL = f"SELECT {', '.join(STAGED_COLUMNS)}, file_year FROM flight_records"


def load_seed_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the airport, carrier and aircraft lookups whole as warehouse tables."""
    seeds = {
        "airports": common.airport_codes(spark, tables_dir),
        "carriers": common.carrier_codes(spark, tables_dir),
        "plane_data": common.plane_data(spark, tables_dir),
    }
    return staging.load_seed_tables(spark, seeds, common.job_dir(spark, "seeds"))


LOAD_SEED_TABLES_SQL = """SELECT 'airports' AS seed_name, CAST(count(*) AS BIGINT) AS num_rows FROM airport_codes
UNION ALL SELECT 'carriers', CAST(count(*) AS BIGINT) FROM carrier_codes
UNION ALL SELECT 'plane_data', CAST(count(*) AS BIGINT) FROM plane_data"""


def flight_facts_path(spark: SparkSession) -> str:
    return common.job_dir(spark, "flights_data")


def enrich_flights_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich the raw records and store the flight fact table partitioned by month."""
    target = flight_facts_path(spark)
    return store_flight_facts(common.flight_records(spark, tables_dir), carrier_lookup(common.carrier_codes(spark, tables_dir)), target)


ENRICH_FLIGHTS_LOAD_SQL = with_enriched("SELECT * FROM enriched")

# The period of the table-scan job, both ends inclusive.
SCAN_START, SCAN_END = "1998-03-01", "1999-02-28"


def busiest_origins(raw: DataFrame, k: int = 2) -> list[str]:
    """The k Origin values on most raw rows (ties by code), a small list for a scan filter."""
    top = raw.groupBy("Origin").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc("Origin")).limit(k)
    return [r["Origin"] for r in top.collect()]


def scan_flights_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read a stored fact table for March 1998 to February 1999 and the two busiest origins.

    The table is loaded into a folder of its own, so other results that read the warehouse's fact table stay valid.
    """
    target = os.path.join(common.job_dir(spark, "scanned_flights_data"), uuid.uuid4().hex)
    store_flight_facts(common.flight_records(spark, tables_dir), carrier_lookup(common.carrier_codes(spark, tables_dir)), target)
    origins = busiest_origins(common.flight_records(spark, tables_dir))
    from flightmart.plans.flights import FLIGHT_FACT_COLUMNS

    return read_table(spark, target, SCAN_START, SCAN_END, origins).select(*FLIGHT_FACT_COLUMNS)


SCAN_FLIGHTS_TABLE_SQL = with_enriched(f"""SELECT * FROM enriched
WHERE FlightDate BETWEEN DATE '{SCAN_START}' AND DATE '{SCAN_END}'
  AND Origin IN (SELECT Origin FROM flight_records GROUP BY Origin ORDER BY count(*) DESC, Origin LIMIT 2)""")


def build_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end build: fact table, core table and the eight marts, each replaced whole."""
    return build_warehouse_tables(
        spark, common.flight_records(spark, tables_dir), common.carrier_codes(spark, tables_dir),
        common.airport_codes(spark, tables_dir), common.job_dir(spark, "warehouse"),
    )


def load_delivered_year(spark: SparkSession, tables_dir: str, warehouse: str, year: int = 2007) -> DataFrame:
    """Add one year's delivered files to the warehouse stored at ``warehouse``; returns its rows per month before and after."""
    files = common.read_parquet_table(spark, tables_dir, "flight_files").where(F.col("file_year") == year)
    carriers = carrier_lookup(common.carrier_codes(spark, tables_dir))
    return Warehouse(spark, warehouse, carriers, common.airport_codes(spark, tables_dir)).load_files(files)


def recover_midnight_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core rows of the flights that the core table lacks because a clock time just after midnight has one or two digits."""
    raw = midnight_records(common.flight_records(spark, tables_dir))
    facts = enrich_flights(raw, carrier_lookup(common.carrier_codes(spark, tables_dir)))
    return core_flights(stg_flights(facts), common.airport_codes(spark, tables_dir))


def quarantine_rejected_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every raw record that misses the core table, with the first reason, as a quarantine table."""
    rejected = audits.quarantine_rejected_flights(
        common.flight_records(spark, tables_dir), common.carrier_codes(spark, tables_dir),
        common.airport_codes(spark, tables_dir))
    return materialize(rejected, "quarantine_rejected_flights", "table",
                       common.job_dir(spark, "quarantine_rejected_flights"))


def flight_row_loss_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per raw Year at each load layer."""
    return audits.flight_row_loss_audit(
        common.flight_records(spark, tables_dir), common.carrier_codes(spark, tables_dir),
        common.airport_codes(spark, tables_dir))



def _quarantine_sql() -> str:
    from flightmart.jobs.sqlparts import clean_sql, hhmm_sql, valid_clock_sql
    from flightmart.schemas import RAW_COLUMNS

    dep, arr = hhmm_sql(clean_sql("DepTime")), hhmm_sql(clean_sql("ArrTime"))
    return f"""WITH r AS (
  SELECT *, UniqueCarrier AS uc, {clean_sql('Origin')} AS o, {clean_sql('Dest')} AS d,
    coalesce(({valid_clock_sql(f'({dep})')}) AND ({valid_clock_sql(f'({arr})')}), false) AS time_ok
  FROM flight_records
)
SELECT {', '.join(RAW_COLUMNS)}, reject_reason FROM (
  SELECT *, CASE
    WHEN uc IS NULL OR uc NOT IN (SELECT Code FROM carrier_codes) THEN 'unknown_carrier'
    WHEN NOT time_ok THEN 'invalid_time'
    WHEN o IS NULL OR d IS NULL OR o NOT IN (SELECT iata FROM airport_codes)
         OR d NOT IN (SELECT iata FROM airport_codes) THEN 'unknown_airport' END AS reject_reason
  FROM r) WHERE reject_reason IS NOT NULL"""


QUARANTINE_REJECTED_FLIGHTS_SQL = _quarantine_sql()

FLIGHT_ROW_LOSS_AUDIT_SQL = "WITH " + ENRICHED_CTE + """
, timed AS (
  SELECT * FROM enriched
  WHERE DepTimeFormatted IS NOT NULL AND ArrTimeFormatted IS NOT NULL
    AND TRY_CAST(split_part(DepTimeFormatted, ':', 1) AS INTEGER) < 24
    AND TRY_CAST(split_part(DepTimeFormatted, ':', 2) AS INTEGER) < 60
    AND TRY_CAST(split_part(ArrTimeFormatted, ':', 1) AS INTEGER) < 24
    AND TRY_CAST(split_part(ArrTimeFormatted, ':', 2) AS INTEGER) < 60
), placed AS (
  SELECT t.Year FROM timed t JOIN airport_codes a ON t.Origin = a.iata JOIN airport_codes b ON t.Dest = b.iata
)
SELECT y.Year AS year, y.n AS raw_rows,
  CAST(coalesce((SELECT count(*) FROM enriched e WHERE e.Year = y.Year), 0) AS BIGINT) AS after_carrier_join,
  CAST(coalesce((SELECT count(*) FROM timed t WHERE t.Year = y.Year), 0) AS BIGINT) AS after_time_filter,
  CAST(coalesce((SELECT count(*) FROM placed p WHERE p.Year = y.Year), 0) AS BIGINT) AS after_airport_join
FROM (SELECT Year, CAST(count(*) AS BIGINT) AS n FROM flight_records GROUP BY 1) y ORDER BY 1"""
