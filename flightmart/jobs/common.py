"""Shared inputs of the jobs: the raw tables and the chain to the core table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flightmart.plans.flights import carrier_lookup, core_flights, enrich_flights, stg_flights
from flightmart.session import warehouse_dir
from flightmart.sources.files import read_parquet_table


class BuiltTables(str):
    """A folder of raw tables whose fact table, staging view and core table are built already.

    Jobs take it in place of the folder's path and then read the three instead of computing them.
    """

    facts: DataFrame
    staged: DataFrame
    core: DataFrame


def flight_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered flight rows."""
    return read_parquet_table(spark, tables_dir, "flight_records")


def carrier_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet_table(spark, tables_dir, "carrier_codes")


def airport_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet_table(spark, tables_dir, "airport_codes")


def plane_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet_table(spark, tables_dir, "plane_data")


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet_table(spark, tables_dir, "pages")


def flights_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flight fact table rows (enriched), computed from the raw tables."""
    if isinstance(tables_dir, BuiltTables):
        return tables_dir.facts
    return enrich_flights(flight_records(spark, tables_dir), carrier_lookup(carrier_codes(spark, tables_dir)))


def staged_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    if isinstance(tables_dir, BuiltTables):
        return tables_dir.staged
    return stg_flights(flights_data(spark, tables_dir))


def core(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core flight rows computed from the raw tables."""
    if isinstance(tables_dir, BuiltTables):
        return tables_dir.core
    return core_flights(staged_flights(spark, tables_dir), airport_codes(spark, tables_dir))


def job_dir(spark: SparkSession, name: str) -> str:
    """Folder under the warehouse where a job stores its tables."""
    return os.path.join(warehouse_dir(spark), name)
