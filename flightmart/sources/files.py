"""Readers for flight files, lookup files and stored tables."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightmart.schemas import CARRIER_SCHEMA, RAW_INT_COLUMNS, STAGED_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_parquet_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_flights_csv(spark: SparkSession, paths: str | list[str], columns: Iterable[str] = STAGED_COLUMNS) -> DataFrame:
    """Read headered yearly flight CSV files.

    Columns are bound by header name, ignoring case and column order, so an
    extra leading index column or reordered header cannot shift values.
    Unneeded columns are ignored.  Integer columns parse with ``try_cast``
    (unparseable gives NULL); every other column stays text.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).option("enforceSchema", False).csv(paths)
    by_lower = {c.lower(): c for c in raw.columns}
    exprs = []
    for name in columns:
        src = by_lower.get(name.lower())
        if src is None:
            raise ValueError(f"flight file has no column {name!r}")
        c = F.col(f"`{src}`")
        exprs.append((c.try_cast("int") if name in RAW_INT_COLUMNS else c).alias(name))
    return raw.select(*exprs)


def read_carriers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the carrier lookup file: two text columns by position, whatever the header says."""
    return spark.read.csv(path, schema=CARRIER_SCHEMA, header=True, enforceSchema=True, escape='"')


def load_seed(spark: SparkSession, path: str, column_types: dict[str, str] | None = None) -> DataFrame:
    """Read a headered lookup CSV with inferred types, optionally overriding some column types.

    Quotes are honoured, so descriptions holding commas stay whole.
    """
    types = column_types or {}
    found = spark.read.csv(path, header=True, inferSchema=True, escape='"').schema
    # Columns with a stated type are read as text, so that inference cannot alter them first.
    schema = T.StructType([T.StructField(f.name, T.StringType() if f.name in types else f.dataType) for f in found])
    df = spark.read.csv(path, header=True, schema=schema, escape='"')
    return df.withColumns({name: F.col(name).try_cast(data_type) for name, data_type in types.items()})


def read_table(spark: SparkSession, target: str, start=None, end=None, origins: Iterable[str] | None = None,
               date_column: str = "FlightDate", partition_column: str = "FlightMonth",
               origin_column: str = "Origin") -> DataFrame:
    """Scan the stored flight fact table, optionally for a period and some origin airports.

    ``start`` and ``end`` are inclusive dates.  Besides the date predicate, the
    matching month predicate is added on the partition column so the scan only
    lists and reads the months of the period; the origin predicate is pushed to
    the Parquet reader, where the per-file sort by origin lets row groups be skipped.
    """
    df = spark.read.parquet(target)
    if start is not None:
        df = df.where(F.col(partition_column) >= F.trunc(F.lit(start).cast("date"), "month"))
        df = df.where(F.col(date_column) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(partition_column) <= F.trunc(F.lit(end).cast("date"), "month"))
        df = df.where(F.col(date_column) <= F.lit(end).cast("date"))
    if origins is not None:
        df = df.where(F.col(origin_column).isin(list(origins)))
    return df
