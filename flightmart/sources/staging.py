"""Yearly staging of raw flight files and loading of the lookup files.

The staged store is a Parquet table partitioned by ``file_year``.  Loading a
year (or a range of years) overwrites exactly those partitions with dynamic
partition overwrite: the new files are written to a staging area and moved
into place at job commit, so a stopped run leaves the store as it was and a
rerun replaces the same partitions - no year is doubled or lost.  Every loaded
year also gets one marker row, which readers leave out, so that a year whose reload
has no rows is replaced as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightmart.plans.flights import drop_unused_columns
from flightmart.schemas import RAW_SCHEMA, STAGED_COLUMNS
from flightmart.sources.folders import write_folders

STORE_SCHEMA = T.StructType([
    *(T.StructField(name, RAW_SCHEMA[name].dataType) for name in STAGED_COLUMNS),
    T.StructField("is_marker", T.BooleanType()), T.StructField("file_year", T.IntegerType()),
])


def _write_years(staged: DataFrame, out_dir: str, first_year: int, last_year: int) -> None:
    # Neither shuffled nor sorted: files arrive grouped by year, so each task writes the few
    # year folders its input split touches.
    years = staged.sparkSession.range(first_year, last_year + 1, numPartitions=1)
    markers = years.select(F.lit(True).alias("is_marker"), F.col("id").cast("int").alias("file_year"))
    write_folders(staged.unionByName(markers, allowMissingColumns=True), out_dir, "file_year", only_found=True)


def stage_year(spark: SparkSession, raw: DataFrame, out_dir: str, year: int) -> DataFrame:
    """Stage the rows of one yearly file and replace that year's staged partition.

    ``raw`` holds delivered rows with their ``file_year``; the rows of ``year``
    are kept whole (late rows of the previous calendar year included), the ten
    unused columns dropped.  Returns the staged rows of that year.
    """
    rows = drop_unused_columns(raw.where(F.col("file_year") == year))
    _write_years(rows.select(*STAGED_COLUMNS, "file_year"), out_dir, year, year)
    return read_staged(spark, out_dir, year, year).select(*STAGED_COLUMNS)


def backfill_years(spark: SparkSession, raw: DataFrame, out_dir: str, first_year: int, last_year: int) -> DataFrame:
    """Stage every yearly file from ``first_year`` to ``last_year`` (inclusive) in one job.

    Only the years in the range are replaced; other staged years keep their
    content.  Returns the staged rows of the range, with ``file_year``.
    """
    if last_year < first_year:
        raise ValueError("last_year is before first_year")
    rows = drop_unused_columns(raw.where(F.col("file_year").between(first_year, last_year)))
    _write_years(rows.select(*STAGED_COLUMNS, "file_year"), out_dir, first_year, last_year)
    return read_staged(spark, out_dir, first_year, last_year)


def read_staged(spark: SparkSession, out_dir: str, first_year: int | None = None,
                last_year: int | None = None) -> DataFrame:
    """Staged rows, optionally for a range of file years (pruned to those partitions)."""
    df = spark.read.schema(STORE_SCHEMA).parquet(out_dir).where("is_marker is null")
    if first_year is not None:
        df = df.where(F.col("file_year") >= first_year)
    if last_year is not None:
        df = df.where(F.col("file_year") <= last_year)
    return df.select(*STAGED_COLUMNS, F.col("file_year").cast("int").alias("file_year"))


def load_seed_tables(spark: SparkSession, seeds: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Store each lookup table whole and unchanged as ``<out_dir>/<name>``, replacing earlier loads.

    Returns one row per stored table: ``seed_name`` and ``num_rows`` read back
    from the stored files.
    """
    counts = []
    for name, df in seeds.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "seed_name string, num_rows bigint")
