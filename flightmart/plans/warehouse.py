"""Storing the flight model: the month-partitioned fact table, the core table and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.plans import marts
from flightmart.plans.flights import carrier_lookup, core_flights, enrich_flights, stg_flights
from flightmart.sources.folders import write_folders


def write_partitioned(df: DataFrame, target: str, partition_by: str = "FlightMonth",
                      cluster_by: tuple[str, ...] = ("Origin",), spread_by: tuple[str, ...] = ("FlightDate", "FlightNum"),
                      max_records_per_file: int = 5_000_000, spread: bool = True) -> None:
    """Replace the table at ``target``, partitioned by month and sorted by origin inside each partition.

    Rows are range-partitioned on (month, origin, spread columns): each task
    gets a contiguous slice, so a month folder holds few files that together
    run in origin order, and the spread columns let a hot (month, origin) pair
    span several tasks instead of one.  Files are sorted by origin, so Parquet
    statistics let an origin filter skip row groups.  ``spread=False`` takes rows
    that are range-partitioned so already.
    """
    order = [partition_by, *cluster_by]
    (
        (df.repartitionByRange(*order, *spread_by) if spread else df)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(partition_by)
        .parquet(target)
    )


def materialize(df: DataFrame, name: str, kind: str = "table", target: str | None = None, partition_by: str | None = None) -> DataFrame:
    """Create or replace a view (lazy, registered under ``name``) or a table stored at ``target``.

    A table is written once and read back, so its consumers share the stored
    result instead of recomputing the query.  ``partition_by`` gives each value of a column a folder.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind != "table" or target is None:
        raise ValueError("a table needs kind='table' and a target path")
    if partition_by:
        write_folders(df, target, partition_by)
    else:
        df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target).select(df.columns)


def store_flight_facts(staged: DataFrame, carriers: DataFrame, target: str) -> DataFrame:
    """Enrich staged rows and replace the flight fact table at ``target`` with them; returns it, read back."""
    write_partitioned(enrich_flights(staged, carriers, by_month=True), target, spread=False)
    return read_flight_facts(staged.sparkSession, target)


def read_flight_facts(spark: SparkSession, target: str) -> DataFrame:
    """The stored fact table with its columns in model order."""
    from flightmart.plans.flights import FLIGHT_FACT_COLUMNS

    df = spark.read.parquet(target)
    return df.select(*FLIGHT_FACT_COLUMNS)


#: Notes on the deliveries that a warehouse has taken since it was built.
LOG_SCHEMA = "load string, file_id long, done boolean"


def store_marts(spark: SparkSession, root: str, airport_codes: DataFrame) -> dict[str, DataFrame]:
    """Build the eight marts from the stored core table, replacing each whole; returns them by name, read back."""
    core = spark.read.parquet(f"{root}/core_flights")
    airports_dim = marts.dim_airports(airport_codes)
    outputs = {
        "dim_airports": airports_dim,
        "dim_carriers": marts.dim_carriers(core),
        "dim_dates": marts.dim_dates(core),
        "fact_departures_yearly": marts.fact_departures_yearly(core),
        "fact_departures_by_airport_year": marts.fact_departures_by_airport_year(core),
        "fact_departure_delays_by_airport": marts.fact_departure_delays_by_airport(core),
        "fact_delays_by_flight_num": marts.fact_delays_by_flight_num(core),
        "fact_most_departures_airport": marts.fact_most_departures_airport(core, airports_dim),
    }
    return {name: materialize(df, name, "table", f"{root}/{name}") for name, df in outputs.items()}


def build_warehouse(spark: SparkSession, raw: DataFrame, carrier_codes: DataFrame, airport_codes: DataFrame,
                    out_dir: str) -> DataFrame:
    """Stage, enrich and store the fact table, then the core table and the eight marts.

    Each table is replaced whole, so a rerun (or a restart after a stop)
    ends in the same state; deliveries loaded since the last build are forgotten first.  The core
    table is stored once, by month, and read back for
    the marts.  Returns ``table_name`` and ``num_rows`` of every stored table.
    """
    root = out_dir.rstrip("/")
    facts_path = f"{root}/flights_data"
    spark.createDataFrame([], LOG_SCHEMA).write.mode("overwrite").parquet(f"{root}/delivery_log")
    facts = store_flight_facts(raw, carrier_lookup(carrier_codes), facts_path)
    core = materialize(core_flights(stg_flights(facts), airport_codes), "core_flights", "table", f"{root}/core_flights", "flight_month")
    outputs = {"enrich_flights_load": facts, "core_flights": core} | store_marts(spark, root, airport_codes)
    return spark.createDataFrame([(name, df.count()) for name, df in outputs.items()], "table_name string, num_rows bigint")
