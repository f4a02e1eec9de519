"""Load delivered flight files: into a new set of tables, or into a warehouse that exists.

A load into a warehouse rewrites only the months that it adds flights to.  It first stores those months whole, apart from the warehouse, and then
notes in a log that they are ready; only then are they put in place, and another note says so.  A load that stops before the
first note has changed nothing.  One that stops after it is finished from the stored months by the next load, whatever state the
warehouse was left in.  One load runs at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.operators.joins import checked_broadcast
from flightmart.plans.flights import FLIGHT_FACT_COLUMNS, core_flights, enrich_flights, stg_flights
from flightmart.plans.warehouse import LOG_SCHEMA, materialize, read_flight_facts, store_flight_facts, store_marts, write_partitioned
from flightmart.sources.deliveries import overlong_records, read_flight_files
from flightmart.sources.folders import write_folders
from flightmart.sources.staging import backfill_years


def core_flights_from_files(spark: SparkSession, files: DataFrame, carriers: DataFrame, airports: DataFrame, out_dir: str) -> DataFrame:
    """Read, stage and enrich the records of delivered files, and build the core flight table from them.

    Stores the staged records by file year, the records with too many values as ``quarantine``, the fact table by month and the core table, each
    replaced whole.  ``carriers`` has CarrierCode and CarrierDescription.
    """
    years = files.agg(F.min("file_year"), F.max("file_year")).first()
    materialize(overlong_records(files), "quarantine", target=f"{out_dir}/quarantine")
    records = read_flight_files(files).drop("file_id", "file_name")
    staged = backfill_years(spark, records, f"{out_dir}/staged", *(years if years[0] is not None else (0, 0)))
    facts = store_flight_facts(staged, carriers, f"{out_dir}/flights_data")
    return materialize(core_flights(stg_flights(facts), airports), "core_flights", target=f"{out_dir}/core_flights")


def replace_months(rows: DataFrame, target: str, month: str) -> None:
    """Put whole months in place; the table's other months keep their files."""
    write_folders(rows, target, month, only_found=True)


class Warehouse:
    """A stored warehouse that takes deliveries; ``carriers`` has CarrierCode and CarrierDescription."""

    def __init__(self, spark: SparkSession, root: str, carriers: DataFrame, airports: DataFrame) -> None:
        self.spark, self.root, self.carriers, self.airports = spark, root.rstrip("/"), carriers, airports

    def log(self) -> DataFrame:
        """Notes (load, file_id, done): files whose months are ready, and loads that are done, which have no file."""
        return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/delivery_log")

    def _note(self, notes: DataFrame) -> None:
        # One file a note, so that it appears whole or not at all.
        notes.coalesce(1).write.mode("append").parquet(f"{self.root}/delivery_log")

    def facts(self) -> DataFrame:
        return read_flight_facts(self.spark, f"{self.root}/flights_data")

    def prepare(self, files: DataFrame) -> str | None:
        """Store the months that ``files`` add flights to, as they will be, and note them as ready.  Files noted before are left out."""
        new = files.join(checked_broadcast(self.log().select("file_id").where("file_id is not null")), "file_id", "left_anti")
        if new.isEmpty():
            return None
        load = uuid.uuid4().hex
        folder = f"{self.root}/deliveries/{load}"
        materialize(overlong_records(new), "quarantine", target=f"{folder}/quarantine")
        added = materialize(enrich_flights(read_flight_files(new), self.carriers), "added", target=f"{folder}/added")
        months = [row.FlightMonth for row in added.select("FlightMonth").distinct().collect()]
        touched = F.col("FlightMonth").isin([m for m in months if m]) | (F.col("FlightMonth").isNull() & F.lit(None in months))
        write_partitioned(self.facts().where(touched).unionByName(added.select(FLIGHT_FACT_COLUMNS)), f"{folder}/months")
        self._note(new.select(F.lit(load).alias("load"), "file_id", F.lit(False).alias("done")))
        return load

    def publish(self, load: str) -> None:
        """Put a load's months in place in the fact and core tables, renew the marts and note the load as done.  Doing so twice changes nothing."""
        months = self.spark.read.schema(self.facts().schema).parquet(f"{self.root}/deliveries/{load}/months").select(FLIGHT_FACT_COLUMNS)
        replace_months(months, f"{self.root}/flights_data", "FlightMonth")
        replace_months(core_flights(stg_flights(months), self.airports), f"{self.root}/core_flights", "flight_month")
        store_marts(self.spark, self.root, self.airports)
        self._note(self.spark.createDataFrame([(load, None, True)], LOG_SCHEMA))

    def unfinished(self) -> list[str]:
        """Loads whose months are ready but not all in place."""
        return [r.load for r in self.log().groupBy("load").agg(F.bool_or("done").alias("done")).where("not done").collect()]

    def load_files(self, files: DataFrame) -> DataFrame:
        """Add the records of delivered files that are not in the warehouse yet, and bring every table up to date.

        Returns one row for each month of the fact table: its rows before, those added by this call (a stopped load that it finished included), its rows now, and
        those of the core table.
        """
        loads = self.unfinished()
        for load in loads:
            self.publish(load)
        if new := self.prepare(files):
            self.publish(new)
            loads.append(new)
        month, rows = F.col("FlightMonth").alias("flight_month"), F.count("*")
        result = self.facts().groupBy(month).agg(rows.alias("rows_after"))
        added = self.facts().select(month).limit(0)
        for load in loads:
            added = added.unionByName(self.spark.read.parquet(f"{self.root}/deliveries/{load}/added").select(month))
        core = self.spark.read.parquet(f"{self.root}/core_flights").select("flight_month")
        for name, found in (("rows_added", added), ("core_rows_after", core)):
            found = found.groupBy(F.col("flight_month").alias("month")).agg(rows.alias(name))
            result = result.join(found, F.col("flight_month").eqNullSafe(F.col("month")), "left").drop("month").withColumn(name, F.coalesce(name, F.lit(0)))
        return result.select("flight_month", (F.col("rows_after") - F.col("rows_added")).alias("rows_before"), "rows_added", "rows_after", "core_rows_after")
