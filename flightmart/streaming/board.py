"""A live board of departures and delays per airport and day, renewed as flight files arrive.

The counts are the state of one streaming aggregation, which Spark keeps with the stream's progress: a batch that was stopped is taken
again from the state before it, so every file counts once.  No watermark is set, as a file may bring flights of any date; the
state holds one row for each airport and day.  The board is written whole after every batch, which leads to the same table however often a batch is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightmart.plans.flights import core_flights, enrich_flights, stg_flights
from flightmart.sources.deliveries import read_flight_files

FILES_SCHEMA = "file_id long, file_name string, file_year int, content string"
BOARD_SCHEMA = "flight_date date, airport_code string, num_departures long, num_delayed long, avg_dep_delay double"


def delay_board(core: DataFrame) -> DataFrame:
    """Departures, those more than 0 minutes late and the mean departure delay, per date and origin airport."""
    return core.where("flight_date is not null").groupBy("flight_date", F.col("origin").alias("airport_code")).agg(
        F.count("*").alias("num_departures"), F.count(F.when(F.col("dep_delay") > 0, 1)).alias("num_delayed"), F.avg("dep_delay").alias("avg_dep_delay"))


def start_delay_board(spark: SparkSession, source: str, carriers: DataFrame, airports: DataFrame, out_dir: str, checkpoint: str,
                      files_per_batch: int | None = None, base_path: str | None = None, **trigger) -> StreamingQuery:
    """Start the board's stream over Parquet files of delivered flight files; ``trigger`` is as for ``DataStreamWriter.trigger``.

    ``source`` is the folder where they arrive, or a glob of files inside ``base_path``.  ``carriers`` has CarrierCode and CarrierDescription.
    """
    reader = spark.readStream.schema(FILES_SCHEMA).option("maxFileAge", "36500d")  # However old a file is, it counts as new until it was read.
    for name, value in (("maxFilesPerTrigger", files_per_batch), ("basePath", base_path)):
        reader = reader.option(name, value) if value else reader
    core = core_flights(stg_flights(enrich_flights(read_flight_files(reader.parquet(source)), carriers)), airports)

    def renew(board: DataFrame, batch: int) -> None:
        board.write.mode("overwrite").parquet(out_dir)

    return delay_board(core).writeStream.outputMode("complete").foreachBatch(renew).option("checkpointLocation", checkpoint).trigger(**trigger or {"availableNow": True}).start()


def read_delay_board(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(BOARD_SCHEMA).parquet(out_dir)
