"""Continuous staging of arriving flight files with Structured Streaming.

New files in the source folder are picked up as they arrive, the ten unused
columns are dropped and the rows appended to the staged store partitioned by
``file_year``.  The file sink records each committed micro-batch in its
metadata log and the query records its progress in the checkpoint folder, so
a stopped job restarted from the same checkpoint resumes where it left off:
every row lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flightmart.plans.flights import drop_unused_columns
from flightmart.schemas import RAW_SCHEMA, STAGED_COLUMNS


def staged_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                  base_path: str | None = None) -> DataFrame:
    """Streaming DataFrame of arriving raw flight rows (Parquet files), staged to 19 columns + file_year.

    ``source`` is the landing folder, or a glob of files inside ``base_path``.
    """
    # A file counts as new until it was staged, however old it is: by default files a week older than the newest are skipped.
    reader = spark.readStream.schema(RAW_SCHEMA).option("maxFileAge", "36500d")
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source)
    return drop_unused_columns(raw).select(*STAGED_COLUMNS, "file_year")


def start_stream_stage_flights(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                               available_now: bool = True, processing_time: str | None = None,
                               max_files_per_trigger: int | None = None, base_path: str | None = None) -> StreamingQuery:
    """Start the staging stream; ``available_now`` processes what has arrived and stops."""
    writer = (
        staged_stream(spark, source, max_files_per_trigger, base_path)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .partitionBy("file_year")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(out_dir)


def stream_stage_flights(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                         base_path: str | None = None) -> DataFrame:
    """Run the staging stream over everything that has arrived, then return the staged store."""
    query = start_stream_stage_flights(spark, source, out_dir, checkpoint, available_now=True, base_path=base_path)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(out_dir).select(*STAGED_COLUMNS, "file_year")
