"""The quality gate, the live delay board and the forecast of late arrivals."""

import os
from collections import Counter

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from flightmart.jobs import common, forecasts, quality
from flightmart.jobs.gate import run_checks
from flightmart.plans import forecast
from flightmart.plans.flights import carrier_lookup, core_flights, enrich_flights, stg_flights
from flightmart.sources.deliveries import read_flight_files
from flightmart.streaming.board import delay_board, read_delay_board, start_delay_board


def test_a_check_that_cannot_run_does_not_stop_the_others(spark, tmp_path):
    def broken():
        raise AnalysisException("made up for this test")

    checks = {"empty": lambda: spark.range(0), "broken": broken, "three": lambda: spark.range(3), "weighed": lambda: spark.range(4)}
    report = run_checks(spark, checks, {"weighed": "sum(id)"}, str(tmp_path))
    assert {tuple(r) for r in report.collect()} == {("empty", 0, True), ("broken", None, False), ("three", 3, False), ("weighed", 6, False)}
    assert spark.read.parquet(str(tmp_path / "three")).count() == 3


def test_checks_read_the_stored_staging_view(spark, tmp_path):
    tables = common.BuiltTables(tmp_path)
    tables.staged = spark.createDataFrame([(-11,), (-10,), (301,), (None,)], "dep_delay long")
    assert sorted(r.dep_delay for r in quality.check_accepted_range(spark, tables).collect()) == [-11, 301]


@pytest.fixture(scope="module")
def lookups(spark, tiny_dir):
    return carrier_lookup(common.carrier_codes(spark, tiny_dir)), common.airport_codes(spark, tiny_dir)


@pytest.mark.parametrize("files_per_batch, seed", [(None, 1), (4, 2)])
def test_board_is_the_same_for_any_order_of_files_and_restarts(spark, tiny_dir, lookups, tmp_path, files_per_batch, seed):
    files = common.read_parquet_table(spark, tiny_dir, "flight_files")
    landing, board, progress = (str(tmp_path / n) for n in ("landing", "board", "progress"))
    expected = delay_board(core_flights(stg_flights(enrich_flights(read_flight_files(files), lookups[0])), lookups[1]))
    parts = files.randomSplit([0.3, 0.5, 0.2], seed)
    for part in parts:
        part.repartition(5).write.mode("append").parquet(landing)
        query = start_delay_board(spark, landing, *lookups, board, progress, files_per_batch)
        query.awaitTermination()
    assert Counter(map(tuple, read_delay_board(spark, board).collect())) == Counter(map(tuple, expected.collect())) != Counter()


def test_a_stopped_batch_counts_once(spark, tiny_dir, lookups, tmp_path, monkeypatch):
    """The job stops in its second batch, after the board was written and before Spark has noted that the batch is done."""
    files = common.read_parquet_table(spark, tiny_dir, "flight_files")
    landing, board, progress = (str(tmp_path / n) for n in ("landing", "board", "progress"))
    files.repartition(3).write.parquet(landing)
    write, calls = DataFrameWriter.parquet, []

    def write_and_stop(writer, path):
        write(writer, path)
        calls.append(path)
        if len(calls) == 2:
            raise RuntimeError("made up for this test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DataFrameWriter, "parquet", write_and_stop)
        start_delay_board(spark, landing, *lookups, board, progress, 1).awaitTermination()
    start_delay_board(spark, landing, *lookups, board, progress, 1).awaitTermination()
    expected = delay_board(core_flights(stg_flights(enrich_flights(read_flight_files(files), lookups[0])), lookups[1]))
    assert Counter(map(tuple, read_delay_board(spark, board).collect())) == Counter(map(tuple, expected.collect()))


def test_forecasts_beat_the_usual_share_and_see_no_arrivals(spark, data_root):
    core = common.core(spark, os.path.join(data_root, "sf0.01")).cache()
    past, year = core.where("flight_date < '2007-01-01'"), core.where("year(flight_date) = 2007")
    model = forecast.learn_late_arrivals(past)
    found = forecast.forecast_late_arrivals(year, model)
    usual = past.agg(F.avg((F.col("arr_delay") > 0).cast("int"))).first()[0]
    quality = forecast.forecast_quality(found, usual).first()
    assert quality.squared_error <= 0.7 * quality.squared_error_of_usual_share
    changed = year.withColumns({"arr_delay": F.lit(None).cast("long"), "arr_time": F.lit(None).cast("timestamp_ntz"), "airtime": F.lit(1), "actual_elapsed_time": F.lit(1), "delay_status": F.lit("x")})
    chances = lambda df: Counter((r.id, round(r.late_probability, 12)) for r in df.collect())
    assert chances(forecast.forecast_late_arrivals(changed, model)) == chances(found)
    assert found.where("late_probability is null or late_probability not between 0 and 1").count() == 0 and found.count() == year.count()
    unseen = year.limit(3).withColumns({"carrier_code": F.lit("made up"), "dep_delay": F.lit(None).cast("long")})
    assert forecast.forecast_late_arrivals(unseen, model).where("late_probability is not null").count() == 3
    assert forecast.forecast_late_arrivals(year, forecast.learn_late_arrivals(past.limit(0))).where("late_probability = 0.5").count() == year.count()


def test_forecast_job_stores_model_and_quality(spark, tiny_dir):
    rows = forecasts.forecast_late_arrivals(spark, tiny_dir)
    root = common.job_dir(spark, "forecast_late_arrivals")
    assert rows.where("year(flight_date) != 2007").count() == 0 and os.path.isdir(f"{root}/model")
    assert spark.read.parquet(f"{root}/quality").count() == 1
