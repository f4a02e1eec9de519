"""Forecast jobs."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.jobs import common
from flightmart.plans import forecast
from flightmart.plans.warehouse import materialize

#: The year that is forecast from all before it.
FORECAST_YEAR = 2007


def forecast_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast how likely each flight of 2007 is to arrive late, learned from the years before.

    Stores the model, the forecasts and, as ``quality``, how good they are.
    """
    root = common.job_dir(spark, "forecast_late_arrivals")
    core = common.core(spark, tables_dir)
    past = materialize(core.where(F.year("flight_date") < FORECAST_YEAR).select(
        "flight_date", "dep_time", "carrier_code", "dep_delay", "arr_delay"), "past", target=f"{root}/past_flights")
    forecast.learn_late_arrivals(past).write().overwrite().save(f"{root}/model")
    scored = forecast.forecast_late_arrivals(core.where(F.year("flight_date") == FORECAST_YEAR), PipelineModel.load(f"{root}/model"))
    forecasts = materialize(scored, "forecasts", target=f"{root}/forecasts")
    usual_share = past.agg(F.avg((F.col("arr_delay") > 0).cast("int"))).first()[0]
    materialize(forecast.forecast_quality(forecasts, usual_share), "quality", target=f"{root}/quality")
    return forecasts
