"""Forecast at departure whether a flight will arrive late.

The forecast is a logistic regression on what is known when a flight leaves: how late it leaves, its carrier, and the hour and month.  All of these take few
values, so the flights are first counted per combination, in one pass with partial sums, and the model is fitted to the weighted
counts: its training set does not grow with the number of flights.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The chance of a late arrival bends at these minutes of departure delay; beyond the outer ones it stays level.
BENDS = (-15, -5, -2, 0, 3, 6, 10, 15, 20, 30, 45)
LAST_BEND = 90
KINDS = ["carrier", "hour", "month"]


def known_at_departure(core: DataFrame) -> DataFrame:
    """Add the forecast's inputs to core flights; a departure delay that is not known counts as none and is marked."""
    delay = F.greatest(F.lit(BENDS[0]), F.least(F.lit(LAST_BEND), F.coalesce("dep_delay", F.lit(0)))).cast("int")
    return core.withColumns({
        "delay": delay, "delay_unknown": F.col("dep_delay").isNull().cast("int"), "carrier": F.concat(F.lit("carrier "), "carrier_code"),
        "hour": F.hour("dep_time").cast("string"), "month": F.month("flight_date").cast("string")})


def bends(rows: DataFrame) -> DataFrame:
    """Add the minutes by which the departure delay exceeds each bend."""
    return rows.withColumns({f"over_{i}": F.greatest(F.lit(0), F.col("delay") - bend) for i, bend in enumerate(BENDS)})


def learn_late_arrivals(core: DataFrame) -> PipelineModel:
    """Fit the forecast to core flights whose arrival delay is known; without any, every chance is one half."""
    counts = known_at_departure(core.where("arr_delay is not null")).groupBy("delay", "delay_unknown", *KINDS).agg(
        F.count("*").cast("double").alias("flights"), F.count(F.when(F.col("arr_delay") > 0, 1)).cast("double").alias("late"))
    weighted = counts.select("*", F.explode(F.map_from_arrays(F.array(F.lit(1.0), F.lit(0.0)), F.array(F.col("late"), F.col("flights") - F.col("late")))).alias("label", "weight"))
    training = weighted.where("weight > 0").drop("flights", "late")
    if training.isEmpty():
        training = core.sparkSession.createDataFrame([(0, 0, *KINDS, 1.0, 1.0), (0, 0, *KINDS, 0.0, 1.0)], training.schema)
    steps = [StringIndexer(inputCols=KINDS, outputCols=[f"{k}_index" for k in KINDS], handleInvalid="keep"),
             OneHotEncoder(inputCols=[f"{k}_index" for k in KINDS], outputCols=[f"{k}_vector" for k in KINDS]),
             VectorAssembler(inputCols=[f"over_{i}" for i in range(len(BENDS))] + ["delay_unknown"] + [f"{k}_vector" for k in KINDS], outputCol="features"),
             LogisticRegression(weightCol="weight", regParam=1e-5, maxIter=100)]
    return Pipeline(stages=steps).fit(bends(training).cache())


def forecast_late_arrivals(core: DataFrame, model: PipelineModel) -> DataFrame:
    """One row per core flight: whether it was late, if known, and the forecast chance that it would be."""
    scored = model.transform(bends(known_at_departure(core)))
    return scored.select("id", "flight_date", "carrier_code", "origin", "destination", (F.col("arr_delay") > 0).alias("is_late"),
                         vector_to_array("probability")[1].alias("late_probability"))


def forecast_quality(forecasts: DataFrame, usual_share: float | None) -> DataFrame:
    """Mean squared error of forecasts, and of always forecasting ``usual_share``, over flights whose arrival is known."""
    late = F.col("is_late").cast("int")
    return forecasts.where("is_late is not null").agg(
        F.count("*").alias("flights"), F.avg((F.col("late_probability") - late) ** 2).alias("squared_error"),
        F.avg((F.lit(usual_share).cast("double") - late) ** 2).alias("squared_error_of_usual_share"))
