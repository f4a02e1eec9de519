"""Row accounting for the load: where raw records are lost, and why.

Both audits make a single pass over the raw records.  Each lookup is reduced
to one row per code (with its multiplicity) and joined behind a size check,
so the raw table is never shuffled and no row is multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions import clean_text, clock_parts_valid
from flightmart.operators.joins import checked_broadcast
from flightmart.schemas import RAW_COLUMNS


def _code_counts(df: DataFrame, column: str, alias: str, count_name: str) -> DataFrame:
    return df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias(alias)).agg(
        F.count(F.lit(1)).alias(count_name))


def _with_load_matches(raw: DataFrame, carrier_codes: DataFrame, airport_codes: DataFrame) -> DataFrame:
    """Raw rows with how many carrier, origin and destination lookup rows match, and the time check."""
    carriers = checked_broadcast(_code_counts(carrier_codes, "Code", "__carrier", "__n_carrier"))
    airports = _code_counts(airport_codes, "iata", "__code", "__n")
    origins = checked_broadcast(airports.select(F.col("__code").alias("__origin"), F.col("__n").alias("__n_origin")))
    dests = checked_broadcast(airports.select(F.col("__code").alias("__dest"), F.col("__n").alias("__n_dest")))
    rows = raw.select(
        *RAW_COLUMNS,
        F.col("UniqueCarrier").alias("__uc"), clean_text("Origin").alias("__o"), clean_text("Dest").alias("__d"),
        F.coalesce(
            clock_parts_valid(clean_text("DepTime")) & clock_parts_valid(clean_text("ArrTime")),
            F.lit(False),
        ).alias("__time_ok"),
    )
    rows = rows.join(carriers, rows["__uc"] == carriers["__carrier"], "left")
    rows = rows.join(origins, rows["__o"] == origins["__origin"], "left")
    rows = rows.join(dests, rows["__d"] == dests["__dest"], "left")
    return rows.select(
        *RAW_COLUMNS, "__time_ok",
        F.coalesce(F.col("__n_carrier"), F.lit(0)).alias("__n_carrier"),
        F.coalesce(F.col("__n_origin"), F.lit(0)).alias("__n_origin"),
        F.coalesce(F.col("__n_dest"), F.lit(0)).alias("__n_dest"),
    )


def quarantine_rejected_flights(raw: DataFrame, carrier_codes: DataFrame, airport_codes: DataFrame) -> DataFrame:
    """Every raw record that does not reach the core table, with the first reason it was dropped.

    Reasons in load order: ``unknown_carrier``, ``invalid_time``, ``unknown_airport``.
    """
    rows = _with_load_matches(raw, carrier_codes, airport_codes)
    reason = (
        F.when(F.col("__n_carrier") == 0, F.lit("unknown_carrier"))
        .when(~F.col("__time_ok"), F.lit("invalid_time"))
        .when((F.col("__n_origin") == 0) | (F.col("__n_dest") == 0), F.lit("unknown_airport"))
    )
    return rows.select(*RAW_COLUMNS, reason.alias("reject_reason")).where(F.col("reject_reason").isNotNull())


def flight_row_loss_audit(raw: DataFrame, carrier_codes: DataFrame, airport_codes: DataFrame) -> DataFrame:
    """Rows per raw Year at each layer: raw, after the carrier join, the time filter and the airport joins.

    Later counts include the row multiplication of repeated lookup codes,
    exactly as the joins produce it.
    """
    rows = _with_load_matches(raw, carrier_codes, airport_codes)
    carrier_rows = F.col("__n_carrier").cast("long")
    timed_rows = F.when(F.col("__time_ok"), carrier_rows).otherwise(F.lit(0).cast("long"))
    core_rows = timed_rows * F.col("__n_origin") * F.col("__n_dest")
    return rows.groupBy(F.col("Year").alias("year")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.sum(carrier_rows).cast("long").alias("after_carrier_join"),
        F.sum(timed_rows).cast("long").alias("after_time_filter"),
        F.sum(core_rows).cast("long").alias("after_airport_join"),
    ).orderBy("year")
