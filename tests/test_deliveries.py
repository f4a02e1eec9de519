"""Loading and reading of deliveries: late files, empty reloads, quoted text, and codes that look like missing values."""

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from flightmart.functions import get_url_parameter
from flightmart.operators.checks import equality
from flightmart.operators.tables import pivot
from flightmart.plans.flights import enrich_flights
from flightmart.schemas import RAW_SCHEMA
from flightmart.sources.files import load_seed, read_carriers_csv
from flightmart.sources.staging import backfill_years, stage_year
from flightmart.streaming.staging import stream_stage_flights


def flights(spark, rows):
    """Made-up flight rows with the given columns; the others are null."""
    names = RAW_SCHEMA.fieldNames()
    return spark.createDataFrame([[r.get(n) for n in names] for r in rows], RAW_SCHEMA)


def test_stream_stages_old_files_once_across_restarts(spark, tmp_path):
    landing, store, progress = (str(tmp_path / n) for n in ("landing", "store", "progress"))
    os.mkdir(landing)

    def arrive(number, days_old):
        made = str(tmp_path / f"made-{number}")
        flights(spark, [{"Year": 2000, "FlightNum": number, "file_year": 2000}]).coalesce(1).write.parquet(made)
        part = next(f for f in os.listdir(made) if f.startswith("part-"))
        target = os.path.join(landing, f"{number}.parquet")
        shutil.copy(os.path.join(made, part), target)
        os.utime(target, (time.time() - 86400 * days_old,) * 2)

    arrive(1, 0)
    arrive(2, 0)
    stream_stage_flights(spark, landing, store, progress)
    arrive(3, 30)
    arrive(4, 0)
    found = stream_stage_flights(spark, landing, store, progress)
    assert sorted(r.FlightNum for r in found.collect()) == [1, 2, 3, 4]


def test_reload_replaces_exactly_the_requested_years(spark, tmp_path):
    store = str(tmp_path / "store")
    first = flights(spark, [{"FlightNum": y, "file_year": y} for y in (1990, 1991, 1992, 1993)])
    backfill_years(spark, first, store, 1990, 1993)
    again = backfill_years(spark, first.where("file_year = 1992"), store, 1991, 1992)
    assert [r.FlightNum for r in again.collect()] == [1992]
    everything = backfill_years(spark, first.limit(0), store, 1995, 1995)
    assert everything.count() == 0
    assert stage_year(spark, first, store, 1993).count() == 1


def test_empty_year_on_a_fresh_store_has_no_rows(spark, tmp_path):
    assert stage_year(spark, flights(spark, []), str(tmp_path / "fresh"), 2001).count() == 0


def test_carrier_with_the_code_na_keeps_its_flights(spark):
    rows = flights(spark, [{"Year": 2000, "Month": 1, "DayofMonth": 2, "UniqueCarrier": "NA"}])
    carriers = spark.createDataFrame([("NA", "North Air")], "CarrierCode string, CarrierDescription string")
    assert [r.CarrierDescription for r in enrich_flights(rows, carriers).collect()] == ["North Air"]


def test_quoted_quotes_and_leading_zeros_survive(spark, tmp_path):
    path = tmp_path / "lookup.csv"
    path.write_text('Code,Description\n0000,"Foo ""Bar"" Inc, West"\n')
    assert [tuple(r) for r in read_carriers_csv(spark, str(path)).collect()] == [("0000", 'Foo "Bar" Inc, West')]
    assert load_seed(spark, str(path), {"Code": "string"}).first().Code == "0000"


def test_url_parameter_ends_at_the_next_ampersand_only(spark):
    df = spark.createDataFrame([("x/?page=2#page=3&page=4",)], "u string")
    assert df.select(get_url_parameter("u", "page")).first()[0] == "2#page=3"


def test_pivot_names_are_made_from_the_whole_name(spark):
    df = spark.createDataFrame([(1, "2001"), (1, "zürich")], "k int, v string")
    assert pivot(df, ["k"], "v", ["2001", "zürich"], prefix="y", slug_names=True).columns == ["k", "y2001", "yzürich"]
    with pytest.raises(ValueError):
        pivot(df, ["k"], "v", ["a b", "a-b"], slug_names=True)


def test_equality_ignores_case_of_names_and_refuses_extra_columns(spark):
    a = spark.createDataFrame([(1,)], "x int")
    assert equality(a, a.toDF("X")).count() == 0
    with pytest.raises(ValueError):
        equality(a, a.withColumn("more", F.lit(1)))
