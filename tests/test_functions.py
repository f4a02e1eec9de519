import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightmart.functions import (
    airtime_minutes,
    clean_text,
    delay_status,
    flight_date,
    format_hhmm,
    generate_surrogate_key,
    get_url_host,
    get_url_parameter,
    get_url_path,
    haversine_distance,
    local_datetime,
    round_to_long,
    safe_add,
    safe_divide,
    safe_subtract,
    valid_clock,
    width_bucket,
)


def one_col(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_clean_text(spark):
    got = one_col(spark, [("NA",), ("",), ("   ",), ("741.0",), ("-3.0",), (" BU",), (None,), ("0",)], "v string",
                  clean_text("v"))
    assert got == [None, None, None, "741", "-3", " BU", None, "0"]


def test_flight_date(spark):
    got = one_col(spark, [(2001, 2, 3), (2001, 2, 30), (None, 2, 3), (2000, 2, 29), (2001, 4, 31)],
                  "y int, m int, d int", flight_date("y", "m", "d"))
    assert got == [dt.date(2001, 2, 3), None, None, dt.date(2000, 2, 29), None]


def test_format_hhmm(spark):
    got = one_col(spark, [("741",), ("1530",), ("0005",), ("45",), ("2400",), (None,), ("5",)], "t string",
                  format_hhmm("t"))
    assert got == ["07:41", "15:30", "00:05", None, "24:00", None, None]


def test_valid_clock(spark):
    got = one_col(spark, [("07:41",), ("24:00",), ("12:75",), (None,), ("0A:BC",), ("23:59",)], "t string",
                  F.coalesce(valid_clock("t"), F.lit(False)))
    assert got == [True, False, False, False, False, True]


def test_round_and_status(spark):
    df = spark.createDataFrame([(2.5, None), (-2.5, 5.0), (0.4, -1.0), (5.0, 5.0), (None, None), (0.0, 0.0)],
                               "dep float, arr float")
    got = df.select(round_to_long("dep"), delay_status("dep", "arr")).collect()
    assert [tuple(r) for r in got] == [(3, "dd"), (-3, "ad"), (0, "dd"), (5, "ddad"), (None, "nd"), (0, "nd")]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_airtime_ignores_daylight_saving(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [(dt.date(2007, 3, 11), "01:30", "02:30"), (dt.date(2001, 1, 1), "07:41", "09:12"),
                (dt.date(2001, 1, 1), "23:30", "01:10"), (dt.date(2001, 1, 1), "10:00", "10:00"),
                (dt.date(2001, 1, 1), "10:00", "09:55"), (None, "10:00", "11:00")]
        df = spark.createDataFrame(rows, "d date, a string, b string").select(
            local_datetime("d", "a").alias("dep"), local_datetime("d", "b").alias("arr"))
        got = [r[0] for r in df.select(airtime_minutes("dep", "arr")).collect()]
        assert got == [60, 91, 100, 0, 1435, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_surrogate_key_golden_hashes(spark):
    df = spark.createDataFrame([("a", "b", "c"), ("a", None, "c")], "x string, y string, z string")
    got = [r[0] for r in df.select(generate_surrogate_key(["x", "y", "z"])).collect()]
    assert got == ["7b193b3d33184464106f41ddf733783b", "4f32a73dc87b7bbb7a654d8898d58c7e"]


def test_safe_arithmetic(spark):
    df = spark.createDataFrame([(1, 2, 3), (None, None, 2), (None, None, None), (4, 0, None)], "a int, b int, c int")
    got = df.select(safe_add(["a", "b", "c"]), safe_subtract(["a", "b", "c"]), safe_divide("a", "b")).collect()
    assert [tuple(r) for r in got] == [(6, -4, 0.5), (2, -2, None), (0, 0, None), (4, 4, None)]


def test_width_bucket(spark):
    vals = [(-61.0,), (-60.0,), (-50.0,), (-49.9,), (239.9,), (240.0,), (1000.0,), (None,)]
    got = one_col(spark, vals, "x double", width_bucket("x", -60, 240, 30))
    assert got == [0, 1, 2, 2, 30, 31, 31, None]


def test_haversine(spark):
    df = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)], "a double, b double, c double, d double")
    mi, km = df.select(haversine_distance("a", "b", "c", "d"), haversine_distance("a", "b", "c", "d", "km")).first()
    assert round(mi) == 267 and round(km) == 430
    with pytest.raises(ValueError):
        haversine_distance("a", "b", "c", "d", "nm")


def test_url_parts(spark):
    # made-up addresses for the test
    urls = [("https://www.example.com/path/page?source=ads&page=2#top",), ("android-app://com.example.app/x",),
            ("example.com?utm_source=mail",), ("h.example:8080",), ("http://Host.Example/dir/",), (None,),
            ("example.org/a?page=",)]
    df = spark.createDataFrame(urls, "u string")
    got = [tuple(r) for r in df.select(get_url_host("u"), get_url_path("u"), get_url_parameter("u", "page"),
                                       get_url_parameter("u", "source")).collect()]
    assert got == [
        ("www.example.com", "path/page", "2#top", "ads"),
        ("com.example.app", "/com.example.app/x", None, None),
        ("example.com", "", None, "mail"),
        ("h.example:8080", "h.example:8080", None, None),
        ("Host.Example", "dir/", None, None),
        (None, None, None, None),
        ("example.org", "a", None, None),
    ]
