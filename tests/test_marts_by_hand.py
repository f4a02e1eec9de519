"""Marts and reports on a few made-up flights whose results are worked out by hand."""

import datetime as dt

import pytest

from flightmart.plans import marts, reports
from flightmart.plans.flights import core_flights, enrich_flights, midnight_records, stg_flights
from flightmart.schemas import RAW_SCHEMA

D = dt.date


@pytest.fixture(scope="module")
def core(spark):
    """Two airports share the name Municipal; delays are early, late and missing; one flight has no date."""
    rows = [
        (D(2005, 1, 1), "AA", "X", "Municipal", "Y", 10, -5, 7),
        (D(2005, 1, 1), "AA", "Z", "Municipal", "X", -4, 2, 7),
        (D(2005, 1, 4), "BB", "X", "Municipal", "Y", None, None, 8),
        (D(2004, 1, 1), "BB", "Y", "Hub", "X", 0, 0, 8),
        (None, "BB", "Y", "Hub", "X", 30, 30, 9),
    ]
    names = "flight_date date, carrier_code string, origin string, dep_airport string, destination string, dep_delay long, arr_delay long, flight_num long"
    return spark.createDataFrame(rows, names).selectExpr("*", "cast(trunc(flight_date, 'month') as date) flight_month").cache()


def found(df):
    return [tuple(r) for r in df.collect()]


def test_marts(spark, core):
    assert found(marts.fact_departures_yearly(core)) == [(None, 1), (2004, 1), (2005, 3)]
    assert sorted(found(marts.fact_departures_by_airport_year(core))) == [("X", 2), ("Y", 2), ("Z", 1)]
    assert found(marts.fact_departure_delays_by_airport(core)) == [("Hub", 15.0, 15.0, 2), ("Municipal", 3.0, -1.5, 2)]
    late = {r.flight_num: (r.total_flights_with_delays, r.total_dep_delay, r.min_arr_delay) for r in marts.fact_delays_by_flight_num(core).collect()}
    assert late == {7: (2, 6, -5), 9: (1, 30, 30)}
    airports = spark.createDataFrame([("X", "Municipal", "A", "S"), ("Z", "Municipal", "B", "S"), ("Y", "Hub", "C", "S")],
                                     "airport_code string, airport_name string, city string, state string")
    assert found(marts.fact_most_departures_airport(core, airports)) == [("Municipal", "A", "S", 3), ("Municipal", "B", "S", 3), ("Hub", "C", "S", 2)]
    day = marts.dim_dates(core).where("flight_date = '2005-01-01'").first()
    assert (day.week, day.day_of_week, day.day_type) == (0, 7, "Weekend")


def test_top_lists_settle_ties_by_code(core):
    assert found(reports.top_departure_airports(core, 2)) == [(1, "X", 2), (2, "Y", 2)]
    assert found(reports.top_delayed_airports(core)) == [(1, "X", 1), (2, "Y", 1)]
    assert found(reports.top_hub_airports(core, 2)) == [(1, "X", 2, 3, 5), (2, "Y", 2, 2, 4)]
    assert found(reports.flights_per_month(core, start="2005-01-01", end="2005-01-03")) == [(2005, 1, 2)]


def test_calendar_has_every_day_once(core):
    days = found(reports.daily_flights_date_spine(core.where("flight_date > '2004-06-01'")))
    assert days == [(D(2005, 1, 1), 2), (D(2005, 1, 2), 0), (D(2005, 1, 3), 0), (D(2005, 1, 4), 1)]
    assert found(reports.daily_flights_date_spine(core.limit(0))) == []


def test_cube_counts_each_dated_flight_in_eight_rows(core):
    cube = {tuple(r)[:3]: tuple(r)[3:] for r in reports.dashboard_delay_cube(core).collect()}
    assert sum(v[0] for v in cube.values()) == 8 * 4
    assert cube[None, None, None] == (4, 1, 2.0, -1.0)
    assert cube[None, "AA", None] == (2, 1, 3.0, -1.5)
    assert cube[D(2005, 1, 1), "BB", "X"] == (1, 0, None, None)


def test_period_is_compared_with_the_same_days_a_year_earlier(core):
    rows = found(reports.airport_period_comparison(core, "2005-01-01", "2005-01-03"))
    assert sorted(rows) == [("X", 1, 0, 1, 10.0, None), ("Y", 0, 1, -1, None, 0.0), ("Z", 1, 0, 1, -4.0, None)]


def test_bucket_bounds_are_right_for_uneven_widths(spark, core):
    assert [r.lower_bound for r in reports.delay_histogram_buckets(spark, core, 0, 10, 4).collect()] == [None, 0, 3, 5, 8, 10]


def test_times_after_midnight_are_recovered(spark):
    def flight(dep, arr):
        row = {"Year": 2000, "Month": 1, "DayofMonth": 2, "UniqueCarrier": "AA", "Origin": "X", "Dest": "X", "DepTime": dep, "ArrTime": arr}
        return [row.get(n) for n in RAW_SCHEMA.fieldNames()]

    raw = spark.createDataFrame([flight("5", "130"), flight("2350", "47.0"), flight("0", "2400"), flight("930", "1000"), flight("NA", "7")], RAW_SCHEMA)
    carriers = spark.createDataFrame([("AA", "Air")], "CarrierCode string, CarrierDescription string")
    airports = spark.createDataFrame([("X", "n", "c", "s", "USA")], "iata string, airport string, city string, state string, country string")
    rows = core_flights(stg_flights(enrich_flights(midnight_records(raw), carriers)), airports).collect()
    assert sorted((r.dep_time, r.arr_time, r.airtime) for r in rows) == [
        (dt.datetime(2000, 1, 2, 0, 5), dt.datetime(2000, 1, 2, 1, 30), 85),
        (dt.datetime(2000, 1, 2, 23, 50), dt.datetime(2000, 1, 2, 0, 47), 57)]
