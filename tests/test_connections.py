"""Connections and carried delay on a few made-up flights whose results are worked out by hand."""

import datetime as dt

from flightmart.plans.connections import delay_carried_over, hub_connections

DAY = dt.date(2005, 1, 1)


def test_connections_across_midnight_and_at_the_borders(spark):
    def flight(origin, destination, dep, arr, dep_delay=0, arr_delay=0, date=DAY):
        at = lambda clock: dt.datetime.combine(date, dt.time(*clock))
        return date, at(dep), at(arr), dep_delay, arr_delay, origin, destination

    core = spark.createDataFrame([
        flight("A", "H", (21, 0), (23, 30)),
        flight("A", "H", (21, 0), (23, 30)),                                                      # repeated, counts again
        flight("H", "B", (0, 15), (2, 0), date=dt.date(2005, 1, 2)),                              # 45 minutes after, next day
        flight("H", "C", (2, 31), (4, 0), date=dt.date(2005, 1, 2)),                              # 181 minutes after
        flight("H", "A", (0, 30), (3, 0), date=dt.date(2005, 1, 2)),                              # back to where it came from
        flight("D", "H", (22, 0), (0, 40), arr_delay=90),                                         # planned 23:10, arrives after B has left
        flight("H", "E", (0, 10), (1, 0), dep_delay=20),                                          # planned 23:50 on the first, leaves the day after
    ], "flight_date date, dep_time timestamp_ntz, arr_time timestamp_ntz, dep_delay long, arr_delay long, origin string, destination string")
    assert {tuple(r) for r in hub_connections(core).collect()} == {("A", "H", "B", 2, 0), ("D", "H", "B", 1, 1), ("D", "H", "A", 1, 1)}


def test_delay_comes_from_the_last_arrival_within_a_day(spark):
    def flight(tail, origin, dep, arr, dep_delay, arr_delay, day=1):
        return tail, origin, dt.date(2005, 1, day), dep, arr, dep_delay, arr_delay

    flights = spark.createDataFrame([
        flight("N1", "A", "08:00", "10:00", 0.0, 30.0),
        flight("N1", "A", "07:30", "10:00", 0.0, None),          # same minute, unknown delay: the known one counts
        flight("N1", "B", "11:00", "23:50", 20.0, 50.0),         # inherits 20 of 30
        flight("N1", "C", "00:10", "01:00", 70.0, 5.0, day=1),   # planned 23:00, leaves the next day: inherits 50 of 70
        flight("N1", "D", "01:01", "03:00", 9.0, 0.0, day=3),    # more than a day after the last arrival
        flight("N2", "D", "12:00", "12:00", None, 8.0),          # arrives as it leaves, so nothing comes before it
        flight("0", "D", "13:00", "14:00", 5.0, 8.0),            # no known aircraft
    ], "TailNum string, Origin string, FlightDate date, DepTimeFormatted string, ArrTimeFormatted string, DepDelay float, ArrDelay float")
    planes = spark.createDataFrame([("N1",), ("N2",), ("N2",), (None,)], "tailnum string")
    assert {tuple(r) for r in delay_carried_over(flights, planes).collect()} == {
        ("A", 2, 0, 0, 0), ("B", 1, 1, 20, 20), ("C", 1, 1, 70, 50), ("D", 2, 0, 9, 0)}
    assert delay_carried_over(flights.limit(0), planes).count() == 0


def test_connections_compute_their_flights_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    core = spark.createDataFrame(
        [("A", "H", dt.date(2001, 5, 1), dt.datetime(2001, 5, 1, 8), dt.datetime(2001, 5, 1, 9), 0, 0),
         ("H", "B", dt.date(2001, 5, 1), dt.datetime(2001, 5, 1, 10), dt.datetime(2001, 5, 1, 11), 0, 0)],
        "origin string, destination string, flight_date date, dep_time timestamp_ntz, arr_time timestamp_ntz, dep_delay long, arr_delay long")
    assert [tuple(r) for r in hub_connections(core.mapInPandas(count, core.schema)).collect()] == [("A", "H", "B", 1, 0)]
    assert read.value == 2
