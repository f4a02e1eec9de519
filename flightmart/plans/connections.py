"""What one flight leaves to the next: connections at an airport, and delay carried over by the aircraft.

Moments are whole minutes since 1970 in local time.  Both joins look for flights that are near in time, so each works
on the flights of one airport or aircraft within an hour or a day, however many years or flights the table holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions import clock_hour, clock_minute, round_to_long
from flightmart.operators.joins import checked_broadcast
from flightmart.plans.flights import valid_times
from flightmart.session import stored

DAY = 24 * 60
#: Minutes in a bin of departures that connecting flights are looked up in.
BIN = 60


def planned_departure(date: Column, dep_clock: Column, dep_delay: Column) -> Column:
    """The planned moment on ``date`` of a flight that left ``dep_delay`` minutes later at ``dep_clock`` (minutes after midnight)."""
    return F.unix_date(date).cast("long") * DAY + F.pmod(dep_clock - dep_delay, F.lit(DAY))


def next_at_clock(moment: Column, clock: Column) -> Column:
    """The first moment from ``moment`` on at which it is ``clock`` minutes after midnight."""
    return moment + F.pmod(clock - moment, F.lit(DAY))


def hub_connections(core: DataFrame, least: int = 45, most: int = 180) -> DataFrame:
    """Connections per route through a hub, and how many of them delays broke.

    Two flights connect when the second is planned to leave the first's destination ``least`` to ``most`` minutes after the first's
    planned arrival, for another airport than the first's origin.  A connection is missed when the second left before
    the first arrived.  Flights without a date or a delay are left out; repeated flights count each time.
    """
    clock = lambda time: F.hour(time) * 60 + F.minute(time)
    # Stored, as both sides of the join read it: the core table is computed once, and a few narrow columns of it are kept.
    flown = stored(core.where("flight_date is not null and dep_delay is not null and arr_delay is not null").select(
        "origin", "destination", "dep_delay", "arr_delay", clock("arr_time").alias("arr_clock"),
        planned_departure(F.col("flight_date"), clock("dep_time"), F.col("dep_delay")).alias("planned_departure"),
    ), "flown").withColumn("departure", F.col("planned_departure") + F.col("dep_delay")).withColumn("arrival", next_at_clock(F.col("departure"), F.col("arr_clock")))
    # Flights of a route at the same minutes are joined once, so pairs grow with the routes and minutes, not with the rows.
    arriving = flown.groupBy("origin", F.col("destination").alias("hub"), "arrival", (F.col("arrival") - F.col("arr_delay")).alias("planned_arrival")).agg(
        F.count("*").alias("arriving"))
    leaving = flown.groupBy(F.col("origin").alias("hub"), "destination", "departure", "planned_departure").agg(F.count("*").alias("leaving"))
    bin_of = lambda moment: F.floor(moment / BIN)
    arriving = arriving.withColumn("bin", F.explode(F.sequence(bin_of(F.col("planned_arrival") + least), bin_of(F.col("planned_arrival") + most))))
    pairs = arriving.join(leaving.withColumn("bin", bin_of(F.col("planned_departure"))), ["hub", "bin"]).where(
        (F.col("planned_departure") - F.col("planned_arrival")).between(least, most) & (F.col("destination") != F.col("origin")))
    n = F.col("arriving") * F.col("leaving")
    return pairs.groupBy("origin", "hub", "destination").agg(
        F.sum(n).alias("num_connections"), F.sum(F.when(F.col("departure") < F.col("arrival"), n).otherwise(0)).alias("num_missed"))


def delay_carried_over(flights_data: DataFrame, planes: DataFrame) -> DataFrame:
    """Departure delay per airport, and how much of it the aircraft brought along from its flight before.

    That flight is the last one by which the same aircraft arrived anywhere in the 24 hours before the departure; of several
    at the same minute the latest against its plan counts.  The smaller of its arrival delay and the departure delay is inherited.
    Only aircraft listed in ``planes`` (tailnum) and flights with a date and valid clock times count; repeated flights count each time.
    """
    clock = lambda text: clock_hour(text) * 60 + clock_minute(text)
    delay = F.coalesce("dep_delay", F.lit(0))
    known = checked_broadcast(planes.select(F.col("tailnum").alias("TailNum")).distinct())
    flown = valid_times(flights_data).where("FlightDate is not null").join(known, "TailNum", "left_semi").select(
        "TailNum", "Origin", "FlightDate", clock("DepTimeFormatted").alias("dep_clock"), clock("ArrTimeFormatted").alias("arr_clock"),
        round_to_long("DepDelay").alias("dep_delay"), round_to_long("ArrDelay").alias("arr_delay"),
    ).withColumn("departure", planned_departure(F.col("FlightDate"), F.col("dep_clock"), delay) + delay)
    arrival = next_at_clock(F.col("departure"), F.col("arr_clock"))
    day = F.floor(F.col("moment") / DAY)
    # Each flight is a departure, and an arrival that departures of the same and the next day may follow.
    events = flown.select("TailNum", F.inline(F.array(
        F.struct(F.col("departure").alias("moment"), F.lit(0).alias("later"), F.col("Origin").alias("airport"), F.col("dep_delay").alias("delay"), F.lit(True).alias("leaves")),
        *[F.struct(arrival.alias("moment"), F.lit(later).alias("later"), F.lit(None).cast("string").alias("airport"), F.col("arr_delay").alias("delay"), F.lit(False).alias("leaves"))
          for later in (0, 1)])))
    before = Window.partitionBy("TailNum", "day").orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(~F.col("leaves"), F.struct("moment", "delay"))).over(before)
    left = events.withColumn("day", day + F.col("later")).withColumn("last", last).where("leaves")
    left = left.withColumn("last", F.when(F.col("moment") - F.col("last.moment") <= DAY, F.col("last")))
    late = F.greatest("delay", F.lit(0))
    return left.groupBy(F.col("airport").alias("airport_code")).agg(
        F.count("*").alias("num_flights"), F.count("last").alias("num_followed"), F.coalesce(F.sum(late), F.lit(0)).alias("delay_minutes"),
        F.coalesce(F.sum(F.when((F.col("delay") > 0) & (F.col("last.delay") > 0), F.least("delay", "last.delay"))), F.lit(0)).alias("inherited_minutes"))
