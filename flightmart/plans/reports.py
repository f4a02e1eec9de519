"""Dashboard reports and network analyses over the core flight table.

Top-k reports aggregate first (partial aggregation before the shuffle) and then
take the k best with an ordered limit, which keeps only k rows per task; the
rank is numbered over those k rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.functions import haversine_distance, width_bucket
from flightmart.operators.graph import pagerank
from flightmart.operators.joins import checked_broadcast
from flightmart.operators.tables import generate_series
from flightmart.plans.marts import day_type


def within_period(core: DataFrame, start=None, end=None, column: str = "flight_date") -> DataFrame:
    """Rows whose date lies in [start, end] (either end optional)."""
    if start is not None:
        core = core.where(F.col(column) >= F.lit(start).cast("date"))
    if end is not None:
        core = core.where(F.col(column) <= F.lit(end).cast("date"))
    return core


def ranked_top(df: DataFrame, k: int, order: list) -> DataFrame:
    """The first k rows by ``order`` with ``rank`` 1..k in front."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)


def flights_per_month(core: DataFrame, start=None, end=None) -> DataFrame:
    """Usable flights per calendar month with at least one flight, in time order."""
    rows = within_period(core, start, end).where(F.col("flight_date").isNotNull())
    return (
        rows.groupBy(F.year("flight_date").alias("year"), F.month("flight_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("num_flights"))
        .orderBy("year", "month")
    )


def delays_by_time_and_location(core: DataFrame, grain: str = "year", location: str = "dep_state",
                                start=None, end=None) -> DataFrame:
    """Flights, flights delayed on departure and mean departure delay per period and place."""
    if grain not in ("year", "quarter", "month", "week", "day"):
        raise ValueError(f"unsupported grain {grain!r}")
    rows = within_period(core, start, end).where(F.col("flight_date").isNotNull())
    period = F.trunc("flight_date", grain) if grain in ("year", "quarter", "month", "week") else F.col("flight_date")
    return rows.groupBy(period.alias("period_start"), F.col(location)).agg(
        F.count(F.lit(1)).alias("num_flights"),
        F.count_if(F.col("dep_delay") > 0).alias("num_delayed"),
        F.avg("dep_delay").alias("avg_dep_delay"),
    )


def top_delayed_airports(core: DataFrame, k: int = 10, start=None, end=None) -> DataFrame:
    """The k origins with the most departures delayed by more than zero minutes."""
    counts = (
        within_period(core, start, end).where(F.col("dep_delay") > 0)
        .groupBy(F.col("origin").alias("airport_code")).agg(F.count(F.lit(1)).alias("num_delayed"))
    )
    return ranked_top(counts, k, [F.desc("num_delayed"), F.asc("airport_code")])


def top_departure_airports(core: DataFrame, k: int = 10, start=None, end=None) -> DataFrame:
    """The k origins with the most usable departures."""
    counts = within_period(core, start, end).groupBy(F.col("origin").alias("airport_code")).agg(
        F.count(F.lit(1)).alias("num_departures"))
    return ranked_top(counts, k, [F.desc("num_departures"), F.asc("airport_code")])


def top_average_delay_airports(core: DataFrame, k: int = 10, by: str = "departure", start=None, end=None) -> DataFrame:
    """The k origins with the highest mean departure (or arrival) delay, reporting both means."""
    key = {"departure": "average_dep_delay", "dep": "average_dep_delay",
           "arrival": "average_arr_delay", "arr": "average_arr_delay"}[by]
    stats = within_period(core, start, end).groupBy(F.col("origin").alias("airport_code")).agg(
        F.avg("dep_delay").alias("average_dep_delay"),
        F.avg("arr_delay").alias("average_arr_delay"),
        F.count(F.lit(1)).alias("num_flights"),
    ).where(F.col(key).isNotNull())
    return ranked_top(stats, k, [F.desc(key), F.asc("airport_code")])


def hub_traffic(core: DataFrame, start=None, end=None) -> DataFrame:
    """Departures, arrivals and their total per airport code seen on either side.

    Each flight is expanded into its two ends (a narrow step), so one
    aggregation with one shuffle counts both sides.
    """
    ends = within_period(core, start, end).select(F.inline(F.array(
        F.struct(F.col("origin").alias("airport_code"), F.lit(1).alias("d"), F.lit(0).alias("a")),
        F.struct(F.col("destination").alias("airport_code"), F.lit(0).alias("d"), F.lit(1).alias("a")),
    )))
    return ends.groupBy("airport_code").agg(
        F.sum("d").cast("long").alias("departures"), F.sum("a").cast("long").alias("arrivals"),
    ).withColumn("total", F.col("departures") + F.col("arrivals"))


def top_hub_airports(core: DataFrame, k: int = 10, start=None, end=None) -> DataFrame:
    """The k airport codes with the most departures plus arrivals."""
    return ranked_top(hub_traffic(core, start, end), k, [F.desc("total"), F.asc("airport_code")])


def route_stats(core: DataFrame) -> DataFrame:
    """Flights and mean delays per directed (origin, destination) route."""
    return core.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("num_flights"),
        F.avg("dep_delay").alias("avg_dep_delay"),
        F.avg("arr_delay").alias("avg_arr_delay"),
    )


def busiest_routes(core: DataFrame, k: int = 20) -> DataFrame:
    """The k directed routes with the most usable flights, with mean delays."""
    return ranked_top(route_stats(core), k, [F.desc("num_flights"), F.asc("origin"), F.asc("destination")])


def route_great_circle_distance(core: DataFrame, airports: DataFrame) -> DataFrame:
    """Great-circle distance in miles and kilometres of every flown route, from airport coordinates.

    Each route pairs with every lookup row of its origin code and of its
    destination code.
    """
    routes = core.select("origin", "destination").distinct()
    coords = checked_broadcast(airports.select("iata", "lat", "lon"))
    o = coords.select(F.col("iata").alias("_o"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"))
    d = coords.select(F.col("iata").alias("_d"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    joined = routes.join(o, routes["origin"] == o["_o"]).join(d, routes["destination"] == d["_d"])
    miles = haversine_distance("lat1", "lon1", "lat2", "lon2", "mi")
    return joined.select("origin", "destination", miles.alias("distance_mi"),
                         haversine_distance("lat1", "lon1", "lat2", "lon2", "km").alias("distance_km"))


def delay_percentiles_by_airport(core: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile departure delay per origin.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    work combines on each task before the shuffle; its rank error is at most
    count / accuracy.
    """
    rows = core.where(F.col("dep_delay").isNotNull())
    pct = F.percentile_approx("dep_delay", [0.5, 0.9], accuracy)
    return rows.groupBy(F.col("origin").alias("airport_code")).agg(
        F.count(F.lit(1)).alias("num_flights"), pct.alias("_p"),
    ).select("airport_code", "num_flights", F.col("_p")[0].alias("p50_dep_delay"), F.col("_p")[1].alias("p90_dep_delay"))


def carrier_yearly_performance(core: DataFrame) -> DataFrame:
    """Per year and carrier: usable flights, share departing late and mean arrival delay."""
    rows = core.where(F.col("flight_date").isNotNull())
    return rows.groupBy(F.year("flight_date").alias("year"), "carrier_code", "carrier_desc").agg(
        F.count(F.lit(1)).alias("num_flights"),
        F.try_divide(F.count_if(F.col("dep_delay") > 0).cast("double"), F.count("dep_delay")).alias("delayed_share"),
        F.avg("arr_delay").alias("avg_arr_delay"),
    )


def delays_by_day_type(core: DataFrame) -> DataFrame:
    """Weekend versus weekday flights, delayed flights and mean departure delay per year.

    The day type is the date dimension's label, derived from the flight date in
    the same pass (equal to joining each flight to its date-dimension row).
    """
    rows = core.where(F.col("flight_date").isNotNull())
    return rows.groupBy(F.year("flight_date").alias("year"), day_type(F.dayofweek("flight_date")).alias("day_type")).agg(
        F.count(F.lit(1)).alias("num_flights"),
        F.count_if(F.col("dep_delay") > 0).alias("num_delayed"),
        F.avg("dep_delay").alias("avg_dep_delay"),
    )


def departures_by_hour_series(spark: SparkSession, core: DataFrame) -> DataFrame:
    """Departures per actual departure hour 0..23, every hour present (0 when none)."""
    hours = generate_series(spark, 24).select((F.col("generated_number") - 1).cast("int").alias("hour"))
    counts = core.where(F.col("dep_time").isNotNull()).groupBy(F.hour("dep_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"))
    return hours.join(counts, "hour", "left").select(
        "hour", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("num_departures")).orderBy("hour")


def daily_flights_date_spine(core: DataFrame) -> DataFrame:
    """Flights per day on an unbroken calendar from the first to the last flight date (0 when none).

    Flights are counted once; each day with flights then also brings the empty days
    up to the next one.  The window orders one row per day.
    """
    counts = core.where(F.col("flight_date").isNotNull()).groupBy("flight_date").agg(F.count(F.lit(1)).alias("n"))
    until = F.coalesce(F.date_sub(F.lead("flight_date").over(Window.orderBy("flight_date")), 1), F.col("flight_date"))
    days = counts.withColumn("until", until).select("flight_date", "n", F.explode(F.sequence("flight_date", "until")).alias("date_day"))
    return days.select("date_day", F.when(F.col("date_day") == F.col("flight_date"), F.col("n")).otherwise(0).alias("num_flights")).orderBy("date_day")


def dashboard_delay_cube(core: DataFrame) -> DataFrame:
    """Flights and delays per month, carrier and origin, with the subtotals of every choice of these three.

    A column that is not chosen is NULL and means all.  Flights are first added up per full
    combination, so only those sums are multiplied for the subtotals.
    """
    keys = ["flight_month", "carrier_code", "origin"]
    sums = core.where(F.col("flight_date").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("dep_delay") > 0).alias("late"),
        F.sum("dep_delay").alias("dep"), F.count("dep_delay").alias("n_dep"),
        F.sum("arr_delay").alias("arr"), F.count("arr_delay").alias("n_arr"))
    return sums.cube(*keys).agg(
        F.sum("n").alias("num_flights"), F.sum("late").alias("num_delayed"),
        F.try_divide(F.sum("dep").cast("double"), F.sum("n_dep")).alias("avg_dep_delay"),
        F.try_divide(F.sum("arr").cast("double"), F.sum("n_arr")).alias("avg_arr_delay"))


def airport_period_comparison(core: DataFrame, start: str, end: str) -> DataFrame:
    """Departures and mean departure delay per origin in [start, end] and in the same days one year earlier."""
    day = F.col("flight_date")
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    now = day.between(first, last)
    before = day.between(F.add_months(first, -12), F.add_months(last, -12))
    return core.where(now | before).groupBy(F.col("origin").alias("airport_code")).agg(
        F.count_if(now).alias("num_departures"), F.count_if(before).alias("num_departures_before"),
        (F.count_if(now) - F.count_if(before)).alias("departures_change"),
        F.avg(F.when(now, F.col("dep_delay"))).alias("avg_dep_delay"),
        F.avg(F.when(before, F.col("dep_delay"))).alias("avg_dep_delay_before"))


def delay_histogram_buckets(spark: SparkSession, core: DataFrame, min_value: int = -60, max_value: int = 240,
                            num_buckets: int = 30) -> DataFrame:
    """Departure delays in equal-width buckets 1..n, with under- (0) and overflow (n + 1) buckets.

    Every bucket is present, 0 when empty; ``lower_bound`` is the smallest whole delay in
    a bucket, NULL for bucket 0.
    """
    buckets = generate_series(spark, num_buckets + 2).select((F.col("generated_number") - 1).cast("int").alias("bucket"))
    counts = core.where(F.col("dep_delay").isNotNull()).groupBy(
        width_bucket("dep_delay", min_value, max_value, num_buckets).cast("int").alias("bucket")
    ).agg(F.count(F.lit(1)).alias("n"))
    lower = F.when(F.col("bucket") >= 1, min_value + F.ceil((F.col("bucket") - 1) * (max_value - min_value) / num_buckets)).cast("int")
    return buckets.join(counts, "bucket", "left").select(
        "bucket", lower.alias("lower_bound"), F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("num_flights"),
    ).orderBy("bucket")


def route_hub_rank(core: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of airports over the flight-weighted directed route graph, with rank 1 = highest."""
    edges = core.groupBy(F.col("origin").alias("src"), F.col("destination").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight"))
    scores = pagerank(edges, "src", "dst", "weight", damping=damping)
    w = Window.orderBy(F.desc("score"), F.asc("airport_code"))
    return scores.select(F.col("node").alias("airport_code"), "score").withColumn(
        "rank", F.row_number().over(w).cast("int"))
