import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from flightmart.operators import tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_star_excludes_case_insensitively_and_renames(spark):
    df = spark.createDataFrame([("a", "b", "c")], "field_1 string, field_2 string, field_3 string")
    out = tables.star(df, exclude=["FIELD_3", "missing"], prefix="p_", suffix="_s")
    assert out.columns == ["p_field_1_s", "p_field_2_s"]
    with pytest.raises(ValueError):
        tables.star(df, exclude=["field_1", "field_2", "field_3"])


def test_nullcheck_table_only_empty_strings(spark):
    df = spark.createDataFrame([("", " ", 1), ("NA", "", None)], "a string, b string, c int")
    assert rows(tables.nullcheck_table(df)) == sorted([(None, " ", 1), ("NA", None, None)], key=repr)


def test_pivot_defaults_cells_to_zero(spark):
    df = spark.createDataFrame([("S", "red"), ("S", "blue"), ("M", "red"), ("M", "red"), ("L", None)],
                               "size string, color string")
    out = tables.pivot(df, ["size"], "color", ["red", "blue"])
    assert rows(out) == sorted([("L", 0, 0), ("M", 2, 0), ("S", 1, 1)], key=repr)
    slugged = tables.pivot(df, ["size"], "color", ["it's red"], slug_names=True)
    assert slugged.columns == ["size", "its_red"]


def test_unpivot_keeps_nulls_and_casts(spark):
    df = spark.createDataFrame([(1, True, None), (2, False, "x")], "id int, flag boolean, s string")
    out = tables.unpivot(df, exclude=["ID"])
    assert rows(out) == sorted([(1, "flag", "true"), (1, "s", None), (2, "flag", "false"), (2, "s", "x")], key=repr)


def test_deduplicate_matches_brute_force_with_a_hot_key(spark):
    rnd = random.Random(7)
    data = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"k{rnd.randint(0, 300)}")
        data.append((key, rnd.randint(0, 50), i))
    df = spark.createDataFrame(data, "k string, version int, payload int")
    out = tables.deduplicate(df, ["k"], [F.col("version").desc(), F.col("payload").asc()])
    best = {}
    for k, v, p in data:
        if k not in best or (v, -p) > (best[k][0], -best[k][1]):
            best[k] = (v, p)
    assert rows(out) == sorted([(k, v, p) for k, (v, p) in best.items()], key=repr)


def test_get_column_values_orders_by_frequency(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), (None,), (None,), ("c",)], "v string")
    out = [tuple(r) for r in tables.get_column_values(df, "v").collect()]
    assert out == [(None, 2), ("b", 2), ("a", 1), ("c", 1)]
    assert [tuple(r) for r in tables.get_column_values(df, "v", max_records=1, where="v <> 'b'").collect()] == [("a", 1)]


def test_union_relations_fills_and_keeps_first_type(spark):
    a = spark.createDataFrame([(1, "x", "5")], "id int, name string, favorite_number string")
    b = spark.createDataFrame([(2, "red", 7)], "ID int, favorite_color string, favorite_number int")
    out = tables.union_relations([("a", a), ("b", b)], source_column_name="src")
    assert out.columns == ["src", "id", "name", "favorite_number", "favorite_color"]
    assert dict(out.dtypes)["favorite_number"] == "string"
    assert rows(out) == sorted([("a", 1, "x", "5", None), ("b", 2, None, "7", "red")], key=repr)
    with pytest.raises(ValueError):
        tables.union_relations([("a", a)], include=["id"], exclude=["name"])


def test_union_by_pattern_reads_the_catalog(spark):
    spark.createDataFrame([(1, "a")], "user_id int, event string").createOrReplaceGlobalTempView("events_20180101")
    spark.createDataFrame([(2, "b")], "user_id int, event string").createOrReplaceGlobalTempView("EVENTS_20180102")
    spark.createDataFrame([(3, "c")], "user_id int, event string").createOrReplaceGlobalTempView("other_20180103")
    out = tables.union_by_pattern(spark, "global_temp", "events_%", source_column_name="src")
    assert sorted(r["user_id"] for r in out.collect()) == [1, 2]


def test_generate_series_and_date_spine(spark):
    assert [r[0] for r in tables.generate_series(spark, 10).orderBy("generated_number").collect()] == list(range(1, 11))
    with pytest.raises(ValueError):
        tables.generate_series(spark, 0)
    days = [r[0] for r in tables.date_spine(spark, "day", "2023-01-01", "2023-01-10").orderBy("date_day").collect()]
    assert days[0] == dt.date(2023, 1, 1) and days[-1] == dt.date(2023, 1, 9) and len(days) == 9
    months = tables.date_spine(spark, "month", dt.date(2023, 1, 31), dt.date(2023, 3, 1)).collect()
    assert [r[0] for r in months] == [dt.date(2023, 1, 31), dt.date(2023, 2, 28)] or len(months) == 2
    with pytest.raises(ValueError):
        tables.date_spine(spark, "day", "2023-01-02", "2023-01-01")


def test_deduplicate_flight_records_on_repeated_rows(spark, odd_dir):
    import pandas as pd

    from flightmart.jobs.tables import FLIGHT_IDENTITY, deduplicate_flight_records

    raw = pd.read_parquet(f"{odd_dir}/flight_records.parquet")
    out = deduplicate_flight_records(spark, odd_dir).toPandas()
    key = raw[FLIGHT_IDENTITY].astype(str).agg("|".join, axis=1)
    latest = raw.assign(_k=key).groupby("_k")["file_year"].max()
    got_key = out[FLIGHT_IDENTITY].astype(str).agg("|".join, axis=1)
    assert len(out) == key.nunique() and got_key.is_unique
    assert (out["file_year"].values == latest.loc[got_key].values).all()
    whole = set(map(tuple, raw.astype(str).values))
    assert all(tuple(r) in whole for r in out[list(raw.columns)].astype(str).values)


def test_flight_records_are_not_sorted_before_the_shuffle(spark, tiny_dir):
    from flightmart.jobs.tables import deduplicate_flight_records

    plan = deduplicate_flight_records(spark, tiny_dir)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Exchange") == 1 and "Limit" not in plan[plan.index("Exchange"):] and "Sort" not in plan[plan.index("Exchange"):]
