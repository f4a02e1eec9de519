import datetime as dt
import random

from pyspark.sql import functions as F

from flightmart.operators import checks
from flightmart.operators.sequences import with_neighbor


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_equal_rowcount_and_fewer_rows_than(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    b = spark.createDataFrame([(1,), (2,), (2,), (3,)], "k int")
    eq = rows(checks.equal_rowcount(a, b, ["k"]))
    assert (1, 1, 2, 1, 1) in eq and (None, None, 1, None, None) in eq and (None, 3, None, 1, None) in eq
    fewer = rows(checks.fewer_rows_than(a, b, ["k"]))
    assert (1, 1, 2, 1, 1) in fewer and (2, 2, 1, 2, 0) in fewer
    assert checks.equal_rowcount(a, a).first()["diff_count"] == 0


def test_equality_is_a_set_difference_with_rounding(spark):
    a = spark.createDataFrame([("x", 1.00001), ("x", 1.00001), ("y", 2.0)], "id string, v double")
    b = spark.createDataFrame([("x", 1.00002), ("z", 3.0)], "id string, v double")
    assert rows(checks.equality(a, b, precision=4)) == sorted([("a_minus_b", "y", 2.0), ("b_minus_a", "z", 3.0)], key=repr)
    assert len(rows(checks.equality(a, b))) == 4


def test_simple_checks(spark):
    df = spark.createDataFrame([("a", 1, " "), ("a", 1, ""), ("b", None, "\t"), ("b", 2, None), ("c", None, "x")],
                               "g string, v int, s string")
    assert rows(checks.expression_is_true(df, ">= 2", column="v")) == sorted([("a", 1, " "), ("a", 1, "")], key=repr)
    assert rows(checks.at_least_one(df, "v", by=["g"])) == [("c", 0)]
    assert rows(checks.not_constant(df, "v", by=["g"])) == sorted([("a", 1), ("b", 1)], key=repr)
    assert rows(checks.not_empty_string(df, "s")) == sorted([("",), (" ",)], key=repr)
    assert rows(checks.not_empty_string(df, "s", trim_whitespace=False)) == [("",)]
    assert rows(checks.not_null_proportion(df, "v", 0.6, by=["g"])) == sorted([("b", 0.5), ("c", 0.0)], key=repr)
    assert rows(checks.not_accepted_values(df, "g", ["b", "z"])) == [("b",)]
    assert rows(checks.accepted_range(df, "v", min_value=1, max_value=1)) == [("b", 2, None)]
    assert rows(checks.unique_combination_of_columns(df, ["g", "v"])) == [("a", 1, 2)]


def test_cardinality_and_relationships(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    b = spark.createDataFrame([(1,), (2,), (2,)], "y int")
    assert rows(checks.cardinality_equality(a, "x", b, "y")) == sorted([(1, 1), (1, 2), (2, 1), (2, 2)], key=repr)
    parent = spark.createDataFrame([(1, "keep"), (2, "drop")], "id int, flag string")
    child = spark.createDataFrame([(1,), (2,), (3,), (None,)], "pid int")
    out = checks.relationships_where(child, "pid", parent, "id", from_condition=F.col("pid") < 3,
                                     to_condition=F.col("flag") == "keep")
    assert rows(out) == [(2, None)]


def test_recency_with_fixed_now(spark):
    df = spark.createDataFrame([("a", dt.datetime(2020, 1, 1, 1)), ("b", dt.datetime(2019, 12, 30)), ("c", None)],
                               "g string, t timestamp_ntz")
    out = rows(checks.recency(df, "t", "day", 1, "2020-01-02 00:00:00", by=["g"]))
    assert [r[0] for r in out] == ["b"]


def test_mutually_exclusive_ranges(spark):
    df = spark.createDataFrame(
        [(1, 0, 5), (1, 5, 7), (1, 6, 8), (1, 9, 9), (2, 1, 2), (2, None, 3), (3, 4, 3)], "p int, lo int, hi int")
    out = rows(checks.mutually_exclusive_ranges(df, "lo", "hi", partition_by=["p"]))
    assert (1, 5, 7, True, False) in out and (1, 9, 9, False, True) in out
    assert (2, None, 3, False, False) in out and (3, 4, 3, False, True) in out
    assert (1, 0, 5, True, True) not in out


def test_sequential_values(spark):
    df = spark.createDataFrame([(d,) for d in [dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 1, 4),
                                               dt.date(2020, 1, 4), None]], "d date")
    out = rows(checks.sequential_values(df, "d", 1, "day"))
    assert out == sorted([(dt.date(2020, 1, 4), dt.date(2020, 1, 2)), (dt.date(2020, 1, 4), dt.date(2020, 1, 4))], key=repr)
    nums = spark.createDataFrame([(0,), (2,), (4,), (7,)], "n int")
    assert rows(checks.sequential_values(nums, "n", 2)) == [(7, 4)]


def test_bucketed_neighbours_equal_one_window(spark):
    rnd = random.Random(3)
    data = [("hot" if i % 3 == 0 else f"k{rnd.randint(0, 20)}", rnd.randint(0, 400), i) for i in range(2000)]
    df = spark.createDataFrame(data, "k string, t int, v int")
    for direction in ("next", "previous"):
        plain = with_neighbor(df, ["k"], ["t", "v"], "v", "n", direction)
        bucketed = with_neighbor(df, ["k"], ["t", "v"], "v", "n", direction, bucket=F.floor(F.col("t") / 37))
        assert rows(plain) == rows(bucketed)
        unpartitioned = with_neighbor(df, [], ["t", "v"], "v", "n", direction, bucket=F.floor(F.col("t") / 50))
        assert rows(unpartitioned) == rows(with_neighbor(df, [], ["t", "v"], "v", "n", direction))
