"""Table-level data-quality checks.

Each check returns a DataFrame of violations that is empty when the check
passes, except :func:`equal_rowcount` and :func:`fewer_rows_than`, which return
every group and pass when their delta column sums to 0.  ``by`` names group
columns.  A pre-filter is simply ``df.where(...)`` at the call site.  All checks
are aggregations, anti joins or windows that Spark distributes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.operators.sequences import with_neighbor


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _grouped_counts(df: DataFrame, by: Sequence[str], suffix: str, count_name: str) -> DataFrame:
    keys = [F.col(k).alias(f"{k}_{suffix}") for k in by]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def _full_join_counts(a: DataFrame, b: DataFrame, by: Sequence[str], count_a: str, count_b: str,
                      strict: bool) -> DataFrame:
    ca = _grouped_counts(a, by, "a", count_a)
    cb = _grouped_counts(b, by, "b", count_b)
    if by:
        cond = None
        for k in by:
            c = ca[f"{k}_a"].eqNullSafe(cb[f"{k}_b"]) if strict else ca[f"{k}_a"] == cb[f"{k}_b"]
            cond = c if cond is None else cond & c
        joined = ca.join(cb, cond, "full")
    else:
        joined = ca.withColumn("__one", F.lit(1)).join(cb.withColumn("__one", F.lit(1)), "__one", "full").drop("__one")
    if strict:
        joined = joined.fillna(0, subset=[count_a, count_b])
    return joined.select(*[f"{k}_a" for k in by], *[f"{k}_b" for k in by], count_a, count_b)


def equal_rowcount(a: DataFrame, b: DataFrame, by: Sequence[str] = (), strict: bool = False) -> DataFrame:
    """Row counts of both sides per group with their absolute difference ``diff_count``.

    Groups match on equal keys; a NULL key never matches, and a group seen on
    one side has NULL key and count on the other (``strict`` matches NULL keys
    and counts a missing side as 0).  Passes when ``diff_count`` sums to 0.
    """
    joined = _full_join_counts(a, b, by, "count_a", "count_b", strict)
    return joined.withColumn("diff_count", F.abs(F.col("count_a") - F.col("count_b")))


def fewer_rows_than(model: DataFrame, comparison: DataFrame, by: Sequence[str] = (), strict: bool = False) -> DataFrame:
    """Both counts per group and ``row_count_delta``: the excess when the model has more rows,
    1 when equal, else 0 (a missing count gives 0).  Passes when the delta sums to 0."""
    joined = _full_join_counts(model, comparison, by, "count_our_model", "count_comparison_model", strict)
    m, c = F.col("count_our_model"), F.col("count_comparison_model")
    delta = F.when(m > c, m - c).when(m == c, F.lit(1)).otherwise(F.lit(0)).cast("long")
    return joined.withColumn("row_count_delta", delta)


def equality(a: DataFrame, b: DataFrame, compare_columns: Sequence[str] | None = None,
             exclude_columns: Sequence[str] | None = None, precision: int | None = None) -> DataFrame:
    """Symmetric set difference of distinct rows, tagged ``which_diff`` a_minus_b / b_minus_a.

    Compares the named columns (or all but the excluded); fractional columns are
    rounded to ``precision`` decimals when given (0 turns rounding off).
    """
    if compare_columns and exclude_columns:
        raise ValueError("give compare_columns or exclude_columns, not both")
    if compare_columns:
        cols = list(compare_columns)
    else:
        ex = {c.lower() for c in (exclude_columns or [])}
        cols = [c for c in a.columns if c.lower() not in ex]
    wanted, other = {c.lower() for c in cols}, {c.lower() for c in b.columns}
    if wanted - other or not compare_columns and other - wanted - ex:
        raise ValueError("the two relations do not share the compared columns")

    def prepared(df: DataFrame) -> DataFrame:
        exprs, names = [], {c.lower(): c for c in df.columns}
        for c in cols:
            dt = df.schema[names[c.lower()]].dataType.typeName()
            if precision and dt in ("double", "float", "decimal"):
                exprs.append(F.round(F.col(c).cast("decimal(38,9)"), precision).alias(c))
            else:
                exprs.append(F.col(c).alias(c))
        return df.select(*exprs)

    pa, pb = prepared(a), prepared(b)
    return (
        pa.subtract(pb).select(F.lit("a_minus_b").alias("which_diff"), *cols)
        .unionByName(pb.subtract(pa).select(F.lit("b_minus_a").alias("which_diff"), *cols))
    )


def expression_is_true(df: DataFrame, expression: str | Column, column: str | None = None) -> DataFrame:
    """Rows for which the expression is false (NULL passes).

    With ``column``, the expression is a suffix such as ``'>= 0'`` applied to it.
    """
    expr = F.expr(f"`{column}` {expression}") if column else (F.expr(expression) if isinstance(expression, str) else expression)
    return df.where(~expr)


def recency(df: DataFrame, field: str, datepart: str, interval: int, now, by: Sequence[str] = (),
            ignore_time_component: bool = False) -> DataFrame:
    """Groups whose latest ``field`` is strictly before ``now`` minus the interval.

    Returns the group keys, ``most_recent`` and ``threshold``.  Groups whose
    values are all NULL pass.  ``now`` is explicit so results are repeatable.
    """
    threshold = F.timestamp_add(datepart.upper(), F.lit(-interval), F.lit(now).cast("timestamp_ntz"))
    latest = F.max(F.col(field))
    if ignore_time_component:
        threshold = threshold.cast("date")
        latest = F.max(F.col(field).cast("date"))
    dtype = df.schema[field].dataType.typeName()
    if dtype == "date":
        threshold = threshold.cast("date")
    grouped = df.groupBy(*by).agg(latest.alias("most_recent")).withColumn("threshold", threshold)
    return grouped.where(F.col("most_recent") < F.col("threshold"))


def at_least_one(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Groups without any non-NULL value, with ``non_null_count`` = 0 (an empty table fails when ungrouped)."""
    counts = df.groupBy(*by).agg(F.count(F.col(column)).alias("non_null_count"))
    return counts.where(F.col("non_null_count") == 0)


def not_constant(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Groups with exactly one distinct non-NULL value, with ``num_distinct`` = 1."""
    counts = df.groupBy(*by).agg(F.count_distinct(F.col(column)).alias("num_distinct"))
    return counts.where(F.col("num_distinct") == 1)


def not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """The column once per row where it is '' (after trimming spaces, if asked); NULL passes."""
    c = F.col(column)
    probe = F.trim(c) if trim_whitespace else c
    return df.where(probe == F.lit("")).select(column)


def cardinality_equality(a: DataFrame, column: str, b: DataFrame, field: str) -> DataFrame:
    """(value, num_rows) pairs found on only one side; NULL is a value."""
    ca = a.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    cb = b.groupBy(F.col(field).alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    return ca.subtract(cb).unionByName(cb.subtract(ca))


def not_null_proportion(df: DataFrame, column: str, at_least: float, at_most: float = 1.0,
                        by: Sequence[str] = ()) -> DataFrame:
    """Groups whose share of non-NULL values lies outside [at_least, at_most]."""
    share = F.try_divide(F.count(F.col(column)).cast("double"), F.count(F.lit(1)))
    grouped = df.groupBy(*by).agg(share.alias("not_null_proportion"))
    return grouped.where((F.col("not_null_proportion") < at_least) | (F.col("not_null_proportion") > at_most))


def not_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct forbidden values that occur, as ``value_field``."""
    return df.where(F.col(column).isin(list(values))).select(F.col(column).alias("value_field")).distinct()


def relationships_where(child: DataFrame, column: str, parent: DataFrame, field: str,
                        from_condition: str | Column | None = None, to_condition: str | Column | None = None) -> DataFrame:
    """One ``id`` per filtered child row whose non-NULL key has no filtered parent (``right_id`` NULL)."""
    c = child.where(from_condition) if from_condition is not None else child
    p = parent.where(to_condition) if to_condition is not None else parent
    keys = c.select(F.col(column).alias("id")).where(F.col("id").isNotNull())
    parents = p.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull()).distinct()
    missing = keys.join(parents, keys["id"] == parents["__parent_key"], "left_anti")
    return missing.select("id", F.lit(None).cast(c.schema[column].dataType).alias("right_id"))


def mutually_exclusive_ranges(df: DataFrame, lower: str, upper: str, partition_by: Sequence[str] | None = None,
                              gaps: str = "allowed", zero_length_range_allowed: bool = False,
                              bucket: Column | None = None) -> DataFrame:
    """Ranges that are empty or reversed, or that break the rule to the next range.

    Ranges sort by lower then upper within each partition.  A range fails when
    ``lower < upper`` is not true (``<=`` with zero-length ranges allowed; NULL
    bounds fail) or when its upper bound and the next
    lower bound break the ``gaps`` rule: ``<=`` for allowed, ``=`` for
    not_allowed, ``<`` for required.  The last range of a partition keeps that rule.  ``bucket`` splits large partitions, see
    :mod:`flightmart.operators.sequences`.
    """
    rules = {"allowed": lambda u, n: u <= n, "not_allowed": lambda u, n: u == n, "required": lambda u, n: u < n}
    if gaps not in rules:
        raise ValueError("gaps must be allowed, not_allowed or required")
    parts = list(partition_by or [])
    # The neighbour carries a marker so that a missing next row (the last range)
    # differs from a next row whose lower bound is NULL.
    marked = df.select(*parts, lower, upper, F.struct(F.col(lower).alias("lower"), F.lit(True).alias("seen")).alias("__mark"))
    with_next = with_neighbor(marked, parts, [lower, upper], "__mark", "__next", "next", bucket)
    lo, up = F.col(lower), F.col(upper)
    is_last = F.col("__next").isNull()
    own_ok = F.coalesce((lo <= up) if zero_length_range_allowed else (lo < up), F.lit(False))
    next_ok = F.when(is_last, True).otherwise(F.coalesce(rules[gaps](up, F.col("__next.lower")), F.lit(False)))
    result = with_next.select(
        *parts, lo.alias("lower_bound"), up.alias("upper_bound"),
        own_ok.alias("lower_bound_to_upper_bound_okay"), next_ok.alias("upper_bound_to_next_lower_bound_okay"),
    )
    return result.where(~F.col("lower_bound_to_upper_bound_okay") | ~F.col("upper_bound_to_next_lower_bound_okay"))


def sequential_values(df: DataFrame, column: str, interval: int = 1, datepart: str | None = None,
                      by: Sequence[str] = (), bucket: Column | None = None) -> DataFrame:
    """Values whose previous value (in ascending order, per group) is not exactly one step earlier.

    The step is ``interval`` numerically, or ``interval`` calendar units of
    ``datepart``.  NULL values are left out; the first value of a group passes.
    """
    prev = f"previous_{column}"
    rows = df.where(F.col(column).isNotNull()).select(*by, column)
    rows = with_neighbor(rows, list(by), [column], column, prev, "previous", bucket)
    if datepart:
        expected = F.timestamp_add(datepart.upper(), F.lit(interval), F.col(prev))
        if df.schema[column].dataType.typeName() == "date":
            expected = expected.cast("date")
    else:
        expected = F.col(prev) + F.lit(interval)
    return rows.where(F.col(prev).isNotNull() & (F.col(column) != expected)).select(*by, column, prev)


def unique_combination_of_columns(df: DataFrame, columns: Sequence[str], count_name: str = "n_records") -> DataFrame:
    """Each combination of the columns that occurs on more than one row (NULLs group together)."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def accepted_range(df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True) -> DataFrame:
    """Whole rows whose value lies outside the bounds (NULL passes); no bounds, no failures."""
    c = F.col(column)
    bad = F.lit(False)
    if min_value is not None:
        lo = F.expr(min_value) if isinstance(min_value, str) else F.lit(min_value)
        bad = bad | ((c < lo) if inclusive else (c <= lo))
    if max_value is not None:
        hi = F.expr(max_value) if isinstance(max_value, str) else F.lit(max_value)
        bad = bad | ((c > hi) if inclusive else (c >= hi))
    return df.where(F.coalesce(bad, F.lit(False)))
