"""Generic table operators: column selection, reshaping, deduplication, unions, series.

All of them are DataFrame-to-DataFrame functions (usable with ``df.transform``)
that Spark plans as ordinary projections, aggregations, windows and unions.
Only schemas and small option lists are inspected on the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# ---------------------------------------------------------------- projections

def star(df: DataFrame, exclude: Iterable[str] = (), prefix: str = "", suffix: str = "") -> DataFrame:
    """All columns except those named (case-insensitive), in order, renamed prefix + name + suffix."""
    dropped = {c.lower() for c in exclude}
    kept = [c for c in df.columns if c.lower() not in dropped]
    if not kept:
        raise ValueError("star would select no column")
    return df.select(*[F.col(f"`{c}`").alias(f"{prefix}{c}{suffix}") for c in kept])


def nullcheck_table(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn '' into NULL in the string columns (all of them, or those named); no trimming."""
    wanted = None if columns is None else {c.lower() for c in columns}
    exprs = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType) and (wanted is None or field.name.lower() in wanted):
            exprs.append(F.nullif(c, F.lit("")).alias(field.name))
        else:
            exprs.append(c)
    return df.select(*exprs)


# ---------------------------------------------------------------- reshaping

def column_name(text: str) -> str:
    """A name that needs no quoting: the words of ``text``, in any language, in lower case and joined by underscores."""
    name = "_".join(re.findall(r"\w+", text.replace("'", "").casefold()))
    return name if name and not name[0].isdigit() else f"_{name}"


_COMPARATORS = {
    "=": lambda a, b: a == b, "!=": lambda a, b: a != b, "<>": lambda a, b: a != b,
    "<": lambda a, b: a < b, "<=": lambda a, b: a <= b, ">": lambda a, b: a > b, ">=": lambda a, b: a >= b,
}
_AGGREGATES = {"sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max, "count": F.count}


def pivot(df: DataFrame, group_by: Sequence[str], column: str, values: Sequence, agg: str = "sum",
          cmp: str = "=", prefix: str = "", suffix: str = "", then_value=1, else_value=0,
          distinct: bool = False, slug_names: bool = False) -> DataFrame:
    """One column per value: ``agg`` of then_value where ``column cmp value`` holds, else else_value.

    Cells default to ``else_value`` (0), never NULL, and that value takes part in
    the aggregate.  ``values`` is a list given by the caller (for instance from
    :func:`get_column_values`).
    """
    if cmp not in _COMPARATORS or agg not in _AGGREGATES:
        raise ValueError(f"unsupported cmp {cmp!r} or agg {agg!r}")
    aggs, names = [], []
    for v in values:
        cell = F.when(_COMPARATORS[cmp](F.col(column), F.lit(v)), F.lit(then_value)).otherwise(F.lit(else_value))
        if distinct and agg == "count":
            expr = F.count_distinct(cell)
        elif distinct and agg == "sum":
            expr = F.sum_distinct(cell)
        elif distinct and agg == "avg":
            expr = F.try_divide(F.sum_distinct(cell), F.count_distinct(cell))
        else:
            expr = _AGGREGATES[agg](cell)
        name = f"{prefix}{v}{suffix}"
        names.append(column_name(name) if slug_names else name)
        aggs.append(expr.alias(names[-1]))
    if len(set(names)) < len(names):
        raise ValueError(f"several values give the same column name: {sorted(n for n in set(names) if names.count(n) > 1)}")
    return df.groupBy(*group_by).agg(*aggs)


def unpivot(df: DataFrame, cast_to: str = "string", exclude: Iterable[str] = (), remove: Iterable[str] = (),
            field_name: str = "field_name", value_name: str = "value") -> DataFrame:
    """Columns to rows: one row per input row and value column.

    ``exclude`` columns are kept as identifiers and ``remove`` columns dropped
    (both case-insensitive).  Values are cast to ``cast_to`` first; NULLs stay.
    """
    ex = {c.lower() for c in exclude}
    rm = {c.lower() for c in remove}
    ids = [c for c in df.columns if c.lower() in ex]
    values = [c for c in df.columns if c.lower() not in ex and c.lower() not in rm]
    if not values:
        raise ValueError("unpivot has no value column")
    casted = df.select(*[F.col(f"`{c}`") for c in ids],
                       *[F.col(f"`{c}`").cast(cast_to).alias(c) for c in values])
    return casted.unpivot(ids, values, field_name, value_name)


# ---------------------------------------------------------------- windows

def deduplicate(df: DataFrame, partition_by: Sequence[str | Column], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep the first whole row of each key by ``order_by``; ties are arbitrary; NULL keys group.

    Planned as ``row_number() = 1``, which Spark turns into a window group limit
    applied on each task before the shuffle, so a hot key sends at most one row
    per task across the network.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    rn = "__dedup_rank"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


# ---------------------------------------------------------------- top-k values

def get_column_values(df: DataFrame, column: str, order_by: str = "count", max_records: int | None = None,
                      where: Column | str | None = None) -> DataFrame:
    """Distinct values of a column with their row counts (NULL is a value).

    Ordered most frequent first (``order_by="count"``) or by value
    (``order_by="value"``), ties by value; ``max_records`` keeps the first n.
    """
    src = df.where(where) if where is not None else df
    counts = src.groupBy(F.col(f"`{column}`").alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    if order_by == "count":
        ordered = counts.orderBy(F.desc("num_rows"), F.asc("value"))
    elif order_by == "value":
        ordered = counts.orderBy(F.asc("value"))
    else:
        raise ValueError("order_by must be 'count' or 'value'")
    return ordered.limit(max_records) if max_records is not None else ordered


# ---------------------------------------------------------------- unions

def union_relations(relations: Sequence[tuple[str, DataFrame]], column_override: dict[str, str] | None = None,
                    include: Iterable[str] = (), exclude: Iterable[str] = (),
                    source_column_name: str | None = "source_relation",
                    where: Column | str | None = None) -> DataFrame:
    """UNION ALL over the superset of columns, in first-seen order, filling gaps with NULL.

    Names match case-insensitively; a column takes its first-seen type unless
    ``column_override`` names another.  ``source_column_name`` (if not None) is
    a leading column holding each row's relation name.  ``where`` filters every input.
    """
    include, exclude = list(include), list(exclude)
    if include and exclude:
        raise ValueError("give include or exclude, not both")
    inc = {c.lower() for c in include}
    exc = {c.lower() for c in exclude}
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    order: list[str] = []
    types: dict[str, T.DataType | str] = {}
    for _, rel in relations:
        for field in rel.schema.fields:
            key = field.name.lower()
            if inc and key not in inc or key in exc:
                continue
            if key not in types:
                order.append(field.name)
                types[key] = override.get(key, field.dataType)
    if not order:
        raise ValueError("union_relations leaves no column")
    parts = []
    for name, rel in relations:
        src = rel.where(where) if where is not None else rel
        present = {f.name.lower(): f.name for f in src.schema.fields}
        cols = [F.lit(name).alias(source_column_name)] if source_column_name else []
        for out in order:
            data_type = types[out.lower()]
            if out.lower() in present:
                cols.append(F.col(f"`{present[out.lower()]}`").cast(data_type).alias(out))
            else:
                cols.append(F.lit(None).cast(data_type).alias(out))
        parts.append(src.select(*cols))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def like_to_regex(pattern: str) -> str:
    """Regular expression equal to a SQL LIKE pattern ('%' any run, '_' one character)."""
    out = []
    for ch in pattern:
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return "^" + "".join(out) + "$"


def relations_by_pattern(spark: SparkSession, schema_pattern: str, table_pattern: str,
                         exclude: str = "") -> list[tuple[str, DataFrame]]:
    """Catalogued tables and views whose database and name match case-insensitive LIKE patterns."""
    schema_re = re.compile(like_to_regex(schema_pattern), re.IGNORECASE)
    table_re = re.compile(like_to_regex(table_pattern), re.IGNORECASE)
    exclude_re = re.compile(like_to_regex(exclude), re.IGNORECASE) if exclude else None
    databases = [d.name for d in spark.catalog.listDatabases()] + ["global_temp"]
    found = []
    for db in sorted(set(databases)):
        if not schema_re.match(db):
            continue
        for t in spark.catalog.listTables(dbName=db):
            if t.isTemporary and db != "global_temp":
                continue
            if table_re.match(t.name) and not (exclude_re and exclude_re.match(t.name)):
                found.append((f"{db}.{t.name}", spark.table(f"`{db}`.`{t.name}`")))
    return sorted(found, key=lambda pair: pair[0])


def union_by_pattern(spark: SparkSession, schema_pattern: str, table_pattern: str, exclude: str = "",
                     source_column_name: str = "source_relation") -> DataFrame:
    """Union of every catalogued table matching the patterns, labelled with its full name."""
    relations = relations_by_pattern(spark, schema_pattern, table_pattern, exclude)
    if not relations:
        raise ValueError(f"no table matches {schema_pattern!r}.{table_pattern!r}")
    return union_relations(relations, source_column_name=source_column_name)


# ---------------------------------------------------------------- generated tables

def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """``generated_number`` from 1 to ``upper_bound`` inclusive."""
    if upper_bound <= 0:
        raise ValueError("generate_series needs an upper bound of at least 1")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


_DATEPARTS = ("day", "week", "month", "quarter", "year", "hour", "minute", "second")


def _truncate(value: datetime, datepart: str) -> datetime:
    if datepart == "day":
        return datetime(value.year, value.month, value.day)
    if datepart == "week":  # weeks start on Sunday
        d = datetime(value.year, value.month, value.day)
        return d.fromordinal(d.toordinal() - (d.isoweekday() % 7))
    if datepart == "month":
        return datetime(value.year, value.month, 1)
    if datepart == "quarter":
        return datetime(value.year, 3 * ((value.month - 1) // 3) + 1, 1)
    if datepart == "year":
        return datetime(value.year, 1, 1)
    if datepart == "hour":
        return value.replace(minute=0, second=0, microsecond=0)
    if datepart == "minute":
        return value.replace(second=0, microsecond=0)
    return value.replace(microsecond=0)


def _units_between(start: datetime, end: datetime, datepart: str) -> int:
    a, b = _truncate(start, datepart), _truncate(end, datepart)
    if datepart in ("month", "quarter", "year"):
        months = (b.year - a.year) * 12 + (b.month - a.month)
        return months // {"month": 1, "quarter": 3, "year": 12}[datepart]
    seconds = (b - a).total_seconds()
    return int(seconds // {"day": 86400, "week": 604800, "hour": 3600, "minute": 60, "second": 1}[datepart])


def date_spine(spark: SparkSession, datepart: str, start_date, end_date) -> DataFrame:
    """``date_<datepart>`` from start (included) to end (excluded), one row per unit.

    The number of rows counts calendar boundaries crossed between the two ends;
    rows are generated by ``spark.range`` and spread over the cluster.
    """
    if datepart not in _DATEPARTS:
        raise ValueError(f"unsupported datepart {datepart!r}")
    start = start_date if isinstance(start_date, datetime) else datetime.combine(start_date, datetime.min.time()) \
        if isinstance(start_date, date) else datetime.fromisoformat(str(start_date))
    end = end_date if isinstance(end_date, datetime) else datetime.combine(end_date, datetime.min.time()) \
        if isinstance(end_date, date) else datetime.fromisoformat(str(end_date))
    n = _units_between(start, end, datepart)
    if n <= 0:
        raise ValueError("date_spine needs an end after the start")
    base = F.lit(start).cast("timestamp_ntz")
    unit = {"week": "day", "quarter": "month"}.get(datepart, datepart)
    step = {"week": 7, "quarter": 3}.get(datepart, 1)
    value = F.timestamp_add(unit.upper(), F.col("id") * step, base)
    if datepart in ("day", "week", "month", "quarter", "year"):
        value = value.cast("date")
    return spark.range(n).select(value.alias(f"date_{datepart}"))
