"""Neighbouring rows in an ordered sequence, split so no single task holds a whole group.

A window partitioned by a key puts every row of that key in one task, and an
unpartitioned window puts the whole table in one task.  To stay balanced when
one key holds a large share of the rows, the rows are additionally split into
ordered buckets (for instance the month of a timestamp).  The window runs per
(key, bucket); the rows at a bucket's edge take their neighbour from a small
per-bucket table of first and last values, itself ordered by a window per key.

The bucket expression must never decrease along the sort order, so that every
row of an earlier bucket sorts before every row of a later one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbor(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], value: str,
                  out: str, direction: str = "next", bucket: Column | None = None) -> DataFrame:
    """Add column ``out``: ``value`` of the next (or previous) row in order within the partition.

    ``order_by`` are column names sorted ascending with NULLs first.  With
    ``bucket`` the work is split as described in the module documentation; the
    result is the same as one window over the whole partition (ties in the order
    are broken arbitrarily either way).  The last (first) row gets NULL.
    """
    if direction not in ("next", "previous"):
        raise ValueError("direction must be 'next' or 'previous'")
    parts = list(partition_by)
    shift = F.lead if direction == "next" else F.lag
    if bucket is None:
        w = Window.partitionBy(*parts).orderBy(*order_by)
        return df.withColumn(out, shift(F.col(value)).over(w))

    b, edge, far = "__seq_bucket", "__seq_edge", "__seq_far"
    rows = df.withColumn(b, bucket)
    w = Window.partitionBy(*parts, b).orderBy(*order_by)
    rows = rows.withColumn(out, shift(F.col(value)).over(w)).withColumn(edge, shift(F.lit(1)).over(w).isNull())

    order_key = F.struct(*[F.col(c) for c in order_by])
    # The first value of each bucket (for "next") or its last value (for "previous").
    pick = F.min_by(F.col(value), order_key) if direction == "next" else F.max_by(F.col(value), order_key)
    edges = rows.groupBy(*parts, b).agg(pick.alias("__seq_pick"))
    wb = Window.partitionBy(*parts).orderBy(b)
    keys = parts + [b]
    renamed = [f"__seq_key{i}" for i in range(len(keys))]
    edges = edges.select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)],
                         shift(F.col("__seq_pick")).over(wb).alias(far))

    cond = None
    for k, r in zip(keys, renamed):
        c = rows[k].eqNullSafe(edges[r])
        cond = c if cond is None else cond & c
    joined = rows.join(edges, cond, "left")
    keep = [rows[c] for c in rows.columns if c not in (out, edge, b)]
    filled = F.when(rows[edge], edges[far]).otherwise(rows[out]).alias(out)
    return joined.select(*keep, filled)
