"""Shared helpers: stored intermediate tables, distributed numbering and connected components.

Intermediate tables go to the session's reliable checkpoint folder, which driver
and executors share, so that a lost executor costs a re-read and no recomputation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.session import new_folder, stored

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Characters, or ids, that a task works on at a time; a longer text goes alone.
SLICE = 8_000_000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def numbered(df: DataFrame, key: str, order: list[str | Column], size: str) -> DataFrame:
    """Add ``rank`` and ``before`` to each row: how many rows, and how much ``size``, precede it within its key.

    ``key`` is an integer column without nulls that takes few values (thousands);
    ``order`` settles the sequence within a key.  Rows are spread by range over key
    and order together, so a key that holds most rows still spans many tasks; only one
    row of totals for each key and task is gathered and broadcast.
    """
    spread = df.repartitionByRange(key, *order).sortWithinPartitions(key, *order).withColumn("part", F.spark_partition_id())
    schema = spread.select("*", F.lit(0).cast("long").alias("rank"), F.lit(0).cast("long").alias("before")).schema

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, rows, total = None, 0, 0
        for batch in batches:
            if not len(batch):
                continue
            groups = batch.groupby(key, sort=False)
            rank, before = groups.cumcount(), groups[size].cumsum() - batch[size]
            carried = batch[key] == last
            batch["rank"], batch["before"] = rank + carried * rows, before + carried * total
            last = batch[key].iloc[-1]
            rows, total = batch["rank"].iloc[-1] + 1, batch["before"].iloc[-1] + batch[size].iloc[-1]
            yield batch

    local = stored(spread.mapInPandas(run, schema), "numbered")
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = local.groupBy(key, "part").agg(F.count("*").alias("n"), F.sum(size).alias("s")).select(
        key, "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n"), F.coalesce(F.sum("s").over(earlier), F.lit(0)).alias("s"))
    return local.join(F.broadcast(offsets), [key, "part"]).withColumns(
        {"rank": F.col("rank") + F.col("n"), "before": F.col("before") + F.col("s")}).drop("part", "n", "s")


def slices(sizes: np.ndarray, most: int = SLICE) -> Iterator[tuple[int, int]]:
    """First row and number of rows of consecutive runs that hold about ``most`` in total."""
    borders = np.flatnonzero(np.diff(np.cumsum(sizes) // most, prepend=-1))
    yield from zip(borders.tolist(), np.diff(borders, append=len(sizes)).tolist())


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for each node of the links (a, b): component is the smallest node reachable from it.

    Alternates two steps that re-hang links onto the smallest neighbour, first for
    larger and then for smaller neighbours, until the graph is a set of stars.  The number
    of rounds grows with the logarithm of the longest chain.  Minima are combined
    before each shuffle, and every round is stored in the shared folder.
    """
    def star(edges: DataFrame, both: bool) -> DataFrame:
        ends = edges.select("a", "b")
        if both:
            ends = ends.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ends.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        hung = ends.join(least, "a")
        if both:
            moved = hung.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            moved = hung.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        return moved.filter("a != b").distinct()

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    now = state(edges)
    while now[0]:
        edges = stored(star(star(edges, True), False), "links")
        was, now = now, state(edges)
        if was == now:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Coefficients, the intercept last, of a ridge-regularised logistic regression by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.append(np.full(x.shape[1] - 1, ridge), 1e-3)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (p - y) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w
