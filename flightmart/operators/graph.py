"""Stationary importance (PageRank) of the nodes of a weighted directed graph.

The iteration uses the leaky form ``x <- d * P^T x + 1/N``, which needs no
global sum per step: with uniform teleport, and the mass of nodes without
outgoing edges spread uniformly, the PageRank vector is exactly ``x / sum(x)``
at the fixed point.  The normalised edge table is hash-partitioned by target
and cached once; each step broadcasts the current scores (one value per node,
bounded by the node count, checked before broadcasting) into a join with the
edges and sums per target inside the existing partitions, so a step shuffles
no edge.  Lineage is cut with reliable checkpoints in the session's
checkpoint folder after every block of steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.operators.joins import DEFAULT_BROADCAST_ROWS
from flightmart.session import checkpoint_dir


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str | None = "weight",
             damping: float = 0.85, tol: float = 1e-9, max_iter: int = 1000, check_every: int = 10,
             num_partitions: int | None = None) -> DataFrame:
    """Scores per node (``node``, ``score``) summing to 1.

    Nodes are all values seen as source or target.  Edge weights are summed per
    (src, dst) pair and normalised by each source's total.  Iteration stops when
    the largest relative change of a score over one step falls below ``tol``
    (the remaining error is then below about ``tol * d / (1 - d)``).
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    pairs = edges.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(F.sum(w).alias("w"))
    out_weight = pairs.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = (
        pairs.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .checkpoint()
        .repartition(parts, "dst")
        .cache()
    )
    nodes = links.select(F.col("src").alias("node")).union(links.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(None).cast("double"))
    teleport = 1.0 / n
    small = n <= DEFAULT_BROADCAST_ROWS

    def step(x: DataFrame | None) -> DataFrame:
        if x is None:
            contrib = links.select("dst", F.col("p") * F.lit(teleport))
        else:
            xs = x.select(F.col("node").alias("src"), "x")
            joined = links.join(F.broadcast(xs) if small else xs, "src", "left")
            contrib = joined.select("dst", F.col("p") * F.coalesce(F.col("x"), F.lit(teleport)))
        inflow = contrib.toDF("dst", "c").groupBy("dst").agg(F.sum("c").alias("inflow"))
        return inflow.select(F.col("dst").alias("node"), (F.lit(damping) * F.col("inflow") + F.lit(teleport)).alias("x"))

    x = None
    done = 0
    while done < max_iter:
        previous = x
        for _ in range(check_every):
            x = step(x)
        x = x.checkpoint()
        done += check_every
        if previous is not None:
            change = (
                x.join(previous.withColumnRenamed("x", "x_prev"), "node")
                .agg(F.max(F.abs(F.col("x") - F.col("x_prev")) / F.col("x")).alias("c")).first()["c"]
            )
            # ``change`` spans ``check_every`` steps; compare its per-step share.
            if change is None or change / check_every < tol:
                break
    else:
        raise RuntimeError(f"scores still change after {max_iter} steps")
    links.unpersist()
    # Nodes without incoming edges keep the teleport value.
    full = nodes.join(x, "node", "left").select("node", F.coalesce(F.col("x"), F.lit(teleport)).alias("x"))
    full = full.checkpoint()
    total = full.agg(F.sum("x").alias("t")).first()["t"]
    return full.select("node", (F.col("x") / F.lit(total)).alias("score"))
