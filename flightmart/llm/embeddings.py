"""Near-duplicate embeddings: exact cosine links found through int8 tile products.

Vectors of one label are dealt into tiles, and every pair of tiles is one task's work.  Unit vectors are quantised
to int8 with one scale each; the length of what quantisation lost bounds how far a product of two quantised
vectors can be from the true cosine.  Only pairs whose bound leaves the answer open are computed in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.common import components, stored, table

TILE = 2048
#: Open pairs computed at a time, which bounds a task's memory.
CHUNK = 65_536


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 values, scales, lengths of the quantised vectors and lengths of the remainders."""
    scale = np.abs(unit).max(axis=1) / 127
    q = np.rint(unit / scale[:, None]).astype(np.int8)
    back = q * scale[:, None]
    return q, scale, np.linalg.norm(back, axis=1), np.linalg.norm(unit - back, axis=1) + 1e-12


def linked_pairs(x: np.ndarray, y: np.ndarray, threshold: float):
    """Yield index arrays (i, j) of the rows of x and y whose cosine is at least ``threshold``."""
    ux, uy = x / np.linalg.norm(x, axis=1)[:, None], y / np.linalg.norm(y, axis=1)[:, None]
    qx, sx, lx, rx = quantise(ux)
    qy, sy, ly, ry = quantise(uy)
    fy = qy.astype(np.float32).T
    for at in range(0, len(x), 256):
        part = slice(at, at + 256)
        # Sums of int8 products stay below 2 ** 24 for up to 1,040 dimensions and are then exact in single precision.
        product = (qx[part].astype(np.float32) @ fy).astype(np.float64) * sx[part, None] * sy
        bound = lx[part, None] * ry + rx[part, None] * (ly + ry) + 1e-9 + (x.shape[1] > 1040) * 1e-3
        sure = product - bound >= threshold
        yield tuple(a + d for a, d in zip(np.nonzero(sure), (at, 0)))
        i, j = np.nonzero((product + bound >= threshold) & ~sure)
        for k in range(0, len(i), CHUNK):
            a, b = i[k:k + CHUNK] + at, j[k:k + CHUNK]
            exact = np.einsum("nd,nd->n", x[a], y[b]) / (np.linalg.norm(x[a], axis=1) * np.linalg.norm(y[b], axis=1))
            yield a[exact >= threshold], b[exact >= threshold]


def compare_tiles(pair: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """For one or two tiles: links of each vector across them, and for its group of linked vectors the smallest member."""
    first = pair[pair.tile == pair.low]
    second = pair[pair.tile == pair.high]
    if not len(first) or not len(second):
        return pd.DataFrame({"node": [], "links": [], "other": []}).astype("int64")
    same = pair.low.iloc[0] == pair.high.iloc[0]
    x, y = (np.stack(t.vector.to_numpy()).astype(np.float64) for t in (first, second))
    nodes = np.concatenate([first.node, second.node])
    wx, wy, shift = first.copies.to_numpy(), second.copies.to_numpy(), 0 if same else len(first)
    links, found = np.zeros(len(nodes), np.int64), []
    for i, j in linked_pairs(x, y, threshold):
        if same:
            i, j = i[i != j], j[i != j]
        np.add.at(links, i, wy[j])
        if not same:
            np.add.at(links, j + shift, wx[i])
        found.append((i.astype(np.int32), (j + shift).astype(np.int32)))
    i, j = (np.concatenate(side) for side in zip(*found))
    least = nodes.copy()
    while len(i):
        was = least.copy()
        np.minimum.at(least, i, was[j])
        np.minimum.at(least, j, was[i])
        if (was == least).all():
            break
    out = pd.DataFrame({"node": nodes, "links": links, "other": least})
    return out[out.links > 0]


def embedding_links(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Rows (id, n_links, component_id, kept): one per row of ``vectors``.

    Vectors link when their labels are equal and not null, their lengths are equal and their cosine is at least
    ``threshold``.  Null or zero vectors, and those with null or non-finite members, link with nothing.  Equal
    vectors are compared once and counted as often as they occur, so thousands of copies make no pairs.
    Rows repeated as a whole count once as a link and are returned as often as given; other columns are
    ignored; an empty table gives no rows.
    """
    v = F.col("vector")
    sound = F.col("label").isNotNull() & F.col("id").isNotNull() & F.coalesce(
        F.forall(v, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf"))) & F.exists(v, lambda e: e != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.withColumn("label", F.when(sound, F.col("label")))
    groups = stored(rows.filter("label is not null").distinct().groupBy("label", "vector").agg(
        F.min("id").alias("node"), F.count("*").alias("copies")), "vectors")
    tiles = groups.groupBy("label", F.size("vector").alias("width")).agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    dealt = groups.withColumn("width", F.size("vector")).join(tiles, ["label", "width"]).withColumn("tile", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
    pairs = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "label", "width", F.least("tile", "with").alias("low"), F.greatest("tile", "with").alias("high"), "tile", "node", "copies", "vector")
    found = stored(pairs.groupBy("label", "width", "low", "high").applyInPandas(
        lambda pair: compare_tiles(pair, threshold), "node long, links long, other long"), "links")
    degrees = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    by_group = groups.join(degrees, "node", "left").join(joined, "node", "left").select(
        "label", "vector", F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.coalesce("component", "node")).toDF("label", "vector", "n", "c")
    return rows.join(by_group, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("c", "id").alias("component_id")).withColumn(
        "kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and keeper of every embedding, by cosine of at least 0.93 within a label."""
    return embedding_links(table(spark, tables_dir, "embeddings"))
