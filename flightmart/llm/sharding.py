"""Split a corpus into shards of near equal bytes without parting copies of a text.

Groups of equal texts are the units.  They are sorted by size and each enters the shard
with the tightest remaining room that still holds it, found in a balanced tree.  The
driver only ever sees a bounded number of units: groups above a small share of a shard
singly (there can be no more of them than shares), all others as hashed bundles.
A group larger than a whole shard cannot stay together and is split evenly.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.common import numbered, table

#: A group larger than this part of a shard is placed singly; smaller ones travel in bundles of about this size.
SHARES_PER_SHARD = 400


class RoomTree:
    """Bins ordered by remaining room in a treap: a tree that random priorities keep balanced."""

    def __init__(self) -> None:
        self._root, self._random = None, random.Random(0)

    def _split(self, node, key):
        if node is None:
            return None, None
        if node[0] < key:
            low, high = self._split(node[3], key)
            return (node[0], node[1], node[2], low), high
        low, high = self._split(node[2], key)
        return low, (node[0], node[1], high, node[3])

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            return low[0], low[1], low[2], self._merge(low[3], high)
        return high[0], high[1], self._merge(low, high[2]), high[3]

    def add(self, room: int, bin_id: int) -> None:
        low, high = self._split(self._root, (room, bin_id))
        self._root = self._merge(self._merge(low, ((room, bin_id), self._random.random(), None, None)), high)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, bin) of the tightest bin with room for ``size``, or None."""
        low, high = self._split(self._root, (size, -1))
        if high is None:
            return None
        least = high
        while least[2] is not None:
            least = least[2]
        _, rest = self._split(high, (least[0][0], least[0][1] + 1))
        self._root = self._merge(low, rest)
        return least[0]

    def take_roomiest(self) -> tuple[int, int]:
        most = self._root
        while most[3] is not None:
            most = most[3]
        self._root, _ = self._split(self._root, most[0])
        return most[0]


def best_fit_decreasing(sizes: list[int], capacity: int, bins: int | None = None) -> list[int]:
    """Bin of each size.  Without ``bins`` new bins open as needed, so few bins are used; with ``bins``
    their number is fixed, and a size that fits nowhere enters the bin with the most room."""
    tree, opened, placed = RoomTree(), bins or 0, [0] * len(sizes)
    for b in range(opened):
        tree.add(capacity, b)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tree.take(sizes[i])
        if found is None:
            found = tree.take_roomiest() if bins else (capacity, opened)
            opened += not bins
        placed[i] = found[1]
        tree.add(found[0] - sizes[i], found[1])
    return placed


def shard_documents(documents: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, size, text_crc32, shard, slot): every input row once, in shards of near equal bytes.

    size is the text's UTF-8 length plus 8, a null text counting as empty.  slot numbers a
    shard's rows from 0 without gaps, by id.  Repeated rows are rows of their own in the same group;
    null ids come first; other columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.col(id_col).alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"),
                            F.crc32(text.cast("binary")).alias("crc"), F.xxhash64(text).alias("group"))
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    capacity = max(1, -(-total // shards))
    single = F.col("bytes") * SHARES_PER_SHARD > capacity
    # At most shards * SHARES_PER_SHARD groups can be that large.
    parts = groups.filter(single).select("group", F.ceil(F.col("bytes") / capacity).cast("int").alias("parts"))
    bundles = shards * SHARES_PER_SHARD
    units = rows.join(F.broadcast(parts), "group", "left").select(
        "id", "size", "crc",
        F.when(F.col("parts").isNull(), F.pmod("group", F.lit(bundles))).otherwise(F.col("group")).alias("unit"),
        F.when(F.col("parts").isNull(), F.lit(-1)).otherwise(F.pmod(F.xxhash64("id", F.lit(7)), "parts")).cast("int").alias("piece"))
    sizes = units.groupBy("unit", "piece").agg(F.sum("size").alias("bytes")).orderBy("unit", "piece").collect()
    placed = best_fit_decreasing([r.bytes for r in sizes], capacity, shards)
    plan = documents.sparkSession.createDataFrame(
        [(r.unit, r.piece, b) for r, b in zip(sizes, placed)], "unit long, piece int, shard int")
    rows = units.join(F.broadcast(plan), ["unit", "piece"]).select("id", "size", "crc", "shard")
    return numbered(rows, "shard", ["id", "crc"], "size").select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", F.col("rank").alias("slot"))


def shard_corpus(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """All documents in 24 shards of near equal bytes, copies of a text together."""
    placed = shard_documents(table(spark, tables_dir, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
