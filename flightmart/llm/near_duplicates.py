"""Near-duplicate texts: candidates from an LSH forest over MinHash signatures, confirmed on full shingle sets.

A text's distinct word shingles get a MinHash signature.  The forest is a number of sort orders, each by its own
run of signature values.  In each order a text's candidates are its neighbours with the longest common prefix: in thin
regions those that share a short prefix, in dense ones those that share a long one, so the depth adapts to the
region and no region's pairs are ever enumerated.  A few bytes of signature per row drop most
false candidates at once; the others are compared on their whole sets.  Equal sets are one node, whatever their number.

A text in a dense region, such as a template among thousands of filled-in copies, has more partners than neighbours.  Groups of candidates that hold
more texts than the neighbours of one, and are not linked throughout, are therefore finished exactly: every text outside the group's largest component is compared
with all others of the group, tile by tile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.common import components, stored, table
from flightmart.operators.joins import checked_broadcast

ORDERS = 16
#: Signature values that an order sorts by; neighbours must share the first SHARED of them.
DEPTH, SHARED = 6, 3
#: Neighbours on each side in an order.
REACH = 5
#: Signature values, one byte each, that travel with a row, and how many of them must agree: for a similarity of 0.8 fewer do in one of 10,000 pairs.
GLIMPSE, AGREE = 48, 27
#: Texts, and bytes of their sets, in a tile; and distinct shingles compared at a time.
TILE, TILE_BYTES, COLUMNS = 1024, 16_000_000, 4096
#: Bytes of text hashed at a time.
BLOCK = 1 << 20

_draw = np.random.default_rng(20_011)
_LETTER = _draw.integers(0, 2**64, 256, np.uint64)
_LETTER[65:91] = _LETTER[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_FACTOR, _SHIFT = _draw.integers(0, 2**32, (2, ORDERS * DEPTH, 1), np.uint32)
_FACTOR |= np.uint32(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS, _INVERSE = (np.cumprod(np.append(np.uint64(1), np.full(BLOCK, base, np.uint64)), dtype=np.uint64) for base in (_BASE, pow(_BASE, -1, 2**64)))


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, from sums of letter values times powers of one base; long texts go block by block."""
    found, part, length = [np.zeros(0, np.uint64)], 0, 0  # The sum and length so far of a word that a block's end cuts.
    for at in range(0, len(text), BLOCK):
        data = np.frombuffer(text, np.uint8, min(BLOCK, len(text) - at), at)
        gap = np.concatenate([[True], _SPACE[data], [True]])
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        start, end = edges[::2], edges[1::2]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_LETTER[data] * _POWERS[:len(data)])])
        words = (sums[end] - sums[start]) * _INVERSE[start]
        goes_on = length > 0 and not gap[1]
        if goes_on:
            words[0] = (part + int(words[0]) * pow(_BASE, length, 2**64)) % 2**64
        elif length:
            found.append(np.array([part], np.uint64))
        if gap[-2]:
            length = 0
        else:
            part, length = int(words[-1]), int(end[-1] - start[-1]) + (length if goes_on and len(words) == 1 else 0)
            words = words[:-1]
        found.append(words)
    if length:
        found.append(np.array([part], np.uint64))
    return mixed(np.concatenate(found))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words; fewer words are one run, none give none."""
    words = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    if not len(words):
        return words
    runs = np.zeros(max(1, len(words) - width + 1), np.uint64)
    for k in range(min(width, len(words))):
        runs = runs * np.uint64(_BASE) + words[k:k + len(runs)]
    return np.unique(mixed(runs))


def signature(hashes: np.ndarray) -> np.ndarray:
    """Smallest value of each of ORDERS * DEPTH hash functions over a set."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTOR), 2**32 - 1, np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(least, (short[at:at + 4096] * _FACTOR + _SHIFT).min(axis=1), out=least)
    return least


def neighbours(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of close rows of a sorted order that share enough signature values.  A pair cut by a partition's edge is left to the other orders."""
    carried = None
    for batch in batches:
        rows = batch if carried is None else pd.concat([carried, batch], ignore_index=True)
        new = 0 if carried is None else len(carried)
        if len(rows) > 1:
            start = rows.key.str[:4 * SHARED].to_numpy()
            order, node = rows.order.to_numpy(), rows.node.to_numpy()
            glimpse = np.frombuffer(b"".join(rows.glimpse), np.uint8).reshape(-1, GLIMPSE)
            for d in range(1, min(REACH, len(rows) - 1) + 1):
                i = np.flatnonzero((order[:-d] == order[d:]) & (start[:-d] == start[d:]))
                i = i[i + d >= new]
                i = i[(glimpse[i] == glimpse[i + d]).sum(axis=1) >= AGREE]
                yield pd.DataFrame({"a": np.minimum(node[i], node[i + d]), "b": np.maximum(node[i], node[i + d])})
        carried = rows.iloc[-REACH:]


def shared_members(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each set of ``x`` with each of ``y``, by products of their incidence matrices."""
    common = np.intersect1d(np.concatenate(x), np.concatenate(y))
    sizes = np.zeros((len(x), len(y)), np.int64)

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        members, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [*map(len, sets)])
        at = np.minimum(np.searchsorted(common, members), len(common) - 1)
        found = common[at] == members
        return row[found], at[found]

    if len(common):
        (x_row, x_at), (y_row, y_at) = places(x), places(y)
        for start in range(0, len(common), COLUMNS):
            left, right = np.zeros((len(x), COLUMNS), np.float32), np.zeros((len(y), COLUMNS), np.float32)
            for matrix, row, at in ((left, x_row, x_at), (right, y_row, y_at)):
                here = (at >= start) & (at < start + COLUMNS)
                matrix[row[here], at[here] - start] = 1
            sizes += (left @ right.T).astype(np.int64)
    return sizes


def linked_in_tile(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links of the open texts of a tile with all others in it, each text hung on the smallest one that links lead to."""
    x, y = rows[rows.is_open], rows[~rows.is_open]
    if not len(x) or not len(y):
        return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
    sets = [[np.frombuffer(m, np.uint64) for m in side.members] for side in (x, y)]
    both = shared_members(*sets)
    union = np.array([*map(len, sets[0])])[:, None] + np.array([*map(len, sets[1])]) - both
    links = 100 * both >= percent * union
    least, other, far = x.node.to_numpy().copy(), y.node.to_numpy().copy(), np.iinfo(np.int64).max
    before = -1
    while before != (before := int(least.sum()) + int(other.sum())):  # Both only ever fall.
        least = np.minimum(least, np.where(links, other, far).min(axis=1))
        other = np.minimum(other, np.where(links, least[:, None], far).min(axis=0))
    found = pd.DataFrame({"a": np.concatenate([x.node, y.node]), "b": np.concatenate([least, other])})
    return found[found.a != found.b]


def links_within_dense_groups(pairs: DataFrame, joined: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the components of dense groups of candidates.

    ``pairs`` has the candidates, ``joined`` the components that confirmed ones form and ``members`` the sets.  A group's tiles go to many tasks, and none holds more than
    two tiles of sets.
    """
    rows = components(pairs).withColumnRenamed("component", "dense").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = rows.groupBy("dense", "component").agg(F.count("*").alias("n"))
    groups = parts.groupBy("dense").agg(F.sum("n").alias("n"), F.count("*").alias("parts"), F.max_by("component", F.struct("n", "component")).alias("largest"))
    wanted = stored(rows.join(groups.where((F.col("parts") > 1) & (F.col("n") > REACH + 1)).select("dense", "largest"), "dense").withColumn(
        "is_open", F.col("component") != F.col("largest")).select("node", "dense", "is_open").join(members, "node"), "dense")
    count = lambda open_only: F.ceil(F.greatest(*(F.sum(F.when(F.col("is_open") | F.lit(not open_only), size)) / most for size, most in ((F.lit(1), TILE), (F.length("members"), TILE_BYTES))))).cast("int")
    tiles = wanted.groupBy("dense").agg(count(False).alias("all_tiles"), count(True).alias("open_tiles"))
    # An open text meets every tile of its group; every text, the open ones too, meets the tiles of open texts.
    placed = wanted.join(tiles, "dense")
    own = lambda tiles: F.pmod(F.xxhash64("node"), F.col(tiles)).cast("int")
    each = lambda tiles: F.explode(F.sequence(F.lit(0), F.col(tiles) - 1))
    left = placed.where("is_open").select("dense", own("open_tiles").alias("i"), each("all_tiles").alias("j"), "node", "is_open", "members")
    right = placed.select("dense", each("open_tiles").alias("i"), own("all_tiles").alias("j"), "node", F.lit(False).alias("is_open"), "members")
    # Dealt by tile: Spark would otherwise leave all tiles of a group in the task that holds the group.
    return left.unionByName(right).repartition("dense", "i", "j").groupBy("dense", "i", "j").applyInPandas(lambda rows: linked_in_tile(rows, percent), "a long, b long")


def similar_groups(documents: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, n_shingles, component_id, kept), one per row of ``documents``.

    Texts link when their sets of ``width``-word shingles overlap by at least ``percent`` hundredths of their union; a component is
    what links connect, named by its smallest id, whose row is kept.  Words are lower-cased for A-Z.  Null texts and texts without
    words have no shingles and link with nothing, nor do rows without an id.  Repeated rows get equal results;
    other columns are ignored; an empty table gives no rows.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def sketch(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch.id, batch.text):
                found = shingles(text, width)
                known = len(found) > 0
                rows.append((key, len(found), xxhash.xxh3_128_digest(found.tobytes()) if known else None, signature(found).tobytes() if known else None))
            yield pd.DataFrame(rows, columns=["id", "n_shingles", "set_id", "signature"]).astype({"id": "Int64"})

    def order_rows(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                values = np.frombuffer(b"".join(batch.signature), np.uint32).reshape(-1, ORDERS, DEPTH)
                glimpse = [g.tobytes() for g in values.reshape(len(batch), -1)[:, ::2][:, :GLIMPSE].astype(np.uint8)]
                for order in range(ORDERS):
                    yield pd.DataFrame({"order": order, "key": [k.tobytes() for k in values[:, order].astype(">u4")], "node": batch.node.to_numpy(), "glimpse": glimpse})

    def full_sets(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(text, width).tobytes() for text in batch.text]
            yield pd.DataFrame({"node": batch.id, "set_id": [xxhash.xxh3_128_digest(f) for f in found], "members": found})

    def confirm(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, y = ([np.frombuffer(m, np.uint64) for m in batch[side]] for side in ("x", "y"))
            both = np.array([len(np.intersect1d(p, q, assume_unique=True)) for p, q in zip(x, y)], np.int64)
            union = np.array([len(p) + len(q) for p, q in zip(x, y)], np.int64) - both
            yield batch.loc[100 * both >= percent * union, ["a", "b"]]

    sketches = stored(texts.mapInPandas(sketch, "id long, n_shingles long, set_id binary, signature binary"), "sketches")
    sets = stored(sketches.filter("set_id is not null and id is not null").groupBy("set_id").agg(F.min("id").alias("node"), F.first("signature").alias("signature")), "sets")
    forest = sets.select("node", "signature").mapInPandas(order_rows, "order int, key binary, node long, glimpse binary").repartitionByRange(
        "order", "key", "node").sortWithinPartitions("order", "key", "node")
    pairs = stored(forest.mapInPandas(neighbours, "a long, b long").filter("a < b").distinct(), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    members = texts.join(checked_broadcast(wanted), texts.id == wanted.node, "left_semi").mapInPandas(full_sets, "node long, set_id binary, members binary")
    members = stored(members.join(sets.select("node", "set_id"), ["node", "set_id"]).dropDuplicates(["node"]).select("node", "members"), "members")
    compared = pairs.join(members.toDF("a", "x"), "a").join(members.toDF("b", "y"), "b").select("a", "b", "x", "y")
    joined = components(compared.mapInPandas(confirm, "a long, b long"))
    more = links_within_dense_groups(pairs, joined, members, percent)
    joined = components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    groups = sets.join(joined, "node", "left").select("set_id", F.coalesce("component", "node").alias("component"))
    return sketches.select("id", "n_shingles", "set_id").join(groups, "set_id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False)))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by two-word shingles and a similarity of 0.8."""
    return similar_groups(table(spark, tables_dir, "documents"), width=2)
