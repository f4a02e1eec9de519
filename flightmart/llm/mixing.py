"""Mix sources to target weights by Sainte-Laguë apportionment.

The mix is cut into equal blocks of words.  Each block in turn goes to the source with the highest
quotient target / (2 * blocks so far + 1), so every output shard, a run of consecutive blocks, has an integer
quota per source close to the targets.  A block is a small part of the smallest target, so that a source of any size
wins blocks of its own.  Within a source documents stand in a seeded order, and the
source's blocks are taken along that order, starting again at its end when the source is repeated.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.common import WORD, numbered, stored, table

#: Blocks that the smallest target holds; it is met to about half a block, larger ones more closely still.
FINENESS = 1_000


def capped_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; no target exceeds ``most`` times its size, the excess is shared again by weight."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(total)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def apportion(targets: list[float], blocks: int) -> list[int]:
    """How many of the first ``blocks`` blocks each source wins by highest quotients; of equal quotients the first source's counts more.

    A source has won all blocks whose quotient is above a level when it holds (target / level + 1) / 2 of them, rounded down.  A level that
    gives out no more than there are thus settles all blocks but about two for each source, which are dealt one by one.
    """
    total = sum(targets)
    if not total:
        return [0] * len(targets)
    inverse = max(0.0, 2 * blocks - len(targets)) / total
    # One less than the level gives, so that rounding never deals a block too many.
    won = [max(0, int((t * inverse + 1) / 2) - 1) for t in targets]
    heap = [(-t / (2 * n + 1), i) for i, (t, n) in enumerate(zip(targets, won)) if t > 0]
    heapq.heapify(heap)
    for _ in range(blocks - sum(won)):
        i = heap[0][1]
        won[i] += 1
        heapq.heapreplace(heap, (-targets[i] / (2 * won[i] + 1), i))
    return won


def word_quotas(targets: list[float], limits: list[int], shards: int) -> list[list[int]]:
    """Words of each source up to each shard's end: the blocks it has won by then, the last one cut where the source's limit ends.

    A source whose target is too small to win any block gets one in the last shard.
    """
    words = max(1, int(min((t for t in targets if t > 0), default=0) / FINENESS))
    blocks = round(sum(targets) / words)
    ends = [apportion(targets, blocks * (shard + 1) // shards) for shard in range(shards)]
    ends[-1] = [max(won, int(target > 0)) for won, target in zip(ends[-1], targets)]
    return [[min(won * words, limit) for won in source] for source, limit in zip(zip(*ends), limits)]


def mix_sources(documents: DataFrame, weights: list[float], most: float = 3.0, shards: int = 8, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Rows (id, source, size, source_size, target, taken, quotas, passes, rest, draw, start) for every document.

    Sources sorted by code point, null last, get ``weights`` in turn.  size counts words (null text: 0).  taken is how
    many words the mix takes, repeats counted, at most ``most`` times the size: ``passes`` times the whole source and
    then its first ``rest`` words in the seeded order of ``draw``, in which ``start`` words precede the document.
    quotas holds the source's words in the mix up to each shard's end.  Repeated rows are documents of their own; an
    empty table gives no rows.  One row per source reaches the driver.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    rows = stored(documents.select(F.col(id_col).alias("id"), size.alias("size"), F.col(source_col).alias("source"),
                                   draw(seed, id_col, text_col).alias("draw")), "sizes")
    found = sorted(rows.groupBy("source").agg(F.sum("size").alias("size")).collect(), key=lambda r: (r.source is None, r.source or ""))
    sizes = [r["size"] for r in found]
    total = sum(sizes)
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(found))], total, most)
    ends = word_quotas(targets, [int(most * n) for n in sizes], shards)
    plan = documents.sparkSession.createDataFrame(
        [(i, r.source, sizes[i], targets[i], ends[i], ends[i][-1] // max(1, sizes[i]), ends[i][-1] % max(1, sizes[i])) for i, r in enumerate(found)],
        "number int, source string, source_size long, target double, quotas array<long>, passes long, rest long")
    known = F.broadcast(plan.select("number", F.col("source").alias("name")))
    rows = rows.join(known, F.col("source").eqNullSafe(F.col("name"))).select("number", "id", "size", "draw")
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("before")))
    return numbered(rows, "number", ["draw", "id"], "size").join(F.broadcast(plan), "number").select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        (F.col("passes") * F.col("size") + part).alias("taken"), "quotas", "passes", "rest", "draw", F.col("before").alias("start"))


def draw(seed: int, id_col: str, text_col: str) -> Column:
    """Seeded place of a document in its source's order."""
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))


def mixed_documents(documents: DataFrame, weights: list[float], most: float = 3.0, seed: int = 0) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it, with the columns of ``documents``.

    The last document that a source's quota reaches is cut after the words taken of it.  Texts are never
    shuffled: one cut per source decides where its seeded order ends.
    """
    mix = mix_sources(documents, weights, most, seed=seed)
    left = F.col("rest") - F.col("start")
    cuts = mix.filter((left > 0) & (left <= F.col("size")) | (F.col("rest") == 0)).groupBy("source").agg(
        F.first("passes").alias("cut_passes"), F.max(F.when(left > 0, F.struct("draw", left.alias("words")))).alias("cut"))
    rows = documents.withColumn("cut_draw", draw(seed, "doc_id", "text")).join(
        F.broadcast(cuts.withColumnRenamed("source", "cut_source")), F.col("source").eqNullSafe(F.col("cut_source")))
    words = F.split(F.col("text"), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    indent = F.col("text").rlike(r"\A[\x20\x09-\x0D]").cast("int")  # White space before the first word is a part of its own.
    head = F.array_join(F.slice(words, F.lit(1), F.col("cut.words").cast("int") + indent), "")
    last = F.when(F.col("cut_draw") < F.col("cut.draw"), F.array(F.col("text"))).when(
        F.col("cut_draw") == F.col("cut.draw"), F.array(head)).otherwise(F.array().cast("array<string>"))
    texts = F.concat(F.array_repeat(F.col("text"), F.col("cut_passes").cast("int")), F.coalesce(last, F.array().cast("array<string>")))
    return rows.withColumn("text", F.explode(texts)).withColumn("n_chars", F.char_length("text").cast("long")).select(*documents.columns)


def mix_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed with source weights 1, 2, 3 in turn, no source taken more than three times."""
    return mix_sources(table(spark, tables_dir, "documents"), [1, 2, 3]).select("doc_id", "size", "source_size", "target", "taken")
