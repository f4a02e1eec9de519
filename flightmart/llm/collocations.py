"""Find each language's strongest phrases by best-first growth.

A phrase of several words scores high when its parts seldom stand apart.  Its score is at most what the counts of its first word and of the
phrase without its last word allow, so a phrase's count bounds everything that grows from it.  Phrases therefore grow in the order of these
bounds, one pass over the corpus for a whole frontier of them, until no bound reaches the last score that is kept in any language.

Counts come from all documents.  Each task counts the phrases of a few million characters before they are shuffled.  What tasks are sent has a fixed size:
a sieve of bits that lets every frequent phrase pass, and some rare ones, and the hashes of one frontier.  Neither can alter a
count, as every occurrence of a phrase is treated alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.llm.common import slices, stored, table

LONGEST = 4
#: A score is this many times a phrase's count, over the sum of its two parts' counts.
SCALE = 2_000_000
#: Per cent of a phrase's occurrences within one longer phrase that make it a mere part of it.
ABSORBED = 80
#: Characters whose phrases a task counts at a time.
COUNTED = 2_000_000
#: Phrases that grow in one pass, all languages together.
FRONTIER = 1_000_000
#: Bits of a sieve, and of the parts that it is gathered in.
BITS, PART = 1 << 26, 1 << 20
BREAKS = ".,;:!?\v\f\r"
KEY = ["lang", "phrase"]

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def chained(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases that go on with the given words."""
    x = (hashes ^ (hashes >> np.uint64(29))) * _FACTOR + words
    return x ^ (x >> np.uint64(32))


def hashed(texts: Iterable[str]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(t) for t in texts], np.uint64)


def phrase_hashes(lang: pd.Series, phrase: pd.Series) -> np.ndarray:
    """A hash of each phrase in its language, as tasks compute it from their words."""
    found = hashed(lang)
    words = phrase.str.split(" ")
    size = words.str.len().to_numpy()
    for k in range(size.max(initial=0)):
        rows = np.flatnonzero(size > k)
        found[rows] = chained(found[rows], hashed(words.iloc[rows].str[k]))
    return found


def sieve(phrases: DataFrame) -> np.ndarray:
    """Bits, eight in a byte, of which those at the hashes of ``phrases`` are set."""
    def places(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.unique(phrase_hashes(batch.lang, batch.phrase) % np.uint64(BITS)).astype(np.int64)
            yield pd.DataFrame({"part": bits // PART, "bit": bits % PART})

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(PART, bool)
        bits[rows.bit] = True
        return pd.DataFrame({"part": rows.part.iloc[:1], "bits": [np.packbits(bits).tobytes()]})

    found = phrases.select(KEY).mapInPandas(places, "part long, bit long").distinct().groupBy("part").applyInPandas(packed, "part long, bits binary")
    bits = np.zeros((BITS // PART, PART // 8), np.uint8)
    for row in found.toLocalIterator():
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = (hashes % np.uint64(BITS)).astype(np.int64)
    return (bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 > 0


def among(ordered: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes occur in a sorted array that holds some."""
    return ordered[np.minimum(np.searchsorted(ordered, hashes), len(ordered) - 1)] == hashes


def coded_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The words of all texts as places in a dictionary, with -1 where a piece or a text ends."""
    texts = pc.binary_join_element_wise(pc.ascii_lower(texts), pa.scalar("\n", texts.type), pa.scalar("", texts.type))
    for mark in BREAKS:
        texts = pc.replace_substring(texts, mark, "\n")
    texts = pc.replace_substring(pc.replace_substring(texts, "\t", " "), "\n", " \n ")
    words = pc.split_pattern(texts, " ").flatten().dictionary_encode()
    codes, known = words.indices.to_numpy(), words.dictionary
    for text, code in (("\n", -1), ("", -2)):
        place = pc.index(known, pa.scalar(text, known.type)).as_py()
        codes = np.where(codes == place, code, codes) if place >= 0 else codes
    return codes[codes != -2], known


def phrase_counts(documents: DataFrame, sizes: dict[int, np.ndarray | None], frequent: np.ndarray | None = None) -> DataFrame:
    """Rows (lang, phrase, f): how often phrases of the given ``sizes`` stand in the texts of ``documents`` (lang, text).

    A size's value limits it to phrases that contain, at their start or end, one of these hashed phrases of a word less.
    ``frequent`` is a sieve of single words for phrases of two words, and of pairs for longer ones, through which all parts must pass.  For single
    words, the row of the empty phrase counts all words.
    """
    shared = {size: documents.sparkSession.sparkContext.broadcast(hashes) for size, hashes in sizes.items()}
    bits = documents.sparkSession.sparkContext.broadcast(frequent)

    def count(lang: str, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        codes, known = coded_words(texts)
        if not len(codes):
            return
        words = hashed(known.to_pylist())[codes]
        hashes = {1: chained(hashed([lang]), words)}
        for size in range(2, max(sizes)):
            hashes[size] = chained(hashes[size - 1][:-1], words[size - 1:])
        sound = codes >= 0
        if bits.value is not None:
            part = 1 if max(sizes) == 2 else 2
            sound[:len(hashes[part])] &= passes(bits.value, hashes[part])
        for size in sizes:
            rows = max(0, len(codes) - size + 1)
            whole = np.ones(rows, bool)
            for k in range(size):
                whole &= codes[k:k + rows] >= 0
            for k in range(size if size <= 2 else size - 1):
                whole &= sound[k:k + rows]
            at = np.flatnonzero(whole)
            if shared[size].value is not None:
                wanted = among(shared[size].value, hashes[size - 1])
                at = at[wanted[at] | wanted[at + 1]]
            if not len(at):
                continue
            keys = codes[at].astype(np.int64)
            for k in range(1, size):
                if k > 1:
                    keys = np.unique(keys, return_inverse=True)[1]
                keys = keys * len(known) + codes[at + k]
            _, first, n = np.unique(keys, return_index=True, return_counts=True)
            phrases = [known.take(pa.array(codes[at[first] + k])) for k in range(size)]
            found = pc.binary_join_element_wise(*phrases, pa.scalar(" ", known.type)) if size > 1 else phrases[0]
            if size == 1:
                found, n = pa.concat_arrays([found, pa.array([""], known.type)]), np.append(n, len(at))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), found.cast(pa.string()), pa.array(n, pa.int64())], [*KEY, "n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows in slices(pc.utf8_length(batch["text"]).to_numpy(zero_copy_only=False), COUNTED):
                few = batch.slice(first, rows)
                for lang in few["lang"].unique().to_pylist():
                    yield from count(lang, few["text"].filter(pc.equal(few["lang"], lang)).cast(pa.large_string()))

    return documents.mapInArrow(run, "lang string, phrase string, n long").groupBy(KEY).agg(F.sum("n").alias("f"))


def part(first: int, size: Column | int) -> Column:
    """The words of a phrase from the given place on, counted from 1."""
    return F.array_join(F.slice("words", first, size), " ")


def scores(counts: DataFrame) -> DataFrame:
    """Add to phrases of several words their lowest score over all cuts, with the counts of the two parts there.

    Counts of three words may not be known yet: such a part counts as often as the phrase, the least possible, which gives an upper bound with ``exact`` false.
    """
    size = F.size("words")
    cuts = counts.withColumn("words", F.split("phrase", " ")).where(size > 1).select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        *KEY, "f", "k", part(1, F.col("k")).alias("head"), F.array_join(F.slice("words", F.col("k") + 1, size - F.col("k")), " ").alias("rest"))
    for side, name in (("head", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side], "left")
    left, right = F.coalesce("l", "f"), F.coalesce("r", "f")
    lowest = F.min(F.struct(score(F.col("f"), left + right).alias("score"), "k", left.alias("l"), right.alias("r")))
    return cuts.groupBy(*KEY, "f").agg(lowest.alias("cut"), F.bool_and(F.col("l").isNotNull() & F.col("r").isNotNull()).alias("exact"),
                                       F.max(F.when(F.col("k") == 1, F.coalesce("l", "f"))).alias("f_first")).select(*KEY, "f", "cut.score", "cut.l", "cut.r", "exact", "f_first")


def score(count: Column, parts: Column) -> Column:
    """SCALE times a count over its parts' counts, rounded down; the product may need more than 64 bits."""
    return F.call_function("div", count.cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(8,0)"), parts.cast("decimal(20,0)"))


def collocations(documents: DataFrame, least: int = 30, kept: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Rows (lang, rank, phrase, a, l, r, n, score): the ``kept`` highest-scoring phrases of two to four words in each language.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the cut where it scores lowest, ``n`` all words of the language.  Phrases lie within a piece of text between
    the marks ``. , ; : ! ?`` and line ends; A-Z are lower-cased.  Phrases counted less than ``least`` times are left out, as are those that stand in one longer
    phrase most of the time.  Equal scores go by count, then by phrase.  A null language is ``und``; null and empty texts hold no words, repeated rows
    count each time, other columns are ignored, and an empty table gives no rows.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text is not null")
    frequent = F.col("f") >= least
    words = stored(phrase_counts(texts, {1: None}).where(frequent | (F.col("phrase") == "")), "words")
    totals, words = words.where("phrase = ''").select("lang", F.col("f").alias("n")), words.where(frequent & (F.col("phrase") != ""))
    pairs = stored(phrase_counts(texts, {2: None}, sieve(words)).where(frequent), "pairs")
    counts, pair_sieve = words.unionByName(pairs), sieve(pairs)
    grown = spark.createDataFrame([], "lang string, phrase string")
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("f"), "phrase")
    while True:
        scored = scores(counts).withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
        longer = scored.where("size > 2").select("lang", F.explode(F.array(part(1, F.col("size") - 1), part(2, F.col("size") - 1))).alias("phrase"), "f")
        within = longer.groupBy(KEY).agg(F.max("f").alias("f_longer"))
        state = stored(scored.join(within, KEY, "left").join(grown.withColumn("grown", F.lit(True)), KEY, "left").withColumns({
            "grown": F.coalesce("grown", F.col("size") == LONGEST), "bound": score(F.col("f"), F.col("f_first") + F.col("f")),
            "absorbed": F.coalesce(100 * F.col("f_longer") >= ABSORBED * F.col("f"), F.lit(False))}), "phrases")
        settled = state.where("grown and exact and not absorbed").withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= kept)
        last = settled.where(F.col("rank") == kept).select("lang", F.struct("score", "f").alias("last"))
        reaches = lambda bound: F.col("last").isNull() | (F.struct(F.col(bound).alias("score"), "f") >= F.col("last"))
        now = state.join(F.broadcast(last), "lang", "left")
        # A phrase of four words whose inner count is missing gets it when the pair in its middle grows.
        missing = now.where(~F.col("exact") & reaches("score")).select("lang", part(2, 2).alias("phrase"), F.lit(SCALE).cast("long").alias("bound"))
        frontier = now.where(~F.col("grown") & reaches("bound")).select(*KEY, "bound").unionByName(missing).groupBy(KEY).agg(
            F.max("bound").alias("bound"))
        frontier = stored(highest(stored(frontier, "open")).select(KEY), "frontier")
        sizes = {size + 1: hashes for size in range(2, LONGEST) if len(hashes := frontier_hashes(frontier.where(F.size(F.split("phrase", " ")) == size)))}
        if not sizes:
            break
        new = stored(phrase_counts(texts, sizes, pair_sieve).where(frequent), "grown")
        counts, grown = stored(counts.unionByName(new).distinct(), "counts"), stored(grown.unionByName(frontier), "grown")
    return settled.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "l", "r", "n", "score")


def highest(phrases: DataFrame) -> DataFrame:
    """The phrases with the highest bounds, about nine tenths of FRONTIER, or all if they are fewer.  A hash decides between equal bounds."""
    total = phrases.count()
    if total <= FRONTIER:
        return phrases
    phrases = phrases.withColumn("place", F.col("bound") + F.pmod(F.xxhash64(*KEY), F.lit(1 << 20)) / (1 << 20))
    return phrases.where(F.col("place") >= phrases.approxQuantile("place", [1 - 0.9 * FRONTIER / total], 0.05 * FRONTIER / total)[0])


def frontier_hashes(phrases: DataFrame) -> np.ndarray:
    """Sorted hashes of the phrases of a frontier, at most FRONTIER numbers."""
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"hash": phrase_hashes(batch.lang, batch.phrase).astype(np.int64)})

    return np.sort(phrases.mapInPandas(run, "hash long").toPandas().hash.to_numpy().astype(np.uint64))


def corpus_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language, among those that occur 30 times or more."""
    return collocations(table(spark, tables_dir, "documents"))
