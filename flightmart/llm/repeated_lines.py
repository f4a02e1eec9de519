"""Remove passages that repeat across a corpus.

Texts are cut into words.  A hash of a word decides whether a window of the next WINDOW words starts there.  Windows thus depend on their content only,
and a passage holds the same ones wherever it stands, with or without punctuation.  Windows that occurred before are joined where they follow each
other in one earlier document too, then compared with it word by word and extended as far as both agree.  Every occurrence of a passage but the first is
removed.  Everything is done by built-in functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.llm.common import stored, table

#: A repeated passage is removed from this many bytes on (about 25 words, or 50 Chinese characters).
LEAST = 150
#: Words in a window.
WINDOW = 25
#: Of this many words one starts a window.
SPARSE = 4
#: Hexadecimal digits of a word's hash.
DIGITS = 16
#: Marks word ends while a text is cut, which is far faster than a pattern; where it stands in a text already, a word ends too.
CUT = "\x01"
#: Characters of scripts that put no spaces between words; each counts as a word.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def with_words(texts: DataFrame) -> DataFrame:
    """Add ``words``, each with the white space after it; joined they give the column ``text``."""
    unspaced = (F.octet_length("text") > F.char_length("text")) & F.col("text").rlike(UNSPACED)
    marked = F.when(unspaced, F.regexp_replace("text", UNSPACED, "$0" + CUT)).otherwise(F.col("text"))
    for space in " \n":
        marked = F.replace(marked, F.lit(space), F.lit(space + CUT))
    for space in " \n":
        marked = F.replace(marked, F.lit(CUT + space), F.lit(space))
    return texts.withColumn("words", F.split(marked, CUT))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Rows (id, start, n, first_id, first_start): n words from start on whose hashes occurred before, in one piece, at first_start of first_id.

    Words count from 0.  What other rows of a document cover is left out, so that rows grow with the text only, however often it repeats itself.
    """
    hashed = with_words(documents).select("id", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    last = F.size("hashes") - WINDOW
    starts = F.array_compact(F.transform("hashes", lambda h, i: F.when(((F.pmod(h, F.lit(SPARSE)) == 0) | (i == 0) | (i == last)) & (i <= last), i)))
    # With the sign bit set, a hash has DIGITS digits.  A window is then a piece of one binary value, hashed at once instead of word by word.
    digits = F.array_join(F.transform("hashes", lambda h: F.hex(h.bitwiseOR(F.lit(-2**63)))), "").cast("binary")

    def hashed_windows(digits):
        return F.transform(starts, lambda i: F.struct(i.alias("start"), F.xxhash64(F.substring(digits, i * DIGITS + 1, F.lit(WINDOW * DIGITS))).alias("hash")))

    # As an array's only element the digits are passed on by reference; a column would be copied for each window.
    # The outer form keeps the optimiser from adding a filter on the array, which would compute every step anew for each word.
    windows = hashed.select("id", F.explode_outer(F.element_at(F.transform(F.array(digits), hashed_windows), 1)).alias("window")).select("id", "window.*")
    # One shuffle brings equal windows together in order of their place, so that texts are cut and hashed once.
    same = Window.partitionBy("hash").orderBy("id", "start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = windows.filter("hash is not null").withColumns({"first_id": F.first("id").over(same), "first_start": F.first("start").over(same)}).filter(
        "id != first_id or start != first_start")
    # A window that overlaps its own first occurrence is a part of it.
    later = later.withColumn("shift", F.col("start") - F.col("first_start")).filter((F.col("id") != F.col("first_id")) | (F.col("shift") >= WINDOW))
    along = Window.partitionBy("id", "first_id", "shift").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(along) > WINDOW, F.lit(True)).cast("int")
    pieces = later.select("id", "first_id", "shift", "start", apart.alias("apart")).withColumn("piece", F.sum("apart").over(along)).groupBy(
        "id", "first_id", "shift", "piece").agg(F.min("start").alias("start"), (F.max("start") + WINDOW).alias("end"))
    # Of the pieces that start within one window's length, the first and the one that reaches farthest cover all others.
    ends = pieces.groupBy("id", F.expr(f"start div {WINDOW}")).agg(
        F.min(F.struct("start", "end", "first_id", "shift")).alias("a"), F.max(F.struct("end", "start", "first_id", "shift")).alias("b"))
    ends = ends.select("id", F.explode(F.array("a", F.struct("b.start", "b.end", "b.first_id", "b.shift"))).alias("piece")).select("id", "piece.*").distinct()
    before = Window.partitionBy("id").orderBy("start", F.desc("end"), "first_id", "shift").rowsBetween(Window.unboundedPreceding, -1)
    return ends.withColumn("covered", F.max("end").over(before)).filter("covered is null or end > covered").select(
        "id", "start", (F.col("end") - F.col("start")).alias("n"), "first_id", (F.col("start") - F.col("shift")).alias("first_start"))


def with_first_words(passages: DataFrame, documents: DataFrame) -> DataFrame:
    """Rows (id, spans): the passages of each document as an array of (start, lead, n, known).

    known holds the words of the first occurrence with up to WINDOW more on each side, ``lead`` of them before it, as one string with CUT between them.
    It is stored before it is gathered by document, so that the shuffles on both sides of that need not lie on disk together.
    """
    passages = stored(passages.withColumn("lead", F.least("start", "first_start", F.lit(WINDOW))).withColumn(
        "from", F.col("first_start") - F.col("lead")).withColumn("length", F.col("lead") + F.col("n") + WINDOW), "passages")
    wanted = passages.select("first_id", "from", "length").distinct().groupBy("first_id").agg(F.collect_list(F.struct("from", "length")).alias("wanted"))
    firsts = with_words(documents.join(wanted, F.col("id") == F.col("first_id"))).select("first_id", F.explode_outer(F.transform(
        "wanted", lambda w: F.struct(w["from"].alias("from"), w.length.alias("length"), F.array_join(F.slice("words", w["from"] + 1, w.length), CUT).alias("known")))).alias("first"))
    known = stored(passages.join(firsts.select("first_id", "first.*"), ["first_id", "from", "length"]).select("id", "start", "lead", "n", "known"), "known")
    return known.groupBy("id").agg(F.collect_set(F.struct("start", "lead", "n", "known")).alias("spans"))


def remove_repeated_passages(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """The documents with the same columns; of every repeated passage only the first occurrence, by doc_id and place, remains.

    Text and n_chars (if there is one) change where something was removed; all other values and all rows stay.  Null and empty texts stay as they
    are.  U+0001 is lost from texts that are cut.
    Rows that share a doc_id each lose only what they have in common with a first occurrence; rows without an id are left alone.
    """
    texts = documents.filter("doc_id is not null and text is not null").select(F.col("doc_id").alias("id"), "text")
    spans = with_first_words(repeated_passages(texts), texts).withColumnRenamed("id", "cut_id")
    rows = documents.join(spans, F.col("doc_id") == F.col("cut_id"), "left")
    # Only documents with something to remove are cut again.
    parts = with_words(rows.select(F.struct(*documents.columns).alias("row"), "spans", F.when(F.col("spans").isNotNull(), F.col("text")).alias("text")))
    bare = lambda word: F.btrim(word, F.lit(" \n\r\t"))

    def agreement(s):
        own = F.slice("words", s.start - s.lead + 1, s.lead + s.n + WINDOW)
        same = F.zip_with(F.split(s.known, CUT), own, lambda a, b: F.coalesce((a == b) | (bare(a) == bare(b)), F.lit(False)))
        return F.struct(s.start.alias("start"), s.lead.alias("lead"), s.n.alias("n"), same.alias("same"))

    def agreeing(s):
        """First word and the one after the last, as far as both texts agree around the passage's start."""
        run = lambda same: F.coalesce(F.nullif(F.array_position(same, F.lit(False)), F.lit(0)) - 1, F.size(same)).cast("int")
        return F.struct((s.start - run(F.reverse(F.slice(s.same, F.lit(1), s.lead)))).alias("first"), (s.start + run(F.slice(s.same, s.lead + 1, F.size(s.same)))).alias("end"), (s.start + s.n).alias("least"))

    parts = parts.withColumn("same", F.transform("spans", agreement)).withColumn("runs", F.transform("same", agreeing)).withColumn("gone", F.array_sort(F.filter(
        "runs", lambda r: (r.end >= r.least) & (F.octet_length(F.array_join(F.slice("words", r.first + 1, r.end - r.first), "")) >= least))))
    # What stays lies between the end of one passage and the start of the next.
    edge = lambda at: F.array(F.struct(at.alias("first"), at.alias("end"), at.alias("least")))
    kept = F.zip_with(F.concat(edge(F.lit(0)), "gone"), F.concat("gone", edge(F.size("words"))), lambda a, b: F.array_join(
        F.slice("words", a.end + 1, F.greatest(b.first - a.end, F.lit(0))), ""))
    # A generator's output, so that a caller's filter on the text is not moved below it and computed for each word.
    rows = parts.withColumn("cut", F.size("gone") > 0).select("row", "cut", F.explode_outer(F.array(F.array_join(kept, ""))).alias("left")).select("row.*", "cut", "left").withColumn(
        "text", F.when(F.col("cut"), F.col("left")).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        rows = rows.withColumn("n_chars", F.when(F.col("cut"), F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
    return rows.select(*documents.columns)


def remove_corpus_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the later occurrences of passages that repeat across them."""
    return remove_repeated_passages(table(spark, tables_dir, "documents"))
