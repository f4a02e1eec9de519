"""Fingerprints of whole texts as Merkle trees over sections, paragraphs and short pieces.

Blank lines end sections and line breaks end paragraphs.  Each node's digest covers its children's, so equal roots
mean equal texts, and descending where digests differ locates an edit.  The leaves, pieces of a
paragraph counted from its start, say how alike two texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.llm.common import stored, table

#: Code points in a leaf.
PIECE = 32


def leaves(text: Column) -> Column:
    """Digest of each piece of a text, as 8 hexadecimal digits and a mark: ``.`` ends a paragraph, ``/`` a section."""
    pieces = F.regexp_extract_all(text, F.lit(rf"[^\n]{{1,{PIECE}}}\n*|\n+"), F.lit(0))
    return F.transform(pieces, lambda p: F.concat(
        F.lower(F.lpad(F.hex(F.hash(p)), 16, "0").substr(9, 8)),
        F.when(F.endswith(p, F.lit("\n\n")), "/").when(F.endswith(p, F.lit("\n")), ".").otherwise("")))


def root(text: Column) -> Column:
    """Digest over the sections' digests, each over its paragraphs' SHA-256."""
    paragraphs = lambda section: F.transform(F.split(section, r"(?<=\n)"), lambda p: F.sha2(p, 256))
    sections = F.transform(F.split(text, r"(?<=\n\n)(?!\n)"), lambda s: F.sha2(F.array_join(paragraphs(s), ""), 256))
    return F.sha2(F.array_join(sections, ""), 256)


def fingerprint(text: Column) -> Column:
    """Struct (root, leaves) of a text without nulls."""
    return F.struct(root(text).alias("root"), leaves(text).alias("leaves"))


def as_text(print_: Column) -> Column:
    """The fingerprint as one string: its root, a colon and its leaves in order."""
    return F.concat(print_.root, F.lit(":"), F.array_join(print_.leaves, ""))


def likeness(a: Column, b: Column) -> Column:
    """Share, 0 to 1, of distinct leaves that two fingerprints have in common, of the one that has more; 1 for equal roots."""
    most = F.greatest(F.size(F.array_distinct(a.leaves)), F.size(F.array_distinct(b.leaves)), F.lit(1))
    return F.when(a.root == b.root, 1.0).otherwise(F.size(F.array_intersect(a.leaves, b.leaves)) / most)


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Numbers, from 0, of the paragraphs of fingerprint ``a`` that ``b`` has nowhere."""
    cut = lambda p: F.split(F.array_join(p.leaves, ""), r"(?<=[./])")
    known = cut(b)
    return F.filter(F.transform(cut(a), lambda p, i: F.when(~F.array_contains(known, p), i)), lambda i: i.isNotNull())


def followers(ids: DataFrame) -> DataFrame:
    """Rows (id, next): each id of a one-column table of distinct ids with the next larger one, after the last the first.

    Rows are sorted by range and numbered within their partition; only each partition's first id is
    compared across partitions.
    """
    placed = stored(ids.toDF("id").repartitionByRange("id").sortWithinPartitions("id").select(
        "id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "places")
    firsts = placed.groupBy("part").agg(F.min_by("id", "place").alias("first"))
    order = Window.orderBy("part")  # one row per partition
    firsts = firsts.select("part", F.coalesce(F.lead("first").over(order), F.first("first").over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("first"))
    after = placed.select(F.col("id").alias("next"), (F.col("place") - 1).alias("place"), F.col("part").alias("next_part"))
    return placed.join(after, "place", "left").join(F.broadcast(firsts), "part").select(
        "id", F.coalesce("next", "first").alias("next"))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and a version whose last quarter comes from the next document; say how alike they are.

    Rows (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next), one per doc_id: of rows
    that share an id the least text counts, a null text is empty, rows without an id are left out, and an
    empty table gives no rows.  The only document of a table is its own next one.
    """
    texts = documents.filter("doc_id is not null").groupBy("doc_id").agg(F.min(F.coalesce("text", F.lit(""))).alias("text"))
    order = followers(documents.filter("doc_id is not null").select("doc_id").distinct())
    following = order.join(texts.withColumnsRenamed({"doc_id": "next", "text": "next_text"}), "next").select(F.col("id").alias("doc_id"), "next_text")
    n = F.char_length("text")
    cut = F.floor(n / 4).cast("int")
    rows = texts.join(following, "doc_id").withColumn(
        "edited", F.concat(F.substring(F.col("text"), F.lit(1), n - cut), F.substring(F.col("next_text"), F.lit(1), cut)))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       fingerprint(F.col("text")).alias("own"), fingerprint(F.col("edited")).alias("other"), fingerprint(F.col("next_text")).alias("next"))
    own, other = F.col("own"), F.col("other")
    return rows.select("doc_id", "n_chars", "edited_sha256", as_text(own).alias("fingerprint"), as_text(other).alias("edited_fingerprint"),
                       likeness(own, other).alias("near_edited"), likeness(own, F.col("next")).alias("near_next"))


def fingerprint_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited version and to the next document."""
    return fingerprint_documents(table(spark, tables_dir, "documents"))
