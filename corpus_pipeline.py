"""Prepare a text corpus for training in five stages, each on all that the one before it kept.

Stages take (spark, docs, sf_dir), where sf_dir is the folder of the tables, and return documents with the same columns; the last returns where
each piece of each document lies in the packed training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.common import stored, table
from flightmart.llm.mixing import mixed_documents
from flightmart.llm.near_duplicates import similar_groups
from flightmart.llm.packing import pack_documents
from flightmart.llm.repeated_lines import remove_repeated_passages
from flightmart.llm.toxicity import remove_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold."""
    return remove_toxic(docs, table(spark, sf_dir, "labels"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages seen earlier; those of which nothing is left go, those that were empty before stay."""
    left = remove_repeated_passages(docs.withColumn("was_empty", F.coalesce(F.col("text") == "", F.lit(True))))
    return left.filter("was_empty or text != ''").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, similarity of 0.8 or more."""
    others = similar_groups(docs).filter("doc_id is not null and not kept").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as source weights 1, 2, 3 in turn ask for, three times at most."""
    return mixed_documents(docs, [1, 2, 3])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents placed in sequences of 2048 tokens; the tokenizer's folder is in TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table documents; each one's result is written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
