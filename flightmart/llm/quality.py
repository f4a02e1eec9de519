"""Classify documents by quality, with evidence from the site and section they come from.

A logistic regression on a text's shape gives each document a probability.  Sums of these over sections and whole sites give
posterior rates: a section's rate is drawn toward its site's and a site's toward that of the corpus, the more so the fewer documents it has.  How
strongly is estimated from how much sites really differ.  A document's log-odds then move by its section's.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.common import fit_logistic, stored, table

#: Most labelled documents that the classifier learns from, drawn by a hash of their ids.
SAMPLE = 20_000


def shape(text: str | None) -> list[float]:
    """Measures of a text: length, variety and length of words, repeats, signs, digits and repeated lines."""
    text = text or ""
    words, lines = text.split(), text.split("\n")
    n, size = max(1, len(words)), max(1, len(text))
    uses = Counter(words)
    letters = sum(map(str.isalpha, text))
    pairs = len(set(zip(words, words[1:]))) / max(1, len(words) - 1)
    signs = (size - letters - text.count(" ")) / size
    return [math.log(n), len(uses) / n, math.log(n) * len(uses) / n, math.log(size / n), max(uses.values(), default=0) / n, pairs,
            min(signs, 0.3), math.sqrt(signs), sum(a == b for a, b in zip(words, words[1:])) / n, len(set(lines)) / len(lines)]


def log_odds(p: Column) -> Column:
    p = F.least(F.lit(1 - 1e-6), F.greatest(F.lit(1e-6), p))
    return F.log(p / (1 - p))


def quality_scores(documents: DataFrame, labels: DataFrame, site: Column, section: Column) -> DataFrame:
    """Rows (doc_id, evidence, site_rate, section_rate, quality, kept), one per row of ``documents``.

    evidence is the text's own probability of being good, quality the one that its site and section correct; kept from 0.5 on.
    ``labels`` has rows (doc_id, quality); null ones do not count, and of several for one id the smallest does.  Null
    sites or sections form groups of their own, and null texts are empty.  Without labels of both kinds all evidence is 1.
    """
    known = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).withColumnRenamed("doc_id", "label_id")
    measure = F.udf(shape, "array<double>", useArrow=True)
    rows = documents.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("label_id")).select(measure("text"), "label").collect()
    x, y = np.array([r[0] for r in rows]), np.array([float(r[1]) for r in rows])
    weights = None
    if 0 < y.sum() < len(y):
        middle, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
        weights = fit_logistic((x - middle) / spread, y)

    @F.pandas_udf("double")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            if weights is None:
                yield pd.Series(1.0, index=texts.index)
            else:
                z = (np.array([shape(t) for t in texts]).reshape(len(texts), -1) - middle) / spread
                yield pd.Series(1 / (1 + np.exp(-np.clip(z @ weights[:-1] + weights[-1], -30, 30))), index=texts.index)

    scored = stored(documents.select("doc_id", site.alias("site"), section.alias("section"), evidence("text").alias("evidence")), "evidence")
    sections = scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("evidence").alias("good"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("good").alias("site_good"))
    total = sites.agg(F.sum("site_n").alias("n"), F.sum("site_good").alias("good"), F.count("*").alias("sites")).first()
    mean = total.good / total.n if total.n else 0.5
    # Method of moments: what sites differ by beyond chance gives the number of documents that the prior is worth.
    rate = F.col("site_good") / F.col("site_n")
    between = sites.agg(F.sum(F.col("site_n") * (rate - mean) ** 2)).first()[0] or 0.0
    noise = mean * (1 - mean)
    excess = (between - noise * (total.sites - 1)) / total.n if total.n else 0.0
    worth = float(np.clip(noise / excess - 1, 1, 1e6)) if excess > 0 else 1e6
    rates = sections.toDF("s", "t", "n", "good").join(sites, F.col("s").eqNullSafe(F.col("site"))).select(
        "s", "t", ((F.col("site_good") + worth * mean) / (F.col("site_n") + worth)).alias("site_rate"), "n", "good").withColumn(
        "section_rate", (F.col("good") + worth * F.col("site_rate")) / (F.col("n") + worth))
    odds = log_odds(F.col("evidence")) + log_odds(F.col("section_rate")) - log_odds(F.lit(mean))
    return scored.join(rates, F.col("site").eqNullSafe(F.col("s")) & F.col("section").eqNullSafe(F.col("t"))).select(
        "doc_id", "evidence", "site_rate", "section_rate", (1 / (1 + F.exp(-odds))).alias("quality")).withColumn("kept", F.col("quality") >= 0.5)


def corpus_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; its source is the site and its language the section."""
    return quality_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), F.col("source"), F.col("lang"))
