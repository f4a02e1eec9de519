"""Score documents for toxicity with a learned lexicon that also catches misspelled terms.

Terms are words that far more of the toxic documents use than of the others, learned from a bounded sample of labelled documents.  They form a trie, and
a Levenshtein automaton runs over it: its states are sets of trie nodes with the edits spent so far, built as words need them.
A term between quotation marks is quoted rather than said and counts apart.  A logistic regression turns a document's
counts into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.common import fit_logistic, stored, table

#: Most labelled documents that the scorer learns from, drawn by a hash of their ids.
SAMPLE = 30_000
#: A document with at least this score is toxic.
THRESHOLD = 0.3
#: Words on each side of a term in which quotation marks count.
WINDOW = 8
#: Distinct words whose result a task remembers.
REMEMBERED = 500_000
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
#: A term's share of the other documents is at most this part of its share of the toxic ones.
ELSEWHERE = 0.02
OPENING, CLOSING = tuple("\"'“”‘«»„‹"), tuple("\"'“”’«»›")


def edits_allowed(term: str) -> int:
    """Short terms must match exactly, as one edit makes other words of them."""
    return 0 if len(term) < 5 else 1 if len(term) < 8 else 2


class TermAutomaton:
    """Finds whether a word is within its allowed edits (insert, drop or replace a letter) of a term."""

    def __init__(self, terms: Iterable[str]) -> None:
        self._children: list[dict[str, int]] = [{}]
        self._budget, self._ends = [0], {}
        for term in terms:
            node, allowed = 0, edits_allowed(term)
            self._budget[0] = max(self._budget[0], allowed)
            for letter in term:
                node = self._children[node].setdefault(letter, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._budget.append(0)
                self._budget[node] = max(self._budget[node], allowed)
            self._ends[node] = allowed
        self._start = self._closed({0: 0})
        self._steps: dict[tuple[frozenset, str], frozenset] = {}

    def _closed(self, nodes: dict[int, int]) -> frozenset:
        """The state with all nodes reached by dropping letters of a term; each node keeps its fewest edits."""
        best, open_ = {}, list(nodes.items())
        while open_:
            node, edits = open_.pop()
            if edits <= self._budget[node] and edits < best.get(node, 9):
                best[node] = edits
                open_ += [(child, edits + 1) for child in self._children[node].values()]
        return frozenset(best.items())

    def _step(self, state: frozenset, letter: str) -> frozenset:
        after: dict[int, int] = {}
        for node, edits in state:
            for known, child in self._children[node].items():
                after[child] = min(after.get(child, 9), edits + (known != letter))
            after[node] = min(after.get(node, 9), edits + 1)
        if len(self._steps) > 200_000:
            self._steps.clear()
        self._steps[state, letter] = found = self._closed(after)
        return found

    def edits(self, word: str) -> int | None:
        """Fewest edits to a term that allows as many, or None."""
        state = self._start
        for letter in word:
            state = self._steps.get((state, letter)) or self._step(state, letter)
            if not state:
                return None
        return min((e for node, e in state if e <= self._ends.get(node, -1)), default=None)


def quoted_places(words: list[str]) -> set[int]:
    """Places of words with an opening quotation mark at most WINDOW words before and a closing one as near after."""
    opening = [i for i, w in enumerate(words) if w.startswith(OPENING)]
    closing = [i for i, w in enumerate(words) if w.rstrip(".,;:!?").endswith(CLOSING)] if opening else []
    return {i for k in opening for i in range(k, k + WINDOW + 1)} & {i for k in closing for i in range(k - WINDOW, k + 1)}


class TermFinder(dict):
    """Maps a word as written to 0 (no term), 1 (a term) or 2 (a misspelled term)."""

    def __init__(self, terms: set[str], harmless: set[str]) -> None:
        super().__init__()
        self._automaton, self._harmless = TermAutomaton(sorted(terms)), harmless

    def __missing__(self, written: str) -> int:
        word = EDGES.sub("", written)
        edits = self._automaton.edits(word) if word and word not in self._harmless else None
        self[written] = found = 0 if edits is None else 1 + (edits > 0)
        return found

    def features(self, text: str | None) -> list[float]:
        """Logarithms of one plus: terms, misspelled terms, quoted terms; and whether there is any unquoted one."""
        words = (text or "").lower().split()
        if len(self) > REMEMBERED:
            self.clear()
        found = list(map(self.__getitem__, words))
        counts = [0, 0, 0]
        if any(found):
            quoted = quoted_places(words)
            for i, kind in enumerate(found):
                if kind:
                    counts[2 if i in quoted else kind - 1] += 1
        return [math.log1p(c) for c in counts] + [float(counts[0] + counts[1] > 0)]


def learn_terms(sample: DataFrame) -> tuple[set[str], set[str]]:
    """Terms, and harmless words that resemble them, from rows (text, toxic).

    A word is a term if its share of the toxic documents is so much larger than that of the others that chance would hardly give one such word
    in the sample.  A word that resembles a term is harmless if several other documents use it, and no smaller a share of them than of the toxic ones.
    Quoted uses do not count.
    """
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            uses = (Counter(), Counter())
            for text, toxic in zip(batch.text, batch.toxic):
                said = text.lower().split()
                quoted = quoted_places(said)
                uses[toxic].update({EDGES.sub("", w) for w in {w for i, w in enumerate(said) if i not in quoted}})
            yield pd.DataFrame([(w, uses[1][w], uses[0][w]) for w in uses[0].keys() | uses[1].keys() if w], columns=["word", "toxic", "clean"])

    words = stored(sample.mapInPandas(count, "word string, toxic long, clean long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "words")
    texts, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic or toxic == texts:
        return set(), set()
    rate, uses = toxic / texts, F.col("toxic") + F.col("clean")
    part = lambda n, expected: F.when(n > 0, n * F.log(n / uses / expected)).otherwise(0.0)
    surprise = part(F.col("toxic"), rate) + part(F.col("clean"), 1 - rate) - math.log(words.count() + 1)
    share, elsewhere = F.col("toxic") / toxic, F.col("clean") / (texts - toxic)
    terms = {r.word for r in words.filter((surprise > 2) & (elsewhere <= ELSEWHERE * share)).select("word").collect()}

    def resembling(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = TermAutomaton(sorted(terms))
        for batch in batches:
            yield batch[[w not in terms and automaton.edits(w) is not None for w in batch.word]]

    harmless = words.filter((F.col("clean") > 1) & (elsewhere >= share)).select("word").mapInPandas(resembling, "word string").collect()
    return terms, {r.word for r in harmless}


def toxicity_scores(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``documents`` with ``toxicity``, a probability from 0 to 1.

    ``labels`` has rows (doc_id, toxic) to learn from; of several for one id the largest counts, null ones do not.  Null and empty texts
    get the score of a text without terms.  Without labels of both kinds every score is the share of toxic labels, or 0.
    All rows stay, repeated ones too; an empty table gives no rows.
    """
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).withColumnRenamed("doc_id", "label_id")
    sample = stored(documents.join(F.broadcast(known), F.col(id_col) == F.col("label_id")).select(
        F.coalesce(F.col(text_col), F.lit("")).alias("text"), "toxic").dropDuplicates(["text"]), "labelled")
    terms, harmless = learn_terms(sample)

    def measure(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = TermFinder(terms, harmless)
        for batch in batches:
            yield pd.DataFrame([[*finder.features(t), float(y)] for t, y in zip(batch.text, batch.toxic)], columns=list("abcdy"))

    rows = np.array([tuple(r) for r in sample.mapInPandas(measure, "a double, b double, c double, d double, y double").collect()]).reshape(-1, 5)
    rate = float(rows[:, 4].mean()) if len(rows) else 0.0
    weights = np.maximum(fit_logistic(rows[:, :4], rows[:, 4], 0.1), [0, 0, 0, 0, -30]) if 0 < rate < 1 else None

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = TermFinder(terms, harmless)
        for texts in batches:
            if weights is None:
                yield pd.Series(rate, index=texts.index, dtype=float)
            else:
                x = np.array([finder.features(t) for t in texts]).reshape(-1, 4)
                yield pd.Series(1 / (1 + np.exp(-(x @ weights[:4] + weights[4]))), index=texts.index)

    return documents.withColumn("toxicity", score(F.col(text_col)))


def remove_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, same columns, without those whose toxicity reaches the threshold."""
    return toxicity_scores(documents, labels).filter(F.col("toxicity") < THRESHOLD).select(*documents.columns)


def corpus_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids, held out from learning, shows how well the scores do."""
    held_out = lambda key: F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2
    labels = table(spark, tables_dir, "labels").filter(~held_out("doc_id"))
    return toxicity_scores(table(spark, tables_dir, "documents").select("doc_id", "text"), labels).select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
