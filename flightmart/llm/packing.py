"""Pack tokenised documents into training sequences by cutting-stock column generation.

Documents are cut into pieces no longer than a sequence.  Piece lengths, rounded up to a few
hundred classes, form a histogram; a linear program over patterns (which classes share a sequence) covers
it with the fewest sequences.  Patterns come from a knapsack dynamic program over the program's current prices.
The solution is rounded down, what is left is packed best fit first, and the patterns are then handed out
to pieces by their rank within a class.  Only the histogram reaches the driver, whatever the corpus' size.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.llm.common import numbered, stored, table
from flightmart.llm.sharding import best_fit_decreasing

SEQUENCE = 2048
#: Lengths are rounded up to a multiple of this for the linear program.
STEP = 8
#: Where byte-level tokenizers split a text; no token crosses these borders.  The second form, for words without inner white space, is faster.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PLAIN_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"
IS_PLAIN = r"\A[ \n]?[^\s\v\x{85}\p{Z}]+\z"
#: All white space, by the tokenizers' notion of it.
SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"]
#: Characters encoded at a time; a longer text goes alone.
SLICE = 2_000_000


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte: itself, or the next free one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}


class ByteLevelTokenizer:
    """Token ids by the byte-level BPE vocabulary of a ``tokenizers`` file; they are those of that library.

    The strings of added tokens, such as an end of text, become those tokens wherever they stand.  Merging is left to tiktoken, which takes a quarter of the
    time, and done once for each distinct word of the texts given.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            setup = json.load(file)
        split = setup["pre_tokenizer"] or {}
        if setup["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
            raise ValueError(f"{path} holds no plain byte-level tokenizer")
        if any(t[option] for t in setup["added_tokens"] for option in ("single_word", "lstrip", "rstrip")):
            raise ValueError(f"{path} has added tokens that depend on what stands beside them")
        letters, self._added = byte_letters(), {t["content"]: t["id"] for t in setup["added_tokens"]}
        # The longest of several that start at one place counts.
        self._borders = re.compile("(" + "|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) + ")")
        ranks = {bytes(letters[c] for c in word): i for word, i in setup["model"]["vocab"].items() if word not in self._added}
        self._any, self._plain = (tiktoken.Encoding("vocabulary", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
                                  for pattern in (BYTE_LEVEL_WORDS, PLAIN_WORDS))
        self._tab = ranks[b"\v"]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and where in them each word starts and ends.  Plain words are encoded in one go, with vertical tabs between them."""
        is_plain = pc.match_substring_regex(words, IS_PLAIN)
        plain, other = (words.filter(mask).to_numpy(zero_copy_only=False).tolist() for mask in (is_plain, pc.invert(is_plain)))
        ids = np.array(self._plain("\v".join([*plain, ""])), np.uint32)
        ends, others = np.flatnonzero(ids == self._tab), [np.array(self._any(word), np.uint32) for word in other]
        borders = len(ids) + np.cumsum([0, *map(len, others)])
        start, end = np.empty((2, len(words)), np.int64)
        mask = is_plain.to_numpy(zero_copy_only=False)
        start[mask], end[mask] = np.append(0, ends + 1)[:-1], ends
        start[~mask], end[~mask] = borders[:-1], borders[1:]
        return np.concatenate([ids, *others]), start, end

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text.  What stands between added tokens is encoded as a text of its own."""
        if not any(token in text for token in self._added for text in texts):
            return self._encode_plain(texts)
        parts = [self._borders.split(text) for text in texts]  # Every other part is an added token.
        between = iter(self._encode_plain([part for found in parts for part in found[::2]]))
        return [np.concatenate([np.array([self._added[part]], np.uint32) if i % 2 else next(between) for i, part in enumerate(found)]) for found in parts]

    def _encode_plain(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of texts without added tokens.  Texts are cut where white space follows another character, which no token spans."""
        cut = pa.array(texts, pa.large_string())
        for space in " \n":
            cut = pc.replace_substring(cut, space, "\0" + space)
        whole = "".join(texts)
        for space in filter(whole.__contains__, SPACES):
            cut = pc.replace_substring(cut, space + "\0", space)
        parts = pc.split_pattern(cut, "\0")
        words = parts.flatten().dictionary_encode()
        ids, start, end = self._encode_words(words.dictionary)
        place = words.indices.to_numpy()
        each = (end - start)[place]
        ends = np.append(0, np.cumsum(each))
        ids = ids[np.repeat(start[place] - ends[:-1], each) + np.arange(ends[-1])]
        borders = ends[parts.offsets.to_numpy()]
        # A text that holds the mark itself is encoded whole.
        return [np.array(self._any(text), np.uint32) if "\0" in text else ids[a:b] for text, a, b in zip(texts, borders[:-1], borders[1:])]


def tokenized_pieces(documents: DataFrame, tokenizer: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, start, length, doc_tokens, ids): each document's token ids and an end id, cut into pieces of a sequence at most.

    ids holds little-endian unsigned 32-bit ids.  A null or empty text is the end id alone.
    """
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end = ByteLevelTokenizer(tokenizer), np.array([end_id], np.uint32)
        for batch in batches:
            for _, part in batch.groupby(batch.text.str.len().cumsum() // SLICE):
                rows = []
                for key, found in zip(part.id, words.encode(part.text.tolist())):
                    ids = np.append(found, end)
                    rows += [(key, s, min(SEQUENCE, len(ids) - s), len(ids), ids[s:s + SEQUENCE].tobytes()) for s in range(0, len(ids), SEQUENCE)]
                yield pd.DataFrame(rows, columns=["id", "start", "length", "doc_tokens", "ids"])

    kind = dict(documents.dtypes)[id_col]
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInPandas(run, f"id {kind}, start long, length long, doc_tokens long, ids binary").withColumnRenamed("id", id_col)


def best_pattern(prices: np.ndarray) -> tuple[float, Counter]:
    """Most valuable multiset of the classes 1 .. len(prices) whose sum is at most their number (unbounded knapsack)."""
    capacity = len(prices)
    value, last = np.zeros(capacity + 1), [0] * (capacity + 1)
    for room in range(1, capacity + 1):
        gains = value[room - 1::-1] + prices[:room]
        k = gains.argmax()
        if gains[k] > value[room - 1]:
            value[room], last[room] = gains[k], int(k) + 1
        else:
            value[room] = value[room - 1]
    pattern, room = Counter(), capacity
    while room:
        if last[room]:
            pattern[last[room]] += 1
        room -= last[room] or 1
    return float(value[capacity]), pattern


def cutting_stock(counts: dict[int, int], capacity: int, gap: float = 0.02) -> list[tuple[Counter, int]]:
    """Patterns, each with how often it is used, that hold every class as often as ``counts`` says.

    The linear program is solved by the revised simplex method with generated columns until its value is within ``gap``
    of the best possible.
    """
    classes = sorted(c for c, n in counts.items() if n)
    if not classes:
        return []
    row = {c: i for i, c in enumerate(classes)}
    patterns = [Counter({c: capacity // c}) for c in classes]
    inverse = np.diag([1 / (capacity // c) for c in classes])
    used = inverse @ np.array([counts[c] for c in classes], float)
    for _ in range(50 * len(classes)):
        prices = np.full(capacity, -1.0)
        prices[[c - 1 for c in classes]] = inverse.sum(axis=0)
        value, pattern = best_pattern(prices)
        if value <= 1 + gap:
            break
        column = np.zeros(len(classes))
        for c, n in pattern.items():
            column[row[c]] = n
        column = inverse @ column
        ratios = np.where(column > 1e-9, used / np.where(column > 1e-9, column, 1), np.inf)
        out = int(np.argmin(ratios))
        patterns[out], step = pattern, ratios[out]
        used = np.maximum(used - step * column, 0)
        used[out] = step
        pivot = inverse[out] / column[out]
        inverse -= np.outer(column, pivot)
        inverse[out] = pivot
    left, chosen = Counter(counts), []
    for pattern, times in zip(patterns, used):
        times = min(int(times + 1e-6), *(left[c] // n for c, n in pattern.items()))
        if times:
            chosen.append((pattern, times))
            left.subtract({c: n * times for c, n in pattern.items()})
    rest = sorted(left.elements(), reverse=True)
    bins: dict[int, Counter] = {}
    for c, b in zip(rest, best_fit_decreasing(rest, capacity)):
        bins.setdefault(b, Counter())[c] += 1
    return chosen + [(pattern, 1) for pattern in bins.values()]


def pack_pieces(pieces: DataFrame, order: list[str], length: str = "length") -> DataFrame:
    """Add sequence_id and offset to pieces of 1 to 2048 tokens, so that sequences are full but for a small rest.

    Offsets run from 0 without gaps.  ``order`` names columns that settle ties; all columns are kept.
    """
    rows = numbered(pieces.withColumn("class", F.ceil(F.col(length) / STEP).cast("int")), "class", [length, *order], length)
    counts = {r["class"]: r["count"] for r in rows.groupBy("class").count().collect()}
    spans, taken, first = [], Counter(), 0
    for pattern, times in cutting_stock(counts, SEQUENCE // STEP):
        for c, n in pattern.items():
            spans.append((c, taken[c], taken[c] + n * times, n, first))
            taken[c] += n * times
        first += times
    plan = rows.sparkSession.createDataFrame(spans, "class int, low long, high long, each long, first long")
    rows = rows.join(F.broadcast(plan), "class").filter("rank >= low and rank < high").withColumn(
        "sequence_id", F.expr("first + (rank - low) div each"))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("class"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("offset", F.coalesce(F.sum(length).over(earlier), F.lit(0))).select(*pieces.columns, "sequence_id", "offset")


def pack_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Rows (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset): where each piece of each document lies.

    Repeated rows are documents of their own; an empty table gives no rows.
    """
    pieces = tokenized_pieces(documents, tokenizer).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    # Stored first, as sorting by range reads its input twice.
    return pack_pieces(stored(pieces, "pieces"), ["doc_id", "start"])


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
