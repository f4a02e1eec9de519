"""Encode texts with a byte-pair vocabulary and decode the ids again.

A word starts as a doubly linked list of its letters.  A priority queue holds the rank of every adjacent pair that the
vocabulary merges; the best one is merged, its new neighbours are queued, and entries whose symbols have changed since are skipped when
they come up.  A word of n letters takes n log n steps, however long it is.  A task remembers the words it met last, as packed ids, so
that its memory stays the same however many distinct words it meets.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightmart.llm.common import slices, table

#: Distinct words whose ids a task remembers, those met last; of the pieces that words are split into, twice as many.
REMEMBERED = 150_000
#: Characters, or ids, that a task works on at a time; a longer text goes alone.
AT_ONCE = 2_000_000


def byte_pair_file(setup: str) -> dict:
    """The parsed content of a ``tokenizers`` file, if it is a plain byte-pair model without a decoder."""
    parts = json.loads(setup)
    model = parts["model"]
    if model["type"] != "BPE" or parts["decoder"] or any(model.get(k) for k in ("continuing_subword_prefix", "unk_token", "dropout", "ignore_merges")):
        raise ValueError("the tokenizer is no plain byte-pair model")
    return parts


def token_strings(setup: str) -> pa.Array:
    """The string of every token of a ``tokenizers`` file, by id."""
    parts = byte_pair_file(setup)
    names = {i: word for word, i in parts["model"]["vocab"].items()} | {t["id"]: t["content"] for t in parts["added_tokens"]}
    return pa.array([names.get(i) for i in range(max(names) + 1)], pa.string())


def merge(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge neighbouring symbols, the lowest rank first and of equal ones the leftmost, until no pair is left to merge.

    ``merges`` has the rank and the new symbol of each pair.
    """
    known = merges.get
    queue = [(found[0], i, pair, found[1]) for i, pair in enumerate(zip(symbols, symbols[1:])) if (found := known(pair))]
    if not queue:
        return symbols
    heapq.heapify(queue)
    pop, push = heapq.heappop, heapq.heappush
    before, after = list(range(-1, len(symbols) - 1)), [*range(1, len(symbols)), -1]
    while queue:
        _, i, pair, merged = pop(queue)
        j = after[i]
        if j < 0 or (symbols[i], symbols[j]) != pair:
            continue
        symbols[i], symbols[j] = merged, -1
        left, right = before[i], after[j]
        after[i] = right
        if right >= 0:
            before[right] = i
            if found := known(pair := (merged, symbols[right])):
                push(queue, (found[0], i, pair, found[1]))
        if left >= 0 and (found := known(pair := (symbols[left], merged))):
            push(queue, (found[0], left, pair, found[1]))
    return [s for s in symbols if s >= 0]


class PairMerger:
    """Ids of texts by the byte-pair model of a ``tokenizers`` file; they equal that library's.

    ``setup`` is the file's content.  Its normaliser and its rule for splitting texts are applied by the library; the model's merges are applied here.
    """

    def __init__(self, setup: str) -> None:
        parts, library = byte_pair_file(setup), Tokenizer.from_str(setup)
        model = parts["model"]
        if any(t[option] for t in parts["added_tokens"] for option in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("the tokenizer has added tokens that depend on what stands beside them")
        normalize, split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        vocabulary, end = model["vocab"], model["end_of_word_suffix"] or ""
        merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (left, right) in enumerate(m if isinstance(m, list) else m.split(" ") for m in model["merges"]):
            merges[vocabulary[left], vocabulary[right]] = rank, vocabulary[left + right]
        added = {t["content"]: array("i", [t["id"]]).tobytes() for t in parts["added_tokens"]}
        borders = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None

        # These don't refer to the merger, so that what they remember is freed together with it.
        @lru_cache(2 * REMEMBERED)
        def piece_ids(piece: str) -> bytes:
            letters = [*map(vocabulary.get, piece[:-1]), vocabulary.get(piece[-1] + end)]
            return array("i", merge([c for c in letters if c is not None], merges)).tobytes()

        @lru_cache(REMEMBERED)
        def word_ids(word: str) -> bytes:
            """Ids of a text without ASCII white space, four bytes each."""
            ids: list[bytes] = []
            for i, part in enumerate(borders.split(word) if borders else [word]):
                if i % 2:
                    ids.append(added[part])
                elif part:
                    ids += [piece_ids(piece) for piece, _ in split(normalize(part))]
            return b"".join(ids)

        self._merges, self._word_ids = merges, word_ids

    def merge(self, symbols: list[int]) -> list[int]:
        """The symbols after all merges of the model."""
        return merge(symbols, self._merges)

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text.  Texts are cut at ASCII white space, which no token holds."""
        for space in "\t\n\v\f\r":
            texts = pc.replace_substring(texts, space, " ")
        parts = pc.split_pattern(texts, " ")
        words = parts.flatten().dictionary_encode()
        found = [self._word_ids(word) for word in words.dictionary.to_pylist()]
        lengths = np.array([*map(len, found)], np.int64) // 4
        start, place = np.cumsum(lengths) - lengths, words.indices.to_numpy()
        each = lengths[place] if len(found) else np.zeros(0, np.int64)
        ends = np.append(0, np.cumsum(each))
        ids = np.frombuffer(b"".join(found), np.int32)
        if len(place):
            ids = ids[np.repeat(start[place] - ends[:-1], each) + np.arange(ends[-1])]
        return pa.ListArray.from_arrays(pa.array(ends[parts.offsets.to_numpy() - parts.offsets[0].as_py()], pa.int32()), pa.array(ids, pa.int32()))


def decode(ids: pa.Array, names: pa.Array) -> pa.Array:
    """The text of each list of ids: its tokens' strings, with a space between them."""
    offsets = ids.offsets.to_numpy()
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets - offsets[0]), names.take(ids.flatten())), " ")


def encode_texts(documents: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, ids), one per row of ``documents``: the text's token ids by the byte-pair file ``tokenizer``, without special tokens added.

    The strings of the file's own added tokens become those tokens.  A null or empty text, or one of white space, has no ids.  Repeated rows
    are encoded alike, rows without an id too; other columns are left out; an empty table gives no rows.  The file is read once, where the job is started.
    """
    with open(tokenizer, encoding="utf-8") as file:
        setup = file.read()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = PairMerger(setup)
        for batch in batches:
            for first, rows in slices(pc.utf8_length(batch["text"]).to_numpy(zero_copy_only=False), AT_ONCE):
                part = batch.slice(first, rows)
                ids = merger.encode(part["text"].cast(pa.large_string()))
                yield pa.RecordBatch.from_arrays([part["id"], ids], ["id", "ids"])

    kind = dict(documents.dtypes)[id_col]
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Rows (id, ids, text): token ids and the text that their vocabulary strings give.

    Null ids count as none, whose text is empty.  The vocabulary ends words with a mark of its own and folds case and white space, so
    the text shows what a model sees and not the original.
    """
    with open(tokenizer, encoding="utf-8") as file:
        names = token_strings(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows in slices(pc.list_value_length(batch["ids"]).to_numpy(zero_copy_only=False), AT_ONCE):
                part = batch.slice(first, rows)
                yield pa.RecordBatch.from_arrays([part["id"], part["ids"], decode(part["ids"], names)], ["id", "ids", "text"])

    kind = dict(encoded.dtypes)[id_col]
    rows = encoded.select(F.col(id_col).alias("id"), F.coalesce(F.col(ids_col), F.array().cast("array<int>")).alias("ids"))
    return rows.mapInArrow(run, f"id {kind}, ids array<int>, text string").withColumnsRenamed({"id": id_col, "ids": ids_col})


def token_digests(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the text decoded from them.

    ``tokenizer`` is the file ``word_bpe_49k.json`` in the folder TOKENIZER_DIR unless given.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = decode_ids(encode_texts(table(spark, tables_dir, "documents"), tokenizer), tokenizer)
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
