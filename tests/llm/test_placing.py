"""Sharding, mixing, packing and archiving put every row in its place."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightmart.llm.common import new_folder
from flightmart.llm.mixing import apportion, capped_targets, mix_sources, mixed_documents
from flightmart.llm.packing import ByteLevelTokenizer, cutting_stock, pack_documents
from flightmart.llm.sharding import best_fit_decreasing, shard_documents
from flightmart.llm.warc import read_warc, write_warc

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_best_fit_fills_the_tightest_bin():
    assert best_fit_decreasing([5, 4, 3, 2, 2], 8) == [0, 1, 0, 1, 1]
    assert best_fit_decreasing([], 8) == []
    sizes = [int(s) for s in np.random.default_rng(1).integers(1, 50, 400)]
    load = Counter()
    for size, b in zip(sizes, best_fit_decreasing(sizes, 100)):
        load[b] += size
    assert max(load.values()) <= 100 and len(load) <= -(-sum(sizes) // 100) + 1


def test_shards_hold_every_row_once_and_keep_copies_together(documents):
    rows = shard_documents(documents.where("doc_id != 10"), 2).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in documents.where("doc_id != 10").collect())
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in rows if r.doc_id in (4, 5)}) == 1
    assert shard_documents(documents.limit(0), 3).count() == 0


def test_a_group_larger_than_a_shard_is_split(spark):
    rows = shard_documents(spark.range(900).selectExpr("id doc_id", "if(id < 600, 'same text', concat('text ', id)) text"), 4).groupBy("shard").sum("size").collect()
    assert len(rows) == 4 and max(r[1] for r in rows) < 1.2 * min(r[1] for r in rows)


def test_targets_stop_at_the_cap_and_share_the_rest():
    assert capped_targets([10, 100, 100], [1, 1, 1], 210, 3) == [30, 90, 90]
    assert capped_targets([0, 10], [5, 1], 10, 3) == [0, 10]
    assert apportion([50.0, 30.0, 20.0], 100) == [50, 30, 20]


def test_blocks_go_to_the_highest_quotients():
    draw = random.Random(3)
    for _ in range(200):
        targets = [draw.choice([0, 1, 2, 2, 7.5, draw.uniform(0, 5000)]) for _ in range(draw.randint(1, 9))]
        blocks = draw.randint(0, 400)
        quotients = sorted((-t / (2 * n + 1), i) for i, t in enumerate(targets) if t for n in range(blocks))[:blocks]
        assert apportion(targets, blocks) == [sum(i == source for _, i in quotients) for source in range(len(targets))]
    large = apportion([3e12, 1e12, 5.0], 4 * 10**12 + 5)
    assert sum(large) == 4 * 10**12 + 5 and large[2] == 5


def test_what_is_taken_comes_from_the_blocks_won(documents, monkeypatch):
    monkeypatch.setattr("flightmart.llm.mixing.apportion", lambda targets, blocks: [blocks // 4] * len(targets))
    taken = Counter()
    for r in mix_sources(documents, [1], most=100).collect():
        taken[r.source] += r.taken
    assert len(taken) == 4 and len(set(taken.values())) == 1


def test_mix_takes_each_source_near_its_target(spark, documents):
    count = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    rows = mix_sources(documents, [1, 2, 3]).collect()
    assert Counter((r.doc_id, r["size"]) for r in rows) == Counter((r.doc_id, count(r.text)) for r in documents.collect())
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 2 for s, t in target.items())
    mixed = Counter()
    for r in mixed_documents(documents, [1, 2, 3]).collect():
        mixed[r.source] += count(r.text)
    assert all(abs(mixed[s] - t) <= 10 for s, t in target.items())
    assert mix_sources(documents.limit(0), [1]).count() == mixed_documents(documents.limit(0), [1]).count() == 0


def test_a_tiny_source_keeps_its_words_in_a_large_mix(spark):
    large = spark.range(1000).selectExpr("id doc_id", "repeat('word ', 1000) text", "'large' source")
    table = large.union(spark.createDataFrame([(5000, " one two three", "tiny"), (5001, " one", "tinier")], large.schema))
    rows = mix_sources(table, [1]).collect()
    assert {r.source: r.taken for r in rows if r.doc_id >= 5000} == {"tiny": 9, "tinier": 3}
    assert all(r.quotas[-1] == r.taken for r in rows if r.doc_id >= 5000)
    few = mixed_documents(table.withColumn("n_chars", F.length("text")), [1, 1e-6, 1e-6]).where("doc_id >= 5000").collect()
    assert sorted((r.source, r.text.split()) for r in few) == [("tinier", ["one"]), ("tiny", ["one"])]


def test_patterns_cover_every_length_within_capacity():
    counts = {int(c): int(n) for c, n in zip(range(1, 65), np.random.default_rng(2).integers(0, 90, 64))}
    covered, used = Counter(), 0
    for pattern, times in cutting_stock(counts, 64):
        assert sum(c * n for c, n in pattern.items()) <= 64
        used += times
        covered.update({c: n * times for c, n in pattern.items()})
    assert +covered == +Counter(counts)
    assert used <= len(set(best_fit_decreasing(list(Counter(counts).elements()), 64)))


def test_packed_pieces_hold_the_tokenizers_ids(documents):
    once = documents.dropDuplicates(["doc_id"])
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = {r.doc_id: np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4") for r in once.collect()}
    rows, end = pack_documents(once, TOKENIZER).collect(), defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end[r.sequence_id] and zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32
        end[r.sequence_id] += r.length
    assert max(end.values()) <= 2048 and sum(end.values()) == sum(map(len, ids.values()))
    assert pack_documents(documents, TOKENIZER).count() == len(rows) + 1
    assert pack_documents(documents.limit(0), TOKENIZER).count() == 0


def test_ids_of_odd_texts_are_the_tokenizers():
    draw = random.Random(11)
    parts = [" ", "  ", "\n", "\t", "\v", "\0", "\r\n", "\x1c", "\x85", "\xa0", "\u3000", "\u200b", "a", "don't", "'s", "12", "!!", "é", "x.", "<s>", "日本"]
    texts = [""] + ["".join(draw.choice(parts) for _ in range(draw.randint(0, 12))) for _ in range(3000)]
    wanted = Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in ByteLevelTokenizer(TOKENIZER).encode(texts)] == [w.ids for w in wanted]


def test_added_tokens_in_a_text_are_one_id_each():
    end = "<|endoftext|>"
    texts = ["", end, f"one {end} two", f"{end}{end}\n x  {end}", "<|endoftext|", f"a\0b {end}'s", "plain text"]
    wanted = Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in ByteLevelTokenizer(TOKENIZER).encode(texts)] == [w.ids for w in wanted]
    assert wanted[1].ids == [50256]


def test_every_document_of_a_large_batch_is_packed(spark):
    rows = pack_documents(spark.range(0, 1000, 1, 1).selectExpr("id doc_id", "concat('text ', id) text"), TOKENIZER).collect()
    assert sorted(r.doc_id for r in rows) == list(range(1000))


def test_archives_read_back_as_written(spark):
    html = ["<p>é</p>", "<p>é</p>", None, "", "a\r\n\r\nWARC/1.1\r\n", "x" * 100_000]
    pages = spark.createDataFrame([(i, f"http://h/{i} ü" if i else None, h, i) for i, h in enumerate(html)], "page_id long, url string, html string, shard int")
    folder = new_folder(spark, "archive-test")
    rows = {r.page_id: r for r in read_warc(write_warc(pages, folder), folder).collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {0: 1, 1: None, 2: 3, 3: None, 4: None, 5: None}
    assert all(rows[i].html == html[i] for i in (1, 3, 4, 5)) and rows[0].payload_bytes == len(html[0].encode())
    empty = new_folder(spark, "archive-test")
    assert read_warc(write_warc(pages.limit(0), empty), empty).count() == 0


def test_archives_of_many_shards_and_files(spark):
    """Ids beyond 2^53, an id used twice with other payloads, and a third of all pages alike."""
    far = 1 << 60
    pages = [(far + i, None, "the same page" if i % 3 == 0 else f"page {i % 500} " * 20) for i in range(2000)] + [(far + 7, None, "the same page"), (far + 7, None, "its own")]
    folder = new_folder(spark, "archive-test")
    manifest = write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, revisit_bytes=10, shard_bytes=50_000, roll_bytes=5_000)
    found = read_warc(manifest, folder)
    assert manifest.count() > 8 and found.rdd.getNumPartitions() == manifest.count()
    largest = {}
    for page, _, html in pages:
        largest[html] = max(page, largest.get(html, page))
    expected = Counter((page, len(html), None if len(html) < 10 or largest[html] == page else largest[html]) for page, _, html in pages)
    assert Counter((r.page_id, r.payload_bytes, r.refers_to) for r in found.collect()) == expected
