"""Collocations, byte-pair ids and conversation repair against brute force and the tokenizers library."""

import hashlib
import itertools
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightmart.llm import bpe, collocations as mining
from flightmart.llm.bpe import PairMerger, decode_ids, encode_texts
from flightmart.llm.conversations import repair_conversations, repair_report

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def strongest_phrases(rows, least, kept):
    """Every phrase counted and scored one by one."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, count in counts.items():
        total = sum(a for phrase, a in count.items() if len(phrase) == 1)
        candidates = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= least}
        parts = {longer[i:j] for longer, a in candidates.items() for i, j in itertools.combinations(range(len(longer) + 1), 2)
                 if 1 < j - i < len(longer) and 100 * a >= 80 * count[longer[i:j]]}
        found = []
        for phrase in candidates.keys() - parts:
            cuts = [(2_000_000 * count[phrase] // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -count[phrase], " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        result += [(lang, rank, phrase.decode(), -a, left, right, total, -score) for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:kept], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def chatter(spark):
    """Made-up texts with set phrases of up to six words, marks, capitals, tabs and odd rows."""
    draw = random.Random(3)
    words = [*"abcdefghij", "Über", "x1", "é"]
    phrases = ["red Hot chili pepper", "new york", "in new york city", "a b c d e f", "東京 都"]
    rows = []
    for i in range(400):
        parts = [draw.choice(phrases if draw.random() < 0.3 else words) for _ in range(draw.randint(0, 40))]
        rows.append((draw.choice(["en", "de", None]), "".join(p + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for p in parts), 1, 2))
    return spark.createDataFrame([*rows, ("fr", None, 1, 2), ("fr", "", 1, 2), rows[0]], "lang string, text string, phrase int, f int")


@pytest.mark.parametrize("kept, frontier", [(5, 1_000_000), (1000, 1_000_000), (15, 40)])
def test_collocations_equal_brute_force(chatter, monkeypatch, kept, frontier):
    monkeypatch.setattr(mining, "FRONTIER", frontier)
    found = mining.collocations(chatter, least=4, kept=kept)
    assert sorted(tuple(r) for r in found.collect()) == strongest_phrases([(r.lang, r.text) for r in chatter.collect()], 4, kept)


def test_collocations_of_nothing(chatter):
    assert mining.collocations(chatter.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, parts = 4_999_999_999_999_999, 10_000_000_000_000_000
    row = spark.range(1).select(mining.score(F.lit(a), F.lit(parts)).alias("s")).first()
    assert row.s == 2_000_000 * a // parts == 999_999


def test_sieve_lets_all_its_phrases_pass(spark):
    phrases = spark.createDataFrame([("en", f"w{i} v{i % 7}") for i in range(5000)], "lang string, phrase string")
    rows = phrases.toPandas()
    bits = mining.sieve(phrases)
    assert mining.passes(bits, mining.phrase_hashes(rows.lang, rows.phrase)).all()
    assert mining.passes(bits, mining.phrase_hashes(rows.lang, rows.phrase + "x")).mean() < 0.01


def odd_texts():
    """Made-up strings of letters that normalisation changes, unusual white space and added tokens."""
    draw = random.Random(11)
    pool = [*map(chr, range(1, 0x250)), *"ΣσςİßẞK  　​́東京😀٣½ǅ한글", *["<|endoftext|>", "<|startoftext|>", "'s", "'LL", " ", "\n"] * 15]
    return ["".join(draw.choice(pool) for _ in range(draw.randint(0, 60))) for _ in range(3000)] + ["", " \n\t", "ab" * 20_000, "the cat " * 3000]


def test_ids_and_texts_equal_the_library(spark):
    texts, library = odd_texts(), Tokenizer.from_file(VOCABULARY)
    rows = spark.createDataFrame([*enumerate(texts), (None, "twice"), (None, "twice"), (-1, None)], "id long, text string").withColumn("ids", F.lit(1))
    found = decode_ids(encode_texts(rows, VOCABULARY, "id"), VOCABULARY, "id").collect()
    assert len(found) == len(texts) + 3
    got = {r.id: (r.ids, r.text) for r in found}
    for i, text in enumerate(texts):
        ids = library.encode(text, add_special_tokens=False).ids
        assert got[i] == (ids, library.decode(ids, skip_special_tokens=False)), ascii(text)
    assert got[-1] == ([], "")


def test_merging_takes_the_lowest_rank_first():
    with open(VOCABULARY, encoding="utf-8") as file:
        merger = PairMerger(file.read())
    draw, merges = random.Random(2), merger._merges
    for _ in range(300):
        symbols = [draw.randrange(256) for _ in range(draw.randint(1, 12))]
        plain = list(symbols)
        while pairs := [(merges[p][0], i) for i, p in enumerate(zip(plain, plain[1:])) if p in merges]:
            i = min(pairs)[1]
            plain[i:i + 2] = [merges[plain[i], plain[i + 1]][1]]
        assert merger.merge(symbols) == plain
    assert merger.encode(pa.array([], pa.large_string())).to_pylist() == []


def test_memory_does_not_grow_with_distinct_words(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 1000)
    with open(VOCABULARY, encoding="utf-8") as file:
        merger = PairMerger(file.read())
    letters = str.maketrans("0123456789", "etaoinshrd")
    texts = pa.array([" ".join(str(i).translate(letters) for i in range(40_000))], pa.large_string())
    tracemalloc.start()
    try:
        ids = merger.encode(texts)
        del ids
        assert tracemalloc.get_traced_memory()[0] < 3_000_000
    finally:
        tracemalloc.stop()


def cheapest_repair(rows):
    """Cost, audit and text of the best of all edits, kept per last role as whole strings."""
    after = lambda role: "a" if role == "u" else "u"
    given, seen = {"u": "user", "a": "assistant"}, set()
    best = {"": (0, "", ())}
    for role, text in rows:
        bare = text.rstrip(" \t\n\v\f\r")
        must_go, broken = not bare or (role, text) in seen, 5 * (bare[-1:] not in (".", "!", "?"))
        seen.add((role, text))
        found = []
        for last, (cost, audit, lines) in best.items():
            for _ in range(4):
                found.append((cost + 2, audit + "D", lines, last))
                if not must_go:
                    found.append((cost + 1 + broken, audit + "R", (*lines, f"{given[after(last)]}:{text}"), after(last)))
                    if role[:1] == after(last) or role[:1] == "s" and last == "":
                        found.append((cost + broken, audit + "K", (*lines, f"{role}:{text}"), role[:1]))
                last = after(last)
                cost, audit, lines = cost + 5, audit + "I", (*lines, f"{given[last]}:")
        best = {}
        for *edit, last in sorted(found):
            best.setdefault(last, tuple(edit))
    ends = []
    for last, (cost, audit, lines) in best.items():
        while last in ("s", "u"):
            last = after(last)
            cost, audit, lines = cost + 5, audit + "I", (*lines, f"{given[last]}:")
        ends.append((cost, audit, lines))
    cost, audit, lines = min(ends)
    return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.fixture(scope="module")
def chats(spark):
    """Made-up conversations in which every kind of damage meets every other."""
    draw = random.Random(9)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", ""], ["Yes.", "No!", "so", "", " \n", "Why? ", "é. \t", "cut off", *(f"Line {i}." for i in range(9))]
    return {c: [(t, draw.choice(roles), draw.choice(texts)) for t in range(draw.randint(1, 9))] for c in range(1500)}


def test_repairs_equal_brute_force(spark, chats):
    rows = [(c, t, role, text, "x") for c, turns in chats.items() for t, role, text in turns]
    random.Random(1).shuffle(rows)
    report = repair_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")).collect()
    assert {r.conv_id: (r.cost, r.audit, r.repaired_sha256) for r in report} == {c: cheapest_repair([t[1:] for t in turns]) for c, turns in chats.items()}


def test_a_conversation_over_many_batches(spark):
    """One made-up conversation that passes through Python in hundreds of batches."""
    draw = random.Random(4)
    turns = [(draw.choice(["user", "assistant"]), f"Turn {i}{draw.choice('..,')}") for i in range(6000)]
    rows = spark.createDataFrame([(7, i, *turn) for i, turn in enumerate(turns)], "conv_id int, turn int, role string, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        row = repair_report(rows).first()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert (row.cost, row.audit, row.repaired_sha256) == cheapest_repair(turns)


def test_faults_and_odd_rows(spark):
    """Made-up turns: a null turn comes first, a number is missing, and roles and texts are null."""
    rows = spark.createDataFrame([
        (1, 0, "user", "Hi."), (1, 2, "assistant", "Yes"), (1, 2, "assistant", "Yes"), (1, 5, None, None), (1, None, "system", "Be kind."),
        (None, 1, "user", "Why?"), (None, 1, "assistant", "So."), (3, None, "user", None)], "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r.asDict() for r in repair_report(rows).collect()}
    assert {k: found[1][k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")} == {
        "gaps": 3, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 2, "cost": 8, "audit": "RRDDD"}
    assert found[None]["audit"] == "RR" and found[None]["illegal"] == 0  # Equal turns go by role, so the answer comes first.
    assert found[3]["audit"] == "D" and found[3]["gaps"] == 0 and found[3]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert repair_conversations(rows).columns == ["conv_id", "turn", "edit", "role", "text", "fault"]
    assert repair_report(rows.limit(0)).count() == 0
