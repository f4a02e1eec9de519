"""Duplicate search, fingerprints and learned scores, against brute force or held-out rows."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from flightmart.llm.common import components
from flightmart.llm.embeddings import embedding_links
from flightmart.llm.fingerprints import fingerprint_documents
from flightmart.llm.near_duplicates import BLOCK, shingles, similar_groups, word_hashes
from flightmart.llm.quality import quality_scores
from flightmart.llm.repeated_lines import remove_repeated_passages, repeated_passages
from flightmart.llm.toxicity import TermAutomaton, toxicity_scores


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 100 + i) for i in range(1, 50)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 150)}


def test_embedding_links_match_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(40, 8))
    x = np.concatenate([base, base + draw.normal(size=base.shape) * 0.3, base[:5]])
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(x)] + [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, [None, 1.0], 1), (904, x[0].tolist(), None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    found = {r.vec_id: r for r in embedding_links(table).collect()}
    assert [found[i].n_links for i in range(len(x))] == (linked.sum(axis=1) - 1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 905))
    assert embedding_links(table.limit(0)).count() == 0


def test_near_duplicates_match_brute_force(spark, documents):
    rows = documents.dropDuplicates(["doc_id"]).collect()
    sets = {r.doc_id: set(shingles(r.text, 2).tolist()) for r in rows}
    found = {r.doc_id: r for r in similar_groups(documents, width=2).collect()}
    for a, s in sets.items():
        linked = [b for b, t in sets.items() if s and 100 * len(s & t) >= 80 * len(s | t)]
        assert found[a].n_shingles == len(s) and found[a].component_id == min(linked, default=a)
    assert similar_groups(documents, width=2).count() == documents.count()
    assert similar_groups(documents.limit(0)).count() == 0


def test_shingles_ignore_case_and_kind_of_space():
    assert shingles("A b\tC", 2).tolist() == shingles("a  B\nc", 2).tolist() != shingles("a bc", 2).tolist()
    assert len(shingles(None, 2)) == len(shingles(" \n", 2)) == 0 and len(shingles("one", 2)) == 1


def test_a_word_longer_than_a_block_is_one_word():
    blob = "abcdefg" * 700_000
    assert len(word_hashes(f"one {blob} two".encode())) == 3
    apart = [word_hashes(w.encode())[0] for w in ("one", blob, "two")]
    for spaces in (1, BLOCK - 3, BLOCK - 2, 2 * BLOCK):
        assert word_hashes(("one" + " " * spaces + blob + " two").encode()).tolist() == apart


def test_repeated_passages_stay_once_and_the_rest_is_untouched(spark, words):
    draw = random.Random(9)
    line = lambda: " ".join(draw.choice(words) for _ in range(9)) + "."
    passage = " ".join(line() for _ in range(12))
    rows = [(i, f"{line()}\n{line()} {passage} {line()}\n" if i % 2 else f"{line()}\n{line()}", i) for i in range(10)] + [(20, None, 0), (21, "", 0), (22, "x", 0), (22, "x", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, place int")
    found = {r.doc_id: r.text for r in remove_repeated_passages(table).collect()}
    for i, text, _ in rows:
        if i % 2 == 0 or i in (1, 21):
            assert found[i] == text
        else:
            assert len(found[i]) < len(text) - len(passage) / 2 and found[i].startswith(text[:60]) and found[i].endswith(text[-60:])
    assert remove_repeated_passages(table.limit(0)).count() == 0


def test_texts_are_read_once_to_find_passages(spark, words):
    read = spark.sparkContext.accumulator(0)

    def counted(text):
        read.add(1)
        return text

    passage = " ".join(words[:60])
    table = spark.createDataFrame([(i, passage) for i in range(20)], "id long, text string").withColumn("text", F.udf(counted, "string").asNondeterministic()("text"))
    assert repeated_passages(table).count() == 19
    assert read.value == 20


def test_texts_are_moved_once_while_passages_are_removed(spark, words):
    read = spark.sparkContext.accumulator(0)

    def counted(text):
        read.add(1)
        return text

    passage = " ".join(words[:60])
    table = spark.createDataFrame([(i, passage) for i in range(20)], "doc_id long, text string").withColumn("text", F.udf(counted, "string").asNondeterministic()("text"))
    left = remove_repeated_passages(table)
    before = read.value
    assert sorted(map(tuple, left.collect())) == [(0, passage)] + [(i, "") for i in range(1, 20)]
    assert read.value - before == 20


def test_lines_that_never_stood_together_before_stay(spark, words):
    draw = random.Random(12)
    lines = [" ".join(draw.choice(words) for _ in range(7)) + ",\n" for _ in range(300)]
    rows = [(i, line + "other words " + str(i)) for i, line in enumerate(lines)] + [(1000, "".join(lines))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, remove_repeated_passages(table).collect())) == rows


def test_repeated_passages_need_no_punctuation_or_spaces(spark, words):
    draw = random.Random(13)
    text = lambda n: " ".join(draw.choice(words) for _ in range(n)) + " "
    signs = lambda n: "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(n))
    plain, chinese, own = text(60), signs(100), [(text(9), text(9), signs(30), signs(30)) for _ in range(20)]
    rows = [(2 * i + k, (a + plain + b, c + chinese + d)[k]) for i, (a, b, c, d) in enumerate(own) for k in (0, 1)]
    found = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == dict(rows[:2]) | {2 * i + k: (a + b, c + d)[k] for i, (a, b, c, d) in enumerate(own) if i for k in (0, 1)}


def test_a_text_that_repeats_itself_keeps_its_first_part(spark, words):
    passage, period = " ".join(words[:60]) + " ", " ".join(words[100:112]) + " "
    rows = [(1, passage * 5), (2, period * 2000), (3, passage)]
    found = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == passage and found[3] == "" and found[2].startswith(period * 2) and len(found[2]) < 600


def test_fingerprints_tell_edits_from_other_texts(documents):
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    order = sorted(texts)
    found = {r.doc_id: r for r in fingerprint_documents(documents).collect()}
    assert sorted(found) == order
    for i, after in zip(order, order[1:] + order[:1]):
        text, cut = texts[i], len(texts[i]) // 4
        edited = text[:len(text) - cut] + texts[after][:cut]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and found[i].n_chars == len(text)
        assert (found[i].fingerprint == found[i].edited_fingerprint) == (text == edited)
        assert (found[i].near_next == 1) == (text == texts[after]) or len(text) < 32
    assert found[4].fingerprint == found[5].fingerprint and found[10].near_edited > 0.7 > found[10].near_next
    assert fingerprint_documents(documents.limit(0)).count() == 0


def test_automaton_agrees_with_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    draw, terms = random.Random(4), {"abcd": 0, "abcde": 1, "bcdeabcd": 2}
    automaton = TermAutomaton(terms)
    for _ in range(3000):
        word = "".join(draw.choice("abcde") for _ in range(draw.randint(1, 9)))
        near = [distance(word, t) for t, most in terms.items() if distance(word, t) <= most]
        assert automaton.edits(word) == min(near, default=None)


def test_toxicity_catches_misspelled_terms_and_spares_others(spark, words):
    # Made-up insults that stand for a learned lexicon.
    draw, insults = random.Random(6), ["grumbleworth", "snotfazzle"]
    text = lambda bad, i: " ".join([*(draw.choice(words) for _ in range(20)), *[insults[i % 2]] * bad])
    rows = [(i, text(i % 5 == 0, i // 5), int(i % 5 == 0)) for i in range(400)]
    labels = spark.createDataFrame([r[::2] for r in rows], "doc_id long, toxic int")
    new = [(1000, text(0, 0) + " Grumblew0rth!", 1), (1001, text(0, 0), 0), (1002, None, 0), (1003, "", 0)]
    table = spark.createDataFrame(rows + new, "doc_id long, text string, truth int")
    found = toxicity_scores(table, labels).collect()
    assert all((r.toxicity >= 0.3) == (r.truth == 1) for r in found) and len(found) == 404
    assert toxicity_scores(table, labels.limit(0)).where("toxicity > 0").count() == toxicity_scores(table.limit(0), labels).count() == 0


def test_terms_that_some_harmless_texts_use_too_are_learned(spark, words):
    # Made-up insults that stand for a learned lexicon; some harmless texts quote them, two use one, and one has a misspelling.
    draw, insults = random.Random(14), ["grumbleworth", "snotfazzle"]
    text = lambda more: " ".join([*(draw.choice(words) for _ in range(20)), more])
    rows = [(i, text(insults[i // 5 % 2] if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(400)]
    rows += [(400 + i, text(f'he said "{insults[i % 2]}" again'), 0) for i in range(20)]
    rows += [(420, text(insults[0]), 0), (421, text(insults[1]), 0), (422, text("grumblewurth"), 0)]
    new = [(1000, text("grumbleworth"), 1), (1001, text("snotfazzle"), 1), (1002, text("Grumblewurth!"), 1), (1003, text('"grumbleworth" they wrote'), 0), (1004, text(""), 0)]
    labels = spark.createDataFrame([r[::2] for r in rows], "doc_id long, toxic int")
    found = toxicity_scores(spark.createDataFrame(rows + new, "doc_id long, text string, truth int"), labels).where("doc_id >= 1000").collect()
    assert {r.doc_id: int(r.toxicity >= 0.3) for r in found} == {r[0]: r[2] for r in new}


def test_quality_uses_text_and_site(spark, words):
    draw = random.Random(8)
    good = lambda: " ".join(draw.choice(words) for _ in range(60))
    rows = [(i, good() if i % 3 else "buy now " * 30, f"s{i % 3 > 0}", None) for i in range(300)] + [(999, None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = table.where("doc_id < 150").select("doc_id", F.when(F.col("doc_id") % 3 > 0, 1).otherwise(0).alias("quality"))
    found = {r.doc_id: r for r in quality_scores(table, labels, F.col("source"), F.col("lang")).collect()}
    assert len(found) == 301 and all(found[i].kept == (i % 3 > 0) for i in range(300))
    assert found[1].site_rate > found[0].site_rate
    assert quality_scores(table.limit(0), labels, F.col("source"), F.col("lang")).count() == 0
