"""Near duplicates in dense regions, against a comparison of all pairs."""

import random

import numpy as np
import pytest

from flightmart.llm import near_duplicates
from flightmart.llm.near_duplicates import shared_members, shingles, similar_groups


def smallest_reachable(texts, width, percent):
    """The smallest linked text of each, from a comparison of every pair."""
    sets = [set(shingles(t, width).tolist()) for t in texts]
    least = list(range(len(texts)))

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            y = sets[j]
            if min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)) > 0:
                both = len(x & y)
                if 100 * both >= percent * (len(x) + len(y) - both):
                    a, b = sorted((root(i), root(j)))
                    least[b] = a
    return [root(i) for i in range(len(texts))]


@pytest.mark.parametrize("tile", [1024, 100])
def test_a_template_holds_its_copies_together(spark, words, monkeypatch, tile):
    """Made-up forms: each filled-in copy is like the template and unlike the other copies."""
    monkeypatch.setattr(near_duplicates, "TILE", tile)
    draw = random.Random(1)
    template = [draw.choice(words) for _ in range(200)]
    texts = []
    for i in range(800):
        copy = list(template)
        for at in draw.sample(range(0, 200, 4), 10):
            copy[at] = f"filled{i}x{at}"
        texts.append(" ".join(copy))
    texts.append(" ".join(template))
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(7)
    assert {r.component_id for r in similar_groups(rows, width=2).collect()} == {0}


def test_groups_equal_a_comparison_of_all_pairs(spark, words):
    """Made-up families of texts that drift apart, so that chains, stars and near misses of all sizes occur."""
    draw, texts = random.Random(6), []
    for family in range(60):
        first = [draw.choice(words) for _ in range(draw.randint(30, 120))]
        members = [first]
        for _ in range(draw.choice([0, 1, 3, 10, 100])):
            copy = list(draw.choice(members[:draw.choice([1, 1, 50])]))
            for at in draw.sample(range(len(copy)), int(len(copy) * draw.choice([0.02, 0.05, 0.08, 0.12]))):
                copy[at] = draw.choice(words)
            members.append(copy)
        texts += [" ".join(m) for m in members]
    draw.shuffle(texts)
    found = {r.doc_id: r.component_id for r in similar_groups(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), width=2).collect()}
    assert [found[i] for i in range(len(texts))] == smallest_reachable(texts, 2, 80)


def test_shared_members_of_sets_wider_than_a_matrix():
    draw = np.random.default_rng(2)
    x, y = ([np.unique(draw.integers(0, 30_000, n).astype(np.uint64)) for n in draw.integers(1, 9000, rows)] for rows in (5, 7))
    assert shared_members(x, y).tolist() == [[len(np.intersect1d(p, q)) for q in y] for p in x]
    assert shared_members([np.array([1], np.uint64)], [np.array([2], np.uint64)]).tolist() == [[0]]
