import random

import pytest


@pytest.fixture(scope="session")
def words():
    """Made-up words; a seeded draw of them gives texts that share no long runs."""
    draw = random.Random(5)
    return ["".join(draw.choice("abcdefghij") for _ in range(6)) for _ in range(3000)]


@pytest.fixture(scope="session")
def documents(spark, words):
    """Made-up documents: plain ones, copies, near copies, null and empty texts, a long one, a row given twice, and columns whose names operators use inside."""
    draw = random.Random(7)
    text = lambda n: " ".join(draw.choice(words) for _ in range(n))
    base = text(200)
    near = base.split()
    near[100] = "changed"
    texts = [text(n) + ".\nsecond line, here." for n in (1, 5, 50, 300)] + [base, base, " ".join(near), None, "", " \n ", text(9000), "Zürich 東京 😀 one", "a  b\n\nc"]
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "en", len(t or ""), 1, 2, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, source string, lang string, n_chars long, rank int, size int, part int").cache()
