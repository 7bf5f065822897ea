"""Held-out accuracy of the quality selection, on prose and noise made up for the test."""

import random

from tidyseries.llm.quality import select_quality


def made_up(n):
    rng = random.Random(4)
    words = ["".join(rng.choice("aeioulrnst") for _ in range(rng.randrange(2, 8))) for _ in range(300)]
    for i in range(n):
        good = i % 5 > 0
        text = " ".join(rng.choice(words) + ("" if good else rng.choice(["!!", "###", "$"])) for _ in range(rng.randrange(5, 120)))
        yield i, text if good else text.upper(), int(good)


def test_unlabelled_documents_are_told_apart(spark):
    rows = list(made_up(1500))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, label string").repartition(4)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 3 == 0] + [(None, 1), (7, None), (90000, 0)],
                                   "doc_id long, quality int")
    out = {r.doc_id: r.kept for r in select_quality(docs, labels).collect()}
    assert len(out) == len(rows)
    held_out = [(out[i], q) for i, _, q in rows if i % 3]
    assert sum(kept == bool(q) for kept, q in held_out) / len(held_out) > 0.98


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a"), (3, "b " * 100000), (3, "b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert all(r.kept for r in select_quality(docs, labels).collect())
    assert select_quality(docs, labels).count() == 5
    assert select_quality(docs.limit(0), labels).count() == 0
