"""Benchmark passages against comparing every window, on texts made up for the test."""

import random
from collections import Counter

import numpy as np

from tidyseries.llm import decontamination
from tidyseries.llm.decontamination import RADIUS, Items, find_benchmark_passages, without_benchmark_passages


def shingles(words):
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def test_every_similar_window_is_found(spark):
    rng = random.Random(6)
    word = lambda: "w%d" % rng.randrange(2000)
    items = [(i, " ".join(word() for _ in range(rng.randrange(15, 70)))) for i in range(30)] + [(90, None), (91, ""), (92, "Two words")]
    rows = [(1000, None), (1001, ""), (1002, "two WORDS"), (1003, "here are two words more"), (None, "x")]
    for doc in range(200):
        words = [word() for _ in range(rng.choice([0, 20, 60]))]
        passage = rng.choice(items[:30])[1].split()
        for _ in range(rng.randrange(4)):
            passage[rng.randrange(len(passage))] = word()
        at = rng.randrange(len(words) + 1)
        rows.append((doc, " ".join(words[:at] + passage[doc % 3:] + words[at:]).upper()))
    want = {(1002, 92)}
    for doc, text in rows[5:]:
        words = text.lower().split()
        for item, passage in items[:30]:
            own = passage.split()
            for at in range(max(1, len(words) - len(own) + 1)):
                a, b = shingles(own), shingles(words[at:at + len(own)])
                common = (a & b).total()
                if common >= 0.8 * (a.total() + b.total() - common):
                    want.add((doc, item))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, item_id int").repartition(3)
    benchmark = spark.createDataFrame(items + items[:2], "item_id long, text string")
    found = find_benchmark_passages(docs, benchmark).collect()
    assert len(want) > 40 and {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want)
    clean = without_benchmark_passages(docs, benchmark)
    assert clean.count() == len(rows) - len({doc for doc, _ in want})
    assert find_benchmark_passages(docs, benchmark.limit(0)).count() == 0
    assert find_benchmark_passages(docs.limit(0), benchmark).count() == 0


def test_blocks_of_items_and_windows_change_nothing(spark, monkeypatch):
    rng = random.Random(9)
    items = [(i, " ".join("w%d" % rng.randrange(300) for _ in range(rng.randrange(5, 30)))) for i in range(40)]
    rows = [(i, " ".join(items[(i + j) % 40][1] for j in range(i % 9))) for i in range(60)]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(find_benchmark_passages(docs, benchmark).collect())
    monkeypatch.setattr(decontamination, "MAX_ITEMS", 7)
    assert sorted(find_benchmark_passages(docs, benchmark).collect()) == whole and len(whole) > 200
    words = np.arange(5000, dtype=np.uint64)
    prints = decontamination.fingerprints(words, 30)
    monkeypatch.setattr(decontamination, "WINDOWS", 64)
    assert len(prints) == 4971 and (decontamination.fingerprints(words, 30) == prints).all()


def test_items_that_share_a_text_are_all_found(spark):
    words = ["w%d" % i for i in range(100)]
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i in range(20)], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(words[:50] + ["changed"] + words[51:]))], "doc_id long, text string")
    found = {r.item_id: r.similarity for r in find_benchmark_passages(docs, benchmark).collect()}
    assert found == dict.fromkeys(range(20), 91 / 101)


def test_texts_shorter_than_an_item_are_compared_whole(spark):
    words = ["w%d" % i for i in range(50)]
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    docs = spark.createDataFrame([(n, " ".join(words[n:])) for n in (1, 9, 10)], "doc_id long, text string")
    found = {r.doc_id: (r.similarity, r.first_word) for r in find_benchmark_passages(docs, benchmark).collect()}
    assert found == {1: (45 / 46, 0), 9: (37 / 46, 0)}


def test_blocks_find_all_fingerprints_within_the_radius():
    rng = np.random.default_rng(2)
    items = Items(list(range(200)), [" ".join(map(str, rng.integers(0, 99, 20))) for _ in range(200)])
    for i in range(200):
        flipped = int(items.prints[i])
        for bit in rng.permutation(64)[:RADIUS].tolist():
            flipped ^= 1 << bit
        assert items.within_radius(flipped) == [j for j in range(200) if (int(items.prints[j]) ^ flipped).bit_count() <= RADIUS]
        assert i in items.within_radius(flipped)


def test_clean_documents_are_kept_with_many_blocks(spark, monkeypatch):
    rng = random.Random(3)
    items = [(i, " ".join("w%d" % rng.randrange(500) for _ in range(rng.randrange(5, 40)))) for i in range(50)]
    rows = [(i, f"start {i} " + (items[i % 50][1] if i % 3 else "w1 w2")) for i in range(300)]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(decontamination, "MAX_ITEMS", 4)
    clean = without_benchmark_passages(docs, benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == list(range(0, 300, 3))
    assert clean.schema == docs.schema
