"""Resampling towards a target text against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from tidyseries.llm.target_sampling import draw_like_target, gain_planes, plane_sums

BUCKETS = 10_000
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return [zlib.crc32(w.encode()) % BUCKETS for w in WORD.findall(lower)]


def expected(rows, target):
    corpus, wanted = Counter(), Counter()
    for _, text in rows:
        corpus.update(words(text))
    for text in target:
        wanted.update(words(text))
    big_s, big_t = corpus.total(), wanted.total()
    out = []
    for doc, text in rows:
        own = words(text)
        gain = [math.floor(1000 * math.log((wanted[b] + 1) * (big_s + BUCKETS) / ((corpus[b] + 1) * (big_t + BUCKETS))))
                for b in own]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        out.append([doc, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))])
    able = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    ranks = {id(r): i + 1 for i, r in enumerate(able[:len(able) * 10 // 100])}
    return [(*r, ranks.get(id(r))) for r in out]


def test_weights_scores_and_ranks(spark):
    drawn = random.Random(5)
    vocabulary = ["Éa", "the", "The", "x1", "naïve", "日本", "of", "W" * 70, "a-b", "it's", "Zz"] + [f"w{i}" for i in range(300)]
    rows = [(i, drawn.choice([" ", "\n", "-"]).join(drawn.choices(vocabulary, k=drawn.randrange(60)))) for i in range(600)]
    rows += [(600, None), (601, ""), (602, "--- !"), (603, "the " * 70_000), (None, "the of " * 20), (5, rows[5][1])]
    target = ["the naïve of w1 w2 w3", None, "w1 " * 50]
    frame = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, rank int, bucket string")
    got = draw_like_target(frame.repartition(5), spark.createDataFrame([(t,) for t in target], "text string"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    key = lambda r: (r[0] is None, r[0] or 0, r[4] or 0)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(expected(rows, target), key=key)
    assert draw_like_target(frame.limit(0), frame).count() == 0
    assert draw_like_target(frame, frame.limit(0)).count() == len(rows)


def test_planes_sum_exactly():
    drawn = np.random.default_rng(3)
    gain = drawn.integers(-20_000, 20_000, 130)
    row, bucket = drawn.integers(0, 7, 5000), drawn.integers(0, 130, 5000) ** 2 % 130
    want = np.bincount(row, gain[bucket], 8).astype(int)
    assert plane_sums(bucket, row, 8, gain_planes(gain)).tolist() == want.tolist()
