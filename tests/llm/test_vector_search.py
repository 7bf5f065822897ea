"""Top-k search against all inner products, on vectors made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from tidyseries.llm.vector_search import best_in_block, integer_components, top_k


def test_best_scores_with_ties_nulls_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=24) * 0.2]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(30)] + [(400, None), (401, [0.5, None] * 12), (402, [float("nan")] * 24),
                                                         (403, [float("inf")] * 24), (None, rows[0][1]), (404, [1.0])]
    rows.append(rows[5])
    frame = (spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
             .withColumn("vector", integer_components(F.col("embedding"))))
    got = {}
    for r in top_k(frame, frame.where("vec_id % 20 = 0"), 20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 64) for i, v in rows
             if i is not None and v and None not in v and np.isfinite(v).all() and len(v) == 24}
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        assert got.pop(q) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert not got


def test_pruned_block_equals_full_products():
    rng = np.random.default_rng(1)
    columns = np.floor(rng.normal(size=(64, 3000)) * np.exp(rng.normal(size=3000)) * 9)
    queries, ids = columns[:, :40].copy(), np.arange(3000)
    query, at, score = best_in_block(ids[:40], queries, ids, columns, 10)
    for q in range(40):
        full = queries[:, q] @ columns
        want = sorted((-full[i], i) for i in range(3000) if i != q)[:10]
        assert [(-s, i) for s, i in zip(score[query == q], at[query == q])] == want


def test_repeated_rows_take_no_places():
    rng = np.random.default_rng(5)
    columns = np.floor(rng.normal(size=(24, 200)) * 9)
    columns[:, 0] *= 5
    ids = np.concatenate([np.arange(200), np.arange(200), np.zeros(50, int), [7, 7]])
    columns = np.hstack([columns, columns, np.repeat(columns[:, :1], 50, axis=1), columns[:, 8:10]])
    queries = columns[:, 20:40].copy()
    query, at, score = best_in_block(ids[20:40], queries, ids, columns, 20)
    for q in range(20):
        want = sorted({(-s, i) for s, i in zip(queries[:, q] @ columns, ids) if i != 20 + q})[:20]
        assert [(-s, i) for s, i in zip(score[query == q], ids[at[query == q]])] == want


def test_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert top_k(frame, frame).count() == 0
