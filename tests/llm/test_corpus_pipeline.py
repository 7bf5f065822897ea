"""Filtering stages on rows with null and repeated ids, made up for the test."""

import os
import random

import corpus_pipeline


def test_rows_are_judged_one_by_one(spark, scratch):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(None, text("item")), (1, text("item")), (1, text("good")), (2, text("copy")), (2, text("copy")), (None, text("copy"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, text("item"))], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    single = corpus_pipeline.one_of_each_group(spark, docs, scratch)
    assert sorted((r.doc_id or 0, r.text) for r in single.collect() if "item" not in r.text) == [(1, text("good")), (2, text("copy"))]
    clean = corpus_pipeline.without_benchmarks(spark, docs, scratch)
    assert sorted((r.doc_id or 0, r.text) for r in clean.collect()) == sorted((i or 0, t) for i, t in rows[2:])


def test_quality_rejects_single_rows(spark, scratch):
    rows = [(i, ("fine words here " if i % 2 else "bad spam text ") * 20) for i in range(200)]
    rows += [(None, "bad spam text " * 20), (1, "bad spam text " * 20)]
    spark.createDataFrame([(i, i % 2) for i in range(2, 200)], "doc_id long, quality int").write.parquet(
        os.path.join(scratch, "labels.parquet"))
    kept = corpus_pipeline.good_quality(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch).collect()
    assert sorted(r.doc_id for r in kept) == list(range(1, 200, 2)) and all("fine" in r.text for r in kept)


def test_all_stages_in_turn(spark, scratch):
    drawn = random.Random(3)
    text = lambda: " ".join("w%d" % drawn.randrange(3000) for _ in range(40))
    item = text()
    rows = [(i, text(), "en" if i % 2 else "de", f"src{i % 3}") for i in range(300)]
    rows += [(300 + i, rows[i][1] + " more", "en", "src1") for i in range(20)] + [(400, f"start {item} end", "en", "src1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "'kept' as domain", "1 as row")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(os.path.join(scratch, "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    out = corpus_pipeline.run(spark, scratch)
    assert out.columns == [*docs.columns, "shard"]
    found = out.collect()
    # Without labels quality drops nothing; the mix takes a part of the larger sources.
    assert {r.doc_id for r in found} <= set(range(300)) and len({r.doc_id for r in found}) > 200
    assert all((r.text, r.domain, r.row) == (rows[r.doc_id][1], "kept", 1) and 0 <= r.shard < 40 for r in found)
