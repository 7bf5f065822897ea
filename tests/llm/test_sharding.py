"""Shards of whole tables: balance, contiguity and slots."""

import random

from pyspark.sql import functions as F

from tidyseries.llm.sharding import document_size, place_by_bytes, shard_documents


def test_shards_are_contiguous_balanced_and_gapless(spark):
    rng = random.Random(2)
    rows = [(i * 3, "é" * rng.choice([0, 5, 40, 900])) for i in range(500)] + [(7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).withColumn("shard", F.lit("x"))
    placed = place_by_bytes(docs.select("doc_id", document_size(F.col("text")).alias("size")), 8)
    out = sorted(placed.collect())
    sizes = {i: 16 + len((t or "").encode()) for i, t in rows}
    assert {r.doc_id: r.size for r in out} == sizes
    assert [(r.shard, r.slot) for r in out] == sorted((r.shard, r.slot) for r in out)
    for shard in range(8):
        own = [r for r in out if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(sizes.values()) / 8) <= max(sizes.values())
    whole = shard_documents(docs, 8).collect()
    assert {(r.doc_id, r.shard) for r in whole} == {(r.doc_id, r.shard) for r in out} and len(whole) == len(rows)


def test_few_equal_and_null_rows(spark):
    items = spark.createDataFrame([(1, 20), (1, 20), (None, 16)], "doc_id long, size long")
    assert place_by_bytes(items, 40).count() == 3
    assert place_by_bytes(items.limit(0), 40).count() == 0
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    out = shard_documents(docs, 40).collect()
    assert len(out) == 3 and len({r.shard for r in out if r.doc_id}) == 1
    assert shard_documents(docs.limit(0), 40).count() == 0
