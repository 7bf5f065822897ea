"""Selects documents like a labelled target set, by importance resampling.

Two generative models over hashed word and word-pair features, one of the
documents labelled good and one of the whole corpus, give every document its
weight: the mean log ratio of the two per feature.  Labelled documents that
the target model has not seen tell which weight parts good from bad, and so how
many documents to take.  That many are drawn without replacement by Gumbel
top-k: a seeded noise is added to each weight and the largest sums stay.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyseries.llm.running_totals import running_totals
from tidyseries.llm.word_hashes import SPACE, hash_runs, mixed, text_bytes
from tidyseries.session import WorkTables, materialize

#: Hashed features; the models have this size whatever the corpus.
FEATURES = 1 << 16
#: Labelled documents that the target model and the cut are fitted to; more are left out, by a hash of their ids.
MAX_LABELLED = 200_000
#: Scale of the noise; weights of good and bad documents differ by some tenths.
TEMPERATURE = 0.001
#: How much worse it is to lose a good document than to keep a bad one.
LOSS = 4
#: Added to counts, so that rare features say little.
PRIOR = 2.0
#: Texts handled at a time.
ROWS = 1000

LETTER = np.zeros(256, bool)
LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts and the row of each: words, runs of other signs, and neighbouring pairs of these."""
    data, rows = text_bytes(column)
    letter = LETTER[data]
    turns = np.zeros(len(data), bool)
    turns[1:] = letter[1:] != letter[:-1]
    tokens, starts = hash_runs(data, rows, ~SPACE[data], turns)
    row = np.repeat(np.arange(len(column)), np.diff(np.searchsorted(starts, rows)))
    pairs = mixed(tokens[:-1] * np.uint64(3) + tokens[1:])
    within = row[:-1] == row[1:]
    both = np.concatenate([tokens, pairs[within]]) & np.uint64(FEATURES - 1)
    return both.astype(np.int64), np.concatenate([row, row[:-1][within]])


def _labelled(labels: DataFrame) -> pa.Table:
    """``(doc_id, quality, seen)`` sorted by id; half of them, ``seen``, fit the target model and half the cut."""
    drawn = F.xxhash64("doc_id")
    table = (labels.where("doc_id is not null and quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.min("quality").cast("int").alias("quality")).orderBy(drawn, "doc_id").limit(MAX_LABELLED)
             .select("doc_id", "quality", (F.pmod(drawn, F.lit(2)) == 0).alias("seen")).toArrow())
    return table.sort_by("doc_id").combine_chunks()


def _found(ids: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each id stands among the sorted ``known`` ones, and whether it does."""
    valid = ids.is_valid().to_numpy(zero_copy_only=False)
    ids = ids.fill_null(0).to_numpy()
    if not len(known):
        return np.zeros(len(ids), np.int64), np.zeros(len(ids), bool)
    at = np.minimum(np.searchsorted(known, ids), len(known) - 1)
    return at, valid & (known[at] == ids)


def _counter(targets):
    def count(batches):
        whole, target = np.zeros(FEATURES, np.int64), np.zeros(FEATURES, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                feature, row = features(part.column("text"))
                _, chosen = _found(part.column("doc_id"), targets.value)
                whole += np.bincount(feature, minlength=FEATURES)
                target += np.bincount(feature[chosen[row]], minlength=FEATURES)
        some = np.flatnonzero(whole)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(whole[some]), pa.array(target[some])],
                                         names=["feature", "whole", "target"])
    return count


def _scorer(ratios, tests, further):
    def score(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                feature, row = features(part.column("text"))
                total = np.bincount(row, ratios.value[feature], minlength=part.num_rows)
                weight = total / np.maximum(1, np.bincount(row, minlength=part.num_rows))
                known, quality = tests.value
                at, labelled = _found(part.column("doc_id"), known)
                label = pa.array(quality[at] if len(known) else np.zeros(part.num_rows, np.int32), pa.int32(), mask=~labelled)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(weight), label, *map(part.column, further)],
                                                 names=["doc_id", "weight", "label", *further])
    return score


def best_cut(good: np.ndarray, bad: np.ndarray) -> float:
    """The weight that parts the two at the least cost; minus infinity if either is missing."""
    if not len(good) or not len(bad):
        return -np.inf
    good, bad = np.sort(good), np.sort(bad)
    at = np.concatenate([good, bad])
    lost = np.searchsorted(good, at) / len(good)
    kept = 1 - np.searchsorted(bad, at) / len(bad)
    return float(at[np.argmin(LOSS * lost + kept)])


def select_quality(documents: DataFrame, labels: DataFrame, seed: int = 42, further: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, weight, key, kept)`` for every row of ``documents (doc_id, text, ...)``.

    ``labels (doc_id, quality, ...)`` marks some documents as good (1) or bad (0);
    of repeated labels the lower holds.  The draw keeps the largest keys.  Texts
    that are null or without words weigh 0.  Without labels of both kinds all
    documents stay.  The result also has the ``further`` columns of ``documents``,
    whole numbers that can tell rows with equal ids apart.
    """
    spark = documents.sparkSession
    share = spark.sparkContext.broadcast
    docs = documents.select(F.col("doc_id").cast("long"), "text", *further)
    known = _labelled(labels)
    ids, quality, seen = (known[name].to_numpy() for name in ("doc_id", "quality", "seen"))
    counts = (docs.mapInArrow(_counter(share(ids[seen & (quality == 1)])), "feature long, whole long, target long")
              .groupBy("feature").agg(F.sum("whole").alias("whole"), F.sum("target").alias("target")).toArrow())
    whole, target = np.zeros(FEATURES), np.zeros(FEATURES)
    for model, name in ((whole, "whole"), (target, "target")):
        model[counts["feature"].to_numpy()] = counts[name].to_numpy()
    expected = whole * (target.sum() / max(1, whole.sum()))
    ratios = np.log((target + PRIOR) / (expected + PRIOR))
    with WorkTables(spark, "quality") as tables:
        scores = tables.store(docs.mapInArrow(_scorer(share(ratios), share((ids[~seen], quality[~seen])), further),
                                              ", ".join(["doc_id long, weight double, label int", *[f"{c} long" for c in further]])), "scores")
        tests = scores.where("label is not null").select("weight", "label").toArrow()
        weight, label = tests["weight"].to_numpy(), tests["label"].to_numpy()
        cut = best_cut(weight[label == 1], weight[label == 0])
        size = scores.where(F.col("weight") >= F.lit(cut)).count()
        # A uniform number in (0, 1) from the seed and the id, turned into Gumbel noise.
        uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        keyed = scores.select("doc_id", *further, "weight", (F.col("weight") - TEMPERATURE * F.log(-F.log(uniform))).alias("key"))
        ranked = running_totals(keyed.withColumns({"_down": -F.col("key"), "_one": F.lit(1).cast("long")}),
                                ["_down", "doc_id", *further], {"_before": "_one"}, tables)
        return materialize(ranked.select("doc_id", "weight", "key", (F.col("_before") < size).alias("kept"), *further), "quality")
