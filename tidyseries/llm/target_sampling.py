"""Draws documents whose words are spread as in a target text, by importance resampling.

Words are hashed to buckets.  A bucket's gain is how much more often the
target text uses it than the corpus does; a document weighs the mean gain of
its words.  Gumbel noise on the weights and a top-k make the draw.

Weights are exact sums, taken on bits: plane p of a document is a bitmap of the
buckets whose count has bit p, and the gains are cut into planes likewise, the
last one for the sign.  Two planes that are ANDed and counted give the
number of buckets that add 2 ** (p + q).
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyseries.llm.quality import LETTER
from tidyseries.llm.running_totals import running_totals
from tidyseries.llm.word_hashes import LOWER, text_bytes
from tidyseries.session import WorkTables, materialize

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
#: Texts handled at a time.
ROWS = 200
#: Longer words are rare, and hashed one by one.
LONG_WORD = 48


def _crc_table() -> np.ndarray:
    """The checksum's effect of each byte: eight steps of division by its polynomial."""
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = (value >> np.uint32(1)) ^ ((value & np.uint32(1)) * np.uint32(0xEDB88320))
    return value


CRC = _crc_table()


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each stretch of bytes: one step for the n-th bytes of all of them together."""
    sizes = ends - starts
    order = np.argsort(-sizes, kind="stable")
    out = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    falling = -sizes[order]
    for place in range(min(LONG_WORD, int(sizes.max(initial=0)))):
        left = int(np.searchsorted(falling, -place))
        own = out[:left]
        out[:left] = CRC[(own ^ data[starts[order[:left]] + place]) & np.uint32(0xFF)] ^ (own >> np.uint32(8))
    result = np.empty_like(out)
    result[order] = ~out
    for i in order[:np.searchsorted(falling, -LONG_WORD)].tolist():
        result[i] = zlib.crc32(data[starts[i]:ends[i]].tobytes())
    return result


def word_buckets(column: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket and the row of every word: runs of letters, digits and signs beyond ASCII, A-Z as a-z."""
    data, rows = text_bytes(column)
    inside, begins_row = LETTER[data], np.zeros(len(data) + 1, bool)
    begins_row[rows] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    starts = np.flatnonzero(inside & (~before | begins_row[:-1]))
    ends = np.flatnonzero(inside & (~after | begins_row[1:])) + 1
    return (checksums(LOWER.astype(np.uint8)[data], starts, ends) % np.uint32(buckets)).astype(np.int64), \
        np.searchsorted(rows, starts, side="right") - 1


def _parts(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def bucket_counts(documents: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often all texts use each bucket; one number per bucket reaches the driver."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for part in _parts(batches):
            total += np.bincount(word_buckets(part.column("text"), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "words"])

    found = (documents.select("text").mapInArrow(count, "bucket long, words long")
             .groupBy("bucket").agg(F.sum("words").alias("words")).toArrow())
    total = np.zeros(buckets, np.int64)
    total[found["bucket"].to_numpy()] = found["words"].to_numpy()
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of the two shares of each bucket, rounded down; each count is raised by one."""
    n = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + float(n)) / ((corpus + 1.0) * (target.sum() + float(n)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def gain_planes(gain: np.ndarray) -> np.ndarray:
    """The bits of the gains in two's complement, from the lowest to the sign, as one bitmap of buckets each."""
    width = int(np.abs(gain).max(initial=0)).bit_length() + 1
    bits = (gain >> np.arange(width)[:, None] & 1).astype(np.uint8)
    padded = np.pad(bits, ((0, 0), (0, -len(gain) % 64)))
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def plane_sums(bucket: np.ndarray, row: np.ndarray, rows: int, planes: np.ndarray) -> np.ndarray:
    """The sum of the gains of each row's words."""
    words = planes.shape[1]
    key, count = np.unique(row * (words * 64) + bucket, return_counts=True)
    total = np.zeros(rows, np.int64)
    signs = [1 << q for q in range(len(planes) - 1)] + [-(1 << (len(planes) - 1))]
    for p in range(int(count.max(initial=0)).bit_length()):
        some = key[count >> p & 1 == 1]
        cell, first = np.unique(some >> 6, return_index=True)
        plane = np.zeros(rows * words, np.uint64)
        plane[cell] = np.bitwise_or.reduceat(np.uint64(1) << (some & 63).astype(np.uint64), first)
        plane = plane.reshape(rows, words)
        for bits, value in zip(planes, signs):
            total += np.bitwise_count(plane & bits).sum(axis=1, dtype=np.int64) * (value << p)
    return total


def _weigher(shared, buckets: int):
    def weigh(batches):
        for part in _parts(batches):
            bucket, row = word_buckets(part.column("text"), buckets)
            n = np.bincount(row, minlength=part.num_rows)
            weight = plane_sums(bucket, row, part.num_rows, shared.value) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n), pa.array(weight)],
                                             names=["doc_id", "n_features", "weight"])
    return weigh


def draw_like_target(documents: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
                     buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every row of ``documents (doc_id, text, ...)``.

    ``target (text, ...)`` is the text to resemble.  Of the documents with at
    least ``least_words`` words that percentage is drawn: those with the
    highest scores, which ``rank`` numbers from 1; the others have none.  Ties
    go to the smaller doc_id.  Texts that are null or without words weigh 0.
    Rows that repeat a doc_id share its noise and are drawn each; null ids come
    first in ties.  An empty target prefers what is rare in the corpus.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long"), "text")
    planes = gain_planes(gains(bucket_counts(docs, buckets), bucket_counts(target, buckets)))
    weighed = docs.mapInArrow(_weigher(spark.sparkContext.broadcast(planes), buckets),
                              "doc_id long, n_features long, weight long")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    with WorkTables(spark, "target-sampling") as tables:
        scored = tables.store(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "scores")
        enough = F.col("n_features") >= least_words
        size = scored.where(enough).count() * percent // 100
        placed = running_totals(scored.withColumns({"_out": ~enough, "_down": -F.col("score"), "_one": F.lit(1).cast("long")}),
                                ["_out", "_down", "doc_id"], {"_before": "_one"}, tables)
        rank = F.when(~F.col("_out") & (F.col("_before") < size), F.col("_before") + 1)
        return materialize(placed.select("doc_id", "n_features", "weight", "score", rank.cast("long").alias("rank")), "target-draw")
