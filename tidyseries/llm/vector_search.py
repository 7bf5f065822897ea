"""Exact top-k search by integer inner product, as columnar branch and bound.

Vectors lie in vertical layout, one row per dimension.  For a block of queries
and a block of candidates, inner products grow by a few dimensions at a time.
After each step a candidate stays only if its product so far, plus the most
that the remaining dimensions can add (the product of the remaining norms),
reaches the k-th best score of some query; the survivors are compacted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of queries and of candidates.
QUERY_BLOCK = 512
BLOCK = 4096
#: Dimensions added between two rounds of pruning.
STEP = 16


def integer_components(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of every component x, taken as double; null if any component is null or not finite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, whole)


def _blocks(size: int):
    """Packs rows ``(vec_id, vector)`` into blocks of equal dimension: ids, and components dimension by dimension."""
    def pack(batches):
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for dims in np.unique(lengths):
                same = batch.filter(pa.array(lengths == dims))
                for at in range(0, same.num_rows, size):
                    part = same.slice(at, size)
                    flat = part.column("vector").flatten().to_numpy().reshape(part.num_rows, dims)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([int(dims)], pa.int32()), pa.array([part.column("vec_id").to_numpy().tobytes()]),
                        pa.array([np.ascontiguousarray(flat.T).tobytes()])], names=["dims", "ids", "columns"])
    return pack


def _remaining_norms(columns: np.ndarray) -> np.ndarray:
    """For each dimension, the norm of what lies from there on."""
    squares = np.cumsum(np.square(columns[::-1]), axis=0)[::-1]
    return np.sqrt(np.vstack([squares, np.zeros(columns.shape[1])]))


def best_in_block(query_ids, queries, ids, columns, k: int):
    """The k best candidates of each query, itself left out: ``(query number, candidate number, score)``, ties to smaller ids.

    Candidates with the same id and score count once.
    """
    # Bounds rest on one candidate of each id, so that k different ones reach them.
    single = np.zeros(len(ids), bool)
    single[np.unique(ids, return_index=True)[1]] = True

    def ranked(scores, among):
        scores = np.where(query_ids[:, None] == ids[among][None, :], -np.inf, scores)
        once = scores if single[among].all() else scores[:, single[among]]
        if once.shape[1] > k:
            least = np.partition(once, once.shape[1] - k, axis=1)[:, -k]
        else:
            least = np.full(len(scores), -np.inf)
        return scores, least

    dims, count = columns.shape
    rest, query_rest = _remaining_norms(columns), _remaining_norms(queries)
    # The scores of the longest vectors give each query a first bound.
    longest = np.argsort(-rest[0], kind="stable")
    longest = longest[single[longest]][:max(4 * k, count // 16)]
    _, bound = ranked(queries.T @ columns[:, longest], longest)
    alive, partial, start = np.arange(count), np.zeros((queries.shape[1], count)), 0
    while start < dims and len(alive):
        stop = min(dims, start + STEP)
        partial += queries[start:stop].T @ columns[start:stop, alive]
        if stop < dims:
            most = partial + query_rest[stop][:, None] * rest[stop][alive][None, :]
            # The slack covers the rounding of the norms.
            keep = (most * (1 + np.sign(most) * 1e-9) + 1e-6 >= bound[:, None]).any(axis=0)
            if keep.mean() < 0.9:
                alive, partial = alive[keep], partial[:, keep]
        start = stop
    scores, least = ranked(partial, alive)
    query, at = np.nonzero((scores >= np.maximum(least, bound)[:, None]) & np.isfinite(scores))
    score = scores[query, at]
    order = np.lexsort((ids[alive[at]], -score, query))
    query, at, score = query[order], at[order], score[order]
    found = ids[alive[at]]
    new = np.ones(len(query), bool)
    new[1:] = (query[1:] != query[:-1]) | (score[1:] != score[:-1]) | (found[1:] != found[:-1])
    query, at, score = query[new], at[new], score[new]
    first = np.searchsorted(query, query)
    top = np.arange(len(query)) - first < k
    return query[top], alive[at[top]], score[top]


def _search(k: int):
    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                dims = row["dims"]
                query_ids, ids = (np.frombuffer(row[name], np.int64) for name in ("query_ids", "ids"))
                queries, columns = (np.frombuffer(row[name]).reshape(dims, n) for name, n in
                                    (("queries", len(query_ids)), ("columns", len(ids))))
                query, found, score = best_in_block(query_ids, queries, ids, columns, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[query]), pa.array(ids[found]), pa.array(score.astype(np.int64))],
                    names=["query_id", "vec_id", "score"])
    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query its k highest scores among ``vectors``, ties to smaller ids.

    Both tables hold ``vec_id`` and ``vector``, an array of whole numbers as
    doubles whose products stay below 2**53.  Null ids and vectors, and pairs of
    different dimension, take no part; a query never finds its own vec_id.  Rows
    that repeat a vec_id with an equal score count once.  Every query meets
    every vector, block by block; a block of either side has a fixed size.
    """
    def packed(table: DataFrame, size: int) -> DataFrame:
        return (table.select(F.col("vec_id").cast("long"), "vector").where("vec_id is not null and vector is not null")
                .mapInArrow(_blocks(size), "dims int, ids binary, columns binary"))

    # Candidates are dealt into parts; each query block goes to all of them.
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = (packed(queries, QUERY_BLOCK).withColumnsRenamed({"ids": "query_ids", "columns": "queries"})
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    dealt = packed(vectors, BLOCK).withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (dealt.join(asked, ["dims", "part"]).select("dims", "ids", "columns", "query_ids", "queries")
            .mapInArrow(_search(k), "query_id long, vec_id long, score long").distinct()
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
