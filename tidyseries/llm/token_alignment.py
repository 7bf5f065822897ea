"""Aligns the tokens that two vocabularies make of the same texts.

Tokens are intervals of bytes.  Sorted by where they start, those of both
vocabularies fall into groups: a group ends where the next token starts at or
after the end of all before it, so that both vocabularies have a boundary
there.  Within a group each token of one side is linked with each of the other.
How many documents link two tokens tells which ones stand for each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyseries.llm.vocabularies import BytePairs, Pieces, read_ranks, text_parts
from tidyseries.session import WorkTables, materialize

#: At most so many pairs of tokens, the most frequent ones, are sent to all tasks; the others are joined.
FREQUENT = 1_000_000

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "a array<int>, b array<int>, links array<long>")


def _sizes(tokens: list[bytes]) -> np.ndarray:
    return np.array([len(token) for token in tokens], np.int64)


def _labels(size_a: int, size_b: int) -> pa.Array:
    """Every id with what can follow it: ``,`` within a side, ``|`` after A's, ``;`` after B's."""
    return pa.array([f"{i}{sign}" for size, signs in ((size_a, ",|"), (size_b, ",;")) for sign in signs for i in range(size)])


def token_groups(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, given ids that cover the same bytes, and the size of every id."""
    starts, ends = [], []
    for ids, sizes in ((a, size_a), (b, size_b)):
        ends.append(np.cumsum(sizes[ids]))
        starts.append(ends[-1] - sizes[ids])
    start, end = np.concatenate(starts), np.concatenate(ends)
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    opens = np.zeros(len(order), np.int64)
    opens[1:] = start[order][1:] >= reach[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(opens)
    return group[:len(a)], group[len(a):]


def _bounds(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


def _distinct(group: np.ndarray, ids: np.ndarray, groups: int, all_ids: bool):
    """The ids of each group once, or all as they are; how often each counts, their groups, and where each group's begin."""
    if all_ids:
        return ids, np.ones(len(ids), np.int64), group, _bounds(np.bincount(group, minlength=groups))
    key, times = np.unique(group << 32 | ids, return_counts=True)
    return key & 0xFFFFFFFF, times, key >> 32, _bounds(np.bincount(key >> 32, minlength=groups))


def linked_ids(group_a, group_b, a, b, document: np.ndarray):
    """``(document, a, b, links)``: each pair of ids that a document links, and how many of its tokens do so."""
    # Most groups are small; only long ones, which repeat ids, are worth sorting first.
    in_a, in_b = (np.bincount(group, minlength=len(document)) for group in (group_a, group_b))
    few = int((in_a * in_b).sum()) <= 4 * (len(a) + len(b))
    ids_a, times_a, own, _ = _distinct(group_a, a, len(document), few)
    ids_b, times_b, _, begins = _distinct(group_b, b, len(document), few)
    width = np.diff(begins)[own]
    first = np.repeat(np.arange(len(own)), width)
    second = np.arange(len(first)) - np.repeat(_bounds(width)[:-1] - begins[own], width)
    span = int(b.max(initial=0)) + 1
    pair = ids_a[first] * span + ids_b[second]
    place = document[own][first]
    # Two ids and a row of a part fit into 64 bits.
    key = place * (span * (int(a.max(initial=0)) + 1)) + pair
    order = np.argsort(key)
    key, pair, place = key[order], pair[order], place[order]
    new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
    links = np.add.reduceat((times_a[first] * times_b[second])[order], new) if len(new) else np.zeros(0, np.int64)
    return place[new], pair[new] // span, pair[new] % span, links


def _lists(rows: int, row: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = _bounds(np.bincount(row, minlength=rows))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def _aligner(shared):
    def align(batches):
        ranks, model = shared.value
        encoders = BytePairs(ranks), Pieces(model)
        size_a, size_b = (_sizes(encoder.tokens) for encoder in encoders)
        token_b = encoders[1].tokens.__getitem__
        labels = _labels(len(size_a), len(size_b))
        for part in text_parts(batches):
            rows, ids = part.num_rows, ([], [])
            for cell in part.column("text"):
                text = cell.as_py() or ""
                own = [[], encoders[1].encode(text)]
                # Byte pairs give every text back; pieces may not.
                if text and b"".join(map(token_b, own[1])) == (" " + text).encode():
                    own[0] = encoders[0].encode(" " + text)
                else:
                    own[1] = []
                for all_ids, side in zip(ids, own):
                    all_ids.append(np.array(side, np.int64))
            n_a, n_b = (np.array([len(side) for side in all_ids], np.int64) for all_ids in ids)
            a, b = map(np.concatenate, ids)
            group_a, group_b = token_groups(a, b, size_a, size_b)
            groups = int(group_a[-1]) + 1 if len(a) else 0
            in_a, in_b = (np.bincount(group, minlength=groups) for group in (group_a, group_b))
            until_a, until_b = _bounds(in_a), _bounds(in_b)
            document = np.searchsorted(_bounds(n_a), until_a[:-1], side="right") - 1
            n_groups = np.bincount(document, minlength=rows)
            links = _bounds(in_a * in_b)[_bounds(n_groups)]

            # Groups are written one after the other, A's tokens before B's; the last of each side ends with its own sign.
            written = np.empty(len(a) + len(b), np.int64)
            last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
            last_a[until_a[1:] - 1], last_b[until_b[1:] - 1] = 1, 1
            written[np.arange(len(a)) + until_b[group_a]] = a + last_a * len(size_a)
            written[np.arange(len(b)) + until_a[group_b + 1]] = b + last_b * len(size_b) + 2 * len(size_a)
            ends = pa.array(_bounds(n_a + n_b), pa.int32())
            listed = pc.ascii_rtrim(pc.binary_join(pa.ListArray.from_arrays(ends, labels.take(pa.array(written))), ""), characters=";")

            row, ids_a, ids_b, times = linked_ids(group_a, group_b, a, b, document)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(np.diff(links)), listed,
                 _lists(rows, row, ids_a, pa.int32()), _lists(rows, row, ids_b, pa.int32()), _lists(rows, row, times, pa.int64())],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "a", "b", "links"])
    return align


def align_tokens(documents: DataFrame, vocabulary: str, model: str) -> DataFrame:
    """The aligned tokens of every row of ``documents (doc_id, text, ...)``.

    ``vocabulary`` is a byte-pair rank file (A), ``model`` a sentence-piece model
    (B).  A space is put before each text, as B does itself.  ``groups`` reads
    ``a1,a2|b1;a3|b2,b3``: the ids of A and of B in each group.  ``a``, ``b`` and
    ``links`` list the pairs of ids that the document links, and how often.

    Texts that are null or empty, or that a vocabulary does not give back byte by
    byte, have no tokens.  Rows may repeat.
    """
    spark = documents.sparkSession
    with open(model, "rb") as pieces:
        shared = spark.sparkContext.broadcast((read_ranks(vocabulary), pieces.read()))
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_aligner(shared), ALIGNED)


def _count_pairs(batches):
    for batch in batches:
        a, b = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("a", "b"))
        key, documents = np.unique(a << 32 | b, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(key >> 32, pa.int32()), pa.array(key & 0xFFFFFFFF, pa.int32()), pa.array(documents)],
                                         names=["a", "b", "documents"])


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(a, b, documents)``: how many rows of ``aligned (a, b, ...)`` link two ids; a table that translates tokens."""
    return (aligned.select("a", "b").mapInArrow(_count_pairs, "a int, b int, documents long")
            .groupBy("a", "b").agg(F.sum("documents").alias("documents")))


def _frequent_from(counts: DataFrame, limit: int) -> int:
    """The least power of two so that at most ``limit`` pairs have as many documents."""
    doublings = counts.groupBy(F.floor(F.log2("documents")).cast("int").alias("doubling")).count().collect()
    least, total = 62, 0
    for doubling, pairs in sorted(doublings, reverse=True):
        total += pairs
        if total > limit:
            break
        least = doubling
    return 1 << least


def _scorer(shared):
    def score(batches):
        keys, documents, best = shared.value
        for batch in batches:
            a, b, links = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("a", "b", "links"))
            row = np.repeat(np.arange(batch.num_rows), batch.column("a").value_lengths().to_numpy())
            key = a << 32 | b
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            known = keys[at] == key
            sums = [np.diff(_bounds(np.where(known, links * value[at], 0))[_bounds(np.bincount(row, minlength=batch.num_rows))])
                    for value in (best, documents)]
            rest = [_lists(batch.num_rows, row[~known], values[~known], kind)
                    for values, kind in ((a, pa.int32()), (b, pa.int32()), (links, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("_row"), *map(pa.array, sums), *rest],
                                             names=["_row", "n_best", "count_sum", "a", "b", "links"])
    return score


def score_links(aligned: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Adds to ``aligned (a, b, links, ...)`` how well its links agree with the whole corpus, in place of these columns.

    A link counts as many documents as hold its pair of ids.  ``count_sum`` adds
    these up; ``n_best`` is the number of links whose A id has no other partner
    in more documents.  Both are 0 without links.

    Pairs in many documents are looked up in a table that all tasks hold, of at
    most ``frequent`` pairs.  Only the others are shuffled and joined.
    """
    spark = aligned.sparkSession
    kept = [name for name in aligned.columns if name not in ("a", "b", "links")]
    with WorkTables(spark, "token-links") as tables:
        stored = tables.store(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
        counts = tables.store(pair_counts(stored), "counts")
        # One row per id of the vocabulary.
        highest = F.broadcast(counts.groupBy("a").agg(F.max("documents").alias("_highest")))
        rated = counts.join(highest, "a").select("a", "b", "documents", (F.col("documents") == F.col("_highest")).cast("long").alias("best"))
        least = _frequent_from(counts, frequent)
        found = (rated.where(F.col("documents") >= least)
                 .select((F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")).alias("key"), "documents", "best").toArrow())
        columns = [found[name].to_numpy() for name in ("key", "documents", "best")]
        order = np.argsort(columns[0])
        # A last entry that no pair equals keeps the table from being empty.
        shared = spark.sparkContext.broadcast([np.append(values[order], end) for values, end in zip(columns, (1 << 62, 0, 0))])
        scored = tables.store(stored.select("_row", "a", "b", "links").mapInArrow(
            _scorer(shared), "_row long, n_best long, count_sum long, a array<int>, b array<int>, links array<long>"), "scored")
        rare = (scored.select("_row", F.inline(F.arrays_zip("a", "b", "links")))
                .join(rated.where(F.col("documents") < least), ["a", "b"])
                .select("_row", (F.col("links") * F.col("best")).alias("n_best"), (F.col("links") * F.col("documents")).alias("count_sum")))
        sums = (scored.select("_row", "n_best", "count_sum").unionAll(rare)
                .groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
        return materialize(stored.select(*kept, "_row").join(sums, "_row").drop("_row"), "token-links")
