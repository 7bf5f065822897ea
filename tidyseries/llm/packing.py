"""Packs tokenized documents into as few training sequences as it can, by best-two-fit.

A sequence is filled greedily, always with the longest piece that still fits.
Then its shortest piece makes room for two others that fill the sequence
better, as long as there are such.

What fits depends on lengths alone, and these are at most the sequence length.
So the sequences are laid out once, from the number of pieces of each length: a
layout holds for as many sequences as the pieces last.  The pieces are then
numbered by length, over the whole corpus, and each finds its place from its number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyseries.llm.running_totals import running_totals
from tidyseries.llm.vocabularies import BytePairs, read_ranks, text_parts
from tidyseries.session import WorkTables, materialize

SEQUENCE = 2048
#: The token that ends every document.
END = 0


def token_pieces(documents: DataFrame, vocabulary: str, limit: int = SEQUENCE, end: int = END) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: the tokens of ``documents (doc_id, text, ...)``, each ended by ``end``.

    Documents of more than ``limit`` tokens are cut into pieces of that length;
    only the first may be shorter.  ``ids`` are unsigned 32-bit numbers, the
    lowest byte first.  Null texts are empty.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def cut(batches):
        encoder = BytePairs(ranks.value)
        for part in text_parts(batches):
            own = [np.append(encoder.encode(text.as_py() or ""), end).astype("<u4") for text in part.column("text")]
            sizes = np.array([len(ids) for ids in own], np.int64)
            pieces = -(-sizes // limit)
            row = np.repeat(np.arange(len(own)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            # All but the first piece are full.
            first = (sizes - (pieces - 1) * limit)[row]
            start = np.where(piece > 0, first + (piece - 1) * limit, 0)
            length = np.where(piece > 0, limit, first)
            ends = np.concatenate([[0], 4 * np.cumsum(length)]).astype(np.int32)
            ids = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(own))])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), ids],
                names=["doc_id", "piece", "start", "length", "ids"])

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary"))


def _fill(left: np.ndarray, limit: int) -> dict[int, int]:
    """How many pieces of each length the next sequence takes; ``left[n]`` of length n are there to take."""
    taken: dict[int, int] = {}
    free = limit
    lengths = np.flatnonzero(left[:free + 1])
    while len(lengths):
        longest = int(lengths[-1])
        taken[longest] = min(int(left[longest]), free // longest)
        free -= taken[longest] * longest
        lengths = lengths[:np.searchsorted(lengths, min(free, longest - 1), side="right")]
    while free and taken:
        shortest = min(taken)
        rest = left.copy()
        for length, n in taken.items():
            rest[length] -= n
        room = free + shortest
        there = np.flatnonzero(rest[:room])
        if not len(there):
            break
        # For each piece the longest second one that fits beside it; two of one length need two pieces.
        at = np.searchsorted(there, room - there, side="right") - 1
        at -= (at == np.arange(len(there))) & (rest[there] < 2)
        pair = np.where(at >= 0, there + there[at], 0)
        best = int(pair.argmax())
        if pair[best] <= shortest:
            break
        taken[shortest] -= 1
        if not taken[shortest]:
            del taken[shortest]
        for length in (int(there[best]), int(there[at[best]])):
            taken[length] = taken.get(length, 0) + 1
        free = room - int(pair[best])
    return taken


def sequence_layouts(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Where pieces go, given how many there are of each length from 0 to that of a sequence.

    One entry for each length of each layout, ordered by length: ``first`` is
    the number of the first piece that it takes, counted over all pieces by
    length.  Each sequence from ``sequence`` on takes ``each`` of them, laid from
    ``offset`` on.  A layout uses up more than half of what is left of some
    length, so their number grows only with the logarithm of the counts.
    """
    left, entries, sequence = counts.astype(np.int64), [], 0
    used = np.concatenate([[0], np.cumsum(left)[:-1]])
    while left.any():
        taken = _fill(left, len(counts) - 1)
        times, offset = min(int(left[length]) // n for length, n in taken.items()), 0
        for length, n in sorted(taken.items(), reverse=True):
            entries.append((int(used[length]), length, n, sequence, offset))
            used[length] += n * times
            left[length] -= n * times
            offset += n * length
        sequence += times
    columns = np.array(sorted(entries), np.int64).reshape(-1, 5).T
    return dict(zip(("first", "length", "each", "sequence", "offset"), columns))


def _placer(layouts):
    def place(batches):
        own = layouts.value
        for batch in batches:
            number = batch.column("_number").to_numpy()
            at = np.searchsorted(own["first"], number, side="right") - 1
            turn, place = np.divmod(number - own["first"][at], own["each"][at])
            columns = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "_number"]
            names = [name for name in batch.schema.names if name != "_number"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(own["sequence"][at] + turn), pa.array(own["offset"][at] + place * own["length"][at])],
                names=[*names, "sequence_id", "offset"])
    return place


def pack(pieces: DataFrame, limit: int = SEQUENCE) -> DataFrame:
    """``pieces (doc_id, piece, length, ...)`` with the ``sequence_id`` and ``offset`` that each gets.

    Lengths are 1 to ``limit``.  Sequences are numbered from 0; the pieces of one
    follow each other without gaps.  Equal rows are packed each.
    """
    spark = pieces.sparkSession
    with WorkTables(spark, "packing") as tables:
        stored = tables.store(pieces.withColumn("_one", F.lit(1).cast("long")), "pieces")
        found = stored.groupBy("length").agg(F.count("*").alias("pieces")).toArrow()
        counts = np.zeros(limit + 1, np.int64)
        counts[found["length"].to_numpy()] = found["pieces"].to_numpy()
        layouts = spark.sparkContext.broadcast(sequence_layouts(counts))
        numbered = running_totals(stored, ["length", "doc_id", "piece"], {"_number": "_one"}, tables).select(*pieces.columns, "_number")
        schema = numbered.drop("_number").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
        return materialize(numbered.mapInArrow(_placer(layouts), schema), "packed")


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the tokens of every sequence, from packed pieces that carry their ``ids``."""
    return packed.groupBy("sequence_id").agg(F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"))
