"""Finds passages of benchmark items in a corpus.

Windows of a document as long as an item are compared with it by SimHash over
their words.  Fingerprints are looked up in four blocks of 16 bits: two that
differ in at most 15 bits differ in at most 3 bits in one of the blocks, so a
table of all such neighbours finds every item within the radius.  Of those,
the exact similarity of their 5-word shingles decides.  A document shorter than
an item is a single window, and compared with it directly.

Only windows that hold a shingle of some item are fingerprinted; any other has
a similarity of 0.  A bitmap of bounded size tells which documents have such a
shingle.  Tasks build the lookup tables of the items in blocks of bounded size and
store them in the shared folder; the tasks that read the corpus load one block after
the other, so that one scan serves a benchmark of any size.
"""

from __future__ import annotations

import pickle
from collections import Counter
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyseries.llm.key_filter import key_bitmap, may_contain
from tidyseries.llm.running_totals import running_totals
from tidyseries.llm.warc import qualified
from tidyseries.llm.word_hashes import mixed, shingle_hashes, word_hashes
from tidyseries.session import WorkTables, materialize, work_dir

WIDTH = 5
SIMILARITY = 0.8
RADIUS = 15
#: Items in one block, and bytes of their texts.
MAX_ITEMS = 2000
MAX_BYTES = 6_000_000
#: Rows hashed at a time, and bytes of rows that go through the blocks of items together.
ROWS = 1000
HELD_BYTES = 1 << 25
#: Windows fingerprinted at a time, each taking some 500 bytes.
WINDOWS = 1 << 16

#: The bitmap of all items' shingles: texts have hundreds of shingles, and hardly any may pass by chance.
BITMAP = {"bits_a_key": 64, "places": 6}

PASSAGES = "doc_id long, item_id long, similarity double, first_word long"

#: All 16-bit values with at most RADIUS // 4 bits set.
NEAR = np.array([sum(1 << b for b in bits) for n in range(RADIUS // 4 + 1) for bits in combinations(range(16), n)], np.int64)
BITS = np.arange(64, dtype=np.uint64)


def _votes(words: np.ndarray) -> np.ndarray:
    """For each word and bit 1 or -1."""
    return (((mixed(words)[:, None] >> BITS) & np.uint64(1)).astype(np.int32) << 1) - 1


def fingerprints(words: np.ndarray, length: int) -> np.ndarray:
    """SimHash of every window of ``length`` words."""
    found = [np.zeros(0, np.uint64)]
    for start in range(0, len(words) - length + 1, WINDOWS):
        votes = _votes(words[start:start + WINDOWS + length - 1])
        total = np.vstack([np.zeros((1, 64), np.int32), np.cumsum(votes, axis=0, dtype=np.int32)])
        found.append(((total[length:] - total[:-length]) > 0) @ (np.uint64(1) << BITS))
    return np.concatenate(found)


class Items:
    """One block of benchmark items, ready for lookups."""

    def __init__(self, ids: list[int], texts: list[str]):
        words, rows = word_hashes(pa.array(texts, pa.string()))
        shingles, at = shingle_hashes(words, rows, WIDTH)
        full = np.flatnonzero(np.diff(rows))
        self.ids = [ids[i] for i in full]
        self.lengths = np.diff(rows)[full]
        self.shingles = [Counter(shingles[at[i]:at[i + 1]].tolist()) for i in full]
        self.sizes = np.diff(at)[full]
        self.prints = np.array([fingerprints(words[rows[i]:rows[i + 1]], rows[i + 1] - rows[i])[0] for i in full], np.uint64)
        self.known, place = np.unique(shingles, return_inverse=True)
        # How long the items are that hold each known shingle.
        holders = np.unique(place << 32 | np.repeat(np.diff(rows), np.diff(at)))
        self.held_by, self.held_from = holders & 0xFFFFFFFF, np.searchsorted(holders >> 32, np.arange(len(self.known) + 1))
        self.blocks = []
        for block in range(4):
            part = ((self.prints >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.int64)
            near = (part[:, None] ^ NEAR).ravel()
            order = np.argsort(near, kind="stable")
            self.blocks.append((np.searchsorted(near[order], np.arange(65537)), (order // len(NEAR)).astype(np.int32)))

    def within_radius(self, fingerprint: int) -> list[int]:
        """All items whose fingerprint differs in at most RADIUS bits."""
        found = set()
        for block, (starts, items) in enumerate(self.blocks):
            part = fingerprint >> (16 * block) & 0xFFFF
            found.update(items[starts[part]:starts[part + 1]].tolist())
        return [i for i in sorted(found) if (int(self.prints[i]) ^ fingerprint).bit_count() <= RADIUS]

    def similarity(self, item: int, window: Counter) -> float:
        """Shingles in common by all shingles, each as often as it stands in the text; other items have no say."""
        own = self.shingles[item]
        common = sum(min(n, window[s]) for s, n in own.items() if s in window)
        return common / (own.total() + window.total() - common)

    def matches(self, words: np.ndarray, shingles: np.ndarray) -> dict[int, tuple[float, int]]:
        """For each item that one text holds: the best similarity and the first word of that window."""
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        hits, best = np.flatnonzero(self.known[at] == shingles), {}
        if not len(hits):
            return best
        longest = int(self.lengths.max())
        if len(words) < longest:
            # Sizes alone tell which longer items can reach the threshold; fingerprints could miss some of these.
            window = Counter(shingles.tolist())
            for item in np.flatnonzero((self.lengths > len(words)) & (len(shingles) / self.sizes >= SIMILARITY)).tolist():
                likeness = self.similarity(item, window)
                if likeness >= SIMILARITY:
                    best[item] = likeness, 0
        for group in np.split(hits, np.flatnonzero(np.diff(hits) > longest) + 1):
            lengths = set()
            for known in np.unique(at[group]).tolist():
                lengths.update(self.held_by[self.held_from[known]:self.held_from[known + 1]].tolist())
            for length in sorted(n for n in lengths if n <= len(words)):
                first = max(0, int(group[0]) - length + 1)
                prints = fingerprints(words[first:int(group[-1]) + length + WIDTH], length)
                for start, value in enumerate(prints.tolist(), first):
                    items = [i for i in self.within_radius(value) if self.lengths[i] == length]
                    if items:
                        window = Counter(shingles[start:start + max(1, length - WIDTH + 1)].tolist())
                        for item in items:
                            likeness = self.similarity(item, window)
                            if likeness >= SIMILARITY and likeness > best.get(item, (0,))[0]:
                                best[item] = likeness, start
        return best


def _block_of_items(rows: pa.Table) -> pa.Table:
    items = Items(rows["item_id"].to_pylist(), rows["text"].to_pylist())
    # Items without words match nothing.
    return pa.table({"items": pa.array([pickle.dumps(items)] if items.ids else [], pa.binary())})


def _shingles(batches):
    for batch in batches:
        shingles, _ = shingle_hashes(*word_hashes(batch.column(0)), WIDTH)
        yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64))], names=["shingle"])


def _store_items(benchmark: DataFrame, folder: str) -> np.ndarray:
    """Stores the benchmark's items in ``folder``, one row per block; returns the bitmap of all their shingles."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    # Each item counts for so many bytes more that the bytes bound the number of items too.
    size = F.octet_length("text") + F.lit(-(-MAX_BYTES // MAX_ITEMS))
    with WorkTables(benchmark.sparkSession, "benchmark-items") as tables:
        placed = running_totals(items.withColumn("size", size), ["item_id", "text"], {"before": "size"}, tables)
        (placed.select("item_id", "text", F.floor(F.col("before") / MAX_BYTES).alias("block"))
         .groupBy("block").applyInArrow(_block_of_items, "items binary").write.parquet(folder))
        shingles = tables.store(items.select("text").mapInArrow(_shingles, "shingle long").distinct(), "shingles")
        return key_bitmap(shingles, **BITMAP)


@lru_cache(1)
def _load_items(folder: str, path: str, number: int) -> Items:
    """One block of a file; a benchmark of a single block stays loaded from task to task."""
    from pyarrow import fs, parquet

    store, _ = fs.FileSystem.from_uri(folder)
    with store.open_input_file(path) as file:
        for at, batch in enumerate(parquet.ParquetFile(file).iter_batches(1)):
            if at == number:
                return pickle.loads(batch.column(0)[0].as_buffer())
    raise ValueError(f"{path} has no block {number}")


def _blocks(folder: str) -> list[tuple[str, int]]:
    """The stored blocks, as files and places in them."""
    from pyarrow import fs, parquet

    store, root = fs.FileSystem.from_uri(folder)
    found = []
    for path in sorted(f.path for f in store.get_file_info(fs.FileSelector(root)) if f.base_name.startswith("part-")):
        with store.open_input_file(path) as file:
            found += [(path, number) for number in range(parquet.ParquetFile(file).metadata.num_rows)]
    return found


def _sorted_out(batches, bitmap: np.ndarray):
    """All rows of the batches, as ``(may hold an item, rows)``; those that may are held back to come together."""
    held, size = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            shingles, at = shingle_hashes(*word_hashes(part.column("text")), WIDTH)
            known = np.concatenate([[0], np.cumsum(may_contain(bitmap, shingles.view(np.int64), BITMAP["places"]))])
            near = np.diff(known[at]) > 0
            yield False, part.filter(pa.array(~near))
            if near.any():
                held.append(part.filter(pa.array(near)))
                size += held[-1].nbytes
            if size >= HELD_BYTES:
                yield from ((True, rows) for rows in pa.Table.from_batches(held).combine_chunks().to_batches())
                held, size = [], 0
    if held:
        yield from ((True, rows) for rows in pa.Table.from_batches(held).combine_chunks().to_batches())


def _held_items(texts: pa.Array, folder: str, blocks: list[tuple[str, int]]):
    """``(row, item_id, similarity, first_word)`` of every item that the texts hold."""
    for block in blocks:
        own = _load_items(folder, *block)
        for first in range(0, len(texts), ROWS):
            words, rows = word_hashes(texts.slice(first, ROWS))
            shingles, at = shingle_hashes(words, rows, WIDTH)
            place = np.minimum(np.searchsorted(own.known, shingles), len(own.known) - 1)
            hit = np.flatnonzero(own.known[place] == shingles)
            for i in np.unique(np.searchsorted(at, hit, side="right") - 1).tolist():
                for item, match in own.matches(words[rows[i]:rows[i + 1]], shingles[at[i]:at[i + 1]]).items():
                    yield first + i, own.ids[item], *match


def _finder(bitmap, folder: str):
    def find(batches):
        blocks = _blocks(folder)
        for near, part in _sorted_out(batches, bitmap.value):
            if near:
                rows, *columns = list(zip(*_held_items(part.column("text"), folder, blocks))) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows, pa.int64())),
                     *[pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.float64(), pa.int64()))]],
                    names=["doc_id", "item_id", "similarity", "first_word"])
    return find


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, similarity, first_word)`` of every item that a document holds, at its best window.

    A window matches from a similarity of 0.8; of a document shorter than the item
    the whole text is the window.  Items of fewer than five words
    match only documents that consist of just these words.  Null and empty texts
    match nothing.  Rows that repeat a doc_id are searched each; equal results
    are given once.
    """
    spark = documents.sparkSession
    with WorkTables(spark, "benchmark-passages") as tables:
        folder = qualified(spark, f"{tables.folder}/items")
        bitmap = spark.sparkContext.broadcast(_store_items(benchmark, folder))
        found = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_finder(bitmap, folder), PASSAGES)
        return materialize(found.distinct(), "benchmark-passages")


def _without(bitmap, folder: str):
    def keep(batches):
        blocks = _blocks(folder)
        for near, part in _sorted_out(batches, bitmap.value):
            if near:
                clean = np.ones(part.num_rows, bool)
                clean[[row for row, *_ in _held_items(part.column("text"), folder, blocks)]] = False
                part = part.filter(pa.array(clean))
            yield part
    return keep


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item; each is judged by its own text, whatever its doc_id.

    The result is computed when it is read, from item tables that stay in the checkpoint folder.
    """
    spark = documents.sparkSession
    folder = qualified(spark, work_dir(spark, "benchmark-items"))
    bitmap = spark.sparkContext.broadcast(_store_items(benchmark, folder))
    return documents.mapInArrow(_without(bitmap, folder), documents.schema)
