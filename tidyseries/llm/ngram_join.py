"""Groups documents whose sets of 5-word shingles have a Jaccard similarity of at least 0.8.

The document-by-shingle incidence matrix is multiplied with its transpose
only where the product can reach the threshold.  Two sets link when
``intersection >= 0.8 * union``; each then holds at least 80 percent of
the other, which bounds what any part of the matrix must show:

1. Ordered by hash, the first quarter of a linked set holds at least a
   twentieth of its shingles in common with the first quarter of its partner.
   Documents with fewer shared shingles there are settled: they link to none.
2. The others, one for each distinct set, give their whole rows.  Their
   shingles are ordered from rare to frequent, and of each row only the leading
   fifth is multiplied, so passages that many documents share rarely meet.
   A row with more than a fifth of its shingles to itself links to none.
3. Overlap is counted between each document and the most typical document of
   its columns, and exact sets decide.  What that connects is a component
   already, so the rest of the product is taken only between different
   components, where sizes and parities leave room for a link.

Columns of any length are joined and summed by Spark; no column is gathered
in a task.  Hashes have 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyseries.llm.components import connected_components
from tidyseries.llm.key_filter import key_bitmap, may_contain
from tidyseries.llm.word_hashes import mixed, shingle_hashes, word_hashes
from tidyseries.session import WorkTables, materialize

WIDTH = 5
#: Each set also has the parity of its shingles in this many classes.  Where two sets differ
#: in parity they differ in a shingle, so the parities bound how unlike the sets are.
CLASSES = 512
#: Equal sets, and only these, agree in their size and both fingerprints.
FINGERPRINTS = (lambda shingles: shingles.sum(dtype=np.uint64), lambda shingles: mixed(shingles).sum(dtype=np.uint64))


def _least(n, share: int = 80):
    """The fewest common shingles, of a set of n, that a partner can leave: ceil(n * share / 100)."""
    return -(-n * share // 100)


def _row_sets(column: pa.Array) -> list[np.ndarray]:
    words, rows = word_hashes(column)
    shingles, at = shingle_hashes(words, rows, WIDTH)
    return [np.unique(shingles[a:b]) for a, b in zip(at[:-1], at[1:])]


def _lists(values: list[np.ndarray]) -> pa.Array:
    at = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(at), pa.array(flat.view(np.int64)))


#: Rows of text handled at a time.
ROWS = 1000


def _parts(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def _profiles(batches):
    """Per document: size and fingerprints of its set, and the leading part by hash."""
    for batch in _parts(batches):
        sets = _row_sets(batch.column("text"))
        n = np.array([len(s) for s in sets], np.int64)
        extra = n // 20 + 1
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(n),
            *[pa.array(np.array([own(s) for s in sets], np.uint64).view(np.int64)) for own in FINGERPRINTS],
            pa.array(np.minimum(extra, _least(n))),
            _lists([s[:k - _least(k) + e] for s, k, e in zip(sets, n.tolist(), extra.tolist())]),
        ], names=["doc_id", "n", "f1", "f2", "needed", "leading"])


def _sets_of(wanted):
    def read(batches):
        for batch in _parts(batches):
            some = batch.filter(pa.array(may_contain(wanted.value, batch.column("doc_id").fill_null(-1).to_numpy(
                zero_copy_only=False))))
            if some.num_rows:
                sets = _row_sets(some.column("text"))
                prints = [pa.array(np.array([own(s) for s in sets], np.uint64).view(np.int64)) for own in FINGERPRINTS]
                parity = [np.packbits(np.bincount((s % CLASSES).astype(np.int64), minlength=CLASSES).astype(np.uint8) & 1)
                          .view(np.uint64) for s in sets]
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), *prints, _lists(sets), _lists(parity)],
                                                 names=["first", "f1", "f2", "shingles", "parity"])
    return read


def _linked(batches):
    """Keeps the pairs whose whole sets reach the threshold."""
    for batch in _parts(batches):
        keep = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            x, y = x.values.to_numpy(), y.values.to_numpy()
            common = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * common >= 80 * (len(x) + len(y) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _leading_columns(sets: DataFrame) -> DataFrame:
    """``(doc, n, typical, shingle)``: of each set the rarest fifth, without shingles that no other set has."""
    rows = sets.select("doc", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle"))
    often = rows.groupBy("shingle").agg(F.count("*").alias("often")).where("often > 1")
    own = Window.partitionBy("doc")
    least = F.floor((F.col("n") * 80 + 99) / 100)
    return (rows.join(often, "shingle")
            .withColumns({"shared": F.count("*").over(own), "typical": F.sum(F.log("often")).over(own) / F.col("n"),
                          "place": F.row_number().over(own.orderBy("often", "shingle"))})
            .where((F.col("shared") >= least) & (F.col("place") + F.col("n") - F.col("shared") <= F.col("n") - least + 1))
            .select("doc", "n", "typical", "shingle"))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    x = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(_linked, "a long, b long")


def _same_id(ids: DataFrame, classes: DataFrame) -> DataFrame:
    """``(a, b)``: links between the classes of different texts under one doc_id."""
    prints = F.struct("n", "f1", "f2")
    several = (ids.where("n > 0 and doc_id is not null").groupBy("doc_id").agg(F.min(prints).alias("low"), F.max(prints).alias("high"))
               .where("low != high").select("doc_id"))
    own = ids.join(several, "doc_id", "left_semi").join(classes, ["n", "f1", "f2"]).select("doc_id", "doc").distinct()
    first = own.groupBy("doc_id").agg(F.min("doc").alias("a"))
    return own.join(first, "doc_id").where("doc != a").select("a", F.col("doc").alias("b"))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents (doc_id, text, ...)``.

    ``component_id`` is the smallest doc_id that links reach.  Documents without
    words, or with null text, have no shingles and stay alone; a document of
    fewer than five words has its whole word sequence as one shingle.  Rows
    that repeat a doc_id are joined with each other; null ids are kept, alone.
    Further columns are ignored.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long"), "text")
    with WorkTables(spark, "ngram-join") as tables:
        profiles = tables.store(docs.mapInArrow(
            _profiles, "doc_id long, n long, f1 long, f2 long, needed long, leading array<long>"), "profiles")
        # Documents that share enough of their leading shingles.
        leading = profiles.where("doc_id is not null").select("doc_id", "needed", F.explode("leading").alias("shingle"))
        shared = leading.groupBy("shingle").count().where("count > 1").select("shingle")
        near = tables.store(leading.join(shared, "shingle", "left_semi").groupBy("doc_id")
                            .agg(F.count("*").alias("found"), F.min("needed").alias("needed"))
                            .where("found >= needed").select("doc_id"), "near")
        ids = tables.store(profiles.select("doc_id", "n", "f1", "f2"), "ids")
        tables.drop("profiles")
        # Equal sets are one class, with a number; its smallest document gives the set.
        classes = tables.store(ids.join(near, "doc_id", "left_semi").groupBy("n", "f1", "f2")
                               .agg(F.min("doc_id").alias("first")).withColumn("doc", F.monotonically_increasing_id()), "classes")
        wanted = spark.sparkContext.broadcast(key_bitmap(classes.select("first")))
        sets = tables.store(docs.where("doc_id is not null")
                            .mapInArrow(_sets_of(wanted), "first long, f1 long, f2 long, shingles array<long>, parity array<long>")
                            .join(classes.drop("n"), ["first", "f1", "f2"]).dropDuplicates(["first", "f1", "f2"])
                            .select("doc", "shingles", "parity"), "sets")
        columns = tables.store(_leading_columns(sets), "columns")
        # Each document against the most typical one of its columns: the one it meets in most of them.
        first = (columns.groupBy("shingle").agg(F.max_by("doc", F.struct("typical", "doc")).alias("pivot"),
                                                F.count("*").alias("docs")).where("docs > 1"))
        stars = (columns.join(first, "shingle").where("doc != pivot").groupBy("doc", "pivot").count()
                 .groupBy("doc").agg(F.max_by("pivot", F.struct("count", "pivot")).alias("pivot")))
        links = tables.store(_verified(stars.select(F.col("doc").alias("a"), F.col("pivot").alias("b")), sets), "stars")
        found = connected_components(links, tables, "first")
        # What is left of the product lies between different components.
        placed = tables.store(columns.join(found.withColumnRenamed("node", "doc"), "doc", "left")
                              .withColumn("component", F.coalesce("component", "doc")), "placed")
        open_columns = (placed.groupBy("shingle", "component").count().groupBy("shingle")
                        .agg(F.count("*").alias("components"),
                             F.max_by("component", F.struct("count", "component")).alias("main"))
                        .where("components > 1").select("shingle", "main"))
        rest = (placed.join(open_columns, "shingle").join(sets.select("doc", "parity"), "doc")
                .select("shingle", "doc", "n", "component", "main", "parity"))
        minor = rest.where("component != main").toDF("shingle", "a", "n_a", "c_a", "main", "p_a").drop("main")
        major = rest.toDF("shingle", "b", "n_b", "c_b", "main", "p_b").drop("main")
        unlike = sum(F.bit_count(F.col("p_a")[i].bitwiseXOR(F.col("p_b")[i])) for i in range(CLASSES // 64))
        # A link leaves at most a ninth of the two sizes together in only one of the sets.
        pairs = (minor.join(major, "shingle")
                 .where("c_a != c_b and 100 * least(n_a, n_b) >= 80 * greatest(n_a, n_b)")
                 .where(9 * unlike <= F.col("n_a") + F.col("n_b"))
                 .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        more = tables.store(_verified(pairs, sets), "more")
        groups = connected_components(links.union(more).union(_same_id(ids, classes)), tables, "all")
        roots = (classes.join(groups.withColumnRenamed("node", "doc"), "doc", "left")
                 .select("n", "f1", "f2", "first", F.coalesce("component", "doc").alias("group")))
        # Every class takes its group's smallest document; documents outside stay alone.
        least = roots.groupBy("group").agg(F.min("first").alias("component"))
        named = ids.join(roots.join(least, "group").select("n", "f1", "f2", "component"), ["n", "f1", "f2"], "left")
        return materialize(named.select(
            "doc_id", F.col("n").alias("n_shingles"),
            F.when(F.col("n") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id")).alias("component_id")),
            "near-duplicate-groups")
