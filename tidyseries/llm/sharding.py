"""Contiguous shards of nearly equal size, cut from global byte-size prefix sums.

Documents are laid end to end in the order of their doc_id.  Each goes to the
shard in whose equal part of the total its middle byte falls, so a shard
misses its target by at most one document.  Only ids and sizes are sorted;
whole documents find their shard from the first doc_id of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyseries.llm.running_totals import running_totals
from tidyseries.session import WorkTables, materialize

#: Bytes that every document takes besides its text.
ROW_BYTES = 16


def document_size(text: Column) -> Column:
    """Bytes of a document: its text in UTF-8 (null has none) plus a fixed part for the row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(ROW_BYTES)).cast("long")


def place_by_bytes(items: DataFrame, shards: int) -> DataFrame:
    """``items (doc_id, size, ...)`` with their ``shard``, 0 to ``shards - 1``, and their ``slot`` in it, from 0.

    Null ids come first; rows that share an id are neighbours.  With fewer
    rows than shards some shards stay empty; an empty table stays empty.
    """
    with WorkTables(items.sparkSession, "sharding") as tables:
        rows = items.withColumn("_one", F.lit(1).cast("long"))
        laid = tables.store(running_totals(rows, ["doc_id", "size"], {"_before": "size", "_index": "_one"}, tables),
                            "laid")
        total = laid.agg(F.coalesce(F.sum("size"), F.lit(1))).first()[0]
        middle = (2 * F.col("_before") + F.col("size")).cast("decimal(28,0)") * shards
        placed = laid.withColumn("shard", F.least(F.floor(middle / F.lit(2 * max(1, total))), F.lit(shards - 1)).cast("int"))
        first = placed.groupBy("shard").agg(F.min("_index").alias("_first"))
        return materialize(placed.join(first, "shard").withColumn("slot", F.col("_index") - F.col("_first"))
                           .select(*items.columns, "shard", "slot"), "shards")


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """Whole ``documents (doc_id, text, ...)`` with a ``shard`` column; rows that share a doc_id stay together.

    One row per shard reaches the driver; the documents are not shuffled.
    """
    sizes = documents.select("doc_id", document_size(F.col("text")).alias("size"))
    starts = (place_by_bytes(sizes, shards).where("doc_id is not null").groupBy("shard")
              .agg(F.min("doc_id").alias("start")).orderBy("shard").collect())
    own = F.lit(starts[0].shard if starts else 0)
    if starts:
        known = F.array(*[F.struct(F.lit(r.start).alias("start"), F.lit(r.shard).alias("shard")) for r in starts])
        reached = F.filter(known, lambda s: s["start"] <= F.col("doc_id"))
        own = F.coalesce(F.array_max(F.transform(reached, lambda s: s["shard"])), own)
    return documents.withColumn("shard", own.cast("int"))
