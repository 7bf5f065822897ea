"""Exact token counts of a corpus, for every context limit at once.

Each text is encoded whole; documents are then summed by their number of
tokens.  Sums over that histogram answer what a limit of any length keeps:
how many documents fit, and how many tokens are left when longer ones are cut.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyseries.llm.running_totals import running_totals
from tidyseries.llm.vocabularies import BytePairs, read_ranks
from tidyseries.session import WorkTables, materialize


def encoded_lengths(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``tokens``, one row per document; null and empty texts have none."""
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def count(batches):
        encoder = BytePairs(ranks.value)
        for batch in batches:
            lengths = [len(encoder.encode(text.as_py() or "")) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], names=["tokens"])

    return documents.select("text").mapInArrow(count, "tokens long")


def token_histogram(documents: DataFrame, vocabulary: str) -> DataFrame:
    """One row for each number of tokens that a document of ``documents (text, ...)`` has.

    ``tokens``, ``documents`` with exactly that many, ``fitting`` with at most
    that many, ``quantile`` (the share that fits), ``fitting_tokens`` of those
    that fit, and ``truncated_total``: all tokens left when every document is
    cut to the limit ``tokens``.  Any other limit L lies between two rows: with
    the last row below it, the total is ``fitting_tokens + L * (all - fitting)``.
    An empty table gives no rows.
    """
    with WorkTables(documents.sparkSession, "token-counts") as tables:
        lengths = tables.store(encoded_lengths(documents, vocabulary).groupBy("tokens")
                               .agg(F.count("*").alias("documents")).withColumn("sum", F.col("tokens") * F.col("documents")),
                               "lengths")
        total = lengths.agg(F.coalesce(F.sum("documents"), F.lit(0))).first()[0]
        below = running_totals(lengths, ["tokens"], {"shorter": "documents", "shorter_tokens": "sum"}, tables)
        fitting = F.col("shorter") + F.col("documents")
        fitting_tokens = F.col("shorter_tokens") + F.col("sum")
        return materialize(below.select(
            "tokens", "documents", fitting.alias("fitting"), (fitting / F.lit(max(1, total))).alias("quantile"),
            fitting_tokens.alias("fitting_tokens"),
            (fitting_tokens + F.col("tokens") * (F.lit(total) - fitting)).alias("truncated_total")), "token-histogram")


def quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest limit that at least ``share`` of the documents fit in; None for an empty corpus."""
    return histogram.where(F.col("quantile") >= share).agg(F.min("tokens")).first()[0]
