"""The operators of this subpackage on the tables of a data folder.

Each function takes ``(spark, data_dir)`` and works on whole tables:
``documents (doc_id, text, lang, source)``, ``pages (page_id, url, html)``,
``embeddings (vec_id, embedding)``, ``benchmark (item_id, text)`` and
``labels (doc_id, quality)``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyseries.llm.decontamination import find_benchmark_passages
from tidyseries.llm.ngram_join import near_duplicate_groups
from tidyseries.llm.packing import pack, token_pieces
from tidyseries.llm.private_data import KINDS, sanitise
from tidyseries.llm.quality import select_quality
from tidyseries.llm.sharding import document_size, place_by_bytes
from tidyseries.llm.source_mixing import LEVELS, mix_sources
from tidyseries.llm.target_sampling import draw_like_target
from tidyseries.llm.token_alignment import align_tokens, score_links
from tidyseries.llm.token_counts import token_histogram
from tidyseries.llm.url_filter import host_rule, judge_urls, word_rule
from tidyseries.llm.vector_search import integer_components, top_k
from tidyseries.llm.warc import read_archives, write_archives
from tidyseries.session import materialize, work_dir
from tidyseries.sources.tables import read_table

SHARDS = 40

#: Sources that were crawled without an editor's choice; all others count as curated.
CRAWLED = ("src0",)
#: Target weights of the source mix: curated text counts for more, and English for as much as all other languages.
MIX_WEIGHTS = {("crawled",): 0.4, ("curated",): 0.6, ("crawled", "en"): 3.0, ("curated", "en"): 3.0}

URL_RULES = [host_rule("block", "net/"), host_rule("allow", "example.net/en/"), host_rule("block", "example.com/de/"),
             host_rule("allow", "org/fr/"), *[word_rule("block", word) for word in ("casino", "porn", "spam", "xxx")]]

#: Archives of pages without a date of capture bear this one.
CAPTURED = "1970-01-01T00:00:00Z"


def domain(source: Column) -> Column:
    return F.when(source.isin(*CRAWLED), "crawled").otherwise("curated")


def vocabulary_file(name: str) -> str:
    """A vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with the window that matches it best."""
    return find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Documents by number of tokens, with what each context limit keeps."""
    return token_histogram(read_table(spark, data_dir, "documents"), vocabulary or vocabulary_file("byte_bpe_50k.tiktoken"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector its 20 best others by inner product of whole-number components."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", integer_components(F.col("embedding")).alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL; ``rule`` names the host rule that holds, ``pattern`` any other."""
    judged = judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    by_word = F.col("rule").startswith("*")
    return judged.select("page_id", "host", "path", F.when(~by_word, F.col("rule")).alias("rule"), "verdict",
                         F.when(by_word, F.col("rule")).alias("pattern"))


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every document, and whether the draw keeps it."""
    return select_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to WARC archives and lists the records as read back from them."""
    folder = work_dir(spark, "warc")
    archives = materialize(write_archives(read_table(spark, data_dir, "pages"), folder, CAPTURED), "warc-list")
    return read_archives(archives, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and revealing terms of every document: counts, all spans, and a digest of those found by form."""
    spans = F.col("spans")
    of = lambda kind: F.filter(spans, lambda s: s["kind"] == kind)
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    by_form = F.filter(spans, lambda s: s["kind"].isin(*KINDS))
    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id", *counts, F.sha2(_listed(by_form), 256).alias("base_sha256"), _listed(spans).alias("spans"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, for 40 shards of nearly equal bytes."""
    text = F.col("text")
    items = read_table(spark, data_dir, "documents").select(
        "doc_id", document_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"))
    return place_by_bytes(items, SHARDS).withColumn("grown_shard", F.lit(None).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of the mix, each once per epoch that takes it."""
    documents = read_table(spark, data_dir, "documents").withColumn("domain", domain(F.col("source")))
    return mix_sources(documents, MIX_WEIGHTS).select("doc_id", "epoch", *LEVELS)


def aligned_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None, model: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies group and link in every document, with a digest of the groups."""
    aligned = align_tokens(read_table(spark, data_dir, "documents"), vocabulary or vocabulary_file("byte_bpe_50k.tiktoken"),
                           model or vocabulary_file("piece_bpe_32k.model"))
    groups = F.col("groups")
    return score_links(aligned.withColumn("groups_sha256", F.when(groups == "", "").otherwise(F.sha2(groups, 256))).drop("groups"))


def packed_sequences(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), vocabulary or vocabulary_file("byte_bpe_50k.tiktoken"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def target_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document in a draw that resembles the benchmark's words."""
    return draw_like_target(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
