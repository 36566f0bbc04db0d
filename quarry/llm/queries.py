"""Ready-made runs of the operators over a folder of tables, each f(spark, folder) -> DataFrame.

They read ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), and keep rows held out of training apart by a hash of doc_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, exact_duplicates, filter_audit, language_id, near_duplicates, packing, token_alignment, token_counts, token_shards, top_k_search, toxicity, warc
from quarry.llm.subwords import tokenizer_file
from quarry.session import materialize, scratch_path
from quarry.sources.tables import table_path

SEQUENCE_TOKENS = 1024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _remainder(modulus: int) -> F.Column:
    """crc32 of the doc_id's digits modulo a number: which rows are held out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a classifier learned from labels of four fifths of them."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.train_toxicity_model(docs, labels.where(_remainder(5) != 0))
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out")
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out, "score", "predicted")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-equal texts that each document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by centroids learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    model = language_id.train_language_model(docs.where(_remainder(4) != 2))
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False)).alias("held_out")
    return language_id.identify_languages(docs, model).select("doc_id", held_out, "lang_pred", "score", "rejected")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenise and pack documents: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), 2, SEQUENCE_TOKENS)
    # Documents may share a doc_id or have none, so each piece has a key of its own.
    pieces = pieces.select(F.monotonically_increasing_id().alias("key"), "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    pieces = materialize(pieces)
    placed = packing.pack(pieces.select(F.col("key").alias("doc_id"), "piece", "length"), SEQUENCE_TOKENS)
    placed = placed.select(F.col("doc_id").alias("key"), "sequence_id", "offset")
    return pieces.join(placed, "key").select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list what reading them back finds."""
    path = scratch_path(spark, "warc")
    warc.write_warc(warc.with_revisits(_table(spark, folder, "pages")), path)
    return warc.read_warc(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def token_shard_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to shards and list what reading them back finds."""
    path = scratch_path(spark, "token-shards")
    token_shards.write_token_shards(_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), 1)
    return token_shards.read_token_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark question, word for word or with other values."""
    return decontamination.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicates.exact_duplicates(_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and how much of it fits 512 tokens."""
    return token_counts.token_budgets(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), 512)


def filter_audit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order they can run in."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return token_alignment.align_tokenizers(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth one."""
    return top_k_search.top_k_search(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
