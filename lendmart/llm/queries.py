"""The corpus jobs over a folder of tables, each with the parameters it has in production
and with digests in place of long texts, so that runs can be compared."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.llm import (alignment, bpe, chat, embedding_links, importance, line_dedup, mixing, passages, quality_classifier,
                          quality_rules, simhash, toxicity, warc)
from lendmart.llm.storage import clear_shuffles, stored
from lendmart.session import checkpoint_root, new_run_folder
from lendmart.sources.tables import read_table


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents, and the texts decoded from them, as digests."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, word_tokenizer(), bytes_col="id_bytes").select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2("id_bytes", 256).alias("ids_sha256"), "token_ids")
    # Stored, so that a core never holds the workers of both steps.
    return bpe.decode(stored(encoded, "encoded"), word_tokenizer()).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def dedup_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines of 40 characters or more that five or more share."""
    kept = line_dedup.drop_shared_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints of four-word shingles, 4 bits apart at most."""
    groups = simhash.simhash_groups(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def rate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's rule features and whether the weighed votes keep it."""
    return quality_rules.rate_quality(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's target."""
    mixed = mixing.assign_shards(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))


def digest_chats(turns: DataFrame) -> DataFrame:
    """Format conversations and read back from the windows what each one says."""
    return chat.read_back(chat.format_chats(turns, word_tokenizer()))


def near_copy_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's links to others of cosine 0.95 or more, and its component."""
    return embedding_links.link_embeddings(read_table(spark, data_dir, "embeddings"), min_cosine=0.95)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and say how each page is held there."""
    path = new_run_folder(checkpoint_root(spark), "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    clear_shuffles(spark)
    captures = warc.resolve_revisits(stored(warc.assemble_captures(warc.read_records(spark, path)), "captures"))
    page = lambda metadata: F.col(metadata)["fields"]["page-id"].cast("long")
    return captures.select(
        page("metadata").alias("page_id"), F.coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        "payload_digest", F.col("response.type").alias("record_type"), page("original.metadata").alias("refers_to"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score from the weakly trained classifier."""
    scored = quality_classifier.score_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return scored.select("doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity. A fifth of the labels, by a checksum of the id, is held out
    of training so that the scores can be measured on them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return toxicity.score_toxicity(docs, labels).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def align_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer and one of pieces cover each other, by document."""
    path = lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return alignment.align_tokenizers(docs, path("byte_bpe_50k.tiktoken"), path("piece_bpe_32k.model"))


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of 13 words or more that an earlier document holds."""
    kept = passages.drop_earlier_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"), min_words=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def draw_documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the twentieth that is drawn by it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return importance.rank_by_importance(docs, read_table(spark, data_dir, "benchmark"), percent=5, min_words=20, seed=42)
