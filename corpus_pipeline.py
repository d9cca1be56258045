"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes (spark, docs, data folder) and works on all that the one before it kept.
All but the last return the columns of ``docs``. Their edge cases (null and empty texts,
repeated rows, empty tables) are those of the operators they call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.llm import bpe, line_dedup, mixing, quality_classifier, simhash
from lendmart.llm.queries import word_tokenizer
from lendmart.llm.storage import stored
from lendmart.sources.tables import read_table


def _columns_of(docs: DataFrame) -> list:
    return [F.col(f"`{name}`") for name in docs.columns]


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier takes to be good."""
    return quality_classifier.score_quality(docs).where("quality >= 0.5").select(_columns_of(docs))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the long lines that five or more of them share, n_chars renewed."""
    kept = line_dedup.drop_shared_lines(docs, min_chars=40, min_docs=5).select(_columns_of(docs))
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked by 4 bits or fewer."""
    return simhash.drop_near_copies(docs, shingle_words=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sources in their target shares; a document has a row for each time it is taken."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every text: doc_id, n_tokens, token_ids."""
    encoded = bpe.encode(docs.select("doc_id", "text"), word_tokenizer())
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table. Each stage's rows are written before the next
    one reads them, so none is computed twice."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
