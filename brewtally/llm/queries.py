"""Queries that run each corpus operator with production settings on a directory's full tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2

from brewtally.filesystem import escape_glob
from brewtally.llm import bpe, warc
from brewtally.llm.language_model import score_texts, train_language_model
from brewtally.llm.merge_replay import Vocabulary
from brewtally.llm.mixing import plan_mixture
from brewtally.llm.near_duplicates import SimilarityConfig, near_duplicate_classes
from brewtally.llm.neighbours import nearest_neighbours
from brewtally.llm.quality import assess_quality
from brewtally.llm.sharding import assign_shards
from brewtally.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from brewtally.session import new_scratch_dir

RANK_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{source}/{name}.parquet"))


def _in_fold(n_folds: int, fold: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _is_toxicity_holdout() -> Column:
    return _in_fold(3, 1)


def load_standard_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the 50,000-token byte-level vocabulary from `tokenizer_dir` or `$TOKENIZER_DIR`."""
    return bpe.read_vocabulary(
        spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{RANK_FILE}"
    )


def toxicity_model(spark: SparkSession, source: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out one third."""
    labels = read_table(spark, source, "labels").filter(~_is_toxicity_holdout())
    return train_toxicity(read_table(spark, source, "documents"), labels)


def document_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity over word bigrams."""
    return near_duplicate_classes(
        read_table(spark, source, "documents"), SimilarityConfig(shingle_words=2)
    )


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, source, "embeddings")
    return nearest_neighbours(vectors.filter(col("vec_id") % 100 == 0), vectors)


def document_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Return the sampling plan for a corpus-sized mixture with roughly balanced sources."""
    return plan_mixture(read_table(spark, source, "documents"))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's word, symbol and line counts, and its quality check results."""
    return assess_quality(read_table(spark, source, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", array_join("broken_rules", ",").alias("broken_rules")),
    )


def document_token_digests(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = load_standard_vocabulary(spark, tokenizer_dir)
    encoded = bpe.encode_texts(
        read_table(spark, source, "documents"), vocabulary, packed=True
    )
    passthrough_columns = ["doc_id", "n_tokens", "ids_sha256"]
    hashed = encoded.withColumn("ids_sha256", sha2("token_ids", 256))
    decoded = bpe.decode_tokens(hashed, vocabulary, keep=passthrough_columns)
    return decoded.select(
        *passthrough_columns, sha2("decoded", 256).alias("decoded_sha256")
    )


def document_perplexity(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with a bigram language model trained on six sevenths of the corpus."""
    docs = read_table(spark, source, "documents")
    is_holdout = _in_fold(7, 2)
    model = train_language_model(docs.filter(~is_holdout))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        is_holdout,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    docs = read_table(spark, source, "documents")
    scored = score_toxicity(docs, toxicity_model(spark, source))
    return scored.select("doc_id", _is_toxicity_holdout(), "score", "predicted")


def page_archive_records(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive and return the records read back from it."""
    archive_path = destination or new_scratch_dir(spark, "archive").uri
    warc.write_archive(read_table(spark, source, "pages"), archive_path)
    return warc.resolve_revisits(warc.read_archive(spark, archive_path)).drop("url")


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size, co-locating identical texts."""
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    assigned = assign_shards(read_table(spark, source, "documents"), shards=16)
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )
