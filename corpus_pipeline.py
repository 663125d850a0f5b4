"""Corpus pipeline: quality and toxicity filters, near-deduplication, source mixing, tokenization.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus
tables. All stages but the last only filter rows and pass every input column through unchanged.
An empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from brewtally.llm.bpe import decode_tokens, encode_texts
from brewtally.llm.mixing import MixtureConfig, mix_sources
from brewtally.llm.near_duplicates import drop_near_duplicates
from brewtally.llm.quality import filter_by_quality
from brewtally.llm.queries import read_table, load_standard_vocabulary, toxicity_model
from brewtally.llm.runtime import settle
from brewtally.llm.toxicity import drop_toxic

# Downsample large sources, since upsampling would reintroduce duplicates after deduplication.
RECIPE = MixtureConfig(budget=0.8, max_epochs=1.0)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all null and empty texts."""
    return filter_by_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Keep texts with no words."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id from each cluster sharing 80% of its 5-word shingles.

    Texts with no words are all kept. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to 80% of the words, balancing sources as far as possible without upsampling.

    Texts with no words are dropped. A null source counts as a separate source, and duplicate rows
    are kept or dropped together.
    """
    return mix_sources(docs, RECIPE)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as packed token ids, with SHA-256 digests of the ids and the decoded text.

    A null text has no tokens. Of the input columns, only `doc_id`, `lang` and `source` are kept.
    """
    vocabulary = load_standard_vocabulary(spark)
    encoded = encode_texts(
        docs, vocabulary, keep=["doc_id", "lang", "source"], packed=True
    )
    # Materialize so encoding and decoding run sequentially in one Python worker instead of two.
    decoded = decode_tokens(settle(encoded), vocabulary, keep=encoded.columns)
    digests = {
        "ids_sha256": sha2("token_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return decoded.withColumns(digests).drop("decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing the output of each."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
