"""Text scoring with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Texts are tokenized into ASCII-lowercased words plus one end-of-text token. Every training n-gram
is stored, keyed by a 64-bit hash. Workers memory-map the count tables and interpolate on the fly,
so scoring needs no shuffle and the model is never collected to the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length
from pyspark.sql.types import StructType

from brewtally.filesystem import Folder
from brewtally.llm.arrays import segment_sums, sequence_hash
from brewtally.llm.hash_tables import CountTable, SortedArray, distribute_folder
from brewtally.llm.ngram_counts import CONTEXTS, GRAMS, count_ngrams, padded_tokens
from brewtally.llm.runtime import Batches, map_batches, settle, get_shuffle_partitions
from brewtally.llm.words import empty_if_null, text_blocks
from brewtally.session import collect_bounded, discarding_steps, new_scratch_dir

TEXT_BYTES_PER_SHARD = 8 << 20
_SCORING_BLOCK_BYTES = 4 << 20
_MANIFEST = "model.json"
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def estimate_discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the discounts D1, D2 and D3+ from the numbers of n-grams seen 1 to 4 times.

    Falls back to fixed discounts if the corpus is too small or too repetitive for the estimate.
    """
    n = counts_of_counts
    if not all(n):
        return _FALLBACK_DISCOUNTS
    y = n[0] / (n[0] + 2 * n[1])
    discounts = tuple(k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3))
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class _NgramLevel:
    """Count tables for one n-gram order. `discounts` is indexed by count, capped at 3."""

    grams: CountTable
    contexts: CountTable
    discounts: np.ndarray

    def interpolate(
        self, count: np.ndarray, context: np.ndarray, lower_prob
    ) -> np.ndarray:
        """Interpolate this order's discounted estimate with the lower-order probability.

        `context` holds the total count, then the numbers of continuations with count 1, 2 and 3+.
        """
        total = context[0]
        backoff = sum(
            discount * n for discount, n in zip(self.discounts[1:], context[1:])
        )
        discounted = count - self.discounts[np.minimum(count, 3)]
        return np.where(
            total > 0,
            (discounted + backoff * lower_prob) / np.maximum(total, 1),
            lower_prob,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A handle to a stored model: its count table locations and summary statistics."""

    levels: tuple[_NgramLevel, ...]
    empty_context: np.ndarray
    train_tokens: int
    vocabulary_size: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        model_dir = Folder(spark, path)
        manifest = model_dir.read_note(_MANIFEST)
        tables_path = model_dir / manifest["tables"]
        if manifest["files"]:
            distribute_folder(spark, tables_path)

        def list_files(kind: str, length: int) -> list[dict]:
            return [
                f
                for f in manifest["files"]
                if (f["kind"], f["length"]) == (kind, length)
            ]

        def load_table(kind: str, length: int, columns: int) -> CountTable:
            parts = defaultdict(list)
            for f in list_files(kind, length):
                parts[f["part"]].append(SortedArray(f["name"], f["width"]))
            return CountTable(
                tables_path, **manifest["layout"], columns=columns, parts=parts
            )

        def sum_field(length: int, field: str, size: int) -> list[int]:
            return [
                sum(f[field][i] for f in list_files(GRAMS, length)) for i in range(size)
            ]

        levels = tuple(
            _NgramLevel(
                load_table(GRAMS, length, 2 if length == 1 else 1),
                load_table(CONTEXTS, length - 1, 4),
                np.array(
                    [0, *estimate_discounts(sum_field(length, "counts_of_counts", 4))]
                ),
            )
            for length in range(1, manifest["order"] + 1)
        )
        vocabulary_size = sum(f["entries"] for f in list_files(GRAMS, 1))
        (n1, n2), (total, n_tokens) = sum_field(1, "counts_of_counts", 2), sum_field(
            1, "totals", 2
        )
        empty_context = np.array([total, n1, n2, vocabulary_size - n1 - n2])
        return cls(levels, empty_context, n_tokens, vocabulary_size)

    def score_block(self, texts: pa.Array) -> list[np.ndarray]:
        """Return per-text total and known token counts, and add-one and Kneser-Ney log10 scores."""
        tokens, positions, lengths = padded_tokens(texts, len(self.levels))
        words = [tokens[positions]]
        count, raw_count = self.levels[0].grams.look_up(words[0])
        uniform_prob = 1 / (self.vocabulary_size + 1)
        probability = self.levels[0].interpolate(
            count, self.empty_context, uniform_prob
        )
        n_known = segment_sums(raw_count > 0, lengths)
        add_one_prob = (raw_count + 1) / (self.train_tokens + self.vocabulary_size + 1)
        base_score = segment_sums(np.log10(add_one_prob), lengths)
        for lag, level in enumerate(self.levels[1:], 1):
            words.insert(0, tokens[positions - lag])
            (count,) = level.grams.look_up(sequence_hash(words))
            context = level.contexts.look_up(sequence_hash(words[:-1]))
            probability = level.interpolate(count, context, probability)
        return [
            lengths,
            n_known,
            base_score,
            segment_sums(np.log10(probability), lengths),
        ]


@discarding_steps()
def train_language_model(
    docs: DataFrame,
    order: int = 2,
    destination: str | None = None,
    text_column: str = "text",
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> LanguageModel:
    """Train a new model on all rows of `docs`, including duplicates, and save it to `destination`.

    A null or empty text contributes only an end-of-text token. Unknown words share one extra
    vocabulary entry, so a model trained on an empty corpus gives every token probability 1. The
    model is committed atomically. There is no pruning: each order above 2 adds tables about as
    large as the input text. `text_bytes_per_shard` bounds per-task memory, and the shuffle
    partition count bounds the number of files.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    model_dir = Folder(
        spark, destination or new_scratch_dir(spark, "language-model").uri
    )
    if model_dir.exists(_MANIFEST):
        raise FileExistsError(model_dir / _MANIFEST)
    tables_dir = model_dir.new_subfolder("counts")
    texts = docs.select(empty_if_null(col(text_column)).alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_shards = math.ceil(total_bytes / text_bytes_per_shard)
    n_partitions = get_shuffle_partitions(texts)
    layout = {"shards": n_shards, "shards_per_part": math.ceil(n_shards / n_partitions)}
    files_df = count_ngrams(texts, tables_dir.uri, order, **layout)
    files = [
        row.asDict()
        for row in collect_bounded(files_df, 4 * order * n_partitions, "count arrays")
    ]
    manifest = {
        "order": order,
        "layout": layout,
        "tables": tables_dir.name,
        "files": files,
    }
    model_dir.write_note(_MANIFEST, manifest)
    return LanguageModel.load(spark, model_dir.uri)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each row.

    `score` is the log10 probability of the whole text, and `base_score` is the same under an
    add-one unigram model. Null text is treated as empty. Duplicate rows and rows with null ids are
    scored normally.
    """
    texts = docs.select(
        col(id_column).alias("doc_id"), empty_if_null(col(text_column)).alias("text")
    )
    score_fields = StructType.fromDDL(
        "n_tokens long, n_known long, base_score double, score double"
    )
    schema = StructType([texts.schema["doc_id"], *score_fields])

    def score_batches(batches: Batches) -> Batches:
        for block in text_blocks(batches, _SCORING_BLOCK_BYTES):
            columns = [block["doc_id"], *model.score_block(block["text"])]
            yield pa.record_batch(columns, schema.names)

    perplexity = F.pow(lit(10.0), -col("score") / col("n_tokens"))
    return settle(map_batches(texts, score_batches, schema)).withColumn(
        "perplexity", perplexity
    )
