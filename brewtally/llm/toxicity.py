"""Toxicity classification using a subsequence string-kernel SVM with Nystroem approximation.

The SVM classifies individual words, so training on labelled sentences or longer texts is
multiple-instance learning (Andrews et al., 2002): every word in a clean row is a negative example,
and the words that best explain a toxic row's label are positive examples. Platt scaling converts a
text's margins to a probability and learns how to weight an isolated toxic word in a long text.

The kernel tolerates inserted letters. Digits and punctuation inside a word are ignored, and
spaced-out letters are joined into one word.
"""

from __future__ import annotations

import math
import random
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    broadcast,
    col,
    concat,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    log,
    make_valid_utf8,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)

from brewtally.llm.arrays import segment_ids, slices_by_weight, run_starts
from brewtally.llm.runtime import Batches, map_batches, settle, ship_package_to_workers
from brewtally.llm.string_kernel import Landmarks, WordClassifier
from brewtally.llm.words import TokenizedTexts, byte_lengths, empty_if_null, text_blocks
from brewtally.operators.joins import skew_safe_join
from brewtally.session import discarding_steps

THRESHOLD = 0.7
_BLOCK_BYTES = 4 << 20
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s++|\n\s*+"
_SPELLED_OUT_LETTERS = 4
_PIECE_LETTERS = 32
_STEM_LETTERS = (4, 5, 6)
# Expected fraction of rows containing an insult that are labelled toxic.
_INSULT_PRECISION = 0.95
_INDEPENDENT_ROWS = 3
# Prior for the intercept and the weights of the three features from `_extract_features`.
_PRIOR_WEIGHTS = np.array([0.0, 4.0, 1.0, 0.0])


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and hyperparameters for training.

    At most `labelled_rows` labels are sampled by id hash, and only that sample is broadcast. The
    SVM is fitted on at most `toxic_words` positive words, each augmented with a few misspellings,
    and `clean_words` negative words, chosen by frequency and similarity to a positive word. Up to
    half of the `landmarks` are positive words. Scores are calibrated on at most
    `calibration_rows` of the labelled rows.
    """

    labelled_rows: int = 60_000
    toxic_words: int = 600
    misspellings: int = 6
    clean_words: int = 10_000
    landmarks: int = 512
    calibration_rows: int = 8_000
    cost: float = 30.0


@dataclass(frozen=True)
class ToxicityModel:
    words: WordClassifier
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _logistic(
            self.weights[0] + _extract_features(texts, self.words) @ self.weights[1:]
        )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _find_spelled_out_words(
    tokens: TokenizedTexts, vocab: pa.Array
) -> Iterator[tuple[int, str]]:
    """Yield the row index and joined word for each sufficiently long run of single letters."""
    positions = np.flatnonzero((pc.utf8_length(vocab).to_numpy() == 1)[tokens.codes])
    rows = np.searchsorted(np.cumsum(tokens.lengths), positions, "right")
    starts = run_starts(positions - np.arange(len(positions)) + rows)
    sizes = np.diff(starts, append=len(positions))
    is_word = sizes >= _SPELLED_OUT_LETTERS
    for start, size in zip(starts[is_word], sizes[is_word]):
        letters = vocab.take(tokens.codes[positions[start : start + size]])
        yield rows[start], "".join(letters.to_pylist())


def _pieces(word: str) -> list[str]:
    """Split a long word into overlapping chunks."""
    stride = _PIECE_LETTERS // 2
    return [
        word[i : i + _PIECE_LETTERS]
        for i in range(0, max(len(word) - stride, 1), stride)
    ]


def _words_by_row(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and the row, word code and count of each distinct (row, word) pair."""
    tokens = TokenizedTexts.of(texts)
    vocab = pc.replace_substring_regex(
        pc.utf8_lower(tokens.vocabulary), r"[^\pL\pM]+", ""
    )
    rows = segment_ids(tokens.lengths)
    codes = tokens.codes
    is_long = (pc.utf8_length(vocab).to_numpy() > _PIECE_LETTERS)[codes]
    words_to_chunk = [*zip(rows[is_long], vocab.take(codes[is_long]).to_pylist())]
    words_to_chunk += _find_spelled_out_words(tokens, vocab)
    chunks = [(row, chunk) for row, word in words_to_chunk for chunk in _pieces(word)]
    rows = np.append(rows[~is_long], np.array([row for row, _ in chunks], np.int64))
    codes = np.append(codes[~is_long], len(vocab) + np.arange(len(chunks)))
    truncated = pc.utf8_slice_codeunits(vocab, 0, _PIECE_LETTERS)
    terms = pa.concat_arrays(
        [truncated, pa.array([chunk for _, chunk in chunks], vocab.type)]
    )
    encoded = terms.cast(pa.string()).dictionary_encode()
    pairs = np.sort((rows << 32) | encoded.indices.to_numpy()[codes])
    starts = run_starts(pairs)
    columns = pairs[starts] >> 32, pairs[starts], np.diff(starts, append=len(pairs))
    return encoded.dictionary, *(column.astype(np.int32) for column in columns)


def _extract_features(texts: pa.Array, classifier: WordClassifier) -> np.ndarray:
    """Return features for each text based on its maximum word margin, toxic word count and length.

    Each distinct word is scored only once per batch.
    """
    slices = list(slices_by_weight(byte_lengths(texts), _BLOCK_BYTES))
    blocks = [_words_by_row(texts[span]) for span in slices]
    all_words = pa.chunked_array([block[0] for block in blocks], pa.string())
    encoded = all_words.combine_chunks().dictionary_encode()
    margins = classifier.margins(encoded.dictionary)[encoded.indices.to_numpy()]
    max_margin = np.full(len(texts), -1.0)
    num_toxic = np.zeros(len(texts))
    num_words = np.ones(len(texts))
    for span, (words, rows, codes, counts) in zip(slices, blocks):
        np.maximum.at(max_margin[span], rows, margins[codes])
        num_toxic[span] += np.bincount(
            rows, counts * (margins[codes] > 0), len(max_margin[span])
        )
        num_words[span] += np.bincount(rows, counts, len(max_margin[span]))
        margins = margins[len(words) :]
    length_feature = np.log1p(num_words / 100) * (num_toxic > 0)
    return np.column_stack(
        [np.minimum(max_margin, 1), np.log1p(num_toxic), length_feature]
    )


def _emit_word_occurrences(batches: Batches) -> Batches:
    """Yield a record per (word, toxic row) pair, plus each word's clean row count per block."""
    for block in text_blocks(batches, 2 * _BLOCK_BYTES):
        words, rows, codes, _ = _words_by_row(block["text"])
        is_toxic = block["is_toxic"].to_numpy(zero_copy_only=False)[rows]
        clean_counts = np.bincount(codes[~is_toxic], minlength=len(words))
        names = ["word", "toxic_row", "clean"]
        clean_batch = pa.record_batch(
            [words, pa.nulls(len(words), pa.int64()), clean_counts], names
        )
        yield clean_batch.filter(clean_counts > 0)
        toxic_columns = [words.take(codes[is_toxic]), block["row"].take(rows[is_toxic])]
        yield pa.record_batch(
            [*toxic_columns, np.zeros(is_toxic.sum(), np.int64)], names
        )


def _stems(word: Column) -> Column:
    """Explode a word into its space-terminated full form and prefixes that match inflections."""
    prefixes = (when(length(word) >= n, left(word, lit(n))) for n in _STEM_LETTERS)
    return explode(array_compact(array(concat(word, lit(" ")), *prefixes)))


def _select_toxic_words(occurrences: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Select the words that explain toxic labels, with the number of `rows` each one explains.

    A stem's evidence is the log-likelihood ratio (LLR) of being an insult versus an ordinary word.
    A row's top-scoring whole word (`lead`) and top-scoring prefix both qualify. Any other word
    must still have enough support after excluding the rows of the lead it most often co-occurs
    with. This filters out benign words from a heavily duplicated toxic text, since all of its
    duplicates have the same lead.
    """
    num_toxic, num_clean = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    base_rate = min(
        ((num_toxic or 0) + 1) / ((num_toxic or 0) + (num_clean or 0) + 2),
        _INSULT_PRECISION / 2,
    )
    toxic_llr = math.log(_INSULT_PRECISION / base_rate)
    clean_llr = math.log((1 - _INSULT_PRECISION) / (1 - base_rate))
    evidence = col("toxic") * toxic_llr + col("clean") * clean_llr
    stemmed = word_counts.select(
        "*", evidence.alias("own"), _stems(col("word")).alias("stem")
    )
    stem_scores = stemmed.groupBy("stem").agg(
        F.round(F.sum("own"), 6).alias("evidence")
    )
    candidates = stemmed.filter((col("toxic") > 0) & (col("own") > clean_llr / 2)).join(
        stem_scores.filter(col("evidence") > 1.5 * toxic_llr), "stem"
    )
    toxic_occurrences = occurrences.filter(col("toxic_row").isNotNull()).drop("clean")
    is_whole_word = col("stem").endswith(" ")
    row_window = Window.partitionBy("toxic_row")
    max_by_stem_type = F.max("evidence").over(
        Window.partitionBy("toxic_row", is_whole_word)
    )
    min_evidence = least(F.max("evidence").over(row_window), lit(6 * toxic_llr))
    matches = skew_safe_join(
        toxic_occurrences, candidates, ["word"], "inner"
    ).withColumns(
        {
            "lead": F.max(when(is_whole_word, struct("evidence", "word"))).over(
                row_window
            ),
            "is_best": col("evidence") >= greatest(max_by_stem_type, min_evidence),
        }
    )
    by_lead = matches.groupBy("word", "clean", "lead").agg(
        count_distinct("toxic_row").alias("rows"), F.max("is_best").alias("is_best")
    )
    independent_rows = F.sum("rows") - F.max("rows")
    meets_precision = independent_rows >= _INSULT_PRECISION * (
        independent_rows + col("clean")
    )
    has_support = (independent_rows >= _INDEPENDENT_ROWS) & meets_precision
    by_word = by_lead.groupBy("word", "clean").agg(
        F.sum("rows").alias("rows"),
        (F.max("is_best") | has_support).alias("is_witness"),
    )
    return by_word.filter("is_witness")


def _select_clean_examples(
    word_counts: DataFrame, toxic_words: list[str], limit: int
) -> dict[str, int]:
    landmarks = Landmarks(toxic_words)
    similarity_udf = arrow_udf(
        lambda words: pa.array(landmarks.closeness(words)), "double"
    )
    clean_words = word_counts.filter(
        (col("clean") > 0) & ~col("word").isin(toxic_words)
    )
    priority = F.round(similarity_udf("word") + 0.05 * log("clean"), 9).alias(
        "priority"
    )
    ranked = settle(clean_words.select("word", "clean", priority)).orderBy(
        desc("priority"), "word"
    )
    return {row.word: row.clean for row in ranked.take(limit)}


def _generate_misspellings(word: str, max_variants: int) -> list[str]:
    """Return variants with one letter inserted, to widen the margin where clean words allow."""
    rng = random.Random(word)
    positions = rng.sample(
        range(1, len(word)), min(max_variants, max(len(word) - 1, 0))
    )
    return [
        word[:pos] + rng.choice(string.ascii_lowercase) + word[pos:]
        for pos in positions
    ]


def _fit_word_classifier(
    toxic_counts: dict[str, int], clean_counts: dict[str, int], training: TrainingConfig
) -> WordClassifier:
    examples = [
        (word, -1, math.sqrt(min(count, 100))) for word, count in clean_counts.items()
    ]
    for word, count in toxic_counts.items():
        weight = math.sqrt(min(count, 100))
        examples.append((word, 1, weight))
        examples += (
            (variant, 1, weight / 20)
            for variant in _generate_misspellings(word, training.misspellings)
        )
    words = pa.array([word for word, _, _ in examples], pa.string())
    labels = np.array([label for _, label, _ in examples])
    costs = training.cost * np.array([weight for _, _, weight in examples])
    landmark_words = list(toxic_counts)[: training.landmarks // 2]
    initial_model = WordClassifier.fit(Landmarks(landmark_words), words, labels, costs)
    # Hard negative mining: use the clean words with the highest loss as the remaining landmarks.
    losses = costs * np.square(np.maximum(1 + initial_model.margins(words), 0))
    hard_negatives = np.argsort(-losses[: len(clean_counts)], kind="stable")[
        : training.landmarks - len(landmark_words)
    ]
    landmark_words += words.take(hard_negatives).to_pylist()
    return WordClassifier.fit(Landmarks(landmark_words), words, labels, costs)


def _calibrate(df: DataFrame, classifier: WordClassifier, limit: int) -> np.ndarray:
    """Fit a logistic regression on the text features, regularised towards the prior weights."""
    features_udf = arrow_udf(
        lambda texts: pa.array(
            list(_extract_features(texts, classifier)), pa.list_(pa.float64())
        ),
        "array<double>",
    )
    with_features = df.select("row", "is_toxic", features_udf("text").alias("signals"))
    sample = with_features.orderBy("row", "signals").take(limit)
    features = np.array([[1, *row.signals] for row in sample]).reshape(
        -1, len(_PRIOR_WEIGHTS)
    )
    labels = np.array([row.is_toxic for row in sample])
    weights = _PRIOR_WEIGHTS
    # Replacing the Hessian with an upper bound guarantees that every step reduces the loss.
    inv_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + np.eye(len(weights)) / 2
    )
    for _ in range(2000):
        errors = _logistic(features @ weights) - labels
        weights = weights - inv_hessian_bound @ (
            errors @ features + (weights - _PRIOR_WEIGHTS) / 2
        )
    return weights


def _sanitize_text(text: Column) -> Column:
    return make_valid_utf8(empty_if_null(text))


@discarding_steps()
def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on the sentences or texts in `docs` that `labels` marks as 1 (toxic) or 0.

    Other labels and null ids are ignored, and an id with both labels is treated as toxic. If no
    word or stem recurs across toxic rows, the model classifies every text as clean.
    """
    valid_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("y")
    )
    valid_labels = valid_labels.filter(col("id").isNotNull() & col("y").isin(0, 1))
    labels_by_id = valid_labels.groupBy("id").agg((F.max("y") == 1).alias("is_toxic"))
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))

    def sample_labelled_rows(limit: int) -> DataFrame:
        sample = labels_by_id.orderBy(xxhash64("id"), "id").limit(limit)
        return texts.join(broadcast(sample), "id").select(
            xxhash64("id").alias("row"),
            "is_toxic",
            _sanitize_text(col("text")).alias("text"),
        )

    train_df = sample_labelled_rows(training.labelled_rows)
    occurrences = settle(
        map_batches(
            train_df, _emit_word_occurrences, "word string, toxic_row long, clean long"
        )
    )
    aggs = F.count("toxic_row").alias("toxic"), F.sum("clean").alias("clean")
    word_counts = settle(occurrences.groupBy("word").agg(*aggs))
    toxic_words = _select_toxic_words(occurrences, word_counts).orderBy(
        desc("rows"), "word"
    )
    toxic_counts = {
        row.word: row.rows for row in toxic_words.take(training.toxic_words)
    }
    classifier = _fit_word_classifier(
        toxic_counts,
        _select_clean_examples(word_counts, list(toxic_counts), training.clean_words),
        training,
    )
    limit = min(training.calibration_rows, training.labelled_rows)
    return ToxicityModel(
        classifier, _calibrate(sample_labelled_rows(limit), classifier, limit)
    )


def toxicity(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Return a toxicity score between 0 and 1.

    Null or empty text scores low, like any text without toxic words.
    """
    ship_package_to_workers(spark)
    score_udf = arrow_udf(lambda texts: pa.array(model.scores(texts)), "double")
    return F.round(score_udf(_sanitize_text(text)), 9)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (0 or 1) per row, keeping duplicates and null ids."""
    score = toxicity(docs.sparkSession, col(text_column), model)
    scored = docs.select(col(id_column).alias("doc_id"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def find_toxic_sentences(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, zero-based `sentence_no`, `sentence` and `score` for each toxic sentence.

    Text is split at line breaks and at whitespace after `.`, `!` or `?`. Null text yields no rows.
    """
    exploded = posexplode(split(text_column, _SENTENCE_END_PATTERN)).alias(
        "sentence_no", "sentence"
    )
    sentences = docs.select(col(id_column).alias("doc_id"), exploded)
    scored = sentences.withColumn(
        "score", toxicity(docs.sparkSession, col("sentence"), model)
    )
    return scored.filter(col("score") >= threshold)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    return docs.filter(toxicity(docs.sparkSession, col(text_column), model) < threshold)
