"""Test the string kernel against a reference implementation and the classifier on unseen texts.

The toxic sentences in this module are synthetic test data.
"""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from brewtally.llm import queries, string_kernel
from brewtally.llm.string_kernel import Landmarks
from brewtally.llm.toxicity import (
    drop_toxic,
    score_toxicity,
    find_toxic_sentences,
    train_toxicity,
)
from tests.building import make_dataframe
from tests.comparing import assert_rows, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text

INSULTS = ["numbskull", "dimwitted", "blockhead"]
WORDS = ["blockhead", "blocckhead", "block", "aaaaaaa", "größe", "ab", "a", ""]


def reference_kernel(word_a, word_b):
    def extract_features(word):
        padded_bytes = f" {word} ".encode()
        weights = Counter()
        for positions in combinations(
            range(len(padded_bytes)), string_kernel.SUBSEQUENCE_BYTES
        ):
            if (
                skipped := positions[-1] - positions[0] + 1 - len(positions)
            ) <= string_kernel.MAX_SKIPPED:
                weights[bytes(padded_bytes[i] for i in positions)] += (
                    string_kernel.DECAY**skipped
                )
        return weights

    a = extract_features(word_a)
    b = extract_features(word_b)
    norm_product = math.hypot(*a.values()) * math.hypot(*b.values())
    return (
        (sum(a[key] * b[key] for key in a) / norm_product) ** string_kernel.DEGREE
        if norm_product
        else 0
    )


def test_kernel_matches_reference():
    expected = [
        [reference_kernel(word_a, word_b) for word_b in WORDS] for word_a in WORDS
    ]
    assert np.allclose(Landmarks(WORDS).kernel(pa.array(WORDS)), expected, atol=1e-6)


def test_nystroem_features_reproduce_landmark_kernel():
    landmarks = Landmarks(WORDS)
    kernel = landmarks.kernel(landmarks.words)
    features = kernel @ landmarks.whitening()
    assert np.allclose(features @ features.T, kernel, atol=1e-5)


def make_labels_df(spark, rows):
    return make_dataframe(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    clean = [
        f"{random_text(rng, 9)} {rng.choice(['block', 'head', 'skull', 'a'])}."
        for _ in range(400)
    ]
    toxic = [
        f"{random_text(rng, 4)} {rng.choice(INSULTS)} {random_text(rng, 4)}."
        for _ in range(60)
    ]
    duplicates = ["The umbrella of a blockhead."] * 100
    sentences = list(enumerate(clean + toxic + duplicates + EDGE_CASE_TEXTS))
    labels = [(doc_id, int(400 <= doc_id < 560)) for doc_id, _ in sentences] + [
        (None, 1),
        (0, None),
        (1, 7),
    ]
    return train_toxicity(documents(spark, sentences), make_labels_df(spark, labels))


def test_detects_obfuscated_insults_without_false_positives(spark, model):
    toxic = [
        "You NUMBSKULL!",
        "b.l.o.c.k-h*e*a*d",
        "so d i m w i t t e d",
        "blocckhead",
    ]
    toxic += ["numb5skull", "dimwxitted", "you numbskulls"]
    clean = [
        "The umbrella of a head.",
        "A block of skull.",
        random_text(random.Random(9), 2000),
    ]
    scored_df = score_toxicity(documents(spark, enumerate(toxic + clean)), model)
    assert_rows(
        scored_df,
        "doc_id predicted",
        list(enumerate([1] * len(toxic) + [0] * len(clean))),
    )


def test_detects_insult_at_end_of_long_text(spark, model):
    text = random_text(random.Random(3), 50_000)
    docs_df = documents(spark, [(1, text), (2, f"{text} blockhead")])
    assert to_sorted_tuples(drop_toxic(docs_df, model)) == to_sorted_tuples(
        docs_df.filter("doc_id = 1")
    )


def test_finds_toxic_sentences(spark, model):
    docs_df = documents(
        spark, [(1, "A block. What a numbskull!\nThe end."), (2, None), (3, "")]
    )
    toxic_sentences_df = find_toxic_sentences(docs_df, model)
    assert_rows(
        toxic_sentences_df, "doc_id sentence_no sentence", [(1, 1, "What a numbskull!")]
    )


def test_edge_cases_and_duplicate_rows_score_low(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS)] * 2 + [(None, "no id")]
    scores = [
        score
        for (score,) in to_sorted_tuples(
            score_toxicity(documents(spark, rows), model), "score"
        )
    ]
    assert len(scores) == len(rows) and all(0 <= score < 0.1 for score in scores)
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_predicts_clean_when_trained_without_toxic_examples(spark, labels):
    docs_df = documents(spark, [(1, "you blockhead")])
    model = train_toxicity(docs_df, make_labels_df(spark, labels))
    assert_rows(score_toxicity(docs_df, model), "predicted", [(0,)])


def test_recall_and_false_positive_rate_on_held_out_sample(spark, sample):
    source = sample("sf0.1")
    held_out_df = queries.document_toxicity(spark, source).filter("held_out")
    labelled_df = held_out_df.join(
        queries.read_table(spark, source, "labels"), "doc_id"
    )
    confusion_matrix = Counter(to_sorted_tuples(labelled_df, "toxic", "predicted"))
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * (
        confusion_matrix[0, 1] + confusion_matrix[0, 0]
    )
