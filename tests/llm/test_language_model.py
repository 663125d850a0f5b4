"""Test the distributed language model against an in-memory Kneser-Ney reference model."""

import math
import random
import zlib
from collections import Counter, defaultdict
from contextlib import ExitStack

import numpy as np
import pytest

from brewtally.llm import queries
from brewtally.llm.hash_tables import ArrayWriter, CountTable
from brewtally.llm.language_model import (
    LanguageModel,
    score_texts,
    train_language_model,
)
from brewtally.llm.runtime import get_shuffle_partitions
from tests.comparing import assert_rows, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    random_text,
)

START, END = object(), object()


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        self.words = Counter(ngram[-1] for text in texts for ngram in self.grams(text))
        ngram_counts = Counter(
            ngram[i:]
            for text in texts
            for ngram in self.grams(text)
            for i in range(order)
        )
        continuation_counts = Counter(ngram[1:] for ngram in ngram_counts)
        counts_of_counts = defaultdict(Counter)
        for ngram, raw_count in ngram_counts.items():
            count = (
                raw_count
                if len(ngram) == order or ngram[0] is START
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = count
            counts_of_counts[len(ngram)][count] += 1
        self.discounts = {
            length: self.estimate(n) for length, n in counts_of_counts.items()
        }
        self.masses = {
            context: (
                counts.total(),
                sum(
                    self.discounts[len(context) + 1][min(n, 3)] for n in counts.values()
                ),
            )
            for context, counts in self.followers.items()
        }

    @staticmethod
    def estimate(n):
        if all(n[k] for k in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def grams(self, text):
        tokens = [START] * (self.order - 1) + split_lowercase_words(text) + [END]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        if ngram[:-1] not in self.masses:
            return self.probability(ngram[1:])
        count, (total, backoff_mass) = (
            self.followers[ngram[:-1]][ngram[-1]],
            self.masses[ngram[:-1]],
        )
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (discounted_count + backoff_mass * self.probability(ngram[1:])) / total

    def row(self, text):
        counts = [self.words[ngram[-1]] for ngram in self.grams(text)]
        smoothed_total = self.words.total() + len(self.words) + 1
        base_score = math.fsum(
            math.log10((count + 1) / smoothed_total) for count in counts
        )
        score = math.fsum(
            math.log10(self.probability(ngram)) for ngram in self.grams(text)
        )
        return len(counts), sum(map(bool, counts)), base_score, score


COLUMNS = "doc_id n_tokens n_known base_score score"


def training_texts():
    rng = random.Random(1)
    return [
        *EDGE_CASE_TEXTS,
        "one",
        *(random_text(rng, rng.randrange(80)) for _ in range(150)),
    ]


@pytest.mark.parametrize(
    "context", [(START, START), (START, "the"), ("of", "the"), ("new", "of")]
)
def test_reference_probabilities_sum_to_one(context):
    model = ReferenceModel(training_texts(), 3)
    mass = sum(
        model.probability((*context, word)) for word in [*model.words, "unknown"]
    )
    assert mass == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, order, tmp_path):
    texts = training_texts()
    docs = documents(spark, enumerate(texts))
    train_language_model(
        docs, order, f"{tmp_path}/a model", text_bytes_per_shard=15_000
    )
    rows = [
        *enumerate(texts[:30]),
        (3, "one"),
        (None, "never seen " + random_text(random.Random(2), 99)),
    ]
    scored = score_texts(
        documents(spark, rows), LanguageModel.load(spark, f"{tmp_path}/a model")
    )
    reference = ReferenceModel(texts, order)
    assert_rows(
        scored, COLUMNS, [(doc_id, *reference.row(text)) for doc_id, text in rows]
    )
    with pytest.raises(FileExistsError):
        train_language_model(docs, order, f"{tmp_path}/a model")


def test_empty_tables(spark):
    model = train_language_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).isEmpty()
    assert_rows(
        score_texts(documents(spark, [(1, "a")]), model), "", [(1, 2, 0, 0.0, 0.0, 1.0)]
    )


def test_chunked_array_is_memory_mapped_and_preserves_large_counts(tmp_path):
    keys = np.array([3, 2**63, 2**64 - 1], np.uint64)
    counts = [np.array([1, 2, 255]), np.array([2**40, 0, 7])]
    with ExitStack() as open_files:
        writer = ArrayWriter(f"file:{tmp_path}", 8, open_files)
        for chunk in (slice(0, 1), slice(1, 3)):
            writer.append(keys[chunk], [column[chunk] for column in counts])
    assert not writer.array.mapped(str(tmp_path))[0].flags.owndata
    table = CountTable(f"file:{tmp_path}", 2, 2, 2, {0: [writer.array]})
    actual = table.look_up(np.array([2**64 - 1, 4, 3], np.uint64))
    assert actual.tolist() == [[255, 0, 1], [7, 0, 2**40]]


def test_many_shards_keep_file_count_bounded_and_scores_unchanged(spark):
    texts = training_texts()
    docs = documents(spark, enumerate(texts))
    model = train_language_model(docs, 3, text_bytes_per_shard=300)
    reference = ReferenceModel(texts, 3)
    table = model.levels[-1].grams
    assert table.shards > 200 and sum(
        map(len, table.parts.values())
    ) <= 2 * get_shuffle_partitions(docs)
    expected = [(doc_id, *reference.row(text)) for doc_id, text in enumerate(texts)]
    assert_rows(score_texts(docs, model), COLUMNS, expected)


def test_sample_perplexity_excludes_held_out_docs_from_training(spark, sample):
    source = sample("sf0.001")
    rows = to_sorted_tuples(
        queries.read_table(spark, source, "documents"), "doc_id", "text"
    )
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows}
    reference = ReferenceModel(
        [text for doc_id, text in rows if not held_out[doc_id]], 2
    )
    expected = [
        (doc_id, *reference.row(text), held_out[doc_id], reference.words.total())
        for doc_id, text in rows
    ]
    scored = queries.document_perplexity(spark, source)
    assert_rows(scored, f"{COLUMNS} held_out train_tokens", expected)
    assert sum(row[4] - row[3] for row in expected if row[5]) > 0
