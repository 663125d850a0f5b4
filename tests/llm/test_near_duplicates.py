"""Test sketches against a reference implementation and clusters against all-pairs comparison."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from brewtally.llm import queries
from brewtally.llm.arrays import splitmix64
from brewtally.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from brewtally.llm.sketching import ShingleSets
from tests.comparing import assert_rows, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    split_lowercase_words,
    random_text,
)


def reference_clusters(rows, shingle_size):
    def get_shingles(words):
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}

    shingle_sets = {
        doc_id: get_shingles(split_lowercase_words(text)) for doc_id, text in rows
    }
    inverted_index, roots = defaultdict(list), {
        doc_id: doc_id for doc_id in shingle_sets
    }
    for current_id, shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            doc_id for shingle in shingles for doc_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 80 * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                min_root, max_root = sorted([roots[current_id], roots[other_id]])
                roots = {
                    doc_id: min_root if root == max_root else root
                    for doc_id, root in roots.items()
                }
        for shingle in shingles:
            inverted_index[shingle].append(current_id)
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], doc_id == roots[doc_id])
        for doc_id in shingle_sets
    ]


def reference_sketch(shingles, num_bins):
    """Compute a sketch by running every round, without early stopping."""
    sketch = [2**64] * num_bins
    for round_index, seed in enumerate(
        splitmix64(np.arange(1, 2 * num_bins + 1, dtype=np.uint64))
    ):
        for hash_value in splitmix64(shingles ^ seed).tolist():
            bin_index = (
                (hash_value >> 32) * num_bins >> 32
                if round_index < num_bins
                else round_index - num_bins
            )
            sketch[bin_index] = min(
                sketch[bin_index], round_index << 48 | hash_value % 2**48
            )
    return sketch


def test_sketches_fill_all_bins_and_match_reference_without_early_stopping():
    texts = [
        random_text(random.Random(length), length) for length in (1, 2, 3, 40, 900)
    ]
    shingle_sets = ShingleSets.of(pa.array(texts), 2)
    assert shingle_sets.sketches(64).tolist() == [
        reference_sketch(shingles, 64) for shingles in shingle_sets.each()
    ]


@pytest.mark.parametrize("size", [10, 100, 3000])
def test_sketch_agreement_estimates_jaccard_similarity(size):
    def make_numeric_text(start):
        return " ".join(map(str, range(start, start + size * 9 // 10)))

    texts = [
        make_numeric_text(pair * size + offset)
        for pair in range(100)
        for offset in (0, size // 10)
    ]
    sketches = ShingleSets.of(pa.array(texts), 1).sketches(512)
    agreement = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.006)
    assert agreement.std() < 1.2 * (0.8 * 0.2 / 512) ** 0.5


def edge_case_corpus():
    rng = random.Random(4)
    original = random_text(rng, 100)
    passage = random_text(rng, 80)
    numbered_words = [f"w{i}" for i in range(12)]
    edit_chain = [random_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 4))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[original.upper()] * 300,
        *(apply_random_edits(rng, original, rng.randint(1, 8)) for _ in range(150)),
        *(f"{passage} {random_text(rng, rng.randint(2, 40))}" for _ in range(80)),
        *(" ".join(numbered_words[:length]) for length in (7, 9, 11)),
        *(random_text(rng, 50) for _ in range(40)),
        *edit_chain,
    ]
    return list(zip(rng.sample(range(-500, 2**40), len(texts)), texts))


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(2, tile_shingles=6_000), SimilarityConfig(5)], ids=str
)
def test_clusters_match_reference_on_variants_edit_chains_and_shared_passages(
    spark, likeness
):
    rows = edge_case_corpus()
    clusters_df = near_duplicate_classes(documents(spark, rows), likeness)
    assert_rows(clusters_df, "", reference_clusters(rows, likeness.shingle_words))


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = random_text(random.Random(1), 200)
    other_text = random_text(random.Random(2), 30)
    expected_rows = [(1, text), (3, None), (4, None), (5, ""), (6, other_text)]
    dropped_rows = [
        (1, text),
        (2, f"{text} more"),
        (6, "a shorter text"),
        (None, other_text),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, expected_rows + dropped_rows)
    )
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        documents(spark, expected_rows)
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()


def test_sample_clusters_match_reference(spark, sample):
    source = sample("sf0.01")
    rows = to_sorted_tuples(
        queries.read_table(spark, source, "documents"), "doc_id", "text"
    )
    assert_rows(
        queries.document_near_duplicates(spark, source), "", reference_clusters(rows, 2)
    )
