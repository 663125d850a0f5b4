"""Test the pipeline stages on a synthetic corpus with injected data quality issues."""

import hashlib
import random
from collections import Counter

import pytest

import corpus_pipeline
from brewtally.llm.queries import read_table
from brewtally.session import materialize
from tests.building import make_dataframe
from tests.comparing import assert_rows, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    with_clashing_columns,
    split_words,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN = range(200)
TOXIC = range(200, 240)
COPIES = range(240, 250)


def write_corpus(spark, folder, rows, labels):
    with_clashing_columns(make_dataframe(spark, SCHEMA, rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    make_dataframe(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    rng = random.Random(1)
    texts = [random_text(rng, 100) for _ in CLEAN] + [
        f"{random_text(rng, 99)} blockhead" for _ in TOXIC
    ]
    texts += [
        texts[doc_id % 3] + " more" * (doc_id % 2) for doc_id in COPIES
    ] + EDGE_CASE_TEXTS
    rows = [
        (doc_id, text, None, [None, "big", "big", "big"][doc_id % 4])
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(240)]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), rows + rows[:2], labels
    )


def test_each_stage_transforms_previous_stage_output(spark, source):
    outputs = [read_table(spark, source, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], source)))
    docs_df, quality_df, non_toxic_df, deduplicated_df, mixed_df, encoded_df = outputs
    assert all(df.columns == docs_df.columns for df in outputs[:-1])
    assert_rows(
        quality_df, "doc_id", [(doc_id,) for doc_id in (0, 1, *CLEAN, *TOXIC, *COPIES)]
    )
    assert_rows(
        non_toxic_df, "doc_id", [(doc_id,) for doc_id in (0, 1, *CLEAN, *COPIES)]
    )
    assert_rows(deduplicated_df, "doc_id", [(doc_id,) for doc_id in CLEAN])
    assert Counter(to_sorted_tuples(mixed_df.distinct(), "source")) == {
        (None,): 50,
        ("big",): 110,
    }
    texts = to_sorted_tuples(mixed_df, "doc_id", "text")
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in texts
    ]
    assert_rows(encoded_df, "doc_id decoded_sha256", digests)


def test_each_stage_handles_edge_cases_and_duplicate_rows(spark, source):
    doc_ids = [*range(len(EDGE_CASE_TEXTS))]
    docs_df = with_clashing_columns(
        make_dataframe(
            spark, SCHEMA, [*enumerate(EDGE_CASE_TEXTS)] * 2 + [(None, None)]
        )
    )
    (
        quality_counts,
        non_toxic_counts,
        deduplicated_counts,
        mixed_counts,
        encoded_counts,
    ) = (
        Counter(row.doc_id for row in stage(spark, docs_df, source).collect())
        for _, stage in corpus_pipeline.STAGES
    )
    assert not quality_counts and non_toxic_counts == encoded_counts == Counter(
        [*doc_ids * 2, None]
    )
    assert deduplicated_counts == Counter(
        doc_id for doc_id in doc_ids if EDGE_CASE_TEXTS[doc_id] != "ONE"
    )
    assert set(mixed_counts.values()) == {2} and all(
        split_words(EDGE_CASE_TEXTS[doc_id]) for doc_id in mixed_counts
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
