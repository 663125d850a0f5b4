"""Test quality metrics against a pure-Python reference and check the quality rule results."""

import random
import re
from collections import Counter

import pytest

from brewtally.llm import queries
from brewtally.llm.quality import QualityRule, assess_quality, filter_by_quality
from tests.comparing import assert_rows, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, split_words

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(5)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "#", "\r", "B\t", "é "]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    assert_rows(assess_quality(documents(spark, rows)), BASE_COLUMNS, expected)


def test_base_check_at_threshold_boundaries(spark):
    def make_text(num_repeats, num_unique_words):
        return " ".join(
            ["a b c d e"] * num_repeats + [f"w{i}" for i in range(num_unique_words)]
        )

    texts = [make_text(0, 9), make_text(0, 10), make_text(2, 40), make_text(2, 39)]
    assessed_df = assess_quality(documents(spark, enumerate(texts)), rules=[])
    assert_rows(assessed_df, "doc_id kept", list(enumerate([False, True, True, False])))


def test_each_rule_rejects_violating_text(spark):
    rng = random.Random(2)
    clean_text = random_text(rng, 60)
    violations_by_rule = {
        "mean_word_length": " ".join(
            ["the " + random_text(rng, 20).replace(" ", "") for _ in range(9)]
        ),
        "symbols_per_word": clean_text.replace("a ", "a### ").replace("i ", "i$$$ "),
        "letterless_word_share": " ".join(
            f"{word} {i}0" for i, word in enumerate(clean_text.split())
        ),
        "upper_case_share": "the of and " + clean_text.upper(),
        "stop_word_share": " ".join(f"{word}x" for word in clean_text.split()),
        "duplicate_line_share": random_text(rng, 200) + "\nagain" * 5,
        "bullet_line_share": "\n".join(f"- {random_text(rng, 9)}" for _ in range(6)),
        "ellipsis_line_share": "\n".join(f"{random_text(rng, 9)}..." for _ in range(6)),
    }
    docs_df = documents(spark, enumerate([clean_text, *violations_by_rule.values()]))
    expected = [
        (0, True, []),
        *((doc_id, False, [name]) for doc_id, name in enumerate(violations_by_rule, 1)),
    ]
    assert_rows(assess_quality(docs_df), "doc_id kept broken_rules", expected)
    assert to_sorted_tuples(filter_by_quality(docs_df)) == to_sorted_tuples(
        docs_df.filter("doc_id = 0")
    )


def test_custom_rules_are_applied_and_validated(spark):
    docs_df = documents(spark, [(1, random_text(random.Random(3), 30))])
    assert filter_by_quality(docs_df, [QualityRule("words", at_least=31)]).isEmpty()
    with pytest.raises(ValueError, match="unknown measure"):
        QualityRule("beauty")


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).isEmpty()


def test_sample_quality_matches_labels_without_shuffle_or_python_udfs(
    spark, sample, capsys
):
    assessed_df = queries.document_quality(spark, sample("sf0.01"))
    assessed_df.explain()
    assert not re.search("Exchange|Python|Arrow|Generate", capsys.readouterr().out)
    labelled_df = assessed_df.join(
        queries.read_table(spark, sample("sf0.01"), "labels"), "doc_id"
    )
    outcome_counts = Counter(
        to_sorted_tuples(labelled_df, "quality", "base_failed", "kept")
    )
    assert outcome_counts[1, False, False] == 0
    assert outcome_counts[0, False, True] <= 2
