"""Quality rules: a table of thresholds compiled into one expression of built-in functions.

Judging a text needs no shuffle and no Python, and takes O(n log n) steps for n words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from brewtally.llm.words import WORD_PATTERN, empty_if_null, split_words

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SYMBOL_PATTERN = r"[#*$%&|<>]"

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it was for on with as by be this are at from have not or
    der die und den von das zu mit des für sich nicht auf ist dem im ein eine als
    de la le et les en du un pour que une est qui dans par sur au pas avec
    el y las los del se no por con para su una es al lo
    """.split())

# Measure -> the count and what it is divided by.
MEASURES = {
    "words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "upper_case_share": ("n_upper_case", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a measure.

    A ratio is judged only once its divisor reaches `support`, as a few words or lines prove little.
    """

    measure: str
    at_least: float = float("-inf")
    at_most: float = float("inf")
    support: int = 1

    def __post_init__(self):
        if self.measure not in MEASURES:
            raise ValueError(
                f"unknown measure {self.measure!r}; choose from {list(MEASURES)}"
            )

    def is_broken(self, counts: Column) -> Column:
        count, per = MEASURES[self.measure]
        divisor = counts[per] if per else lit(1)
        holds = try_divide(counts[count], divisor).between(self.at_least, self.at_most)
        return (divisor >= max(self.support, 1)) & ~holds


RULES = (
    QualityRule("mean_word_length", at_least=2, at_most=15),
    QualityRule("symbols_per_word", at_most=0.25),
    QualityRule("letterless_word_share", at_most=0.4),
    QualityRule("upper_case_share", at_most=0.5),
    QualityRule("stop_word_share", at_least=0.03, support=40),
    QualityRule("duplicate_line_share", at_most=0.6, support=5),
    QualityRule("bullet_line_share", at_most=0.9, support=5),
    QualityRule("ellipsis_line_share", at_most=0.3, support=5),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `use` mentions it."""
    return transform(array(value), lambda bound: use(bound))[0]


def _count_covered_words(starts: Column) -> Column:
    """How many words lie in the windows that begin at these ascending places."""
    added = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS))
    )
    return aggregate(added, lit(0), lambda total, words: total + words)


def _repeated_window_starts(windows: Column) -> Column:
    """The places of the windows that occur twice or more. Sorting makes them neighbours."""

    def with_equal_neighbour(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda it, i: (it["window"] == get(ordered, i - 1)["window"])
            | (it["window"] == get(ordered, i + 1)["window"]),
        )

    placed = transform(
        windows,
        lambda it, i: struct(
            xxhash64(it).alias("hash"), it.alias("window"), i.alias("start")
        ),
    )
    return sort_array(_let(sort_array(placed), with_equal_neighbour)["start"])


def _count_repeated_words(words: Column) -> Column:
    count = greatest(size(words) - (WINDOW_WORDS - 1), lit(0))

    def covered(windows: Column) -> Column:
        # Distinct hashes prove distinct windows, which spares most texts the sort.
        hashes = array_distinct(transform(windows, lambda it: xxhash64(it)))
        exact = _let(_repeated_window_starts(windows), _count_covered_words)
        return when(size(hashes) == count, 0).otherwise(exact)

    shifted = (
        F.slice(words, i + 1, count).alias(f"word_{i}") for i in range(WINDOW_WORDS)
    )
    return _let(arrays_zip(*shifted), covered)


def _counts(text: Column, stop_words: Sequence[str]) -> Column:
    def matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def how_many(items: Column, test: Callable[[Column], Column]) -> Column:
        return size(F.filter(items, test))

    def count(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": matches(SYMBOL_PATTERN),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_stop_words": how_many(words, lambda word: word.isin(*stop_words)),
            "n_letterless_words": matches(r"(?:\A|\s)[^\s\p{L}]++(?!\S)"),
            "n_upper_case": matches(r"\p{Lu}"),
            "n_bullet_lines": matches(r"(?:\A|\n)[ \t]*+[-*•‣◦][ \t]"),
            "n_ellipsis_lines": how_many(
                lines,
                lambda line: rtrim(line).endswith("...") | rtrim(line).endswith("…"),
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _let(
        struct(split_words(text).alias("words"), worded_lines.alias("lines")), count
    )


def assess_text(
    text: Column,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> Column:
    """A struct of the text's `counts`, `base_failed`, `kept` and the measures of `broken_rules`.

    The base test always applies. It fails a text of under 10 words, and one with over 20% of its
    words inside repeated 5-word windows. A null text counts as empty, and so fails it.
    """
    spellings = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def verdict(counts: Column) -> Column:
        words = counts["n_words"]
        repeated = counts["n_repeat_words"]
        base_failed = (words < MIN_WORDS) | (
            100 * repeated > MAX_REPEATED_PERCENT * words
        )
        names = array(*(when(rule.is_broken(counts), rule.measure) for rule in rules))
        broken = array_compact(names.cast("array<string>"))
        return struct(
            counts.alias("counts"),
            base_failed.alias("base_failed"),
            (~base_failed & (size(broken) == 0)).alias("kept"),
            broken.alias("broken_rules"),
        )

    return _let(_counts(empty_if_null(text), spellings), verdict)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per input row, repeats and null ids included: `doc_id`, counts and verdict."""
    judged = assess_text(col(text_column), rules, stop_words).alias("it")
    return docs.select(col(id_column).alias("doc_id"), judged).select(
        "doc_id", "it.counts.*", "it.base_failed", "it.kept", "it.broken_rules"
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """The rows, unchanged, whose text passes. Each row is judged alone."""
    return docs.filter(assess_text(col(text_column), rules, stop_words)["kept"])
