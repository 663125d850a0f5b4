"""Builders for small test corpora. All texts, including insults, are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_dataframe

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka ne mi tu be fa go hu ja le pi ve".split()
_FUNCTION_WORDS = "the of and to in".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "É é İ ß no\xa0break wide \x1c\x85 日本語のテキスト 😀😀 nul\0byte",
    "x" * 30_000,
    "la " * 5_000,
    "same line\nsame line\r\nsame line\n\n \n \nother",
]

# Column names that the operators use internally.
CLASHING_NAMES = """
    score kept size shard slot epoch block weight position version row copy id item content payload
    n_words n_tokens token_ids decoded label home rank vector length license directory it _salt
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_LOWER_CASE))


def random_text(rng: random.Random, num_words: int) -> str:
    def random_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))

    return " ".join(random_word() for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("clash") for name in CLASHING_NAMES if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition (doc_id, text) DataFrame with extra columns to test name collisions."""
    return with_clashing_columns(
        make_dataframe(spark, "doc_id long, text string", rows).repartition(3)
    )
