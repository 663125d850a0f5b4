"""Temperature-based source mixing, using only DataFrame operations.

A source with a fraction `p` of all tokens gets a weight proportional to `p ** exponent`. An
exponent of 1 keeps the natural distribution; lower values flatten it, but oversample small sources
more. The weights split a token budget into per-source quotas, each filled from shuffled blocks of
that source's documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    log,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from brewtally.llm.grouping import salted_join, with_exclusive_prefix_sum
from brewtally.llm.runtime import settle
from brewtally.llm.words import word_count
from brewtally.session import materialize_and_clean_up

_HALVINGS_PER_PASS, _PASSES = 6, 4
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for source mixing.

    The exponent is lowered from 1 until the weights reach `target_entropy`, as a fraction of the
    entropy of uniform weights, or until a source would exceed `max_epochs`. `budget` is the size
    of the mixture as a multiple of the corpus token count.
    """

    target_entropy: float = 0.97
    max_epochs: float = 4.0
    budget: float = 1.0
    block_tokens: int = 1 << 15
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must lie between 0 and 1")
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("budget must be positive and cannot exceed max_epochs")
        if self.block_tokens < 1:
            raise ValueError("block_tokens must be at least 1")


@dataclass(frozen=True)
class Temperature:
    """An exponent and its derived statistics. Each weight is `tokens ** exponent / normaliser`."""

    exponent: float = 1.0
    normaliser: float = 1.0
    entropy: float = 1.0
    largest_boost: float = 1.0
    corpus_tokens: int = 0


def _evaluate_exponents(
    sources: DataFrame, exponents: list[float]
) -> dict[float, Temperature]:
    exponent = col("exponent")
    tokens = col("source_tokens")
    raw_weight = F.pow(tokens, exponent)
    total_weight = F.sum(raw_weight)
    entropy = (
        log(total_weight) - exponent * F.sum(raw_weight * log(tokens)) / total_weight
    )
    stats = (
        sources.select(tokens, explode(lit(exponents)).alias("exponent"))
        .groupBy("exponent")
        .agg(
            total_weight.alias("normaliser"),
            coalesce(try_divide(entropy, log(count("*"))), lit(1.0)).alias("entropy"),
            (F.max(raw_weight / tokens) * F.sum(tokens) / total_weight).alias(
                "largest_boost"
            ),
            F.sum(tokens).alias("corpus_tokens"),
        )
    )
    return {row.exponent: Temperature(**row.asDict()) for row in stats.collect()}


def solve_temperature(sources: DataFrame, config: MixtureConfig) -> Temperature:
    """Find the exponent by bisection, without collecting `sources` to the driver.

    `source_tokens` must be positive. Each aggregation evaluates every possible midpoint of the
    next six bisection steps.
    """

    def exceeds_max_epochs(candidate: Temperature) -> bool:
        return candidate.largest_boost * config.budget > config.max_epochs + _TOLERANCE

    def is_low_enough(candidate: Temperature) -> bool:
        return (
            candidate.entropy >= config.target_entropy - _TOLERANCE
            or exceeds_max_epochs(candidate)
        )

    low, high, steps = 0.0, 1.0, 2**_HALVINGS_PER_PASS
    for _ in range(_PASSES):
        candidates = _evaluate_exponents(
            sources, [low + (high - low) * i / steps for i in range(steps + 1)]
        )
        if not candidates:
            return Temperature()
        if is_low_enough(candidates[high]):
            return candidates[high]
        for _ in range(_HALVINGS_PER_PASS):
            mid = (low + high) / 2
            low, high = (mid, high) if is_low_enough(candidates[mid]) else (low, mid)
    return candidates[high] if exceeds_max_epochs(candidates[low]) else candidates[low]


def _with_token_quotas(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    temperature = solve_temperature(sources, config)
    weight = F.pow("source_tokens", lit(temperature.exponent)) / temperature.normaliser
    return sources.withColumns(
        {
            "exponent": lit(temperature.exponent),
            "weight": weight,
            "quota": F.round(
                weight * math.ceil(config.budget * temperature.corpus_tokens)
            ),
            "blocks": ceil(col("source_tokens") / config.block_tokens),
        }
    )


def _sample_blocks(doc_blocks: DataFrame, seed: int) -> DataFrame:
    """Sample each source's blocks until its quota is filled, reshuffling them every epoch."""
    blocks = doc_blocks.groupBy("source", "block", "source_tokens", "quota").agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    last_epoch = greatest(ceil(col("quota") / col("source_tokens")) - 1, lit(0))
    epochs = blocks.withColumn(
        "epoch", explode(sequence(lit(0), last_epoch.cast("int")))
    )
    shuffled = settle(
        epochs.withColumn("lot", xxhash64(lit(seed), "source", "epoch", "block"))
    )
    with_offsets = with_exclusive_prefix_sum(
        shuffled, ["source", "epoch"], ["lot", "block"], col("block_tokens"), "in_epoch"
    )
    start = col("epoch") * col("source_tokens") + col("in_epoch")
    return with_offsets.filter(start < col("quota")).select(
        struct("source", "block").alias("unit"), "epoch", start.alias("block_start")
    )


def _sample_documents(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    totals = F.sum("n_tokens").alias("source_tokens"), count("*").alias("members")
    sources = _with_token_quotas(
        settle(doc_sizes.groupBy("source").agg(*totals)), config
    )
    seed = lit(config.seed)
    doc_blocks = salted_join(doc_sizes, sources, "source", col("doc_id")).withColumn(
        "block", pmod(xxhash64(seed, "doc_id"), col("blocks"))
    )
    sampled = doc_blocks.withColumn("unit", struct("source", "block")).join(
        _sample_blocks(doc_blocks, config.seed), "unit"
    )
    block_window = Window.partitionBy("unit", "epoch").orderBy(
        xxhash64(seed, "epoch", "doc_id"), "doc_id"
    )
    offset = col("block_start") + F.sum("n_tokens").over(block_window) - col("n_tokens")
    position = (col("block_start") / col("quota")).alias("position")
    return (
        sampled.withColumn("token_offset", offset)
        .filter(col("token_offset") + col("n_tokens") / 2 <= col("quota"))
        .select(
            *("doc_id", "source", "n_tokens", "epoch", "block", "token_offset"),
            *(position, "weight", "exponent"),
        )
    )


def plan_mixture(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return a sampling plan with one row for each time a document is sampled.

    The columns are `doc_id`, `source`, `n_tokens`, `epoch`, `block`, `token_offset` (the number of
    tokens already sampled from the source), `position`, `weight` and `exponent`. Sorting by
    `position`, `source` and `token_offset` interleaves whole blocks according to the source
    weights. Each source's total is within half a document of its quota.

    `tokens` defaults to the word count of `text`. Documents with no tokens are never sampled, and
    an empty corpus yields no rows. Null sources and ids are treated as ordinary values. Rows with
    the same source and id are sampled together as one document, with their token counts summed.
    """
    tokens = word_count(col("text")) if tokens is None else tokens
    row_sizes = docs.select(
        col(id_column).alias("doc_id"),
        col(source_column).alias("source"),
        tokens.alias("n"),
    )
    doc_sizes = row_sizes.groupBy("source", "doc_id").agg(
        F.sum("n").cast("long").alias("n_tokens")
    )
    return materialize_and_clean_up(
        lambda: _sample_documents(settle(doc_sizes.filter("n_tokens > 0")), config)
    )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return each row of `docs`, unchanged, once for every time `plan_mixture` samples it."""
    plan = plan_mixture(docs, config, tokens, id_column, source_column).alias("draws")
    join_conditions = [
        col(f"docs.{id_column}").eqNullSafe(col("draws.doc_id")),
        col(f"docs.{source_column}").eqNullSafe(col("draws.source")),
    ]
    return (
        docs.alias("docs")
        .join(plan.hint("shuffle_hash"), join_conditions)
        .select("docs.*")
    )
