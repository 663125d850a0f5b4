"""Near-duplicate clustering with fast similarity sketches, LSH banding and exact verification.

1. Sketch every text in one pass. Documents with identical shingle sets share one representative.
2. Assign representatives to the same LSH bucket when their sketches match on a band.
3. Compare each representative with its pivot, the most central document in any of its buckets.
   This resolves a group of near-identical documents of any size with one comparison per member.
4. Exhaustively search buckets that still contain multiple clusters, in tiles of bounded size. A
   tile returns only edges that merge clusters, so the full set of pairs is never materialized.
5. Compute the connected components of the edges to get the final clusters.

Text is shuffled only for documents that share a bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    pmod,
    struct,
    when,
    xxhash64,
)

from brewtally.llm.arrays import slices_by_weight
from brewtally.llm.grouping import salted_join
from brewtally.llm.runtime import Batches, map_batches, settle, get_shuffle_partitions
from brewtally.llm.sketching import ShingleSets, are_similar, band_keys, spanning_links
from brewtally.llm.words import byte_lengths, text_blocks
from brewtally.operators.graphs import connected_components
from brewtally.operators.joins import skew_safe_join
from brewtally.session import materialize_and_clean_up

_BLOCK_BYTES = 1 << 20
_SHINGLES_PER_ROW = 250
_POINTER_JUMPS = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Documents match if their `shingle_words`-word shingles reach a Jaccard similarity of `percent`.
    With the default bands, LSH misses a pair at exactly 80% about 8 times in a million, and a pair
    at 85% less than twice in a billion. A lower `percent` needs fewer `band_rows`. Each side of a
    tile holds about `tile_shingles` shingles, which bounds task memory.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 64
    band_rows: int = 8
    tile_shingles: int = 400_000

    def __post_init__(self):
        sizes = (self.shingle_words, self.bands, self.band_rows, self.tile_shingles)
        if min(sizes) < 1 or self.bands * self.band_rows >= 1 << 15:
            raise ValueError(
                "sizes must be positive, and a sketch under 32,768 coordinates"
            )
        if not 0 < self.percent <= 100:
            raise ValueError("percent must lie between 1 and 100")


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for block in text_blocks(batches, _BLOCK_BYTES):
            for start in range(0, block.num_rows, 1024):
                rows = block[start : start + 1024]
                shingles = ShingleSets.of(rows["text"], config.shingle_words)
                keys = band_keys(
                    shingles.sketches(config.bands * config.band_rows), config.bands
                )
                offsets = np.arange(0, keys.size + 1, config.bands, dtype=np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "version": rows["version"],
                        "n_shingles": shingles.sizes,
                        "fingerprint": pa.array(shingles.fingerprints(), pa.binary()),
                        "buckets": pa.ListArray.from_arrays(offsets, keys.ravel()),
                    }
                )

    schema = "doc_id long, version long, n_shingles long, fingerprint binary, buckets array<long>"
    return map_batches(texts, sketch_batches, schema)


def _with_representatives(sketches: DataFrame) -> DataFrame:
    """Deduplicate by id and add `representative`, the smallest id with the same shingle set."""
    best_version = F.max(struct("n_shingles", "version", "fingerprint")).alias("latest")
    documents = settle(
        sketches.groupBy("doc_id").agg(best_version).select("doc_id", "latest.*")
    )
    duplicates = (
        documents.filter(col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_copy"), count("*").alias("members"))
        .filter(col("members") > 1)
    )
    joined = salted_join(
        documents, settle(duplicates), "fingerprint", col("doc_id"), "left"
    )
    representative = coalesce("first_copy", "doc_id").alias("representative")
    return joined.select("doc_id", "version", "n_shingles", representative)


def _shared_buckets(sketches: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return `doc_id`, `bucket` and bucket `size` for buckets with more than one document."""
    selected = sketches.join(
        representatives.select("doc_id", "version"), ["doc_id", "version"]
    )
    entries = selected.select("doc_id", explode("buckets").alias("bucket"))
    sizes = (
        entries.groupBy("bucket").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    return skew_safe_join(
        entries, settle(sizes).hint("shuffle_hash"), ["bucket"], "inner"
    )


def _assign_pivots(entries: DataFrame) -> DataFrame:
    """Assign each document a pivot (`home`), the most central document in any of its buckets.

    A document's centrality is the total size of the buckets it belongs to.
    """
    centrality = entries.groupBy("doc_id").agg(F.sum("size").alias("centrality"))
    rank = struct("centrality", bitwise_not("doc_id").alias("smaller_id"), "doc_id")
    pivots = (
        entries.join(centrality, "doc_id")
        .groupBy("bucket")
        .agg(F.max(rank).alias("leader"))
    )
    joined = skew_safe_join(entries, pivots, ["bucket"], "inner")
    return joined.groupBy("doc_id").agg(F.max("leader")["doc_id"].alias("home"))


def _compare_with_pivots(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Label each document with its pivot's id if the two match, otherwise with its own id.

    Returns `doc_id`, `home`, `n_shingles` and `label`.
    """

    def compare_batches(batches: Batches) -> Batches:
        for batch in batches:
            weights = byte_lengths(batch["text"]) + byte_lengths(batch["home_text"])
            for chunk in slices_by_weight(weights, 4 * _BLOCK_BYTES):
                rows = batch[chunk]
                texts = pa.concat_arrays(
                    [rows["text"], rows["home_text"]]
                ).dictionary_encode()
                shingles = ShingleSets.of(texts.dictionary, config.shingle_words).each()
                pairs = zip(*texts.indices.to_numpy().reshape(2, -1))
                is_match = [
                    are_similar(shingles[a], shingles[b], config.percent)
                    for a, b in pairs
                ]
                label = pa.array(np.where(is_match, rows["home"], rows["doc_id"]))
                yield rows.select(["doc_id", "home", "n_shingles"]).append_column(
                    "label", label
                )

    pivot_ids = candidates.select(col("home").alias("doc_id")).distinct()
    pivots = candidates.join(pivot_ids, "doc_id").selectExpr(
        "doc_id AS home", "text AS home_text"
    )
    pairs = skew_safe_join(candidates, pivots, ["home"], "inner")
    return map_batches(
        pairs, compare_batches, "doc_id long, home long, n_shingles long, label long"
    )


def _resolve_pivot_roots(labelled: DataFrame) -> DataFrame:
    """Approximate each document's root pivot (`summit`) with a few rounds of pointer jumping.

    Centrality rises along a pivot chain, so documents that share buckets converge quickly.
    """
    roots = labelled.selectExpr("doc_id", "home AS summit")
    for _ in range(_POINTER_JUMPS):
        next_hops = skew_safe_join(
            roots, roots.toDF("summit", "beyond"), ["summit"], "inner"
        )
        roots = next_hops.selectExpr("doc_id", "beyond AS summit")
    return roots


def _assign_blocks(unresolved_docs: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign each document to a group (`family`) and a `block` within that group.

    A cluster larger than one block forms its own group and needs no internal comparisons. Smaller
    clusters are grouped by root pivot. Grouping packs documents that share buckets into full
    blocks, so each is replicated to a few tiles rather than once per bucket or candidate pair.
    """
    n_blocks = ceil(F.sum(col("n_shingles") + _SHINGLES_PER_ROW) / tile_shingles).alias(
        "blocks"
    )
    large_clusters = (
        unresolved_docs.groupBy("label").agg(n_blocks).filter(col("blocks") > 1)
    )
    is_resolved = col("blocks").isNotNull()
    group_id = when(is_resolved, col("label")).otherwise(col("summit"))
    group = struct(group_id.alias("name"), is_resolved.alias("is_settled")).alias(
        "family"
    )
    members = skew_safe_join(unresolved_docs, large_clusters, ["label"]).select(
        "doc_id", "label", "n_shingles", group
    )
    joined = skew_safe_join(
        members, members.groupBy("family").agg(n_blocks), ["family"], "inner"
    )
    block = pmod(xxhash64("doc_id"), col("blocks")).alias("block")
    return joined.select("doc_id", "label", "family", block)


def _build_tiles(unresolved_entries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks that share an unresolved bucket and need comparing.

    Returns `family`, `block` and `tile`.
    """
    block_entries = unresolved_entries.join(blocks, "doc_id")
    bucket_blocks = settle(block_entries.select("bucket", "family", "block").distinct())
    groups = bucket_blocks.drop("block").distinct()
    needs_search = (col("family") < col("other_family")) | (
        (col("family") == col("other_family")) & ~col("family.is_settled")
    )
    group_pairs = groups.join(groups.toDF("bucket", "other_family"), "bucket").filter(
        needs_search
    )
    sides = bucket_blocks.select(
        "bucket", "family", struct("family", "block").alias("one")
    )
    tiles = (
        group_pairs.join(sides, ["bucket", "family"])
        .join(sides.toDF("bucket", "other_family", "other"), ["bucket", "other_family"])
        .filter(col("one") <= col("other"))
        .select("one", "other")
        .distinct()
    )
    tile_blocks = array_distinct(array("one", "other"))
    return tiles.select(inline(tile_blocks), xxhash64("one", "other").alias("tile"))


def _search_unresolved_buckets(
    entries: DataFrame,
    labelled: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Find similarity edges between distinct cluster labels that still share a bucket."""

    def search_tile(tile: pa.Table) -> pa.Table:
        shingles = ShingleSets.of(tile["text"].combine_chunks(), config.shingle_words)
        edges = spanning_links(shingles, tile["label"].to_numpy(), config.percent)
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
        )

    is_unresolved = (F.min("label") != F.max("label")).alias("is_open")
    buckets = (
        entries.join(labelled, "doc_id")
        .groupBy("bucket")
        .agg(is_unresolved)
        .filter("is_open")
    )
    unresolved_entries = settle(
        skew_safe_join(entries, buckets, ["bucket"], "inner").select("doc_id", "bucket")
    )
    with_roots = labelled.join(_resolve_pivot_roots(labelled), "doc_id")
    unresolved_docs = settle(with_roots.join(unresolved_entries, "doc_id", "left_semi"))
    blocks = settle(_assign_blocks(unresolved_docs, config.tile_shingles))
    members = blocks.join(candidates.select("doc_id", "text"), "doc_id")
    tiled = skew_safe_join(
        members, _build_tiles(unresolved_entries, blocks), ["family", "block"], "inner"
    )
    by_tile = tiled.select("tile", "label", "text").repartition(
        get_shuffle_partitions(tiled), "tile"
    )
    return by_tile.groupBy("tile").applyInArrow(search_tile, "one long, other long")


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    text = col(text_column).cast("string")
    texts = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        xxhash64(text).alias("version"),
        text.alias("text"),
    ).filter(col("doc_id").isNotNull())
    sketches = settle(_compute_sketches(texts, config))
    documents = settle(_with_representatives(sketches))
    representatives = documents.filter("doc_id = representative AND n_shingles > 0")
    entries = settle(_shared_buckets(sketches, representatives))

    with_pivots = settle(
        representatives.drop("representative").join(_assign_pivots(entries), "doc_id")
    )
    candidates = settle(
        texts.join(with_pivots.hint("shuffle_hash"), ["doc_id", "version"]).distinct()
    )
    labelled = settle(_compare_with_pivots(candidates, config))
    edges = labelled.select("doc_id", "label").union(
        _search_unresolved_buckets(entries, labelled, candidates, config)
    )
    roots = connected_components(edges).toDF("representative", "root")
    component = coalesce("root", "representative").alias("component_id")
    return skew_safe_join(documents, roots, ["representative"]).select(
        "doc_id",
        "version",
        "n_shingles",
        component,
        (col("doc_id") == component).alias("kept"),
    )


def near_duplicate_classes(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the cluster) and `kept`.
    A text that is null or has no words has no shingles and matches nothing. Rows with a null id are
    dropped. Rows that share an id are deduplicated, keeping the text with the most shingles.
    """
    clusters = materialize_and_clean_up(
        lambda: _cluster_documents(docs, config, id_column, text_column)
    )
    return clusters.drop("version")


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one unchanged row per `near_duplicate_classes` cluster, the one with the smallest id."""
    clusters = materialize_and_clean_up(
        lambda: _cluster_documents(docs, config, id_column, text_column)
    )
    canonical_keys = clusters.filter("kept").select("doc_id", "version")
    keyed_docs = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        xxhash64(col(text_column).cast("string")).alias("version"),
        struct("*").alias("row"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "version").orderBy("version")
    )
    canonical_docs = keyed_docs.join(
        canonical_keys.hint("shuffle_hash"), ["doc_id", "version"], "left_semi"
    )
    return (
        canonical_docs.withColumn("copy", row_number)
        .filter(col("copy") == 1)
        .select("row.*")
    )
