"""Estimate audience overlap between companies using fixed-size sketches.

A company's sketch holds the members with the smallest hashes. All companies use the same hash
function, so two sketches sample students consistently up to the lower of their sampling rates, and
their intersection estimates the overlap. Audiences that fit in their sketches are compared exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from brewtally.functions.aggregates import row_count
from brewtally.operators.joins import skew_safe_join
from brewtally.plans.reports.companies import get_company_contacts
from brewtally.plans.tables.clean import CleanTables
from brewtally.session import keeps_only_result, materialize
from brewtally.sources import Source

# At this size, a similarity of 0.06 is estimated with a standard error of about 0.005. The
# threshold is four standard errors from both 0.06, which must be detected, and 0.02, which must not.
SKETCH_SIZE = 2048
SIMILARITY_THRESHOLD = 0.04

# Members that appear in more sketches than this are salted across several join keys.
COMPANIES_PER_TILE = 256
MAX_SIZE_CLASS_DISTANCE = 2


def sketch_audiences(contacts: DataFrame, sketch_size: int) -> DataFrame:
    """Sample about `sketch_size` members per company by hash, keeping smaller audiences in full.

    Returns rows of (company, member_id, audience, rate).
    """
    members = contacts.select("company", "member_id").distinct()
    audience_sizes = members.groupBy("company").agg(row_count("audience"))
    normalized_hash = shiftrightunsigned(xxhash64("member_id"), 11) / float(2**53)
    return (
        skew_safe_join(members, audience_sizes, ["company"])
        .withColumn("rate", least(sketch_size / col("audience"), lit(1.0)))
        .filter(normalized_hash < col("rate"))
    )


def _flag_frequent_members(sketches: DataFrame, threshold: float) -> DataFrame:
    """Flag each sketch's most frequent members, up to half of its required overlap.

    A similar pair still shares the other half, so candidate generation can skip these members.
    This prevents a member who appears in every audience from causing a cross join of all companies.
    """
    member_frequencies = sketches.groupBy("member_id").agg(row_count("spread"))
    company_window = Window.partitionBy("company")
    frequency_rank = row_number().over(
        company_window.orderBy(desc("spread"), "member_id")
    )
    min_overlap = ceil(count("member_id").over(company_window) * threshold)
    return (
        skew_safe_join(sketches, member_frequencies, ["member_id"])
        .withColumn("set_aside", floor(min_overlap / 2))
        .withColumn("is_widespread", frequency_rank <= col("set_aside"))
    )


def _select_pair_side(df: DataFrame, side: str, *extra_cols: Column | str) -> DataFrame:
    return df.select(
        struct("audience", "company", "rate", "set_aside").alias(side), *extra_cols
    )


def _estimate_jaccard(sketch_overlap: Column) -> Column:
    overlap = least(
        sketch_overlap / least("a.rate", "b.rate"), "a.audience", "b.audience"
    )
    return overlap / (col("a.audience") + col("b.audience") - overlap)


def _find_candidate_pairs(flagged_sketches: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs that could reach the threshold if they also shared all flagged members.

    `a` has the smaller audience. An audience over 1 / threshold times as large cannot be similar,
    so each company is joined only to those in the same or the next larger size classes.
    """
    eligible = flagged_sketches.filter("NOT is_widespread AND spread > 1")
    num_salts = ceil(col("spread") / COMPANIES_PER_TILE)
    size_class = floor(
        MAX_SIZE_CLASS_DISTANCE * log("audience") / math.log(1 / threshold + 1)
    )
    candidate_classes = explode(
        sequence(size_class, size_class + MAX_SIZE_CLASS_DISTANCE)
    )
    salt = pmod(xxhash64("company"), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    smaller = _select_pair_side(
        eligible, "a", "member_id", salt.alias("tile"), candidate_classes.alias("size")
    )
    larger = _select_pair_side(
        eligible, "b", "member_id", all_salts.alias("tile"), size_class.alias("size")
    )
    max_overlap = col("shared") + greatest("a.set_aside", "b.set_aside")
    return (
        smaller.join(larger, ["member_id", "tile", "size"])
        .filter(
            (col("a") < col("b")) & (col("a.audience") >= threshold * col("b.audience"))
        )
        .groupBy("a", "b")
        .agg(row_count("shared"))
        .filter(_estimate_jaccard(max_overlap) >= threshold)
    )


def _find_shared_frequent_members(
    pairs: DataFrame, flagged_sketches: DataFrame
) -> DataFrame:
    """Return one row per pair and shared member that is flagged as frequent in either sketch."""
    stack_expr = "stack(2, a.company, b.company, b.company, a.company)"
    directed_pairs = pairs.selectExpr("a", "b", f"{stack_expr} AS (company, other)")
    frequent_members = flagged_sketches.filter("is_widespread").select(
        "company", "member_id"
    )
    candidate_members = skew_safe_join(
        directed_pairs, frequent_members, ["company"], "inner"
    )
    other_members = flagged_sketches.selectExpr("company AS other", "member_id")
    matched = candidate_members.join(other_members, ["other", "member_id"], "left_semi")
    return (
        matched.select("a", "b", "member_id")
        .distinct()
        .selectExpr("a", "b", "1L AS shared")
    )


def find_similar_audiences(
    contacts: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """Return the company pairs whose estimated Jaccard similarity is at least `threshold`."""
    sketches = materialize(sketch_audiences(contacts, sketch_size))
    flagged_sketches = materialize(_flag_frequent_members(sketches, threshold))
    pairs = materialize(_find_candidate_pairs(flagged_sketches, threshold))
    by_pair = pairs.union(
        _find_shared_frequent_members(pairs, flagged_sketches)
    ).groupBy("a", "b")
    estimates = by_pair.agg(
        _estimate_jaccard(F.sum("shared")).alias("similarity_estimate")
    )
    sorted_pair = sort_array(
        array(*(struct(f"{side}.company", f"{side}.audience") for side in "ab"))
    )
    return estimates.filter(col("similarity_estimate") >= threshold).select(
        *(
            sorted_pair[index][column].alias(f"{column}_{side}")
            for column in ("company", "audience")
            for index, side in enumerate("ab")
        ),
        "similarity_estimate",
    )


@keeps_only_result
def approx_audience_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Find companies that attract the same students, so their sessions can be scheduled apart."""
    tables = CleanTables(spark, source, store_codes=False)
    return find_similar_audiences(
        get_company_contacts(tables.bookings, tables.brochures)
    )
