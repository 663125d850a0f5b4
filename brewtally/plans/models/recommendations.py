"""Recommendations of companies that a student has not met yet and is likely to book.

Companies are clustered by shared students. A student's score for a company is the number of
companies they have met in its cluster, times the company's share of that cluster, plus a small
global popularity prior. Every step is linear in the size of the contact history: no company pairs
are generated, and no student is scored against all companies.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    struct,
)

from brewtally.functions.aggregates import row_count
from brewtally.functions.flags import flag
from brewtally.functions.numbers import zero_if_null
from brewtally.operators.joins import skew_safe_join
from brewtally.operators.sequences import BlockSpec, with_row_number
from brewtally.plans.reports.companies import get_company_contacts
from brewtally.plans.tables.clean import CleanTables
from brewtally.session import keeps_only_result, materialize
from brewtally.sources import Source

HISTORY_CUTOFF_DATE = date(2025, 9, 1)
NUM_RECOMMENDATIONS = 5

# Clusters are seeded with this many of the most popular companies and merge where students overlap.
NUM_SEED_CLUSTERS = 32
REASSIGNMENT_ITERATIONS = 2

# Weight of the global popularity prior, as an equivalent number of a student's own contacts.
PRIOR_CONTACTS = 3


def _count_contacts_by_cluster(history: DataFrame, clusters: DataFrame) -> DataFrame:
    """Count the companies each member has met per cluster, as (member_id, taste, met)."""
    clustered_contacts = skew_safe_join(history, clusters, ["company"], "inner")
    return clustered_contacts.groupBy("member_id", "taste").agg(row_count("met"))


def _reassign_clusters(
    history: DataFrame, clusters: DataFrame, count_self: bool
) -> DataFrame:
    """Assign each company to the cluster with the highest observed minus expected co-occurrence."""
    current_clusters = clusters.withColumnRenamed("taste", "own_taste")
    exclude_self = flag(lit(not count_self) & (col("taste") == col("own_taste")))
    cooccurrences = materialize(
        skew_safe_join(
            history,
            _count_contacts_by_cluster(history, clusters),
            ["member_id"],
            "inner",
        )
        .groupBy("company", "taste")
        .agg(F.sum("met").alias("met"), row_count("members"))
        .join(current_clusters, "company", "left")
        .select(
            "company",
            "taste",
            (col("met") - exclude_self * col("members")).alias("tie"),
        )
        .filter("tie > 0")
    )
    cluster_totals = cooccurrences.groupBy("taste").agg(
        F.sum("tie").alias("group_ties")
    )
    cluster_share = col("group_ties") / cooccurrences.agg(F.sum("tie")).scalar()
    expected = F.sum("tie").over(Window.partitionBy("company")) * col("chance")
    return materialize(
        cooccurrences.join(cluster_totals.withColumn("chance", cluster_share), "taste")
        .withColumn("excess", col("tie") - expected)
        .groupBy("company")
        .agg(F.max(struct("excess", "taste"))["taste"].alias("taste"))
    )


def cluster_companies(
    history: DataFrame, seed_groups: int = NUM_SEED_CLUSTERS
) -> DataFrame:
    """Cluster companies and return (company, members, taste), where `taste` is the cluster label.

    A company that shares no students with any cluster forms a singleton cluster.
    """
    companies = history.groupBy("company").agg(row_count("members"))
    seeds = companies.orderBy(desc("members"), "company").limit(seed_groups)
    clusters = _reassign_clusters(
        history, seeds.selectExpr("company", "company AS taste"), count_self=True
    )
    for _ in range(REASSIGNMENT_ITERATIONS):
        clusters = _reassign_clusters(history, clusters, count_self=False)
    clustered_companies = companies.join(clusters, "company", "left")
    return clustered_companies.withColumn("taste", coalesce("taste", "company"))


def _generate_candidates(
    contact_counts: DataFrame, companies: DataFrame, top_k: int
) -> DataFrame:
    """Generate (member_id, company) candidates guaranteed to include each member's `top_k`.

    Within a cluster, and across clusters where a member has no contacts, scores are ordered by
    popularity. It is therefore enough to take, from each of their clusters' rankings and from the
    global ranking, `top_k` companies plus the number they have already met in that ranking.
    """
    ranking_keys = explode(array(array("taste"), array())).alias("chart")
    ranking_entries = companies.select(
        "company", (-col("members")).alias("behind"), ranking_keys
    )
    ranked_companies = with_row_number(
        ranking_entries,
        ["chart"],
        ["behind", "company"],
        BlockSpec(col("behind")),
        "place",
    )
    candidate_ranks = (
        contact_counts.select("member_id", "met", ranking_keys)
        .groupBy("member_id", "chart")
        .agg((F.sum("met") + top_k).alias("depth"))
        .withColumn("place", explode(sequence(lit(1), "depth")))
    )
    candidates = skew_safe_join(
        candidate_ranks, ranked_companies, ["chart", "place"], "inner"
    )
    return candidates.select("member_id", "company").distinct()


def recommend_companies(
    history: DataFrame,
    top_k: int = NUM_RECOMMENDATIONS,
    seed_groups: int = NUM_SEED_CLUSTERS,
) -> DataFrame:
    """Return each member's `top_k` new companies, given distinct (member_id, company) pairs."""
    companies = materialize(cluster_companies(history, seed_groups))
    contact_counts = _count_contacts_by_cluster(history, companies)
    cluster_totals = companies.groupBy("taste").agg(
        F.sum("members").alias("group_members")
    )
    company_shares = skew_safe_join(companies, cluster_totals, ["taste"]).select(
        "company",
        "taste",
        expr("members / group_members AS group_share"),
        (col("members") / companies.agg(F.sum("members")).scalar()).alias(
            "overall_share"
        ),
    )
    score = zero_if_null("met") * col("group_share") + PRIOR_CONTACTS * col(
        "overall_share"
    )
    rank_window = Window.partitionBy("member_id").orderBy(desc("score"), "company")
    candidates = _generate_candidates(contact_counts, companies, top_k).join(
        history, history.columns, "left_anti"
    )
    return (
        skew_safe_join(candidates, company_shares, ["company"])
        .join(contact_counts, ["member_id", "taste"], "left")
        .withColumn("score", score)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_k)
        .select(
            "member_id", col("place").cast("long").alias("pick_no"), "company", "score"
        )
    )


@keeps_only_result
def company_recommendations(
    spark: SparkSession,
    source: Source,
    history_before: date = HISTORY_CUTOFF_DATE,
    seed_groups: int = NUM_SEED_CLUSTERS,
) -> DataFrame:
    """Recommend to each student five companies that they have not met, for staff invitations.

    `seed_groups` sets the model size: the maximum number of clusters it can learn. All students
    and companies are included regardless of its value.
    """
    tables = CleanTables(spark, source, store_codes=False)
    contacts = get_company_contacts(tables.bookings, tables.brochures)
    history = contacts.filter(col("met_at") < history_before).select(
        "member_id", "company"
    )
    return recommend_companies(materialize(history.distinct()), seed_groups=seed_groups)
