"""Identity resolution for customer keys that belong to the same student."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from brewtally.functions.aggregates import row_count
from brewtally.operators.columns import where_present
from brewtally.operators.graphs import connected_components
from brewtally.operators.joins import skew_safe_join
from brewtally.policy import GUEST_CARD
from brewtally.session import keeps_only_result, materialize
from brewtally.sources import Source, open_feeds


def cluster_identities(reservations: DataFrame) -> DataFrame:
    """Group customer keys into connected components linked by shared member ids.

    The guest card is excluded because it would link unrelated customers. Each member id is
    represented by its smallest customer key. This limits edges to keys that share a member, a
    small fraction of all pairs, and counts every member exactly once.
    """
    member_reservations = where_present(reservations, "member_id").filter(
        col("connected_id") != GUEST_CARD
    )
    id_pairs = member_reservations.select("connected_id", "member_id").distinct()
    canonical_keys = id_pairs.groupBy("member_id").agg(
        F.min("connected_id").alias("anchor")
    )
    edges = materialize(
        skew_safe_join(id_pairs, canonical_keys, ["member_id"]).select(
            "connected_id", "anchor"
        )
    )
    components = connected_components(edges).withColumnRenamed("node", "connected_id")
    customers = (
        edges.groupBy("connected_id")
        .agg(expr("count_if(anchor = connected_id) AS members"))
        .join(components, "connected_id", "left")
        .withColumn("person_id", coalesce("root", "connected_id"))
    )
    cluster_sizes = customers.groupBy("person_id").agg(
        row_count("customer_ids"), F.sum("members").alias("member_ids")
    )
    return skew_safe_join(customers, cluster_sizes, ["person_id"]).select(
        "connected_id", *cluster_sizes.columns
    )


@keeps_only_result
def customer_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Find linked customer keys that split one student across multiple profiles."""
    return cluster_identities(open_feeds(spark, source).read("reservations"))
