"""Word-of-mouth reach of clubs, measured in hops on the co-attendance graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from brewtally.operators.graphs import nearest_seeds
from brewtally.operators.joins import skew_safe_join
from brewtally.plans.tables.clean import CleanTables
from brewtally.plans.tables.sessions import IN_STORE
from brewtally.session import keeps_only_result, materialize
from brewtally.sources import Source


def compute_club_distances(bookings: DataFrame, clubs: DataFrame) -> DataFrame:
    """Compute each attendee's hop distance to the nearest club member.

    Two students are adjacent if they attended the same in-store session.
    """
    attended_in_store = bookings.filter(
        (col("attendance") == 1) & (col("meetup_type") == IN_STORE)
    )
    attendances = materialize(
        attended_in_store.selectExpr(
            "member_id AS node", "event_id AS group", "club_id"
        )
    )
    club_members = (
        skew_safe_join(attendances, clubs, ["club_id"], "left_semi")
        .groupBy("node")
        .agg(F.min("club_id").alias("label"))
    )
    distances = nearest_seeds(attendances.drop("club_id"), club_members)
    all_attendees = (
        attendances.select("node").distinct().join(distances, "node", "left")
    )
    return all_attendees.selectExpr(
        "node AS member_id", "hops", "label AS nearest_club_id"
    )


@keeps_only_result
def club_reach_hops(spark: SparkSession, source: Source) -> DataFrame:
    """Report the number of co-attendance hops from each attendee to the nearest club member."""
    tables = CleanTables(spark, source, store_codes=False)
    return compute_club_distances(tables.bookings, tables.clubs)
