"""Staff performance report: session announcement and invitation rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brewtally.functions.aggregates import last_non_null, row_count, totals
from brewtally.functions.numbers import safe_divide
from brewtally.functions.times import month_of
from brewtally.operators.columns import where_present
from brewtally.operators.quantiles import rank_descending
from brewtally.plans.tables.clean import CleanTables
from brewtally.plans.tables.kpis import MONTH_KEY
from brewtally.session import materialize
from brewtally.sources import Source


def score_staff(shift_reports: DataFrame) -> DataFrame:
    announcement_count = col("target_count") - col("non_announcement")
    scores = materialize(
        where_present(shift_reports, "store_code")
        .groupBy(month_of("shift_in_at").alias("month"), "store_code", "staff_number")
        .agg(
            last_non_null("staff_name", "shift_in_at").alias("staff_name"),
            row_count("shifts"),
            *totals("customer_count", "target_count", "non_announcement", "invitation"),
        )
        .withColumn(
            "announcement_rate", safe_divide(announcement_count, "target_count")
        )
        .withColumn("invitation_rate", safe_divide("invitation", "target_count"))
    )
    ranked = rank_descending(scores, MONTH_KEY, "invitation", "store_rank")
    return ranked.select(*scores.columns, "store_rank")


def staff_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Score staff on monthly announcements and invitations, and rank them within each store."""
    return score_staff(CleanTables(spark, source).shift_reports)
