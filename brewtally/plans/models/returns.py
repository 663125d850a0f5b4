"""Repeat order prediction for existing customers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, explode, lit, log1p, when

from brewtally.functions.flags import flag
from brewtally.functions.times import as_date
from brewtally.operators.columns import where_present
from brewtally.plans.models.classification import predict_probability
from brewtally.plans.tables.clean import CleanTables
from brewtally.session import keeps_only_result, materialize
from brewtally.sources import Source

CUTOFF_DATE = date(2025, 10, 1)
HORIZON_DAYS = 60
LOOKBACK_WINDOW_DAYS = (30, 90, 180)
YEAR_DAYS = 364


def build_customer_snapshots(
    orders: DataFrame, cutoff_dates: list[date], horizon: int
) -> DataFrame:
    """Build point-in-time features for each customer and cutoff date.

    The `returned` label is 1 if the customer ordered in the `horizon` days starting at the cutoff.
    """
    visit_dates = where_present(orders, "connected_id", "ordered_at").select(
        "connected_id", as_date("ordered_at").alias("date")
    )
    days_ago = datediff("cut_off", "date")
    prior_visit_date = when(days_ago > 0, col("date"))
    return (
        visit_dates.distinct()
        .withColumn("cut_off", explode(lit(cutoff_dates)))
        .groupBy("connected_id", "cut_off")
        .agg(
            F.count(prior_visit_date).alias("visit_days"),
            F.min(prior_visit_date).alias("first_visit"),
            F.max(prior_visit_date).alias("last_visit"),
            *(
                count_if(days_ago.between(1, lookback)).alias(f"days_in_{lookback}")
                for lookback in LOOKBACK_WINDOW_DAYS
            ),
            F.max(flag(days_ago.between(1 - horizon, 0))).alias("returned"),
        )
        .filter("visit_days > 0")
    )


def predict_returns(
    orders: DataFrame, cut_off: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Score customers at `cut_off`, training on two earlier snapshots with labels known by then.

    One snapshot is as recent as possible. The other is from a year earlier, to capture the same
    part of the academic year.
    """
    training_cutoffs = [
        cut_off - timedelta(days) for days in sorted({horizon, max(horizon, YEAR_DAYS)})
    ]
    raw_features = {
        "days_away": datediff("cut_off", "last_visit"),
        "days_known": datediff("cut_off", "first_visit"),
        "visit_days": col("visit_days"),
        **{
            f"days_in_{lookback}": col(f"days_in_{lookback}")
            for lookback in LOOKBACK_WINDOW_DAYS
        },
    }
    log_features = {f"log_{name}": log1p(count) for name, count in raw_features.items()}
    snapshots = materialize(
        build_customer_snapshots(orders, [cut_off, *training_cutoffs], horizon)
    )
    features_df = snapshots.withColumns(log_features)
    is_current = col("cut_off") == cut_off
    predictions = predict_probability(
        features_df.filter(~is_current),
        features_df.filter(is_current),
        VectorAssembler(inputCols=list(log_features), outputCol="features"),
        label="returned",
        name="return_probability",
    )
    return predictions.select(
        "connected_id", "visit_days", "last_visit", "returned", "return_probability"
    )


@keeps_only_result
def customer_return_prediction(
    spark: SparkSession, source: Source, cut_off: date = CUTOFF_DATE
) -> DataFrame:
    """Predict which customers order again within 60 days of `cut_off`; include actual outcomes."""
    return predict_returns(CleanTables(spark, source).published_orders, cut_off)
