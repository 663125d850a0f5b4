"""No-show prediction for session bookings."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, least, lit, log

from brewtally.functions.flags import flag
from brewtally.functions.numbers import zero_if_null
from brewtally.functions.times import DAY, seconds_between
from brewtally.operators.columns import where_present
from brewtally.operators.joins import skew_safe_join
from brewtally.plans.models.classification import predict_probability
from brewtally.plans.tables.clean import CleanTables
from brewtally.plans.tables.reservations import with_booking_time
from brewtally.session import keeps_only_result, materialize
from brewtally.sources import Source

PREDICTION_START_DATE = date(2025, 9, 1)

# Use only features known at booking time. Feature hashing also handles unseen categories.
CATEGORICAL_COLUMNS = (
    "meetup_type",
    "reservation_reason",
    "reservation_way",
    "has_club",
)
NUM_HASHED_FEATURES = 1024

# Lead time is capped because booking further ahead has no additional effect.
MAX_LEAD_DAYS = 30

# Smooth each member's history with pseudo-counts of one missed and four attended sessions.
PRIOR_MISSED, PRIOR_ATTENDED = 1, 4


def _with_no_show_log_odds(labelled_bookings: DataFrame) -> DataFrame:
    """Add the smoothed, leave-one-out log-odds of a no-show over the member's past bookings."""
    member_totals = (
        labelled_bookings.filter("is_past")
        .groupBy("member_id")
        .agg(F.sum("no_show").alias("missed"), F.sum("attendance").alias("attended"))
    )
    is_past = flag(col("is_past"))
    missed = zero_if_null("missed") - is_past * col("no_show") + PRIOR_MISSED
    attended = zero_if_null("attended") - is_past * col("attendance") + PRIOR_ATTENDED
    return skew_safe_join(labelled_bookings, member_totals, ["member_id"]).withColumn(
        "record", log(missed / attended)
    )


def predict_no_shows(bookings: DataFrame, predict_from: date) -> DataFrame:
    """Train on bookings for sessions before `predict_from` and score the rest.

    Only bookings with a known outcome (attended or no-show) are included.
    """
    lead_days = greatest(seconds_between("booked_at", "start_at") / DAY, lit(0))
    labelled_bookings = materialize(
        with_booking_time(where_present(bookings, "start_at"))
        .filter("attendance = 1 OR no_show = 1")
        .withColumn("has_club", isnotnull("club_id"))
        .select(
            *"event_id member_id start_at attendance no_show".split(),
            *CATEGORICAL_COLUMNS,
            least(lead_days, lit(MAX_LEAD_DAYS)).alias("lead_days"),
            (col("start_at") < predict_from).alias("is_past"),
        )
    )
    features_df = materialize(_with_no_show_log_odds(labelled_bookings))
    encoder = FeatureHasher(
        inputCols=[*CATEGORICAL_COLUMNS, "lead_days", "record"],
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    training_df = features_df.filter("is_past")
    scoring_df = features_df.filter("NOT is_past")
    predictions = predict_probability(
        training_df, scoring_df, encoder, "no_show", "no_show_probability"
    )
    return predictions.select(
        "event_id", "member_id", "start_at", "no_show", "no_show_probability"
    )


@keeps_only_result
def no_show_prediction(
    spark: SparkSession, source: Source, predict_from: date = PREDICTION_START_DATE
) -> DataFrame:
    """Return predicted and actual no-shows, so that stores can send reminders or overbook."""
    return predict_no_shows(CleanTables(spark, source).bookings, predict_from)
