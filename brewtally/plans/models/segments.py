"""K-means customer segmentation by visit and attendance behaviour."""

from __future__ import annotations

from datetime import date
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, lit, log1p, stddev_pop, struct

from brewtally.functions.aggregates import row_count
from brewtally.operators.joins import skew_safe_join
from brewtally.plans.tables.clean import CleanTables
from brewtally.plans.tables.profiles import build_profiles_as_of
from brewtally.policy import RUN_DATE
from brewtally.session import keeps_only_result, materialize, run_concurrently
from brewtally.sources import Source

SEGMENTS = 5
BEHAVIOUR_COLUMNS = ("visit", "visit_since_april", "attendance", "cancel")

# k-means only finds a local optimum, so try several initializations and keep the best fit.
KMEANS_INITIALIZATIONS = (("k-means||", 1), ("k-means||", 2), ("random", 3))
MAX_ITERATIONS = 50

# A standard deviation below this is floating-point noise in a constant feature.
_SPREAD_EPSILON = 1e-12


def _build_weighted_points(customers: DataFrame) -> DataFrame:
    """Return distinct behaviour rows with standardized log `features` and customer-count weights."""
    log_features = [log1p(name) for name in BEHAVIOUR_COLUMNS]
    moments = customers.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev if stddev and stddev > _SPREAD_EPSILON else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, moments)
    ]
    points = customers.groupBy(*BEHAVIOUR_COLUMNS).agg(row_count("customers"))
    return points.withColumn("features", array_to_vector(array(*scaled_features)))


def _fit_best_model(points: DataFrame, num_segments: int) -> KMeansModel:
    def fit(init_mode: str, seed: int) -> tuple[tuple[int, float], KMeansModel]:
        model = KMeans(
            k=num_segments,
            initMode=init_mode,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            weightCol="customers",
        ).fit(points)
        num_empty_clusters = num_segments - np.count_nonzero(model.summary.clusterSizes)
        return (num_empty_clusters, model.summary.trainingCost), model

    results = run_concurrently(
        points.sparkSession,
        [partial(fit, *init_args) for init_args in KMEANS_INITIALIZATIONS],
    )
    return min(results, key=lambda result: result[0])[1]


def segment_customers(profiles: DataFrame, num_segments: int = SEGMENTS) -> DataFrame:
    """Assign each customer to a segment, numbered from least to most active.

    The features are four small counts, so there are far fewer distinct points than customers.
    """
    customers = materialize(
        profiles.select("connected_id", *BEHAVIOUR_COLUMNS).fillna(0)
    )
    points = materialize(_build_weighted_points(customers))
    num_segments = min(num_segments, points.count())
    if num_segments < 2:
        return customers.withColumn("segment", lit(0).cast("long"))
    model = _fit_best_model(points, num_segments)
    activity_ranks = np.sum(model.clusterCenters(), axis=1).argsort().argsort().tolist()
    segment = lit(activity_ranks)[col("prediction")].cast("long").alias("segment")
    labels = model.transform(points).select(*BEHAVIOUR_COLUMNS, segment)
    return skew_safe_join(customers, labels, BEHAVIOUR_COLUMNS)


@keeps_only_result
def customer_segments(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Group customers into five segments by visits and attendance, for targeted campaigns."""
    return segment_customers(build_profiles_as_of(CleanTables(spark, source), run_date))
