"""Binary classification with logistic regression."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from brewtally.functions.aggregates import total

REGULARIZATION = 1e-3
MAX_ITERATIONS = 40
TOLERANCE = 1e-5


def predict_probability(
    training_df: DataFrame,
    scoring_df: DataFrame,
    encoder: Transformer,
    label: str,
    name: str,
) -> DataFrame:
    """Add the predicted probability that the binary `label` is 1 to `scoring_df` as column `name`.

    `encoder` must produce a `features` column. If the training data does not contain both classes,
    every row gets the Laplace-smoothed positive rate.
    """
    num_rows, num_positives = training_df.agg(count(label), total(label)).first()
    if num_positives in (0, num_rows):
        return scoring_df.withColumn(name, lit((num_positives + 1) / (num_rows + 2)))
    estimator = LogisticRegression(
        labelCol=label, regParam=REGULARIZATION, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    )
    predictions = estimator.fit(encoder.transform(training_df)).transform(
        encoder.transform(scoring_df)
    )
    return predictions.select(
        *scoring_df.columns, vector_to_array(col("probability"))[1].alias(name)
    )
