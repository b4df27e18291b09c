"""Logistic regression scorecard for numeric features and categoricals of any cardinality."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.runtime import cached, create_temp_folder

# Each categorical value is hashed to two buckets, so values that collide in one bucket can still
# be distinguished by the other.
NUM_HASH_FEATURES = 2**16
HASHES_PER_VALUE = 2

# Inverse variance of the prior on each coefficient (L2 regularisation). It stabilises estimates
# for rare values and small samples, and has less effect as the sample grows.
PRIOR_PRECISION = 2.0

# Predicted probabilities are clipped to [epsilon, 1 - epsilon].
PROBABILITY_EPSILON = 1e-7


def fit_scorecard(
    train_df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> Callable[[DataFrame], DataFrame]:
    """Fit a model for the boolean `label_col` and return a function that adds its `probability`.

    Null numeric values are imputed with the training mean and flagged by a missing indicator. Null
    or unseen categorical values contribute nothing, so every row gets a score. Unless the training
    data contains both classes, the score falls back to the Laplace-smoothed positive rate.
    """
    with cached(
        train_df.select(label_col, *numeric_cols, *categorical_cols)
    ) as cached_df:
        row_count, positive_count, means, stddevs = cached_df.agg(
            F.count("*"),
            F.count_if(label_col),
            F.array(*map(F.avg, numeric_cols)),
            F.array(*map(F.stddev_pop, numeric_cols)),
        ).first()
        if positive_count in (0, row_count):
            return lambda df: df.withColumn(
                "probability", F.lit((positive_count + 1) / (row_count + 2))
            )

        hash_indices = range(HASHES_PER_VALUE)
        features = {
            f"_{name}_{i}": F.col(name)
            for name in categorical_cols
            for i in hash_indices
        }
        for name, mean, stddev in zip(numeric_cols, means, stddevs):
            scaled = (F.col(name) - F.lit(mean)) / (stddev or 1.0)
            features[f"_{name}_scaled"] = F.coalesce(scaled, F.lit(0.0))
            features[f"_{name}_missing"] = F.col(name).isNull().cast("double")
        hasher = FeatureHasher(
            numFeatures=NUM_HASH_FEATURES,
            inputCols=list(features),
            outputCol="features",
        )
        labelled_df = cached_df.withColumns(
            {**features, "label": F.col(label_col).cast("double")}
        )
        estimator = LogisticRegression(
            regParam=PRIOR_PRECISION / row_count, standardization=False
        )
        fitted_model = estimator.setTol(1e-5).fit(hasher.transform(labelled_df))
    model = _strip_training_summary(fitted_model, train_df.sparkSession)

    def predict(df: DataFrame) -> DataFrame:
        probability = vector_to_array(F.col("probability"))[1]
        clipped = F.greatest(
            F.least(probability, F.lit(1 - PROBABILITY_EPSILON)),
            F.lit(PROBABILITY_EPSILON),
        )
        scored_df = model.transform(hasher.transform(df.withColumns(features)))
        return scored_df.select(*df.columns, clipped.alias("probability"))

    return predict


def _strip_training_summary(
    model: LogisticRegressionModel, spark: SparkSession
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary so it can be serialised for tasks.

    The training summary of a newly fitted model references the SparkSession, which is no longer
    serialisable once any job in that session has used an `Observation`.
    """
    path = f"{create_temp_folder(spark, 'scorecard')}/model"
    model.write().session(spark).save(path)
    return LogisticRegressionModel.read().session(spark).load(path)
