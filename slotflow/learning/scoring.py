"""Logistic regression classifier used for risk scoring."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.sources.folders import Folder, new_scratch_dir

# Categorical columns are hashed into this many features, which needs no vocabulary and tolerates unseen values.
_NUM_CATEGORICAL_FEATURES = 256


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble numeric and boolean columns into a vector, replacing nulls with 0."""
    return array_to_vector(
        F.array(
            *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
        )
    )


def with_predicted_probability(
    df: DataFrame,
    train_df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[Column],
    categorical_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the probability that the boolean ``label_col`` is true, using logistic regression fitted on ``train_df``.

    If the training data has fewer than two classes, every row gets the smoothed base rate.
    """
    total, positives = train_df.agg(F.count("*"), F.count_if(label_col)).first()
    if positives in (0, total):
        return df.withColumn(output_col, F.lit((positives + 1) / (total + 2)))

    def with_features(input_df: DataFrame) -> DataFrame:
        if not categorical_cols:
            return input_df.withColumn("features", feature_vector(numeric_cols))
        hasher = FeatureHasher(
            inputCols=list(categorical_cols),
            outputCol="_hashed",
            numFeatures=_NUM_CATEGORICAL_FEATURES,
        )
        hashed_df = hasher.transform(input_df).withColumn(
            "_numbers", feature_vector(numeric_cols)
        )
        sized_df = VectorSizeHint(
            inputCol="_numbers", size=len(numeric_cols), handleInvalid="optimistic"
        ).transform(hashed_df)
        return VectorAssembler(
            inputCols=["_numbers", "_hashed"], outputCol="features"
        ).transform(sized_df)

    examples_df = with_features(train_df).select(
        "features", F.col(label_col).cast("double").alias("label")
    )
    fitted_model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(
        examples_df
    )
    model = _strip_training_summary(df.sparkSession, fitted_model)
    return model.transform(with_features(df)).select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary, so it can be serialized for executors.

    The summary of a newly fitted model references the session, which cannot be serialized once it has observed
    metrics, as it does when publishing a table.
    """
    scratch_dir = Folder(spark, new_scratch_dir(spark, "model"))
    try:
        model.write().session(spark).save(scratch_dir.path)
        return LogisticRegressionModel.read().session(spark).load(scratch_dir.path)
    finally:
        scratch_dir.discard()
