"""Shared training helpers: the train/holdout split and binary classification."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, right, when

from tallybridge.operators.tally import collapse_duplicates
from tallybridge.sources.scratch import materialize

HELD_OUT_ENDINGS = ("0", "5")
TRAIN = "train"
HELD_OUT = "held_out"
TO_FILL = "to_fill"

HASHED_FEATURES = 2**14
TOLERANCE = 1e-4
# Training should stop on its tolerance. Reaching this limit is treated as a failure to converge.
RUNAWAY_ITERATIONS = 2000


def role(key: str, is_labelled: Column, unlabelled_role: str = TO_FILL) -> Column:
    """Assign a record's ``role``: training, held out, or ``unlabelled_role`` if it has no label."""
    is_held_out = right(key, lit(1)).isin(*HELD_OUT_ENDINGS)
    labelled_role = when(is_held_out, HELD_OUT).otherwise(TRAIN)
    return when(is_labelled, labelled_role).otherwise(unlabelled_role).alias("role")


def with_probability(
    train_df: DataFrame,
    df: DataFrame,
    feature_columns: list[str],
    label: str,
    caution: float,
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add the ``probability`` of ``label`` to ``df``.

    String and boolean features are categorical, numeric ones are used as is, and nulls are ignored.
    ``caution`` is the L2 regularisation strength, which shrinks the coefficients of rare categories
    towards zero. It is divided by the number of training rows, so it weakens with more data.
    The probability is null if ``train_df`` is empty.
    """
    # Collapse duplicate examples into weighted rows, so each iteration scans only distinct ones.
    weighted_examples = materialize(
        collapse_duplicates(
            train_df.select(*feature_columns, col(label).cast("double").alias("label")),
            "weight",
        )
    )
    (example_count,) = weighted_examples.agg(F.sum("weight")).first()
    if not example_count:
        return df.withColumn("probability", lit(None).cast("double"))
    hasher = FeatureHasher(
        inputCols=feature_columns, outputCol="features", numFeatures=HASHED_FEATURES
    )
    model = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=caution / example_count,
        standardization=False,
        maxIter=RUNAWAY_ITERATIONS,
        tol=TOLERANCE,
    ).fit(hasher.transform(weighted_examples))
    if model.summary.totalIterations >= RUNAWAY_ITERATIONS:
        raise RuntimeError(
            f"The model of {label} does not converge; raise its caution."
        )
    # Round off the digits that depend on floating-point summation order during training.
    probability = F.round(vector_to_array(col("probability"))[1], 5).alias(
        "probability"
    )
    return model.transform(hasher.transform(df)).select(*df.columns, probability)
