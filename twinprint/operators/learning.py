"""Linear models that predict synthetic accessibility from fingerprints, trained with MLlib."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit

from twinprint.operators.molecules import SCORE_RANGE
from twinprint.operators.vectors import with_features

# Ids divisible by this value are held out as the test set.
HOLD_OUT_MODULUS = 5

# Ridge penalties apply to the summed loss, so regularization weakens as the training set grows.
LABEL_PENALTY = 10.0
SCORE_PENALTY = 20.0
MAX_ITERATIONS = 30


def _split_hold_out(
    molecules: DataFrame, target_col: str
) -> tuple[DataFrame, DataFrame]:
    features_df = with_features(molecules).withColumn(
        "held_out", col("id") % HOLD_OUT_MODULUS == 0
    )
    return features_df, features_df.where(
        ~col("held_out") & col(target_col).isNotNull()
    )


def predict_labels(molecules: DataFrame) -> DataFrame:
    """Add ``held_out``, the ``probability`` of being hard to synthesize and ``predicted_label``."""
    features_df, train_df = _split_hold_out(molecules, "sa_label")
    train_count, hard_fraction = train_df.agg(count("*"), avg("sa_label")).first()
    if train_count == 0 or hard_fraction in (0, 1):
        predictions = features_df.withColumn(
            "probability", lit(hard_fraction if train_count else 0.5)
        )
    else:
        model = LogisticRegression(
            labelCol="sa_label",
            regParam=LABEL_PENALTY / train_count,
            standardization=False,
            maxIter=MAX_ITERATIONS,
        ).fit(train_df)
        hard_probability = vector_to_array(col("probability"))[1]
        predictions = model.transform(features_df).withColumn(
            "probability", hard_probability
        )
    return predictions.withColumn(
        "predicted_label", (col("probability") >= 0.5).cast("int")
    )


def predict_scores(molecules: DataFrame) -> DataFrame:
    """Add ``held_out`` and a ``predicted_score`` clamped to the valid range."""
    features_df, train_df = _split_hold_out(molecules, "sa_score")
    lower_bound, upper_bound = SCORE_RANGE
    train_count, min_score, max_score = train_df.agg(
        count("*"), F.min("sa_score"), F.max("sa_score")
    ).first()
    if min_score == max_score:
        return features_df.withColumn(
            "predicted_score", lit(min_score or (lower_bound + upper_bound) / 2)
        )
    model = LinearRegression(
        labelCol="sa_score",
        regParam=SCORE_PENALTY / train_count,
        standardization=False,
        solver="l-bfgs",
        maxIter=MAX_ITERATIONS,
    ).fit(train_df)
    clamped = least(greatest("prediction", lit(lower_bound)), lit(upper_bound))
    return model.transform(features_df).withColumn("predicted_score", clamped)
