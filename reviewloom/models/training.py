"""Holdout rules and training helpers shared by the supervised models."""

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count_if, date_sub, lit, right

from reviewloom.functions.times import utc_day
from reviewloom.sources.scratch import materialize_with_metrics

HOLDOUT_DAYS = 90
HOLDOUT_MODULUS = 5
# Models have one weight per hashed feature, so this bounds model size regardless of data volume.
_NUM_HASH_FEATURES = 2**16


def is_holdout_review() -> Column:
    """Flag reviews from the last `HOLDOUT_DAYS` days as held out, as a proxy for future data."""
    is_recent = utc_day("reviewed_at") >= date_sub("run_date", HOLDOUT_DAYS)
    return coalesce(is_recent, lit(False)).alias("held_out")


def is_holdout_product() -> Column:
    """Flag products as held out based on their key, so the split is stable across loads."""
    return (F.ascii(right("parent_asin", lit(1))) % HOLDOUT_MODULUS == 0).alias(
        "held_out"
    )


def with_hashed_features(df: DataFrame, *term_arrays: Column) -> DataFrame:
    """Add a binary `features` vector built from the term arrays, which must not be null.

    Feature hashing includes every term without having to build a vocabulary.
    """
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(df.withColumn("terms", concat(*term_arrays))).drop(
        "terms"
    )


def split_examples(examples: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Materialise the examples and return all rows, the training rows and the training count.

    Training rows are those that have a `label` and are not `held_out`.
    """
    is_training = ~col("held_out") & col("label").isNotNull()
    all_examples, metrics = materialize_with_metrics(
        examples, training=count_if(is_training)
    )
    return all_examples, all_examples.filter(is_training), metrics["training"]


def fit_and_save(estimator: Estimator, training: DataFrame, model_path: str) -> Model:
    """Fit a model, save it to the new directory `model_path`, and return the reloaded model.

    Reloading ensures scores come from the same model that later runs will load. It also drops the
    training summary, which references the session and cannot always be serialised for scoring tasks.
    """
    model = estimator.fit(training)
    model.save(model_path)
    return type(model).load(model_path)


def with_probability(
    examples: DataFrame, model: Model | None, output_col: str
) -> DataFrame:
    """Add the predicted probability of label 1 as `output_col`, or 0.5 if `model` is None."""
    if model is None:
        return examples.withColumn(output_col, lit(0.5))
    return model.transform(examples).withColumn(
        output_col, vector_to_array(col("probability"))[1]
    )
