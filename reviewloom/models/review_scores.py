"""Review-level classifiers for text sentiment and helpfulness."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, length, lit, log1p, when

from reviewloom.functions.cleaning import MAX_STARS, MIN_STARS
from reviewloom.functions.measures import is_negative, is_positive
from reviewloom.functions.text import phrases, words
from reviewloom.models.training import (
    fit_and_save,
    is_holdout_review,
    split_examples,
    with_probability,
    with_hashed_features,
)
from reviewloom.operators.sizing import repartition_if_small

_OUTPUT_COLUMNS = ["parent_asin", "user_id", "reviewed_at"]
# L2 regularisation strength: the inverse prior variance of each term's coefficient.
_TERM_PRIOR = 20


def text_sentiment(reviews: DataFrame, model_path: str) -> DataFrame:
    """Train a classifier and score each text's probability of 4-5 stars rather than 1-2.

    Ratings are only used as labels, so neutral and unrated reviews are scored too. The features
    are unigrams and bigrams; bigrams capture negations such as "not sturdy". The model is saved
    and can be loaded with `LogisticRegressionModel.load(model_path)` for `score_sentiment`.
    """
    examples, training, training_count = split_examples(
        _build_sentiment_examples(reviews)
    )
    if not training_count:
        return _with_positive_score(examples, None)
    classifier = LogisticRegression(
        family="binomial",
        regParam=_TERM_PRIOR / training_count,
        standardization=False,
        maxIter=25,
    )
    return _with_positive_score(
        examples, fit_and_save(classifier, training, model_path)
    )


def score_sentiment(reviews: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Score reviews as `text_sentiment` does, using an already trained model."""
    return _with_positive_score(_build_sentiment_examples(reviews), model)


def _build_sentiment_examples(reviews: DataFrame) -> DataFrame:
    rating, tokens = col("rating"), col("words")
    label = when(is_positive(rating), 1).when(is_negative(rating), 0).alias("label")
    labelled = reviews.dropna(subset="text").select(
        *_OUTPUT_COLUMNS, "text", label, is_holdout_review()
    )
    tokenized = repartition_if_small(labelled).withColumn("words", words("text"))
    return with_hashed_features(tokenized, tokens, phrases(tokens)).drop("words")


def _with_positive_score(
    examples: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    scored = with_probability(examples, model, "positive_score")
    return scored.select(
        *_OUTPUT_COLUMNS, "text", "label", "held_out", "positive_score"
    )


def train_helpfulness(
    reviews: DataFrame, model_path: str
) -> LogisticRegressionModel | None:
    """Train and save a helpful-vote classifier, or return None if there are no training rows.

    Load it with `LogisticRegressionModel.load(model_path)` for use with `score_helpfulness`.
    """
    training = _build_helpfulness_examples(reviews).filter(~col("held_out"))
    if training.isEmpty():
        return None
    classifier = LogisticRegression(family="binomial", regParam=0.001, tol=1e-4)
    return fit_and_save(classifier, training, model_path)


def score_helpfulness(
    reviews: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Predict each review's probability of a helpful vote from features known at posting time."""
    scored = with_probability(
        _build_helpfulness_examples(reviews), model, "helpful_score"
    )
    return scored.select(*_OUTPUT_COLUMNS, "label", "held_out", "helpful_score")


def _build_helpfulness_examples(reviews: DataFrame) -> DataFrame:
    log_text_length = log1p(length("text"))
    feature_cols = [
        col("text").isNull(),
        log_text_length,
        log_text_length * log_text_length,
        log1p(length("review_title")),
        *(col("rating") == stars for stars in range(MIN_STARS, MAX_STARS + 1)),
        col("verified"),
        col("image_count") > 0,
        log1p("image_count"),
    ]
    feature_array = array(
        *(coalesce(feature.cast("double"), lit(0.0)) for feature in feature_cols)
    )
    return reviews.select(
        *_OUTPUT_COLUMNS,
        (col("helpful_vote") > 0).cast("int").alias("label"),
        is_holdout_review(),
        array_to_vector(feature_array).alias("features"),
    )
