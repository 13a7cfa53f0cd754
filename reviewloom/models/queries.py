"""Named queries that run the models on a data directory.

Queries that save a model or table accept an output location, defaulting to a new shared scratch
directory. Saved models are never overwritten, so each training run needs its own `model_path`.
"""

from pyspark.sql import DataFrame, SparkSession

from reviewloom.marts.queries import (
    current_products,
    current_reviews,
    read_current_tables,
)
from reviewloom.models import product_attributes, review_scores, topics
from reviewloom.models.forecast import forecast_seller_volume
from reviewloom.models.recommendations import recommend
from reviewloom.models.segments import segment_products
from reviewloom.models.suspicion import suspicion_scores
from reviewloom.sources.scratch import new_scratch_folder
from reviewloom.sources.warehouse import Warehouse


def text_sentiment_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train a text sentiment classifier and score reviews, including neutral and unrated ones."""
    reviews = current_reviews(spark, data_dir)
    return review_scores.text_sentiment(
        reviews, model_path or new_scratch_folder(spark, "model")
    )


def helpful_review_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict which reviews will be found helpful, so they can be shown before they have votes."""
    reviews = current_reviews(spark, data_dir)
    model = review_scores.train_helpfulness(
        reviews, model_path or new_scratch_folder(spark, "model")
    )
    return review_scores.score_helpfulness(reviews, model)


def price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a price for every product, including those with a missing price."""
    return product_attributes.estimate_prices(current_products(spark, data_dir))


def category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict main categories from titles, to impute missing values and detect likely errors."""
    return product_attributes.category_predictions(current_products(spark, data_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute and save the top ten product recommendations for each active user."""
    recommendations = recommend(current_reviews(spark, data_dir))
    return (warehouse or Warehouse.scratch(spark)).store(
        "product_recommendations", recommendations
    )


def product_segments(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Segment products by rating, volume, helpfulness and share of reviews without text."""
    reviews = current_reviews(spark, data_dir)
    return segment_products(reviews, model_path or new_scratch_folder(spark, "model"))


def review_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each seller's monthly review volume, backtested on the last three full months."""
    return forecast_seller_volume(*read_current_tables(spark, data_dir))


def review_topics(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit and save a topic model of review text, and return each product's topic distribution."""
    clauses = topics.tokenize_clauses(current_reviews(spark, data_dir))
    topic_words = topics.fit_topics(clauses)
    saved_topic_words = (warehouse or Warehouse.scratch(spark)).store(
        "theme_words", topic_words
    )
    return topics.compute_topic_shares(clauses, saved_topic_words)


def suspicious_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each review is to be paid or fake, and list the triggered signals."""
    return suspicion_scores(*read_current_tables(spark, data_dir))
