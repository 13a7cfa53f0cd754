"""Product segmentation by clustering on review statistics."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, ln, log1p, struct

from reviewloom.sources.scratch import materialize_with_metrics

FEATURES = ["avg_rating", "log_reviews", "log_votes", "textless_share"]


def build_review_profiles(reviews: DataFrame, min_ratings: int = 5) -> DataFrame:
    """Compute the `FEATURES` for each product with at least `min_ratings` rated reviews."""
    return (
        reviews.dropna(subset="parent_asin")
        .groupBy("parent_asin")
        .agg(
            count("rating").alias("rated"),
            avg("rating").alias("avg_rating"),
            ln(count("*")).alias("log_reviews"),
            log1p(avg("helpful_vote")).alias("log_votes"),
            avg(col("text").isNull().cast("int")).alias("textless_share"),
        )
        .filter(col("rated") >= min_ratings)
        .drop("rated")
    )


def segment_products(
    reviews: DataFrame, model_path: str, num_segments: int = 6
) -> DataFrame:
    """Run k-means on the standardised `build_review_profiles` output and save the pipeline model.

    With fewer than two distinct profiles, training is skipped and all products go in segment 1.
    """
    feature_struct = struct(*FEATURES)
    profiles, metrics = materialize_with_metrics(
        build_review_profiles(reviews),
        varied=F.min(feature_struct) != F.max(feature_struct),
    )
    if not metrics["varied"]:
        return profiles.withColumn("segment", lit(1))
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="measured"),
        StandardScaler(inputCol="measured", outputCol="features", withMean=True),
        KMeans(k=num_segments, maxIter=60, tol=0.005, seed=0),
    ]
    model = Pipeline(stages=stages).fit(profiles)
    model.save(model_path)
    return assign_segments(profiles, model)


def assign_segments(profiles: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the nearest cluster as a 1-based `segment`. A saved model can assign new products."""
    return model.transform(profiles).select(
        *profiles.columns, (col("prediction") + 1).alias("segment")
    )
