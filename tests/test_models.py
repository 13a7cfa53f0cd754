"""Tests for the models: holdout accuracy, data leakage, and edge-case or empty input."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import col, when

from reviewloom.marts.queries import (
    current_products,
    current_reviews,
    read_current_tables,
)
from reviewloom.models import (
    product_attributes,
    queries,
    recommendations,
    review_scores,
    segments,
)
from reviewloom.models.forecast import fit_market, forecast_seller_volume
from reviewloom.models.training import is_holdout_product, is_holdout_review
from reviewloom.sources.warehouse import Warehouse
from reviewloom.specs import expand_placeholders
from tests.builders import (
    make_listing,
    to_epoch_millis,
    review,
    run_concurrently,
    write_data_folder,
)
from tests.compare import assert_rows_equal, run_sql, to_tuples

# Maps each model to its prediction column and the valid range of its predictions.
PREDICTION_SPECS = {
    queries.text_sentiment_model: ("positive_score", 0, 1),
    queries.helpful_review_model: ("helpful_score", 0, 1),
    queries.price_estimates: ("estimated_price", 1e-9, 1e9),
    queries.category_model: ("confidence", 0, 1),
    queries.product_recommendations: ("score", -1e9, 1e9),
    queries.product_segments: ("segment", 1, 6),
    queries.review_volume_forecast: ("forecast_reviews", 0, 1e9),
    queries.review_topics: ("share", 0, 1),
    queries.suspicious_review_scores: ("suspicion_score", 0, 1),
}


@pytest.fixture(scope="module")
def uniform_dir(spark, tmp_path_factory):
    """Write a zero-variance dataset with a single product, account and label."""
    rows = [review()] * 30, [make_listing("B", main_category="Tops")]
    return write_data_folder(tmp_path_factory.mktemp("uniform"), *rows)


def held_out_auc(scored_pdf: pd.DataFrame, score_col: str) -> float:
    holdout_pdf = scored_pdf[scored_pdf.held_out & scored_pdf.label.notna()]
    positive = holdout_pdf.label == 1
    u_statistic = (
        holdout_pdf[score_col].rank()[positive].sum()
        - positive.sum() * (positive.sum() + 1) / 2
    )
    return u_statistic / (positive.sum() * (~positive).sum())


@pytest.fixture(scope="module", params=["odd_dir", "uniform_dir", "empty_dir"])
def predictions(spark, request):
    data_dir = request.getfixturevalue(request.param)
    return run_concurrently(lambda model: model(spark, data_dir), PREDICTION_SPECS)


@pytest.mark.parametrize("model", PREDICTION_SPECS, ids=lambda model: model.__name__)
def test_predictions_are_in_range_for_edge_case_inputs(predictions, model):
    column, lower_bound, upper_bound = PREDICTION_SPECS[model]
    predicted = predictions[model].result()[column].to_pandas()
    assert predicted.between(lower_bound, upper_bound).all()


def test_sentiment_model_meets_holdout_auc_threshold(spark, sample_dir, tmp_path):
    result_df = queries.text_sentiment_model(spark, sample_dir, str(tmp_path / "model"))
    scored_pdf = result_df.toPandas()
    reviews = current_reviews(spark, sample_dir)
    assert len(scored_pdf) == reviews.dropna(subset="text").count()
    assert held_out_auc(scored_pdf, "positive_score") > 0.9
    assert scored_pdf.groupby("text").positive_score.nunique().max() == 1
    saved_model = LogisticRegressionModel.load(str(tmp_path / "model"))
    assert_rows_equal(
        review_scores.score_sentiment(reviews, saved_model), to_tuples(result_df)
    )


def test_saved_helpfulness_model_scores_without_retraining(spark, sample_dir, tmp_path):
    scored_df = queries.helpful_review_model(spark, sample_dir, str(tmp_path / "model"))
    assert held_out_auc(scored_df.toPandas(), "helpful_score") > 0.65
    saved_model = LogisticRegressionModel.load(str(tmp_path / "model"))
    rescored_df = review_scores.score_helpfulness(
        current_reviews(spark, sample_dir), saved_model
    )
    assert_rows_equal(rescored_df, to_tuples(scored_df))


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_price_estimates_beat_median_baseline(spark, request, folder):
    products = queries.price_estimates(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    priced_pdf = products.astype({"price": float}).query("price > 0")
    holdout_pdf = priced_pdf[priced_pdf.held_out]
    baseline = priced_pdf[~priced_pdf.held_out].price.median()
    error = np.log(holdout_pdf.estimated_price / holdout_pdf.price).abs().median()
    assert error < 0.8 * np.log(baseline / holdout_pdf.price).abs().median()


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_category_model_meets_holdout_accuracy_threshold(spark, request, folder):
    products = queries.category_model(spark, request.getfixturevalue(folder)).toPandas()
    holdout_pdf = products[products.held_out & products.main_category.notna()]
    assert (holdout_pdf.predicted_category == holdout_pdf.main_category).mean() > 0.75


def assert_same_predictions(left_df, right_df, column):
    values = [np.sort(df.toPandas()[column]) for df in (left_df, right_df)]
    assert len(values[0])
    np.testing.assert_allclose(*values, rtol=1e-4)


def test_holdout_review_labels_do_not_leak_into_training(spark, odd_dir, tmp_path):
    reviews = current_reviews(spark, odd_dir)

    def train_original_and_relabeled(label, train):
        relabeled_df = reviews.withColumn(
            label, when(is_holdout_review(), 1).otherwise(col(label))
        )
        return train(reviews, f"{tmp_path}/{label}-1"), train(
            relabeled_df, f"{tmp_path}/{label}-2"
        )

    scores = train_original_and_relabeled("rating", review_scores.text_sentiment)
    assert_same_predictions(*scores, "positive_score")
    models = train_original_and_relabeled(
        "helpful_vote", review_scores.train_helpfulness
    )
    np.testing.assert_allclose(
        models[0].coefficients, models[1].coefficients, atol=1e-6
    )


def test_holdout_product_labels_do_not_leak_into_training(spark, odd_dir):
    products = current_products(spark, odd_dir)
    new_price = when(is_holdout_product(), 30).otherwise(col("price"))
    repriced_df = products.withColumn("price", new_price)
    prices = [product_attributes.estimate_prices(df) for df in (products, repriced_df)]
    assert_same_predictions(*prices, "estimated_price")

    new_category = when(is_holdout_product(), "Hats").otherwise(col("main_category"))
    inputs = products, products.withColumn("main_category", new_category)
    assert_same_predictions(
        *map(product_attributes.category_predictions, inputs), "confidence"
    )


def split_account_histories(data_dir: str) -> tuple[dict, dict]:
    """Return each account's training products and each active account's holdout product."""
    sql = """
        SELECT user_id, parent_asin, min(reviewed_at) AS since FROM ${current_reviews}
        GROUP BY ALL ORDER BY since, parent_asin
    """
    histories = defaultdict(list)
    for account, product, first_reviewed_at in to_tuples(
        run_sql(data_dir, expand_placeholders(sql))
    ):
        if account and product and first_reviewed_at:
            histories[account].append(product)
    return histories, {
        account: history.pop()
        for account, history in histories.items()
        if len(history) >= 5
    }


def get_validated_recommendations(spark, data_dir: str) -> dict[str, list[str]]:
    """Return recommendations by account, asserting they are complete, ranked and unseen."""
    training, holdout = split_account_histories(data_dir)
    catalog = {product for history in training.values() for product in history}
    ranked_pdf = (
        queries.product_recommendations(spark, data_dir)
        .toPandas()
        .sort_values("position")
    )
    recs_by_account = {}
    for account, recs in ranked_pdf.groupby("user_id"):
        eligible = catalog.difference(training[account])
        assert list(recs.position) == list(range(1, min(10, len(eligible)) + 1))
        assert recs.parent_asin.is_unique and set(recs.parent_asin) <= eligible
        assert recs.score.is_monotonic_decreasing
        recs_by_account[account] = list(recs.parent_asin)
    assert set(recs_by_account) == {
        account for account in holdout if catalog.difference(training[account])
    }
    return recs_by_account


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    training, holdout = split_account_histories(sample_dir)
    counts = Counter(product for history in training.values() for product in history)
    popular = sorted(counts, key=lambda product: (-counts[product], product))
    baseline_hits = sum(
        product
        in [candidate for candidate in popular if candidate not in training[account]][
            :10
        ]
        for account, product in holdout.items()
    )
    recs = get_validated_recommendations(spark, sample_dir)
    assert (
        sum(holdout[account] in recs[account] for account in recs) > 1.5 * baseline_hits
    )


@pytest.mark.parametrize("products_per_shard", [None, 200])
def test_recommendations_match_brute_force_scoring(
    spark, sample_dir, monkeypatch, products_per_shard
):
    original_fit, factors = recommendations._fit, []

    def fit_and_capture(*tables):
        factors.extend(original_fit(*tables))
        return factors

    monkeypatch.setattr(recommendations, "_fit", fit_and_capture)
    if products_per_shard:
        monkeypatch.setattr(recommendations, "_PRODUCTS_PER_SHARD", products_per_shard)
    result_df = queries.product_recommendations(spark, sample_dir)

    account_vectors = dict(to_tuples(factors[0].select("user_id", "features")))
    products = factors[1].orderBy("number").toPandas()
    asins = list(products.parent_asin)
    product_vectors = np.stack(products.features).astype(float)
    (training, holdout), expected = split_account_histories(sample_dir), []
    for account in holdout:
        scores = np.round(product_vectors @ np.array(account_vectors[account]), 2)
        unseen = [
            i
            for i in np.argsort(-scores, kind="stable")
            if asins[i] not in training[account]
        ]
        expected += [
            (account, rank, asins[i], float(scores[i]))
            for rank, i in enumerate(unseen[:10], 1)
        ]
    assert len(asins) > 200
    assert sorted(to_tuples(result_df)) == sorted(expected)


def test_recommendations_are_complete_without_related_products(
    spark, tmp_path, odd_dir, without_broadcast
):
    isolated_reviews = [review(f"own{n:02}", user_id="loner") for n in range(30)]
    other_reviews = [review(f"z{n:02}", user_id=f"U{n}") for n in range(12)]
    recs = get_validated_recommendations(
        spark, write_data_folder(tmp_path, isolated_reviews + other_reviews)
    )
    assert recs == {"loner": [f"z{n:02}" for n in range(10)]}
    assert get_validated_recommendations(spark, odd_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, request, folder, tmp_path
):
    result_df = queries.product_segments(
        spark, request.getfixturevalue(folder), str(tmp_path / "m")
    )
    products = result_df.toPandas()
    features = products[segments.FEATURES]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(products.segment).mean()
    distances = ((scaled.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert (distances.argmin(axis=1) + 1 == products.segment).mean() > 0.97
    assert (
        distances[products.index, products.segment - 1].sum()
        < 0.5 * (scaled.values**2).sum()
    )
    saved_model = PipelineModel.load(str(tmp_path / "m"))
    assert_rows_equal(
        segments.assign_segments(result_df.drop("segment"), saved_model),
        to_tuples(result_df),
    )


def test_market_forecast_captures_trend_and_seasonality():
    def true_volume(month):
        return round(10_000 * 1.03**month * (2 if month % 12 == 1 else 1))

    def forecast_quarter(volumes):
        return [fit_market(volumes)[month] for month in range(3)]

    forecast = forecast_quarter({month: true_volume(month) for month in range(-36, 0)})
    np.testing.assert_allclose(
        forecast, [true_volume(month) for month in range(3)], rtol=0.01
    )
    with_outlier = forecast_quarter(
        {-1_100: 1} | {month: true_volume(month) for month in range(-60, 0)}
    )
    np.testing.assert_allclose(with_outlier, forecast, rtol=0.01)
    np.testing.assert_allclose(forecast_quarter({-1: 100}), [100] * 3, rtol=0.01)


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_forecast_beats_trailing_12_month_mean_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """
        SELECT seller, reviewed_at
        FROM ${current_reviews} JOIN ${current_products} USING (parent_asin)
    """
    reviews = run_sql(data_dir, expand_placeholders(sql)).to_pandas().dropna()
    train_pdf = reviews[reviews.reviewed_at < "2024-10-01"]
    trailing_mean = (
        train_pdf[train_pdf.reviewed_at >= "2023-10-01"].seller.value_counts() / 12
    )
    actual = Counter(
        zip(reviews.seller, reviews.reviewed_at.dt.to_period("M").dt.start_time.dt.date)
    )

    forecast = queries.review_volume_forecast(spark, data_dir).toPandas()
    eligible = train_pdf.seller.value_counts().loc[lambda count: count >= 24].index
    assert forecast.seller.value_counts().to_dict() == dict.fromkeys(eligible, 3)
    keys = zip(forecast.seller, forecast.forecast_month)
    assert list(forecast.actual_reviews) == [actual[key] for key in keys]
    baseline_error = (
        (forecast.actual_reviews - forecast.seller.map(trailing_mean).fillna(0))
        .abs()
        .sum()
    )
    assert (
        forecast.actual_reviews - forecast.forecast_reviews
    ).abs().sum() < 0.8 * baseline_error


def test_holdout_months_do_not_leak_into_forecast(spark, sample_dir):
    products, reviews = read_current_tables(spark, sample_dir)
    inputs = reviews, reviews.where("reviewed_at < '2024-10-01'")
    forecasts = [forecast_seller_volume(products, df) for df in inputs]
    assert_same_predictions(*forecasts, "forecast_reviews")


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    rng = Random(8)
    topics = {key: [f"{key}{letter}" for letter in "abcdef"] for key in "qrstuvwxyz"}

    def make_clause(key):
        return "Honestly the " + " is ".join(rng.sample(topics[key], 3))

    reviews = [
        review(
            key,
            text=f"{make_clause(key)}. {make_clause(key)}!<br/>{make_clause(rng.choice(list(topics)))}",
        )
        for key in topics
        for _ in range(60)
    ]
    data_dir = write_data_folder(
        tmp_path, reviews + [review("q", text="qa rare qb")] * 3
    )
    warehouse = Warehouse.scratch(spark)
    topic_shares = queries.review_topics(spark, data_dir, warehouse).toPandas()
    topic_by_word = dict(
        to_tuples(warehouse.table("theme_words").select("word", "topic"))
    )
    assert topic_by_word["rare"] == topic_by_word["qa"]
    np.testing.assert_allclose(
        topic_shares.groupby("parent_asin").share.sum(), [1] * len(topics)
    )
    for _, top_topic in topic_shares.loc[
        topic_shares.groupby("parent_asin").share.idxmax()
    ].iterrows():
        assert set(top_topic.topic_terms.split(", ")) <= set(
            topics[top_topic.parent_asin]
        )
        assert top_topic.share > 0.6


def test_topic_model_recovers_rare_topic_and_covers_every_product(spark, tmp_path):
    rng = Random(9)
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    vocab_sizes = {"q": 400, "r": 400, "x": 400, "y": 400, "z": 8}
    topics = {
        k: [f"{k}{n:03}".translate(digits_to_letters) for n in range(vocab_sizes[k])]
        for k in vocab_sizes
    }
    reviews = [
        review(key, text="Honestly " + " ".join(rng.sample(words, 4)))
        for key, words in topics.items()
        for _ in range(10 if key == "z" else 3_000)
    ]
    data_dir = write_data_folder(tmp_path, [*reviews, review("mute", text="So so!")])
    topic_shares = (
        queries.review_topics(spark, data_dir).toPandas().set_index("parent_asin")
    )
    assert (
        sorted(topic_shares.index) == ["mute", *topics] and topic_shares.topic.is_unique
    )
    assert topic_shares.mentions["mute"] == 0
    for key, words in topics.items():
        assert set(topic_shares.topic_terms[key].split(", ")) <= set(words)


def test_paid_campaign_has_higher_suspicion_scores_than_organic_reviews(
    spark, tmp_path
):
    # The accounts and review text are synthetic test data.
    rng = Random(9)
    campaign_text = (
        "Best thing that I have ever bought, everyone should order two of these today"
    )
    paid_reviews = [
        review(
            f"P{product}",
            text=campaign_text,
            user_id=f"paid{account}",
            verified_purchase=False,
        )
        for account in range(6)
        for product in range(3)
    ]
    organic_reviews = [
        review(
            f"P{rng.randrange(20)}",
            rng.randint(1, 5),
            user_id=f"U{rng.randrange(150)}",
            timestamp_ms=to_epoch_millis("2023-01-01")
            + rng.randrange(700) * 86_400_000,
            verified_purchase=rng.random() < 0.9,
        )
        for _ in range(400)
    ]
    listings = [
        make_listing(f"P{n}", store=f"S{n // 3}", average_rating=3.5) for n in range(20)
    ]
    anonymous_review = review(None, None, user_id=None)
    data_dir = write_data_folder(
        tmp_path, [*paid_reviews, *organic_reviews, anonymous_review], listings
    )
    scored_pdf = queries.suspicious_review_scores(spark, data_dir).toPandas()
    is_paid = scored_pdf.user_id.str.startswith("paid", na=False)
    assert len(scored_pdf) == len(paid_reviews) + len(organic_reviews) + 1
    assert (
        scored_pdf[is_paid].suspicion_score.min()
        > 0.8
        > 0.4
        > scored_pdf[~is_paid].suspicion_score.max()
    )
    expected_signals = (
        "acts_in_concert, during_burst, copied_text, one_seller_only, unverified"
    )
    assert set(scored_pdf[is_paid].signs) == {expected_signals}
