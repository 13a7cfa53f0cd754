"""A top-down forecast of each seller's monthly review volume.

A single seller's history is too short and noisy to estimate trend or seasonality. Both are fitted
on the total across all sellers, and that market forecast is allocated by each seller's recent share.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    floor,
    inline,
    struct,
    trunc,
    when,
)

from reviewloom.functions.measures import total
from reviewloom.functions.times import months_apart, utc_day
from reviewloom.sources.scratch import materialize

HORIZON_MONTHS = 3
# Monthly exponential decay of the weights used for the market fit and for seller shares.
_MARKET_DECAY_FACTOR = 0.8
_SHARE_DECAY_FACTOR = 0.7
# Inverse prior variances of the intercept, linear and quadratic trend, and twelve month effects.
_PENALTIES = [0, 1, 25] + [10] * 12
_FIT_ITERATIONS = 8


def forecast_seller_volume(
    products: DataFrame, reviews: DataFrame, min_reviews: int = 24
) -> DataFrame:
    """Backtest on the last `HORIZON_MONTHS` full months, returning forecast and actual counts.

    Only sellers with at least `min_reviews` reviews in the earlier training months are included.
    The forecast is the median count, which minimises the expected absolute error.
    """
    volumes = materialize(_monthly_volumes(products, reviews))
    month, count = col("month"), col("count")
    is_past = month < 0
    # Review timestamps fall within a century, so this collects at most 1,200 rows.
    market = fit_market(
        dict(volumes.filter(is_past).groupBy(month).agg(F.sum(count)).collect())
    )

    market_level = (
        sum(
            market[offset] * _SHARE_DECAY_FACTOR**-offset
            for offset in market
            if offset < 0
        )
        or 1.0
    )
    share = (
        total(when(is_past, count * F.pow(_SHARE_DECAY_FACTOR, -month))) / market_level
    )
    forecasts = [
        struct(
            add_months("origin", offset).alias("forecast_month"),
            total(when(month == offset, count)).alias("actual_reviews"),
            _poisson_median(share * market[offset]).alias("forecast_reviews"),
        )
        for offset in range(HORIZON_MONTHS)
    ]
    sellers = volumes.groupBy("seller", "origin").agg(
        total(when(is_past, count)).alias("history"),
        array(*forecasts).alias("forecasts"),
    )
    return sellers.filter(col("history") >= min_reviews).select(
        "seller", inline("forecasts")
    )


def fit_market(volumes: Mapping[int, int]) -> dict[int, float]:
    """Return the expected volume for past months (-1, -2, ...) and forecast months (0, 1, ...).

    Fits a Poisson regression with a quadratic trend and monthly seasonality. Regularisation keeps
    both near zero when the history is short. Months missing from `volumes` count as zero.
    """
    if not volumes:
        return dict.fromkeys(range(HORIZON_MONTHS), 0.0)
    months = np.arange(min(volumes), HORIZON_MONTHS)
    years, is_past = months / 12, months < 0
    design = np.column_stack(
        [np.ones(len(months)), years, years**2, np.eye(12)[months % 12]]
    )
    train_design = design[is_past]
    counts = np.array([volumes.get(month, 0) for month in months[is_past]])
    expected = counts + 0.5
    for _ in range(_FIT_ITERATIONS):
        weighted = train_design.T * expected * _MARKET_DECAY_FACTOR ** -months[is_past]
        targets = np.log(expected) + counts / expected - 1
        coefficients = np.linalg.solve(
            weighted @ train_design + np.diag(_PENALTIES), weighted @ targets
        )
        expected = _clipped_exp(train_design @ coefficients)
    return dict(zip(months.tolist(), _clipped_exp(design @ coefficients).tolist()))


def _clipped_exp(log_values: np.ndarray) -> np.ndarray:
    """Clip and exponentiate, avoiding overflow in old months that barely constrain the fit."""
    return np.exp(np.clip(log_values, -20, 30))


def _monthly_volumes(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count reviews per seller and `month`, an offset from `origin` (the first holdout month)."""
    origin = add_months(trunc("run_date", "month"), -HORIZON_MONTHS).alias("origin")
    month = months_apart(utc_day("reviewed_at"), origin).alias("month")
    product_counts = reviews.groupBy("parent_asin", origin, month).count()
    return (
        product_counts.filter(col("month") < HORIZON_MONTHS)
        .join(products.select("parent_asin", "seller").dropna(), "parent_asin")
        .groupBy("seller", "origin", "month")
        .agg(F.sum("count").alias("count"))
    )


def _poisson_median(mean: Column) -> Column:
    return floor(mean + 1 / 3).cast("double")
