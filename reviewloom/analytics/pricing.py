"""Reports on price levels, outliers and changes between loads."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_diff,
    exp,
    expr,
    greatest,
    lag,
    lead,
    lit,
    ln,
    struct,
    when,
)

from reviewloom.functions.cleaning import MAX_STARS, MIN_STARS
from reviewloom.functions.measures import mean_rating, total, sum_columns
from reviewloom.functions.times import utc_day
from reviewloom.marts.current import deduplicate_products, with_review_totals
from reviewloom.marts.staging import clean_text_column, stage_products
from reviewloom.operators.joins import salted_join
from reviewloom.operators.loads import load_calendar
from reviewloom.operators.ranking import exact_quantiles
from reviewloom.sources.scratch import materialize

# Inclusive lower bound of each price band, in descending order.
PRICE_BANDS = {
    "from_100": 100,
    "50_to_100": 50,
    "25_to_50": 25,
    "10_to_25": 10,
    "under_10": 0,
}
_QUARTILES = {
    "lower_quartile": Fraction(1, 4),
    "median_price": Fraction(1, 2),
    "upper_quartile": Fraction(3, 4),
}


def prices_per_load(meta_data: DataFrame) -> DataFrame:
    """Return the maximum `price` and `main_category` per priced product and `run_date`."""
    staged = stage_products(meta_data, "run_date", clean_text_column("main_category"))
    listings = staged.select("run_date", "parent_asin", "main_category", "price")
    return deduplicate_products(listings, "run_date").dropna(subset="price")


def price_band(price: Column) -> Column:
    """Return the band name for a staged price, or `unknown`."""
    bands = [
        when(price >= lower_bound, name) for name, lower_bound in PRICE_BANDS.items()
    ]
    return coalesce(*bands, lit("unknown"))


def ratings_by_price_band(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the rating distribution of current reviews per category and price band."""
    rating = col("rating")
    counts = {
        f"stars_{n}": count_if(rating == n) for n in range(MIN_STARS, MAX_STARS + 1)
    }
    counts["unrated"] = count_if(rating.isNull())
    return (
        with_review_totals(products, reviews, **counts)
        .groupBy("main_category", price_band(col("price")).alias("price_band"))
        .agg(
            count("*").alias("products"),
            *sum_columns("reviews", *counts),
            mean_rating(),
        )
    )


def price_outliers(meta_data: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find prices more than `iqr_multiplier` IQRs below Q1 or above Q3, per load and category."""
    group_cols = ["run_date", "main_category"]
    prices = materialize(prices_per_load(meta_data))
    quartiles = exact_quantiles(prices, group_cols, "price", _QUARTILES)
    price = col("price")
    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    margin = iqr_multiplier * (q3 - q1)
    side = when(price > q3 + margin, "high").when(price < q1 - margin, "low")
    return (
        salted_join(prices, quartiles, group_cols, nulls_match=True)
        .select(*prices.columns, *_QUARTILES, side.alias("side"))
        .dropna(subset="side")
    )


def consecutive_prices(meta_data: DataFrame) -> DataFrame:
    """Pair each price with the previous load's `old_price`, where both exist and are positive."""
    # Each window partition has at most one row per load.
    product_window = Window.partitionBy("parent_asin").orderBy("run_date")
    is_consecutive = lag("run_date").over(product_window) == col("previous_date")
    return (
        prices_per_load(meta_data)
        .filter(col("price") > 0)
        .join(load_calendar(meta_data), "run_date")
        .withColumn(
            "old_price", when(is_consecutive, lag("price").over(product_window))
        )
        .dropna(subset="old_price")
    )


def price_index(meta_data: DataFrame) -> DataFrame:
    """Compute a chained geometric-mean (Jevons) price index per category.

    Each period uses only products priced in both consecutive loads.
    """
    new_price = col("price")
    old_price = col("old_price")
    changes = (
        consecutive_prices(meta_data)
        .groupBy("run_date", "main_category")
        .agg(
            count("*").alias("matched_products"),
            count_if(new_price > old_price).alias("raised"),
            count_if(new_price < old_price).alias("lowered"),
            avg(ln(new_price.cast("double") / old_price.cast("double"))).alias(
                "log_ratio"
            ),
        )
    )
    category_window = Window.partitionBy("main_category").orderBy("run_date")
    chained_index = 100 * exp(F.sum("log_ratio").over(category_window))
    index_cols = {"price_ratio": exp("log_ratio"), "chained_index": chained_index}
    return changes.withColumns(index_cols).drop("log_ratio")


def price_change_effects(meta_data: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each price change with the duration and review metrics of the old and new prices.

    As in `price_at_review`, a price is effective from the load where it first appears until a load
    has a different price. The current price's duration runs through the latest load, inclusive.
    """
    product_window = Window.partitionBy("parent_asin").orderBy("run_date")
    periods = (
        prices_per_load(meta_data)
        .withColumn("old_price", lag("price").over(product_window))
        .filter(~col("price").eqNullSafe(col("old_price")))
        .select(
            "parent_asin",
            "run_date",
            "price",
            lead("run_date").over(product_window).alias("until"),
        )
    )
    daily_totals = reviews.groupBy(
        col("parent_asin").alias("product"), utc_day("reviewed_at").alias("day")
    ).agg(
        count("*").alias("reviews"),
        count("rating").alias("rated"),
        F.sum("rating").alias("stars"),
    )
    in_period = expr("run_date <= day AND (day < until OR until IS NULL)")
    latest_date = greatest(
        *(df.agg(F.max("run_date")).scalar() for df in (meta_data, reviews))
    )
    period_metrics = (
        periods.join(
            daily_totals, (col("product") == col("parent_asin")) & in_period, "left"
        )
        .groupBy(*periods.columns)
        .agg(total("reviews").alias("reviews"), mean_rating())
        .withColumn(
            "days", date_diff(coalesce("until", date_add(latest_date, 1)), "run_date")
        )
    )
    comparison_cols = []
    for name in ("price", "days", "reviews", "avg_rating"):
        comparison_cols.append(lag(name).over(product_window).alias(f"old_{name}"))
        comparison_cols.append(col(name).alias(f"new_{name}"))
    return period_metrics.select("run_date", "parent_asin", *comparison_cols).dropna(
        subset="old_price"
    )


def price_at_review(meta_data: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each dated current review with the price as of its date and the current price.

    Each product's price history is collected into an array with one entry per load. This turns the
    as-of join into an equi-join that cannot duplicate review rows.
    """
    prices = prices_per_load(meta_data).join(load_calendar(meta_data), "run_date")
    histories = prices.groupBy("parent_asin").agg(
        collect_list(struct("run_date", "price")).alias("prices"),
        F.max(when(col("next_date").isNull(), col("price"))).alias("price_now"),
    )
    dated_reviews = reviews.select(
        "parent_asin", "user_id", "reviewed_at", "rating"
    ).dropna(subset=["parent_asin", "reviewed_at"])
    as_of_entry = array_max(
        F.filter("prices", lambda entry: entry.run_date <= utc_day("reviewed_at"))
    )
    return (
        salted_join(dated_reviews, histories, ["parent_asin"], "left")
        .withColumn("known", as_of_entry)
        .select(
            *dated_reviews.columns,
            col("known.run_date").alias("price_date"),
            col("known.price").alias("price_then"),
            "price_now",
        )
    )
