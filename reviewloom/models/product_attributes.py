"""Models that impute missing prices and predict missing or suspect product categories."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat_ws,
    exp,
    explode,
    greatest,
    least,
    lit,
    ln,
    lower,
    split,
    struct,
    transform,
    when,
)

from reviewloom.functions.text import title_words
from reviewloom.marts.current import PATH_SEPARATOR
from reviewloom.models.training import (
    is_holdout_product,
    split_examples,
    with_hashed_features,
)
from reviewloom.operators.joins import salted_join
from reviewloom.sources.scratch import materialize

# L2 regularisation strength: the inverse prior variance of each term's coefficient.
_PRICE_PRIOR = 6
# Additive smoothing: a pseudocount of errors per term, so rare terms get low confidence.
_PRIOR_MISSES = 2
# Log prices more than this many IQRs beyond the quartiles are treated as data entry errors.
_OUTLIER_SPREADS = 2


def estimate_prices(products: DataFrame) -> DataFrame:
    """Estimate every product's price from its title, seller and categories.

    Fits a ridge regression on log price, so each word and seller has a multiplicative effect.
    Outliers, such as prices entered in cents, are excluded from training because they would bias
    all of a seller's estimates. Without training data, every estimate is 1.
    """
    price = col("price")
    output_cols = ["parent_asin", "price", "held_out"]
    features_df = with_hashed_features(
        products.select(
            "*", is_holdout_product(), when(price > 0, ln(price)).alias("label")
        ),
        title_words(coalesce("title", lit(""))),
        _prefix_terms("seller", array("seller")),
        _prefix_terms("range", array("main_category")),
        _prefix_terms(
            "node", split(coalesce("category_path", lit("")), PATH_SEPARATOR)
        ),
    )
    examples, training, training_count = split_examples(
        features_df.select(*output_cols, "label", "features")
    )
    if not training_count:
        return examples.select(*output_cols, lit(1.0).alias("estimated_price"))

    q1, q3 = training.approxQuantile("label", [0.25, 0.75], 0.001)
    # Prices within a factor of e of the quartiles are never outliers, however small the IQR.
    margin = max(_OUTLIER_SPREADS * (q3 - q1), 1.0)
    lower_bound = q1 - margin
    upper_bound = q3 + margin
    ridge = LinearRegression(
        regParam=_PRICE_PRIOR / training_count,
        standardization=False,
        solver="l-bfgs",
        maxIter=25,
    )
    model = ridge.fit(training.filter(col("label").between(lower_bound, upper_bound)))
    estimate = exp(least(greatest("prediction", lit(lower_bound)), lit(upper_bound)))
    return model.transform(examples).select(
        *output_cols, estimate.alias("estimated_price")
    )


def category_predictions(products: DataFrame) -> DataFrame:
    """Predict the main category, with a confidence score, for each product that has a title.

    The model is a decision list (Yarowsky, ACL 1994): each word maps to its most frequent
    category, and the title's highest-confidence word determines the prediction. It trains in one
    pass and lets a word like "sundress" override any number of brands and colours. Without
    training data, both prediction columns are null.
    """
    output_cols = ["parent_asin", "main_category", "held_out"]
    # Append an empty term to every title as a fallback rule for the most frequent category.
    terms = array_append(title_words("title"), "").alias("terms")
    tokenized = products.dropna(subset="title").select(
        "parent_asin", "main_category", is_holdout_product(), terms
    )
    occurrences = materialize(tokenized).select(
        *output_cols, explode("terms").alias("term")
    )
    rules = _learn_category_rules(
        occurrences.filter(~col("held_out")).dropna(subset="main_category")
    )
    matched = salted_join(occurrences, materialize(rules), ["term"], "left")
    best_rules = matched.groupBy(*output_cols).agg(F.max("rule").alias("rule"))
    return best_rules.select(*output_cols, "rule.predicted_category", "rule.confidence")


def _learn_category_rules(occurrences: DataFrame) -> DataFrame:
    """Build a `rule` for each term from its smoothed confidence and most frequent category."""
    counts = occurrences.groupBy("term", "main_category").count()
    top_category = F.max(struct("count", "main_category"))
    rule = struct(
        (top_category["count"] / (F.sum("count") + _PRIOR_MISSES)).alias("confidence"),
        top_category["main_category"].alias("predicted_category"),
    )
    return counts.groupBy("term").agg(rule.alias("rule"))


def _prefix_terms(prefix: str, values: Column) -> Column:
    """Lowercase and prefix a field's values so they do not collide with title words."""
    return transform(values, lambda value: concat_ws("=", lit(prefix), lower(value)))
