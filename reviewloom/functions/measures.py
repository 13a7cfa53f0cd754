"""Sentiment classes, aggregates and ratios shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, try_divide, when


def is_positive(rating: Column) -> Column:
    """Check for a four- or five-star rating. A null rating belongs to no sentiment class."""
    return rating >= 4


def is_neutral(rating: Column) -> Column:
    """Check for a three-star rating."""
    return rating == 3


def is_negative(rating: Column) -> Column:
    """Check for a one- or two-star rating."""
    return rating <= 2


def sentiment(rating: Column) -> Column:
    """Return the sentiment label for a rating, or null for a null rating."""
    return (
        when(is_positive(rating), "positive")
        .when(is_neutral(rating), "neutral")
        .when(is_negative(rating), "negative")
    )


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return the `total` of each column, aliased to its original name."""
    return [total(name).alias(name) for name in names]


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning null when `denominator` is null or zero."""
    return try_divide(numerator, denominator)


def mean_rating(name: str = "avg_rating") -> Column:
    """Compute a group's mean rating from the partial sums in `stars` and `rated`."""
    return ratio(F.sum("stars"), F.sum("rated")).alias(name)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a percentage, rounded half up to two decimals.

    Uses decimal division because a double can fall just below a rounding tie such as 0.575.
    """
    return F.round(numerator.cast("decimal(20,0)") * 100 / denominator, 2).cast(
        "double"
    )


def quotient_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build a sort key that orders quotients of positive integers where doubles would tie.

    The key stores the integer part and 24 decimal places, enough to distinguish any two quotients
    whose denominators are below 10**12.
    """
    dividend = numerator.cast("decimal(32,0)")
    divisor = denominator.cast("decimal(23,0)")
    remainder = dividend % divisor
    return struct(
        ((dividend - remainder) / divisor).alias("whole"),
        (remainder.cast("decimal(14,0)") / divisor).alias("fraction"),
    )
