"""Cleaning rules for staging. They replace invalid values and never drop rows.

Ranges are checked on the raw value, before any rounding. A value that passes validation but
overflows the staged type fails the job rather than producing an incorrect number.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    greatest,
    isnan,
    lit,
    nullif,
    raise_error,
    substring,
    transform,
    when,
)

# Characters to trim: breaking whitespace and the four ASCII separators.
# Non-breaking spaces are treated as content and preserved.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2008\u2009\u200a\u2028\u2029\u205f\u3000"
)
MIN_STARS = 1
MAX_STARS = 5


def clean_text(raw: Column) -> Column:
    """Trim leading and trailing whitespace, then convert empty strings to null."""
    return nullif(_trim(raw), lit(""))


def clean_text_list(raw: Column) -> Column:
    """Trim each array element and drop null or empty elements."""
    return F.filter(transform(raw, _trim), lambda element: element != "")


def clean_helpful_votes(raw: Column) -> Column:
    """Cast the vote count to int, replacing null or negative values with 0."""
    return _cast_or_fail(greatest(raw, lit(0)), "int")


def clean_rating(raw: Column) -> Column:
    """Round the rating half up to an int, or return null if it is out of range."""
    rating = raw.cast("double")
    return when(rating.between(MIN_STARS, MAX_STARS), (rating + 0.5).cast("int"))


def clean_average_rating(raw: Column) -> Column:
    """Round the catalogue's average rating to two decimals, or return null if out of range."""
    rating = raw.cast("double")
    return when(rating.between(MIN_STARS, MAX_STARS), rating.cast("decimal(3,2)"))


def clean_rating_count(raw: Column) -> Column:
    """Cast the catalogue's rating count to int: 0 if missing, null (unknown) if negative."""
    return when(raw.isNull(), 0).when(raw >= 0, _cast_or_fail(raw, "int"))


def clean_price(raw: Column) -> Column:
    """Round a positive price to two decimals, else return null. 0.004 is valid and becomes 0.00."""
    amount = raw.cast("double")
    # Spark sorts NaN above every number, so the comparison alone would let it through.
    return when((amount > 0) & ~isnan(amount), _cast_or_fail(amount, "decimal(10,2)"))


def _trim(raw: Column) -> Column:
    """Trim unless both ends are visible ASCII, since Spark's trim decodes the entire string."""
    text = raw.cast("string")
    last_byte = substring(text.cast("binary"), -1, 1)
    is_unpadded = text.between("!", "~") & last_byte.between(lit(b"!"), lit(b"~"))
    return when(is_unpadded, text).otherwise(btrim(text, lit(WHITESPACE)))


def _cast_or_fail(value: Column, data_type: str) -> Column:
    """Cast a non-null value, failing on overflow whether or not the session is in ANSI mode."""
    message = concat(value.cast("string"), lit(f" does not fit {data_type}"))
    return coalesce(value.try_cast(data_type), raise_error(message))
