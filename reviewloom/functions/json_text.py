"""Parse typed values from JSON scalars that were read as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when
from pyspark.sql.types import BooleanType, DataType, FractionalType, IntegralType

_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def parse_scalar(text: Column, data_type: DataType) -> Column:
    """Parse `text` as a JSON scalar of `data_type`, returning null if invalid or out of range.

    Feeds quote numbers and booleans inconsistently, so `4` and `"4"` both parse to 4. Spark's own
    casts are too permissive: they accept `"Y"` as true, `"4d"` as 4.0 and NaN as a number.
    """
    if isinstance(data_type, BooleanType):
        return when(text.isin("true", "false"), text == "true")
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_JSON_NUMBER), _parse_integer(text, data_type))
    if isinstance(data_type, FractionalType):
        is_finite = F.abs(text.try_cast("double")) < float("inf")
        return when(text.rlike(_JSON_NUMBER) & is_finite, text.try_cast(data_type))
    return text.try_cast(data_type)


def _parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse an integer, including forms such as 5.0 or 1e3 whose fractional part is zero."""
    as_double = text.try_cast("double")
    as_decimal = text.try_cast("decimal(38,18)")
    is_integral = (
        (F.abs(as_double) < 1e19) & (as_double % 1 == 0) & (as_decimal % 1 == 0)
    )
    return coalesce(
        text.try_cast(data_type), when(is_integral, as_decimal.try_cast(data_type))
    )
