"""Shared array expressions for operators implemented with built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    floor,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once instead of per element inside a lambda."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride on each pass (Hillis and Steele).

    Appending one element at a time would take quadratic time. `combine` must ignore nulls.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2.0, exponent).cast("int")
        return transform(acc, lambda value, i: combine(value, get(acc, i - stride)))

    def scan(values: Column) -> Column:
        exponents = sequence(lit(0), floor(log2(size(values) + 1)))
        return aggregate(exponents, values, scan_step)

    return let(values, scan)


def cumulative_sums(values: Column) -> Column:
    """Return the inclusive cumulative sums of an array."""
    return prefix_scan(
        values, lambda value, previous: value + coalesce(previous, lit(0))
    )
