"""Ranks, running totals and quantiles within groups that are too large for one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from reviewloom.operators.joins import null_safe_join
from reviewloom.sources.scratch import materialize

_ROWS_PER_CHUNK = 1_000


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    position: str = "position",
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1.

    Spark applies the limit in every task before the shuffle, so a skewed group costs no more than
    any other. This requires `k` to be within `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, row_number().over(window)).filter(col(position) <= k)


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a running total `<name>_so_far` and a group total `<name>_overall` for each amount.

    The running total includes the current row. A plain window would sort a whole group in one task.
    Instead, rows are evenly range-partitioned, each partition is summed independently, and groups
    that span partitions add the subtotals from their other partitions. `order` should be unique
    within a group, since tied rows land in the same partition.
    """
    # Range boundaries are sampled, so materialize to give both branches the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*group, *order).withColumn("_range", spark_partition_id())
    )
    partition_keys = ["_range", *group]
    window = Window.partitionBy(*partition_keys).orderBy(*order)
    frames = {
        "so_far": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "overall": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    sums = {
        f"{name}_{suffix}": F.sum(amount).over(frame)
        + coalesce(f"_{suffix}.{name}", lit(0))
        for name, amount in amounts.items()
        for suffix, frame in frames.items()
    }
    offsets = broadcast(_cross_range_totals(partitioned, group, amounts))
    joined = null_safe_join(partitioned, offsets, partition_keys, "left")
    return joined.withColumns(sums).select(*df.columns, *sums)


def _cross_range_totals(
    partitioned: DataFrame, group: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """For each range of a multi-range group, sum its preceding ranges and all its other ranges.

    Only a range's first and last groups can cross its boundaries, giving at most two rows each.
    """
    subtotals = partitioned.groupBy("_range", *group).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    window = Window.partitionBy(*group).orderBy("_range")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return subtotals.select(
        "_range",
        *group,
        count("*").over(unbounded).alias("_parts"),
        struct(*(F.sum(n).over(preceding).alias(n) for n in amounts)).alias("_so_far"),
        struct(*((F.sum(n).over(unbounded) - col(n)).alias(n) for n in amounts)).alias(
            "_overall"
        ),
    ).filter(col("_parts") > 1)


def explode_and_rank(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    count_col: str,
    position: str,
) -> DataFrame:
    """Repeat each row `count_col` times and number the result from 1 within each group.

    Identical rows are sorted once, as a run. Long runs are split into chunks and repartitioned
    before being exploded, so no single task has to produce a whole run.
    """
    runs = running_totals(df, group, order, {"rows": col(count_col)})
    run_end = col("rows_so_far")
    chunk_starts = sequence(run_end - col(count_col) + 1, run_end, lit(_ROWS_PER_CHUNK))
    chunks = runs.withColumn("_start", explode(chunk_starts)).repartition(
        *group, "_start"
    )
    positions = sequence("_start", least(col("_start") + _ROWS_PER_CHUNK - 1, run_end))
    return chunks.select(
        *df.drop(count_col).columns, explode(positions).alias(position)
    )


def exact_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute each named quantile q per group as the value at rank ceil(q * n) of its n values.

    Nulls are ignored, so groups with only nulls are omitted.
    """
    histogram = df.filter(col(value_col).isNotNull()).groupBy(*group, value_col).count()
    cumulative = running_totals(histogram, group, [value_col], {"values": col("count")})
    running_count = col("values_so_far")
    total_count = col("values_overall")
    return cumulative.groupBy(*group).agg(
        *(
            F.min(
                when(
                    running_count * q.denominator >= total_count * q.numerator,
                    col(value_col),
                )
            ).alias(name)
            for name, q in quantiles.items()
        )
    )
