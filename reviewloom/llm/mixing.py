"""Mix sources to target weights using systematic sampling.

Every document in a source has the same expected copy count: the source's target divided by its
size. These counts form a running total per source, shifted by one random offset, and a document is
sampled once for each integer its interval crosses. Documents are sorted by size, so each source
deviates from its target by less than the size of its largest document.

A document's size is its word count; documents with null or blank text are never sampled. A null
source is treated as a regular source. Duplicate rows count separately. Results are deterministic
for the same rows and seed regardless of partitioning, and empty input produces empty output.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from reviewloom.llm.corpus import document_key, join_decisions
from reviewloom.llm.words import WORD_PATTERN
from reviewloom.operators.joins import null_safe_join, salted_join
from reviewloom.operators.ranking import running_totals
from reviewloom.sources.scratch import materialize

# Expected copy counts are integer multiples of 1 / _FIXED_POINT_SCALE, so their sums are exact in
# any order.
_FIXED_POINT_SCALE = 2**30


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration. `weights` has a `weight` for each `source` to sample from.

    The word budget is `share` times the corpus word count, allocated by weight. Each source is
    capped at `max_epochs` times its size; any shortfall is redistributed to the others by weight.
    """

    weights: DataFrame
    share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row's `size`, its source's size and `target`, and its sampled words (`taken`)."""
    row_plan = _plan_sampling(docs, mixture).withColumn(
        "repeat", explode(sequence(lit(0), col("rows") - 1))
    )
    return row_plan.select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (_copy_count() * col("size")).alias("taken"),
        _copy_count().alias("copies"),
        "source",
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the rows sampled by `plan_mix`, with one output row per copy.

    Copies are numbered in `copy`, which overwrites any existing column of that name.
    """
    sampling_plan = _plan_sampling(docs, mixture).select("key", "start", "expected")
    return (
        join_decisions(docs, sampling_plan, "source")
        .withColumn(
            "copy", explode(when(_copy_count() > 0, sequence(lit(1), _copy_count())))
        )
        .select(col("row").withField("copy", col("copy")).alias("row"))
        .select("row.*")
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to sources in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked = running_totals(sources, [], [asc_nulls_last("source")], {"rank": lit(1)})
    cycle_index = ((col("rank_so_far") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", get(lit(list(map(float, cycle))), cycle_index).alias("weight")
    )


def source_targets(source_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each `source` in `source_sizes` with its `source_size` and `target` word count.

    Sources reach their epoch cap in order of size-to-weight ratio. For each source, assuming that
    all earlier sources are capped gives a candidate number of words per unit of weight for the
    rest. The correct value is the maximum of these candidates.
    """
    weight = when(col("weight") > 0, col("weight").cast("decimal(24,12)"))
    weights = mixture.weights.groupBy("source").agg(F.sum(weight).alias("weight"))
    sources = materialize(null_safe_join(source_sizes, weights, ["source"], "left"))
    cumulative = running_totals(
        sources.filter(col("weight") > 0),
        [],
        [col("source_size").cast("double") / col("weight"), "source"],
        {"size": col("source_size"), "weight": col("weight")},
    )
    budget = sources.agg(F.sum("source_size") * float(mixture.share)).scalar()
    allocated = (col("size_so_far") - col("source_size")) * float(mixture.max_epochs)
    remaining_weight = col("weight_overall") - col("weight_so_far") + col("weight")
    words_per_weight = (
        cumulative.agg(F.max(try_divide(budget - allocated, remaining_weight))).first()[
            0
        ]
        or 0.0
    )
    target = least(
        col("source_size") * float(mixture.max_epochs),
        coalesce("weight", lit(0)) * words_per_weight,
    )
    return sources.select("source", "source_size", target.alias("target"))


def _plan_sampling(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Build the sampling plan for each document `key`.

    `rows` is the key's row count, `expected` is the expected copies per row, and `start` is the
    fractional part of the running total before the key. The last two are fixed-point values.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    doc_sizes = materialize(
        docs.select(document_key("source"), "source", word_count.alias("size"))
        .groupBy("key", "source", "size")
        .agg(count("*").alias("rows"))
    )
    source_sizes = doc_sizes.groupBy("source").agg(
        F.sum(col("size") * col("rows")).alias("source_size")
    )
    sampling_rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(
        0
    )
    doc_rates = salted_join(
        doc_sizes, source_targets(source_sizes, mixture), ["source"], nulls_match=True
    )
    doc_rates = doc_rates.withColumn(
        "expected", F.round(sampling_rate * _FIXED_POINT_SCALE).cast("bigint")
    )

    expected_per_key = col("expected").cast("decimal(38,0)") * col("rows")
    sort_keys = ["size", xxhash64(lit(mixture.seed), "key"), "key"]
    cumulative = running_totals(
        doc_rates, ["source"], sort_keys, {"copies": expected_per_key}
    )
    offset = pmod(xxhash64(lit(mixture.seed), "source"), _FIXED_POINT_SCALE)
    start = (offset + col("copies_so_far") - expected_per_key) % _FIXED_POINT_SCALE
    return cumulative.select(*doc_rates.columns, start.cast("bigint").alias("start"))


def _copy_count() -> Column:
    """Return the copy count for row `repeat` of a key: how many integers its interval crosses."""
    start = (col("start") + col("repeat") * col("expected")) % _FIXED_POINT_SCALE
    return floor((start + col("expected")) / _FIXED_POINT_SCALE)
