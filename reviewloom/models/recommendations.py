"""Recommendations by matrix factorisation of implicit feedback (Hu, Koren and Volinsky, ICDM 2008).

User and product factors are fitted on full review histories, in time linear in the review count.
A score is bounded by the product of the two vector norms, so each user's search scans products in
descending norm order and stops once no remaining product can enter the top k (Teflioudi, Gemulla
and Mykytiuk, "LEMP", SIGMOD 2015). The results are identical to scoring every product.

Products are split into shards of bounded size, and each shard is broadcast for one pass over the
users. User-candidate pairs are never shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    pmod,
    posexplode,
    shiftright,
)

from reviewloom.operators.joins import salted_join
from reviewloom.operators.ranking import running_totals
from reviewloom.operators.sizing import shuffle_partitions
from reviewloom.session import register_modules_by_value
from reviewloom.sources.scratch import materialize, materialize_with_metrics

MIN_PRODUCTS = 5
_RANK = 32
_ALS_PARAMS = {
    "maxIter": 8,
    "implicitPrefs": True,
    "alpha": 40,
    "regParam": 15,
    "seed": 1,
}
# Further decimal places are noise from random initialisation; ties are broken by popularity.
_SCORE_DECIMALS = 2

_PRODUCTS_PER_SHARD = 2**18
_PRODUCT_BLOCK_SIZE = 128
# A top-k entry packs the negated score (high bits) and product index (low bits). Lower is better.
_INDEX_BITS = 32
_EMPTY_ENTRY = 2**63 - 1


def recommend(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` unseen products for each user who reviewed at least `MIN_PRODUCTS`.

    Ties go to the more popular product. Each such user's latest product is held out of training,
    so the recommendations can be evaluated by hit rate.
    """
    histories, metrics = materialize_with_metrics(
        _build_user_histories(reviews), lists=count_if("held_out")
    )
    training = histories.filter(~col("held_out"))
    active_histories = histories.filter(col("is_active"))
    if not metrics["lists"]:
        empty_df = active_histories.withColumns({"position": lit(1), "score": lit(0.0)})
        return empty_df.select("user_id", "position", "parent_asin", "score")

    products = _index_by_frequency(training, "parent_asin")
    user_factors, product_factors = _fit(
        training, _index_by_frequency(training, "user_id"), products
    )
    user_factors = user_factors.join(
        active_histories.filter("held_out"), "user_id", "semi"
    )
    return _top_k_products(user_factors, product_factors, training, k)


def _build_user_histories(reviews: DataFrame) -> DataFrame:
    """Return each user's distinct products, numbered as `step` in order of first review time."""
    first_reviews = (
        reviews.dropna(subset=["user_id", "parent_asin", "reviewed_at"])
        .groupBy("user_id", "parent_asin")
        .agg(F.min("reviewed_at").alias("since"))
    )
    ranked = running_totals(
        first_reviews, ["user_id"], ["since", "parent_asin"], {"steps": lit(1)}
    )
    step = col("steps_so_far")
    product_count = col("steps_overall")
    is_active = product_count >= MIN_PRODUCTS
    return ranked.select(
        "user_id",
        "parent_asin",
        step.alias("step"),
        is_active.alias("is_active"),
        (is_active & (step == product_count)).alias("held_out"),
    )


def _index_by_frequency(training: DataFrame, key: str) -> DataFrame:
    """Assign each key a 1-based index, `number`, in descending order of interaction count."""
    counts = training.groupBy(key).count()
    ranked = running_totals(counts, [], [desc("count"), key], {"rank": lit(1)})
    return materialize(
        ranked.select(key, col("rank_so_far").cast("int").alias("number"))
    )


def _fit(
    training: DataFrame, accounts: DataFrame, products: DataFrame
) -> list[DataFrame]:
    """Fit ALS and return the user factors and product factors, each in a `features` column."""
    interactions = materialize(
        training.join(accounts.toDF("user_id", "user"), "user_id")
        .join(products.toDF("parent_asin", "item"), "parent_asin")
        .select("user", "item", lit(1.0).alias("rating"))
    )
    num_blocks = shuffle_partitions(training.sparkSession)
    model = ALS(
        rank=_RANK, numUserBlocks=num_blocks, numItemBlocks=num_blocks, **_ALS_PARAMS
    ).fit(interactions)
    return [
        materialize(keys.join(factors.toDF("number", "features"), "number"))
        for keys, factors in (
            (accounts, model.userFactors),
            (products, model.itemFactors),
        )
    ]


def _top_k_products(
    user_factors: DataFrame, product_factors: DataFrame, training: DataFrame, k: int
) -> DataFrame:
    """Rank and score each user's top `k` products, excluding their interactions in `training`."""
    register_modules_by_value(__name__)
    squared_norm = aggregate("features", lit(0.0), lambda acc, x: acc + x * x)
    ranked_by_norm = running_totals(
        product_factors.withColumn("square", squared_norm),
        [],
        [desc("square"), "number"],
        {"rank": lit(1)},
    )
    norm_rank = (col("rank_so_far") - 1).alias("place")
    products, metrics = materialize_with_metrics(
        ranked_by_norm.select("parent_asin", "number", "features", norm_rank),
        products=count("*"),
    )
    seen_products = (
        training.join(user_factors, "user_id", "semi")
        .join(products, "parent_asin")
        .groupBy("user_id")
        .agg(collect_list("place").alias("owned"))
    )
    empty_entries = array_repeat(lit(_EMPTY_ENTRY), k).alias("entries")
    top_k_df = user_factors.join(seen_products, "user_id").select(
        "user_id", "features", "owned", empty_entries
    )
    top_k_df = materialize(top_k_df)
    spark = training.sparkSession
    for shard_start in range(0, metrics["products"], _PRODUCTS_PER_SHARD):
        in_shard = col("place").between(
            shard_start, shard_start + _PRODUCTS_PER_SHARD - 1
        )
        shard = products.filter(in_shard).drop("parent_asin").toArrow().sort_by("place")
        product_vectors = _to_matrix(shard["features"].combine_chunks(), _RANK)
        shard_broadcast = spark.sparkContext.broadcast(
            (shard_start, shard["number"].to_numpy(), product_vectors)
        )
        repartitioned = top_k_df.repartition(shuffle_partitions(spark), "user_id")
        top_k_df = materialize(
            repartitioned.mapInArrow(
                partial(_update_top_k, shard_broadcast, k), top_k_df.schema
            )
        )
        shard_broadcast.destroy()

    entry = col("entry")
    recommendations = (
        top_k_df.select("user_id", posexplode("entries").alias("index", "entry"))
        .filter(entry != _EMPTY_ENTRY)
        .withColumn("number", pmod(entry, lit(2**_INDEX_BITS)).cast("int"))
    )
    return salted_join(
        recommendations, products.select("number", "parent_asin"), ["number"]
    ).select(
        "user_id",
        (col("index") + 1).alias("position"),
        "parent_asin",
        (-shiftright(entry, _INDEX_BITS) / 10**_SCORE_DECIMALS).alias("score"),
    )


def _update_top_k(
    shared: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge candidates from the broadcast product shard into each user's top-k `entries`."""
    shard_start, product_indices, product_vectors = shared.value
    # The margin allows for floating-point error in the norms and scores.
    product_norms = np.sqrt(
        np.einsum("ij,ij->i", product_vectors, product_vectors, dtype=float)
    ) * (1 + 1e-9)
    max_remaining_norm = np.maximum.accumulate(product_norms[::-1])[::-1]
    min_remaining_index = np.minimum.accumulate(product_indices[::-1])[::-1]
    for batch in batches:
        user_vectors = _to_matrix(batch["features"], _RANK).astype(float)
        user_norms = np.linalg.norm(user_vectors, axis=1)
        entries = _to_matrix(batch["entries"], k).copy()
        user_rows = np.repeat(
            np.arange(len(user_vectors)), batch["owned"].value_lengths().to_numpy()
        )
        seen_offsets = batch["owned"].flatten().to_numpy() - shard_start
        for start in range(0, len(product_indices), _PRODUCT_BLOCK_SIZE):
            bound = _pack_entries(
                user_norms * max_remaining_norm[start], min_remaining_index[start]
            )
            can_improve = bound < entries[:, -1]
            if not can_improve.any():
                break
            block = slice(start, min(start + _PRODUCT_BLOCK_SIZE, len(product_indices)))
            candidates = _pack_entries(
                user_vectors[can_improve] @ product_vectors[block].T,
                product_indices[block],
            )
            exclude_mask = (
                (start <= seen_offsets)
                & (seen_offsets < block.stop)
                & can_improve[user_rows]
            )
            candidates[
                can_improve.cumsum()[user_rows[exclude_mask]] - 1,
                seen_offsets[exclude_mask] - start,
            ] = _EMPTY_ENTRY
            entries[can_improve] = np.sort(
                np.hstack([entries[can_improve], candidates])
            )[:, :k]
        updated_entries = pa.FixedSizeListArray.from_arrays(entries.ravel(), k)
        columns = [*batch.columns[:-1], updated_entries.cast(batch["entries"].type)]
        yield pa.record_batch(columns, schema=batch.schema)


def _pack_entries(scores: np.ndarray, product_indices: np.ndarray) -> np.ndarray:
    return product_indices - (
        np.rint(scores * 10**_SCORE_DECIMALS).astype(np.int64) << _INDEX_BITS
    )


def _to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, width)
