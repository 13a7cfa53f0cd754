"""Exact set-overlap join: find items that share several set elements, called units.

A self-join on the unit would be quadratic in the size of the most frequent one. Two optimizations
avoid that without missing any pairs:

- If `minimum` units must be shared, each item's `minimum - 1` most frequent units form its suffix.
  The rarest unit shared by a qualifying pair cannot be in the suffix, so the remaining prefix is
  enough to generate candidates (prefix filtering; Chaudhuri, Ganti and Kaushik, ICDE 2006). Suffix
  units are only looked up for candidate pairs.
- A hot bucket (`crowd`), meaning a unit with very many items, generates no candidate pairs. Items
  in exactly the same hot buckets, such as the accounts of a bot farm, count as duplicates. They are
  collapsed to one representative (`leader`) when compared by hot buckets alone (see `crowds`).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    size,
    sort_array,
    stack,
    struct,
    xxhash64,
)

from reviewloom.functions.measures import total, sum_columns
from reviewloom.operators.crowds import compare_by_hot_buckets
from reviewloom.operators.joins import salted_join
from reviewloom.operators.ranking import top_k
from reviewloom.sources.scratch import materialize, materialize_with_metrics

# A unit is hot if more than this many items match on it. Affects performance only, not results.
_CROWD = 200


@dataclass(frozen=True)
class Overlaps:
    """Matching items (partners), stored without enumerating the pairs within hot buckets.

    - `pairs`: partners `first` and `second` that share a non-hot unit, their total `overlap`, and
      whether they would match on hot buckets alone (`by_crowds`).
    - `members`: each `item` in enough hot buckets, its `leader` (the minimum ID in its duplicate
      group), and the size of that group (`copies`).
    - `leaders`: each representative `item` with its `copies` and `crowds`. `entries` is the total
      length of the `crowds` arrays. The overlap of two leaders applies to any two of their members
      that are not in `pairs`.
    """

    pairs: DataFrame
    members: DataFrame
    leaders: DataFrame
    entries: int
    minimum: int

    def closest(self, k: int) -> DataFrame:
        """Return each `item`'s top `k` `partner`s by `overlap`, breaking ties by smallest key."""
        order = [desc("overlap"), "partner"]
        # Duplicates share one list. Keep k + 1 entries, since self-matches are removed later.
        links = self._compare(k + 1).select(
            col("item").alias("leader"), inline("nearest")
        )
        nearest = top_k(links, ["leader"], [desc("overlap"), "other"], k + 1)
        top_members = top_k(self.members, ["leader"], ["item"], k + 1).select(
            "leader", "item"
        )
        expanded = salted_join(
            nearest.drop("position"), top_members.toDF("other", "partner"), ["other"]
        )
        top_partners = top_k(expanded, ["leader"], order, k + 1).select(
            "leader", "partner", "overlap"
        )
        hot_bucket_matches = salted_join(self.members, top_partners, ["leader"]).filter(
            "item != partner"
        )
        candidates = (
            self.pairs.select(explode_both_directions("item", "partner"), "overlap")
            .union(hot_bucket_matches.select("item", "partner", "overlap"))
            .groupBy("item", "partner")
            .agg(F.max("overlap").alias("overlap"))
        )
        return top_k(candidates, ["item"], order, k)

    def partner_counts(self) -> DataFrame:
        """Return the number of `partners` for each `item` that has at least one."""
        by_leader = self._reach.groupBy(col("item").alias("leader"))
        leader_counts = by_leader.agg((F.sum("copies") - 1).alias("partners"))
        extra_counts = self.pairs.filter(~col("by_crowds")).select(
            explode(array("first", "second")), lit(1)
        )
        return (
            salted_join(self.members, leader_counts, ["leader"])
            .select("item", "partners")
            .union(extra_counts)
            .groupBy("item")
            .agg(*sum_columns("partners"))
            .filter(col("partners") > 0)
        )

    def edges(self) -> DataFrame:
        """Return sparse edges (`src`, `dst`) with the same components as the full partner graph."""
        to_leaders = self.members.select("item", "leader")
        between_leaders = self._reach.select("item", explode("links"))
        edges = (
            self.pairs.select("first", "second")
            .union(to_leaders)
            .union(between_leaders)
        )
        return edges.toDF("src", "dst").filter("src != dst")

    @cached_property
    def _reach(self) -> DataFrame:
        return self._compare(0)

    def _compare(self, nearest: int) -> DataFrame:
        summaries = compare_by_hot_buckets(
            self.leaders, self.entries, self.minimum, nearest
        )
        return materialize(summaries) if self.entries else summaries.limit(0)


def find_overlaps(
    rows: DataFrame, item: str, unit: str, minimum: int, matching: Sequence[str] = ()
) -> Overlaps:
    """Find partners: items that share at least `minimum` units.

    Two items share a unit if both have a row for it with equal `matching` columns. Those columns
    must have bounded cardinality, such as days or ratings. No column may contain nulls.
    """
    group = ["unit", *matching]
    renamed = rows.select(col(item).alias("item"), col(unit).alias("unit"), *matching)
    entries = materialize(_shared_entries(renamed.distinct(), group))
    is_hot = col("crowding.crowd") > _CROWD
    pairs = _find_partner_pairs(
        entries.withColumn("passive", is_hot), group, minimum
    ).select(
        "first",
        "second",
        "overlap",
        (col("passive_overlap") >= minimum).alias("by_crowds"),
    )
    return Overlaps(
        pairs, *_collapse_duplicates(entries.filter(is_hot), group, minimum), minimum
    )


def explode_both_directions(item_col: str, partner_col: str) -> Column:
    """Emit each (`first`, `second`) pair in both directions, using the given column names."""
    return stack(lit(2), "first", "second", "second", "first").alias(
        item_col, partner_col
    )


def _shared_entries(entries: DataFrame, group: Sequence[str]) -> DataFrame:
    """Keep entries shared by multiple items, adding `crowding` to order all units by frequency."""
    max_bucket_size = F.max("count").over(Window.partitionBy("unit")).alias("crowd")
    shared_buckets = (
        entries.groupBy(*group)
        .count()
        .filter(col("count") > 1)
        .select(*group, struct(max_bucket_size, "unit").alias("crowding"))
    )
    return salted_join(entries, shared_buckets, group)


def _collapse_duplicates(
    entries: DataFrame, group: Sequence[str], minimum: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return `members`, `leaders` and `entries` for `Overlaps`, deduplicating by a 128-bit hash."""
    bucket = struct(xxhash64("unit").alias("unit"), xxhash64(*group).alias("crowd"))
    signature = array(*(xxhash64(lit(seed), "crowds") for seed in (1, 2)))
    items = materialize(
        entries.groupBy("item")
        .agg(sort_array(collect_list(bucket)).alias("crowds"))
        .filter(size(array_distinct("crowds.unit")) >= minimum)
        .withColumn("signature", signature)
    )
    leaders, metrics = materialize_with_metrics(
        items.groupBy("signature").agg(
            F.min("item").alias("leader"),
            count("*").alias("copies"),
            any_value("crowds").alias("crowds"),
        ),
        entries=total(size("crowds")),
    )
    return (
        items.join(leaders, "signature").select("item", "leader", "copies"),
        leaders.select(col("leader").alias("item"), "copies", "crowds"),
        metrics["entries"],
    )


def _find_partner_pairs(
    entries: DataFrame, group: Sequence[str], minimum: int
) -> DataFrame:
    """Return partners sharing a non-`passive` unit, with their `overlap` and `passive_overlap`."""
    in_suffix = (col("crowding") > col("cut")) | col("passive")
    flagged = materialize(
        entries.join(materialize(_prefix_cutoffs(entries, minimum)), "item").select(
            "item", "size", *group, "passive", in_suffix.alias("aside")
        )
    )
    candidates = materialize(
        _count_units(_candidate_pairs(flagged.filter(~col("aside")), group))
    )
    return materialize(
        candidates.union(
            _count_units(_shared_suffix_entries(candidates, flagged, group))
        )
        .groupBy("first", "second")
        .agg(*sum_columns("overlap", "passive_overlap"))
        .filter(col("overlap") >= minimum)
    )


def _prefix_cutoffs(entries: DataFrame, minimum: int) -> DataFrame:
    """Return each item with enough units, its `size` and its prefix's highest `crowding`, `cut`."""
    units = entries.select("item", col("crowding").alias("cut")).distinct()
    cutoffs = top_k(units, ["item"], [desc("cut")], minimum).filter(
        col("position") == minimum
    )
    return cutoffs.join(entries.groupBy("item").agg(count("*").alias("size")), "item")


def _candidate_pairs(entries: DataFrame, group: Sequence[str]) -> DataFrame:
    """Generate candidate pairs, smaller item first. Each entry yields fewer than `_CROWD` pairs."""
    items = entries.select(*group, struct("size", "item").alias("first"))
    return (
        items.join(items.toDF(*group, "second").hint("shuffle_merge"), list(group))
        .filter(col("first") < col("second"))
        .select("first.item", "second.item", "unit", lit(False))
        .toDF("first", "second", "unit", "passive")
    )


def _shared_suffix_entries(
    pairs: DataFrame, entries: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Return each pair's shared entries whose unit is in either item's suffix.

    The smaller item's entries are looked up in the larger's, so a hot item is never fully expanded.
    A shared `passive` unit is in both suffixes, so it can be skipped for the larger item.
    """

    def join_suffix_units(side: str, side_entries: DataFrame) -> DataFrame:
        units = side_entries.filter("aside").select(
            col("item").alias(side), "unit", "passive"
        )
        return pairs.select("first", "second").join(units.distinct(), side)

    item_entries = entries.select("item", *group)
    return (
        join_suffix_units("first", entries)
        .unionByName(join_suffix_units("second", entries.filter(~col("passive"))))
        .join(item_entries.withColumnRenamed("item", "first"), ["first", "unit"])
        .join(
            item_entries.withColumnRenamed("item", "second"),
            ["second", *group],
            "left_semi",
        )
    )


def _count_units(shared_entries: DataFrame) -> DataFrame:
    units = shared_entries.select("first", "second", "unit", "passive").distinct()
    return units.groupBy("first", "second").agg(
        count("*").alias("overlap"), count_if("passive").alias("passive_overlap")
    )
