"""Filter crawled URLs against a time-versioned blocklist, using only built-in Spark functions.

Each entry has a `rule`, an `action` and a `listed_at` timestamp. A rule is either a host, which
also matches its subdomains, or a host and a path, which matches everything under that path. `block`
and `allow` actions apply until the rule's next entry; `remove` takes the rule off the list.
Captures are matched with a point-in-time join on their fetch time, so a domain that was compromised
or cleaned up is classified correctly both before and after the change.

Both the window over entries and the join are keyed by rule and period, so a rule with a long
history is neither sorted in a single task nor compared in full with each of its captures.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    flatten,
    floor,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    lower,
    max_by,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    unix_seconds,
    url_decode,
    when,
    zip_with,
)

from reviewloom.llm.expressions import let, prefix_scan, cumulative_sums
from reviewloom.sources.scratch import materialize, materialize_with_metrics

# In increasing precedence, to break ties between a rule's entries with the same timestamp.
ACTIONS = ["remove", "allow", "block"]
PERIOD_DAYS = 90

_HOST_PREFIX_PATTERN = r"^\s*+(?:(?:[a-z][a-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?"
_HOST_AND_PATH_PATTERN = (
    rf"{_HOST_PREFIX_PATTERN}(\[[^\]/]*\]|[^/?#:\s]*+)[^/?#]*+([^?#]*+)"
)


def build_validity_intervals(
    entries: DataFrame, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Return each normalized `rule` with the `action` in effect from `valid_from` to `valid_to`.

    `valid_to` is exclusive, and null for a rule's latest entry. Entries are deduplicated, and those
    without a host, a timestamp or a known action are ignored.
    """
    versions = (
        entries.select(
            _format_rule(_host_labels("rule"), _path_segments("rule")).alias("rule"),
            array_position(lit(ACTIONS), lower("action")).cast("int").alias("strength"),
            col("listed_at").cast("timestamp").alias("valid_from"),
        )
        .filter(
            col("rule").rlike("^[^/]") & (col("strength") > 0) & isnotnull("valid_from")
        )
        .groupBy("rule", "valid_from")
        .agg(element_at(lit(ACTIONS), F.max("strength")).alias("action"))
    )
    versions = materialize(
        versions.withColumn("period", _period_index("valid_from", period_days))
    )
    next_period_start = lead("opening").over(
        Window.partitionBy("rule").orderBy("period")
    )
    period_starts = (
        versions.groupBy("rule", "period")
        .agg(F.min("valid_from").alias("opening"))
        .select("rule", "period", next_period_start.alias("next_opening"))
    )
    period_window = Window.partitionBy("rule", "period").orderBy("valid_from")
    valid_to = coalesce(lead("valid_from").over(period_window), "next_opening")
    return (
        versions.join(period_starts, ["rule", "period"])
        .select("rule", "action", "valid_from", valid_to.alias("valid_to"))
        .filter(col("action") != "remove")
    )


def flag_blocked_captures(
    captures: DataFrame, entries: DataFrame, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Flag whether each capture's `url` was `blocked` at `fetched_at`, and add the matching entry.

    Among the rules in effect at that time, the longest host takes precedence, then the longest
    path; its `rule`, `action`, `valid_from` and `valid_to` are added. Case, scheme, user, port,
    query and fragment are ignored. Paths are normalized as a server would: percent escapes are
    decoded, and `.` and `..` are resolved. A capture with no matching rule, host or timestamp is
    not blocked, and its entry columns are null. Duplicate captures are kept, and existing columns
    with these names are replaced.
    """
    intervals, maxima = materialize_with_metrics(
        build_validity_intervals(entries, period_days),
        labels=F.max(size(_host_labels("rule"))),
        segments=F.max(regexp_count("rule", lit("/"))),
        period=F.max(_period_index(coalesce("valid_to", "valid_from"), period_days)),
    )
    # The list doesn't change after its last period, so later periods are clamped to it.
    last_period = lit(maxima["period"] or 0).cast("bigint")
    periods = sequence(
        _period_index("valid_from", period_days),
        least(_period_index("valid_to", period_days), last_period),
    )
    rules = _candidate_rules(maxima["labels"] or 1, maxima["segments"] or 0)
    fetched_at = col("fetched_at")
    lookups = (
        captures.select("url", fetched_at.cast("timestamp"))
        .dropna()
        .withColumns({"labels": _host_labels("url"), "segments": _path_segments("url")})
        .select("url", "fetched_at", inline(rules))
        .withColumn(
            "period", least(_period_index(fetched_at, period_days), last_period)
        )
    )
    is_expired = coalesce(col("valid_to") <= fetched_at, lit(False))
    best_matches = materialize(
        lookups.join(
            intervals.withColumn("period", explode(periods)), ["rule", "period"]
        )
        .filter((col("valid_from") <= fetched_at) & ~is_expired)
        .groupBy("url", "fetched_at")
        .agg(max_by(struct(*intervals.columns), "depth").alias("entry"))
    )

    flagged_row = col("row").withField(
        "blocked", col("entry.action").eqNullSafe("block")
    )
    for name in intervals.columns:
        flagged_row = flagged_row.withField(name, col("entry")[name])
    keyed_captures = captures.select(
        "url", fetched_at.cast("timestamp"), struct("*").alias("row")
    )
    joined = keyed_captures.join(best_matches, ["url", "fetched_at"], "left")
    return joined.select(flagged_row.alias("row")).select("row.*")


def _candidate_rules(max_labels: int, max_segments: int) -> Column:
    """List every `rule` that could match a URL, with its `depth`, up to the given depth limits."""
    labels = col("labels")
    segments = col("segments")

    def build_rule(host_depth: Column, path_depth: Column) -> Column:
        rule = _format_rule(
            F.slice(labels, -host_depth, host_depth), F.slice(segments, 1, path_depth)
        )
        return struct(rule.alias("rule"), array(host_depth, path_depth).alias("depth"))

    host_depths = sequence(lit(1), least(size(labels), lit(max_labels)))
    path_depths = sequence(lit(0), least(size(segments), lit(max_segments)))
    rules_by_host = transform(
        host_depths, lambda h: transform(path_depths, lambda p: build_rule(h, p))
    )
    return when(size(labels) > 0, flatten(rules_by_host))


def _host_labels(url_col: str) -> Column:
    return array_remove(
        split(regexp_extract(lower(url_col), _HOST_AND_PATH_PATTERN, 1), r"\."), ""
    )


def _path_segments(url_col: str) -> Column:
    path = trim(regexp_extract(lower(url_col), _HOST_AND_PATH_PATTERN, 2))
    segments = array_remove(array_remove(split(_percent_decode(path), "/"), ""), ".")
    return let(
        segments,
        lambda s: when(array_contains(s, ".."), _resolve_dot_segments(s)).otherwise(s),
    )


def _percent_decode(path: Column) -> Column:
    """Percent-decode and lowercase a path, keeping `+` and any `%` outside a valid escape literal."""
    escaped = regexp_replace(path, "%(?![0-9a-f]{2})", "%25")
    return lower(url_decode(replace(escaped, lit("+"), lit("%2b"))))


def _resolve_dot_segments(segments: Column) -> Column:
    """Resolve `..` by keeping a segment only if the path depth never later drops below its own."""

    def mask_removed_segments(depths: Column) -> Column:
        suffix_min = reverse(prefix_scan(reverse(depths), least))
        keep_mask = zip_with(
            depths, suffix_min, lambda depth, min_depth: depth == min_depth
        )
        return zip_with(
            segments,
            keep_mask,
            lambda segment, keep: when(keep, segment).otherwise(".."),
        )

    depth_deltas = transform(
        segments, lambda segment: when(segment == "..", -1).otherwise(1)
    )
    return array_remove(let(cumulative_sums(depth_deltas), mask_removed_segments), "..")


def _format_rule(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _period_index(timestamp: Column | str, period_days: int) -> Column:
    return floor(unix_seconds(timestamp) / (period_days * 86_400))
