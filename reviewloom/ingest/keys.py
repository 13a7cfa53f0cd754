"""Reports on key normalisation and key collisions in a feed."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    count,
    lit,
    lower,
    nullif,
    regexp_replace,
)

from reviewloom.ingest.documents import (
    FALLBACK_KEY,
    KEY_SEPARATORS,
    DUPLICATE_KEY_SUFFIX,
    Line,
    normalize_object_keys,
)
from reviewloom.ingest.parsing import count_in_lines, flat_map_lines
from reviewloom.operators.joins import salted_join
from reviewloom.sources.scratch import materialize


def normalize_key(raw_key: Column | str) -> Column:
    """Normalise a raw key to a column name, without adding a collision suffix."""
    underscored = regexp_replace(lower(raw_key), KEY_SEPARATORS, "_")
    return coalesce(nullif(btrim(underscored, lit("_")), lit("")), lit(FALLBACK_KEY))


def key_dictionary(lines: DataFrame) -> DataFrame:
    """Map raw keys to normalised names, counting occurrences per key and spellings per name."""
    key_counts = count_in_lines(
        lines, _extract_raw_keys, "raw_key string", raw_keys=True
    )
    keys = materialize(key_counts.withColumn("normal_key", normalize_key("raw_key")))
    spelling_counts = keys.groupBy("normal_key").agg(count("*").alias("spellings"))
    return salted_join(keys, spelling_counts, ["normal_key"]).select(
        "raw_key", "normal_key", "occurrences", "spellings"
    )


def find_colliding_keys(lines: DataFrame) -> DataFrame:
    """Find keys suffixed because an earlier key in the same object normalises to the same name."""
    schema = "object_path string, stored_key string, raw_key string, first_key string"
    return flat_map_lines(
        lines, _extract_key_collisions, schema, keep=["line_id"], raw_keys=True
    )


def _iter_object_keys(line: Line) -> Iterator[tuple[str, tuple[str, ...]]]:
    """Yield the normalised path and raw keys of each object in a line, at any depth."""
    stack = [("$", line.value)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            raw_keys = tuple(value)
            yield path, raw_keys
            segments, children = normalize_object_keys(raw_keys), value.values()
            template = "{}.{}"
        elif isinstance(value, list):
            segments, children, template = range(len(value)), value, "{}[{}]"
        else:
            continue
        stack.extend(
            (template.format(path, segment), child)
            for segment, child in zip(segments, children)
            if isinstance(child, (dict, list))
        )


def _extract_raw_keys(line: Line) -> list[tuple]:
    return [(key,) for _, raw_keys in _iter_object_keys(line) for key in raw_keys]


def _extract_key_collisions(line: Line) -> Iterator[tuple]:
    for path, raw_keys in _iter_object_keys(line):
        names = normalize_object_keys(raw_keys)
        for name, raw_key in zip(names, raw_keys):
            if DUPLICATE_KEY_SUFFIX in name:
                first_index = names.index(name.partition(DUPLICATE_KEY_SUFFIX)[0])
                yield path, name, raw_key, raw_keys[first_index]
