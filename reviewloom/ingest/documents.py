"""Per-line JSON parsing and key normalisation, run inside Spark tasks.

This is the only step that cannot use Spark's JSON functions. They accept trailing text, reject
duplicate keys, and cannot rename keys by position at arbitrary depth.
"""

import json
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import Any, NamedTuple

# Normalised keys contain lower-case letters and digits, with each run of other characters replaced
# by one underscore. Empty keys get the fallback name, and duplicates get a numbered suffix.
KEY_SEPARATORS = "[^a-z0-9]+"
FALLBACK_KEY = "field"
DUPLICATE_KEY_SUFFIX = "__dup_"

BLANK = "blank"
REJECTED = "rejected"
OBJECT = "object"
OTHER = "other"

# Spark SQL type names for parsed JSON values.
TYPE_NAMES = {
    bool: "boolean",
    int: "bigint",
    float: "double",
    str: "string",
    dict: "struct",
    list: "array",
}

_MAX_CACHED_LAYOUTS = 50_000
_layout_cache: dict[tuple[str, ...], tuple[str, ...]] = {}


class Line(NamedTuple):
    """A parsed line. OBJECT and OTHER lines set `value`; REJECTED lines set `raw` and `reason`."""

    kind: str
    length: int
    value: Any = None
    raw: bytes | None = None
    reason: str | None = None


def normalize_object_keys(raw_keys: tuple[str, ...]) -> tuple[str, ...]:
    """Return unique normalised names for an object's keys, preserving their order.

    Results are cached per key layout because most objects in a feed share a few layouts.
    """
    if (cached := _layout_cache.get(raw_keys)) is not None:
        return cached
    names, counts = [], Counter()
    for key in raw_keys:
        name = (
            "_".join(filter(None, re.split(KEY_SEPARATORS, key.lower())))
            or FALLBACK_KEY
        )
        names.append(
            f"{name}{DUPLICATE_KEY_SUFFIX}{counts[name]}" if counts[name] else name
        )
        counts[name] += 1
    if len(_layout_cache) >= _MAX_CACHED_LAYOUTS:
        _layout_cache.clear()
    return _layout_cache.setdefault(raw_keys, tuple(names))


def with_stored_keys(members: dict) -> dict:
    """Normalise one object's keys. As the decoder's `object_hook`, this applies at every depth."""
    raw_keys = tuple(members)
    names = normalize_object_keys(raw_keys)
    return members if names == raw_keys else dict(zip(names, members.values()))


def parse_line(raw: bytes | None, decoder: json.JSONDecoder) -> Line:
    """Parse and classify a line without raising, even on invalid UTF-8 or excessive nesting."""
    try:
        text = (raw or b"").decode().strip()
        if not text:
            return Line(BLANK, 0)
        value = decoder.decode(text)
    except (ValueError, RecursionError) as error:
        return Line(
            REJECTED, len(raw.decode(errors="replace").strip()), None, raw, str(error)
        )
    return Line(OBJECT if isinstance(value, dict) else OTHER, len(text), value)


def extract_records(value: Any) -> Sequence[dict] | None:
    """Return the records in a JSON object or array of objects, or None for any other value."""
    if isinstance(value, dict):
        return (value,)
    if isinstance(value, list) and all(isinstance(element, dict) for element in value):
        return value
    return None


def walk_json(value: Any, path: str, indexed: bool) -> Iterator[tuple[str, Any]]:
    """Yield `(path, value)` for every node, with paths like `a.b[0]` if `indexed`, else `a.b[]`."""
    stack = [(path, value)]
    while stack:
        path, value = node = stack.pop()
        yield node
        if isinstance(value, dict):
            stack.extend([(f"{path}.{key}", child) for key, child in value.items()])
        elif isinstance(value, list):
            stack.extend(
                [(f"{path}[{i if indexed else ''}]", e) for i, e in enumerate(value)]
            )


def field_values(record: dict) -> Iterator[tuple[str, Any]]:
    """Yield each path (e.g. `images[].thumb`) and value. Empty arrays yield one null element."""
    for path, value in walk_json(record, "", indexed=False):
        if path:
            yield path[1:], value
        if value == []:
            yield f"{path[1:]}[]", None
