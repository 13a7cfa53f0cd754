"""Naive Python reference implementations of the raw feed jobs, used to verify Spark's results."""

import json
import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from decimal import Decimal

import pyarrow.parquet as pq

from reviewloom.functions.cleaning import WHITESPACE

FEED_TABLES = {"reviews": "review_feed", "meta_data": "meta_feed"}
BLANK, INVALID = object(), object()

_DETAILS = [
    "brand",
    "color",
    "color__dup_1",
    "material",
    "size",
    "department",
    "item_weight",
]
_DETAILS += ["item_model_number", "date_first_available"]
# One record per feed, containing exactly the fields declared in its schema.
COMPLETE_RECORDS = {
    "reviews": {
        **dict.fromkeys(["parent_asin", "text", "title", "asin", "user_id"], ""),
        **dict(rating=0.5, helpful_vote=0, timestamp_ms=0, verified_purchase=True),
        "images": [{"attachment_type": "", "image_url": ""}],
    },
    "meta_data": {
        **dict.fromkeys(["parent_asin", "title", "store", "main_category"], ""),
        **dict.fromkeys(
            ["categories", "features", "description", "bought_together"], [""]
        ),
        **dict(price=0.5, average_rating=0.5, rating_number=0),
        "images": [{"variant": "", "thumb": "", "hi_res": ""}],
        "details": dict.fromkeys(_DETAILS, ""),
    },
}


def feed_lines(data_dir: str, feed: str) -> Iterator[tuple[dict, object]]:
    """Yield each feed row with its parsed JSON value, or the `BLANK` or `INVALID` sentinel."""
    for row in pq.read_table(f"{data_dir}/{FEED_TABLES[feed]}.parquet").to_pylist():
        text = row["raw_line"].strip()
        yield row, _parse_json(text) if text else BLANK


def valid_lines(data_dir: str, feed: str) -> Iterator[tuple[dict, object]]:
    """Yield the row and parsed value of each valid JSON line, without normalising keys."""
    return (
        (r, v)
        for r, v in feed_lines(data_dir, feed)
        if v is not BLANK and v is not INVALID
    )


def plain_name(key: str) -> str:
    """Normalise a key to snake_case without adding a duplicate suffix."""
    allowed_chars = string.ascii_lowercase + string.digits
    return (
        "_".join("".join(c if c in allowed_chars else " " for c in key.lower()).split())
        or "field"
    )


def normalize_keys(keys: list[str]) -> list[str]:
    """Normalise an object's keys, adding a `__dup_N` suffix to resolve collisions."""
    names = [plain_name(key) for key in keys]
    duplicate_counts = [names[:index].count(name) for index, name in enumerate(names)]
    return [name + f"__dup_{n}" * bool(n) for name, n in zip(names, duplicate_counts)]


def renamed(value):
    """Recursively normalise all object keys in a JSON value."""
    match value:
        case dict():
            return dict(zip(normalize_keys(list(value)), map(renamed, value.values())))
        case list():
            return list(map(renamed, value))
    return value


def iter_objects(value, path: str = "$") -> Iterator[tuple[str, dict]]:
    """Yield (normalised path, object) for every object in a raw JSON value."""
    if isinstance(value, dict):
        yield path, value
        for name, child in zip(normalize_keys(list(value)), value.values()):
            yield from iter_objects(child, f"{path}.{name}")
    elif isinstance(value, list):
        for index, element in enumerate(value):
            yield from iter_objects(element, f"{path}[{index}]")


def iter_feed_records(
    data_dir: str, feed: str, others: tuple = ()
) -> Iterator[tuple[dict, int, dict]]:
    """Yield (row, record number, normalised record), using `others` for non-record JSON values."""
    for row, value in valid_lines(data_dir, feed):
        elements = value if isinstance(value, list) else [value]
        records = (
            elements
            if all(isinstance(element, dict) for element in elements)
            else others
        )
        for record_number, record in enumerate(records, start=1):
            yield row, record_number, renamed(record)


def field_type_counts(values: list, path: str) -> list[tuple]:
    """Return (path, inferred type, non-null count) rows for a path and its nested fields."""
    non_null = [value for value in values if value is not None]
    types = {type(value) for value in non_null}
    if types == {dict}:
        values_by_path = defaultdict(list)
        for value in non_null:
            for key, child in value.items():
                values_by_path[f"{path}.{key}".lstrip(".")].append(child)
        nested_rows = [
            row
            for name, children in values_by_path.items()
            for row in field_type_counts(children, name)
        ]
        return nested_rows and [(path, "struct", len(non_null)), *nested_rows]
    if types == {list}:
        nested_rows = field_type_counts(
            [element for value in non_null for element in value], f"{path}[]"
        )
        return nested_rows and [(path, "array", len(non_null)), *nested_rows]
    scalar_types = {
        (bool,): "boolean",
        (int,): "bigint",
        (float,): "double",
        (float, int): "double",
    }
    return [
        (path, scalar_types.get(tuple(sorted(types, key=str)), "string"), len(non_null))
    ]


def type_counts_by_path(records: Iterator[dict]) -> dict[str, Counter]:
    """Count non-null values by path and type, including within fields of mixed type."""
    type_names = {
        bool: "boolean",
        int: "bigint",
        float: "double",
        str: "string",
        dict: "struct",
    }
    counts = defaultdict(Counter)

    def visit(value, path):
        counts[path].update(
            [] if value is None else [type_names.get(type(value), "array")]
        )
        for key, child in value.items() if isinstance(value, dict) else ():
            visit(child, f"{path}.{key}".lstrip("."))
        for element in value or [None] if isinstance(value, list) else ():
            visit(element, f"{path}[]")

    for record in records:
        visit(record, "")
    counts.pop("", None)
    return counts


def iter_scalars(value, path: str = "") -> Iterator[tuple[str, object]]:
    """Yield (path, scalar) for every non-null scalar in a JSON value."""
    if isinstance(value, dict):
        for key, child in value.items():
            yield from iter_scalars(child, f"{path}.{key}".lstrip("."))
    elif isinstance(value, list):
        for index, element in enumerate(value):
            yield from iter_scalars(element, f"{path}[{index}]")
    elif value is not None:
        yield path, value


def typed_reviews(data_dir: str) -> list[dict]:
    """Return review records cast to their column types, each with its source `file_name`."""
    converters = {
        "parent_asin": as_text,
        "rating": as_double,
        "helpful_vote": as_bigint,
    }
    converters |= dict.fromkeys(["text", "title", "asin", "user_id"], as_text)
    converters |= {"timestamp_ms": as_bigint, "verified_purchase": as_flag}
    return [
        {name: convert(record.get(name)) for name, convert in converters.items()}
        | {
            "image_count": _list_length(record.get("images")),
            "file_name": row["file_name"],
        }
        for row, _, record in iter_feed_records(data_dir, "reviews", others=({},))
    ]


def typed_products(data_dir: str) -> list[dict]:
    """Return product records cast to their column types."""
    converters = dict.fromkeys(["parent_asin", "title", "store"], as_text)
    converters |= {
        "price": as_double,
        "average_rating": as_double,
        "rating_number": as_bigint,
    }
    converters |= {"main_category": as_text, "categories": _as_text_list}
    rows = []
    for _, _, record in iter_feed_records(data_dir, "meta_data", others=({},)):
        details = record["details"] if isinstance(record.get("details"), dict) else {}
        row = {name: convert(record.get(name)) for name, convert in converters.items()}
        row |= {name: as_text(details.get(name)) for name in ("color", "color__dup_1")}
        rows.append(row | {"image_count": _list_length(record.get("images"))})
    return rows


def as_text(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def as_double(value) -> float | None:
    number = _number(value)
    return float(number) if number is not None and math.isfinite(number) else None


def as_bigint(value) -> int | None:
    number = _number(value)
    is_bigint = (
        number is not None and -(2**63) <= number < 2**63 and number == int(number)
    )
    return int(number) if is_bigint else None


def as_flag(value) -> bool | None:
    return {"true": True, "false": False}.get(as_text(value))


def trim_to_none(value) -> str | None:
    return value.strip(WHITESPACE) or None if isinstance(value, str) else None


def _number(value) -> Decimal | None:
    text = as_text(value) or ""
    is_number = (
        text == text.strip()
        and text[-1:].isdigit()
        and _parse_json(text) is not INVALID
    )
    return Decimal(text) if is_number else None


def _as_text_list(value) -> list | None:
    return [as_text(element) for element in value] if isinstance(value, list) else None


def _list_length(value) -> int | None:
    return len(value) if isinstance(value, list) else None


def _parse_json(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return INVALID
