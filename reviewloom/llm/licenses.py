"""Licence detection by hashing canonicalised text.

Two texts are the same licence if they differ only in case, whitespace, punctuation, list markers,
copyright lines and equivalent spellings. Each text is normalised to this canonical form, and its
digest is joined to the digests of known licences. Matching is exact: a changed word makes it a
different licence, and a mention within a sentence does not match.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    array_join,
    array_prepend,
    bool_or,
    broadcast,
    btrim,
    col,
    collect_set,
    concat,
    element_at,
    explode,
    flatten,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from reviewloom.llm.expressions import let, cumulative_sums
from reviewloom.llm.license_catalog import EQUIVALENT_SPELLINGS, known_licenses
from reviewloom.sources.scratch import materialize_with_metrics

MAX_BROADCAST_DIGESTS = 200_000

# Match scopes, ordered from widest to narrowest.
_SCOPES = ["text", "paragraphs", "lines", "line"]
_PARAGRAPH_BREAK = r"\n\n+"

_COPYRIGHT_LINE = r"(?:copyright *(?:\(c\)|[©\[<0-9])|©|\(c\) *[0-9]{4}).*"
_LIST_MARKER = r"(?:[0-9]{1,2}|[a-z]|[ivx]{2,4})[.)][ \t]"
_IGNORED_LINE_START = rf"(?m)^[ \t#*/;%!<>-]*+(?:{_COPYRIGHT_LINE}|\(?{_LIST_MARKER})"
_ALL_RIGHTS_RESERVED = "allrightsreserved"
_MAX_HEADING = 40

_PREFIX_BYTES = 16
_PREFIX_BUCKETS = 2**16


def scan_licenses(docs: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Return one row per `doc_id` and `license` that fully matches its text or a span of its lines.

    `scope` is the widest matching unit: the "text", whole "paragraphs", several "lines" or a
    "line". `digest` is the SHA-256 of that unit's canonical form.

    `licenses` has a `license` name for each `text`, and defaults to short open-source licences and
    common notices. A text listed under several names produces a row for each. Up to
    `MAX_BROADCAST_DIGESTS` digests are broadcast; above that, the corpus digests are shuffled.

    If the full text matches a licence, matches within it are not reported. Unmatched documents,
    including null and empty texts, produce no rows. Rows with the same id, including null, are
    grouped together. Other columns are ignored.
    """
    licenses = known_licenses(docs.sparkSession) if licenses is None else licenses
    canonical = _canonicalize_text(col("text"), _spellings_used_by(licenses))
    license_texts = licenses.select(
        "license",
        _flatten_text(canonical).alias("wording"),
        size(split(canonical, _PARAGRAPH_BREAK)).alias("paragraphs"),
    )
    catalog, metrics = materialize_with_metrics(
        license_texts.filter(col("wording") != "")
        .select(
            "license", _digest(), "paragraphs", octet_length("wording").alias("length")
        )
        .dropna()
        .distinct(),
        digests=F.count("*"),
        paragraphs=F.max("paragraphs"),
    )
    digests = catalog.select("license", "digest")
    if metrics["digests"] <= MAX_BROADCAST_DIGESTS:
        digests = broadcast(digests)

    texts = docs.select("doc_id", canonical.alias("text"))
    lengths = catalog.filter("paragraphs > 1").agg(collect_set("length")).first()[0]
    units = _hash_candidate_units(
        texts, metrics["paragraphs"] or 1, lengths, _candidate_line_spans(license_texts)
    )
    matches = units.join(digests, "digest")
    widest = matches.groupBy("doc_id", "license").agg(
        F.min(struct("rank", "digest")).alias("unit")
    )
    rank = col("unit.rank")
    return (
        widest.withColumn(
            "is_license", bool_or(rank == 0).over(Window.partitionBy("doc_id"))
        )
        .filter((rank == 0) | ~col("is_license"))
        .select("doc_id", "license", lit(_SCOPES)[rank].alias("scope"), "unit.digest")
    )


def _canonicalize_text(text: Column, spellings: dict[str, str]) -> Column:
    """Normalise text to lower-case letters and digits, preserving line breaks."""
    lines = regexp_replace(lower(text), _IGNORED_LINE_START, "")
    normalized = reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)), spellings.items(), lines
    )
    return regexp_replace(normalized, r"[^\p{L}\p{N}\n]+", "")


def _spellings_used_by(licenses: DataFrame) -> dict[str, str]:
    """Return the spelling pairs that occur in the licence texts.

    Each pair costs a pass over the corpus, and only these can affect a match.
    """
    text = lower("text")
    pairs = EQUIVALENT_SPELLINGS.items()
    used = licenses.agg(
        *(bool_or(text.contains(a) | text.contains(b)) for a, b in pairs)
    ).first()
    return dict(pair for pair, is_used in zip(pairs, used) if is_used)


def _hash_candidate_units(
    canonical_docs: DataFrame,
    max_paragraphs: int,
    lengths: list[int],
    line_spans: Column,
) -> DataFrame:
    """Return the `digest` and scope `rank` of each candidate unit."""
    parts = [
        array("text"),
        split("text", _PARAGRAPH_BREAK),
        line_spans,
        split("text", "\n"),
    ]
    by_scope = [transform(units, _flatten_text) for units in parts]
    allows_single_unit = col("rank").isin(_SCOPES.index("text"), _SCOPES.index("lines"))
    is_paragraph_scope = col("rank") == _SCOPES.index("paragraphs")
    spans = when(
        is_paragraph_scope, _candidate_spans(max_paragraphs, lengths)
    ).otherwise(array())
    return (
        canonical_docs.select(
            "doc_id", posexplode(array(*by_scope)).alias("rank", "units")
        )
        .filter(allows_single_unit | (size("units") > 1))
        .select("doc_id", "rank", explode(concat("units", spans)).alias("wording"))
        .select("doc_id", "rank", _digest())
    )


def _candidate_spans(max_units: int, lengths: list[int]) -> Column:
    """Return spans of up to `max_units` consecutive `units` whose byte length is in `lengths`."""

    def build_spans(start: Column) -> Column:
        def build_span(count: Column) -> Column:
            indices = sequence(start, start + count - 1)
            units = transform(indices, lambda i: element_at("units", i))
            length = aggregate(
                units, lit(0), lambda acc, unit: acc + octet_length(unit)
            )
            return when(length.isin(lengths), array_join(units, ""))

        max_count = least(lit(max_units), size("units") - start + 1)
        return array_compact(transform(sequence(lit(1), max_count), build_span))

    return flatten(transform(sequence(lit(1), size("units")), build_spans))


def _candidate_line_spans(license_texts: DataFrame) -> Column:
    """Return multi-line spans of `text` that have a known licence prefix and a known length.

    Spans are sliced from the flattened text at line boundaries, so no others are ever built. A span
    with "All rights reserved" near its start may have another prefix and be longer by that phrase.
    """
    encoded = license_texts.filter(col("wording") != "").select(
        col("wording").cast("binary")
    )
    # Both sets are small for any catalogue: the longest text bounds the number of distinct lengths.
    lengths = encoded.agg(collect_set(F.length("wording"))).first()[0]
    prefix_len = min([_PREFIX_BYTES, *lengths])
    buckets = encoded.agg(
        collect_set(_prefix_bucket(substring("wording", 1, prefix_len)))
    ).first()[0]
    lengths = sorted(
        {
            length + extra
            for length in lengths
            for extra in (0, len(_ALL_RIGHTS_RESERVED))
        }
    )

    def find_spans(layout: Column) -> Column:
        offsets = layout["breaks"]

        def slice_text(start: Column, length: Column | int) -> Column:
            return substring(layout["unbroken"], start + 1, length)

        def is_candidate_start(line: Column) -> Column:
            head = slice_text(
                offsets[line], 4 * _MAX_HEADING + len(_ALL_RIGHTS_RESERVED)
            ).cast("string")
            return _prefix_bucket(slice_text(offsets[line], prefix_len)).isin(
                buckets
            ) | head.contains(_ALL_RIGHTS_RESERVED)

        def build_spans(lines: Column) -> Column:
            def spans_of_length(length: Column) -> Column:
                shorter = F.filter(
                    lines, lambda line: offsets[line + 1] - offsets[line] < length
                )
                candidate_ends = transform(shorter, lambda line: offsets[line] + length)
                ends = array_intersect(offsets, candidate_ends)
                return transform(
                    ends, lambda end: slice_text(end - length, length).cast("string")
                )

            candidate_lengths = when(size(lines) > 0, lit(lengths)).otherwise(array())
            return flatten(
                transform(candidate_lengths.cast("array<int>"), spans_of_length)
            )

        return let(
            F.filter(sequence(lit(0), size(offsets) - 2), is_candidate_start),
            build_spans,
        )

    non_empty_lines = split(btrim("text", lit("\n")), "\n+")
    line_lengths = transform(non_empty_lines, lambda line: octet_length(line))
    layout = struct(
        replace("text", lit("\n")).cast("binary").alias("unbroken"),
        array_prepend(cumulative_sums(line_lengths), 0).alias("breaks"),
    )
    return let(layout, find_spans)


def _prefix_bucket(prefix: Column) -> Column:
    return pmod(xxhash64(prefix), _PREFIX_BUCKETS)


def _flatten_text(unit: Column) -> Column:
    """Remove line breaks, and drop "All rights reserved" near the start if more text follows.

    In that position the phrase belongs to a copyright line.
    """
    flattened = replace(unit, lit("\n"))
    return regexp_replace(
        flattened, rf"^(.{{0,{_MAX_HEADING}}}){_ALL_RIGHTS_RESERVED}(?=.)", "$1"
    )


def _digest() -> Column:
    return sha2("wording", 256).alias("digest")
