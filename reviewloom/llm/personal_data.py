"""Detect and mask personal data (PII) using only built-in Spark functions.

A regex finds candidate spans, a validator such as a checksum confirms them, and surrounding context
words raise or lower each span's score. Patterns use possessive quantifiers and match only at the
start of a run, so long runs of digits or letters take linear time and cannot overflow the stack.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    get,
    greatest,
    least,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from reviewloom.llm.expressions import let, prefix_scan, cumulative_sums

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2
MIN_SCORE = 0.5

# Context words suggesting that a nearby number or address is not personal data.
_NEGATIVE_CONTEXT_WORDS = (
    "example|sample|dummy|version|build|order|invoice|serial|tracking|isbn|sku"
)

# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|BH|DE|GB|GE|IE|ME|RS",
    23: "AE|GI|IL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|SM",
    28: "AL|AZ|CY|HU|LB|PL",
    29: "BR|EG|QA|UA",
    30: "JO|KW|MU",
    31: "MT",
}
_IBAN_FORMS = "|".join(
    f"(?:{codes})(?: ?[A-Z0-9]){{{length - 2}}}"
    for length, codes in _IBAN_COUNTRIES.items()
)
_MAILBOX = "[A-Za-z0-9._%+-]"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_HEXTETS = f"(?:{_HEXTET}(?::{_HEXTET})*)?"
# Spanish DNI/NIE check letters, indexed by the number modulo 23.
_CHECK_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


def passes_luhn(candidate: Column) -> Column:
    """Check that a number has 13 to 19 digits and a valid Luhn check digit."""

    def luhn_term(character: Column, index: Column) -> Column:
        digit = F.ascii(character) - ord("0")
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    digits = _extract_digits(candidate)
    terms = transform(split(reverse(digits), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return F.length(digits).between(13, 19) & (checksum % 10 == 0)


def passes_mod_97(candidate: Column) -> Column:
    """Check that an IBAN equals 1 modulo 97 after moving its first four characters to the end."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(replace(candidate, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def passes_mod_11_10(candidate: Column) -> Column:
    """Validate the trailing ISO 7064 MOD 11,10 check digit, as used in German tax IDs."""

    def update_checksum(acc: Column, digit: Column) -> Column:
        return (acc * 2 % 11 + digit.cast("int") - 1) % 10 + 1

    return (
        aggregate(split(_extract_digits(candidate), ""), lit(5), update_checksum) == 1
    )


def has_check_letter(candidate: Column) -> Column:
    """Validate the check letter of a Spanish DNI/NIE. A leading X, Y or Z maps to 0, 1 or 2."""
    number = translate(substring(candidate, 1, 8), "XYZ", "012").cast("int")
    return candidate.endswith(substring(lit(_CHECK_LETTERS), number % 23 + 1, 1))


def has_control_key(candidate: Column) -> Column:
    """Validate the two-digit mod-97 control key of a French social security number (NIR).

    The Corsican department codes 2A and 2B map to 19 and 18.
    """
    digits = _extract_digits(
        regexp_replace(regexp_replace(candidate, "2A", "19"), "2B", "18")
    )
    number, key = (
        substring(digits, *part).cast("bigint") for part in ((1, 13), (14, 2))
    )
    return key == 97 - number % 97


def is_ipv6_host(candidate: Column) -> Column:
    """Check for a well-formed IPv6 address with at least one digit and three groups.

    This rejects false positives such as the slice in `x[1::2]`.
    """
    well_formed = candidate.rlike(
        f"^(?:{_HEXTET}(?::{_HEXTET}){{7}}|{_HEXTETS}::{_HEXTETS})$"
    )
    return (
        well_formed
        & candidate.rlike("[0-9]")
        & (regexp_count(candidate, lit(_HEXTET)) >= 3)
    )


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    `score` is the base confidence, and `cues` is a regex of context words that boost it.
    """

    kind: str
    pattern: str
    validator: Callable[[Column], Column]
    score: float
    cues: str


EMAIL = Recognizer(
    "email",
    rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    lambda candidate: lit(True),
    0.85,
    "e-?mail|mail|contact|write|courriel|correo",
)
IP_ADDRESS = Recognizer(
    "ip",
    r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    lambda candidate: candidate.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    0.7,
    "ip|address|host|server|client|login",
)
CARD = Recognizer(
    "card",
    r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){12,}+",
    passes_luhn,
    0.75,
    "card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"
)
PHONE = Recognizer(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    lambda candidate: F.length(_extract_digits(candidate)).between(9, 15),
    0.7,
    _PHONE_CONTEXT_WORDS,
)
IBAN = Recognizer(
    "iban",
    rf"(?=[A-Z]{{2}}[0-9]{{2}})\b(?:{_IBAN_FORMS})\b",
    passes_mod_97,
    0.9,
    "iban|account|bank|transfer|konto|compte|cuenta",
)
SOCIAL_SECURITY = Recognizer(
    "ssn",
    r"[0-9](?<![\w-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
    lambda candidate: ~candidate.rlike("^(?:000|666|9)|-00-|0000$"),
    0.3,
    "ssn|social security|taxpayer",
)
LOCAL_PHONE = Recognizer(
    "local_phone",
    r"(?=[(2-9])(?<![\w+(.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
    lambda candidate: _extract_digits(candidate).rlike("^[2-9]..[2-9]"),
    0.3,
    _PHONE_CONTEXT_WORDS,
)
IPV6_ADDRESS = Recognizer(
    "ipv6",
    r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{0,4}+(?![\w:])",
    is_ipv6_host,
    IP_ADDRESS.score,
    IP_ADDRESS.cues,
)
GERMAN_TAX_ID = Recognizer(
    "de_tax_id",
    r"[1-9](?<![\w-][0-9])[0-9](?: ?[0-9]{3}){3}\b",
    passes_mod_11_10,
    0.3,
    "steuer-?id|steueridentifikationsnummer|identifikationsnummer|idnr|tax id",
)
FRENCH_SOCIAL_SECURITY = Recognizer(
    "fr_nir",
    r"[12](?<![\w-][0-9])(?: ?[0-9]{2}){2} ?(?:[0-9]{2}|2[AB])(?: ?[0-9]{3}){2} ?[0-9]{2}\b",
    has_control_key,
    0.4,
    "nir|insee|sécurité sociale|sécu|carte vitale|social security",
)
SPANISH_IDENTITY = Recognizer(
    "es_dni",
    r"[0-9XYZ](?<![\w-].)[0-9]{7}-?[A-Z]\b",
    has_check_letter,
    0.4,
    "dni|nie|nif|identidad|documento",
)

# These score at least `MIN_SCORE` in any context.
BASE_RECOGNIZERS = (EMAIL, IP_ADDRESS, CARD, PHONE)
NATIONAL_NUMBERS = (
    SOCIAL_SECURITY,
    GERMAN_TAX_ID,
    FRENCH_SOCIAL_SECURITY,
    SPANISH_IDENTITY,
)
RECOGNIZERS = (*BASE_RECOGNIZERS, IBAN, *NATIONAL_NUMBERS, LOCAL_PHONE, IPV6_ADDRESS)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a `spans` column with the `kind`, `start`, `end` and `score` of each detection.

    Offsets are 0-based code point positions, and `end` is exclusive. Spans are ordered by
    recognizer, then by start. Spans of one kind are the leftmost non-overlapping matches; a match
    that fails validation is dropped without retrying a shorter one. Every span contains a digit or
    an "@".

    Null or empty text has no spans. Rows are processed independently, so null ids and duplicates
    pass through. An existing `spans` column is overwritten.
    """
    text = when(col("text").rlike("[0-9@]"), col("text"))
    all_spans = let(
        text,
        lambda text: concat(
            *(_find_spans(text, recognizer) for recognizer in recognizers)
        ),
    )
    accepted_spans = F.filter(all_spans, lambda span: span["score"] >= min_score)
    return docs.withColumn("spans", coalesce(accepted_spans, array()))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a `[kind]` placeholder. Overlapping spans share one placeholder."""
    sorted_spans = array_sort(
        transform(
            spans, lambda s: struct(*(s[f].alias(f) for f in ("start", "end", "kind")))
        )
    )

    def build_masked_text(inputs: Column) -> Column:
        characters = inputs["characters"]
        spans = inputs["spans"]

        def unmasked_text_before(index: Column, stop: Column) -> Column:
            start = coalesce(get(inputs["reached"], index - 1), lit(0))
            unmasked_chars = F.slice(characters, start + 1, stop - start)
            return when(stop >= start, array_join(unmasked_chars, ""))

        def render_span(span: Column, index: Column) -> Column:
            placeholder = format_string("[%s]", span["kind"])
            return concat(unmasked_text_before(index, span["start"]), placeholder)

        suffix = unmasked_text_before(size(spans), size(characters))
        return concat_ws("", transform(spans, render_span), suffix)

    inputs = struct(
        split(text, "").alias("characters"),
        sorted_spans.alias("spans"),
        prefix_scan(transform(sorted_spans, lambda span: span["end"]), greatest).alias(
            "reached"
        ),
    )
    return when(size(spans) > 0, let(inputs, build_masked_text)).otherwise(text)


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Find the spans that match one recognizer.

    Spark returns matches without offsets, so offsets are derived from the gaps between matches.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            span = struct(
                lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                _score_match(recognizer, gaps[index], gaps[index + 1]).alias("score"),
            )
            return when(recognizer.validator(matches[index]), span)

        offset_deltas = transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return transform(cumulative_sums(offset_deltas), build_span)

    def matches_to_spans(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, recognizer.pattern))
        return let(gaps, lambda gaps: locate_matches(matches, gaps))

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), matches_to_spans)


def _score_match(
    recognizer: Recognizer, text_before: Column, text_after: Column
) -> Column:
    window_size = lit(CONTEXT_CHARS)
    context = lower(
        concat_ws(" ", right(text_before, window_size), left(text_after, window_size))
    )

    def context_contains(words: str) -> Column:
        return context.rlike(rf"(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast("int")

    score = recognizer.score + CONTEXT_BONUS * context_contains(recognizer.cues)
    return F.round(
        least(
            score
            - NEGATIVE_CONTEXT_PENALTY * context_contains(_NEGATIVE_CONTEXT_WORDS),
            lit(1.0),
        ),
        2,
    )


def _extract_digits(candidate: Column) -> Column:
    return regexp_replace(candidate, "[^0-9]", "")
