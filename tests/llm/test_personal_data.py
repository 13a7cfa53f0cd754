"""Tests for PII span detection and masking. All addresses and numbers are fictitious."""

import re
from hashlib import sha256
from random import Random

from pyspark.sql.functions import col

from reviewloom.llm import queries
from reviewloom.llm.corpus import read_documents
from reviewloom.llm.personal_data import (
    BASE_RECOGNIZERS,
    find_personal_data,
    mask_spans,
)
from tests.compare import assert_rows_equal, records, to_tuples
from tests.llm.corpus import (
    documents,
    make_documents,
    uses_python_workers,
    with_clashing_columns,
)


def digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(match)))
    )
    return 13 <= len(digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(digits(match)) <= 15),
}


def brute_force_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_spans(spark, texts, **options):
    rows = records(
        find_personal_data(make_documents(spark, texts), **options).orderBy("doc_id")
    )
    return [[tuple(span.values()) for span in row["spans"]] for row in rows]


def test_base_recognizers_match_reference_rules(spark):
    fragments = [*"0123456789..  --+@@()_%aé😀\n", "255", "256", "0001", "10.0.0."]
    fragments += ["a@b.c", "+49 30 1", "4111 1111 1111 1111", "4222222222222"]
    rng = Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(3000)]
    expected = [brute_force_spans(text) for text in texts]
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_RULES)
    actual = detect_spans(spark, texts, recognizers=BASE_RECOGNIZERS)
    assert [[span[:3] for span in spans] for spans in actual] == expected


def test_validators_filter_matches_and_context_adjusts_scores(spark):
    cases = {
        "4111-1111-1111-1111": [("card", 0, 19, 0.75)],
        "4111-1111-1111-1112": [],
        "VISA: 4111111111111111": [("card", 6, 22, 1.0)],
        "version 1.2.3.4": [("ip", 8, 15, 0.5)],
        "😀 BE68 5390 0754 7034 BIC": [("iban", 2, 21, 0.9)],
        "BE69 5390 0754 7034": [],
        "GB82WEST12345698765432 is my account": [("iban", 0, 22, 1.0)],
        "SSN 123-45-6789": [("ssn", 4, 15, 0.65)],
        "SSN 666-45-6789": [],
        "part 123-45-6789": [],
        "sample SSN 123-45-6789": [],
        "call (202) 555-0143": [("local_phone", 5, 19, 0.65)],
        "call +1 (202) 555-0143": [("phone", 5, 22, 1.0)],
        "recalled (202) 555-0143": [],
    }
    assert detect_spans(spark, cases) == list(cases.values())


def test_national_ids_require_checksum_and_context_and_ipv6_requires_valid_format(
    spark,
):
    # All numbers and addresses are synthetic or published examples.
    cases = [
        ("Steuer-ID: {}.", "86 095 742 719", "de_tax_id"),
        ("IdNr {}", "47036892816", "de_tax_id"),
        *(("Steuer-ID: {}.", f"8609574271{digit}", None) for digit in range(9)),
        ("Es waren {} Sterne.", "86095742719", None),
        ("Sécurité sociale : {}", "2 69 05 49 588 157 80", "fr_nir"),
        ("NIR {}", f"185072A123456{97 - 1850719123456 % 97:02}", "fr_nir"),
        ("Sécurité sociale : {}", "2 69 05 49 588 157 81", None),
        ("Mi DNI es {}.", "12345678Z", "es_dni"),
        ("{} (NIE)", "X1234567-L", "es_dni"),
        ("Mi DNI es {}.", "12345678A", None),
        ("Modelo {}.", "12345678Z", None),
        ("seen from {}.", "2001:db8::8a2e:370:7334", "ipv6"),
        ("[{}]:443", "2001:0DB8:0:0:0:ff00:42:8329", "ipv6"),
        *(
            ("x[{}]", candidate, None)
            for candidate in ("1::2", "12:30:45", "1::2::3", "a:b::c", "1:2:::3")
        ),
    ]
    result = find_personal_data(
        make_documents(spark, [template.format(value) for template, value, _ in cases])
    )
    for row, (template, value, kind) in zip(
        result.orderBy("doc_id").collect(), cases, strict=True
    ):
        start = template.index("{}")
        spans = [tuple(span)[:3] for span in row["spans"] if span["kind"] != "card"]
        assert spans == ([(kind, start, start + len(value))] if kind else []), row[
            "text"
        ]


def test_handles_long_character_runs_and_many_spans(spark):
    runs = ["7" * 200_000, "1 " * 100_000, "a" * 200_000 + " @", "+1" + "(" * 200_000]
    *run_spans, long_email_spans, repeated_email_spans = detect_spans(
        spark, [*runs, "a@b" + ".c" * 100_000, "é a@b.io " * 20_000]
    )
    assert run_spans == [[]] * 4
    assert long_email_spans == [("email", 0, 200_003, 0.85)]
    assert [span[1:3] for span in repeated_email_spans] == [
        (9 * n + 2, 9 * n + 8) for n in range(20_000)
    ]


def test_edge_case_rows_are_preserved_and_masked(spark):
    rows = [
        (1, None),
        (2, ""),
        *[(None, "é a@b.io, 1.2.3.4.")] * 2,
        (3, "<a@10.0.0.1>1.1.1.1"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result = find_personal_data(docs)
    assert result.columns == docs.columns
    assert_rows_equal(
        result.select("doc_id", mask_spans(col("text"), col("spans"))),
        [(1, None), (2, ""), *[(None, "é [email], [ip].")] * 2, (3, "<[email]>[ip]")],
    )
    assert find_personal_data(docs.limit(0)).isEmpty()


def test_query_matches_reference_rules_without_python_workers(spark, sample_dir):
    def build_expected_row(doc_id, text):
        spans = brute_force_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        return (
            doc_id,
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    result = queries.personal_data_spans(spark, sample_dir)
    assert not uses_python_workers(result)
    docs = to_tuples(read_documents(spark, sample_dir).select("doc_id", "text"))
    assert_rows_equal(
        result.drop("top_score"), [build_expected_row(*doc) for doc in docs]
    )
