"""Tests that license detection ignores formatting but rejects modified wording."""

import textwrap
from importlib.resources import files

from reviewloom.llm import licenses, queries
from reviewloom.llm.corpus import read_documents
from reviewloom.llm.licenses import scan_licenses
from reviewloom.sources.literals import literal_table
from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpus import (
    documents,
    make_documents,
    random_text,
    with_clashing_columns,
)

MIT, BSD, APACHE = (
    files("reviewloom.llm").joinpath(f"license_texts/{name}.txt").read_text()
    for name in ("MIT", "BSD-3-Clause", "Apache-2.0")
)


def test_ignores_formatting_case_copyright_lines_and_spelling_variants(spark):
    bulleted_bsd = (
        BSD.replace("1. ", " * ").replace("2. ", " * ").replace("3. ", "(c) ")
    )
    rows = [
        (
            0,
            f"The MIT License (MIT)\r\n\r\nCopyright (c) 2019-2024 Made Up Ltd.\r\n\r\n{MIT}",
        ),
        (
            1,
            textwrap.fill(
                MIT.upper().replace("SUBLICENSE", "SUB-LICENCE").replace('"', "“"), 31
            ),
        ),
        (
            2,
            f"© 2001 Nobody\nAll rights reserved.\n\n{bulleted_bsd.replace('HOLDER', 'OWNER')}",
        ),
        (
            3,
            textwrap.indent(
                f"Copyright [yyyy]\n\n{APACHE.replace('http', 'https')}", "// "
            ),
        ),
        (
            4,
            f"{random_text(1, 100_000)}\n\n{textwrap.fill(MIT)}\n \n{random_text(2, 9)}",
        ),
        (5, "A text.\nRELEASED UNDER THE MIT LICENCE!!\nMore.\nAll rights reserved."),
        (6, MIT.replace("free of charge", "for a fee")),
        (7, "It was never released under the MIT License."),
        *[(8, "Licensed under CC BY-NC 4.0.")] * 2,
        (
            None,
            "x\nThis work is licensed under the GNU General Public License, version 3.",
        ),
        (9, None),
        (10, ""),
        (11, "Copyright 2020 Nobody\n\n---\n"),
        (12, "#!/bin/sh\n\n" + textwrap.indent(APACHE, "# ") + "\nexit\n" * 20_000),
    ]
    assert_rows_equal(
        scan_licenses(with_clashing_columns(documents(spark, rows))).drop("digest"),
        [
            (0, "MIT", "text"),
            (1, "MIT", "text"),
            (2, "BSD-3-Clause", "text"),
            (3, "Apache-2.0", "text"),
            (4, "MIT", "paragraphs"),
            (12, "Apache-2.0", "paragraphs"),
            (5, "MIT", "line"),
            (5, "LicenseRef-All-Rights-Reserved", "line"),
            (8, "CC-BY-NC-4.0", "text"),
            (None, "GPL-3.0", "line"),
        ],
    )


def test_finds_licenses_embedded_between_other_lines(spark):
    # The surrounding text and the "Brief" license are synthetic.
    mit, bsd, apache = (
        text.strip().replace("\n\n", "\n") for text in (MIT, BSD, APACHE)
    )
    texts = [
        f"Größe\n{mit}\nMore.",
        f"package one\n{bsd}\npackage two\n{apache}",
        "Some text.\nReleased under\nthe MIT licence.\nMore.",
        f"Not so: {mit}\nMore.",
        f"Some text.\n{mit} Or not.",
        f"Some text.\n{mit.replace('free', 'not free')}\nMore.",
    ]
    expected = [(0, "MIT"), (1, "BSD-3-Clause"), (1, "Apache-2.0"), (2, "MIT")]
    matches = scan_licenses(make_documents(spark, texts))
    assert_rows_equal(matches.drop("digest"), [(*row, "lines") for row in expected])

    catalog = literal_table(
        spark, [("Brief", "Brief\nUse it well.")], "license string, text string"
    )
    texts = ["Terms\nBrief\nAll rights reserved.\nUse\nit well\nand so on"]
    matches = scan_licenses(make_documents(spark, texts), catalog)
    assert_rows_equal(matches.drop("digest"), [(0, "Brief", "lines")])


def test_custom_catalog_too_large_to_broadcast(spark, without_broadcast, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_DIGESTS", 0)
    license_rows = [
        ("A", "Use whilst you can."),
        ("B", "use while you can"),
        ("C", "..."),
        ("D", None),
    ]
    catalog = literal_table(
        spark, [*license_rows, (None, "x")], "license string, text string"
    )
    matches = scan_licenses(
        make_documents(spark, ["USE WHILE YOU CAN", "", "x"]), catalog
    )
    assert_rows_equal(matches.select("doc_id", "license"), [(0, "A"), (0, "B")])
    assert scan_licenses(make_documents(spark, []), catalog).isEmpty()
    assert scan_licenses(make_documents(spark, [MIT]), catalog.limit(0)).isEmpty()


def test_query_finds_all_standalone_notice_lines(spark, sample_dir):
    matches = to_tuples(
        queries.document_licenses(spark, sample_dir).filter("license = 'Apache-2.0'")
    )
    texts = dict(to_tuples(read_documents(spark, sample_dir).select("doc_id", "text")))
    notice = "Licensed under the Apache License, Version 2.0."
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if notice in text.split("\n")
    }
    assert verbatim_ids and verbatim_ids <= {row[0] for row in matches}
    assert all("apache" in texts[row[0]].lower() for row in matches)
