"""Default catalogue for licence scanning, keyed by SPDX identifier."""

from collections.abc import Iterator
from itertools import product
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reviewloom.sources.literals import literal_table

# Spelling variants that don't change a licence, mapped to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Optional headings that can precede the full texts in the `license_texts` directory.
_HEADINGS = {
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD License"],
    "ISC": ["ISC License", "The ISC License"],
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "Zlib": ["zlib License"],
}

# One-sentence notices follow the template "<subject> <verb> under <phrase with a licence name>".
_SUBJECTS = [
    "",
    *(f"This {noun} is" for noun in ("work", "file", "project", "software")),
]
_VERBS = ["licensed", "released", "distributed"]
_PHRASES = ["{}", "the {}", "the {} license", "a {} international license"]
_UNVERSIONED_NAMES = ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Zlib", "Unlicense"]
_VERSIONED_NAMES = {
    "Apache": ("Apache License", ["2.0"]),
    "MPL": ("Mozilla Public License", ["1.1", "2.0"]),
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "GFDL": ("GNU Free Documentation License", ["1.2", "1.3"]),
    "CC0": ("Creative Commons Zero", ["1.0"]),
    "CC-BY": ("Creative Commons Attribution", ["3.0", "4.0"]),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike", ["3.0", "4.0"]),
    "CC-BY-ND": ("Creative Commons Attribution-NoDerivatives", ["3.0", "4.0"]),
    "CC-BY-NC": ("Creative Commons Attribution-NonCommercial", ["3.0", "4.0"]),
    "CC-BY-NC-SA": (
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ["3.0", "4.0"],
    ),
    "CC-BY-NC-ND": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ["3.0", "4.0"],
    ),
}


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return (`license`, `text`) rows for full texts, standard file headers and short notices."""
    rows = [
        *_full_texts(),
        *_notices(),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ]
    return literal_table(spark, rows, "license string, text string")


def _full_texts() -> Iterator[tuple[str, str]]:
    for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt")):
        for heading in ["", *_HEADINGS.get(path.stem, [])]:
            yield path.stem, f"{heading}\n{path.read_text(encoding='utf-8')}"


def _notices() -> Iterator[tuple[str, str]]:
    for (spdx_id, name), subject, verb, phrase in product(
        _license_names(), _SUBJECTS, _VERBS, _PHRASES
    ):
        yield spdx_id, f"{subject} {verb} under {phrase.format(name)}"


def _license_names() -> Iterator[tuple[str, str]]:
    yield from ((name, name) for name in _UNVERSIONED_NAMES)
    for short_name, (full_name, versions) in _VERSIONED_NAMES.items():
        for name, prefix, version in product(
            (short_name, full_name), ("", "v", "version"), versions
        ):
            for number in dict.fromkeys([version, version.removesuffix(".0")]):
                yield f"{short_name}-{version}", f"{name} {prefix} {number}"
