"""A small synthetic marketplace dataset with frequent and varied data quality issues."""

import json
from random import Random

from tests.builders import LOAD_DATES, make_listing, to_epoch_millis, review

NAN = float("nan")
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
_KEYS = [f"P{n:02}" for n in range(40)] + [
    "p01",
    "\N{FULLWIDTH TILDE}",
    "\N{GRINNING FACE}",
]
_BLANKS = [None, "", " \t\n", "\N{IDEOGRAPHIC SPACE}", "\N{NO-BREAK SPACE}"]
_WORDS = "fit tight loose soft Torn late cheap schön TRÈS 良い size42 don't".split()
_TITLES = [
    "Red Wool Scarf Long Soft",
    "red wool scarf, long soft",
    "Red Wool Scarf Long",
    "Red Wool Scarf Long Soft 2",
    "Hat",
    "HAT!",
    "***",
    " ".join(f"word{n}" for n in range(60)),
    " ".join(f"word{n}" for n in range(8, 62)),
]
_CATEGORIES = ["Tops", "Tops", "Tops", "tops", "Shoes"]
_RATINGS = [5, 5, 5, 1, 1] * 3 + [2, 3, 4.5, 2.5, 0.9, 5.1, NAN, None]
_PRICES = [9.99, 10.0, 12.5, 11.0, 25.0] * 3 + [
    100.0,
    1999.0,
    1.005,
    0.004,
    0.0,
    -1.0,
    NAN,
    None,
]
_DETAILS = [None, {}, {"color": " RED"}, {"color": "red", "size": ""}]
_CATEGORY_PATHS = [
    None,
    [],
    [None, " "],
    ["Women"],
    [" Women", None, "Tops"],
    ["Women > Tops", "Tée"],
]


def reviews() -> list[dict]:
    """Generate reviews that appear and disappear across loads.

    The data is skewed: one product and one account each get about a third of the random reviews.
    """
    rng = Random(1)
    invalid_timestamps = [
        None,
        0,
        -1,
        1_700_000_000,
        1_700_000_000_000_000,
        2**63 - 1,
        -(2**63),
    ]
    boundary_dates = [
        "2000-01-01",
        "1999-12-31T23:59:59.999",
        "2025-01-06T23:59:59.999",
        "2025-01-07",
    ]
    days = [
        "2023-01-31",
        "2023-12-31",
        "2024-11-06",
        "2024-11-07",
        "2024-12-06",
        "2024-12-07",
    ]
    rows = []
    for i in range(700):
        valid_timestamp = (
            to_epoch_millis(rng.choice(days)) + rng.choice([0, 45, 46, 47]) * 1_800_000
        )
        key = "P00" if rng.random() < 0.33 else rng.choice(_KEYS[:12] * 5 + _KEYS)
        row = review(
            _add_noise(rng, key),
            text=_add_noise(rng, " ".join(rng.choices(_WORDS, k=rng.randint(1, 12)))),
            title=_add_noise(rng, "Nice"),
            asin=_add_noise(rng, f"V{i % 3}"),
            user_id=_add_noise(rng, _random_account_id(rng)),
            timestamp_ms=rng.choice(
                [valid_timestamp] * 90
                + invalid_timestamps
                + [to_epoch_millis(day) for day in boundary_dates]
            ),
            verified_purchase=rng.choice([True, True, False, None]),
            images=rng.choice([None, [], [None], [{"image_url": "a"}, {}]]),
        )
        for run_date in LOAD_DATES:
            if run_date == LOAD_DATES[0] or rng.random() < 0.1:
                row["rating"] = rng.choice(_RATINGS)
                row["helpful_vote"] = rng.choice([0, 0, 1, 7, -2, None])
            rows += [row | {"run_date": run_date}] * rng.choice([0, 1, 1, 1, 1, 2])
    return (
        rows
        + [review("P39", run_date=day) for day in LOAD_DATES]
        + [review("ORPHAN")] * 1_200
    )


def generate_listings() -> list[dict]:
    """Generate listings with duplicates, updates, gaps and product links. One load is missing."""
    rng = Random(2)
    rows = []
    for key in _KEYS[:-4] + _KEYS[-3:] + ["UNREVIEWED", "P00", "P00", "P03", None]:
        listing = {}
        for run_date in (LOAD_DATES[0], LOAD_DATES[2], LOAD_DATES[3]):
            if not listing or rng.random() < 0.4:
                listing = make_listing(
                    _add_noise(rng, key) if key else None,
                    _add_noise(rng, rng.choice(_TITLES)),
                    _add_noise(rng, rng.choice(["Acme", "Acme", "acme", "Zoë"])),
                    rng.choice(_PRICES),
                    average_rating=rng.choice(
                        [4.0, 4.445, 3.2, 1.0, 5.0, 0.5, NAN, None]
                    ),
                    rating_number=rng.choice([3, 500, 0, -1, None]),
                    main_category=_add_noise(rng, rng.choice(_CATEGORIES)),
                    categories=rng.choice(_CATEGORY_PATHS),
                    images=rng.choice(
                        [None, [], [None], [{"variant": "MAIN"}, {"thumb": "t"}]]
                    ),
                    details=rng.choice(_DETAILS),
                    bought_together=rng.choice(
                        [
                            None,
                            [],
                            [key, None, "NOWHERE"],
                            [f" {rng.choice(_KEYS)}"] * 2,
                        ]
                        + [rng.sample(_KEYS, 2)]
                    ),
                )
            rows += [listing | {"run_date": run_date}] * rng.choice(
                [0, 1, 1, 1, 1, 1, 2]
            )
    return rows


def _random_account_id(rng: Random) -> str:
    return "U00" if rng.random() < 0.33 else f"U{rng.randrange(25):02}"


def _add_noise(rng: Random, text: str) -> str | None:
    return rng.choice([text] * 40 + [f" {text}\t", f"\N{EM SPACE}{text}"] * 3 + _BLANKS)


_SHARED_LINES = [
    BOM + '{"a": 1}',
    "",
    " \t\x1f\N{NO-BREAK SPACE}",
    '\N{IDEOGRAPHIC SPACE} {"parent_asin": "padded"}\x1c',
    '{"  Item-Weight (lbs) ": " 2 "}',
    '{"Color": 1, "color": 2, "COLOR ": 3}',
    '{"A": {"A": 1, "a": [{"x": 1, "X": 2}]}, "L": [{"Hi Res": 2}, [{"X": 3}]]}',
    '{"": 1, "尺寸": 2, "Größe": 3, "3D": 4, "İK": 5}',
    '{"k": 1, "b": 2, "k": 3, "K": 4, "gone": {"x": 1}, "gone": 2}',
    '{"a__dup_1": 1}',
    '{"n": [NaN, Infinity, -Infinity, 5.00, 5e0, 1E-5, -0]}',
    '{"void": {}, "voids": [{}], "nothing": null, "none": [], "nested": [[]]}',
    '{"mixed": {"x": 1}, "blank_or_number": ""}',
    '{"mixed": [1], "blank_or_number": 2}',
    '{"escapes": "é \\/ \\t \\" \x7f \N{GRINNING FACE} \N{LINE SEPARATOR}"}',
    '[{"Parent Asin": "first"}, {"parent-asin": 7}]',
    '[{"parent_asin": "no record"}, null]',
    '[{"parent_asin": "no record"}, 2]',
    '[[{"parent_asin": "no record"}]]',
    *["{}", "[]", "[1, 2]", "42", "null", '"end"', '""', "true", "NaN", "[[]]", '[""]'],
    '[{"images": "none", "parent_asin": "P03"}, {"images": {"a": [1]}, "parent_asin": "P04"}]',
    '{"images": [[{"a": 1}], 2], "details": [{"color": 1}], "categories": {"a": []}, "title": ""}',
    '{"images": "", "details": "", "categories": [[1], {"a": 2.50}], "title": 1.50}',
    *[
        "{bad",
        "{bad",
        "{'a': 1}",
        '{"a": 1} junk',
        '{"a": 1}{"a": 2}',
        '{"a": 1,}',
        '{"a": 007}',
    ],
    *[
        '{"a": True}',
        '{"a": "c:\\x"}',
        '{"a": "tab\there"}',
        "<html>502</html>",
        '{"a": nan}',
    ],
]
_NUMBERS = [
    "4",
    '"4"',
    "4.5",
    '"5e0"',
    '"4d"',
    '" 4"',
    '"+4"',
    '"five"',
    "NaN",
    '"NaN"',
    "1e999",
]
_NUMBERS += ["5.0", "1e-30", "1e22", "true", "null", "[4]", '""', "-1", '"4\\n"']
_WEEK_BOUNDARY_CASES = [
    (1, "2024-03-04"),
    (2, "2024-03-10T23:59:59.999"),
    (5, "2024-03-11"),
]

REVIEW_LINES = [
    *_SHARED_LINES,
    *(
        f'{{"parent_asin": " P01", "rating": {n}, "helpful_vote": {n}}}'
        for n in _NUMBERS
    ),
    *(
        f'{{"verified_purchase": {v}, "title": {v}}}'
        for v in ["true", '"false"', '"Y"', "1"]
    ),
    *(f'{{"timestamp_ms": {n}}}' for n in [2**63 - 1, 2**63, '"12"', "1.7e12"]),
    *(
        f'{{"images": {v}}}'
        for v in ["[]", '"none"', '["a", {"Extra": 1}]', "{}", "[null]"]
    ),
    '{"Rating": 1, "rating": 5, "text": {"Rich": [1, "é"]}, "parent_asin": "P00"}',
    *(
        json.dumps(
            {
                "parent_asin": "P02",
                "rating": rating,
                "timestamp_ms": to_epoch_millis(time),
            }
        )
        for rating, time in _WEEK_BOUNDARY_CASES * 3 + [(5, "2024-04-01")] * 2
    ),
]
PRODUCT_LINES = [
    *_SHARED_LINES,
    *(
        f'{{"parent_asin": "N{n}", "price": {v}}}'
        for n, v in enumerate(_NUMBERS)
        if v != "1e22"
    ),
    '{"parent_asin": "P00", "title": 10, "store": " Acme"}',
    '{"parent_asin": "P00", "average_rating": 4, "rating_number": 2.0}',
    '{"parent_asin": "P00", "title": "Hat", "price": "from 12.99", "categories": ["a", null, 3]}',
    '{"parent_asin": "P01", "categories": "Tops", "details": "n/a", "images": [{}, {}]}',
    '{"parent_asin": " P02", "details": {"Color": "Red", "COLOR": 5, "Rank": {"Shoes": 12}}}',
    '[{"details":{"Care":["",null,[true]],"Big":1e400}},{"parent_asin":5,"details":{"a":0}}]',
]
