"""Test URL filtering against the rules in effect at fetch time. All sites are fictional."""

from datetime import UTC, datetime, timedelta
from random import Random

from pyspark.sql.functions import concat, lit

from reviewloom.llm.url_filter import (
    ACTIONS,
    flag_blocked_captures,
    build_validity_intervals,
)
from reviewloom.sources.literals import literal_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import uses_python_workers, with_clashing_columns


def day(offset):
    return (
        None
        if offset is None
        else datetime(2020, 1, 1, tzinfo=UTC) + timedelta(days=offset)
    )


def entries(spark, rows):
    dated_rows = [(rule, action, day(offset)) for rule, action, offset in rows]
    return literal_table(
        spark, dated_rows, "rule string, action string, listed_at timestamp"
    )


def make_captures(spark, rows):
    dated_rows = [(i, url, day(offset)) for i, (url, offset) in enumerate(rows)]
    return literal_table(
        spark, dated_rows, "number int, url string, fetched_at timestamp"
    )


def test_builds_validity_intervals_from_entries(spark):
    rows = [
        *[("HTTP://Bad.example./", "block", 0)] * 2,
        ("bad.example", "remove", 10),
        ("bad.example", "allow", 400),
        ("bad.example", "BLOCK", 400),
        ("bad.example", "allow", 900),
        ("bad.example", "ponder", 5),
        ("bad.example", None, 5),
        ("bad.example", "remove", None),
        ("/no/host", "block", 0),
        (None, "block", 0),
    ]
    expected_intervals = [("block", 0, 10), ("block", 400, 900), ("allow", 900, None)]
    assert_rows_equal(
        build_validity_intervals(entries(spark, rows)),
        [
            (
                "bad.example",
                action,
                *(day(n) and day(n).replace(tzinfo=None) for n in offsets),
            )
            for action, *offsets in expected_intervals
        ],
    )


def test_flags_blocked_captures_with_edge_cases(spark):
    entry_rows = [("bad.example", "block", 10), ("bad.example", "remove", 500)]
    entry_rows += [("bad.example/help", "allow", 20), ("ads.bad.example", "block", 0)]
    cases = [
        ("https://bad.example/", 9, False, None),
        ("https://bad.example/", 10, True, "bad.example"),
        ("https://bad.example/", 10, True, "bad.example"),
        ("https://bad.example/", 500, False, None),
        (" HTTP://me:pw@WWW.Bad.Example.:8080//a?b=/help#c", 300, True, "bad.example"),
        ("bad.example/help/me", 15, True, "bad.example"),
        ("bad.example/help/me", 25, False, "bad.example/help"),
        ("bad.example/helpless", 25, True, "bad.example"),
        ("//ads.bad.example/help", 25, True, "ads.bad.example"),
        ("http://ads.bad.example" + "/deep" * 50_000, 9_000, True, "ads.bad.example"),
        ("http://notbad.example/bad.example", 25, False, None),
        ("http://bad.example@good.example/", 25, False, None),
        ("http://bad.example/", None, False, None),
        (None, 25, False, None),
        ("", 25, False, None),
    ]
    captures = with_clashing_columns(make_captures(spark, [case[:2] for case in cases]))
    flagged = flag_blocked_captures(captures, entries(spark, entry_rows))
    assert flagged.columns == [*captures.columns, "valid_from", "valid_to"]
    assert not uses_python_workers(flagged)
    expected = [(i, *case[2:]) for i, case in enumerate(cases)]
    assert_rows_equal(flagged.select("number", "blocked", "rule"), expected)


def test_matches_brute_force_rule_lookup(spark, without_broadcast):
    rng = Random(0)
    rules_by_depth = [
        "a.test",
        "a.test/x",
        "a.test/x/y",
        "b.a.test",
        "b.a.test/x",
        "c.test",
    ]
    entry_rows = [
        (rng.choice(rules_by_depth), rng.choice(ACTIONS), rng.randrange(200))
        for _ in range(150)
    ]
    fetches = [
        (f"{rng.choice(rules_by_depth)}/z", rng.randrange(-20, 260)) for _ in range(600)
    ]

    def is_blocked(url, fetch_day):
        for rule in reversed(rules_by_depth):
            history = [
                (n, ACTIONS.index(a))
                for r, a, n in entry_rows
                if r == rule and n <= fetch_day
            ]
            if (
                f"{rule}/" in url
                and history
                and (action := ACTIONS[max(history)[1]]) != "remove"
            ):
                return action == "block"
        return False

    flagged = flag_blocked_captures(
        make_captures(spark, fetches), entries(spark, entry_rows), period_days=7
    )
    expected = [(i, is_blocked(*fetch)) for i, fetch in enumerate(fetches)]
    assert_rows_equal(flagged.select("number", "blocked"), expected)


def test_empty_tables(spark):
    flagged = flag_blocked_captures(
        make_captures(spark, [("a.test", 1)]), entries(spark, [])
    )
    assert_rows_equal(flagged.select("blocked", "rule"), [(False, None)])
    assert flag_blocked_captures(
        make_captures(spark, []), entries(spark, [("a.test", "block", 0)])
    ).isEmpty()


def test_percent_encoding_and_dot_segments_do_not_bypass_rules(spark):
    expected_rules = {
        "/%41dult/x": "adult",
        "/news/../adult": "adult",
        "/../.././adult/": "adult",
        "/a/b/%2E%2e/../adult/100%": "adult",
        "/x" * 20_000 + "/.." * 20_000 + "/adult": "adult",
        "/adult/%ff%": "adult",
        "/B%C3%9Ccher/c++": "bücher/c++",
        "/why%3F/so/very/deep": "why?/so/very/deep",
        "/bücher/c%20%20": None,
        "/adult/../news": None,
        "/%2561dult": None,
        "/adult..": None,
    }
    paths = ("adult", "bücher/c%2B%2B", "why%3f/so/very/deep")
    rules = literal_table(
        spark, [(f"example.org/{path}",) for path in paths], "rule string"
    )
    timestamp = lit("2024-01-01").cast("timestamp")
    captures = literal_table(spark, [(path,) for path in expected_rules], "path string")
    flagged = flag_blocked_captures(
        captures.withColumns(
            {"url": concat(lit("//example.org"), "path"), "fetched_at": timestamp}
        ),
        rules.withColumns({"action": lit("block"), "listed_at": timestamp}),
    )
    assert_rows_equal(
        flagged.select("path", "blocked", "rule"),
        [
            (path, bool(rule), rule and f"example.org/{rule}")
            for path, rule in expected_rules.items()
        ],
    )
