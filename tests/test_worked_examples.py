"""Test the reports on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest

from reviewloom.cli import named_queries
from tests.builders import (
    make_listing,
    to_epoch_millis,
    review,
    run_concurrently,
    write_data_folder,
)
from tests.compare import assert_rows_equal, to_tuples

QUERIES = named_queries()
OLD, NEW = date(2024, 7, 1), date(2025, 1, 6)
OCTOBER, NOVEMBER, DECEMBER = (date(2024, month, 1) for month in (10, 11, 12))
EIGHT, TEN, TWENTY, DEAR = map(Decimal, ["8.00", "10.00", "20.00", "2000.00"])
REVIEW_TIME_MS = to_epoch_millis("2024-01-01")

# Maps a query name, optionally followed by a filter condition, to the expected rows.
SHOP_EXPECTED_ROWS = {
    "attribute_ratings": [("color", "red", 2, 11, 5, 34 / 11)],
    "catalog_rating_gap parent_asin < 'D'": [
        (
            "A",
            Decimal("4.90"),
            4,
            10,
            Decimal("3.00"),
            Decimal("1.90"),
            "overstated",
            True,
        ),
        ("B", None, 0, 1, Decimal("4.00"), None, "unknown", True),
        ("C", None, 0, 0, None, None, "unknown", False),
    ],
    "category_price_index": [(NEW, "Wear", 2, 1, 0, 2**0.5, 100 * 2**0.5)],
    "category_rollup": [
        (0, "", 4, 509.5, 11, 34 / 11, None),
        (1, "Wear", 4, 509.5, 11, 34 / 11, 1.0),
        (2, "Wear > Scarves", 1, 20.0, 10, 3.0, 10 / 11),
        (2, "Wear > Hats", 2, 9.0, 1, 4.0, 1 / 11),
    ],
    "category_top_products": [
        ("Wear", 1, "B", "Hat", 1, 4.0, (4 + 10 * 34 / 11) / 11),
        ("Wear", 2, "A", "Scarf", 10, 3.0, (30 + 10 * 34 / 11) / 20),
    ],
    "complaint_terms": [("Wear", 1, "tight", 5, 0, 6.0)],
    "dashboard_cube rolled_up >= 14": [
        (15, None, None, None, None, 11, 1, 9, 2, 7 / 11),
        (14, None, None, None, False, 5, 0, 5, 1, 0.0),
        (14, None, None, None, True, 6, 1, 5, 2, 7 / 6),
    ],
    "flatten_products parent_asin = 'B' AND run_date > '2025'": [
        (
            NEW,
            "B",
            "Hat",
            position,
            None,
            thumb,
            None,
            None,
            "red",
            *[None] * 7,
            '["Wear","Hats"]',
        )
        for position, thumb in [(1, "front"), (2, "back")]
    ],
    "monthly_category_trend": [
        ("Wear", OCTOBER, 5, 5, 1.0, None, None),
        ("Wear", NOVEMBER, 0, 0, None, 0.0, None),
        ("Wear", DECEMBER, 6, 5, 29 / 6, None, None),
    ],
    "price_band_ratings": [
        ("Wear", "under_10", 1, 1, 0, 0, 0, 1, 0, 0, 4.0),
        ("Wear", "10_to_25", 2, 10, 5, 0, 0, 0, 5, 0, 3.0),
        ("Wear", "from_100", 1, 0, 0, 0, 0, 0, 0, 0, None),
    ],
    "price_outliers": [(NEW, "D", "Wear", DEAR, EIGHT, TEN, TWENTY, "high")],
    "product_history parent_asin < 'C'": [
        ("A", 1, OLD, NEW, False, "Scarf", "Acme", TEN),
        ("A", 2, NEW, None, True, "Scarf", "Acme", TWENTY),
        ("B", 1, OLD, None, True, "Hat", "ACME!", EIGHT),
    ],
    "product_rating_timeline": [
        ("A", OCTOBER, 5, 5, 1.0, 5, 1.0),
        ("A", DECEMBER, 5, 10, 3.0, 5, 5.0),
        ("B", date(2024, 12, 11), 1, 1, 4.0, 1, 4.0),
    ],
    "rank_reviews product_title = 'Hat'": [
        ("Hat", n, 2, None, 4, "ACME!", "B") for n in (1, 2)
    ],
    "review_bursts": [
        ("A", OCTOBER, 5, 0, 5, 5, 1.0),
        ("A", DECEMBER, 5, 0, 5, 0, 5.0),
    ],
    "reviewer_cohorts": [
        (OCTOBER, 0, 5, 5, 1.0),
        (OCTOBER, 2, 1, 5, 0.2),
        (DECEMBER, 0, 4, 4, 1.0),
    ],
    "reviewer_profiles user_id = 'a'": [
        (
            "a",
            3,
            2,
            2,
            10 / 3,
            3,
            datetime(2024, 10, 1),
            datetime(2024, 12, 11),
            61,
            "Wear",
        )
    ],
    "seller_name_variants": [("Acme", "Acme", 2, 2, 10), ("ACME!", "Acme", 2, 1, 1)],
    "seller_scorecard": [
        ("Acme", 2, 1, TEN, 10, 9, 3.0, "A", 1.0),
        ("ACME!", 1, 1, EIGHT, 1, 1, 4.0, "B", 1.0),
        ("Zed", 1, 0, DEAR, 0, 0, None, None, None),
    ],
    "share_of_total": [
        ("A", 20, 1, 2000 / 22, 2000 / 22),
        ("B", 2, 2, 200 / 22, 100.0),
    ],
    "variant_ratings": [
        ("A", "S", 5, 1.0, 5, 5.0, -4.0),
        ("A", "L", 5, 5.0, 5, 1.0, 4.0),
    ],
}
DIRTY_LOADS_EXPECTED_ROWS = {
    "cleaned_texts": [
        ("reviews", "text", " x", "x", "altered", 1),
        ("reviews", "parent_asin", " ", None, "discarded", 1),
    ],
    "cleaned_helpful_votes": [("reviews", "helpful_vote", -1, 0, "altered", 1)],
    "cleaned_ratings": [
        ("reviews", "rating", 4.5, 5, "altered", 1),
        ("reviews", "rating", 9.0, None, "discarded", 1),
    ],
    "cleaned_average_ratings": [
        ("meta_data", "average_rating", 4.256, Decimal("4.26"), "altered", 1),
        ("meta_data", "average_rating", 7.0, None, "discarded", 1),
    ],
    "cleaned_rating_counts": [
        ("meta_data", "rating_number", None, 0, "defaulted", 2),
        ("meta_data", "rating_number", -2, None, "discarded", 1),
    ],
    "cleaned_prices": [
        ("meta_data", "price", 0.004, Decimal("0.00"), "altered", 1),
        ("meta_data", "price", -1.0, None, "discarded", 1),
    ],
    "staging_rule_audit column_name = 'rating'": [
        ("reviews", OLD, "rating", 0, 0, 0, 1, 1),
        ("reviews", NEW, "rating", 0, 0, 1, 0, 1),
    ],
    "staging_data_tests NOT passed": [
        (OLD, "review_has_product", 2, 1, False),
        (OLD, "product_key_unique", 2, 2, False),
        (OLD, "price_positive", 2, 1, False),
        (NEW, "review_key_present", 2, 1, False),
        (NEW, "rating_present", 2, 1, False),
        (NEW, "review_has_product", 2, 1, False),
    ],
    "join_coverage_audit": [
        (OLD, "A", "fan_out", 1, 2, 2, None),
        (OLD, "X", "orphan", 1, 0, 1, NEW),
        (NEW, "A", "orphan", 1, 0, 1, None),
        (NEW, "X", "unreviewed", 0, 1, 0, None),
    ],
    "review_snapshot_changes": [
        (NEW, "U", "A", REVIEW_TIME_MS, "rerated", 5, 2, 0, 3, False),
        (NEW, "U", "X", REVIEW_TIME_MS, "removed", 5, None, 0, None, False),
    ],
}
NETWORK_EXPECTED_ROWS = {
    "co_reviewed_products parent_asin = 'A'": [
        ("A", 1, "B", 4, 1.0, 1.25),
        ("A", 2, "C", 3, 0.75, 1.25),
    ],
    "review_rings": [(user_id, "u", 3, 2) for user_id in "uvw"],
    "product_families": [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1)],
    "relisted_product_titles": [
        ("red wool winter scarf", "red wool winter scarf xl", 0.8, 2, 1)
    ],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Run the reports on four products; the scarf doubles in price and has one low-rated size."""

    def make_wear_listing(*args, subcategory=None, **kwargs):
        return make_listing(
            *args, main_category="Wear", categories=["Wear", subcategory], **kwargs
        )

    def make_dated_review(key, rating, votes, text, day, **kwargs):
        verified_field = {"verified_purchase": rating > 1}
        return review(
            key,
            rating,
            votes,
            text,
            timestamp_ms=to_epoch_millis(day),
            **verified_field,
            **kwargs
        )

    catalog_rating = {"average_rating": 4.9, "rating_number": 4}
    images = [{"thumb": "front"}, {"thumb": "back"}]
    listings = [
        make_wear_listing("A", "Scarf", "Acme", 10.0, run_date=OLD),
        make_wear_listing("B", "Hat", "ACME!", 8.0, run_date=OLD),
        make_wear_listing(
            "A",
            "Scarf",
            "Acme",
            20.0,
            subcategory="Scarves",
            details={"color": " Red"},
            **catalog_rating
        ),
        make_wear_listing(
            "B",
            "Hat",
            "ACME!",
            8.0,
            subcategory="Hats",
            details={"color": "red"},
            images=images,
        ),
        make_wear_listing("C", "Cap", "Acme", 10.0, subcategory="Hats"),
        make_wear_listing("D", "Belt", "Zed", 2000.0),
    ]
    reviews = [
        *(
            make_dated_review(
                "A", 1.0, 0, "Tight", "2024-10-01", user_id=user_id, asin="S"
            )
            for user_id in "abcde"
        ),
        *(
            make_dated_review(
                "A", 5.0, 1, "Soft", "2024-12-01", user_id=user_id, asin="L"
            )
            for user_id in "awxyz"
        ),
        make_dated_review("B", 4.0, 2, None, "2024-12-11", user_id="a"),
    ]
    data_dir = write_data_folder(tmp_path_factory.mktemp("shop"), reviews, listings)
    return run_concurrently(partial(result, spark, data_dir), SHOP_EXPECTED_ROWS)


@pytest.fixture(scope="module")
def dirty_loads(spark, tmp_path_factory):
    reviews = [review("A", 4.5, -1, " x", run_date=OLD), review("X", run_date=OLD)]
    reviews += [review("A", 2.0, 3), review(" ", 9.0)]
    listings = [
        make_listing("A", price=0.004, average_rating=4.256, run_date=OLD),
        make_listing(
            "A", price=-1.0, average_rating=7.0, rating_number=-2, run_date=OLD
        ),
        make_listing("X"),
    ]
    data_dir = write_data_folder(tmp_path_factory.mktemp("dirty"), reviews, listings)
    return run_concurrently(partial(result, spark, data_dir), DIRTY_LOADS_EXPECTED_ROWS)


@pytest.fixture(scope="module")
def network(spark, tmp_path_factory):
    products_by_user = {"u": "ABC", "v": "ABC", "w": "ABC", "x": "AB", "y": "D"}
    reviews = [
        review(key, user_id=user_id)
        for user_id, keys in products_by_user.items()
        for key in keys
    ]
    listings = [
        make_listing("A", "Red wool winter scarf", bought_together=["B", "unknown"]),
        make_listing("B", "RED wool winter scarf"),
        make_listing("C", "Red wool winter scarf XL", bought_together=["B"]),
        make_listing("D", "Red wool hat", bought_together=["D"]),
    ]
    data_dir = write_data_folder(tmp_path_factory.mktemp("network"), reviews, listings)
    return run_concurrently(partial(result, spark, data_dir), NETWORK_EXPECTED_ROWS)


def result(spark, data_dir: str, case: str):
    query_name, _, condition = case.partition(" ")
    return QUERIES[query_name](spark, data_dir).filter(condition or "true")


@pytest.mark.parametrize("case", SHOP_EXPECTED_ROWS)
def test_shop_report_matches_expected_rows(shop, case):
    assert_rows_equal(to_tuples(shop[case].result()), SHOP_EXPECTED_ROWS[case])


@pytest.mark.parametrize("case", DIRTY_LOADS_EXPECTED_ROWS)
def test_data_quality_audit_matches_expected_rows(dirty_loads, case):
    assert_rows_equal(
        to_tuples(dirty_loads[case].result()), DIRTY_LOADS_EXPECTED_ROWS[case]
    )


@pytest.mark.parametrize("case", NETWORK_EXPECTED_ROWS)
def test_network_report_matches_expected_rows(network, case):
    assert_rows_equal(to_tuples(network[case].result()), NETWORK_EXPECTED_ROWS[case])


@pytest.mark.parametrize("first_load", [date(2024, 12, 1), date(2025, 1, 3)])
def test_reviews_join_to_price_as_of_review_date(spark, tmp_path, first_load):
    change_date = date(2025, 1, 4)
    prices_by_date = {
        first_load: 10.0,
        change_date: 20.0,
        date(2025, 1, 5): None,
        NEW: 20.0,
    }
    rating_events = [(3.0, "2024-01-01"), *[(5.0, "2025-01-03T23:59")] * 3]
    rating_events += [*[(1.0, "2025-01-04")] * 6, (1.0, "2025-01-06")]
    data_dir = write_data_folder(
        tmp_path,
        [
            review(rating=rating, timestamp_ms=to_epoch_millis(event_time))
            for rating, event_time in rating_events
        ],
        [
            make_listing(price=price, run_date=day)
            for day, price in prices_by_date.items()
        ],
    )
    expected = (
        change_date,
        "A",
        TEN,
        TWENTY,
        (change_date - first_load).days,
        3,
        3,
        7,
        5.0,
        1.0,
    )
    assert_rows_equal(result(spark, data_dir, "price_change_effects"), [expected])
    counts_by_price_df = (
        result(spark, data_dir, "price_at_review").groupBy("price_then").count()
    )
    assert_rows_equal(counts_by_price_df, [(None, 1), (TEN, 3), (TWENTY, 7)])
