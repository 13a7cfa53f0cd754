"""Schemas for the known fields of the review and product metadata feeds."""

from dataclasses import dataclass

from pyspark.sql.types import DateType, StructType


@dataclass(frozen=True)
class Feed:
    """An input feed, named after its target table. Deliveries may contain undeclared fields."""

    name: str
    fields: str

    def record_schema(self, *names: str) -> StructType:
        """Return the declared record schema, optionally limited to the named fields."""
        schema = StructType.fromDDL(self.fields)
        return StructType([schema[name] for name in names]) if names else schema

    def table_schema(self) -> StructType:
        """Return the record schema plus the snapshot date column, `run_date`."""
        return self.record_schema().add("run_date", DateType())


REVIEWS = Feed(
    "reviews",
    """
    parent_asin string, rating double, helpful_vote bigint, text string, title string,
    asin string, user_id string, timestamp_ms bigint, verified_purchase boolean,
    images array<struct<attachment_type: string, image_url: string>>
    """,
)
META_DATA = Feed(
    "meta_data",
    """
    parent_asin string, title string, store string, price double, average_rating double,
    rating_number bigint, main_category string, categories array<string>,
    features array<string>, description array<string>,
    images array<struct<variant: string, thumb: string, hi_res: string>>,
    details struct<
        brand: string, color: string, color__dup_1: string, material: string, size: string,
        department: string, item_weight: string, item_model_number: string,
        date_first_available: string
    >,
    bought_together array<string>
    """,
)
FEEDS = (REVIEWS, META_DATA)
