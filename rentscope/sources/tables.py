"""Declared schemas of the raw snapshot sources and their readers.

The scraper delivers ids, counts and measures typed, and prices,
percentages, flags and dates as text. Reading with a declared schema keeps
the raw layer stable: a file that lacks a required column or has one of
another type is refused. A missing optional column reads as null, and extra
columns do no harm.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(spec: str) -> StructType:
    kinds = {"bigint": LongType(), "double": DoubleType(), "string": StringType()}
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


LISTING_DETAILS = _schema(
    "id bigint, listing_url string, scrape_id bigint, last_scraped string, source string,"
    " name string, description string, host_id bigint, host_url string, host_name string,"
    " host_since string, host_location string, host_about string, host_response_time string,"
    " host_response_rate string, host_acceptance_rate string, host_is_superhost string,"
    " host_listings_count double, host_total_listings_count double,"
    " host_has_profile_pic string, host_identity_verified string, neighbourhood string,"
    " neighbourhood_cleansed string, neighbourhood_group_cleansed string, latitude double,"
    " longitude double, property_type string, room_type string, accommodates bigint,"
    " bathrooms double, bathrooms_text string, bedrooms double, beds double, amenities string,"
    " price string, minimum_nights bigint, maximum_nights bigint, has_availability string,"
    " availability_30 bigint, availability_60 bigint, availability_90 bigint,"
    " availability_365 bigint, calendar_last_scraped string, number_of_reviews bigint,"
    " number_of_reviews_ltm bigint, number_of_reviews_l30d bigint, first_review string,"
    " last_review string, review_scores_rating double, review_scores_accuracy double,"
    " review_scores_cleanliness double, review_scores_checkin double,"
    " review_scores_communication double, review_scores_location double,"
    " review_scores_value double, license string, instant_bookable string,"
    " calculated_host_listings_count bigint, reviews_per_month double"
)

LISTING_SUMMARIES = _schema(
    "id bigint, name string, host_id bigint, host_name string, neighbourhood_group string,"
    " neighbourhood string, latitude double, longitude double, room_type string, price double,"
    " minimum_nights bigint, number_of_reviews bigint, last_review string,"
    " reviews_per_month double, calculated_host_listings_count bigint,"
    " availability_365 bigint, number_of_reviews_ltm bigint, license string"
)

CALENDAR_DAYS = _schema(
    "listing_id bigint, date string, available string, minimum_nights bigint,"
    " maximum_nights bigint"
)

REVIEW_DETAILS = _schema(
    "listing_id bigint, id bigint, date string, reviewer_id bigint, reviewer_name string,"
    " comments string"
)

REVIEW_SUMMARIES = _schema("listing_id bigint, date string")

NEIGHBOURHOOD_LIST = _schema("neighbourhood_group string, neighbourhood string")

NEIGHBOURHOOD_SHAPES = StructType(
    [
        StructField("feature_index", LongType(), True),
        StructField("type", StringType(), True),
        StructField(
            "properties",
            StructType(
                [
                    StructField("neighbourhood", StringType(), True),
                    StructField("neighbourhood_group", StringType(), True),
                ]
            ),
            True,
        ),
        StructField(
            "geometry",
            StructType(
                [
                    StructField("type", StringType(), True),
                    StructField(
                        "coordinates",
                        ArrayType(ArrayType(ArrayType(DoubleType(), True), True), True),
                        True,
                    ),
                ]
            ),
            True,
        ),
    ]
)

# Every raw source of one snapshot, in landing order, with its schema.
SOURCES: dict[str, StructType] = {
    "listing_details": LISTING_DETAILS,
    "listing_summaries": LISTING_SUMMARIES,
    "calendar_days": CALENDAR_DAYS,
    "review_details": REVIEW_DETAILS,
    "review_summaries": REVIEW_SUMMARIES,
    "neighbourhood_list": NEIGHBOURHOOD_LIST,
    "neighbourhood_shapes": NEIGHBOURHOOD_SHAPES,
}

# Columns without which a source is of no use.
REQUIRED: dict[str, set[str]] = {
    "listing_details": {
        "id", "price", "latitude", "longitude", "minimum_nights", "number_of_reviews", "availability_365",
        "neighbourhood_cleansed",
    },
    "listing_summaries": {"id"},
    "calendar_days": {"listing_id", "date"},
    "review_details": {"id", "listing_id", "date"},
    "neighbourhood_shapes": {"properties", "geometry"},
}

# Report names of the six tabular sources, as the profiling reports show them.
DATASET_LABELS: dict[str, str] = {
    "listing_details": "Detailed Listings",
    "listing_summaries": "Summary Listings",
    "calendar_days": "Calendar",
    "review_details": "Detailed Reviews",
    "review_summaries": "Summary Reviews",
    "neighbourhood_list": "Neighbourhoods",
}


def source_path(snapshot_dir: str, name: str) -> str:
    """Location of one source inside a snapshot folder."""
    return os.path.join(snapshot_dir, f"{name}.parquet")


def column_checks(name: str, delivered: StructType) -> list[tuple[str, str, bool, str, bool]]:
    """Compare a source's delivered columns with the declared ones.

    One row per column of either: source, column, whether it is required, its
    status (as_declared, missing, extra or other_type) and whether that is
    acceptable. Names compare exactly; order and nullability do not matter.
    """
    found = {field.name: field.dataType.simpleString() for field in delivered}
    declared = {field.name: field.dataType.simpleString() for field in SOURCES[name]}
    checks = []
    for column in {**declared, **found}:
        required = column in REQUIRED.get(name, ())
        if column not in found:
            status = "missing"
        elif column not in declared:
            status = "extra"
        else:
            status = "as_declared" if found[column] == declared[column] else "other_type"
        checks.append((name, column, required, status, status != "other_type" and not (required and status == "missing")))
    return checks


def source_schema_check(spark: SparkSession, snapshot_dir: str, names: list[str]) -> DataFrame:
    """The column checks of several sources as a table."""
    checks = [row for name in names for row in column_checks(name, spark.read.parquet(source_path(snapshot_dir, name)).schema)]
    return spark.createDataFrame(checks, "source string, column_name string, required boolean, status string, accepted boolean")


def read_source(spark: SparkSession, snapshot_dir: str, name: str, extras: bool = False) -> DataFrame:
    """Read one raw source in its declared columns, and then any extra ones if `extras` is set.

    A missing optional column is null. Raises and names the columns if one has
    another type or a required one is missing.
    """
    found = spark.read.parquet(source_path(snapshot_dir, name))
    checks = column_checks(name, found.schema)
    refused = [f"{column} ({status})" for _, column, _, status, accepted in checks if not accepted]
    if refused:
        raise ValueError(f"{name} cannot be used because of its columns {', '.join(refused)}")
    status = {column: status for _, column, _, status, _ in checks}
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name) if status[field.name] == "missing" else F.col(field.name)
        for field in SOURCES[name]
    ]
    return found.select(*columns, *(found[f"`{column}`"] for column in status if extras and status[column] == "extra"))
