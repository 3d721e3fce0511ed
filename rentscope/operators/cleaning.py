"""Standardise the raw sources: typed columns, trimmed text, one listing master.

Each cleaner is schema-driven: a role applies only to the columns that are
present, and unknown columns pass through untouched, so the same function
serves the detailed and the summary listing files. Everything is one
projection per table, so Catalyst keeps it inside a single codegen stage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rentscope.functions.parsing import (
    parse_boolean,
    parse_date,
    parse_double,
    parse_long,
    parse_percentage,
    parse_price,
    parse_text,
)

Parser = Callable[[Column, DataType | None], Column]

# Column roles of the listing files (detailed and summary share one map).
LISTING_ROLES: dict[str, list[str]] = {
    "price": ["price"],
    "percentage": ["host_response_rate", "host_acceptance_rate"],
    "date": ["last_scraped", "host_since", "calendar_last_scraped", "first_review", "last_review"],
    "boolean": [
        "host_is_superhost",
        "host_has_profile_pic",
        "host_identity_verified",
        "has_availability",
        "instant_bookable",
    ],
    "identifier": ["id", "host_id", "scrape_id"],
    "integer": [
        "accommodates",
        "minimum_nights",
        "maximum_nights",
        "number_of_reviews",
        "number_of_reviews_ltm",
        "number_of_reviews_l30d",
        "calculated_host_listings_count",
        "availability_30",
        "availability_60",
        "availability_90",
        "availability_365",
    ],
    "float": [
        "latitude",
        "longitude",
        "bathrooms",
        "bedrooms",
        "beds",
        "reviews_per_month",
        "review_scores_rating",
        "review_scores_accuracy",
        "review_scores_cleanliness",
        "review_scores_checkin",
        "review_scores_communication",
        "review_scores_location",
        "review_scores_value",
    ],
    "text": [
        "name",
        "host_name",
        "neighbourhood",
        "neighbourhood_cleansed",
        "neighbourhood_group_cleansed",
        "property_type",
        "room_type",
        "bathrooms_text",
        "license",
    ],
}

CALENDAR_ROLES: dict[str, list[str]] = {
    "identifier": ["listing_id"],
    "date": ["date"],
    "price": ["price", "adjusted_price"],
    "boolean": ["available"],
    "integer": ["minimum_nights", "maximum_nights"],
}

REVIEW_ROLES: dict[str, list[str]] = {
    "identifier": ["id", "listing_id", "reviewer_id"],
    "date": ["date"],
    "text": ["reviewer_name", "comments"],
}

PARSERS: dict[str, Parser] = {
    "price": parse_price,
    "percentage": parse_percentage,
    "date": parse_date,
    "boolean": parse_boolean,
    "identifier": parse_long,
    "integer": parse_long,
    "float": parse_double,
    "text": parse_text,
}


def apply_roles(df: DataFrame, roles: dict[str, list[str]]) -> DataFrame:
    """Parse every present column by its role in one projection, keeping order."""
    role_of = {column: role for role, columns in roles.items() for column in columns}
    types = {field.name: field.dataType for field in df.schema.fields}
    projected = []
    for column in df.columns:
        role = role_of.get(column)
        if role is None:
            projected.append(F.col(column))
        else:
            projected.append(PARSERS[role](F.col(column), types[column]).alias(column))
    return df.select(*projected)


def clean_listings(df: DataFrame) -> DataFrame:
    """Type either listing file: prices, rates, dates, flags, ids, counts, text."""
    return apply_roles(df, LISTING_ROLES)


def clean_calendar(df: DataFrame) -> DataFrame:
    """Type the calendar; every row is kept, repeats included."""
    return apply_roles(df, CALENDAR_ROLES)


def clean_reviews(df: DataFrame) -> DataFrame:
    """Type reviews, trim reviewer text and add the comment length.

    review_length counts the code points of the trimmed comment and is 0 for
    a missing one, so it can be averaged over every review.
    """
    cleaned = apply_roles(df, REVIEW_ROLES)
    if "comments" in cleaned.columns:
        cleaned = cleaned.withColumn(
            "review_length", F.coalesce(F.char_length("comments"), F.lit(0)).cast("long")
        )
    return cleaned


def clean_neighbourhoods(df: DataFrame) -> DataFrame:
    """Trim every text column, then collapse identical rows (nulls equal)."""
    roles = {
        "text": [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    }
    return apply_roles(df, roles).distinct()


def _union_columns(*frames: Iterable[str]) -> list[str]:
    ordered: dict[str, None] = {}
    for columns in frames:
        for column in columns:
            ordered.setdefault(column, None)
    return list(ordered)


def listing_master(detailed: DataFrame, summary: DataFrame) -> DataFrame:
    """One row per listing id: detailed rows first, summary-only ids appended.

    Summary rows whose id has no detailed row are appended with their
    neighbourhood copied into neighbourhood_cleansed. Whole rows win and
    fields are never mixed between sources. When an id repeats (an earlier
    scrape delivered late), the row scraped last is kept; exact copies
    collapse, and rows without an id collapse into one.

    The survivor is chosen with a grouped max_by rather than a window, so a
    heavily repeated id is pre-aggregated on the map side and never has to
    fit into one task.
    """
    tagged_detailed = detailed.withColumns(
        {"record_source": F.lit("detailed"), "has_detailed_record": F.lit(True)}
    )
    detailed_ids = detailed.select("id").where(F.col("id").isNotNull()).distinct()
    summary_only = summary.join(detailed_ids, on="id", how="left_anti")
    if "neighbourhood" in summary_only.columns:
        summary_only = summary_only.withColumn("neighbourhood_cleansed", F.col("neighbourhood"))
    summary_only = summary_only.withColumns(
        {"record_source": F.lit("summary_only"), "has_detailed_record": F.lit(False)}
    )
    columns = _union_columns(tagged_detailed.columns, summary_only.columns)
    stacked = tagged_detailed.unionByName(summary_only, allowMissingColumns=True).select(*columns)

    scraped = F.col("last_scraped") if "last_scraped" in columns else F.lit(None).cast("date")
    current = (F.col("source") == "city scrape") if "source" in columns else F.lit(None)
    preference = F.struct(
        scraped.alias("scraped"),
        F.coalesce(current, F.lit(False)).alias("current"),
        F.xxhash64(*[F.col(c) for c in columns]).alias("tiebreak"),
    )
    survivor = F.max_by(F.struct(*[F.col(c) for c in columns]), preference)
    return stacked.groupBy("id").agg(survivor.alias("_row")).select(
        *[F.col(f"_row.{c}").alias(c) for c in columns]
    )
