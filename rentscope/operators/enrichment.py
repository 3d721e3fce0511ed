"""Listing-grain enrichment: calendar and review summaries joined to listings.

The large tables are aggregated down to one row per listing *before* the
join (Catalyst does not push aggregates below joins), so the join is always
listing grain against listing grain.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.numeric import count_false, count_true, ratio, round_to

DEFAULT_SNAPSHOT_DATE = "2026-06-29"

SEGMENTS = ["Single Listing", "Small Portfolio", "Medium Portfolio", "Large Operator", "Unknown"]

# Candidate columns for a host's portfolio size, most trusted first.
PORTFOLIO_COLUMNS = [
    "calculated_host_listings_count",
    "host_listings_count",
    "host_total_listings_count",
]


def calendar_summary(calendar: DataFrame) -> DataFrame:
    """Per listing: span, day counts, availability and the occupancy proxy.

    Distinct dates are the bits of one mask per listing and month, and the exact
    medians weigh each night rule by its nights. So what moves between tasks is
    a row per month or rule of a listing, however many nights it has.
    """
    month = F.trunc("date", "month").alias("_month")
    months = calendar.groupBy("listing_id", month).agg(F.bit_or(F.expr("shiftleft(1, day(date) - 1)")).alias("_days"))
    dates = months.groupBy(F.col("listing_id").alias("_listing_id")).agg(
        F.coalesce(F.sum(F.bit_count("_days")), F.lit(0)).cast("long").alias("calendar_days")
    )
    rules = calendar.groupBy("listing_id", "minimum_nights", "maximum_nights").agg(
        F.min("date").alias("_start"),
        F.max("date").alias("_end"),
        F.count(F.lit(1)).alias("_nights"),
        count_true(F.col("available")).alias("_available"),
        count_false(F.col("available")).alias("_unavailable"),
    )
    totals = rules.groupBy("listing_id").agg(
        F.min("_start").alias("calendar_start"),
        F.max("_end").alias("calendar_end"),
        F.sum(F.col("_available") + F.col("_unavailable")).alias("availability_observations"),
        F.sum("_available").alias("available_days"),
        F.sum("_unavailable").alias("unavailable_days"),
        F.sum(F.col("_nights") - F.col("_available") - F.col("_unavailable")).alias("missing_availability_days"),
        F.percentile("minimum_nights", 0.5, F.col("_nights")).alias("median_minimum_nights"),
        F.percentile("maximum_nights", 0.5, F.col("_nights")).alias("median_maximum_nights"),
    )
    summary = totals.join(dates, F.col("listing_id").eqNullSafe(F.col("_listing_id"))).select(
        "listing_id",
        "calendar_start",
        "calendar_end",
        "calendar_days",
        "availability_observations",
        "available_days",
        "unavailable_days",
        "missing_availability_days",
        "median_minimum_nights",
        "median_maximum_nights",
    )
    return summary.withColumns(
        {
            "estimated_occupancy_proxy": ratio(F.col("unavailable_days"), F.col("availability_observations")),
            "estimated_availability_rate": ratio(F.col("available_days"), F.col("availability_observations")),
        }
    )


def grouped_apart(df: DataFrame, key: str, measures: dict[str, Column], distinct: dict[str, Column]) -> DataFrame:
    """One row per key, nulls equal, with the measures and then the distinct counts.

    In one aggregation with distinct counts, Spark groups by every distinct
    value first and keeps a median's state for each of them. Apart, there is one
    state for each key.
    """
    totals = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"), *[column.alias(name) for name, column in measures.items()])
    counts = df.groupBy(F.col(key).alias("_key")).agg(*[column.cast("long").alias(name) for name, column in distinct.items()])
    return totals.join(counts, F.col(key).eqNullSafe(F.col("_key"))).select(key, *measures, *distinct)


def review_summary(reviews: DataFrame) -> DataFrame:
    """Per listing: first and last review date, volume, reviewers, length."""
    columns = reviews.columns
    measures = {"first_detailed_review_date": F.min("date"), "last_detailed_review_date": F.max("date")}
    distinct = {"detailed_review_count": F.count_distinct("id") if "id" in columns else F.count(F.lit(1))}
    if "reviewer_id" in columns:
        distinct["unique_reviewer_count"] = F.count_distinct("reviewer_id")
    lengths = {}
    if "review_length" in columns:
        lengths["average_review_length"] = F.avg("review_length")
        lengths["median_review_length"] = F.median("review_length").cast("double")
    summary = grouped_apart(reviews, "listing_id", measures | lengths, distinct)
    return summary.select("listing_id", *measures, *distinct, *lengths)


def host_portfolio_size(columns: list[str]) -> Column:
    """The first portfolio column that exists, as bigint; null if none does.

    This chooses a column, not a value per row: it is neither a coalesce
    across columns nor a recount of the host's listings.
    """
    for candidate in PORTFOLIO_COLUMNS:
        if candidate in columns:
            value = F.col(candidate).cast("double")
            return F.when(value == F.floor(value), value.cast("long"))
    return F.lit(None).cast("long")


def host_segment(size: Column) -> Column:
    """Portfolio segment: 1, 2-5, 6-20, over 20; anything else is Unknown."""
    whole = size.cast("double") == F.floor(size.cast("double"))
    return (
        F.when(whole & (size == 1), F.lit("Single Listing"))
        .when(whole & size.between(2, 5), F.lit("Small Portfolio"))
        .when(whole & size.between(6, 20), F.lit("Medium Portfolio"))
        .when(whole & (size > 20), F.lit("Large Operator"))
        .otherwise(F.lit("Unknown"))
    )


def join_key_checks(sides: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows and repeated keys of each side of a one-to-one join, nulls counting as one key."""
    checks = None
    for dataset, (df, key) in sides.items():
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
        check = per_key.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
            F.count_if(F.col("_rows") > 1).cast("long").alias("repeated_keys"),
        ).select(F.lit(dataset).alias("dataset"), "row_count", "repeated_keys", (F.col("repeated_keys") == 0).alias("passed"))
        checks = check if checks is None else checks.unionByName(check)
    return checks


def join_one_to_one(listings: DataFrame, summary: DataFrame, key: str = "listing_id") -> DataFrame:
    """Left-join a per-listing summary on id = key and drop the right key.

    `join_key_checks` tells whether both sides have unique keys; the stage
    runner stops on a repeated one before it joins.
    """
    renamed = summary.withColumnRenamed(key, "_summary_key")
    joined = listings.join(renamed, listings["id"] == renamed["_summary_key"], "left")
    return joined.drop("_summary_key")


def _days_between(later: Column, earlier: Column) -> Column:
    days = F.datediff(later, earlier)
    return F.when(days >= 0, days)


def enrich_listings(
    listings: DataFrame,
    calendar_summary_df: DataFrame,
    review_summary_df: DataFrame,
    snapshot_date: str | dt.date = DEFAULT_SNAPSHOT_DATE,
) -> DataFrame:
    """Join both summaries and derive the analytical listing columns."""
    enriched = join_one_to_one(listings, calendar_summary_df)
    enriched = join_one_to_one(enriched, review_summary_df)
    columns = enriched.columns
    fixed = F.lit(str(snapshot_date)).cast("date")
    snapshot = F.coalesce(F.col("last_scraped"), fixed) if "last_scraped" in columns else fixed
    derived: dict[str, Column] = {"analysis_snapshot_date": snapshot}
    if "host_since" in columns:
        tenure = round_to(_days_between(snapshot, F.col("host_since")) / 365.25, 2)
        derived["host_tenure_years"] = tenure
    if {"price", "bedrooms"} <= set(columns):
        derived["price_per_bedroom"] = F.when(F.col("bedrooms") > 0, F.col("price") / F.col("bedrooms"))
    if {"price", "accommodates"} <= set(columns):
        derived["price_per_guest"] = F.when(F.col("accommodates") > 0, F.col("price") / F.col("accommodates"))
    size = host_portfolio_size(columns)
    derived["host_portfolio_size"] = size
    derived["host_segment"] = host_segment(size)
    if "room_type" in columns:
        derived["is_entire_home"] = F.col("room_type") == "Entire home/apt"
    if "detailed_review_count" in columns:
        count = F.coalesce(F.col("detailed_review_count"), F.lit(0)).cast("long")
        derived["detailed_review_count"] = count
        derived["has_detailed_reviews"] = count > 0
    if "calendar_days" in columns:
        derived["has_calendar_record"] = F.col("calendar_days").isNotNull()
    if "last_detailed_review_date" in columns:
        derived["days_since_last_review"] = _days_between(snapshot, F.col("last_detailed_review_date"))
    enriched = enriched.withColumns(derived)
    if {"detailed_review_count", "host_tenure_years"} <= set(enriched.columns):
        enriched = enriched.withColumn(
            "reviews_per_host_year",
            F.when(
                F.col("host_tenure_years") > 0,
                F.col("detailed_review_count") / F.col("host_tenure_years"),
            ),
        )
    return enriched


def neighbourhood_summary(enriched: DataFrame) -> DataFrame:
    """Per cleansed neighbourhood (null kept): size, hosts, price, rating, shares."""
    columns = enriched.columns
    distinct = {"listing_count": F.count_distinct("id")}
    if "host_id" in columns:
        distinct["unique_host_count"] = F.count_distinct("host_id")
    measures = {}
    if "price" in columns:
        measures["median_price"] = round_to(F.median("price"), 4)
        measures["average_price"] = round_to(F.avg("price"), 4)
    if "review_scores_rating" in columns:
        measures["average_review_rating"] = round_to(F.avg("review_scores_rating"), 4)
    if "estimated_occupancy_proxy" in columns:
        measures["average_occupancy_proxy"] = round_to(F.avg("estimated_occupancy_proxy"), 4)
    if "minimum_nights" in columns:
        measures["median_minimum_nights"] = round_to(F.median("minimum_nights"), 4)
    if "is_entire_home" in columns:
        measures["entire_home_share_percentage"] = round_to(F.avg(F.col("is_entire_home").cast("double")) * 100, 2)
    if "has_detailed_record" in columns:
        measures["detailed_record_share_percentage"] = round_to(F.avg(F.col("has_detailed_record").cast("double")) * 100, 2)
    return (
        grouped_apart(enriched, "neighbourhood_cleansed", measures, distinct)
        .select("neighbourhood_cleansed", *distinct, *measures)
        .orderBy(F.desc("listing_count"), F.asc_nulls_first("neighbourhood_cleansed"))
    )


def labelled_counts(parts: list[tuple[str, DataFrame]], label: str = "metric", value: str = "value") -> DataFrame:
    """Stack one count per (label, table) in the given order.

    Each count is its own one-row aggregate; the union keeps the order by an
    explicit position, so no cross join or driver round trip is needed.
    """
    stacked = None
    for position, (name, df) in enumerate(parts):
        row = df.agg(F.count(F.lit(1)).cast("long").alias(value)).select(
            F.lit(position).alias("_position"), F.lit(name).alias(label), value
        )
        stacked = row if stacked is None else stacked.unionByName(row)
    return stacked.orderBy("_position").drop("_position")


def enrichment_coverage(
    valid_listings: DataFrame,
    calendar_summary_df: DataFrame,
    review_summary_df: DataFrame,
    enriched: DataFrame,
    neighbourhood_summary_df: DataFrame,
) -> DataFrame:
    """Six labelled counts describing how much of the listing base was enriched."""
    return labelled_counts(
        [
            ("Validated listings", valid_listings),
            ("Calendar summary rows", calendar_summary_df),
            ("Review summary rows", review_summary_df),
            ("Listings with calendar records", enriched.where(F.col("has_calendar_record"))),
            ("Listings with detailed reviews", enriched.where(F.col("has_detailed_reviews"))),
            ("Neighbourhood summary rows", neighbourhood_summary_df),
        ]
    )
