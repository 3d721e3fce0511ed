"""Star schema: four dimensions, three facts, and the checks that gate a build.

Surrogate keys are dense 1..n in natural-key order, assigned with the
range-partitioned numbering of `ranking`, so no step funnels a dimension
through a single task. Facts join the (small) date dimension by broadcast;
its size is bounded by the number of distinct observed days. So do they join
the keys of the listings, unless there are millions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.operators.enrichment import labelled_counts
from rentscope.operators.ranking import dense_keys
from rentscope.session import beside_large

DEFAULT_CITY = "Singapore"
DEFAULT_COUNTRY = "Singapore"

# The sixteen listing measures carried by the snapshot fact.
SNAPSHOT_MEASURES = [
    "price",
    "minimum_nights",
    "maximum_nights",
    "number_of_reviews",
    "review_scores_rating",
    "availability_30",
    "availability_60",
    "availability_90",
    "availability_365",
    "estimated_occupancy_proxy",
    "estimated_availability_rate",
    "detailed_review_count",
    "host_tenure_years",
    "price_per_bedroom",
    "price_per_guest",
    "reviews_per_host_year",
]

LISTING_ATTRIBUTES = [
    "property_type",
    "room_type",
    "accommodates",
    "bedrooms",
    "beds",
    "latitude",
    "longitude",
    "record_source",
    "has_detailed_record",
]


def _date_key(col) -> F.Column:
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def dim_host(enriched: DataFrame) -> DataFrame:
    """One row per host; each attribute is the largest non-null value on its own."""
    hosts = (
        enriched.where(F.col("host_id").isNotNull())
        .groupBy("host_id")
        .agg(
            F.max("host_name").alias("host_name"),
            F.min("host_since").alias("host_since"),
            F.max("host_is_superhost").alias("host_is_superhost"),
            F.max("host_response_rate").alias("host_response_rate"),
            F.max("host_acceptance_rate").alias("host_acceptance_rate"),
            F.max("host_portfolio_size").cast("long").alias("host_portfolio_size"),
            F.max("host_segment").alias("host_segment"),
        )
    )
    return dense_keys(hosts, "host_id", "host_key")


def dim_neighbourhood(
    enriched: DataFrame, city: str = DEFAULT_CITY, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Distinct neighbourhood names the listings use, keyed in code-point order."""
    names = (
        enriched.select(F.col("neighbourhood_cleansed").alias("neighbourhood_name"))
        .where(F.col("neighbourhood_name").isNotNull())
        .distinct()
    )
    keyed = dense_keys(names, "neighbourhood_name", "neighbourhood_key")
    return keyed.select(
        "neighbourhood_key", "neighbourhood_name", F.lit(city).alias("city"), F.lit(country).alias("country")
    )


def dim_listing(enriched: DataFrame, hosts: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """One row per enriched listing with its surrogate, host and area keys."""
    listings = enriched.select(
        F.col("id").alias("listing_id"),
        "host_id",
        "neighbourhood_cleansed",
        F.col("name").alias("listing_name"),
        *LISTING_ATTRIBUTES,
    )
    linked = listings.join(hosts.select("host_id", "host_key"), on="host_id", how="left").join(
        neighbourhoods.select(
            F.col("neighbourhood_name").alias("neighbourhood_cleansed"), "neighbourhood_key"
        ),
        on="neighbourhood_cleansed",
        how="left",
    )
    keyed = dense_keys(linked, "listing_id", "listing_key")
    return keyed.select(
        "listing_key", "listing_id", "host_key", "neighbourhood_key", "listing_name", *LISTING_ATTRIBUTES
    )


def dim_date(calendar: DataFrame, reviews: DataFrame, enriched: DataFrame) -> DataFrame:
    """Distinct observed dates of calendar, reviews and listing snapshots.

    Each input is reduced to its distinct dates before the union, so the
    large calendar contributes at most one row per day to the shuffle.
    """
    observed = (
        calendar.select(F.col("date").alias("full_date"))
        .distinct()
        .union(reviews.select(F.col("date").alias("full_date")).distinct())
        .union(enriched.select(F.col("analysis_snapshot_date").alias("full_date")).distinct())
        .where(F.col("full_date").isNotNull())
        .distinct()
    )
    day = F.col("full_date")
    return observed.select(
        _date_key(day).alias("date_key"),
        day.alias("full_date"),
        F.dayofmonth(day).cast("int").alias("day_number"),
        F.month(day).cast("int").alias("month_number"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.quarter(day).cast("int").alias("quarter_number"),
        F.year(day).cast("int").alias("year_number"),
        F.date_format(day, "EEEE").alias("day_name"),
        (F.weekday(day) >= 5).alias("is_weekend"),
    )


def fact_listing_snapshot(enriched: DataFrame, listings: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per listing: its key, the snapshot date key, and the 16 measures."""
    measures = enriched.select(
        F.col("id").alias("listing_id"), "analysis_snapshot_date", *SNAPSHOT_MEASURES
    )
    joined = measures.join(listings.select("listing_id", "listing_key"), on="listing_id", how="inner")
    snapshot_dates = F.broadcast(
        dates.select(F.col("full_date").alias("analysis_snapshot_date"), F.col("date_key").alias("snapshot_date_key"))
    )
    joined = joined.join(snapshot_dates, on="analysis_snapshot_date", how="left")
    return joined.select("listing_key", "snapshot_date_key", *SNAPSHOT_MEASURES)


def fact_calendar(calendar: DataFrame, listings: DataFrame, dates: DataFrame) -> DataFrame:
    """Valid calendar nights keyed to listing and date; unmatched rows drop out."""
    keyed = calendar.join(beside_large(listings.select("listing_id", "listing_key")), on="listing_id", how="inner")
    keyed = keyed.join(
        F.broadcast(dates.select(F.col("full_date").alias("date"), "date_key")), on="date", how="inner"
    )
    return keyed.select("listing_key", "date_key", "available", "minimum_nights", "maximum_nights")


def fact_reviews(reviews: DataFrame, listings: DataFrame, dates: DataFrame) -> DataFrame:
    """Valid reviews keyed to listing and date; unmatched rows drop out."""
    keyed = reviews.join(beside_large(listings.select("listing_id", "listing_key")), on="listing_id", how="inner")
    keyed = keyed.join(
        F.broadcast(dates.select(F.col("full_date").alias("date"), "date_key")), on="date", how="inner"
    )
    return keyed.select(
        F.col("id").alias("review_id"), "listing_key", "date_key", "reviewer_id", "review_length"
    )


def _repeated_values(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().where(F.col("count") > 1)


def _orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    return child.select(key).join(beside_large(parent.select(key)), on=key, how="left_anti")


def schema_checks(model: dict[str, DataFrame]) -> DataFrame:
    """Key uniqueness and foreign-key checks: issue counts and a pass flag."""
    checks = labelled_counts(
        [
            ("Duplicate dim_listing listing_key", _repeated_values(model["dim_listing"], "listing_key")),
            ("Duplicate dim_listing listing_id", _repeated_values(model["dim_listing"], "listing_id")),
            ("Duplicate dim_host host_key", _repeated_values(model["dim_host"], "host_key")),
            ("Duplicate dim_date date_key", _repeated_values(model["dim_date"], "date_key")),
            (
                "Listing snapshot orphan listing keys",
                _orphans(model["fact_listing_snapshot"], model["dim_listing"], "listing_key"),
            ),
            ("Calendar orphan listing keys", _orphans(model["fact_calendar"], model["dim_listing"], "listing_key")),
            ("Calendar orphan date keys", _orphans(model["fact_calendar"], model["dim_date"], "date_key")),
            ("Review orphan listing keys", _orphans(model["fact_reviews"], model["dim_listing"], "listing_key")),
            ("Review orphan date keys", _orphans(model["fact_reviews"], model["dim_date"], "date_key")),
        ],
        label="schema_check",
        value="issue_count",
    )
    return checks.withColumn("passed", F.col("issue_count") == 0)


MODEL_TABLES = [
    "dim_host",
    "dim_neighbourhood",
    "dim_listing",
    "dim_date",
    "fact_listing_snapshot",
    "fact_calendar",
    "fact_reviews",
]


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name and row_count for each table, in the given order."""
    return labelled_counts(list(tables.items()), label="table_name", value="row_count")


def table_metadata(tables: dict[str, DataFrame], built_at: dt.datetime) -> DataFrame:
    """Build audit: timestamp, table name, exact row count and column count."""
    counted = table_counts(tables)
    widths = None
    for position, (name, df) in enumerate(tables.items()):
        row = df.sparkSession.range(1).select(
            F.lit(name).alias("table_name"), F.lit(len(df.columns)).cast("int").alias("column_count")
        )
        widths = row if widths is None else widths.unionByName(row)
    joined = counted.join(F.broadcast(widths), on="table_name", how="inner")
    return joined.select(
        F.lit(built_at).cast("timestamp").alias("database_build_timestamp"),
        "table_name",
        F.col("row_count").alias("estimated_size"),
        "column_count",
    )
