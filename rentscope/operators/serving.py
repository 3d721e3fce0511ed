"""Serving layer: one wide listing table, two monthly rollups, lineage, reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.operators import analyses
from rentscope.operators.enrichment import labelled_counts
from rentscope.operators.model import LISTING_ATTRIBUTES, SNAPSHOT_MEASURES

HOST_COLUMNS = ["host_id", "host_name", "host_is_superhost", "host_portfolio_size", "host_segment"]

SERVING_COLUMNS = ["listing_id", "listing_name", *LISTING_ATTRIBUTES, *HOST_COLUMNS, "neighbourhood_name", *SNAPSHOT_MEASURES]


def serving_listings(model: dict[str, DataFrame]) -> DataFrame:
    """Flatten the star schema into one row per listing, hostless ones included."""
    hosts = model["dim_host"].select("host_key", *HOST_COLUMNS)
    areas = model["dim_neighbourhood"].select("neighbourhood_key", "neighbourhood_name")
    wide = (
        model["dim_listing"]
        .join(hosts, on="host_key", how="left")
        .join(areas, on="neighbourhood_key", how="left")
        .join(model["fact_listing_snapshot"], on="listing_key", how="inner")
    )
    return wide.select(*SERVING_COLUMNS)


def serving_monthly_rollups(model: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The monthly availability and review activity tables, unchanged."""
    return {
        "dashboard_monthly_availability": analyses.monthly_availability(model),
        "dashboard_monthly_reviews": analyses.monthly_review_activity(model),
    }


def serving_lineage(
    model: dict[str, DataFrame], serving: dict[str, DataFrame], generated_at: dt.datetime
) -> DataFrame:
    """One row comparing model and serving row counts."""
    counts = labelled_counts(
        [
            ("source_listing_rows", model["dim_listing"]),
            ("dashboard_listing_rows", serving["dashboard_listings"]),
            ("source_calendar_rows", model["fact_calendar"]),
            ("dashboard_availability_rows", serving["dashboard_monthly_availability"]),
            ("source_review_rows", model["fact_reviews"]),
            ("dashboard_review_rows", serving["dashboard_monthly_reviews"]),
        ],
        label="name",
        value="rows",
    )
    names = [
        "source_listing_rows",
        "dashboard_listing_rows",
        "source_calendar_rows",
        "dashboard_availability_rows",
        "source_review_rows",
        "dashboard_review_rows",
    ]
    row = counts.agg(*[F.max(F.when(F.col("name") == n, F.col("rows"))).cast("long").alias(n) for n in names])
    return row.select(F.lit(generated_at).cast("timestamp").alias("generated_at"), *names)


def serving_reconciliation(model: dict[str, DataFrame], serving_listings_df: DataFrame) -> DataFrame:
    """Population, duplicate-id and missing-id checks of the serving listings."""
    served = serving_listings_df
    repeated = (
        served.where(F.col("listing_id").isNotNull()).groupBy("listing_id").count().where(F.col("count") > 1)
    )
    counts = labelled_counts(
        [
            ("source_rows", model["dim_listing"]),
            ("served_rows", served),
            ("missing", served.where(F.col("listing_id").isNull())),
            ("repeated", repeated),
        ],
        label="name",
        value="rows",
    )
    stats = counts.agg(
        *[F.max(F.when(F.col("name") == n, F.col("rows"))).alias(n) for n in ("source_rows", "served_rows", "missing", "repeated")]
    )
    checks = F.array(
        F.struct(
            F.lit(0).alias("p"),
            F.lit("listing_population_match").alias("check_name"),
            F.abs(F.col("source_rows") - F.col("served_rows")).cast("long").alias("issue_count"),
        ),
        F.struct(F.lit(1).alias("p"), F.lit("duplicate_listing_id").alias("check_name"), F.col("repeated").alias("issue_count")),
        F.struct(F.lit(2).alias("p"), F.lit("missing_listing_id").alias("check_name"), F.col("missing").alias("issue_count")),
    )
    rows = stats.select(F.explode(checks).alias("c")).select("c.p", "c.check_name", "c.issue_count")
    return rows.withColumn("passed", F.col("issue_count") == 0).orderBy("p").drop("p")
