"""The twelve named market analyses over the star schema.

Every analysis reads the snapshot fact joined to the listing dimension (one
row per listing) or a fact joined to the date dimension. Group results are
small (room types, segments, months), so whole-result shares use a window
over the aggregated rows only, never over listing rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.numeric import count_false, count_true, percentage, round_to

# Review-volume bands of the detailed review count, in report order.
REVIEW_VOLUME_BANDS = [
    "No Reviews",
    "1 to 5 Reviews",
    "6 to 20 Reviews",
    "21 to 50 Reviews",
    "More than 50 Reviews",
]


def listing_facts(model: dict[str, DataFrame]) -> DataFrame:
    """The snapshot fact joined to the listing dimension, one row per listing."""
    return model["fact_listing_snapshot"].join(model["dim_listing"], on="listing_key", how="inner")


def market_measures(digits: int | None = 2, average_price: bool = True) -> list[Column]:
    """Median and mean price, mean rating and occupancy percentage."""

    def finish(col: Column) -> Column:
        return round_to(col, digits) if digits is not None else col

    measures = [finish(F.median("price")).alias("median_price")]
    if average_price:
        measures.append(finish(F.avg("price")).alias("average_price"))
    measures.append(finish(F.avg("review_scores_rating")).alias("average_rating"))
    measures.append(
        finish(F.avg("estimated_occupancy_proxy") * 100.0).alias("average_occupancy_proxy_percentage")
    )
    return measures


def with_share(grouped: DataFrame, count: str = "listing_count", name: str = "listing_share_percentage", digits: int | None = 2) -> DataFrame:
    """Add each group's percentage of all rows, from the aggregated rows only."""
    share = percentage(F.col(count), F.sum(count).over(Window.partitionBy()))
    return grouped.withColumn(name, round_to(share, digits) if digits is not None else share)


def n_rows() -> Column:
    return F.count(F.lit(1)).cast("long").alias("listing_count")


def market_overview(model: dict[str, DataFrame]) -> DataFrame:
    """Headline figures: listings, hosts, areas, price, rating, occupancy."""
    facts = listing_facts(model)
    return facts.agg(
        F.count_distinct("listing_id").cast("long").alias("total_listings"),
        F.count_distinct("host_key").cast("long").alias("total_hosts"),
        F.count_distinct("neighbourhood_key").cast("long").alias("total_neighbourhoods"),
        round_to(F.median("price"), 2).alias("median_listing_price"),
        round_to(F.avg("price"), 2).alias("average_listing_price"),
        round_to(F.avg("review_scores_rating"), 2).alias("average_review_rating"),
        round_to(F.avg("estimated_occupancy_proxy") * 100.0, 2).alias("average_occupancy_proxy_percentage"),
    )


def room_type_performance(model: dict[str, DataFrame]) -> DataFrame:
    """Room types by size, share, price, rating and occupancy proxy."""
    grouped = listing_facts(model).groupBy("room_type").agg(n_rows(), *market_measures())
    return with_share(grouped).select(
        "room_type",
        "listing_count",
        "listing_share_percentage",
        "median_price",
        "average_price",
        "average_rating",
        "average_occupancy_proxy_percentage",
    ).orderBy(F.desc("listing_count"), F.asc_nulls_first("room_type"))


def neighbourhood_market_summary(model: dict[str, DataFrame], min_listings: int = 10) -> DataFrame:
    """Neighbourhoods with enough listings, ranked by median price."""
    facts = listing_facts(model).join(
        model["dim_neighbourhood"].select("neighbourhood_key", "neighbourhood_name"),
        on="neighbourhood_key",
        how="inner",
    )
    grouped = facts.groupBy("neighbourhood_name").agg(
        n_rows(),
        F.count_distinct("host_key").cast("long").alias("unique_host_count"),
        *market_measures(),
        F.count_if(F.col("room_type") == "Entire home/apt").alias("_entire"),
    )
    return (
        grouped.where(F.col("listing_count") >= min_listings)
        .withColumn("entire_home_share_percentage", round_to(percentage(F.col("_entire"), F.col("listing_count")), 2))
        .select(
            "neighbourhood_name",
            "listing_count",
            "unique_host_count",
            "median_price",
            "average_price",
            "average_rating",
            "average_occupancy_proxy_percentage",
            "entire_home_share_percentage",
        )
        .orderBy(F.desc_nulls_last("median_price"), F.asc("neighbourhood_name"))
    )


def host_segment_summary(model: dict[str, DataFrame]) -> DataFrame:
    """Host portfolio segments; listings without a host count as Unknown."""
    facts = listing_facts(model).join(
        model["dim_host"].select("host_key", F.col("host_segment").alias("_segment")), on="host_key", how="left"
    )
    facts = facts.withColumn("host_segment", F.coalesce(F.col("_segment"), F.lit("Unknown")))
    grouped = facts.groupBy("host_segment").agg(
        F.count_distinct("host_key").cast("long").alias("host_count"),
        n_rows(),
        *market_measures(average_price=False),
    )
    return with_share(grouped).select(
        "host_segment",
        "host_count",
        "listing_count",
        "listing_share_percentage",
        "median_price",
        "average_rating",
        "average_occupancy_proxy_percentage",
    ).orderBy(F.desc("listing_count"), F.asc("host_segment"))


def top_hosts_by_listing_count(model: dict[str, DataFrame], k: int = 20) -> DataFrame:
    """The k hosts with most listings; ties broken by host id."""
    hosts = model["dim_host"].select("host_key", "host_id", "host_name", "host_segment", "host_is_superhost")
    facts = listing_facts(model).join(hosts, on="host_key", how="inner")
    grouped = facts.groupBy("host_id", "host_name", "host_segment", "host_is_superhost").agg(
        n_rows(), *market_measures(average_price=False)
    )
    return grouped.orderBy(F.desc("listing_count"), F.asc("host_id")).limit(k)


def host_market_concentration(model: dict[str, DataFrame], fraction: str = "0.10") -> DataFrame:
    """Share of host-linked listings held by the largest tenth of hosts.

    The top-k sum does not depend on how ties at the cut are broken, so it is
    computed from the histogram of portfolio sizes (one row per distinct
    size) instead of ranking every host: walking sizes from largest down,
    each size contributes its hosts until k hosts are used up.
    """
    facts = listing_facts(model).where(F.col("host_key").isNotNull())
    per_host = facts.groupBy("host_key").agg(F.count(F.lit(1)).cast("long").alias("listings"))
    sizes = per_host.groupBy("listings").agg(F.count(F.lit(1)).cast("long").alias("hosts"))
    everything = Window.partitionBy()
    larger_first = Window.orderBy(F.desc("listings")).rowsBetween(Window.unboundedPreceding, -1)
    share = F.lit(Decimal(fraction)).cast("decimal(10,4)")
    top_k = F.ceil(F.sum("hosts").over(everything).cast("decimal(38,4)") * share).cast("long")
    walked = sizes.withColumns(
        {"_k": top_k, "_before": F.coalesce(F.sum("hosts").over(larger_first), F.lit(0)).cast("long")}
    )
    taken = F.greatest(F.lit(0), F.least(F.col("hosts"), F.col("_k") - F.col("_before")))
    result = walked.agg(
        F.coalesce(F.sum("hosts"), F.lit(0)).cast("long").alias("total_hosts"),
        F.coalesce(F.sum(F.col("hosts") * F.col("listings")), F.lit(0)).cast("long").alias(
            "total_host_linked_listings"
        ),
        F.coalesce(F.max("_k"), F.lit(0)).cast("long").alias("hosts_in_top_10_percent"),
        F.coalesce(F.sum(taken * F.col("listings")), F.lit(0)).cast("long").alias(
            "listings_controlled_by_top_10_percent"
        ),
    )
    return result.withColumn(
        "top_10_percent_listing_share",
        round_to(percentage(F.col("listings_controlled_by_top_10_percent"), F.col("total_host_linked_listings")), 2),
    )


def superhost_status(flag: Column) -> Column:
    """'Superhost', 'Non-Superhost' or 'Unknown' from a three-valued flag."""
    return F.when(flag, F.lit("Superhost")).when(~flag, F.lit("Non-Superhost")).otherwise(F.lit("Unknown"))


def superhost_comparison(model: dict[str, DataFrame]) -> DataFrame:
    """Superhosts, other hosts and unknown status; hostless listings left out."""
    hosts = model["dim_host"].select("host_key", "host_is_superhost")
    facts = listing_facts(model).join(hosts, on="host_key", how="inner")
    grouped = facts.groupBy(superhost_status(F.col("host_is_superhost")).alias("superhost_status")).agg(
        F.count_distinct("host_key").cast("long").alias("host_count"),
        n_rows(),
        *market_measures(),
        round_to(F.avg("detailed_review_count"), 2).alias("average_detailed_review_count"),
    )
    return grouped.orderBy(F.desc("listing_count"), F.asc("superhost_status"))


def review_volume_band(count: Column) -> tuple[Column, Column]:
    """Band label and its report position for a detailed review count."""
    label = (
        F.when(count == 0, F.lit(REVIEW_VOLUME_BANDS[0]))
        .when(count.between(1, 5), F.lit(REVIEW_VOLUME_BANDS[1]))
        .when(count.between(6, 20), F.lit(REVIEW_VOLUME_BANDS[2]))
        .when(count.between(21, 50), F.lit(REVIEW_VOLUME_BANDS[3]))
        .otherwise(F.lit(REVIEW_VOLUME_BANDS[4]))
    )
    position = F.array_position(F.array(*[F.lit(b) for b in REVIEW_VOLUME_BANDS]), label)
    return label, position


def price_by_review_volume(model: dict[str, DataFrame]) -> DataFrame:
    """Price, rating and occupancy across bands of detailed review volume."""
    label, position = review_volume_band(F.col("detailed_review_count"))
    facts = listing_facts(model).withColumns({"review_volume_group": label, "_band": position})
    grouped = facts.groupBy("review_volume_group", "_band").agg(n_rows(), *market_measures())
    return grouped.orderBy("_band").drop("_band")


def _month_names(dates: DataFrame) -> DataFrame:
    return dates.select("year_number", "month_number", "month_name").distinct()


def monthly_review_activity(model: dict[str, DataFrame]) -> DataFrame:
    """Reviews, reviewed listings, reviewers and comment length per month.

    The month is taken from the yyyymmdd date key, so the review fact is
    aggregated before it meets the date dimension; only month rows are joined.
    """
    reviews = model["fact_reviews"].withColumns(
        {
            "year_number": (F.col("date_key") / 10000).cast("int"),
            "month_number": ((F.col("date_key") / 100).cast("int") % 100).cast("int"),
        }
    )
    grouped = reviews.groupBy("year_number", "month_number").agg(
        F.count(F.lit(1)).cast("long").alias("review_count"),
        F.count_distinct("listing_key").cast("long").alias("listings_reviewed"),
        F.count_distinct("reviewer_id").cast("long").alias("unique_reviewers"),
        round_to(F.avg("review_length"), 2).alias("average_review_length"),
    )
    named = grouped.join(F.broadcast(_month_names(model["dim_date"])), on=["year_number", "month_number"], how="inner")
    return named.select(
        "year_number",
        "month_number",
        "month_name",
        "review_count",
        "listings_reviewed",
        "unique_reviewers",
        "average_review_length",
    ).orderBy("year_number", "month_number")


def monthly_availability(model: dict[str, DataFrame]) -> DataFrame:
    """Availability and the occupancy proxy per month over all listing-nights.

    Nights are first counted per date key (partial aggregation collapses the
    fact to one row per day), then rolled up to months.
    """
    per_day = model["fact_calendar"].groupBy("date_key").agg(
        F.count(F.lit(1)).cast("long").alias("observations"),
        count_true(F.col("available")).alias("available"),
        count_false(F.col("available")).alias("unavailable"),
    )
    per_day = per_day.join(
        F.broadcast(model["dim_date"].select("date_key", "year_number", "month_number", "month_name")),
        on="date_key",
        how="inner",
    )
    grouped = per_day.groupBy("year_number", "month_number", "month_name").agg(
        F.sum("observations").cast("long").alias("calendar_observations"),
        F.sum("available").cast("long").alias("available_days"),
        F.sum("unavailable").cast("long").alias("unavailable_days"),
    )
    known = F.col("available_days") + F.col("unavailable_days")
    return grouped.select(
        "year_number",
        "month_number",
        "month_name",
        "calendar_observations",
        "available_days",
        "unavailable_days",
        round_to(percentage(F.col("available_days"), known), 2).alias("availability_rate_percentage"),
        round_to(percentage(F.col("unavailable_days"), known), 2).alias("occupancy_proxy_percentage"),
    ).orderBy("year_number", "month_number")


def minimum_nights_by_room_type(model: dict[str, DataFrame]) -> DataFrame:
    """Stay-length rules per room type."""
    grouped = listing_facts(model).groupBy("room_type").agg(
        n_rows(),
        F.median("minimum_nights").cast("double").alias("median_minimum_nights"),
        round_to(F.avg("minimum_nights"), 2).alias("average_minimum_nights"),
        F.min("minimum_nights").cast("long").alias("lowest_minimum_nights"),
        F.max("minimum_nights").cast("long").alias("highest_minimum_nights"),
    )
    return grouped.orderBy(F.desc("listing_count"), F.asc_nulls_first("room_type"))


def listing_source_coverage(model: dict[str, DataFrame]) -> DataFrame:
    """Coverage of price, rating and occupancy by record source."""
    grouped = listing_facts(model).groupBy("record_source", "has_detailed_record").agg(
        n_rows(),
        F.count("price").cast("long").alias("listings_with_price"),
        F.count("review_scores_rating").cast("long").alias("listings_with_rating"),
        F.count("estimated_occupancy_proxy").cast("long").alias("listings_with_occupancy_proxy"),
    )
    return with_share(grouped).select(
        "record_source",
        "has_detailed_record",
        "listing_count",
        "listing_share_percentage",
        "listings_with_price",
        "listings_with_rating",
        "listings_with_occupancy_proxy",
    ).orderBy(F.desc("listing_count"), F.asc("record_source"))


# The named analyses, in export order.
ANALYSES = {
    "market_overview": market_overview,
    "room_type_performance": room_type_performance,
    "neighbourhood_market_summary": neighbourhood_market_summary,
    "host_segment_summary": host_segment_summary,
    "top_hosts_by_listing_count": top_hosts_by_listing_count,
    "host_market_concentration": host_market_concentration,
    "superhost_comparison": superhost_comparison,
    "price_by_review_volume": price_by_review_volume,
    "monthly_review_activity": monthly_review_activity,
    "monthly_availability": monthly_availability,
    "minimum_nights_by_room_type": minimum_nights_by_room_type,
    "listing_source_coverage": listing_source_coverage,
}
