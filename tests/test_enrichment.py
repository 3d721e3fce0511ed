import datetime as dt

from pyspark.sql import functions as F

from rentscope.operators import enrichment


def test_host_segments(spark):
    df = spark.createDataFrame([(v,) for v in [1, 3, 10, 25, None, 0, 2, 5, 6, 20, 21]], "size bigint")
    got = [r[0] for r in df.select(enrichment.host_segment(F.col("size"))).collect()]
    assert got == [
        "Single Listing", "Small Portfolio", "Medium Portfolio", "Large Operator", "Unknown", "Unknown",
        "Small Portfolio", "Small Portfolio", "Medium Portfolio", "Medium Portfolio", "Large Operator",
    ]
    fractional = spark.createDataFrame([(5.5,)], "size double")
    assert fractional.select(enrichment.host_segment(F.col("size"))).first()[0] == "Unknown"


def test_calendar_summary(spark):
    rows = [
        (1, dt.date(2026, 7, 1), True, 1, 365),
        (1, dt.date(2026, 7, 2), False, 1, 365),
        (1, dt.date(2026, 7, 3), False, 1, 365),
        (2, dt.date(2026, 7, 1), True, 2, 30),
        (2, dt.date(2026, 7, 2), True, 2, 30),
        (3, dt.date(2026, 7, 2), None, 4, 30),
    ]
    df = spark.createDataFrame(rows, "listing_id bigint, date date, available boolean, minimum_nights bigint, maximum_nights bigint")
    summary = {r.listing_id: r for r in enrichment.calendar_summary(df).collect()}
    one = summary[1]
    assert (one.calendar_days, one.available_days, one.unavailable_days) == (3, 1, 2)
    assert abs(one.estimated_occupancy_proxy - 2 / 3) < 1e-12
    assert summary[3].estimated_occupancy_proxy is None and summary[3].missing_availability_days == 1


def test_review_summary(spark):
    rows = [
        (10, 1, 100, dt.date(2026, 1, 1), 20),
        (11, 1, 101, dt.date(2026, 2, 1), 40),
        (12, 2, 102, dt.date(2026, 3, 1), 30),
    ]
    df = spark.createDataFrame(rows, "id bigint, listing_id bigint, reviewer_id bigint, date date, review_length bigint")
    summary = {r.listing_id: r for r in enrichment.review_summary(df).collect()}
    assert summary[1].detailed_review_count == 2 and summary[1].unique_reviewer_count == 2
    assert summary[1].average_review_length == 30.0


def test_enrich_listings_derived_columns(spark):
    listings = spark.createDataFrame(
        [
            (1, 100.0, 0.0, 2, dt.date(2026, 6, 29), dt.date(2020, 6, 29), "Entire home/apt", 3),
            (2, 60.0, 2.0, 0, None, dt.date(2027, 1, 1), None, 1),
            (3, 50.0, 1.0, 1, dt.date(2026, 6, 29), dt.date(2026, 6, 28), "Private room", 2),
        ],
        "id bigint, price double, bedrooms double, accommodates bigint, last_scraped date, host_since date,"
        " room_type string, calculated_host_listings_count bigint",
    )
    cal = spark.createDataFrame([(1, 365)], "listing_id bigint, calendar_days bigint")
    rev = spark.createDataFrame(
        [(1, 4, dt.date(2026, 6, 1)), (3, 2, dt.date(2026, 6, 1))],
        "listing_id bigint, detailed_review_count bigint, last_detailed_review_date date",
    )
    rows = {r.id: r for r in enrichment.enrich_listings(listings, cal, rev, "2026-06-29").collect()}
    assert rows[1].price_per_bedroom is None and rows[1].price_per_guest == 50.0
    assert rows[1].host_tenure_years == 6.0 and rows[1].reviews_per_host_year == 4 / 6.0
    assert rows[2].analysis_snapshot_date == dt.date(2026, 6, 29) and rows[2].host_tenure_years is None
    assert rows[2].detailed_review_count == 0 and rows[2].has_detailed_reviews is False
    assert rows[2].is_entire_home is None and rows[2].has_calendar_record is False
    assert rows[3].host_tenure_years == 0.0 and rows[3].reviews_per_host_year is None
    assert rows[1].days_since_last_review == 28 and rows[1].host_segment == "Small Portfolio"


def test_calendar_summary_counts_dates_once_and_weighs_night_rules(spark):
    rows = [(1, "2026-01-31", True, 1), (1, "2026-01-31", False, 9), (1, "2026-02-01", None, 1), (1, None, True, 2), (None, None, None, None)]
    nights = spark.createDataFrame(rows, "listing_id long, date string, available boolean, minimum_nights long")
    nights = nights.selectExpr("listing_id", "cast(date as date) as date", "available", "minimum_nights", "minimum_nights as maximum_nights")
    found = enrichment.calendar_summary(nights)
    summary = {row.listing_id: row for row in found.collect()}
    listing, missing = summary[1], summary[None]
    assert (listing.calendar_days, listing.availability_observations, listing.missing_availability_days) == (2, 3, 1)
    assert (listing.median_minimum_nights, listing.available_days, listing.unavailable_days) == (1.5, 2, 1)
    assert (missing.calendar_days, missing.median_minimum_nights, missing.estimated_occupancy_proxy) == (0, None, None)
    # No step groups by single nights or keeps a set of a listing's dates.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "distinct" not in plan.lower() and "Expand" not in plan


def test_medians_are_not_taken_for_every_distinct_value(spark):
    rows = [(1, 10, 5, 8), (1, 11, 5, 4), (1, 11, None, 6), (None, 12, 7, 3), (None, None, 7, None)]
    reviews = spark.createDataFrame(rows, "listing_id bigint, id bigint, reviewer_id bigint, review_length bigint")
    summary = enrichment.review_summary(reviews.withColumn("date", F.lit(dt.date(2026, 7, 1))))
    found = summary.select("listing_id", "detailed_review_count", "unique_reviewer_count", "median_review_length")
    assert {tuple(row) for row in found.collect()} == {(1, 2, 1, 6.0), (None, 1, 1, 3.0)}
    # Distinct counts repeat rows; no aggregation may do so and keep medians too.
    plan = summary._jdf.queryExecution().optimizedPlan().toString().splitlines()
    medians = [line for line in plan if "percentile(" in line]
    assert medians and not [line for line in medians if "gid" in line]
