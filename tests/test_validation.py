import datetime as dt

from rentscope.operators import model, validation

LISTING_SCHEMA = (
    "id bigint, price double, latitude double, longitude double, minimum_nights bigint,"
    " number_of_reviews bigint, availability_365 bigint"
)


def test_null_price_passes(spark):
    df = spark.createDataFrame([(1, 100.0, 1.30, 103.80, 1, 10, 100), (2, None, 1.31, 103.81, 2, 0, 365)], LISTING_SCHEMA)
    tagged = validation.validate_listings(df)
    assert {r.validation_status for r in tagged.collect()} == {"valid"}
    report = validation.rule_report(tagged, "listing_master", validation.LISTING_RULES).collect()
    assert "missing_price" not in {r.validation_rule for r in report}
    assert all(r.passed for r in report)


def test_negative_price_fails(spark):
    df = spark.createDataFrame([(1, -10.0, 1.30, 103.80, 1, 10, 100), (2, None, 1.31, 103.81, 2, 0, 365)], LISTING_SCHEMA)
    tagged = validation.validate_listings(df)
    row = tagged.where("id = 1").first()
    assert row.validation_status == "invalid" and row.validation_errors == "negative_price"
    report = {r.validation_rule: r for r in validation.rule_report(tagged, "listing_master", validation.LISTING_RULES).collect()}
    assert report["negative_price"].failed_rows == 1 and report["negative_price"].failed_percentage == 50.0


def test_several_failures_in_rule_order_and_bounds(spark):
    df = spark.createDataFrame(
        [
            (None, -1.0, 95.0, 200.0, -1, -1, 400),
            (5, 0.0, 90.0, -180.0, 0, 0, 0),
            (5, 1.0, -90.0, 180.0, 0, 0, 365),
        ],
        LISTING_SCHEMA,
    )
    rows = validation.validate_listings(df).orderBy("price").collect()
    assert rows[0].validation_errors == " | ".join(
        [
            "missing_listing_id",
            "negative_price",
            "invalid_latitude",
            "invalid_longitude",
            "negative_minimum_nights",
            "negative_review_count",
            "invalid_availability_365",
        ]
    )
    assert rows[1].validation_errors == "duplicate_listing_id" == rows[2].validation_errors


def test_duplicate_calendar_key_fails_every_copy(spark):
    calendar = spark.createDataFrame(
        [(1, dt.date(2026, 7, 1), True, 1, 365), (1, dt.date(2026, 7, 1), False, 1, 365)],
        "listing_id bigint, date date, available boolean, minimum_nights bigint, maximum_nights bigint",
    )
    parents = spark.createDataFrame([(1,)], "id bigint")
    tagged = validation.validate_calendar(calendar, parents)
    assert [r.validation_status for r in tagged.collect()] == ["invalid", "invalid"]
    names = validation.calendar_rule_names(calendar.columns)
    report = {r.validation_rule: r.failed_rows for r in validation.rule_report(tagged, "calendar", names).collect()}
    assert report["duplicate_listing_date"] == 2
    assert "negative_calendar_price" not in report


def test_calendar_null_keys_repeat_and_orphans(spark):
    calendar = spark.createDataFrame(
        [(None, None, None, -1, -1), (None, None, True, 1, 1), (7, dt.date(2026, 7, 1), True, 1, 1)],
        "listing_id bigint, date date, available boolean, minimum_nights bigint, maximum_nights bigint",
    )
    parents = spark.createDataFrame([(1,)], "id bigint")
    rows = validation.validate_calendar(calendar, parents).orderBy("minimum_nights").collect()
    assert rows[0].validation_errors == (
        "missing_listing_id | missing_calendar_date | duplicate_listing_date | missing_availability_status"
        " | negative_minimum_nights | negative_maximum_nights"
    )
    assert rows[2].validation_errors == "orphan_listing_id"


def test_orphan_review_fails_and_null_listing_is_missing(spark):
    reviews = spark.createDataFrame(
        [(100, 999, 50, dt.date(2026, 1, 10)), (101, None, 51, dt.date(2026, 1, 11)), (102, 1, 52, None)],
        "id bigint, listing_id bigint, reviewer_id bigint, date date",
    )
    parents = spark.createDataFrame([(1,), (2,)], "id bigint")
    tagged = validation.validate_reviews(reviews, parents)
    errors = {r.id: r.validation_errors for r in tagged.collect()}
    assert errors == {100: "orphan_listing_id", 101: "missing_listing_id", 102: "missing_review_date"}
    report = {r.validation_rule: r.failed_rows for r in validation.rule_report(tagged, "reviews_detailed", validation.REVIEW_RULES).collect()}
    assert report["orphan_listing_id"] == 1


def test_empty_input_reports_zero_percent(spark):
    df = spark.createDataFrame([], LISTING_SCHEMA)
    report = validation.rule_report(validation.validate_listings(df), "listing_master", validation.LISTING_RULES).collect()
    assert len(report) == 8 and all(r.failed_percentage == 0.0 and r.total_rows == 0 for r in report)


def test_neighbourhood_rules(spark):
    df = spark.createDataFrame([("G", None), ("G", "A"), ("G", "A")], "neighbourhood_group string, neighbourhood string")
    rows = validation.validate_neighbourhoods(df).collect()
    errors = sorted(str(r.validation_errors) for r in rows)
    assert errors == ["duplicate_neighbourhood_record", "duplicate_neighbourhood_record", "missing_neighbourhood"]


def test_only_ids_without_a_parent_are_kept_for_the_orphan_check(spark):
    children = spark.createDataFrame([(1,), (2,), (2,), (None,)], "listing_id long")
    parents = spark.createDataFrame([(1,), (1,), (None,)], "id long")
    assert [tuple(row) for row in validation.orphan_keys(children, "listing_id", parents).collect()] == [(2, True)]


def test_only_months_with_repeated_nights_are_searched_for_them(spark):
    rows = [(1, "2026-01-31"), (1, "2026-01-31"), (1, "2026-01-01"), (1, "2026-02-01"), (2, "2026-01-31"), (2, None), (None, None), (None, None)]
    calendar = spark.createDataFrame(rows, "listing_id long, date string").selectExpr("listing_id", "cast(date as date) as date")
    found = validation.crowded_months(calendar).selectExpr("listing_id", "cast(date as string)").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, rows[:3] + rows[-2:]))


def test_a_large_calendar_stays_where_it_is_while_it_is_validated(spark):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    calendar = spark.range(100_000).selectExpr(
        "id div 300 as listing_id", "date_add(date'2026-01-01', cast(id % 300 as int)) as date", "true as available"
    )
    try:
        spark.conf.set(limit, "100k")  # less than Spark expects of any table derived from the calendar
        tagged = validation.validate_calendar(calendar, spark.range(1000))
        plan = tagged._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert tagged.where("validation_status = 'valid'").count() == 100_000
    finally:
        spark.conf.set(limit, before)


def test_nights_stay_where_they_are_beside_many_repeated_ones(spark):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    calendar = spark.range(60_000).selectExpr(
        "id % 30000 div 300 as listing_id", "date_add(date'2026-01-01', cast(id % 300 as int)) as date", "true as available"
    )
    dates = calendar.selectExpr("date as full_date", "1 as date_key").distinct()
    calendar = calendar.selectExpr("*", "1L as minimum_nights", "9L as maximum_nights")
    try:
        spark.conf.set(limit, "1k")  # less than the repeated nights and the listings take
        tagged = validation.validate_calendar(calendar, spark.range(1000))
        fact = model.fact_calendar(calendar, spark.range(1000).selectExpr("id as listing_id", "id + 1 as listing_key"), dates)
        for joined in (tagged, fact):
            plan = joined._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert tagged.where("validation_errors = 'duplicate_listing_date'").count() == fact.count() == 60_000
    finally:
        spark.conf.set(limit, before)
