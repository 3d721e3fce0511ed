from rentscope.operators import cleaning


def test_listing_master_appends_summary_only_ids(spark):
    detailed = spark.createDataFrame([(1, "A", "Area A"), (2, "B", "Area B")], "id bigint, name string, neighbourhood_cleansed string")
    summary = spark.createDataFrame(
        [(1, "A", "Area A"), (2, "B", "Area B"), (3, "C", "Area C")], "id bigint, name string, neighbourhood string"
    )
    rows = {r.id: r for r in cleaning.listing_master(detailed, summary).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert [rows[i].record_source for i in (1, 2, 3)] == ["detailed", "detailed", "summary_only"]
    assert rows[3].neighbourhood_cleansed == "Area C" and rows[3].has_detailed_record is False


def test_listing_master_keeps_latest_scrape_and_never_mixes_fields(spark):
    import datetime as dt

    schema = "id bigint, price double, last_scraped date, source string"
    detailed = spark.createDataFrame(
        [
            (1, None, dt.date(2026, 6, 29), "city scrape"),
            (1, 80.0, dt.date(2026, 3, 30), "previous scrape"),
            (2, 50.0, dt.date(2026, 6, 29), "city scrape"),
            (2, 50.0, dt.date(2026, 6, 29), "city scrape"),
            (None, 10.0, dt.date(2026, 6, 29), "city scrape"),
            (None, 11.0, dt.date(2026, 6, 29), "city scrape"),
        ],
        schema,
    )
    summary = spark.createDataFrame([(1, 99.0)], "id bigint, price double")
    rows = cleaning.listing_master(detailed, summary).collect()
    by_id = {r.id: r for r in rows}
    assert len(rows) == 3
    assert by_id[1].price is None and by_id[1].last_scraped == dt.date(2026, 6, 29)
    assert by_id[2].price == 50.0


def test_clean_reviews_length_counts_code_points(spark):
    df = spark.createDataFrame(
        [(1, 10, "2026-01-01", 5, " Ann ", "  héllo 😀 "), (1, 11, "bad", 6, "", None)],
        "listing_id bigint, id bigint, date string, reviewer_id bigint, reviewer_name string, comments string",
    )
    rows = cleaning.clean_reviews(df).orderBy("id").collect()
    assert rows[0].comments == "héllo 😀" and rows[0].review_length == 7 and rows[0].reviewer_name == "Ann"
    assert rows[1].comments is None and rows[1].review_length == 0 and rows[1].date is None


def test_clean_neighbourhoods_collapses_trimmed_repeats(spark):
    df = spark.createDataFrame(
        [("North", " Alpha "), ("North", "Alpha"), (None, "Beta"), (None, "Beta"), ("", " ")],
        "neighbourhood_group string, neighbourhood string",
    )
    rows = [tuple(r) for r in cleaning.clean_neighbourhoods(df).collect()]
    assert len(rows) == 3 and set(rows) == {(None, None), (None, "Beta"), ("North", "Alpha")}
