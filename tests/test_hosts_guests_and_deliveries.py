"""Comparable prices, host groups, returning guests and column checks against direct versions."""

import datetime as dt
import math
import os
import random
import statistics

import pytest

from rentscope.operators import profiling
from rentscope.operators.comparables import comparable_prices
from rentscope.operators.host_groups import operator_groups
from rentscope.operators.retention import guest_retention
from rentscope.plans import queries, stages
from rentscope.sources.layers import Layers
from rentscope.sources.tables import SOURCES, read_source


def metres(one, other):
    (a, b), (c, d) = [map(math.radians, place) for place in (one, other)]
    half = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return math.floor(2 * 6_371_000 * math.asin(math.sqrt(min(half, 1))) + 0.5)


def test_comparables_equal_those_found_among_all_pairs(spark):
    chance = random.Random(5)
    places = [(52.1 + chance.gauss(0, 0.02), 4.3 + chance.gauss(0, 0.02)) for _ in range(150)]
    places += [(52.1, 4.3)] * 30  # one crowded address
    places += [(chance.uniform(-90, 90), chance.choice([-179.999, 179.999, 12.0])) for _ in range(40)] + [(90.0, 5.0), (-90.0, 0.0)]
    rows = [
        (at, chance.choice([None, 0.0, 50.0, 80.5, 120.0, 300.0]), chance.choice(["Entire", "Entire", "Private"]), 2, *place)
        for at, place in enumerate(places)
    ]
    rows += [(900, 70.0, None, 2, 52.1, 4.3), (901, 70.0, "Entire", None, 52.1, 4.3), (902, 70.0, "Entire", 9, 52.1, 4.3)]
    rows += [(903, 70.0, "Entire", 2, None, 4.3)]
    frame = spark.createDataFrame(rows, "id long, price double, room_type string, accommodates long, latitude double, longitude double")
    found = {row.id: tuple(row)[1:] for row in comparable_prices(frame.repartition(3)).collect()}
    assert len(found) == len(rows)
    for own, price, *kind, latitude, longitude in rows:
        others = sorted(
            (metres((latitude, longitude), (row[4], row[5])), row[0], row[1])
            for row in rows
            if None not in (*kind, latitude, row[1], row[4]) and row[0] != own and [row[2], row[3]] == kind
        )[:10]
        median = statistics.median(row[2] for row in others) if others else None
        ratio = price / median if price is not None and median else None
        assert found[own] == (price, len(others), others[-1][0] if others else None, median, ratio), own


def test_hosts_are_grouped_through_chains_of_licences(spark):
    chance = random.Random(6)
    order = chance.sample(range(1000, 1060), 60)  # one long chain in no order
    rows = [(host, f" lic-{at + side} ".upper() if side else f"Lic-{at}") for at, host in enumerate(order) for side in (0, 1)]
    rows += [(host, "HOT 1") for host in range(1, 40)] + [(50, "Exempt"), (51, "exempt"), (52, None), (53, "É9"), (54, "é9"), (None, "HOT 1")]
    found = operator_groups(spark.createDataFrame(rows, "host_id long, license string").repartition(5)).collect()
    total = len(rows) - 1
    expected = {(host, 1000, 60, 120, 100 * 120 / total) for host in order}
    expected |= {(host, 1, 39, 39, 100 * 39 / total) for host in range(1, 40)}
    expected |= {(host, host, 1, 1, 100 / total) for host in range(50, 55)}
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)
    assert operator_groups(spark.createDataFrame([], "host_id long, license string")).count() == 0


def test_returning_guests_are_counted_once_a_year(spark):
    days = [(1, 2020), (1, 2020), (1, 2023), (2, 2020), (3, 2021), (3, 2022), (4, 2022), (None, 2019), (5, None)]
    rows = [(guest, year and dt.date(year, 5, 1)) for guest, year in days]
    found = guest_retention(spark.createDataFrame(rows, "reviewer_id long, date date")).collect()
    assert sorted(map(tuple, found)) == [
        (2020, 2020, 2, 2, 1.0), (2020, 2023, 2, 1, 0.5), (2021, 2021, 1, 1, 1.0), (2021, 2022, 1, 1, 1.0), (2022, 2022, 1, 1, 1.0),
    ]


def test_deliveries_with_other_columns(spark, tmp_path):
    def deliver(folder, changed):
        for name, schema in SOURCES.items():
            frame = spark.createDataFrame([], schema)
            changed.get(name, lambda frame: frame)(frame).write.parquet(str(tmp_path / folder / f"{name}.parquet"))
        return str(tmp_path / folder)

    usable = deliver("usable", {
        "review_details": lambda frame: frame.drop("comments").selectExpr("*", "1.5d as stars"),
        "review_summaries": lambda frame: frame.drop("date"),
    })
    checks = {(row.source, row.column_name): tuple(row)[2:] for row in queries.source_schema_check(spark, usable).collect()}
    assert checks["review_details", "stars"] == (False, "extra", True)
    assert checks["review_details", "comments"] == (False, "missing", True)
    assert checks["review_details", "id"] == (True, "as_declared", True)
    layers = Layers(spark, str(tmp_path / "landed"))
    assert stages.raw_ingest(spark, usable, layers).count() == len(SOURCES)
    assert layers.read("raw", "review_details.parquet").columns == [*SOURCES["review_details"].names, "stars"]
    assert read_source(spark, usable, "review_details").columns == SOURCES["review_details"].names

    unusable = deliver("unusable", {
        "review_details": lambda frame: frame.drop("date").withColumn("listing_id", frame.listing_id.cast("string")),
    })
    checks = queries.source_schema_check(spark, unusable).where("not accepted").select("column_name", "status").collect()
    assert sorted(map(tuple, checks)) == [("date", "missing"), ("listing_id", "other_type")]
    for run in (stages.raw_ingest, stages.cleaning_run):
        with pytest.raises(ValueError, match="listing_id.*date"):
            run(spark, unusable, Layers(spark, str(tmp_path / "refused")))
    assert not os.path.exists(tmp_path / "refused")


def test_distinct_keys_of_any_text_count_as_a_set_does(spark):
    texts = ["2026-01-01", "2026-01-02", "2026-01-02", "2026-01-", "2026-01-0", "2026-01-99", "", "7", "07", "7\n", None, None]
    rows = [(listing, text) for listing in (1, 2, None) for text in texts]
    found = profiling.distinct_keys(spark.createDataFrame(rows, "listing_id long, date string"), ["listing_id", "date"]).first()
    assert (found.rows, found.distinct) == (len(rows), len(set(rows)))
    found = profiling.distinct_keys(spark.createDataFrame(rows, "listing_id long, date string"), ["listing_id"]).first()
    assert (found.rows, found.distinct) == (len(rows), 3)


def test_only_rows_with_a_repeated_key_are_compared_in_full(spark):
    rows = [(1, "2026-01-01", "a"), (1, "2026-01-01", "a"), (1, "2026-01-01", "b"), (1, "2026-01-02", "a"), (2, "2026-01-01", None)]
    rows += [(2, "2026-01-01", None), (None, None, None), (None, None, None), (3, "2026-02-01", "a")]
    table = spark.createDataFrame(rows, "listing_id long, date string, note string")
    compared = profiling.rows_sharing_keys(table, ["listing_id", "date"]).collect()
    assert sorted(map(str, map(tuple, compared))) == sorted(map(str, rows[:-1]))
    for keys in (None, {"Nights": ["listing_id", "date"]}, {"Nights": ["listing_id"]}):
        overview = profiling.dataset_overview({"Nights": table}, keys).collect()
        assert [tuple(row) for row in overview] == [("Nights", 9, 3, 3, 8)]


def test_values_of_a_profile_are_shuffled_once(spark):
    table = spark.createDataFrame([(1, "b"), (2, None), (None, "a"), (10, "b")], "number long, text string")
    profile = profiling.column_profile(table, "Numbers")
    found = [(row.null_count, row.unique_count, row.sample_values) for row in profile.collect()]
    assert found == [(1, 4, "1 | 2 | 10"), (1, 3, "a | b")]
    assert "ReusedExchange" in profile._jdf.queryExecution().executedPlan().toString()


def test_smallest_values_are_found_without_moving_a_group_to_one_task(spark):
    values = spark.range(1000).selectExpr("id % 2 as part", "id as value")
    found = profiling.k_smallest(values, "part", "value", 2)
    assert sorted(map(tuple, found.collect())) == [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)]
    assert "strategy=broadcast" in found._jdf.queryExecution().optimizedPlan().toString()


def test_comparable_listings_are_spread_over_all_tasks(spark):
    rows = [(n, 10.0 + n, "Private room", 2, 1.3 + n / 1e5, 103.8) for n in range(40)]
    listings = spark.createDataFrame(rows, "id long, price double, room_type string, accommodates long, latitude double, longitude double")
    plan = comparable_prices(listings)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" in plan
