"""End-to-end checks on the smallest snapshot: oracles, invariants and stage gates."""

import datetime as dt
import math
import os

import duckdb
import pytest

from rentscope.operators.oracle_sql import ORACLES
from rentscope.plans import queries

TABLES = [
    "listing_details",
    "listing_summaries",
    "calendar_days",
    "review_details",
    "review_summaries",
    "neighbourhood_list",
    "neighbourhood_shapes",
]


@pytest.fixture(scope="module")
def snapshot(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def duck(snapshot):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{snapshot}/{t}.parquet')")
    return con


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = None if math.isnan(v) else round(v, 6)
        elif isinstance(v, dt.datetime):
            v = v.date()
        out.append(v)
    return tuple(out)


def _sorted(rows):
    return sorted((_norm(r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b):
    # Rounded measures may differ by one unit in the last place when the two
    # engines sum floating-point values in a different order.
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 0.0100001 + 1e-9 * abs(b)
    return a == b


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_oracle(spark, snapshot, duck, name):
    want = _sorted(duck.execute(ORACLES[name]).fetchall())
    got = _sorted(getattr(queries, name)(spark, snapshot).collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)), (g, w)


def test_quarantine_keeps_every_row(spark, snapshot):
    report = queries.validation_run(spark, snapshot).collect()
    assert len(report) == 22
    for dataset in ("listing_master", "calendar", "reviews_detailed", "neighbourhoods"):
        tagged = getattr(queries, {"listing_master": "validate_listings", "calendar": "validate_calendar",
                                   "reviews_detailed": "validate_reviews", "neighbourhoods": "validate_neighbourhoods"}[dataset])
        rows = tagged(spark, snapshot)
        total = [r.total_rows for r in report if r.dataset == dataset][0]
        assert rows.count() == total


def test_star_schema_gates_pass_and_keys_are_dense(spark, snapshot):
    checks = queries.star_schema_build(spark, snapshot).collect()
    assert len(checks) == 9 and all(r.passed for r in checks)
    for name, key in (("dim_host", "host_key"), ("dim_listing", "listing_key"), ("dim_neighbourhood", "neighbourhood_key")):
        keys = sorted(r[0] for r in getattr(queries, name)(spark, snapshot).select(key).collect())
        assert keys == list(range(1, len(keys) + 1))


def test_enrichment_keeps_listing_count(spark, snapshot):
    valid = queries.validate_listings(spark, snapshot).where("validation_status = 'valid'").count()
    assert queries.enrichment_run(spark, snapshot).count() == valid


def test_csv_report_round_trip_is_identical(spark, snapshot):
    original = _sorted(queries.room_type_performance(spark, snapshot).collect())
    assert _sorted(queries.csv_report_roundtrip(spark, snapshot).collect()) == original


def test_serving_reconciles(spark, snapshot):
    assert all(r.passed for r in queries.serving_reconciliation(spark, snapshot).collect())
    lineage = queries.serving_build(spark, snapshot).first()
    assert lineage.source_listing_rows == lineage.dashboard_listing_rows


def test_top_hosts_ties_are_broken_by_host_id(spark, snapshot):
    rows = queries.top_hosts_by_listing_count(spark, snapshot).collect()
    order = [(-r.listing_count, r.host_id) for r in rows]
    assert order == sorted(order)
