"""Stretches, price periods, amenities, boundaries and price estimates against direct versions."""

import datetime as dt
import json
import math
import os
import random
import statistics

import pytest

from rentscope.operators.amenities import amenity_prices
from rentscope.operators.boundaries import listing_boundary_check
from rentscope.operators.price_history import listing_price_history
from rentscope.operators.price_model import UNKNOWN_PRICE, predicted_prices
from rentscope.operators.stays import blocked_stretches
from rentscope.plans import queries

DAY = dt.timedelta(days=1)


def test_stretches_run_on_across_months_and_end_at_gaps(spark):
    start = dt.date(2027, 12, 20)
    chance = random.Random(1)
    nights = {(listing, start + n * DAY): chance.random() < 0.2 for listing in (1, 2, 3) for n in range(200) if chance.random() < 0.97}
    rows = [(listing, day, free) for (listing, day), free in nights.items()]
    rows += rows[:50] + [(None, start, False), (4, None, False), (4, start, True), (4, start + DAY, None)]
    chance.shuffle(rows)
    found = blocked_stretches(spark.createDataFrame(rows, "listing_id long, date date, available boolean").repartition(7)).collect()

    expected = set()
    for (listing, day), free in nights.items():
        if not free and nights.get((listing, day - DAY), True):
            last = day
            while not nights.get((listing, last + DAY), True):
                last += DAY
            expected.add((listing, day, last, (last - day).days + 1))
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)
    assert any(first.year < last.year for _, first, last, _ in expected)


def test_blocked_nights_add_up_to_the_calendar_summary(spark, data_dir):
    snapshot = os.path.join(data_dir, "sf0.001")
    total = queries.blocked_stretches(spark, snapshot).groupBy("listing_id").sum("nights")
    summary = {row.listing_id: row.unavailable_days for row in queries.calendar_summary(spark, snapshot).collect()}
    assert dict(map(tuple, total.collect())) == {listing: days for listing, days in summary.items() if days}


def test_price_periods_ignore_order_and_repeats(spark):
    scrapes = [
        (7, "2026-01-01", "$90.00"), (7, "2026-02-01", "$90.00"), (7, "2026-03-01", None), (7, "2026-04-01", ""),
        (7, "2026-05-01", "$1,190.50"), (7, "2026-05-01", "$95"), (7, "2026-05-01", None), (7, "2026-06-01", "$90.00"),
        (8, "2026-02-01", None), (None, "2026-02-01", "$5"), (9, "2026-02-30", "$5"), (9, None, "$5"),
    ]
    expected = [
        (7, dt.date(2026, 1, 1), dt.date(2026, 3, 1), 90.0, False),
        (7, dt.date(2026, 3, 1), dt.date(2026, 5, 1), None, False),
        (7, dt.date(2026, 5, 1), dt.date(2026, 6, 1), 1190.5, False),
        (7, dt.date(2026, 6, 1), None, 90.0, True),
        (8, dt.date(2026, 2, 1), None, None, True),
    ]
    for seed in range(2):
        delivered = scrapes * 2
        random.Random(seed).shuffle(delivered)
        frame = spark.createDataFrame(delivered, "id long, last_scraped string, price string").repartition(5)
        assert sorted(map(tuple, listing_price_history(frame).collect()), key=lambda row: row[:2]) == expected


def test_amenity_medians_equal_direct_ones(spark):
    chance = random.Random(2)
    names = ["Wifi", "Pool", "Sauna", "Küche", "Fast \"wifi\"", "Lift"]
    listings = []
    for number in range(400):
        offered = [name for weight, name in enumerate(names) if chance.random() < 0.97 / (1 + weight) ** 1.5]
        price = None if chance.random() < 0.2 else float(chance.choice([50, 60, 60, 75.5, 120, chance.randrange(20, 300)]))
        listings.append((number, json.dumps([f" {name} " for name in offered] + offered[:1] + [" "]), price))
    listings += [(1000, "no list", 55.0), (1001, None, 56.0), (1002, '["Attic"]', None), (1003, "[]", None)]
    found = {row.amenity: tuple(row)[1:] for row in amenity_prices(spark.createDataFrame(listings, "id long, amenities string, price double")).collect()}

    def median(prices):
        known = [price for price in prices if price is not None]
        return statistics.median(known) if known else None

    assert set(found) == {*names, "Attic"}
    for name in found:
        having = [text not in (None, "no list") and name in [part.strip() for part in json.loads(text)] for _, text, _ in listings]
        assert found[name] == (
            sum(having),
            sum(having) / len(listings),
            median(price for (_, _, price), has in zip(listings, having) if has),
            median(price for (_, _, price), has in zip(listings, having) if not has),
        ), name


def test_an_amenity_of_every_listing_has_no_price_without(spark):
    listings = spark.createDataFrame([(1, '["Wifi"]', 10.0), (2, '["Wifi"]', 20.0)], "id long, amenities string, price double")
    assert [tuple(row) for row in amenity_prices(listings).collect()] == [("Wifi", 2, 1.0, 15.0, None)]
    assert amenity_prices(listings.limit(0)).collect() == []


def contains(rings, x, y):
    """Winding of each ring around the point, as the sum of the angles its edges span."""

    def around(ring):
        turned = 0.0
        for (x1, y1), (x2, y2) in zip(ring, [*ring[1:], ring[0]]):
            turned += math.remainder(math.atan2(y2 - y, x2 - x) - math.atan2(y1 - y, x1 - x), math.tau)
        return abs(turned) > 3

    return around(rings[0]) and not any(map(around, rings[1:]))


def check_boundaries(spark, listings, shapes, features):
    """Compare with a test of every listing against every boundary."""
    found = {row.id: tuple(row)[1:] for row in listing_boundary_check(listings, features).collect()}
    rows = listings.select("id", "neighbourhood_cleansed", "longitude", "latitude").collect()
    assert len(found) == len(rows)
    names = {name for name, _ in shapes if name}
    for row in rows:
        placed = row.longitude is not None and row.latitude is not None
        around = [name for name, rings in shapes if placed and contains(rings, row.longitude, row.latitude)]
        stated = (row.neighbourhood_cleansed or "").strip() or None
        assert found[row.id] == (stated, len(around), stated in around if stated in names else None)
    return found


FEATURES = "properties struct<neighbourhood: string>, geometry struct<coordinates: array<array<array<double>>>>"


def test_listings_are_placed_in_boundaries_of_any_size(spark):
    chance = random.Random(3)

    def star(x, y, size):
        points = [(math.tau * n / 17, size * chance.uniform(0.3, 1)) for n in range(17)]
        ring = [[x + length * math.cos(angle), y + length * math.sin(angle)] for angle, length in points]
        return [*ring, ring[0]]

    shapes = [(f"Area {n % 25}", [star(chance.uniform(-1, 1), chance.uniform(-1, 1), 4.0 ** -(n % 5))]) for n in range(30)]
    shapes[0][1].extend([star(shapes[0][1][0][0][0] - 0.4, 0.1, 0.1), star(0, 0, 0.2)])  # holes
    shapes.append((None, [star(0, 0, 100.0)]))
    places = [(n, f" Area {chance.randrange(30)}", chance.gauss(0, 0.7), chance.gauss(0, 0.7)) for n in range(1500)]
    places += [(-1, "Area 1", None, 0.0), (-2, None, 0.0, 0.0), (-3, "Area 1", 170.0, -80.0)]
    listings = spark.createDataFrame(places, "id long, neighbourhood_cleansed string, longitude double, latitude double")
    features = spark.createDataFrame([((name,), (rings,)) for name, rings in shapes] + [(("Empty",), ([],))], FEATURES)
    found = check_boundaries(spark, listings, shapes, features)
    assert {in_stated for _, _, in_stated in found.values()} == {True, False, None}


def test_snapshot_listings_are_placed_like_by_brute_force(spark, data_dir):
    snapshot = os.path.join(data_dir, "sf0.001")
    features = queries.read_source(spark, snapshot, "neighbourhood_shapes")
    shapes = [(row.properties.neighbourhood.strip(), row.geometry.coordinates) for row in features.collect()]
    check_boundaries(spark, queries._snapshot(spark, snapshot).valid("listing_master"), shapes, features)


LISTINGS = (
    "id long, price double, room_type string, property_type string, neighbourhood_cleansed string, accommodates long, "
    "bedrooms double, bathrooms double, beds double, minimum_nights long, number_of_reviews long, availability_365 long"
)


def test_prices_are_predicted_without_the_listings_own(spark):
    chance = random.Random(4)
    rows = []
    for number in range(1500):
        home, guests = chance.random() < 0.6, chance.randrange(1, 9)
        price = None if number % 9 == 0 else round(math.exp(3.5 + home + 0.1 * guests + chance.gauss(0, 0.5)), 2)
        rows.append((number, price, "Home" if home else "Room", None, f"Area {number % 7}", guests, None, 1.0, None, 2, number % 50, 100))
    found = {row.id: row for row in predicted_prices(spark.createDataFrame(rows, LISTINGS)).collect()}
    assert len(found) == 1500 and all(row.predicted_price > 0 for row in found.values())
    priced = [row for row in found.values() if row.price]
    middle = statistics.median(row.price for row in priced)

    def error(guess):
        return statistics.mean(abs(math.log(guess(row)) - math.log(row.price)) for row in priced)

    assert error(lambda row: row.predicted_price) < 0.8 * error(lambda row: middle)

    changed = [(row[0], 9999.0, *row[2:]) if row[0] == 9 else row for row in rows]
    again = {row.id: row.predicted_price for row in predicted_prices(spark.createDataFrame(changed, LISTINGS)).collect()}
    assert again[9] == pytest.approx(found[9].predicted_price, rel=1e-9)
    assert any(abs(again[n] - found[n].predicted_price) > 1e-6 for n in again)


def test_prices_without_other_priced_listings(spark):
    rows = [(1, 80.0, *[None] * 10), (2, None, *[None] * 10), (3, -5.0, *[None] * 10)]
    found = {row.id: row.predicted_price for row in predicted_prices(spark.createDataFrame(rows, LISTINGS)).collect()}
    assert found[1] == UNKNOWN_PRICE and all(round(price, 6) in (UNKNOWN_PRICE, 80.0) for price in found.values())
    assert predicted_prices(spark.createDataFrame([], LISTINGS)).collect() == []
