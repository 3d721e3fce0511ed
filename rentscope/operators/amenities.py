"""What listings offer, and how prices differ with and without it.

Nearly every listing lacks most amenities, so the listings without one are
never listed. Their median is found by subtraction: if w listings with the
amenity are as cheap as the median or cheaper, the k-th price of the others is
the (k + w)-th price of all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.parsing import strip_text
from rentscope.operators.ranking import ordered_positions


def amenity_names(amenities: Column) -> Column:
    """The different names in a JSON list; text that is no such list has none."""
    names = F.transform(F.from_json(amenities, "array<string>"), strip_text)
    return F.array_distinct(F.filter(names, lambda name: name.isNotNull()))


def middle_places(count: Column) -> tuple[Column, Column]:
    """The two places whose prices' mean is the median; the same one for an odd count."""
    return F.floor((count + 1) / 2), F.floor(count / 2) + 1


def amenity_prices(listings: DataFrame) -> DataFrame:
    """One row per amenity: how many listings have it, and exact median prices with and without.

    Only counts per amenity and price are shuffled, and the places of the
    medians are looked up in the ranking of all prices. Medians are null where
    no listing has a price.
    """
    total, priced = listings.agg(F.count(F.lit(1)), F.count("price")).first()
    ranked = ordered_positions(listings.select("price", "id").where("price is not null"), [("price", True), ("id", True)], "place")
    cheaper = ranked.groupBy("price").agg(F.max("place").alias("up_to"))  # listings at this price or below

    offered = listings.select(F.explode(amenity_names(F.col("amenities"))).alias("amenity"), "price")
    counted = offered.groupBy("amenity", "price").agg(F.count(F.lit(1)).alias("listings")).join(cheaper, "price", "left")
    by_price = Window.partitionBy("amenity").orderBy("price")
    having = F.when(F.col("price").isNotNull(), F.col("listings")).otherwise(0)
    running = counted.withColumns(
        {
            "up_to_here": F.sum(having).over(by_price),
            "with_price": F.sum(having).over(Window.partitionBy("amenity")),
        }
    )
    with_places = middle_places(F.col("with_price"))
    without_places = middle_places(F.lit(priced) - F.col("with_price"))

    def price_at(place: Column) -> Column:
        return F.min(F.when(F.col("price").isNotNull() & (F.col("up_to_here") >= place), F.col("price")))

    def place_among_all(place: Column) -> Column:
        skipped = F.max(F.when(F.col("up_to") - F.col("up_to_here") < place, F.col("up_to_here")))
        return F.coalesce(skipped, F.lit(0)) + F.max(place)

    medians = running.groupBy("amenity").agg(
        F.sum("listings").alias("listing_count"),
        ((price_at(with_places[0]) + price_at(with_places[1])) / 2).alias("median_price_with"),
        F.max("with_price").alias("with_price"),
        place_among_all(without_places[0]).alias("lower"),
        place_among_all(without_places[1]).alias("upper"),
    )
    for side in ("lower", "upper"):
        medians = medians.join(ranked.select(F.col("place").alias(side), F.col("price").alias(f"{side}_price")), side, "left")
    others = F.when(F.col("with_price") < priced, (F.col("lower_price") + F.col("upper_price")) / 2)
    return medians.select(
        "amenity",
        "listing_count",
        (F.col("listing_count") / total).alias("listing_share"),
        "median_price_with",
        others.alias("median_price_without"),
    )
