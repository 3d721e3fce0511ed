"""Each listing's price against its nearest comparable listings.

Places are points on a sphere of radius 1, cut into cubes of doubling size. A
listing looks at the smallest cube around it that holds enough comparable
listings. The nearest ones then lie within that cube's diagonal, so the next
larger size needs only the cube around the listing and those that touch it, and
of their listings only those within that diagonal.
This holds at the poles and the date line too, and no listing meets all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH = 6_371_000  # metres
SIZES = 21  # the smallest cubes are 2 ** -19 wide, about 12 metres; those of the last size hold the sphere
KIND = ["room_type", "accommodates"]


def cube(size: Column, step: Column | None = None) -> list[Column]:
    """The cube around a point, or the one `step` cubes away, as three whole numbers."""
    found = [F.floor((F.col(axis) + 1) / F.pow(F.lit(2.0), size - 19)) for axis in "xyz"]
    return [(at if step is None else at + step[axis]).alias(f"{axis}_cube") for at, axis in zip(found, "xyz")]


def metres_between(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance in whole metres, from coordinates in degrees."""
    across = F.pow(F.sin(F.radians(other_latitude - latitude) / 2), 2) + F.cos(F.radians(latitude)) * F.cos(
        F.radians(other_latitude)
    ) * F.pow(F.sin(F.radians(other_longitude - longitude) / 2), 2)
    return F.round(2 * EARTH * F.asin(F.sqrt(F.least(across, F.lit(1.0))))).cast("long")


def comparable_prices(listings: DataFrame, count: int = 10) -> DataFrame:
    """The median price of the `count` nearest other listings with a price, the same room type and the same capacity.

    One row per listing: `id`, `price`, `comparable_count`, `farthest_metres`,
    `comparable_median_price` and `price_ratio`. Distances are whole metres,
    and ties go to the smaller id. Listings without a room type, capacity or
    place have no comparables and are none. Of listings at exactly the same
    place only the first `count` + 1 by id can be among the nearest, so a
    crowded address costs no more than any other.
    """
    radians = {axis: F.radians(axis) for axis in ("latitude", "longitude")}
    placed = listings.select("id", "price", *KIND, "latitude", "longitude").dropna(subset=["id", *KIND, "latitude", "longitude"])
    placed = placed.withColumns(
        {
            "x": F.cos(radians["latitude"]) * F.cos(radians["longitude"]),
            "y": F.cos(radians["latitude"]) * F.sin(radians["longitude"]),
            "z": F.sin(radians["latitude"]),
        }
    )
    address = Window.partitionBy(*KIND, "latitude", "longitude").orderBy("id")
    priced = placed.where("price is not null").withColumn("place", F.row_number().over(address)).where(F.col("place") <= count + 1)

    cubes = ["size", "x_cube", "y_cube", "z_cube"]
    sizes = F.explode(F.sequence(F.lit(0), F.lit(SIZES))).alias("size")
    offered = priced.select("*", sizes).select("*", *cube(F.col("size")))
    full = offered.groupBy(*KIND, *cubes).agg(F.count(F.lit(1)).alias("held")).where(F.col("held") > count).drop("held")
    around = placed.select("id", *KIND, "x", "y", "z", sizes).where(F.col("size") < SIZES).select("*", *cube(F.col("size")))
    enough = around.join(full, [*KIND, *cubes]).groupBy("id").agg(F.min("size").alias("enough"))

    steps = F.array(*[F.lit(step) for step in (-1, 0, 1)])
    near = placed.join(enough, "id", "left").withColumn("size", F.coalesce("enough", F.lit(SIZES - 1)) + 1)
    # Two metres more than the diagonal, as distances are compared in whole metres.
    near = near.withColumn("reach", F.sqrt(F.lit(3.0)) * F.pow(F.lit(2.0), F.col("enough") - 19) + 2 / EARTH)
    for axis in "xyz":
        near = near.withColumn(f"{axis}_step", F.explode(steps))
    step = {axis: F.col(f"{axis}_step") for axis in "xyz"}
    near = near.select(
        F.col("id").alias("own"), F.col("latitude").alias("own_latitude"), F.col("longitude").alias("own_longitude"),
        *[F.col(axis).alias(f"own_{axis}") for axis in "xyz"], "reach", *KIND, "size", *cube(F.col("size"), step),
    )
    # These rows are small but meet many others, so they are spread over all tasks whatever their size in bytes.
    tasks = int(listings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = near.repartition(tasks, *KIND, *cubes)
    apart = sum((F.pow(F.col(axis) - F.col(f"own_{axis}"), 2) for axis in "xyz"), F.lit(0.0))
    within = F.col("reach").isNull() | (apart <= F.col("reach") * F.col("reach"))
    distance = metres_between(*map(F.col, ("own_latitude", "own_longitude", "latitude", "longitude")))
    met = near.join(offered, [*KIND, *cubes]).where((F.col("id") != F.col("own")) & within).select("own", "id", "price", distance.alias("metres"))
    nearest = Window.partitionBy("own").orderBy("metres", "id")
    chosen = met.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count)
    compared = chosen.groupBy(F.col("own").alias("id")).agg(
        F.count(F.lit(1)).alias("comparable_count"),
        F.max("metres").alias("farthest_metres"),
        F.median("price").alias("comparable_median_price"),
    )
    median = F.col("comparable_median_price")
    return listings.select("id", "price").join(compared, "id", "left").select(
        "id", "price", F.coalesce("comparable_count", F.lit(0).cast("long")).alias("comparable_count"), "farthest_metres",
        "comparable_median_price", F.when(median != 0, F.col("price") / median).alias("price_ratio"),
    )
