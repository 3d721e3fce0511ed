"""Which neighbourhood boundaries contain each listing.

Boundaries are cut along a grid of square cells, whose size follows that of
the boundary. Each cell keeps only those edges that a line from a point in it
to the east can meet. Listings meet boundaries by equal cells, and the exact
test then follows the few edges of one cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.parsing import strip_text

CELLS_ACROSS = 8  # a boundary spans about as many cells
SIZES = (-20, 6)  # cells measure 2 ** -20 to 2 ** 6 degrees


def ring_edges(ring: Column) -> Column:
    """Every edge of a ring, closed if its last point is not its first."""
    following = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
    return F.zip_with(
        ring, following, lambda a, b: F.struct(a[0].alias("x1"), a[1].alias("y1"), b[0].alias("x2"), b[1].alias("y2"))
    )


def boundary_cells(features: DataFrame) -> DataFrame:
    """One row per boundary and grid cell that it may reach: name, cell, and the edges that matter there."""
    outer = F.col("rings")[0]
    shapes = features.where(F.size("geometry.coordinates") > 0).select(
        strip_text(F.col("properties.neighbourhood")).alias("boundary"),
        F.transform("geometry.coordinates", ring_edges).alias("rings"),
    )
    spans = shapes.select(
        "boundary",
        "rings",
        *[F.array_min(F.transform(outer, lambda edge: edge[f"{axis}1"])).alias(f"{axis}_low") for axis in "xy"],
        *[F.array_max(F.transform(outer, lambda edge: edge[f"{axis}1"])).alias(f"{axis}_high") for axis in "xy"],
    ).where("x_low is not null and y_low is not null")
    extent = F.greatest(F.col("x_high") - F.col("x_low"), F.col("y_high") - F.col("y_low"), F.lit(2.0 ** SIZES[0]))
    level = F.least(F.greatest(F.ceil(F.log2(extent / CELLS_ACROSS)), F.lit(SIZES[0])), F.lit(SIZES[1])).cast("int")
    sized = spans.withColumn("level", level).withColumn("side", F.pow(F.lit(2.0), "level"))
    for axis in "xy":
        steps = F.sequence(F.floor(F.col(f"{axis}_low") / F.col("side")), F.floor(F.col(f"{axis}_high") / F.col("side")))
        sized = sized.withColumn(axis, F.explode(steps))
    west, south = F.col("x") * F.col("side"), F.col("y") * F.col("side")
    reachable = F.transform(
        "rings",
        lambda ring: F.filter(
            ring,
            lambda edge: (F.greatest(edge.y1, edge.y2) >= south)
            & (F.least(edge.y1, edge.y2) <= south + F.col("side"))
            & (F.greatest(edge.x1, edge.x2) >= west),
        ),
    )
    # Without an outer edge to the east, the whole cell lies outside.
    return sized.select("boundary", "level", "x", "y", reachable.alias("rings")).where(F.size(F.col("rings")[0]) > 0)


def inside(rings: Column, x: Column, y: Column) -> Column:
    """Whether a point lies in the first ring and in none of the others: a line to the east meets a ring's edges an odd number of times."""

    def odd(ring: Column) -> Column:
        met = F.filter(
            ring,
            lambda edge: ((edge.y1 > y) != (edge.y2 > y))
            & ((edge.y2 > edge.y1) == ((x - edge.x1) * (edge.y2 - edge.y1) < (y - edge.y1) * (edge.x2 - edge.x1))),
        )
        return F.size(met) % 2 == 1

    return odd(rings[0]) & ~F.exists(F.slice(rings, 2, F.size(rings)), odd)


def listing_boundary_check(listings: DataFrame, features: DataFrame) -> DataFrame:
    """Every listing with the number of boundaries around it, and whether its stated neighbourhood is one of them.

    `in_stated_neighbourhood` is null if no boundary bears the stated name. A
    listing without coordinates lies in none. Boundaries may overlap and have
    holes; those without points are left out.
    """
    cells = boundary_cells(features)
    levels = sorted(row.level for row in cells.select("level").distinct().collect())  # at most one for each of SIZES
    stated = listings.select("id", strip_text(F.col("neighbourhood_cleansed")).alias("neighbourhood_cleansed"), "longitude", "latitude")
    side = F.pow(F.lit(2.0), "level")
    placed = (
        stated.where("longitude is not null and latitude is not null")
        .withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
        .withColumns({"x": F.floor(F.col("longitude") / side), "y": F.floor(F.col("latitude") / side)})
    )
    around = (
        placed.join(cells, ["level", "x", "y"])
        .where(inside(F.col("rings"), F.col("longitude"), F.col("latitude")))
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("around"),
            F.max(F.coalesce(F.col("boundary") == F.col("neighbourhood_cleansed"), F.lit(False))).alias("stated"),
        )
    )
    named = features.select(strip_text(F.col("properties.neighbourhood")).alias("neighbourhood_cleansed")).distinct()
    return (
        stated.join(around, "id", "left")
        .join(named.where("neighbourhood_cleansed is not null").withColumn("named", F.lit(True)), "neighbourhood_cleansed", "left")
        .select(
            "id",
            "neighbourhood_cleansed",
            F.coalesce("around", F.lit(0)).cast("long").alias("containing_features"),
            F.when(F.col("named"), F.coalesce("stated", F.lit(False))).alias("in_stated_neighbourhood"),
        )
    )
