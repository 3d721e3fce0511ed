"""Unbroken stretches of unavailable nights.

A long stretch is more likely a blocked calendar than a row of stays, so the
stretches tell how far unavailable nights can stand for occupancy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def blocked_stretches(calendar: DataFrame) -> DataFrame:
    """One row per stretch of consecutive unavailable nights: its first and last night and length.

    Each listing's nights of a month become one bit mask before any shuffle,
    so what moves is a row per listing and month, however many rows a listing
    has. Stretches are read off the masks and joined where one month's ends on
    the night before the next one's begins. Repeated rows count once; rows
    without a date, listing or known availability end a stretch.
    """
    blocked = calendar.where("not available and listing_id is not null and date is not null")
    bit = F.expr("shiftleft(1L, day(date) - 1)")
    months = blocked.groupBy("listing_id", F.trunc("date", "month").alias("month")).agg(F.bit_or(bit).alias("nights"))

    def days(mask: str) -> F.Column:
        return F.filter(F.sequence(F.lit(0), F.lit(30)), lambda day: F.getbit(F.expr(mask), day) == 1)

    ends = F.arrays_zip(days("nights & ~shiftleft(nights, 1)").alias("first"), days("nights & ~shiftright(nights, 1)").alias("last"))
    parts = months.select("listing_id", "month", F.explode(ends).alias("part")).select(
        "listing_id",
        F.date_add("month", F.col("part.first")).alias("first_night"),
        F.date_add("month", F.col("part.last")).alias("last_night"),
    )
    in_order = Window.partitionBy("listing_id").orderBy("first_night")
    continues = F.lag("last_night").over(in_order) == F.date_sub("first_night", 1)
    begun = parts.withColumn("begins", F.when(continues, 0).otherwise(1))
    return (
        begun.withColumn("stretch", F.sum("begins").over(in_order))
        .groupBy("listing_id", "stretch")
        .agg(F.min("first_night").alias("first_night"), F.max("last_night").alias("last_night"))
        .select(
            "listing_id", "first_night", "last_night",
            (F.date_diff("last_night", "first_night") + 1).cast("long").alias("nights"),
        )
    )
