"""How many guests come back in later years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def guest_retention(reviews: DataFrame) -> DataFrame:
    """Guests by the year of their first review, and the share of them that reviews in each year.

    A guest is a `reviewer_id`. Only a guest's distinct years are shuffled, so
    neither busy guests nor repeated reviews weigh on one task. Reviews
    without a guest or a date are left out. Years in which nobody of a cohort
    writes have no row.
    """
    dated = reviews.where("reviewer_id is not null and date is not null")
    guests = dated.groupBy("reviewer_id").agg(F.collect_set(F.year("date")).alias("years"))
    active = (
        guests.select(F.array_min("years").alias("cohort_year"), F.explode("years").alias("review_year"))
        .groupBy("cohort_year", "review_year")
        .agg(F.count(F.lit(1)).alias("active_guests"))
    )
    # All guests of a cohort are active in its first year. One row per pair of years is left here.
    cohort = F.max(F.when(F.col("review_year") == F.col("cohort_year"), F.col("active_guests")))
    sized = active.withColumn("cohort_guests", cohort.over(Window.partitionBy("cohort_year")))
    share = F.col("active_guests") / F.col("cohort_guests")
    return sized.select("cohort_year", "review_year", "cohort_guests", "active_guests", share.alias("active_share"))
