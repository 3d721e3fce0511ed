"""How each listing's price changed from scrape to scrape."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.parsing import parse_date, parse_price


def listing_price_history(scrapes: DataFrame) -> DataFrame:
    """Periods of equal price per listing, from raw listing rows of any number of scrapes.

    A period runs from the first scrape that shows its price (`valid_from`)
    to the first that shows another (`valid_to`, null for the current one). A
    missing price is a price of its own. If one scrape shows several prices,
    the highest counts. Rows without an id or a readable scrape date are left
    out. Rows are first reduced to one per listing and scrape, so neither
    repeated rows nor the order of delivery matter.
    """
    typed = scrapes.select(
        "id",
        parse_date(F.col("last_scraped"), scrapes.schema["last_scraped"].dataType).alias("scraped"),
        parse_price(F.col("price"), scrapes.schema["price"].dataType).alias("price"),
    ).where("id is not null and scraped is not null")
    shown = typed.groupBy("id", "scraped").agg(F.max("price").alias("price"))
    in_order = Window.partitionBy("id").orderBy("scraped")
    before = F.lag(F.struct("price")).over(in_order)
    changes = shown.withColumn("before", before).where("before is null or not (before.price <=> price)")
    return changes.select(
        "id",
        F.col("scraped").alias("valid_from"),
        F.lead("scraped").over(in_order).alias("valid_to"),
        "price",
        F.lead("scraped").over(in_order).isNull().alias("is_current"),
    )
