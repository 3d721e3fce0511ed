"""Host accounts that belong together because their listings share a licence."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.parsing import strip_text
from rentscope.session import shared_folder


def licence_number(licence: Column) -> Column:
    """The licence in one spelling; null for texts without a digit, which name a category."""
    plain = F.translate(strip_text(licence), string.ascii_uppercase, string.ascii_lowercase)
    return F.when(plain.rlike("[0-9]"), plain)


def smallest_connected(links: DataFrame) -> DataFrame:
    """The smallest id (`low`) that each other id (`high`) is connected to, through any number of links.

    `links` has `high` and `low`, with high > low. Each round points first the
    larger and then the smaller neighbours of every id to its smallest one.
    This keeps all connections, never adds links, and turns long chains into
    stars within a few rounds. Ids that are the smallest of their group, or
    that have no link, have no row.
    """
    shared_folder(links.sparkSession)  # registers the checkpoint folder
    links, before = links.distinct().checkpoint(), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            return links
        before = state
        both = links.select(F.col("high").alias("id"), F.col("low").alias("other")).unionAll(links.select("low", "high"))
        least = both.groupBy("id").agg(F.min("other").alias("least")).withColumn("least", F.least("id", "least"))
        larger = both.where("other > id").join(least, "id").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = smaller.unionAll(least.select("high", "least")).distinct().checkpoint()


def operator_groups(listings: DataFrame) -> DataFrame:
    """One row per host: its group, named after the smallest host in it, and the group's size and market share.

    Hosts are linked if listings of theirs bear the same licence, and links
    chain. Every host of a licence is linked only to the smallest one, so a
    licence that many hosts use gives no more links than it has hosts.
    Listings without a host are left out.
    """
    hosted = listings.where("host_id is not null")
    hosts = hosted.groupBy("host_id").agg(F.count(F.lit(1)).alias("listings"))
    bearing = hosted.select("host_id", licence_number(F.col("license")).alias("licence")).where("licence is not null").distinct()
    first = bearing.groupBy("licence").agg(F.min("host_id").alias("low"))
    links = bearing.join(first, "licence").where("host_id > low").select(F.col("host_id").alias("high"), "low")
    members = hosts.join(smallest_connected(links).withColumnRenamed("high", "host_id"), "host_id", "left").select(
        "host_id", F.coalesce("low", "host_id").alias("group_id"), "listings"
    )
    groups = members.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_hosts"), F.sum("listings").alias("group_listings")
    )
    total = hosts.agg(F.sum("listings")).first()[0]
    share = F.lit(100.0) * F.col("group_listings") / F.lit(total)
    return members.join(groups, "group_id").select(
        "host_id", "group_id", "group_hosts", "group_listings", share.alias("group_listing_share_percentage")
    )
