"""Taking in reviews as they arrive.

Two streaming queries read the same deliveries: one stores every good review
once, the other sets the rest aside with the reasons. Both keep their progress
and the ids they have stored in checkpoints, and Spark's file sink lists a
batch's files only when the batch is complete. A restart therefore neither
loses nor repeats a review, and the store doesn't depend on how deliveries
were cut into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentscope.operators.cleaning import clean_reviews
from rentscope.sources.tables import REVIEW_DETAILS

# Keeps the stored ids on the executors' disks instead of in their heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def delivered_reviews(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the review files that lie, or will arrive, at `path`: a folder, or a pattern of files."""
    reader = spark.readStream.schema(REVIEW_DETAILS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def rejection_reasons() -> Column:
    """Names of the checks that a cleaned review fails, joined by ' | '; null if it is good."""
    failed = [
        F.when(F.col("id").isNull(), "missing_review_id"),
        F.when(F.col("listing_id").isNull(), "missing_listing_id"),
        F.when(F.col("listing_id").isNotNull() & F.col("known").isNull(), "orphan_listing_id"),
        F.when(F.col("date").isNull(), "missing_review_date"),
    ]
    return F.nullif(F.concat_ws(" | ", *failed), F.lit(""))


def start_intake(reviews: DataFrame, listing_ids: DataFrame, folder: str, continuous: bool = False) -> list[StreamingQuery]:
    """Start storing a stream of raw reviews under `folder`, on storage that all machines share.

    `listing_ids` has the known listings in column `id`. By default the
    queries end when they have read everything delivered so far; start them
    again with the same folder to go on from there. A review is good if it has
    an id, a known listing and a readable date. Of rows with the same id the
    first good one is stored, and later ones change nothing. Rejected rows are
    set aside as delivered, each time they come.
    """
    spark = reviews.sparkSession
    known = listing_ids.select(F.col("id").alias("listing_id")).where("listing_id is not null").distinct().withColumn("known", F.lit(True))
    cleaned = clean_reviews(reviews)
    judged = cleaned.join(known, "listing_id", "left").withColumn("rejected_for", rejection_reasons())
    outputs = {
        "reviews": judged.where("rejected_for is null").select(*cleaned.columns).dropDuplicates(["id"]),
        "quarantine": judged.where("rejected_for is not null").select(*cleaned.columns, "rejected_for"),
    }
    trigger = {"processingTime": "1 minute"} if continuous else {"availableNow": True}
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    try:
        return [
            rows.writeStream.format("parquet")
            .option("checkpointLocation", f"{folder}/progress/{name}")
            .trigger(**trigger)
            .start(f"{folder}/{name}")
            for name, rows in outputs.items()
        ]
    finally:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", before)


def take_in(reviews: DataFrame, listing_ids: DataFrame, folder: str) -> None:
    """Store everything delivered so far; raises if either query fails."""
    for query in start_intake(reviews, listing_ids, folder):
        query.awaitTermination()


def stored_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The good reviews stored so far, one row per id."""
    return spark.read.schema(clean_reviews(spark.createDataFrame([], REVIEW_DETAILS)).schema).parquet(f"{folder}/reviews")


def rejected_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The rows set aside so far, with `rejected_for`."""
    kept = clean_reviews(spark.createDataFrame([], REVIEW_DETAILS)).withColumn("rejected_for", F.lit("")).schema
    return spark.read.schema(kept).parquet(f"{folder}/quarantine")
