"""Nightly prices estimated from a listing's other attributes.

Listings are dealt to folds by a hash of their ids. A fold's prices are
predicted by a regression that was trained on all other folds, so no
prediction has seen its own listing's price.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORIES = ["room_type", "property_type", "neighbourhood_cleansed"]
SIZES = ["accommodates", "bedrooms", "bathrooms", "beds", "minimum_nights", "number_of_reviews", "availability_365"]
FEATURES = 1024
UNKNOWN_PRICE = 100.0  # where no other listing shows a price


def price_attributes(listings: DataFrame) -> DataFrame:
    """Listings with `features`: hashed categories, logarithms of sizes, and marks for missing sizes.

    Hashing learns nothing from the data, so no price can leak through it.
    """
    sizes = {}
    for name in SIZES:
        known = F.col(name).isNotNull()
        sizes[f"log_{name}"] = F.when(known, F.log1p(F.least(F.greatest(F.col(name), F.lit(0)), F.lit(10_000)))).otherwise(0.0)
        sizes[f"no_{name}"] = F.when(known, 0.0).otherwise(1.0)
    known = [F.coalesce(name, F.lit("")).alias(name) for name in CATEGORIES]
    prepared = listings.select("id", "price", *known, *[column.alias(name) for name, column in sizes.items()])
    hasher = FeatureHasher(inputCols=[*CATEGORIES, *sizes], outputCol="features", numFeatures=FEATURES)
    return hasher.transform(prepared).select("id", "price", "features")


def predicted_prices(listings: DataFrame, folds: int = 5) -> DataFrame:
    """Every listing's id, own price and predicted price.

    Prices are learned as logarithms, from listings with a price above zero.
    Predictions stay within the range of the prices they were learned from;
    without any such price, UNKNOWN_PRICE is predicted.
    """
    dealt = price_attributes(listings).withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(folds)).cast("int"))
    priced = dealt.where("price > 0").select("fold", F.log("price").alias("log_price"), "features")
    ranges = {row.fold: (row.low, row.high) for row in priced.groupBy("fold").agg(F.min("log_price").alias("low"), F.max("log_price").alias("high")).collect()}
    regression = LinearRegression(labelCol="log_price", predictionCol="log_predicted", regParam=0.01, solver="normal")
    parts = []
    for fold in range(folds):
        asked, others = dealt.where(F.col("fold") == fold), [span for other, span in ranges.items() if other != fold]
        if others:
            model = regression.fit(priced.where(F.col("fold") != fold))
            low, high = min(low for low, _ in others), max(high for _, high in others)
            predicted = F.exp(F.least(F.greatest("log_predicted", F.lit(low)), F.lit(high)))
            parts.append(model.transform(asked).select("id", "price", predicted.alias("predicted_price")))
        else:
            parts.append(asked.select("id", "price", F.lit(UNKNOWN_PRICE).alias("predicted_price")))
    return reduce(DataFrame.union, parts)
