"""Whitening of whole-number vectors that repeat.

Equal vectors are grouped first, so that all later work is done once for each
distinct vector. Its weight in the fit is one, or the number of its copies.
Tasks multiply centred vectors into partial covariances, Spark adds these up
row by row, and the driver only sees the finished matrix, whose size depends
on the number of dimensions alone. Results are joined back to all rows.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT = 1000  # a vector with more than one thousandth of all rows is joined by broadcast


def stacked(column: pa.Array) -> np.ndarray:
    """Arrow lists of one length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def column_sums(frame: DataFrame) -> np.ndarray:
    """Weighted sums of `vector` over all rows, by dimension; exact for whole numbers."""
    kind = frame.schema["vector"].dataType.elementType.simpleString()

    def run(batches):
        total = 0
        for batch in batches:
            total += batch.column(1).to_numpy() @ stacked(batch.column(0))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["i", "total"])

    sums = frame.select("vector", "weight").mapInArrow(run, f"i int, total {kind}").groupBy("i").agg(F.sum("total"))
    return np.array([total for _, total in sorted(sums.collect())])


def covariance(frame: DataFrame, weight: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums and covariance of `vector`, with `weight` as divisor; centred before multiplying."""
    sums = column_sums(frame)
    mean = sums / weight

    def run(batches):
        total = 0
        for batch in batches:
            centred = stacked(batch.column(0)) - mean
            total += (centred * batch.column(1).to_numpy()[:, None]).T @ centred
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["i", "products"])

    def add(table: pa.Table) -> pa.Table:
        total = stacked(table.column("products").combine_chunks()).sum(axis=0)
        return pa.table({"i": table.column("i")[:1], "products": [total]})

    schema = "i int, products array<double>"
    products = frame.select("vector", "weight").mapInArrow(run, schema).groupBy("i").applyInArrow(add, schema)
    return sums, np.array([row for _, row in sorted(products.collect())]) / weight


def whiten(vectors: DataFrame, key: str, vector: str, folder: str, components: int = 4, by_copies: bool = False) -> DataFrame:
    """The first whitened components of every vector, one row for each.

    `vector` is an array of long without nulls; shorter ones count as ending
    in zeros. Components are eigenvectors of the covariance, numbered by
    falling eigenvalue. Every distinct vector has weight one in the fit, or its
    number of copies with `by_copies`. Distinct vectors are kept under
    `folder`, a new folder that all machines share.

    Returns `key`, `component`, the fit's total weight `n`, `deviation` (sum
    over dimensions of (n * x - S)^2 with S the weighted sums, exact),
    `whitened`, `explained` (the eigenvalue's share of the total variance) and
    `identity_error` (largest entry by which the covariance of all whitened
    vectors differs from the identity). Rows with a null vector are left out;
    null and repeated keys are kept; other columns are ignored. In a direction
    without variance, `whitened` is null. No rows give no rows.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")).where("vector is not null")
    width = given.agg(F.max(F.size("vector"))).first()[0] or 0
    missing = F.array_repeat(F.lit(0).cast("long"), width - F.size("vector"))
    given = given.withColumn("vector", F.when(F.size("vector") < width, F.concat("vector", missing)).otherwise(F.col("vector")))

    weight = F.col("copies") if by_copies else F.lit(1).cast("long")
    given.groupBy("vector").agg(F.count(F.lit(1)).alias("copies")).withColumn("weight", weight).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    copies, n = distinct.agg(F.sum("copies"), F.sum("weight")).first()
    result = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not n or not width:
        kind = vectors.schema[key].dataType.simpleString()
        return spark.createDataFrame([], f"`{key}` {kind}, {result}")

    sums, matrix = covariance(distinct, n)
    values, directions = np.linalg.eigh(matrix)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    trace = float(np.trace(matrix))
    varied = int((values > 1e-12 * trace).sum()) if trace > 0 else 0
    scaled = directions[:, :varied] / np.sqrt(values[:varied])
    mean, exact_sums = sums / n, [int(s) for s in sums]
    squared_sums = sum(s * s for s in exact_sums)

    def project(batches):
        for batch in batches:
            x = stacked(batch.column(0))
            # Python's integers: these products may pass 64 bits.
            exact = x.astype(object)
            deviation = n * n * (exact * exact).sum(axis=1) - 2 * n * (exact @ np.array(exact_sums, object)) + squared_sums
            columns = [batch.column(0), batch.column(1), batch.column(2)]
            columns.append(pa.array(map(Decimal, deviation), pa.decimal128(38)))
            columns.append(pa.array(list((x - mean) @ scaled), pa.list_(pa.float64())))
            yield pa.RecordBatch.from_arrays(columns, ["vector", "copies", "weight", "deviation", "whitened"])

    schema = "vector array<long>, copies long, weight long, deviation decimal(38,0), whitened array<double>"
    distinct.select("vector", "copies", "weight").mapInArrow(project, schema).write.parquet(f"{folder}/whitened")
    whitened = spark.read.parquet(f"{folder}/whitened")
    error = None
    if varied:
        _, identity = covariance(whitened.select(F.col("whitened").alias("vector"), "weight"), n)
        error = float(np.abs(identity - np.eye(varied)).max())

    # Fewer than HOT vectors can each hold that share of the rows.
    hot = F.col("copies") * HOT > copies
    found = whitened.select("vector", "deviation", "whitened", hot.alias("hot"))
    frequent = F.broadcast(found.where("hot").drop("hot"))
    rows = given.join(frequent, "vector").unionByName(
        given.join(frequent, "vector", "left_anti").join(found.where("not hot").drop("hot"), "vector")
    )
    shares = F.array(*[F.lit(float(value) / trace if trace > 0 else None).cast("double") for value in values])
    return rows.select(F.col("key").alias(key), "deviation", "whitened", F.posexplode(shares).alias("at", "explained")).select(
        key,
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.get("whitened", F.col("at")).alias("whitened"),
        "explained",
        F.lit(error).cast("double").alias("identity_error"),
    )
