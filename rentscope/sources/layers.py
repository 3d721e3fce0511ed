"""Parquet layers that pass data between stages.

Each stage writes its outputs once, overwriting, and the next stage reads
them back. Reading back cuts the lineage, so downstream plans stay small and
a lost executor only recomputes from the last written layer; Parquet also
gives later reads column pruning and predicate pushdown.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Calendar nights take less than a byte each, so files split by size alone would give a few tasks most of the rows.
ROWS_PER_FILE = 1_000_000

STAGES = ("raw", "processed", "validated", "quarantine", "enriched", "model", "serving", "reports")


class Layers:
    """Table locations under one root folder, by stage and table name."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def path(self, stage: str, table: str) -> str:
        return os.path.join(self.root, stage, table)

    def write(
        self, df: DataFrame, stage: str, table: str, partition_by: list[str] | None = None
    ) -> DataFrame:
        """Overwrite one table, then return it read back from storage."""
        writer = df.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(stage, table))
        return self.read(stage, table)

    def read(self, stage: str, table: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(stage, table))

    def exists(self, stage: str, table: str) -> bool:
        """Whether a table has been completely written (its commit marker exists)."""
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(os.path.join(self.path(stage, table), "_SUCCESS"))
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))
