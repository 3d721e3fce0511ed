"""Headed CSV reports: write a result, read it back typed.

A report is read with the result's declared schema, so numbers, booleans,
dates and nulls come back as they were written. A report that was never
written reads as an empty table with that schema rather than failing, which
lets optional inputs of a later stage be absent.

An empty field means null, as most CSV readers expect; results never hold
empty strings, since cleaning turns blank text into null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Options shared by writer and reader so that text with commas, quotes and
# newlines, and empty versus null strings, survive the round trip.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write a result as one headed CSV report, overwriting.

    Reports are small result tables, so they are written as a single file
    for readers outside Spark; large tables belong in Parquet layers.
    """
    df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_csv_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report with an explicit schema; a missing report is empty."""
    if not _path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


# Text tokens that scraped CSV exports use for a missing value; an exact
# match becomes null, as common CSV readers treat them.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def read_csv_source(spark: SparkSession, path: str, schema: StructType, multiline: bool = True) -> DataFrame:
    """Read a raw headed CSV export (optionally gzipped) with a declared schema.

    Quoted fields may hold commas, doubled quotes and newlines. Text columns
    are read as text and the missing-value tokens become null. Gzipped or
    multi-line files cannot be split, so parallelism comes from the number
    of files.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.types import StringType

    options = dict(CSV_OPTIONS)
    options["multiLine"] = "true" if multiline else "false"
    options.pop("nullValue")
    raw = spark.read.schema(schema).options(**options).csv(path)
    projected = [
        F.when(~F.col(f.name).isin(NULL_TOKENS), F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType)
        else F.col(f.name)
        for f in schema.fields
    ]
    return raw.select(*projected)
