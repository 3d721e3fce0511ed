"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Result = TypeVar("Result")

# Rows of a few short columns that every machine can hold; they take about 100 bytes each.
HELD_ROWS = 2_000_000

# Settings every job assumes: ANSI semantics, UTC dates, adaptive execution.
JOB_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "rentscope") -> SparkSession:
    """A local session for development and tests, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, registered with the context.

    It is read from `spark.checkpoint.dir`, or else is the one that the
    application has set on its context. Only a local session with neither
    gets a private folder under the system temporary directory.
    """
    context = spark.sparkContext
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not shared and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(shared or tempfile.mkdtemp(prefix="rentscope-"))
    return shared or context.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """A fresh folder for this run under the shared checkpoint folder."""
    return os.path.join(shared_folder(spark), f"run-{uuid.uuid4().hex[:12]}")


def together(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run steps that do not need each other at the same time; their results in order.

    Tasks of one job then fill the cores that the last tasks of another leave
    idle. Every step ends before the first error is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in running]


def stored(df: DataFrame) -> DataFrame:
    """The rows, computed once and read back from the shared checkpoint folder.

    Spark plans joins by the sizes it expects. For a filtered aggregate it expects
    far too much, and then moves the large table beside it; the size of
    stored rows is known, so a small table goes to the large one.
    """
    folder = work_root(df.sparkSession)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def beside_large(keys: DataFrame) -> DataFrame:
    """Written rows of a few short columns, marked to go to the large table that they are joined with.

    By Spark's own limit, which counts bytes, a table of keys soon makes it
    shuffle and sort the large table as well. Only from `HELD_ROWS` rows on is
    the choice left to Spark.
    """
    return F.broadcast(keys) if keys.count() <= HELD_ROWS else keys
