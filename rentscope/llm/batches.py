"""Running work on whole texts inside tasks, in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def map_slices(frame: DataFrame, start: Callable[[], Callable], schema: str, rows: int = 256) -> DataFrame:
    """Map `frame` through `start()`, called once per task, `rows` rows at a time.

    Small slices keep a task's memory at a few hundred texts, however many
    rows Spark puts into one batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                yield step(batch.slice(at, rows))

    return frame.mapInArrow(run, schema)


class WordCache(dict):
    """A dictionary that computes missing values and starts over when full."""

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self.compute(key)
        if len(key) <= 64:
            self[key] = value
        return value
