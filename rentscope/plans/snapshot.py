"""One snapshot's derived tables, built stage by stage on first use.

`Snapshot` is the entry point of the query functions. It runs a stage the
first time one of its outputs is needed, writing the stage's Parquet layer
under a run folder, and serves later requests from the written layer. The
plans of later stages and queries therefore start from files: they stay
small, get pushdown and pruning, and survive lost executors.

`Snapshot.open` keeps one instance per Spark application, snapshot folder
and snapshot date, so queries in the same application share the layers
instead of rebuilding them.
"""

from __future__ import annotations

import datetime as dt
import os
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from rentscope.operators import enrichment, model
from rentscope.plans import stages
from rentscope.session import work_root
from rentscope.sources.layers import Layers
from rentscope.sources.tables import read_source


class Snapshot:
    """Layers of one raw snapshot folder, built on demand."""

    _open: ClassVar[dict[tuple[str, str, str], Snapshot]] = {}

    def __init__(
        self,
        spark: SparkSession,
        snapshot_dir: str,
        root: str | None = None,
        snapshot_date: str | dt.date = enrichment.DEFAULT_SNAPSHOT_DATE,
        city: str = model.DEFAULT_CITY,
        country: str = model.DEFAULT_COUNTRY,
    ) -> None:
        self.spark = spark
        self.snapshot_dir = snapshot_dir
        self.snapshot_date = snapshot_date
        self.city = city
        self.country = country
        self.layers = Layers(spark, root or work_root(spark))
        self._stages_done: set[str] = set()

    @classmethod
    def open(
        cls, spark: SparkSession, snapshot_dir: str, snapshot_date: str | dt.date = enrichment.DEFAULT_SNAPSHOT_DATE
    ) -> Snapshot:
        """The application's shared instance for this folder and date."""
        key = (spark.sparkContext.applicationId, os.path.abspath(snapshot_dir), str(snapshot_date))
        if key not in cls._open:
            cls._open[key] = cls(spark, snapshot_dir, snapshot_date=snapshot_date)
        return cls._open[key]

    def raw(self, name: str) -> DataFrame:
        """One raw source, read with its declared schema."""
        return read_source(self.spark, self.snapshot_dir, name)

    def _ensure(self, stage: str) -> None:
        if stage in self._stages_done:
            return
        if stage == "processed":
            stages.cleaning_run(self.spark, self.snapshot_dir, self.layers)
        elif stage == "validated":
            self._ensure("processed")
            stages.validation_run(self.layers)
        elif stage == "enriched":
            self._ensure("validated")
            stages.enrichment_run(self.layers, self.snapshot_date)
        elif stage == "model":
            self._ensure("enriched")
            stages.star_schema_build(self.layers, self.city, self.country)
        elif stage == "serving":
            self._ensure("model")
            stages.serving_build(self.layers)
        self._stages_done.add(stage)

    def table(self, stage: str, name: str) -> DataFrame:
        """A written table of a stage, running that stage (and those before) if needed."""
        self._ensure(stage)
        return self.layers.read(stage, name)

    # Cleaning layer.
    @property
    def listing_master(self) -> DataFrame:
        return self.table("processed", "listing_master")

    @property
    def calendar(self) -> DataFrame:
        return self.table("processed", "calendar")

    @property
    def reviews(self) -> DataFrame:
        return self.table("processed", "reviews_detailed")

    @property
    def neighbourhoods(self) -> DataFrame:
        return self.table("processed", "neighbourhoods")

    # Validation layer.
    def valid(self, dataset: str) -> DataFrame:
        self._ensure("validated")
        return self.layers.read("validated", f"{dataset}_valid")

    def invalid(self, dataset: str) -> DataFrame:
        self._ensure("validated")
        return self.layers.read("quarantine", f"{dataset}_invalid")

    def tagged(self, dataset: str) -> DataFrame:
        """Every row of a dataset with its validation columns."""
        return self.valid(dataset).unionByName(self.invalid(dataset))

    @property
    def validation_report(self) -> DataFrame:
        self._ensure("validated")
        return self.layers.read("reports", "validation_report")

    # Enrichment layer.
    @property
    def calendar_summary(self) -> DataFrame:
        return self.table("enriched", "calendar_summary")

    @property
    def review_summary(self) -> DataFrame:
        return self.table("enriched", "review_summary")

    @property
    def enriched(self) -> DataFrame:
        return self.table("enriched", "listing_enriched")

    @property
    def neighbourhood_summary(self) -> DataFrame:
        return self.table("enriched", "neighbourhood_summary")

    # Star schema.
    @property
    def model(self) -> dict[str, DataFrame]:
        self._ensure("model")
        return stages.read_model(self.layers)

    # Serving layer.
    @property
    def serving_listings(self) -> DataFrame:
        return self.table("serving", "dashboard_listings")

    def upto(self, stage: str) -> Snapshot:
        """Run every stage up to and including `stage`; returns self."""
        self._ensure(stage)
        return self
