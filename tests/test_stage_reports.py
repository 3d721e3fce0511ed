"""Reports that the stages write beside their tables."""

import os

from rentscope.plans import queries, stages
from rentscope.session import work_root
from rentscope.sources.layers import Layers
from rentscope.sources.reports import write_csv_report


def report_rows(layers, name):
    return layers.spark.read.options(header="true").csv(layers.path("reports", name)).collect()


def test_cleaning_reports_the_listings_of_each_source(spark, data_dir):
    snapshot = os.path.join(data_dir, "sf0.001")
    layers = Layers(spark, work_root(spark))
    tables = stages.cleaning_run(spark, snapshot, layers)
    rows = {row.record_source: int(row.row_count) for row in report_rows(layers, "listing_master_sources.csv")}
    assert set(rows) == {"detailed", "summary_only"} and sum(rows.values()) == tables["listing_master"].count()


def test_exploration_takes_monthly_tables_only_if_exported(spark, data_dir):
    enriched = queries.enrichment_run(spark, os.path.join(data_dir, "sf0.001"))
    layers = Layers(spark, work_root(spark))
    layers.write(enriched, "enriched", "listing_enriched")
    assert stages.eda_run(layers).count() == 6
    assert report_rows(layers, "eda/monthly_review_activity_series.csv") == []
    exported = [(2026, month, "x", 10 * month, 2, 3, 4.5) for month in (2, 1)]
    columns = stages.MONTHLY_REPORTS["monthly_review_activity"]
    write_csv_report(spark.createDataFrame(exported, columns), layers.path("reports", "sql_analysis/monthly_review_activity.csv"))
    stages.eda_run(layers)
    series = report_rows(layers, "eda/monthly_review_activity_series.csv")
    assert [(row.month_start, row.review_count) for row in series] == [("2026-01-01", "10"), ("2026-02-01", "20")]
    assert report_rows(layers, "eda/monthly_availability_series.csv") == []
