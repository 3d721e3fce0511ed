"""The batch stages of one snapshot refresh, each writing its own layer.

raw ingest -> cleaning -> validation -> enrichment -> star schema ->
analyses. A stage reads only the layers written before it and overwrites
its own outputs, so a rerun after a failure at any point produces the same
tables as one uninterrupted run (surrogate keys are deterministic). Tables of
one stage that do not need each other are written at the same time.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentscope.operators import analyses, cleaning, enrichment, model, validation
from rentscope.session import together
from rentscope.sources.layers import Layers
from rentscope.sources.reports import read_csv_report, write_csv_report
from rentscope.sources.tables import DATASET_LABELS, SOURCES, read_source

VALIDATED_DATASETS = ["listing_master", "calendar", "reviews_detailed", "neighbourhoods"]

# Columns that should tell the rows of a raw source apart, by its label.
CANDIDATE_KEYS = {
    "Detailed Listings": ["id"],
    "Summary Listings": ["id"],
    "Detailed Reviews": ["id"],
    "Calendar": ["listing_id", "date"],
    "Summary Reviews": ["listing_id", "date"],
}


def raw_ingest(spark: SparkSession, snapshot_dir: str, layers: Layers) -> DataFrame:
    """Land every source unchanged in the raw layer and report what was read.

    Each source is read with its declared schema and written as is: no
    trimming, typing or de-duplication. Extra columns are kept. All sources are
    checked before the first is written. The raw layer keeps the source file
    names, so it is itself a readable snapshot folder.
    """
    delivered = {name: read_source(spark, snapshot_dir, name, extras=True) for name in SOURCES}
    written = together(
        spark, *[partial(layers.write, source, "raw", f"{name}.parquet") for name, source in delivered.items()]
    )
    parts = []
    for position, ((name, source), landed) in enumerate(zip(delivered.items(), written)):
        parts.append(
            landed.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
                F.lit(position).alias("_position"),
                F.lit(name).alias("source"),
                "row_count",
                F.lit(len(source.columns)).cast("int").alias("column_count"),
            )
        )
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.orderBy("_position").drop("_position")


def cleaning_run(spark: SparkSession, snapshot_dir: str, layers: Layers) -> dict[str, DataFrame]:
    """Type every source, build the listing master, write the processed layer.

    All sources are checked before the first table is written.
    """
    raw = {name: read_source(spark, snapshot_dir, name) for name in DATASET_LABELS}

    def listings() -> dict[str, DataFrame]:
        detailed = layers.write(cleaning.clean_listings(raw["listing_details"]), "processed", "listings_detailed")
        summary = layers.write(cleaning.clean_listings(raw["listing_summaries"]), "processed", "listings_summary")
        master = layers.write(cleaning.listing_master(detailed, summary), "processed", "listing_master")
        # How many listings each file contributed to the master.
        sources = master.groupBy("record_source").agg(F.count(F.lit(1)).alias("row_count"))
        write_csv_report(sources.orderBy("record_source"), layers.path("reports", "listing_master_sources.csv"))
        return {"listings_detailed": detailed, "listings_summary": summary, "listing_master": master}

    others = {
        "calendar": cleaning.clean_calendar(raw["calendar_days"]),
        "reviews_detailed": cleaning.clean_reviews(raw["review_details"]),
        "reviews_summary": cleaning.clean_reviews(raw["review_summaries"]),
        "neighbourhoods": cleaning.clean_neighbourhoods(raw["neighbourhood_list"]),
    }
    outputs, *written = together(
        spark, listings, *[partial(layers.write, df, "processed", name) for name, df in others.items()]
    )
    return outputs | dict(zip(others, written))


def quarantine_split(tagged: DataFrame, layers: Layers, name: str) -> tuple[DataFrame, DataFrame]:
    """Write `<name>_valid` and `<name>_invalid`, both even when empty.

    Tagging a row costs less than keeping a copy of it for the second write,
    as the keys that fail are stored before the rows are tagged.
    """
    valid, invalid = together(
        layers.spark,
        partial(layers.write, validation.valid_rows(tagged), "validated", f"{name}_valid"),
        partial(layers.write, validation.invalid_rows(tagged), "quarantine", f"{name}_invalid"),
    )
    return valid, invalid


def validation_report(layers: Layers) -> DataFrame:
    """Per-rule report of the four datasets, from their written valid and invalid rows."""
    rule_sets = {
        "listing_master": validation.LISTING_RULES,
        "calendar": None,
        "reviews_detailed": validation.REVIEW_RULES,
        "neighbourhoods": validation.NEIGHBOURHOOD_RULES,
    }
    report = None
    for position, (name, rules) in enumerate(rule_sets.items()):
        tagged = layers.read("validated", f"{name}_valid").unionByName(layers.read("quarantine", f"{name}_invalid"))
        if rules is None:
            rules = validation.calendar_rule_names([c for c in tagged.columns if not c.startswith("validation_")])
        part = validation.rule_report(tagged, name, rules).withColumn("_dataset", F.lit(position))
        part = part.withColumn("_rule", F.array_position(F.array(*[F.lit(r) for r in rules]), F.col("validation_rule")))
        report = part if report is None else report.unionByName(part)
    return report.orderBy("_dataset", "_rule").drop("_dataset", "_rule")


def validation_run(layers: Layers) -> DataFrame:
    """Validate the four cleaned datasets, split them, and report every rule."""
    master = layers.read("processed", "listing_master")
    checks = {
        "calendar": partial(validation.validate_calendar, parents=master),
        "reviews_detailed": partial(validation.validate_reviews, parents=master),
        "listing_master": validation.validate_listings,
        "neighbourhoods": validation.validate_neighbourhoods,
    }

    def split(name: str) -> None:
        quarantine_split(checks[name](layers.read("processed", name)), layers, name)

    together(layers.spark, *[partial(split, name) for name in checks])
    report = layers.write(validation_report(layers), "reports", "validation_report")
    write_csv_report(report, layers.path("reports", "validation_report.csv"))
    write_csv_report(validation.failed_rules(report), layers.path("reports", "failed_validation_rules.csv"))
    write_csv_report(validation.completeness_report(master), layers.path("reports", "listing_completeness_report.csv"))
    return report


def enrichment_run(layers: Layers, snapshot_date: str | dt.date = enrichment.DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """Summarise calendar and reviews per listing, enrich listings, report coverage."""
    listings = layers.read("validated", "listing_master_valid")
    nights, reviews = layers.read("validated", "calendar_valid"), layers.read("validated", "reviews_detailed_valid")
    calendar_summary, review_summary = together(
        layers.spark,
        partial(layers.write, enrichment.calendar_summary(nights), "enriched", "calendar_summary"),
        partial(layers.write, enrichment.review_summary(reviews), "enriched", "review_summary"),
    )
    joined = {"listings": (listings, "id"), "calendar_summary": (calendar_summary, "listing_id"), "review_summary": (review_summary, "listing_id")}
    checks = layers.write(enrichment.join_key_checks(joined), "reports", "enrichment_join_checks")
    repeated = [row.dataset for row in checks.where(~F.col("passed")).collect()]
    if repeated:
        raise ValueError("repeated keys before the enrichment joins: " + ", ".join(repeated))
    enriched = layers.write(
        enrichment.enrich_listings(listings, calendar_summary, review_summary, snapshot_date),
        "enriched",
        "listing_enriched",
    )
    areas = layers.write(enrichment.neighbourhood_summary(enriched), "enriched", "neighbourhood_summary")
    coverage = enrichment.enrichment_coverage(listings, calendar_summary, review_summary, enriched, areas)
    coverage = layers.write(coverage, "reports", "enrichment_coverage")
    write_csv_report(coverage, layers.path("reports", "enrichment_coverage.csv"))
    return coverage


class SchemaCheckFailed(RuntimeError):
    """Raised after the check report is saved, when a model check failed."""


def star_schema_build(
    layers: Layers,
    city: str = model.DEFAULT_CITY,
    country: str = model.DEFAULT_COUNTRY,
    built_at: dt.datetime | None = None,
) -> DataFrame:
    """Build four dimensions and three facts, then gate the build on its checks."""
    built_at = built_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    enriched = layers.read("enriched", "listing_enriched")
    calendar = layers.read("validated", "calendar_valid")
    reviews = layers.read("validated", "reviews_detailed_valid")
    neighbourhoods = layers.read("validated", "neighbourhoods_valid")

    def build(name: str, table: Callable[..., DataFrame], *inputs) -> DataFrame:
        return layers.write(table(*inputs), "model", name)

    hosts, areas, dates = together(
        layers.spark,
        partial(build, "dim_host", model.dim_host, enriched),
        partial(build, "dim_neighbourhood", model.dim_neighbourhood, enriched, city, country),
        partial(build, "dim_date", model.dim_date, calendar, reviews, enriched),
    )
    listings = build("dim_listing", model.dim_listing, enriched, hosts, areas)
    facts = together(
        layers.spark,
        partial(build, "fact_listing_snapshot", model.fact_listing_snapshot, enriched, listings, dates),
        partial(build, "fact_calendar", model.fact_calendar, calendar, listings, dates),
        partial(build, "fact_reviews", model.fact_reviews, reviews, listings, dates),
    )
    tables = dict(zip(model.MODEL_TABLES, [hosts, areas, listings, dates, *facts]))

    staged = {
        "stg_listing_enriched": enriched,
        "stg_calendar": calendar,
        "stg_reviews": reviews,
        "stg_neighbourhoods": neighbourhoods,
        **tables,
    }

    def report(name: str, result: DataFrame) -> DataFrame:
        written = layers.write(result, "reports", name)
        write_csv_report(written, layers.path("reports", f"{name}.csv"))
        return written

    _, _, checks = together(
        layers.spark,
        partial(report, "database_table_counts", model.table_counts(tables)),
        partial(report, "database_metadata", model.table_metadata(staged, built_at)),
        partial(report, "database_schema_checks", model.schema_checks(tables)),
    )
    failed = checks.where(~F.col("passed")).select("schema_check").collect()
    if failed:
        raise SchemaCheckFailed("failed model checks: " + ", ".join(r.schema_check for r in failed))
    return checks


def read_model(layers: Layers) -> dict[str, DataFrame]:
    """The seven written model tables by name."""
    return {name: layers.read("model", name) for name in model.MODEL_TABLES}


class AnalysesFailed(RuntimeError):
    """Raised after the audit is saved, when at least one analysis failed."""


def export_analyses(
    named: dict[str, Callable[[], DataFrame]], layers: Layers, folder: str = "sql_analysis"
) -> DataFrame:
    """Run each named analysis, export it as CSV, and audit the outcome.

    A failing analysis is recorded and the rest still run; the audit is
    written first, and only then does the job raise if anything failed.
    """
    spark = layers.spark
    audit = []
    for name, build in named.items():
        target = layers.path("reports", f"{folder}/{name}.csv")
        try:
            result = build()
            write_csv_report(result, target)
            written = spark.read.options(header="true", multiLine="true", escape='"').csv(target).count()
            audit.append((name, "success", int(written), target, None))
        except Exception as error:  # every failure is audited, then re-raised below
            audit.append((name, "failed", None, None, f"{type(error).__name__}: {error}"))
    schema = "query_name string, status string, output_rows bigint, output_file string, error_message string"
    report = spark.createDataFrame(audit, schema)
    write_csv_report(report, layers.path("reports", f"{folder}_execution_report.csv"))
    failures = [row[0] for row in audit if row[1] == "failed"]
    if failures:
        raise AnalysesFailed("failed analyses: " + ", ".join(failures))
    return report


def analysis_export_run(layers: Layers) -> DataFrame:
    """Run the twelve named analyses on the written star schema and export them."""
    tables = read_model(layers)
    named = {name: (lambda f=f: f(tables)) for name, f in analyses.ANALYSES.items()}
    return export_analyses(named, layers)


def timed(label: str, step: Callable[[], object], durations: list[tuple[str, float]]) -> object:
    """Run one stage and record its wall-clock duration, also if it fails."""
    started = time.perf_counter()
    try:
        return step()
    finally:
        durations.append((label, time.perf_counter() - started))


def full_refresh(
    spark: SparkSession,
    snapshot_dir: str,
    layers: Layers,
    skip_analyses: bool = False,
    snapshot_date: str | dt.date = enrichment.DEFAULT_SNAPSHOT_DATE,
) -> DataFrame:
    """Run every stage in order, stopping at the first failure.

    Returns the model table counts; stage durations are written beside them.
    """
    durations: list[tuple[str, float]] = []
    raw_root = layers.path("raw", "")
    try:
        timed("raw_ingest", lambda: raw_ingest(spark, snapshot_dir, layers), durations)
        timed("cleaning", lambda: cleaning_run(spark, raw_root, layers), durations)
        timed("validation", lambda: validation_run(layers), durations)
        timed("enrichment", lambda: enrichment_run(layers, snapshot_date), durations)
        timed("star_schema", lambda: star_schema_build(layers), durations)
        if not skip_analyses:
            timed("analyses", lambda: analysis_export_run(layers), durations)
    finally:
        log = spark.createDataFrame(durations, "stage string, seconds double")
        write_csv_report(log, layers.path("reports", "stage_durations.csv"))
    return layers.read("reports", "database_table_counts")


class ReconciliationFailed(RuntimeError):
    """Raised when the serving listings do not match the model's listings."""


def serving_build(layers: Layers, generated_at: dt.datetime | None = None) -> DataFrame:
    """Materialise the serving layer, prove it reconciles, and record lineage."""
    from rentscope.operators import serving

    generated_at = generated_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    tables = read_model(layers)
    results = {"dashboard_listings": serving.serving_listings(tables), **serving.serving_monthly_rollups(tables)}
    written = together(layers.spark, *[partial(layers.write, df, "serving", name) for name, df in results.items()])
    served = dict(zip(results, written))
    counts = layers.write(model.table_counts(served), "reports", "dashboard_table_counts")
    write_csv_report(counts, layers.path("reports", "dashboard_table_counts.csv"))
    checks = serving.serving_reconciliation(tables, served["dashboard_listings"])
    checks = layers.write(checks, "reports", "dashboard_reconciliation")
    lineage = layers.write(serving.serving_lineage(tables, served, generated_at), "serving", "dashboard_lineage")
    failed = checks.where(~F.col("passed")).select("check_name").collect()
    if failed:
        raise ReconciliationFailed("serving checks failed: " + ", ".join(r.check_name for r in failed))
    return lineage


def statistics_run(layers: Layers, iterations: int = 2000, seed: int = 42, alpha: float = 0.05) -> DataFrame:
    """Run the three hypothesis tests, correct them jointly, write every table."""
    from rentscope.operators import inference

    enriched = layers.read("enriched", "listing_enriched")
    ratings = layers.write(inference.host_level_ratings(enriched), "reports", "host_level_ratings")
    samples = layers.write(
        inference.room_type_samples(enriched)
        .unionByName(inference.superhost_samples(ratings))
        .unionByName(inference.review_volume_samples(enriched)),
        "reports",
        "hypothesis_samples",
    )
    summaries = layers.write(inference.group_summary(samples), "reports", "group_summaries")
    write_csv_report(summaries, layers.path("reports", "statistics/group_summaries.csv"))
    write_csv_report(ratings, layers.path("reports", "statistics/host_level_ratings.csv"))
    tests = inference.hypothesis_tests(samples, iterations=iterations, seed=seed)
    results = layers.write(inference.statistical_results(tests, alpha), "reports", "statistical_results")
    write_csv_report(results, layers.path("reports", "statistics/statistical_results.csv"))
    return results


# Exported monthly analyses that the exploration picks up if they have been written.
MONTHLY_REPORTS = {
    "monthly_review_activity": "year_number int, month_number int, month_name string, review_count bigint, "
    "listings_reviewed bigint, unique_reviewers bigint, average_review_length double",
    "monthly_availability": "year_number int, month_number int, month_name string, calendar_observations bigint, "
    "available_days bigint, unavailable_days bigint, availability_rate_percentage double, occupancy_proxy_percentage double",
}


def eda_run(layers: Layers) -> DataFrame:
    """Write the exploratory tables as CSV reports and return the findings.

    The monthly series come from the exported analyses; without an export
    they are written empty.
    """
    from rentscope.operators import exploration, inference

    enriched = layers.read("enriched", "listing_enriched")
    tables = {
        "price_overview": exploration.price_overview(enriched),
        "room_type_summary": exploration.room_type_summary(enriched),
        "neighbourhood_analysis": exploration.neighbourhood_analysis(enriched),
        "host_segment_profile": exploration.host_segment_profile(enriched),
        "host_concentration_curve": exploration.host_concentration_curve(enriched),
        "spearman_review_price": inference.spearman_review_price(enriched),
        "findings_summary": exploration.findings_summary(enriched),
    }
    for name, columns in MONTHLY_REPORTS.items():
        monthly = read_csv_report(layers.spark, layers.path("reports", f"sql_analysis/{name}.csv"), StructType.fromDDL(columns))
        tables[f"{name}_series"] = exploration.monthly_series(monthly)
    for name, df in tables.items():
        write_csv_report(df, layers.path("reports", f"eda/{name}.csv"))
    return layers.write(tables["findings_summary"], "reports", "findings_summary")


def profiling_run(spark: SparkSession, snapshot_dir: str, layers: Layers) -> DataFrame:
    """Profile the six raw sources and write the profiling reports."""
    from rentscope.operators import profiling

    raw = {name: read_source(spark, snapshot_dir, name) for name in DATASET_LABELS}
    for name, label in DATASET_LABELS.items():
        write_csv_report(profiling.column_profile(raw[name], label), layers.path("reports", f"profiles/{name}_profile.csv"))
    labelled = {DATASET_LABELS[name]: df for name, df in raw.items()}
    write_csv_report(
        profiling.duplicate_key_counts({label: (labelled[label], keys) for label, keys in CANDIDATE_KEYS.items()}),
        layers.path("reports", "duplicate_key_counts.csv"),
    )
    write_csv_report(relationship_report(raw), layers.path("reports", "relationship_checks.csv"))
    overview = layers.write(profiling.dataset_overview(labelled, CANDIDATE_KEYS), "reports", "dataset_overview")
    write_csv_report(profiling.duplicate_summary(overview), layers.path("reports", "duplicate_summary.csv"))
    write_csv_report(overview, layers.path("reports", "dataset_overview.csv"))
    return overview


def relationship_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Child listing ids missing from each parent listing table."""
    from rentscope.operators import profiling

    detailed, summary = raw["listing_details"], raw["listing_summaries"]
    return profiling.relationship_checks(
        [
            ("Calendar IDs missing from detailed listings", raw["calendar_days"], "listing_id", detailed, "id"),
            ("Calendar IDs missing from summary listings", raw["calendar_days"], "listing_id", summary, "id"),
            ("Review IDs missing from detailed listings", raw["review_details"], "listing_id", detailed, "id"),
            ("Review IDs missing from summary listings", raw["review_details"], "listing_id", summary, "id"),
            ("Summary review IDs missing from detailed listings", raw["review_summaries"], "listing_id", detailed, "id"),
        ]
    )


def land_csv_sources(spark: SparkSession, files: dict[str, str], layers: Layers) -> DataFrame:
    """Land raw CSV exports (plain or gzipped) in the raw layer with declared schemas.

    `files` maps a source name (listing_details, calendar_days, ...) to its
    CSV path. Quoted commas, quotes and newlines are kept, missing-value
    tokens become null. Gzipped and multi-line files cannot be split, so
    each is landed by one task.
    The raw layer then reads like any snapshot folder.
    """
    from rentscope.sources.reports import read_csv_source

    parts = []
    for position, (name, path) in enumerate(files.items()):
        schema = SOURCES[name]
        multiline = name != "calendar_days"
        landed = layers.write(read_csv_source(spark, path, schema, multiline), "raw", f"{name}.parquet")
        parts.append(
            landed.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
                F.lit(position).alias("_position"),
                F.lit(name).alias("source"),
                "row_count",
                F.lit(len(schema.fields)).cast("int").alias("column_count"),
            )
        )
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.orderBy("_position").drop("_position")
