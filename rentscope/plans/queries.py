"""Named queries over one snapshot folder: each takes (spark, snapshot_dir).

Stage-level results (cleaning, validation, enrichment, the star schema and
the serving layer) come from `Snapshot.open`, which builds each layer once
per application and serves later queries from the written files. Queries
named after a whole stage run that stage afresh in a new run folder and
return its report, so they always do the stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators import (
    amenities,
    analyses,
    boundaries,
    cleaning,
    comparables,
    host_groups,
    inference,
    price_history,
    price_model,
    profiling,
    retention,
    serving,
    stays,
    validation,
)
from rentscope.plans import stages
from rentscope.plans.snapshot import Snapshot
from rentscope.session import work_root
from rentscope.sources.geojson import geojson_features as geojson_feature_rows
from rentscope.sources.layers import Layers
from rentscope.sources.reports import read_csv_report, write_csv_report
from rentscope.sources import tables
from rentscope.sources.tables import DATASET_LABELS, read_source, source_path
from rentscope.streaming import reviews as review_stream

# Categorical and numeric listing columns the exploratory profiles describe.
CATEGORICAL_COLUMNS = ["room_type", "property_type", "neighbourhood_cleansed", "host_segment", "record_source"]
NUMERIC_COLUMNS = [
    "price",
    "review_scores_rating",
    "minimum_nights",
    "number_of_reviews",
    "availability_365",
    "estimated_occupancy_proxy",
    "detailed_review_count",
]


def _snapshot(spark: SparkSession, snapshot_dir: str) -> Snapshot:
    return Snapshot.open(spark, snapshot_dir)


def _fresh(spark: SparkSession, snapshot_dir: str) -> Snapshot:
    return Snapshot(spark, snapshot_dir)


def _raw(spark: SparkSession, snapshot_dir: str) -> dict[str, DataFrame]:
    return {name: read_source(spark, snapshot_dir, name) for name in DATASET_LABELS}


# Ingestion and cleaning.
def raw_ingest(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Land the seven sources unchanged in a new raw layer; rows and columns read."""
    return stages.raw_ingest(spark, snapshot_dir, Layers(spark, work_root(spark)))


def clean_calendar(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Typed calendar rows, every raw row kept."""
    return cleaning.clean_calendar(read_source(spark, snapshot_dir, "calendar_days"))


def clean_reviews(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Typed detailed reviews with trimmed text and comment length."""
    return cleaning.clean_reviews(read_source(spark, snapshot_dir, "review_details"))


def clean_neighbourhoods(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Trimmed, de-duplicated neighbourhood list."""
    return cleaning.clean_neighbourhoods(read_source(spark, snapshot_dir, "neighbourhood_list"))


def listing_master(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """One row per listing id from both listing files."""
    return _snapshot(spark, snapshot_dir).listing_master


# Validation.
def validate_listings(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The listing master tagged with the listing rules."""
    return _snapshot(spark, snapshot_dir).tagged("listing_master")


def validate_calendar(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Cleaned calendar rows tagged with the calendar rules."""
    return _snapshot(spark, snapshot_dir).tagged("calendar")


def validate_reviews(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Cleaned reviews tagged with the review rules."""
    return _snapshot(spark, snapshot_dir).tagged("reviews_detailed")


def validate_neighbourhoods(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Cleaned neighbourhood rows tagged with the neighbourhood rules."""
    return _snapshot(spark, snapshot_dir).tagged("neighbourhoods")


def completeness_report(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Listings without a price, as a retained warning."""
    return validation.completeness_report(_snapshot(spark, snapshot_dir).listing_master)


def quarantine_reasons(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Quarantined rows per dataset and failed-rule combination."""
    snap = _snapshot(spark, snapshot_dir)
    return validation.quarantine_reasons(
        {name: snap.invalid(name) for name in stages.VALIDATED_DATASETS}
    ).orderBy("dataset", "validation_errors")


def cleaning_run(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Clean every source in a new run folder; rows and columns of each table written."""
    snap = _fresh(spark, snapshot_dir)
    report = None
    for name, df in stages.cleaning_run(spark, snapshot_dir, snap.layers).items():
        label = name if name == "listing_master" else f"{name}_clean"
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(label).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        report = row if report is None else report.unionByName(row)
    return report


def validation_run(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Clean and validate in a new run folder; the per-rule report."""
    return _fresh(spark, snapshot_dir).upto("validated").validation_report


# Enrichment.
def calendar_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Per-listing calendar span, availability and occupancy proxy."""
    return _snapshot(spark, snapshot_dir).calendar_summary


def review_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Per-listing review dates, volume, reviewers and comment length."""
    return _snapshot(spark, snapshot_dir).review_summary


def enrichment_run(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The enriched listings."""
    return _snapshot(spark, snapshot_dir).enriched


def enrichment_join_checks(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Whether listings and their summaries had unique keys when they were joined."""
    return _snapshot(spark, snapshot_dir).upto("enriched").layers.read("reports", "enrichment_join_checks")


def staging_views(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Register the enriched and validated tables as SQL views and count their rows."""
    snap = _snapshot(spark, snapshot_dir)
    views = {
        "stg_listing_enriched": snap.enriched,
        "stg_calendar": snap.valid("calendar"),
        "stg_reviews": snap.valid("reviews_detailed"),
        "stg_neighbourhoods": snap.valid("neighbourhoods"),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(" union all ".join(f"select '{name}' as view_name, count(*) as row_count from {name}" for name in views))


def neighbourhood_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Per-neighbourhood profile of the enriched listings."""
    from rentscope.operators import enrichment

    return enrichment.neighbourhood_summary(_snapshot(spark, snapshot_dir).enriched)


def enrichment_coverage(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """How much of the validated listing base the enrichment covered."""
    snap = _snapshot(spark, snapshot_dir)
    snap.upto("enriched")
    return snap.layers.read("reports", "enrichment_coverage")


# Star schema.
def _model_table(name: str):
    def query(spark: SparkSession, snapshot_dir: str) -> DataFrame:
        return _snapshot(spark, snapshot_dir).model[name]

    query.__name__ = name
    query.__doc__ = f"The {name} table of the star schema."
    return query


dim_host = _model_table("dim_host")
dim_neighbourhood = _model_table("dim_neighbourhood")
dim_listing = _model_table("dim_listing")
dim_date = _model_table("dim_date")
fact_listing_snapshot = _model_table("fact_listing_snapshot")
fact_calendar = _model_table("fact_calendar")
fact_reviews = _model_table("fact_reviews")


def star_schema_build(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the star schema in a new run folder; the nine gate checks."""
    snap = _fresh(spark, snapshot_dir).upto("model")
    return snap.layers.read("reports", "database_schema_checks")


def table_metadata(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Row and column counts of the staging, dimension and fact tables, as of their build."""
    return _snapshot(spark, snapshot_dir).upto("model").layers.read("reports", "database_metadata")


# The twelve market analyses.
def _analysis(name: str):
    build = analyses.ANALYSES[name]

    def query(spark: SparkSession, snapshot_dir: str) -> DataFrame:
        return build(_snapshot(spark, snapshot_dir).model)

    query.__name__ = name
    query.__doc__ = build.__doc__
    return query


market_overview = _analysis("market_overview")
room_type_performance = _analysis("room_type_performance")
neighbourhood_market_summary = _analysis("neighbourhood_market_summary")
host_segment_summary = _analysis("host_segment_summary")
top_hosts_by_listing_count = _analysis("top_hosts_by_listing_count")
host_market_concentration = _analysis("host_market_concentration")
superhost_comparison = _analysis("superhost_comparison")
price_by_review_volume = _analysis("price_by_review_volume")
monthly_review_activity = _analysis("monthly_review_activity")
monthly_availability = _analysis("monthly_availability")
minimum_nights_by_room_type = _analysis("minimum_nights_by_room_type")
listing_source_coverage = _analysis("listing_source_coverage")


def analysis_export_run(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run and export the twelve analyses of a new star schema; the audit."""
    snap = _fresh(spark, snapshot_dir).upto("model")
    return stages.analysis_export_run(snap.layers)


# Serving layer.
def serving_listings(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """One wide dashboard row per listing."""
    return serving.serving_listings(_snapshot(spark, snapshot_dir).model)


def serving_reconciliation(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Serving listings checked against the model's listing population."""
    snap = _snapshot(spark, snapshot_dir)
    return serving.serving_reconciliation(snap.model, snap.serving_listings)


def serving_build(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the serving layer in a new run folder; its lineage row."""
    snap = _fresh(spark, snapshot_dir).upto("model")
    return stages.serving_build(snap.layers)


# Exploration.
def _enriched(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return _snapshot(spark, snapshot_dir).enriched


def eda_run(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write the exploratory tables of the snapshot; the findings."""
    return stages.eda_run(_snapshot(spark, snapshot_dir).upto("enriched").layers)


# Profiling of the raw sources.
def profiling_run(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Profile the six raw sources into a new run folder; the dataset overview."""
    return stages.profiling_run(spark, snapshot_dir, Layers(spark, work_root(spark)))


def column_profile(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Column profiles of the six raw sources, stacked."""
    raw = _raw(spark, snapshot_dir)
    parts = [profiling.column_profile(raw[name], label) for name, label in DATASET_LABELS.items()]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked


def missingness_ranking(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The fifteen most incomplete columns of each raw source."""
    return profiling.missingness_ranking(column_profile(spark, snapshot_dir))


def duplicate_key_counts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Surplus rows per candidate key of the raw sources."""
    labelled = {DATASET_LABELS[name]: df for name, df in _raw(spark, snapshot_dir).items()}
    return profiling.duplicate_key_counts({label: (labelled[label], keys) for label, keys in stages.CANDIDATE_KEYS.items()})


def relationship_checks(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Child listing ids missing from the listing tables."""
    return stages.relationship_report(_raw(spark, snapshot_dir))


def key_set_diff(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Listing ids found in only one of the two listing sources."""
    raw = _raw(spark, snapshot_dir)
    return profiling.key_set_diff(raw["listing_details"], raw["listing_summaries"])


def summary_only_listings(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Summary rows of listings without a detailed record."""
    raw = _raw(spark, snapshot_dir)
    return profiling.summary_only_listings(raw["listing_summaries"], raw["listing_details"])


def column_overlap(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Columns shared by the two listing sources or found on one side."""
    delivered = [spark.read.parquet(source_path(snapshot_dir, name)) for name in ("listing_details", "listing_summaries")]
    return profiling.column_overlap(*delivered)


def value_counts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Most frequent values of the main categorical listing columns."""
    return profiling.value_counts(_enriched(spark, snapshot_dir), CATEGORICAL_COLUMNS)


def numeric_describe(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Distribution of the main numeric listing measures."""
    return profiling.numeric_describe(_enriched(spark, snapshot_dir), NUMERIC_COLUMNS)


def date_ranges(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Earliest and latest calendar and review dates."""
    return profiling.date_ranges(
        {"calendar": clean_calendar(spark, snapshot_dir), "reviews": clean_reviews(spark, snapshot_dir)}
    )


def calendar_coverage(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Nights covered per listing against the expected 365."""
    return profiling.calendar_coverage(clean_calendar(spark, snapshot_dir))


def same_day_reviews(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Listings with several distinct reviews on one day."""
    return profiling.same_day_reviews(clean_reviews(spark, snapshot_dir))


# Statistics.
def _samples(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return inference.market_samples(_enriched(spark, snapshot_dir))


def host_level_ratings(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Mean rating per host and superhost flag."""
    return inference.host_level_ratings(_enriched(spark, snapshot_dir))


def group_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Descriptive statistics of every tested group."""
    return inference.group_summary(_samples(spark, snapshot_dir))


def mann_whitney_test(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Mann-Whitney U test with effect size, per hypothesis."""
    return inference.mann_whitney(_samples(spark, snapshot_dir)).drop("first_group", "second_group")


def bootstrap_median_difference(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Bootstrap interval of the median difference, per hypothesis."""
    return inference.bootstrap_median_difference(_samples(spark, snapshot_dir))


def holm_adjust(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Holm correction of the three p-values."""
    tests = inference.mann_whitney(_samples(spark, snapshot_dir)).select("hypothesis", "p_value")
    return inference.holm_adjust(tests).orderBy("hypothesis")


def spearman_review_price(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rank correlation of detailed review count and price."""
    return inference.spearman_review_price(_enriched(spark, snapshot_dir))


def _single_test(hypothesis: str):
    def query(spark: SparkSession, snapshot_dir: str) -> DataFrame:
        samples = _samples(spark, snapshot_dir).where(F.col("hypothesis") == hypothesis)
        chosen = {hypothesis: inference.HYPOTHESES[hypothesis]}
        return inference.hypothesis_tests(samples, chosen)

    return query


room_type_price_test = _single_test("H1")
room_type_price_test.__doc__ = "H1: entire homes against private rooms, by price."
superhost_rating_test = _single_test("H2")
superhost_rating_test.__doc__ = "H2: superhosts against other hosts, by host-level rating."
review_volume_price_test = _single_test("H3")
review_volume_price_test.__doc__ = "H3: more than ten reviews against the rest, by price."


def statistics_run(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run the three tests with the Holm correction; one row per hypothesis."""
    return stages.statistics_run(_snapshot(spark, snapshot_dir).upto("enriched").layers)


# Sources and reports.
def geojson_features(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Neighbourhood boundary features with their shape sizes."""
    return geojson_feature_rows(read_source(spark, snapshot_dir, "neighbourhood_shapes"))


def csv_report_roundtrip(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """room_type_performance written as a CSV report and read back typed."""
    result = room_type_performance(spark, snapshot_dir)
    target = Layers(spark, work_root(spark)).path("reports", "room_type_performance.csv")
    write_csv_report(result, target)
    return read_csv_report(spark, target, result.schema)


def full_refresh(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Every stage from raw sources to exported analyses; model table sizes."""
    return stages.full_refresh(spark, snapshot_dir, Layers(spark, work_root(spark)))


# Stays, prices and places.
def blocked_stretches(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Unbroken stretches of unavailable nights per listing."""
    return stays.blocked_stretches(_snapshot(spark, snapshot_dir).valid("calendar"))


def listing_price_history(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Each listing's prices with the scrapes between which they held."""
    return price_history.listing_price_history(read_source(spark, snapshot_dir, "listing_details"))


def amenity_prices(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """How common each amenity is, and median prices with and without it."""
    return amenities.amenity_prices(_snapshot(spark, snapshot_dir).valid("listing_master").where("has_detailed_record"))


def listing_boundary_check(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Whether each listing lies within its stated neighbourhood's boundary."""
    shapes = read_source(spark, snapshot_dir, "neighbourhood_shapes")
    return boundaries.listing_boundary_check(_snapshot(spark, snapshot_dir).valid("listing_master"), shapes)


def price_prediction(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Every listing's price as its other attributes suggest it."""
    return price_model.predicted_prices(_snapshot(spark, snapshot_dir).valid("listing_master"))


def review_stream_intake(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The reviews stored after the whole delivery was read as a stream."""
    folder = work_root(spark)
    listing_ids = read_source(spark, snapshot_dir, "listing_details").select("id").union(
        read_source(spark, snapshot_dir, "listing_summaries").select("id")
    )
    # A pattern, since a stream takes a single file by pattern only.
    deliveries = review_stream.delivered_reviews(spark, source_path(snapshot_dir, "review_details") + "*")
    review_stream.take_in(deliveries, listing_ids, folder)
    return review_stream.stored_reviews(spark, folder)


def source_schema_check(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Every delivered or declared column of the tabular sources, and whether it can be accepted."""
    return tables.source_schema_check(spark, snapshot_dir, list(DATASET_LABELS))


def comparable_prices(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Each listing's price against those of its nearest comparable listings."""
    return comparables.comparable_prices(_snapshot(spark, snapshot_dir).valid("listing_master"))


def operator_groups(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Hosts whose listings share licences, and how much of the market each group holds."""
    return host_groups.operator_groups(_snapshot(spark, snapshot_dir).valid("listing_master"))


def guest_retention(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The share of each year's new guests that reviews again in later years."""
    return retention.guest_retention(_snapshot(spark, snapshot_dir).valid("reviews_detailed"))
