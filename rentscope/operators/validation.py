"""Rule-based validation with quarantine.

A rule set is an ordered list of (name, failure predicate). A predicate that
evaluates to null passes, so a missing measure is never mistaken for a bad
one unless the rule tests for the null itself. Tagging adds
`validation_status` and `validation_errors` (failed rule names in rule
order, joined by ' | '); rows are then routed to valid and quarantined sets.

Duplicate and orphan rules need facts about other rows. They are computed
as grouped counts that are joined back, not as windows: the count is
pre-aggregated on the map side, and the few keys that fail are stored before
the join. Their number is then known, so they go to the rows, which stay where
they are; only if there are millions does the join shuffle both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.numeric import round_to
from rentscope.session import beside_large, stored

Rules = list[tuple[str, Column]]

ERROR_SEPARATOR = " | "
VALID = "valid"
INVALID = "invalid"


def tag_rule_failures(df: DataFrame, rules: Rules) -> DataFrame:
    """Add validation_status and validation_errors for an ordered rule set."""
    fails = [(name, F.coalesce(predicate, F.lit(False))) for name, predicate in rules]
    any_fails = F.lit(False)
    for _, fail in fails:
        any_fails = any_fails | fail
    # Most rows pass, so names are only put together for those that do not.
    errors = F.when(any_fails, F.concat_ws(ERROR_SEPARATOR, *[F.when(fail, F.lit(name)) for name, fail in fails]))
    status = F.when(any_fails, F.lit(INVALID)).otherwise(F.lit(VALID))
    return df.withColumns({"validation_status": status, "validation_errors": errors}).select(
        *df.columns, "validation_status", "validation_errors"
    )


def rule_report(tagged: DataFrame, dataset: str, rule_names: list[str]) -> DataFrame:
    """One row per rule: total rows, failed rows, failed percentage (r4), passed.

    Rows are first counted by the combination of rules they failed, of which
    there are few, so the names are compared per combination and not per row.
    """
    combinations = tagged.groupBy("validation_errors").agg(F.count(F.lit(1)).alias("_rows"))
    names = F.split(F.coalesce(F.col("validation_errors"), F.lit("")), r" \| ")

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_rows"))), F.lit(0)).cast("long")

    counts = [rows(F.array_contains(names, n)).alias(f"r{i}") for i, n in enumerate(rule_names)]
    totals = combinations.agg(rows(F.lit(True)).alias("total_rows"), *counts)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("position"), F.lit(n).alias("validation_rule"), F.col(f"r{i}").alias("failed_rows"))
                for i, n in enumerate(rule_names)
            ]
        )
    )
    report = totals.select("total_rows", stacked.alias("rule")).select(
        F.lit(dataset).alias("dataset"),
        F.col("rule.validation_rule").alias("validation_rule"),
        F.col("rule.position").alias("position"),
        "total_rows",
        F.col("rule.failed_rows").alias("failed_rows"),
    )
    return report.select(
        "dataset",
        "validation_rule",
        "total_rows",
        "failed_rows",
        F.coalesce(
            round_to(F.try_divide(F.col("failed_rows") * 100.0, F.col("total_rows").cast("double")), 4),
            F.lit(0.0),
        ).alias("failed_percentage"),
        (F.col("failed_rows") == 0).alias("passed"),
        "position",
    ).orderBy("position").drop("position")


def _null_safe_join(df: DataFrame, keyed: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on keys with nulls comparing equal; keyed columns are prefixed '_k_'."""
    renamed = keyed.select(*[F.col(c).alias(f"_k_{c}") if c in keys else F.col(c) for c in keyed.columns])
    condition = None
    for key in keys:
        clause = df[key].eqNullSafe(renamed[f"_k_{key}"])
        condition = clause if condition is None else condition & clause
    joined = df.join(renamed, on=condition, how=how)
    return joined.drop(*[f"_k_{k}" for k in keys])


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, nulls equal, with a marker column."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .select(*keys, F.lit(True).alias("_repeated"))
    )


def crowded_months(calendar: DataFrame) -> DataFrame:
    """The calendar rows of every listing and month with more rows than distinct dates, nulls equal.

    Only these can hold a repeated night. Dates are counted as the bits of one
    mask per month, so single nights need no groups of their own.
    """
    month = F.trunc("date", "month")
    dates = F.bit_count(F.bit_or(F.expr("shiftleft(1, day(date) - 1)")))
    crowded = (
        calendar.groupBy(F.col("listing_id").alias("_listing_id"), month.alias("_month"))
        .agg(F.count(F.lit(1)).alias("_rows"), F.coalesce(dates, F.lit(1)).alias("_dates"))
        .where(F.col("_rows") > F.col("_dates"))
    )
    same = F.col("listing_id").eqNullSafe(F.col("_listing_id")) & month.eqNullSafe(F.col("_month"))
    return calendar.join(beside_large(stored(crowded.select("_listing_id", "_month"))), same, "left_semi")


def orphan_keys(children: DataFrame, child_key: str, parents: DataFrame, parent_key: str = "id") -> DataFrame:
    """Distinct non-null child keys that no parent has, with a marker column."""
    keys = children.select(child_key).where(F.col(child_key).isNotNull()).distinct()
    known = parents.select(F.col(parent_key).alias(child_key))
    return keys.join(known, on=child_key, how="left_anti").withColumn("_orphan", F.lit(True))


LISTING_RULES = [
    "missing_listing_id",
    "duplicate_listing_id",
    "negative_price",
    "invalid_latitude",
    "invalid_longitude",
    "negative_minimum_nights",
    "negative_review_count",
    "invalid_availability_365",
]


def validate_listings(master: DataFrame) -> DataFrame:
    """Tag the listing master with the eight listing rules, in order."""
    flagged = _null_safe_join(master, stored(repeated_keys(master, ["id"])), ["id"])
    rules = [
        ("missing_listing_id", F.col("id").isNull()),
        ("duplicate_listing_id", F.col("_repeated")),
        ("negative_price", F.col("price") < 0),
        ("invalid_latitude", ~F.col("latitude").between(-90, 90)),
        ("invalid_longitude", ~F.col("longitude").between(-180, 180)),
        ("negative_minimum_nights", F.col("minimum_nights") < 0),
        ("negative_review_count", F.col("number_of_reviews") < 0),
        ("invalid_availability_365", ~F.col("availability_365").between(0, 365)),
    ]
    return tag_rule_failures(flagged, rules).select(*master.columns, "validation_status", "validation_errors")


def calendar_rule_names(columns: list[str]) -> list[str]:
    """Calendar rules that apply to the columns present, in rule order."""
    candidates = [
        ("missing_listing_id", ["listing_id"]),
        ("orphan_listing_id", ["listing_id"]),
        ("missing_calendar_date", ["date"]),
        ("duplicate_listing_date", ["listing_id", "date"]),
        ("missing_availability_status", ["available"]),
        ("negative_calendar_price", ["price"]),
        ("negative_adjusted_price", ["adjusted_price"]),
        ("negative_minimum_nights", ["minimum_nights"]),
        ("negative_maximum_nights", ["maximum_nights"]),
    ]
    return [name for name, needs in candidates if all(c in columns for c in needs)]


def validate_calendar(calendar: DataFrame, parents: DataFrame) -> DataFrame:
    """Tag cleaned calendar rows against the listing master's ids.

    Copies of a (listing_id, date) pair all fail, nulls equal. Only the
    repeated pairs are kept from the pair count, so that table is small when
    repeats are rare, and it is broadcast. So is the table of
    orphaned listing ids, however many listings there are.
    """
    columns = calendar.columns
    names = calendar_rule_names(columns)
    keys = [k for k in ("listing_id", "date") if k in columns]
    flagged = calendar
    if keys:
        suspects = crowded_months(calendar) if len(keys) == 2 else calendar
        repeats = beside_large(stored(repeated_keys(suspects, keys))).withColumnRenamed("_repeated", "_copies_repeated")
        flagged = _null_safe_join(flagged, repeats, keys)
    if "listing_id" in columns:
        flagged = flagged.join(beside_large(stored(orphan_keys(calendar, "listing_id", parents))), on="listing_id", how="left")
    else:
        flagged = flagged.withColumn("_orphan", F.lit(None).cast("boolean"))
    if not keys:
        flagged = flagged.withColumn("_copies_repeated", F.lit(None).cast("boolean"))
    rules_by_name = {
        "missing_listing_id": F.col("listing_id").isNull(),
        "orphan_listing_id": F.col("_orphan"),
        "missing_calendar_date": F.col("date").isNull(),
        "duplicate_listing_date": F.col("_copies_repeated"),
        "missing_availability_status": F.col("available").isNull(),
        "negative_calendar_price": F.col("price") < 0,
        "negative_adjusted_price": F.col("adjusted_price") < 0,
        "negative_minimum_nights": F.col("minimum_nights") < 0,
        "negative_maximum_nights": F.col("maximum_nights") < 0,
    }
    rules = [(name, rules_by_name[name]) for name in names]
    return tag_rule_failures(flagged, rules).select(*columns, "validation_status", "validation_errors")


REVIEW_RULES = [
    "missing_review_id",
    "duplicate_review_id",
    "missing_listing_id",
    "orphan_listing_id",
    "missing_review_date",
]


def validate_reviews(reviews: DataFrame, parents: DataFrame) -> DataFrame:
    """Tag cleaned reviews against the listing master's ids.

    A null listing id is missing, never orphaned. Children of a listing that
    fails its own rules stay valid here; the fact tables drop them later.
    """
    columns = reviews.columns
    flagged = _null_safe_join(reviews, beside_large(stored(repeated_keys(reviews, ["id"]))), ["id"])
    flagged = flagged.join(beside_large(stored(orphan_keys(reviews, "listing_id", parents))), on="listing_id", how="left")
    rules = [
        ("missing_review_id", F.col("id").isNull()),
        ("duplicate_review_id", F.col("id").isNotNull() & F.col("_repeated")),
        ("missing_listing_id", F.col("listing_id").isNull()),
        ("orphan_listing_id", F.col("_orphan")),
        ("missing_review_date", F.col("date").isNull()),
    ]
    return tag_rule_failures(flagged, rules).select(*columns, "validation_status", "validation_errors")


NEIGHBOURHOOD_RULES = ["missing_neighbourhood", "duplicate_neighbourhood_record"]


def validate_neighbourhoods(df: DataFrame) -> DataFrame:
    """Tag neighbourhood rows: a missing name, and whole-row repeats (nulls equal)."""
    columns = df.columns
    tested = "neighbourhood" if "neighbourhood" in columns else columns[-1]
    flagged = _null_safe_join(df, repeated_keys(df, columns), columns)
    rules = [
        ("missing_neighbourhood", F.col(tested).isNull()),
        ("duplicate_neighbourhood_record", F.col("_repeated")),
    ]
    return tag_rule_failures(flagged, rules).select(*columns, "validation_status", "validation_errors")


def valid_rows(tagged: DataFrame) -> DataFrame:
    """Rows that passed every rule; validation columns are kept."""
    return tagged.where(F.col("validation_status") == VALID)


def invalid_rows(tagged: DataFrame) -> DataFrame:
    """Quarantined rows; validation columns are kept."""
    return tagged.where(F.col("validation_status") == INVALID)


def completeness_report(master: DataFrame) -> DataFrame:
    """Listings without a price, reported as a retained warning."""
    totals = master.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("price").isNull()).cast("long").alias("affected_rows"),
    )
    return totals.select(
        F.lit("listing_master").alias("dataset"),
        F.lit("missing_price").alias("quality_issue"),
        "affected_rows",
        F.coalesce(
            round_to(F.try_divide(F.col("affected_rows") * 100.0, F.col("rows").cast("double")), 4),
            F.lit(0.0),
        ).alias("affected_percentage"),
        F.lit("warning").alias("severity"),
        F.lit("Retained as an explicit null and excluded only from price-specific analysis").alias("action"),
    )


def quarantine_reasons(invalid: dict[str, DataFrame]) -> DataFrame:
    """Quarantined rows per dataset and exact failed-rule combination."""
    parts = [
        df.groupBy("validation_errors")
        .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        .select(F.lit(name).alias("dataset"), "validation_errors", "row_count")
        for name, df in invalid.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def failed_rules(report: DataFrame) -> DataFrame:
    """Rules that failed at least one row."""
    return report.where(F.col("failed_rows") > 0)
