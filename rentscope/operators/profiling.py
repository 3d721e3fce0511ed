"""Profiles of the raw sources before cleaning, and key reconciliation.

Per-column statistics use one long (column, value) table per source rather
than one job per column, so the number of scans does not grow with the
number of columns. Samples are the three smallest distinct values (in each column's own order), found by
three rounds of per-column minimums over the distinct values; each round
joins a table with one row per column, so no column's values are ever
gathered into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rentscope.functions.numeric import percentage, round_to
from rentscope.operators.enrichment import labelled_counts
from rentscope.session import beside_large, stored


def _stack(parts: list[DataFrame]) -> DataFrame:
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked


def dataset_overview(tables: dict[str, DataFrame], keys: dict[str, list[str]] | None = None) -> DataFrame:
    """Per table: rows, columns, surplus identical rows and null cells.

    `keys` names columns whose values seldom repeat, by table. Only rows that
    share them can be identical, so only those are compared in full.
    """
    parts = []
    for position, (label, df) in enumerate(tables.items()):
        nulls = [F.count_if(F.col(c).isNull()) for c in df.columns]
        total_nulls = nulls[0]
        for expr in nulls[1:]:
            total_nulls = total_nulls + expr
        suspects = rows_sharing_keys(df, keys[label]) if keys and label in keys else df
        copies = suspects.groupBy(*df.columns).agg((F.count(F.lit(1)) - 1).alias("_surplus"))
        row = df.agg(F.count(F.lit(1)).cast("long").alias("rows"), total_nulls.cast("long").alias("total_missing_values"))
        parts.append(
            row.crossJoin(copies.agg(F.coalesce(F.sum("_surplus"), F.lit(0)).cast("long").alias("duplicate_rows"))).select(
                F.lit(position).alias("_p"),
                F.lit(label).alias("dataset"),
                "rows",
                F.lit(len(df.columns)).cast("int").alias("columns"),
                "duplicate_rows",
                "total_missing_values",
            )
        )
    return _stack(parts).orderBy("_p").drop("_p")


def duplicate_summary(overview: DataFrame) -> DataFrame:
    """The surplus identical rows of each table, as their own report."""
    return overview.select("dataset", F.col("duplicate_rows").alias("full_duplicate_rows"))


def value_counts_by(values: DataFrame, group: str, value: str) -> DataFrame:
    """The distinct values of each group, null among them, with `_n`, their rows."""
    return values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))


def k_smallest(values: DataFrame, group: str, value: str, k: int = 3) -> DataFrame:
    """The k smallest distinct values per group, with their 1-based rank.

    Each round takes the per-group minimum above the previous round's, so a
    group's values are never sorted in one task. The per-group floors, one row
    per group, are broadcast, so that the values stay where they are. All rounds
    ask for the counts and leave nulls in, as a caller that counts the distinct
    values does: Spark then finds and shuffles them once for all.
    """
    remaining = value_counts_by(values, group, value).where(F.col("_n") > 0)
    picked = []
    floor = None
    for rank in range(1, k + 1):
        candidates = remaining
        if floor is not None:
            above = F.coalesce(F.col(value) > F.col("_floor"), F.lit(False))
            candidates = candidates.join(F.broadcast(floor), on=group, how="inner").where(above).drop("_floor")
        smallest = candidates.groupBy(group).agg(F.min(value).alias("_floor"))
        picked.append(smallest.select(group, F.col("_floor").alias(value), F.lit(rank).alias("rank")))
        floor = smallest
    return _stack(picked).where(F.col(value).isNotNull())


def column_profile(df: DataFrame, dataset: str) -> DataFrame:
    """Per column: type, nulls, distinct values (null counts as one), samples, range."""
    fields = df.schema.fields

    def key(field) -> Column:
        value = F.col(field.name)
        integral = field.dataType.typeName() in ("long", "integer", "short", "byte")
        numeric = isinstance(field.dataType, NumericType)
        parts = F.struct(
            (value.cast("long") if integral else F.lit(None).cast("long")).alias("whole"),
            (value.cast("double") if numeric and not integral else F.lit(None).cast("double")).alias("real"),
            value.cast("string").alias("text"),
        )
        return F.when(value.isNotNull(), parts)

    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("_i"), key(f).alias("_v")) for i, f in enumerate(fields)])).alias("_c")
    ).select("_c._i", "_c._v")
    per_column = value_counts_by(long, "_i", "_v").groupBy("_i").agg(
        F.count(F.lit(1)).cast("long").alias("unique_count"),
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_count"),
        F.sum("_n").cast("long").alias("row_count"),
    )
    samples = (
        k_smallest(long, "_i", "_v", 3)
        .groupBy("_i")
        .agg(
            F.array_join(
                F.transform(F.array_sort(F.collect_list(F.struct("rank", F.col("_v.text").alias("t")))), lambda s: s["t"]),
                " | ",
            ).alias("sample_values")
        )
    )
    spark = df.sparkSession
    numeric = [f for f in fields if isinstance(f.dataType, NumericType)]
    meta = spark.createDataFrame(
        [(i, f.name, f.dataType.simpleString(), isinstance(f.dataType, NumericType)) for i, f in enumerate(fields)],
        "_i int, column_name string, data_type string, _numeric boolean",
    )
    profile = meta.join(per_column, on="_i", how="left").join(samples, on="_i", how="left")
    if numeric:
        ranges = df.agg(
            *[F.min(F.col(f.name).cast("double")).alias(f"min_{i}") for i, f in enumerate(numeric)],
            *[F.max(F.col(f.name).cast("double")).alias(f"max_{i}") for i, f in enumerate(numeric)],
            *[F.avg(F.col(f.name).cast("double")).alias(f"avg_{i}") for i, f in enumerate(numeric)],
        )
        stacked = ranges.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(f.name).alias("column_name"),
                            F.col(f"min_{i}").alias("minimum"),
                            F.col(f"max_{i}").alias("maximum"),
                            F.col(f"avg_{i}").alias("mean"),
                        )
                        for i, f in enumerate(numeric)
                    ]
                )
            ).alias("_r")
        ).select("_r.*")
        profile = profile.join(F.broadcast(stacked), on="column_name", how="left")
    else:
        profile = profile.withColumns({c: F.lit(None).cast("double") for c in ("minimum", "maximum", "mean")})
    rows = F.coalesce(F.col("row_count"), F.lit(0))
    return profile.select(
        F.lit(dataset).alias("dataset"),
        "column_name",
        "data_type",
        rows.cast("long").alias("row_count"),
        F.coalesce(F.col("null_count"), F.lit(0)).cast("long").alias("null_count"),
        F.coalesce(round_to(percentage(F.col("null_count"), rows), 2), F.lit(0.0)).alias("null_percentage"),
        F.coalesce(F.col("unique_count"), F.lit(0)).cast("long").alias("unique_count"),
        "sample_values",
        round_to(F.col("minimum"), 2).alias("minimum"),
        round_to(F.col("maximum"), 2).alias("maximum"),
        round_to(F.col("mean"), 2).alias("mean"),
        "_i",
    ).orderBy("_i").drop("_i")


def missingness_ranking(profiles: DataFrame, k: int = 15) -> DataFrame:
    """Per dataset, the k columns with the highest null percentage.

    The window runs over profile rows (one per column), a table bounded by
    the number of columns.
    """
    ranked = profiles.where(F.col("null_count") > 0).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("dataset").orderBy(F.desc("null_percentage"), F.asc("column_name"))).cast("int"),
    )
    return ranked.where(F.col("rank") <= k).select("dataset", "column_name", "null_count", "null_percentage", "rank")


def _key_groups(df: DataFrame, keys: list[str]) -> tuple[dict[str, Column], Column]:
    """What to group by to find repeated keys, and how many distinct keys a group holds.

    If the last column is text, values that differ only in two final digits,
    such as the days of a month, share a group and are told apart by the bits of
    its mask. A calendar then takes a group per month and not per night.
    """
    columns = {f"_key{i}": F.col(key) for i, key in enumerate(keys)}
    if df.schema[keys[-1]].dataType.typeName() != "string":
        return columns, F.lit(1)
    last = F.col(keys[-1])
    ending = F.right(last, F.lit(2))
    numbered = F.coalesce(ending.rlike("^[0-5][0-9]$"), F.lit(False))
    number = F.when(numbered, ending).otherwise(F.lit("0")).cast("int")
    columns |= {
        f"_key{len(keys) - 1}": F.when(numbered, F.left(last, F.char_length(last) - 2)).otherwise(last),
        "_numbered": numbered,
    }
    return columns, F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), number)))


def _grouped_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    columns, distinct = _key_groups(df, keys)
    return df.groupBy(*[column.alias(name) for name, column in columns.items()]).agg(
        F.count(F.lit(1)).alias("_rows"), distinct.alias("_distinct")
    )


def distinct_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: `rows` and `distinct`, the number of distinct keys, nulls equal."""
    groups = _grouped_keys(df, keys)
    return groups.agg(*[F.coalesce(F.sum(f"_{name}"), F.lit(0)).cast("long").alias(name) for name in ("rows", "distinct")])


def rows_sharing_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """All rows that share their key with another, nulls equal, and few besides."""
    columns, _ = _key_groups(df, keys)
    shared = beside_large(stored(_grouped_keys(df, keys).where("_rows > _distinct").select(*columns)))
    same = F.lit(True)
    for name, column in columns.items():
        same = same & column.eqNullSafe(F.col(name))
    return df.join(shared, same, "left_semi")


def duplicate_key_counts(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Rows beyond the distinct key values, per table and candidate key."""
    parts = []
    for position, (label, (df, keys)) in enumerate(tables.items()):
        row = distinct_keys(df, keys).select((F.col("rows") - F.col("distinct")).alias("duplicate_count"))
        parts.append(row.select(F.lit(position).alias("_p"), F.lit(label).alias("dataset"), F.lit(", ".join(keys)).alias("key_columns"), "duplicate_count"))
    return _stack(parts).orderBy("_p").drop("_p")


def missing_children(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-null child keys that the parent table does not contain."""
    keys = child.select(F.col(child_key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    parents = parent.select(F.col(parent_key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    return keys.join(parents, on="_key", how="left_anti")


def relationship_checks(checks: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Labelled counts of child ids missing from their parent tables."""
    counted = labelled_counts(
        [(label, missing_children(child, ck, parent, pk)) for label, child, ck, parent, pk in checks],
        label="check",
        value="count",
    )
    return counted


def key_set_diff(left: DataFrame, right: DataFrame, key: str = "id", left_label: str = "detailed_only", right_label: str = "summary_only") -> DataFrame:
    """Non-null key values found on one side only, labelled by side."""
    left_keys = left.select(F.col(key).alias("listing_id")).where(F.col("listing_id").isNotNull()).distinct()
    right_keys = right.select(F.col(key).alias("listing_id")).where(F.col("listing_id").isNotNull()).distinct()
    only_left = left_keys.join(right_keys, on="listing_id", how="left_anti").select(F.lit(left_label).alias("side"), "listing_id")
    only_right = right_keys.join(left_keys, on="listing_id", how="left_anti").select(F.lit(right_label).alias("side"), "listing_id")
    return only_left.unionByName(only_right).orderBy("side", "listing_id")


def summary_only_listings(summary: DataFrame, detailed: DataFrame, key: str = "id") -> DataFrame:
    """Summary rows whose id has no detailed row."""
    detailed_ids = detailed.select(key).where(F.col(key).isNotNull()).distinct()
    return summary.join(detailed_ids, on=key, how="left_anti").select(*summary.columns)


def column_overlap(left: DataFrame, right: DataFrame, left_label: str = "detailed_only", right_label: str = "summary_only") -> DataFrame:
    """Column names classified as shared or present on one side only."""
    spark = left.sparkSession
    left_cols = spark.createDataFrame([(c, True) for c in left.columns], "column_name string, _left boolean")
    right_cols = spark.createDataFrame([(c, True) for c in right.columns], "column_name string, _right boolean")
    joined = left_cols.join(right_cols, on="column_name", how="full_outer")
    presence = (
        F.when(F.col("_left") & F.col("_right"), F.lit("shared"))
        .when(F.col("_left"), F.lit(left_label))
        .otherwise(F.lit(right_label))
    )
    return joined.select("column_name", presence.alias("presence")).orderBy("column_name")


def value_counts(df: DataFrame, columns: list[str], k: int = 20) -> DataFrame:
    """The k most frequent values per categorical column, null as its own value.

    Counting happens per (column, value); the ranking window then sees one
    row per distinct value of a categorical column only.
    """
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("_c")
    ).select("_c.column_name", "_c.value")
    counted = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("long").alias("listing_count"))
    ranked = counted.withColumn(
        "rank",
        F.row_number()
        .over(Window.partitionBy("column_name").orderBy(F.desc("listing_count"), F.asc_nulls_first("value")))
        .cast("int"),
    )
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return ranked.where(F.col("rank") <= k).orderBy(order, "rank")


def numeric_describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per numeric column."""
    measures = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        measures += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"min{i}"),
            F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    row = df.agg(*measures)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("_p"),
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("long").alias("count"),
                F.col(f"mean{i}").alias("mean"),
                F.when(F.col(f"n{i}") >= 2, F.col(f"std{i}")).alias("std"),
                F.col(f"min{i}").alias("min"),
                F.col(f"q{i}")[0].alias("q25"),
                F.col(f"q{i}")[1].alias("median"),
                F.col(f"q{i}")[2].alias("q75"),
                F.col(f"max{i}").alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return row.select(F.explode(rows).alias("_r")).select("_r.*").orderBy("_p").drop("_p")


def date_ranges(tables: dict[str, DataFrame], column: str = "date") -> DataFrame:
    """Earliest and latest non-null date per table."""
    parts = [
        df.agg(F.min(column).alias("earliest_date"), F.max(column).alias("latest_date")).select(
            F.lit(i).alias("_p"), F.lit(label).alias("dataset"), "earliest_date", "latest_date"
        )
        for i, (label, df) in enumerate(tables.items())
    ]
    return _stack(parts).orderBy("_p").drop("_p")


def calendar_coverage(calendar: DataFrame, expected: int = 365) -> DataFrame:
    """How many listings cover fewer, exactly or more than `expected` nights."""
    per_listing = (
        calendar.where(F.col("listing_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("listing_id")
        .agg(F.count_distinct("date").cast("long").alias("days"))
    )
    return per_listing.agg(
        F.count(F.lit(1)).cast("long").alias("listing_count"),
        F.count_if(F.col("days") < expected).cast("long").alias("listings_below_expected"),
        F.count_if(F.col("days") == expected).cast("long").alias("listings_at_expected"),
        F.count_if(F.col("days") > expected).cast("long").alias("listings_above_expected"),
        F.min("days").cast("long").alias("min_days"),
        F.median("days").cast("double").alias("median_days"),
        F.avg("days").alias("mean_days"),
        F.max("days").cast("long").alias("max_days"),
    )


def same_day_reviews(reviews: DataFrame, k: int = 10) -> DataFrame:
    """(listing, date) groups with several distinct reviews: the k largest, with totals."""
    groups = (
        reviews.where(F.col("listing_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("listing_id", "date")
        .agg(F.count_distinct("id").cast("long").alias("review_count"))
        .where(F.col("review_count") > 1)
    )
    group_count = groups.agg(F.count(F.lit(1)).cast("long")).scalar()
    surplus = groups.agg(F.coalesce(F.sum(F.col("review_count") - 1), F.lit(0)).cast("long")).scalar()
    order = [F.desc("review_count"), F.asc("listing_id"), F.asc("date")]
    top = groups.orderBy(*order).limit(k)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return top.select(
        "listing_id", "date", "review_count", "rank", group_count.alias("group_count"), surplus.alias("surplus_reviews")
    ).orderBy("rank")
