"""Rank-based hypothesis tests as aggregations over a long samples table.

A samples table holds one row per observation: (hypothesis, group,
unit_id, value). Every test runs for all hypotheses in the same job, keyed
by hypothesis. Ranks come from per-value counts and a distributed running
sum, never from sorting a group inside one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.numeric import round_to
from rentscope.functions.probability import normal_two_sided_p, student_two_sided_p
from rentscope.operators.ranking import positions_within

TEST_NAME = "Mann-Whitney U test"

# Hypotheses of the market study: label, first group, second group.
HYPOTHESES = {
    "H1": ("Entire home/apt", "Private room"),
    "H2": ("Superhost", "Non-Superhost"),
    "H3": ("More than 10 reviews", "10 or fewer reviews"),
}


def host_level_ratings(enriched: DataFrame) -> DataFrame:
    """Mean listing rating per (host, superhost flag); incomplete rows dropped."""
    rated = enriched.where(
        F.col("host_id").isNotNull() & F.col("host_is_superhost").isNotNull() & F.col("review_scores_rating").isNotNull()
    )
    return rated.groupBy("host_id", "host_is_superhost").agg(
        F.avg("review_scores_rating").alias("average_host_rating"),
        F.count(F.lit(1)).cast("long").alias("rated_listing_count"),
    )


def room_type_samples(enriched: DataFrame) -> DataFrame:
    """H1: listing prices of entire homes against private rooms."""
    first, second = HYPOTHESES["H1"]
    rows = enriched.where(F.col("price").isNotNull() & F.col("room_type").isin(first, second))
    return rows.select(
        F.lit("H1").alias("hypothesis"),
        F.col("room_type").alias("group"),
        F.col("id").cast("string").alias("unit_id"),
        F.col("price").cast("double").alias("value"),
    )


def superhost_samples(ratings: DataFrame) -> DataFrame:
    """H2: host-level mean ratings (10 decimals) of superhosts against others."""
    first, second = HYPOTHESES["H2"]
    return ratings.where(F.col("average_host_rating").isNotNull()).select(
        F.lit("H2").alias("hypothesis"),
        F.when(F.col("host_is_superhost"), F.lit(first)).otherwise(F.lit(second)).alias("group"),
        F.concat_ws(":", F.col("host_id").cast("string"), F.col("host_is_superhost").cast("string")).alias("unit_id"),
        round_to(F.col("average_host_rating"), 10).alias("value"),
    )


def review_volume_samples(enriched: DataFrame, threshold: int = 10) -> DataFrame:
    """H3: prices of listings with more than `threshold` scraped reviews against the rest."""
    first, second = HYPOTHESES["H3"]
    rows = enriched.where(F.col("price").isNotNull() & F.col("number_of_reviews").isNotNull())
    return rows.select(
        F.lit("H3").alias("hypothesis"),
        F.when(F.col("number_of_reviews") > threshold, F.lit(first)).otherwise(F.lit(second)).alias("group"),
        F.col("id").cast("string").alias("unit_id"),
        F.col("price").cast("double").alias("value"),
    )


def market_samples(enriched: DataFrame) -> DataFrame:
    """The three hypotheses' samples stacked into one long table."""
    return (
        room_type_samples(enriched)
        .unionByName(superhost_samples(host_level_ratings(enriched)))
        .unionByName(review_volume_samples(enriched))
    )


def _design(samples: DataFrame, hypotheses: dict[str, tuple[str, str]]) -> DataFrame:
    """One row per hypothesis with its two group labels, taken from the registry."""
    spark = samples.sparkSession
    rows = [(h, a, b, i) for i, (h, (a, b)) in enumerate(hypotheses.items())]
    return spark.createDataFrame(rows, "hypothesis string, first_group string, second_group string, _order int")


def value_ranks(samples: DataFrame) -> DataFrame:
    """Each group's distinct values with `up_to`, the number of its values up to and including this one.

    Values are counted before they are ordered, and the order is split by
    ranges, so no task holds a whole group.
    """
    counts = samples.where("value is not null").groupBy("hypothesis", "group", "value").agg(F.count(F.lit(1)).alias("times"))
    running = {"up_to": F.col("times")}
    return positions_within(counts, ["hypothesis", "group"], [("value", True)], "_rank", running).drop("_rank")


def group_quantiles(ranked: DataFrame, quantiles: dict[str, float]) -> DataFrame:
    """Exact quantiles of each group, interpolated linearly between neighbouring values."""
    sizes = ranked.groupBy("hypothesis", "group").agg(F.max("up_to").alias("_n"))
    found = []
    for name, quantile in quantiles.items():
        at = (F.col("_n") - 1) * F.lit(quantile)
        for side, place in (("low", F.floor(at)), ("high", F.ceil(at))):
            found.append(F.min(F.when(F.col("up_to") > place, F.col("value"))).alias(f"_{side}_{name}"))
    near = ranked.join(sizes, ["hypothesis", "group"]).groupBy("hypothesis", "group", "_n").agg(*found)
    columns = []
    for name, quantile in quantiles.items():
        at, low, high = (F.col("_n") - 1) * F.lit(quantile), F.col(f"_low_{name}"), F.col(f"_high_{name}")
        between = (F.ceil(at) - at) * low + (at - F.floor(at)) * high
        columns.append(F.when(low == high, low).otherwise(between).alias(name))
    return near.select("hypothesis", "group", *columns)


def group_summary(samples: DataFrame, hypotheses: dict[str, tuple[str, str]] = HYPOTHESES) -> DataFrame:
    """Descriptive statistics per hypothesis and group, rounded to 4 decimals.

    Every group of a registered hypothesis has a row, also one without values.
    """
    n = F.count("value")
    corrected_skew = F.when(
        (n >= 3) & (F.stddev_pop("value") > 0),
        F.skewness("value") * F.sqrt(n * (n - 1)) / (n - 2),
    )
    summary = samples.groupBy("hypothesis", "group").agg(
        n.cast("long").alias("observations"),
        round_to(F.avg("value"), 4).alias("mean"),
        round_to(F.when(n >= 2, F.stddev_samp("value")), 4).alias("standard_deviation"),
        round_to(corrected_skew, 4).alias("skewness"),
    )
    quartiles = group_quantiles(value_ranks(samples), {"first_quartile": 0.25, "median": 0.5, "third_quartile": 0.75})
    rows = [(hypothesis, group) for hypothesis, groups in hypotheses.items() for group in groups]
    registered = samples.sparkSession.createDataFrame(rows, "hypothesis string, group string")
    return (
        summary.join(quartiles, on=["hypothesis", "group"], how="left")
        .join(registered, on=["hypothesis", "group"], how="full_outer")
        .select(
            "hypothesis",
            "group",
            F.coalesce("observations", F.lit(0).cast("long")).alias("observations"),
            "mean",
            round_to(F.col("median"), 4).alias("median"),
            "standard_deviation",
            round_to(F.col("first_quartile"), 4).alias("first_quartile"),
            round_to(F.col("third_quartile"), 4).alias("third_quartile"),
            "skewness",
        )
        .orderBy("hypothesis", "group")
    )


def _effect_magnitude(effect: Column) -> Column:
    size = F.abs(effect)
    return (
        F.when(effect.isNull(), F.lit(None).cast("string"))
        .when(size < 0.1, F.lit("Negligible"))
        .when(size < 0.3, F.lit("Small"))
        .when(size < 0.5, F.lit("Moderate"))
        .otherwise(F.lit("Large"))
    )


def mann_whitney(samples: DataFrame, hypotheses: dict[str, tuple[str, str]] = HYPOTHESES) -> DataFrame:
    """Two-sided asymptotic Mann-Whitney U with tie and continuity corrections.

    Per distinct value, a and b count the first and second group. With the
    running count of the second group up to and including the value,
    U = sum(a * (running - b/2)), which equals pairwise counting with half credit
    for ties. The running count is computed by range partitions.
    """
    design = _design(samples, hypotheses)
    labelled = samples.join(F.broadcast(design), on="hypothesis", how="inner")
    counts = labelled.groupBy("hypothesis", "value").agg(
        F.count_if(F.col("group") == F.col("first_group")).cast("double").alias("a"),
        F.count_if(F.col("group") == F.col("second_group")).cast("double").alias("b"),
    )
    ranked = positions_within(
        counts, ["hypothesis"], [("value", True)], position="_value_rank", running={"_b_upto": F.col("b")}
    )
    t = F.col("a") + F.col("b")
    stats = ranked.groupBy("hypothesis").agg(
        F.sum("a").alias("n1"),
        F.sum("b").alias("n2"),
        F.sum(F.col("a") * (F.col("_b_upto") - F.col("b") / 2.0)).alias("u"),
        F.sum(t * t * t - t).alias("ties"),
    )
    full = design.join(stats, on="hypothesis", how="left")
    n1, n2 = F.coalesce(F.col("n1"), F.lit(0.0)), F.coalesce(F.col("n2"), F.lit(0.0))
    total = n1 + n2
    both = (n1 > 0) & (n2 > 0)
    variance = n1 * n2 / 12.0 * ((total + 1) - F.try_divide(F.col("ties"), total * (total - 1)))
    z = F.when(both & (variance > 0), (F.abs(F.col("u") - n1 * n2 / 2.0) - 0.5) / F.sqrt(variance))
    effect = F.when(both, 2.0 * F.col("u") / (n1 * n2) - 1.0)
    result = full.select(
        "hypothesis",
        "first_group",
        "second_group",
        "_order",
        F.when(both, n1.cast("long")).alias("first_group_n"),
        F.when(both, n2.cast("long")).alias("second_group_n"),
        F.when(both, F.col("u")).alias("u_statistic"),
        z.alias("z_statistic"),
        F.when(both & ~(variance > 0), F.lit(1.0)).alias("_p_flat"),
        effect.alias("rank_biserial_effect_size"),
    )
    result = result.withColumn(
        "p_value", F.coalesce(F.col("_p_flat"), F.when(F.col("z_statistic").isNotNull(), normal_two_sided_p(F.col("z_statistic"))))
    )
    return result.select(
        "hypothesis",
        "first_group",
        "second_group",
        "first_group_n",
        "second_group_n",
        "u_statistic",
        "z_statistic",
        "p_value",
        "rank_biserial_effect_size",
        _effect_magnitude(F.col("rank_biserial_effect_size")).alias("effect_size_magnitude"),
        "_order",
    ).orderBy("_order").drop("_order")


def resampled_median_places(size: int, iterations: int, rng: np.random.Generator) -> np.ndarray:
    """Where the medians of resamples of `size` ordered values lie: two places per resample, from 1.

    A resample of n values with replacement is n uniform draws of places. Its
    k-th smallest draw follows a beta distribution with parameters k and
    n + 1 - k, and the next one is the smallest of n - k draws above it, so both
    are drawn directly, without the other n - 2.
    """
    middle = (size + 1) // 2
    low = rng.beta(middle, size + 1 - middle, iterations)
    high = low if size % 2 else low + (1 - low) * rng.beta(1, size - middle, iterations)
    return np.minimum((np.column_stack([low, high]) * size).astype(np.int64), size - 1) + 1


def values_at(ranked: DataFrame, places: dict[tuple[str, str], np.ndarray]) -> DataFrame:
    """The values at given places of each group: `replicate` is the place's row in `places`."""
    orders = {group: np.argsort(wanted, axis=None, kind="stable") for group, wanted in places.items()}
    ordered = {group: wanted.ravel()[orders[group]] for group, wanted in places.items()}

    def look_up(batches):
        for batch in batches:
            columns = {name: [] for name in ("hypothesis", "group", "replicate", "value")}
            for hypothesis, group, value, times, up_to in zip(*(column.to_pylist() for column in batch.columns)):
                wanted = ordered.get((hypothesis, group), ())
                first, last = np.searchsorted(wanted, [up_to - times, up_to], side="right")
                for at in orders[hypothesis, group][first:last] if last > first else ():
                    for name, cell in zip(columns, (hypothesis, group, int(at) // 2, value)):
                        columns[name].append(cell)
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    arrow_schema = pa.schema({"hypothesis": pa.string(), "group": pa.string(), "replicate": pa.int32(), "value": pa.float64()})
    rows = ranked.select("hypothesis", "group", "value", "times", "up_to")
    return rows.mapInArrow(look_up, "hypothesis string, group string, replicate int, value double")


def bootstrap_median_difference(
    samples: DataFrame,
    hypotheses: dict[str, tuple[str, str]] = HYPOTHESES,
    iterations: int = 2000,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Percentile bootstrap interval of (first median - second median).

    Each replicate resamples both groups independently, with replacement, at
    their own sizes. Only the places of its medians are drawn, so the work
    depends on the number of replicates and not on the groups' sizes.
    """
    design = _design(samples, hypotheses)
    ranked = value_ranks(samples)
    sizes = {(row.hypothesis, row.group): row.n for row in ranked.groupBy("hypothesis", "group").agg(F.max("up_to").alias("n")).collect()}
    places = {
        (hypothesis, group): resampled_median_places(
            sizes[hypothesis, group], iterations, np.random.default_rng([seed, *hypothesis.encode(), side])
        )
        for hypothesis, groups in hypotheses.items()
        for side, group in enumerate(groups)
        if (hypothesis, group) in sizes
    }

    def difference(medians: DataFrame, column: str, *keys: str) -> DataFrame:
        sides = [F.max(F.when(F.col("group") == F.col(side), F.col(column))) for side in ("first_group", "second_group")]
        return medians.join(design, "hypothesis").groupBy("hypothesis", *keys).agg((sides[0] - sides[1]).alias("difference"))

    # One row per replicate and group from here on.
    medians = values_at(ranked, places).groupBy("hypothesis", "group", "replicate").agg(F.avg("value").alias("median"))
    differences = difference(medians, "median", "replicate").where("difference is not null")
    tail = (1.0 - confidence) / 2.0
    interval = differences.groupBy("hypothesis").agg(
        F.percentile("difference", tail).alias("ci_lower"),
        F.percentile("difference", 1.0 - tail).alias("ci_upper"),
        F.count(F.lit(1)).alias("replicates"),
    )
    point = difference(group_quantiles(ranked, {"median": 0.5}), "median")
    return (
        design.join(point, "hypothesis", "left")
        .join(interval, "hypothesis", "left")
        .orderBy("_order")
        .select(
            "hypothesis",
            F.col("difference").alias("median_difference"),
            "ci_lower",
            "ci_upper",
            F.coalesce("replicates", F.lit(0)).cast("long").alias("replicates"),
        )
    )


def holm_adjust(tests: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Holm step-down adjustment of the p_value column across the given rows.

    The tests table has one row per hypothesis, so the ordering window runs
    over a handful of rows.
    """
    known = tests.where(F.col("p_value").isNotNull())
    m = F.count(F.lit(1)).over(Window.partitionBy())
    ordered = Window.orderBy(F.asc("p_value"), F.asc("hypothesis"))
    ranked = known.withColumns({"_m": m, "_i": F.row_number().over(ordered)})
    scaled = (F.col("_m") - F.col("_i") + 1) * F.col("p_value")
    ranked = ranked.withColumn("_scaled", scaled)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranked.withColumn("holm_adjusted_p_value", F.least(F.lit(1.0), F.max("_scaled").over(upto)))
    adjusted = tests.join(ranked.select("hypothesis", "holm_adjusted_p_value"), on="hypothesis", how="left")
    significant = F.col("holm_adjusted_p_value") <= alpha
    return adjusted.withColumns(
        {
            "significant_after_holm_correction": significant,
            "decision": F.when(significant, F.lit("Reject the null hypothesis")).when(
                ~significant, F.lit("Fail to reject the null hypothesis")
            ),
        }
    )


def mid_ranks(values: DataFrame, column: str, rank: str) -> DataFrame:
    """Distinct values of a column with their mid-rank (ties share the mean rank)."""
    counts = values.groupBy(column).agg(F.count(F.lit(1)).cast("long").alias("_t"))
    cumulative = positions_within(
        counts.withColumn("_all", F.lit(1)), ["_all"], [(column, True)], position="_p", running={"_cum": F.col("_t")}
    )
    return cumulative.select(column, (F.col("_cum") - (F.col("_t") - 1) / 2.0).alias(rank))


def spearman(df: DataFrame, x: str, y: str, variables: str) -> DataFrame:
    """Spearman rank correlation with a two-sided Student t p-value."""
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")
    )
    ranked = pairs.join(mid_ranks(pairs, "_x", "_rx"), on="_x").join(mid_ranks(pairs, "_y", "_ry"), on="_y")
    stats = ranked.agg(
        F.count(F.lit(1)).cast("long").alias("observations"),
        F.try_divide(F.covar_pop("_rx", "_ry"), F.stddev_pop("_rx") * F.stddev_pop("_ry")).alias("_rho"),
        F.stddev_pop("_x").alias("_sx"),
        F.stddev_pop("_y").alias("_sy"),
    )
    n = F.col("observations")
    defined = (n >= 3) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    rho = F.when(defined, F.col("_rho"))
    t = F.try_divide(rho * F.sqrt(n - 2.0), F.sqrt(1.0 - rho * rho))
    p = F.when(defined & (F.abs(rho) >= 1.0), F.lit(0.0)).when(defined, student_two_sided_p(t, (n - 2).cast("double")))
    return stats.select(
        F.lit("Spearman correlation").alias("method"),
        F.lit(variables).alias("variables"),
        round_to(rho, 4).alias("correlation"),
        p.alias("p_value"),
        "observations",
    )


def spearman_review_price(enriched: DataFrame) -> DataFrame:
    """Rank correlation of detailed review count and price, untrimmed."""
    return spearman(enriched, "detailed_review_count", "price", "Detailed review count and listing price")


RESULT_COLUMNS = [
    "hypothesis",
    "test",
    "first_group",
    "second_group",
    "first_group_n",
    "second_group_n",
    "first_group_median",
    "second_group_median",
    "median_difference",
    "median_difference_ci_lower",
    "median_difference_ci_upper",
    "u_statistic",
    "p_value",
    "rank_biserial_effect_size",
    "effect_size_magnitude",
]


def hypothesis_tests(
    samples: DataFrame,
    hypotheses: dict[str, tuple[str, str]] = HYPOTHESES,
    iterations: int = 2000,
    seed: int = 42,
) -> DataFrame:
    """Group medians, bootstrap interval and Mann-Whitney test, one row per hypothesis."""
    design = _design(samples, hypotheses)
    found = group_quantiles(value_ranks(samples), {"median": 0.5}).join(design, "hypothesis")
    medians = found.groupBy("hypothesis").agg(
        *[F.max(F.when(F.col("group") == F.col(side), F.col("median"))).alias(f"{side}_median") for side in ("first_group", "second_group")]
    )
    tests = mann_whitney(samples, hypotheses)
    interval = bootstrap_median_difference(samples, hypotheses, iterations=iterations, seed=seed)
    joined = (
        tests.join(medians, on="hypothesis", how="left")
        .join(interval, on="hypothesis", how="left")
        .join(design.select("hypothesis", "_order"), on="hypothesis")
    )
    return joined.select(
        "hypothesis",
        F.lit(TEST_NAME).alias("test"),
        "first_group",
        "second_group",
        "first_group_n",
        "second_group_n",
        "first_group_median",
        "second_group_median",
        "median_difference",
        F.col("ci_lower").alias("median_difference_ci_lower"),
        F.col("ci_upper").alias("median_difference_ci_upper"),
        "u_statistic",
        "p_value",
        "rank_biserial_effect_size",
        "effect_size_magnitude",
        "_order",
    ).orderBy("_order").drop("_order")


def statistical_results(tests: DataFrame, alpha: float = 0.05) -> DataFrame:
    """The hypothesis rows with the Holm correction applied across them."""
    adjusted = holm_adjust(tests, alpha)
    order = F.array_position(F.array(*[F.lit(h) for h in HYPOTHESES]), F.col("hypothesis"))
    return adjusted.select(
        *RESULT_COLUMNS, "holm_adjusted_p_value", "significant_after_holm_correction", "decision"
    ).orderBy(order, "hypothesis")
