import itertools
import math

import numpy as np

from rentscope.functions.probability import regularized_beta, student_t_two_sided_p, two_sided_normal_p
from rentscope.operators import inference


def _samples(spark, groups):
    rows = []
    for hypothesis, (first, second) in groups.items():
        for label, values in (("a", first), ("b", second)):
            for i, v in enumerate(values):
                rows.append((hypothesis, label, f"{label}{i}", float(v)))
    return spark.createDataFrame(rows, "hypothesis string, group string, unit_id string, value double")


DESIGN = {"T": ("a", "b")}


def _brute_u(x, y):
    return sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(x, y))


def test_mann_whitney_worked_example(spark):
    x, y = [1, 2, 2, 4, 7, 9], [2, 3, 4, 4, 10]
    row = inference.mann_whitney(_samples(spark, {"T": (x, y)}), DESIGN).first()
    assert row.u_statistic == 12.0 == _brute_u(x, y)
    assert abs(row.z_statistic - 0.464968) < 1e-6
    assert abs(row.p_value - 0.641955) < 1e-6
    assert abs(row.rank_biserial_effect_size + 0.2) < 1e-12 and row.effect_size_magnitude == "Small"


def test_mann_whitney_matches_pairwise_counting_on_ties(spark):
    rng = np.random.default_rng(3)
    x, y = rng.integers(0, 6, 40).tolist(), rng.integers(0, 6, 33).tolist()
    row = inference.mann_whitney(_samples(spark, {"T": (x, y)}), DESIGN).first()
    assert row.u_statistic == _brute_u(x, y)
    assert row.first_group_n + row.second_group_n == 73


def test_mann_whitney_empty_group_and_all_tied(spark):
    rows = inference.mann_whitney(
        _samples(spark, {"E": ([1, 2], []), "C": ([3, 3], [3, 3, 3])}), {"E": ("a", "b"), "C": ("a", "b")}
    ).collect()
    empty, tied = rows
    assert empty.u_statistic is None and empty.p_value is None and empty.effect_size_magnitude is None
    assert tied.p_value == 1.0 and tied.rank_biserial_effect_size == 0.0


def test_group_summary_skewness_example(spark):
    row = inference.group_summary(_samples(spark, {"T": ([1, 2, 4, 10], [5])})).where("group = 'a'").first()
    assert row.skewness == 1.4693 and row.observations == 4 and row.median == 3.0
    single = inference.group_summary(_samples(spark, {"T": ([1, 2, 4, 10], [5])})).where("group = 'b'").first()
    assert single.standard_deviation is None and single.skewness is None


def test_holm_worked_example(spark):
    df = spark.createDataFrame(
        [("H1", 3.190809e-94), ("H2", 3.966590e-4), ("H3", 0.584974), ("H4", None)], "hypothesis string, p_value double"
    )
    rows = {r.hypothesis: r for r in inference.holm_adjust(df).collect()}
    assert math.isclose(rows["H1"].holm_adjusted_p_value, 9.572427e-94, rel_tol=1e-6)
    assert math.isclose(rows["H2"].holm_adjusted_p_value, 7.933180e-4, rel_tol=1e-6)
    assert math.isclose(rows["H3"].holm_adjusted_p_value, 0.584974, rel_tol=1e-9)
    assert rows["H1"].decision == "Reject the null hypothesis" and not rows["H3"].significant_after_holm_correction
    assert rows["H4"].holm_adjusted_p_value is None


def test_tail_probabilities_far_tails():
    assert math.isclose(two_sided_normal_p(20.6), math.erfc(20.6 / math.sqrt(2)), rel_tol=1e-12)
    assert two_sided_normal_p(-1.0) == 1.0
    # I_x(a, 1/2) with a = 1/2 is the arcsine law: 2/pi * asin(sqrt(x)).
    assert math.isclose(regularized_beta(0.3, 0.5, 0.5), 2 / math.pi * math.asin(math.sqrt(0.3)), rel_tol=1e-10)
    # Student t with 1 degree of freedom is Cauchy: p = 1 - 2/pi * atan(|t|).
    assert math.isclose(student_t_two_sided_p(2.5, 1.0), 1 - 2 / math.pi * math.atan(2.5), rel_tol=1e-10)


def test_spearman_matches_numpy_mid_ranks(spark):
    rng = np.random.default_rng(11)
    x = rng.integers(0, 8, 60).astype(float)
    y = x * 3 + rng.integers(0, 10, 60)

    def ranks(v):
        order = np.argsort(v, kind="mergesort")
        r = np.empty(len(v))
        r[order] = np.arange(1, len(v) + 1)
        for value in np.unique(v):
            r[v == value] = r[v == value].mean()
        return r

    rho = np.corrcoef(ranks(x), ranks(y))[0, 1]
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    row = inference.spearman(df, "x", "y", "x and y").first()
    assert row.correlation == round(rho, 4) and row.observations == 60
    t = rho * math.sqrt(58 / (1 - rho * rho))
    assert math.isclose(row.p_value, student_t_two_sided_p(t, 58.0), rel_tol=1e-6)
    constant = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)], "x double, y double")
    assert inference.spearman(constant, "x", "y", "c").first().correlation is None


def test_bootstrap_interval_is_seeded_and_brackets_the_difference(spark):
    rng = np.random.default_rng(5)
    x, y = rng.normal(100, 10, 80).round(2).tolist(), rng.normal(90, 10, 60).round(2).tolist()
    samples = _samples(spark, {"T": (x, y)})
    first = inference.bootstrap_median_difference(samples, DESIGN, iterations=300).first()
    again = inference.bootstrap_median_difference(samples, DESIGN, iterations=300).first()
    assert first == again and first.replicates == 300
    assert math.isclose(first.median_difference, float(np.median(x) - np.median(y)))
    boots = []
    generator = np.random.default_rng(1)
    for _ in range(4000):
        boots.append(np.median(generator.choice(x, len(x))) - np.median(generator.choice(y, len(y))))
    low, high = np.percentile(boots, [1.0, 4.0]), np.percentile(boots, [96.0, 99.0])
    assert low[0] <= first.ci_lower <= low[1]
    assert high[0] <= first.ci_upper <= high[1]


def test_places_of_resampled_medians_follow_plain_resampling():
    for size in (1, 2, 7, 30):
        places = inference.resampled_median_places(size, 40_000, np.random.default_rng(2)).mean(axis=1)
        drawn = np.median(np.random.default_rng(3).integers(1, size + 1, (40_000, size)), axis=1)
        for quantile in (0.05, 0.3, 0.5, 0.9):
            assert abs(np.mean(places <= np.quantile(drawn, quantile)) - np.mean(drawn <= np.quantile(drawn, quantile))) < 0.015
        assert places.min() >= 1 and places.max() <= size


def test_quantiles_interpolate_between_counted_values(spark):
    rng = np.random.default_rng(8)
    groups = {"T": (rng.integers(0, 9, 50).tolist(), rng.normal(size=31).tolist()), "U": ([4], [])}
    wanted = {"low": 0.1, "median": 0.5, "high": 0.77}
    rows = inference.group_quantiles(inference.value_ranks(_samples(spark, groups)), wanted).collect()
    assert len(rows) == 3
    for row in rows:
        values = groups[row.hypothesis]["ab".index(row.group)]
        assert np.allclose([row[name] for name in wanted], np.quantile(values, list(wanted.values())))
