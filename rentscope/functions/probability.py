"""Tail probabilities for the rank tests, evaluated on one row per test.

Neither Spark nor most SQL engines ship erfc or the incomplete beta, and
`1 - cdf` loses every digit for p-values such as 1e-90. These run as Arrow
batched pandas UDFs on the final per-test rows only (a handful of rows), so
they never sit on a data-sized path.
"""

from __future__ import annotations

import math
import sys
from functools import lru_cache

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def two_sided_normal_p(z: float | None) -> float | None:
    """min(1, erfc(z / sqrt 2)) for a non-negative z statistic."""
    if z is None or (isinstance(z, float) and math.isnan(z)):
        return None
    return min(1.0, math.erfc(z / math.sqrt(2.0)))


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta (modified Lentz method)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return h


def regularized_beta(x: float, a: float, b: float) -> float:
    """I_x(a, b), the regularised incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_continued_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_continued_fraction(b, a, 1.0 - x) / b


def student_t_two_sided_p(t: float | None, dof: float | None) -> float | None:
    """Two-sided p of Student's t with `dof` degrees of freedom."""
    if t is None or dof is None or dof <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    return regularized_beta(dof / (dof + t * t), dof / 2.0, 0.5)


def _normal_p_batch(z: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(v) else two_sided_normal_p(float(v)) for v in z], dtype="float64")


def _student_p_batch(t: pd.Series, dof: pd.Series) -> pd.Series:
    values = [
        None if pd.isna(tv) or pd.isna(dv) else student_t_two_sided_p(float(tv), float(dv))
        for tv, dv in zip(t, dof)
    ]
    return pd.Series(values, dtype="float64")


@lru_cache(maxsize=None)
def _udfs():
    # Shipped to the Python workers by value, so they need not import this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return pandas_udf(_normal_p_batch, "double"), pandas_udf(_student_p_batch, "double")


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided normal p-value column for a z column: min(1, erfc(z / sqrt 2))."""
    return _udfs()[0](z)


def student_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided Student t p-value column."""
    return _udfs()[1](t, dof)
