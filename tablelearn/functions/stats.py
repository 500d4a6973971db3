"""Tail probabilities and intervals for the accuracy tests.

These are evaluated on aggregated counts (one row per model and split), so
they run as small vectorised pandas UDFs over a handful of rows.  The
regularised incomplete beta function uses the standard continued fraction
(modified Lentz method); quantiles are found by bisection.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_TINY = 1e-300
_EPS = 1e-15
_MAX_TERMS = 1_000_000


def _beta_fraction(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, _MAX_TERMS):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        step = d * c
        h *= step
        if abs(step - 1.0) < _EPS:
            return h
    raise ArithmeticError(f"the beta function did not converge for a={a}, b={b}, x={x}")


def beta_cdf(x: float, a: float, b: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b


def beta_quantile(p: float, a: float, b: float) -> float:
    """x with I_x(a, b) = p, by bisection to double precision."""
    lo, hi = 0.0, 1.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if mid in (lo, hi):
            break
        if beta_cdf(mid, a, b) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


def clopper_pearson(k: int, n: int, level: float = 0.95) -> tuple[float, float]:
    """Exact two-sided interval for a binomial proportion k / n."""
    alpha = 1.0 - level
    low = 0.0 if k == 0 else beta_quantile(alpha / 2.0, k, n - k + 1)
    high = 1.0 if k == n else beta_quantile(1.0 - alpha / 2.0, k + 1, n - k)
    return low, high


def binomial_upper_tail(k: int, n: int, p: float) -> float:
    """P(X >= k) for X ~ Binomial(n, p)."""
    if k <= 0:
        return 1.0
    if k > n:
        return 0.0
    return beta_cdf(p, k, n - k + 1)


def chi2_upper_tail_1df(x: float) -> float:
    """P(X >= x) for a chi-square variable with one degree of freedom."""
    return math.erfc(math.sqrt(x / 2.0))


def _map(fn, *cols: pd.Series) -> pd.Series:
    out = [
        None if any(v is None or (isinstance(v, float) and np.isnan(v)) for v in vals) else fn(*vals)
        for vals in zip(*cols)
    ]
    return pd.Series(out, dtype="float64")


@F.pandas_udf(DoubleType())
def ci_low(k: pd.Series, n: pd.Series) -> pd.Series:
    return _map(lambda k_, n_: clopper_pearson(int(k_), int(n_))[0], k, n)


@F.pandas_udf(DoubleType())
def ci_high(k: pd.Series, n: pd.Series) -> pd.Series:
    return _map(lambda k_, n_: clopper_pearson(int(k_), int(n_))[1], k, n)


@F.pandas_udf(DoubleType())
def binomial_tail(k: pd.Series, n: pd.Series, p: pd.Series) -> pd.Series:
    return _map(lambda k_, n_, p_: binomial_upper_tail(int(k_), int(n_), float(p_)), k, n, p)


@F.pandas_udf(DoubleType())
def chi2_tail_1df(x: pd.Series) -> pd.Series:
    return _map(lambda x_: chi2_upper_tail_1df(float(x_)), x)
