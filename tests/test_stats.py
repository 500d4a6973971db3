"""Tail probabilities and exact intervals against brute-force sums."""

from __future__ import annotations

import math
from fractions import Fraction

import pytest

from tablelearn.functions import stats


def binom_upper(k, n, p):
    p = Fraction(p)
    return float(sum(math.comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k, n + 1)))


@pytest.mark.parametrize("k,n,p", [(0, 10, 0.3), (3, 10, 0.3), (10, 10, 0.5), (55, 80, 0.62), (140, 201, 0.617)])
def test_binomial_tail(k, n, p):
    assert stats.binomial_upper_tail(k, n, p) == pytest.approx(binom_upper(k, n, p), rel=1e-10, abs=1e-14)


@pytest.mark.parametrize("k,n", [(0, 12), (5, 12), (12, 12), (155, 200), (162, 201)])
def test_clopper_pearson_solves_tail_equations(k, n):
    lo, hi = stats.clopper_pearson(k, n)
    if k == 0:
        assert lo == 0.0
    else:
        assert binom_upper(k, n, lo) == pytest.approx(0.025, rel=1e-7)
    if k == n:
        assert hi == 1.0
    else:
        assert 1 - binom_upper(k + 1, n, hi) == pytest.approx(0.025, rel=1e-7)
    assert lo <= k / n <= hi


def test_chi_square_tail():
    assert stats.chi2_upper_tail_1df(3.841458820694124) == pytest.approx(0.05, rel=1e-9)
    assert stats.chi2_upper_tail_1df(0.0) == 1.0
