"""Kolmogorov-Smirnov p-values against path counts with whole numbers, on both sides of every change of method."""

import math
from fractions import Fraction

import pytest

from ledgerlens.functions import ks


def share_of_paths(m, n, d):
    h = round(d * m * n)
    row = [0] * (m + 1)
    for i in range(n + 1):
        for j in range(m + 1):
            reached = 1 if i == j == 0 else row[j] + (row[j - 1] if j else 0)
            row[j] = reached if abs(i * m - j * n) < h else 0
    return float(1 - Fraction(row[m], math.comb(m + n, n)))


@pytest.mark.parametrize("m, n", [(1, 1), (7, 5), (12, 12), (60, 9), (4, 31)])
def test_counts_equal_whole_number_counts(m, n):
    for d in {round(x * m * n) / (m * n) for x in (0.1, 0.3, 0.5, 0.8, 1.0)}:
        assert ks.ks_pvalue(m, n, d) == pytest.approx(share_of_paths(m, n, d), abs=1e-12)


@pytest.mark.parametrize("m, n", [(30_000, 3_000), (30_007, 3_000), (60_000, 2_500), (12_001, 12_000)])
def test_series_keeps_its_error_bound(m, n):
    for z in (0.5, 0.8, 1.2, 1.6):
        step = math.gcd(m, n)  # the statistic only takes multiples of step / (m n)
        d = round(z * math.sqrt(m * n * (m + n)) / step) * step / (m * n)
        assert abs(ks.ks_series_pvalue(m, n, d) - ks.ks_exact_pvalue(m, n, d)) <= ks.series_error(m, n)


def test_a_shorter_huge_sample_changes_little(monkeypatch):
    whole = [ks.ks_exact_pvalue(3_000_000, 20, d) for d in (0.15, 0.25, 0.35)]
    monkeypatch.setattr(ks, "CELL_LIMIT", 8_000_000)
    assert [ks.ks_pvalue(3_000_000, 20, d) for d in (0.15, 0.25, 0.35)] == pytest.approx(whole, abs=1e-4)


def test_no_samples_no_value():
    assert ks.ks_pvalue(0, 5, 0.5) is None and ks.ks_pvalue(5, 5, 0.0) == 1.0
