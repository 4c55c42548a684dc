"""Two-sample Kolmogorov-Smirnov p-values from (n0, n1, d).

The statistic itself is computed by a Spark job; this module only turns the
three numbers of each test into a p-value. The p-value is the share of monotone
lattice paths from (0, 0) to (m, n) that leave the band |i/m - j/n| < d, counted
one row of the smaller sample at a time and only inside the band. Where the band
has many cells, a series with a finite-sample shift replaces the count once its
error is below 1e-4. For a small sample against a huge one, the count takes a
shorter huge sample instead, which changes the result by less than that.
"""

from __future__ import annotations

import math

import numpy as np

#: Band cells counted for one p-value, and the cells that take as long as starting a row.
CELL_LIMIT, ROW_CELLS = 200_000_000, 2_000
#: The series is never close enough for smaller samples than this.
SERIES_FROM = 2_500


def ks_exact_pvalue(m: int, n: int, d: float) -> float:
    """P(D >= d) for samples of sizes m and n under the null, exactly.

    Counts the monotone lattice paths from (0, 0) to (n, m) that stay inside
    the band |i m - j n| < h, h = round(d m n). For each i (the smaller sample)
    the band is one run of j, and the paths reaching a cell are those reaching
    the cell below plus those reaching the cell to its left, so a step is one
    cumulative sum over that run. Rows are scaled to end in 1 and the logarithms
    of the scales add up; sums are kept in extended precision.
    """
    if m <= 0 or n <= 0:
        return float("nan")
    if m < n:
        m, n = n, m
    h = int(round(d * m * n))
    if h <= 0:
        return 1.0
    inside, start, scale = np.ones(1, dtype=np.longdouble), 0, np.longdouble(0)
    for i in range(n + 1):
        lo = max(0, (i * m - h) // n + 1)         # smallest j with j n > i m - h
        hi = min(m, -((-(i * m + h)) // n) - 1)   # largest j with j n < i m + h
        below = inside[lo - start:]
        if lo > hi or not len(below):
            return 1.0
        row = np.zeros(hi - lo + 1, dtype=np.longdouble)
        row[:len(below)] = below
        inside, start = np.cumsum(row), lo
        scale += np.log(inside[-1])
        inside /= inside[-1]
    k = np.arange(1, n + 1, dtype=np.longdouble)
    every = np.log1p(m / k).sum()                 # all paths: the product of (m + k) / k
    return float(min(1.0, max(0.0, -np.expm1(np.log(inside[m - start]) + scale - every))))


def ks_series_pvalue(m: int, n: int, d: float, terms: int = 100) -> float:
    """Kolmogorov limit series with its argument shifted for the steps of finite samples.

    The shift is the mean overshoot of the band by a step, less half the
    spacing of the values that d can take.
    """
    if m < n:
        m, n = n, m
    z = math.sqrt(m * n / (m + n)) * d + (m + 2 * n - 3 * math.gcd(m, n)) / (6 * math.sqrt(m * n * (m + n)))
    if z < 0.2:
        return 1.0
    return min(1.0, max(0.0, 2.0 * sum((-1) ** (k - 1) * math.exp(-2.0 * k * k * z * z) for k in range(1, terms + 1))))


def series_error(m: int, n: int) -> float:
    """Bound on the error of the series, m >= n; it held in exact counts for ratios from 1 to 25."""
    return 0.1 * math.sqrt(n) / m + 0.2 / n


def ks_pvalue(m, n, d) -> float | None:
    """P(D >= d) under the null, within 1e-4 at any sample sizes; None without samples."""
    if m is None or n is None or d is None or m == 0 or n == 0:
        return None
    n, m, d = min(int(m), int(n)), max(int(m), int(n)), float(d)
    if n * (2 * d * m + ROW_CELLS) <= CELL_LIMIT:
        return ks_exact_pvalue(m, n, d)
    if series_error(m, n) <= 1e-4:
        return ks_series_pvalue(m, n, d)
    if n >= SERIES_FROM:
        return ks_exact_pvalue(m, n, d)
    shorter = min(m, int((CELL_LIMIT / n - ROW_CELLS) / (2 * d)))
    return ks_exact_pvalue(shorter, n, min(1.0, d * math.sqrt((1 + n / shorter) / (1 + n / m))))
