"""Matched pairs equal a search of all firms of a year."""

import math
import random
import statistics

import pytest

from ledgerlens.operators import matching

SCHEMA = "gvkey long, fyear int, misstate int, at double, x double"


def by_search(rows):
    """(year, case, control) by looking at every candidate."""
    bad = {r[0] for r in rows if r[2] == 1}
    usable = [r for r in rows if r[3] is not None and math.isfinite(r[3])]
    pairs = {}
    for g, year, label, size, _ in usable:
        others = [(abs(size - r[3]), r[0]) for r in usable if r[1] == year and r[0] not in bad]
        if label == 1 and others:
            pairs[year, g] = min(others)[1]
    return pairs


def test_pairs_and_contrast_equal_a_full_search(spark):
    # Made-up firm-years with repeated sizes, gaps and a year without clean firms.
    draw = random.Random(7)
    sizes = [None, float("nan"), float("inf"), -1.5, 0.0, *[k / 4 for k in range(40)]]
    values = [None, float("inf"), float("nan"), *range(8)]
    rows = [(g, y, int(g % 9 == 0 and y % 2 == 0), draw.choice(sizes), None if (v := draw.choice(values)) is None else float(v))
            for g in range(1, 150) for y in range(2000, 2004)]
    rows += [(900, 1990, 1, 5.0, 1.0)]
    panel = spark.createDataFrame(rows, SCHEMA).repartition(5)
    pairs = matching.matched_pairs(panel)
    expected = by_search(rows)
    assert {(r.fyear, r.gvkey): r.control for r in pairs.collect()} == expected and len(expected) > 20

    x = {(r[1], r[0]): r[4] for r in rows}
    ok = lambda v: v is not None and math.isfinite(v)
    diffs = [x[y, g] - x[y, c] for (y, g), c in expected.items() if ok(x[y, g]) and ok(x[y, c])]
    up, down = sum(d > 0 for d in diffs), sum(d < 0 for d in diffs)
    found = matching.matched_contrast(panel, pairs, ["x"]).first()
    assert (found.pairs, found.higher, found.lower) == (len(diffs), up, down)
    assert found.median_diff == pytest.approx(statistics.median(diffs)) and found.z == pytest.approx((up - down) / math.sqrt(up + down))


def test_no_cases_give_empty_counts(spark):
    panel = spark.createDataFrame([(1, 2000, 0, 1.0, 2.0)], SCHEMA)
    found = matching.matched_contrast(panel, matching.matched_pairs(panel), ["x", "at"]).collect()
    assert [tuple(r) for r in found] == [("x", 0, 0, 0, None, None), ("at", 0, 0, 0, None, None)]
