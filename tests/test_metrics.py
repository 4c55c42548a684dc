"""Metrics of scored rows on small invented tables with ties and one-class cases."""

import math
import random
import statistics

import pytest

from ledgerlens.operators import metrics

SCORED = "model string, gvkey long, fyear int, misstate int, score double"


def auc(rows):
    pos, neg = ([r[4] for r in rows if r[3] == k] for k in (1, 0))
    return sum((p > n) + (p == n) / 2 for p in pos for n in neg) / (len(pos) * len(neg)) if pos and neg else None


def significance(spark, rows):
    scored = spark.createDataFrame(rows, SCORED)
    return metrics.lift_significance(scored, metrics.threshold_table(scored), "a", "b").collect()


@pytest.mark.parametrize("firms", [30, 6])
def test_lift_significance_equals_leaving_out_each_firm(spark, firms):
    pick = random.Random(firms)
    keys = [(f, y, int(pick.random() < 0.3)) for f in range(firms) for y in range(pick.randint(1, 6))]
    rows = [(m, f, y, k, pick.choice(range(8)) / 8 + k * (m == "b") / 8) for f, y, k in keys for m in "ab"]
    gain = lambda left: auc([r for r in rows if r[0] == "b" and r[1] != left]) - auc([r for r in rows if r[0] == "a" and r[1] != left])
    each = [gain(f) for f in range(firms)]
    error = math.sqrt((firms - 1) / firms * sum((g - statistics.mean(each)) ** 2 for g in each))
    row, = significance(spark, rows)
    z = gain(None) / error
    assert row.firms == firms and tuple(row)[1:] == pytest.approx((gain(None), error, z, math.erfc(abs(z) / math.sqrt(2))))
    moved, = significance(spark, [(*r[:4], math.exp(3 * r[4])) for r in rows])
    assert tuple(moved) == pytest.approx(tuple(row))


def test_lift_significance_without_a_class(spark):
    rows = [(m, f, 0, int(f == 1), f / 4) for f in range(4) for m in "ab"]
    assert [tuple(r) for r in significance(spark, rows)] == [(4, 0.0, None, None, None)]  # only firm 1 has positives
    assert [tuple(r) for r in significance(spark, [r for r in rows if r[1] != 1])] == [(3, None, None, None, None)]
    assert [tuple(r) for r in significance(spark, [])] == [(0, None, None, None, None)]
    two = [(m, f, y, y, 0.5) for f in range(3) for y in (0, 1) for m in "ab"]
    assert [tuple(r) for r in significance(spark, two)] == [(3, 0.0, 0.0, None, None)]


def test_models_compared_by_area(spark):
    area = spark.createDataFrame([("a", 5, 5, 0.72), ("b", 5, 5, 0.735), ("c", 0, 5, None), ("d", 5, 5, 0.6), ("e", 5, 5, 0.9), ("f", 5, 5, 0.76)],
                                 "model string, p long, n long, roc_auc double")
    precise = spark.createDataFrame([(m, 0.1 * k) for k, m in enumerate("abcdef")], "model string, avg_precision double")
    lift = metrics.feature_set_lift(area, precise, {"first": ("a", "b"), "second": ("a", "c"), "third": ("d", "a")})
    rows = {r.model: r for r in lift.collect()}
    assert rows["first"].d_auc == pytest.approx(0.015) and rows["first"].passes and rows["first"].d_ap == pytest.approx(0.1)
    assert rows["second"].d_auc is None and not rows["second"].passes and rows["third"].passes and all(r.any_passes for r in rows.values())
    checked = {r.model: (r.status, r.hint) for r in metrics.auc_checkpoint(area).collect()}
    assert checked == {"a": ("pass", None), "b": ("pass", None), "c": ("fail", None), "d": ("fail", "split_bug"), "e": ("fail", "leakage"),
                       "f": ("fail", "tuning")}
    assert metrics.best_experiment(area, precise, list("abcdef")).collect()[0].model == "e"
    tied = area.filter("model IN ('a', 'c')").unionAll(area.filter("model = 'a'").selectExpr("'z'", "p", "n", "roc_auc"))
    named = precise.filter("model IN ('a', 'c')").unionAll(precise.filter("model = 'a'").selectExpr("'z'", "avg_precision"))
    assert metrics.best_experiment(tied, named, ["c", "z", "a"]).collect()[0].model == "z"
    drift = {r.model: tuple(r)[1:] for r in metrics.auc_drift(area, {"a": 0.721, "b": 0.70, "c": 0.7, "gone": 0.7}).collect()}
    assert drift["a"] == (0.72, 0.721, pytest.approx(0.001), False) and drift["b"][3] is True
    assert drift["c"] == (None, 0.7, None, None) and drift["gone"] == (None, 0.7, None, None)


def test_score_diagnostics_warn(spark):
    rows = [("low", 1, 1, 1, 0.2), ("low", 2, 1, 0, 0.1), ("high", 1, 1, 0, 0.9), ("high", 2, 1, 0, 0.5), ("mixed", 1, 1, 1, 0.5), ("mixed", 2, 1, 0, 0.4)]
    scored = spark.createDataFrame(rows, SCORED)
    found = metrics.score_diagnostics(scored, metrics.roc_auc(metrics.threshold_table(scored)))
    assert {r.model: tuple(r)[1:] for r in found.collect()} == {
        "low": (2, 0, 1.0, True, True, False), "high": (2, 2, None, False, False, True), "mixed": (2, 1, 1.0, True, False, False)}
