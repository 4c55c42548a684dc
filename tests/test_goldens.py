"""Tiny hand-built tables that pin formulas and edge cases."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.ks import ks_exact_pvalue, ks_pvalue
from ledgerlens.operators import cleaning, metrics, ratios, screening, split, trees
from ledgerlens.schema import PANEL_COLUMNS, firm_years_schema

NULL = None


def _panel(spark, rows, cols):
    schema = firm_years_schema()
    full = []
    for r in rows:
        d = dict(zip(cols, r))
        full.append(tuple(d.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema).drop("loaded_at")


G1_COLS = ["gvkey", "fyear", "act", "ap", "at", "che", "cogs", "dlc", "dp", "invt", "lct", "lt", "ni",
           "ppegt", "rect", "sale", "txp"]
G1_ROWS = [
    (1, 2000, 40., 6., 100., 10., 60., 5., 4., 12., 20., 50., 8., 40., 10., 100., 1.),
    (1, 2001, 90., 30., 200., 20., 150., 10., 4., 45., 40., 120., 12., 50., 30., 200., 2.),
    (1, 2003, 100., 10., 250., 25., 50., 10., 10., 15., 50., 150., NULL, 250., 30., 100., 2.),
    (2, 2000, 10., 0., 20., 5., 4., 0., 1., 0., 5., 10., -4., 10., 2., 0., 0.),
    (2, 2001, 12., 2., 40., 4., 10., 0., 0., 3., 6., 10., 0., 20., 2., 10., 0.),
]
# (gvkey, fyear): cfo, then the ten ratios in output order.
G1_EXPECTED = {
    (1, 2000): (None, None, None, None, None, 0.5, None, None, None, None, None),
    (1, 2001): (-14, 1.5, 1.5, 2, 0.13, 0.65, 1.25, 1.6, 2, 1.2, 1.5),
    (1, 2003): (None, 2, 1, 1, None, -0.1, 2, 0.5, 0.5, 1, -1.333333),
    (2, 2000): (None, None, None, None, None, 0.25, None, None, None, None, None),
    (2, 2001): (-2, None, None, None, 0.05, 0.4, None, None, None, 0.5, None),
}


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


def test_g1_ratios(spark):
    panel = _panel(spark, G1_ROWS, G1_COLS).repartition(3)
    out = ratios.add_cfo_proxy(ratios.add_forensic_ratios(panel))
    got = {(r["gvkey"], r["fyear"]): tuple([r["cfo_proxy"]] + [r[c] for c in ratios.COMPUTED_RATIOS])
           for r in out.collect()}
    for key, exp in G1_EXPECTED.items():
        assert all(_close(a, b) for a, b in zip(got[key], exp)), (key, got[key], exp)


def test_g2_split_and_reset(spark):
    rows = [(1, 2001, 1), (1, 2003, 1), (1, 2008, 1), (2, 2000, 1), (2, 2002, 1), (2, 2004, 0),
            (3, 2001, 1), (3, 2009, 1)]
    df = spark.createDataFrame(rows, "gvkey long, fyear int, misstate int")
    assigned = {(r.gvkey, r.fyear): r.split for r in split.assign_split(df).collect()}
    assert assigned == {(1, 2001): "train", (1, 2003): "test", (1, 2008): "test", (2, 2000): "train",
                        (2, 2002): "buffer", (2, 2004): "test", (3, 2001): "train", (3, 2009): "rest"}
    out = split.temporal_split(df).collect()
    assert len(out) == 6
    labels = {(r.gvkey, r.fyear): (r.misstate, r.was_reset) for r in out}
    assert labels[(1, 2001)] == (0, True)
    assert labels[(1, 2003)] == (1, False) and labels[(1, 2008)] == (1, False)
    assert labels[(2, 2000)] == (1, False) and labels[(3, 2001)] == (1, False)


def test_g3_winsorize_and_impute(spark):
    data = [("train", 1999, 1.), ("train", 1999, 2.), ("train", 1999, None), ("train", 2000, 3.),
            ("train", 2000, 100.), ("train", 2000, None), ("train", 2001, None),
            ("test", 2003, -5.), ("test", 2003, 500.), ("test", 2004, None)]
    rows = spark.createDataFrame([(i, y, s, 0, x) for i, (s, y, x) in enumerate(data)],
                                 "gvkey long, fyear int, split string, misstate int, x double")
    model = cleaning.PanelCleaner(["x"]).fit(rows)
    assert _close(model.stats.lo["x"], 1.03) and _close(model.stats.hi["x"], 97.09)
    assert _close(model.stats.by_year["x"][1999], 1.515)
    assert _close(model.stats.by_year["x"][2000], 50.045)
    assert model.stats.by_year["x"].get(2001) is None
    assert _close(model.stats.overall["x"], 2.5)
    got = [r.x for r in model.transform(rows).orderBy("gvkey").collect()]
    exp = [1.03, 2, 1.515, 3, 97.09, 50.045, 2.5, 1.03, 97.09, 2.5]
    assert all(_close(a, b) for a, b in zip(got, exp)), got
    bounds = cleaning.collect_bounds(cleaning.fit_bounds(rows, {"S": ["x"]}))
    out = {(r.split, r.feature): r.n for r in cleaning.outlier_counts(rows, {"S": ["x"]}, bounds).collect()}
    assert out[("train", "x")] == 2 and out[("test", "x")] == 2
    fills = {(r.split, r.feature): r.n for r in cleaning.imputed_counts(rows, {"S": ["x"]}).collect()}
    assert fills[("train", "x")] == 3 and fills[("test", "x")] == 1 and fills[("train", "*")] == 3


def test_cleaning_fails_when_a_gap_survives(spark):
    rows = spark.createDataFrame([(1, 2000, "train", 0, None), (2, 2003, "test", 0, None)],
                                 "gvkey long, fyear int, split string, misstate int, x double")
    model = cleaning.PanelCleaner(["x"]).fit(rows)
    with pytest.raises(Exception, match="still missing"):
        model.transform(rows).collect()


G4 = [(0.9, 1), (0.8, 0), (0.8, 1), (0.5, 0), (0.3, 1), (0.1, 0)]


def test_g4_metrics_with_ties(spark):
    df = spark.createDataFrame([("m", s, y) for s, y in G4], "model string, score double, misstate int")
    t = metrics.threshold_table(df)
    assert _close(metrics.roc_auc(t).collect()[0].roc_auc, 13 / 18)
    assert _close(metrics.average_precision(t).collect()[0].avg_precision, 34 / 45)
    pts = sorted((r.point, r.tpr, r.fpr) for r in metrics.roc_curve_points(t).collect())
    assert pts[0] == (0, 0.0, 0.0) and _close(pts[-1][1], 1.0) and _close(pts[-1][2], 1.0)
    pr = sorted((r.point, r.threshold, r.precision, r.recall) for r in metrics.pr_curve_points(t).collect())
    assert pr[-1][1:] == (None, 1.0, 0.0)
    assert _close(pr[-2][3], 1.0) and _close(pr[-2][1], 0.3)


def test_g5_statistics(spark):
    pairs = [(1., 1.), (2., 3.), (2., 2.), (4., 5.), (100., 4.), (None, 9.)]
    df = spark.createDataFrame([(i, 2000, x, y) for i, (x, y) in enumerate(pairs)],
                               "gvkey long, fyear int, a double, b double")
    r = screening.ratio_correlations(df, pairs=(("a", "b"),)).collect()[0]
    assert r.n == 5 and _close(r.pearson, 0.376042) and _close(r.spearman, 0.872082)
    assert _close(ks_exact_pvalue(4, 3, 0.75), 8 / 35, 1e-12)
    vals = spark.createDataFrame([("v", 0, x) for x in (1., 2., 3., 100.)], "feature string, label int, value double")
    box = screening._box(vals, ["feature"], "value").collect()[0]
    assert (_close(box.q1, 1.75) and _close(box.median, 2.5) and _close(box.q3, 27.25)
            and box.outliers == 1 and _close(box.whisker_hi, 27.25))


def test_ks_statistic_and_pvalue(spark):
    rows = [(0, x) for x in (1., 2., 3., 5.)] + [(1, x) for x in (4., 6., 7.)]
    df = spark.createDataFrame([(i, 2000, y, x) for i, (y, x) in enumerate(rows)],
                               "gvkey long, fyear int, misstate int, f double")
    r = screening.class_ks_tests(df, features=("f",)).collect()[0]
    assert (r.n0, r.n1) == (4, 3) and _close(r.ks_d, 0.75) and _close(r.ks_p, 8 / 35, 1e-9)
    assert ks_pvalue(0, 3, 0.5) is None


G6 = pd.DataFrame([
    dict(tree=0, node=0, feature="x0", threshold=0.5, left_child=1, right_child=2, missing_left=True, leaf_value=None, cover=100.),
    dict(tree=0, node=1, feature="x1", threshold=0.5, left_child=3, right_child=4, missing_left=True, leaf_value=None, cover=60.),
    dict(tree=0, node=2, feature="x0", threshold=1.5, left_child=5, right_child=6, missing_left=False, leaf_value=None, cover=40.),
    dict(tree=0, node=3, feature=None, threshold=None, left_child=None, right_child=None, missing_left=None, leaf_value=-2., cover=40.),
    dict(tree=0, node=4, feature=None, threshold=None, left_child=None, right_child=None, missing_left=None, leaf_value=1., cover=20.),
    dict(tree=0, node=5, feature=None, threshold=None, left_child=None, right_child=None, missing_left=None, leaf_value=0., cover=30.),
    dict(tree=0, node=6, feature=None, threshold=None, left_child=None, right_child=None, missing_left=None, leaf_value=4., cover=10.),
])


def _brute_shapley(nodes: pd.DataFrame, x: np.ndarray, m: int) -> np.ndarray:
    by = {int(r.node): r for r in nodes.itertuples()}

    def value(S, nid=0):
        r = by[nid]
        if pd.isna(r.left_child):
            return r.leaf_value
        f = int(r.feature[1:])
        left, right = by[int(r.left_child)], by[int(r.right_child)]
        if f in S:
            v = x[f]
            go_left = r.missing_left if np.isnan(v) else v <= r.threshold
            return value(S, int(r.left_child) if go_left else int(r.right_child))
        return (left.cover * value(S, int(r.left_child)) + right.cover * value(S, int(r.right_child))) / r.cover

    import itertools
    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for k in range(m):
            for S in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                phi[i] += w * (value(set(S) | {i}) - value(set(S)))
    return phi


def test_g6_tree_shap_matches_brute_force():
    model = trees.compile_model(G6, ["x0", "x1", "x2"])
    assert _close(model.base_value, -0.2)
    X = np.array([[0, 0, 0], [0, 1, 0], [2, 1, 0], [np.nan, 0.3, 1], [1.0, np.nan, 0]], dtype=float)
    att = trees.attributions(model, X)
    expected = [[-1.0, -0.8, 0], [-0.4, 1.6, 0], [3.6, 0.6, 0]]
    assert np.allclose(att[:3], expected)
    for row, a in zip(X, att):
        assert np.allclose(a, _brute_shapley(G6, row, 3))
    assert np.allclose(model.base_value + att.sum(axis=1), trees.margins(model, X))


def test_tree_shap_random_trees_match_brute_force():
    rng = np.random.default_rng(7)
    for _ in range(5):
        rows, nid = [], [0]

        def grow(node, depth):
            if depth == 0 or rng.random() < 0.2:
                rows.append(dict(tree=0, node=node, feature=None, threshold=None, left_child=None,
                                 right_child=None, missing_left=None, leaf_value=float(rng.normal()), cover=None))
                return
            left, right = nid[0] + 1, nid[0] + 2
            nid[0] += 2
            rows.append(dict(tree=0, node=node, feature=f"x{rng.integers(0, 4)}", threshold=float(rng.normal()),
                             left_child=left, right_child=right, missing_left=bool(rng.random() < 0.5),
                             leaf_value=None, cover=None))
            grow(left, depth - 1)
            grow(right, depth - 1)

        grow(0, 4)
        nodes = pd.DataFrame(rows)
        by = {r["node"]: r for r in rows}

        def cover(n):
            r = by[n]
            if r["left_child"] is None:
                r["cover"] = float(rng.integers(1, 20))
            else:
                r["cover"] = cover(r["left_child"]) + cover(r["right_child"])
            return r["cover"]

        cover(0)
        nodes = pd.DataFrame(rows)
        model = trees.compile_model(nodes, ["x0", "x1", "x2", "x3"])
        X = rng.normal(size=(6, 4))
        X[0, 1] = np.nan
        att = trees.attributions(model, X)
        for row, a in zip(X, att):
            assert np.allclose(a, _brute_shapley(nodes, row, 4))
        assert np.allclose(model.base_value + att.sum(axis=1), trees.margins(model, X))


def _incomplete_model_rows():
    # Made-up model of two trees; each has one node short of what routing needs.
    return [
        # Tree 0: the root's right child lacks its feature, so rows stop there and collect 0.
        dict(tree=0, node=0, feature="x0", threshold=1.0, left_child=1, right_child=2, missing_left=True,
             leaf_value=None, cover=10.0),
        dict(tree=0, node=1, feature=None, threshold=None, left_child=None, right_child=None,
             missing_left=None, leaf_value=0.5, cover=4.0),
        dict(tree=0, node=2, feature=None, threshold=2.0, left_child=3, right_child=4, missing_left=False,
             leaf_value=None, cover=6.0),
        dict(tree=0, node=3, feature=None, threshold=None, left_child=None, right_child=None,
             missing_left=None, leaf_value=7.0, cover=3.0),
        dict(tree=0, node=4, feature=None, threshold=None, left_child=None, right_child=None,
             missing_left=None, leaf_value=9.0, cover=3.0),
        # Tree 1: no recorded NULL side (NULL goes right), and a right leaf without a value.
        dict(tree=1, node=0, feature="x1", threshold=0.0, left_child=1, right_child=2, missing_left=None,
             leaf_value=None, cover=10.0),
        dict(tree=1, node=1, feature=None, threshold=None, left_child=None, right_child=None,
             missing_left=None, leaf_value=-1.0, cover=5.0),
        dict(tree=1, node=2, feature=None, threshold=None, left_child=None, right_child=None,
             missing_left=None, leaf_value=None, cover=5.0),
    ]


def test_incomplete_nodes_stop_the_row_there():
    rows = _incomplete_model_rows()
    model = trees.compile_model(pd.DataFrame(rows), ["x0", "x1"])
    X = np.array([[0.0, -1.0], [5.0, 1.0], [np.nan, np.nan], [1.0, 0.0]])
    assert np.allclose(trees.margins(model, X), [0.5 - 1.0, 0.0, 0.5, 0.5 - 1.0])
    # Expected margin over the covers: tree 0 gives 0.4 * 0.5, tree 1 gives 0.5 * -1.
    assert _close(model.base_value, 0.2 - 0.5)
    att = trees.attributions(model, X)
    assert np.allclose(model.base_value + att.sum(axis=1), trees.margins(model, X))


def test_split_on_a_feature_outside_the_set_is_an_error():
    rows = [dict(tree=0, node=0, feature="x9", threshold=1.0, left_child=1, right_child=2, missing_left=True,
                 leaf_value=None, cover=2.0),
            dict(tree=0, node=1, feature=None, threshold=None, left_child=None, right_child=None,
                 missing_left=None, leaf_value=1.0, cover=1.0),
            dict(tree=0, node=2, feature=None, threshold=None, left_child=None, right_child=None,
                 missing_left=None, leaf_value=2.0, cover=1.0)]
    with pytest.raises(ValueError, match="not a feature of its set"):
        trees.compile_model(pd.DataFrame(rows), ["x0"])


def test_base_values_count_only_reachable_stops(spark):
    rows = [dict(r, model="m") for r in _incomplete_model_rows()]
    schema = ("tree int, node int, feature string, threshold double, left_child int, right_child int, "
              "missing_left boolean, leaf_value double, cover double, model string")
    nodes = spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in rows], schema)
    got = trees.base_values(nodes).collect()
    assert len(got) == 1 and got[0].trees == 2
    assert _close(got[0].base_value, trees.compile_model(pd.DataFrame(rows), ["x0", "x1"]).base_value, 1e-12)
    assert _close(got[0].base_value, 0.2 - 0.5, 1e-12)


def test_validation_counts_repeats_and_restatements(spark):
    import datetime as dt
    from ledgerlens.operators import validation
    schema = firm_years_schema()
    t1, t2 = dt.datetime(2001, 3, 1), dt.datetime(2002, 3, 1)

    def row(gvkey, fyear, loaded_at, at):
        d = {"gvkey": gvkey, "fyear": fyear, "misstate": 0, "loaded_at": loaded_at, "at": at}
        return tuple(d.get(f.name) for f in schema.fields)

    # Made-up delivery: one row sent three times, a restated firm-year, a row without a year.
    rows = [row(1, 2000, t1, 10.0)] * 3 + [row(1, 2001, t1, 5.0), row(1, 2001, t2, 6.0),
                                           row(2, 2000, t1, float("nan")), row(3, None, t1, 1.0)]
    delivery = spark.createDataFrame(rows, schema)
    got = {r.check: r.violations for r in
           validation.validation_report(delivery, delivery.limit(0), [f.name for f in schema.fields]).collect()}
    assert got["exact_repeats"] == 2 and got["restated_keys"] == 1
    assert got["null_keys"] == 1 and got["nan_cells"] == 1 and got["missing_columns"] == 0
