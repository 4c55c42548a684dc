"""Fitted models: scores are probabilities, repeatable, and survive save and load."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from ledgerlens.plans import jobs
from ledgerlens.plans import queries as q
from ledgerlens.sources.tables import fresh_path


@pytest.fixture(scope="module")
def cleaned(spark, sf001):
    rows, model = q.cleaned_rows(spark, sf001, "B")
    return rows, model.stats.features


def test_fitted_models_reload_and_explain(spark, sf001):
    out = fresh_path(spark, "fitted")
    feats = q.feature_sets(spark, sf001)["B"]
    rows = jobs.split_table(spark, sf001, out, feats)
    test = rows.filter(F.col("split") == "test")
    for kind in ("boosted", "balanced_bagging"):
        scored, path = jobs.fit_one(spark, kind, "B", rows, feats, out, rounds=10, bags=10)
        again = jobs.score_fitted(spark, path, kind, test, ["gvkey", "fyear"])
        assert {(r.gvkey, r.fyear): r.score for r in again.collect()} == {(r.gvkey, r.fyear): r.score for r in scored.collect()}
        if kind == "boosted":
            attributed, base = jobs.explain_fitted(spark, path, test, ["gvkey", "fyear"])
            sums = {(r.gvkey, r.fyear): base + r.s for r in attributed.groupBy("gvkey", "fyear").agg(F.sum("shap").alias("s")).collect()}
            assert sums == pytest.approx({(r.gvkey, r.fyear): math.log(r.score / (1 - r.score)) for r in scored.collect()}, abs=1e-8)
