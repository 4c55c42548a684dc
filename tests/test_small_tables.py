"""Evaluation, naming, counting and density rules on small made-up tables with known results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, metrics, screening
from ledgerlens.plans import queries as q


@pytest.fixture(scope="module")
def scored(spark):
    rows = [("a", 1, 2000, 1, 0.9), ("a", 2, 2000, 0, 0.9), ("a", 3, 2000, 0, 0.4), ("a", 4, 2000, 1, 0.2),
            ("none", 1, 2000, 0, 0.1), ("none", 2, 2000, 0, 0.3)]
    return spark.createDataFrame(rows, "model string, gvkey long, fyear int, misstate int, score double")


def test_evaluation_without_positives_is_null_not_an_error(scored):
    found = metrics.evaluate(scored, metrics.threshold_table(scored))
    a, none = found.summary.orderBy("model").collect()
    assert (a.rows, a.positives, a.baseline, a.roc_auc, a.leak_warning) == (4, 2, 0.5, 0.375, False)
    assert a.avg_precision == pytest.approx(0.5 * 0.5 + 0.5 * 0.5)
    assert (none.positives, none.roc_auc, none.avg_precision, none.leak_warning) == (0, None, None, None)
    assert none.all_negative and not none.all_positive


def test_shortlist_ranks_and_gain(scored):
    rows = metrics.audit_shortlist(scored, k=3).orderBy("model", "rank").collect()
    assert [(r.model, r.gvkey, r.hits) for r in rows] == [("a", 1, 1), ("a", 2, 1), ("a", 3, 1), ("none", 2, 0), ("none", 1, 0)]
    assert rows[0].ndcg == pytest.approx(1 / (1 + 1 / math.log2(3))) and rows[3].ndcg is None


def test_a_split_without_rows_counts_zero(spark):
    rows = spark.createDataFrame([("train", 5.0), ("train", None)], "split string, x double")
    found = {(r.split, r.feature): r.n for r in cleaning.imputed_counts(rows, {"S": ["x"]}).collect()}
    assert found == {("train", "x"): 1, ("train", "*"): 1, ("test", "x"): 0, ("test", "*"): 0}


def test_density_is_the_mean_of_all_kernels(spark):
    values = np.random.default_rng(1).normal(size=3000).round(2)
    panel = spark.createDataFrame([(int(i % 3 == 0), float(v)) for i, v in enumerate(values)], "misstate int, ratio double").repartition(5)
    found = screening.class_density(panel, ["ratio"], points=11).toPandas()
    clipped = np.clip(values, *np.quantile(values, [0.01, 0.99]))
    for label in (0, 1):
        own = clipped[(np.arange(3000) % 3 == 0) == label]
        h, span = own.std(ddof=1) * len(own) ** -0.2, np.ptp(own)
        x = np.linspace(own.min() - span / 2, own.max() + span / 2, 11)
        want = np.exp(-0.5 * ((x[:, None] - own) / h) ** 2).mean(axis=1) / (h * math.sqrt(2 * math.pi))
        got = found[found.label == label].sort_values("point")
        assert np.allclose(got.x, x) and np.allclose(got.density, want)


def test_fitted_statistics_follow_changed_files(spark, tmp_path):
    calls = []
    folder = str(tmp_path / "t")
    for n in (1, 1, 2):
        if n > len(calls):
            spark.range(n).withColumn("v", F.lit(n)).write.mode("append").parquet(folder)
        q._memo(spark, ("probe", folder), lambda: calls.append(n) or n)
    assert calls == [1, 2]
