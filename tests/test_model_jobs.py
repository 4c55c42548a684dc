"""Jobs that follow fitted models, with few rounds and trees."""

import pytest

from ledgerlens.plans import jobs


def test_compared_models_share_cleaning_and_boosting_jobs(spark, sf001, monkeypatch):
    cleaned, boosted = [], []
    clean, boost = jobs.cleaning.PanelCleaner.fit, jobs.models.boost_further
    monkeypatch.setattr(jobs.cleaning.PanelCleaner, "fit", lambda self, rows: cleaned.append(self) or clean(self, rows))
    monkeypatch.setattr(jobs.models, "boost_further", lambda starts, *args: boosted.append(len(starts)) or boost(starts, *args))
    found = jobs.train_and_compare(spark, sf001, rounds=3, bags=3).collect()
    assert [(r.model, r.feature_set) for r in found] == [(k, s) for k in ("boosted", "balanced_bagging") for s in "AB"]
    assert all(0 <= x <= 1 for r in found for x in (r.roc_auc, r.avg_precision))
    assert len(cleaned) == 1 and boosted == [2]
