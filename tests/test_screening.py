"""Profiles, samples and class contrasts on small invented panels."""

import pytest
from pyspark.errors import PySparkException

from ledgerlens.operators import cleaning, profiling, screening
from ledgerlens.plans import queries as q
from ledgerlens.schema import FEATURE_SETS
from ledgerlens.sources.tables import catalog_groups


@pytest.fixture(scope="module")
def panel(spark):
    cells = [(k, 2000, int(k < 3), float(k), None if k % 2 else 10.0 * k, float("inf") if k == 5 else -1.0 * k, "x" if k == 1 else None) for k in range(1, 9)]
    return spark.createDataFrame(cells, "gvkey long, fyear int, misstate int, up double, half double, down double, extra string")


def test_contrast_of_classes(spark, panel):
    found = screening.class_contrast(panel, {"half": "ambiguous"}, ("up", "half", "down"))
    rows = {r.feature: r for r in found.collect()}
    assert list(rows) == ["up", "half", "down"]
    assert tuple(rows["up"])[1:8] == ("up", 5.5, 1.5, 5.5, 1.5, -4.0, 1.0) and rows["up"].verdict == "inverted"
    assert tuple(rows["half"])[1:7] == ("ambiguous", 60.0, 20.0, 60.0, 20.0, -40.0) and rows["half"].verdict == "ambiguous"
    assert rows["down"].mean_neg == float("inf") and rows["down"].median_gap == 3.5 and rows["down"].verdict == "confirmed"
    assert tuple(screening.contrast_summary(found).first()) == (1, 1, 1, 0, "up")
    empty = screening.class_contrast(panel.limit(0), {}, ("up",)).first()
    assert empty.median_gap is None and empty.verdict == "inverted"


def test_agreement_needs_a_high_rank_correlation(spark):
    found = spark.createDataFrame([("a", "b", 9, 0.5, 0.95), ("c", "d", 9, 1.0, 0.9), ("e", "f", 1, None, None)],
                                  "x string, y string, n long, pearson double, spearman double")
    assert [r.agrees for r in screening.ratio_agreement(found).collect()] == [True, False, False]


def test_sample_is_repeatable_and_eligible(panel):
    draw = lambda n: sorted(tuple(r) for r in screening.sample_pairs(panel, "up", "half", n).collect())
    assert draw(3) == draw(3) and len(draw(3)) == len({r[:2] for r in draw(3)}) == 3
    assert [r[2:4] for r in draw(99)] == [(2.0, 20.0), (4.0, 40.0), (6.0, 60.0), (8.0, 80.0)]
    assert all(r[4:] == pytest.approx((2.06, 79.4)) for r in draw(99))


def test_profile_of_columns_and_missing_cells(panel):
    columns = ["gvkey", "misstate", "half", "extra"]
    assert [tuple(r) for r in profiling.schema_profile(panel, columns).collect()] == [
        ("gvkey", "bigint", "auxiliary", 8), ("misstate", "int", "auxiliary", 8), ("half", "double", "other", 4), ("extra", "string", "other", 1)]
    missing = profiling.missingness(panel, columns)
    found = {r["column"]: tuple(r)[1:] for r in profiling.missingness_by_class(panel, missing, top=2).collect()}
    assert found == {"extra": (1, 50.0, 100.0), "half": (2, 50.0, 50.0)}
    one = profiling.missingness_by_class(panel.filter("misstate = 0"), missing, top=1).first()
    assert one.pct_pos is None and one.pct_neg == 100.0


def test_features_and_groups_follow_the_catalog(spark, sf0001):
    matrix = q.feature_matrix(spark, sf0001)
    assert matrix.columns == ["gvkey", "fyear", "misstate", *FEATURE_SETS["B"]] and matrix.count() == q.assign_split(spark, sf0001).count()
    groups = {r.feature: r.feature_group for r in catalog_groups(q.catalog(spark, sf0001), "B").collect()}
    assert groups == {f: "raw" if f in FEATURE_SETS["A"] else "forensic" for f in FEATURE_SETS["B"]}


def test_gaps_are_filled_and_no_feature_escapes_the_check(spark):
    cells = [(k, 2000 + k % 2, "train", float(k), None if k % 2 else float(k)) for k in range(10)] + [(10, 2001, "test", None, None)]
    rows = spark.createDataFrame(cells, "gvkey long, fyear int, split string, a double, b double")
    by_year = cleaning.PanelCleaner(["a", "b"], 0.0, 1.0).fit(rows).transform(rows).filter("split = 'test'").first()
    overall = cleaning.PanelCleaner(["a", "b"], 0.0, 1.0, by_period=False).fit(rows).transform(rows).filter("split = 'test'").first()
    assert (by_year.a, by_year.b, overall.a, overall.b) == (5.0, 4.0, 4.5, 4.0)
    stats = cleaning.CleaningStats(["a", "b"], dict(a=0.0, b=0.0), dict(a=9.0, b=9.0), dict(a=1.0, b=None))
    unfilled = cleaning.CleaningModel(stats).transform(rows)
    assert unfilled.select("a").count() == 11 and len(unfilled.select("a").collect()) == 11
    with pytest.raises(PySparkException, match="b is still missing"):
        unfilled.select("b").collect()
