"""Named queries over a data folder holding the panel tables.

Each function takes a SparkSession and the folder with ``firm_years``,
``feature_catalog``, ``tree_nodes`` and ``watchlist`` Parquet tables, and
returns the result DataFrame of one question the library answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import panel as panel_ops
from ledgerlens.operators import profiling, ratios, split, validation, versions
from ledgerlens.schema import (COMPUTED_RATIOS, PANEL_COLUMNS, RAW_ITEMS, PanelSpec)
from ledgerlens.sources.tables import (catalog_features, file_columns, folder_state, fresh_path, materialize,
                                       read_feature_catalog, read_firm_years, table_path)

SPEC = PanelSpec()



def delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_firm_years(spark, table_path(data_dir, "firm_years"))


def current(spark: SparkSession, data_dir: str, columns=None, until: int | None = None) -> DataFrame:
    rows = delivery(spark, data_dir)
    if until is not None:
        rows = rows.filter(F.col("fyear").isNull() | (F.col("fyear") <= until))
    return panel_ops.current_panel(rows, SPEC, columns)


def enriched(spark: SparkSession, data_dir: str, columns=None, until: int | None = None) -> DataFrame:
    """Enriched panel; ``columns`` limits the carried panel columns (ratios always come), ``until`` the fiscal years."""
    cols = None if columns is None else list(dict.fromkeys(
        ["misstate", *ratios.RATIO_INPUTS, *[c for c in columns if c not in COMPUTED_RATIOS]]))
    out = ratios.enrich(current(spark, data_dir, cols, until))
    if columns is not None:
        out = out.select(*SPEC.keys, *[c for c in columns if c not in SPEC.keys])
    return out


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feature_catalog(spark, table_path(data_dir, "feature_catalog"))


def panel_columns(spark: SparkSession, data_dir: str) -> list[str]:
    """Columns of the stored delivery other than the delivery time."""
    return [c for c in file_columns(spark, table_path(data_dir, "firm_years")) if c != SPEC.version]


# Panel, merge and ratios


def merge_restatements(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merges the delivery into the current firm-year table in the folder ``table``, by default a new one."""
    return panel_ops.merge_into_table(delivery(spark, data_dir), table or fresh_path(spark, "current_firm_years"))


def forensic_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched(spark, data_dir, [*SPEC.keys, *COMPUTED_RATIOS])


def point_in_time_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forensic ratios of every delivered version, from what had been delivered by then."""
    return versions.point_in_time_ratios(delivery(spark, data_dir))


def restatement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item that a restated delivery changed, with old and new value."""
    return versions.restatement_changes(delivery(spark, data_dir))


def cfo_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current(spark, data_dir, ["act", "che", "lct", "dlc", "txp", "ni"])
    return ratios.add_cfo_proxy(cur).select("gvkey", "fyear", "cfo_proxy")


def panel_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    cols = ["gvkey", "fyear", "misstate", "at", "sale", "ni", *COMPUTED_RATIOS]
    return enriched(spark, data_dir, cols).orderBy("gvkey", "fyear").limit(n)


def validate_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = delivery(spark, data_dir)
    enr = enriched(spark, data_dir, [*SPEC.keys, *COMPUTED_RATIOS])
    stored = file_columns(spark, table_path(data_dir, "firm_years"))
    return validation.validation_report(raw, enr, stored)


def feature_matrix(spark: SparkSession, data_dir: str, feature_set: str = "B") -> DataFrame:
    feats = catalog_features(catalog(spark, data_dir), feature_set)
    return enriched(spark, data_dir, ["gvkey", "fyear", "misstate", *feats])


# Split


def _assigned(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.assign_split(current(spark, data_dir, ["misstate"]).select("gvkey", "fyear", "misstate"))


def assign_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _assigned(spark, data_dir).select("gvkey", "fyear", "misstate", "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.split_summary(_assigned(spark, data_dir))


def positive_firms(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.positive_firms(_assigned(spark, data_dir))


def serial_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.serial_overlap(_assigned(spark, data_dir))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = split.temporal_split(_assigned(spark, data_dir).drop("split"))
    return rows.select("gvkey", "fyear", "split", "raw_misstate", "misstate", "was_reset")


def reset_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.reset_impact(_assigned(spark, data_dir))


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = split.temporal_split(_assigned(spark, data_dir).drop("split"))
    return split.split_audit(rows)


# Profiling


def panel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = panel_columns(spark, data_dir)
    return profiling.panel_overview(current(spark, data_dir, ["misstate", "p_aaer"]), len(cols))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.schema_profile(current(spark, data_dir), panel_columns(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.class_balance(current(spark, data_dir, ["misstate"]))


def prevalence_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.prevalence_by_year(current(spark, data_dir, ["misstate"]))


def year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.year_coverage(current(spark, data_dir, ["misstate"]))


def top_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_years(prevalence_by_year(spark, data_dir))


def peak_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.peak_years(prevalence_by_year(spark, data_dir))


def offender_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.offender_years(current(spark, data_dir, ["misstate"]))


def offender_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.offender_histogram(offender_years(spark, data_dir))


def offender_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.offender_summary(offender_years(spark, data_dir))


def missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missingness(current(spark, data_dir), panel_columns(spark, data_dir))


def missingness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missingness_summary(missingness(spark, data_dir))


def missingness_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current(spark, data_dir)
    miss = profiling.missingness(cur, panel_columns(spark, data_dir))
    return profiling.missingness_by_class(cur, miss)


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    enr = enriched(spark, data_dir, [*SPEC.keys, *RAW_ITEMS, *COMPUTED_RATIOS])
    return profiling.describe_features(enr)


def magnitude_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.magnitude_extremes(current(spark, data_dir, list(RAW_ITEMS)))


def lag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.lag_coverage(current(spark, data_dir, ["misstate"]))


# Cleaning

from ledgerlens.operators import cleaning


def feature_sets(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    """Slot-ordered features of sets A and B from the (fixed, small) catalog."""
    def load():
        rows = (catalog(spark, data_dir).select("feature_set", "feature", "position")
                .filter(F.col("feature_set").isin("A", "B")).collect())
        return {s: [f for _, f in sorted({(r["position"], r["feature"]) for r in rows
                                          if r["feature_set"] == s})] for s in ("A", "B")}
    return dict(_memo(spark, ("sets", data_dir), load))


def split_rows(spark: SparkSession, data_dir: str, features) -> DataFrame:
    """temporal_split rows carrying the given model features (as the feature matrix has them)."""
    # Lags look at earlier years only, so years after the test period are left out before versions are merged.
    enr = enriched(spark, data_dir, ["gvkey", "fyear", "misstate", *features], until=split.CUTS.test_end)
    return split.temporal_split(enr)


def _cleaning_inputs(spark, data_dir):
    sets = feature_sets(spark, data_dir)
    feats = cleaning._all_features(sets)
    return sets, split_rows(spark, data_dir, feats)


def fit_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    sets, rows = _cleaning_inputs(spark, data_dir)
    return cleaning.fit_bounds(rows, sets)


def approx_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    sets, rows = _cleaning_inputs(spark, data_dir)
    return cleaning.approx_bounds(rows, sets)


def _bounds(rows, sets):
    return cleaning.collect_bounds(cleaning.fit_bounds(rows, sets))


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    sets, rows = _cleaning_inputs(spark, data_dir)
    return cleaning.outlier_counts(rows, sets, _bounds(rows, sets))


def fit_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    sets, rows = _cleaning_inputs(spark, data_dir)
    return cleaning.fit_medians(rows, sets, _bounds(rows, sets))


def imputed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    sets, rows = _cleaning_inputs(spark, data_dir)
    return cleaning.imputed_counts(rows, sets)


_FITTED: dict = {}


def clear_fitted() -> None:
    """Forgets cleaning statistics and compiled models reused within a session."""
    _FITTED.clear()


def _memo(spark: SparkSession, key, make):
    """One result per session and state of the data folder's files; key[1] is the folder."""
    k = (spark.sparkContext.applicationId, folder_state(spark, key[1]), *key)
    if k not in _FITTED:
        _FITTED[k] = make()
    return _FITTED[k]


def cleaning_model(spark: SparkSession, data_dir: str, feature_set: str = "B", by_period: bool = True, rows: DataFrame | None = None):
    """Cleaning statistics fitted on the train rows of one feature set (fitted once per session).

    A feature's bounds and medians depend only on its own train values, and
    both sets share the train rows, so one fit over every catalog feature
    serves each set. ``rows`` is the written split with every catalog feature, if there is one.
    """
    def fit():
        feats = cleaning._all_features(feature_sets(spark, data_dir))
        table = materialize(split_rows(spark, data_dir, feats), "split") if rows is None else rows
        return cleaning.PanelCleaner(feats, by_period=by_period).fit(table)
    shared = _memo(spark, ("clean", data_dir, by_period), fit)
    return shared.restricted(feature_sets(spark, data_dir)[feature_set])


def cleaned_rows(spark: SparkSession, data_dir: str, feature_set: str = "B", by_period: bool = True,
                 extra=()):
    """(cleaned train and test rows, fitted cleaning model) for one feature set."""
    feats = feature_sets(spark, data_dir)[feature_set]
    # Written once, so that fitting and cleaning don't merge and lag the delivery each.
    every = cleaning._all_features(feature_sets(spark, data_dir))
    rows = materialize(split_rows(spark, data_dir, [*every, *extra]), "split")
    model = cleaning_model(spark, data_dir, feature_set, by_period, rows)
    out = model.transform(rows).select("gvkey", "fyear", "split", "misstate", *extra, *feats)
    return out, model


def cleaned_matrix(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Cleaned train and test rows; the fitted statistics are stored in the folder ``path``, by default a new one."""
    rows, model = cleaned_rows(spark, data_dir, "B", True)
    model.save(f"{path or fresh_path(spark, 'cleaned_matrix')}/cleaning.json", spark)
    return rows


def cleaned_matrix_global(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_rows(spark, data_dir, "B", False)[0]


# Screening

from ledgerlens.operators import screening
from ledgerlens.schema import FORENSIC_FEATURES


def _screen_panel(spark, data_dir):
    cols = ["gvkey", "fyear", "misstate", *COMPUTED_RATIOS, *FORENSIC_FEATURES]
    return enriched(spark, data_dir, list(dict.fromkeys(cols)))


def _directions(spark, data_dir) -> dict[str, str]:
    rows = (catalog(spark, data_dir).filter(F.col("feature_group") == "forensic")
            .select("feature", "direction").distinct().collect())
    return {r["feature"]: r["direction"] for r in rows if r["direction"]}


def ratio_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.ratio_correlations(_screen_panel(spark, data_dir))


def ratio_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.ratio_agreement(ratio_correlations(spark, data_dir))


def sample_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.sample_pairs(_screen_panel(spark, data_dir))


def log_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.log_box_stats(current(spark, data_dir, list(screening.LOG_BOX_COLUMNS)))


def class_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.class_box_stats(_screen_panel(spark, data_dir))


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.class_density(_screen_panel(spark, data_dir))


def class_ks_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.class_ks_tests(_screen_panel(spark, data_dir))


def class_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.class_contrast(_screen_panel(spark, data_dir), _directions(spark, data_dir))


def contrast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.contrast_summary(class_contrast(spark, data_dir))


# Saved tree models: scoring, metrics and explanations

from ledgerlens.operators import metrics, trees
from ledgerlens.sources.tables import catalog_groups, read_table

# Each saved boosted model and the feature set it was trained on.
SAVED_MODELS = {"boosted_a": "A", "boosted_b": "B"}
# Test ROC-AUC recorded when the set-B boosted model was trained.
RECORDED_AUC = {"boosted_b": 0.7087}


def compiled_models(spark: SparkSession, data_dir: str, names=tuple(SAVED_MODELS)):
    def load():
        sets = feature_sets(spark, data_dir)
        nodes = read_table(spark, data_dir, "tree_nodes")
        return trees.load_models(nodes, {m: sets[SAVED_MODELS[m]] for m in names})
    return _memo(spark, ("trees", data_dir, tuple(names)), load)


def cleaned_test_rows(spark: SparkSession, data_dir: str, feature_set: str) -> DataFrame:
    rows, _ = cleaned_rows(spark, data_dir, feature_set, True, extra=("p_aaer",))
    return rows.filter(F.col("split") == "test")


def _scored(spark, data_dir, names=tuple(SAVED_MODELS)) -> DataFrame:
    """Scores of the saved models on their cleaned test rows, written once and read back."""
    return materialize(_score_plan(spark, data_dir, names), "scores")


def _score_plan(spark, data_dir, names=tuple(SAVED_MODELS)) -> DataFrame:
    # Set A is part of set B and features are cleaned one by one, so one cleaned table serves every model.
    widest = max((SAVED_MODELS[n] for n in names), key=lambda s: len(feature_sets(spark, data_dir)[s]))
    test = cleaned_test_rows(spark, data_dir, widest)
    return trees.score_models(test, compiled_models(spark, data_dir, names), ["gvkey", "fyear", "misstate", "p_aaer"])


def score_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _score_plan(spark, data_dir)


def _table(spark, data_dir):
    return metrics.threshold_table(_scored(spark, data_dir))


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(_table(spark, data_dir))


def average_precision_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.average_precision(_table(spark, data_dir))


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve_points(_table(spark, data_dir))


def pr_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pr_curve_points(_table(spark, data_dir))


def score_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored(spark, data_dir)
    return metrics.score_diagnostics(scored, metrics.roc_auc(metrics.threshold_table(scored)))


def audit_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 150 test firm-years each saved model sends to an auditor first."""
    return metrics.audit_shortlist(_scored(spark, data_dir))


def _auc_ap(spark, data_dir):
    t = _table(spark, data_dir)
    return metrics.roc_auc(t), metrics.average_precision(t)


def feature_set_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    auc, ap = _auc_ap(spark, data_dir)
    return metrics.feature_set_lift(auc, ap, {"boosted": ("boosted_a", "boosted_b")})


def lift_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the forensic features' gain in AUC is more than chance, each firm's years being dependent."""
    scored = _scored(spark, data_dir)
    return metrics.lift_significance(scored, metrics.threshold_table(scored), "boosted_a", "boosted_b")


def auc_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.auc_checkpoint(roc_auc_by_model(spark, data_dir))


def best_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    auc, ap = _auc_ap(spark, data_dir)
    return metrics.best_experiment(auc, ap, list(SAVED_MODELS))


def auc_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    names = tuple(RECORDED_AUC)
    auc = metrics.roc_auc(metrics.threshold_table(_scored(spark, data_dir, names)))
    return metrics.auc_drift(auc, RECORDED_AUC)


def model_base_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return trees.base_values(read_table(spark, data_dir, "tree_nodes"))


def _attributed(spark, data_dir, name):
    model = compiled_models(spark, data_dir, (name,))[name]
    test = cleaned_test_rows(spark, data_dir, SAVED_MODELS[name])
    att = trees.attribute_rows(test, model, ["gvkey", "fyear", "misstate", "p_aaer"])
    return materialize(att, "attributions"), model


def _long(spark, data_dir, name):
    att, model = _attributed(spark, data_dir, name)
    return trees.long_attributions(att, model.features, ["gvkey", "fyear"]), model


def tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    out, test = None, cleaned_test_rows(spark, data_dir, "B")  # holds the features of set A as well
    for name, model in compiled_models(spark, data_dir).items():
        long = trees.long_attributions(trees.attribute_rows(test, model, ["gvkey", "fyear"]), model.features, ["gvkey", "fyear"])
        long = long.select(F.lit(name).alias("model"), "gvkey", "fyear", "feature", "value", "shap")
        out = long if out is None else out.unionByName(long)
    return out


def _groups(spark, data_dir, feature_set="B"):
    return catalog_groups(catalog(spark, data_dir), feature_set)


def _watchlist(spark, data_dir):
    return read_table(spark, data_dir, "watchlist")


# Models


def _train_rows(spark, data_dir, feature_set="B"):
    rows, _ = cleaned_rows(spark, data_dir, feature_set)
    return rows.filter(F.col("split") == "train")


def _parallel(fns):
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=max(1, len(fns))) as pool:
        return list(pool.map(lambda f: f(), fns))


def fit_boosted(spark: SparkSession, data_dir: str, rounds: int = 300) -> DataFrame:
    from ledgerlens.plans import jobs
    return jobs.fit_and_score(spark, data_dir, "boosted", rounds=rounds)


def fit_balanced_bagging(spark: SparkSession, data_dir: str, bags: int = 300) -> DataFrame:
    from ledgerlens.plans import jobs
    return jobs.fit_and_score(spark, data_dir, "balanced_bagging", bags=bags)


def receivables_watch(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Test-year firm-years whose receivables outran sales the most, with their labels.

    The k rows with the highest receivables_index (ties by key), a top-k
    each task pre-selects before the final merge.
    """
    rows = split.assign_split(enriched(spark, data_dir, ["gvkey", "fyear", "misstate", "p_aaer",
                                                         "rect", "sale", "receivables_index"]))
    test = rows.filter((F.col("split") == "test") & F.col("receivables_index").isNotNull())
    return (test.orderBy(F.desc("receivables_index"), "gvkey", "fyear").limit(k)
            .select("gvkey", "fyear", "misstate", "p_aaer", "rect", "sale", "receivables_index"))
