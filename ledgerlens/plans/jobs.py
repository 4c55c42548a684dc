"""End-to-end jobs: enrichment, screening, training and comparison, explanation, streaming.

Each job writes its outputs under the session's shared folder and returns the
result table of its question. Paths of outputs are fresh per run.
"""

from __future__ import annotations


from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, explain, matching, metrics, models, ratios, screening, split, trees
from ledgerlens.operators import panel as panel_ops
from ledgerlens.operators.validation import assert_no_fatal, validation_report
from ledgerlens.plans import queries as q
from ledgerlens.schema import COMPUTED_RATIOS, PANEL_COLUMNS, PanelSpec, SplitSpec
from ledgerlens.sources.tables import (file_columns, fresh_path, materialize, read_firm_years, remove_folder, table_path)
from ledgerlens.streaming import incremental

SPEC = PanelSpec()


def _checksum(columns) -> list:
    """Aggregates that give a table's row count and an order-independent hash of its rows."""
    return [F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*sorted(columns)).cast("decimal(38,0)")).alias("h")]


def build_enriched_panel(spark: SparkSession, delivery_path: str, out_path: str,
                         fmt: str = "parquet") -> DataFrame:
    """Validates the delivery, keeps current versions, adds the ratios and writes by fiscal year.

    The panel is computed once, into a table of its own, from which it is checked and then written. Fails on
    fatal defects before ``out_path`` is touched. Row count and checksum are observed while writing
    and compared with the panel as read back.
    """
    raw = read_firm_years(spark, delivery_path, fmt)
    staged = fresh_path(spark, "staged_panel")
    ratios.enrich(panel_ops.current_panel(raw)).write.parquet(staged)
    enriched = spark.read.parquet(staged)
    assert_no_fatal(validation_report(raw, enriched, file_columns(spark, delivery_path, fmt)))
    cols, written = [*PANEL_COLUMNS, *COMPUTED_RATIOS], Observation()
    # Balanced by year: a large year is split over tasks, and small ones don't get a file from every task.
    (enriched.hint("rebalance", "fyear").observe(written, *_checksum(cols))
     .write.mode("overwrite").partitionBy("fyear").parquet(out_path))
    reloaded = spark.read.parquet(out_path).select(*cols)
    if reloaded.agg(*_checksum(cols)).first().asDict() != written.get:
        raise RuntimeError(f"the panel written to {out_path} differs from the computed panel")
    remove_folder(spark, staged)
    return reloaded


def enrich_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched panel written by fiscal year under the shared folder, read back."""
    return build_enriched_panel(spark, table_path(data_dir, "firm_years"), fresh_path(spark, "enriched_panel"))


def screen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich and check the panel, test ratio agreement, and contrast classes per forensic feature."""
    out = fresh_path(spark, "screening")
    panel = build_enriched_panel(spark, table_path(data_dir, "firm_years"), f"{out}/enriched_panel")
    agreement = screening.ratio_agreement(screening.ratio_correlations(panel))
    agreement.write.mode("overwrite").parquet(f"{out}/ratio_agreement")
    contrast = screening.class_contrast(panel, q._directions(spark, data_dir))
    contrast.write.mode("overwrite").parquet(f"{out}/class_contrast")
    contrast = spark.read.parquet(f"{out}/class_contrast")
    screening.contrast_summary(contrast).write.mode("overwrite").parquet(f"{out}/contrast_summary")
    return contrast


def matched_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compares forensic features within pairs of a misstated and a clean firm-year of the same year and size; writes the pairs."""
    out = fresh_path(spark, "matched_contrast")
    groups = q._groups(spark, data_dir).filter("feature_group = 'forensic'").orderBy("position").collect()
    feats = list(dict.fromkeys(r["feature"] for r in groups))
    panel = materialize(q.enriched(spark, data_dir, [*SPEC.keys, "misstate", "at", *feats]), "matched_panel")
    matching.matched_pairs(panel).write.parquet(f"{out}/pairs")
    return matching.matched_contrast(panel, spark.read.parquet(f"{out}/pairs"), feats)


# Training and comparison


def split_table(spark: SparkSession, data_dir: str, out: str, features) -> DataFrame:
    """The split, written once and read back, so every fit sees the same rows."""
    rows = q.split_rows(spark, data_dir, [*features, "p_aaer"])
    rows.write.mode("overwrite").parquet(f"{out}/split")
    return spark.read.parquet(f"{out}/split")


def cleaned_part(cleaner: cleaning.CleaningModel, rows: DataFrame, part: str) -> DataFrame:
    """Cleaned train or test rows of a split."""
    return (cleaner.transform(rows).select("gvkey", "fyear", "split", "misstate", "p_aaer", *cleaner.stats.features)
            .filter(F.col("split") == part))


def fit_one(spark, kind: str, feature_set: str, rows: DataFrame, feats, out: str, rounds: int, bags: int, cleaner=None, model=None):
    """Fits and saves one learner with its cleaning statistics; gives its scores of the test rows and the folder it is in.

    A boosted ``model`` that was fitted before, on rows of the given ``cleaner``, is taken as it is.
    """
    cleaner = cleaner or cleaning.PanelCleaner(feats).fit(rows)
    train, test = cleaned_part(cleaner, rows, "train"), cleaned_part(cleaner, rows, "test")
    path = f"{out}/{kind}_{feature_set}"
    keep = ["gvkey", "fyear", "misstate"]
    if kind == "boosted":
        model = model or models.fit_boosted(train, feats, rounds=rounds)
        model.write().overwrite().save(f"{path}/model")
        scored = models.score_boosted(model, test, feats, keep)
    else:
        nodes = models.fit_balanced_bagging(train, feats, f"{path}/model", bags=bags)
        scored = models.score_bagging(nodes, test, feats, keep)
    cleaner.save(f"{path}/cleaning.json", spark)
    scored.write.mode("overwrite").parquet(f"{path}/scores")
    return spark.read.parquet(f"{path}/scores"), path


def score_fitted(spark: SparkSession, path: str, kind: str, rows: DataFrame, keep) -> DataFrame:
    """Scores rows with a learner saved in a model folder, cleaned by the statistics saved beside it."""
    cleaner = cleaning.CleaningModel.load(f"{path}/cleaning.json", spark)
    feats, cleaned = cleaner.stats.features, cleaner.transform(rows)
    if kind == "boosted":
        return models.score_boosted(GBTClassificationModel.load(f"{path}/model"), cleaned, feats, keep)
    return models.score_bagging(models.bagging_nodes(spark, f"{path}/model"), cleaned, feats, keep)


def attribute_fitted(spark: SparkSession, path: str, rows: DataFrame, keep) -> tuple[DataFrame, trees.CompiledModel]:
    """Margin, cleaned values and attributions of every row by a boosted model saved in a model folder, and the model."""
    cleaner = cleaning.CleaningModel.load(f"{path}/cleaning.json", spark)
    feats = cleaner.stats.features
    nodes = models.boosted_nodes(spark, f"{path}/model", feats).withColumn("model", F.lit("boosted"))
    compiled = trees.load_models(nodes, {"boosted": feats})["boosted"]
    return trees.attribute_rows(cleaner.transform(rows), compiled, keep), compiled


def explain_fitted(spark: SparkSession, path: str, rows: DataFrame, keep) -> tuple[DataFrame, float]:
    """Attributions of a boosted model saved in a model folder, a row per input row and feature, and its base value.

    Base value and attributions of a row add up to the log-odds of its score.
    """
    attributed, compiled = attribute_fitted(spark, path, rows, keep)
    return trees.long_attributions(attributed, compiled.features, keep), compiled.base_value


def fit_and_score(spark: SparkSession, data_dir: str, kind: str, rounds: int = 300, bags: int = 300,
                  sets=("A", "B")) -> DataFrame:
    """Fits one learner on each feature set and scores its test rows (fits run concurrently).

    Each saved model is reloaded and must reproduce the scores.
    """
    out = fresh_path(spark, f"fit_{kind}")
    fsets = q.feature_sets(spark, data_dir)
    rows = split_table(spark, data_dir, out, fsets["B"])
    results = q._parallel([
        (lambda s=s: fit_one(spark, kind, s, rows, fsets[s], out, rounds, bags)) for s in sets])
    parts = []
    for s, (scored, path) in zip(sets, results):
        again = score_fitted(spark, path, kind, rows.filter(F.col("split") == "test"), ["gvkey", "fyear"])
        diff = (scored.join(again.withColumnRenamed("score", "again"), ["gvkey", "fyear"], "full")
                .agg(F.max(F.abs(F.col("score") - F.col("again"))).alias("d"),
                     F.count_if(F.col("score").isNull() | F.col("again").isNull()).alias("m"))
                .collect()[0])
        if diff["m"] or (diff["d"] or 0.0) > 0.0:
            raise RuntimeError(f"the reloaded {kind} model for set {s} scores differently")
        parts.append(scored.select(F.lit(s).alias("feature_set"), "gvkey", "fyear", "misstate", "score"))
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


def train_and_compare(spark: SparkSession, data_dir: str, rounds: int = 300, bags: int = 300) -> DataFrame:
    """Splits once, cleans per set on train rows, fits four models, evaluates and saves them."""
    out = fresh_path(spark, "train_and_compare")
    fsets = q.feature_sets(spark, data_dir)
    rows = split_table(spark, data_dir, out, fsets["B"])
    # Features are cleaned one by one and set A is part of set B, so one fit serves both; so do the jobs that grow boosted trees.
    cleaner = cleaning.PanelCleaner(fsets["B"]).fit(rows)
    cleaners = {s: cleaner.restricted(fsets[s]) for s in ("A", "B")}
    grid = [(k, s) for k in ("boosted", "balanced_bagging") for s in ("A", "B")]

    def boost() -> list:
        grown = models.fit_boosted_together([(cleaned_part(cleaners[s], rows, "train"), fsets[s]) for s in cleaners], rounds)
        return [fit_one(spark, "boosted", s, rows, fsets[s], out, rounds, bags, cleaners[s], model) for s, model in zip(cleaners, grown)]

    boosted, *bagged = q._parallel([boost, *[
        (lambda s=s: fit_one(spark, "balanced_bagging", s, rows, fsets[s], out, rounds, bags, cleaners[s])) for s in cleaners]])
    fitted = [*boosted, *bagged]
    scored = None
    for (k, s), (sc, _) in zip(grid, fitted):
        part = sc.select(F.lit(k).alias("model"), F.lit(s).alias("feature_set"), "misstate", "score")
        scored = part if scored is None else scored.unionByName(part)
    table = metrics.threshold_table(scored, by=("model", "feature_set"))
    auc = metrics.roc_auc(table, by=("model", "feature_set"))
    ap = metrics.average_precision(table, by=("model", "feature_set"))
    counts = rows.agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                      F.count_if((F.col("split") == "train") & (F.col("misstate") == 1)).alias("train_pos"),
                      F.count_if(F.col("split") == "test").alias("test_rows"),
                      F.count_if((F.col("split") == "test") & (F.col("misstate") == 1)).alias("test_pos")
                      ).collect()[0]
    res = (auc.join(ap, ["model", "feature_set"])
           .select("model", "feature_set", "roc_auc", "avg_precision",
                   *[F.lit(int(counts[c])).cast("long").alias(c)
                     for c in ("train_rows", "train_pos", "test_rows", "test_pos")]))
    res.write.mode("overwrite").parquet(f"{out}/results")
    return spark.read.parquet(f"{out}/results").orderBy(
        F.array_position(F.array(*[F.lit(f"{k}/{s}") for k, s in grid]),
                         F.concat_ws("/", "model", "feature_set")))


# Explanation of the saved set-B boosted model


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics and warnings of each saved model's test scores; writes the points of both curves beside."""
    out = fresh_path(spark, "evaluation")
    scored = q._scored(spark, data_dir)
    found = metrics.evaluate(scored, materialize(metrics.threshold_table(scored), "thresholds"))
    found.roc.write.parquet(f"{out}/roc_curve")
    found.pr.write.parquet(f"{out}/pr_curve")
    return found.summary


def explain_saved_model(spark: SparkSession, data_dir: str, model_name: str = "boosted_b",
                        tolerance: float = 1e-9) -> DataFrame:
    """Rechecks the saved model's AUC, attributes every test score and writes the explanations."""
    out = fresh_path(spark, "explain")
    compiled = q.compiled_models(spark, data_dir, (model_name,))[model_name]
    test = q.cleaned_test_rows(spark, data_dir, q.SAVED_MODELS[model_name])
    att = trees.attribute_rows(test, compiled, ["gvkey", "fyear", "misstate", "p_aaer"])
    att.write.mode("overwrite").parquet(f"{out}/attributions")
    att = spark.read.parquet(f"{out}/attributions")
    worst = att.agg(F.max(F.abs(F.lit(compiled.base_value) + F.aggregate(
        "shap", F.lit(0.0), lambda a, x: a + x) - F.col("margin"))).alias("w")).collect()[0]["w"]
    if worst is not None and worst > tolerance:
        raise RuntimeError(f"attributions miss the margin by {worst}")
    scored = att.select(F.lit(model_name).alias("model"), "gvkey", "fyear", "misstate", "p_aaer",
                        "margin", (1.0 / (1.0 + F.exp(-F.col("margin")))).alias("score"))
    auc = metrics.roc_auc(metrics.threshold_table(scored))
    metrics.auc_drift(auc, {model_name: q.RECORDED_AUC.get(model_name, float("nan"))}) \
        .write.mode("overwrite").parquet(f"{out}/auc_drift")
    long = trees.long_attributions(att, compiled.features, ["gvkey", "fyear"])
    groups = q._groups(spark, data_dir, q.SAVED_MODELS[model_name])
    importance = explain.global_importance(long, groups)
    importance.write.mode("overwrite").parquet(f"{out}/global_importance")
    importance = spark.read.parquet(f"{out}/global_importance")
    explain.group_importance(importance).write.mode("overwrite").parquet(f"{out}/group_importance")
    cases = explain.pick_cases(explain.rank_positives(scored), q._watchlist(spark, data_dir))
    cases.write.mode("overwrite").parquet(f"{out}/cases")
    explain.local_explanation(spark.read.parquet(f"{out}/cases"), long, groups) \
        .write.mode("overwrite").parquet(f"{out}/local_explanation")
    return importance.orderBy("rank")


# Streaming


def incremental_enrichment(spark: SparkSession, data_dir: str, path_glob: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Streams the delivery, upserting each batch into the enriched panel."""
    root = fresh_path(spark, "incremental_enrichment")
    glob = path_glob or f"{data_dir.rstrip('/')}/firm_years*.parquet"
    handler = incremental.IncrementalEnrichment(root)
    incremental.run_stream(incremental.delivery_stream(spark, glob, files_per_batch), handler,
                           f"{root}/_progress")
    return incremental.enriched_result(spark, root)


def stream_score_deliveries(spark: SparkSession, data_dir: str, path_glob: str | None = None,
                            files_per_batch: int | None = None, model_name: str = "boosted_b",
                            cuts: SplitSpec = SplitSpec()) -> DataFrame:
    """Streams the delivery and keeps the saved model's scores of current test firm-years."""
    root = fresh_path(spark, "stream_scores")
    feature_set = q.SAVED_MODELS[model_name]
    cleaner = q.cleaning_model(spark, data_dir, feature_set)
    cleaner.save(f"{root}/cleaning.json", spark)
    cleaner = cleaning.CleaningModel.load(f"{root}/cleaning.json", spark)
    compiled = q.compiled_models(spark, data_dir, (model_name,))[model_name]
    feats = compiled.features

    def score(changed: DataFrame) -> DataFrame:
        test = changed.filter(F.col("fyear").between(cuts.test_start, cuts.test_end))
        cleaned = cleaner.transform(test.select("gvkey", "fyear", "misstate", *feats))
        return trees.score_rows(cleaned, compiled, ["gvkey", "fyear", "misstate"])

    updater = incremental.ScoreUpdater(root, score)
    handler = incremental.IncrementalEnrichment(root, on_enriched=updater)
    glob = path_glob or f"{data_dir.rstrip('/')}/firm_years*.parquet"
    incremental.run_stream(incremental.delivery_stream(spark, glob, files_per_batch), handler,
                           f"{root}/_progress")
    return updater.result(spark).select("gvkey", "fyear", "misstate", "margin", "score")
