"""Ranking metrics of scored rows: ROC-AUC, average precision and their curves.

Every metric starts from one threshold table: per group and distinct score,
the positives pos and negatives neg at that score, plus running sums from the
highest score down computed by the distributed helper (no single-task
window): tp and fp count rows with a score at least s, and tot_p and tot_n
are the group totals.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import predict_label
from ledgerlens.functions.ranking import running_sums, value_counts
from ledgerlens.schema import PanelSpec


def threshold_table(scored: DataFrame, by=("model",), label: str = "misstate",
                    score: str = "score") -> DataFrame:
    """(by..., score, pos, neg, tp, fp, tot_p, tot_n, idx); idx numbers distinct scores from 1, highest first."""
    g = list(by)
    counts = value_counts(scored, g, score, {"pos": (F.col(label) == 1).cast("long"),
                                             "neg": (F.col(label) != 1).cast("long")})
    counts = counts.withColumn("one", F.lit(1)).withColumn("desc__", -F.col(score))
    ran = running_sums(counts, g, "desc__", ["pos", "neg", "one"])
    totals = counts.groupBy(*g).agg(F.sum("pos").alias("tot_p"), F.sum("neg").alias("tot_n"))
    return (ran.join(F.broadcast(totals), g)
            .select(*g, F.col(score).alias("score"), "pos", "neg", F.col("cum_pos").alias("tp"),
                    F.col("cum_neg").alias("fp"), "tot_p", "tot_n", F.col("cum_one").alias("idx")))


def roc_auc(table: DataFrame, by=("model",)) -> DataFrame:
    """(by..., p, n, roc_auc): share of (positive, negative) pairs ranked right, ties half."""
    g = list(by)
    below = F.col("tot_n") - F.col("fp")                 # negatives strictly below s
    agg = table.groupBy(*g).agg(
        F.first("tot_p").alias("p"), F.first("tot_n").alias("n"),
        F.sum(F.col("pos") * (below + F.col("neg") / 2.0)).alias("s__"))
    auc = F.when((F.col("p") > 0) & (F.col("n") > 0),
                 F.col("s__") / (F.col("p").cast("double") * F.col("n").cast("double")))
    return agg.select(*g, F.col("p").cast("long"), F.col("n").cast("long"), auc.alias("roc_auc"))


def average_precision(table: DataFrame, by=("model",)) -> DataFrame:
    g = list(by)
    agg = table.groupBy(*g).agg(
        F.first("tot_p").alias("tp__"),
        F.sum(F.try_divide("pos", "tot_p") * (F.col("tp") / (F.col("tp") + F.col("fp")))).alias("ap"))
    return agg.select(*g, F.when(F.col("tp__") > 0, F.col("ap")).alias("avg_precision"))


def roc_curve_points(table: DataFrame, by=("model",)) -> DataFrame:
    """Origin plus one point per distinct score, without collinear interior points.

    The first difference at candidate k (k >= 1) is (pos_k, neg_k), so candidate k
    is collinear with its neighbours when the next lower score has the same
    counts; the neighbour is found by an equi-join on the score index.
    """
    g = list(by)
    t = table.filter((F.col("tot_p") > 0) & (F.col("tot_n") > 0))
    nxt = t.select(*g, (F.col("idx") - 1).alias("idx"), F.col("pos").alias("p_next"),
                   F.col("neg").alias("n_next"))
    last = t.groupBy(*g).agg(F.max("idx").alias("k_last"))
    pts = (t.join(nxt, g + ["idx"], "left").join(F.broadcast(last), g)
           .filter((F.col("idx") == F.col("k_last")) |
                   ~((F.col("p_next") == F.col("pos")) & (F.col("n_next") == F.col("neg"))))
           .select(*g, "idx", F.col("score").alias("threshold"),
                   (F.col("fp") / F.col("tot_n")).alias("fpr"), (F.col("tp") / F.col("tot_p")).alias("tpr")))
    origin = (t.filter(F.col("idx") == 1)
              .select(*g, F.lit(0).cast("long").alias("idx"), F.lit(float("inf")).alias("threshold"),
                      F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")))
    both = origin.unionByName(pts)
    # Points are few per curve once collinear ones are gone; number them per group.
    ranked = _renumber(both, g, "idx")
    return ranked.select(*g, "point", "threshold", "fpr", "tpr")


def _renumber(df: DataFrame, g, order: str) -> DataFrame:
    from ledgerlens.functions.ranking import ordinal_rank
    out = ordinal_rank(df, g, order, name="point")
    return out.withColumn("point", (F.col("point") - 1).cast("int"))


def pr_curve_points(table: DataFrame, by=("model",)) -> DataFrame:
    """Points from the highest score down to where recall first reaches 1, then (recall 0, precision 1)."""
    g = list(by)
    t = table.filter(F.col("tot_p") > 0)
    first_full = t.filter(F.col("tp") == F.col("tot_p")).groupBy(*g).agg(F.min("idx").alias("k_full"))
    pts = (t.join(F.broadcast(first_full), g).filter(F.col("idx") <= F.col("k_full"))
           .select(*g, F.col("idx").cast("int").alias("point0"), F.col("score").alias("threshold"),
                   (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                   (F.col("tp") / F.col("tot_p")).alias("recall"),
                   (F.col("tot_p") / (F.col("tot_p") + F.col("tot_n"))).alias("baseline")))
    end = (t.join(F.broadcast(first_full), g).filter(F.col("idx") == 1)
           .select(*g, (F.col("k_full") + 1).cast("int").alias("point0"),
                   F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"),
                   F.lit(0.0).alias("recall"),
                   (F.col("tot_p") / (F.col("tot_p") + F.col("tot_n"))).alias("baseline")))
    return (pts.unionByName(end).withColumn("point", (F.col("point0") - 1).cast("int"))
            .select(*g, "point", "threshold", "precision", "recall", "baseline"))


def score_diagnostics(scored: DataFrame, auc: DataFrame, by=("model",), threshold: float = 0.5,
                      leak_auc: float = 0.95, score: str = "score") -> DataFrame:
    g = list(by)
    counts = scored.groupBy(*g).agg(F.count(F.lit(1)).alias("rows"),
                                    F.sum(predict_label(score, threshold)).cast("long").alias("predicted_pos"))
    return (counts.join(auc.select(*g, "roc_auc"), g, "left")
            .select(*g, "rows", "predicted_pos", "roc_auc",
                    F.coalesce(F.col("roc_auc") > leak_auc, F.lit(False)).alias("leak_warning"),
                    (F.col("predicted_pos") == 0).alias("all_negative"),
                    (F.col("predicted_pos") == F.col("rows")).alias("all_positive")))


class Evaluation(NamedTuple):
    """Metrics per model, and the points of both curves."""

    summary: DataFrame
    roc: DataFrame
    pr: DataFrame


def evaluate(scored: DataFrame, table: DataFrame, label: str = "misstate", threshold: float = 0.5,
             leak_auc: float = 0.95, score: str = "score") -> Evaluation:
    """Everything about each model's test scores, from one threshold table."""
    counts = scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("positives"),
        F.coalesce(F.sum(predict_label(score, threshold)), F.lit(0)).alias("predicted"))
    summary = (counts.join(roc_auc(table).select("model", "roc_auc"), "model", "left")
               .join(average_precision(table), "model", "left")
               .select("model", "rows", "positives", (F.col("positives") / F.col("rows")).alias("baseline"),
                       "roc_auc", "avg_precision", (F.col("roc_auc") > leak_auc).alias("leak_warning"),
                       (F.col("predicted") == 0).alias("all_negative"),
                       (F.col("predicted") == F.col("rows")).alias("all_positive")))
    return Evaluation(summary, roc_curve_points(table), pr_curve_points(table))


def audit_shortlist(scored: DataFrame, k: int = 150, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """The k highest-scored rows of each model, with their misstated count and NDCG (null without positives)."""
    e, p, y = spec.entity, spec.period, spec.label
    order = Window.partitionBy("model").orderBy(F.desc("score"), e, p)
    top = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    gain = 1 / F.log2(F.col("rank") + 1)
    found = top.groupBy("model").agg(F.count_if(F.col(y) == 1).alias("hits"),
                                     F.coalesce(F.sum(F.when(F.col(y) == 1, gain)), F.lit(0.0)).alias("dcg"))
    positives = scored.groupBy("model").agg(F.count_if(F.col(y) == 1).alias("p"))
    best = F.aggregate(F.sequence(F.lit(1), F.least(F.lit(k), F.col("p")).cast("int")), F.lit(0.0),
                       lambda total, rank: total + 1 / F.log2(rank + 1))
    ndcg = found.join(positives, "model").select("model", "hits", F.when(F.col("p") > 0, F.col("dcg") / best).alias("ndcg"))
    return top.join(F.broadcast(ndcg), "model").select("model", "rank", e, p, y, "score", "hits", "ndcg")


def feature_set_lift(auc: DataFrame, ap: DataFrame, pairs: dict[str, tuple[str, str]],
                     min_gain: float = 0.01) -> DataFrame:
    """Per model family (A model, B model): B minus A in AUC and average precision."""
    spark = auc.sparkSession
    fam = spark.createDataFrame([(k, a, b) for k, (a, b) in pairs.items()], "model string, ma string, mb string")
    m = auc.join(ap, "model")
    a = m.select(F.col("model").alias("ma"), F.col("roc_auc").alias("auc_a"), F.col("avg_precision").alias("ap_a"))
    b = m.select(F.col("model").alias("mb"), F.col("roc_auc").alias("auc_b"), F.col("avg_precision").alias("ap_b"))
    out = (fam.join(a, "ma", "left").join(b, "mb", "left")
           .select("model", (F.col("auc_b") - F.col("auc_a")).alias("d_auc"),
                   (F.col("ap_b") - F.col("ap_a")).alias("d_ap")))
    out = out.withColumn("passes", F.coalesce(F.col("d_auc") > min_gain, F.lit(False)))
    # One row per model family: a tiny table.
    return out.withColumn("any_passes", F.bool_or("passes").over(Window.partitionBy())) \
        .select("model", "d_auc", "d_ap", "passes", "any_passes")


def auc_checkpoint(auc: DataFrame, band=(0.70, 0.74)) -> DataFrame:
    a = F.col("roc_auc")
    status = F.when(a.between(band[0], band[1]), "pass").otherwise("fail")
    hint = (F.when(a.isNull() | a.between(band[0], band[1]), F.lit(None))
            .when(a < 0.65, "split_bug").when(a > 0.78, "leakage").when(a > band[1], "tuning"))
    return auc.select("model", "roc_auc", status.alias("status"), hint.cast("string").alias("hint"))


def best_experiment(auc: DataFrame, ap: DataFrame, order: list[str]) -> DataFrame:
    """Highest AUC; on a tie the model listed first wins; NULL AUCs lose unless all are NULL."""
    pos = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("model"))
    return (auc.join(ap, "model").orderBy(F.col("roc_auc").desc_nulls_last(), pos)
            .limit(1).select("model", "roc_auc", "avg_precision"))


def auc_drift(auc: DataFrame, expected: dict[str, float], tolerance: float = 0.002) -> DataFrame:
    spark = auc.sparkSession
    exp = spark.createDataFrame([(k, float(v)) for k, v in expected.items()], "model string, expected double")
    return (exp.join(auc, "model", "left")
            .select("model", F.col("roc_auc").alias("auc"), "expected",
                    F.abs(F.col("roc_auc") - F.col("expected")).alias("gap"))
            .withColumn("drifted", F.col("gap") > tolerance))


def _two_sided(z: Column) -> Column:
    """Two-sided p-value of a standard normal z; Spark has no error function, so Python works it out for the one row."""
    @F.udf("double")
    def p_value(x):
        return None if x is None else math.erfc(abs(x) / math.sqrt(2))

    return p_value(z)


def lift_significance(scored: DataFrame, table: DataFrame, base: str, other: str, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """One row: is the AUC gain of model ``other`` over ``base`` more than chance, when a firm's rows are dependent?

    The standard error is a jackknife over firms. No AUC is computed anew: the pairs of a positive and a negative
    row that leave with a firm are those of its positives with all negatives and of its negatives with all positives, read off
    the threshold table, less the pairs within the firm, which would count twice.
    ``scored`` has model, firm, label and score, both models scoring the same rows; ``table`` is its threshold table.
    """
    e, y = spec.entity, spec.label
    positive = F.col(y) == 1
    ranks = table.filter(F.col("model").isin(base, other)).select(
        "model", "score", (F.col("tot_n") - F.col("fp") + F.col("neg") / 2).alias("beaten"), (F.col("tp") - F.col("pos") / 2).alias("beating"))
    rows = scored.filter(F.col("model").isin(base, other)).select("model", "score", e, y).join(ranks, ["model", "score"], "left")
    score_of = lambda kind: F.collect_list(F.when(kind, F.col("score")))  # a firm has one row for each test year
    wins = lambda x, z: F.when(x > z, 1.0).when(x == z, 0.5).otherwise(0.0)
    inner = F.aggregate("pos__", F.lit(0.0), lambda total, x: total + F.aggregate("neg__", F.lit(0.0), lambda t, z: t + wins(x, z)))
    firms = (rows.groupBy(e, "model").agg(
        F.count_if(positive).alias("p"), F.count_if(~positive).alias("n"), score_of(positive).alias("pos__"), score_of(~positive).alias("neg__"),
        F.sum(F.when(positive, F.col("beaten")).otherwise(F.col("beating"))).alias("touched")).withColumn("left__", F.col("touched") - inner))
    totals = rows.groupBy("model").agg(F.count_if(positive).alias("P"), F.count_if(~positive).alias("N"),
                                       F.coalesce(F.sum(F.when(positive, F.col("beaten"))), F.lit(0.0)).alias("S"))
    pairs = lambda p, n: F.nullif(p.cast("double") * n.cast("double"), F.lit(0.0))
    sign = F.when(F.col("model") == other, 1.0).otherwise(-1.0)
    firms = firms.join(F.broadcast(totals.withColumnsRenamed({c: f"all_{c}" for c in "PNS"})), "model")
    without = (F.col("all_S") - F.col("left__")) / pairs(F.col("all_P") - F.col("p"), F.col("all_N") - F.col("n"))
    whole = F.col("all_S") / pairs(F.col("all_P"), F.col("all_N"))
    gains = firms.groupBy(e).agg(F.sum(sign * without).alias("g"), F.sum(sign * whole).alias("whole"))
    found = gains.agg(F.count("*").alias("firms"), F.first("whole").alias("d_auc"), F.count("g").alias("known"), F.var_pop("g").alias("var"))
    error = F.when(F.col("firms") == F.col("known"), F.sqrt((F.col("firms") - 1) * F.col("var")))
    found = found.select("firms", "d_auc", error.alias("std_error"))
    return found.withColumn("z", F.try_divide("d_auc", "std_error")).withColumn("p_value", _two_sided(F.col("z")))
