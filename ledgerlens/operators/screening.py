"""Statistical screening of forensic features.

Recomputed ratios are checked against the vendor's versions by Pearson and
Spearman correlation; each forensic feature is compared between misstated
and clean firm-years by means, medians, a two-sample Kolmogorov-Smirnov test,
box-plot figures and smoothed densities. Ranks, running sums and quantiles
come from the distributed helpers in ``ledgerlens.functions.ranking``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import clip, is_finite, log_positive
from ledgerlens.functions.ks import ks_pvalue
from ledgerlens.functions.ranking import exact_quantiles, running_sums, value_counts
from ledgerlens.operators.profiling import long_values
from ledgerlens.schema import FORENSIC_DIRECTIONS, FORENSIC_FEATURES, PanelSpec

SPEC = PanelSpec()
RATIO_PAIRS = (("soft_assets_ratio", "soft_assets"), ("depreciation_index", "dpi"))
LOG_BOX_COLUMNS = ("at", "sale", "ni", "ceq", "lt", "ppegt")


def _pairs_long(panel: DataFrame, pairs, spec: PanelSpec) -> DataFrame:
    """(x, y, gvkey, fyear, xv, yv) for rows where both sides are present and finite."""
    e, p = spec.entity, spec.period
    structs = [F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                        F.col(x).cast("double").alias("xv"), F.col(y).cast("double").alias("yv"))
               for x, y in pairs]
    long = panel.select(e, p, F.explode(F.array(*structs)).alias("r")).select(e, p, "r.*")
    ok = F.col("xv").isNotNull() & F.col("yv").isNotNull() & is_finite("xv") & is_finite("yv")
    return long.filter(ok)


def _corr(a: str, b: str):
    return F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))


def ratio_correlations(panel: DataFrame, pairs=RATIO_PAIRS, spec: PanelSpec = SPEC) -> DataFrame:
    """(x, y, n, pearson, spearman) over complete finite pairs; ties share their mean rank."""
    e, p = spec.entity, spec.period
    long = _pairs_long(panel, pairs, spec)
    sides = long.select("x", "y", e, p, F.explode(F.array(
        F.struct(F.lit("x").alias("side"), F.col("xv").alias("v")),
        F.struct(F.lit("y").alias("side"), F.col("yv").alias("v")))).alias("s")).select(
        "x", "y", e, p, "s.side", "s.v")
    counts = value_counts(sides, ["x", "y", "side"], "v")
    ranks = (running_sums(counts, ["x", "y", "side"], "v", ["c"])
             .withColumn("rank", F.col("cum_c") - (F.col("c") - 1) / 2.0)
             .select("x", "y", "side", "v", "rank"))
    ranked = (sides.join(ranks, ["x", "y", "side", "v"])
              .groupBy("x", "y", e, p)
              .agg(F.max(F.when(F.col("side") == "x", F.col("rank"))).alias("rx"),
                   F.max(F.when(F.col("side") == "y", F.col("rank"))).alias("ry")))
    spear = ranked.groupBy("x", "y").agg(_corr("rx", "ry").alias("spearman"))
    pear = long.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"), _corr("xv", "yv").alias("pearson"))
    spark = panel.sparkSession
    order = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pairs)],
                                  "pos__ int, x string, y string")
    out = (order.join(pear, ["x", "y"], "left").join(spear, ["x", "y"], "left")
           .withColumn("n", F.coalesce("n", F.lit(0)).cast("long")))
    valid = F.col("n") >= 2
    return (out.select("pos__", "x", "y", "n", F.when(valid, F.col("pearson")).alias("pearson"),
                       F.when(valid, F.col("spearman")).alias("spearman"))
            .orderBy("pos__").drop("pos__"))


def ratio_agreement(correlations: DataFrame, threshold: float = 0.90) -> DataFrame:
    return correlations.select("x", "y", "pearson", "spearman",
                               F.coalesce(F.col("spearman") > threshold, F.lit(False)).alias("agrees"))


def sample_pairs(panel: DataFrame, x: str = "soft_assets_ratio", y: str = "soft_assets",
                 n: int = 5000, seed: int = 42, spec: PanelSpec = SPEC) -> DataFrame:
    """Up to n eligible rows drawn uniformly without replacement, repeatable per seed.

    Rows are ordered by a seeded hash of their key and the first n kept, a
    top-n that each task pre-selects before the final merge. Plot bounds are
    quantiles of the sample (at most n rows).
    """
    e, p = spec.entity, spec.period
    eligible = panel.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        e, p, F.col(x).alias("x_value"), F.col(y).alias("y_value"))
    drawn = eligible.orderBy(F.xxhash64(F.lit(seed), e, p), e, p).limit(n)
    whole = Window.partitionBy()
    return drawn.select(
        e, p, "x_value", "y_value",
        F.least(F.percentile("x_value", 0.01).over(whole),
                F.percentile("y_value", 0.01).over(whole)).alias("lo"),
        F.greatest(F.percentile("x_value", 0.99).over(whole),
                   F.percentile("y_value", 0.99).over(whole)).alias("hi"))


def _box(long: DataFrame, group_cols, value: str) -> DataFrame:
    """Quartiles, whiskers (matplotlib rule) and outlier count per group."""
    g = list(group_cols)
    qs = exact_quantiles(long, g, value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fences = qs.withColumn("iqr", F.col("q3") - F.col("q1")) \
        .withColumn("lof", F.col("q1") - 1.5 * F.col("iqr")) \
        .withColumn("hif", F.col("q3") + 1.5 * F.col("iqr"))
    joined = long.filter(F.col(value).isNotNull()).join(F.broadcast(fences), g)
    whisk = joined.groupBy(*g).agg(
        F.min(F.when(F.col(value) >= F.col("lof"), F.col(value))).alias("wl__"),
        F.max(F.when(F.col(value) <= F.col("hif"), F.col(value))).alias("wh__"))
    stats = (fences.join(whisk, g, "left")
             .withColumn("whisker_lo", F.least(F.col("wl__"), F.col("q1")))
             .withColumn("whisker_hi", F.greatest(F.col("wh__"), F.col("q3"))))
    outl = (long.filter(F.col(value).isNotNull()).join(
        F.broadcast(stats.select(*g, "whisker_lo", "whisker_hi")), g)
        .groupBy(*g).agg(F.count_if((F.col(value) < F.col("whisker_lo")) |
                                    (F.col(value) > F.col("whisker_hi"))).alias("outliers")))
    return stats.join(outl, g, "left").select(*g, "n", "q1", "median", "q3", "whisker_lo",
                                              "whisker_hi", "outliers")


def log_box_stats(panel: DataFrame, columns=LOG_BOX_COLUMNS) -> DataFrame:
    """Box-plot figures of ln(1 + x) over strictly positive values, plus the raw median."""
    spark = panel.sparkSession
    long = long_values(panel, columns).filter(F.col("value") > 0) \
        .withColumn("v", log_positive("value"))
    box = _box(long, ["feature"], "v")
    raw = exact_quantiles(long, ["feature"], "value", {"raw_median": 0.5}).drop("n")
    order = spark.createDataFrame([(i, c) for i, c in enumerate(columns)], "pos__ int, feature string")
    return (order.join(box, "feature", "left").join(raw, "feature", "left")
            .withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
            .withColumn("outliers", F.col("outliers").cast("long"))
            .orderBy("pos__")
            .select("feature", "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "outliers",
                    "raw_median"))


def clipped_by_class(panel: DataFrame, features=FORENSIC_FEATURES, spec: PanelSpec = SPEC):
    """(feature, label, value) clipped to each feature's 1st/99th percentiles over both classes."""
    y = spec.label
    long = long_values(panel, features, keep=[F.col(y).alias("label")]).filter(F.col("value").isNotNull())
    bounds = exact_quantiles(long, ["feature"], "value", {"lo": 0.01, "hi": 0.99}).drop("n")
    clipped = (long.join(F.broadcast(bounds), "feature")
               .withColumn("value", clip("value", "lo", "hi")))
    return clipped, bounds


def class_box_stats(panel: DataFrame, features=FORENSIC_FEATURES, spec: PanelSpec = SPEC) -> DataFrame:
    spark = panel.sparkSession
    clipped, bounds = clipped_by_class(panel, features, spec)
    box = _box(clipped.select("feature", "label", "value"), ["feature", "label"], "value")
    grid = spark.createDataFrame([(i, f, k) for i, f in enumerate(features) for k in (0, 1)],
                                 "pos__ int, feature string, label int")
    return (grid.join(bounds, "feature", "left").join(box, ["feature", "label"], "left")
            .withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
            .withColumn("outliers", F.col("outliers").cast("long"))
            .orderBy("pos__", "label")
            .select("feature", "label", "lo", "hi", "n", "q1", "median", "q3", "whisker_lo",
                    "whisker_hi", "outliers"))


def class_density(panel: DataFrame, features=FORENSIC_FEATURES, points: int = 1000,
                  spec: PanelSpec = SPEC) -> DataFrame:
    """Gaussian kernel density per feature and class on a grid of ``points`` x values, exact at any size.

    Each task adds the kernels of its own clipped values at every grid point, and
    the tasks' sums are added up per point, so no class is gathered in one place.
    """
    clipped, _ = clipped_by_class(panel, features, spec)
    stats = clipped.groupBy("feature", "label").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("vmin"), F.max("value").alias("vmax"))
    stats = stats.filter((F.col("n") >= 2) & (F.col("s") > 0)).withColumn("h", F.col("s") * F.pow("n", F.lit(-0.2)))
    counts = (clipped.groupBy("feature", "label", "value").agg(F.count(F.lit(1)).cast("double").alias("c"))
              .join(F.broadcast(stats), ["feature", "label"]))

    def grid(lo: float, hi: float) -> np.ndarray:
        return np.linspace(lo - (hi - lo) / 2.0, hi + (hi - lo) / 2.0, points)

    def kernels(batches):
        sums: dict[tuple, np.ndarray] = {}
        for pdf in batches:
            for key, own in pdf.groupby(["feature", "label", "vmin", "vmax", "h", "n"]):
                x, total = grid(key[2], key[3]), sums.setdefault(key, np.zeros(points))
                for start in range(0, len(own), 2000):
                    part = own.iloc[start:start + 2000]
                    z = (x[:, None] - part["value"].to_numpy()) / key[4]
                    total += np.exp(-0.5 * z * z) @ part["c"].to_numpy()
        for (feature, label, lo, hi, h, n), total in sums.items():
            yield pd.DataFrame({"feature": feature, "label": int(label), "point": np.arange(points, dtype=np.int32),
                                "x": grid(lo, hi), "part": total / (n * h * math.sqrt(2 * math.pi))})

    return (counts.mapInPandas(kernels, "feature string, label int, point int, x double, part double")
            .groupBy("feature", "label", "point").agg(F.first("x").alias("x"), F.sum("part").alias("density")))


def ks_statistics(panel: DataFrame, features=FORENSIC_FEATURES, spec: PanelSpec = SPEC) -> DataFrame:
    """(feature, n0, n1, ks_d): exact largest gap between the class distribution functions."""
    y = spec.label
    long = long_values(panel, features, keep=[F.col(y).alias("label")]).filter(F.col("value").isNotNull())
    counts = value_counts(long, ["feature"], "value",
                          {"c0": (F.col("label") == 0).cast("long"), "c1": (F.col("label") == 1).cast("long")})
    ran = running_sums(counts, ["feature"], "value", ["c0", "c1"])
    totals = counts.groupBy("feature").agg(F.sum("c0").alias("n0"), F.sum("c1").alias("n1"))
    gap = (ran.join(F.broadcast(totals), "feature")
           .withColumn("g", F.abs(F.try_divide(F.col("cum_c0").cast("double"), F.col("n0").cast("double"))
                                  - F.try_divide(F.col("cum_c1").cast("double"), F.col("n1").cast("double"))))
           .groupBy("feature").agg(F.max("g").alias("ks_d")))
    return totals.join(gap, "feature", "left")


def _add_pvalues(stats: DataFrame) -> DataFrame:
    """Adds ks_p; the lattice computation runs on executors, one small row per test."""
    def fn(batches):
        for pdf in batches:
            pdf = pdf.copy()
            pdf["ks_p"] = [ks_pvalue(a, b, d) if (a and b and d is not None and not pd.isna(d)) else None
                           for a, b, d in zip(pdf["n0"], pdf["n1"], pdf["ks_d"])]
            pdf["ks_p"] = pdf["ks_p"].astype("float64")
            yield pdf
    schema = stats.schema.add("ks_p", "double")
    return stats.repartition("feature").mapInPandas(fn, schema)


def class_ks_tests(panel: DataFrame, features=FORENSIC_FEATURES, spec: PanelSpec = SPEC) -> DataFrame:
    spark = panel.sparkSession
    stats = ks_statistics(panel, features, spec)
    order = spark.createDataFrame([(i, f) for i, f in enumerate(features)], "pos__ int, feature string")
    full = (order.join(stats, "feature", "left")
            .withColumn("n0", F.coalesce("n0", F.lit(0)).cast("long"))
            .withColumn("n1", F.coalesce("n1", F.lit(0)).cast("long"))
            .withColumn("ks_d", F.when((F.col("n0") > 0) & (F.col("n1") > 0), F.col("ks_d"))))
    return (_add_pvalues(full).orderBy("pos__")
            .select("feature", "n0", "n1", "ks_d", "ks_p"))


def class_contrast(panel: DataFrame, directions: dict[str, str] | None = None,
                   features=FORENSIC_FEATURES, spec: PanelSpec = SPEC) -> DataFrame:
    """Class means, medians, median gap, KS test and verdict per forensic feature."""
    spark = panel.sparkSession
    y = spec.label
    dirs = dict(FORENSIC_DIRECTIONS)
    dirs.update(directions or {})
    long = long_values(panel, features, keep=[F.col(y).alias("label")]).filter(F.col("value").isNotNull())
    means = long.groupBy("feature").agg(
        F.nanvl(F.avg(F.when(F.col("label") == 0, F.col("value"))), F.lit(None).cast("double")).alias("mean_neg"),
        F.nanvl(F.avg(F.when(F.col("label") == 1, F.col("value"))), F.lit(None).cast("double")).alias("mean_pos"))
    med = exact_quantiles(long, ["feature", "label"], "value", {"m": 0.5})
    meds = med.groupBy("feature").agg(
        F.max(F.when(F.col("label") == 0, F.col("m"))).alias("median_neg"),
        F.max(F.when(F.col("label") == 1, F.col("m"))).alias("median_pos"))
    ks = class_ks_tests(panel, features, spec).select("feature", "ks_d", "ks_p")
    order = spark.createDataFrame([(i, f, dirs.get(f, "up")) for i, f in enumerate(features)],
                                  "pos__ int, feature string, direction string")
    gap = F.col("median_pos") - F.col("median_neg")
    verdict = (F.when(F.col("direction") == "ambiguous", "ambiguous")
               .when(gap > 0, "confirmed").otherwise("inverted"))
    out = (order.join(means, "feature", "left").join(meds, "feature", "left").join(ks, "feature", "left")
           .withColumn("verdict", verdict).withColumn("median_gap", gap))
    def r4(c: str):
        return F.bround(F.col(c), 4).alias(c)

    return out.orderBy("pos__").select(
        "feature", "direction", r4("mean_neg"), r4("mean_pos"), r4("median_neg"), r4("median_pos"),
        r4("median_gap"), r4("ks_d"), F.bround("ks_p", 6).alias("ks_p"), "verdict")


def contrast_summary(contrast: DataFrame, alpha: float = 0.01) -> DataFrame:
    return contrast.agg(
        F.count_if(F.col("verdict") == "confirmed").cast("int").alias("confirmed"),
        F.count_if(F.col("verdict") == "inverted").cast("int").alias("inverted"),
        F.count_if(F.col("verdict") == "ambiguous").cast("int").alias("ambiguous"),
        F.count_if(F.col("ks_p") < alpha).cast("int").alias("significant"),
        F.array_join(F.sort_array(F.collect_list(F.when(F.col("verdict") == "inverted", F.col("feature")))),
                     ", ").alias("inverted_features"))


# Reference SQL over the enriched panel (DuckDB).

def _pair_sql(x: str, y: str, pos: int) -> str:
    return f"""SELECT {pos} AS pos, '{x}' AS x, '{y}' AS y, gvkey, fyear, {x} AS xv, {y} AS yv FROM enriched
  WHERE {x} IS NOT NULL AND {y} IS NOT NULL AND isfinite({x}) AND isfinite({y})"""


def ratio_correlations_sql() -> str:
    from ledgerlens.operators.oracle_sql import ENRICHED_PANEL_CTE
    pairs = " UNION ALL ".join(_pair_sql(x, y, i) for i, (x, y) in enumerate(RATIO_PAIRS))
    return f"""WITH {ENRICHED_PANEL_CTE},
p AS ({pairs}),
r AS (SELECT *, rank() OVER (PARTITION BY pos ORDER BY xv) + (count(*) OVER (PARTITION BY pos, xv) - 1) / 2.0 AS rx,
             rank() OVER (PARTITION BY pos ORDER BY yv) + (count(*) OVER (PARTITION BY pos, yv) - 1) / 2.0 AS ry
      FROM p),
names(pos, x, y) AS (VALUES (0, 'soft_assets_ratio', 'soft_assets'), (1, 'depreciation_index', 'dpi')),
agg AS (SELECT pos, count(*) AS n,
               covar_samp(xv, yv) / NULLIF(stddev_samp(xv) * stddev_samp(yv), 0) AS pearson,
               covar_samp(rx, ry) / NULLIF(stddev_samp(rx) * stddev_samp(ry), 0) AS spearman
        FROM r GROUP BY pos)
SELECT names.x, names.y, coalesce(n, 0)::BIGINT AS n,
       CASE WHEN n >= 2 THEN pearson END AS pearson, CASE WHEN n >= 2 THEN spearman END AS spearman
FROM names LEFT JOIN agg USING (pos) ORDER BY pos"""


def _forensic_long_sql() -> str:
    cols = ", ".join(FORENSIC_FEATURES)
    return f"""long AS (SELECT * FROM (SELECT misstate AS label, {cols} FROM enriched)
  UNPIVOT (value FOR feature IN ({cols})))"""


def ks_statistic_sql() -> str:
    """Reference SQL for n0, n1 and ks_d of class_ks_tests (the p-value is not SQL)."""
    from ledgerlens.operators.oracle_sql import ENRICHED_PANEL_CTE
    return f"""WITH {ENRICHED_PANEL_CTE},
{_forensic_long_sql()},
vc AS (SELECT feature, value, count(*) FILTER (WHERE label = 0) AS c0,
              count(*) FILTER (WHERE label = 1) AS c1 FROM long GROUP BY feature, value),
cum AS (SELECT feature, value,
               sum(c0) OVER (PARTITION BY feature ORDER BY value) AS k0,
               sum(c1) OVER (PARTITION BY feature ORDER BY value) AS k1,
               sum(c0) OVER (PARTITION BY feature) AS n0, sum(c1) OVER (PARTITION BY feature) AS n1
        FROM vc)
SELECT feature, max(n0)::BIGINT AS n0, max(n1)::BIGINT AS n1,
       CASE WHEN max(n0) > 0 AND max(n1) > 0 THEN max(abs(k0 / n0 - k1 / n1)) END AS ks_d
FROM cum GROUP BY feature"""


def _box_sql(src: str, group: str) -> str:
    on = " AND ".join(f"s.{c} = f.{c}" for c in group.split(", "))
    fg = ", ".join(f"f.{c}" for c in group.split(", "))
    return f"""q AS (SELECT {group}, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
              quantile_cont(v, 0.75) AS q3 FROM {src} GROUP BY {group}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lof, q3 + 1.5 * (q3 - q1) AS hif FROM q),
w0 AS (SELECT {fg}, min(s.v) FILTER (WHERE s.v >= f.lof) AS wl, max(s.v) FILTER (WHERE s.v <= f.hif) AS wh
       FROM f JOIN {src} s ON {on} GROUP BY {fg}),
w AS (SELECT f.*, least(w0.wl, f.q1) AS whisker_lo, greatest(w0.wh, f.q3) AS whisker_hi
      FROM f JOIN w0 USING ({group})),
o AS (SELECT {fg}, count(*) FILTER (WHERE s.v < f.whisker_lo OR s.v > f.whisker_hi) AS outliers
      FROM w f JOIN {src} s ON {on} GROUP BY {fg}),
box AS (SELECT w.*, o.outliers FROM w JOIN o USING ({group}))"""


def log_box_stats_sql() -> str:
    from ledgerlens.operators.oracle_sql import CURRENT_PANEL_CTE, q
    cols = ", ".join(q(c) for c in LOG_BOX_COLUMNS)
    names = ", ".join(f"({i}, '{c}')" for i, c in enumerate(LOG_BOX_COLUMNS))
    return f"""WITH {CURRENT_PANEL_CTE},
raw AS (SELECT * FROM (SELECT {cols} FROM current_panel) UNPIVOT (x FOR feature IN ({cols}))),
pos AS (SELECT feature, x, ln(1 + x) AS v FROM raw WHERE x > 0),
{_box_sql("pos", "feature")},
rm AS (SELECT feature, median(x) AS raw_median FROM pos GROUP BY feature),
names(p, feature) AS (VALUES {names})
SELECT names.feature, coalesce(n, 0)::BIGINT AS n, q1, median, q3, whisker_lo, whisker_hi,
       outliers::BIGINT AS outliers, raw_median
FROM names LEFT JOIN box USING (feature) LEFT JOIN rm USING (feature) ORDER BY p"""


def class_box_stats_sql() -> str:
    from ledgerlens.operators.oracle_sql import ENRICHED_PANEL_CTE
    names = ", ".join(f"({i}, '{c}', {k})" for i, c in enumerate(FORENSIC_FEATURES) for k in (0, 1))
    return f"""WITH {ENRICHED_PANEL_CTE},
{_forensic_long_sql()},
b AS (SELECT feature, quantile_cont(value, 0.01) AS lo, quantile_cont(value, 0.99) AS hi FROM long GROUP BY feature),
cl AS (SELECT l.feature, l.label,
              CASE WHEN l.value < b.lo THEN b.lo WHEN l.value > b.hi THEN b.hi ELSE l.value END AS v
       FROM long l JOIN b USING (feature)),
{_box_sql("cl", "feature, label")},
names(p, feature, label) AS (VALUES {names})
SELECT names.feature, names.label, b.lo, b.hi, coalesce(n, 0)::BIGINT AS n, q1, median, q3,
       whisker_lo, whisker_hi, outliers::BIGINT AS outliers
FROM names LEFT JOIN b USING (feature) LEFT JOIN box USING (feature, label) ORDER BY p, names.label"""
