"""Winsorizing and imputation fitted on train rows only.

Order matters: bounds are the 1st and 99th percentiles of the train values;
values are clipped to them; medians are taken of the clipped train values,
per train year and overall; gaps are then filled from the row's year median,
else from the overall median. Test rows never reach a fitted statistic.

The fitted statistics are small (a few numbers per feature and train year).
They are gathered once and applied as literal expressions, so cleaning a
table of any size is a narrow projection with no join or shuffle.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import exact_quantiles, neighbours
from ledgerlens.operators.profiling import long_values
from ledgerlens.schema import PanelSpec

SPEC = PanelSpec()


def _train(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("split") == "train")


def _with_sets(df: DataFrame, sets: dict[str, list[str]]) -> DataFrame:
    """Repeats per-feature rows once for each feature set that holds the feature."""
    pairs = [(s, f) for s, feats in sets.items() for f in feats]
    lookup = F.array(*[F.struct(F.lit(s).alias("feature_set"), F.lit(f).alias("feature"),
                                F.lit(i).alias("pos__")) for i, (s, f) in enumerate(pairs)])
    return (df.withColumn("m__", F.explode(lookup))
            .filter(F.col("m__.feature") == F.col("feature"))
            .withColumn("feature_set", F.col("m__.feature_set"))
            .withColumn("pos__", F.col("m__.pos__")).drop("m__"))


def _all_features(sets: dict[str, list[str]]) -> list[str]:
    return list(dict.fromkeys(f for feats in sets.values() for f in feats))


def _feature_table(spark, features: list[str]) -> DataFrame:
    return spark.createDataFrame([(f,) for f in features], "feature string")


def fit_bounds(rows: DataFrame, sets: dict[str, list[str]], lo_q: float = 0.01,
               hi_q: float = 0.99) -> DataFrame:
    """(feature_set, feature, n, lo, hi): exact train quantiles, infinities counted as values."""
    feats = _all_features(sets)
    long = long_values(_train(rows), feats)
    q = exact_quantiles(long, ["feature"], "value", {"lo": lo_q, "hi": hi_q})
    full = (_feature_table(rows.sparkSession, feats).join(q, "feature", "left")
            .withColumn("n", F.coalesce("n", F.lit(0)).cast("long")))
    return (_with_sets(full, sets).orderBy("pos__")
            .select("feature_set", "feature", "n", "lo", "hi"))


def approx_bounds(rows: DataFrame, sets: dict[str, list[str]], lo_q: float = 0.01,
                  hi_q: float = 0.99, rank_error: float = 0.001) -> DataFrame:
    """Bounds from mergeable quantile sketches: rank within rank_error * n of the exact one.

    One aggregate with partial sketches per task, so it scales where exact
    quantiles would need a sort of every value.
    """
    feats = _all_features(sets)
    long = long_values(_train(rows), feats).filter(F.col("value").isNotNull())
    accuracy = int(round(2.0 / rank_error))
    q = (long.groupBy("feature")
         .agg(F.count(F.lit(1)).alias("n"),
              F.percentile_approx("value", [lo_q, hi_q], accuracy).alias("b__"))
         .select("feature", "n", F.col("b__")[0].alias("lo"), F.col("b__")[1].alias("hi")))
    full = (_feature_table(rows.sparkSession, feats).join(q, "feature", "left")
            .withColumn("n", F.coalesce("n", F.lit(0)).cast("long")))
    return (_with_sets(full, sets).orderBy("pos__")
            .select("feature_set", "feature", "n", "lo", "hi"))


@dataclass
class CleaningStats:
    """Fitted cleaning statistics: bounds per feature, medians per train year and overall."""

    features: list[str]
    lo: dict[str, float | None]
    hi: dict[str, float | None]
    overall: dict[str, float | None]
    by_year: dict[str, dict[int, float | None]] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps({"features": self.features, "lo": self.lo, "hi": self.hi,
                           "overall": self.overall,
                           "by_year": {f: {str(k): v for k, v in d.items()}
                                       for f, d in self.by_year.items()}})

    def restricted(self, features) -> "CleaningStats":
        """The statistics of the given features only, in the given order."""
        fs = list(features)
        missing = [f for f in fs if f not in self.lo]
        if missing:
            raise ValueError(f"no fitted statistics for {missing}")
        return CleaningStats(fs, {f: self.lo[f] for f in fs}, {f: self.hi[f] for f in fs},
                             {f: self.overall[f] for f in fs},
                             {f: dict(self.by_year.get(f, {})) for f in fs})

    @staticmethod
    def from_json(text: str) -> "CleaningStats":
        d = json.loads(text)
        return CleaningStats(d["features"], d["lo"], d["hi"], d["overall"],
                             {f: {int(k): v for k, v in m.items()} for f, m in d["by_year"].items()})


def _lit(v):
    return F.lit(None).cast("double") if v is None else F.lit(float(v))


def _sql_double(v) -> str:
    """A fitted statistic as an exact SQL double literal."""
    if v is None:
        return "CAST(NULL AS DOUBLE)"
    v = float(v)
    if math.isnan(v):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(v):
        return "CAST('Infinity' AS DOUBLE)" if v > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"{v!r}D"


def _name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def _clip_sql(f: str, lo, hi) -> str:
    """Same rule as functions.expressions.clip, with the bounds written in."""
    x, a, b = _name(f), _sql_double(lo), _sql_double(hi)
    return f"CASE WHEN {x} < {a} THEN {a} WHEN {x} > {b} THEN {b} ELSE {x} END"


def _project(df: DataFrame, replaced: dict[str, str]) -> DataFrame:
    """Replaces columns by SQL expressions in one projection, keeping column order.

    Fitted statistics become literals of one expression string per column, so a
    wide model costs the driver one call instead of one per literal.
    """
    return df.selectExpr(*[f"{replaced[c]} AS {_name(c)}" if c in replaced else _name(c)
                           for c in df.columns])


def clip_columns(df: DataFrame, features, lo: dict, hi: dict) -> DataFrame:
    return _project(df, {f: _clip_sql(f, lo.get(f), hi.get(f)) for f in features})


def fit_medians(rows: DataFrame, sets: dict[str, list[str]], bounds: dict[str, tuple],
                spec: PanelSpec = SPEC) -> DataFrame:
    """(feature_set, feature, fyear, median) of clipped train values; fyear NULL is overall."""
    p = spec.period
    feats = _all_features(sets)
    lo = {f: b[0] for f, b in bounds.items()}
    hi = {f: b[1] for f, b in bounds.items()}
    train = clip_columns(_train(rows).select(p, *feats), feats, lo, hi)
    # Each train row counts for its year (level 0) and for the overall median (level 1);
    # grouping keys stay non-NULL so every join on them is a plain equi-join.
    both = (train.withColumn("lv__", F.explode(F.array(F.lit(0), F.lit(1))))
            .withColumn("fy__", F.when(F.col("lv__") == 0, F.col(p)).otherwise(F.lit(0))))
    long = long_values(both, feats, keep=["lv__", "fy__"])
    med = exact_quantiles(long, ["feature", "lv__", "fy__"], "value", {"median": 0.5}).drop("n")
    years = (train.select(p).distinct().select(F.lit(0).alias("lv__"), F.col(p).alias("fy__"))
             .unionByName(train.limit(1).select(F.lit(1).alias("lv__"), F.lit(0).alias("fy__"))))
    grid = years.withColumn("feature", F.explode(F.array(*[F.lit(f) for f in feats])))
    full = (grid.join(med, ["feature", "lv__", "fy__"], "left")
            .withColumn(p, F.when(F.col("lv__") == 0, F.col("fy__")).cast("int"))
            .drop("lv__", "fy__"))
    return (_with_sets(full, sets).orderBy("pos__", F.col(p).asc_nulls_last())
            .select("feature_set", "feature", p, "median"))


def _cell_counts(rows: DataFrame, features, cond, sets, name: str = "n") -> DataFrame:
    """(feature_set, split, feature, n) for train and test plus a '*' total per split."""
    agg = (rows.filter(F.col("split").isin("train", "test")).groupBy("split")
           .agg(*[F.count_if(cond(f)).alias(f"c__{i}") for i, f in enumerate(features)]))
    spark = rows.sparkSession
    splits = spark.createDataFrame([("train", 0), ("test", 1)], "split string, sp__ int")
    agg = splits.select("split").join(agg, "split", "left").fillna(0)  # a split without rows counts 0
    long = agg.select("split", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"c__{i}").cast("long").alias(name))
        for i, f in enumerate(features)])).alias("r")).select("split", "r.*")
    per_set = _with_sets(long, sets)
    totals = (per_set.groupBy("feature_set", "split").agg(F.sum(name).cast("long").alias(name))
              .withColumn("feature", F.lit("*")).withColumn("pos__", F.lit(1 << 30)))
    return (per_set.unionByName(totals).join(F.broadcast(splits), "split")
            .orderBy("feature_set", "sp__", "pos__").select("feature_set", "split", "feature", name))


def outlier_counts(rows: DataFrame, sets: dict[str, list[str]], bounds: dict[str, tuple]) -> DataFrame:
    """Cells strictly outside the train bounds, before clipping; NULL cells or bounds count nothing."""
    feats = _all_features(sets)

    def outside(f):
        lo, hi = bounds.get(f, (None, None))
        return (F.col(f) < _lit(lo)) | (F.col(f) > _lit(hi))

    return _cell_counts(rows, feats, outside, sets)


def imputed_counts(rows: DataFrame, sets: dict[str, list[str]]) -> DataFrame:
    """NULL cells the imputation must fill, per split and feature."""
    feats = _all_features(sets)
    return _cell_counts(rows, feats, lambda f: F.col(f).isNull(), sets)


def collect_bounds(bounds_df: DataFrame) -> dict[str, tuple]:
    rows = bounds_df.select("feature", "lo", "hi").distinct().collect()
    return {r["feature"]: (r["lo"], r["hi"]) for r in rows}


def _between(low: float, high: float, part: float) -> float:
    return low if part == 0 or low == high else low + (high - low) * part


class PanelCleaner:
    """Estimator: fits bounds and medians on the train rows of a split table.

    ``by_period`` fills from the row's train-year median before the overall one;
    without it only overall medians are used (when the year is unavailable or
    is itself a feature).
    """

    def __init__(self, features, lo_q: float = 0.01, hi_q: float = 0.99, by_period: bool = True,
                 spec: PanelSpec = SPEC):
        self.features = list(features)
        self.lo_q, self.hi_q, self.by_period, self.spec = lo_q, hi_q, by_period, spec

    def fit(self, rows: DataFrame) -> "CleaningModel":
        """Fits on the rows of a written table, as they are read twice."""
        p = self.spec.period
        # Each value counts for its year and, under year 0, for all of them. Clipping keeps the order of values, so
        # the medians of clipped values follow from the same pass as the bounds.
        long = long_values(_train(rows), self.features, keep=[F.array(F.col(p), F.lit(0)).alias("years__")])
        around = neighbours(long.select("feature", "value", F.explode("years__").alias("fy__")).filter("fy__ IS NOT NULL"), ["feature", "fy__"],
                            "value", {"lo": self.lo_q, "median": 0.5, "hi": self.hi_q}, stored=True).collect()
        bounds = {f: [None, None] for f in self.features}
        for r in around:
            if r["fy__"] == 0 and r["name"] != "median":
                bounds[r["feature"]][r["name"] == "hi"] = _between(r["low"], r["high"], r["part"])
        overall = {f: None for f in self.features}
        by_year: dict[str, dict[int, float | None]] = {f: {} for f in self.features}
        for r in around:
            if r["name"] == "median":
                lo, hi = bounds[r["feature"]]
                median = _between(*(min(max(x, lo), hi) for x in (r["low"], r["high"])), r["part"])
                if r["fy__"] == 0:
                    overall[r["feature"]] = median
                else:
                    by_year[r["feature"]][int(r["fy__"])] = median
        stats = CleaningStats(self.features, {f: bounds[f][0] for f in self.features},
                              {f: bounds[f][1] for f in self.features}, overall, by_year)
        return CleaningModel(stats, self.by_period, self.spec)


class CleaningModel:
    """Applies fitted statistics: clip, fill, and fail on any value left NULL or infinite."""

    def __init__(self, stats: CleaningStats, by_period: bool = True, spec: PanelSpec = SPEC):
        self.stats, self.by_period, self.spec = stats, by_period, spec

    def restricted(self, features) -> "CleaningModel":
        """The same cleaning for a subset of the fitted features."""
        return CleaningModel(self.stats.restricted(features), self.by_period, self.spec)

    def _fill(self, f: str) -> str:
        """SQL of the clipped value, else the row's train-year median, else the overall one."""
        clipped = _clip_sql(f, self.stats.lo.get(f), self.stats.hi.get(f))
        overall = _sql_double(self.stats.overall.get(f))
        years = {y: v for y, v in self.stats.by_year.get(f, {}).items() if v is not None}
        if not self.by_period or not years:
            return f"coalesce({clipped}, {overall})"
        pairs = ", ".join(f"{int(y)}, {_sql_double(v)}" for y, v in sorted(years.items()))
        return f"coalesce({clipped}, element_at(map({pairs}), {_name(self.spec.period)}), {overall})"

    def transform(self, df: DataFrame) -> DataFrame:
        # Each feature has its own check, so none can be read unchecked. With a lambda in it, Spark compiles a short method for each
        # feature. Otherwise all features come into one method, which is too long for the JVM to optimise and takes several times as long.
        fine = ("coalesce(get(filter(array({0}), x -> abs(x) < CAST('Infinity' AS DOUBLE)), 0), "
                "CAST(raise_error('{1} is still missing or infinite') AS DOUBLE))")
        feats = self.stats.features
        filled = _project(df, {f: self._fill(f) for f in feats})
        return _project(filled, {f: fine.format(_name(f), f.replace("'", "")) for f in feats})

    def save(self, writer_path: str, spark) -> None:
        from ledgerlens.sources.tables import write_text
        write_text(spark, writer_path, json.dumps({"by_period": self.by_period,
                                                   "stats": json.loads(self.stats.to_json())}))

    @staticmethod
    def load(path: str, spark) -> "CleaningModel":
        from ledgerlens.sources.tables import read_text
        d = json.loads(read_text(spark, path))
        return CleaningModel(CleaningStats.from_json(json.dumps(d["stats"])), d["by_period"])


def _unpivot_train_sql(features: list[str], where: str = "split = 'train'") -> str:
    from ledgerlens.operators.oracle_sql import q
    cols = ", ".join(q(f) for f in features)
    return (f"(SELECT * FROM (SELECT gvkey, fyear, split, {cols} FROM split_rows WHERE {where}) "
            f"UNPIVOT INCLUDE NULLS (value FOR feature IN ({cols})))")


def fit_bounds_sql(features: list[str]) -> str:
    """Reference SQL for fit_bounds over both feature sets of the catalog."""
    from ledgerlens.operators.oracle_sql import SPLIT_CTE
    return f"""WITH {SPLIT_CTE},
long AS (SELECT * FROM {_unpivot_train_sql(features)})
SELECT c.feature_set, c.feature, count(l.value)::BIGINT AS n,
       quantile_cont(l.value, 0.01) AS lo, quantile_cont(l.value, 0.99) AS hi
FROM feature_catalog c LEFT JOIN long l ON l.feature = c.feature
GROUP BY c.feature_set, c.feature, c.position ORDER BY c.feature_set, c.position"""


def _bounds_cte(features: list[str]) -> str:
    return f"""long_all AS (SELECT * FROM {_unpivot_train_sql(features, "split IN ('train', 'test')")}),
bounds AS (
  SELECT feature, quantile_cont(value, 0.01) AS lo, quantile_cont(value, 0.99) AS hi
  FROM long_all WHERE split = 'train' GROUP BY feature)"""


def fit_medians_sql(features: list[str]) -> str:
    from ledgerlens.operators.oracle_sql import SPLIT_CTE
    return f"""WITH {SPLIT_CTE},
{_bounds_cte(features)},
clipped AS (
  SELECT l.feature, l.fyear,
         CASE WHEN l.value < b.lo THEN b.lo WHEN l.value > b.hi THEN b.hi ELSE l.value END AS value
  FROM long_all l JOIN bounds b USING (feature) WHERE l.split = 'train'),
med AS (
  SELECT feature, fyear, median(value) AS median FROM clipped GROUP BY feature, fyear
  UNION ALL
  SELECT feature, NULL, median(value) FROM clipped GROUP BY feature)
SELECT c.feature_set, c.feature, m.fyear::INTEGER AS fyear, m.median
FROM feature_catalog c JOIN med m ON m.feature = c.feature"""


def outlier_counts_sql(features: list[str]) -> str:
    from ledgerlens.operators.oracle_sql import SPLIT_CTE
    return f"""WITH {SPLIT_CTE},
{_bounds_cte(features)},
per AS (
  SELECT c.feature_set, l.split, c.feature,
         count(*) FILTER (WHERE l.value < b.lo OR l.value > b.hi) AS n
  FROM feature_catalog c JOIN long_all l ON l.feature = c.feature JOIN bounds b ON b.feature = c.feature
  GROUP BY c.feature_set, l.split, c.feature)
SELECT feature_set, split, feature, n::BIGINT AS n FROM per
UNION ALL
SELECT feature_set, split, '*', sum(n)::BIGINT FROM per GROUP BY feature_set, split"""


def imputed_counts_sql(features: list[str]) -> str:
    from ledgerlens.operators.oracle_sql import SPLIT_CTE
    return f"""WITH {SPLIT_CTE},
long_all AS (SELECT * FROM {_unpivot_train_sql(features, "split IN ('train', 'test')")}),
per AS (
  SELECT c.feature_set, l.split, c.feature, count(*) FILTER (WHERE l.value IS NULL) AS n
  FROM feature_catalog c JOIN long_all l ON l.feature = c.feature
  GROUP BY c.feature_set, l.split, c.feature)
SELECT feature_set, split, feature, n::BIGINT AS n FROM per
UNION ALL
SELECT feature_set, split, '*', sum(n)::BIGINT FROM per GROUP BY feature_set, split"""
