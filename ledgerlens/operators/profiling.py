"""Profiling of the current panel: size, labels, years, serial offenders and gaps.

Every profile is one or two aggregate jobs. Wide profiles (a value per
column) run as a single aggregate over all columns and are unpivoted after,
never as a job per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import share
from ledgerlens.functions.ranking import exact_quantiles
from ledgerlens.operators.oracle_sql import CURRENT_PANEL_CTE, ENRICHED_PANEL_CTE, q
from ledgerlens.schema import (COMPUTED_RATIOS, PANEL_COLUMNS, RAW_ITEMS, PanelSpec,
                               column_role)

SPEC = PanelSpec()


def panel_overview(panel: DataFrame, n_columns: int, spec: PanelSpec = SPEC) -> DataFrame:
    """One row: rows, columns, positives, releases, prevalence, first and last year."""
    y, p, r = spec.label, spec.period, spec.release
    return panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(n_columns).cast("int").alias("columns"),
        F.count_if(F.col(y) == 1).alias("positives"),
        F.count_distinct(F.col(r)).alias("releases"),
        F.try_divide(F.count_if(F.col(y) == 1).cast("double"), F.count(F.lit(1)).cast("double"))
        .alias("prevalence"),
        F.min(p).alias("first_year"), F.max(p).alias("last_year"))


def _stack(row_df: DataFrame, items: list[tuple[str, dict]]) -> DataFrame:
    """Turns a one-row aggregate into one row per item, with a position column."""
    structs = [F.struct(F.lit(i).alias("pos__"), *[v.alias(k) for k, v in fields.items()])
               for i, (_, fields) in enumerate(items)]
    return row_df.select(F.explode(F.array(*structs)).alias("r__")).select("r__.*")


def schema_profile(panel: DataFrame, columns: list[str]) -> DataFrame:
    """Type, role and non-NULL count of each panel column; width check via the roles."""
    types = dict((f.name, f.dataType.simpleString()) for f in panel.schema.fields)
    counts = panel.agg(*[F.count(F.col(c)).alias(f"nn__{i}") for i, c in enumerate(columns)])
    items = [(c, {"column": F.lit(c), "type": F.lit(types[c]), "role": F.lit(column_role(c)),
                  "non_null": F.col(f"nn__{i}")}) for i, c in enumerate(columns)]
    return _stack(counts, items).orderBy("pos__").drop("pos__")


def class_balance(panel: DataFrame, spec: PanelSpec = SPEC) -> DataFrame:
    """Label 0 and 1 with counts, shares and the negatives-per-positive ratio."""
    y = spec.label
    agg = panel.agg(F.count_if(F.col(y) == 0).alias("n0"), F.count_if(F.col(y) == 1).alias("n1"),
                    F.count(F.lit(1)).alias("all"))
    neg_per_pos = F.try_divide(F.col("n0").cast("double"), F.col("n1").cast("double"))
    items = [(str(k), {"label": F.lit(k), "n": F.col(f"n{k}"), "pct": share(f"n{k}", "all"),
                       "neg_per_pos": neg_per_pos}) for k in (0, 1)]
    return _stack(agg, items).orderBy("pos__").drop("pos__")


def prevalence_by_year(panel: DataFrame, spec: PanelSpec = SPEC) -> DataFrame:
    """Per fiscal year: rows, positives and the rate in percent, rounded half to even to 3 places."""
    y, p = spec.label, spec.period
    return (panel.groupBy(p)
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(y) == 1).alias("positives"))
            .withColumn("pct", F.bround(share("positives", "n"), 3))
            .select(p, "n", "positives", "pct"))


def year_coverage(panel: DataFrame, spec: PanelSpec = SPEC) -> DataFrame:
    p = spec.period
    per_year = panel.groupBy(p).agg(F.count(F.lit(1)).alias("n"))
    return per_year.agg(F.min(p).alias("first_year"), F.max(p).alias("last_year"),
                        F.count(p).alias("years"), F.avg("n").alias("mean_rows"),
                        F.min("n").alias("min_rows"), F.max("n").alias("max_rows"))


def top_years(prevalence: DataFrame, k: int = 5, spec: PanelSpec = SPEC) -> DataFrame:
    """The k years with the most positives; the earlier year wins a tie."""
    p = spec.period
    # At most one row per fiscal year: a tiny table, so a plain window is fine.
    w = Window.orderBy(F.desc("positives"), F.asc(p))
    return (prevalence.orderBy(F.desc("positives"), F.asc(p)).limit(k)
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", p, "positives", "n", "pct"))


def peak_years(prevalence: DataFrame, spec: PanelSpec = SPEC) -> DataFrame:
    """Year with the most positives and year with the highest rounded rate; earliest wins."""
    p = spec.period
    return prevalence.agg(
        F.max_by(F.col(p), F.struct(F.col("positives"), -F.col(p))).alias("peak_count_year"),
        F.max("positives").alias("peak_count"),
        F.max_by(F.col(p), F.struct(F.col("pct"), -F.col(p))).alias("peak_rate_year"),
        F.max("pct").alias("peak_rate"))


def offender_years(panel: DataFrame, spec: PanelSpec = SPEC) -> DataFrame:
    """Misstated rows per firm with at least one; they need not be consecutive years."""
    e, p, y = spec.entity, spec.period, spec.label
    return (panel.filter(F.col(y) == 1).groupBy(e)
            .agg(F.count(F.lit(1)).alias("years"), F.min(p).alias("first_year"),
                 F.max(p).alias("last_year")))


def offender_histogram(offenders: DataFrame) -> DataFrame:
    return offenders.groupBy("years").agg(F.count(F.lit(1)).alias("firms"))


def offender_summary(offenders: DataFrame, serial_from: int = 3) -> DataFrame:
    """Firms with 1, 2 and serial_from or more misstated years, with the spread of years.

    Everything comes from the histogram of years per firm, one row per distinct
    count, so the median is exact without gathering the firms anywhere.
    """
    hist = offender_histogram(offenders)
    # The histogram has one row per distinct year count (a few dozen at most).
    w = Window.orderBy("years").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (hist.withColumn("cum", F.sum("firms").over(w))
           .withColumn("start", F.col("cum") - F.col("firms"))
           .withColumn("total", F.sum("firms").over(Window.partitionBy())))
    lo_rank = F.floor((F.col("total") - 1) / 2)
    hi_rank = F.ceil((F.col("total") - 1) / 2)
    firms = F.coalesce(F.sum("firms"), F.lit(0)).cast("long")
    stats = cum.agg(
        firms.alias("firms"),
        F.coalesce(F.sum(F.when(F.col("years") == 1, F.col("firms"))), F.lit(0)).cast("long").alias("one_year"),
        F.coalesce(F.sum(F.when(F.col("years") == 2, F.col("firms"))), F.lit(0)).cast("long").alias("two_years"),
        F.coalesce(F.sum(F.when(F.col("years") >= serial_from, F.col("firms"))), F.lit(0)).cast("long")
        .alias("serial"),
        F.max("years").cast("long").alias("max_years"),
        ((F.max(F.when((F.col("start") <= lo_rank) & (lo_rank < F.col("cum")), F.col("years")))
          + F.max(F.when((F.col("start") <= hi_rank) & (hi_rank < F.col("cum")), F.col("years"))))
         / 2.0).cast("double").alias("median_years"),
        F.try_divide(F.sum(F.col("years") * F.col("firms")).cast("double"),
                     F.sum("firms").cast("double")).alias("mean_years"))
    return stats.select("firms", "one_year", "two_years", "serial",
                        share("one_year", "firms").alias("share_one"),
                        share("two_years", "firms").alias("share_two"),
                        share("serial", "firms").alias("share_serial"),
                        "max_years", "median_years", "mean_years")


def missingness(panel: DataFrame, columns: list[str]) -> DataFrame:
    """Missing share per column, ranked from the emptiest; over 30 percent is flagged."""
    agg = panel.agg(F.count(F.lit(1)).alias("rows__"),
                    *[F.count(F.col(c)).alias(f"nn__{i}") for i, c in enumerate(columns)])
    items = [(c, {"column": F.lit(c),
                  "pct": share(F.col("rows__") - F.col(f"nn__{i}"), "rows__")})
             for i, c in enumerate(columns)]
    stacked = _stack(agg, items).drop("pos__")
    # One row per panel column: a fixed, small table.
    w = Window.orderBy(F.desc("pct"), F.asc("column"))
    return (stacked.withColumn("high", F.col("pct") > 30)
            .withColumn("rank", F.row_number().over(w).cast("int")))


def missingness_summary(miss: DataFrame) -> DataFrame:
    return miss.agg(F.count(F.lit(1)).cast("int").alias("columns"),
                    F.count_if(F.col("pct") > 0).cast("int").alias("with_missing"),
                    F.count_if(F.col("pct") == 0).cast("int").alias("complete"),
                    F.count_if(F.col("pct") > 30).cast("int").alias("over_30"),
                    F.count_if(F.col("pct") > 50).cast("int").alias("over_50"))


def missingness_by_class(panel: DataFrame, miss: DataFrame, top: int = 5,
                         spec: PanelSpec = SPEC) -> DataFrame:
    y = spec.label
    cols = [r["column"] for r in miss.filter(F.col("rank") <= top).select("column").collect()]
    if not cols:
        return miss.select("column", "rank", F.lit(None).cast("double").alias("pct_pos"),
                           F.lit(None).cast("double").alias("pct_neg")).limit(0)
    agg = panel.agg(
        F.count_if(F.col(y) == 1).alias("n1"), F.count_if(F.col(y) == 0).alias("n0"),
        *[F.count_if((F.col(y) == 1) & F.col(c).isNull()).alias(f"m1__{i}") for i, c in enumerate(cols)],
        *[F.count_if((F.col(y) == 0) & F.col(c).isNull()).alias(f"m0__{i}") for i, c in enumerate(cols)])
    items = [(c, {"column": F.lit(c), "pct_pos": share(f"m1__{i}", "n1"),
                  "pct_neg": share(f"m0__{i}", "n0")}) for i, c in enumerate(cols)]
    stacked = _stack(agg, items).drop("pos__")
    return (stacked.join(miss.select("column", "rank"), "column")
            .select("column", "rank", "pct_pos", "pct_neg"))


def long_values(panel: DataFrame, features, keep=()) -> DataFrame:
    """(keep..., feature, value) rows, one per row and feature.

    The unpivot is written as one SQL expression, so a wide feature list costs
    the driver a single call to build.
    """
    def name(c: str) -> str:
        return "`" + c.replace("`", "``") + "`"

    def text(c: str) -> str:
        return "'" + c.replace("\\", "\\\\").replace("'", "\\'") + "'"

    structs = ", ".join(f"named_struct('feature', {text(f)}, 'value', CAST({name(f)} AS DOUBLE))"
                        for f in features)
    out = panel.select(*keep, F.expr(f"explode(array({structs}))").alias("r__"))
    names = [c for c in out.columns if c != "r__"]
    return out.select(*names, "r__.*")


def describe_features(enriched: DataFrame, features=RAW_ITEMS + COMPUTED_RATIOS) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles, max and missing share per feature."""
    spark = enriched.sparkSession
    long = long_values(enriched, features)
    moments = long.groupBy("feature").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"),
        share(F.count_if(F.col("value").isNull()), F.count(F.lit(1))).alias("missing_pct"))
    quart = exact_quantiles(long, ["feature"], "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75}).drop("n")
    order = spark.createDataFrame([(i, f) for i, f in enumerate(features)], "pos__ int, feature string")
    return (order.join(moments, "feature").join(quart, "feature", "left")
            .withColumn("std", F.when(F.col("n") >= 2, F.col("std")))
            .orderBy("pos__")
            .select("feature", "n", "mean", "std", "min", "q25", "q50", "q75", "max", "missing_pct"))


def magnitude_extremes(panel: DataFrame, features=RAW_ITEMS, k: int = 5) -> DataFrame:
    """The k raw items with the largest and with the smallest mean."""
    means = panel.agg(*[F.avg(c).alias(f"m__{i}") for i, c in enumerate(features)])
    items = [(c, {"feature": F.lit(c), "mean": F.col(f"m__{i}")}) for i, c in enumerate(features)]
    stacked = _stack(means, items).drop("pos__").filter(F.col("mean").isNotNull())
    # One row per raw item: a fixed, small table.
    top = (stacked.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("mean"), F.asc("feature"))).cast("int"))
        .filter(F.col("rank") <= k).withColumn("end", F.lit("top")))
    bottom = (stacked.withColumn("rank", F.row_number().over(
        Window.orderBy(F.asc("mean"), F.asc("feature"))).cast("int"))
        .filter(F.col("rank") <= k).withColumn("end", F.lit("bottom")))
    return top.unionByName(bottom).select("end", "rank", "feature", "mean")


def lag_coverage(panel: DataFrame, spec: PanelSpec = SPEC) -> DataFrame:
    e = spec.entity
    agg = panel.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(e).alias("firms"))
    return agg.withColumn("first_row_share", F.try_divide(F.col("firms").cast("double"),
                                                          F.col("rows").cast("double")))


_PANEL_NOLOAD = [c for c in PANEL_COLUMNS]

PANEL_OVERVIEW_SQL = f"""WITH {CURRENT_PANEL_CTE}
SELECT count(*)::BIGINT AS "rows", 46::INTEGER AS "columns",
       count(*) FILTER (WHERE misstate = 1)::BIGINT AS positives,
       count(DISTINCT p_aaer)::BIGINT AS releases,
       (count(*) FILTER (WHERE misstate = 1))::DOUBLE / count(*) AS prevalence,
       min(fyear)::INTEGER AS first_year, max(fyear)::INTEGER AS last_year
FROM current_panel"""

CLASS_BALANCE_SQL = f"""WITH {CURRENT_PANEL_CTE},
t AS (SELECT count(*) FILTER (WHERE misstate = 0) AS n0, count(*) FILTER (WHERE misstate = 1) AS n1,
             count(*) AS n FROM current_panel)
SELECT 0 AS label, n0::BIGINT AS n, 100.0 * n0 / NULLIF(n, 0) AS pct, n0::DOUBLE / NULLIF(n1, 0) AS neg_per_pos FROM t
UNION ALL
SELECT 1, n1::BIGINT, 100.0 * n1 / NULLIF(n, 0), n0::DOUBLE / NULLIF(n1, 0) FROM t"""

PREVALENCE_BY_YEAR_SQL = f"""WITH {CURRENT_PANEL_CTE}
SELECT fyear, count(*)::BIGINT AS n, count(*) FILTER (WHERE misstate = 1)::BIGINT AS positives,
       round_even(100.0 * count(*) FILTER (WHERE misstate = 1) / count(*), 3) AS pct
FROM current_panel GROUP BY fyear"""

YEAR_COVERAGE_SQL = f"""WITH {CURRENT_PANEL_CTE},
y AS (SELECT fyear, count(*) AS n FROM current_panel GROUP BY fyear)
SELECT min(fyear)::INTEGER AS first_year, max(fyear)::INTEGER AS last_year, count(*)::BIGINT AS years,
       avg(n)::DOUBLE AS mean_rows, min(n)::BIGINT AS min_rows, max(n)::BIGINT AS max_rows FROM y"""

_PREV_CTE = f"""{CURRENT_PANEL_CTE},
prev AS (
  SELECT fyear, count(*) AS n, count(*) FILTER (WHERE misstate = 1) AS positives,
         round_even(100.0 * count(*) FILTER (WHERE misstate = 1) / count(*), 3) AS pct
  FROM current_panel GROUP BY fyear)"""

TOP_YEARS_SQL = f"""WITH {_PREV_CTE}
SELECT (row_number() OVER (ORDER BY positives DESC, fyear))::INTEGER AS "rank", fyear,
       positives::BIGINT AS positives, n::BIGINT AS n, pct
FROM prev ORDER BY positives DESC, fyear LIMIT 5"""

PEAK_YEARS_SQL = f"""WITH {_PREV_CTE}
SELECT (SELECT fyear FROM prev ORDER BY positives DESC, fyear LIMIT 1) AS peak_count_year,
       (SELECT max(positives) FROM prev)::BIGINT AS peak_count,
       (SELECT fyear FROM prev ORDER BY pct DESC, fyear LIMIT 1) AS peak_rate_year,
       (SELECT max(pct) FROM prev) AS peak_rate"""

_OFFENDERS_CTE = f"""{CURRENT_PANEL_CTE},
off AS (SELECT gvkey, count(*) AS years, min(fyear) AS first_year, max(fyear) AS last_year
        FROM current_panel WHERE misstate = 1 GROUP BY gvkey)"""

OFFENDER_YEARS_SQL = f"""WITH {_OFFENDERS_CTE}
SELECT gvkey, years::BIGINT AS years, first_year::INTEGER AS first_year, last_year::INTEGER AS last_year FROM off"""

OFFENDER_HISTOGRAM_SQL = f"""WITH {_OFFENDERS_CTE}
SELECT years::BIGINT AS years, count(*)::BIGINT AS firms FROM off GROUP BY years"""

OFFENDER_SUMMARY_SQL = f"""WITH {_OFFENDERS_CTE}
SELECT count(*)::BIGINT AS firms,
       count(*) FILTER (WHERE years = 1)::BIGINT AS one_year,
       count(*) FILTER (WHERE years = 2)::BIGINT AS two_years,
       count(*) FILTER (WHERE years >= 3)::BIGINT AS serial,
       100.0 * count(*) FILTER (WHERE years = 1) / NULLIF(count(*), 0) AS share_one,
       100.0 * count(*) FILTER (WHERE years = 2) / NULLIF(count(*), 0) AS share_two,
       100.0 * count(*) FILTER (WHERE years >= 3) / NULLIF(count(*), 0) AS share_serial,
       max(years)::BIGINT AS max_years, quantile_cont(years, 0.5)::DOUBLE AS median_years,
       avg(years)::DOUBLE AS mean_years
FROM off"""

_MISS_UNION = " UNION ALL ".join(
    f"SELECT '{c}' AS "'"column"'f", 100.0 * count(*) FILTER (WHERE {q(c)} IS NULL) / count(*) AS pct FROM current_panel"
    for c in PANEL_COLUMNS)

MISSINGNESS_SQL = f"""WITH {CURRENT_PANEL_CTE},
m AS ({_MISS_UNION})
SELECT "column", pct, pct > 30 AS high, (row_number() OVER (ORDER BY pct DESC, "column"))::INTEGER AS "rank" FROM m"""

MISSINGNESS_SUMMARY_SQL = f"""WITH {CURRENT_PANEL_CTE},
m AS ({_MISS_UNION})
SELECT count(*)::INTEGER AS "columns", count(*) FILTER (WHERE pct > 0)::INTEGER AS with_missing,
       count(*) FILTER (WHERE pct = 0)::INTEGER AS complete,
       count(*) FILTER (WHERE pct > 30)::INTEGER AS over_30,
       count(*) FILTER (WHERE pct > 50)::INTEGER AS over_50 FROM m"""

LAG_COVERAGE_SQL = f"""WITH {CURRENT_PANEL_CTE}
SELECT count(*)::BIGINT AS "rows", count(DISTINCT gvkey)::BIGINT AS firms,
       count(DISTINCT gvkey)::DOUBLE / NULLIF(count(*), 0) AS first_row_share FROM current_panel"""

_MEANS_UNION = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, avg({q(c)}) AS mean FROM current_panel" for c in RAW_ITEMS)

MAGNITUDE_EXTREMES_SQL = f"""WITH {CURRENT_PANEL_CTE},
m AS (SELECT * FROM ({_MEANS_UNION}) WHERE mean IS NOT NULL),
r AS (SELECT feature, mean, row_number() OVER (ORDER BY mean DESC, feature) AS rt,
             row_number() OVER (ORDER BY mean ASC, feature) AS rb FROM m)
SELECT 'top' AS "end", rt::INTEGER AS "rank", feature, mean FROM r WHERE rt <= 5
UNION ALL
SELECT 'bottom', rb::INTEGER, feature, mean FROM r WHERE rb <= 5"""

_DESC_UNION = " UNION ALL ".join(
    f"""SELECT {i} AS pos, '{c}' AS feature, count({q(c)}) AS n, avg({q(c)}) AS mean,
       CASE WHEN count({q(c)}) >= 2 THEN stddev_samp({q(c)}) END AS std, min({q(c)}) AS "min",
       quantile_cont({q(c)}, 0.25) AS q25, quantile_cont({q(c)}, 0.5) AS q50,
       quantile_cont({q(c)}, 0.75) AS q75, max({q(c)}) AS "max",
       100.0 * count(*) FILTER (WHERE {q(c)} IS NULL) / count(*) AS missing_pct FROM enriched"""
    for i, c in enumerate(RAW_ITEMS + COMPUTED_RATIOS))

DESCRIBE_FEATURES_SQL = f"""WITH {ENRICHED_PANEL_CTE}
SELECT feature, n::BIGINT AS n, mean, std, "min", q25, q50, q75, "max", missing_pct
FROM ({_DESC_UNION}) ORDER BY pos"""
