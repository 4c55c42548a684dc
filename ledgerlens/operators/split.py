"""Leakage-safe temporal split.

Rows are tagged train, buffer, test or rest by fiscal year. A firm misstated
in a test year would teach the model the test answer through its earlier
misstated years, so those train labels are reset to 0 (by firm, not by
release). Test labels never change. The reset looks over each firm's rows,
which the panel's lags already bring together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import share
from ledgerlens.operators.oracle_sql import SPLIT_CTE, ENRICHED_PANEL_CTE
from ledgerlens.schema import SPLIT_NAMES, PanelSpec, SplitSpec

SPEC = PanelSpec()
CUTS = SplitSpec()


def split_expr(period: str = "fyear", cuts: SplitSpec = CUTS):
    y = F.col(period)
    return (F.when(y <= cuts.train_end, "train")
            .when(y == cuts.buffer, "buffer")
            .when(y.between(cuts.test_start, cuts.test_end), "test")
            .otherwise("rest"))


def assign_split(panel: DataFrame, cuts: SplitSpec = CUTS, spec: PanelSpec = SPEC) -> DataFrame:
    """Adds split: train, buffer, test or rest (a missing year falls in rest)."""
    return panel.withColumn("split", split_expr(spec.period, cuts))


def positive_firms(assigned: DataFrame, spec: PanelSpec = SPEC) -> DataFrame:
    """(split, firm) for train and test firms with a misstated row, with their years."""
    e, p, y = spec.entity, spec.period, spec.label
    return (assigned.filter(F.col("split").isin("train", "test") & (F.col(y) == 1))
            .groupBy("split", e)
            .agg(F.count(F.lit(1)).alias("years"), F.min(p).alias("first_year"),
                 F.max(p).alias("last_year"))
            .select("split", e, "years", "first_year", "last_year"))


def serial_overlap(assigned: DataFrame, spec: PanelSpec = SPEC) -> DataFrame:
    """Firms misstated in both train and test years, with their years in each."""
    e = spec.entity
    pos = positive_firms(assigned, spec)
    return (pos.groupBy(e)
            .agg(F.sum(F.when(F.col("split") == "train", F.col("years"))).alias("train_years"),
                 F.sum(F.when(F.col("split") == "test", F.col("years"))).alias("test_years"))
            .filter(F.col("train_years").isNotNull() & F.col("test_years").isNotNull()))


def reset_serial_labels(assigned: DataFrame, spec: PanelSpec = SPEC) -> DataFrame:
    """Adds raw_misstate and was_reset; train labels of test-misstated firms become 0."""
    e, y = spec.entity, spec.label
    in_test = F.bool_or((F.col("split") == "test") & (F.col(y) == 1)).over(Window.partitionBy(e))
    reset = (F.col("split") == "train") & (F.col(y) == 1) & F.col("test_pos__")
    return (assigned.withColumn("test_pos__", in_test).withColumn("raw_misstate", F.col(y))
            .withColumn("was_reset", F.coalesce(reset, F.lit(False)))
            .withColumn(y, F.when(F.col("was_reset"), F.lit(0)).otherwise(F.col(y)))
            .drop("test_pos__"))


def temporal_split(panel: DataFrame, cuts: SplitSpec = CUTS, spec: PanelSpec = SPEC) -> DataFrame:
    """Train and test rows only, with train labels reset for test-misstated firms."""
    assigned = assign_split(panel, cuts, spec).filter(F.col("split").isin("train", "test"))
    return reset_serial_labels(assigned, spec)


def split_summary(assigned: DataFrame, spec: PanelSpec = SPEC) -> DataFrame:
    """Rows, positives and rate per split and in total; empty splits appear with 0."""
    spark = assigned.sparkSession
    y = spec.label
    counts = (assigned.rollup("split")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(y) == 1).alias("positives"),
                   F.grouping("split").alias("g__"))
              .withColumn("split", F.when(F.col("g__") == 1, F.lit("total")).otherwise(F.col("split")))
              .drop("g__"))
    names = spark.createDataFrame([(i, s) for i, s in enumerate(SPLIT_NAMES + ("total",))],
                                  "pos__ int, split string")
    out = (names.join(F.broadcast(counts), "split", "left")
           .select("pos__", "split", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                   F.coalesce("positives", F.lit(0)).cast("long").alias("positives")))
    pct = F.coalesce(F.bround(share("positives", "n"), 3), F.lit(0.0))
    return out.withColumn("pct", pct).orderBy("pos__").drop("pos__")


def reset_impact(assigned: DataFrame, spec: PanelSpec = SPEC) -> DataFrame:
    """One row: overlapping firms and the train labels the reset removes."""
    e, y = spec.entity, spec.label
    is_train = F.col("split") == "train"
    is_test = F.col("split") == "test"
    per_firm = (assigned.groupBy(e)
                .agg(F.count_if(is_train & (F.col(y) == 1)).alias("tr_pos"),
                     F.count_if(is_test & (F.col(y) == 1)).alias("te_pos"),
                     F.count_if(is_train).alias("tr_rows")))
    agg = per_firm.agg(
        F.count_if(F.col("tr_pos") > 0).alias("train_firms"),
        F.count_if(F.col("te_pos") > 0).alias("test_firms"),
        F.count_if((F.col("tr_pos") > 0) & (F.col("te_pos") > 0)).alias("both_firms"),
        F.coalesce(F.sum(F.when(F.col("te_pos") > 0, F.col("tr_pos"))), F.lit(0)).alias("rows_to_reset"),
        F.coalesce(F.sum("tr_rows"), F.lit(0)).alias("train_rows"),
        F.coalesce(F.sum("tr_pos"), F.lit(0)).alias("train_pos"))
    return agg.select(
        F.col("train_firms").cast("long"), F.col("test_firms").cast("long"),
        F.col("both_firms").cast("long"),
        share("both_firms", "train_firms").alias("overlap_share"),
        F.col("rows_to_reset").cast("long"),
        share("rows_to_reset", "train_rows").alias("share_of_train_rows"),
        share("rows_to_reset", "train_pos").alias("share_of_train_pos"))


# Expected counts of the study the split protocol comes from.
DEFAULT_AUDIT_EXPECTATIONS = {
    "overlap": 0, "train_rows": 71748, "train_pos_before": 514, "rows_reset": 104,
    "train_pos_after": 410, "test_rows": 35166, "test_pos": 261,
}
AUDIT_CHECKS = ("overlap", "train_rows", "train_pos_before", "rows_reset",
                "train_pos_after", "test_rows", "test_pos")


def split_audit(split_rows: DataFrame, expected: dict | None = None,
                spec: PanelSpec = SPEC) -> DataFrame:
    """Seven checks of the split after the reset; overlap is an error, the rest warn."""
    exp = dict(DEFAULT_AUDIT_EXPECTATIONS)
    exp.update(expected or {})
    e, y = spec.entity, spec.label
    is_train = F.col("split") == "train"
    is_test = F.col("split") == "test"
    per_firm = (split_rows.groupBy(e)
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(is_train).alias("train_rows"),
                     F.count_if(is_train & (F.col("raw_misstate") == 1)).alias("train_pos_before"),
                     F.count_if(F.col("was_reset")).alias("rows_reset"),
                     F.count_if(is_train & (F.col(y) == 1)).alias("train_pos_after"),
                     F.count_if(is_test).alias("test_rows"),
                     F.count_if(is_test & (F.col(y) == 1)).alias("test_pos")))
    totals = per_firm.agg(
        F.count_if((F.col("train_pos_after") > 0) & (F.col("test_pos") > 0)).cast("long").alias("overlap"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in AUDIT_CHECKS[1:]])
    stacked = totals.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos__"), F.lit(c).alias("check"), F.col(c).alias("actual"),
                 F.lit(int(exp[c])).cast("long").alias("expected"))
        for i, c in enumerate(AUDIT_CHECKS)])).alias("r")).select("r.*")
    return (stacked.withColumn("ok", F.col("actual") == F.col("expected"))
            .withColumn("severity", F.when(F.col("check") == "overlap", "error").otherwise("warning"))
            .orderBy("pos__").drop("pos__"))


ASSIGN_SPLIT_SQL = f"""WITH {SPLIT_CTE}
SELECT gvkey, fyear, misstate, split FROM assigned"""

SPLIT_SUMMARY_SQL = f"""WITH {SPLIT_CTE},
names(pos, split) AS (VALUES (0, 'train'), (1, 'buffer'), (2, 'test'), (3, 'rest'), (4, 'total')),
counts AS (
  SELECT split, count(*) AS n, count(*) FILTER (WHERE misstate = 1) AS positives FROM assigned GROUP BY split
  UNION ALL
  SELECT 'total', count(*), count(*) FILTER (WHERE misstate = 1) FROM assigned
)
SELECT names.split, coalesce(n, 0)::BIGINT AS n, coalesce(positives, 0)::BIGINT AS positives,
       CASE WHEN coalesce(n, 0) = 0 THEN 0.0 ELSE round_even(100.0 * positives / n, 3) END AS pct
FROM names LEFT JOIN counts USING (split) ORDER BY pos"""

POSITIVE_FIRMS_SQL = f"""WITH {SPLIT_CTE}
SELECT split, gvkey, count(*)::BIGINT AS years, min(fyear)::INTEGER AS first_year,
       max(fyear)::INTEGER AS last_year
FROM assigned WHERE split IN ('train', 'test') AND misstate = 1 GROUP BY split, gvkey"""

SERIAL_OVERLAP_SQL = f"""WITH {SPLIT_CTE},
pf AS (
  SELECT split, gvkey, count(*) AS years FROM assigned
  WHERE split IN ('train', 'test') AND misstate = 1 GROUP BY split, gvkey
)
SELECT a.gvkey, a.years::BIGINT AS train_years, b.years::BIGINT AS test_years
FROM pf a JOIN pf b ON a.gvkey = b.gvkey AND a.split = 'train' AND b.split = 'test'"""

TEMPORAL_SPLIT_SQL = f"""WITH {SPLIT_CTE}
SELECT gvkey, fyear, split, raw_misstate, misstate, was_reset FROM split_rows"""

RESET_IMPACT_SQL = f"""WITH {SPLIT_CTE},
per_firm AS (
  SELECT gvkey,
         count(*) FILTER (WHERE split = 'train' AND misstate = 1) AS tr_pos,
         count(*) FILTER (WHERE split = 'test' AND misstate = 1) AS te_pos,
         count(*) FILTER (WHERE split = 'train') AS tr_rows
  FROM assigned GROUP BY gvkey
),
t AS (
  SELECT count(*) FILTER (WHERE tr_pos > 0) AS train_firms,
         count(*) FILTER (WHERE te_pos > 0) AS test_firms,
         count(*) FILTER (WHERE tr_pos > 0 AND te_pos > 0) AS both_firms,
         coalesce(sum(tr_pos) FILTER (WHERE te_pos > 0), 0) AS rows_to_reset,
         coalesce(sum(tr_rows), 0) AS train_rows, coalesce(sum(tr_pos), 0) AS train_pos
  FROM per_firm
)
SELECT train_firms::BIGINT AS train_firms, test_firms::BIGINT AS test_firms,
       both_firms::BIGINT AS both_firms,
       100.0 * both_firms / NULLIF(train_firms, 0) AS overlap_share,
       rows_to_reset::BIGINT AS rows_to_reset,
       100.0 * rows_to_reset / NULLIF(train_rows, 0) AS share_of_train_rows,
       100.0 * rows_to_reset / NULLIF(train_pos, 0) AS share_of_train_pos
FROM t"""

SPLIT_AUDIT_SQL = f"""WITH {SPLIT_CTE},
per_firm AS (
  SELECT gvkey, count(*) FILTER (WHERE split = 'train' AND misstate = 1) AS trp,
         count(*) FILTER (WHERE split = 'test' AND misstate = 1) AS tep
  FROM split_rows GROUP BY gvkey
),
c AS (
  SELECT 0 AS pos, 'overlap' AS "check", (SELECT count(*) FROM per_firm WHERE trp > 0 AND tep > 0) AS actual, 0 AS expected
  UNION ALL SELECT 1, 'train_rows', count(*) FILTER (WHERE split = 'train'), 71748 FROM split_rows
  UNION ALL SELECT 2, 'train_pos_before', count(*) FILTER (WHERE split = 'train' AND raw_misstate = 1), 514 FROM split_rows
  UNION ALL SELECT 3, 'rows_reset', count(*) FILTER (WHERE was_reset), 104 FROM split_rows
  UNION ALL SELECT 4, 'train_pos_after', count(*) FILTER (WHERE split = 'train' AND misstate = 1), 410 FROM split_rows
  UNION ALL SELECT 5, 'test_rows', count(*) FILTER (WHERE split = 'test'), 35166 FROM split_rows
  UNION ALL SELECT 6, 'test_pos', count(*) FILTER (WHERE split = 'test' AND misstate = 1), 261 FROM split_rows
)
SELECT "check", actual::BIGINT AS actual, expected::BIGINT AS expected, actual = expected AS ok,
       CASE WHEN "check" = 'overlap' THEN 'error' ELSE 'warning' END AS severity
FROM c ORDER BY pos"""
