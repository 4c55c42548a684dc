"""Defect counts of a raw delivery and of its enriched panel.

All raw checks are one aggregate over the delivery plus one grouped count by
key, delivery time and row hash, which both repeat checks share;
the enriched checks are one grouped count and one aggregate. Some defects are
fatal for the enrichment job: absent columns, NULL keys, repeated keys after
the merge and non-finite computed ratios.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import INF
from ledgerlens.schema import COMPUTED_RATIOS, DOUBLE_COLUMNS, PanelSpec, firm_years_schema

SPEC = PanelSpec()

CHECKS = ("missing_columns", "null_keys", "exact_repeats", "restated_keys", "nan_cells",
          "infinite_cells", "duplicate_keys", "infinite_ratio_cells")
FATAL = {"missing_columns", "null_keys", "duplicate_keys", "infinite_ratio_cells"}


def validation_report(delivery: DataFrame, enriched: DataFrame, stored_columns: list[str],
                      spec: PanelSpec = SPEC) -> DataFrame:
    """One row per check (all eight always present): check, violations, fatal."""
    e, p, v = spec.entity, spec.period, spec.version
    expected = [f.name for f in firm_years_schema().fields]
    missing = sum(1 for c in expected if c not in set(stored_columns))
    doubles = [c for c in DOUBLE_COLUMNS if c in set(stored_columns)]
    nan_cells = sum((F.count_if(F.isnan(F.col(c))) for c in doubles), F.lit(0))
    inf_cells = sum((F.count_if(F.abs(F.col(c)) == F.lit(INF)) for c in doubles), F.lit(0))
    def rows_of(df: DataFrame, names: list[str]) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("check"), F.col(n).cast("long").alias("violations"))
            for n in names])).alias("r")).select("r.*")

    raw = delivery.agg(
        F.count_if(F.col(e).isNull() | F.col(p).isNull()).alias("null_keys"),
        nan_cells.alias("nan_cells"), inf_cells.alias("infinite_cells"),
        F.lit(missing).alias("missing_columns"))
    # Distinct rows per delivered version: rows equal in key and delivery time are
    # copies, so the key, the time and a 64-bit hash of the whole row tell rows
    # apart while the shuffle carries five columns instead of every column.
    versions = (delivery.groupBy(e, p, v, F.xxhash64(*delivery.columns).alias("row_hash__"))
                .agg(F.count(F.lit(1)).alias("copies")))
    repeats = versions.agg((F.sum("copies") - F.count(F.lit(1))).alias("exact_repeats"))
    restated = (versions.groupBy(e, p).agg(F.count_distinct(v).alias("nv"))
                .agg(F.count_if(F.col("nv") > 1).alias("restated_keys")))
    dup = (enriched.groupBy(e, p).count()
           .agg(F.count_if(F.col("count") > 1).alias("duplicate_keys")))
    ratio_cols = [c for c in COMPUTED_RATIOS if c in enriched.columns]
    bad_ratio = sum((F.count_if(F.isnan(F.col(c)) | (F.abs(F.col(c)) == F.lit(INF)))
                     for c in ratio_cols), F.lit(0))
    ratios = enriched.agg(bad_ratio.alias("infinite_ratio_cells"))
    found = (rows_of(raw, ["missing_columns", "null_keys", "nan_cells", "infinite_cells"])
             .unionByName(rows_of(repeats, ["exact_repeats"]))
             .unionByName(rows_of(restated, ["restated_keys"]))
             .unionByName(rows_of(dup, ["duplicate_keys"]))
             .unionByName(rows_of(ratios, ["infinite_ratio_cells"])))
    order = F.array_position(F.array(*[F.lit(c) for c in CHECKS]), F.col("check"))
    return (found.withColumn("violations", F.coalesce("violations", F.lit(0)).cast("long"))
            .withColumn("fatal", F.col("check").isin(*FATAL))
            .orderBy(order))


def assert_no_fatal(report: DataFrame) -> list:
    """Raises when a fatal check has violations; returns the collected report rows."""
    rows = report.collect()
    bad = [f"{r['check']}={r['violations']}" for r in rows if r["fatal"] and r["violations"]]
    if bad:
        raise ValueError("fatal panel defects: " + ", ".join(bad))
    return rows
