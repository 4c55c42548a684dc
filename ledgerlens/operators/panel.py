"""The current firm-year panel: latest delivered version of every firm-year.

A vendor delivers a firm-year more than once: exact repeats, and restated
versions with a later delivery time. The current panel keeps, per
(entity, period), the version with the greatest delivery time. Merging works
on any number of batches in any order and is idempotent, because the state
keeps the set of delivery times seen per key next to the winning row.

Both steps aggregate with map-side combine, so a key that holds a large share
of all rows (say, a run of repeated deliveries) is collapsed before the
shuffle instead of landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import nan_to_null
from ledgerlens.operators.oracle_sql import CURRENT_PANEL_CTE, q
from ledgerlens.schema import DOUBLE_COLUMNS, PanelSpec
from ledgerlens.sources.tables import list_children

SPEC = PanelSpec()
#: With more carried columns than this, whole rows are compared once instead of each column by itself.
NARROW = 8


def _payload(df: DataFrame, spec: PanelSpec) -> list[str]:
    keys = set(spec.keys)
    return [c for c in df.columns if c not in keys and c != "versions"]


def collapse_versions(delivery: DataFrame, spec: PanelSpec = SPEC) -> DataFrame:
    """Merge state of one batch: the latest row per key plus its sorted delivery times."""
    e, p, v = spec.entity, spec.period, spec.version
    payload = _payload(delivery, spec)
    # One aggregate: exact repeats share a delivery time and are identical rows, so
    # the partial (map-side) step already collapses them before the shuffle.
    versions = F.array_sort(F.collect_set(v)).alias("versions")
    if len(payload) <= NARROW:
        return delivery.groupBy(e, p).agg(*[F.max_by(c, v).alias(c) for c in payload], versions)
    return (delivery.groupBy(e, p).agg(F.max_by(F.struct(*payload), v).alias("row__"), versions)
            .select(e, p, "row__.*", "versions"))


def merge_states(state: DataFrame, batch: DataFrame, spec: PanelSpec = SPEC) -> DataFrame:
    """Upserts a batch into a merge state; the latest delivery of each key wins.

    Re-merging a batch changes nothing: the winning row of a delivery time is
    unique and the delivery-time set absorbs repeats.
    """
    e, p, v = spec.entity, spec.period, spec.version
    incoming = collapse_versions(batch, spec) if "versions" not in batch.columns else batch
    payload = _payload(state, spec)
    both = state.unionByName(incoming.select(state.columns))
    return (both.groupBy(e, p)
            .agg(F.max_by(F.struct(*payload), F.col(v)).alias("row__"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("versions"))))
                 .alias("versions"))
            .select(e, p, *[F.col(f"row__.{c}").alias(c) for c in payload], "versions"))


def finalize_state(state: DataFrame, spec: PanelSpec = SPEC) -> DataFrame:
    """Public form of a merge state: NaN as NULL, version count and restated flag."""
    out = state.withColumn("n_versions", F.size("versions").cast("int")).drop("versions")
    out = out.withColumn("restated", F.col("n_versions") > 1)
    present = set(out.columns)
    return out.withColumns({c: nan_to_null(c) for c in DOUBLE_COLUMNS if c in present})


def merge_into_table(delivery: DataFrame, root: str, spec: PanelSpec = SPEC) -> DataFrame:
    """Merges a delivery into the current firm-year table under ``root`` and returns the table as written.

    The first delivery starts the table. Each merge writes a new version beside the older ones, and the newest
    complete one counts, so a merge that fails leaves the table as it was and can be run again.
    """
    spark = delivery.sparkSession
    versions = list_children(spark, root)
    complete = [v for v in versions if "_SUCCESS" in list_children(spark, f"{root}/{v}")]
    state = collapse_versions(delivery, spec)
    if complete:
        state = merge_states(spark.read.parquet(f"{root}/{complete[-1]}"), state, spec)
    path = f"{root}/version-{int(versions[-1].split('-')[1]) + 1 if versions else 0:09d}"
    state.write.parquet(path)
    return finalize_state(spark.read.parquet(path), spec)


def _project(delivery: DataFrame, columns, spec: PanelSpec) -> DataFrame:
    if columns is None:
        return delivery
    keep = list(dict.fromkeys([*spec.keys, spec.version, *columns]))
    return delivery.select(*[c for c in keep if c in delivery.columns])


def merge_restatements(delivery: DataFrame, spec: PanelSpec = SPEC, columns=None) -> DataFrame:
    """One row per (entity, period): the latest delivered version, with n_versions and restated.

    ``columns`` limits the payload carried through the merge; the winning version
    depends only on the delivery time, so projecting first changes no value and
    lets the scan read only what the caller needs.
    """
    return finalize_state(collapse_versions(_project(delivery, columns, spec), spec), spec)


def current_panel(delivery: DataFrame, spec: PanelSpec = SPEC, columns=None) -> DataFrame:
    """The current panel without merge bookkeeping: delivery time and counts dropped."""
    return merge_restatements(delivery, spec, columns).drop(spec.version, "n_versions", "restated")


MERGE_RESTATEMENTS_SQL = f"""WITH {CURRENT_PANEL_CTE}
SELECT c.*, v.n_versions::INTEGER AS n_versions, v.n_versions > 1 AS restated
FROM current_panel c JOIN versions v USING (gvkey, fyear)"""

# The sorted distinct-key query other reference SQL reuses for the current panel.
CURRENT_PANEL_SQL = f"WITH {CURRENT_PANEL_CTE} SELECT * FROM current_panel"

__all__ = ["merge_restatements", "current_panel", "collapse_versions", "merge_states",
           "merge_into_table", "finalize_state", "MERGE_RESTATEMENTS_SQL", "q"]
