"""The delivered versions of firm-years: what was known at each delivery, and what later deliveries revised.

A version is a firm-year as delivered at one time; copies of it count once. Looking only at versions
delivered by then keeps a backtest from using figures that were restated or filed later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import finite_or_null, is_finite
from ledgerlens.operators import ratios
from ledgerlens.schema import COMPUTED_RATIOS, DOUBLE_COLUMNS, PanelSpec
from ledgerlens.sources.tables import normalize_missing

SPEC = PanelSpec()


def distinct_versions(delivery: DataFrame, items, spec: PanelSpec = SPEC) -> DataFrame:
    """One row per firm, period and delivery time, with the given items and NaN as null."""
    keys = [*spec.keys, spec.version]
    items = [c for c in dict.fromkeys(items) if c not in keys]
    return normalize_missing(delivery.select(*keys, *items)).groupBy(*keys).agg(*[F.first(c).alias(c) for c in items])


def point_in_time_ratios(delivery: DataFrame, spec: PanelSpec = SPEC) -> DataFrame:
    """The ten forensic ratios of every version, from the firm's versions delivered no later.

    A period is known from its first delivery on, so the previous period follows from the firm's short list
    of periods and their first deliveries. Its latest version known by then is found in one window over the
    versions of that period, into which every asking version is sorted by its delivery time. Nothing is compared pair by pair.
    """
    e, p, v, y = spec.entity, spec.period, spec.version, spec.label
    versions = distinct_versions(delivery, [y, *ratios.RATIO_INPUTS], spec)
    periods = (versions.groupBy(e, p).agg(F.min(v).alias("first__")).groupBy(e)
               .agg(F.sort_array(F.collect_list(F.struct(p, "first__")), asc=False).alias("periods__")))
    earlier = F.filter("periods__", lambda x: (x[p] < F.col(p)) & (x["first__"] <= F.col(v)))
    asking = (versions.join(periods, e, "left").withColumn("prev_fyear", F.get(earlier, F.lit(0))[p])
              .select(e, F.col("prev_fyear").alias("key__"), F.col(v).alias("at__"),
                      F.struct(p, v, y, "prev_fyear", *ratios.RATIO_INPUTS).alias("own__")))
    terms = ratios.lagged_terms(versions.columns)
    told = versions.select(e, F.col(p).alias("key__"), F.col(v).alias("at__"),
                           F.struct(*[x.alias(f"prev__{name}") for name, x in terms.items()]).alias("told__"))
    known = Window.partitionBy(e, "key__").orderBy("at__").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    paired = (told.unionByName(asking, allowMissingColumns=True)
              .withColumn("told__", F.last("told__", ignorenulls=True).over(known)).filter("own__ IS NOT NULL"))
    out = paired.select(e, "own__.*", "told__.*").withColumns(ratios.ratio_exprs())
    return out.select(e, p, v, y, "prev_fyear", *[finite_or_null(c).alias(c) for c in COMPUTED_RATIOS])


def restatement_changes(delivery: DataFrame, spec: PanelSpec = SPEC) -> DataFrame:
    """Every item that a version changed against the one delivered just before it, with both values.

    The label counts as an item. Values that are both missing or equal, infinities included, are no change.
    ``rel_change`` is null unless both values are finite and the old one is not 0.
    """
    items = [spec.label, *DOUBLE_COLUMNS]
    before = Window.partitionBy(*spec.keys).orderBy(spec.version)
    versions = distinct_versions(delivery, items, spec).withColumn(spec.label, F.col(spec.label).cast("double"))
    versions = versions.withColumn("old__", F.lag(F.struct(*items)).over(before)).filter("old__ IS NOT NULL")
    pairs = F.array(*[F.struct(F.lit(c).alias("item"), F.col(f"old__.{c}").alias("old_value"), F.col(c).alias("new_value"))
                      for c in items])
    changed = F.filter(pairs, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    old, new = F.col("old_value"), F.col("new_value")
    return (versions.select(*spec.keys, spec.version, F.inline(changed))
            .withColumn("rel_change", F.when(is_finite(old) & is_finite(new), F.try_divide(new - old, F.abs(old)))))
