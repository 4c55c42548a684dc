"""Misstated firm-years compared with clean ones of the same year and about the same size.

Class contrasts over the whole panel mix the effect of a misstatement with that of size and year. Here each misstated
firm-year has a control, and features are compared within pairs.

Controls are found without pairing all firms of a year: cases and candidates are sorted by year and total assets,
and each case looks at the next candidate on either side. That takes one range sort, however large a year is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import nearest_values
from ledgerlens.functions.ranking import exact_quantiles
from ledgerlens.schema import PanelSpec

SPEC = PanelSpec()


def _finite(column):
    return F.abs(column) < float("inf")


def matched_pairs(panel: DataFrame, size: str = "at", spec: PanelSpec = SPEC) -> DataFrame:
    """(period, entity, control, size, control size): each misstated row with the clean row of its period nearest in size.

    Controls come from firms without any misstated row and may serve several cases; ties go to the smaller entity.
    Rows with a missing or infinite size take no part, and a case whose period has no candidate forms no pair.
    """
    e, p = spec.entity, spec.period
    rows = panel.select(e, p, F.col(size).alias("size"), (F.col(spec.label) == 1).alias("case"))
    usable, misstated = rows.filter(_finite(F.col("size"))), rows.filter("case").select(e).distinct()
    candidates = (usable.join(misstated, e, "left_anti").groupBy(p, "size").agg(F.min(e).alias("control"))
                  .select(p, "size", F.lit(None).cast(panel.schema[e].dataType).alias(e), F.struct("size", "control").alias("match")))
    line = candidates.unionByName(usable.filter("case").drop("case"), allowMissingColumns=True)
    # At equal size candidates come first, as they have no entity of their own.
    found = nearest_values(line, [p], ["size", F.asc_nulls_first(e)], "match").filter(F.col(e).isNotNull())
    side = lambda c: F.when(F.col(c).isNotNull(), F.struct(F.abs(F.col("size") - F.col(f"{c}.size")).alias("gap"),
                                                           F.col(f"{c}.control"), F.col(f"{c}.size")))
    return (found.withColumn("best", F.least(side("before_match"), side("after_match"))).filter("best IS NOT NULL")
            .select(p, e, "best.control", F.col("size").alias(size), F.col("best.size").alias(f"control_{size}")))


def matched_contrast(panel: DataFrame, pairs: DataFrame, features, spec: PanelSpec = SPEC) -> DataFrame:
    """Per feature: pairs with both values finite, how often the case is higher or lower, median difference and sign test z.

    The median is null without pairs, z without a pair that differs.
    """
    e, p = spec.entity, spec.period
    values = lambda name: panel.select(e, p, F.array(*[F.col(f).cast("double") for f in features]).alias(name))
    both = (pairs.select(p, e, "control").join(values("own"), [e, p])
            .join(values("other").withColumnRenamed(e, "control"), ["control", p]))
    names = F.array(*[F.lit(f) for f in features])
    long = (both.select(F.explode(F.arrays_zip(names.alias("feature"), "own", "other")).alias("v")).select("v.*")
            .filter(_finite(F.col("own")) & _finite(F.col("other")))
            .select("feature", F.signum(F.col("own") - F.col("other")).alias("sign"), (F.col("own") - F.col("other")).alias("diff")))
    counts = long.groupBy("feature").agg(F.count("*").alias("pairs"), F.count_if(F.col("sign") > 0).alias("higher"), F.count_if(F.col("sign") < 0).alias("lower"))
    medians = exact_quantiles(long, ["feature"], "diff", {"median_diff": 0.5}).select("feature", "median_diff")
    order = panel.sparkSession.createDataFrame(list(enumerate(features)), "position int, feature string")
    return (order.join(counts, "feature", "left").join(medians, "feature", "left").fillna(0, ["pairs", "higher", "lower"])
            .orderBy("position")
            .select("feature", "pairs", "higher", "lower", "median_diff",
                    F.try_divide(F.col("higher") - F.col("lower"), F.sqrt(F.col("higher") + F.col("lower"))).alias("z")))
