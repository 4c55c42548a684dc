"""Exact quantiles, ranks and running sums of any number of rows, without a task that holds a whole group.

Quantiles take two passes over the values, which are written before unless they come from a table. The first counts values in narrow bins and so finds the
bin that holds each wanted position. The second counts the distinct values of these bins only, which
fixes the position exactly. Running sums and ranks use range partitions with offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import running_totals
from ledgerlens.sources.tables import materialize

#: Bins that a doubling of the value passes through; a bin's ends differ by less than 0.3 %.
BINS = 256


def _bin(x: Column) -> Column:
    """Number of a value's bin; it never falls as the value rises. Infinities have the outermost bins."""
    size = F.least(F.floor(F.log2(F.abs(x)) * BINS).cast("double"), F.lit(1025.0 * BINS)) + 1100 * BINS
    return F.when(x == 0, F.lit(0)).otherwise(F.signum(x) * size).cast("int")


def value_counts(df: DataFrame, group_cols, value_col: str, extra_sums: dict | None = None) -> DataFrame:
    """Counts per distinct non-NULL value within each group (map-side combined)."""
    aggs = [F.count(F.lit(1)).alias("c")]
    for name, expr in (extra_sums or {}).items():
        aggs.append(F.sum(expr).alias(name))
    return df.filter(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(*aggs)


def running_sums(vals: DataFrame, group_cols, order_col: str, sum_cols, tiebreak=()) -> DataFrame:
    """Adds cum_<c>: inclusive running sum of each sum column in ascending order of ``order_col``, then ``tiebreak``."""
    return running_totals(materialize(vals, "values"), list(group_cols), [order_col, *tiebreak], list(sum_cols))


def neighbours(df: DataFrame, group_cols, value_col: str, probs: dict[str, float], stored: bool = False) -> DataFrame:
    """(group..., name, n, low, high, part): the two values around each quantile's position q * (n - 1), and the part of the way between.

    Groups without non-NULL values do not appear. Group keys must not be NULL. The values are written first, unless they are ``stored``
    already, that is, come straight from a written table.
    """
    g, value = list(group_cols), F.col(value_col)
    values = df.filter(value.isNotNull()).select(*g, value_col)
    values = (values if stored else materialize(values, "values")).withColumn("bin__", _bin(value))
    rising = lambda *order: Window.partitionBy(*g, *order[:-1]).orderBy(order[-1])
    spots = F.array(*[F.struct(F.lit(k).alias("name"), (F.lit(float(q)) * (F.col("n") - 1)).alias("at")) for k, q in probs.items()])
    holds = lambda at: (F.col("upto__") > at) & (F.col("upto__") - F.col("c__") <= at)
    bins = (values.groupBy(*g, "bin__").agg(F.count(F.lit(1)).alias("c__"))
            .withColumns({"upto__": F.sum("c__").over(rising("bin__")), "n": F.sum("c__").over(Window.partitionBy(*g))})
            .withColumn("s__", F.explode(F.filter(spots, lambda s: holds(F.floor(s["at"])) | holds(F.ceil(s["at"])))))
            .select(*g, "bin__", "n", (F.col("upto__") - F.col("c__")).alias("before__"), "s__.name", "s__.at"))
    # A few bins for each group and quantile, so the values stay where they are.
    near = (values.join(F.broadcast(bins), [*g, "bin__"]).groupBy(*g, "bin__", "n", "before__", "name", "at", value_col).agg(F.count(F.lit(1)).alias("c__"))
            .withColumn("upto__", F.sum("c__").over(rising("name", "bin__", value_col)) + F.col("before__")))
    return (near.groupBy(*g, "name", "n", "at")
            .agg(F.max(F.when(holds(F.floor("at")), value)).alias("low"), F.max(F.when(holds(F.ceil("at")), value)).alias("high"))
            .withColumn("part", F.col("at") - F.floor("at")).drop("at"))


def between(low: Column, high: Column, part: Column) -> Column:
    """Linear interpolation that keeps equal and infinite neighbours as they are."""
    return F.when((part == 0) | (low == high), low).otherwise(low + (high - low) * part)


def exact_quantiles(df: DataFrame, group_cols, value_col: str, probs: dict[str, float]) -> DataFrame:
    """Linearly interpolated quantiles (position q * (n - 1) from 0) per group, plus n.

    Groups without non-NULL values do not appear; callers left-join their group list.
    """
    value = between(F.col("low"), F.col("high"), F.col("part"))
    return (neighbours(df, group_cols, value_col, probs).groupBy(*group_cols, "n")
            .agg(*[F.max(F.when(F.col("name") == k, value)).alias(k) for k in probs]))


def ordinal_rank(df: DataFrame, group_cols, order_col: str, tiebreak=(), descending=False, name: str = "rank") -> DataFrame:
    """Position from 1 in the given order; ties in ``order_col`` are broken by ``tiebreak``.

    Descending order on the value is ascending order on its negation. Tie-break
    columns stay ascending. Rows with a NULL value are left out.
    """
    base = df.filter(F.col(order_col).isNotNull()).withColumns(
        {"key__": -F.col(order_col) if descending else F.col(order_col), "one__": F.lit(1)})
    ranked = running_sums(base, group_cols, "key__", ["one__"], tiebreak)
    return ranked.withColumn(name, F.col("cum_one__").cast("int")).drop("key__", "one__", "cum_one__")
