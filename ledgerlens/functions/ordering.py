"""Positions and running sums in a total order, with work that spreads at any size.

Rows are dealt to range partitions by the wanted order, sorted there and written once. A row's position
is then its place in its partition plus the rows of all earlier partitions. Equal values
spread over partitions by the columns that break ties, so no task holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.tables import materialize

#: Bits of a place that count rows within a partition.
ROW_BITS = 33
PART, PLACE = "_part", "_place"


def in_order(df: DataFrame, *order: Column | str) -> DataFrame:
    """The rows written in the given order, with _part, which rises with the order, and _place within all."""
    rows = (df.repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn(PLACE, F.monotonically_increasing_id()))
    return materialize(rows, "ordered").withColumn(PART, F.shiftright(PLACE, ROW_BITS))


def numbered(df: DataFrame, *order: Column | str, name: str = "rank") -> DataFrame:
    """Adds each row's position from 1 in the given order over the whole table."""
    rows = in_order(df, *order)
    earlier = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    before = (rows.groupBy(PART).agg(F.count("*").alias("_rows"))
              .select(PART, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    place = F.col(PLACE).bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return (rows.join(F.broadcast(before), PART)
            .withColumn(name, F.col("_before") + place + 1).drop(PART, PLACE, "_before"))


def running_totals(df: DataFrame, group: list[str], order: list[Column | str], sums: list[str]) -> DataFrame:
    """Adds cum_<c> for each summed column: its total over the row and all earlier rows of its group.

    Groups with a null key are groups of their own. Two rows that are equal in the whole order take either place.
    """
    rows = in_order(df, *group, *order)
    upto = Window.partitionBy(PART, *group).orderBy(PLACE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*group).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    keys = [f"_key{i}" for i in range(len(group))]
    # A partition holds neighbouring groups, so this table has about as many rows as partitions and groups together.
    before = (rows.groupBy(PART, *group).agg(*[F.sum(c).alias(f"_sum_{c}") for c in sums])
              .select(F.col(PART).alias("_p"), *[F.col(g).alias(k) for g, k in zip(group, keys)],
                      *[F.coalesce(F.sum(f"_sum_{c}").over(earlier), F.lit(0)).alias(f"_before_{c}") for c in sums]))
    same = F.col(PART) == F.col("_p")
    for g, k in zip(group, keys):
        same &= F.col(g).eqNullSafe(F.col(k))
    ran = rows.withColumns({f"cum_{c}": F.sum(c).over(upto) for c in sums})
    return (ran.join(before, same).withColumns({f"cum_{c}": F.col(f"cum_{c}") + F.col(f"_before_{c}") for c in sums})
            .drop(PART, PLACE, "_p", *keys, *[f"_before_{c}" for c in sums]))


def nearest_values(df: DataFrame, group: list[str], order: list[Column | str], value: str) -> DataFrame:
    """Adds before_<value> and after_<value>: the last non-null value up to the row and the first one from it on, in its group.

    Group keys must not be null.
    """
    rows = in_order(df, *group, *order)
    place = F.when(F.col(value).isNotNull(), F.col(PLACE))
    last = lambda column, key, by, end: F.last(column, ignorenulls=True).over(
        Window.partitionBy(*by).orderBy(key).rowsBetween(Window.unboundedPreceding, end))
    # As in running_totals: about as many rows as partitions and groups together.
    ends = (rows.groupBy(PART, *group).agg(F.max_by(value, place).alias("_last"), F.min_by(value, place).alias("_first"))
            .select(PART, *group, last("_last", F.asc(PART), group, -1).alias("_earlier"),
                    last("_first", F.desc(PART), group, -1).alias("_later")))
    near = rows.withColumns({"_up": last(value, F.asc(PLACE), [PART, *group], 0), "_on": last(value, F.desc(PLACE), [PART, *group], 0)})
    return (near.join(F.broadcast(ends), [PART, *group])
            .withColumns({f"before_{value}": F.coalesce("_up", "_earlier"), f"after_{value}": F.coalesce("_on", "_later")})
            .drop(PART, PLACE, "_up", "_on", "_earlier", "_later"))
