"""Written intermediate tables in the shared folder, and lookups of checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import fresh_path

#: A lookup table of at most this many short rows may be broadcast, and a list of at most this many ids.
BROADCAST_ROWS, BROADCAST_IDS = 100_000, 1_000_000


def read_documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


class Scratch:
    """Tables that one run of an operator writes, so that later steps restart from them.

    ``keep`` writes a result to a new place in the shared folder and reads it back;
    ``drop`` deletes a table that this object wrote and that nothing reads any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root, self.paths = spark, fresh_path(spark, name), {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(self.path(name))
        self.paths[name] = self.path(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        for name in names:
            where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
            where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


def with_lookup(df: DataFrame, lookup: DataFrame, key: str, rows: int) -> DataFrame:
    """Adds the lookup's columns by key, null keys included; broadcast only when it has few rows."""
    side = F.broadcast(lookup) if rows <= BROADCAST_ROWS else lookup
    side = side.withColumnRenamed(key, "_lookup_key")
    return df.join(side, df[key].eqNullSafe(F.col("_lookup_key")), "left").drop("_lookup_key")


def same_length(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose array has the most common length, the larger one of equals; arrays of other lengths can't be compared."""
    usual = rows.groupBy(F.size(column).alias("_size")).count().orderBy(F.desc("count"), F.desc("_size")).first()
    return rows.filter(F.size(column) == (usual["_size"] if usual else 0))


def pick(docs: DataFrame, ids: DataFrame, keep: bool) -> DataFrame:
    """The documents whose doc_id is in ``ids`` (keep) or is not; texts are shuffled only if there are too many ids to broadcast.

    A missing id matches a missing id.
    """
    side = (F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids).select(F.col("doc_id").alias("_picked"))
    return docs.join(side, F.col("doc_id").eqNullSafe(F.col("_picked")), "left_semi" if keep else "left_anti")
