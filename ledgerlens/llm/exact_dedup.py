"""Exact deduplication with disk-backed state that never expires.

Documents pass as a stream of fingerprints: digest of the normalised text, id
and the file that holds the text. Spark keeps one state row per digest in
RocksDB, with the smallest id, the place of that document and the number of
copies, and no watermark ever removes it. Later deliveries therefore meet every
text seen before. Where a digest was hit again, the whole texts are compared
before anything counts as a copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import BROADCAST_ROWS, Scratch, pick

#: State on disk, without space reserved ahead for each of its many partitions.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def fingerprints(docs: DataFrame, digest=sha256) -> DataFrame:
    """doc_id, digest and locator (the file holding the text, empty for rows from no file)."""
    return docs.select("doc_id", digest(normalised(F.col("text"))).alias("digest"), F.input_file_name().alias("locator"))


class DedupState:
    """Keyed state over all deliveries so far, under one checkpoint folder.

    ``advance`` reads what is new in a folder of fingerprint files and updates
    the state; after a stop it resumes where it was. ``groups`` gives the state
    as a table: digest, keep_id, locator, copies.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.checkpoint, self.updates = spark, f"{root}/state", f"{root}/updates"

    def advance(self, feed: str, schema, files_per_batch: int = 1 << 20) -> None:
        before = {name: self.spark.conf.get(name, None) for name in STATE_SETTINGS}
        for name, value in STATE_SETTINGS.items():
            self.spark.conf.set(name, value)
        try:
            stream = (self.spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(feed)
                      .groupBy("digest").agg(F.min("doc_id").alias("keep_id"),
                                             F.min_by("locator", "doc_id").alias("locator"), F.count("*").alias("copies")))
            (stream.writeStream.outputMode("update").option("checkpointLocation", self.checkpoint)
             .trigger(availableNow=True).foreachBatch(self._write).start().awaitTermination())
        finally:
            for name, value in before.items():
                if value is None:
                    self.spark.conf.unset(name)
                else:
                    self.spark.conf.set(name, value)

    def _write(self, changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{self.updates}/batch={batch}")

    def groups(self) -> DataFrame:
        """The newest state of each digest: ids only fall and counts only rise, so a repeated batch changes nothing."""
        return (self.spark.read.parquet(self.updates).groupBy("digest")
                .agg(F.min("keep_id").alias("keep_id"), F.min_by("locator", "keep_id").alias("locator"),
                     F.max("copies").alias("copies")))


def exact_duplicates(docs: DataFrame, digest=sha256) -> DataFrame:
    """One row per document: doc_id, digest, keep_id, group_size.

    Texts are equal when their normalised forms are identical; null counts as
    empty, and all empty texts are one group. The smallest doc_id of a group
    stays. Different texts with the same digest are told apart by comparing
    them in full. Repeated rows count each time. A row without an id never
    names its group, unless no row of the group has one. Other columns are
    ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "exact-dedup")
    seen = scratch.keep(fingerprints(docs, digest), "fingerprints")
    state = DedupState(spark, scratch.root)
    state.advance(scratch.path("fingerprints"), seen.schema)
    if not seen.take(1):
        return seen.select("doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(0).cast("long").alias("group_size"))
    groups = scratch.keep(state.groups().filter("copies > 1").select("digest", "keep_id", "copies"), "groups")
    sent = F.broadcast(groups) if groups.count() <= BROADCAST_ROWS else groups  # a join can split a large group's rows
    named = (seen.join(sent, "digest", "left")
             .select("doc_id", "digest", F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                     F.coalesce("copies", F.lit(1)).cast("long").alias("group_size")))
    hits = scratch.keep(named.filter("group_size > 1").select("doc_id"), "hits")
    texts = (pick(docs.select("doc_id", "text"), hits, keep=True).withColumn("text", normalised(F.col("text")))
             .withColumn("digest", digest(F.col("text"))))
    clashing = scratch.keep(texts.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
                            .filter("low != high").select("digest"), "clashes")
    if not clashing.take(1):
        return named
    same = texts.join(clashing, "digest", "left_semi")
    split = same.groupBy("text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return (named.join(clashing, "digest", "left_anti")
            .unionByName(same.join(split, "text").select("doc_id", "digest", "keep_id", "group_size")))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each distinct text, with all its columns: the row with the smallest doc_id.

    Of rows equal in id and text, one stays. A row without an id stays only if no row with an id has its text.
    Rows that share an id but not the text are judged each by its own text.
    """
    scratch = Scratch(docs.sparkSession, "distinct-texts")
    found = scratch.keep(exact_duplicates(docs), "groups")
    dropped = scratch.keep(found.filter("doc_id != keep_id").select("doc_id"), "dropped")
    unclear = scratch.keep(found.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").select("doc_id"), "unclear")
    if not unclear.take(1):
        return pick(docs, dropped, keep=False)
    staying = pick(found, unclear, keep=True).filter("doc_id <=> keep_id").select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
    judged = pick(docs, unclear, keep=True).withColumn("_compared", normalised(F.col("text")))
    judged = judged.join(staying, (sha256(F.col("_compared")) == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    return pick(pick(docs, unclear, keep=False), dropped, keep=False).unionByName(judged.dropDuplicates(["_compared"]).drop("_compared"))
