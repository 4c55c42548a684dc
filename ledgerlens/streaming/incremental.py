"""Incremental enrichment and scoring of a streamed firm-year delivery.

Tables are kept in buckets of firms. Each micro-batch is merged into the state
(latest delivery per firm-year plus the delivery times seen) of the buckets it
touches, and only these buckets are written anew, with their ratios and scores;
a firm's ratios depend on its own rows alone. Batch b derives its buckets from
those before b and the batch, so a batch replayed after a restart rewrites the
same ones: with the stream's own checkpoint this gives exactly-once results.
"""

from __future__ import annotations

from typing import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import panel as panel_ops
from ledgerlens.operators import ratios
from ledgerlens.schema import COMPUTED_RATIOS, PANEL_COLUMNS, PanelSpec, firm_years_schema
from ledgerlens.sources.tables import list_children, remove_folder

SPEC = PanelSpec()
#: Buckets of firms; a large panel needs more, so that one bucket is quickly rewritten. Fixed for a root folder.
BUCKETS = 64
#: Every batch rewrites the buckets it touches, so a backlog is taken in batches of this many bytes however many files it lies in.
BATCH_SIZE = 4 << 30


class BucketedTable:
    """A table in folders by batch and bucket, of which the newest batch of each bucket counts."""

    def __init__(self, root: str, name: str, buckets: int = BUCKETS, spec: PanelSpec = SPEC):
        self.root, self.name, self.buckets, self.spec = root, name, buckets, spec
        self.written: dict[str, list[str]] = {}  # folders of each bucket that this object wrote, oldest first

    def bucket(self):
        return F.pmod(F.xxhash64(self.spec.entity), F.lit(self.buckets)).cast("int")

    def folders(self, spark: SparkSession, before: int | None = None) -> dict[str, str]:
        """The current folder of each bucket, from complete batches, optionally older than one.

        The state lists every bucket of a batch, so one without rows in this table hides its older rows.
        """
        newest: dict[str, str | None] = {}
        for batch in list_children(spark, f"{self.root}/{self.name}"):
            own = list_children(spark, f"{self.root}/{self.name}/{batch}")
            if "_SUCCESS" in own and (before is None or int(batch.removeprefix("batch=")) < before):
                newest |= {b: f"{self.root}/{self.name}/{batch}/{b}" if b in own else None
                           for b in list_children(spark, f"{self.root}/state/{batch}") if b.startswith("bucket=")}
        return {b: path for b, path in newest.items() if path}

    def read(self, spark: SparkSession, buckets: Iterable[int] | None = None, before: int | None = None) -> DataFrame | None:
        """The current rows of all or some buckets; None where there are none."""
        found = self.folders(spark, before)
        wanted = found if buckets is None else [f"bucket={b}" for b in buckets]
        paths = [found[b] for b in wanted if b in found]
        return spark.read.parquet(*paths) if paths else None

    def write(self, rows: DataFrame, batch: int) -> DataFrame:
        """Replaces the buckets of ``rows`` and returns them as written."""
        spark, path = rows.sparkSession, f"{self.root}/{self.name}/batch={batch:09d}"
        (rows.withColumn("bucket", self.bucket()).repartition("bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(path))
        new = [b for b in list_children(spark, path) if b.startswith("bucket=")]
        for b in new:
            self.written.setdefault(b, []).append(f"{path}/{b}")
        return spark.read.parquet(*[f"{path}/{b}" for b in new]) if new else spark.createDataFrame([], rows.schema)

    def forget(self, spark: SparkSession) -> None:
        """Removes what this object wrote and has replaced twice; a replay of the last batch needs the version before it."""
        for b, paths in self.written.items():
            for path in paths[:-2]:
                remove_folder(spark, path)
            self.written[b] = paths[-2:]


def delivery_stream(spark: SparkSession, path_glob: str, files_per_batch: int | None = None) -> DataFrame:
    """The firm-year delivery read as a stream with the declared schema, in batches of a number of files or of ``BATCH_SIZE``."""
    limit = ("maxBytesPerTrigger", BATCH_SIZE) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(firm_years_schema()).option(*limit).parquet(path_glob)


class IncrementalEnrichment:
    """foreachBatch handler keeping the merge state and the enriched panel.

    ``on_enriched(spark, enriched, batch_id)`` may follow each batch with the
    enriched rows of the buckets it touched (used to keep scores current).
    """

    def __init__(self, root: str, spec: PanelSpec = SPEC, buckets: int = BUCKETS,
                 on_enriched: Callable[[SparkSession, DataFrame, int], None] | None = None):
        self.spec, self.on_enriched = spec, on_enriched
        self.state, self.enriched = (BucketedTable(root, name, buckets, spec) for name in ("state", "enriched"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = [r["b"] for r in batch.select(self.state.bucket().alias("b")).distinct().collect()]
        if not touched:
            return
        state = panel_ops.collapse_versions(batch, self.spec)
        before = self.state.read(spark, touched, before=batch_id)
        if before is not None:
            state = panel_ops.merge_states(before, state, self.spec)
        current = panel_ops.finalize_state(self.state.write(state, batch_id), self.spec)
        base = [c for c in PANEL_COLUMNS if c in current.columns]
        enriched = self.enriched.write(
            ratios.add_forensic_ratios(current.select(*base, self.spec.version), self.spec), batch_id)
        if self.on_enriched is not None:
            self.on_enriched(spark, enriched, batch_id)
        self.state.forget(spark)
        self.enriched.forget(spark)


def run_stream(stream: DataFrame, handler, checkpoint: str) -> None:
    """Processes everything available now, then stops; progress lives in ``checkpoint``."""
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def enriched_result(spark: SparkSession, root: str, spec: PanelSpec = SPEC) -> DataFrame:
    """The final enriched table: key, label, kept delivery time and the ten ratios."""
    rows = BucketedTable(root, "enriched", spec=spec).read(spark)
    if rows is None:
        raise RuntimeError(f"no batch has been processed under {root}")
    return rows.select(spec.entity, spec.period, spec.label, spec.version, *COMPUTED_RATIOS)


class ScoreUpdater:
    """Keeps a scores table current from the enriched rows of each batch's buckets."""

    def __init__(self, root: str, score_fn: Callable[[DataFrame], DataFrame], spec: PanelSpec = SPEC, buckets: int = BUCKETS):
        self.scores, self.score_fn, self.schema = BucketedTable(root, "scores", buckets, spec), score_fn, None

    def __call__(self, spark: SparkSession, changed: DataFrame, batch_id: int) -> None:
        fresh = self.score_fn(changed)
        self.schema = fresh.schema
        self.scores.write(fresh, batch_id)
        self.scores.forget(spark)

    def result(self, spark: SparkSession) -> DataFrame:
        """All current scores; empty when no delivered row is one to score."""
        rows = self.scores.read(spark)
        if rows is None and self.schema is None:
            raise RuntimeError(f"no batch has been scored under {self.scores.root}")
        return spark.createDataFrame([], self.schema) if rows is None else rows
