"""Token totals by source, language and tokenizer version, maintained from changes.

A change carries a sign: +1 adds a document's count and -1 takes it back. An
insert is one +1 row, a delete one -1 row and a revised count both. Totals are
sums of signed counts, so a batch costs only its own rows. A batch takes effect when
its marker file is created, which fails for the second writer. Repeated, failed or
concurrent commits of one batch therefore count once.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import list_children, read_text

#: How the byte-level ranks of a .tiktoken file split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ("source", "lang", "tokenizer")


def count_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, source, lang, tokenizer (the ranks file's name) and tokens of each text; null counts 0."""
    version = os.path.basename(ranks_path).removesuffix(".tiktoken")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import base64

        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encode = tiktoken.Encoding(version, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        for rows in batches:
            counts = [len(encode(text.as_py() or "")) for text in rows.column("text")]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), rows.column(2), pa.array([version] * rows.num_rows, pa.string()),
                 pa.array(counts, pa.int64())], ["doc_id", "source", "lang", "tokenizer", "tokens"])

    kinds = dict(docs.dtypes)
    return docs.select("doc_id", "source", "lang", "text").mapInArrow(
        run, f"doc_id {kinds['doc_id']}, source {kinds['source']}, lang {kinds['lang']}, tokenizer string, tokens long")


def inserts(counts: DataFrame) -> DataFrame:
    return counts.withColumn("sign", F.lit(1))


def deletes(counts: DataFrame) -> DataFrame:
    return counts.withColumn("sign", F.lit(-1))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    return deletes(before).unionByName(inserts(after))


class TokenRollup:
    """Signed totals of committed batches under one folder of the shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def commit(self, changes: DataFrame, batch_id: int | str) -> bool:
        """Adds a batch of signed counts; False, and no effect, if it was committed before.

        ``changes`` has source, lang, tokenizer, tokens and sign. A null source or
        language is a key of its own, and null tokens count 0.
        """
        if str(batch_id) in list_children(self.spark, f"{self.root}/commits"):
            return False
        written = f"deltas/{batch_id}-{uuid.uuid4().hex}"
        (changes.groupBy(*KEYS).agg(F.sum("sign").cast("long").alias("documents"),
                                    F.sum(F.col("sign") * F.coalesce("tokens", F.lit(0))).cast("long").alias("tokens"))
         .write.parquet(f"{self.root}/{written}"))
        return self._mark(batch_id, written)

    def _mark(self, batch_id: int | str, written: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        marker = jvm.org.apache.hadoop.fs.Path(f"{self.root}/commits/{batch_id}")
        files = marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        try:
            out = files.create(marker, False)
        except Exception:
            if files.exists(marker):
                return False
            raise
        out.write(bytearray(written.encode()))
        out.close()
        return True

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, documents, tokens; keys whose documents are all gone are left out."""
        batches = [read_text(self.spark, f"{self.root}/commits/{b}") for b in list_children(self.spark, f"{self.root}/commits")
                   if not b.startswith(".")]
        schema = "source string, lang string, tokenizer string, documents long, tokens long"
        if not batches:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).parquet(*[f"{self.root}/{b}" for b in batches])
                .groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .filter("documents != 0 or tokens != 0"))
