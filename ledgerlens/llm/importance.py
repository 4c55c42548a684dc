"""Importance resampling: drawing the documents whose words look like those of a target text set.

The words of both sets are counted in hashed buckets. A bucket's gain is the log ratio of its share in the
target to its share in the corpus, and a document weighs the mean gain of its words. Adding seeded
Gumbel noise and keeping the highest scores draws documents without replacement in proportion to
the exponential of their weights.

A batch's texts are joined with a separator byte that no text can hold. One pattern pass over the joined bytes finds all
words and separators, and runs of words that a separator parts are masked by the separators' places.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import numbered
from ledgerlens.llm.tables import Scratch
from ledgerlens.llm.words import slices, text_bytes

#: Never occurs in UTF-8.
SEPARATOR = 0xFF
#: Words are digits, lower-case letters and everything beyond ASCII.
TOKEN = re.compile(rb"\xff|[0-9a-z\x80-\xfe]+")
BATCH_BYTES = 4 << 20


class _Buckets(dict):
    """The bucket of each word run met so far; -1 for the separator."""

    MOST = 1 << 19

    def __init__(self, buckets: int):
        super().__init__({bytes([SEPARATOR]): -1})
        self.buckets = buckets

    def __missing__(self, run: bytes) -> int:
        if len(self) < self.MOST:
            self[run] = zlib.crc32(run) % self.buckets
            return self[run]
        return zlib.crc32(run) % self.buckets


class WordRuns:
    """Finds the bucket and text of every run of 1 to ``longest`` consecutive words of a batch."""

    def __init__(self, longest: int, buckets: int):
        self.longest, self.bucket = longest, _Buckets(buckets)

    def read(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bucket and text number of every run, and the words of each text."""
        data, at = text_bytes(column)
        found = TOKEN.findall(np.insert(data, at[1:], SEPARATOR).tobytes().lower())
        own = np.fromiter(map(self.bucket.__getitem__, found), np.int64, len(found))
        ends = np.flatnonzero(own < 0)
        text = np.searchsorted(ends, np.arange(len(found) + 1))
        buckets, texts = [own[own >= 0]], [text[:-1][own >= 0]]
        for size in range(2, self.longest + 1):
            whole = text[size:] == text[:-size]  # no separator inside
            runs = map(b" ".join, zip(*(found[k:] for k in range(size))))
            every = np.fromiter(map(self.bucket.__getitem__, runs), np.int64, len(whole))
            buckets.append(every[whole])
            texts.append(text[:-size][whole])
        return np.concatenate(buckets), np.concatenate(texts), np.diff(ends, prepend=-1) - 1


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many word runs of all texts fall in each bucket; tasks add up their own before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, total = WordRuns(longest, buckets), np.zeros(buckets, np.int64)
        for rows in batches:
            for part in slices(rows, "text", BATCH_BYTES):
                total += np.bincount(reader.read(part.column("text"))[0], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counts, found = np.zeros(buckets, np.int64), texts.select("text").mapInArrow(run, "bucket long, n long")
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 x the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    size = len(corpus)
    share = ((target + 1.0) * float(corpus.sum() + size)) / ((corpus + 1.0) * float(target.sum() + size))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """doc_id, n_words, n_features (word runs) and weight, their mean gain rounded down (0 without any)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordRuns(longest, len(gains))
        for rows in batches:
            for part in slices(rows, "text", BATCH_BYTES):
                bucket, text, words = reader.read(part.column("text"))
                runs = np.bincount(text, minlength=len(words))
                total = np.bincount(text, gains[bucket], len(words)).astype(np.int64)  # whole numbers, exact in doubles
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words), pa.array(runs), pa.array(total // np.maximum(runs, 1))],
                    ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document; undrawn ones have no rank.

    Draws ``percent`` of the documents with at least ``least_words`` words, highest scores first and ties to smaller ids.
    Both tables have ``text``; null counts as empty. Documents without an id share one noise value, repeated rows are
    weighed and drawn each time, other columns are ignored. An empty target makes rare words weigh more
    than frequent ones, and an empty table of documents gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    weighed = weigh(docs, gains, longest).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    weighed = Scratch(docs.sparkSession, "importance").keep(weighed.withColumn("_may", F.col("n_words") >= least_words), "weights")
    drawn = weighed.filter("_may").count() * percent // 100
    placed = numbered(weighed, F.desc("_may"), F.desc("score"), F.asc_nulls_last("doc_id"))
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
