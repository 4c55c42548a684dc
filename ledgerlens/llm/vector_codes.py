"""Compressing vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are refined in rounds, as in k-means. Distances from every part to a few fixed pivots are worked out once and
stored. Each round only needs the distances from pivots to entries: by the triangle inequality, the
largest difference of the two bounds a part's distance to an entry from below. The entry with the lowest bound is tried first,
and exact whole-number distances are computed only for groups of entries with a bound below the best one found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import Scratch, same_length, with_lookup

PIVOTS = 8
#: Entries tried at once, and vectors handled at once.
TRIED, ROWS = 16, 2048
#: Components from this size on have squares that do not fit in 64 bits when added up.
TOO_LARGE = 1 << 26


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance from each row of a to each row of b."""
    return np.sqrt(np.stack([np.square(a - point).sum(axis=1) for point in b], axis=1).astype(np.float64))


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry, the lower one of equals, and the exact squared distance."""
    entry_pivots = distances(entries, pivots)
    bound = np.zeros((len(parts), len(entries)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, p, None] - entry_pivots[None, :, p]), out=bound)
    bound = np.square(np.maximum(bound * (1 - 1e-12) - 1e-5, 0))  # square roots are rounded
    found = bound.argmin(axis=1)
    best = np.square(parts - entries[found]).sum(axis=1)
    part_squares, entry_squares = np.square(parts).sum(axis=1), np.square(entries).sum(axis=1)
    # neighbours have similar bounds, so a part often skips all entries of a group
    for group in np.array_split(np.argsort(entry_pivots[:, 0], kind="stable"), -(-len(entries) // TRIED)):
        group = np.sort(group)
        live = np.flatnonzero(bound[:, group].min(axis=1) <= best)
        exact = part_squares[live, None] + entry_squares[group] - 2 * (parts[live] @ entries[group].T)
        at = exact.argmin(axis=1)
        low, index = exact[np.arange(len(live)), at], group[at]
        better = (low < best[live]) | ((low == best[live]) & (index < found[live]))
        best[live[better]], found[live[better]] = low[better], index[better]
    return found, best


def whole_parts(rows: DataFrame, vector: Column, scale: int, parts: int) -> DataFrame:
    """vec_id, label and v, each component as floor(scale * x), with zeros added until ``parts`` equal parts fit.

    Left out are vectors that are null, empty or of another length than most, and those with a component that
    is null, not finite or too large for exact sums of squares.
    """
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < TOO_LARGE))
    kept = rows.filter(fine & (F.size(vector) > 0)).select("vec_id", "label", numbers.alias("v"))
    room = F.array_repeat(F.lit(0).cast("long"), F.pmod(-F.size("v"), F.lit(parts)))
    return same_length(kept, "v").withColumn("v", F.concat("v", room))


def _cut(rows: pa.RecordBatch, parts: int) -> np.ndarray:
    """The vectors of a batch as an array of rows x parts x components."""
    return rows.column("v").flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, parts, -1)


def _assigned(rows: pa.RecordBatch, books: np.ndarray, pivots: np.ndarray) -> Iterator[tuple]:
    """Yields (rows, parts, entry of each part, squared distance of each part) for blocks of a batch."""
    for at in range(0, rows.num_rows, ROWS):
        own = rows.slice(at, ROWS)
        cut = _cut(own, len(books))
        known = np.frombuffer(b"".join(own.column("pivots").to_pylist()), np.float64).reshape(len(cut), len(books), -1)
        found = [nearest(cut[:, p], known[:, p], books[p], pivots[p]) for p in range(len(books))]
        yield own, cut, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _refined(vectors: DataFrame, books: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry is the floored mean of the parts nearest to it."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for rows in batches:
            for _, cut, found, _ in _assigned(rows, books, pivots):
                slot = (found + np.arange(parts) * entries).ravel()
                order = np.argsort(slot, kind="stable")
                used, first = np.unique(slot[order], return_index=True)
                total[used] += np.add.reduceat(cut.reshape(-1, width)[order], first, axis=0)
                count += np.bincount(slot, minlength=len(count))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
                                         ["slot", "n", "total"])

    sums = (vectors.select("v", "pivots").mapInArrow(run, "slot long, n long, total array<long>")
            .groupBy("slot").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(width)]).alias("total")))
    books = books.reshape(-1, width).copy()
    for row in sums.collect():
        books[row.slot] = np.array(row.total) // row.n
    return books.reshape(parts, entries, width)


def compress(rows: DataFrame, vector: Column, scale: int = 1024, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 of every usable vector (see ``whole_parts``).

    ``rows`` has vec_id and label. The codebooks start as the parts of the vectors with the smallest ids (at most ``entries``, up to 256) and
    are refined ``rounds`` times; entries that no part is nearest to stay as they are. ``code`` has two hex digits for each part,
    ``error`` is the squared distance to the coded vector, ``label_error`` its sum over rows with an equal label, null
    labels counting together. Repeated rows are coded each time, and an empty table gives an empty result.
    """
    scratch = Scratch(rows.sparkSession, "vector-codes")
    whole = whole_parts(rows, vector, scale, parts)
    first = whole.orderBy("vec_id", "v").limit(entries).select("v").collect()
    width = len(first[0].v) // parts if first else 1
    books = np.array([r.v for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    pivots = books[:, ::max(1, books.shape[1] // PIVOTS)][:, :PIVOTS]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = _cut(batch, parts)
            known = np.stack([distances(cut[:, p], pivots[p]) for p in range(parts)], axis=1)
            yield batch.append_column("pivots", pa.array([k.tobytes() for k in known], pa.binary()))

    kinds = ", ".join(f"{name} {kind}" for name, kind in whole.dtypes)
    vectors = scratch.keep(whole.mapInArrow(measure, f"{kinds}, pivots binary"), "vectors")
    for _ in range(rounds if first else 0):
        books = _refined(vectors, books, pivots)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, _, found, error in _assigned(batch, books, pivots):
                yield pa.RecordBatch.from_arrays(
                    [own.column("vec_id"), own.column("label"), pa.array([c.tobytes().hex() for c in found.astype(np.uint8)]),
                     pa.array(error.sum(axis=1))], ["vec_id", "label", "code", "error"])

    kinds = dict(rows.dtypes)
    coded = scratch.keep(vectors.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"), "codes")
    by_label = scratch.keep(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "labels")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (with_lookup(coded, by_label, "label", by_label.count())
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
