"""Toxicity by multiple-instance learning: labels of documents, scores of sentences.

A sentence has a logistic score from its words and their beginnings, which inflected forms share. A document is toxic unless none of
its sentences is, so its score is the noisy-or of theirs. Fitting that score to
document labels tells which sentences cause a label, though no sentence was ever labelled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import WordHasher, mix, text_bytes

BUCKETS = 1 << 18
SENTENCE_END = b".!?\n"
#: Everything in ASCII but letters and digits parts words.
BETWEEN = bytes(b for b in range(128) if not chr(b).isalnum())
#: Bytes of the word beginnings that count beside whole words; at most 7.
STEMS = (4, 6)
#: Most toxic and most clean documents that a model is fitted to.
SAMPLE_DOCS = 2_500


class SentenceWords:
    """Word buckets of a batch of texts and the sentence each word is in."""

    def __init__(self):
        self.hasher = WordHasher(between=BETWEEN)

    def read(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yields (first row, end row, buckets and sentence of each word, first word of each row, first byte of each word).

        A word has a bucket of its own and one for each beginning; a word too short for one repeats its own.
        Sentences are numbered through the rows of a part; a repeated word of a sentence counts once when scored.
        """
        data, at = text_bytes(column)
        ends = np.zeros(256, bool)
        ends[list(SENTENCE_END)] = True
        for row, end, hashes, before, start, stop in self.hasher.segments(column):
            own = data[at[row]:at[end]]
            passed = np.cumsum(ends[own])
            place = passed[start] if len(start) else start
            new = np.diff(place, prepend=-1) != 0
            new[before[:-1][before[:-1] < before[1:]]] = True
            buckets = [hashes]
            for size in STEMS:
                stem = np.full(len(start), size, np.uint64)
                for k in range(size):
                    letter = own[np.minimum(start + k, len(own) - 1)].astype(np.uint64)
                    letter += np.where((letter >= 65) & (letter <= 90), np.uint64(32), np.uint64(0))
                    stem = stem << np.uint64(8) | letter
                buckets.append(np.where(stop - start > size, mix(stem), hashes))
            yield row, end, (np.stack(buckets, axis=1) % np.uint64(BUCKETS)).astype(np.int64), np.cumsum(new) - 1, before, start


def once_per_sentence(bucket: np.ndarray, sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and sentence of each word and beginning, without repeats within a sentence."""
    pair = np.unique(sentence[:, None] * BUCKETS + bucket)
    return pair % BUCKETS, pair // BUCKETS


@dataclass
class ToxicityModel:
    """Weight per word bucket, and the bias of a sentence."""

    weights: np.ndarray
    bias: float

    def hazards(self, bucket: np.ndarray, sentence: np.ndarray, sentences: int) -> np.ndarray:
        """-log(1 - score) of each sentence; a document's hazards add up."""
        return np.logaddexp(0, self.bias + np.bincount(sentence, self.weights[bucket], sentences))


def fit(bucket: np.ndarray, sentence: np.ndarray, doc_of: np.ndarray, label: np.ndarray, weight: np.ndarray,
        steps: int = 150, rate: float = 0.1, shrink: float = 1e-4) -> ToxicityModel:
    """Maximises the weighted likelihood of the labels under noisy-or with Adam and soft-thresholded weights.

    ``doc_of`` gives each sentence's document, ``weight`` how many documents each one stands for.
    """
    docs, sentences, weight = len(label), len(doc_of), weight / max(weight.sum(), 1)
    names, column = np.unique(bucket, return_inverse=True)
    share = max(float(label @ weight), 1e-4)
    theta = np.append(np.zeros(len(names)), np.log(share * docs / max(sentences, 1)))
    first, second = np.zeros((2, len(theta)))
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(sentence, theta[:-1][column], sentences)
        total = np.bincount(doc_of, np.logaddexp(0, z), docs)
        slope = np.where(label == 1, -1 / np.expm1(np.clip(total, 1e-9, 50)), 1.0) * weight
        pull = slope[doc_of] / (1 + np.exp(-np.clip(z, -50, 50)))
        gradient = np.append(np.bincount(column, pull[sentence], len(names)), pull.sum())
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        scale = rate / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
        theta -= scale * first / (1 - 0.9 ** step)
        theta[:-1] = np.sign(theta[:-1]) * np.maximum(np.abs(theta[:-1]) - scale[:-1] * shrink, 0)
    weights = np.zeros(BUCKETS, np.float32)
    weights[names] = theta[:-1]
    return ToxicityModel(weights, float(theta[-1]))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCS, least_docs: int = 3, **settings: float) -> ToxicityModel:
    """Fits the model to at most ``sample`` toxic and as many clean documents, chosen by a hash of their ids.

    ``labels`` has doc_id and toxic (0 or 1; rows with another value or null are skipped). Each class weighs as much as all its labels together.
    Only word buckets reach the driver, and those found in fewer than ``least_docs`` documents get no weight.
    Without labelled documents every sentence scores near 0.
    """
    labels = labels.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic")).dropna().filter("toxic IN (0, 1)")
    classes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chosen = [labels.filter(F.col("toxic") == c).orderBy(F.xxhash64("_id"), "_id").limit(sample) for c in (0, 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = SentenceWords()
        for rows in batches:
            for row, end, bucket, sentence, before, _ in reader.read(rows.column("text")):
                words, where = [], []
                for a, b in zip(before[:-1], before[1:]):
                    own, place = once_per_sentence(bucket[a:b], sentence[a:b] - (sentence[a] if a < b else 0))
                    words.append(own.astype(np.int32).tobytes())
                    where.append(place.astype(np.int32).tobytes())
                yield pa.RecordBatch.from_arrays([rows.column("toxic").slice(row, end - row),
                                                  pa.array(words, pa.binary()), pa.array(where, pa.binary())],
                                                 ["toxic", "words", "sentences"])

    found = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionAll(chosen[1])), F.col("doc_id") == F.col("_id"))
             .select("text", "toxic").mapInArrow(run, "toxic int, words binary, sentences binary").toArrow())
    toxic = found["toxic"].to_numpy()
    weight = np.array([classes.get(c, 0) / max((toxic == c).sum(), 1) for c in (0, 1)])[toxic]
    spread, read = np.zeros(BUCKETS, np.int32), lambda column: (np.frombuffer(x.as_py(), np.int32) for x in found[column])
    for words in read("words"):
        spread[np.unique(words)] += 1
    used, places, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], np.zeros(len(toxic), np.int64)
    for k, (words, place) in enumerate(zip(read("words"), read("sentences"))):
        frequent = spread[words] >= least_docs
        used.append(words[frequent])
        places.append(place[frequent] + np.int32(sizes[:k].sum()))
        sizes[k] = place[-1] + 1 if len(place) else 0
    doc_of = np.repeat(np.arange(len(sizes)), sizes)
    return fit(np.concatenate(used), np.concatenate(places), doc_of, toxic, weight, **settings)


def _scored(model: ToxicityModel, column: pa.Array, reader: SentenceWords) -> Iterator[tuple]:
    """Yields (first row, end row, text scores), then per sentence its hazard, first word and row, then words before each row and first bytes."""
    for row, end, bucket, sentence, before, start in reader.read(column):
        sentences = int(sentence[-1]) + 1 if len(sentence) else 0
        hazard = model.hazards(*once_per_sentence(bucket, sentence), sentences)
        first = np.searchsorted(sentence, np.arange(sentences + 1))
        owner = np.searchsorted(before, first[:-1], "right") - 1
        yield row, end, -np.expm1(-np.bincount(owner, hazard, end - row)), hazard, first, owner, before, start


def score(docs: DataFrame, model: ToxicityModel, sentence_score: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1) and offending, the sentences that score at least ``sentence_score`` each.

    Null and empty texts have no sentence and score 0. Repeated rows are scored each time, other columns
    are ignored, and an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, least = SentenceWords(), -np.log1p(-sentence_score)
        for rows in batches:
            data, at = text_bytes(rows.column("text"))
            for row, end, scores, hazard, first, owner, before, start in _scored(model, rows.column("text"), reader):
                spans: list[list[str]] = [[] for _ in range(end - row)]
                for s in np.flatnonzero(hazard >= least):
                    stop = at[row + owner[s] + 1]
                    if first[s + 1] < before[owner[s] + 1]:
                        stop = at[row] + start[first[s + 1]]
                    spans[owner[s]].append(data[at[row] + start[first[s]]:stop].tobytes().decode().strip())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").slice(row, end - row), pa.array(scores), pa.array(spans, pa.list_(pa.string()))],
                    ["doc_id", "score", "offending"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, score double, offending array<string>")


def acceptable(docs: DataFrame, model: ToxicityModel, limit: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = SentenceWords()
        for rows in batches:
            for row, end, scores, *_ in _scored(model, rows.column("text"), reader):
                yield rows.slice(row, end - row).filter(pa.array(scores < limit))

    return docs.mapInArrow(run, docs.schema)
