"""Scoring texts with a hidden Markov language model.

A word belongs to a group: each of the most frequent words to its own, any other to one by its last
letters. A text's probability is that of its groups under a hidden Markov model, times that of each word within
its group from the corpus counts. So the model stays small while every word of the corpus counts. The model is
fitted by Baum-Welch: each task sums expected counts over its texts, and the sums give the next estimate.

Word counts are exact. The most frequent words go to every task; all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.hidden_markov import HiddenMarkov
from ledgerlens.llm.tables import Scratch
from ledgerlens.llm.words import WordHasher, slices, text_bytes

#: Words sent to every task, words with a group of their own, and groups by last letters.
SENT_WORDS, OWN_GROUPS, ENDINGS = 1 << 19, 3071, 1024
STATES = 16
#: The model is fitted once a round raises the log likelihood by no more than this share.
SETTLED = 1e-4
#: Tasks whose counts are added up at once; bounds what the driver gets.
SUMMED_TASKS = 512
BATCH_BYTES = 32 << 20
END = np.int64(1)  # stands for the end of a text among word hashes


def text_words(column: pa.Array, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of every word and of one end per text, in order, and the tokens of each text."""
    hashes, endings, sizes = [], [], []
    data, at = text_bytes(column)
    for row, end, found, before, start, stop in hasher.segments(column):
        last = [data[at[row] + np.maximum(stop - k, start)] for k in (1, 2, 3)]
        last = [np.where((b >= 65) & (b <= 90), b + 32, b).astype(np.int64) for b in last]
        ending = (last[0] * 7919 + last[1] * 104729 + last[2] * 1299709) % ENDINGS
        hashes.append(np.insert(found.view(np.int64), before[1:], END))
        endings.append(np.insert(ending, before[1:], 0))
        sizes.append(np.diff(before) + 1)
    join = lambda parts: np.concatenate(parts or [np.zeros(0, np.int64)])
    return join(hashes), join(endings), join(sizes)


def count_words(docs: DataFrame) -> DataFrame:
    """word (64-bit hash), ending and n over all texts, the end of each text included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for rows in batches:
            for part in slices(rows, "text", BATCH_BYTES):
                words, endings, _ = text_words(part.column("text"), hasher)
                place, distinct = pd.factorize(words)
                ending = np.zeros(len(distinct), np.int64)
                ending[place] = endings
                yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(ending.astype(np.int32)), pa.array(np.bincount(place))],
                                                 ["word", "ending", "n"])

    return (docs.select("text").mapInArrow(run, "word long, ending int, n long")
            .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


@dataclass
class Vocabulary:
    """Counts of the most frequent words, the group of each, and the size of every group."""

    words: np.ndarray
    log_count: np.ndarray
    group: np.ndarray
    log_size: np.ndarray
    share: np.ndarray
    tokens: int
    distinct: int

    @staticmethod
    def read(counts: DataFrame) -> Vocabulary:
        steps = F.floor(F.log2("n") * 8).cast("int")
        spread = sorted(counts.groupBy(steps.alias("step")).agg(F.count("*").alias("k"), F.sum("n").alias("n")).collect(), reverse=True)
        fits = np.cumsum([r.k for r in spread]) <= SENT_WORDS
        least = min((r.step for r, fit in zip(spread, fits) if fit), default=1 << 20)
        top = counts.filter(steps >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
        own = np.arange(len(top)) < OWN_GROUPS
        group = np.where(own, 1 + np.arange(len(top)), 1 + OWN_GROUPS + top["ending"].to_numpy(np.int64))
        by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("k")).toPandas()
        n, k = np.zeros((2, 1 + OWN_GROUPS + ENDINGS))
        n[1 + OWN_GROUPS + by_ending["ending"]], k[1 + OWN_GROUPS + by_ending["ending"]] = by_ending["n"], by_ending["k"]
        np.subtract.at(n, 1 + OWN_GROUPS + top["ending"].to_numpy()[own], top["n"].to_numpy()[own])
        np.subtract.at(k, 1 + OWN_GROUPS + top["ending"].to_numpy()[own], 1)
        size = n + k + 1  # one more for words never seen
        n[group[own]] = top["n"].to_numpy()[own]
        size[:1 + OWN_GROUPS] = 1
        return Vocabulary(top["word"].to_numpy(np.int64), np.log10(top["n"].to_numpy() + 1.0), group, np.log10(size),
                          (n + 1) / (n + 1).sum(), int(sum(r.n for r in spread)), int(sum(r.k for r in spread)))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each text as groups, with its sums over the words sent along and the list of all other words."""
    sent = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, hasher, done = Vocabulary(**sent.value), WordHasher(), TaskContext.get().partitionId() << 33
        index = pd.Index(known.words)
        log_count, group = np.append(known.log_count, 0.0), np.append(known.group, 0)
        for rows in batches:
            for part in slices(rows, "text", BATCH_BYTES):
                words, endings, size = text_words(part.column("text"), hasher)
                at = index.get_indexer(words)
                groups = np.where(at < 0, 1 + OWN_GROUPS + endings, group[at])
                text = np.repeat(np.arange(len(size)), size)
                add = lambda values: pa.array(np.bincount(text, values, len(size)))
                inside = np.where(groups > OWN_GROUPS, log_count[at], 0) - known.log_size[groups]
                ends, rare = np.cumsum(size)[:-1], at < 0
                offsets = np.concatenate([[0], np.cumsum(np.bincount(text, rare, len(size)))]).astype(np.int32)
                codes = pa.array([g.tobytes() for g in np.split(groups.astype(np.uint16), ends)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(done, done + len(size))), part.column("doc_id"), part.column("held_out"), pa.array(size),
                     pa.array(np.bincount(text, ~rare, len(size)).astype(np.int64)), add(log_count[at]), add(inside), codes,
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(words[rare]))],
                    ["row", "doc_id", "held_out", "n_tokens", "n_sent", "log_counts", "log_inside", "groups", "rare"])
                done += len(size)

    return docs.select("doc_id", "held_out", "text").mapInArrow(
        run, f"row long, doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, n_tokens long, n_sent long, log_counts double, "
             "log_inside double, groups binary, rare array<long>")


def summed_counts(texts: DataFrame, model: HiddenMarkov) -> np.ndarray:
    """Baum-Welch counts over all texts, added up per task, then over groups of tasks, then here."""
    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for rows in batches:
            total = total + model.counts([np.frombuffer(g, np.uint16) for g in rows.column(0).to_pylist()])
        if not isinstance(total, float):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.frombuffer(c, np.float64) for rows in batches for c in rows.column(0).to_pylist()]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(parts, axis=0).tobytes()], pa.binary())], ["counts"])

    parts = texts.select("groups").coalesce(SUMMED_TASKS).mapInArrow(expected, "counts binary")
    found = parts.repartition(8).mapInArrow(add, "counts binary").collect()
    return np.sum([np.frombuffer(r.counts, np.float64) for r in found], axis=0) if found else np.zeros(1)


def fit(texts: DataFrame, share: np.ndarray) -> HiddenMarkov:
    """Baum-Welch over all texts, from seeded random states until a round hardly raises their likelihood."""
    model, before = HiddenMarkov.start(STATES, share), -np.inf
    while len(counts := summed_counts(texts, model)) > 1:
        model, reached = model.updated(counts, share), counts[-1]
        if not reached - before > SETTLED * abs(reached):
            break
        before = reached
    return model


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learns from the texts that are not held out and scores all.

    Gives doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by single-word counts, one added to each) and score (log10 probability by the
    model). Null counts as an empty text, which has only its end. Repeated rows are scored each time, other
    columns are ignored, and an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "lm-scoring")
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = scratch.keep(count_words(docs.filter(~F.col("held_out"))), "counts")
    vocabulary = Vocabulary.read(counts)
    texts = scratch.keep(encode(docs, vocabulary), "texts")
    model = fit(texts.filter(~F.col("held_out")), vocabulary.share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            flat = np.frombuffer(b"".join(rows.column("groups").to_pylist()), np.uint16)
            chance = model.log_likelihoods(flat, rows.column("n_tokens").to_numpy()) / np.log(10)
            yield rows.drop_columns(["groups"]).append_column("log_groups", pa.array(chance))

    plain = texts.drop("rare", "groups")
    scored = texts.drop("rare").select(*plain.columns, "groups").mapInArrow(
        run, ", ".join(f"{name} {kind}" for name, kind in plain.dtypes) + ", log_groups double")
    rare = (texts.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
            .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("log_rare"), F.count("*").alias("n_rare")))
    log_rare = F.coalesce("log_rare", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_sent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + log_rare - F.col("n_tokens") * F.log10(F.lit(float(vocabulary.tokens + vocabulary.distinct + 1)))).alias("base_score"),
        (F.col("log_groups") + F.col("log_inside") + log_rare).alias("score"))
