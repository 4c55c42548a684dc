"""Exact Jaccard join of texts on word n-grams: how many links each text has, and the groups they form.

N-grams are ordered from rare to frequent. Two texts that are similar enough share an n-gram among the first
few of both, the prefixes. So only texts meeting in a prefix n-gram are compared, if their sizes (length filter)
and the places of the shared n-gram (positional filter) allow the similarity. Then counts by hash range bound how
much the rest can overlap (suffix filter), and whole sets decide.

Texts with equal sets are one entry throughout. Lists with the same texts are compared once, and long lists in
pairs of blocks. Two texts are compared only in the list of the first n-gram that both prefixes share, so each link
is found once. A comparison returns the number of links of each text, and only as many links as connect what it found.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import smallest_reachable
from ledgerlens.llm.tables import BROADCAST_IDS, Scratch
from ledgerlens.llm.words import WordHasher, mix, slices

#: N-grams whose frequency every task knows; all others count as rare.
KNOWN_GRAMS = 1 << 19
BLOCK = 512
BATCH_BYTES = 32 << 20
SUFFIX_RANGES = 256
COLUMNS_AT_ONCE = 4096


def gram_sets(column: pa.Array, hasher: WordHasher, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-grams of each text, as 64-bit hashes; a shorter text is one n-gram, one without words has none."""
    for _, _, hashes, before, *_ in hasher.segments(column):
        grams = np.zeros(len(hashes), np.uint64)
        for k in range(words):
            grams[:len(hashes) - k] = mix(grams[:len(hashes) - k] + hashes[k:])
        for start, stop in itertools.pairwise(before.tolist()):
            if stop - start >= words:
                yield np.unique(grams[start:stop - words + 1])
            else:
                whole = np.zeros(min(1, stop - start), np.uint64)
                for h in hashes[start:stop]:
                    whole = mix(whole + h)
                yield whole


def least_overlap(size, percent: int):
    """N-grams that any similar text shares with one of this size."""
    return -(-size * percent // 100)


def frequent_grams(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams found in several texts of one batch, with the sum of these counts, at most ``KNOWN_GRAMS``.

    The counts only order the n-grams; any order gives the same result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for rows in batches:
            for part in slices(rows, "text", BATCH_BYTES):
                grams, counts = np.unique(np.concatenate(list(gram_sets(part.column("text"), hasher, words))), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams[counts > 1].view(np.int64)), pa.array(counts[counts > 1])], ["gram", "n"])

    scratch = Scratch(docs.sparkSession, "frequent-grams")
    counts = scratch.keep(docs.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), "counts")
    step = F.floor(F.log2("n") * 8).cast("int")
    spread = sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True)
    fits = np.cumsum([r["count"] for r in spread]) <= KNOWN_GRAMS
    least = min((r.step for r, fit in zip(spread, fits) if fit), default=1 << 20)
    top = counts.filter(step >= least).toPandas()
    scratch.drop("counts")
    return top["gram"].to_numpy(np.int64), top["n"].to_numpy(np.int64)


def rarest(own: np.ndarray, often: np.ndarray, length: int) -> np.ndarray:
    """The first n-grams of a sorted set from rare to frequent, equally frequent ones by hash: the same order in every text."""
    rare = own[often == 0][:length]
    if len(rare) < length:
        rest = often > 0
        rare = np.append(rare, own[rest][np.argsort(often[rest], kind="stable")][:length - len(rare)])
    return rare


def describe_sets(docs: DataFrame, words: int, percent: int, frequent: Broadcast) -> DataFrame:
    """doc_id, size, two hashes naming the set of n-grams, and its prefix from rare to frequent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, (known, counts) = WordHasher(), frequent.value
        index, counts = pd.Index(known), np.append(counts, 0)
        for rows in batches:
            for part in slices(rows, "text", BATCH_BYTES):
                sets = list(gram_sets(part.column("text"), hasher, words))
                size = np.array([len(s) for s in sets], np.int64)
                flat = np.concatenate(sets)
                n = counts[index.get_indexer(flat.view(np.int64))]
                keys, prefixes = np.zeros((2, len(sets)), np.uint64), []
                for k, (own, often) in enumerate(zip(sets, np.split(n, np.cumsum(size)[:-1]))):
                    spread = mix(own)
                    keys[:, k] = spread.sum(dtype=np.uint64), np.bitwise_xor.reduce(spread) if len(own) else 0
                    length = len(own) - least_overlap(len(own), percent) + 1 if len(own) else 0
                    prefixes.append(rarest(own, often, length))
                ends = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(size), *map(pa.array, keys.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(prefixes).view(np.int64)))],
                    ["doc_id", "size", "key1", "key2", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, size long, key1 long, key2 long, prefix array<long>")


def _partners(size: np.ndarray, place: np.ndarray, percent: int) -> np.ndarray:
    """Which texts of a list, by rising size, may be similar to another one of it whose first shared n-gram this is."""
    need = -(-percent * (size[:, None] + size) // (100 + percent))
    rest = np.minimum((size - place)[:, None], size - place)
    fine = (100 * np.minimum(size[:, None], size) >= percent * np.maximum(size[:, None], size)) & (rest >= need)
    np.fill_diagonal(fine, False)
    return fine.any(axis=1)


def meeting_lists(entries: DataFrame, percent: int) -> DataFrame:
    """Texts to compare: list, block, doc_id, size and place, from prefix entries (gram, doc_id, size, place).

    Lists are read in order of n-gram and size. One of up to ``BLOCK`` texts keeps those with a possible partner and is
    named by its texts, so that equal lists fall together. Their first n-gram stands for them: each text's place is the
    lowest. A longer one is passed on in blocks as it is read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((4, 0), np.int64)
        passed = 0  # texts of the first held list that are passed on already

        def settle(rows: np.ndarray, last: bool) -> Iterator[tuple]:
            nonlocal held, passed
            border = np.flatnonzero(np.diff(rows[0])) + 1
            starts, stops = np.append(0, border), np.append(border, rows.shape[1])
            for k in np.flatnonzero((stops - starts > 1) | ((starts == 0) & (passed > 0)) | (stops == rows.shape[1])).tolist():
                a, b = int(starts[k]), int(stops[k])
                done = passed if k == 0 else 0
                if k == len(starts) - 1 and not last:
                    ready = (b - a) // BLOCK * BLOCK if done or b - a > BLOCK else 0
                    held, passed = rows[:, a + ready:], done + ready
                    b = a + ready
                if b == a or (b - a == 1 and not done):
                    continue
                gram, ids, size, place = rows[:, a:b]
                if done or b - a > BLOCK:
                    yield np.full(b - a, gram[0]), 1 + (done + np.arange(b - a)) // BLOCK, ids, size, place
                    continue
                fine = _partners(size, place, percent)
                if fine.any():
                    name = mix(ids[fine].view(np.uint64)).sum(dtype=np.uint64).view(np.int64)
                    yield np.full(fine.sum(), name), np.zeros(fine.sum(), np.int64), ids[fine], size[fine], place[fine]

        def batch(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["list", "block", "doc_id", "size", "place"])

        for rows in batches:
            rows = np.concatenate([held, np.stack([c.to_numpy() for c in rows.columns])], axis=1)
            held = np.zeros((4, 0), np.int64)
            if rows.shape[1] and (found := list(settle(rows, last=False))):
                yield batch(found)
        if held.shape[1] and (found := list(settle(held, last=True))):
            yield batch(found)

    return (entries.select("gram", "doc_id", "size", "place").repartition("gram").sortWithinPartitions("gram", "size", "doc_id")
            .mapInArrow(run, "list long, block long, doc_id long, size long, place long")
            .groupBy("list", "block", "doc_id", "size").agg(F.min("place").alias("place")))


def comparisons(lists: DataFrame, percent: int) -> DataFrame:
    """doc_id, place, block and group: texts of a short list form one group, those of a long one a group for each pair of blocks of near sizes."""
    short = lists.filter("block = 0").select("doc_id", "place", "block", F.xxhash64("list", F.lit(0), F.lit(0)).alias("group"))
    long = lists.filter("block > 0")
    blocks = long.groupBy("list", "block").agg(F.min("size").alias("low"), F.max("size").alias("high"))
    other = blocks.select(F.col("list").alias("_list"), F.col("block").alias("other"), F.col("low").alias("_low"))
    pairs = (blocks.join(other, (F.col("list") == F.col("_list")) & (F.col("block") <= F.col("other")))
             .filter(F.col("high") * 100 >= F.col("_low") * percent)
             .select("list", F.array_distinct(F.array("block", "other")).alias("both"), F.xxhash64("list", "block", "other").alias("group"))
             .select("list", F.explode("both").alias("block"), "group"))
    return short.unionByName(long.select("list", "block", "doc_id", "place").join(pairs, ["list", "block"]).select("doc_id", "place", "block", "group"))


def shared_grams(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two of the sets share."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    column, names = pd.factorize(np.concatenate(sets))
    shared = np.bincount(column, minlength=len(names)) > 1
    column, row = (np.cumsum(shared) - 1)[column[shared[column]]], row[shared[column]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(shared.sum()), COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [at, at + COLUMNS_AT_ONCE])
        there = np.zeros((len(sets), min(COLUMNS_AT_ONCE, int(shared.sum()) - at)), np.float32)
        there[row[a:b], column[a:b] - at] = 1
        common += there @ there.T
    return common.astype(np.int64)


def candidates(sets: list[np.ndarray], earlier: Callable[[int], np.ndarray], block: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts of a group with a partner to verify here, and which pairs of them to verify.

    ``earlier`` gives the n-grams of a text's prefix before the one the group met in. Texts that share one of these
    are verified where they share the first. In a group of two blocks only texts of different blocks are paired.
    """
    size = np.array([len(s) for s in sets])
    owner, flat = np.repeat(np.arange(len(sets)), size), np.concatenate(sets)
    ranges = np.bincount(owner * SUFFIX_RANGES + (flat >> np.uint64(56)).astype(np.int64), minlength=len(sets) * SUFFIX_RANGES)
    ranges = ranges.reshape(-1, SUFFIX_RANGES).astype(np.int32)
    # the sets differ by at least the difference of their counts in each hash range
    may = np.stack([np.abs(ranges - own).sum(axis=1) * (100 + percent) <= (size + n) * (100 - percent) for own, n in zip(ranges, size)])
    np.fill_diagonal(may, False)
    if (block != block[0]).any():
        may &= block[:, None] != block
    live = np.flatnonzero(may.any(axis=1))
    if len(live):
        may = may[np.ix_(live, live)] & (shared_grams([earlier(k) for k in live.tolist()]) == 0)
        some = may.any(axis=1)
        live, may = live[some], may[np.ix_(some, some)]
    return live, may


def connect(sets: list[np.ndarray], may: np.ndarray, copies: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text one that it is linked with, directly or not (itself if it is the first), and its number of links.

    Only pairs in ``may`` count, each as often as the partner has ``copies``.
    """
    size = np.array([len(s) for s in sets])
    linked = may & (shared_grams(sets) * (100 + percent) >= percent * (size[:, None] + size))
    group = np.arange(len(sets))
    while True:
        low = np.minimum(group, np.where(linked, group, len(sets)).min(axis=1))
        low = low[low]
        if (low == group).all():
            return group, linked @ copies
        group = low


def verify(texts: DataFrame, words: int, percent: int, frequent: Broadcast) -> DataFrame:
    """Links a, b that connect the texts (group, doc_id, place, block, copies, text) of each group, and the links n of each text a.

    A text's links are spread over its groups, each link being in one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, (known, counts) = WordHasher(), frequent.value
        index, counts = pd.Index(known), np.append(counts, 0)
        held: tuple[int | None, list[tuple], list[np.ndarray]] = (None, [], [])

        def links() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            (ids, place, block, copies), sets = np.array(held[1], np.int64).T, held[2]

            def earlier(k: int) -> np.ndarray:
                return rarest(sets[k], counts[index.get_indexer(sets[k].view(np.int64))], place[k]) if place[k] else sets[k][:0]

            live, may = candidates(sets, earlier, block, percent)
            if len(live):
                group, n = connect([sets[k] for k in live], may, copies[live], percent)
                yield ids[live[n > 0]], ids[live[group[n > 0]]], n[n > 0]

        def batch(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["a", "b", "n"])

        for rows in batches:
            found = []
            for part in slices(rows, "text", BATCH_BYTES):
                about = zip(*(part.column(name).to_pylist() for name in ("doc_id", "place", "block", "copies")))
                for group, text, own in zip(part.column("group").to_pylist(), about, gram_sets(part.column("text"), hasher, words)):
                    if group != held[0]:
                        found += links() if held[1] else []
                        held = (group, [], [])
                    held[1].append(text)
                    held[2].append(own)
            if found:
                yield batch(found)
        if held[1] and (found := list(links())):
            yield batch(found)

    return (texts.select("group", "doc_id", "place", "block", "copies", "text").repartition("group").sortWithinPartitions("group")
            .mapInArrow(run, "a long, b long, n long"))


def similar_texts(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles (distinct n-grams), component_id and n_links (other documents it links with) of every document.

    Documents link when they share at least ``percent`` of their joint n-grams of ``words`` words, ASCII letters in lower
    case. component_id is the smallest id in reach by links. A text with fewer words is a single n-gram; null, empty and
    blank texts have none and link with nothing. Needs distinct ids of type long. Other columns are ignored; an empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "ngram-join")
    frequent = spark.sparkContext.broadcast(frequent_grams(docs, words))
    sets = scratch.keep(describe_sets(docs, words, percent, frequent), "sets")
    equal = scratch.keep(sets.filter("size > 0").groupBy("key1", "key2", "size")
                         .agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies")), "equal")
    entries = (sets.join(equal.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
               .select("doc_id", "size", F.posexplode("prefix").alias("place", "gram")).withColumn("place", F.col("place").cast("long")))
    several = equal.filter("copies > 1").select(F.col("rep").alias("doc_id"), "copies")
    groups = comparisons(scratch.keep(meeting_lists(entries, percent), "lists"), percent).join(several, "doc_id", "left")
    groups = scratch.keep(groups.withColumn("copies", F.coalesce("copies", F.lit(1))), "groups")
    sent = F.broadcast(groups) if groups.count() <= BROADCAST_IDS else groups
    links = scratch.keep(verify(docs.select("doc_id", "text").join(sent, "doc_id"), words, percent, frequent), "links")
    found = scratch.keep(smallest_reachable(links, scratch), "components")
    counts = links.groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("n"))
    named = scratch.keep(equal.join(found, F.col("rep") == F.col("node"), "left").join(counts, "rep", "left")
                         .select("key1", "key2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                 F.coalesce("component", "rep").alias("component_id")), "named")
    return (sets.select("doc_id", "size", "key1", "key2").join(named, ["key1", "key2"], "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
                    F.when(F.col("size") > 0, F.col("n_links")).otherwise(0).alias("n_links")))
