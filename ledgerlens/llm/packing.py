"""Packing tokenised documents into sequences of fixed length, in order.

Windows of consecutive tokens become sequences. Dynamic programming chooses the
cuts: each window costs its padding, plus a penalty when it ends inside a
document. Cuts fall on document ends or sentence ends; a sentence longer than a
sequence is also cut inside. As padding is linear in the window's start, the
best predecessor of each cut is a sliding-window minimum, which a monotone queue
keeps in constant time. The last window of a task is laid out in sequences
whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import itertools
import os
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerlens.llm.words import WordHasher, text_bytes

SEQUENCE_TOKENS = 4096
SENTENCE_CUT, INNER_CUT = 8.0, 64.0
#: Tokens gathered before their cuts are settled; bounds a task's memory.
BLOCK_SEQUENCES = 256
#: Words whose ids a task remembers.
KNOWN_WORDS = 2_000_000

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class WordTokenizer:
    """Token ids of whole texts, encoding each distinct word of a task once.

    For tokenizers that treat white space as a border and drop it, part letters from
    sentence marks and end each word with a marked token, so that a text's ids are those of
    its words in turn. A 64-bit hash tells words apart.
    """

    WORD_END = "</w>"
    #: Words of these letters only are single words to the tokenizer as well.
    PLAIN = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.hasher = Tokenizer.from_file(path), WordHasher(lower=False, split_marks=True)
        vocabulary = self.tokenizer.get_vocab()
        self.word_end, self.sentence_end = np.zeros((2, max(vocabulary.values()) + 1), bool)
        self.word_end[[i for token, i in vocabulary.items() if token.endswith(self.WORD_END)]] = True
        self.sentence_end[[i for token, i in vocabulary.items() if token.removesuffix(self.WORD_END).endswith((".", "!", "?"))]] = True
        self.clear()

    def _encode(self, lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all lines on end, and how many each has."""
        ids, size = [np.zeros(0, np.uint32)], []
        for few in itertools.batched(lines, 500):  # the library's results are far larger than the ids
            found = [e.ids for e in self.tokenizer.encode_batch_fast(few, add_special_tokens=False)]
            ids.append(np.fromiter(itertools.chain.from_iterable(found), np.uint32))
            size += map(len, found)
        return np.concatenate(ids), np.array(size, np.int64)

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words on end, and how many each has."""
        plain = np.fromiter((bool(self.PLAIN.fullmatch(w)) for w in words), bool, len(words))
        joined = [w for w, is_plain in zip(words, plain) if is_plain]
        ids, _ = self._encode([" ".join(few) for few in itertools.batched(joined, 50)])
        others, other_size = self._encode([w for w, is_plain in zip(words, plain) if not is_plain])
        size = np.zeros(len(words), np.int64)
        size[plain] = np.diff(np.flatnonzero(self.word_end[ids]), prepend=-1)
        size[~plain] = other_size
        every, from_plain = np.empty(int(size.sum()), np.uint32), np.repeat(plain, size)
        every[from_plain], every[~from_plain] = ids, others
        return every, size

    def clear(self) -> None:
        self.known = self.recent = pd.Index(np.zeros(0, np.uint64))
        self.ids = np.zeros(0, np.uint32)
        self.start, self.size = np.zeros((2, 0), np.int64)

    def _learn(self, fresh: np.ndarray, words: list[str]) -> None:
        """Adds the ids of words not met before."""
        ids, size = self._word_ids(words)
        self.start = np.append(self.start, len(self.ids) + np.cumsum(size) - size)
        self.ids, self.size = np.append(self.ids, ids), np.append(self.size, size)
        # An index is built anew when it grows, so new words gather in a short one first.
        self.recent = self.recent.append(pd.Index(fresh))
        if len(self.recent) > 10_000 + len(self.known) // 8:
            self.known, self.recent = self.known.append(self.recent), self.recent[:0]

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in the order of learning, -1 for new ones."""
        place = self.known.get_indexer(hashes)
        other = np.flatnonzero(place < 0)
        later = self.recent.get_indexer(hashes[other])
        place[other] = np.where(later < 0, -1, later + len(self.known))
        return place

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """One array of ids per text; null counts as empty."""
        if len(self.size) > KNOWN_WORDS:
            self.clear()
        data, at = text_bytes(column)
        for row, _, hashes, before, begin, stop in self.hasher.segments(column):
            place = self._places(hashes)
            missing = np.flatnonzero(place < 0)
            if len(missing):
                fresh, example = np.unique(hashes[missing], return_index=True)
                example = missing[example]
                self._learn(fresh, [data[a:b].tobytes().decode() for a, b in zip(at[row] + begin[example], at[row] + stop[example])])
                place = self._places(hashes)
            length = self.size[place]
            total = np.concatenate([[0], np.cumsum(length)])
            every = self.ids[np.repeat(self.start[place] - total[:-1], length) + np.arange(total[-1])]
            for a, b in itertools.pairwise(total[before].tolist()):
                yield every[a:b]


def choose_cuts(ends: np.ndarray, penalty: np.ndarray, length: int) -> list[int]:
    """Indexes of the chosen cuts among ``ends`` (rising positions, none more than ``length`` after the last).

    Minimises the sum of length - window and the penalties over windows of at
    most ``length`` tokens; the last end is always a cut.
    """
    at = [0, *ends.tolist()]
    extra = [0.0, *penalty.tolist()]
    cost, back = [0.0] * len(at), [0] * len(at)
    queue = deque([0])
    value = [0.0] * len(at)
    for j in range(1, len(at)):
        while at[j] - at[queue[0]] > length:
            queue.popleft()
        i = queue[0]
        cost[j], back[j] = value[i] + length - at[j] + extra[j], i
        value[j] = cost[j] + at[j]
        while queue and value[queue[-1]] >= value[j]:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(j - 1)
        j = back[j]
    return cuts[::-1]


def with_inner_cuts(ends: np.ndarray, penalty: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Adds a cut after each ``length`` tokens of a stretch without any."""
    gaps = np.diff(ends, prepend=0)
    extra = (gaps - 1) // length
    if not extra.any():
        return ends, penalty
    inner = np.concatenate([ends[k] - gaps[k] + length * np.arange(1, extra[k] + 1) for k in np.flatnonzero(extra)])
    order = np.argsort(np.concatenate([ends, inner]), kind="stable")
    return np.concatenate([ends, inner])[order], np.concatenate([penalty, np.full(len(inner), INNER_CUT)])[order]


class _Packer:
    """Holds the tokens of one task that are not yet in a sequence."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.sequence = length, first_sequence
        self.docs: list[tuple[int | None, int, np.ndarray]] = []  # id, tokens already packed, all ids
        self.ends: list[np.ndarray] = []
        self.penalty: list[np.ndarray] = []
        self.waiting = 0

    def add(self, doc_id: int | None, ids: np.ndarray, sentences: np.ndarray) -> None:
        self.docs.append((doc_id, 0, ids))
        ends = np.append(sentences[sentences < len(ids)], len(ids))
        self.ends.append(ends + self.waiting)
        self.penalty.append(np.append(np.full(len(ends) - 1, SENTENCE_CUT), 0.0))
        self.waiting += len(ids)

    def settle(self, last: bool) -> list[tuple]:
        """Pieces of all sequences whose cuts are settled; the newest windows wait unless ``last``."""
        if not self.waiting:
            return []
        ends, penalty = with_inner_cuts(np.concatenate(self.ends), np.concatenate(self.penalty), self.length)
        cuts = choose_cuts(ends, penalty, self.length)
        bounds = ends[cuts]
        if last:
            rest, at = [], int(bounds[-2]) if len(bounds) > 1 else 0
            while at < bounds[-1]:
                at += 1 << (int(bounds[-1]) - at).bit_length() - 1
                rest.append(at)
            bounds = np.concatenate([bounds[:-1], rest]).astype(np.int64)
        else:
            bounds = bounds[:-8]
        return self._pieces(bounds, ends, penalty) if len(bounds) else []

    def _pieces(self, bounds: np.ndarray, ends: np.ndarray, penalty: np.ndarray) -> list[tuple]:
        pieces, k, at = [], 0, 0
        doc_id, start, ids = self.docs[0]
        for bound in bounds.tolist():
            begin = at
            while at < bound:
                if start == len(ids):
                    k += 1
                    doc_id, start, ids = self.docs[k]
                size = min(len(ids) - start, bound - at)
                pieces.append((doc_id, start, size, len(ids), self.sequence, at - begin, ids[start:start + size].tobytes()))
                start, at = start + size, at + size
            self.sequence += 1
        self.docs = ([(doc_id, start, ids)] if start < len(ids) else []) + self.docs[k + 1:]
        later = ends > at
        self.ends, self.penalty, self.waiting = [ends[later] - at], [penalty[later]], self.waiting - at
        return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of every document: doc_id, start, length, doc_tokens, sequence_id, offset, ids.

    ``ids`` holds the piece's token ids as little-endian 32-bit numbers. A document
    is its text's ids followed by ``end_id``; null and empty texts are the end
    alone. Documents keep their order within a partition of the input, and a
    sequence never crosses partitions. Repeated rows are packed each time. Other
    columns are ignored; an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)
        packer = _Packer(length, TaskContext.get().partitionId() << 33)
        schema = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")]
                           + [("ids", pa.binary())])

        def batch(pieces: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*pieces), schema)], schema=schema)

        for rows in batches:
            for doc_id, ids in zip(rows.column(0).to_pylist(), tokenizer.encode(rows.column(1))):
                packer.add(doc_id, np.append(ids, np.uint32(end_id)), np.flatnonzero(tokenizer.sentence_end[ids]) + 1)
                if packer.waiting >= BLOCK_SEQUENCES * length and (pieces := packer.settle(last=False)):
                    yield batch(pieces)
        if pieces := packer.settle(last=True):
            yield batch(pieces)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)
