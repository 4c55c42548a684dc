"""Telling a text's language by the pieces its words are made of.

Each language has a probability for every piece of a fixed public vocabulary. A word can be cut into pieces
in many ways, and its probability is the sum over all of them, which a forward pass over its bytes gives. A text's
probability is the product over its words, so each distinct word is worked out once and then looked up.
Words are runs of letters in lower case; a run of more than 64 letters is read as several words.
"""

from __future__ import annotations

import base64
import itertools
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import slices

#: Letters, and a few signs that count as neither letters nor digits and are told apart by ``isalpha``.
WORD = re.compile(r"[^\W\d_]{1,64}")
#: Pieces that words can be made of: a space may begin one, and no other ASCII but lower-case letters occurs.
PIECE = re.compile(rb" ?[a-z\x80-\xff]*")
BATCH_BYTES, KNOWN_WORDS = 4 << 20, 1 << 20
RESCALED = 8


def read_pieces(ranks_path: str) -> dict[bytes, int]:
    """The pieces of a .tiktoken file that words can be made of, with their ranks; every single byte is one."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return {piece: rank for piece, rank in ranks.items() if len(piece) == 1 or PIECE.fullmatch(piece)}


def text_words(column: pa.Array) -> tuple[list[str], list[int]]:
    """The words of all texts in order, and how many each text has."""
    found = [WORD.findall((text or "").lower()) for text in column.to_pylist()]
    return list(itertools.chain.from_iterable(found)), list(map(len, found))


def count_pieces(texts: DataFrame, pieces: dict[bytes, int]) -> DataFrame:
    """lang, piece and n: how often each language's words use a piece, cut as the vocabulary's own merges do.

    The row with a null piece counts the texts.
    """
    sent = texts.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        size = max(sent.value.values()) + 1
        cut = tiktoken.Encoding("pieces", pat_str=r" ?[^ ]+", mergeable_ranks=sent.value, special_tokens={})
        total, docs = defaultdict(lambda: np.zeros(size, np.int64)), Counter()
        for rows in batches:
            for part in slices(rows, "text", BATCH_BYTES):
                words, sizes = text_words(part.column("text"))
                langs, at = part.column("lang").to_pylist(), iter(words)
                seen = defaultdict(Counter)
                for lang, n in zip(langs, sizes):
                    seen[lang].update(itertools.islice(at, n))
                docs.update(langs)
                for lang, own in seen.items():
                    cuts = [cut.encode_ordinary(" " + word) for word in own]
                    times = np.repeat(list(own.values()), list(map(len, cuts)))
                    if len(times):
                        total[lang] += np.bincount(list(itertools.chain.from_iterable(cuts)), times, size).astype(np.int64)
        for lang, n in docs.items():
            used = np.flatnonzero(total[lang])
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(used) + 1), pa.string()), pa.array([None, *used.tolist()], pa.int32()),
                 pa.array([n, *total[lang][used].tolist()])], ["lang", "piece", "n"])

    return (texts.select("text", "lang").mapInArrow(run, "lang string, piece int, n long")
            .groupBy("lang", "piece").agg(F.sum("n").alias("n")))


def piece_code(letters: np.ndarray, code: np.ndarray) -> np.ndarray:
    """The number of a piece that is one byte longer than the one with the given number."""
    return code * np.uint64(0x9E3779B97F4A7C15) + letters + np.uint64(1)


@dataclass
class LanguageModel:
    """Languages, the log share of each, the sorted numbers of the pieces and each piece's chance by language.

    The last chance is 0 and stands for byte strings that are no piece.
    """

    languages: list[str]
    share: np.ndarray
    longest: int
    codes: np.ndarray
    chance: np.ndarray

    @staticmethod
    def build(languages: list[str], docs: np.ndarray, pieces: list[bytes], counts: np.ndarray, weight: float) -> LanguageModel:
        """From documents by language and piece counts by piece and language."""
        codes = np.zeros(len(pieces), np.uint64)
        for k, piece in enumerate(pieces):
            for letter in piece:
                codes[k:k + 1] = piece_code(np.uint64(letter), codes[k:k + 1])
        order = np.argsort(codes)
        chance = (counts + weight)[order] / (counts + weight).sum(axis=0)
        return LanguageModel(languages, np.log(docs / docs.sum()), max(map(len, pieces)), codes[order],
                             np.vstack([chance, np.zeros(len(languages))]))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Natural log probability of each word by language, summed over all ways to cut it, and 1 if it has a letter."""
        scores = np.ones((len(words), len(self.languages) + 1))
        coded = [b" " + word.encode(errors="replace") for word in words]
        sizes = np.array(list(map(len, coded)))
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            letters = np.frombuffer(b"".join([coded[w] for w in own]), np.uint8).reshape(len(own), size).T.astype(np.uint64)
            ahead, scale = np.zeros((size + 1, len(own), len(self.languages))), 0.0
            ahead[0] = 1
            for start in range(size):
                if start % RESCALED == RESCALED - 1:
                    top = ahead[start:].max(axis=0)
                    ahead[start:] /= top
                    scale = scale + np.log(top)
                code = np.zeros(len(own), np.uint64)
                for end in range(start + 1, min(size, start + self.longest) + 1):
                    code = piece_code(letters[end - 1], code)
                    row = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
                    hit = np.flatnonzero(self.codes[row] == code)
                    ahead[end, hit] += ahead[start, hit] * self.chance[row[hit]]
            scores[own, :-1] = np.log(ahead[size]) + scale
        scores[:, -1] = [word.isascii() or any(map(str.isalpha, word)) for word in words]
        return scores


def train(texts: DataFrame, ranks_path: str, weight: float = 0.1) -> LanguageModel:
    """Learns from all texts with a language; ``weight`` is added to each piece's count, so none is impossible.

    Longer pieces that no text uses are left out. What reaches the driver is bounded by pieces times languages.
    """
    pieces = read_pieces(ranks_path)
    counts = count_pieces(texts.filter(F.col("lang").isNotNull()), pieces).toPandas()
    languages, docs = sorted(counts["lang"].unique()), counts[counts["piece"].isna()].set_index("lang")["n"]
    seen = set(counts["piece"].dropna().astype(int))
    used = {piece: rank for piece, rank in pieces.items() if len(piece) == 1 or rank in seen}
    table = (counts.dropna().pivot(index="piece", columns="lang", values="n")
             .reindex(index=list(used.values()), columns=languages).fillna(0).to_numpy(float))
    return LanguageModel.build(languages, docs.reindex(languages).to_numpy(float), list(used), table, weight)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score, the chance of that language given the text.

    A null text or one without a letter gets ``und`` and 0, as does every text if no language was learned. Repeated rows are
    told each time, other columns are ignored, and an empty table gives an empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vars(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = LanguageModel(**sent.value)
        names, width = np.array([*told.languages, "und"], object), len(told.languages)
        known, scores = {}, np.zeros((0, width + 1))
        for rows in batches:
            for part in slices(rows, "text", BATCH_BYTES):
                words, sizes = text_words(part.column("text"))
                fresh = set(words).difference(known)
                if len(known) + len(fresh) > KNOWN_WORDS:
                    known, scores, fresh = {}, scores[:0], set(words)
                known.update(zip(fresh, itertools.count(len(scores))))
                scores = np.concatenate([scores, told.word_scores(list(fresh))])
                own = scores[np.fromiter(map(known.__getitem__, words), np.int64, len(words))]
                text = np.repeat(np.arange(len(sizes)), sizes)
                total = np.stack([np.bincount(text, own[:, k], len(sizes)) for k in range(width + 1)], axis=1)
                blank, total = total[:, -1] == 0, total[:, :-1] + told.share
                if width:
                    best = total.argmax(axis=1)
                    chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                else:
                    best, chance, blank = np.zeros(len(sizes), int), np.zeros(len(sizes)), np.ones(len(sizes), bool)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[np.where(blank, width, best)], pa.string()), pa.array(np.where(blank, 0.0, chance))],
                    ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double")
