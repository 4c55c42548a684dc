"""Main text of web pages by a recurrent labeller of their blocks.

A page is read as the sequence of its text blocks. Each has a vector of its tag path, its
hashed words and its shape. A bidirectional LSTM in numpy reads the sequence both ways and labels
every block with the whole page in view, so a paragraph is judged by what surrounds it.
The labeller learns from sample layouts filled with the corpus's own texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.html_blocks import SamplePages, read_blocks
from ledgerlens.llm.words import WordHasher

PATH_SIZE, WORDS_SIZE, SHAPE_SIZE, STATE = 96, 32, 8, 24
INPUT = PATH_SIZE + WORDS_SIZE + SHAPE_SIZE
#: Pages whose texts fill the sample layouts, and layouts learned from.
SAMPLE_PAGES, LAYOUTS = 300, 2000
#: Most pages read side by side, and most blocks they take once padded to one length.
TOGETHER, MOST_BLOCKS = 256, 1 << 16

Block = tuple[str, tuple[str, ...], float]


class BlockVectors:
    """Input vectors of blocks."""

    def __init__(self):
        self.hasher, self.paths = WordHasher(between=bytes(b for b in range(128) if not chr(b).isalnum())), {}

    def _path(self, path: tuple[str, ...]) -> np.ndarray:
        if path not in self.paths:
            if len(self.paths) > 50_000:
                self.paths.clear()
            vector = np.zeros(PATH_SIZE, np.float32)
            for depth, step in enumerate(path[::-1]):
                for word in step.split():
                    vector[zlib.crc32(word.encode()) % (PATH_SIZE - 32)] = 1
                    if depth < 2:
                        vector[PATH_SIZE - 32 + zlib.crc32(word.encode(), 1) % 32] = 1
            self.paths[path] = vector
        return self.paths[path]

    def __call__(self, blocks: list[Block]) -> np.ndarray:
        out = np.zeros((len(blocks), INPUT), np.float32)
        if not blocks:
            return out
        texts = [b[0] for b in blocks]
        out[:, :PATH_SIZE] = [self._path(b[1]) for b in blocks]
        words = np.zeros(len(blocks))
        for row, end, hashes, before, *_ in self.hasher.segments(pa.array(texts)):
            words[row:end] = np.diff(before)
            owner = np.repeat(np.arange(end - row), np.diff(before))
            counts = np.bincount(owner * WORDS_SIZE + (hashes % np.uint64(WORDS_SIZE)).astype(np.int64), minlength=(end - row) * WORDS_SIZE)
            out[row:end, PATH_SIZE:PATH_SIZE + WORDS_SIZE] = counts.reshape(-1, WORDS_SIZE)
        out[:, PATH_SIZE:PATH_SIZE + WORDS_SIZE] /= np.sqrt(np.maximum(words, 1))[:, None]
        out[:, -SHAPE_SIZE] = np.log1p(words) / 3
        out[:, -SHAPE_SIZE + 1] = [b[2] for b in blocks]
        out[:, -SHAPE_SIZE + 2] = [t[-1] in ".!?\"'" for t in texts]
        out[:, -SHAPE_SIZE + 3] = words <= 3
        out[:, -SHAPE_SIZE + 4] = words >= 15
        return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class BlockLabeller:
    """Bidirectional LSTM with one output per block. Arrays are (time, page, feature)."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.theta = {"out": draw(2 * STATE, 1), "bias": np.zeros(1, np.float32)}
        for way in "fb":
            start = np.zeros(4 * STATE, np.float32)
            start[STATE:2 * STATE] = 1  # remember at first
            self.theta |= {f"x{way}": draw(INPUT, 4 * STATE), f"h{way}": draw(STATE, 4 * STATE), f"b{way}": start}

    def _read(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States after each block, and what learning needs."""
        gates = x @ self.theta[f"x{way}"] + self.theta[f"b{way}"]
        h = c = np.zeros((x.shape[1], STATE), np.float32)
        states, trace = np.zeros((*x.shape[:2], STATE), np.float32), []
        for t, gate in enumerate(gates):
            gate = gate + h @ self.theta[f"h{way}"]
            i, f, o = np.split(_sigmoid(gate[:, :3 * STATE]), 3, axis=1)
            g = np.tanh(gate[:, 3 * STATE:])
            before, c = c, f * c + i * g
            squashed = np.tanh(c)
            trace.append((h, before, i, f, o, g, squashed))
            h = states[t] = o * squashed
        return states, trace

    def _learn(self, x: np.ndarray, way: str, trace: list, pull: np.ndarray, slopes: dict) -> None:
        """Adds the slopes of one direction, given those of its states."""
        dh = dc = np.zeros((x.shape[1], STATE), np.float32)
        dgates = np.zeros((*x.shape[:2], 4 * STATE), np.float32)
        for t in range(len(trace) - 1, -1, -1):
            h, before, i, f, o, g, squashed = trace[t]
            dh = dh + pull[t]
            dc = dc + dh * o * (1 - squashed ** 2)
            dgates[t] = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
            dh, dc = dgates[t] @ self.theta[f"h{way}"].T, dc * f
        flat = dgates.reshape(-1, 4 * STATE)
        slopes[f"x{way}"] = x.reshape(-1, INPUT).T @ flat
        slopes[f"h{way}"] = np.stack([s[0] for s in trace]).reshape(-1, STATE).T @ flat
        slopes[f"b{way}"] = flat.sum(axis=0)

    @staticmethod
    def _pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pages side by side, which places are filled, and the index that turns each page around."""
        size = np.array([len(p) for p in pages])
        x = np.zeros((size.max(), len(pages), INPUT), np.float32)
        for k, page in enumerate(pages):
            x[:len(page), k] = page
        time = np.arange(size.max())[:, None]
        return x, time < size, np.where(time < size, size - 1 - time, time)

    def scores(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Log-odds that each block is main text; pages need at least one block."""
        x, _, turned = self._pad(pages)
        column = np.arange(len(pages))
        there, back = self._read(x, "f")[0], self._read(x[turned, column], "b")[0][turned, column]
        z = (np.concatenate([there, back], axis=2) @ self.theta["out"] + self.theta["bias"])[..., 0]
        return [z[:len(p), k] for k, p in enumerate(pages)]

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 10, rate: float = 0.01, together: int = 32) -> None:
        """Adam on the mean log loss of blocks."""
        first = {k: np.zeros_like(v) for k, v in self.theta.items()}
        second, step = {k: np.zeros_like(v) for k, v in self.theta.items()}, 0
        order = sorted(range(len(pages)), key=lambda k: len(pages[k]))
        groups = [order[i:i + together] for i in range(0, len(order), together)]
        rng = np.random.default_rng(11)
        for turn in range(rounds):
            for group in rng.permutation(len(groups)):
                chosen = [pages[k] for k in groups[group]]
                x, filled, turned = self._pad(chosen)
                column = np.arange(len(chosen))
                y = np.zeros(filled.shape, np.float32)
                for k, own in enumerate(groups[group]):
                    y[:len(labels[own]), k] = labels[own]
                reverse = x[turned, column]
                (there, seen), (back, seen_back) = self._read(x, "f"), self._read(reverse, "b")
                both = np.concatenate([there, back[turned, column]], axis=2)
                miss = (_sigmoid((both @ self.theta["out"] + self.theta["bias"])[..., 0]) - y) * filled / filled.sum()
                slopes = {"out": (both * miss[..., None]).sum(axis=(0, 1))[:, None], "bias": np.array([miss.sum()])}
                pull = miss[..., None] * self.theta["out"][:, 0]
                self._learn(x, "f", seen, pull[..., :STATE], slopes)
                self._learn(reverse, "b", seen_back, pull[..., STATE:][turned, column], slopes)
                step += 1
                pace = rate * (1 - turn / rounds) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                norm = max(1.0, float(np.sqrt(sum((s ** 2).sum() for s in slopes.values()))))
                for k, slope in slopes.items():
                    first[k] = 0.9 * first[k] + 0.1 * slope / norm
                    second[k] = 0.999 * second[k] + 0.001 * (slope / norm) ** 2
                    self.theta[k] = (self.theta[k] - pace * first[k] / (np.sqrt(second[k]) + 1e-7)).astype(np.float32)


def train(pages: DataFrame, sample: int = SAMPLE_PAGES, layouts: int = LAYOUTS) -> BlockLabeller:
    """Learns from ``layouts`` sample pages filled with the texts of at most ``sample`` pages, chosen by a hash of their ids."""
    rows = pages.filter("html is not null").orderBy(F.xxhash64("page_id"), "page_id").limit(sample).select("html").collect()
    source = SamplePages([text for row in rows for text, _, _ in read_blocks(row.html)])
    vectors, made = BlockVectors(), [source.page() for _ in range(layouts)]
    made = [(vectors(read_blocks(html)), np.array(main, np.float32)) for html, main in made if main]
    labeller = BlockLabeller()
    labeller.fit(*map(list, zip(*made)))
    return labeller


def read_together(order: list[int], sizes: list[int]) -> Iterator[list[int]]:
    """Cuts pages, given from short to long, into groups that take bounded room once padded; a very long page is read alone."""
    group: list[int] = []
    for k in order:
        if group and (len(group) == TOGETHER or (len(group) + 1) * sizes[k] > MOST_BLOCKS):
            yield group
            group = []
        group.append(k)
    if group:
        yield group


def main_texts(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """page_id, url and text: the blocks labelled as main text, joined by line feeds.

    A page without main text, with empty or with null html has an empty text. Broken markup is read as far as it
    goes. Repeated rows are read each time, other columns are ignored, and an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = BlockVectors()
        for rows in batches:
            for at in range(0, rows.num_rows, TOGETHER * 4):
                part = rows.slice(at, TOGETHER * 4)
                blocks = [read_blocks(html or "") for html in part.column("html").to_pylist()]
                texts = [""] * len(blocks)
                order = sorted((k for k, b in enumerate(blocks) if b), key=lambda k: len(blocks[k]))
                for group in read_together(order, list(map(len, blocks))):
                    flat = vectors([b for k in group for b in blocks[k]])
                    ends = np.cumsum([len(blocks[k]) for k in group])
                    for k, score in zip(group, labeller.scores(np.split(flat, ends[:-1]))):
                        texts[k] = "\n".join(b[0] for b, s in zip(blocks[k], score) if s > 0)
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string")
