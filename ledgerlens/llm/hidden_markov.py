"""Hidden Markov model over word groups: Baum-Welch counts and exact likelihoods in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 256
WINDOWS_AT_ONCE = 256  # few enough for their arrays to stay in cache


@dataclass
class HiddenMarkov:
    """Chances of the first state, of a state in mid-text, of each next state, and of each group by state."""

    first: np.ndarray
    within: np.ndarray
    step: np.ndarray
    emit: np.ndarray

    @staticmethod
    def start(states: int, share: np.ndarray, seed: int = 1) -> HiddenMarkov:
        """States that tend to stay, each a random variation of the groups' shares."""
        emit = share * np.random.default_rng(seed).gamma(2.0, 0.5, (states, len(share)))
        even = np.full(states, 1 / states)
        step = np.full((states, states), 0.05 / states) + 0.95 * np.eye(states)
        return HiddenMarkov(even, even, step, emit / emit.sum(axis=1, keepdims=True))

    def counts(self, texts: list[np.ndarray]) -> np.ndarray:
        """Expected counts over the texts' groups, flat: first, within, step, emit; last the texts' natural log probability.

        Texts are read in windows of 256 words, which changes only the chance of a window's first state.
        """
        total = np.zeros(self.first.size * 2 + self.step.size + self.emit.size + 1)
        size = np.array([len(t) for t in texts])
        pieces = -(-size // WINDOW)
        flat = np.concatenate(texts) if len(texts) else np.zeros(0, np.int64)
        place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = np.repeat(np.cumsum(size) - size, pieces) + place * WINDOW
        length = np.minimum(np.repeat(size, pieces) - place * WINDOW, WINDOW)
        order = np.argsort(length, kind="stable")
        for at in range(0, len(order), WINDOWS_AT_ONCE):
            own = order[at:at + WINDOWS_AT_ONCE]
            time = np.arange(length[own].max())[:, None]
            filled = time < length[own]
            total += self._window_counts(flat[np.where(filled, begin[own] + time, 0)], filled, place[own] == 0)
        return total

    def _window_counts(self, groups: np.ndarray, filled: np.ndarray, opens: np.ndarray) -> np.ndarray:
        step = self.step.astype(np.float32)
        seen = np.ascontiguousarray(self.emit.T, np.float32)[groups]
        seen *= filled[..., None]
        ahead, scale = np.empty_like(seen), np.empty(groups.shape, np.float32)
        state = np.where(opens[:, None], self.first, self.within).astype(np.float32)
        for t in range(len(groups)):
            state = (state if t == 0 else state @ step) * seen[t]
            whole = state.sum(axis=1)
            scale[t] = np.where(whole > 0, whole, 1)
            state = ahead[t] = state / scale[t][:, None]
        seen /= scale[..., None]
        behind, back, full = np.ones_like(seen), np.ascontiguousarray(step.T), filled.all(axis=1)
        for t in range(len(groups) - 2, -1, -1):
            seen[t + 1] *= behind[t + 1]
            np.matmul(seen[t + 1], back, out=behind[t])
            if not full[t + 1]:
                behind[t][~filled[t + 1]] = 1
        states = len(self.first)
        moved = ahead[:-1].reshape(-1, states).T @ seen[1:].reshape(-1, states) * self.step
        ahead *= behind
        # Both are converted once, not for each state.
        place, shares = groups.ravel().astype(np.intp), np.ascontiguousarray(ahead.reshape(-1, states).T, np.float64)
        emit = np.stack([np.bincount(place, share, self.emit.shape[1]) for share in shares])
        return np.concatenate([ahead[0][opens].sum(axis=0), ahead[0][~opens].sum(axis=0), moved.ravel(), emit.ravel(),
                               [np.log(scale, dtype=np.float64).sum()]])

    def updated(self, counts: np.ndarray, share: np.ndarray, weight: float = 50.0) -> HiddenMarkov:
        """The next estimate; ``weight`` pseudo-counts spread by the groups' shares keep every group possible."""
        n = len(self.first)
        first, within, step, emit = np.split(counts[:-1], np.cumsum([n, n, n * n]))
        norm = lambda x: x / x.sum(axis=-1, keepdims=True)
        return HiddenMarkov(norm(first + 1), norm(within + 1), norm(step.reshape(n, n) + 1), norm(emit.reshape(n, -1) + weight * share))

    def log_likelihoods(self, flat: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Natural log probability of each whole text's groups, by the scaled forward recursion.

        ``flat`` holds the texts on end. Long texts come first, so that ended ones drop off the end of the arrays.
        """
        order = np.argsort(-size, kind="stable")
        begin, length = (np.cumsum(size) - size)[order], size[order]
        emit, total = np.ascontiguousarray(self.emit.T), np.zeros(len(size))
        state = np.tile(self.first, (len(size), 1))
        active = np.searchsorted(-length, -np.arange(int(length.max(initial=0))), "left")
        for t, live in enumerate(active.tolist()):
            state = (state[:live] if t == 0 else state[:live] @ self.step) * emit[flat[begin[:live] + t]]
            whole = state.sum(axis=1)
            state /= whole[:, None]
            total[:live] += np.log(whole)
        out = np.empty(len(size))
        out[order] = total
        return out
