"""A small gated recurrent network over word numbers, in numpy.

The probability of a word is that of its class times that of the word within
the class.  Documents run side by side in lanes; a lane takes one document
after the other and keeps its state from window to window, so every word is
predicted from all before it in its document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

HIDDEN = 16
WINDOW = 32
#: Words of a text that are learned in a row.
STRETCH = 512
#: Words of a lane's share of the texts, at least.
UPDATE_WORDS = 400


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def choose(x: np.ndarray, place: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """The log probability of ``place`` in each row of scores and, to learn from
    it, how far all probabilities are off.  Scores stay small enough for their
    exponentials, since biases are logarithms of shares."""
    rows, chance = np.arange(len(x)), np.exp(x)
    total = chance.sum(1)
    logp = x[rows, place] - np.log(total)
    if not learn:
        return logp, None
    chance /= total[:, None]
    chance[rows, place] -= 1
    return logp, chance


def lanes(sizes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deals texts of ``sizes`` words to ``count`` lanes, long ones first.

    Returns the place (step and lane) of every word, texts in order, and how
    many lanes are in use at each step; lanes are numbered from the longest.
    """
    order = np.argsort(-sizes, kind="stable")
    turn = np.arange(len(sizes)) % (2 * count)
    lane = np.empty(len(sizes), np.int64)
    lane[order] = np.minimum(turn, 2 * count - 1 - turn)
    total = np.bincount(lane, sizes, count).astype(np.int64)
    name = np.empty(count, np.int64)
    name[np.argsort(-total, kind="stable")] = np.arange(count)
    lane, total = name[lane], np.sort(total)[::-1]
    begin = np.empty(len(sizes), np.int64)
    by_lane = np.argsort(lane, kind="stable")
    run = np.cumsum(sizes[by_lane]) - sizes[by_lane]
    begin[by_lane] = run - (np.cumsum(total) - total)[lane[by_lane]]
    step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - begin, sizes)
    return step, np.repeat(lane, sizes), np.searchsorted(-total, -np.arange(total.max(initial=0)), "left")


@dataclass
class Network:
    """Weights; words are numbered by falling frequency, the last number
    standing for all rarer ones, which form a class of their own.  The other
    classes hold about as many words as there are classes."""

    words: int
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def start(cls, counts: np.ndarray) -> Network:
        """Untrained, but with the words' own frequencies ``counts``."""
        words, draw = len(counts) - 1, np.random.default_rng(3)
        width = max(1, round(words ** 0.5))
        classes = -(-words // width)
        own = np.full(classes * width, 1e-9)
        own[:words] = np.maximum(counts[:-1], 1e-9)
        own = own.reshape(classes, width) / max(1, counts.sum())
        small = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
        return cls(words, {
            "input": small(words + 1, 3 * HIDDEN), "state": small(HIDDEN, 3 * HIDDEN),
            "class": small(HIDDEN, classes + 1),
            "class_bias": np.log(np.append(own.sum(1), max(1, counts[-1]) / max(1, counts.sum()))).astype(np.float32)[None],
            "word": small(classes, HIDDEN, width), "word_bias": np.log(own).astype(np.float32)[:, None]})

    def windows(self, words: np.ndarray, sizes: np.ndarray, count: int) -> Iterator[tuple]:
        """Runs all texts and yields, for each window, the places of its words
        in ``words`` and all that is needed to score or to learn from them."""
        w = self.weights
        step, lane, live = lanes(sizes, count)
        at = np.argsort(step * count + lane)  # by step, then lane
        ends = np.cumsum(live)
        starts = np.zeros(len(words) + 1, bool)
        starts[np.cumsum(sizes) - sizes] = True
        state = np.zeros((count, HIDDEN), np.float32)
        for begin in range(0, len(live), WINDOW):
            steps = []
            for t in range(begin, min(begin + WINDOW, len(live))):
                places = at[ends[t] - live[t]:ends[t]]
                state = state[:live[t]] * ~starts[places][:, None]
                put = w["input"][words[places]]
                kept = state @ w["state"]
                gates = sigmoid(put[:, :2 * HIDDEN] + kept[:, :2 * HIDDEN])
                new = np.tanh(put[:, 2 * HIDDEN:] + gates[:, HIDDEN:] * kept[:, 2 * HIDDEN:])
                after = new + gates[:, :HIDDEN] * (state - new)
                steps.append((places, state, kept, gates, new))
                state = after
            yield steps

    def likelihoods(self, words: np.ndarray, states: np.ndarray, learn: dict[str, np.ndarray] | None = None) -> tuple:
        """Natural log probability of each word after each state; with
        ``learn``, also the gradients, added there, and that of the states."""
        w = self.weights
        total, _, width = w["word"].shape
        group = np.where(words == self.words, total, words // width)
        logp, off = choose(states @ w["class"] + w["class_bias"], group, learn is not None)
        back = None
        if learn is not None:
            learn["class"] += states.T @ off
            learn["class_bias"] += off.sum(0, keepdims=True)
            back = off @ w["class"].T
        order = np.argsort(group, kind="stable")
        edges = np.searchsorted(group[order], np.arange(total + 1))
        for g, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
            own = order[a:b]
            if len(own):
                known = states[own]
                more, off = choose(known @ w["word"][g] + w["word_bias"][g], words[own] - g * width, learn is not None)
                logp[own] += more
                if learn is not None:
                    learn["word"][g] += known.T @ off
                    learn["word_bias"][g] += off.sum(0, keepdims=True)
                    back[own] += off @ w["word"][g].T
        return logp, back

    def score(self, words: np.ndarray, sizes: np.ndarray, count: int = 1024) -> np.ndarray:
        """Natural log probability of every word of all texts."""
        logp = np.zeros(len(words))
        for steps in self.windows(words, sizes, count):
            places = np.concatenate([s[0] for s in steps])
            logp[places] = self.likelihoods(words[places], np.concatenate([s[1] for s in steps]))[0]
        return logp

    def train(self, words: np.ndarray, sizes: np.ndarray, count: int = 512, rate: float = 0.01) -> None:
        """One pass of Adam over the texts; gradients end at a window's start.
        Few words are learned in fewer than ``count`` lanes, for more steps.
        Long texts are learned in stretches side by side, each from a fresh state."""
        w = self.weights
        whole = sizes // STRETCH
        last = sizes - whole * STRETCH
        stretches = np.full(int((whole + 1).sum()), STRETCH)
        stretches[np.cumsum(whole + 1) - 1] = last
        sizes = stretches[stretches > 0]
        count = max(1, min(count, len(words) // UPDATE_WORDS))
        mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        for turn, steps in enumerate(self.windows(words, sizes, count), 1):
            places = np.concatenate([s[0] for s in steps])
            grads = {k: np.zeros_like(v) for k, v in w.items()}
            back = self.likelihoods(words[places], np.concatenate([s[1] for s in steps]), grads)[1]
            ends = np.cumsum([len(s[0]) for s in steps])
            behind = np.zeros((len(steps[-1][0]), HIDDEN), np.float32)  # gradient of the state after each step
            to_input = np.empty((len(places), 3 * HIDDEN), np.float32)
            for (at, state, kept, gates, new), end in zip(reversed(steps), ends[::-1]):
                behind = np.pad(behind, ((0, len(at) - len(behind)), (0, 0)))
                keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
                to_new = behind * (1 - keep) * (1 - new * new)
                to_gates = np.hstack((behind * (state - new), to_new * kept[:, 2 * HIDDEN:])) * gates * (1 - gates)
                to_kept = np.hstack((to_gates, to_new * reset))
                to_input[end - len(at):end] = np.hstack((to_gates, to_new))
                grads["state"] += state.T @ to_kept
                behind = (behind * keep + to_kept @ w["state"].T + back[end - len(at):end]) * (state != 0).any(1, keepdims=True)
            order = np.argsort(words[places], kind="stable")
            read, first = np.unique(words[places][order], return_index=True)
            grads["input"][read] = np.add.reduceat(to_input[order], first)
            for k, g in grads.items():
                g /= len(places)
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                w[k] -= rate * (mean[k] / (1 - 0.9 ** turn)) / (np.sqrt(square[k] / (1 - 0.99 ** turn)) + 1e-8)
