"""A small gated recurrent network over word numbers, in numpy.

The output is factored: first the class of the next word, then the word within
its class, so a word costs two short softmaxes and not one over all words.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

HIDDEN = 16
CLASS_WORDS = 64
LANES = 1024
LEARNING_LANES = 512
WINDOW = 32
LEARNING_RATE = 0.03


def _gate(values: np.ndarray) -> np.ndarray:
    """A gate from 0 to 1; half as steep a scale as the logistic function's."""
    values = np.tanh(values)
    values += 1
    values *= 0.5
    return values


def _weighed(states: np.ndarray, weights: np.ndarray, base: np.ndarray,
             chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log share of the chosen output in each row, all outputs' exponentials and their sums.

    States lie between -1 and 1 and weights stay small, so exponentials need no shift.
    """
    logits = states @ weights
    logits += base
    out = logits[np.arange(len(logits)), chosen]
    np.exp(logits, out=logits)
    total = logits @ np.ones(logits.shape[1], np.float32)
    return out - np.log(total), logits, total


@dataclass
class Windows:
    """Texts side by side in lanes, each lane a queue of whole texts.

    ``words`` and ``texts`` are (lane, step); -1 marks steps after a lane's end.
    Lanes are sorted by length, so those still running are always the first.
    """

    words: np.ndarray
    texts: np.ndarray

    @staticmethod
    def of(texts: list[np.ndarray], lanes: int = LANES) -> Windows:
        # A text runs in one lane, so more lanes than this would mostly stand idle.
        useful = 2 * sum(map(len, texts)) // max(map(len, texts), default=1)
        queues = [(0, lane, []) for lane in range(min(lanes, len(texts), max(useful, 1)))]
        for number in sorted(range(len(texts)), key=lambda number: -len(texts[number])):
            length, lane, queue = heapq.heappop(queues)
            queue.append(number)
            heapq.heappush(queues, (length + len(texts[number]), lane, queue))
        queues.sort(key=lambda lane: -lane[0])
        shape = len(queues), queues[0][0] if queues else 0
        words, owners = np.full(shape, -1, np.int32), np.full(shape, -1, np.int32)
        for lane, (length, _, queue) in enumerate(queues):
            words[lane, :length] = np.concatenate([texts[number] for number in queue])
            owners[lane, :length] = np.repeat(queue, [len(texts[number]) for number in queue])
        return Windows(words, owners)

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Words, owners and previous words (-1 at a text's start) of each window."""
        before = np.full_like(self.words, -1)
        before[:, 1:] = np.where(self.texts[:, 1:] == self.texts[:, :-1], self.words[:, :-1], -1)
        for start in range(0, self.words.shape[1], WINDOW):
            running = np.count_nonzero(self.words[:, start] >= 0)
            part = slice(None, running), slice(start, start + WINDOW)
            yield self.words[part], self.texts[part], before[part]


class GatedNetwork:
    """Predicts word numbers 0 to ``words - 1``; the last one is a class of its own."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights
        self.squares = {name: np.full_like(value, 1e-6) for name, value in weights.items()}

    @staticmethod
    def fresh(counts: np.ndarray, hidden: int = HIDDEN, seed: int = 0) -> GatedNetwork:
        """Random recurrent weights; the output starts at the words' shares in ``counts``."""
        random = np.random.default_rng(seed)
        usual, last = counts[:-1].astype(float) + 0.5, counts[-1] + 0.5
        classes = -(-len(usual) // CLASS_WORDS)
        padded = np.zeros(classes * CLASS_WORDS)
        padded[:len(usual)] = usual
        padded = padded.reshape(classes, CLASS_WORDS)
        mass = np.append(padded.sum(1), last)
        with np.errstate(divide="ignore"):
            word_base = np.maximum(np.log(padded / padded.sum(1, keepdims=True)), -60)
        # The first axis tells the gates that keep and reset the state from what is new.
        # One more input row stands for the start of a text.
        return GatedNetwork({name: value.astype(np.float32) for name, value in {
            "input": random.normal(size=(3, len(counts) + 1, hidden)) * 0.1,
            "recurrent": random.normal(size=(3, hidden, hidden)) / np.sqrt(hidden),
            "class": np.zeros((hidden, classes + 1)), "class_base": np.log(mass / mass.sum()),
            "word": np.zeros((classes, hidden, CLASS_WORDS)), "word_base": word_base}.items()})

    def states(self, before: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        """Hidden states for a window (step, lane, hidden), the last one, and what learning needs."""
        recurrent = self.weights["recurrent"]
        inputs = np.take(self.weights["input"], before.T, axis=1)
        goes_on = (before.T >= 0)[..., None].astype(np.float32)
        out, kept = np.empty(inputs.shape[1:], np.float32), []
        for step in range(len(out)):
            state = state * goes_on[step]
            own = state @ recurrent
            gates = _gate(inputs[:2, step] + own[:2])
            keep, reset = gates
            new = reset * own[2]
            new += inputs[2, step]
            np.tanh(new, out=new)
            kept.append((state, keep, reset, new, own[2]))
            state = state - new
            state *= keep
            state += new
            out[step] = state
        return out, state, kept

    def log_shares(self, states: np.ndarray, words: np.ndarray,
                   slopes: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of ``words`` after ``states``.

        With ``slopes``, adds the gradients of the summed loss there and returns
        the gradient by the states as well.
        """
        w = self.weights
        group = words // CLASS_WORDS
        group[words == w["input"].shape[1] - 2] = len(w["word"])
        out, shares, total = _weighed(states, w["class"], w["class_base"], group)
        back = None
        if slopes is not None:
            shares /= total[:, None]
            shares[np.arange(len(words)), group] -= 1
            slopes["class"] += states.T @ shares
            slopes["class_base"] += np.ones(len(words), np.float32) @ shares
            back = shares @ w["class"].T
        # Sorted by class, each class is one slice; words outside all classes come last.
        order = np.argsort(group.astype(np.int16), kind="stable")
        edges = np.searchsorted(group[order], np.arange(len(w["word"]) + 1))
        order = order[:edges[-1]]
        states, places = states[order], words[order] % CLASS_WORDS
        inner, inner_back = np.empty(len(order), np.float32), np.empty_like(states)
        for number, (first, end) in enumerate(zip(edges, edges[1:])):
            if first == end:
                continue
            own, place = states[first:end], places[first:end]
            inner[first:end], shares, total = _weighed(own, w["word"][number], w["word_base"][number], place)
            if slopes is not None:
                shares /= total[:, None]
                shares[np.arange(len(own)), place] -= 1
                slopes["word"][number] += own.T @ shares
                slopes["word_base"][number] += np.ones(len(own), np.float32) @ shares
                np.matmul(shares, w["word"][number].T, out=inner_back[first:end])
        out[order] += inner
        if slopes is not None:
            back[order] += inner_back
        return out, back

    def learn(self, texts: list[np.ndarray], lanes: int = LEARNING_LANES, rate: float = LEARNING_RATE) -> None:
        """One pass over texts: errors flow back through one window, states go on to the next.

        Where only a few long texts still run, a window has few words and counts
        for less, so that it doesn't draw the weights towards those texts.
        """
        w, state = self.weights, np.zeros((lanes, self.weights["recurrent"].shape[-1]), np.float32)
        windows = Windows.of(texts, lanes)
        size = len(windows.words) * WINDOW
        for words, _, before in windows:
            out, state, kept = self.states(before, state[:len(words)])
            slopes = {name: np.zeros_like(value) for name, value in w.items()}
            there = words.T >= 0
            back = np.zeros_like(out)
            back[there] = self.log_shares(out[there], words.T[there], slopes)[1]
            self._flow_back(before, back, kept, slopes)
            for name, slope in slopes.items():
                slope /= size
                self.squares[name] += slope ** 2
                w[name] -= rate * slope / np.sqrt(self.squares[name])

    def _flow_back(self, before: np.ndarray, back: np.ndarray, kept: list, slopes: dict[str, np.ndarray]) -> None:
        recurrent = self.weights["recurrent"].transpose(0, 2, 1).copy()
        size = recurrent.shape[-1]
        given = np.empty((3, *back.shape), np.float32)
        goes_on = (before.T >= 0)[..., None].astype(np.float32)
        later = np.zeros_like(back[0])
        for step in range(len(kept) - 1, -1, -1):
            state, keep, reset, new, own = kept[step]
            error = back[step] + later
            later = error * keep
            d_new = error - later
            by_keep = (state - new) * later
            by_keep *= 2 * (1 - keep)
            d_new *= 1 - new * new
            through = np.stack([by_keep, d_new * own, d_new])
            through[1:] *= reset
            through[1] *= 2 * (1 - reset)
            for number, slope in enumerate(through):
                slopes["recurrent"][number] += state.T @ slope
                later += slope @ recurrent[number]
            later *= goes_on[step]
            given[:2, step] = through[:2]
            given[2, step] = d_new
        flat, rows = before.T.ravel(), given.reshape(3, -1, size)
        order = np.argsort(flat.astype(np.int16), kind="stable")
        used, first = np.unique(flat[order], return_index=True)
        slopes["input"][:, used] += np.add.reduceat(np.take(rows, order, axis=1), first, axis=1)

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of each whole text (at least one word each)."""
        totals = np.zeros(len(texts))
        state = np.zeros((LANES, self.weights["recurrent"].shape[-1]), np.float32)
        for words, owners, before in Windows.of(texts):
            out, state, _ = self.states(before, state[:len(words)])
            there = words.T >= 0
            found, _ = self.log_shares(out[there], words.T[there])
            totals += np.bincount(owners.T[there], weights=found, minlength=len(texts))
        return totals
