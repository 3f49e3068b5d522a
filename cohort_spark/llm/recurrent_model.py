"""A small gated recurrent language model in numpy with a class-factored softmax.

The next token's class is predicted first, then the token within its class. Frequent words
(the head) have learnt classes of about equal weight; all other words fall into tail classes
by their last letters, in which a word's share is its smoothed count. So every possible text
has a probability. Output biases start at the corpus frequencies: an untrained model is a
unigram model, and training adds what the words before tell.

Arrays hold one feature per row and one token per column, so numpy works on long runs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

HIDDEN = 24
#: At least; their number grows with the root of the number of head words.
HEAD_CLASSES = 32
TAIL_CLASSES = 32
#: Steps that the state is carried before gradients are cut, and texts read side by side.
WINDOW = 16
LANES = 500
#: A short stream is read in fewer lanes, so that it still moves the model this often.
LEAST_WINDOWS = 32
#: Tokens that are scored at once, about: many steps of few texts or few steps of many.
SCORED_TOKENS = 8192
END = 0


@dataclass
class Vocabulary:
    """Head words by rank: sorted hashes with their token numbers, counts and classes. Token
    0 is the end of a text; numbers from ``size`` on are the tail classes."""

    keys: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    word_class: np.ndarray
    tail_words: np.ndarray  # training tokens in each tail class
    tail_distinct: np.ndarray

    @property
    def size(self) -> int:
        return len(self.counts)

    @property
    def classes(self) -> int:
        return head_classes(self.size)

    def tokens(self, keys: np.ndarray) -> np.ndarray:
        """Token numbers of word hashes, whose last five bits are their tail class."""
        out = self.size + (keys & np.uint64(TAIL_CLASSES - 1)).astype(np.int64)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            out = np.where(self.keys[at] == keys, self.numbers[at], out)
        return out


def head_classes(words: int) -> int:
    return max(HEAD_CLASSES, round(0.7 * math.sqrt(words)))


def vocabulary(keys: np.ndarray, counts: np.ndarray, ends: int, tail_words: np.ndarray, tail_distinct: np.ndarray) -> Vocabulary:
    """Head words in order of falling frequency, the end token first. Classes split the sum
    of square roots of the counts evenly."""
    counts = np.concatenate(([ends], counts)).astype(np.int64)
    mass = np.sqrt(counts + 1.0)
    classes = head_classes(len(counts))
    word_class = np.minimum((np.cumsum(mass) - mass / 2) / mass.sum() * classes, classes - 1).astype(np.int64)
    order = np.argsort(keys)
    return Vocabulary(keys[order], order + 1, counts, word_class, tail_words, tail_distinct)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def _softmax(x: np.ndarray) -> np.ndarray:
    """Of each column, in place."""
    x -= x.max(axis=0)
    np.exp(x, out=x)
    x *= 1 / x.sum(axis=0)
    return x


def _log_sum(x: np.ndarray) -> np.ndarray:
    """Logarithm of the sum of exponentials of each column; ``x`` is used up."""
    most = x.max(axis=0)
    x -= most
    return np.log(np.exp(x, out=x).sum(axis=0)) + most


class GatedModel:
    def __init__(self, words: Vocabulary, seed: int = 3):
        rng = np.random.default_rng(seed)
        h, inputs, heads = HIDDEN, words.size + TAIL_CLASSES, words.classes
        self.words = words
        mass = np.bincount(words.word_class, words.counts + 0.1, heads)
        small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        empty = np.bincount(words.word_class, minlength=heads) == 0
        both = np.concatenate((mass, words.tail_words + 0.1 * (words.tail_distinct + 1)))
        self.p = {
            "A": small(3 * h, inputs), "U": small(3 * h, h), "b": np.zeros((3 * h, 1), np.float32), "Wc": np.zeros((heads + TAIL_CLASSES, h), np.float32),
            "bc": np.log(np.maximum(both, 0.1) / both.sum()).astype(np.float32)[:, None], "Wo": np.zeros((words.size, h), np.float32),
            "bo": np.log((words.counts + 0.1) / mass[words.word_class]).astype(np.float32)[:, None]}
        self.p["bc"][:heads][empty] = -50  # no token can have such a class
        self.class_of = np.concatenate((words.word_class, heads + np.arange(TAIL_CLASSES))).astype(np.uint16)
        # The words of a class follow one another.
        self.edges = np.searchsorted(words.word_class, np.arange(heads + 1))

    def _inputs(self, tokens: np.ndarray) -> np.ndarray:
        by_token = np.ascontiguousarray((self.p["A"] + self.p["b"]).T)
        return np.ascontiguousarray(by_token[tokens].T)

    def _step(self, h: np.ndarray, a: np.ndarray):
        """The state after a token, from the state before it and the token's inputs."""
        n = HIDDEN
        u = self.p["U"] @ h
        gates = _sigmoid(a[:2 * n] + u[:2 * n])
        z, r, u = gates[:n], gates[n:], u[2 * n:]
        new = r * u
        new += a[2 * n:]
        np.tanh(new, out=new)
        after = h - new
        after *= z
        after += new
        return after, z, r, new, u

    def _by_class(self, classes: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int, int]]]:
        """(order of the tokens by class, for each class of several words that occurs: its
        first and last place in that order, its first and last word)."""
        order = np.argsort(classes, kind="stable")
        at = np.searchsorted(classes[order], np.arange(self.words.classes + 1))
        spans = zip(at[:-1].tolist(), at[1:].tolist(), self.edges[:-1].tolist(), self.edges[1:].tolist())
        return order, [s for s in spans if s[0] < s[1] and s[3] - s[2] > 1]

    def log_probability(self, states: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Natural log probability of each token, or of its class if it is a tail token."""
        p, classes = self.p, self.class_of[token]
        order, spans = self._by_class(classes)
        states, token, classes = np.take(states, order, axis=1), token[order], classes[order]
        logits = p["Wc"] @ states + p["bc"]
        found = logits[classes, np.arange(len(token))]
        found -= _log_sum(logits)
        for first, last, low, high in spans:
            logits = p["Wo"][low:high] @ states[:, first:last] + p["bo"][low:high]
            found[first:last] += logits[token[first:last] - low, np.arange(last - first)]
            found[first:last] -= _log_sum(logits)
        out = np.empty_like(found)
        out[order] = found
        return out

    def score(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural log probability of each whole text (tokens one text after another). Texts
        advance side by side; the state of each is carried from window to window."""
        order = np.argsort(-lengths, kind="stable")
        first, size = (np.cumsum(lengths) - lengths)[order], lengths[order]
        total = np.zeros(len(lengths))
        h = np.zeros((HIDDEN, len(lengths)), np.float32)
        at, last = 0, int(size[0]) if len(size) else 0
        while at < last:
            steps = np.arange(at, min(at + max(1, SCORED_TOKENS // h.shape[1]), last))
            at += len(steps)
            alive = np.searchsorted(-size, -steps, side="left")
            ends = np.cumsum(alive)
            owner = np.arange(ends[-1]) - np.repeat(ends - alive, alive)
            seen = tokens[first[owner] + np.repeat(steps, alive)]
            a, states = self._inputs(seen), np.empty((HIDDEN, len(seen)), h.dtype)
            for n, end in zip(alive.tolist(), ends.tolist()):
                h = h[:, :n]
                states[:, end - n:end] = h
                h = self._step(h, a[:, end - n:end])[0]
            total += np.bincount(owner, self.log_probability(states, seen), len(total))
        out = np.empty_like(total)
        out[order] = total
        return out

    def train(self, tokens: np.ndarray, rate: float, squares: dict[str, np.ndarray]) -> None:
        """One pass over a stream of texts by truncated backpropagation through time. The
        stream is cut into lanes, the first of them one token longer where it doesn't divide
        evenly; the state starts anew after each end token."""
        lanes = max(1, min(LANES, len(tokens) // (WINDOW * LEAST_WINDOWS)))
        steps, longer = divmod(len(tokens), lanes)
        starts = np.arange(lanes) * steps + np.minimum(np.arange(lanes), longer)
        h = np.zeros((HIDDEN, lanes), np.float32)
        for at in range(0, steps, WINDOW):
            x = tokens[starts + np.arange(at, min(at + WINDOW, steps))[:, None]]
            h = self._train_window(x, h, rate, squares)
        if longer:
            self._train_window(tokens[starts[None, :longer] + steps], h[:, :longer], rate, squares)

    def gradients(self, x: np.ndarray, h: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, float]:
        """(gradients of the mean loss, state after the window, loss) of one window."""
        p, n, (steps, lanes) = self.p, HIDDEN, x.shape
        flat, going = x.ravel(), (x != END).astype(h.dtype)
        a, s, kept = self._inputs(flat), np.empty((n, x.size), h.dtype), []
        at = [slice(t * lanes, (t + 1) * lanes) for t in range(steps)]
        for t in range(steps):
            s[:, at[t]] = h
            h, *rest = self._step(h, a[:, at[t]])
            h *= going[t]
            kept.append(rest)

        classes = self.class_of[flat]
        order, spans = self._by_class(classes)
        ordered, token, classes, columns = np.take(s, order, axis=1), flat[order], classes[order], np.arange(x.size)
        d = _softmax(p["Wc"] @ ordered + p["bc"])
        right = d[classes, columns]
        loss = -np.log(right).sum()
        d[classes, columns] = right - 1
        g = {"Wc": d @ ordered.T, "bc": d.sum(axis=1, keepdims=True), "Wo": np.zeros_like(p["Wo"]), "bo": np.zeros_like(p["bo"])}
        into = p["Wc"].T @ d
        for first, last, low, high in spans:
            some = ordered[:, first:last]
            d = _softmax(p["Wo"][low:high] @ some + p["bo"][low:high])
            own = token[first:last] - low, columns[:last - first]
            right = d[own]
            loss -= np.log(right).sum()
            d[own] = right - 1
            g["Wo"][low:high], g["bo"][low:high] = d @ some.T, d.sum(axis=1, keepdims=True)
            into[:, first:last] += p["Wo"][low:high].T @ d
        ds = np.empty_like(into)
        ds[:, order] = into

        back = np.zeros_like(h)
        inputs, through = np.empty((3 * n, x.size), h.dtype), np.empty((3 * n, x.size), h.dtype)
        for t in range(steps - 1, -1, -1):
            z, r, new, u = kept[t]
            back *= going[t]
            kept_back = back * z
            dn = (back - kept_back) * (1 - new * new)
            du = through[:, at[t]]
            du[:n] = kept_back * (s[:, at[t]] - new) * (1 - z)
            np.multiply(dn, r, out=du[2 * n:])
            du[n:2 * n] = du[2 * n:] * u * (1 - r)
            inputs[2 * n:, at[t]] = dn
            back = p["U"].T @ du
            back += kept_back
            back += ds[:, at[t]]
        inputs[:2 * n] = through[:2 * n]
        g["U"], g["b"] = through @ s.T, inputs.sum(axis=1, keepdims=True)
        g["A"] = np.stack([np.bincount(flat, row, p["A"].shape[1]) for row in inputs]).astype(h.dtype)
        for v in g.values():
            v /= x.size
        return g, h, loss / x.size

    def _train_window(self, x: np.ndarray, h: np.ndarray, rate: float, squares: dict[str, np.ndarray]) -> np.ndarray:
        g, h, _ = self.gradients(x, h)
        share = x.size / (LANES * WINDOW)  # a window of few tokens moves the model little
        for k, v in g.items():
            v *= share
            squares[k] = squares.get(k, 0) + v * v
            self.p[k] -= rate * v / (np.sqrt(squares[k]) + 1e-6)
        return h

    def packed(self) -> np.ndarray:
        return np.concatenate([self.p[k].ravel() for k in sorted(self.p)])

    def unpack(self, values: np.ndarray) -> None:
        at = 0
        for k in sorted(self.p):
            n = self.p[k].size
            self.p[k] = values[at:at + n].reshape(self.p[k].shape).astype(np.float32)
            at += n
