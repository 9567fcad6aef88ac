"""A linear-chain conditional random field over word shapes, trained and decoded in numpy.

The score of a label sequence is the sum of its label pairs' scores and, at
every word, of the scores that the shapes of the word and of its two
neighbours give the label.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np

_RUNS = re.compile(r"[0-9]+|[A-Z]+|[^\W\d_A-Z]+")
_ENDS = ".,;:!?"
KNOWN_WORDS = 20_000
#: Words decoded in one go, of lines cut in pieces of this length with so many more on both sides.
PLACES, PIECE, MARGIN = 1 << 16, 1000, 50


def shape(word: str) -> str:
    """Digit runs become their length (up to 9), letters a or A; stops at the end are left out."""
    return _RUNS.sub(lambda m: str(min(len(m[0]), 9)) if m[0][0].isdigit() else "A" if m[0][0].isupper() else "a",
                     word.rstrip(_ENDS))[:16]


def features(word: str) -> tuple[str, str, str]:
    """Exact shape, rough kind, and the word itself where it has no digits."""
    s = shape(word)
    kind = "number" if s[:1].isdigit() and s.isdigit() else "mixed" if re.search("[0-9]", s) else "word"
    return f"shape {s}", f"kind {kind}", f"is {word.rstrip(_ENDS).lower()}" if kind == "word" else "is a number"


@dataclass
class Model:
    labels: list[str]
    names: dict[str, int]
    weights: np.ndarray  # neighbour (before, own, after), feature, label
    pairs: np.ndarray  # label, next label
    seen: dict[str, int] = field(default_factory=dict)
    scores: list[np.ndarray] = field(default_factory=list)

    def word(self, word: str) -> int:
        """The number of a word among those whose scores are held."""
        n = self.seen.get(word)
        if n is None:
            own = [self.names[f] for f in features(word) if f in self.names]
            n = self.seen[word] = len(self.scores)
            self.scores.append(self.weights[:, own].sum(axis=1))
        return n

    def label(self, lines: list[list[str]]) -> list[np.ndarray]:
        """The best label numbers of every line (Viterbi), pieces of similar length side by side.

        Longer lines are cut in pieces that overlap by 2 * MARGIN words, and each piece labels its middle: words
        further away could only matter through a single mark of that length.
        """
        out = [np.zeros(len(x), np.int64) for x in lines]
        pieces = [(i, at) for i, x in enumerate(lines) for at in range(0, len(x), PIECE)]
        spans = [(max(at - MARGIN, 0), min(at + PIECE + MARGIN, len(lines[i]))) for i, at in pieces]
        order = sorted(range(len(pieces)), key=lambda p: spans[p][1] - spans[p][0])
        while order:
            longest = spans[order[-1]][1] - spans[order[-1]][0]
            some = order[-max(1, PLACES // longest):]
            del order[-len(some):]
            if len(self.seen) > KNOWN_WORDS:
                self.seen, self.scores = {}, []
            sizes = np.array([spans[p][1] - spans[p][0] for p in some])
            words = np.full((len(some), longest), -1)
            for row, p in enumerate(some):
                words[row, :sizes[row]] = [self.word(w) for w in lines[pieces[p][0]][slice(*spans[p])]]
            best = _viterbi(_emissions(words, np.array(self.scores)), self.pairs, sizes)
            for row, p in enumerate(some):
                i, at = pieces[p]
                own = out[i][at:at + PIECE]
                own[:] = best[row, at - spans[p][0]:][:len(own)]
        return out


def _emissions(words: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Score of every label at every word; places past the end of a line have word -1 and score 0."""
    own = np.where((words >= 0)[..., None, None], scores[words], 0.0)
    total = own[:, :, 1].copy()
    total[:, 1:] += own[:, :-1, 0]
    total[:, :-1] += own[:, 1:, 2]
    return total


def _viterbi(emissions: np.ndarray, pairs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    n, length, _ = emissions.shape
    score = emissions[:, 0]
    back = np.zeros(emissions.shape, np.int8)
    for t in range(1, length):
        step = score[:, :, None] + pairs
        back[:, t] = step.argmax(axis=1)
        score = np.where((t < sizes)[:, None], step.max(axis=1) + emissions[:, t], score)
    best, at = np.zeros((n, length), np.int64), score.argmax(axis=1)
    rows = np.arange(n)
    for t in range(length - 1, -1, -1):
        best[:, t] = at
        at = np.where((t < sizes) & (t > 0), back[rows, t, at], at)
    return best


def train(lines: list[list[str]], tags: list[list[str]], rounds: int = 300, decay: float = 0.02) -> Model:
    """Fit by gradient steps on the likelihood of the labelled lines (all lines side by side)."""
    labels = ["O", *sorted({t for x in tags for t in x} - {"O"})]
    names: dict[str, int] = {}
    for line in lines:
        for w in line:
            for f in features(w):
                names.setdefault(f, len(names))
    model = Model(labels, names, np.zeros((3, len(names), len(labels))), np.zeros((len(labels),) * 2))
    n, length = len(lines), max(map(len, lines))
    own = np.full((n, length, 3), -1)
    gold = np.full((n, length), -1)
    for i, (line, tag) in enumerate(zip(lines, tags)):
        own[i, :len(line)] = [[names[f] for f in features(w)] for w in line]
        gold[i, :len(line)] = [labels.index(t) for t in tag]
    real = gold >= 0
    near = [np.full_like(own, -1), own, np.full_like(own, -1)]
    near[0][:, :-1], near[2][:, 1:] = own[:, 1:], own[:, :-1]  # a word's score as "before" goes to the next word
    # near[k][i, t] are the features whose weights[k] count at place t.
    near[0], near[2] = near[2], near[0]
    hit = np.eye(len(labels))[gold] * real[..., None]
    sums = [np.full_like(model.weights, 1e-6), np.full_like(model.pairs, 1e-6)]
    for _ in range(rounds):
        emission = sum((np.where((f >= 0)[..., None], model.weights[k][f], 0).sum(axis=2)
                        for k, f in enumerate(near)), np.zeros((n, length, len(labels))))
        single, double = _marginals(emission, model.pairs, real)
        off = hit - single * real[..., None]
        step = np.zeros_like(model.weights)
        for k, f in enumerate(near):
            where = (f >= 0) & real[..., None]
            np.add.at(step[k], f[where], np.broadcast_to(off[:, :, None], (*f.shape, len(labels)))[where])
        both = real[:, 1:]
        joint = np.einsum("nta,ntb->ab", hit[:, :-1] * both[..., None], hit[:, 1:]) - double
        for value, gradient, total in ((model.weights, step, sums[0]), (model.pairs, joint, sums[1])):
            gradient = gradient - decay * value
            total += gradient ** 2
            value += 0.5 * gradient / np.sqrt(total)
    return model


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _marginals(emission: np.ndarray, pairs: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each place, and expected count of each label pair."""
    n, length, size = emission.shape
    ahead, behind = np.zeros_like(emission), np.zeros_like(emission)
    ahead[:, 0] = emission[:, 0]
    for t in range(1, length):
        ahead[:, t] = np.where(real[:, t, None], _log_sum(ahead[:, t - 1, :, None] + pairs, 1) + emission[:, t],
                               ahead[:, t - 1])
    total = _log_sum(ahead[:, -1], 1)
    for t in range(length - 2, -1, -1):
        behind[:, t] = np.where(real[:, t + 1, None],
                                _log_sum(pairs + (emission[:, t + 1] + behind[:, t + 1])[:, None], 2), 0)
    double = np.zeros((size, size))
    for t in range(1, length):
        joint = (ahead[:, t - 1, :, None] + pairs + (emission[:, t] + behind[:, t])[:, None] - total[:, None, None])
        double += np.exp(joint[real[:, t]]).sum(axis=0)
    return np.exp(ahead + behind - total[:, None, None]), double
