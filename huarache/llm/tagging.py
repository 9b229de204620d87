"""A linear-chain conditional random field over the shapes of words.

Text is cut into words and marks. The features of a token are its shape (what
kinds of characters it has, how many), the shapes of its neighbours, and the
words before it that the examples use more than once. Training climbs the
likelihood of a small labelled table; decoding is the Viterbi algorithm over many
chains at once. Line breaks end a chain.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np

OUTSIDE = 0
STEPS = 100
RATE = 0.1
DECAY = 0.004
CONTEXT = 3
BREAK = "\n" * CONTEXT

_SPACE, _LINE, _MARK, _DIGIT, _LOWER, _UPPER = range(6)
_MARKS = "+-.,:;@()[]{}=\"'/\\#*$%&|<>_!?~"
_LENGTHS = np.searchsorted([2, 3, 4, 5, 7, 9, 12, 16, 17, 24, 48], np.arange(64), side="right")
_FORMS = 6
_FIRST_WORD = len(_MARKS) + 2
_SHAPES = _FIRST_WORD + _FORMS * 12


def _kind(char: str) -> int:
    if char == "\n":
        return _LINE
    if char.isspace():
        return _SPACE
    if "0" <= char <= "9":
        return _DIGIT
    return _UPPER if char.isupper() else _LOWER if char.isalnum() else _MARK


# Characters beyond the first 65,536 count as the last one of these.
_KINDS = np.array([_kind(chr(c)) for c in range(1 << 16)], np.uint8)
_MARK_SHAPES = np.array([_MARKS.find(chr(c)) + 2 for c in range(128)])


class Tokens:
    """Where the tokens of a text start and end, with their shapes and words as numbers."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = _KINDS[np.minimum(codes, (1 << 16) - 1)]
        word = kinds >= _DIGIT
        joined = word[1:] & word[:-1]
        edge = np.ones(min(1, len(codes)), bool)
        self.starts = np.flatnonzero((kinds != _SPACE) & np.concatenate([edge, ~joined]))
        self.ends = np.flatnonzero((kinds != _SPACE) & np.concatenate([~joined, edge])) + 1
        length = self.ends - self.starts
        count = lambda kind: np.diff(np.concatenate([[0], np.cumsum(kinds == kind)])[np.stack([self.starts, self.ends])], axis=0)[0]
        digits, upper, first = count(_DIGIT), count(_UPPER), kinds[self.starts]
        self.line_ends = first == _LINE

        some_digits, capital = np.where(digits == length, 0, 5), np.where(upper == 1, 2, 4)
        form = np.where(digits > 0, some_digits, np.where(upper == 0, 1, np.where(upper == length, 3, np.where(first == _UPPER, capital, 4))))
        marks = _MARK_SHAPES[np.minimum(codes[self.starts], 127)]
        shape = np.where(first == _MARK, marks, _FIRST_WORD + form * 12 + _LENGTHS[np.minimum(length, 63)])
        self.shapes = np.where(self.line_ends, 0, shape)

        lower = (codes | 0x20).astype(np.uint64)
        at = lambda position: lower[np.minimum(position, self.ends - 1)] & np.uint64(0xFFFF)
        # A word is known by its first two letters, its last one and its length.
        spelt = (at(self.starts) << np.uint64(32)) | (at(self.starts + 1) << np.uint64(16)) | at(self.ends)
        self.words = np.where((first >= _LOWER) & (digits == 0), spelt << np.uint64(8) | np.minimum(length, 63).astype(np.uint64), np.uint64(0))
        after_space = np.concatenate([edge, self.starts[1:] > self.ends[:-1]]).astype(int)[: len(length)]
        self.spaces = after_space + 2 * np.concatenate([after_space[1:], edge])[: len(length)]


class Tagger:
    """Labels spans of text by what it learned from ``examples``: texts with ``(kind, start, end)`` spans."""

    def __init__(self, examples: Sequence[tuple[str, Sequence[tuple[str, int, int]]]]):
        self.kinds = sorted({kind for _, spans in examples for kind, _, _ in spans})
        tokens = Tokens(BREAK.join(text for text, _ in examples) + BREAK)
        labels, at = np.zeros(len(tokens.starts), int), 0
        for text, spans in examples:
            for kind, start, end in spans:
                labels[(tokens.starts < at + end) & (tokens.ends > at + start)] = self.kinds.index(kind) + 1
            at += len(text) + len(BREAK)
        used = Counter(tokens.words[tokens.words > 0].tolist())
        self._vocabulary = np.array(sorted(w for w, n in used.items() if n > 1) or [0], np.uint64)
        features = self._features(tokens)
        size = len(self.kinds) + 1
        self._weights = [np.zeros((high, size)) for _, high in features]
        self._moves = np.zeros((size, size))
        self._train([ids for ids, _ in features], labels, tokens.line_ends)
        # By how much a feature puts a token outside at least, and the most that moves can gain by another label.
        self._leads = [(weights[:, :1] - weights[:, 1:]).min(axis=1) for weights in self._weights]
        self._most_gain = (self._moves[:, 1:] - self._moves[:, :1]).max() + (self._moves[1:] - self._moves[:1]).max()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """The ``(kind, start, end)`` of every run of tokens with one label, in order."""
        tokens = Tokens(text)
        labels = self._decoded([ids for ids, _ in self._features(tokens)], tokens.line_ends)
        change = np.flatnonzero(np.diff(labels, prepend=OUTSIDE, append=OUTSIDE))
        return [
            (self.kinds[labels[first] - 1], int(tokens.starts[first]), int(tokens.ends[last - 1]))
            for first, last in zip(change[:-1], change[1:])
            if labels[first] != OUTSIDE
        ]

    def _features(self, tokens: Tokens) -> list[tuple[np.ndarray, int]]:
        """For each kind of feature, the value that every token has and the number of values."""
        known = np.searchsorted(self._vocabulary, tokens.words)
        known = np.where(self._vocabulary[np.minimum(known, len(self._vocabulary) - 1)] == tokens.words, known + 1, 0) * (tokens.words > 0)
        n, words = len(tokens.words), len(self._vocabulary) + 1

        def near(values: np.ndarray, offset: int) -> np.ndarray:
            return np.pad(values, CONTEXT)[CONTEXT + offset : CONTEXT + offset + n]

        shape = tokens.shapes
        features = [(near(shape, offset), _SHAPES) for offset in (-2, -1, 0, 1, 2)]
        features += [(near(known, offset), words) for offset in (-3, -2, -1, 0, 1)]
        features += [(near(shape, offset) * _SHAPES + near(shape, offset + 1), _SHAPES**2) for offset in (-1, 0)]
        return [*features, (tokens.spaces, 4)]

    def _scores(self, features: list[np.ndarray]) -> np.ndarray:
        return sum(weights[ids] for weights, ids in zip(self._weights, features))

    def _train(self, features: list[np.ndarray], labels: np.ndarray, line_ends: np.ndarray) -> None:
        """Gradient ascent with a step of its own for each weight (Adam), which fade towards zero."""
        chains = _Chains(~line_ends)
        known = np.eye(len(self._moves))[labels]
        true_moves = chains.moves(labels, len(self._moves))
        parts = [*self._weights, self._moves]
        mean, spread = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
        for step in range(1, STEPS + 1):
            shares, moves = chains.expected(self._scores(features), self._moves)
            miss = np.where(line_ends[:, None], 0, known - shares)
            slopes = []
            for weights, ids in zip(self._weights, features):
                slopes.append(np.stack([np.bincount(ids, miss[:, k], len(weights)) for k in range(miss.shape[1])], axis=1))
            slopes.append(true_moves - moves)
            for part, slope, m, s in zip(parts, slopes, mean, spread):
                slope -= DECAY * len(self._moves) * part
                m += 0.1 * (slope - m)
                s += 0.01 * (slope**2 - s)
                part += RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)

    def _decoded(self, features: list[np.ndarray], line_ends: np.ndarray) -> np.ndarray:
        """The most likely label of every token.

        Where a token scores so much higher outside than with any label that no pair
        of moves makes up for it, it is outside on the best path; only the chains
        between such tokens are searched.
        """
        lead = sum(weights[ids] for weights, ids in zip(self._leads, features))
        open_ = (lead <= self._most_gain) & ~line_ends
        scores = np.zeros((len(open_), len(self._moves)))
        scores[open_] = self._scores([ids[open_] for ids in features])
        return _Chains(open_).best(scores, self._moves)


class _Chains:
    """Runs of open tokens, each between two that are outside, worked on side by side."""

    def __init__(self, open_: np.ndarray):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], open_, [False]]).astype(np.int8)))
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        order = np.argsort(-lengths, kind="stable")
        self._starts, lengths = starts[order], lengths[order]
        longest = int(lengths[0]) if len(lengths) else 0
        # How many chains are longer than t; as the longest come first, these are the first ones.
        self._active = np.searchsorted(-lengths, -np.arange(longest), side="left") if longest else np.array([], int)
        self._n = len(open_)

    def _at(self, t: int) -> np.ndarray:
        return self._starts[: self._active[t]] + t

    def best(self, scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
        labels, came_from = np.zeros(self._n, int), []
        if not len(self._active):
            return labels
        reached = moves[OUTSIDE] + scores[self._at(0)]
        ends = [reached]
        for t in range(1, len(self._active)):
            paths = reached[: self._active[t], :, None] + moves
            came_from.append(paths.argmax(axis=1))
            reached = paths.max(axis=1) + scores[self._at(t)]
            ends.append(reached)
        state = np.array([], int)
        for t in reversed(range(len(self._active))):
            followed = came_from[t][np.arange(len(state)), state] if len(state) else state
            last = (ends[t][len(state) :] + moves[:, OUTSIDE]).argmax(axis=1)
            state = np.concatenate([followed, last])
            labels[self._at(t)] = state
        return labels

    def moves(self, labels: np.ndarray, size: int) -> np.ndarray:
        """How often each label follows another."""
        padded = np.concatenate([labels, [OUTSIDE]])
        counts = np.zeros((size, size))
        for t in range(len(self._active)):
            np.add.at(counts, (padded[self._at(t) - 1] if t else np.full(self._active[0], OUTSIDE), padded[self._at(t)]), 1)
        np.add.at(counts, (padded[self._lasts()], OUTSIDE), 1)
        return counts

    def _lasts(self) -> np.ndarray:
        longer = np.append(self._active[1:], 0)
        return np.concatenate([self._starts[b:a] + t for t, (a, b) in enumerate(zip(self._active, longer))]) if len(longer) else self._starts

    def expected(self, scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of every label at each token, and the expected number of moves between labels."""
        if not len(self._active):
            return np.zeros((self._n, len(moves))), np.zeros_like(moves)
        steps = range(len(self._active))
        chance, move = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(moves)
        forward, scale, backward = [], [], [None] * len(steps)
        for t in steps:
            reached = (forward[-1][: self._active[t]] @ move if t else move[OUTSIDE]) * chance[self._at(t)]
            scale.append(reached.sum(axis=1, keepdims=True))
            forward.append(reached / scale[t])
        later = np.zeros((0, len(moves)))
        for t in reversed(steps):
            ended = np.broadcast_to(move[:, OUTSIDE], (self._active[t] - len(later), len(moves)))
            backward[t] = np.concatenate([later @ move.T, ended])
            later = backward[t] * chance[self._at(t)] / scale[t]
        total = (forward[0] * backward[0]).sum(axis=1, keepdims=True)
        shares, counts = np.zeros((self._n, len(moves))), np.zeros_like(moves)
        for t in steps:
            active = self._active[t]
            shares[self._at(t)] = forward[t] * backward[t] / total[:active]
            if t:
                counts += move * ((forward[t - 1][:active] / total[:active]).T @ (backward[t] * chance[self._at(t)] / scale[t]))
        counts[OUTSIDE] += shares[self._at(0)].sum(axis=0)
        counts[:, OUTSIDE] += shares[self._lasts()].sum(axis=0)
        return shares, counts
