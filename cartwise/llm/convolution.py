"""A small convolutional text classifier in numpy: embeddings, filters of several widths, max pooling, softmax.

It reads sequences of symbols (bytes, words), each given by one or more rows
of the embedding table whose sum is the symbol's vector.  Only the strongest
place of each filter feeds the output, so training touches few rows per step.
"""

from __future__ import annotations

from copy import copy
from dataclasses import dataclass, field

import numpy as np

LEAST_HOLDERS = 6
#: What Adagrad takes as the squared gradients before the first step.
FIRST_HISTORY = 1e-3


@dataclass
class Sequences:
    """Symbol rows of consecutive sequences, with their lengths."""

    symbols: np.ndarray
    lengths: np.ndarray

    def take(self, chosen: np.ndarray) -> Sequences:
        ends = np.cumsum(self.lengths)
        parts = [self.symbols[ends[i] - self.lengths[i] : ends[i]] for i in chosen]
        return Sequences(np.concatenate(parts), self.lengths[chosen])


@dataclass
class ConvolutionalClassifier:
    rows: int
    classes: int
    size: int = 8
    filters: int = 4
    widths: tuple[int, ...] = (1, 2, 3)
    #: Spread of the first embeddings; small, so that symbols without a signal stay silent under max pooling.
    spread: float = 0.003
    seed: int = 0
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        random = np.random.default_rng(self.seed)
        taps, maps = sum(self.widths), len(self.widths) * self.filters
        draw = lambda scale, *shape: (scale * random.standard_normal(shape)).astype(np.float32)
        self.weights = {
            "embedding": np.vstack([draw(self.spread, self.rows, self.size), np.zeros((1, self.size), np.float32)]),
            "taps": draw((self.size * 2) ** -0.5, taps, self.size, self.filters),
            "bias": np.zeros(maps, np.float32),
            "output": draw(maps**-0.5, maps, self.classes),
            "output_bias": np.zeros(self.classes, np.float32),
        }

    def __getstate__(self) -> dict:
        """Most rows of a hashed embedding are zero; they stay behind when the model travels to tasks."""
        embedding = self.weights["embedding"]
        used = np.flatnonzero(embedding.any(axis=1))
        return {**self.__dict__, "weights": {**self.weights, "embedding": (used, embedding[used], embedding.shape)}}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        used, vectors, shape = self.weights["embedding"]
        self.weights["embedding"] = np.zeros(shape, np.float32)
        self.weights["embedding"][used] = vectors

    @classmethod
    def restored(cls, state: dict) -> ConvolutionalClassifier:
        """A model from what ``__getstate__`` gave, without drawing new weights first."""
        model = cls.__new__(cls)
        model.__setstate__(state)
        return model

    def padded(self, batch: Sequences) -> tuple[np.ndarray, np.ndarray]:
        """Symbols with room after each sequence for the widest filter, and where each begins."""
        gap = max(self.widths)
        begins = np.cumsum(batch.lengths + gap) - batch.lengths - gap
        symbols = np.full((int((batch.lengths + gap).sum()), batch.symbols.shape[1]), self.rows, np.int32)
        own = np.cumsum(batch.lengths) - batch.lengths
        symbols[np.repeat(begins - own, batch.lengths) + np.arange(len(batch.symbols))] = batch.symbols
        return symbols, begins

    def responses(self, symbols: np.ndarray, table: np.ndarray) -> list[np.ndarray]:
        """Per width, the response of its filters at every place."""
        each = table[symbols[:, 0]]
        for column in range(1, symbols.shape[1]):
            each += table[symbols[:, column]]
        found, tap = [], 0
        for width in self.widths:
            total = each[:, tap].copy()
            for shift in range(1, width):
                total[:-shift] += each[shift:, tap + shift]
            found.append(total)
            tap += width
        return found

    def table(self) -> np.ndarray:
        """What each embedding row adds to every tap of every filter."""
        return np.einsum("vd,tdf->vtf", self.weights["embedding"], self.weights["taps"], optimize=True)

    def predict(self, batch: Sequences, table: np.ndarray) -> np.ndarray:
        """Class probabilities per sequence; one without symbols is judged on the biases alone."""
        symbols, begins = self.padded(batch)
        spans = np.stack([begins, begins + np.maximum(batch.lengths, 1)], axis=1).ravel()
        pooled = [np.maximum.reduceat(found, spans, axis=0)[::2] for found in self.responses(symbols, table)]
        return self.classify(np.maximum(np.concatenate(pooled, axis=1) + self.weights["bias"], 0))

    def classify(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.weights["output"] + self.weights["output_bias"]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def holders(self, data: Sequences) -> np.ndarray:
        """How many sequences hold each embedding row."""
        owner = np.repeat(np.arange(len(data.lengths)), data.lengths)
        found = np.zeros(self.rows, np.int64)
        for column in data.symbols.T:
            seen = np.unique(column.astype(np.int64) * len(data.lengths) + owner) // max(len(data.lengths), 1)
            found += np.bincount(seen, minlength=self.rows)
        return found

    def narrowed(self, trained: np.ndarray) -> tuple[ConvolutionalClassifier, np.ndarray]:
        """A model of the embedding rows ``trained`` alone, and its row for each row of this one; other rows stay silent."""
        number = np.full(self.rows + 1, len(trained), np.int32)
        number[trained] = np.arange(len(trained))
        narrow = copy(self)
        narrow.rows = len(trained)
        narrow.weights = {**self.weights, "embedding": self.weights["embedding"][np.append(trained, self.rows)]}
        return narrow, number

    def widen(self, narrow: ConvolutionalClassifier, trained: np.ndarray) -> None:
        """Take over the weights of a narrowed model; rows it lacks become zero."""
        embedding = np.zeros_like(self.weights["embedding"])
        embedding[trained] = narrow.weights["embedding"][:-1]
        self.weights = {**narrow.weights, "embedding": embedding}

    def learn(
        self, data: Sequences, labels: np.ndarray, history: dict[str, np.ndarray], random: np.random.Generator,
        batch_size: int = 128, rate: float = 0.1,
    ) -> None:
        """One pass of Adagrad steps over shuffled batches; changes the weights and ``history`` in place."""
        order = random.permutation(len(labels))
        for at in range(0, len(order), batch_size):
            chosen = order[at : at + batch_size]
            for name, where, gradient in self.gradients(data.take(chosen), labels[chosen]):
                history[name][where] += gradient**2
                self.weights[name][where] -= rate * gradient / np.sqrt(history[name][where])

    def fit(self, data: Sequences, labels: np.ndarray, epochs: int = 5, least: int = LEAST_HOLDERS) -> None:
        """Minimise cross-entropy over several passes.

        Embedding rows found in fewer than ``least`` sequences would only let
        the model remember those; they become zero and are not trained.
        """
        trained = np.flatnonzero(self.holders(data) >= least)
        narrow, number = self.narrowed(trained)
        data = Sequences(number[data.symbols], data.lengths)
        random = np.random.default_rng(self.seed)
        history = {name: np.full_like(value, FIRST_HISTORY) for name, value in narrow.weights.items()}
        for _ in range(epochs):
            narrow.learn(data, labels, history, random)
        self.widen(narrow, trained)

    def gradients(self, batch: Sequences, labels: np.ndarray):
        weights, filters = self.weights, self.filters
        symbols, begins = self.padded(batch)
        found = self.responses(symbols, self.table())
        places = np.stack(
            [np.concatenate([f[a : a + max(n, 1)].argmax(axis=0) for f in found]) for a, n in zip(begins, batch.lengths)]
        ) + begins[:, None]
        column = np.arange(filters)
        raw = np.concatenate([f[places[:, i * filters : (i + 1) * filters], column] for i, f in enumerate(found)], axis=1)
        pooled = np.maximum(raw + weights["bias"], 0)
        error = self.classify(pooled)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ weights["output"].T) * (pooled > 0)
        yield "output", slice(None), pooled.T @ error
        yield "output_bias", slice(None), error.sum(axis=0)
        yield "bias", slice(None), back.sum(axis=0)

        vectors = weights["embedding"][symbols].sum(axis=1)
        taps, rows, pushes, tap = np.zeros_like(weights["taps"]), [], [], 0
        for i, width in enumerate(self.widths):
            own, at = back[:, i * filters : (i + 1) * filters], places[:, i * filters : (i + 1) * filters]
            for shift in range(width):
                taps[tap] = np.einsum("bf,bfd->df", own, vectors[at + shift])
                rows.append(symbols[at + shift].reshape(-1, symbols.shape[1]))
                pushes.append((own[:, :, None] * weights["taps"][tap].T).reshape(-1, self.size))
                tap += 1
        rows, pushes = np.concatenate(rows), np.concatenate(pushes)
        active = np.abs(pushes).max(axis=1) > 0
        touched, inverse = np.unique(rows[active], return_inverse=True)
        total = np.zeros((len(touched), self.size), np.float32)
        np.add.at(total, inverse.reshape(rows[active].shape), pushes[active][:, None])
        total[touched == self.rows] = 0
        yield "taps", slice(None), taps
        yield "embedding", touched, total
