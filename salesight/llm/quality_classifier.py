"""A learned quality score from random-indexing word vectors.

Each word has a sparse random index vector, given by its hash. A word's vector is the sum
of the index vectors around it in the training texts, so words used alike get similar
vectors without a matrix factorisation. Words are split into their letters and their form
(case, marks around them, repeats), which also covers words never seen in training. A
document is the mean of its words; a small network turns it into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesight.llm.quality_rules import labelled_sample
from salesight.llm.words import LOWER, blank_words

DIMENSIONS = 64
NONZEROS = 4
WINDOW = 2
_PARTS = re.compile(rb"([^0-9A-Za-z\x80-\xff]*)(.*?)([^0-9A-Za-z\x80-\xff]*)", re.DOTALL)


def index_vector(token: bytes) -> np.ndarray:
    """A token's random index vector: a few entries of +1 or -1, fixed by its hash."""
    out = np.zeros(DIMENSIONS, np.float32)
    for i in range(NONZEROS):
        code = xxhash.xxh64_intdigest(token, seed=i)
        out[code % DIMENSIONS] += 1 if code >> 63 else -1
    return out


def word_parts(word: bytes) -> tuple[bytes, bytes]:
    """A word's letters in lower case, and its form: marks before and after, case, digits."""
    before, core, after = _PARTS.fullmatch(word).groups()
    case = b"A" if len(core) > 1 and core.isupper() else b"a" if core else b""
    digit = b"9" if any(48 <= c < 58 for c in core) else b""
    return core.translate(LOWER), b"\0" + before[:4] + case + digit + after[:4]


class Vocabulary(dict):
    """Rows of the vector table for each word's letters and form; 0 where it has none."""

    def __init__(self, rows: dict[bytes, int], limit: int = 300_000):
        super().__init__()
        self.rows, self.limit = rows, limit

    def __missing__(self, word: bytes) -> tuple[int, int]:
        core, form = word_parts(word)
        found = self.rows.get(core, 0), self.rows.get(form, 0)
        if len(self) < self.limit:
            self[word] = found
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.array(list(map(self.__getitem__, words)), np.int64).reshape(-1, 2)


@dataclass
class QualityModel:
    """Word vectors and the two layers on top of them."""

    rows: dict[bytes, int]
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def pooled(self, text: str | None, vocabulary: Vocabulary) -> np.ndarray:
        """Mean vectors of the letters and of the forms, the share of words that repeat the
        one before, and the log of the number of words."""
        words = blank_words(text)
        if not words:
            return np.zeros(2 * DIMENSIONS + 2, np.float32)
        places = vocabulary.of(words)
        again = sum(a == b for a, b in zip(words, words[1:])) / len(words)
        return np.concatenate([self.vectors[places[:, 0]].mean(0), self.vectors[places[:, 1]].mean(0),
                               [again, np.log1p(len(words))]]).astype(np.float32)

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((pooled - self.centre) / self.scale @ w1 + b1) @ w2 + b2[0]

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(pooled) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_word_vectors(texts: list[str | None], min_count: int = 5) -> tuple[dict[bytes, int], np.ndarray]:
    """Random-indexing vectors of the letters and forms seen ``min_count`` times or more.

    Row 0 is the zero vector of everything rarer.
    """
    memory: dict[bytes, tuple[bytes, bytes]] = {}
    rows: dict[bytes, int] = {}
    streams = []
    for text in texts:
        parts = [memory.get(w) or memory.setdefault(w, word_parts(w)) for w in blank_words(text)]
        streams.append(np.array([[rows.setdefault(p, len(rows)) for p in pair] for pair in parts],
                                np.int64).reshape(-1, 2))
    counts = sum((np.bincount(stream.ravel(), minlength=len(rows)) for stream in streams), np.zeros(len(rows)))
    kept = [token for token, row in rows.items() if counts[row] >= min_count]
    # Rare tokens share row 0 from here on, which keeps the tables small.
    places = np.zeros(len(rows) + 1, np.int64)
    places[[rows[token] for token in kept]] = np.arange(1, len(kept) + 1)
    index = np.array([np.zeros(DIMENSIONS), *map(index_vector, kept)], np.float32)
    sums = np.zeros_like(index)
    for stream in streams:
        if not len(stream):
            continue
        stream = places[stream]
        # Sum of the index vectors of both parts of the words up to WINDOW places away.
        around = np.zeros((len(stream), DIMENSIONS), np.float32)
        own = index[stream[:, 0]] + index[stream[:, 1]]
        for step in range(1, WINDOW + 1):
            around[step:] += own[:-step]
            around[:-step] += own[step:]
        for part in range(2):
            order = np.argsort(stream[:, part], kind="stable")
            tokens, starts = np.unique(stream[order, part], return_index=True)
            sums[tokens] += np.add.reduceat(around[order], starts)
    # The own index vector keeps words apart that stand in the same company.
    vectors = sums / (np.linalg.norm(sums, axis=1, keepdims=True) + 1e-9) + index / 2
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9
    vectors[0] = 0
    return {token: row for row, token in enumerate(kept, 1)}, vectors


def fit_model(texts: list[str | None], labels: np.ndarray, hidden: int = 32, epochs: int = 60,
              seed: int = 0) -> QualityModel:
    """Train on four fifths of the texts and set the temperature on the rest.

    The temperature is the one that makes the probabilities fit the labels best. With one
    class or no text at all, the score is the labels' mean, or a half.
    """
    draw = np.random.default_rng(seed)
    rows, vectors = fit_word_vectors(texts)
    size = 2 * DIMENSIONS + 2
    model = QualityModel(rows, vectors, np.zeros(size), np.ones(size), [
        draw.normal(0, size ** -0.5, (size, hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)])
    if len(np.unique(labels)) < 2:
        model.weights[3][0] = 0.0 if not len(labels) else 5.0 if labels[0] else -5.0
        return model
    vocabulary = Vocabulary(rows)
    x = np.array([model.pooled(text, vocabulary) for text in texts], np.float64)
    y = labels.astype(np.float64)
    held = draw.random(len(y)) < 0.2
    model.centre, model.scale = x[~held].mean(0), x[~held].std(0) + 1e-3
    _train(model.weights, (x[~held] - model.centre) / model.scale, y[~held], epochs, draw)
    if held.any():
        logits = model.logits(x[held])
        model.temperature = min(np.geomspace(0.5, 8, 40), key=lambda t: _log_loss(logits / t, y[held]))
    return model


def _log_loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - y * logits))


def _train(weights: list[np.ndarray], x: np.ndarray, y: np.ndarray, epochs: int,
           draw: np.random.Generator, batch: int = 128, rate: float = 3e-3, decay: float = 1e-3) -> None:
    """Minimise the log loss in place with Adam."""
    w1, b1, w2, b2 = weights
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = draw.permutation(len(y))
        for start in range(0, len(y), batch):
            rows = order[start:start + batch]
            inner = np.tanh(x[rows] @ w1 + b1)
            error = (_sigmoid(inner @ w2 + b2[0]) - y[rows]) / len(rows)
            back = np.outer(error, w2) * (1 - inner ** 2)
            gradients = [x[rows].T @ back + decay * w1, back.sum(0), inner.T @ error + decay * w2,
                         np.array([error.sum()])]
            step += 1
            for w, g, m, v in zip(weights, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)


def fold_of(doc_id: Column) -> Column:
    """The fold of a document, 0 to 3; fold 2 is never trained on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4


def score_documents(docs: DataFrame, labels: DataFrame, sample_size: int = 6000,
                    held_out_fold: int = 2) -> DataFrame:
    """Probability per document that its quality label is 1.

    The model learns from at most ``sample_size`` labelled documents outside the held-out
    fold and sees nothing but their texts. Returns ``doc_id``, ``held_out`` and ``score``,
    one row per input row; other columns are ignored. Empty and null texts are scored like
    any other; a null ``doc_id`` is not held out.
    """
    train = labelled_sample(docs, labels.where(fold_of(F.col("doc_id")) != held_out_fold), sample_size)
    train = train.toPandas().sort_values(["doc_id", "text"])
    fitted = fit_model(train["text"].tolist(), train["quality"].to_numpy())
    # The model's size is bounded by that of the sample.
    shared = docs.sparkSession.sparkContext.broadcast(fitted)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        vocabulary = Vocabulary(model.rows)
        for batch in batches:
            if len(batch):
                pooled = np.array([model.pooled(text, vocabulary) for text in batch["text"]])
                yield pd.DataFrame({"doc_id": batch["doc_id"].array, "score": model.probabilities(pooled)})

    scored = docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")
    held_out = F.coalesce(fold_of(F.col("doc_id")) == held_out_fold, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score")
