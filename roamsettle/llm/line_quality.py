"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from features of itself and its neighbours,
with dependencies between successive labels. Forward-backward marginals,
weighted by line length, give the document's share of good text, and a
logistic calibration turns that into the probability of a good document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamsettle.llm.arrays import slices, split_words, string_bytes, text_of
from roamsettle.llm.samples import labelled_texts, sample_labels

SAMPLE_PER_CLASS = 500      # labelled documents per class that reach the trainer
STEPS, RATE, PENALTY = 60, 0.2, 1e-4


def _table(characters: bytes) -> np.ndarray:
    out = np.zeros(256, np.uint8)
    out[list(characters)] = 1
    return out


# Kinds of bytes that are counted in each line.
BYTE_KINDS = [_table(b"#*$%&<>{}[]\\^~_=+@"), _table(b"|"), _table(b"!"), _table(b"0123456789"),
              _table(bytes(range(65, 91))), _table(b".,;:?"), _table(bytes(range(128, 256)))]


@dataclass
class Lines:
    features: np.ndarray    # lines x features
    starts: np.ndarray      # first line of each text; one more entry at the end
    lengths: np.ndarray     # bytes of each line


def line_features(texts: pa.Array) -> Lines:
    """Features of every line of every text, with those of its neighbours."""
    parts = pc.split_pattern(texts, "\n")
    lines = parts.flatten()
    starts = parts.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    raw, ends = string_bytes(lines)
    length = np.diff(ends)
    size = np.maximum(length, 1)
    own = [np.log1p(length) / 8, length == 0]
    for kind in BYTE_KINDS:
        total = np.concatenate([[0], np.cumsum(kind[raw], dtype=np.int64)])
        own.append((total[ends[1:]] - total[ends[:-1]]) / size)
    words = split_words(lines)
    n_words = np.diff(words.starts)
    again = np.concatenate([[0], np.cumsum(words.codes[1:] == words.codes[:-1])])
    again = np.append(again, again[-1])
    repeats = again[np.maximum(words.starts[1:] - 1, words.starts[:-1])] - again[words.starts[:-1]]
    own += [repeats / np.maximum(n_words, 1), n_words / size * 4]
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    key = text * np.int64(len(lines) + 1) + pc.dictionary_encode(lines).indices.to_numpy()
    _, where, counts = np.unique(key, return_inverse=True, return_counts=True)
    own.append((counts[where] > 1) & (length > 0))
    base = np.stack(own, axis=1).astype(np.float64) if len(length) else np.zeros((0, len(own)))
    before, after = np.zeros_like(base), np.zeros_like(base)
    before[1:], after[:-1] = base[:-1], base[1:]
    before[starts[:-1]], after[starts[1:] - 1] = 0, 0
    return Lines(np.hstack([base, before, after, np.ones((len(base), 1))]), starts, length)


def marginals(emission: np.ndarray, starts: np.ndarray, links: np.ndarray,
              weight: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once.

    ``emission`` is the log-odds of "good" per line and ``links`` the 2 x 2
    scores of successive labels. Returns the probability of "good" per line
    and, if lines have a ``weight``, the expected weight of each pair of
    successive labels.
    """
    counts = np.diff(starts)
    order = np.argsort(-counts, kind="stable")
    first, counts = starts[:-1][order], counts[order]
    unary = np.stack([np.zeros(len(emission)), emission], axis=1)
    forward, backward = unary.copy(), np.zeros_like(unary)
    for t in range(1, int(counts.max(initial=1))):
        at = first[:int(np.searchsorted(-counts, -t, side="left"))] + t
        before = forward[at - 1]
        forward[at] += np.logaddexp(before[:, :1] + links[0], before[:, 1:] + links[1])
    for t in range(int(counts.max(initial=1)) - 2, -1, -1):
        at = first[:int(np.searchsorted(-counts, -(t + 1), side="left"))] + t
        after = backward[at + 1] + unary[at + 1]
        backward[at] = np.logaddexp(after[:, :1] + links[:, 0], after[:, 1:] + links[:, 1])
    both = forward + backward
    total = np.logaddexp(both[:, 0], both[:, 1])
    pairs = np.zeros((2, 2))
    if weight is None:
        return np.exp(both[:, 1] - total), pairs
    inner = np.ones(len(emission), bool)
    inner[starts[:-1]] = False
    at = np.flatnonzero(inner)
    for a in range(2):
        for b in range(2):
            pairs[a, b] = weight[at] @ np.exp(forward[at - 1, a] + links[a, b] + unary[at, b]
                                              + backward[at, b] - total[at])
    return np.exp(both[:, 1] - total), pairs


@dataclass
class LineModel:
    weights: np.ndarray
    links: np.ndarray
    slope: float
    offset: float

    def good_share(self, texts: pa.Array) -> np.ndarray:
        """Length-weighted mean probability of "good" over a text's lines."""
        lines = line_features(texts)
        good, _ = marginals(lines.features @ self.weights, lines.starts, self.links)
        weight = lines.lengths + 1e-3
        return np.add.reduceat(good * weight, lines.starts[:-1]) / np.add.reduceat(weight, lines.starts[:-1])

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * _logit(self.good_share(texts)) + self.offset)))


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def _fit_chain(lines: Lines, good: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and links that maximise the conditional likelihood of the line
    labels ``good``, each line counting ``weight``."""
    width = lines.features.shape[1]
    theta = np.zeros(width + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    inner = np.ones(len(good), bool)
    inner[lines.starts[:-1]] = False
    at = np.flatnonzero(inner)
    seen = np.bincount(good[at - 1] * 2 + good[at], weight[at], 4)
    for step in range(1, STEPS + 1):
        p, pairs = marginals(lines.features @ theta[:width], lines.starts, theta[width:].reshape(2, 2), weight)
        gradient = np.append(lines.features.T @ ((good - p) * weight), seen - pairs.ravel()) - PENALTY * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        theta += RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return theta[:width], theta[width:].reshape(2, 2)


def fit_lines(texts: list[str], labels: list[int]) -> LineModel:
    """Train on whole labelled documents, both classes weighing the same.

    Lines first take their document's label. As bad documents also hold good
    lines, those that the first model finds good are then relabelled, except
    the worst line of each bad document, and the model is trained again.
    """
    y = np.array(labels, np.int64)
    if len(set(labels)) < 2:  # nothing to tell apart: every text gets the one label's score
        return LineModel(np.zeros(line_features(pa.array([""])).features.shape[1]), np.zeros((2, 2)), 0.0,
                         4.0 if not len(y) or y[0] else -4.0)
    lines = line_features(pa.array(texts, pa.string()))
    counts = np.diff(lines.starts)
    truth = np.repeat(y, counts)
    weight = 0.5 / np.bincount(truth)[truth]
    weights, links = _fit_chain(lines, truth, weight)
    emission = lines.features @ weights
    worst = emission == np.repeat(np.minimum.reduceat(emission, lines.starts[:-1]), counts)
    weights, links = _fit_chain(lines, np.where(truth == 1, 1, (emission > 0) & ~worst).astype(np.int64), weight)
    model = LineModel(weights, links, 1.0, 0.0)
    x, at = _logit(model.good_share(pa.array(texts, pa.string()))), np.array([1.0, 0.0])
    for _ in range(30):  # Newton steps of a two-parameter logistic fit
        p = 1 / (1 + np.exp(-(at[0] * x + at[1])))
        design = np.stack([x, np.ones_like(x)], axis=1)
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        at = at + np.linalg.solve(curve, design.T @ (y - p) - 0.1 * (at - [1, 0]))
    return LineModel(weights, links, float(at[0]), float(at[1]))


def train_lines(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> LineModel:
    """Train on about ``per_class`` documents of each ``quality`` (0 or 1) in
    ``labels``. Without labels of both kinds all texts get the same score."""
    return fit_lines(*labelled_texts(docs, sample_labels(labels, "quality", per_class)))


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``docs``; a null text scores
    like an empty one, which is a single empty line."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.scores(text_of(part, "text")))],
                                                 ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, "doc_id bigint, score double")


def keep_good(docs: DataFrame, model: LineModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns as they are, scoring ``least`` or more."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(model.scores(text_of(part, "text")) >= least))

    return docs.mapInArrow(keep, docs.schema)
