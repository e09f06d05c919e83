"""Language identification: multinomial logistic regression on character n-grams.

Texts are lower-cased and seen as TF-IDF weighted frequencies of hashed
character n-grams. The weights are learnt with follow-the-regularised-leader
under an elastic-net penalty, which leaves most of them zero, and a temperature
fitted on held-back training rows makes the probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamsettle.llm.arrays import slices, text_of
from roamsettle.llm.ngrams import character_ngrams, frequencies, mean_weights
from roamsettle.llm.samples import labelled_texts, sample_labels

SAMPLE_PER_LANGUAGE = 400   # labelled texts per language that reach the trainer
SIZES, BITS = (1, 2, 3), 16
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.05
EPOCHS, BATCH = 6, 32
SCALE = 30.0                # brings mean TF-IDF values near one
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: list[np.ndarray]   # per n-gram size: bins x languages, IDF folded in
    bias: np.ndarray
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        lower, total = pc.utf8_lower(texts), self.bias
        for size, weights in zip(SIZES, self.weights):
            index, ends = character_ngrams(lower, size, BITS)
            total = total + mean_weights(weights, index, ends)
        return _softmax(total / self.temperature)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _ftrl(rows: list, labels: np.ndarray, width: int, classes: int) -> np.ndarray:
    """Per-coordinate follow-the-regularised-leader over mini-batches."""
    z, n = np.zeros((width, classes)), np.zeros((width, classes))

    def weights(at):
        step = (BETA + np.sqrt(n[at])) / ALPHA + L2
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0) / step

    order = np.random.RandomState(3)
    for _ in range(EPOCHS):
        shuffled = order.permutation(len(rows))
        for start in range(0, len(rows), BATCH):
            part = shuffled[start:start + BATCH]
            index = np.concatenate([rows[i][0] for i in part])
            value = np.concatenate([rows[i][1] for i in part])
            row = np.repeat(np.arange(len(part)), [len(rows[i][0]) for i in part])
            at, where = np.unique(index, return_inverse=True)
            x = np.zeros((len(part), len(at)))
            x[row, where] = value
            w = weights(at)
            error = _softmax(x @ w)
            error[np.arange(len(part)), labels[part]] -= 1
            gradient = x.T @ error
            sigma = (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / ALPHA
            z[at] += gradient - sigma * w
            n[at] += gradient ** 2
    return weights(slice(None))


def fit_languages(texts: list[str], labels: list[str]) -> LanguageModel:
    """Train on whole labelled texts, and on the shortest line of each so that
    short texts are known too. One row in five is held back to fit the
    temperature."""
    languages = sorted(set(labels))
    texts = texts + [min(filter(str.strip, t.split("\n")), key=len, default="") for t in texts]
    labels = labels + labels
    if not languages:
        return LanguageModel([UNDETERMINED], [np.zeros((1 << BITS, 1), np.float32)] * len(SIZES), np.zeros(1), 1.0)
    y = np.searchsorted(languages, labels)
    lower = pc.utf8_lower(pa.array(texts, pa.string()))
    width = 1 << BITS
    per_size = [frequencies(*character_ngrams(lower, size, BITS), width) for size in SIZES]
    idf = []
    for rows in per_size:
        df = np.bincount(np.concatenate([r[0] for r in rows]), minlength=width)
        idf.append(np.log((1 + len(rows)) / (1 + df)) + 0.1)
    rows = []
    for parts in zip(*per_size):
        at = np.concatenate([p[0] + k * width for k, p in enumerate(parts)])
        value = np.concatenate([p[1] * idf[k][p[0]] for k, p in enumerate(parts)]) * SCALE
        rows.append((np.append(at, len(SIZES) * width), np.append(value, 1.0)))  # the last is the bias
    back = np.arange(len(rows)) % 5 == 4 if len(rows) >= 20 else np.ones(len(rows), bool)
    train = [r for r, b in zip(rows, back) if not b] or rows
    w = _ftrl(train, y[~back] if len(train) < len(rows) else y, len(SIZES) * width + 1, len(languages))
    logits = np.stack([r[1] @ w[r[0]] for r, b in zip(rows, back) if b])
    grid = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(logits)), y[back]] + 1e-12).mean() for t in grid]
    weights = [(w[k * width:(k + 1) * width] * (idf[k] * SCALE)[:, None]).astype(np.float32) for k in range(len(SIZES))]
    return LanguageModel(languages, weights, w[-1], float(grid[int(np.argmin(loss))]))


def train_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on about ``per_language`` rows of ``docs`` (``doc_id``, ``text``,
    ``lang``) for each language. Rows without an identifier, text or language
    teach nothing; without any rows every text is ``und``."""
    chosen = sample_labels(docs.where("text is not null"), "lang", per_language)
    return fit_languages(*labelled_texts(docs, chosen))


def _predicted(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    share = model.probabilities(texts)
    best = share.argmax(axis=1)
    written = np.asarray(pc.match_substring_regex(texts, r"\pL"))
    names = np.where(written, np.array(model.languages, object)[best], UNDETERMINED)
    return names, np.where(written, share[np.arange(len(best)), best], 0.0)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``. Null
    texts and texts without a letter are ``und`` with score 0."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                names, sure = _predicted(model, text_of(part, "text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names.tolist(), pa.string()), pa.array(sure)],
                    ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(score, "doc_id bigint, lang_pred string, score double"))


def keep_languages(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose language is
    recognised with probability ``least`` or more."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                names, sure = _predicted(model, text_of(part, "text"))
                yield part.filter(pa.array((names != UNDETERMINED) & (sure >= least)))

    return docs.mapInArrow(keep, docs.schema)
