"""Quality rules: text counts, and a hashed n-gram classifier behind them.

A text fails at once when it is too short or mostly repeats itself. Of the
others, a logistic regression on hashed word and character n-grams, trained on
labelled documents and calibrated, keeps those above a fixed probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamsettle.llm.arrays import Words, mix, slices, split_words, string_bytes, text_of
from roamsettle.llm.ngrams import character_ngrams, frequencies, row_means, word_ngrams
from roamsettle.llm.samples import labelled_texts, sample_labels

SAMPLE_PER_CLASS = 800      # labelled documents per class that reach the trainer
CHARACTERS, WORDS, BITS = (2, 4), (1, 2), 16
EPOCHS, BATCH, RATE, PENALTY = 12, 32, 0.5, 1e-5
SCALE = 20.0
MIN_WORDS, MAX_REPEATED_PERCENT, WINDOW = 50, 50, 3
KEEP_FROM = 0.5             # calibrated probability of a good text

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


@dataclass
class NgramModel:
    """Weights per kind of n-gram, the bias and the calibration."""

    characters: list[np.ndarray]
    words: list[np.ndarray]
    slope: float
    offset: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        total = np.zeros(len(texts))
        for size, weights in zip(CHARACTERS, self.characters):
            index, ends = character_ngrams(texts, size, BITS)
            total += row_means(weights[index], ends)
        for size, weights in zip(WORDS, self.words):
            index, ends = word_ngrams(texts, size, BITS)
            total += row_means(weights[index], ends)
        return 1 / (1 + np.exp(-(self.slope * total + self.offset)))


def fit_ngrams(texts: list[str], labels: list[int]) -> NgramModel:
    """Adaptive gradient descent on whole labelled texts, both classes weighing
    the same; one text in five is held back for the calibration."""
    width, y = 1 << BITS, np.array(labels, np.int64)
    none = [np.zeros(width, np.float32)] * 2
    if len(set(labels)) < 2:  # nothing to tell apart: every text gets the one label's score
        return NgramModel(none, none, 1.0, 4.0 if not len(y) or y[0] else -4.0)
    held = pa.array(texts, pa.string())
    kinds = [frequencies(*character_ngrams(held, n, BITS), width) for n in CHARACTERS]
    kinds += [frequencies(*word_ngrams(held, n, BITS), width) for n in WORDS]
    rows = [(np.concatenate([p[0] + k * width for k, p in enumerate(parts)]),
             np.sqrt(SCALE) * np.concatenate([p[1] for p in parts])) for parts in zip(*kinds)]
    w, square, bias = np.zeros(len(kinds) * width), np.full(len(kinds) * width, 1e-6), 0.0
    share = 0.5 / np.maximum(np.bincount(y, minlength=2) / len(y), 1e-9)
    back = np.arange(len(rows)) % 5 == 4 if len(rows) >= 20 else np.zeros(len(rows), bool)
    train, order = np.flatnonzero(~back), np.random.RandomState(5)
    for _ in range(EPOCHS):
        shuffled = order.permutation(train)
        for start in range(0, len(shuffled), BATCH):
            part = shuffled[start:start + BATCH]
            sizes = [len(rows[i][0]) for i in part]
            index, value = (np.concatenate([rows[i][k] for i in part]) for k in (0, 1))
            row = np.repeat(np.arange(len(part)), sizes)
            error = 1 / (1 + np.exp(-(np.bincount(row, w[index] * value, len(part)) + bias))) - y[part]
            error *= share[y[part]]
            at, where = np.unique(index, return_inverse=True)
            gradient = np.bincount(where, value * error[row]) / len(part) + PENALTY * w[at]
            square[at] += gradient ** 2
            w[at] -= RATE * gradient / np.sqrt(square[at])
            bias -= 0.1 * error.mean()
    fitted = np.flatnonzero(back) if back.any() and len(set(y[back])) == 2 else train
    x, at = np.array([w[rows[i][0]] @ rows[i][1] for i in fitted]), np.array([1.0, bias])
    for _ in range(30):  # Newton steps of a two-parameter logistic fit
        p = 1 / (1 + np.exp(-(at[0] * x + at[1])))
        design = np.stack([x, np.ones_like(x)], axis=1)
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        at = at + np.linalg.solve(curve, design.T @ (y[fitted] - p) - 0.1 * (at - [1, bias]))
    parts = (np.sqrt(SCALE) * w).astype(np.float32).reshape(len(kinds), width)
    return NgramModel(list(parts[:len(CHARACTERS)]), list(parts[len(CHARACTERS):]), float(at[0]), float(at[1]))


def train_ngrams(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> NgramModel:
    """Train on about ``per_class`` documents of each ``quality`` (0 or 1)."""
    return fit_ngrams(*labelled_texts(docs, sample_labels(labels, "quality", per_class)))


def repeated_words(words: Words, size: int = WINDOW) -> np.ndarray:
    """Per text, the words that lie in a window of ``size`` words found twice
    or more in that text."""
    codes, rows, n = words.codes, words.rows, len(words.codes)
    count = max(0, n - size + 1)
    inside = rows[:count] == rows[n - count:] if count else np.zeros(0, bool)
    at = np.flatnonzero(inside)
    key = rows[at].astype(np.uint64)
    for i in range(size):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + codes[at + i].astype(np.uint64) + np.uint64(1))
    order = np.argsort(key)
    ranked = key[order]
    same = ranked[1:] == ranked[:-1]
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(n + 1, bool)
    for i in range(size):
        covered[at[again] + i] = True
    return np.bincount(rows[covered[:n]], minlength=len(words.starts) - 1)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of it."""
    parts = pc.split_pattern(texts, "\n")
    lines = parts.flatten()
    starts = parts.offsets.to_numpy().astype(np.int64)
    rows = np.repeat(np.arange(len(texts)), np.diff(starts))
    worded = np.asarray(pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]"))
    key = rows[worded] * np.int64(len(lines) + 1) + lines.dictionary_encode().indices.to_numpy()[worded]
    _, first = np.unique(key, return_index=True)
    return np.bincount(rows[worded], minlength=len(texts)) - np.bincount(rows[worded][first], minlength=len(texts))


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    raw, ends = string_bytes(texts)
    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[raw], dtype=np.int64)])
    lengths = pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False).astype(np.int64)
    characters = np.concatenate([[0], np.cumsum(lengths[words.codes])])
    return {"n_words": np.diff(words.starts), "word_chars": np.diff(characters[words.starts]),
            "n_symbols": np.diff(symbols[ends]), "n_dup_lines": repeated_lines(texts),
            "n_repeat_words": repeated_words(words)}


def apply_rules(docs: DataFrame, model: NgramModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """Counts, base rule and verdict for every row of ``docs`` (``doc_id``,
    ``text``). A null text counts as empty; texts without words fail the base
    rule. Repeated rows are judged one by one and other columns are ignored."""
    counted = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = f"doc_id bigint, {', '.join(c + ' bigint' for c in counted)}, base_failed boolean, kept boolean, score double"

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = text_of(part, "text")
                counts = text_counts(texts)
                failed = (counts["n_words"] < MIN_WORDS) | (
                    100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])
                score = model.scores(texts)
                columns = [pa.array(counts[c], pa.int64()) for c in counted]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *columns, pa.array(failed), pa.array(~failed & (score >= keep_from)),
                     pa.array(score)], ["doc_id", *counted, "base_failed", "kept", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(judge, schema)
