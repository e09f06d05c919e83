"""Main text of web pages: a recurrent network labels every block of a page.

A bidirectional LSTM in numpy reads a page's blocks in order, each as the names
on its path and a small hashed vector of its words, so that every label draws
on the whole page. It learns from pages labelled by element names, in which
those names are also varied and further kinds of boilerplate inserted.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamsettle.llm.arrays import slices, split_words, text_of
from roamsettle.llm.html_blocks import text_blocks

SAMPLE_PAGES = 240          # pages that reach the trainer
PATHS, WORDS, HIDDEN = 512, 12, 12
STEPS, RATE = 80, 0.03

# Names that mark the article, and names that mark everything around it.
ARTICLE = ["article", "main", ".article", ".content", ".post", ".entry", ".story", ".body", ".text"]
AROUND = ["nav", "header", "footer", "aside", "form", "button", "menu", "dialog", ".ad", ".advert", ".advertisement",
          ".banner", ".sponsor", ".promo", ".sidebar", ".widget", ".menu", ".nav", ".navigation", ".navbar", ".breadcrumb",
          ".header", ".footer", ".comment", ".reply", ".respond", ".disqu", ".discussion", ".cookie", ".consent", ".notice",
          ".popup", ".modal", ".overlay", ".newsletter", ".subscribe", ".signup", ".login", ".search", ".share", ".social",
          ".related", ".recommended", ".tag", ".copyright", ".legal", ".disclaimer", ".pagination", ".toolbar", ".alert"]


@dataclass
class BlockModel:
    """Per direction: input weights of path names and words, recurrent weights
    and bias; then the output weights."""

    parts: list[np.ndarray]

    def keep(self, paths: list[tuple[str, ...]], words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Whether each block belongs to the main text."""
        return _forward(self.parts, _named(paths), words, starts)[0] > 0


def _named(paths: list[tuple[str, ...]]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Index of each block's path among the distinct ones, and their names."""
    distinct: dict[tuple[str, ...], int] = {}
    index = np.array([distinct.setdefault(p, len(distinct)) for p in paths], np.int64)
    return index, [np.array([zlib.crc32(n.encode()) % PATHS for n in p] or [0]) for p in distinct]


def word_vectors(texts: list[str]) -> np.ndarray:
    """Hashed word frequencies of each block, with its length."""
    words = split_words(pa.array(texts, pa.string()))
    n = np.maximum(np.diff(words.starts), 1)
    bucket = (words.hashes() % np.uint64(WORDS)).astype(np.int64)
    counts = np.bincount(words.rows * WORDS + bucket, minlength=len(texts) * WORDS).reshape(-1, WORDS)
    return np.hstack([counts / n[:, None], np.log1p(n)[:, None] / 5]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(parts: list[np.ndarray], named, words: np.ndarray, starts: np.ndarray):
    """Scores of all blocks, running all pages of a slice side by side."""
    index, names = named
    counts = np.diff(starts)
    order = np.argsort(-counts, kind="stable")
    first, counts = starts[:-1][order], counts[order]
    hidden, kept = np.zeros((len(words), 2 * HIDDEN), np.float32), []
    for way in (0, 1):
        by_path, by_word, again, bias = parts[4 * way:4 * way + 4]
        of_path = np.stack([by_path[n].sum(axis=0) for n in names]) if names else np.zeros((0, 4 * HIDDEN), np.float32)
        given = of_path[index] + words @ by_word + bias
        h, c, steps = np.zeros((len(first), HIDDEN), np.float32), np.zeros((len(first), HIDDEN), np.float32), []
        for t in range(int(counts.max(initial=0))):
            live = int(np.searchsorted(-counts, -t, side="left"))
            at = first[:live] + (t if way == 0 else counts[:live] - 1 - t)
            before_h, before_c = h[:live], c[:live]
            gates = given[at] + before_h @ again
            i, f, o = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
            g = np.tanh(gates[:, 3 * HIDDEN:])
            c = f * before_c + i * g
            h = o * np.tanh(c)
            hidden[at, way * HIDDEN:(way + 1) * HIDDEN] = h
            steps.append((at, i, f, o, g, before_c, c, before_h))
        kept.append(steps)
    return hidden @ parts[8] + parts[9], hidden, kept


def _gradients(parts, named, words, starts, truth) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy, by backpropagation through time."""
    score, hidden, kept = _forward(parts, named, words, starts)
    error = (_sigmoid(score) - truth) / len(truth)
    out = [np.zeros_like(p) for p in parts]
    out[8], out[9] = hidden.T @ error, np.array(error.sum(), np.float32)
    back = np.outer(error, parts[8])
    index, names = named
    for way in (0, 1):
        by_word, again = parts[4 * way + 1], parts[4 * way + 2]
        into = np.zeros((len(words), 4 * HIDDEN), np.float32)
        dh, dc = np.zeros((len(starts) - 1, HIDDEN), np.float32), np.zeros((len(starts) - 1, HIDDEN), np.float32)
        for at, i, f, o, g, before_c, c, before_h in reversed(kept[way]):
            live, squashed = len(at), np.tanh(c)
            d = dh[:live] + back[at, way * HIDDEN:(way + 1) * HIDDEN]
            e = dc[:live] + d * o * (1 - squashed ** 2)
            gates = np.hstack([e * g * i * (1 - i), e * before_c * f * (1 - f), d * squashed * o * (1 - o), e * i * (1 - g ** 2)])
            into[at] = gates
            out[4 * way + 2] += before_h.T @ gates
            dh[:live], dc[:live] = gates @ again.T, e * f
        out[4 * way + 1], out[4 * way + 3] = words.T @ into, into.sum(axis=0)
        per_path = np.zeros((len(names), 4 * HIDDEN), np.float32)
        np.add.at(per_path, index, into)
        for names_of, total in zip(names, per_path):
            np.add.at(out[4 * way], names_of, total)
    return out


def _element(name: str) -> tuple[str, ...]:
    return ("div", name) if name[0] == "." else (name,)


def _example(blocks: list, chance: random.Random) -> tuple[list, list[int]]:
    """A page for training: blocks labelled by names on their path, the
    article's element renamed and boilerplate of other kinds put in. Its texts
    are taken from the page itself."""
    element = _element(chance.choice(ARTICLE))
    out, truth = [], []
    for path, text in blocks:
        good = any(n in ARTICLE for n in path) and not any(n in AROUND for n in path)
        changed = tuple(n for name in path for n in (element if name == "article" else (name,)))
        if good and changed[-1] == "p" and chance.random() < 0.2:
            changed = (*changed[:-1], *chance.choice((("ul", "li"), ("ol", "li"), ("blockquote",), ("h2",), ("section", "p"), ("div",))))
        out.append((changed, text))
        truth.append(int(good))
        if chance.random() < 0.12:
            inside = tuple(n for n in changed if n not in ("p", "h1", "h2", "li")) if chance.random() < 0.6 else ("html", "body")
            name, other = chance.choice(AROUND), chance.choice(blocks)[1].split()
            for _ in range(chance.randint(1, 3)):
                cut = other[:chance.randint(1, 40)]
                out.append(((*inside, *_element(name), *chance.choice(((), ("p",), ("ul", "li")))), " ".join(cut)))
                truth.append(0)
    return out, truth


def fit_blocks(pages: list[str]) -> BlockModel:
    """Train on whole pages. Without any blocks, nothing is main text."""
    chance, state = random.Random(11), np.random.RandomState(11)
    width = 4 * HIDDEN
    shapes = [(PATHS, width), (WORDS + 1, width), (HIDDEN, width), (width,)] * 2 + [(2 * HIDDEN,), ()]
    parts = [np.asarray(state.normal(0, 0.1, s), np.float32) for s in shapes]
    parsed = [b for b in map(text_blocks, pages) if b]
    if not parsed:
        parts[8][:], parts[9] = 0, np.array(-1, np.float32)
        return BlockModel(parts)
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, STEPS + 1):
        made = [_example(b, chance) for b in chance.sample(parsed, min(60, len(parsed)))]
        blocks = [b for page, _ in made for b in page]
        starts = np.concatenate([[0], np.cumsum([len(page) for page, _ in made])])
        truth = np.array([t for _, labels in made for t in labels], np.float32)
        found = _gradients(parts, _named([b[0] for b in blocks]), word_vectors([b[1] for b in blocks]), starts, truth)
        for k, gradient in enumerate(found):
            mean[k] = 0.9 * mean[k] + 0.1 * gradient
            square[k] = 0.99 * square[k] + 0.01 * gradient ** 2
            parts[k] = (parts[k] - RATE * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
    return BlockModel(parts)


def train_blocks(pages: DataFrame, sample: int = SAMPLE_PAGES) -> BlockModel:
    """Train on about ``sample`` whole pages, chosen by a hash of ``page_id``."""
    total = max(1, pages.count())
    place = F.pmod(F.xxhash64("page_id", F.lit(5)), F.lit(1 << 30)) / F.lit(1 << 30)
    chosen = pages.where(F.col("html").isNotNull() & (place < sample / total)).select("page_id", "html").toPandas()
    return fit_blocks(chosen.sort_values("page_id")["html"].tolist())


def extract_text(pages: DataFrame, model: BlockModel) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``
    (``page_id``, ``url``, ``html``): the blocks of the main text in page order,
    joined by empty lines. A null or empty page, and one without main text, has
    an empty text. Repeated rows are read one by one, other columns ignored."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                pages_blocks = [text_blocks(h) for h in text_of(part, "html").to_pylist()]
                starts = np.concatenate([[0], np.cumsum([len(b) for b in pages_blocks], dtype=np.int64)])
                blocks = [b for page in pages_blocks for b in page]
                keep = model.keep([b[0] for b in blocks], word_vectors([b[1] for b in blocks]), starts)
                texts = ["\n\n".join(blocks[i][1] for i in range(a, b) if keep[i]) for a, b in zip(starts[:-1], starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), "html")
            .mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint"))
