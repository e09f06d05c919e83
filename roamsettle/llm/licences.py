"""Licences of files: headers and licence files matched to template texts.

The comment that opens a file, and the whole text of a licence file, are compared
with standard headers and licence texts by the cosine of sparse TF-IDF vectors;
single lines are compared with one-sentence notices. A file without a licence of
its own takes that of the licence file in its nearest ancestor directory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamsettle.llm.arrays import Words, slices, split_words, text_of
from roamsettle.llm.licence_texts import NOTICES, TEXTS
from roamsettle.llm.shared import stored

LEAST_COSINE = 0.75
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"

# Comments at the start of a file: lines behind a comment mark, or blocks.
OPENS_COMMENT = r"\A\s*(#|//|/\*|--|;|%|<!--|\"\"\"|''')"
HEADER = re.compile(r"""(?sx) \A (?: \s*+ (?: (?:\#|//|--|;|%)[^\n]*+ | /\*.*?(?:\*/|\Z) | <!--.*?(?:-->|\Z)
                        | \"{3}.*?(?:\"{3}|\Z) | '{3}.*?(?:'{3}|\Z) ) )++ """)
# Lines that name the holder of the rights and not the licence.
HOLDER = r"(?im)^.*(copyright|\(c\)|©).*\d{4}.*$|^\W*all rights reserved\W*$"


def _words_of(texts: pa.Array) -> Words:
    return split_words(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN.\-]+|[.](?:\s|$)", " "))


def line_frequencies(files: DataFrame, words: list[str]) -> dict[str, float]:
    """In how many lines of all ``files`` each word occurs, and under the empty
    word the number of lines. One row per word reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words) + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                lines = pc.split_pattern(text_of(part, "text"), "\n").flatten()
                found = _words_of(lines)
                place = pc.fill_null(pc.index_in(found.distinct, pa.array(words, pa.string())), -1).to_numpy()[found.codes]
                known = place >= 0
                once = np.unique(found.rows[known] * np.int64(len(words)) + place[known]) % max(1, len(words))
                total += np.append(np.bincount(once, minlength=len(words)), len(lines))
        yield pa.RecordBatch.from_arrays([pa.array([*words, ""]), pa.array(total)], ["word", "n"])

    counted = files.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {row["word"]: row["n"] for row in counted.collect()}


@dataclass
class Templates:
    """TF-IDF vectors of length one, a column per template."""

    names: np.ndarray
    words: pa.Array
    weight: np.ndarray      # of each word
    unknown: float          # weight of a word that no template has
    vectors: np.ndarray

    def marks(self, least: float) -> np.ndarray:
        """Words of which a text must have one to reach the cosine ``least``:
        what a template has without them is too short a vector for it."""
        found = np.zeros(len(self.words), bool)
        for vector in self.vectors.T:
            order = np.argsort(-vector, kind="stable")
            left = 1 - np.concatenate([[0], np.cumsum(vector[order] ** 2)])
            found[order[:int(np.argmax(left < least ** 2 - 1e-9))]] = True
        return found

    def place(self, found: Words) -> np.ndarray:
        """Index of each distinct word here, or -1."""
        return pc.fill_null(pc.index_in(found.distinct, self.words), -1).to_numpy(zero_copy_only=False)

    def best(self, found: Words, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The nearest template of each text and their cosine; 0 for texts
        without words and those that aren't ``wanted``."""
        n, size = len(found.starts) - 1, max(1, len(found.distinct))
        rows, codes = found.rows, found.codes
        if wanted is not None:
            rows, codes = rows[wanted[rows]], codes[wanted[rows]]
        pairs, times = np.unique(rows * size + codes, return_counts=True)
        rows, codes = np.divmod(pairs, size)
        place = self.place(found)[codes]
        known = place >= 0
        value = times * np.where(known, self.weight[place], self.unknown)
        norm = np.maximum(np.sqrt(np.bincount(rows, value ** 2, n)), 1e-9)
        rows, place, value = rows[known], place[known], value[known]
        which, cosine = np.zeros(n, np.int64), np.zeros(n)
        for i, vector in enumerate(self.vectors.T):
            score = np.bincount(rows, value * vector[place], n) / norm
            which[score > cosine] = i
            cosine = np.maximum(score, cosine)
        return which, cosine


def _templates(texts: list[tuple[str, str]], lines_with: dict[str, float]) -> Templates:
    found, total = _words_of(pa.array([text for _, text in texts], pa.string())), lines_with.get("", 0)
    weight = np.log((1 + total) / (1 + np.array([lines_with.get(w, 0) for w in found.distinct.to_pylist()]))) + 1
    vectors = np.zeros((len(found.distinct), len(texts)))
    np.add.at(vectors, (found.codes, found.rows), weight[found.codes])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=0), 1e-9)
    return Templates(np.array([name for name, _ in texts], object), found.distinct, weight, np.log(1 + total) + 1, vectors)


def _wholes(paths: pa.Array, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Texts to compare as wholes, with their rows: licence files, and the
    comments that open other files."""
    licence = pc.fill_null(pc.match_substring_regex(paths, LICENCE_FILE), False)
    rows = np.flatnonzero(pc.or_(licence, pc.match_substring_regex(texts, OPENS_COMMENT)).to_numpy(zero_copy_only=False))
    own = [text if whole else HEADER.match(text)[0]
           for text, whole in zip(texts.take(pa.array(rows)).to_pylist(), licence.take(pa.array(rows)).to_pylist())]
    return rows, pc.replace_substring_regex(pa.array(own, pa.string()), HOLDER, "")


def match_licences(files: DataFrame, notices: list[tuple[str, str]] = NOTICES, texts: list[tuple[str, str]] = TEXTS,
                   least: float = LEAST_COSINE) -> DataFrame:
    """``path``, ``licence`` and ``cosine`` of every file: of its header or, in a
    licence file, its whole text, where that is near a template, else of its best
    line. The licence is null where nothing comes near."""
    words = _words_of(pa.array([text for _, text in [*notices, *texts]], pa.string())).distinct.to_pylist()
    lines_with = line_frequencies(files, words)
    short, long = _templates(notices, lines_with), _templates(texts, lines_with)
    marks = short.marks(least)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                whole_text, paths = text_of(part, "text"), part.column(0)
                parts = pc.split_pattern(whole_text, "\n")
                starts = parts.offsets.to_numpy().astype(np.int64)
                found = _words_of(parts.flatten())
                place = short.place(found)
                marked = np.zeros(len(found.starts) - 1, bool)
                marked[found.rows[((place >= 0) & marks[place])[found.codes]]] = True
                which, near = short.best(found, marked)
                top = np.array([a + int(near[a:b].argmax()) for a, b in zip(starts[:-1] - starts[0], starts[1:] - starts[0])], np.int64)
                licence, cosine = np.where(near[top] >= least, short.names[which[top]], None), near[top]
                rows, wholes = _wholes(paths, whole_text)
                which, near = long.best(_words_of(wholes))
                taken = near >= least
                licence[rows[taken]], cosine[rows[taken]] = long.names[which[taken]], near[taken]
                yield pa.RecordBatch.from_arrays([paths, pa.array(licence.tolist(), pa.string()), pa.array(cosine)],
                                                 ["path", "licence", "cosine"])

    return files.select("path", "text").mapInArrow(match, "path string, licence string, cosine double")


def scan_licences(files: DataFrame, notices: list[tuple[str, str]] = NOTICES, texts: list[tuple[str, str]] = TEXTS,
                  least: float = LEAST_COSINE) -> DataFrame:
    """Licence of every row of ``files`` (``path``, ``text``).

    Returns ``path``, ``licence``, ``cosine`` (see ``match_licences``) and
    ``licensed_by``: the file's own path, or that of the licence file in the
    nearest ancestor directory. Licence files are called LICENSE, LICENCE or
    COPYING; of several in a directory the nearest match counts, then the first
    path. Both are null where nothing applies, as for null texts and paths
    outside any licensed directory. Other columns are ignored; no files give no
    rows.
    """
    own = stored(match_licences(files, notices, texts, least), "file-licences")
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    granted = (own.where(F.col("path").rlike(LICENCE_FILE) & F.col("licence").isNotNull()).groupBy(folder.alias("folder"))
               .agg(F.min(F.struct((-F.col("cosine")).alias("order"), F.col("path").alias("by"), "licence")).alias("grant")))
    # Directories repeat, so each looks for its ancestors once.
    folders = own.where("licence is null and path is not null").select(folder.alias("own_folder")).distinct()
    names = F.split("own_folder", "/")
    above = folders.select("own_folder", F.explode(F.concat(F.array(F.lit("")), F.transform(
        F.sequence(F.lit(1), F.size(names)), lambda n: F.array_join(F.slice(names, F.lit(1), n), "/")))).alias("folder"))
    nearest = (above.join(granted, "folder").groupBy("own_folder")
               .agg(F.max_by("grant", F.length("folder")).alias("grant")))
    return (own.withColumn("own_folder", F.when(F.col("licence").isNull(), folder)).join(nearest, "own_folder", "left")
            .select("path", F.coalesce("licence", "grant.licence").alias("licence"), "cosine",
                    F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("grant.by")).alias("licensed_by")))
