"""Token ids of whole texts, encoding every distinct word once per task.

Both supported vocabularies (the JSON files of the ``tokenizers`` library)
split a text into words before they merge bytes. A space or line feed right
before a word never belongs to what precedes it, nor does a full stop or comma
to the letter before it, so the ids of a text are the ids of its pieces, cut at
those places, in order. Natural text repeats its words, so pieces are encoded
once and looked up. Plain words go straight to the vocabulary's merge rules:
whatever the tokenizer does to a text before them, it does to such a word letter
by letter.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa

from roamsettle.llm.arrays import string_bytes

# Pieces and ids remembered by one task; the memory is emptied beyond either.
MEMORY_PIECES, MEMORY_IDS = 1_000_000, 8_000_000
JOINED = 20         # pieces encoded in one call
PLAIN_WORD = re.compile("[ ]?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Bytes after which a text may be cut before the white space: all but ASCII
# white space, the first bytes of other white space, and "<", which starts the
# names of special tokens.
_OPENS_WORD = np.ones(256, bool)
_OPENS_WORD[[*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3, ord("<")]] = False
_LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_STOP = np.isin(np.arange(256), list(b".,;:!?"))


def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pieces of all texts in order, and the number of pieces of each; an
    empty text has none."""
    raw, ends = string_bytes(texts)
    cut = np.zeros(len(raw) + 1, bool)
    if len(raw):
        cut[:-2] = ((raw[:-1] == 32) | (raw[:-1] == 10)) & _OPENS_WORD[raw[1:]]
        cut[1:-1] |= _LETTER[raw[:-1]] & _STOP[raw[1:]]
    # White space that ends a text is not followed by the next text's first word.
    last = ends[1:][ends[1:] > 0] - 1
    cut[last[~_STOP[raw[last]]]] = False
    cut[ends] = True
    starts = np.flatnonzero(cut)
    pieces = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(raw))
    return pieces, np.diff(np.searchsorted(starts, ends))


class Encoder:
    """Encodes slices of texts to one flat array of ids with row offsets."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.mark, token = max(self.tokenizer.get_added_tokens_decoder().items())
        self.mark_text = token.content
        self.merge = self.tokenizer.model.tokenize
        letters = {c: self._prepared(c) for c in map(chr, range(256)) if PLAIN_WORD.fullmatch(c)}
        self.letters = str.maketrans(letters | {" ": self._prepared(" a").removesuffix(letters["a"])})
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _prepared(self, text: str) -> str:
        """A text as it reaches the merge rules."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return "".join(word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all plain words and the number of ids of each."""
        merge, letters = self.merge, self.letters
        found = [[t.id for t in merge(w.translate(letters))] for w in words]
        return np.fromiter(chain.from_iterable(found), np.int32), np.array(list(map(len, found)))

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces and the number of ids of each. A special token
        behind a piece ends it as the end of a text does."""
        def ids(texts: list[str]) -> list[list[int]]:
            return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        marked = [self.mark_text.join([*pieces[i:i + JOINED], ""]) for i in range(0, len(pieces), JOINED)]
        found = np.fromiter(chain.from_iterable(ids(marked)), np.int32)
        marks = np.flatnonzero(found == self.mark)
        if len(marks) == len(pieces):
            return found[found != self.mark], np.diff(marks, prepend=-1) - 1
        alone = ids(pieces)     # some piece names the special token itself
        return np.fromiter(chain.from_iterable(alone), np.int32), np.array(list(map(len, alone)))

    def _places(self, pieces: list[str]) -> np.ndarray:
        """Indexes of pieces in the memory, encoding those not seen before."""
        if len(self.known) + len(pieces) > MEMORY_PIECES or len(self.ids) > MEMORY_IDS:
            self._forget()
        known, ids, ends = self.known, [self.ids], [self.ends]
        new = [p for p in pieces if p not in known]
        plain = [p for p in new if PLAIN_WORD.fullmatch(p)]
        known.update(zip(plain, range(len(known), len(known) + len(plain))))
        other = [p for p in new if p not in known]
        known.update(zip(other, range(len(known), len(known) + len(other))))
        for encode, group in (self._encode_words, plain), (self._encode, other):
            for start in range(0, len(group), 5000):
                coded, lengths = encode(group[start:start + 5000])
                ids.append(coded)
                ends.append(ends[-1][-1] + np.cumsum(lengths, dtype=np.int64))
        self.ids, self.ends = np.concatenate(ids), np.concatenate(ends)
        return np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and the row offsets."""
        pieces, counts = _pieces(texts)
        coded = pieces.dictionary_encode()
        place = self._places(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy()]
        # The end id is one more piece, behind those in the memory.
        ids, ends = np.append(self.ids, np.int32(end_id)), np.append(self.ends, len(self.ids) + 1)
        last = np.cumsum(counts)
        place = np.insert(place, last, len(ends) - 2)
        lengths = np.diff(ends)[place]
        stops = np.cumsum(lengths)
        row_ends = np.concatenate([[0], stops[last + np.arange(len(last))]])
        source = np.repeat((ends[place + 1] - stops).astype(np.int32), lengths)
        source += np.arange(row_ends[-1], dtype=np.int32)
        return ids[source], row_ends


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, kept by a Python worker from task to
    task together with the pieces it has seen."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]
