"""Token ids of texts by a vocabulary file, encoding each distinct piece of text once.

Most pieces of a corpus repeat, so a worker keeps the ids of those it has met.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from .arrow_text import flat, pieces

#: Pieces whose ids a worker keeps; beyond it the worker starts over, which costs time only.
KEPT_PIECES = 1_250_000
#: Pieces sent to the tokenizer at once.
ENCODED_AT_ONCE = 10_000
#: Bytes of text whose distinct pieces are looked up at once.
TEXT_BYTES = 4 << 20

_SMALL = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class PieceEncoder:
    """Encodes texts without begin, end or other added tokens.

    ``plain`` reads the strings of special tokens inside a text as ordinary text.
    """

    def __init__(self, path: str, keep_ids: bool, plain: bool = False, kept_pieces: int = KEPT_PIECES) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = plain
        self.keep_ids, self.kept_pieces = keep_ids, kept_pieces
        # How the vocabulary writes the space before a word, and whether it knows small letters only.
        self.space = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]
        self.fold = self.tokenizer.normalizer is not None and self.tokenizer.normalizer.normalize_str("A") == "a"
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.lengths = np.zeros(1024, np.int64)
        self.starts = np.zeros(1024, np.int64)
        self.ids = np.zeros(4096 if self.keep_ids else 0, np.uint32)
        self.used = 0

    def _encoded(self, new: list[str]) -> list[list[int]]:
        """Ids of each piece. A word of plain letters goes straight to the merging model, which takes half the time."""
        found: list[list[int]] = [[]] * len(new)
        model, space, fold = self.tokenizer.model, self.space, self.fold
        rest = []
        for k, piece in enumerate(new):
            word = piece[1:] if piece[0] == " " else piece
            if word.isascii() and word.isalpha() and (not fold or word.islower()):
                found[k] = [t.id for t in model.tokenize(space + word if piece[0] == " " else word)]
            else:
                rest.append(k)
        encoded = self.tokenizer.encode_batch_fast([new[k] for k in rest], add_special_tokens=False)
        for k, e in zip(rest, encoded, strict=True):
            found[k] = e.ids
        return found

    def _learn(self, new: list[str]) -> None:
        for k in range(0, len(new), ENCODED_AT_ONCE):
            part = new[k : k + ENCODED_AT_ONCE]
            encoded = self._encoded(part)
            lengths = np.fromiter(map(len, encoded), np.int64, len(part))
            first = len(self.known)
            self.known.update(zip(part, range(first, first + len(part)), strict=True))
            self.lengths = _room(self.lengths, first + len(part))
            self.lengths[first : first + len(part)] = lengths
            if self.keep_ids:
                self.starts = _room(self.starts, first + len(part))
                self.starts[first : first + len(part)] = self.used + np.cumsum(lengths) - lengths
                total = int(lengths.sum())
                self.ids = _room(self.ids, self.used + total)
                self.ids[self.used : self.used + total] = np.fromiter(chain.from_iterable(encoded), np.uint32, total)
                self.used += total

    def _slots(self, found: pa.Array) -> np.ndarray:
        coded = found.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) + len(distinct) > self.kept_pieces:
            self._forget()
        self._learn([x for x in distinct if x not in self.known])
        slots = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        return slots[coded.indices.to_numpy()]

    def _pieces(self, texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """The pieces of all texts, in small letters if the vocabulary has no others and no special string could be meant."""
        data, offsets = flat(texts)
        data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
        if self.fold and not ((data[:-1] == ord("<")) & (data[1:] == ord("|"))).any():
            data = _SMALL[data]
        return pieces(data, offsets, TEXT_BYTES)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text."""
        total = np.zeros(len(texts), np.int64)
        for found, rows in self._pieces(texts):
            slots = self._slots(found)
            total += np.bincount(rows, self.lengths[slots], len(texts)).astype(np.int64)
        return total

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one run, and the tokens of each text."""
        total, runs = np.zeros(len(texts), np.int64), [np.zeros(0, np.uint32)]
        for found, rows in self._pieces(texts):
            slots = self._slots(found)
            lengths = self.lengths[slots]
            total += np.bincount(rows, lengths, len(texts)).astype(np.int64)
            shift = self.starts[slots] - (np.cumsum(lengths) - lengths)
            runs.append(self.ids[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))])
        return np.concatenate(runs), total


def _room(values: np.ndarray, size: int) -> np.ndarray:
    """The array, enlarged if it holds fewer than ``size`` values."""
    if size <= len(values):
        return values
    return np.concatenate([values, np.zeros(max(size, 2 * len(values)) - len(values), values.dtype)])


@lru_cache(maxsize=2)
def encoder(path: str, keep_ids: bool = False, plain: bool = False, kept_pieces: int = KEPT_PIECES) -> PieceEncoder:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    return PieceEncoder(path, keep_ids, plain, kept_pieces)
