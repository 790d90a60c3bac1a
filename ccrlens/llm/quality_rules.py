"""Rules that tell running prose from junk by how its characters and common words are distributed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow_text import BLOCK_BYTES, flat, slices
from .tables import sql_type, table
from .words import LETTERS, SPACE, VISIBLE, mixed, shingles, words

#: The most frequent function words of each language that has a reference, most frequent first.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to a in is that it was for on are with as be at by this have",
    "es": "de la que el en y a los se del las un por con no una su para es al",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus au sur",
}
#: Share of the most frequent word in running prose, and how fast shares fall with the rank of a word.
FIRST_SHARE, FALL = 0.06, 0.8
#: Share of letters beyond ASCII in running prose.
ACCENTED = {"de": 0.02, "en": 0.002, "es": 0.03, "fr": 0.04}
#: Divergence (0 to 1) from the closest reference beyond which a text is no running prose.
CHARACTER_LIMIT = 0.08
WORD_LIMIT = 0.12
#: Texts with fewer characters or words than this are too short to judge by that histogram.
LEAST_CHARACTERS = 200
LEAST_WORDS = 120

#: Character classes: small, capital, digit, white space, sentence mark, symbol, other ASCII, other scripts; -1 continues a character.
CLASSES = 8
#: Shares of the classes in running prose without accented letters, which replace small ones.
PROSE = (0.78, 0.03, 0.005, 0.155, 0.025, 0.001, 0.004, 0.0)
_KIND = np.full(256, 6, np.int8)
_KIND[128:192] = -1
_KIND[192:] = 7
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[SPACE] = 0, 1, 2, 3
_KIND[list(b".,;:!?'\"()-")] = 4
_KIND[list(b"#*$%&|<>")] = 5

_LISTED = sorted({w for x in COMMON_WORDS.values() for w in x.split()})


def _listed_hashes() -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat(pa.array(_LISTED))
    found = words(data, offsets, LETTERS, fold=True)[0]
    order = np.argsort(found)
    return found[order], order


def _class_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Characters of each class in each text."""
    total = np.zeros((len(offsets) - 1) * CLASSES, np.int64)
    for start in range(int(offsets[0]), int(offsets[-1]), BLOCK_BYTES):
        bounds = np.clip(offsets, start, start + BLOCK_BYTES)
        kind = _KIND[data[bounds[0] : bounds[-1]]]
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        total += np.bincount((row * CLASSES + kind)[kind >= 0], minlength=len(total))
    return total.reshape(-1, CLASSES)


def _profiles(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts of each text for the rules."""
    size = len(offsets) - 1
    kinds = _class_counts(data, offsets)
    hashes, rows, starts, _ = words(data, offsets, VISIBLE)
    windows, first = shingles(hashes, rows, 3)
    again = first[pd.Series(windows ^ mixed(rows[first].astype(np.uint64))).duplicated(keep=False).to_numpy()]
    repeated = np.zeros(len(rows) + 2, bool)
    for k in range(3):
        repeated[again + k] = True
    lines, owner, begins, ends = words(data, offsets, np.arange(256) != 10)
    worded = np.searchsorted(starts, begins) < np.searchsorted(starts, ends)
    lines, owner = lines[worded], owner[worded]
    twice = pd.Series(lines ^ mixed(owner.astype(np.uint64))).duplicated().to_numpy()

    plain, text, _, _ = words(data, offsets, LETTERS, fold=True)
    listed, order = _listed_hashes()
    at = np.minimum(np.searchsorted(listed, plain), len(listed) - 1)
    column = np.where(listed[at] == plain, order[at], len(listed))
    common = np.bincount(text * (len(listed) + 1) + column, minlength=size * (len(listed) + 1))
    return {
        "n_words": np.bincount(rows, minlength=size),
        "word_chars": kinds.sum(1) - kinds[:, 3],
        "n_symbols": kinds[:, 5],
        "n_dup_lines": np.bincount(owner[twice], minlength=size),
        "n_repeat_words": np.bincount(rows[repeated[: len(rows)]], minlength=size),
        "characters": kinds,
        "common": common.reshape(size, -1),
    }


def references() -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Shares of character classes and common words in running prose of each language in COMMON_WORDS.

    Word shares follow Zipf's law. Nothing is taken from the texts under
    judgement, so junk among them can't make its own kind look normal.
    """
    found = {}
    for language, ranked in COMMON_WORDS.items():
        characters, common = np.array(PROSE), np.zeros(len(_LISTED) + 1)
        characters[[0, 7]] += np.array([-1, 1]) * ACCENTED[language]
        for rank, word in enumerate(ranked.split(), 1):
            common[_LISTED.index(word)] = FIRST_SHARE / rank**FALL
        common[-1] = 1 - common.sum()
        found[language] = characters, common
    return found


def divergence(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance squared, in bits (0 alike, 1 disjoint), of each row of counts from the reference's shares."""
    p = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    half = (p + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left, right = (np.where(x > 0, x * np.log2(x / half), 0).sum(1) for x in (p, np.broadcast_to(reference, p.shape)))
    return (left + right) / 2


def _verdicts(texts: pa.Array, lang: pa.Array) -> dict[str, np.ndarray]:
    """Counts, divergences from the closest reference and the decision on each text."""
    found = _profiles(*flat(texts))
    failed = (found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
    lang = lang.to_pandas()
    judged = (lang.isna() | lang.isin(list(COMMON_WORDS))).to_numpy(bool)
    apart = []
    for k, column in enumerate(("characters", "common")):
        counts = found.pop(column).astype(float)
        closest = np.min([divergence(counts, r[k]) for r in references().values()], axis=0)
        apart.append(np.where(judged & (counts.sum(1) >= (LEAST_CHARACTERS, LEAST_WORDS)[k]), closest, 0.0))
    kept = ~failed & (apart[0] <= CHARACTER_LIMIT) & (apart[1] <= WORD_LIMIT)
    return found | {"characters_divergence": apart[0], "common_divergence": apart[1], "base_failed": failed, "kept": kept}


def judge_quality(docs: DataFrame) -> DataFrame:
    """The counts of each row of ``docs``, its divergences from language references, and whether it is kept.

    A text fails the base rules with fewer than 50 words, or if over half of its
    words stand in three-word runs that it repeats. Else it is kept unless its
    character classes or common words diverge from the closest reference by more
    than the limit. No verdict depends on other rows.

    A row whose language has no reference is judged by the base rules alone; one
    without a language is held against all references. Texts too short for a
    histogram are not judged by it. A null text has no words and so fails.
    Repeated rows are judged alike; further columns of ``docs`` are ignored.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                found = _verdicts(part.column(2), part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *map(pa.array, found.values())], ["doc_id", "lang", *found])

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    verdicts = "characters_divergence double, common_divergence double, base_failed boolean, kept boolean"
    schema = f"doc_id {sql_type(docs, 'doc_id')}, lang string, {counts}, {verdicts}"
    return docs.select("doc_id", F.col("lang").cast("string"), F.col("text").cast("string")).mapInArrow(judge, schema)


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """``docs``, all its columns kept, without the rows that ``judge_quality`` rejects."""
    text, lang = docs.columns.index("text"), docs.columns.index("lang")

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield part.filter(pa.array(_verdicts(part.column(text), part.column(lang))["kept"]))

    return docs.mapInArrow(sift, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every document."""
    return judge_quality(table(spark, folder, "documents")).drop("lang")
