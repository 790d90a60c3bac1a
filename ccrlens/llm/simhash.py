"""Groups documents whose similarity fingerprints differ in at most a few bits.

A fingerprint has 64 bits, each the majority among the hashes of a text's
three-word runs, so that alike texts differ in few bits. All fingerprints are
compared exactly, tile by tile. A tile holds fingerprints with the same number
of set bits in every part of the word. Those numbers differ by no more than the
fingerprints do, so most pairs of tiles need no comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .components import components
from .tables import sql_type, stored, table

#: Words in a run.
SHINGLE_WORDS = 3
#: Bits in which linked fingerprints may differ.
RADIUS = 2
#: Seed of the runs' hashes.
SEED = 42
#: Fingerprints in a tile, about.
TILE = 1024
#: Parts whose set bits are counted, and the fingerprints up to which they keep a fingerprint's comparisons in bounds.
PARTS = ((4, 1 << 27), (8, 1 << 33), (16, 1 << 63))
#: Hashes of one text held at once.
HASHES = 1 << 18


def fingerprint(text: str | None) -> int:
    """Majority bits of the hashes of all three-word runs; of the whole text if it has fewer words, and 0 without any.

    Words are what white space separates, A-Z count as small letters, and
    repeated runs count each time.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(SHINGLE_WORDS)), strict=False) if len(words) >= SHINGLE_WORDS else iter([words])
    hashes = (xxh64_intdigest(run, SEED) for run in map(b" ".join, runs))
    held, total = np.zeros(64, np.int64), 0
    while len(part := np.fromiter(islice(hashes, HASHES), "<u8")):
        held += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * held > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of each row."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array((fingerprint(text.as_py()) for text in batch.column(1)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "fingerprint"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(digest, f"doc_id {sql_type(docs, 'doc_id')}, fingerprint long")


def _tile(parts: int) -> Column:
    """The numbers of set bits in each part of a fingerprint, as the digits of one number."""
    width = 64 // parts
    digits = [F.bit_count(F.shiftrightunsigned("fingerprint", k * width).bitwiseAND((1 << width) - 1)) for k in range(parts)]
    return sum((digit.cast("long") * (width + 1) ** k for k, digit in enumerate(digits[1:], 1)), digits[0].cast("long"))


def _nearby(parts: int, radius: int) -> list[int]:
    """What to add to a tile's number for all tiles that may lie within the radius, each pair of tiles in one direction only."""
    base, found = 64 // parts + 1, {0}
    for _ in range(radius):
        found |= {at + sign * base**k for at, k, sign in product(found, range(parts), (1, -1))}
    return sorted(at for at in found if at >= 0)


def _joining(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what the links (a, b) join, no more than one for each node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = np.split(ends, 2)
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        lower = root.copy()
        for end in (left, right, root[left], root[right]):
            np.minimum.at(lower, end, low)
        lower = lower[lower]
        if (lower == root).all():
            linked = root != np.arange(len(nodes))
            return nodes[linked], nodes[root[linked]]
        root = lower


def near_pairs(distinct: DataFrame, radius: int = RADIUS, parts: int | None = None) -> DataFrame:
    """Links (a, b) that join all fingerprints within the radius of one another, directly or through others.

    ``distinct`` holds each ``fingerprint`` once.
    """
    if parts is None:
        count = distinct.count()
        parts = next(parts for parts, most in PARTS if count <= most)
    tiled = distinct.select("fingerprint", _tile(parts).alias("tile"))
    blocks = tiled.groupBy("tile").agg(F.ceil(F.count("*") / TILE).alias("blocks"))
    block = F.pmod(F.xxhash64("fingerprint"), "blocks").alias("block")
    tiles = tiled.join(blocks, "tile").groupBy("tile", block).agg(F.collect_list("fingerprint").alias("own"))
    tiles = stored(tiles, "tiles")
    near = tiles.select(F.explode(F.array(*map(F.lit, _nearby(parts, radius)))).alias("step"), "*")
    near = near.select((F.col("tile") + F.col("step")).alias("tile"), "step", F.col("block").alias("from"), F.col("own").alias("left"))
    pairs = near.join(tiles, "tile").where("step > 0 OR from <= block").select("left", F.col("own").alias("right"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*batch.columns, strict=True):
                left, right = (x.values.to_numpy().view(np.uint64) for x in (left, right))
                i, j = np.nonzero(np.bitwise_count(left[:, None] ^ right) <= radius)
                apart = left[i] != right[j]
                if apart.any():
                    found = _joining(left[i[apart]].view(np.int64), right[j[apart]].view(np.int64))
                    yield pa.RecordBatch.from_arrays([*map(pa.array, found)], ["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) of each row.

    ``component_id`` is the smallest doc_id that links lead to, where a link
    joins fingerprints that differ in at most RADIUS bits. Equal fingerprints are
    compared as one, so copies cost nothing and no pairs of them are listed.

    Null and empty texts have the fingerprint 0. Repeated rows share a group, and
    a row without doc_id links others like any row; a group of such rows alone has
    a null component_id. Other columns are ignored.
    """
    found = stored(fingerprints(docs), "fingerprints")
    distinct = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = components(near_pairs(distinct)).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    owners = placed.join(groups, "root").select("fingerprint", "component_id")
    return found.join(owners, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, in hexadecimal digits, and its group of near copies."""
    found = fingerprint_groups(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
