"""Finds near copies of documents by sparse weighted minimum hashes.

Each five-word run of a text is an element whose weight is how often the text
holds it. Hashed darts fall on the plane of weight and rank of every element;
for each coordinate of a signature the dart of lowest rank within the text's
weights counts. Two texts agree in a coordinate with a probability equal to
their weighted Jaccard similarity. Only the few darts below a rank that all
coordinates are likely to need are ever thrown.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow_text import flat, slices
from .components import components
from .tables import sql_type, stored, table
from .words import LETTERS, mixed, shingles, words

#: Words in an element.
SHINGLE_WORDS = 5
#: Texts at this similarity share a band with probability 0.998.
SIMILARITY = 0.8
BANDS, ROWS = 21, 6
#: All coordinates of a signature; the bands use the first of them.
COORDINATES = 256
#: Shares of equal coordinates between which the exact similarity decides: four standard errors around SIMILARITY.
DOUBTFUL, SURE = 0.7, 0.9
#: Members of a group, and their elements, that one task compares with one another.
BLOCK_MEMBERS, BLOCK_ELEMENTS = 500, 1_000_000
#: Darts expected in a text; every coordinate gets one in all but one text of fifty, which throws more.
DARTS = COORDINATES * (np.log(COORDINATES) + 4)

_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def weighted_elements(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text) of each unit of weight: the n-th occurrence of an element in a text is a unit of its own."""
    hashes, rows, _, _ = words(data, offsets, LETTERS, fold=True)
    found, first = shingles(hashes, rows, SHINGLE_WORDS)
    owner = rows[first]
    later = np.flatnonzero(pd.Series(found ^ mixed(owner.astype(np.uint64))).duplicated().to_numpy())
    if len(later):
        nth = pd.DataFrame({"e": found[later], "o": owner[later]}).groupby(["e", "o"]).cumcount().to_numpy() + 1
        found[later] = mixed(found[later] ^ mixed(nth.astype(np.uint64)))
    return found, owner


def signatures(elements: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """For each text and coordinate, the dart of lowest rank: its rank in the high bits, its identity in the low ones."""
    weight = np.bincount(owner, minlength=texts)
    lowest = np.full(texts * COORDINATES, _NONE)
    reach = DARTS / np.maximum(weight, 1)
    wanted = weight > 0
    while wanted.any():
        inside = wanted[owner]
        state, of = mixed(elements[inside]), owner[inside]
        near = state <= ((1 - np.exp(-reach)) * (2.0**64 - 2048)).astype(np.uint64)[of]
        state, of = state[near], of[near]
        rank = np.zeros(len(state))
        while len(state):
            rank -= np.log1p((state >> np.uint64(11)) * -(2.0**-53))
            near = rank <= reach[of]
            state, of, rank = state[near], of[near], rank[near]
            dart = mixed(state ^ np.uint64(0xA5A5A5A5A5A5A5A5))
            order = rank.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
            at = of * COORDINATES + (dart >> np.uint64(32)).astype(np.int64) % COORDINATES
            np.minimum.at(lowest, at, order | dart & np.uint64(0xFFFFFFFF))
            state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
        wanted &= (lowest.reshape(texts, -1) == _NONE).any(1)
        reach[wanted] *= 2
    return lowest.reshape(texts, COORDINATES)


def _fixed(values: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    width = values.shape[1] * values.itemsize
    return pa.Array.from_buffers(pa.binary(width), len(values), [None, pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def _contents(elements: np.ndarray, owner: np.ndarray, texts: int) -> pa.Array:
    """A hash of all the weighted elements of each text."""
    content = np.zeros((texts, 2), np.uint64)
    for k in range(2):
        np.add.at(content[:, k], owner, mixed(elements + np.uint64(k + 1)))
    return _fixed(content)


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, content, weight, signature, bands) of each row; texts with the same weighted elements have the same content."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                elements, owner = weighted_elements(*flat(part.column(1)))
                found = signatures(elements, owner, len(part))
                bands = np.zeros((len(part), BANDS), np.uint64)
                for k in range(ROWS):
                    bands = mixed(bands * np.uint64(3) + found[:, k : BANDS * ROWS : ROWS])
                bands = mixed(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                bands = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * BANDS, bands.ravel())
                weight = pa.array(np.bincount(owner, minlength=len(part)), pa.int64())
                columns = [part.column(0), _contents(elements, owner, len(part)), weight, _fixed((found & np.uint64(0xFF)).astype(np.uint8)), bands]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "content", "weight", "signature", "bands"])

    schema = f"doc_id {sql_type(docs, 'doc_id')}, content binary, weight long, signature binary, bands array<long>"
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(sketch, schema)


def _with_elements(nodes: DataFrame, docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(node, signature, elements) of the ``wanted`` nodes, whose elements are taken from their texts again."""

    def list_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                elements, owner = weighted_elements(*flat(part.column(1)))
                ends = np.cumsum(np.bincount(owner, minlength=len(part)))
                own = np.split(elements[np.argsort(owner, kind="stable")], ends[:-1])
                columns = [part.column(0), _contents(elements, owner, len(part)), pa.array([x.tobytes() for x in own], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["node", "content", "elements"])

    wanted = stored(wanted.distinct(), "wanted")  # its size is then known, so a small set is sent to the texts and not the other way round
    texts = docs.select(F.col("doc_id").alias("node"), F.col("text").cast("string")).join(wanted, "node", "left_semi")
    listed = texts.mapInArrow(list_elements, "node long, content binary, elements binary").dropDuplicates(["node", "content"])
    return stored(nodes.select("node", "content", "signature").join(listed, ["node", "content"]).drop("content"), "elements")


def agreement(pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose signatures agree in enough coordinates, and the share that does."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, COORDINATES) for k in (2, 3))
            agreed = (left == right).mean(1) if len(batch) else np.zeros(0)
            columns = [batch.column(0), batch.column(1), pa.array(agreed)]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "agreed"]).filter(pa.array(agreed >= DOUBTFUL))

    return pairs.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long, agreed double")


def _similar(pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose elements, ``left`` and ``right``, have at least SIMILARITY."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = []
            for values in zip(batch.column(2), batch.column(3), strict=True):
                left, right = (np.frombuffer(x.as_py(), np.uint64) for x in values)
                shared = len(np.intersect1d(left, right, assume_unique=True))
                close.append(shared / max(1, len(left) + len(right) - shared) >= SIMILARITY)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(close, pa.bool_()))

    return pairs.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def _both(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """The pairs (a, b) with a column of each node as ``left`` and ``right``."""
    left, right = (values.select(F.col("node").alias(k), F.col(column).alias(v)) for k, v in (("a", "left"), ("b", "right")))
    return pairs.join(left, "a").join(right, "b")


def _star_pairs(keyed: DataFrame) -> DataFrame:
    """Pairs (a, b) of each member of a bucket with one other, drawn anew for every bucket."""
    drawn = F.min(F.struct(F.xxhash64("node", "key"), "node"))["node"]
    hubs = keyed.groupBy("key").agg(drawn.alias("hub"), F.count("*").alias("size")).where("size > 1")
    return keyed.join(hubs, "key").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()


def _open_groups(keyed: DataFrame, roots: DataFrame) -> DataFrame:
    """The groups (key, low, high; node, root) that hold several components so far.

    A large group is dealt into blocks, and each pair of blocks is compared on
    its own, so that no comparison outgrows a task and every two members meet.
    """
    placed = keyed.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    open_ = placed.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("size"), F.sum("weight").alias("weight"))
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK_MEMBERS, F.col("weight") / BLOCK_ELEMENTS))
    open_ = open_.where("least < most").select("key", blocks.alias("blocks"))
    dealt = placed.join(open_, "key").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return stored(dealt.select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "root"), "groups")


def _links_within(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) that join all components of a group which have near copies in one another.

    Where ``texts`` have no elements, pairs that may be near copies are linked too.
    """
    exact = "elements" in texts.columns

    def compare(group: pa.Table) -> pa.Table:
        roots = group.column("root").to_numpy()
        values = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint8).reshape(-1, COORDINATES)
        if exact:
            elements = [np.frombuffer(x, np.uint64) for x in group.column("elements").to_pylist()]
            sizes = np.array([len(x) for x in elements])
            distinct, places = np.unique(np.concatenate(elements), return_inverse=True)
            places, held = np.split(places, np.cumsum(sizes)[:-1]), np.zeros(len(distinct), bool)
        joined, found = roots.copy(), []
        for k in range(len(roots) - 1):
            other = np.flatnonzero(joined[k + 1 :] != joined[k]) + k + 1
            agreed = (values[other] == values[k]).mean(1)
            near = other[agreed >= (SURE if exact else DOUBTFUL)]
            doubtful = other[(agreed >= DOUBTFUL) & ~np.isin(joined[other], joined[near])]
            if len(doubtful):
                held[places[k]] = True
                shared = np.array([np.count_nonzero(held[places[j]]) for j in doubtful])
                held[places[k]] = False
                near = np.concatenate([near, doubtful[shared / (sizes[doubtful] + sizes[k] - shared) >= SIMILARITY]])
            if len(near):
                _, first = np.unique(joined[near], return_index=True)  # one link joins all of a component
                found += [(int(roots[k]), int(r)) for r in roots[near[first]]]
                joined[np.isin(joined, joined[near])] = joined[k]
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return groups.join(texts, "node").groupBy("key", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id) of each row: the smallest doc_id of the class of near copies it belongs to.

    Texts are near copies from a weighted Jaccard similarity of SIMILARITY on
    runs of five words; case and punctuation don't count. Signatures settle the
    clear cases, and the runs themselves are compared where the estimate lies near
    SIMILARITY. Classes are the connected components of such links.

    Texts of equal content are first reduced to one. In each bucket of a band the
    signatures of all texts are compared with one of them, which joins large
    groups without listing their pairs, and buckets that still hold several
    components are compared in full. This gives families of texts that may be
    near copies. Only within families are the runs themselves compared, first
    with one relative each and then, where a family holds several classes, all
    with all.

    Texts without any word, null ones included, count as copies of each other.
    Repeated rows share a class. A row without doc_id joins the class of its exact
    copies, or has a null class. ``doc_id`` must be an integer; other columns are
    ignored.
    """
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    found = stored(sketches(docs), "sketches")
    firsts = [F.min("doc_id").alias("node"), *(F.first(c).alias(c) for c in ("weight", "signature", "bands"))]
    nodes = stored(found.where("doc_id IS NOT NULL").groupBy("content").agg(*firsts), "texts")
    keyed = nodes.select("node", "weight", F.explode("bands").alias("key"))
    pairs = stored(agreement(_both(_star_pairs(keyed), nodes, "signature")), "pairs")
    stars = components(pairs.select("a", "b"))
    apart = _open_groups(keyed, stars)
    families = components(_links_within(apart, nodes.select("node", "signature")).union(stars))

    sure = F.col("agreed") >= SURE
    doubtful = pairs.where(~sure).groupBy("a").agg(F.max_by("b", F.struct("agreed", "b")).alias("b"))
    texts = _with_elements(nodes, docs, doubtful.select(F.explode(F.array("a", "b")).alias("node")))
    roots = components(pairs.where(sure).select("a", "b").union(_similar(_both(doubtful, texts, "elements"))))
    related = families.withColumnRenamed("root", "key").join(nodes.select("node", "weight"), "node")
    groups = _open_groups(related, roots)
    merged = components(_links_within(groups, _with_elements(nodes, docs, groups.select("node"))))
    merged = merged.select(F.col("node").alias("root"), F.col("root").alias("final"))
    classes = nodes.select("content", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = classes.join(merged, "root", "left").select("content", F.coalesce("final", "root").alias("class_id"))
    return found.select("doc_id", "content").join(classes, "content", "left").select("doc_id", "class_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs``, all its columns kept, with only the smallest doc_id of each class; rows without doc_id stay."""
    copies = near_duplicates(docs).where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_duplicates(table(spark, folder, "documents"))
