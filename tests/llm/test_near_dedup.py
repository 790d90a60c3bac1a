"""Signatures estimate the exact similarity, and classes hold just the near copies."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from ccrlens.llm import near_dedup
from ccrlens.llm.arrow_text import flat
from ccrlens.llm.near_dedup import near_duplicates, signatures, weighted_elements


def invented(pick, size):
    return ["".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(size)]


def edited(pick, words, edits):
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = "changed"
    return words


def similarity(a, b):
    """Weighted Jaccard similarity on runs of five words."""
    a, b = (Counter(tuple(x[k : k + 5]) for k in range(max(1, len(x) - 4))) for x in (a, b))
    return sum((a & b).values()) / sum((a | b).values())


def test_agreement_estimates_weighted_similarity():
    pick = random.Random(2)
    pairs = []
    for size in (6, 40, 300, 2000):
        for share in (0, 0.01, 0.03, 0.1):
            text = invented(pick, size) + ["again and again and again we say"] * (size // 40)
            text = " ".join(text).split()
            pairs.append((text, edited(pick, text, int(share * size))))
    texts = pa.array([" ".join(x) for pair in pairs for x in pair])
    found = signatures(*weighted_elements(*flat(texts)), len(texts))
    close = (found[::2] == found[1::2]).mean(1)
    assert np.abs(close - [similarity(*pair) for pair in pairs]).max() < 0.13


def test_links_near_the_limit_follow_the_exact_similarity(spark):
    pick = random.Random(8)
    rows, expected = [], {}
    for k in range(0, 600, 3):
        text = invented(pick, 300)
        copies = [edited(pick, text, pick.randint(5, 9)) for _ in range(2)]
        alike = [similarity(a, b) >= 0.8 for a, b in ((text, copies[0]), (text, copies[1]), copies)]
        rows += [(k + n, " ".join(x)) for n, x in enumerate([text, *copies])]
        last = k if alike[1] or alike[0] and alike[2] else k + 1 if alike[2] else k + 2
        expected |= {k: k, k + 1: k if alike[0] or alike[1] and alike[2] else k + 1, k + 2: last}
    found = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert 50 < sum(k != v for k, v in expected.items()) < 350
    assert sum(found[k] != expected[k] for k in expected) <= 2  # copies share no band with a probability of 0.002


def test_classes_of_copies_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", 5)  # so that small buckets are split as large ones are
    pick = random.Random(4)
    rows, expected = [], {}
    for group in range(12):
        first = 100 * group
        text = invented(pick, pick.choice([30, 200, 900]))
        for k in range(pick.choice([1, 2, 15])):
            copy = text if k % 2 else edited(pick, text, len(text) // 150)
            rows.append((first + k, (" " if k % 3 else ", ").join(copy), "x"))
            expected[first + k] = first
    rows += [(5000, None, "x"), (5001, "", "x"), (5002, " ... ", "x"), (5003, "two words", "x"), (5003, "two words", "x")]
    rows += [(None, rows[0][1], "x"), (None, "no id, no copy", "x"), (6000, " ".join(invented(pick, 200_000)), "x")]
    expected |= {5000: 5000, 5001: 5000, 5002: 5000, 5003: 5003, 6000: 6000}
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id string")
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.class_id for r in found if r.doc_id is not None} == expected
    assert sorted(str(r.class_id) for r in found if r.doc_id is None) == ["0", "None"]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_chains_of_links_are_one_class(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 103), (103, 101), (7, 7)]
    found = near_dedup.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 103: 100}


def test_links_within_a_group_join_each_component_once(spark):
    """Thirty signatures that agree with ten middle ones, but not with each other."""
    pick = np.random.default_rng(6)
    middle = pick.integers(0, 128, near_dedup.COORDINATES, np.uint8)
    rows = []
    for node in range(40):
        own = middle.copy()
        if node < 30:
            own[pick.permutation(len(own))[:64]] = 128 + node
        rows.append((node, bytearray(own.tobytes())))
    texts = spark.createDataFrame(rows, "node long, signature binary")
    groups = spark.createDataFrame([(1, 0, 0, node, node) for node in range(40)], "key long, low long, high long, node long, root long")
    links = near_dedup._links_within(groups, texts).collect()
    assert len(links) == 39
    assert {r.root for r in near_dedup.components(spark.createDataFrame(links)).collect()} == {0}
