"""Fingerprints follow their definition, and groups equal a comparison of all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ccrlens.llm import simhash
from ccrlens.llm.simhash import fingerprint, fingerprint_groups, near_pairs


def spread(value):
    return value - (1 << 64) if value >= 1 << 63 else value


def groups_by_comparison(values, radius=2):
    """Smallest member of the group of each value, by comparing all pairs."""
    left = {value: value for value in values}
    while True:
        lower = {a: min(left[b] for b in values if ((a ^ b) & (1 << 64) - 1).bit_count() <= radius) for a in values}
        if lower == left:
            return left
        left = lower


def test_fingerprint_is_the_majority_of_run_hashes(spark):
    texts = ["one", "One  TWO", "a b c", "a b c\td a\nb c d", "Ärger über Öl \x0b und\x0c Gas\r\n", "x y z " * 5]
    for text in texts:
        words = text.encode().decode().translate({k: k + 32 for k in range(65, 91)})
        words = [w for w in words.replace("\t", " ").replace("\n", " ").replace("\x0b", " ").replace("\x0c", " ").replace("\r", " ").split(" ") if w]
        runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
        row = spark.createDataFrame([(runs,)], "runs array<string>").select(F.transform("runs", lambda x: F.xxhash64(x)).alias("h")).first()
        bits = [sum(h >> k & 1 for h in row.h) * 2 > len(row.h) for k in range(64)]
        assert fingerprint(text) == spread(sum(bit << k for k, bit in enumerate(bits)))
    assert fingerprint(None) == fingerprint("") == fingerprint(" \n\t ") == 0
    text = "word and others " * 4 + "end"
    before = fingerprint(text)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(simhash, "HASHES", 3)
        assert fingerprint(text) == before


@pytest.mark.parametrize("parts", [4, 8, 16])
def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch, parts):
    monkeypatch.setattr(simhash, "TILE", 3)  # so that tiles are split as in a large table
    pick = random.Random(parts)
    values = {0, (1 << 64) - 1, 1, 3, 7}
    for _ in range(60):
        value = pick.getrandbits(64)
        values.add(value)
        for _ in range(pick.choice([0, 1, 6])):  # a chain of values, each one to three bits from the last
            for bit in pick.sample(range(64), pick.randint(1, 3)):
                value ^= 1 << bit
            values.add(value)
    values = sorted(map(spread, values))
    links = near_pairs(spark.createDataFrame([(x,) for x in values], "fingerprint long"), parts=parts)
    found = {r.node: r.root for r in simhash.components(links).collect()}
    expected = groups_by_comparison(values)
    assert len(set(expected.values())) < len(values)
    assert {x: found.get(x, x) for x in values} == expected


def test_documents_with_odd_rows(spark):
    text = " ".join(f"word{k}" for k in range(400))
    rows = [(7, None, 1), (5, "", 1), (9, " \n ", 1), (4, text, 1), (3, text.upper(), 1), (3, text, 1), (8, text + " more", 1), (2, "other", 1), (None, "other", 1), (None, "alone", 1)]
    found = fingerprint_groups(spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")).collect()
    assert len(found) == len(rows)
    near = np.bitwise_count(np.int64(fingerprint(text) ^ fingerprint(text + " more"))) <= 2
    expected = {7: {5}, 5: {5}, 9: {5}, 4: {3}, 3: {3}, 8: {3 if near else 8}, 2: {2}, None: {2, None}}
    assert {k: {r.component_id for r in found if r.doc_id == k} for k in expected} == expected
    assert fingerprint_groups(spark.createDataFrame(rows[:0], "doc_id long, text string")).count() == 0
