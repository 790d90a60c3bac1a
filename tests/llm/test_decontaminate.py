"""Benchmark items are found in documents, exact or edited, and nowhere else."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ccrlens.llm import decontaminate
from ccrlens.llm.decontaminate import EDITS, ItemIndex, drop_leaking, edit_distances, find_leaks


def invented(pick, size):
    common = "the of and to in is that it was for".split()
    return [pick.choice(common) if pick.random() < 0.4 else "".join(pick.choices("abcdefghijklmnop", k=6)) for _ in range(size)]


def plain_distance(item, text):
    """Edits from the item to the closest beginning of the text, by the textbook table."""
    row = list(range(len(text) + 1))
    for k, a in enumerate(item, 1):
        new = [k]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_edit_distances_equal_the_textbook_table():
    pick = np.random.default_rng(3)
    items, texts = pick.integers(1, 5, (60, 9)).astype(np.uint64), pick.integers(1, 5, (60, 12)).astype(np.uint64)
    sizes = pick.integers(1, 10, 60)
    found, _ = edit_distances(items, sizes, texts)
    assert found.tolist() == [plain_distance(a[:n].tolist(), b.tolist()) for a, n, b in zip(items, sizes, texts, strict=True)]


@pytest.mark.parametrize("size", [30, 300])
def test_long_passages_are_found_with_all_edits_allowed(size):
    pick = random.Random(size)
    items, texts = [invented(pick, size) for _ in range(20)], []
    for item in items:
        passage = [[word] for word in item]
        for place in pick.sample(range(size), int(EDITS * size)):
            passage[place] = pick.choice([["changed"], ["added", item[place]], []])
        texts.append(" ".join([*invented(pick, 50), *sum(passage, []), *invented(pick, 50)]))
    index = ItemIndex([(k, " ".join(item)) for k, item in enumerate(items)])
    found = {(row, item) for row, item, *_ in index.matches(pa.array(texts))}
    assert found <= {(k, k) for k in range(20)} and len(found) >= 18


def test_exact_and_edited_passages(spark):
    pick = random.Random(5)
    items = {k: invented(pick, pick.randint(10, 70)) for k in range(60)}
    docs, held = [], set()
    for k, item in items.items():
        passage = list(item)
        for _ in range(int(EDITS * len(item) * (k % 4) / 4)):
            at = pick.randrange(len(passage))
            passage[at : at + pick.randint(0, 1)] = ["edited"] * pick.randint(0, 1)
        docs.append((k, " ".join(invented(pick, 200) + [w.capitalize() + "," for w in passage] + invented(pick, 50)), "x"))
        held.add((k, k))
    docs += [(k, " ".join(invented(pick, 400)), "clean") for k in range(100, 160)]
    docs += [(200, None, "odd"), (201, "", "odd"), (202, "the of and", "odd"), (None, " ".join(items[0]), "odd")]
    docs += [(203, " ".join(invented(pick, 150_000) + items[1]), "very long"), (0, docs[0][1], "again")]
    held |= {(None, 0), (203, 1)}
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    rows = [(k, " ".join(v)) for k, v in items.items()] + [(900, None), (901, ""), (902, "too short"), (None, " ".join(items[2]))]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")

    found = find_leaks(table, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == held | {(2, None)}
    texts = {r[0]: r[1] for r in docs}
    for r in found:
        if r.item_id is not None and r.edits == 0:
            passage = texts[r.doc_id].encode()[r.first_byte : r.last_byte].decode()
            assert passage.lower().replace(",", "").split() == items[r.item_id]
    left = drop_leaking(table, benchmark)
    assert left.columns == table.columns
    assert {r.doc_id for r in left.collect()} == {*range(100, 160), 200, 201, 202}
    assert find_leaks(table.limit(0), benchmark).count() == 0
    assert find_leaks(table, benchmark.limit(0)).count() == 0
    assert drop_leaking(table, benchmark.limit(0)).count() == len(docs)


def test_short_items_are_found_as_exact_copies(spark, monkeypatch):
    texts = ["So: name THE capital, of Peru!", "name the capital city of Peru", "capital of Peru", "Peru", "of it all", None, "name the capital of peru name the capital of peru"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = [(1, "Name the capital of Peru"), (2, "capital of Peru"), (3, "peru"), (4, "capital of peru?"), (5, "of Peru capital"), (6, "..."), (7, None)]
    items += [(8, " ".join(invented(random.Random(2), 20)))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    held = {(0, 1), (0, 2), (0, 3), (0, 4), (1, 3), (2, 2), (2, 3), (2, 4), (3, 3), (6, 1), (6, 2), (6, 3), (6, 4)}
    for items_per_pass in (decontaminate.ITEMS_PER_PASS, 3):
        monkeypatch.setattr(decontaminate, "ITEMS_PER_PASS", items_per_pass)
        found = find_leaks(docs, benchmark).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == sorted(held)
        assert {texts[r.doc_id][r.first_byte : r.last_byte] for r in found if r.item_id == 1} == {"name THE capital, of Peru", "name the capital of peru"}
        assert {r.doc_id for r in drop_leaking(docs, benchmark).collect()} == {4, 5}
