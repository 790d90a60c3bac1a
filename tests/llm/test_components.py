"""Connected components, also of links that are listed otherwise each time they are computed."""

from __future__ import annotations

import random

import pyarrow as pa

from ccrlens.llm import components as module
from ccrlens.llm.components import components


def test_smallest_node_of_each_component(spark):
    links = spark.createDataFrame([(5, 3), (3, 9), (9, 5), (7, 8), (4, 4), (8, 7)], "a long, b long")
    assert sorted(map(tuple, components(links).collect())) == [(3, 3), (5, 3), (7, 7), (8, 7), (9, 3)]
    assert components(links.limit(0)).count() == 0


def test_links_that_change_with_every_reading(spark):
    """A chain whose links point either way, drawn anew by each task that computes them."""

    def draw(batches):
        pick = random.SystemRandom()
        for batch in batches:
            pairs = [pick.sample((k, k + 1), 2) for k in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

    links = spark.range(12).mapInArrow(draw, "a long, b long")
    assert {r.root for r in components(links).collect()} == {0}


def test_links_between_close_nodes_are_left_out_of_later_steps(spark, monkeypatch):
    left = []

    def counted(df, label, stored=module.stored):
        found = stored(df, label)
        left.extend([found.count()] if label == "links" else [])
        return found

    monkeypatch.setattr(module, "stored", counted)
    close = [(a, b) for group in (0, 100) for a in range(group, group + 20) for b in range(group, group + 20)]
    found = components(spark.createDataFrame([*close, (19, 119), (119, 300)], "a long, b long"))
    assert {r.node: r.root for r in found.collect()} == dict.fromkeys([*range(20), *range(100, 120), 300], 0)
    assert left == [2 * 190 + 2, 3]
