"""Every token of every document lies in exactly one place, next to related documents."""

import os
import random
from collections import defaultdict

import numpy as np

from ccrlens.llm.packing import WINDOW, NeighbourIndex, leading_terms, pack_documents, term_counts


def test_pieces_hold_all_tokens_without_gaps(spark):
    from tokenizers import Tokenizer

    pick = random.Random(1)
    texts = [" ".join("".join(pick.choices("abcdefg", k=4)) for _ in range(pick.choice([1, 50, 900]))) for _ in range(300)]
    texts += [None, "", "Very long text. " * 30_000, texts[0]]
    rows = [(k, text, 1) for k, text in enumerate(texts)] + [(None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = pack_documents(docs, path, end=2).collect()

    library = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.length * 4 == len(r.ids)
    for doc_id, text, _ in rows:
        own = sorted(pieces[doc_id])
        assert sum((ids for _, ids in own), []) == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert [start for start, _ in own] == np.cumsum([0, *(len(ids) for _, ids in own)])[:-1].tolist()
    sizes = []
    for own in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(own))])
        assert [offset for offset, _ in sorted(own)] == ends[:-1].tolist()
        sizes.append(int(ends[-1]))
    assert max(sizes) == WINDOW
    assert all(size & (size - 1) == 0 for size in sizes)  # powers of two need no padding
    assert sizes.count(WINDOW) == sum(sizes) // WINDOW or sum(size < WINDOW for size in sizes) <= 8 * 12
    assert pack_documents(docs.limit(0), path, end=2).count() == 0


def test_neighbours_share_rare_terms():
    pick = np.random.default_rng(1)
    topics = [pick.integers(1000 * k, 1000 * k + 60, 50) for k in range(1, 6)]
    common = np.arange(20)
    documents = [np.concatenate([pick.choice(topics[k % 5], 60), common]).astype(np.uint16) for k in range(100)]
    weight = np.where(np.arange(1 << 16) < 20, 0.01, 3.0)
    index = NeighbourIndex(documents, weight, 80.0)
    index.unused[[3, 8]] = False
    near = index.neighbours(3)
    assert set(near[:18].tolist()) == set(range(13, 100, 5))


def test_all_terms_give_the_ranking_of_plain_bm25():
    pick = np.random.default_rng(2)
    documents = [pick.integers(0, 60, pick.integers(1, 40)).astype(np.uint16) for _ in range(50)]  # fewer terms than are looked up
    documents = [ids[np.isin(ids, np.unique(ids)[:20])] for ids in documents]
    held = np.bincount(term_counts(documents)[1], minlength=1 << 16)
    weight, mean = np.log1p((50 - held + 0.5) / (held + 0.5)), float(np.mean([len(x) for x in documents]))
    for seed in (0, 17, 49):
        scores = []
        for ids in documents:
            times = [(t, int((ids == t).sum())) for t in set(documents[seed].tolist())]
            scores.append(sum(weight[t] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(ids) / mean)) for t, n in times))
        index = NeighbourIndex(documents, weight, mean)
        index.unused[seed] = False
        near = index.neighbours(seed).tolist()
        assert set(near) == {k for k, x in enumerate(scores) if x > 0} - {seed}
        assert np.allclose([scores[k] for k in near], sorted((scores[k] for k in near), reverse=True))


def test_leading_terms_are_rare_and_tell_nothing_of_length():
    ranks, places = leading_terms(1)
    assert sorted(ranks.tolist()) == list(range(1 << 16))
    pick = np.random.default_rng(3)
    common = (pick.pareto(1.0, (2000, 400)) * 20).clip(0, 60_000).astype(np.uint16)
    leading = np.argsort(ranks)[ranks[common].min(1)]
    assert np.median(leading) > 5 * np.median(common)
    short, long = (np.median(places[ranks[ids].min(1)]) for ids in (common[:, :20], common))
    assert 0.7 < short / long < 1.4
