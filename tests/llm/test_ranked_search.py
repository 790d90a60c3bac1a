"""Ranked documents equal scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from ccrlens.llm import ranked_search
from ccrlens.llm.ranked_search import rank_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return Counter(TERM.findall((text or "").translate({k: k + 32 for k in range(65, 91)})))


def score_all(docs, items):
    held = [(doc_id, terms(text)) for doc_id, text in docs]
    held = [x for x in held if x[1]]
    count, length = len(held), sum(x.total() for _, x in held)
    frequency = Counter(term for _, own in held for term in own)
    found = []
    for item_id, text in items:
        scored = []
        for doc_id, own in held:
            size = 100 - 75 + 75 * own.total() * count // length
            score = 0
            for term, times in terms(text).items():
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * frequency[term] + 1)))
                score += times * weight * (1_000_000_000 * own[term] // (1000 * own[term] + 8 * size))
            if score > 0:
                scored.append((-score, math.inf if doc_id is None else doc_id, doc_id))
        scored.sort(key=lambda x: x[:2])
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(scored[:10], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("small", [False, True])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, small):
    if small:  # many small blocks, strides and passes, as over a large corpus
        for name, value in {"BLOCK_POSTINGS": 400, "STRIDE": 16, "SHORT": 0.2, "ITEMS_PER_PASS": 12}.items():
            monkeypatch.setattr(ranked_search, name, value)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    pick = random.Random(9)
    words = ["".join(pick.choices("abcdeé9", k=pick.randint(1, 4))) for _ in range(200)]
    weights = [1 / (k + 1) for k in range(len(words))]

    def text(size):
        return "".join(pick.choice([word, word.upper()]) + pick.choice([" ", ", ", "\n"]) for word in pick.choices(words, weights, k=size))

    docs = [(k, text(pick.choice([1, 3, 20, 80, 600]))) for k in range(400)]
    docs += [(500 + k, docs[3][1]) for k in range(15)] + [(600, None), (601, ""), (602, "?!"), (None, docs[5][1]), (603, text(20_000))]
    items = [(k, text(pick.choice([1, 4, 30]))) for k in range(25)] + [(90, None), (91, "... "), (92, "unknownword"), (93, docs[3][1])]
    documents = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, score int")
    benchmark = spark.createDataFrame([(*row, 1) for row in items], "item_id int, text string, rank int")
    try:
        found = rank_documents(documents, benchmark)
        assert sorted(map(tuple, found.collect()), key=str) == score_all(docs, items)
        if not small:
            assert rank_documents(documents.limit(0), benchmark).count() == 0
            assert rank_documents(documents, benchmark.limit(0)).count() == 0
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
