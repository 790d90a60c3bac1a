"""Line dedup equals one SQL statement over the same rows, odd rows included."""

import os

import duckdb
import pandas as pd

from ccrlens.llm.line_dedup import LineStore, document_line_dedup, drop_repeated_lines, line_hashes
from ccrlens.llm.line_dedup_sql import KEPT_LINES


def expected(documents):
    con = duckdb.connect()
    con.register("documents", documents)
    return {r[0]: tuple(r[1:]) for r in con.execute(KEPT_LINES).fetchall()}


def test_sample_tables_equal_sql(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = {r.doc_id: tuple(r)[1:] for r in document_line_dedup(spark, folder).collect()}
    assert found == expected(pd.read_parquet(f"{folder}/documents.parquet"))
    assert sum(n for _, n, _ in found.values()) > 0


def test_made_up_rows(spark, tmp_path):
    shared = "A line that many documents share"
    texts = {
        1: f"{shared}\nonly here, first\n{shared}",
        2: f"  {shared.upper()}\t\nshort\nshort\n",
        3: shared,
        4: None,
        5: "",
        6: "\n\n",
        7: "short\nÉCOLE élémentaire\nécole élémentaire",
        8: "École élémentaire\nécole élémentaire\r\n\x0bONLY here, FIRST\x0c",
        9: "\n".join(f"line number {k} of a long text" for k in range(20_000)),
        10: "\n".join(f"Line number {k} of a long text" for k in range(19_000, 21_000)),
    }
    rows = pd.DataFrame({"doc_id": list(texts), "text": list(texts.values())})
    rows.to_parquet(tmp_path / "documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in document_line_dedup(spark, str(tmp_path)).collect()}
    assert found == expected(rows)


def test_repeated_rows_missing_ids_and_clashing_columns(spark):
    rows = [
        (1, "a line held by all", "x", 1),
        (1, "a line held by all", "x", 1),
        (1, "other text, same id\na line held by all", "x", 1),
        (None, "a line held by all\nno id at all", None, 1),
        (None, "no id at all", None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, h1 string, n_lines int")
    found = sorted(((r.doc_id, r.text, r.h1, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs).collect()), key=str)
    assert found == sorted(
        [
            (1, "a line held by all", "x", 1, 0),
            (1, "a line held by all", "x", 1, 0),
            (1, "other text, same id\na line held by all", "x", 2, 0),
            (None, "no id at all", None, 2, 1),
            (None, "no id at all", None, 1, 0),
        ],
        key=str,
    )
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_columns_keep_their_names(spark):
    docs = spark.createDataFrame([(1, "a line held by all", "x", "y"), (2, "a line held by all", "z", None)], "doc_id long, text string, col1 string, _ string")
    found = {tuple(r) for r in drop_repeated_lines(docs).select(docs.columns).collect()}
    assert found == {(1, "a line held by all", "x", "y"), (2, "", "z", None)}


def test_a_later_job_goes_on_with_the_store(spark, tmp_path):
    texts = [(k, f"a line held by all\nline of document {k}\nline shared by {k % 7} and more") for k in range(60)]
    whole = spark.createDataFrame(texts, "doc_id long, text string")
    expected = {tuple(r) for r in drop_repeated_lines(whole).collect()}
    folder, found = str(tmp_path / "store"), set()
    for first in (0, 20, 40):
        store = LineStore.reopened(spark, folder) if first else LineStore(spark, folder)
        part = whole.where(f"doc_id >= {first} AND doc_id < {first + 20}")
        found |= {tuple(r) for r in drop_repeated_lines(part, 4, store).collect()}
    assert found == expected


def test_only_the_new_batch_is_shuffled(spark):
    store = LineStore(spark)
    docs = spark.createDataFrame([(k, f"line of document {k}") for k in range(20)], "doc_id long, text string")
    for first in (0, 10):
        store.add(line_hashes(docs.where(f"doc_id >= {first} AND doc_id < {first + 10}")))
    new = store.new_lines(line_hashes(docs))
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert len(store.runs()) == 2 and plan.count("SortMergeJoin") == 2
    assert plan.count("Exchange") == 1
    assert new.count() == 0
