"""Archives read back to the pages they were made from."""

import hashlib
from collections import Counter

from ccrlens.llm import warc
from ccrlens.sources.workspace import run_folder


def expected(rows):
    """The record of each page, by the rule that the smallest page_id of equal payloads holds them."""
    firsts = {}
    for page_id, _, html, _ in rows:
        if page_id is not None and html and len(html.encode()) >= 100:
            firsts[html] = min(page_id, firsts.get(html, page_id))
    found = []
    for page_id, url, html, _ in rows:
        payload, first = (html or "").encode(), firsts.get(html)
        again = page_id is not None and first is not None and first != page_id
        kind = "revisit" if again else "response"
        digest = hashlib.sha256(payload).hexdigest()
        found.append((page_id, url, kind, None if again else payload, len(payload), digest, first if again else None))
    return Counter(found)


def test_pages_survive_the_round_trip(spark):
    same = "<p>repeated page</p>" * 10
    rows = [(k, f"http://example.com/{k}?q=a%20b", f"<p>page {k}</p>" * (k % 40), "x") for k in range(300)]
    rows += [(1000 + k, "http://example.com/same", same, "x") for k in range(150)]
    rows += [(2000, None, None, "x"), (2001, "http://example.com/ü\r\nX: y", "short", None), (2002, "", "short", None)]
    rows += [(2003, "u", "é\r\n\r\n日本" * 50_000, "x"), (None, "u", same, "x"), (None, None, None, None)]
    rows += [(5, "again", same, "x"), (5, "again", same, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, first string")
    folder = run_folder(spark, "warc-test")
    manifest = warc.write_archives(pages, folder, most=2000).collect()
    assert sum(r.records for r in manifest) == len(rows)
    assert len(manifest) > 8 and sorted(r.bytes for r in manifest)[len(manifest) // 2] < 4000
    found = warc.read_archives(spark, folder).collect()
    plain = Counter((*r[:3], None if r.payload is None else bytes(r.payload), *r[4:]) for r in found)
    assert plain == expected(rows)


def test_same_pages_give_the_same_files(spark):
    pages = spark.createDataFrame([(k, "u", f"page {k}" * 30) for k in range(200)], "page_id long, url string, html string")
    written = [sorted(map(tuple, warc.write_archives(pages, run_folder(spark, "warc-test"), most=3000).collect())) for _ in range(2)]
    assert written[0] == written[1]


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = run_folder(spark, "warc-test")
    assert warc.write_archives(pages, folder).count() == 0
    assert warc.read_archives(spark, folder).count() == 0
