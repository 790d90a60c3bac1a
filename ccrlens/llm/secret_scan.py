"""Finds credentials in texts; weak candidates count only next to the parts that complete them."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import sql_type, table

#: Most characters between an identifier and its secret or endpoint.
SCOPE = 200
#: Kinds in the order in which spans with the same start are listed; the first three are reported wherever they stand.
KINDS = ["assign", "access", "hex", "identifier", "weak_secret", "endpoint"]
BASE_KINDS = KINDS[:3]

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Who logs in: the name of a user, client or account, given as a setting.
_IDENTIFIER = re.compile(
    r"""(?<![A-Z0-9])(?:user(?:_?name)?|login|client_?id|account_?(?:id|name)|access_?key_?id)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""",
    re.ASCII | re.IGNORECASE,
)
#: What could be a secret: a short value given as one, or a run of characters that no word has.
_SHORT = re.compile(r"""(?<![A-Z0-9])(?:pass(?:word|wd|phrase)?|pwd|pin|secret|token|key)["']?\x20*[:=]\x20*["']?[^\s"']{4,}""", re.ASCII | re.IGNORECASE)
_RANDOM = re.compile(r"(?<![\w+/=-])(?=[\w+/=-]*\d)(?=[\w+/=-]*[A-Z])(?=[\w+/=-]*[a-z])[\w+/=-]{20,}(?![\w+/=-])", re.ASCII)
#: Where to log in: an address with a scheme, a host given as a setting, or a host with a port.
_ENDPOINT = re.compile(
    r"""(?<![\w.-])(?:[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]{3,}|(?:host|server|endpoint|url)["']?\x20*[:=]\x20*["']?[\w.:/-]{3,}|[\w-]+(?:\.[\w-]+)+:\d{2,})""",
    re.ASCII | re.IGNORECASE,
)

Span = tuple[str, int, int]


def base_spans(text: str) -> list[Span]:
    """Credentials that need no context, leftmost first within each kind."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def linked_spans(text: str, base: list[Span]) -> list[Span]:
    """Weak parts of credentials within SCOPE of an identifier that has its secret there too.

    Each kind of part is searched once in the whole text, so that every span is
    whole however far it reaches. Identifiers are then joined by distance with
    the secrets, weak or not; endpoints near such a pair are reported with it.
    """
    named = [("identifier", *m.span()) for m in _IDENTIFIER.finditer(text)] if "=" in text or ":" in text else []
    identifiers = [*named, *(x for x in base if x[0] == "access")]
    if not identifiers:
        return []
    strong = [sorted((start, end) for kind, start, end in base if kind == k) for k in ("assign", "hex")]
    short, random, endpoints = ([m.span() for m in p.finditer(text)] for p in (_SHORT, _RANDOM, _ENDPOINT))
    weak = [[x for x in spans if not any(_near(k, *x, -1) for k in strong)] for spans in (short, random)]
    found: set[Span] = set()
    for identifier in identifiers:
        _, start, end = identifier
        apart = {("weak_secret", a, b) for spans in weak for a, b in _near(spans, start, end, SCOPE) if b <= start or a >= end}
        if apart or any(_near(spans, start, end, SCOPE) for spans in strong):
            found |= apart | {("endpoint", *x) for x in _near(endpoints, start, end, SCOPE)}
            if identifier[0] == "identifier":
                found.add(identifier)
    return sorted(found)


def _near(spans: list[tuple[int, int]], start: int, end: int, distance: int) -> list[tuple[int, int]]:
    """Those of the sorted, disjoint spans with at most ``distance`` characters between them and [start, end); -1 asks for an overlap."""
    first = bisect_left(spans, start - distance, key=lambda x: x[1])
    return spans[first : bisect_right(spans, end + distance, key=lambda x: x[0])]


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) of each row, with the kind, start and end of each span in characters, end exclusive.

    Spans are in order of start, then of KINDS. Values assigned to a password,
    token or key, access identifiers and long hexadecimal runs are always
    reported; other parts only as ``linked_spans`` says. A null text has no
    spans. Repeated rows are scanned each; other columns are ignored.
    """
    schema = f"doc_id {sql_type(docs, 'doc_id')}, spans array<struct<kind:string,start:int,end:int>>"
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                base = base_spans(text)
                spans = sorted(base + linked_spans(text, base), key=lambda x: (x[1], KINDS.index(x[0])))
                rows.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(scan, schema)


def _listed(spans: Column) -> Column:
    """The spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda x: x["kind"] == kind))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    found = find_secrets(table(spark, folder, "documents"))
    counts = [_count(kind).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("spans", lambda x: x["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
