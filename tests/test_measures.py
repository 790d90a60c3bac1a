"""Percentages and export text against results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ccrlens.functions import measures as M
from ccrlens.sources import workspace
from ccrlens.sources.sinks import plain_number

EAD_CHANGES = [
    ("17.71", "17.60", 0.63),  # 0.625 exactly
    ("17.49", "17.60", -0.63),
    ("2.31", "2.24", 3.13),  # 3.125 exactly
    ("2.17", "2.24", -3.13),
    ("150", "100", 50.0),
    ("100", "300", -66.67),
    ("0", "80", -100.0),
    ("5", "0", 0.0),
    ("5", None, 0.0),
    (None, "5", None),
    ("-17.71", "-17.60", 0.63),
    ("123456789012345678.1234", "0.0001", 1.2345678901234568e23),
]


def test_ead_change_rounds_exact_halves_away_from_zero(spark):
    rows = [(k, a and Decimal(a), b and Decimal(b)) for k, (a, b, _) in enumerate(EAD_CHANGES)]
    df = spark.createDataFrame(rows, "k int, ead decimal(30,4), prev decimal(30,4)")
    found = df.select("k", M.ead_change_pct(F.col("ead"), F.col("prev"))).orderBy("k").collect()
    assert [r[1] for r in found] == [want for *_, want in EAD_CHANGES]


def test_class_contribution(spark):
    rows = [(Decimal(a), Decimal(b), c and Decimal(c)) for a, b, c in (("12", "10", "400"), ("10.01", "10", "80"), ("9", "10", None))]
    df = spark.createDataFrame(rows, "ead decimal(30,4), prev decimal(30,4), total decimal(30,4)")
    found = [r[0] for r in df.select(M.ead_class_contrib_pct(F.col("ead"), F.col("prev"), F.col("total"))).collect()]
    assert found == [0.5, 0.01, None]


def test_export_text_keeps_every_double_without_exponent(spark):
    numbers = [0.0, -0.0, 1.0, -2.5, 1e-30, 1.25e-7, 9.999e-4, 1e7, 12345678.9, -1e28, 1.7976931348623157e308, 5e-324, 0.1, 123456789012345.67]
    df = spark.createDataFrame([(x,) for x in [*numbers, None]], "x double")
    found = [r[0] for r in df.select(plain_number(F.col("x"))).collect()]
    assert found.pop() is None
    assert [float(x) for x in found] == numbers
    assert not any("E" in x for x in found)


class _Session:
    """Just the settings of a session on a cluster without a shared folder."""

    def __init__(self, master: str) -> None:
        self.sparkContext = self
        self.conf = self
        self.master = master

    def getConf(self) -> "_Session":
        return self

    def get(self, name: str, default: str | None = None) -> str | None:
        return "/warehouse" if name == "spark.sql.warehouse.dir" else default


def test_only_a_local_session_may_lack_a_shared_folder():
    assert workspace.shared_folder(_Session("local[4]")).startswith("/warehouse")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(_Session("yarn"))
