"""Removes lines that an earlier document holds, against a growing store of line hashes."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.workspace import run_folder
from .tables import hash128, sql_type, stored, table

#: Shorter lines, in characters, are never repeated content.
LEAST_CHARACTERS = 10
#: Runs of one level that are merged into one run of the next.
RUNS_PER_LEVEL = 3
#: Batches in which a whole table is added.
BATCHES = 6

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_KEY = ["h1", "h2"]


def _small_letters(text: Column) -> Column:
    """The text with A-Z, and no other letter, in lower case."""
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _CAPITALS, _SMALL))


def _whole(text: str) -> Column:
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def line_hashes(docs: DataFrame) -> DataFrame:
    """(doc_id, version, line, h1, h2) of each line long enough to count; ``version`` tells apart texts with one doc_id."""
    lines = docs.select(
        "doc_id",
        F.xxhash64(_whole("text")).alias("version"),
        F.posexplode(F.split(_small_letters(_whole("text")), "\n")).alias("line", "key"),
    )
    key = F.btrim("key", F.lit(" \t\x0b\x0c\r\n"))
    return lines.where(F.length(key) >= LEAST_CHARACTERS).select("doc_id", "version", "line", *hash128(key))


class LineStore:
    """The first holder of every line met so far, as sorted runs in levels.

    A batch of documents is merge-joined with all runs; the lines that no run
    holds become a new run. ``RUNS_PER_LEVEL`` runs of one level are merged into
    one of the next, so a batch meets few runs however many came before. Runs are
    bucketed by line, so only the new batch is shuffled.

    Batches must come in order of doc_id. A later job goes on with the store that
    lies in ``folder`` by ``LineStore.reopened``. Runs that were merged stay on disk.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or run_folder(spark, "line-store")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[tuple[str, DataFrame]]] = [[]]
        self.batches = 0

    @classmethod
    def reopened(cls, spark: SparkSession, folder: str) -> LineStore:
        """The store as its last finished batch left it."""
        store = cls(spark, folder)
        listed = spark.read.parquet(f"{folder}/batches")
        rows = listed.join(listed.agg(F.max("batch").alias("batch")), "batch").orderBy("level", "place").collect()
        store.batches, store.buckets = rows[0].batch, rows[0].buckets
        store.levels = [[] for _ in range(rows[-1].level + 1)]
        for r in rows:
            store.levels[r.level].append((r.run, store._table(r.run, r.owner_type)))
        return store

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for _, run in level]

    def owners(self) -> DataFrame:
        """(h1, h2, owner) of all runs; each line stands in one run only."""
        return reduce(DataFrame.union, self.runs())

    def _table(self, run: str, owner_type: str, rows: DataFrame | None = None) -> DataFrame:
        """A run's rows, after ``rows`` were written to it if given. Only a table can tell Spark of its buckets; its name is dropped at once."""
        name, keys = f"line_run_{uuid.uuid4().hex}", ", ".join(_KEY)
        self.spark.sql(
            f"CREATE TABLE {name} (h1 BIGINT, h2 BIGINT, owner {owner_type}) USING parquet "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS LOCATION '{self.folder}/{run}'"
        )
        if rows is not None:
            rows.write.insertInto(name)
        found = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")  # the files stay, as the table was given their place
        return found

    def _sorted_run(self, rows: DataFrame) -> tuple[str, DataFrame]:
        run = f"run-{uuid.uuid4().hex}"
        return run, self._table(run, sql_type(rows, "owner"), rows.select(*_KEY, "owner"))

    def new_lines(self, lines: DataFrame) -> DataFrame:
        """(h1, h2, owner) of the lines that no run holds, each with its smallest doc_id.

        Outer joins, as Spark would move anti-joins ahead of the grouping and so
        shuffle every copy of a line. One for each run, as a union of runs loses
        their buckets.
        """
        new = lines.groupBy(*_KEY).agg(F.min("doc_id").alias("owner"))
        for run in self.runs():
            held = run.select(*_KEY, F.lit(True).alias("held")).hint("merge")
            new = new.join(held, _KEY, "left").where("held IS NULL").drop("held")
        return new

    def add(self, lines: DataFrame) -> None:
        """Record the new lines of the next batch."""
        self.levels[0].append(self._sorted_run(self.new_lines(lines)))
        for k, level in enumerate(self.levels):
            if len(level) == RUNS_PER_LEVEL:
                merged = self._sorted_run(reduce(DataFrame.union, [run for _, run in level]))
                self.levels[k] = []
                if k + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[k + 1].append(merged)
        self.batches += 1
        names = ("batch", "level", "place", "run", "buckets", "owner_type")
        rows = [
            F.struct(*[F.lit(x).alias(name) for name, x in zip(names, (self.batches, k, place, run, self.buckets, sql_type(df, "owner")), strict=True)])
            for k, level in enumerate(self.levels)
            for place, (run, df) in enumerate(level)
        ]
        self.spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows))).write.mode("append").parquet(f"{self.folder}/batches")


def drop_repeated_lines(docs: DataFrame, batches: int = BATCHES, store: LineStore | None = None) -> DataFrame:
    """``docs`` without the lines that a document with a smaller doc_id holds, and the columns n_lines and n_dropped.

    Lines are compared without white space at their ends and without regard to
    the case of A-Z; shorter ones than LEAST_CHARACTERS stay. A line repeated
    within the first document that holds it stays there. ``n_lines`` counts the
    lines before dropping.

    A null text is one empty line and becomes an empty text, as does one that
    loses all its lines. Rows without doc_id come after all others and count as
    one document, as do repeated rows. With the ``store`` of earlier documents,
    whose doc_ids must be smaller, lines that those hold go too. Columns of ``docs`` named n_lines or
    n_dropped are replaced, all others kept.
    """
    lines = stored(line_hashes(docs), "line-hashes")
    marks = [k / batches for k in range(1, batches)]
    ends = sorted(set(lines.agg(F.percentile_approx("doc_id", marks)).first()[0] or []))
    batch = reduce(lambda found, end: found + (F.col("doc_id") > end).cast("int"), ends, F.lit(0))
    batch = F.coalesce(batch, F.lit(len(ends)))
    store = store or LineStore(docs.sparkSession)
    for k in range(len(ends) + 1):
        store.add(lines.where(batch == k))

    elsewhere = lines.join(store.owners(), _KEY).where(~F.col("doc_id").eqNullSafe(F.col("owner")))
    dropped = elsewhere.groupBy("doc_id", "version").agg(F.collect_set("line").alias("dropped"))
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_lines", "n_dropped")]
    unused = "_" * (1 + max(map(len, others), default=0))  # a struct needs a field, and no column has this name
    split = docs.select(
        "doc_id",
        F.split(_whole("text"), "\n").alias("lines"),
        F.xxhash64(_whole("text")).alias("version"),
        F.struct(F.lit(0).alias(unused), *others).alias("others"),
    ).alias("whole")
    same = F.col("whole.doc_id").eqNullSafe(F.col("gone.doc_id")) & (F.col("whole.version") == F.col("gone.version"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    text = F.when(F.col("dropped").isNull(), F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform(left, lambda k: F.get("lines", k)), "\n")
    )
    return split.join(dropped.alias("gone"), same, "left").select(
        "whole.doc_id",
        text.alias("text"),
        *[F.col("others")[c].alias(c) for c in others],
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What dropping repeated lines leaves of every document, as a digest."""
    kept = drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
