"""Jobs that write: the landed snapshot table, the spreadsheet export, the
restated history table and the daily validation run.

Every job writes under a folder it is given (or a fresh folder under the
cluster's shared ``spark.checkpoint.dir``) and returns what it wrote, read back
from storage, so a caller sees the stored rows rather than the rows it meant
to store.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ccrlens.functions.dates import utc_midnight
from ccrlens.operators.filters import since
from ccrlens.plans import capital, reports
from ccrlens.plans.context import CDS, OTC, STANDARD, ReportContext
from ccrlens.plans.reports import ScopeData
from ccrlens.sources.sinks import read_csv, read_dataset, write_csv, write_dataset
from ccrlens.sources.snapshots import EXPOSURE_SCHEMA
from ccrlens.sources.workspace import run_folder

LANDED_SCHEMA = T.StructType([T.StructField("business_date", T.DateType()), *EXPOSURE_SCHEMA.fields])

MOVEMENT_EXPORT_SCHEMA = T.StructType(
    [T.StructField("business_date", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in ("counterparty", "entity", "asset_class")]
    + [T.StructField(c, T.DoubleType()) for c in reports.MOVEMENT_COLUMNS[4:]]
)

HISTORY_SCHEMA = T.StructType(
    [T.StructField("business_date", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in ("counterparty", "entity", "asset_class")]
    + [T.StructField(c, T.DoubleType()) for c in reports.HISTORY_COLUMNS[4:]]
)


# ---------------------------------------------------------------- landing


def land_exposures(exposures: DataFrame, table_path: str, whole_table: bool = True) -> None:
    """Store exposure rows partitioned by ``business_date``.

    A whole-table load replaces the table; otherwise only the business dates
    present in ``exposures`` are replaced and every other date stays as it is.
    Raw rows are written without a shuffle, so one heavy date is spread over
    every task that reads it.
    """
    rows = exposures.select(*LANDED_SCHEMA.fieldNames())
    write_dataset(rows, table_path, "business_date", dynamic=not whole_table)


def read_landed(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed table with the declared types and column order."""
    return read_dataset(spark, table_path, LANDED_SCHEMA)


def snapshot_landing_write(spark: SparkSession, folder: str) -> DataFrame:
    """Land every exposure row, then reload the report days on their own.

    The reload replaces just the dates from the standard report start on, as a
    late correction of recent days would; the stored table must still hold one
    row per input row.
    """
    ctx = ReportContext.open(spark, folder)
    table = run_folder(spark, "exposure-landing")
    rows = ctx.exposures()
    land_exposures(rows, table)
    start = ctx.window().start
    land_exposures(rows.where(F.col("business_date") >= F.lit(start)), table, whole_table=False)
    return read_landed(spark, table)


def reload_batch_dates(exposures: DataFrame, table_path: str, batch_id: int) -> None:
    """Reload the business dates that one delivery batch touches, from all rows of those dates.

    A redelivered or corrected batch changes only its own dates; each of them
    is replaced whole (a date holds rows of many batches), and every other
    stored date is left as it is. The touched dates are one row per calendar
    day, so they are broadcast to the semi join.
    """
    touched = exposures.where(F.col("batch_id") == F.lit(batch_id)).select("business_date").distinct()
    land_exposures(exposures.join(F.broadcast(touched), "business_date", "left_semi"), table_path, whole_table=False)


def landing_reload_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Land every exposure row, then reload the dates of the last-delivered batch on their own."""
    ctx = ReportContext.open(spark, folder)
    table = run_folder(spark, "exposure-landing-batch")
    rows = ctx.exposures()
    land_exposures(rows, table)
    last = rows.where(F.col("loaded_at").isNotNull()).agg(F.max_by("batch_id", "loaded_at")).first()[0]
    if last is not None:
        reload_batch_dates(rows, table, last)
    return read_landed(spark, table)


# ---------------------------------------------------------------- spreadsheet export


def export_movement(report: DataFrame, path: str) -> None:
    """Write a movement report as header-first comma-separated text, replacing any earlier export."""
    write_csv(report.select(*MOVEMENT_EXPORT_SCHEMA.fieldNames()), path)


def read_movement_export(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, MOVEMENT_EXPORT_SCHEMA)


def movement_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The whole OTC movement report exported as text, read back with its types."""
    path = run_folder(spark, "movement-export")
    export_movement(capital.otc_capital_movement(spark, folder), path)
    return read_movement_export(spark, path)


# ---------------------------------------------------------------- history restatement


def history_of(rows: DataFrame, ctx: ReportContext, scope: str = OTC) -> DataFrame:
    window = ctx.window()
    return reports.capital_history(ScopeData.build(rows, ctx.scope(scope)), window)


def delivered_by(rows: DataFrame, cutoff: dt.datetime | None) -> DataFrame:
    """Rows delivered up to ``cutoff`` (all rows when it is None).

    Rows without a delivery time count as delivered from the start.
    """
    if cutoff is None:
        return rows
    return rows.where(F.col("loaded_at").isNull() | (F.col("loaded_at") <= F.lit(cutoff)))


def merge_delivery(ctx: ReportContext, store: str, delivered: DataFrame, delivery: DataFrame, scope: str = OTC) -> None:
    """Restate the stored history for every business date that ``delivery`` touches.

    Each such date is recomputed from every row delivered so far (a date's
    factor depends on all of that date's rows, so every group of the date can
    move) and replaces the stored date whole; other dates are not rewritten.
    The touched dates are one value per calendar day, so they are brought to
    the driver and turned into a snapshot-time range that reaches the scan,
    which then reads only the row groups of those days.
    """
    start = ctx.window().history_start
    touched = delivery.where(F.col("business_date") >= F.lit(start)).select("business_date").distinct()
    days = sorted(r[0] for r in touched.collect() if r[0] is not None)
    if not days:
        return
    rows = (
        since(delivered, days[0])
        .where(F.col("snapshot_date") < utc_midnight(days[-1] + dt.timedelta(days=1)))
        .where(F.col("business_date").isin(days))
    )
    write_dataset(history_of(rows, ctx, scope), store, "business_date", dynamic=True)


def delivery_cutoffs(rows: DataFrame, fractions: Sequence[float]) -> list[dt.datetime]:
    """Delivery times splitting the rows at the given fractions, in order, from one aggregation."""
    secs = F.col("loaded_at").cast("double")
    got = rows.agg(F.percentile_approx(secs, list(fractions), 10_000).alias("q")).first()["q"]
    if got is None:
        return []
    return sorted({dt.datetime.fromtimestamp(s, dt.timezone.utc) for s in got})


def restate_history(
    spark: SparkSession,
    folder: str,
    store: str,
    fractions: Sequence[float] = (0.5, 0.625, 0.75, 0.875),
    scope: str = OTC,
) -> DataFrame:
    """Keep a stored capital history of one scope current while the exposure table is delivered in parts.

    The store starts as the history over the rows delivered up to the first
    cut-off; each later delivery (the rows between two cut-offs, then the rest)
    restates only the dates it touches. Returns the store read back.
    """
    ctx = ReportContext.open(spark, folder)
    rows = ctx.exposures()
    cutoffs = delivery_cutoffs(rows, fractions)
    first = cutoffs[0] if cutoffs else None
    write_dataset(history_of(delivered_by(since(rows, ctx.window().history_start), first), ctx, scope), store)
    bounds = cutoffs[1:] + [None]
    previous = first
    for cutoff in bounds:
        if previous is None:
            break
        delivered = delivered_by(rows, cutoff)
        delivery = rows.where(F.col("loaded_at") > F.lit(previous))
        if cutoff is not None:
            delivery = delivery.where(F.col("loaded_at") <= F.lit(cutoff))
        merge_delivery(ctx, store, delivered, delivery, scope)
        previous = cutoff
    return read_dataset(spark, store, HISTORY_SCHEMA)


def history_restatement_merge(spark: SparkSession, folder: str) -> DataFrame:
    return restate_history(spark, folder, run_folder(spark, "otc-history-store"))


def cds_history_restatement_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The CDS capital history kept current as late rows arrive, restating only the dates they touch."""
    return restate_history(spark, folder, run_folder(spark, "cds-history-store"), scope=CDS)


# ---------------------------------------------------------------- daily run

EXPORT_NAME = "movement_csv_export"

# Outputs of one daily run, in the order they are written.
DAILY_OUTPUTS = (
    "source_system",
    "mtm",
    "rwa",
    "ead",
    "pd",
    "otc_capital",
    "lgd",
    "collateral",
    "otc_history",
    "cds_capital",
    "cds_history",
    EXPORT_NAME,
)

MANIFEST = "_manifest"
MANIFEST_SCHEMA = T.StructType(
    [T.StructField("output_name", T.StringType()), T.StructField("rows", T.LongType()), T.StructField("input_mark", T.StringType())]
)


@dataclass
class DailyReports:
    """The five reports of one run; the four built from exposures are persisted.

    Each scope's rollup is computed once from one scan (from the earliest date
    either of its reports needs) and every report and extract of the scope
    reads from it; the movement reports are persisted too, because seven
    extracts and the export read the OTC one.
    """

    otc_movement: DataFrame
    otc_history: DataFrame
    cds_movement: DataFrame
    cds_history: DataFrame
    detail: DataFrame
    kept: tuple[DataFrame, ...]

    @classmethod
    def build(cls, ctx: ReportContext, window_name: str = STANDARD) -> "DailyReports":
        window = ctx.window(window_name)
        first = min(window.earliest, window.history_start)
        otc = ctx.scope_data(OTC, first).persisted()
        cds = ctx.scope_data(CDS, first).persisted()
        otc_move = reports.capital_movement(otc, window).persist()
        cds_move = reports.capital_movement(cds, window).persist()
        return cls(
            otc_movement=otc_move,
            otc_history=reports.capital_history(otc, window),
            cds_movement=cds_move,
            cds_history=reports.capital_history(cds, window),
            detail=reports.transaction_detail(ctx.trades(), window),
            kept=(otc.groups, cds.groups, otc_move, cds_move),
        )

    def release(self) -> None:
        for df in self.kept:
            df.unpersist()

    def output(self, name: str) -> DataFrame:
        if name == EXPORT_NAME:
            return self.otc_movement
        for table, report in (
            (capital.MOVEMENT_EXTRACTS, self.otc_movement),
            (capital.HISTORY_EXTRACTS, self.otc_history),
            (capital.CDS_MOVEMENT_EXTRACTS, self.cds_movement),
            (capital.CDS_HISTORY_EXTRACTS, self.cds_history),
            (capital.DETAIL_EXTRACTS, self.detail),
        ):
            if name in table:
                return capital.extract(report, table[name])
        raise KeyError(name)


def output_path(out_folder: str, name: str) -> str:
    return f"{out_folder.rstrip('/')}/{name}"


def input_files(ctx: ReportContext) -> DataFrame:
    """Path, size and time of change of each file of both snapshot tables, taken from the file's first row only."""
    first = F.col("_metadata.row_index") == 0
    details = [F.col(f"_metadata.{c}").cast("string").alias(c) for c in ("file_path", "file_size", "file_modification_time")]
    return ctx.exposures_raw().where(first).select(*details).union(ctx.trades_raw().where(first).select(*details))


def input_mark(ctx: ReportContext, window_name: str) -> str:
    """A mark of all that a run's outputs depend on: report window, scopes, and the files of both snapshot tables.

    A file counts with its path, size and time of change, which the readers know
    without reading a column.
    """
    files = input_files(ctx).distinct()
    both = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns)), F.sum(F.hash(*files.columns))).first()
    scopes = sorted((name, repr(ctx.scope(name))) for name in (OTC, CDS))
    return hashlib.sha256(repr((ctx.window(window_name), scopes, tuple(both))).encode()).hexdigest()


def written_outputs(spark: SparkSession, out_folder: str, mark: str) -> DataFrame:
    """(output_name, rows) of each output that a run with the inputs of ``mark`` has finished."""
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).json(output_path(out_folder, MANIFEST) + "/*")
    except AnalysisException:
        manifest = spark.createDataFrame([], MANIFEST_SCHEMA)
    return manifest.where(F.col("input_mark") == mark).drop("input_mark").dropDuplicates(["output_name"])


def write_output(spark: SparkSession, reports_: DailyReports, out_folder: str, name: str) -> int:
    """Write one output, replacing any earlier or partial copy, and count what was stored."""
    path = output_path(out_folder, name)
    df = reports_.output(name)
    if name == EXPORT_NAME:
        export_movement(df, path)
        stored = read_movement_export(spark, path)
    else:
        write_dataset(df, path, "business_date")
        stored = spark.read.parquet(path)
    return stored.count()


def record_output(spark: SparkSession, out_folder: str, name: str, rows: int, mark: str) -> None:
    """Record one finished output in the manifest; written only after the output itself is committed.

    Each output's entry is a folder of its own, so outputs finishing at the
    same time never commit into one folder.
    """
    entry = spark.createDataFrame([(name, rows, mark)], MANIFEST_SCHEMA)
    entry.coalesce(1).write.mode("overwrite").json(output_path(output_path(out_folder, MANIFEST), name))


def run_daily(
    spark: SparkSession,
    folder: str,
    out_folder: str,
    window_name: str = STANDARD,
    only: Sequence[str] | None = None,
    parallel: int = 4,
) -> DataFrame:
    """Run the daily validation report into ``out_folder``; rerunnable after a stop.

    Outputs listed in the run's manifest were committed by an earlier attempt
    over the same inputs and are kept; every other output is written again in
    overwrite mode, which clears whatever an interrupted write left behind. With
    another window, other scopes or newer data, every output is written again.
    ``only`` limits this attempt to some outputs. Up to ``parallel`` outputs are
    written at once: they are independent jobs over the same persisted reports,
    and running them side by side keeps the executors busy. Returns the
    manifest: one row per finished output with the number of rows stored.
    """
    names = [n for n in DAILY_OUTPUTS if only is None or n in only]
    ctx = ReportContext.open(spark, folder)
    mark = input_mark(ctx, window_name)
    done = {r["output_name"] for r in written_outputs(spark, out_folder, mark).collect()}
    todo = [n for n in names if n not in done]
    if todo:
        daily = DailyReports.build(ctx, window_name)

        def finish(name: str) -> None:
            record_output(spark, out_folder, name, write_output(spark, daily, out_folder, name), mark)

        try:
            with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
                for job in [pool.submit(finish, name) for name in todo]:
                    job.result()
        finally:
            daily.release()
    return written_outputs(spark, out_folder, mark)


def daily_validation_run(spark: SparkSession, folder: str) -> DataFrame:
    return run_daily(spark, folder, run_folder(spark, "daily-run"))


def read_output(spark: SparkSession, out_folder: str, name: str) -> DataFrame:
    """One stored output of a daily run, as written."""
    path = output_path(out_folder, name)
    if name == EXPORT_NAME:
        return read_movement_export(spark, path)
    return spark.read.parquet(path)
