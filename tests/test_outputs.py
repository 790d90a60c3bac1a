"""Writing jobs: what each stores, read back, against the rows it was given.

They run over the small table copy that carries nulls, repeated rows and
repeated keys, where a sink that drops, repairs or doubles rows shows up.
"""

from __future__ import annotations

from urllib.parse import urlparse

import pytest

from ccrlens.plans import capital, extracts, outputs, selection
from ccrlens.plans.context import ReportContext
from ccrlens.sources.sinks import read_csv, write_csv, write_dataset
from ccrlens.sources.workspace import run_folder
from tests.bags import assert_same_bag, data_dir


@pytest.fixture(scope="module")
def odd() -> str:
    return data_dir("odd")


def test_landing_keeps_every_row_and_type(spark, odd):
    landed = outputs.snapshot_landing_write(spark, odd)
    expected = selection.load_exposure_snapshots(spark, odd)
    assert landed.schema == expected.schema
    assert_same_bag(landed.collect(), expected.collect(), "landing")


def test_reloading_some_dates_replaces_only_them(spark, odd):
    ctx = ReportContext.open(spark, odd)
    rows = ctx.exposures()
    table = run_folder(spark, "landing-test")
    outputs.land_exposures(rows, table)
    day = rows.where("business_date is not null").agg({"business_date": "max"}).first()[0]
    outputs.land_exposures(rows.where(rows.business_date == day), table, whole_table=False)
    outputs.land_exposures(rows.where(rows.business_date == day), table, whole_table=False)
    assert_same_bag(outputs.read_landed(spark, table).collect(), rows.collect(), "reload")


def test_batch_reload_keeps_every_row(spark, odd):
    landed = outputs.landing_reload_by_batch(spark, odd)
    assert_same_bag(landed.collect(), selection.load_exposure_snapshots(spark, odd).collect(), "batch reload")


def test_batch_reload_rewrites_only_its_dates(spark, odd):
    ctx = ReportContext.open(spark, odd)
    rows = ctx.exposures()
    table = run_folder(spark, "batch-reload-test")
    outputs.land_exposures(rows, table)
    batch = rows.where("batch_id is not null").agg({"batch_id": "min"}).first()[0]
    touched = {r[0] for r in rows.where(rows.batch_id == batch).select("business_date").distinct().collect()}
    # Reload from a copy whose other dates are emptied: those dates must stay as first stored.
    outputs.reload_batch_dates(rows.where(rows.business_date.isin(list(touched))), table, batch)
    assert_same_bag(outputs.read_landed(spark, table).collect(), rows.collect(), "batch dates")


def test_csv_export_round_trips(spark, odd):
    back = outputs.movement_csv_export(spark, odd)
    report = capital.otc_capital_movement(spark, odd)
    assert back.columns == report.columns
    assert_same_bag(back.collect(), report.collect(), "csv")


def test_csv_export_keeps_empty_texts_and_line_breaks(spark):
    texts = ["", None, "two\nlines", "old\rbreak", "both\r\n", "\n", '"quoted", with comma', '"', " spaces ", "\\", "#"]
    rows = spark.createDataFrame([(text, float(k), text) for k, text in enumerate(texts)], "counterparty string, capital double, entity string")
    place = run_folder(spark, "odd-texts-test")
    write_csv(rows, place)
    back = read_csv(spark, place, rows.schema)
    assert {r.capital: (r.counterparty, r.entity) for r in back.collect()} == {float(k): (text, text) for k, text in enumerate(texts)}
    assert back.count() == len(texts)


def test_csv_export_replaces_earlier_export(spark, odd):
    path = run_folder(spark, "export-test")
    report = capital.otc_capital_movement(spark, odd)
    outputs.export_movement(report, path)
    outputs.export_movement(report, path)
    assert outputs.read_movement_export(spark, path).count() == report.count()


def test_restated_history_equals_full_recompute(spark, folder):
    merged = outputs.history_restatement_merge(spark, folder)
    full = capital.otc_capital_history(spark, folder)
    assert merged.columns == full.columns
    assert_same_bag(merged.collect(), full.collect(), "history")


def test_restated_cds_history_equals_full_recompute(spark, odd):
    merged = outputs.cds_history_restatement_merge(spark, odd)
    full = capital.cds_capital_history(spark, odd)
    assert_same_bag(merged.collect(), full.collect(), "cds history")


def test_daily_run_counts_match_each_output(spark, odd):
    counts = {r["output_name"]: r["rows"] for r in outputs.daily_validation_run(spark, odd).collect()}
    assert set(counts) == set(outputs.DAILY_OUTPUTS)
    expected = {
        "source_system": capital.extract_source_system,
        "mtm": capital.extract_mtm,
        "rwa": capital.extract_rwa,
        "ead": capital.extract_ead,
        "pd": capital.extract_pd,
        "otc_capital": capital.extract_otc_capital,
        "lgd": capital.extract_lgd,
        "collateral": capital.extract_collateral,
        "otc_history": capital.extract_otc_history,
        "cds_capital": capital.extract_cds_capital,
        "cds_history": capital.extract_cds_history,
        "movement_csv_export": capital.otc_capital_movement,
    }
    for name, query in expected.items():
        assert counts[name] == query(spark, odd).count(), name


def test_daily_run_outputs_equal_reports(spark, odd):
    out = run_folder(spark, "daily-test")
    outputs.run_daily(spark, odd, out)
    stored = outputs.read_output(spark, out, "ead").select(*capital.extract_ead(spark, odd).columns)
    assert_same_bag(stored.collect(), capital.extract_ead(spark, odd).collect(), "ead")


def test_rerun_skips_finished_outputs(spark, odd):
    out = run_folder(spark, "daily-rerun-test")
    first = {r["output_name"]: r["rows"] for r in outputs.run_daily(spark, odd, out, only=["mtm"]).collect()}
    assert set(first) == {"mtm"}
    again = {r["output_name"]: r["rows"] for r in outputs.run_daily(spark, odd, out).collect()}
    assert set(again) == set(outputs.DAILY_OUTPUTS)
    assert again["mtm"] == first["mtm"]


def test_input_files_are_listed_once_each(spark, odd):
    ctx = ReportContext.open(spark, odd)
    files = outputs.input_files(ctx).collect()
    paths = [urlparse(p).path for p in [*ctx.exposures_raw().inputFiles(), *ctx.trades_raw().inputFiles()]]
    assert sorted(urlparse(f.file_path).path for f in files) == sorted(paths)
    assert all(int(f.file_size) > 0 and f.file_modification_time for f in files)


def test_rerun_with_another_window_replaces_every_output(spark, odd):
    out = run_folder(spark, "daily-window-test")
    outputs.run_daily(spark, odd, out)
    october = {r["output_name"]: r["rows"] for r in outputs.run_daily(spark, odd, out, window_name="october").collect()}
    clean = outputs.run_daily(spark, odd, run_folder(spark, "daily-window-test"), window_name="october")
    assert october == {r["output_name"]: r["rows"] for r in clean.collect()}
    for name in outputs.DAILY_OUTPUTS:
        assert outputs.read_output(spark, out, name).count() == october[name]


def test_extract_is_saved_once_with_its_repeated_rows(spark, odd):
    place = run_folder(spark, "extract-test")
    rows = capital.extract_pd(spark, odd)
    for _ in range(2):
        stored = extracts.save_extract(rows, place, "pd")
    assert stored.columns == rows.columns
    assert_same_bag(stored.collect(), rows.collect(), "pd")


def test_heavy_date_is_written_by_several_tasks(spark):
    heavy = spark.range(400_000).selectExpr("date'2021-09-01' as business_date", "id", "uuid() as text")
    light = spark.range(40).selectExpr("date_add(date'2021-10-01', cast(id as int)) as business_date", "id", "'x' as text")
    place = run_folder(spark, "rebalance-test")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        write_dataset(heavy.union(light), place)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = spark.read.parquet(place).select("business_date", "_metadata.file_name").distinct().groupBy("business_date").count().collect()
    counts = {r[0].isoformat(): r[1] for r in files}
    assert counts.pop("2021-09-01") > 4
    assert set(counts.values()) == {1}
