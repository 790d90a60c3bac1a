"""Jobs that save one extract of a report as a dataset of its own, for pivots and charts.

Each returns the stored rows, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ccrlens.plans import capital
from ccrlens.sources.sinks import read_dataset, write_dataset
from ccrlens.sources.workspace import run_folder


def save_extract(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Save ``rows`` as the dataset ``name`` under ``folder``, replacing any earlier copy; returns the stored rows."""
    path = f"{folder.rstrip('/')}/{name}"
    write_dataset(rows, path)
    return read_dataset(rows.sparkSession, path, rows.schema)


def extract_source_system(spark: SparkSession, folder: str) -> DataFrame:
    return save_extract(capital.extract_source_system(spark, folder), run_folder(spark, "extracts"), "source_system")


def extract_mtm(spark: SparkSession, folder: str) -> DataFrame:
    return save_extract(capital.extract_mtm(spark, folder), run_folder(spark, "extracts"), "mtm")


def extract_rwa(spark: SparkSession, folder: str) -> DataFrame:
    return save_extract(capital.extract_rwa(spark, folder), run_folder(spark, "extracts"), "rwa")


def extract_ead(spark: SparkSession, folder: str) -> DataFrame:
    return save_extract(capital.extract_ead(spark, folder), run_folder(spark, "extracts"), "ead")


def extract_pd(spark: SparkSession, folder: str) -> DataFrame:
    return save_extract(capital.extract_pd(spark, folder), run_folder(spark, "extracts"), "pd")


def extract_otc_capital(spark: SparkSession, folder: str) -> DataFrame:
    return save_extract(capital.extract_otc_capital(spark, folder), run_folder(spark, "extracts"), "otc_capital")


def extract_lgd(spark: SparkSession, folder: str) -> DataFrame:
    return save_extract(capital.extract_lgd(spark, folder), run_folder(spark, "extracts"), "lgd")


def extract_collateral(spark: SparkSession, folder: str) -> DataFrame:
    return save_extract(capital.extract_collateral(spark, folder), run_folder(spark, "extracts"), "collateral")


def extract_otc_history(spark: SparkSession, folder: str) -> DataFrame:
    return save_extract(capital.extract_otc_history(spark, folder), run_folder(spark, "extracts"), "otc_history")


def extract_cds_capital(spark: SparkSession, folder: str) -> DataFrame:
    return save_extract(capital.extract_cds_capital(spark, folder), run_folder(spark, "extracts"), "cds_capital")


def extract_cds_history(spark: SparkSession, folder: str) -> DataFrame:
    return save_extract(capital.extract_cds_history(spark, folder), run_folder(spark, "extracts"), "cds_history")
