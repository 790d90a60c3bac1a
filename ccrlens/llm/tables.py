"""The corpus tables of a folder, and small helpers that several operators share."""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.workspace import run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sql_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows written to the shared folder and read back, so that lost executors repeat no earlier work."""
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hash128(*values: Column | str) -> list[Column]:
    """Two independent 64-bit hashes of the values, named h1 and h2."""
    return [F.xxhash64(*values).alias("h1"), F.xxhash64(F.lit(1), *values).alias("h2")]


def item_parts(benchmark: DataFrame, items: int, characters: int) -> Iterator[list[tuple[object, str | None]]]:
    """All (item_id, text) of a benchmark in lists of bounded size, each about ``items`` long at most."""
    own = benchmark.select("item_id", F.col("text").cast("string"))
    count, length = own.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    parts = 1 + max(count // items, length // characters)
    for k in range(parts):
        yield [tuple(r) for r in own.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k).collect()]
