"""Writers and readers of the report outputs.

* Extract datasets are Parquet, partitioned by business date, and every write
  replaces the whole dataset (as the daily run replaces whole files), so a
  rerun never leaves dates of an older run behind.
* The spreadsheet export is comma-separated text with a header line in every
  part file, dates as ``yyyy-MM-dd``, numbers as plain decimal text (never
  scientific notation), nulls as empty fields and empty texts as "". It stays
  split into part files so that no single task writes the whole report. Names
  may hold line breaks, so each part file is read back by one task.

A partition column reads back last, so readers reselect the declared order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: What the reader puts for "", to tell it from a null.
EMPTY_TEXT = "\x01empty\x01"


def write_dataset(
    df: DataFrame,
    path: str,
    partition_by: str = "business_date",
    dynamic: bool = False,
    max_rows_per_file: int = 5_000_000,
) -> None:
    """Write ``df`` to ``path`` by date, by default replacing the whole dataset.

    The rows are rebalanced by date: Spark measures each date after the shuffle,
    splits a heavy one over several tasks and lets small ones share a task, so a
    date gets as many files as its size asks for. With ``dynamic`` only the
    dates present in ``df`` are replaced and every other one is left as it is.
    """
    writer = df.hint("rebalance", F.col(partition_by)).write.mode("overwrite").option("maxRecordsPerFile", max_rows_per_file)
    writer = writer.partitionBy(partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_dataset(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a dataset written by ``write_dataset`` with its declared schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def plain_number(c: Column) -> Column:
    """Decimal text of a double, without an exponent, that reads back as the same double.

    Spark prints the shortest digits that identify a double, with an exponent
    below 1e-3 and from 1e7 up; here the point is moved by that exponent.
    """
    text = F.abs(c).cast("string")
    digits = F.replace(F.substring_index(text, "E", 1), F.lit("."), F.lit(""))
    power = F.try_element_at(F.split(text, "E"), F.lit(2)).cast("int")
    whole = F.rpad(digits, power + 1, F.lit("0"))
    rest = F.substr(digits, power + 2)
    large = F.when(F.length(rest) > 0, F.concat(whole, F.lit("."), rest)).otherwise(whole)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    plain = F.when(power.isNull(), text).when(power < 0, small).otherwise(large)
    return F.when(c == 0, F.lit("0")).otherwise(F.concat(F.when(c < 0, F.lit("-")).otherwise(F.lit("")), plain))


def as_text(df: DataFrame) -> DataFrame:
    """Every column as export text: dates as yyyy-MM-dd, numbers as plain decimals."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append(plain_number(c.cast("double")).alias(f.name))
        elif isinstance(f.dataType, T.DecimalType):
            out.append(c.cast("string").alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            out.append(F.date_format(c, "yyyy-MM-dd").alias(f.name))
        else:
            out.append(c.cast("string").alias(f.name))
    return df.select(*out)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the export at ``path`` with ``df`` as header-first delimited text."""
    as_text(df).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with the report's types, empty texts and line breaks included."""
    options = CSV_OPTIONS | {"emptyValue": EMPTY_TEXT, "multiLine": "true", "mode": "FAILFAST"}
    rows = spark.read.schema(schema).options(**options).csv(path)
    texts = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    return rows.replace(EMPTY_TEXT, "", subset=texts) if texts else rows
