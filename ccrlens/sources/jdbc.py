"""Exposure snapshots from a relational database table.

The table is read in parallel slices of the snapshot date: Spark splits the
date range into ``slices`` contiguous strides and each task reads one with its
own query. The first and last stride are open-ended, so no row falls outside
the bounds, and strides share no edge, so no row is read twice. Credentials
come from the caller's connection properties.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ccrlens.sources.snapshots import EXPOSURE_SCHEMA, with_business_date


def read_exposures_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    first_day: dt.date,
    last_day: dt.date,
    slices: int,
) -> DataFrame:
    """Exposure rows of ``table`` with the declared schema and ``business_date`` first."""
    raw = spark.read.jdbc(
        url,
        table,
        column="snapshot_date",
        lowerBound=first_day.isoformat(),
        upperBound=(last_day + dt.timedelta(days=1)).isoformat(),
        numPartitions=slices,
        properties=properties,
    )
    typed = raw.select(*[raw[f.name].cast(f.dataType).alias(f.name) for f in EXPOSURE_SCHEMA.fields])
    return with_business_date(typed)
