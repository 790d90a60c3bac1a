"""Measures how far the distributions of PD, LGD and EAD move from one snapshot day to the next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ccrlens.functions.dates import is_weekend
from ccrlens.operators.filters import scoped
from ccrlens.plans.context import CDS, OTC, ReportContext
from ccrlens.sources.workspace import ensure_checkpoint_dir

MEASURES = ("pd", "lgd", "ead")
#: Quantiles that stand for a distribution; its shares are off by half a step at most.
POINTS = 250
#: One over the error of a quantile's share of values.
ACCURACY = 10_000

_KEYS = ["business_date", "asset_class", "measure"]


def distributions(rows: DataFrame) -> DataFrame:
    """(business_date, asset_class, measure, value_count, null_count, points): evenly spaced quantiles of every measure.

    Spark merges the quantile summaries of all tasks, so no class and day is ever sorted as a whole.
    """
    shares = [(k + 0.5) / POINTS for k in range(POINTS)]
    points = [F.percentile_approx(F.col(m).cast("double"), shares, ACCURACY).alias(f"{m}_points") for m in MEASURES]
    sums = rows.groupBy("business_date", "asset_class").agg(F.count(F.lit(1)).alias("rows"), *[F.count(m).alias(f"{m}_count") for m in MEASURES], *points)
    each = [
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}_count").alias("value_count"), (F.col("rows") - F.col(f"{m}_count")).alias("null_count"), F.col(f"{m}_points").alias("points"))
        for m in MEASURES
    ]
    return sums.select("business_date", "asset_class", F.explode(F.array(*each)).alias("x")).select("business_date", "asset_class", "x.*")


def drift(rows: DataFrame) -> DataFrame:
    """Largest difference between the shares of values up to any number, on each day and on the latest earlier one.

    Rising a step at each quantile of the day and falling one at each of the
    earlier day, the running sum over all quantiles is that difference.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    found = distributions(rows).checkpoint()
    order = Window.orderBy("business_date")  # one row per calendar day
    days = found.select("business_date").distinct().withColumn("prev_business_date", F.lag("business_date").over(order))
    now = found.select(*_KEYS, F.explode("points").alias("x"), F.lit(1).alias("step"))
    earlier = found.withColumnRenamed("business_date", "prev_business_date").join(F.broadcast(days), "prev_business_date")
    earlier = earlier.select(*_KEYS, F.explode("points").alias("x"), F.lit(-1).alias("step"))
    upto = F.sum("step").over(Window.partitionBy(*_KEYS).orderBy("x").rangeBetween(Window.unboundedPreceding, 0))
    both = now.union(earlier).withColumn("upto", upto).groupBy(*_KEYS).agg(F.max(F.abs("upto")).alias("most"), F.countDistinct("step").alias("sides"))
    own = found.join(F.broadcast(days), "business_date").select(*_KEYS, "prev_business_date", "value_count", "null_count")
    none = [F.lit(None).cast(t).alias(c) for c, t in (("prev_business_date", "date"), ("value_count", "long"), ("null_count", "long"))]
    distance = F.when(F.col("sides") == 2, F.col("most") / POINTS)
    # Grouping, unlike a join, also brings rows without an asset class together.
    rows = own.withColumn("distance", F.lit(None).cast("double")).union(both.select(*_KEYS, *none, distance.alias("distance")))
    merged = rows.groupBy(*_KEYS).agg(*[F.max(c).alias(c) for c in ("prev_business_date", "value_count", "null_count", "distance")])
    return merged.where("value_count IS NOT NULL")


def risk_parameter_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Drift of PD, LGD and EAD per scope, weekday and asset class, to catch a faulty load before capital is reported."""
    ctx = ReportContext.open(spark, folder)
    rows = ctx.exposures().where(~is_weekend("business_date"))
    parts = [drift(scoped(rows, ctx.scope(name))).select(F.lit(name).alias("scope"), "*") for name in (OTC, CDS)]
    columns = ("scope", *_KEYS, "prev_business_date", "value_count", "null_count", "distance")
    return reduce(DataFrame.union, parts).select(*columns)
