"""Names the source systems, products and counterparties behind each day's change in traded exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ccrlens.functions.dates import is_weekend
from ccrlens.plans import reports
from ccrlens.plans.context import ReportContext
from ccrlens.sources.workspace import ensure_checkpoint_dir

ATTRIBUTES = ("source_system", "product", "counterparty")
#: One over the least share of a day's movement that makes a group worth naming.
LARGE = 10


def day_changes(trades: DataFrame) -> DataFrame:
    """Change in summed mark to market since the latest earlier date, per date and combination of all attributes.

    Each date's sums count for it and, with the opposite sign, for the next
    date. So groups that appear or vanish need no outer join. The sums are dealt
    out by their attributes, whatever the date, before they count twice. That
    moves each of them once, and no partition holds much more than the others,
    as a combination has one sum per date.
    """
    ensure_checkpoint_dir(trades.sparkSession)
    amount = F.sum(F.coalesce("mark_to_market", F.lit(0))).alias("amount")
    sums = trades.groupBy(F.col("business_date").alias("summed_date"), *ATTRIBUTES).agg(amount).checkpoint()
    days = sums.select(F.col("summed_date").alias("business_date")).distinct()
    earlier = F.lag("business_date").over(Window.orderBy("business_date"))  # one row per calendar day
    days = days.select("business_date", earlier.alias("prev_business_date")).where("prev_business_date IS NOT NULL")
    uses = days.select("*", F.col("business_date").alias("summed_date")).union(days.select("*", "prev_business_date"))
    dated = sums.repartition(*ATTRIBUTES).join(F.broadcast(uses), "summed_date")
    signed = F.when(F.col("summed_date") == F.col("business_date"), F.col("amount")).otherwise(-F.col("amount"))
    return dated.groupBy("business_date", "prev_business_date", *ATTRIBUTES).agg(F.sum(signed).alias("change"))


def explained(changes: DataFrame) -> DataFrame:
    """The groups with a tenth or more of a day's movement, except those that a part of them explains.

    A group fixes one attribute or more. Its share is measured against all groups
    that fix the same ones. It is left out if a large group within it has over
    half of its change. A null attribute is a value like any other. ``changes``
    has one row per date and combination of all attributes, so these rows are
    the groups that fix all of them, and only the wider groups are summed.
    """
    ensure_checkpoint_dir(changes.sparkSession)
    free = F.grouping_id().cast("int").alias("free")  # a bit for each attribute that is not fixed, the first one's highest
    keys = ["business_date", "prev_business_date"]
    changes = changes.checkpoint()
    sets = changes.select(*ATTRIBUTES, F.struct(*keys).alias("day"), "change")
    wider = sets.groupingSets([[*fixed, "day"] for fixed in _combinations()], *ATTRIBUTES, "day").agg(free, F.sum("change").alias("change"))
    # The day is in every set and last in order, so its bit is always 0.
    wider = wider.select("day.*", (F.col("free") / 2).cast("int").alias("free"), *ATTRIBUTES, "change").checkpoint()
    groups = changes.select(*keys, F.lit(0).alias("free"), *ATTRIBUTES, "change").union(wider)
    totals = groups.groupBy("business_date", "free").agg(F.sum(F.abs("change")).alias("moved")).where("moved > 0")
    size = F.abs("change")
    large = groups.join(F.broadcast(totals), ["business_date", "free"]).where(size * LARGE >= F.col("moved"))  # seven totals per calendar day
    large = large.withColumn("size", size).checkpoint()

    group, part = large.alias("group"), large.alias("part")
    inside = F.col("group.business_date") == F.col("part.business_date")
    inside &= (F.col("group.free") != F.col("part.free")) & (F.col("group.free").bitwiseOR(F.col("part.free")) == F.col("group.free"))
    for bit, name in zip((4, 2, 1), ATTRIBUTES, strict=True):
        inside &= (F.col("group.free").bitwiseAND(bit) != 0) | F.col(f"group.{name}").eqNullSafe(F.col(f"part.{name}"))
    kept = group.join(part, inside & (F.col("part.size") * 2 > F.col("group.size")), "left_anti")  # ten large groups a set at most

    fixes = F.concat_ws(",", *[F.when(F.col("free").bitwiseAND(bit) == 0, name) for bit, name in zip((4, 2, 1), ATTRIBUTES, strict=True)])
    rank = F.rank().over(Window.partitionBy("business_date").orderBy(F.desc("size")))
    share = F.col("size").cast("double") / F.col("moved").cast("double")
    return kept.select(
        "business_date", fixes.alias("fixes"), *ATTRIBUTES, "prev_business_date", F.col("change").cast("double").alias("change"), share.alias("share"), rank.alias("rank")
    )


def _combinations() -> list[list[str]]:
    """All choices of one attribute or more, except all attributes."""
    return [[a for k, a in enumerate(ATTRIBUTES) if chosen >> k & 1] for chosen in range(1, (1 << len(ATTRIBUTES)) - 1)]


def exposure_change_explained(spark: SparkSession, folder: str) -> DataFrame:
    """What stands behind each weekday's change in traded exposure, to find a broken feed or a large deal at once."""
    ctx = ReportContext.open(spark, folder)
    return explained(day_changes(reports.transaction_detail(ctx.trades(), ctx.window()).where(~is_weekend("business_date"))))
