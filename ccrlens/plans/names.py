"""Finds counterparty names that the exposure and transaction views spell almost alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ccrlens.plans.context import ReportContext
from ccrlens.sources.workspace import ensure_checkpoint_dir

#: Single-character edits that two spellings of one name may be apart.
MOST_EDITS = 2


def _parts(plain: DataFrame) -> DataFrame:
    """Each name cut into one part more than there may be edits, so that one part of it stands unchanged in any near name."""
    count = MOST_EDITS + 1
    cuts = F.explode(F.array(*[F.lit(k) for k in range(count)])).alias("part")
    begin, end = (F.floor(F.length("plain") * (F.col("part") + k) / count).cast("int") for k in (0, 1))
    return plain.select("plain", cuts).select(
        F.col("plain").alias("trade_plain"), F.length("plain").alias("length"), "part", F.substring("plain", begin + 1, end - begin).alias("piece")
    )


def _probes(plain: DataFrame) -> DataFrame:
    """The pieces of each name at which a part of a near name may stand.

    A near name may be ``longer`` by up to MOST_EDITS characters, and its part may
    be moved by ``shift``. The characters before the part then take |shift|
    edits at least, and those behind it what is left of the difference in length.
    """
    count = MOST_EDITS + 1
    span = range(-MOST_EDITS, MOST_EDITS + 1)
    places = [(part, longer, shift) for part in range(count) for longer in span for shift in span if abs(shift) + abs(longer + shift) <= MOST_EDITS]
    listed = F.inline(F.array(*[F.struct(F.lit(p).alias("part"), F.lit(x).alias("longer"), F.lit(s).alias("shift")) for p, x, s in places]))
    rows = plain.select("plain", listed).withColumn("length", F.length("plain") + F.col("longer")).where("length >= 0")
    begin, end = (F.floor(F.col("length") * (F.col("part") + k) / count).cast("int") for k in (0, 1))
    rows = rows.select("*", (begin + F.col("shift")).alias("start"), (end - begin).alias("size"))
    inside = rows.where((F.col("start") >= 0) & (F.col("start") + F.col("size") <= F.length("plain")))
    return inside.select(F.col("plain").alias("exposure_plain"), "length", "part", F.substring("plain", F.col("start") + 1, F.col("size")).alias("piece"))


def near_names(exposures: DataFrame, trades: DataFrame) -> DataFrame:
    """(exposure_plain, trade_plain, distance) of all pairs of ``plain`` names at most MOST_EDITS edits apart.

    Only names that share an unchanged part of a third of their length are
    compared, and only pairs near enough leave the join.
    """
    distance = F.levenshtein("exposure_plain", "trade_plain", MOST_EDITS)  # -1 beyond the limit
    met = _probes(exposures).join(_parts(trades), ["length", "part", "piece"])
    return met.select("exposure_plain", "trade_plain", distance.alias("distance")).where("distance >= 0").distinct()


def name_matches(exposures: DataFrame, trades: DataFrame) -> DataFrame:
    """Pairs of ``counterparty`` names, one of each table, that differ as stored but hardly in spelling.

    Outer spaces and case don't count as differences in spelling; accents and
    inner spaces do. Null names match nothing.
    """
    ensure_checkpoint_dir(exposures.sparkSession)
    sides = exposures.select("counterparty", F.lit(1).alias("e"), F.lit(0).alias("t")).union(trades.select("counterparty", F.lit(0), F.lit(1)))
    names = sides.where("counterparty IS NOT NULL").groupBy("counterparty").agg(F.sum("e").alias("exposure_rows"), F.sum("t").alias("trade_rows"))
    names = names.withColumn("plain", F.upper(F.trim("counterparty"))).checkpoint()
    ours, theirs = names.where("exposure_rows > 0"), names.where("trade_rows > 0")
    near = near_names(ours.select("plain").distinct(), theirs.select("plain").distinct())
    left = ours.select(
        F.col("plain").alias("exposure_plain"), F.col("counterparty").alias("exposure_name"), "exposure_rows", (F.col("trade_rows") > 0).alias("exposure_name_in_trades")
    )
    right = theirs.select(
        F.col("plain").alias("trade_plain"), F.col("counterparty").alias("trade_name"), "trade_rows", (F.col("exposure_rows") > 0).alias("trade_name_in_exposures")
    )
    pairs = near.join(left, "exposure_plain").join(right, "trade_plain").where("exposure_name != trade_name")
    return pairs.select("exposure_name", "trade_name", "distance", "exposure_rows", "trade_rows", "exposure_name_in_trades", "trade_name_in_exposures")


def counterparty_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Names spelled almost alike in both views, whose trades every comparison by name loses."""
    ctx = ReportContext.open(spark, folder)
    return name_matches(ctx.exposures_raw(), ctx.trades_raw())
