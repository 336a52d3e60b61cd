"""Feature statistics kept up to date while player lines arrive in portions.

Each portion leaves a few rows: per segment its sums, and one sketch of the
levelling speeds. Merging those gives the statistics of all lines, without
reading any line again. A portion is a folder of its own, so one that is
delivered twice replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playerpulse.functions import features as fx
from playerpulse.session import work_folder
from playerpulse.sources.tables import players_in

#: Size parameter of the quantile sketch: ranks are off by about 0.2 % of the lines.
SKETCH_SIZE = 1600
PARTS_SCHEMA = "segment string, lines bigint, engagement double, engaged bigint, spend double, spent bigint, speeds binary"


def portion_stats(lines: DataFrame) -> DataFrame:
    """The partial statistics of one portion, one row per segment."""
    return lines.groupBy("segment").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(fx.engagement_score()).alias("engagement"), F.count(fx.engagement_score()).alias("engaged"),
        F.sum(fx.m("spend")).alias("spend"), F.count(fx.m("spend")).alias("spent"),
        F.kll_sketch_agg_double(fx.leveling_speed(), F.lit(SKETCH_SIZE)).alias("speeds"))


def add_portion(lines: DataFrame, portion: str | int, folder: str) -> None:
    """Add a portion's partial statistics to the table in ``folder``, in place of an earlier delivery of it."""
    portion_stats(lines).write.mode("overwrite").parquet(f"{folder}/portion={portion}")


def current_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics of all lines delivered so far, one row per segment."""
    parts = spark.read.schema(PARTS_SCHEMA).parquet(folder)
    sums = parts.groupBy("segment").agg(*[F.sum(c).alias(c) for c in ("lines", "engagement", "engaged", "spend", "spent")])
    speeds = parts.agg(F.kll_merge_agg_double("speeds", F.lit(SKETCH_SIZE)).alias("all")).select(
        F.when(F.kll_sketch_get_n_double("all") > 0, F.kll_sketch_get_quantile_double("all", F.lit(0.75))).alias("p75"))
    # The distinct segments are few; the code is the rank in code-point order, and null has none.
    code = F.dense_rank().over(Window.orderBy(F.asc_nulls_last("segment"))) - 1
    return sums.crossJoin(F.broadcast(speeds)).select(
        "segment", "lines", F.when(F.col("segment").isNotNull(), code).cast("int").alias("segment_encoded"),
        F.try_divide("engagement", "engaged").alias("mean_engagement_score"), F.try_divide("spend", "spent").alias("mean_spending_usd"),
        F.col("p75").alias("leveling_speed_p75"))


def feature_stats_update(spark: SparkSession, data_dir: str, portions: int = 4) -> DataFrame:
    """Segment statistics of the player table after it has arrived in several portions."""
    folder = work_folder(spark, "running-stats")
    players = players_in(spark, data_dir)
    for portion in range(portions):
        add_portion(players.where(F.pmod(F.xxhash64("player_id"), F.lit(portions)) == portion), portion, folder)
    return current_stats(spark, folder)
