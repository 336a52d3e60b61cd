"""Drift of scoring requests: of their model scores and of the measures that go into them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playerpulse.functions.rules import RISK_TIER_NAMES, risk_level
from playerpulse.operators import decide
from playerpulse.operators.model import ChurnModels
from playerpulse.plans import training
from playerpulse.schema import HORIZONS, MEASURES
from playerpulse.session import materialise
from playerpulse.sources.tables import players_in, score_requests_in

TIER_SHARES = {name: f"{name.lower()}_share" for name in reversed(RISK_TIER_NAMES)}


def arrival_day() -> Column:
    """UTC day of ``received_at``."""
    return F.to_date(F.to_utc_timestamp("received_at", F.current_timezone()))


def score_profile(scored: DataFrame, *by) -> DataFrame:
    """Lines, mean probability per horizon and share per risk tier of each group, or of all lines."""
    tier = risk_level(F.col("prob_7day"))
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.avg(f"prob_{h}").alias(f"mean_prob_{h}") for h in HORIZONS],
        *[F.avg((tier == F.lit(name)).cast("int")).alias(share) for name, share in TIER_SHARES.items()],
    )


def daily_score_shift(scored: DataFrame, baseline: DataFrame) -> DataFrame:
    """Profile of each UTC arrival day beside the baseline's, and the part of requests that changed tier.

    Both tables hold ``prob_7day`` and ``prob_30day``; ``scored`` also holds
    ``received_at``. The shift is 0 for equal tier shares and 1 for tiers that have
    nothing in common.
    """
    reference = score_profile(baseline).drop("requests").first().asDict()
    shift = sum(F.abs(F.col(s) - F.col(f"train_{s}")) for s in TIER_SHARES.values()) / 2
    daily = score_profile(scored, arrival_day().alias("arrival_day"))
    return daily.select("*", *[F.lit(v).cast("double").alias(f"train_{c}") for c, v in reference.items()]).withColumn(
        "tier_shift", shift)


def model_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model probabilities and risk tiers per arrival day against those of the training split.

    A growing shift tells that the models meet players unlike those they learned from.
    """
    run = training.ensure(spark, data_dir, "train")
    models = ChurnModels.load(spark, run.models("all"))
    requests, _ = decide.split_valid(score_requests_in(spark, data_dir).dropDuplicates(["request_id"]))
    lines, _ = decide.split_valid(spark.read.parquet(run.split("train")))
    return daily_score_shift(decide.model_probabilities(requests, models, ["received_at"]),
                             decide.model_probabilities(lines, models, ["player_id"]))


def _value_counts(lines: DataFrame, day: Column) -> DataFrame:
    """Lines per day, measure and value; the value is null where it is missing or NaN."""
    none = F.lit(None).cast("double")
    values = [F.struct(F.lit(c).alias("measure"), F.nanvl(F.col(c).cast("double"), none).alias("value")) for c in MEASURES]
    return (lines.select(day.alias("arrival_day"), F.inline(F.array(*values)))
            .groupBy("arrival_day", "measure", "value").agg(F.count(F.lit(1)).alias("n")))


def largest_gaps(counts: DataFrame, ranges: int | None = None) -> DataFrame:
    """Kolmogorov-Smirnov distance of each day and measure from the baseline.

    ``counts`` holds arrival_day (null for the baseline), measure, value and n. Both
    distributions only need comparing at a day's own values and just below them.
    Values are dealt into ``ranges`` ordered ranges; each has its own running sums,
    to which the totals of the ranges before it are added, so no task sees a whole
    measure.
    """
    ranges = ranges or int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    based = F.when(F.col("arrival_day").isNull(), F.col("n")).otherwise(0)
    # Stored once, so that every pass sees the same ranges.
    dealt = materialise(counts.where("value is not null").withColumn("base", based)
                        .repartitionByRange(ranges, "measure", "value").withColumn("part", F.spark_partition_id()))

    def before(*keys: str):
        return Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)

    base_totals = dealt.groupBy("measure", "part").agg(F.sum("base").alias("in_part")).select(
        "measure", "part", F.coalesce(F.sum("in_part").over(before("measure")), F.lit(0)).alias("base_before"),
        F.sum("in_part").over(Window.partitionBy("measure")).alias("base_total"))
    day_totals = dealt.where("arrival_day is not null").groupBy("measure", "part", "arrival_day").agg(
        F.sum("n").alias("in_part")).select(
        "measure", "part", "arrival_day",
        F.coalesce(F.sum("in_part").over(before("measure", "arrival_day")), F.lit(0)).alias("day_before"),
        F.sum("in_part").over(Window.partitionBy("measure", "arrival_day")).alias("day_total"))
    place = Window.partitionBy("measure", "part")
    running = dealt.select(
        "measure", "part", "arrival_day", "n",
        F.sum("base").over(place.orderBy("value")).alias("base_run"),
        F.sum("base").over(Window.partitionBy("measure", "part", "value")).alias("base_here"),
        F.sum("n").over(Window.partitionBy("measure", "part", "arrival_day").orderBy("value")).alias("day_run"),
    ).where("arrival_day is not null")
    joined = running.join(base_totals, ["measure", "part"]).join(day_totals, ["measure", "part", "arrival_day"])
    gap = """greatest(
        abs((day_before + day_run) / day_total - try_divide(base_before + base_run, base_total)),
        abs((day_before + day_run - n) / day_total - try_divide(base_before + base_run - base_here, base_total)))"""
    return joined.groupBy("arrival_day", "measure").agg(F.max(F.expr(gap)).alias("ks_distance"))


def daily_input_shift(requests: DataFrame, baseline: DataFrame, ranges: int | None = None) -> DataFrame:
    """Missing values and distance from ``baseline`` of every measure on each arrival day of ``requests``.

    Requests without an arrival time belong to no day. The distance is null where
    either side has no value.
    """
    daily = _value_counts(requests.where("received_at is not null"), arrival_day())
    counts = materialise(daily.union(_value_counts(baseline, F.lit(None).cast("date"))))
    missing = F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)) / F.sum("n")
    days = counts.where("arrival_day is not null").groupBy("arrival_day", "measure").agg(
        F.sum("n").alias("requests"), missing.alias("missing_share"))
    # One row per measure.
    base = counts.where("arrival_day is null").groupBy("measure").agg(missing.alias("baseline_missing_share"))
    return days.join(F.broadcast(base), "measure", "left").join(
        largest_gaps(counts, ranges), ["arrival_day", "measure"], "left").select(
        "arrival_day", "measure", "requests", "missing_share", "baseline_missing_share", "ks_distance")


def input_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each input measure of the scoring requests has moved from the player snapshot, per arrival day.

    Tells which measure is behind a drift of the scores, or that a client stopped sending it.
    """
    return daily_input_shift(score_requests_in(spark, data_dir).dropDuplicates(["request_id"]), players_in(spark, data_dir))
