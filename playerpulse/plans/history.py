"""What players' scoring records tell over time: dated versions of each record, and how served scores turned out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playerpulse.functions.validation import VALIDATED_FIELDS, record_errors
from playerpulse.operators import decide
from playerpulse.plans.forecast import SNAPSHOT_DATE
from playerpulse.plans.training import load_models
from playerpulse.session import materialise, work_folder
from playerpulse.sources.tables import batch_requests_in, players_in, score_requests_in

# ---------------------------------------------------------------- dated record history


def dated_records(requests: DataFrame, batches: DataFrame) -> DataFrame:
    """Columns player_id, ``at``, source and record: the one valid record that counts for a player at a moment.

    Of records with one time, those of a batch win over requests, then the largest
    id, then the last of its list. Records without a player_id are left out.
    """
    sent = requests.where(F.size(record_errors()) == 0).select(
        "player_id", F.col("received_at").alias("at"), F.lit("score_requests").alias("source"),
        F.struct(F.lit(0).alias("batch"), F.col("request_id").alias("id"), F.lit(0).alias("place")).alias("order"),
        F.struct(*VALIDATED_FIELDS).alias("record"))
    listed = batches.select("batch_id", "submitted_at", F.posexplode("players").alias("place", "r"))
    listed = listed.where(F.size(record_errors(F.col("r"))) == 0).select(
        "r.player_id", F.col("submitted_at").alias("at"), F.lit("batch_requests").alias("source"),
        F.struct(F.lit(1).alias("batch"), F.col("batch_id").alias("id"), "place").alias("order"),
        F.struct(*[F.col(f"r.{c}").alias(c) for c in VALIDATED_FIELDS]).alias("record"))
    both = sent.union(listed).where("player_id is not null")
    return both.groupBy("player_id", "at").agg(F.max(F.struct("order", "source", "record")).alias("last")).select(
        "player_id", "at", "last.source", "last.record")


def _beside(rows: DataFrame, value: str, name: str, later: bool = False) -> DataFrame:
    """``rows`` (player_id, at) with ``name``: the ``value`` of the player's row before, or after, each row.

    Rows are put in order within hours. The first row of an hour looks at the last
    of the player's nearest hour before it, of which there is one row each, so a busy account
    is spread over as many tasks as it has hours. ``value`` must not be null.
    """
    def order(column: str) -> Column:
        return F.desc(column) if later else F.asc(column)

    rows = rows.withColumn("hour", F.floor(F.unix_seconds("at") / 3600))
    ends = rows.groupBy("player_id", "hour").agg((F.min_by if later else F.max_by)(value, "at").alias("end"))
    ends = ends.select("player_id", "hour", F.lag("end").over(Window.partitionBy("player_id").orderBy(order("hour"))).alias("end"))
    near = F.lag(value).over(Window.partitionBy("player_id", "hour").orderBy(order("at")))
    return rows.withColumn(name, near).join(ends, ["player_id", "hour"]).withColumn(
        name, F.coalesce(name, "end")).drop("hour", "end")


def record_versions(records: DataFrame) -> DataFrame:
    """Periods in which a player's record stayed the same, from ``records`` as :func:`dated_records` gives them."""
    starts = _beside(records, "record", "previous").where("previous is null or record != previous").drop("previous")
    return _beside(materialise(starts), "at", "valid_to", later=True).select(
        "player_id", F.col("at").alias("valid_from"), "valid_to", "source", "record.*")


def player_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each player's record with the time it held, written as a table.

    At any moment since a player's first record one version holds, so features can
    be rebuilt as they stood then.
    """
    out = work_folder(spark, "record-history")
    records = dated_records(score_requests_in(spark, data_dir), batch_requests_in(spark, data_dir))
    record_versions(records).write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- outcomes of served scores


def last_requests(requests: DataFrame, players: DataFrame, follow_days: int = 7,
                  snapshot: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Each known player's last valid request that at least ``follow_days`` days followed, and whether they churned.

    ``churned`` is 1 if the player's last login, by the largest idle count of their
    lines, was on the day of that request or before.
    """
    end = snapshot - dt.timedelta(days=follow_days - 1)
    in_time = F.unix_micros("received_at") < (end - dt.date(1970, 1, 1)).days * 86_400_000_000
    order = F.struct("received_at", "request_id", *VALIDATED_FIELDS)
    # The largest request is found on the map side, so a busy account sends one row per task.
    last = requests.where(in_time & (F.size(record_errors()) == 0)).groupBy("player_id").agg(F.max(order).alias("r"))
    idle = players.groupBy("player_id").agg(F.max("days_since_last_login").alias("idle")).where("idle >= 0")
    day = F.floor(F.unix_seconds("r.received_at") / 86400)
    days_left = F.lit((snapshot - dt.date(1970, 1, 1)).days) - day
    return last.join(idle, "player_id").select("player_id", (F.col("idle") >= days_left).cast("int").alias("churned"), "r.*")


def outcomes_by_tier(scored: DataFrame) -> DataFrame:
    """Players, churned players, their share and the mean 7-day probability per risk tier."""
    return scored.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("players"), F.sum("churned").alias("churned"), F.avg("churned").alias("churn_rate"),
        F.avg("churn_prob_7day").alias("mean_prob_7day"))


def served_score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many players of each served risk tier never came back after their last scored request."""
    served = last_requests(score_requests_in(spark, data_dir), players_in(spark, data_dir))
    scored = decide.score_records(served, load_models(spark, data_dir), ["player_id", "churned"], with_timestamp=False)
    return outcomes_by_tier(scored)
