"""Players whose churn risk rises from one scoring request to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playerpulse.functions.rules import RISK_TIER_NAMES
from playerpulse.plans.streams import stream_rule_scoring
from playerpulse.sources.tables import players_in

REQUEST_FIELDS = ("received_at", "request_id", "churn_score", "risk_level")


def _height(request: str) -> Column:
    return F.array_position(F.array(*map(F.lit, reversed(RISK_TIER_NAMES))), F.col(f"{request}.risk_level"))


def tier_rises(scores: DataFrame) -> DataFrame:
    """Requests with a higher risk tier than the same player's request before them, beside that request.

    Requests are put in order per player and hour, and the first of an hour follows
    the last of the player's hour before. So an account that sends a large part of
    all requests is spread over as many tasks as it has hours.
    """
    hour = F.floor(F.unix_seconds("received_at") / 3600).alias("hour")
    requests = scores.where("player_id is not null").select("player_id", hour, F.struct(*REQUEST_FIELDS).alias("request"))
    within = Window.partitionBy("player_id", "hour").orderBy("request.received_at", "request.request_id")
    steps = requests.select("player_id", "request", F.lag("request").over(within).alias("previous"))
    # One row per player and hour; a request compares by its arrival, then by its id.
    hours = requests.groupBy("player_id", "hour").agg(F.min("request").alias("first"), F.max("request").alias("last"))
    before = F.lag("last").over(Window.partitionBy("player_id").orderBy("hour"))
    rises = steps.union(hours.select("player_id", "first", before)).where(_height("request") > _height("previous"))
    return rises.select(
        "request.request_id", "player_id", "request.received_at", "request.churn_score", "request.risk_level",
        *[F.col(f"previous.{c}").alias(f"previous_{c}") for c in ("request_id", "received_at", "churn_score", "risk_level")])


def player_risk_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each moment at which a known player's rule-based risk tier rose, for the retention team to step in."""
    rises = tier_rises(stream_rule_scoring(spark, data_dir))
    return rises.join(players_in(spark, data_dir).select("player_id"), "player_id", "left_semi").select(*rises.columns)
