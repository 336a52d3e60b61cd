"""Stream jobs over the scoring requests of a data folder.

Each job streams ``score_requests.parquet`` of the folder through a
Structured Streaming query that runs until the available input is processed
(``availableNow``), then reads back what the query wrote. The same query
functions serve a continuously triggered deployment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playerpulse.plans.training import load_models
from playerpulse.session import work_folder
from playerpulse.sources.tables import players_in, table_files
from playerpulse.streaming import requests as rq
from playerpulse.streaming import silence

REQUEST_FILE = "score_requests.parquet"

PREDICTION_SCHEMA = (
    "request_id bigint, received_at timestamp, player_id string, churn_prob_7day double, "
    "churn_prob_30day double, risk_level string, recommended_actions array<string>, "
    "prediction_timestamp timestamp"
)
RULE_SCORE_SCHEMA = (
    "request_id bigint, received_at timestamp, player_id string, churn_score double, "
    "risk_level string, recommended_actions array<string>"
)
MONITOR_SCHEMA = (
    "window_start timestamp, requests bigint, valid bigint, rejected bigint, anonymous bigint, late bigint"
)
PARTIALS_SCHEMA = "segment string, risk_level string, player_id string, requests bigint, score_sum double"


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request table as a stream, whether it is one file or a folder of part files."""
    if table_files(spark, f"{data_dir}/{REQUEST_FILE}")[0]:
        return rq.read_request_stream(spark, f"{data_dir}/{REQUEST_FILE}")
    return rq.read_request_stream(spark, data_dir, REQUEST_FILE)


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model predictions of every distinct valid request in the stream."""
    models = load_models(spark, data_dir)
    paths = rq.StreamPaths(work_folder(spark, "request-scoring"))
    rq.start_model_scoring(_stream(spark, data_dir), models, paths).awaitTermination()
    return rq.read_batches(spark, paths.output("predictions"), PREDICTION_SCHEMA)


def stream_rule_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based churn score, tier and actions of every distinct valid request."""
    paths = rq.StreamPaths(work_folder(spark, "request-rule-scoring"))
    rq.start_rule_scoring(_stream(spark, data_dir), paths).awaitTermination()
    return rq.read_batches(spark, paths.output("scores"), RULE_SCORE_SCHEMA)


def stream_request_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per arrival hour: all, valid, rejected, anonymous and late."""
    paths = rq.StreamPaths(work_folder(spark, "request-monitor"))
    rq.start_monitor(_stream(spark, data_dir), paths).awaitTermination()
    updates = rq.read_batches(spark, paths.output("updates"), MONITOR_SCHEMA, keep_batch=True)
    return rq.latest_rows(updates, ["window_start"])


def stream_risk_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of valid requests per segment and rule-based risk tier."""
    paths = rq.StreamPaths(work_folder(spark, "request-tier-counts"))
    rq.start_tier_counts(_stream(spark, data_dir), paths).awaitTermination()
    updates = rq.read_batches(spark, paths.output("updates"), PARTIALS_SCHEMA, keep_batch=True)
    # Null segments and anonymous players are groups of their own.
    return rq.tier_counts(rq.latest_rows(updates, ["segment", "risk_level", "player_id"]))


def silent_player_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each known player reached a week without a login, as the request stream told it."""
    paths = rq.StreamPaths(work_folder(spark, "silence-alerts"))
    silence.start_silence_alerts(_stream(spark, data_dir), players_in(spark, data_dir), paths).awaitTermination()
    return rq.read_batches(spark, paths.output("alerts"), silence.ALERT_SCHEMA)
