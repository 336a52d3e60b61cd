"""Operational profiles: batch submissions per client, the send-to-arrival
delay of scoring requests, and churn by registration cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playerpulse.functions import features as fx
from playerpulse.operators import decide
from playerpulse.sources.tables import batch_requests_in, players_in, score_requests_in

# Send-to-arrival delay buckets: (name, upper bound in microseconds, inclusive).
DELAY_BUCKETS = (
    ("up_to_1s", 1_000_000),
    ("up_to_1min", 60_000_000),
    ("up_to_1h", 3_600_000_000),
    ("up_to_1d", 86_400_000_000),
)
DELAY_ORDER = ("unknown", "negative") + tuple(n for n, _ in DELAY_BUCKETS) + ("over_1d",)


def batch_client_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submitting client: batches, accepted share, submitted and scored records, rejections by reason."""
    batches = batch_requests_in(spark, data_dir)
    reason = decide.batch_reason()
    size = F.coalesce(F.size("players"), F.lit(0)).cast("bigint")
    per_client = batches.groupBy("client").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(reason.isNull()).alias("accepted"),
        F.sum(size).alias("records_submitted"),
        F.sum(F.when(reason.isNull(), size).otherwise(F.lit(0))).alias("records_scored"),
        F.count_if(reason == "missing_list").alias("missing_list"),
        F.count_if(reason == "too_many_records").alias("too_many_records"),
        F.count_if(reason == "invalid_records").alias("invalid_records"),
    )
    return per_client.select(
        "client", "batches", "accepted",
        (F.col("accepted") / F.col("batches")).alias("accepted_share"),
        "records_submitted", "records_scored", "missing_list", "too_many_records", "invalid_records",
    )


def delay_bucket() -> F.Column:
    """Bucket of received_at - sent_at, in exact microseconds."""
    delay = F.unix_micros("received_at") - F.unix_micros("sent_at")
    out = F.when(F.col("sent_at").isNull(), F.lit("unknown")).when(delay < 0, F.lit("negative"))
    for name, bound in DELAY_BUCKETS:
        out = out.when(delay <= F.lit(bound), F.lit(name))
    return out.otherwise(F.lit("over_1d"))


def request_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests per send-to-arrival delay bucket, with share and the bucket's largest delay.

    The profile sizes the stream watermark and the lateness threshold from the data.
    """
    requests = score_requests_in(spark, data_dir).select("request_id", "received_at", "sent_at")
    distinct = requests.dropDuplicates(["request_id"])
    delay = F.unix_micros("received_at") - F.unix_micros("sent_at")
    per_bucket = distinct.groupBy(delay_bucket().alias("delay_bucket")).agg(
        F.count(F.lit(1)).alias("requests"), (F.max(delay) / F.lit(1e6)).alias("max_delay_seconds")
    )
    order = F.array_position(F.array(*[F.lit(n) for n in DELAY_ORDER]), F.col("delay_bucket")).cast("int")
    total = F.sum("requests").over(Window.partitionBy())
    return per_bucket.select(
        order.alias("bucket_order"), "delay_bucket", "requests",
        (F.col("requests") / total).alias("share"), "max_delay_seconds",
    )


def registration_cohort_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, churn rates and mean engagement per registration month and segment."""
    players = players_in(spark, data_dir)
    month = F.trunc("registration_date", "month").alias("registration_month")
    return players.groupBy(month, "segment").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("churned_7day").alias("churn_rate_7day"),
        F.avg("churned_30day").alias("churn_rate_30day"),
        F.avg(fx.engagement_score()).alias("avg_engagement_score"),
    )
