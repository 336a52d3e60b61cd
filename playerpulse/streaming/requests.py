"""Structured Streaming jobs over the scoring-request stream.

Requests arrive as Parquet files in a folder. Every job

* reads the stream with the declared request schema,
* drops retried copies by ``request_id``, whatever order requests arrive in. The
  seen ids are kept in the RocksDB state store, on disk rather than in executor
  memory. A deployment that may drop late requests can bound that state with a
  watermark on the arrival time,
* and writes each micro-batch through ``foreachBatch`` into a folder named by
  the batch id, overwriting it. A batch replayed after a failure or restart
  rewrites the same folder, and the checkpoint resumes the source offsets and
  the dedup and aggregation state, so results hold no losses and no repeats.

Per-request outputs (predictions, rule scores, quarantine) are appended that
way. Running aggregates (hourly monitor, tier counts) run in update mode and
write only the groups a batch changed; :func:`latest_rows` keeps the newest
value of each group when the result is read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playerpulse.functions import rules
from playerpulse.functions.validation import record_errors
from playerpulse.operators import decide
from playerpulse.operators.model import ChurnModels
from playerpulse.schema import SCORE_REQUESTS_SCHEMA

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# A request is late when it was sent more than this long before it arrived.
LATE_AFTER_SECONDS = 3600


@dataclass
class StreamPaths:
    """Where a stream job keeps its checkpoint and writes its outputs."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def output(self, name: str) -> str:
        return f"{self.root}/{name}"


def read_request_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The request files of ``folder`` as a stream with the declared schema."""
    reader = spark.readStream.schema(SCORE_REQUESTS_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def distinct_requests(stream: DataFrame, watermark: str | None = None) -> DataFrame:
    """Each request once, however late it arrives.

    With a ``watermark``, such as "1 hour", the state only spans that delay, but
    requests that arrive later than that after newer ones are dropped.
    """
    if watermark is None:
        return stream.dropDuplicates(["request_id"])
    return stream.withWatermark("received_at", watermark).dropDuplicates(["request_id", "received_at"])


def _write_batch(df: DataFrame, path: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={epoch}")


def read_batches(spark: SparkSession, path: str, schema: str, keep_batch: bool = False) -> DataFrame:
    """Everything the micro-batches wrote to ``path``; empty before the first batch writes."""
    try:
        written = spark.read.schema(f"{schema}, batch bigint").parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        written = spark.createDataFrame([], f"{schema}, batch bigint")
    return written if keep_batch else written.drop("batch")


def latest_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """The newest written value of each group of an update-mode aggregate."""
    newest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("batch")))
    return df.withColumn("__n", newest).where(F.col("__n") == 1).drop("__n", "batch")


def _start(df: DataFrame, paths: StreamPaths, handler, mode: str, available_now: bool,
           name: str) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(handler)
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    # A query keeps the settings that it starts with; the session's own are put back.
    conf = df.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        if before is None:
            conf.unset(STATE_STORE)
        else:
            conf.set(STATE_STORE, before)


# ---------------------------------------------------------------- scoring


REQUEST_KEYS = ["request_id", "received_at", "player_id"]


def _quarantine(batch: DataFrame) -> DataFrame:
    return batch.select(*REQUEST_KEYS, "errors").where(F.size("errors") > 0)


def start_model_scoring(stream: DataFrame, models: ChurnModels, paths: StreamPaths,
                        available_now: bool = True, watermark: str | None = None) -> StreamingQuery:
    """Score each distinct valid request with both models; quarantine invalid ones."""
    checked = distinct_requests(stream, watermark).withColumn("errors", record_errors())

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        _write_batch(_quarantine(batch), paths.output("quarantine"), epoch)
        valid = batch.where(F.size("errors") == 0).drop("errors")
        _write_batch(decide.score_records(valid, models, REQUEST_KEYS), paths.output("predictions"), epoch)
        batch.unpersist()

    return _start(checked, paths, handle, "append", available_now, "request-model-scoring")


def rule_decisions(valid: DataFrame) -> DataFrame:
    """Rule-based churn score, tier and actions of valid request records."""
    scored = valid.withColumn("churn_score", rules.rule_churn_score())
    return scored.select(
        *REQUEST_KEYS,
        "churn_score",
        rules.risk_level(F.col("churn_score")).alias("risk_level"),
        rules.recommended_actions(F.col("churn_score")).alias("recommended_actions"),
    )


def start_rule_scoring(stream: DataFrame, paths: StreamPaths, available_now: bool = True,
                       watermark: str | None = None) -> StreamingQuery:
    """Score each distinct valid request with the rule-based score; quarantine invalid ones."""
    checked = distinct_requests(stream, watermark).withColumn("errors", record_errors())

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        _write_batch(_quarantine(batch), paths.output("quarantine"), epoch)
        _write_batch(rule_decisions(batch.where(F.size("errors") == 0)), paths.output("scores"), epoch)
        batch.unpersist()

    return _start(checked, paths, handle, "append", available_now, "request-rule-scoring")


# ------------------------------------------------------------- aggregates


def late_request(late_after_seconds: int = LATE_AFTER_SECONDS) -> Column:
    """Sent more than ``late_after_seconds`` before arrival; a null send time is not late."""
    lag = F.col("received_at").cast("double") - F.col("sent_at").cast("double")
    return F.coalesce(lag > F.lit(float(late_after_seconds)), F.lit(False))


def hourly_monitor(deduped: DataFrame) -> DataFrame:
    """Requests per UTC arrival hour: all, valid, rejected, anonymous and late."""
    valid = F.size(record_errors()) == 0
    return deduped.groupBy(F.window("received_at", "1 hour").getField("start").alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(valid).alias("valid"),
        F.count_if(~valid).alias("rejected"),
        F.count_if(F.col("player_id").isNull()).alias("anonymous"),
        F.count_if(late_request()).alias("late"),
    )


def start_monitor(stream: DataFrame, paths: StreamPaths, available_now: bool = True,
                  watermark: str | None = None) -> StreamingQuery:
    counts = hourly_monitor(distinct_requests(stream, watermark))

    def handle(batch: DataFrame, epoch: int) -> None:
        _write_batch(batch, paths.output("updates"), epoch)

    return _start(counts, paths, handle, "update", available_now, "request-monitor")


def tier_partials(deduped: DataFrame) -> DataFrame:
    """Valid requests per (segment, rule tier, player): count and churn-score sum.

    Keying by player keeps the distinct-player count exact without holding a
    set of players in any one group.
    """
    valid = deduped.where(F.size(record_errors()) == 0)
    scored = valid.withColumn("churn_score", rules.rule_churn_score())
    return scored.groupBy(
        "segment", rules.risk_level(F.col("churn_score")).alias("risk_level"), "player_id"
    ).agg(F.count(F.lit(1)).alias("requests"), F.sum("churn_score").alias("score_sum"))


def start_tier_counts(stream: DataFrame, paths: StreamPaths, available_now: bool = True,
                      watermark: str | None = None) -> StreamingQuery:
    partials = tier_partials(distinct_requests(stream, watermark))

    def handle(batch: DataFrame, epoch: int) -> None:
        _write_batch(batch, paths.output("updates"), epoch)

    return _start(partials, paths, handle, "update", available_now, "request-tier-counts")


def tier_counts(partials: DataFrame) -> DataFrame:
    """Final (segment, tier) counts from the newest per-player partials."""
    return partials.groupBy("segment", "risk_level").agg(
        F.sum("requests").alias("requests"),
        F.count("player_id").alias("distinct_players"),
        (F.sum("score_sum") / F.sum("requests")).alias("avg_churn_score"),
    )
