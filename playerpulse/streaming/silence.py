"""Alerts for players who have not logged in for a week, raised by timers over the request stream.

Every request tells when its player last logged in. What is kept of a player is
the latest such day and the day on which its alert is due. A later login that is
reported in time replaces it; otherwise the alert comes with the player's next
login, or from a timer once the stream has passed that day.

Players are dealt over a fixed number of shards. A shard keeps its players as one
table and has one timer, for the earliest alert, so a batch costs a few column
operations per shard and not a call for each player.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from io import BytesIO

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from playerpulse.functions.validation import record_errors
from playerpulse.streaming.requests import StreamPaths, _start, _write_batch

#: Days without a login after which a player counts as silent.
SILENT_DAYS = 7
DAY_MS = 86_400_000
#: Groups that players are dealt over. Checkpoints depend on it.
SHARDS = 1024
#: Sorts what is kept of a player ahead of new reports.
BEFORE_ALL = -(1 << 40)

ALERT_SCHEMA = "player_id string, alert_day date, idle_days bigint"
_DAYS_SCHEMA = "player_id string, alert bigint, idle_days bigint"


def login_reports(stream: DataFrame) -> DataFrame:
    """player_id, time of arrival and the last login's day (counted from 1970) that valid requests report.

    Equal reports within a batch of lines are merged before they are shuffled, so
    an account that sends very many requests stays small. A row without a player
    carries each batch's latest arrival, so that invalid requests move the
    watermark too.
    """
    login = F.unix_date(F.to_date("received_at")) - F.col("days_since_last_login")
    told = stream.select("player_id", "received_at", login.cast("bigint").alias("login"), (F.size(record_errors()) == 0).alias("valid"))

    def merge(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            valid = batch[batch["valid"] & batch["player_id"].notna()]
            yield valid.groupby(["player_id", "login"], as_index=False)["received_at"].min()
            yield pd.DataFrame({"player_id": [None], "login": [0], "received_at": [batch["received_at"].max()]})

    reports = told.mapInPandas(merge, "player_id string, login bigint, received_at timestamp")
    # Rows as old as the watermark would be dropped, and the next batch may begin at this one's last time.
    return reports.withWatermark("received_at", "1 millisecond")


def follow_players(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The alerts of one shard's players that are due; keeps each player's latest login and its alert day as state."""
    logins = [pd.read_feather(BytesIO(state.get[0])).assign(day=BEFORE_ALL)] if state.exists else []
    for reports in [] if state.hasTimedOut else batches:
        reports = reports[reports["player_id"].notna()]
        day = reports["received_at"].astype("datetime64[ms]").astype("int64") // DAY_MS
        alert = np.maximum(reports["login"] + SILENT_DAYS, day)
        logins.append(reports[["player_id", "login"]].assign(alert=alert, told=False, day=day))
    rows = pd.concat(logins, ignore_index=True).sort_values(["player_id", "day", "login"], ascending=[True, True, False])
    # Only a login later than all that were reported before it counts.
    latest = rows.groupby("player_id")["login"].cummax()
    rows = rows[~(rows["login"] <= latest.groupby(rows["player_id"]).shift())]
    replaced = rows.groupby("player_id")["day"].shift(-1)
    # A timer fires when the watermark, 1 ms behind the latest arrival, is beyond it: once the next day has begun.
    timer = (rows["alert"] + 1) * DAY_MS - 2
    passed = replaced.isna() & (timer < state.getCurrentWatermarkMs())
    due = ~rows["told"] & ((rows["alert"] < replaced) | passed)
    kept = rows.assign(told=rows["told"] | due)[replaced.isna()]
    packed = BytesIO()
    kept.drop(columns="day").reset_index(drop=True).to_feather(packed)
    state.update((packed.getvalue(),))
    if not kept["told"].all():
        state.setTimeoutTimestamp(int(timer[kept.index[~kept["told"]]].min()))
    yield rows.assign(idle_days=rows["alert"] - rows["login"])[due][["player_id", "alert", "idle_days"]]


def silent_players(stream: DataFrame, players: DataFrame) -> DataFrame:
    """The stream of alerts for players who occur in ``players``, exact text."""
    known = players.select(F.col("player_id").alias("known")).distinct()
    # Null-safe: a plain comparison would drop the rows without a player ahead of the watermark.
    reports = login_reports(stream).join(known, F.col("player_id").eqNullSafe(F.col("known")), "left_semi")
    shards = reports.withColumn("shard", F.pmod(F.xxhash64("player_id"), F.lit(SHARDS))).groupBy("shard")
    alerts = shards.applyInPandasWithState(follow_players, _DAYS_SCHEMA, "players binary", "append", GroupStateTimeout.EventTimeTimeout)
    return alerts.select("player_id", F.date_from_unix_date(F.col("alert").cast("int")).alias("alert_day"), "idle_days")


def start_silence_alerts(stream: DataFrame, players: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Append each alert once to the output table ``alerts``; a restart goes on from the checkpoint."""

    def handle(batch: DataFrame, epoch: int) -> None:
        _write_batch(batch, paths.output("alerts"), epoch)

    return _start(silent_players(stream, players), paths, handle, "append", available_now, "silence-alerts")
