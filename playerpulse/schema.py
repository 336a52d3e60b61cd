"""Declared schemas and column names of the player-retention tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The four canonical segments, case-sensitive, as scoring accepts them.
SEGMENTS = ("Casual", "Regular", "Hardcore", "Whale")

PLAYERS_SCHEMA = T.StructType(
    [
        T.StructField("player_id", T.StringType()),
        T.StructField("registration_date", T.DateType()),
        T.StructField("days_since_registration", T.IntegerType()),
        T.StructField("segment", T.StringType()),
        T.StructField("total_playtime_hours", T.DoubleType()),
        T.StructField("session_frequency_per_week", T.DoubleType()),
        T.StructField("avg_session_duration_min", T.DoubleType()),
        T.StructField("total_spending_usd", T.DoubleType()),
        T.StructField("days_since_last_login", T.IntegerType()),
        T.StructField("achievement_count", T.IntegerType()),
        T.StructField("friend_count", T.IntegerType()),
        T.StructField("chat_messages_sent", T.IntegerType()),
        T.StructField("in_game_purchases_count", T.IntegerType()),
        T.StructField("level_reached", T.IntegerType()),
        T.StructField("churn_probability", T.DoubleType()),
        T.StructField("churned_7day", T.IntegerType()),
        T.StructField("churned_30day", T.IntegerType()),
    ]
)
PLAYER_COLUMNS = tuple(f.name for f in PLAYERS_SCHEMA.fields)

# What each column of the player table means.
COLUMN_DESCRIPTIONS = {
    "player_id": "Identifier of the player",
    "registration_date": "Day on which the account was opened",
    "days_since_registration": "Age of the account in days at the snapshot",
    "segment": "Player segment: Casual, Regular, Hardcore or Whale",
    "total_playtime_hours": "Hours played over the account's lifetime",
    "session_frequency_per_week": "Sessions played per week",
    "avg_session_duration_min": "Mean length of a session in minutes",
    "total_spending_usd": "Money spent over the account's lifetime, in US dollars",
    "days_since_last_login": "Days without a login at the snapshot",
    "achievement_count": "Achievements earned, of 150",
    "friend_count": "Friends in the game",
    "chat_messages_sent": "Chat messages sent over the account's lifetime",
    "in_game_purchases_count": "Purchases made in the game",
    "level_reached": "Highest level reached, up to 100",
    "churn_probability": "Churn score stored with the export, from 0 to 1",
    "churned_7day": "Target of the short horizon: 1 after no login for 7 days or more, else 0",
    "churned_30day": "Target of the long horizon: 1 after no login for 30 days or more, else 0",
}

# The record a scoring request carries, in request order; counts are 64-bit.
RECORD_FIELDS = (
    ("player_id", T.StringType()),
    ("segment", T.StringType()),
    ("total_playtime_hours", T.DoubleType()),
    ("session_frequency_per_week", T.DoubleType()),
    ("avg_session_duration_min", T.DoubleType()),
    ("total_spending_usd", T.DoubleType()),
    ("in_game_purchases_count", T.LongType()),
    ("days_since_registration", T.LongType()),
    ("days_since_last_login", T.LongType()),
    ("achievement_count", T.LongType()),
    ("level_reached", T.LongType()),
    ("friend_count", T.LongType()),
    ("chat_messages_sent", T.LongType()),
)
RECORD_SCHEMA = T.StructType([T.StructField(n, t) for n, t in RECORD_FIELDS])

SCORE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("sent_at", T.TimestampType()),
    ]
    + [T.StructField(n, t) for n, t in RECORD_FIELDS]
)

BATCH_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("client", T.StringType()),
        T.StructField("players", T.ArrayType(RECORD_SCHEMA)),
    ]
)

SEGMENT_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("display_order", T.IntegerType()),
    ]
)

# The eleven raw measures that feed the model, in table order.
MEASURES = (
    "days_since_registration",
    "total_playtime_hours",
    "session_frequency_per_week",
    "avg_session_duration_min",
    "total_spending_usd",
    "days_since_last_login",
    "achievement_count",
    "friend_count",
    "chat_messages_sent",
    "in_game_purchases_count",
    "level_reached",
)

# The fourteen numeric player columns the exploration profiles cover.
NUMERIC_COLUMNS = MEASURES + ("churn_probability", "churned_7day", "churned_30day")

DOUBLE_MEASURES = (
    "total_playtime_hours",
    "session_frequency_per_week",
    "avg_session_duration_min",
    "total_spending_usd",
    "churn_probability",
)

LABELS = {"7day": "churned_7day", "30day": "churned_30day"}
HORIZONS = tuple(LABELS)
