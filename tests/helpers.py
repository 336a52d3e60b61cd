"""Small builders of player tables for tests."""

from __future__ import annotations

import datetime as dt

from playerpulse.schema import PLAYER_COLUMNS, PLAYERS_SCHEMA

# An example record of a Regular player.
WORKED = dict(
    player_id="P1234",
    registration_date=dt.date(2026, 11, 1),
    days_since_registration=60,
    segment="Regular",
    total_playtime_hours=45.5,
    session_frequency_per_week=5.2,
    avg_session_duration_min=38.5,
    total_spending_usd=29.99,
    days_since_last_login=2,
    achievement_count=42,
    friend_count=12,
    chat_messages_sent=156,
    in_game_purchases_count=3,
    level_reached=28,
    churn_probability=0.1535,
    churned_7day=0,
    churned_30day=0,
)


def player(**overrides) -> tuple:
    row = dict(WORKED)
    row.update(overrides)
    return tuple(row[c] for c in PLAYER_COLUMNS)


def players(spark, rows: list[dict]):
    return spark.createDataFrame([player(**r) for r in rows], PLAYERS_SCHEMA)
