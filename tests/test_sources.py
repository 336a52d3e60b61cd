"""CSV round trip and validation of records and batches."""

import datetime as dt
import math


from helpers import player
from playerpulse.functions.validation import record_errors
from playerpulse.schema import PLAYERS_SCHEMA, RECORD_FIELDS
from playerpulse.sources.tables import read_players, write_players


def test_csv_round_trip_keeps_odd_values(spark, scratch):
    rows = [
        player(player_id=" P1 ", segment="Casual\t"),
        player(player_id="P2", segment=""),
        player(player_id="P3", segment=None, total_playtime_hours=float("nan")),
        player(player_id="P4", segment='Ré"gular, x', total_spending_usd=float("inf")),
        player(player_id="P5", registration_date=None, days_since_last_login=None, churned_7day=None),
        player(player_id="P5", registration_date=None, days_since_last_login=None, churned_7day=None),
    ]
    df = spark.createDataFrame(rows, PLAYERS_SCHEMA)
    write_players(df.repartition(3), f"{scratch}/csv", fmt="csv")
    back = read_players(spark, f"{scratch}/csv", fmt="csv")

    def key(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else repr(v) for v in r)

    assert sorted(map(key, back.collect())) == sorted(map(key, df.collect()))


def record(**kw):
    base = dict(player_id="P1", segment="Casual", total_playtime_hours=1.0, session_frequency_per_week=1.0,
                avg_session_duration_min=1.0, total_spending_usd=0.0, in_game_purchases_count=0,
                days_since_registration=1, days_since_last_login=0, achievement_count=0, level_reached=1,
                friend_count=0, chat_messages_sent=0)
    base.update(kw)
    return tuple(base[n] for n, _ in RECORD_FIELDS)


def test_record_rules_and_order(spark):
    schema = ", ".join(f"{n} {t.simpleString()}" for n, t in RECORD_FIELDS)
    df = spark.createDataFrame(
        [record(), record(level_reached=0, segment="casual"), record(session_frequency_per_week=50.1,
                                                                     achievement_count=151, days_since_registration=0),
         record(total_playtime_hours=float("nan"), friend_count=None), record(session_frequency_per_week=50.0,
                                                                                  achievement_count=150)],
        schema,
    )
    errs = [r.e for r in df.select(record_errors().alias("e")).collect()]
    assert errs == [[], ["segment", "level_reached"],
                    ["session_frequency_per_week", "days_since_registration", "achievement_count"],
                    ["total_playtime_hours", "friend_count"], []]
