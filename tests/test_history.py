"""Dated record versions and outcomes of served scores."""

import datetime as dt

import pytest

from helpers import players
from playerpulse.plans import history
from playerpulse.schema import BATCH_REQUESTS_SCHEMA, RECORD_SCHEMA, SCORE_REQUESTS_SCHEMA

GOOD = dict(player_id="P1", segment="Casual", total_playtime_hours=4.0, session_frequency_per_week=2.0, avg_session_duration_min=9.0,
            total_spending_usd=0.0, in_game_purchases_count=0, days_since_registration=50, days_since_last_login=1,
            achievement_count=3, level_reached=2, friend_count=1, chat_messages_sent=7)


def record(**changes):
    return tuple((GOOD | changes)[name] for name in RECORD_SCHEMA.names)


def requests(spark, rows):
    return spark.createDataFrame([(i, at, at, *record(**changes)) for i, at, changes in rows], SCORE_REQUESTS_SCHEMA)


def test_versions_follow_each_other(spark):
    start = dt.datetime(2026, 11, 1, 10)

    def at(hours):
        return start + dt.timedelta(hours=hours)

    sent = requests(spark, [
        (1, at(0), {}), (2, at(0.1), {}), (3, at(5), {}),                      # no change, even hours later
        (4, at(5.2), {"friend_count": 2}), (5, at(5.2), {"friend_count": 3}),  # one time: the larger id counts
        (6, at(6), {"friend_count": -1}), (7, at(9), {"friend_count": 4}),     # an invalid record starts nothing
        (8, at(1), {"player_id": None}), (9, at(1), {"player_id": "p1"})])
    listed = spark.createDataFrame([
        (1, at(9), "crm", [record(friend_count=5), None, record(friend_count=6)]), (2, at(30), "crm", None),
        (3, at(40), "crm", [record()])], BATCH_REQUESTS_SCHEMA)
    found = history.record_versions(history.dated_records(sent, listed)).orderBy("player_id", "valid_from").collect()
    assert [(r.player_id, r.valid_from, r.valid_to, r.source, r.friend_count) for r in found] == [
        ("P1", at(0), at(5.2), "score_requests", 1), ("P1", at(5.2), at(9), "score_requests", 3),
        ("P1", at(9), at(40), "batch_requests", 6), ("P1", at(40), None, "batch_requests", 1),
        ("p1", at(1), None, "score_requests", 1)]


def test_outcome_of_the_last_request_followed_long_enough(spark):
    day = dt.datetime(2026, 12, 20, 12)
    sent = requests(spark, [
        (1, day, {}), (2, day, {"friend_count": 9}), (3, dt.datetime(2026, 12, 25), {}),  # the last comes too late
        (4, day, {"player_id": "P2"}), (5, day, {"player_id": "P3"}), (6, day, {"player_id": "P4"}),
        (7, dt.datetime(2026, 12, 24, 23, 59), {"player_id": "P5", "level_reached": 0})])
    lines = players(spark, [dict(player_id=p, days_since_last_login=idle) for p, idle in
                            [("P1", 3), ("P1", 11), ("P2", 10), ("P3", -1), ("P4", None), ("P5", 20), ("P6", 20)]])
    found = history.last_requests(sent, lines).collect()
    # P1's last login was on the day of the request, P2's a day later.
    assert {(r.player_id, r.request_id, r.churned) for r in found} == {("P1", 2, 1), ("P2", 4, 0)}
    scored = spark.createDataFrame([("HIGH", 1, 0.8), ("HIGH", 0, 0.6), ("LOW", 0, 0.1)], "risk_level string, churned int, churn_prob_7day double")
    tiers = {r.risk_level: r for r in history.outcomes_by_tier(scored).collect()}
    assert (tiers["HIGH"].players, tiers["HIGH"].churned, tiers["HIGH"].churn_rate) == (2, 1, 0.5)
    assert tiers["HIGH"].mean_prob_7day == pytest.approx(0.7) and tiers["LOW"].churn_rate == 0
