"""Current records, survival, rising risk and score drift, with results worked out by hand."""

import datetime as dt

import numpy as np
import pytest

from helpers import players
from playerpulse.plans import drift, escalations
from playerpulse.schema import MEASURES
from playerpulse.sources.tables import players_in, score_requests_in


def test_rising_tiers_within_and_between_hours(spark):
    start = dt.datetime(2026, 11, 1, 10, 58)
    tiers = ["Low", "High", "High", "Medium", "Critical"]
    scores = [(i, start + dt.timedelta(minutes=i), "A", 0.1 * i, t) for i, t in enumerate(tiers)]
    # Equal arrival times go by request id; a first request and one without a player rise from nothing.
    scores += [(11, start, "B", 0.9, "Critical"), (10, start, "B", 0.1, "Low"),
               (20, start, None, 0.1, "Low"), (21, start, None, 0.9, "High")]
    frame = spark.createDataFrame(
        scores, "request_id bigint, received_at timestamp, player_id string, churn_score double, risk_level string")
    rows = escalations.tier_rises(frame).orderBy("request_id").collect()
    assert [(r.request_id, r.previous_request_id, r.previous_risk_level, r.risk_level) for r in rows] == [
        (1, 0, "Low", "High"), (4, 3, "Medium", "Critical"), (11, 10, "Low", "Critical")]


def test_daily_score_shift(spark):
    first, second = dt.datetime(2026, 11, 1, 23, 59), dt.datetime(2026, 11, 2)
    scored = spark.createDataFrame([(first, 0.1, 0.2), (first, 0.9, 0.4), (second, 0.1, 0.1)],
                                   "received_at timestamp, prob_7day double, prob_30day double")
    baseline = spark.createDataFrame([(0.1, 0.1), (0.2, 0.3)], "prob_7day double, prob_30day double")
    days = drift.daily_score_shift(scored, baseline).orderBy("arrival_day").collect()
    assert [(d.requests, d.low_share, d.critical_share, d.tier_shift) for d in days] == [(2, 0.5, 0.5, 0.5), (1, 1.0, 0.0, 0.0)]
    assert days[0].mean_prob_30day == pytest.approx(0.3) and days[0].train_mean_prob_30day == pytest.approx(0.2)
    assert days[0].train_low_share == 1.0


def test_daily_input_shift(spark):
    day = dt.datetime(2026, 11, 1, 12)
    lines = players(spark, [dict(level_reached=v, friend_count=None, total_spending_usd=float("nan")) for v in (2, 3)])
    requests = players(spark, [dict(level_reached=v, total_spending_usd=s) for v, s in ((1, 1.0), (2, None))])
    found = drift.daily_input_shift(requests.selectExpr("*", f"timestamp'{day}' as received_at"), lines)
    rows = {r.measure: r for r in found.collect()}
    assert set(rows) == set(MEASURES) and {r.arrival_day for r in rows.values()} == {day.date()}
    assert rows["level_reached"][2:] == (2, 0.0, 0.0, 0.5)
    assert rows["friend_count"][2:] == (2, 0.0, 1.0, None)
    assert rows["total_spending_usd"][2:] == (2, 0.5, 1.0, None)
    assert rows["total_playtime_hours"].ks_distance == 0.0


def test_input_distances_equal_a_search_over_all_values(spark, small_dir):
    lines, requests = players_in(spark, small_dir), score_requests_in(spark, small_dir).dropDuplicates(["request_id"])
    found = {(r.arrival_day, r.measure): r for r in drift.daily_input_shift(requests, lines, ranges=5).collect()}
    base = lines.select(*MEASURES).toPandas()
    sent = requests.select("received_at", *MEASURES).toPandas()
    days = sent.groupby(sent["received_at"].dt.date)
    assert len(found) == len(days) * len(MEASURES)
    for day, sent in days:
        for measure in MEASURES:
            a, b = (np.sort(t[measure].dropna().to_numpy(float)) for t in (sent, base))
            row = found[day, measure]
            assert row.requests == len(sent) and row.missing_share == pytest.approx(1 - len(a) / len(sent))
            at = np.concatenate([a, b])
            gaps = np.abs(np.searchsorted(a, at, "right") / max(len(a), 1) - np.searchsorted(b, at, "right") / len(b))
            assert row.ks_distance == (pytest.approx(gaps.max()) if len(a) else None)
