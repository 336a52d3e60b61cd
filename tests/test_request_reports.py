"""Reports on requests and batches, running statistics and stay forecasts, against plain versions of each."""

import datetime as dt
import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import players
from playerpulse.functions import features as fx
from playerpulse.functions.validation import VALIDATED_FIELDS
from playerpulse.operators.features import fit_feature_stats
from playerpulse.plans import batches, forecast, running_stats
from playerpulse.schema import BATCH_REQUESTS_SCHEMA, RECORD_SCHEMA, SCORE_REQUESTS_SCHEMA
from playerpulse.sources.tables import players_in, table_path
from playerpulse.streaming import requests as rq
from playerpulse.streaming import silence

GOOD = dict(player_id="P1", segment="Casual", total_playtime_hours=4.0, session_frequency_per_week=2.0, avg_session_duration_min=9.0,
            total_spending_usd=0.0, in_game_purchases_count=0, days_since_registration=50, days_since_last_login=1,
            achievement_count=3, level_reached=2, friend_count=1, chat_messages_sent=7)
START = dt.datetime(2026, 11, 1)


def record(**changes):
    return tuple((GOOD | changes)[name] for name in RECORD_SCHEMA.names)


def test_field_sets_equal_a_count_of_every_set(spark, scratch):
    rng = random.Random(8)
    bad = dict(segment="x", friend_count=-1, level_reached=0, achievement_count=None)
    rows, failing = [], []
    for i in range(60):
        client = rng.choice(["crm", None, "ops"])
        faults = [[n for n in bad if rng.random() < 0.4] for _ in range(rng.randint(0, 5))]
        sent = [record(**{n: bad[n] for n in f}) for f in faults]
        if i % 20 == 0:
            sent, faults = [*sent, None], [*faults, VALIDATED_FIELDS]
        rows.append((i, START, client, sent if i % 7 else None))
        failing += [(client, set(f)) for f in faults] if i % 7 else []
    spark.createDataFrame(rows, BATCH_REQUESTS_SCHEMA).write.parquet(table_path(scratch, "batch_requests"))
    expected = {}
    for client in ("crm", None, "ops"):
        own = [f for c, f in failing if c == client]
        for size in range(2, 13):
            for names in combinations(VALIDATED_FIELDS, size):
                if n := sum(f.issuperset(names) for f in own):
                    chance = np.prod([sum(name in f for f in own) / len(own) for name in names])
                    expected[client, ",".join(names)] = n, n / len(own) / chance
    found = batches.rejection_patterns(spark, scratch).collect()
    assert len(found) == len(expected)
    for r in found:
        assert (r.records, r.lift) == pytest.approx(expected[r.client, r.fields])


def test_changes_since_the_last_request(spark, scratch, monkeypatch):
    rng = random.Random(9)

    def moment():
        return START + dt.timedelta(minutes=30 * rng.randint(0, 60))

    def made(**more):
        return record(player_id=rng.choice(["P1", "P1", "P1", "P2", "", None]), friend_count=rng.choice([-1, 1, 2]),
                      level_reached=rng.randint(1, 2), **more)

    requests = [(i, moment(), None, *made()) for i in range(150)]
    submitted = [(i, moment(), "crm", [made() for _ in range(5)]) for i in range(40)]
    spark.createDataFrame(requests + requests[:9], SCORE_REQUESTS_SCHEMA).write.parquet(table_path(scratch, "score_requests"))
    spark.createDataFrame(submitted, BATCH_REQUESTS_SCHEMA).write.parquet(table_path(scratch, "batch_requests"))

    names = RECORD_SCHEMA.names
    expected = {}
    for batch, at, _, records in submitted:
        for position, r in enumerate(records, 1):
            r = dict(zip(names, r))
            if r["friend_count"] < 0:
                continue
            earlier = [(t, i, dict(zip(names, rest))) for i, t, _, *rest in requests if t < at]
            earlier = [e for e in earlier if e[2]["player_id"] == r["player_id"] is not None and e[2]["friend_count"] >= 0]
            t, i, last = max(earlier, key=lambda e: e[:2], default=(None, None, None))
            expected[batch, position] = i, t, [n for n in VALIDATED_FIELDS if last[n] != r[n]] if last else None
    found = batches.batch_record_changes(spark, scratch).collect()
    assert {(r.batch_id, r.position): (r.last_request_id, r.last_received_at, r.changed_fields) for r in found} == expected
    assert len(found) == len(expected) and any(v[0] is None for v in expected.values())
    for r in found:
        assert r.risk_level and (r.last_risk_level is None) == (r.last_churn_score is None) == (r.last_request_id is None)


def test_portions_add_up_to_a_full_scan(spark, small_dir, scratch):
    lines = players_in(spark, small_dir)
    for portion in (0, 1, 2, 1):  # one is delivered twice
        running_stats.add_portion(lines.where(F.pmod(F.hash("player_id"), F.lit(3)) == portion), portion, f"{scratch}/parts")
    found = {r.segment: r for r in running_stats.current_stats(spark, f"{scratch}/parts").collect()}
    whole = fit_feature_stats(lines)
    counts = {r.segment: r["count"] for r in lines.groupBy("segment").count().collect()}
    assert {s: r.lines for s, r in found.items()} == counts
    for r in whole.segments.collect():
        own = found[r.segment]
        assert own.segment_encoded == r.segment_code
        assert own.mean_engagement_score == pytest.approx(r.segment_mean_engagement)
        assert own.mean_spending_usd == pytest.approx(r.segment_mean_spend)
    speeds = sorted(r[0] for r in lines.select(fx.leveling_speed()).collect() if r[0] is not None)
    p75 = found["Casual"].leveling_speed_p75
    ranks = np.searchsorted(speeds, p75, "left"), np.searchsorted(speeds, p75, "right")
    assert ranks[0] - 0.005 * len(speeds) - 1 <= 0.75 * (len(speeds) - 1) <= ranks[1] + 0.005 * len(speeds) + 1


def test_weighted_outcomes_follow_the_survival_curve(spark):
    rng = random.Random(10)
    rows = [(rng.randint(0, 20), rng.random() < 0.5) for _ in range(300)]
    lines = spark.createDataFrame(rows, "stay_days bigint, ended boolean")
    for days in (5, 12):
        survival = 1.0
        for day in range(days + 1):
            at_risk = sum(t >= day for t, _ in rows)
            survival *= 1 - sum(t == day and ended for t, ended in rows) / at_risk
        known = forecast.known_outcomes(lines, days).agg(F.sum(F.col("weight") * F.col("label")), F.sum("weight")).first()
        assert known[0] / len(rows) == pytest.approx(survival)
        assert known[1] == pytest.approx(len(rows))


def test_stay_runs_from_the_first_valid_request(spark):
    requests = spark.createDataFrame([
        (1, START + dt.timedelta(days=2), None, *record(player_id="A")), (2, START, None, *record(player_id="A", friend_count=-1)),
        (3, START + dt.timedelta(days=1, hours=5), None, *record(player_id="A", friend_count=9)), (4, START, None, *record(player_id=None)),
        (5, START, None, *record(player_id="B")), (6, START, None, *record(player_id="C"))], SCORE_REQUESTS_SCHEMA)
    known = players(spark, [dict(player_id="A", days_since_last_login=3), dict(player_id="A", days_since_last_login=10),
                            dict(player_id="B", days_since_last_login=70), dict(player_id="C", days_since_last_login=None)])
    found = {r.player_id: r for r in forecast.stays(forecast.first_records(requests), known).collect()}
    assert set(found) == {"A", "B"}
    assert (found["A"].friend_count, found["A"].stay_days, found["A"].ended) == (9, 49, False)
    assert (found["B"].stay_days, found["B"].ended) == (0, True)


def test_alerts_are_the_same_for_any_batching_and_after_restarts(spark, scratch):
    rng = random.Random(11)
    times = sorted(START + dt.timedelta(hours=rng.randint(0, 40 * 24)) for _ in range(300))
    rows = [(i, t, None, *record(player_id=rng.choice(["A", "B", "C", "D", "unknown", None]), friend_count=rng.choice([1, 1, 1, -1]),
                                 days_since_last_login=rng.randint(0, 12))) for i, t in enumerate(times)]
    known = players(spark, [dict(player_id=p) for p in "ABCD"])
    epoch = dt.date(1970, 1, 1)
    reports = [(r[3], (r[1].date() - epoch).days, (r[1].date() - epoch).days - r[3 + RECORD_SCHEMA.names.index("days_since_last_login")])
               for r in rows if r[3] in list("ABCD") and r[3 + RECORD_SCHEMA.names.index("friend_count")] > 0]
    end, expected = (times[-1].date() - epoch).days, set()
    for player, _, login in reports:
        alert = max(login + 7, min(d for p, d, x in reports if (p, x) == (player, login)))
        if alert < end and not any(p == player and d <= alert and x > login for p, d, x in reports):
            expected.add((player, epoch + dt.timedelta(alert), alert - login))
    assert len(expected) > 10

    for cuts in ([300], [100, 101, 220, 300]):
        inbox = f"{scratch}/{len(cuts)}"
        os.makedirs(inbox)
        paths = rq.StreamPaths(f"{inbox}-job")
        begin = 0
        for cut in cuts:  # every run ends and goes on from its checkpoint; its first line is a retried copy
            part = spark.createDataFrame(rows[max(begin - 1, 0): cut], SCORE_REQUESTS_SCHEMA).coalesce(1)
            part.write.mode("append").parquet(inbox)
            silence.start_silence_alerts(rq.read_request_stream(spark, inbox), known, paths).awaitTermination()
            begin = cut
        found = [tuple(r) for r in rq.read_batches(spark, paths.output("alerts"), silence.ALERT_SCHEMA).collect()]
        assert sorted(found) == sorted(expected)


def test_alert_work_does_not_grow_with_a_call_for_each_player(spark, scratch, monkeypatch):
    monkeypatch.setattr(silence, "SHARDS", 4)
    calls = spark.sparkContext.accumulator(0)
    follow = silence.follow_players

    def counted(key, batches, state):
        calls.add(1)
        return follow(key, batches, state)

    monkeypatch.setattr(silence, "follow_players", counted)
    names = [f"P{i}" for i in range(500)]
    rows = [(i, START, None, *record(player_id=p, days_since_last_login=i % 7)) for i, p in enumerate(names)]
    rows.append((500, START + dt.timedelta(days=20), None, *record(player_id=None)))
    spark.createDataFrame(rows, SCORE_REQUESTS_SCHEMA).coalesce(1).write.parquet(f"{scratch}/inbox")
    paths = rq.StreamPaths(f"{scratch}/job")
    known = players(spark, [dict(player_id=p) for p in names])
    silence.start_silence_alerts(rq.read_request_stream(spark, f"{scratch}/inbox"), known, paths).awaitTermination()
    found = rq.read_batches(spark, paths.output("alerts"), silence.ALERT_SCHEMA).collect()
    assert sorted((r.player_id, (r.alert_day - START.date()).days, r.idle_days) for r in found) == sorted(
        (p, 7 - i % 7, 7) for i, p in enumerate(names))
    assert 0 < calls.value <= 3 * 4


def test_last_requests_are_found_without_a_sorting_aggregate(spark):
    requests = spark.createDataFrame([("A", START, (2, 5)), ("A", START, (1, 6)), ("A", START + dt.timedelta(days=2), (3, 7)), ("B", START, (4, 8))],
                                     "player_id string, at timestamp, last struct<request_id: int, level: int>")
    asked = [("A", START), ("A", START + dt.timedelta(minutes=1)), ("A", START + dt.timedelta(days=1)), ("A", START + dt.timedelta(days=3)), ("C", START)]
    found = batches.last_before(spark.createDataFrame(asked, "player_id string, at timestamp"), requests)
    assert {(r.player_id, r.at - START): r.last and tuple(r.last) for r in found.collect()} == {
        (player, at - START): last for (player, at), last in zip(asked, [None, (2, 5), (2, 5), (3, 7), None], strict=True)}
    # It would sort every request with all of its fields in the tasks that read them.
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
