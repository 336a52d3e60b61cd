"""Engineered features: the worked record, boundaries and missing values."""

import math

import pytest
from pyspark.sql import functions as F

from helpers import players
from playerpulse.functions import features as fx
from playerpulse.functions import rules
from playerpulse.operators import features as feat


def one(df, col):
    return df.select(col).first()[0]


def test_worked_record_groups(spark):
    df = players(spark, [{}])
    out = feat.engineer_features(df)
    row = out.first().asDict()
    expected = {
        "engagement_score": 29.994048, "play_intensity": 0.745902, "session_consistency": 0.742857,
        "achievement_velocity": 0.903226, "recency_score": 0.751477,
        "spending_per_hour": 0.644946, "spending_per_session": 0.658088, "purchase_frequency": 0.313433,
        "avg_transaction_value": 7.4975, "social_score": 381.059758, "chat_per_friend": 12.0,
        "social_ratio": 0.258065, "leveling_speed": 0.602151, "achievement_completion_rate": 0.28,
        "progression_score": 28.0, "inactivity_risk": 0.248523, "activity_decay": 0.032787,
        "expected_next_login": 1.320755, "engagement_spending_ratio": 0.967862,
        "activity_consistency": 1.537162, "progression_balance": 1.448276,
    }
    for name, value in expected.items():
        assert row[name] == pytest.approx(value, abs=1e-6), name
    assert row["is_spender"] == 1 and row["spending_tier"] == "Dolphin"
    assert row["is_social"] == 1
    assert row["lifecycle_stage"] == "Established" and row["last_login_bucket"] == "Recent"
    assert row["overdue_for_login"] == 1
    # Engagement is just under 30, so the low-engagement flag is raised.
    assert row["risk_low_engagement"] == 1
    assert [row[c] for c in ("risk_inactive", "risk_declining", "risk_no_friends", "risk_no_spending",
                             "risk_short_sessions")] == [0, 0, 0, 0, 0]
    assert row["total_risk_flags"] == 1 and row["high_risk"] == 0
    assert row["segment_encoded"] == 0 and row["above_segment_avg"] == 0
    assert row["spending_vs_segment"] == pytest.approx(0.0)


def test_worked_record_rules(spark):
    df = players(spark, [{}])
    assert one(df.select(rules.rule_churn_score().alias("s")), "s") == pytest.approx(0.1535)
    assert one(df.select(rules.recommended_actions(F.col("churn_probability")).alias("a")), "a") == ["healthy"]


@pytest.mark.parametrize(
    "spend,tier",
    [(0.0, "Non-Spender"), (10.0, "Minnow"), (10.01, "Dolphin"), (50.0, "Dolphin"), (100.0, "Whale"),
     (1000.0, "Mega-Whale"), (1000.01, None), (-0.5, None)],
)
def test_spending_tier_bounds(spark, spend, tier):
    df = players(spark, [{"total_spending_usd": spend}]).select(dict(fx.spending_columns())["spending_tier"].alias("t"))
    assert one(df, "t") == tier


@pytest.mark.parametrize(
    "age,stage",
    [(0, None), (7, "New"), (8, "Early"), (30, "Early"), (90, "Established"), (180, "Veteran"), (365, "Loyal"),
     (366, None)],
)
def test_lifecycle_bounds(spark, age, stage):
    df = players(spark, [{"days_since_registration": age}])
    assert one(df.select(dict(fx.time_columns())["lifecycle_stage"].alias("s")), "s") == stage


@pytest.mark.parametrize(
    "idle,bucket",
    [(0, "Today/Yesterday"), (1, "Today/Yesterday"), (3, "Recent"), (7, "Week"), (14, "2-Weeks"), (30, "Month"),
     (31, "Long-Inactive"), (366, None)],
)
def test_login_bucket_bounds(spark, idle, bucket):
    df = players(spark, [{"days_since_last_login": idle}])
    assert one(df.select(dict(fx.time_columns())["last_login_bucket"].alias("b")), "b") == bucket


def test_idle_seven_is_churned_but_not_flagged(spark):
    df = players(spark, [{"days_since_last_login": 7}])
    row = df.select(
        rules.churn_label(7).alias("c"),
        dict(fx.risk_columns())["risk_inactive"].alias("f"),
        rules.recommended_actions(F.col("churn_probability")).alias("a"),
    ).first()
    assert row["c"] == 1 and row["f"] == 0 and row["a"] == ["daily_reward_push"]


def test_engagement_sum_not_capped_per_term(spark):
    df = players(spark, [{"session_frequency_per_week": 28.0, "avg_session_duration_min": 0.0,
                          "total_playtime_hours": 0.0, "achievement_count": 0}])
    assert one(df.select(fx.engagement_score().alias("e")), "e") == pytest.approx(50.0)


def test_social_flag_is_strict(spark):
    df = players(spark, [{"friend_count": 5, "chat_messages_sent": 50}])
    assert one(df.select(dict(fx.social_columns())["is_social"].alias("s")), "s") == 0


def test_missing_inputs(spark):
    df = players(spark, [{"total_playtime_hours": float("nan"), "friend_count": None, "days_since_registration": -1}])
    row = feat.engineer_features(df).first().asDict()
    assert row["engagement_score"] is None
    assert row["play_intensity"] is None  # division by zero (age + 1 = 0)
    assert row["social_score"] is None
    assert row["is_social"] == 1  # chats > 50 still holds
    assert row["risk_no_friends"] == 0
    assert row["leveling_speed"] is None and row["fast_progressor"] == 0


def test_actions_example(spark):
    df = players(spark, [{"days_since_last_login": 8, "session_frequency_per_week": 1.0, "total_spending_usd": 51.0,
                          "friend_count": 0, "churn_probability": 0.51}])
    acts = one(df.select(rules.recommended_actions(F.col("churn_probability")).alias("a")), "a")
    assert acts == ["win_back_offer", "quest_streak", "vip_manager", "referral_bonus"]


@pytest.mark.parametrize("p,tier", [(0.29996, "Low"), (0.3, "Medium"), (0.6, "High"), (0.8, "Critical"),
                                    (float("nan"), None)])
def test_risk_tiers(spark, p, tier):
    df = spark.createDataFrame([(p,)], "p double")
    assert one(df.select(rules.risk_level(F.col("p")).alias("t")), "t") == tier


def test_segment_codes_follow_code_points(spark):
    rows = [{"segment": s} for s in ["Whale", "Casual", "Regular", "Hardcore", " Casual", None]]
    out = feat.add_segment_features(players(spark, rows)).select("segment", "segment_encoded").collect()
    codes = {r["segment"]: r["segment_encoded"] for r in out}
    assert codes == {" Casual": 0, "Casual": 1, "Hardcore": 2, "Regular": 3, "Whale": 4, None: None}


def test_fitted_statistics_are_reused(spark):
    train = players(spark, [{"level_reached": lv, "total_playtime_hours": 10.0} for lv in range(1, 9)])
    stats = feat.fit_feature_stats(train)
    single = players(spark, [{"level_reached": 8, "total_playtime_hours": 10.0}])
    alone = feat.engineer_features(single, stats).first()["fast_progressor"]
    beside = feat.engineer_features(single.unionByName(train), stats).where("level_reached = 8").first()["fast_progressor"]
    assert alone == beside == 1
    assert math.isclose(stats.leveling_p75, 6.25 / 11.0)


def test_feature_transform_has_no_shuffle_or_python(spark, medium_dir):
    from playerpulse.sources.tables import players_in

    df = players_in(spark, medium_dir)
    stats = feat.fit_feature_stats(df)
    plan = feat.engineer_player_table(df, stats)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.replace("BroadcastExchange", "")
    assert "Python" not in plan and "ArrowEval" not in plan


def test_flagship_plan_prunes_and_aggregates_before_shuffle(spark, medium_dir):
    from playerpulse.plans import snapshot

    df = snapshot.segment_risk_summary(spark, medium_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "ReadSchema" in line]
    assert scan and all("player_id" not in line and "churn_probability" not in line for line in scan)
    assert "partial_count" in plan
