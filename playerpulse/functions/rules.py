"""Rule-based columns: churn labels, derived progress, the model-free churn
score, risk tiers and recommended retention actions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playerpulse.functions.cleaning import clip, larger, round_half_up, smaller
from playerpulse.functions.features import m

# Achievement completion rate of a typical player of each segment.
SEGMENT_ACHIEVEMENT_RATE = {"Casual": 0.3, "Regular": 0.5, "Hardcore": 0.75, "Whale": 0.65}
# Base churn risk of each segment before behaviour is taken into account.
SEGMENT_BASE_CHURN = {"Casual": 0.35, "Regular": 0.20, "Hardcore": 0.10, "Whale": 0.08}

# Risk tiers by lower bound of the 7-day churn probability, highest first.
RISK_TIERS = ((0.8, "Critical"), (0.6, "High"), (0.3, "Medium"))
RISK_TIER_NAMES = ("Critical", "High", "Medium", "Low")

# Retention action codes in output order.
ACTION_CODES = (
    "win_back_offer",
    "daily_reward_push",
    "quest_streak",
    "vip_manager",
    "referral_bonus",
    "healthy",
)


def churn_label(horizon_days: int) -> Column:
    """1 when idle for at least ``horizon_days`` days, else 0; null when idle is unknown."""
    idle = F.col("days_since_last_login")
    return (
        F.when(idle.isNull(), F.lit(None).cast("int"))
        .when(idle >= F.lit(horizon_days), F.lit(1))
        .otherwise(F.lit(0))
    )


def segment_lookup(mapping: dict[str, float]) -> Column:
    """Value of the exact segment text in ``mapping``; null for any other segment."""
    seg = F.col("segment")
    out = None
    for name, value in mapping.items():
        cond = seg == F.lit(name)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out.otherwise(F.lit(None).cast("double"))


def _count(value: Column) -> Column:
    """A whole number as int; one too large in either direction becomes the nearest int."""
    return clip(value, -(2**31), 2**31 - 1).cast("int")


def derived_achievement_count(rate: Column | None = None) -> Column:
    rate = segment_lookup(SEGMENT_ACHIEVEMENT_RATE) if rate is None else rate
    return F.floor(rate * F.lit(150.0)).cast("int")


def derived_level_reached() -> Column:
    hours = m("hours")
    return _count(smaller(F.floor(hours / F.lit(2.0)).cast("double"), 100.0))


def derived_purchases_count() -> Column:
    spend = m("spend")
    return (
        F.when(spend.isNull(), F.lit(None).cast("int"))
        .when(spend == F.lit(0.0), F.lit(0))
        .otherwise(_count(larger(F.floor(spend / F.lit(15.0)).cast("double"), 1.0)))
    )


def rule_churn_score(rate: Column | None = None, noise: Column | None = None) -> Column:
    """Model-free churn score in [0, 0.95], rounded half up to 4 places.

    ``rate`` defaults to the achievement completion rate ach/150; ``noise`` is
    an optional additive term applied before clipping.
    """
    rate = m("ach") / F.lit(150.0) if rate is None else rate
    engagement = smaller(
        m("freq") / F.lit(14.0) * F.lit(0.3)
        + m("dur") / F.lit(120.0) * F.lit(0.2)
        + m("hours") / F.lit(200.0) * F.lit(0.2)
        + rate * F.lit(0.15)
        + smaller(m("friends") / F.lit(20.0), 1.0) * F.lit(0.15),
        1.0,
    )
    base = segment_lookup(SEGMENT_BASE_CHURN)
    idle, age = m("idle"), m("age")
    new_player = F.when(age.isNull(), F.lit(None).cast("double")).when(
        age < F.lit(30.0), F.lit(0.15)
    ).otherwise(F.lit(0.0))
    score = (
        base
        + smaller(idle / F.lit(14.0) * F.lit(0.5), 0.5)
        + new_player
        - engagement * F.lit(0.3)
        - smaller(m("spend") / F.lit(500.0) * F.lit(0.2), 0.2)
    )
    if noise is not None:
        score = score + noise
    return round_half_up(clip(score, 0.0, 0.95), 4)


def risk_level(prob: Column) -> Column:
    """Critical >= 0.8, High >= 0.6, Medium >= 0.3, else Low; null probability gives null."""
    p = F.nanvl(prob.cast("double"), F.lit(None).cast("double"))
    out = F.when(p.isNull(), F.lit(None).cast("string"))
    for bound, name in RISK_TIERS:
        out = out.when(p >= F.lit(bound), F.lit(name))
    return out.otherwise(F.lit("Low"))


def recommended_actions(prob: Column) -> Column:
    """Ordered retention action codes; ``[healthy]`` when no rule holds."""
    idle, freq, spend, friends = m("idle"), m("freq"), m("spend"), m("friends")
    p = F.nanvl(prob.cast("double"), F.lit(None).cast("double"))
    fired = F.array_compact(
        F.array(
            F.when(idle > F.lit(7.0), F.lit("win_back_offer")),
            F.when((idle > F.lit(3.0)) & (idle <= F.lit(7.0)), F.lit("daily_reward_push")),
            F.when(freq < F.lit(3.0), F.lit("quest_streak")),
            F.when((spend > F.lit(50.0)) & (p > F.lit(0.5)), F.lit("vip_manager")),
            F.when(friends < F.lit(3.0), F.lit("referral_bonus")),
        )
    )
    return F.when(F.size(fired) == F.lit(0), F.array(F.lit("healthy"))).otherwise(fired)
