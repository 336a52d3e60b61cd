"""Column expressions of the engineered churn features.

Each group function returns the group's output columns, in order, as
``(name, Column)`` pairs computed from the raw measures of a player line or of
a scoring record. Every raw double goes through :func:`present`, so NaN counts
as missing; a missing input makes a numeric feature null, a division by zero
gives null, and a flag whose condition cannot be decided is 0.

The operation order follows the feature definitions term by term, because
flags compare these doubles against thresholds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playerpulse.functions.cleaning import clip, flag, present, ratio

# Short names of the raw measures.
SHORT = {
    "age": "days_since_registration",
    "hours": "total_playtime_hours",
    "freq": "session_frequency_per_week",
    "dur": "avg_session_duration_min",
    "spend": "total_spending_usd",
    "idle": "days_since_last_login",
    "ach": "achievement_count",
    "friends": "friend_count",
    "chats": "chat_messages_sent",
    "buys": "in_game_purchases_count",
    "level": "level_reached",
}


def m(short: str) -> Column:
    """A raw measure by short name, as a double with NaN turned into null."""
    return present(F.col(SHORT[short]).cast("double"))


# Spending tier: right-closed bins of spend with their labels.
SPENDING_TIERS = (
    (-0.01, 0.0, "Non-Spender"),
    (0.0, 10.0, "Minnow"),
    (10.0, 50.0, "Dolphin"),
    (50.0, 100.0, "Whale"),
    (100.0, 1000.0, "Mega-Whale"),
)
# Lifecycle stage: right-closed bins of account age in days.
LIFECYCLE_STAGES = (
    (0.0, 7.0, "New"),
    (7.0, 30.0, "Early"),
    (30.0, 90.0, "Established"),
    (90.0, 180.0, "Veteran"),
    (180.0, 365.0, "Loyal"),
)
# Last-login bucket: right-closed bins of idle days.
LOGIN_BUCKETS = (
    (-1.0, 1.0, "Today/Yesterday"),
    (1.0, 3.0, "Recent"),
    (3.0, 7.0, "Week"),
    (7.0, 14.0, "2-Weeks"),
    (14.0, 30.0, "Month"),
    (30.0, 365.0, "Long-Inactive"),
)


def right_closed_bins(c: Column, bins) -> Column:
    """Label of the (lo, hi] bin holding the value; null outside every bin."""
    out = None
    for lo, hi, label in bins:
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(None).cast("string"))


def engagement_score() -> Column:
    """freq/14*25 + dur/120*25 + hours/200*25 + ach/150*25, the sum clipped to [0, 100]."""
    raw = (
        m("freq") / F.lit(14.0) * F.lit(25.0)
        + m("dur") / F.lit(120.0) * F.lit(25.0)
        + m("hours") / F.lit(200.0) * F.lit(25.0)
        + m("ach") / F.lit(150.0) * F.lit(25.0)
    )
    return clip(raw, 0.0, 100.0)


def engagement_columns() -> list[tuple[str, Column]]:
    return [
        ("engagement_score", engagement_score()),
        ("play_intensity", ratio(m("hours"), m("age") + F.lit(1.0))),
        ("session_consistency", m("freq") / F.lit(7.0)),
        ("achievement_velocity", ratio(m("ach"), m("hours") + F.lit(1.0))),
        ("recency_score", F.exp(-m("idle") / F.lit(7.0))),
    ]


def spending_columns() -> list[tuple[str, Column]]:
    spend = m("spend")
    return [
        ("spending_per_hour", ratio(spend, m("hours") + F.lit(1.0))),
        (
            "spending_per_session",
            ratio(spend, m("freq") * (m("age") / F.lit(7.0)) + F.lit(1.0)),
        ),
        ("purchase_frequency", ratio(m("buys"), m("age") / F.lit(7.0) + F.lit(1.0))),
        ("avg_transaction_value", ratio(spend, m("buys") + F.lit(1.0))),
        ("is_spender", flag(spend > F.lit(0.0))),
        ("spending_tier", right_closed_bins(spend, SPENDING_TIERS)),
    ]


def social_columns() -> list[tuple[str, Column]]:
    friends, chats = m("friends"), m("chats")
    return [
        ("social_score", F.log1p(friends) * F.lit(50.0) + F.log1p(chats) * F.lit(50.0)),
        ("chat_per_friend", ratio(chats, friends + F.lit(1.0))),
        ("social_ratio", ratio(friends, m("hours") + F.lit(1.0))),
        ("is_social", flag((friends > F.lit(5.0)) | (chats > F.lit(50.0)))),
    ]


def leveling_speed() -> Column:
    return ratio(m("level"), m("hours") + F.lit(1.0))


def progression_columns(leveling_p75: Column) -> list[tuple[str, Column]]:
    """Progression features; ``leveling_p75`` is the fitted 75th percentile of leveling_speed."""
    completion = m("ach") / F.lit(150.0)
    return [
        ("leveling_speed", leveling_speed()),
        ("achievement_completion_rate", completion),
        ("progression_score", m("level") / F.lit(100.0) * F.lit(60.0) + completion * F.lit(40.0)),
        ("fast_progressor", flag(leveling_speed() > leveling_p75)),
    ]


def time_columns() -> list[tuple[str, Column]]:
    idle = m("idle")
    expected = ratio(F.lit(7.0), m("freq") + F.lit(0.1))
    return [
        ("lifecycle_stage", right_closed_bins(m("age"), LIFECYCLE_STAGES)),
        ("inactivity_risk", F.lit(1.0) - F.exp(-idle / F.lit(7.0))),
        ("activity_decay", ratio(idle, m("age") + F.lit(1.0))),
        ("last_login_bucket", right_closed_bins(idle, LOGIN_BUCKETS)),
        ("expected_next_login", expected),
        ("overdue_for_login", flag(idle > expected)),
    ]


def behaviour_change_columns() -> list[tuple[str, Column]]:
    sessions = m("freq") * (m("age") / F.lit(7.0))
    return [
        ("engagement_spending_ratio", ratio(engagement_score(), m("spend") + F.lit(1.0))),
        (
            "activity_consistency",
            ratio(m("hours"), sessions * m("dur") / F.lit(60.0) + F.lit(1.0)),
        ),
        ("progression_balance", ratio(m("ach"), m("level") + F.lit(1.0))),
    ]


# Risk-flag thresholds: (flag, condition on the cleaned inputs).
def risk_flag_conditions() -> list[tuple[str, Column]]:
    return [
        ("risk_inactive", m("idle") > F.lit(7.0)),
        ("risk_low_engagement", engagement_score() < F.lit(30.0)),
        ("risk_declining", m("freq") < F.lit(2.0)),
        ("risk_no_friends", m("friends") < F.lit(3.0)),
        ("risk_no_spending", m("spend") == F.lit(0.0)),
        ("risk_short_sessions", m("dur") < F.lit(15.0)),
    ]


def total_risk_flags() -> Column:
    total = None
    for _, cond in risk_flag_conditions():
        total = flag(cond) if total is None else total + flag(cond)
    return total.cast("int")


def high_risk() -> Column:
    return flag(total_risk_flags() >= F.lit(3))


def risk_columns() -> list[tuple[str, Column]]:
    flags = [(name, flag(cond)) for name, cond in risk_flag_conditions()]
    return flags + [("total_risk_flags", total_risk_flags()), ("high_risk", high_risk())]


def segment_relative_columns(code: Column, mean_engagement: Column, mean_spend: Column):
    """Segment features from the line's fitted segment statistics (joined beside it)."""
    return [
        ("segment_encoded", code.cast("int")),
        ("above_segment_avg", flag(engagement_score() > mean_engagement)),
        ("spending_vs_segment", m("spend") - mean_spend),
    ]


# Output names of each feature group, in engineered-table order.
GROUP_COLUMNS = {
    "engagement": [
        "engagement_score",
        "play_intensity",
        "session_consistency",
        "achievement_velocity",
        "recency_score",
    ],
    "spending": [
        "spending_per_hour",
        "spending_per_session",
        "purchase_frequency",
        "avg_transaction_value",
        "is_spender",
        "spending_tier",
    ],
    "social": ["social_score", "chat_per_friend", "social_ratio", "is_social"],
    "progression": [
        "leveling_speed",
        "achievement_completion_rate",
        "progression_score",
        "fast_progressor",
    ],
    "time": [
        "lifecycle_stage",
        "inactivity_risk",
        "activity_decay",
        "last_login_bucket",
        "expected_next_login",
        "overdue_for_login",
    ],
    "behaviour_change": [
        "engagement_spending_ratio",
        "activity_consistency",
        "progression_balance",
    ],
    "risk": [
        "risk_inactive",
        "risk_low_engagement",
        "risk_declining",
        "risk_no_friends",
        "risk_no_spending",
        "risk_short_sessions",
        "total_risk_flags",
        "high_risk",
    ],
    "segment": ["segment_encoded", "above_segment_avg", "spending_vs_segment"],
}
FEATURE_COLUMNS = [c for cols in GROUP_COLUMNS.values() for c in cols]
CATEGORICAL_FEATURES = ("spending_tier", "lifecycle_stage", "last_login_bucket")
INTEGER_FEATURES = (
    "is_spender",
    "is_social",
    "fast_progressor",
    "overdue_for_login",
    "risk_inactive",
    "risk_low_engagement",
    "risk_declining",
    "risk_no_friends",
    "risk_no_spending",
    "risk_short_sessions",
    "total_risk_flags",
    "high_risk",
    "segment_encoded",
    "above_segment_avg",
)
