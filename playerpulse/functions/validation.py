"""Validation rules of a scoring record.

A record carries a segment and eleven measures. Each rule names its field; a
field that is null, NaN or out of its inclusive range is a violation. The
``errors`` column lists the violated fields in rule order, so a record is valid
exactly when the list is empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playerpulse.schema import SEGMENTS

# (field, lower bound, upper bound) of each numeric field, in rule order; None is unbounded.
MEASURE_RULES = (
    ("total_playtime_hours", 0, None),
    ("session_frequency_per_week", 0, 50),
    ("avg_session_duration_min", 0, None),
    ("total_spending_usd", 0, None),
    ("in_game_purchases_count", 0, None),
    ("days_since_registration", 1, None),
    ("days_since_last_login", 0, None),
    ("achievement_count", 0, 150),
    ("level_reached", 1, 100),
    ("friend_count", 0, None),
    ("chat_messages_sent", 0, None),
)
VALIDATED_FIELDS = ("segment",) + tuple(name for name, _, _ in MEASURE_RULES)


def field_ok(name: str, lo, hi, field: Column | None = None) -> Column:
    """True when the numeric field is present, not NaN and within [lo, hi]."""
    c = F.col(name) if field is None else field
    d = c.cast("double")
    ok = d.isNotNull() & ~F.isnan(d)
    if lo is not None:
        ok = ok & (d >= F.lit(float(lo)))
    if hi is not None:
        ok = ok & (d <= F.lit(float(hi)))
    return ok


def segment_ok(field: Column | None = None) -> Column:
    c = F.col("segment") if field is None else field
    return c.isNotNull() & c.isin(*SEGMENTS)


def record_errors(record: Column | None = None) -> Column:
    """``array<string>`` of violated fields of a record.

    With ``record`` None the fields are read as top-level columns; otherwise
    they are read from the struct column ``record``.
    """

    def get(name: str) -> Column:
        return F.col(name) if record is None else record.getField(name)

    checks = [F.when(segment_ok(get("segment")), None).otherwise(F.lit("segment"))]
    for name, lo, hi in MEASURE_RULES:
        checks.append(F.when(field_ok(name, lo, hi, get(name)), None).otherwise(F.lit(name)))
    return F.array_compact(F.array(*checks))


def record_is_valid(record: Column | None = None) -> Column:
    """True when no rule is violated."""

    def get(name: str) -> Column:
        return F.col(name) if record is None else record.getField(name)

    ok = segment_ok(get("segment"))
    for name, lo, hi in MEASURE_RULES:
        ok = ok & field_ok(name, lo, hi, get(name))
    return F.coalesce(ok, F.lit(False))
