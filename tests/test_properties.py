"""Generated player lines (with nulls, NaN, infinities, negatives and odd
segment text) give the same features as plain-Python formulas."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playerpulse.functions import features as fx
from playerpulse.functions import rules
from playerpulse.schema import PLAYERS_SCHEMA

doubles = st.one_of(st.none(), st.just(float("nan")), st.just(float("inf")),
                    st.floats(min_value=-50, max_value=2000, allow_nan=False), st.sampled_from([0.0, 10.0, 50.0, 100.0]))
ints = st.one_of(st.none(), st.integers(min_value=-5, max_value=400))
segments = st.sampled_from(["Casual", "Regular", "Hardcore", "Whale", "casual", " Whale", "", None])

row = st.tuples(
    st.just("P1"), st.none(), ints, segments, doubles, doubles, doubles, doubles, ints, ints, ints, ints, ints, ints,
    doubles, st.none(), st.none(),
)


def val(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else float(x)


def div(a, b):
    return None if a is None or b is None or b == 0 else a / b


def engagement(r):
    freq, dur, hours, ach = val(r[5]), val(r[6]), val(r[4]), val(r[9])
    if None in (freq, dur, hours, ach):
        return None
    e = freq / 14 * 25 + dur / 120 * 25 + hours / 200 * 25 + ach / 150 * 25
    return None if math.isnan(e) else min(100.0, max(0.0, e))


def tier(spend):
    for lo, hi, name in fx.SPENDING_TIERS:
        if spend is not None and lo < spend <= hi:
            return name
    return None


def flags(r):
    idle, freq, friends, spend, dur = val(r[8]), val(r[5]), val(r[10]), val(r[7]), val(r[6])
    e = engagement(r)
    conds = [idle is not None and idle > 7, e is not None and e < 30, freq is not None and freq < 2,
             friends is not None and friends < 3, spend is not None and spend == 0, dur is not None and dur < 15]
    return sum(conds)


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and (math.isnan(a) or math.isinf(a)):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_features_match_python_formulas(spark, rows):
    df = spark.createDataFrame(rows, PLAYERS_SCHEMA)
    out = df.select(
        fx.engagement_score().alias("e"),
        dict(fx.spending_columns())["spending_tier"].alias("tier"),
        dict(fx.engagement_columns())["play_intensity"].alias("pi"),
        fx.total_risk_flags().alias("flags"),
        rules.churn_label(7).alias("c7"),
    ).collect()
    for r, o in zip(rows, out):
        assert same(o["e"], engagement(r))
        assert o["tier"] == tier(val(r[7]))
        assert same(o["pi"], div(val(r[4]), None if r[2] is None else r[2] + 1.0))
        assert o["flags"] == flags(r)
        assert o["c7"] == (None if r[8] is None else int(r[8] >= 7))
