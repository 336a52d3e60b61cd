"""Quantiles, stratified split, model matrix and imputation."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import players
from playerpulse.operators import prepare as prep
from playerpulse.operators.quantiles import approx_quantiles, exact_quantiles


def test_exact_quantiles_match_linear_interpolation(spark):
    rnd = random.Random(11)
    values = [float(rnd.choice([0, 0, 0, 1, 2, 5])) for _ in range(300)] + [rnd.gauss(0, 1) for _ in range(700)]
    rows = [(v, v * 2 if i % 3 else None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "a double, b double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = exact_quantiles(df, ["a", "b"], probs, accuracy=50)
    b = [v * 2 for i, v in enumerate(values) if i % 3]
    for q in probs:
        assert got[("a", q)] == pytest.approx(float(np.quantile(values, q)), rel=1e-12, abs=1e-12)
        assert got[("b", q)] == pytest.approx(float(np.quantile(b, q)), rel=1e-12, abs=1e-12)


def test_nan_is_the_largest_value(spark):
    df = spark.createDataFrame([(v, 1.0) for v in [3.0, float("nan"), -1.0, 2.0, float("nan")]] + [(None, None)], "x double, y double")
    got = exact_quantiles(df, ["x", "y"], [0.0, 0.25, 0.5, 1.0])
    assert [got["x", q] for q in (0.0, 0.25, 0.5)] == [-1.0, 2.0, 3.0] and np.isnan(got["x", 1.0]) and got["y", 0.5] == 1.0


def test_exact_median_of_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert exact_quantiles(df, ["x"], [0.5])[("x", 0.5)] == 2.5
    empty = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(empty, ["x"], [0.5])[("x", 0.5)] is None


def test_approx_quantile_rank_bound(spark):
    values = [float(v) for v in range(10000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = approx_quantiles(df, ["x"], [0.5])[("x", 0.5)]
    assert abs(values.index(got) - 0.5 * 9999) <= 0.01 * 10000


def split_rows(spark, n=997):
    rnd = random.Random(5)
    segs = ["Casual"] * 40 + ["Regular"] * 35 + ["Hardcore"] * 20 + ["Whale"] * 4 + [None]
    rows = [{"player_id": f"P{i:05d}", "segment": rnd.choice(segs), "days_since_last_login": i % 40} for i in range(n)]
    rows += rows[:10]  # exact repeats
    return players(spark, rows)


def test_split_sizes_and_quotas(spark):
    df = split_rows(spark)
    out = prep.stratified_split(df).cache()
    total = df.count()
    test_lines = math.ceil(0.2 * total)
    assert out.count() == total
    assert out.where("split = 'test'").count() == test_lines
    per = out.groupBy("segment").agg(F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect()
    for r in per:
        assert math.floor(test_lines * r.n / total) <= r.t <= math.floor(test_lines * r.n / total) + 1


def test_split_ignores_order_and_partitioning(spark):
    df = split_rows(spark)
    a = prep.stratified_split(df).groupBy("player_id", "split").count().collect()
    shuffled = df.repartition(7, "days_since_last_login").orderBy(F.rand(3))
    b = prep.stratified_split(shuffled).groupBy("player_id", "split").count().collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_zero_and_median_fill(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("b", 2.0), ("c", 3.0), ("d", 10.0), ("e", None), ("f", float("inf")), ("g", float("nan"))],
        "player_id string, x double",
    )
    zero = {r.player_id: r.x for r in prep.impute_zero(df, ["x"]).collect()}
    assert zero == {"a": 1.0, "b": 2.0, "c": 3.0, "d": 10.0, "e": 0.0, "f": 0.0, "g": 0.0}
    med = {r.player_id: r.x for r in prep.impute_median(df, ["x"]).collect()}
    assert [med[k] for k in "efg"] == [2.5, 2.5, 2.5] and med["d"] == 10.0


def test_manifest_names_and_groups():
    names = prep.FEATURE_NAMES
    assert len(names) == 47 and names[:2] == ("days_since_registration", "total_playtime_hours")
    sizes = {g: len(v) for g, v in prep.feature_groups(names).items()}
    assert sizes == {"Engagement": 9, "Spending": 9, "Social": 7, "Progression": 7, "Risk": 9, "Time": 6}
    assert len([n for n in names if n not in prep.IDLE_DERIVED]) == 39


def test_widened_bracket_is_exact(spark):
    from playerpulse.operators.quantiles import _ranked_pass

    rnd = random.Random(2)
    values = [rnd.gauss(0, 1) for _ in range(2000)] + [0.5] * 1000  # a third of the lines share one value
    df = spark.createDataFrame([(v,) for v in values], "x double")
    n = len(values)
    plan = []
    for q in (0.1, 0.5, 0.9):
        pos = q * (n - 1)
        plan.append(dict(col="x", q=q, k=int(pos), k_hi=min(int(pos) + 1, n - 1), frac=pos - int(pos),
                         lo=min(values), hi=max(values)))
    got = _ranked_pass(df, plan)
    for q in (0.1, 0.5, 0.9):
        assert got[("x", q)] == pytest.approx(float(np.quantile(values, q)), rel=1e-12)
