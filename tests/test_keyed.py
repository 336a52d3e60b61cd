"""Joins and numbering by key give the same results whichever keys are frequent."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import players
from playerpulse.operators import features as feat
from playerpulse.operators import prepare as prep
from playerpulse.operators.keyed import join_large_table, number_rows


@pytest.mark.parametrize("share", [1, 4, 1000])
def test_join_finds_frequent_and_rare_keys(spark, share):
    rng = random.Random(1)
    keys = ["hot"] * 40 + [None] * 20 + [f"k{rng.randint(0, 30)}" for _ in range(40)]
    values = {f"k{i}": i for i in range(0, 30, 2)} | {"hot": -1, None: -2, "unused": 9}
    rows = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    table = spark.createDataFrame(list(values.items()), "name string, value int")
    found = join_large_table(rows, table, "key", "name", share).collect()
    assert {r.id: r.value for r in found} == {i: values.get(k) for i, k in enumerate(keys)} and len(found) == len(keys)
    assert join_large_table(rows.limit(0), table, "key", "name", share).count() == 0


def test_numbers_follow_the_order(spark):
    values = random.Random(2).sample(range(10000), 500)
    rows = spark.createDataFrame([(v,) for v in values] + [(None,)], "v int").repartition(7)
    found = {r.v: r.place for r in number_rows(rows, [F.desc_nulls_last("v")], "place").collect()}
    assert found == {v: i for i, v in enumerate([*sorted(values, reverse=True), None], 1)}


def test_many_segments_are_treated_like_few(spark, monkeypatch):
    rng = random.Random(3)
    rows = players(spark, [{"player_id": f"P{i}", "total_spending_usd": float(i), "segment": s} for i, s in enumerate(
        ["Casual"] * 60 + [None] * 9 + [f"s{rng.randint(0, 25)}é" for _ in range(80)])])

    def results():
        split = Counter(prep.stratified_split(rows).select("player_id", "split").collect())
        return split, sorted(map(str, feat.engineer_features(rows).collect())), sorted(map(str, prep.split_quotas(rows).collect()))

    few = results()
    monkeypatch.setattr(feat, "BROADCAST_SEGMENT_LIMIT", 3)
    monkeypatch.setattr(prep, "BROADCAST_STRATA_LIMIT", 3)
    assert results() == few
