"""Operators that combine per-partition partial results give the same answer
however the input is partitioned."""

import math

import pytest
from pyspark.sql import functions as F

from playerpulse.operators import evaluate as ev
from playerpulse.operators import explore as ex
from playerpulse.plans import explore, snapshot, training
from playerpulse.sources.tables import players_in


def rows_of(df, key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


@pytest.fixture(scope="module")
def layouts(spark, small_dir):
    players = players_in(spark, small_dir)
    return [players, players.repartition(13, "player_id"), players.coalesce(1), players.orderBy(F.rand(9))]


def test_correlations_ignore_partitioning(layouts):
    results = [rows_of(ex.correlation_matrix(df), ("column_a", "column_b")) for df in layouts]
    for other in results[1:]:
        for key, row in results[0].items():
            assert row["pairs"] == other[key]["pairs"]
            assert close(row["correlation"], other[key]["correlation"]), key


def test_quartiles_ignore_partitioning(layouts):
    results = [rows_of(ex.describe(df), ("column_name",)) for df in layouts]
    for other in results[1:]:
        for key, row in results[0].items():
            for c in ("count", "p25", "p50", "p75", "min", "max"):
                assert close(row[c], other[key][c]), (key, c)


def test_auc_ignores_partitioning(layouts):
    results = [rows_of(ev.roc_auc(ev.scored_lines(df)), ("horizon",)) for df in layouts]
    for other in results[1:]:
        for key, row in results[0].items():
            assert close(row["roc_auc"], other[key]["roc_auc"])


def test_approximate_jobs_stay_near_the_exact_ones(spark, small_dir):
    exact = {r.column_name: r for r in explore.describe_measures(spark, small_dir).collect()}
    for r in explore.describe_measures_approx(spark, small_dir).collect():
        assert (r["count"], r["min"], r["max"]) == (exact[r.column_name]["count"], exact[r.column_name]["min"], exact[r.column_name]["max"])
        assert exact[r.column_name]["min"] <= r.p25 <= r.p50 <= r.p75 <= exact[r.column_name]["max"]
    flags = [sum(r.fast_progressor or 0 for r in job(spark, small_dir).collect())
             for job in (snapshot.progression_features, snapshot.fast_progressor_approx)]
    assert abs(flags[0] - flags[1]) <= 0.01 * max(flags) + 1
    filled = training.impute_median_approx_job(spark, small_dir)
    assert filled.where("engagement_score is null or isnan(engagement_score)").isEmpty()
    assert filled.count() == players_in(spark, small_dir).count()
