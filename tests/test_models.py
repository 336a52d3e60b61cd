"""Boosted-tree models: invariants, persistence and the training pipeline."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from playerpulse.operators import boosting
from playerpulse.operators import features as feat
from playerpulse.operators import prepare as prep
from playerpulse.operators.boosting import Codes, Tree
from playerpulse.operators.model import ChurnModels, SingleClassError, train_model
from playerpulse.plans import training
from playerpulse.session import METHOD_LIMIT
from playerpulse.sources.tables import players_in


@pytest.fixture(scope="module")
def small_models(spark, small_dir):
    players = training.relabel(players_in(spark, small_dir))
    stats = feat.fit_feature_stats(players)
    engineered = feat.engineer_player_table(players, stats)
    models = {}
    for horizon, label in (("7day", "churned_7day"), ("30day", "churned_30day")):
        matrix = prep.impute_zero(prep.model_matrix(engineered, label))
        models[horizon] = train_model(matrix, horizon, maxIter=5)
    return ChurnModels(models, stats, prep.FEATURE_NAMES)


def test_lines_are_passed_only_for_nodes_that_can_gain(spark, monkeypatch):
    passes, collect = [], boosting._collect_sums
    monkeypatch.setattr(boosting, "_collect_sums", lambda *args: passes.append(1) or collect(*args))
    lines = spark.range(400).select((F.col("id") % 20).cast("double").alias("x"), (F.col("id") % 7).cast("double").alias("y"))
    one_test = lines.withColumn("label", (F.col("x") > 9).cast("int"))
    model = train_model(one_test, "7day", ("x",), maxIter=12, maxDepth=3)
    assert len(passes) == 12 and model.trees.depth() == 1
    two_tests = lines.withColumn("label", ((F.col("x") > 9) & (F.col("y") > 2)).cast("int"))
    model = train_model(two_tests, "7day", ("x", "y"), maxIter=12, maxDepth=3)
    right = [((x > 9) & (y > 2)) == (margin > 0) for x in range(20) for y in range(7)
             for margin in model.trees.margins(np.array([[x, y]], float), [12])[:, 0]]
    assert all(right) and model.trees.depth() >= 2


def test_stages_split_up_the_code_of_wide_tables(spark, small_dir, monkeypatch):
    seen, before = [], spark.conf.get(METHOD_LIMIT)
    monkeypatch.setattr(training, "_RUNS", {})
    monkeypatch.setattr(training, "run_split", lambda session, run: seen.append(session.conf.get(METHOD_LIMIT)))
    training.ensure(spark, small_dir, "split")
    assert seen == ["8000"] and spark.conf.get(METHOD_LIMIT) == before


def test_single_class_is_an_error(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 0)], "x double, label int")
    with pytest.raises(SingleClassError):
        train_model(df, "7day", features=["x"], maxIter=2)


def test_training_pipeline(spark, small_dir):
    evaluation = {r.model: r for r in training.train_churn_models(spark, small_dir).collect()}
    assert set(evaluation) == {"7day", "30day"}
    ev7 = evaluation["7day"]
    assert ev7.roc_auc >= 0.99
    assert ev7.f1_score == pytest.approx(2 * ev7.tp / (2 * ev7.tp + ev7.fp + ev7.fn)) if ev7.tp else True
    holdout = training.holdout_predictions(spark, small_dir)
    labelled = holdout.where("churned_7day IS NOT NULL")
    tp = labelled.where("churned_7day = 1 AND pred_7day = 1").count()
    assert tp == ev7.tp
    top = training.feature_importance_top(spark, small_dir).where("model = '7day'").orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, 31))
    assert all(a.importance >= b.importance for a, b in zip(top, top[1:]))
    report = training.model_evaluation_report(spark, small_dir).collect()
    assert len(report) == 13
    manifest = training.feature_manifest(spark, small_dir).first()
    assert manifest.total_features == 47 and list(manifest.feature_names) == list(prep.FEATURE_NAMES)


def test_written_split_and_features(spark, small_dir):
    lines = training.prepare_training_split(spark, small_dir).collect()
    total = players_in(spark, small_dir).count()
    assert len(lines) == total and sum(r.split == "test" for r in lines) == -(-total // 5)
    assert all(r.churned_7day == (None if r.days_since_last_login is None else int(r.days_since_last_login >= 7)) for r in lines)
    run = training.ensure(spark, small_dir, "features")
    features = training.build_feature_tables(spark, small_dir)
    for split in ("train", "test"):
        # Statistics come from the lines of the split alone.
        own = feat.engineer_features(spark.read.parquet(run.split(split)))
        columns = ["player_id", "fast_progressor", "segment_encoded", "above_segment_avg", "total_risk_flags"]
        found = features.where(F.col("split") == split).select(columns)
        assert sorted(map(str, found.collect())) == sorted(map(str, own.select(columns).collect()))


def test_importance_reports(spark, small_dir):
    top = training.feature_importance_top(spark, small_dir)
    report = training.feature_analysis_report(spark, small_dir).collect()
    assert len(report) == 30 and set(report) == set(top.where("rank <= 15").select(*report[0].asDict()).collect())
    run = training.ensure(spark, small_dir, "train", "all")
    written = spark.read.parquet(run.importance("all")).where("model = '7day'").collect()
    own = {r.feature: r.importance for r in written}
    groups = training.group_importance_report(spark, small_dir).orderBy("rank").collect()
    social = sum(own[f] for f in ("friend_count", "chat_messages_sent", "social_score", "is_social"))
    assert {g.group_name: g.importance for g in groups}["Social"] == pytest.approx(social) and len(groups) == 4


def test_group_importance_by_hand(spark):
    rows = [("7day", "recency_score", 0.5), ("7day", "inactivity_risk", 0.125), ("7day", "is_spender", 0.25), ("7day", "is_social", 0.25),
            ("7day", "level_reached", 0.75), ("30day", "recency_score", 0.9)]
    found = training.group_importance(spark.createDataFrame(rows, "model string, feature string, importance double")).collect()
    assert {tuple(r) for r in found} == {("Inactivity", 0.625, 1), ("Social", 0.25, 2), ("Spending", 0.25, 3)}


def test_training_without_idle_inputs(spark, small_dir):
    rows = training.train_without_idle_features(spark, small_dir).collect()
    assert {r.model for r in rows} == {"7day", "30day"}
    assert all(r.roc_auc is None or 0.0 <= r.roc_auc <= 1.0 for r in rows)
    run = training.ensure(spark, small_dir, "train", "no_idle")
    features = {r.feature for r in spark.read.parquet(run.importance("no_idle")).collect()}
    assert len(features) == 39 and not features & set(prep.IDLE_DERIVED)


def test_lines_reach_the_leaf_that_their_inputs_lead_to():
    rng = np.random.default_rng(4)
    cuts = [np.sort(rng.random(n)) for n in (255, 1, 3, 9)]
    codes, tree, lines = Codes.of(cuts), Tree.root(), rng.random((500, 4))
    assert len(codes.widths) == 2  # the three inputs of few ranges share a column
    for node, (feature, cut) in enumerate([(0, 100), (1, 0), (2, 1), (3, 4), (2, 0), (0, 30), (3, 8)]):
        tree.split(node, codes, feature, cut)
    leaves = [node for node, left in enumerate(tree.left) if left == node]
    wanted, rows = leaves[1:], rng.random(500) < 0.8
    expected = []
    for line, row in zip(lines, rows):
        node = 0
        while tree.left[node] != node:
            f = tree.feature[node]
            node = tree.left[node] if line[f] <= cuts[f][tree.cut[node]] else tree.right[node]
        expected.append(wanted.index(node) + 1 if row and node in wanted else 0)
    assert tree.places(codes.pack(lines), rows, wanted).tolist() == expected
