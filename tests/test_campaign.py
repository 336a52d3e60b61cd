"""Trees, calibration, tuning, the campaign plan and explanations, against their definitions."""

import random
from itertools import combinations
from math import factorial

import numpy as np
import pytest

from helpers import players
from playerpulse.operators.boosting import Fit
from playerpulse.operators.model import  probability, train_model, train_models
from playerpulse.operators.trees import TreeExplainer, Trees, count_leaves, tree_margins
from playerpulse.plans.training import ensure

INPUTS = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def lines(spark):
    """Random inputs of which d never matters; several lines per player."""
    rng = random.Random(5)
    rows = []
    for i in range(400):
        x = [float(rng.randint(0, 5)) for _ in range(3)]
        rows.append((f"P{i % 150}", *x, 1.0, int(x[0] + x[1] * x[2] / 5 + rng.random() * 2 > 4)))
    return spark.createDataFrame(rows, "player_id string, a double, b double, c double, d double, label int").persist()


@pytest.fixture(scope="module")
def model(lines):
    return train_model(lines.drop("player_id"), "7day", INPUTS, maxIter=6, maxDepth=3)


def test_margins_are_the_models_own(lines, model):
    trees = Trees.of(model)
    both = probability(model, lines, "7day").withColumn("margins", tree_margins(trees, INPUTS, (2, 6)))
    for row in both.limit(100).collect():
        assert 1 / (1 + np.exp(-2 * row["margins"][1])) == pytest.approx(row["prob_7day"], abs=1e-12)
    shorter = train_model(lines.drop("player_id"), "7day", INPUTS, maxIter=2, maxDepth=3)
    early = probability(shorter, lines, "7day").collect()
    margins = both.select("margins").collect()
    assert [1 / (1 + np.exp(-2 * m[0][0])) for m in margins] == pytest.approx([r["prob_7day"] for r in early], abs=1e-12)


def test_models_fitted_together_share_their_passes(spark, lines, model):
    fits = [Fit(f"{depth}", "label", 6, depth) for depth in (3, 2, 3, 1)]
    counts = []
    for some in (fits[:1], fits):
        spark.sparkContext.setJobGroup(f"fits-{len(some)}", "")
        together = train_models(lines, some, INPUTS)
        counts.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"fits-{len(some)}")))
    assert counts[0] == counts[1] > 0
    assert together[0].trees.value.tolist() == model.trees.value.tolist()


def expected_margin(trees, reached, line, known):
    """Mean result of all trees when only the inputs in ``known`` follow the line."""
    def value(node):
        f = trees.feature[node]
        if f < 0:
            return trees.value[node], reached[node]
        (left, n_left), (right, n_right) = value(trees.left[node]), value(trees.right[node])
        if f in known:
            chosen = left if line[f] <= trees.threshold[node] else right
        else:
            chosen = (left * n_left + right * n_right) / (n_left + n_right)
        return chosen, n_left + n_right
    return sum(value(root)[0] for root in trees.roots)


def test_contributions_are_shapley_values(lines, model):
    trees = Trees.of(model)
    reached = count_leaves(lines, trees, INPUTS)
    assert reached.sum() == lines.count() * len(trees.roots)
    explainer = TreeExplainer(trees, reached, len(INPUTS))
    some = np.array([list(r) for r in lines.select(*INPUTS).limit(12).collect()])
    found = explainer.explain(some)
    for line, values in zip(some, found):
        for f in range(4):
            others = [o for o in range(4) if o != f]
            total = sum(factorial(k) * factorial(3 - k) / factorial(4)
                        * (expected_margin(trees, reached, line, {*s, f}) - expected_margin(trees, reached, line, {*s}))
                        for k in range(4) for s in combinations(others, k))
            assert values[f] == pytest.approx(2 * total, abs=1e-9)
        assert explainer.base + values.sum() == pytest.approx(2 * trees.margins(line[None], [6])[0, 0], abs=1e-9)
    assert not found[:, 3].any()


def test_neighbouring_leaves_are_looked_up_together():
    # One tree of depth 6 that tests another input on each level, and again the first two on the last levels.
    inner, nodes = 63, np.arange(127)
    level = np.floor(np.log2(nodes + 1)).astype(int)
    trees = Trees(np.array([0]), np.where(nodes < inner, level % 4, -1), np.where(nodes < inner, 0.2 + level / 10, 0.0),
                  np.where(nodes < inner, 2 * nodes + 1, nodes), np.where(nodes < inner, 2 * nodes + 2, nodes),
                  np.where(nodes < inner, 0.0, np.sin(nodes)))
    reached = np.where(nodes < inner, 0, nodes % 5 + 1)
    explainer = TreeExplainer(trees, reached, 4)
    assert len(explainer.parts) <= 16
    some = np.random.default_rng(3).random((9000, 4))
    found = explainer.explain(some)
    assert explainer.base + found.sum(1) == pytest.approx(2 * trees.margins(some, [1])[:, 0], abs=1e-9)
    assert found[8999] == pytest.approx(explainer.explain(some[8999:])[0], abs=1e-12)
