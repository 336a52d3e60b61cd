"""Confusion counts, metrics, campaign value and ROC against known cases."""

import random

import pytest
from pyspark.sql import functions as F

from playerpulse.operators import evaluate as ev

# (label, score) pairs with a known AUC of 0.78125 (made up for the tests).
IMPERFECT = [(0, 0.1), (0, 0.4), (1, 0.4), (0, 0.5), (1, 0.6), (0, 0.7), (1, 0.8), (1, 0.9)]


def scored(spark, pairs, horizon="7day"):
    return spark.createDataFrame([(horizon, y, s) for y, s in pairs], "horizon string, label int, score double")


def counts_df(spark, tn, fp, fn, tp):
    return spark.createDataFrame([("7day", tn, fp, fn, tp)], "horizon string, tn bigint, fp bigint, fn bigint, tp bigint")


def test_imperfect_case(spark):
    df = scored(spark, IMPERFECT)
    c = ev.confusion_matrix(df).where("horizon = '7day'").first()
    assert (c.tn, c.fp, c.fn, c.tp) == (3, 1, 1, 3)
    m = ev.classification_metrics(ev.confusion_matrix(df)).where("horizon = '7day'").first()
    assert m.precision == m.recall == m.f1_score == pytest.approx(0.75)
    r = ev.campaign_roi(ev.confusion_matrix(df)).where("horizon = '7day'").first()
    assert (r.churners_saved, r.value_saved, r.total_retention_cost, r.net_value, r.roi_percent) == pytest.approx(
        (0.9, 45.0, 20.0, 25.0, 125.0)
    )
    assert ev.roc_auc(df).first().roc_auc == pytest.approx(0.78125)


@pytest.mark.parametrize("tn,tp,saved,value,cost,net", [(1636, 364, 109.2, 5460, 1820, 3640), (1995, 5, 1.5, 75, 25, 50)])
def test_recorded_campaign_goldens(spark, tn, tp, saved, value, cost, net):
    counts = counts_df(spark, tn, 0, 0, tp)
    m = ev.classification_metrics(counts).first()
    assert (m.precision, m.recall, m.f1_score) == (1.0, 1.0, 1.0)
    r = ev.campaign_roi(counts).first()
    assert (r.churners_saved, r.value_saved, r.total_retention_cost, r.net_value) == pytest.approx((saved, value, cost, net))
    assert r.roi_percent == pytest.approx(200.0)


def test_no_predicted_positives(spark):
    r = ev.campaign_roi(counts_df(spark, 5, 0, 3, 0)).first()
    assert r.roi_percent == 0.0 and r.churners_caught_pct == 0.0
    m = ev.classification_metrics(counts_df(spark, 5, 0, 0, 0)).first()
    assert (m.precision, m.recall, m.f1_score) == (0.0, 0.0, 0.0)


def brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    if not pos or not neg:
        return None
    won = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return won / (len(pos) * len(neg))


def test_auc_and_curve_against_brute_force(spark):
    rnd = random.Random(7)
    pairs = [(rnd.randint(0, 1), round(rnd.random(), 2)) for _ in range(3000)]
    df = scored(spark, pairs)
    # Few ranges force the running sums across many range boundaries.
    cum = ev.score_cumulative(df, ranges=7)
    assert ev.roc_auc(df, cum).first().roc_auc == pytest.approx(brute_auc(pairs), abs=1e-12)
    curve = {r.threshold: (r.fpr, r.tpr) for r in ev.roc_curve(df, cum).collect()}
    n_neg = sum(1 for y, _ in pairs if y == 0)
    n_pos = len(pairs) - n_neg
    for t in (0.05, 0.5, 0.93):
        if t in curve:
            fpr = sum(1 for y, s in pairs if y == 0 and s >= t) / n_neg
            tpr = sum(1 for y, s in pairs if y == 1 and s >= t) / n_pos
            assert curve[t] == pytest.approx((fpr, tpr))
    assert curve[float("inf")] == (0.0, 0.0)
    assert max(v for v in curve if v != float("inf")) <= 1.0
    ordered = [curve[t] for t in sorted(curve, reverse=True)]
    assert all(a[0] <= b[0] and a[1] <= b[1] for a, b in zip(ordered, ordered[1:]))
    assert ordered[-1] == pytest.approx((1.0, 1.0))


def test_auc_null_with_one_class(spark):
    df = scored(spark, [(1, 0.2), (1, 0.7)])
    row = ev.roc_auc(df).where("horizon = '7day'").first()
    assert row.roc_auc is None and row.positives == 2 and row.negatives == 0


def test_sweep_matches_single_threshold(spark):
    rnd = random.Random(3)
    df = scored(spark, [(rnd.randint(0, 1), rnd.random()) for _ in range(500)])
    sweep = ev.threshold_sweep(df).where("horizon = '7day'").where(F.col("threshold") == 0.5).first()
    c = ev.confusion_matrix(df).where("horizon = '7day'").first()
    assert (sweep.tn, sweep.fp, sweep.fn, sweep.tp) == (c.tn, c.fp, c.fn, c.tp)
    attempts = [r.tp + r.fp for r in ev.threshold_sweep(df).where("horizon = '7day'").orderBy("threshold").collect()]
    assert attempts == sorted(attempts, reverse=True)


def test_class_weights(spark):
    df = spark.createDataFrame([(0, 0), (0, None), (1, 0), (0, 0)], "churned_7day int, churned_30day int")
    rows = {r.horizon: r for r in ev.class_weights(df).collect()}
    assert (rows["7day"].negatives, rows["7day"].positives, rows["7day"].positive_weight) == (3, 1, 3.0)
    assert rows["30day"].positives == 0 and rows["30day"].positive_weight is None
