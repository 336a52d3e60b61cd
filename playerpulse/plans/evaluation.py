"""Evaluation jobs for the churn score stored with the snapshot, and for the
rule-based score as a model-free baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.functions.cleaning import present
from playerpulse.functions import rules
from playerpulse.operators import evaluate as ev
from playerpulse.sources.tables import players_in


def _stored(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    return ev.scored_lines(players_in(spark, data_dir), "churn_probability", keep=keep)


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """True and false positives and negatives of the stored churn score per horizon."""
    return ev.confusion_matrix(_stored(spark, data_dir), threshold)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the stored churn score at 0.5 per horizon."""
    return ev.classification_metrics(ev.confusion_matrix(_stored(spark, data_dir)))


def campaign_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of a retention campaign aimed at the stored score's predicted churners, per horizon."""
    return ev.campaign_roi(ev.confusion_matrix(_stored(spark, data_dir)))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the stored churn score per horizon, ties counting one half."""
    return ev.roc_auc(_stored(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of the stored churn score: one point per distinct score, per horizon."""
    return ev.roc_curve(_stored(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, quality and campaign value of the stored score at thresholds 0.05 to 0.95."""
    return ev.threshold_sweep(_stored(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts and the positive-line training weight per horizon."""
    return ev.class_weights(players_in(spark, data_dir))


def roi_by_segment(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """7-day campaign value of the stored score split by non-null segment.

    Every segment gets a row, also when none of its lines has a score and label.
    """
    players = players_in(spark, data_dir).where(F.col("segment").isNotNull())
    score = present(F.col("churn_probability"))
    y = F.col("churned_7day")
    usable = score.isNotNull() & y.isNotNull()
    pred = score > F.lit(threshold)
    counts = players.groupBy("segment").agg(
        F.count_if(usable & (y == 1) & pred).alias("tp"),
        F.count_if(usable & (y == 0) & pred).alias("fp"),
        F.count_if(usable & (y == 1) & ~pred).alias("fn"),
    )
    roi = ev.roi_columns()
    return counts.select(
        "segment", "tp", "fp", "fn",
        roi["retention_attempts"].alias("retention_attempts"),
        roi["net_value"].alias("net_value"),
        roi["roi_percent"].alias("roi_percent"),
    )


def rule_score_evaluation(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts, precision, recall, F1 and AUC of the rule-based churn score."""
    players = players_in(spark, data_dir)
    scored = ev.scored_lines(players, rules.rule_churn_score())
    counts = ev.confusion_matrix(scored, threshold)
    auc = ev.roc_auc(scored).select("horizon", "roc_auc")
    return counts.join(auc, "horizon", "left").select(
        "horizon", "tn", "fp", "fn", "tp", *ev.metric_columns(), "roc_auc"
    )
