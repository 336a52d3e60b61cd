"""Evaluation of a churn score against churn labels.

The operators take a *scored* table in long form -- ``horizon``, ``label`` (0/1)
and ``score`` -- so they evaluate a stored score, the rule-based score or a
model's probability alike. Lines with a null label or score are left out by
:func:`scored_lines`.

Confusion counts, metrics and campaign value are one grouped aggregate. The
ROC curve and AUC need running sums over the scores in descending order; a
single global window would put every distinct score in one task, so
:func:`score_cumulative` first aggregates by distinct score, range-partitions
the scores, runs the window inside each range and adds broadcast offsets of
the higher ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.functions.cleaning import present
from playerpulse.schema import LABELS
from playerpulse.session import materialise

# Campaign economics: lifetime value of a retained player, cost of one
# retention contact, and the share of contacted churners who stay.
LIFETIME_VALUE = 50.0
CONTACT_COST = 5.0
SUCCESS_RATE = 0.3

SWEEP_THRESHOLDS = tuple(k / 20 for k in range(1, 20))


def scored_lines(df: DataFrame, score: Column | str = "churn_probability",
                 labels: dict[str, str] = LABELS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Long form (horizon, label, score, *keep) over lines with a present label and score."""
    s = present(F.col(score) if isinstance(score, str) else score)
    long = df.select(
        *keep,
        s.alias("score"),
        F.explode(
            F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(c).alias("label")) for h, c in labels.items()])
        ).alias("kv"),
    ).select(*keep, "kv.horizon", F.col("kv.label").cast("int").alias("label"), "score")
    return long.where(F.col("label").isNotNull() & F.col("score").isNotNull())


def count_columns(threshold: float = 0.5, score: str = "score", label: str = "label") -> list[Column]:
    pred = F.col(score) > F.lit(threshold)
    y = F.col(label)
    return [
        F.count_if((y == 0) & ~pred).alias("tn"),
        F.count_if((y == 0) & pred).alias("fp"),
        F.count_if((y == 1) & ~pred).alias("fn"),
        F.count_if((y == 1) & pred).alias("tp"),
    ]


def _every_horizon(df: DataFrame, horizons) -> DataFrame:
    return df.sparkSession.createDataFrame([(h,) for h in horizons], "horizon string")


def confusion_matrix(scored: DataFrame, threshold: float = 0.5, by=("horizon",),
                     horizons: tuple[str, ...] | None = tuple(LABELS)) -> DataFrame:
    """tn, fp, fn, tp per group with prediction ``score > threshold``.

    Grouped by horizon, every horizon in ``horizons`` gets a row, with zero
    counts when it has no scored line.
    """
    counts = scored.groupBy(*by).agg(*count_columns(threshold))
    if tuple(by) != ("horizon",) or horizons is None:
        return counts
    return _every_horizon(scored, horizons).join(counts, "horizon", "left").select(
        "horizon", *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in ("tn", "fp", "fn", "tp")]
    )


def _zero_if_undefined(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def metric_columns() -> list[Column]:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return [
        _zero_if_undefined(tp, tp + fp).alias("precision"),
        _zero_if_undefined(tp, tp + fn).alias("recall"),
        _zero_if_undefined(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1_score"),
    ]


def classification_metrics(counts: DataFrame, by=("horizon",)) -> DataFrame:
    """Precision, recall and F1 of the positive class, 0 when undefined."""
    return counts.select(*by, *metric_columns())


def roi_columns(ltv: float = LIFETIME_VALUE, cost: float = CONTACT_COST,
                success: float = SUCCESS_RATE) -> dict[str, Column]:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    attempts = tp + fp
    saved = tp.cast("double") * F.lit(success)
    value = saved * F.lit(ltv)
    outlay = attempts.cast("double") * F.lit(cost)
    net = value - outlay
    return {
        "retention_attempts": attempts.cast("bigint"),
        "churners_saved": saved,
        "value_saved": value,
        "total_retention_cost": outlay,
        "net_value": net,
        "roi_percent": F.when(outlay == F.lit(0.0), F.lit(0.0)).otherwise(net / outlay * F.lit(100.0)),
        "opportunity_cost": fn.cast("double") * F.lit(ltv),
        "churners_caught_pct": F.try_divide(tp.cast("double") * F.lit(100.0), (tp + fn).cast("double")),
    }


def campaign_roi(counts: DataFrame, by=("horizon",), ltv: float = LIFETIME_VALUE,
                 cost: float = CONTACT_COST, success: float = SUCCESS_RATE) -> DataFrame:
    """Value of contacting every predicted churner, from confusion counts."""
    cols = roi_columns(ltv, cost, success)
    return counts.select(*by, *[c.alias(n) for n, c in cols.items()])


def threshold_sweep(scored: DataFrame, thresholds=SWEEP_THRESHOLDS, ltv: float = LIFETIME_VALUE,
                    cost: float = CONTACT_COST, success: float = SUCCESS_RATE,
                    horizons: tuple[str, ...] = tuple(LABELS)) -> DataFrame:
    """Counts, quality and campaign value at each threshold, in one aggregation pass.

    Every horizon has all thresholds, with zero counts where no line is scored.
    """
    aggs = []
    for i, t in enumerate(thresholds):
        pred = F.col("score") > F.lit(float(t))
        y = F.col("label")
        aggs += [
            F.count_if((y == 0) & ~pred).alias(f"tn_{i}"),
            F.count_if((y == 0) & pred).alias(f"fp_{i}"),
            F.count_if((y == 1) & ~pred).alias(f"fn_{i}"),
            F.count_if((y == 1) & pred).alias(f"tp_{i}"),
        ]
    wide = _every_horizon(scored, horizons).join(scored.groupBy("horizon").agg(*aggs), "horizon", "left").na.fill(0)
    entries = [
        F.struct(
            F.lit(float(t)).alias("threshold"),
            *[F.col(f"{k}_{i}").alias(k) for k in ("tn", "fp", "fn", "tp")],
        )
        for i, t in enumerate(thresholds)
    ]
    counts = wide.select("horizon", F.inline(F.array(*entries)))
    roi = roi_columns(ltv, cost, success)
    return counts.select(
        "horizon", "threshold", "tn", "fp", "fn", "tp", *metric_columns(),
        roi["net_value"].alias("net_value"), roi["roi_percent"].alias("roi_percent"),
    )


def score_cumulative(scored: DataFrame, ranges: int | None = None) -> DataFrame:
    """Per (horizon, distinct score): pos, neg and the counts scoring at or above it.

    The distinct scores are range-partitioned by (horizon, descending score)
    into ``ranges`` partitions (default: the session's shuffle partitions);
    the partition id orders the ranges, so each range runs its own running sum
    and adds the totals of the ranges before it. The range assignment is
    materialised once so every later pass sees the same ranges.

    Output columns: horizon, score, pos, neg, cum_pos, cum_neg, P, N.
    """
    spark = scored.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    per = scored.groupBy("horizon", "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    bucketed = materialise(
        per.repartitionByRange(ranges, F.asc("horizon"), F.desc("score")).withColumn(
            "bucket", F.spark_partition_id()
        )
    )
    totals = bucketed.groupBy("horizon", "bucket").agg(F.sum("pos").alias("bp"), F.sum("neg").alias("bn"))
    earlier = Window.partitionBy("horizon").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy("horizon")
    # One row per (horizon, range): at most ranges + horizons rows, broadcast back.
    offsets = totals.select(
        "horizon", "bucket",
        F.coalesce(F.sum("bp").over(earlier), F.lit(0)).alias("off_pos"),
        F.coalesce(F.sum("bn").over(earlier), F.lit(0)).alias("off_neg"),
        F.sum("bp").over(everything).alias("P"),
        F.sum("bn").over(everything).alias("N"),
    )
    within = Window.partitionBy("horizon", "bucket").orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = bucketed.select(
        "horizon", "bucket", "score", "pos", "neg",
        F.sum("pos").over(within).alias("run_pos"),
        F.sum("neg").over(within).alias("run_neg"),
    )
    return running.join(F.broadcast(offsets), ["horizon", "bucket"]).select(
        "horizon", "score", "pos", "neg",
        (F.col("run_pos") + F.col("off_pos")).alias("cum_pos"),
        (F.col("run_neg") + F.col("off_neg")).alias("cum_neg"),
        "P", "N",
    )


def roc_auc(scored: DataFrame, cumulative: DataFrame | None = None,
            horizons: tuple[str, ...] = tuple(LABELS)) -> DataFrame:
    """Exact AUC of every horizon, ties counting one half; null when a class is absent."""
    cum = score_cumulative(scored) if cumulative is None else cumulative
    agg = cum.groupBy("horizon").agg(
        F.first("P").alias("positives"),
        F.first("N").alias("negatives"),
        F.sum(F.col("neg").cast("double") * (F.col("cum_pos").cast("double") - F.col("pos") / F.lit(2.0))).alias("u"),
    )
    den = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return _every_horizon(scored, horizons).join(agg, "horizon", "left").select(
        "horizon",
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
        F.when(den > 0, F.col("u") / den).alias("roc_auc"),
    )


def roc_curve(scored: DataFrame, cumulative: DataFrame | None = None) -> DataFrame:
    """(horizon, threshold, fpr, tpr): the origin at +inf, then one point per distinct score."""
    cum = score_cumulative(scored) if cumulative is None else cumulative
    points = cum.select(
        "horizon",
        F.col("score").alias("threshold"),
        F.try_divide(F.col("cum_neg").cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("P").cast("double")).alias("tpr"),
    )
    origin = cum.groupBy("horizon").agg(F.first("P").alias("P"), F.first("N").alias("N")).select(
        "horizon",
        F.lit(float("inf")).alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return origin.unionByName(points)


def class_weights(df: DataFrame, labels: dict[str, str] = LABELS) -> DataFrame:
    """Label counts and the positive-line weight negatives / positives, per horizon."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(c).alias("label")) for h, c in labels.items()])
        ).alias("kv")
    ).select("kv.horizon", "kv.label").where(F.col("label").isNotNull())
    counts = long.groupBy("horizon").agg(
        F.count_if(F.col("label") == 0).alias("negatives"), F.count_if(F.col("label") == 1).alias("positives")
    )
    # Horizons with no labelled line still get a row.
    spark = df.sparkSession
    all_h = spark.createDataFrame([(h,) for h in labels], "horizon string")
    return all_h.join(counts, "horizon", "left").select(
        "horizon",
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.try_divide(F.col("negatives").cast("double"), F.col("positives").cast("double")).alias("positive_weight"),
    )
