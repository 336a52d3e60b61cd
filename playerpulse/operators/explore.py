"""Exploratory profiles of a player table.

Every operator is one or two aggregations over the table. Wide inputs are
turned long (one row per column and value) only after a map-side filter or
inside a partial aggregate, so the shuffled data is the aggregate state, not
the table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.functions.cleaning import present
from playerpulse.operators.quantiles import approx_quantiles, exact_quantiles
from playerpulse.schema import NUMERIC_COLUMNS, PLAYER_COLUMNS

QUARTILES = (0.25, 0.5, 0.75)
HISTOGRAM_COLUMNS = (
    "total_playtime_hours",
    "session_frequency_per_week",
    "total_spending_usd",
    "days_since_last_login",
    "achievement_count",
    "friend_count",
)


def _long(df: DataFrame, cols, value: str = "value") -> DataFrame:
    """(column_name, value) rows, one per input row and column, NaN as null."""
    return df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), present(F.col(c).cast("double")).alias(value))
                    for c in cols
                ]
            )
        ).alias("kv")
    ).select("kv.column_name", f"kv.{value}")


def preview(df: DataFrame, n: int = 5, column_count: int = len(PLAYER_COLUMNS)) -> DataFrame:
    """Row count, column count and the ``n`` smallest player ids (repeats kept), ascending."""
    first = df.select("player_id").orderBy("player_id").limit(n)
    ids = first.agg(F.sort_array(F.collect_list("player_id")).alias("ids"))
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(column_count).cast("int").alias("column_count"),
        F.coalesce(ids.scalar(), F.array().cast("array<string>")).alias("first_player_ids"),
    )


def describe(df: DataFrame, cols=NUMERIC_COLUMNS, approx: bool = False) -> DataFrame:
    """Per column: present count, mean, sample std, min, interpolated quartiles and max."""
    spark = df.sparkSession
    clean = df.select(*[present(F.col(c).cast("double")).alias(c) for c in cols])
    stats = (
        _long(clean, cols)
        .groupBy("column_name")
        .agg(
            F.count("value").alias("count"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
    )
    quant = approx_quantiles if approx else exact_quantiles
    qs = quant(clean, cols, QUARTILES)
    qdf = spark.createDataFrame(
        [(c, qs[(c, 0.25)], qs[(c, 0.5)], qs[(c, 0.75)]) for c in cols],
        "column_name string, p25 double, p50 double, p75 double",
    )
    return stats.join(F.broadcast(qdf), "column_name", "right").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean",
        "std",
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def churn_rates(df: DataFrame, labels=(("7day", "churned_7day"), ("30day", "churned_30day"))) -> DataFrame:
    """Labelled lines, churners, churn share and active share per horizon."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(c).alias("label")) for h, c in labels])
        ).alias("kv")
    ).select("kv.horizon", "kv.label")
    agg = long.groupBy("horizon").agg(
        F.count("label").alias("labelled"), F.count_if(F.col("label") == 1).alias("churned")
    )
    rate = F.try_divide(F.col("churned").cast("double"), F.col("labelled").cast("double"))
    return agg.select(
        "horizon", "labelled", "churned", rate.alias("churn_rate"), (F.lit(1.0) - rate).alias("active_rate")
    )


def segment_distribution(df: DataFrame) -> DataFrame:
    """Lines per non-null segment, share of the lines with a segment, and rank (largest first)."""
    counts = df.where(F.col("segment").isNotNull()).groupBy("segment").agg(
        F.count(F.lit(1)).alias("players")
    )
    # The windows run over the aggregated segments only.
    total = F.sum("players").over(Window.partitionBy())
    rank = F.row_number().over(Window.orderBy(F.desc("players"), F.asc("segment")))
    return counts.select(
        "segment", "players", (F.col("players") / total).alias("share"), rank.cast("int").alias("rank")
    )


def churn_by_segment(df: DataFrame, label: str = "churned_7day") -> DataFrame:
    """Labelled lines and churn rate in percent per non-null segment."""
    return (
        df.where(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(F.count(label).alias("labelled"), (F.avg(label) * F.lit(100.0)).alias("churn_rate_pct"))
    )


MOMENT_SCHEMA = (
    "a int, b int, n double, sa double, sb double, saa double, sbb double, sab double, "
    "amin double, amax double, bmin double, bmax double"
)


def _partition_moments(shifts: list[float]):
    """Per-partition co-moments of every column pair over lines where both are present.

    Values are shifted by the column means first, so the sums of products
    stay well conditioned; min and max detect constant columns exactly.
    """
    k = len(shifts)
    shift = np.asarray(shifts, dtype="float64")

    def run(batches):
        n = np.zeros((k, k))
        sa = np.zeros((k, k))
        saa = np.zeros((k, k))
        sab = np.zeros((k, k))
        amin = np.full((k, k), np.inf)
        amax = np.full((k, k), -np.inf)
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan)
            present_ = ~np.isnan(x)
            mask = present_.astype("float64")
            x0 = np.where(present_, x - shift, 0.0)
            n += mask.T @ mask
            sa += x0.T @ mask
            saa += (x0 * x0).T @ mask
            sab += x0.T @ x0
            for b in range(k):
                both = present_ & present_[:, [b]]
                if both.any():
                    amin[:, b] = np.minimum(amin[:, b], np.where(both, x, np.inf).min(axis=0))
                    amax[:, b] = np.maximum(amax[:, b], np.where(both, x, -np.inf).max(axis=0))
        a_idx, b_idx = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({
            "a": a_idx.ravel().astype("int32"), "b": b_idx.ravel().astype("int32"),
            "n": n.ravel(), "sa": sa.ravel(), "sb": sa.T.ravel(), "saa": saa.ravel(), "sbb": saa.T.ravel(),
            "sab": sab.ravel(), "amin": amin.ravel(), "amax": amax.ravel(),
            "bmin": amin.T.ravel(), "bmax": amax.T.ravel(),
        })

    return run


def _pair_correlations(df: DataFrame, cols) -> DataFrame:
    """(column_a, column_b, pairs, correlation) for every ordered pair of ``cols``.

    Each partition reduces its lines to k x k co-moment sums with NumPy; Spark
    adds the partial sums, so the shuffle carries k x k rows per partition.
    Pairwise complete: a pair uses the lines where both values are present.
    A constant column or fewer than two lines gives null.
    """
    cols = list(cols)
    clean = df.select(*[present(F.col(c).cast("double")).alias(f"c{i}") for i, c in enumerate(cols)])
    means = clean.agg(*[F.avg(f"c{i}") for i in range(len(cols))]).first()
    shifts = [0.0 if v is None else float(v) for v in means]
    partial = clean.mapInPandas(_partition_moments(shifts), MOMENT_SCHEMA)
    total = partial.groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")],
        F.min("amin").alias("amin"), F.max("amax").alias("amax"),
        F.min("bmin").alias("bmin"), F.max("bmax").alias("bmax"),
    )
    n = F.col("n")
    cov = (F.col("sab") - F.col("sa") * F.col("sb") / n) / (n - 1)
    va = (F.col("saa") - F.col("sa") * F.col("sa") / n) / (n - 1)
    vb = (F.col("sbb") - F.col("sb") * F.col("sb") / n) / (n - 1)
    varying = (n >= 2) & (F.col("amin") < F.col("amax")) & (F.col("bmin") < F.col("bmax"))
    raw = F.try_divide(cov, F.sqrt(va * vb))
    corr = (
        F.when(~varying, F.lit(None).cast("double"))
        .when(F.col("a") == F.col("b"), F.lit(1.0))
        .otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
    )
    names = F.array(*[F.lit(c) for c in cols])
    return total.select(
        F.element_at(names, F.col("a") + 1).alias("column_a"),
        F.element_at(names, F.col("b") + 1).alias("column_b"),
        n.cast("bigint").alias("pairs"),
        corr.alias("correlation"),
    )


def correlation_matrix(df: DataFrame, cols=NUMERIC_COLUMNS) -> DataFrame:
    """Pairwise-complete Pearson correlation of every ordered column pair, diagonal included."""
    return _pair_correlations(df, cols)


def correlations_with(df: DataFrame, target: str, cols=NUMERIC_COLUMNS) -> DataFrame:
    """(column_name, pairs, correlation) of each column with ``target``."""
    cols = list(cols)
    pairs = _pair_correlations(df, cols if target in cols else cols + [target])
    return pairs.where(F.col("column_a") == target).select(
        F.col("column_b").alias("column_name"), "pairs", "correlation"
    ).where(F.col("column_name").isin(*cols))


def top_correlations(df: DataFrame, target: str = "churned_7day", k: int = 10,
                     cols=NUMERIC_COLUMNS) -> DataFrame:
    """The k largest signed correlations with ``target``; the target ranks first."""
    corr = correlations_with(df, target, cols).where(F.col("correlation").isNotNull())
    order = [F.desc("correlation"), F.asc("column_name")]
    top = corr.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "column_name", "correlation"
    )


def histograms(df: DataFrame, cols=HISTOGRAM_COLUMNS, bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max, left-closed with the last bin closed; empty bins kept."""
    spark = df.sparkSession
    long = _long(df, cols).where(F.col("value").isNotNull())
    ranges = long.groupBy("column_name").agg(F.min("value").alias("lo0"), F.max("value").alias("hi0"))
    equal = F.col("lo0") == F.col("hi0")
    ranges = ranges.select(
        "column_name",
        F.when(equal, F.col("lo0") - F.lit(0.5)).otherwise(F.col("lo0")).alias("lo"),
        F.when(equal, F.col("hi0") + F.lit(0.5)).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("step", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    # One range row per column: a bounded table, broadcast beside the values.
    ranges = F.broadcast(ranges)

    def edge(i: Column) -> Column:
        return F.when(i >= F.lit(bins), F.col("hi")).otherwise(F.col("lo") + i.cast("double") * F.col("step"))

    guess = F.least(F.lit(bins - 1), F.greatest(F.lit(0), F.floor((F.col("value") - F.col("lo")) / F.col("step")).cast("int")))
    binned = long.join(ranges, "column_name").withColumn("g", guess)
    # Correct the guess against the exact edges e_i = lo + i * step.
    fixed = F.when(F.col("value") < edge(F.col("g")), F.col("g") - 1).when(
        (F.col("g") < F.lit(bins - 1)) & (F.col("value") >= edge(F.col("g") + 1)), F.col("g") + 1
    ).otherwise(F.col("g"))
    counts = binned.select("column_name", fixed.alias("bin")).groupBy("column_name", "bin").agg(
        F.count(F.lit(1)).alias("line_count")
    )
    grid = ranges.select(
        "column_name", "lo", "hi", "step", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin")).alias("lower"),
        edge(F.col("bin") + 1).alias("upper"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
    )


def key_insights(df: DataFrame, target: str = "churned_7day") -> DataFrame:
    """One summary row: size, churn rates, extreme segments, averages and the top churn correlate."""
    rates = churn_by_segment(df, target).where(F.col("churn_rate_pct").isNotNull())
    extremes = rates.agg(
        F.struct(
            F.min_by("segment", F.struct(-F.col("churn_rate_pct"), F.col("segment"))).alias("hs"),
            F.max("churn_rate_pct").alias("hp"),
            F.min_by("segment", F.struct(F.col("churn_rate_pct"), F.col("segment"))).alias("ls"),
            F.min("churn_rate_pct").alias("lp"),
        ).alias("x")
    ).scalar()
    top = top_correlations(df, target).where(F.col("rank") == 2).select("column_name")
    base = df.agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("churned_7day").alias("churn_rate_7day"),
        F.avg("churned_30day").alias("churn_rate_30day"),
        F.avg(present(F.col("total_playtime_hours"))).alias("avg_playtime_hours"),
        F.avg(present(F.col("total_spending_usd"))).alias("avg_spending_usd"),
    )
    return base.select(
        "players",
        "churn_rate_7day",
        "churn_rate_30day",
        extremes.getField("hs").alias("highest_churn_segment"),
        extremes.getField("hp").alias("highest_churn_pct"),
        extremes.getField("ls").alias("lowest_churn_segment"),
        extremes.getField("lp").alias("lowest_churn_pct"),
        "avg_playtime_hours",
        "avg_spending_usd",
        top.scalar().alias("top_feature"),
    )
