"""Exact, linearly interpolated quantiles that scale past one task.

Spark's exact ``percentile`` aggregate merges a map of every distinct value into
a single task, which does not survive billions of rows. This operator finds
the same exact quantile in a few distributed passes:

1. one aggregate computes the count and a pair of approximate quantiles
   (``percentile_approx``) that bracket each target rank;
2. one scan counts the values below each bracket and groups the values
   inside it by value; running counts over ranges of those distinct values,
   however many there are, find the values at the target ranks.
   The below-count proves the bracket holds the target ranks; a bracket that
   does not is widened to the column's whole range and ranked again.

The quantile at position ``q * (n - 1)`` of the sorted present values is
``lo + (hi - lo) * frac`` with ``lo`` and ``hi`` the values at the two
neighbouring ranks. Only the few resulting numbers reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.session import materialise

DEFAULT_ACCURACY = 10000


def _q_name(i: int, j: int, kind: str) -> str:
    return f"__{kind}_{i}_{j}"


def exact_quantiles(
    df: DataFrame,
    columns: list[str] | tuple[str, ...],
    probs: list[float] | tuple[float, ...],
    accuracy: int = DEFAULT_ACCURACY,
) -> dict[tuple[str, float], float | None]:
    """Exact quantiles of each column's non-null values, keyed by (column, prob).

    Columns must already hold missing values as null (NaN counts as a value).
    A column without values gives None.
    """
    columns, probs = list(columns), list(probs)
    width = 2.0 / accuracy
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.count(F.col(c)).alias(_q_name(i, 0, "n")))
        sides = [max(0.0, q - width) for q in probs] + [min(1.0, q + width) for q in probs]
        aggs.append(F.percentile_approx(F.col(c), sides, accuracy).alias(_q_name(i, 0, "sides")))
    first = df.agg(*aggs).collect()[0]

    # Target ranks (0-based) and approximate brackets per (column, prob).
    plan = []
    for i, c in enumerate(columns):
        n = first[_q_name(i, 0, "n")]
        if not n:
            continue
        for j, q in enumerate(probs):
            pos = q * (n - 1)
            k = int(math.floor(pos))
            frac = pos - k
            k_hi = min(k + 1, n - 1)
            lo = first[_q_name(i, 0, "sides")][j]
            hi = first[_q_name(i, 0, "sides")][len(probs) + j]
            plan.append(dict(i=i, j=j, col=c, q=q, n=n, k=k, k_hi=k_hi, frac=frac, lo=lo, hi=hi))
    if not plan:
        return {(c, q): None for c in columns for q in probs}

    # Count the values below each bracket and rank the values inside it.
    picked = _bracket_ranks(df, plan)
    found = {r["t"]: r for r in picked}
    out: dict[tuple[str, float], float | None] = {(c, q): None for c in columns for q in probs}
    retry = []
    for t, p in enumerate(plan):
        r = found.get(t)
        below = (r["below"] or 0) if r else 0
        if r is None or below > p["k"] or r["v_lo"] is None or r["v_hi"] is None:
            retry.append(p)
            continue
        out[(p["col"], p["q"])] = _interpolate(r["v_lo"], r["v_hi"], p["frac"])
    if retry:
        # The approximate bracket missed a target rank: widen it to the whole column.
        missed = list(dict.fromkeys(p["col"] for p in retry))
        bounds = df.agg(*[x for c in missed for x in (F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"))]).first()
        wide = [dict(p, lo=bounds[f"lo_{p['col']}"], hi=bounds[f"hi_{p['col']}"]) for p in retry]
        out.update(_ranked_pass(df, wide))
    return out


def _interpolate(v_lo: float, v_hi: float, frac: float) -> float:
    if frac == 0.0 or v_hi == v_lo:
        return float(v_lo)
    return float(v_lo + (v_hi - v_lo) * frac)


def _count_batches(batches: Iterable[pa.RecordBatch], plan: list[dict]) -> Iterator[pa.RecordBatch]:
    """Per plan entry t, the number of values below its bracket (value null) and of each value inside it."""
    below = np.zeros(len(plan), np.int64)
    for batch in batches:
        present = {c: batch.column(c).drop_null().to_numpy(zero_copy_only=False) for c in batch.schema.names}
        for t, p in enumerate(plan):
            # NaN is the largest value.
            values, top = present[p["input"]], math.isnan(p["hi"])
            under = ~np.isnan(values) if math.isnan(p["lo"]) else values < p["lo"]
            below[t] += np.count_nonzero(under)
            inside, counts = np.unique(values[~under & (top | (values <= p["hi"]))], return_counts=True)
            if len(inside):
                yield _counted(np.full(len(inside), t), pa.array(inside, pa.float64()), counts)
    some = np.flatnonzero(below)
    yield _counted(some, pa.nulls(len(some), pa.float64()), below[some])


def _counted(t: np.ndarray, value: pa.Array, count: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(t, pa.int32()), value, pa.array(count, pa.int64())], ["t", "value", "cnt"])


def _bracket_ranks(df: DataFrame, plan: list[dict]) -> list:
    """Per plan entry t: the count below its bracket and the values at its two target ranks.

    One scan counts, in every task, the values under each bracket and those inside
    it, so a line is never multiplied by the number of columns.
    """
    names = {c: f"c{i}" for i, c in enumerate(dict.fromkeys(p["col"] for p in plan))}
    plan = [dict(p, input=names[p["col"]], lo=float(p["lo"]), hi=float(p["hi"])) for p in plan]
    inputs = df.select(*[F.col(c).cast("double").alias(name) for c, name in names.items()])
    counted = inputs.mapInArrow(lambda batches: _count_batches(batches, plan), "t int, value double, cnt bigint")
    per_value = counted.groupBy("t", "value").agg(F.sum("cnt").alias("cnt"))
    # Ranges of (t, value) are ranked side by side, each from the counts of the ranges before it.
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.asc_nulls_first("value")
    spread = materialise(per_value.repartitionByRange(ranges, F.asc("t"), order).withColumn("part", F.spark_partition_id()))
    before = Window.partitionBy("t").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per target and range.
    offsets = spread.groupBy("t", "part").agg(F.sum("cnt").alias("n")).select(
        "t", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    running = Window.partitionBy("t", "part").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = spread.withColumn("upto", F.sum("cnt").over(running)).join(F.broadcast(offsets), ["t", "part"])
    upto, inside = F.col("upto") + F.col("before"), F.col("value").isNotNull()

    def table(key):
        return F.element_at(F.array(*[F.lit(p[key]).cast("bigint") for p in plan]), F.col("t") + 1)

    return (
        ranked.groupBy("t")
        .agg(
            F.max(F.when(~inside, F.col("cnt"))).alias("below"),
            F.min(F.when(inside & (upto >= table("k") + 1), F.col("value"))).alias("v_lo"),
            F.min(F.when(inside & (upto >= table("k_hi") + 1), F.col("value"))).alias("v_hi"),
        )
        .collect()
    )


def _ranked_pass(df: DataFrame, plan: list[dict]) -> dict[tuple[str, float], float | None]:
    """Exact quantiles of columns whose brackets span their whole range."""
    found = {r["t"]: r for r in _bracket_ranks(df, plan)}
    return {(p["col"], p["q"]): _interpolate(found[t]["v_lo"], found[t]["v_hi"], p["frac"]) for t, p in enumerate(plan)}


def approx_quantiles(
    df: DataFrame,
    columns: list[str] | tuple[str, ...],
    probs: list[float] | tuple[float, ...],
    accuracy: int = DEFAULT_ACCURACY,
) -> dict[tuple[str, float], float | None]:
    """One-pass approximate quantiles (rank error at most n / accuracy); each is a present value."""
    columns, probs = list(columns), list(probs)
    row = df.agg(
        *[F.percentile_approx(F.col(c), probs, accuracy).alias(f"__a{i}") for i, c in enumerate(columns)]
    ).collect()[0]
    out = {}
    for i, c in enumerate(columns):
        vals = row[f"__a{i}"]
        for j, q in enumerate(probs):
            out[(c, q)] = None if vals is None or vals[j] is None else float(vals[j])
    return out
