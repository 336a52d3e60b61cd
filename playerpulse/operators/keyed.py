"""Joins and numbering that hold up whatever the number of keys and however unevenly rows share them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.session import materialise


def join_large_table(rows: DataFrame, table: DataFrame, key: str, table_key: str, share: int = 10000) -> DataFrame:
    """``rows`` left-joined to ``table``, which has one line per value of ``key``; nulls match each other.

    Keys that hold more than one in ``share`` of all rows are fewer than ``share``,
    so their lines of the table are broadcast. Only rows with a rarer key are
    shuffled, and none of those keys can fill a task.
    """
    counts = materialise(rows.groupBy(F.col(key).alias("__frequent")).agg(F.count(F.lit(1)).alias("__n")))
    total = counts.agg(F.sum("__n")).first()[0] or 0
    frequent = F.broadcast(counts.where(F.col("__n") * share > total).select("__frequent"))
    theirs, own = F.expr(f"`{table_key}` <=> __frequent"), F.expr(f"`{key}` <=> __frequent")
    match = F.expr(f"`{key}` <=> `{table_key}`")
    few = F.broadcast(table.join(frequent, theirs, "left_semi"))
    spread = rows.join(frequent, own, "left_anti").join(table, match, "left")
    return rows.join(frequent, own, "left_semi").join(few, match, "left").unionByName(spread)


def number_rows(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with ``name``, their place in ``order`` from 1, found side by side over ranges of the order."""
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = materialise(rows.repartitionByRange(ranges, *order).withColumn("__range", F.spark_partition_id()))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    offsets = spread.groupBy("__range").agg(F.count(F.lit(1)).alias("__n")).select(
        "__range", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    place = F.row_number().over(Window.partitionBy("__range").orderBy(*order))
    return spread.withColumn(name, place).join(F.broadcast(offsets), "__range").withColumn(
        name, F.col(name) + F.col("__before")).drop("__range", "__before")
