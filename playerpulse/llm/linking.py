"""Links between similar rows: buckets of candidates and connected components.

Candidates that share a key are compared inside tasks, which pass on a spanning
set of links instead of every pair. Keys with many rows are split into cells of
bounded size such that each two rows still meet in one of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.tables import stored

#: Rows of one key that are compared in one cell, at most about twice this number.
CELL_ROWS = 10_000


def spread_keys(rows: DataFrame, keys: DataFrame, item: str, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``rows`` dealt to tasks by ``key`` and ``cell`` and sorted by them.

    ``keys`` holds the key of every row and is only counted. A key of up to
    ``cell_rows`` rows is one cell. A larger one deals its rows into ``groups``
    groups by a hash of ``item``, each row's being ``own``; cell i * groups + j
    holds the rows of groups i and j.
    """
    heavy = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > cell_rows)
    heavy = stored(heavy.select("key", F.ceil(F.col("n") / cell_rows).cast("int").alias("groups")), "heavy-keys")
    dealt = rows.join(heavy, "key", "left").withColumn("groups", F.coalesce("groups", F.lit(1)))
    dealt = dealt.withColumn("own", F.expr(f"cast(pmod(xxhash64({item}), groups) as int)"))
    cells = F.expr("""transform(sequence(0, groups - 1), g ->
        cast(least(g, own) as bigint) * groups + greatest(g, own))""")
    spread = dealt.withColumn("cell", F.explode(cells))
    return spread.repartition("key", "cell").sortWithinPartitions("key", "cell")


def whole_groups(batches: Iterable[pd.DataFrame], by: list[str], rows: int = 50_000) -> Iterator[pd.DataFrame]:
    """Sorted batches, joined and cut anew so that no group spans two of them."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        held.append(batch)
        if sum(map(len, held)) < rows:
            continue
        joined = pd.concat(held, ignore_index=True)
        last = (joined[by] == joined[by].iloc[-1]).all(axis=1).to_numpy()
        if not last.all():
            yield joined[~last]
        held = [joined[last]]
    if held:
        yield pd.concat(held, ignore_index=True)


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, least node) that connect the same nodes as the links between ``a`` and ``b``."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[left], root[right])
        before = root.copy()
        for end in (left, right):
            np.minimum.at(root, before[end], least)
            np.minimum.at(root, end, least)
        while not np.array_equal(root, root[root]):
            root = root[root]
        if np.array_equal(root, before):
            moved = root != np.arange(len(nodes))
            return nodes[moved], nodes[root[moved]]


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component (the least node it reaches) of every node in ``links`` (a, b).

    Alternates two steps until nothing changes: every node ties its larger
    neighbours, then its smaller ones, to the least of them. The number of rounds
    grows with the logarithm of a component's size, and no step gathers a
    component in one place. A link of a node with itself is ignored.
    """
    edges = stored(links.selectExpr("greatest(a, b) as u", "least(a, b) as v").where("u != v").distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.selectExpr("v as u", "u as v"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).selectExpr("u", "least(u, m) as m")
        larger = both.join(least, "u").where("v > u").selectExpr("v as u", "m as v").distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        joined = larger.join(least, "u")
        edges = stored(joined.selectExpr("v as u", "m as v").where("u != v").union(least.selectExpr("u", "m as v"))
                       .distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.selectExpr("u as node", "v as component")
        seen = state
