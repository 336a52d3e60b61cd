"""Near-duplicate vectors by spherical-cap filters.

Filters are directions on the sphere, each holding the vectors in the cap around
it. A direction joins one code word for each block of a randomly rotated vector,
so 2^24 directions are searched by list-decoding four short codes. Near vectors
share most of their caps: candidates are joined on the cap and then verified by
their cosine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.linking import connected_components, spanning_links, spread_keys, whole_groups
from playerpulse.llm.tables import stored

MIN_COSINE = 0.98
#: Blocks of a vector and code words of each, by the most dimensions that they serve. In few dimensions
#: caps would else lie so close that near vectors enter different ones. With these, over 99 % of the
#: pairs with a cosine from 0.98 to 0.985 share a cap.
CODES = ((2, 2, 48), (4, 2, 16), (8, 2, 48), (15, 4, 16), (23, 4, 32), (float("inf"), 4, 64))
#: Code words kept per block while decoding, and caps that each vector enters.
LIST_SIZE = 8
CAPS = 32
SEED = 11
CELL_ROWS = 2_000


class CapFilters:
    """A random product code over vectors of one length."""

    def __init__(self, dimensions: int, seed: int = SEED):
        rng = np.random.default_rng([seed, dimensions])
        self.blocks, self.code_words = next(code for most, *code in CODES if dimensions <= most)
        self.width = max(-(-dimensions // self.blocks), 2)
        padded = self.width * self.blocks
        # A rotation spreads every vector's length evenly over the blocks.
        self.rotation = np.linalg.qr(rng.normal(size=(padded, padded)))[0][:dimensions]
        codes = rng.normal(size=(self.blocks, self.code_words, self.width))
        self.codes = codes / np.linalg.norm(codes, axis=2, keepdims=True)

    def caps(self, vectors: np.ndarray, count: int = CAPS) -> np.ndarray:
        """The ``count`` directions whose caps each unit vector lies deepest in, sorted by number."""
        blocks = (vectors @ self.rotation).reshape(len(vectors), self.blocks, self.width)
        depth, number = np.zeros((len(vectors), 1)), np.zeros((len(vectors), 1), np.int64)
        for block, code in enumerate(self.codes):
            near = blocks[:, block] @ code.T
            best = np.argpartition(-near, LIST_SIZE - 1, axis=1)[:, :LIST_SIZE]
            depth = (depth[:, :, None] + np.take_along_axis(near, best, axis=1)[:, None, :]).reshape(len(vectors), -1)
            number = (number[:, :, None] * self.code_words + best[:, None, :]).reshape(len(vectors), -1)
            # Only directions that can still be among the deepest go on.
            keep = np.argpartition(-depth, min(4 * count, depth.shape[1]) - 1, axis=1)[:, : 4 * count]
            depth, number = np.take_along_axis(depth, keep, axis=1), np.take_along_axis(number, keep, axis=1)
        deepest = np.argpartition(-depth, count - 1, axis=1)[:, :count]
        return np.sort(np.take_along_axis(number, deepest, axis=1), axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling first keeps very large and very small components in range.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _distinct_vectors(embeddings: DataFrame) -> DataFrame:
    """One row per label and vector that can link: its least id and how many rows share it."""
    real = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    usable = embeddings.where(f"label is not null and embedding is not null and {real} and exists(embedding, x -> x != 0)")
    values = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))
    return usable.groupBy("label", values.alias("vector")).agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))


def _capped(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each cap of each vector, with all its caps and the unit vector as bytes."""
    for batch in batches:
        for size, rows in batch.groupby(batch["vector"].str.len()):
            filters = CapFilters(size)
            for at in range(0, len(rows), 1000):
                part = rows.iloc[at: at + 1000]
                unit = _unit(np.stack(part["vector"]))
                caps = filters.caps(unit)
                row = np.repeat(np.arange(len(part)), CAPS)
                # Vectors of another label or length never share a key.
                space = (part["label"].to_numpy(np.int64) * 1_000_003 + size)[row] << 24
                yield pd.DataFrame({
                    "key": space ^ caps.ravel(), "cap": caps.ravel(), "id": part["id"].to_numpy()[row],
                    "copies": part["copies"].to_numpy()[row], "label": part["label"].to_numpy()[row],
                    "caps": np.array([c.tobytes() for c in caps], object)[row],
                    "unit": np.array([u.tobytes() for u in unit], object)[row]})


def _verified(rows: pd.DataFrame, min_cosine: float) -> Iterator[pd.DataFrame]:
    """Link counts and spanning links of the rows of one cell."""
    unit = np.stack([np.frombuffer(u) for u in rows["unit"]])
    caps = np.stack([np.frombuffer(c, np.int64) for c in rows["caps"]])
    ids, copies, cell = rows["id"].to_numpy(), rows["copies"].to_numpy(), rows["cell"].iloc[0]
    groups, cap = int(rows["groups"].iloc[0]), rows["cap"].iloc[0]
    group = rows["own"].to_numpy()
    links, counts = [(ids[:0], ids[:0])], np.zeros(len(rows), np.int64)
    for at in range(0, len(rows), 512):
        a, b = np.nonzero(unit[at: at + 512] @ unit.T >= min_cosine)
        a += at
        a, b = a[a != b], b[a != b]
        if groups > 1 and cell // groups != cell % groups:
            # Rows of the same group meet in that group's own cell.
            apart = group[a] != group[b]
            a, b = a[apart], b[apart]
        links.append(spanning_links(ids[a], ids[b]))
        for part in range(0, len(a), 1 << 14):
            x, y = a[part: part + (1 << 14)], b[part: part + (1 << 14)]
            # A pair counts only in the first cap that it shares.
            shared = (caps[x][:, :, None] == caps[y][:, None, :]).any(axis=2)
            first = caps[x, shared.argmax(axis=1)] == cap
            np.add.at(counts, x[first], copies[y[first]])
    a, b = spanning_links(*map(np.concatenate, zip(*links, strict=True)))
    found = counts > 0
    yield pd.DataFrame({"a": np.concatenate([a, ids[found]]), "b": np.concatenate([b, ids[found]]),
                        "links": np.concatenate([np.zeros(len(a), np.int64), counts[found]])})


def link_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``embeddings`` (vec_id, embedding, label).

    Vectors link when their labels and lengths are equal and their cosine is at
    least ``min_cosine``. Rows with a null label, or whose vector is null, empty,
    zero or holds null or non-finite components, link with nothing. Equal vectors
    are compared once and counted as often as they occur. A component is named
    by its least vec_id, whose row is kept.
    """
    distinct = stored(_distinct_vectors(embeddings), "distinct-vectors")
    schema = "key bigint, cap bigint, id bigint, copies bigint, label int, caps binary, unit binary"
    capped = stored(distinct.mapInPandas(_capped, schema), "capped-vectors")

    def verified(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["key", "cell"], rows=5_000):
            rows = rows[rows.duplicated(["key", "cell"], keep=False)]
            for _, cell in rows.groupby(["key", "cell"], sort=False):
                yield from _verified(cell, min_cosine)

    near = stored(spread_keys(capped, capped, "id", CELL_ROWS).mapInPandas(verified, "a bigint, b bigint, links bigint"),
                  "vector-links")
    counts = near.where("links > 0").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("others"))
    components = connected_components(near.where("a != b").select("a", "b"))
    named = (distinct.join(counts, "id", "left").join(components, F.col("id") == F.col("node"), "left")
             .select("label", "vector", F.coalesce("component", "id").alias("component_id"),
                     (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")))
    values = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))
    rows = embeddings.select("vec_id", "label", values.alias("vector"))
    joined = rows.join(named, ["label", "vector"], "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                         component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
