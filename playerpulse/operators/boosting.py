"""Gradient-boosted trees, fitted side by side over one packed copy of the training lines.

Inputs are coded once by at most 256 ranges and packed into blocks of one byte
per value, which Spark keeps and deals over the tasks. A tree grows level by
level. For each level, every task sums its blocks' residuals per node, input and
range; the sums are added up by key, and only they reach the caller, which
chooses the splits. All models of a call share these passes, so twelve models
take as many jobs as one.

Loss, residuals and leaf values are those of logistic boosting with margins:
a line's probability is 1 / (1 + exp(-2 margin)), the first tree fits the
labels -1 and 1, and each later one the residuals 4y / (1 + exp(2y margin)).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.operators.trees import Trees

#: Most lines of a block. A sum over a block keeps its count and its residuals in one exact double.
BLOCK_LINES = 1 << 16
RESIDUAL_STEPS = (1 << 19) - 1
COUNT_UNIT = float(1 << 36)
#: Fewest lines worth a task of their own, and most that one task takes.
TASK_LINES, MOST_TASK_LINES = 100_000, 4_000_000
#: After so many trees, margins are worked out anew from the packed lines, which keeps lineage short.
FRESH_MARGINS = 25
#: Margins are kept anew once the trees since then have so many nodes; smaller ones are added in every pass.
KEPT_NODES = 32
#: Least share of a node's score that a split must gain.
LEAST_GAIN = 1e-9
NO_LABEL = 2
#: Most values that a batch of lines keeps of an input, to find the input's ranges.
SUMMARY_VALUES = 1024


class SingleClassError(ValueError):
    """The training labels hold only one class, so no classifier can be fitted."""


@dataclass(frozen=True)
class Fit:
    """One model to fit: its name, 0/1 label column, size, and the ``fold`` whose lines it must not see."""

    name: str
    label: str
    trees: int
    depth: int
    without_fold: int | None = None


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model: its inputs in order, its trees and each input's share of all gain."""

    features: tuple[str, ...]
    trees: Trees
    importance: np.ndarray


@dataclass(frozen=True)
class Codes:
    """How inputs are packed: the upper end of each range, and each input's place within a byte column.

    Inputs of few ranges share a column; the value there is the sum of range times stride.
    """

    cuts: list[np.ndarray]
    column: np.ndarray
    stride: np.ndarray
    widths: list[int]

    @staticmethod
    def of(cuts: list[np.ndarray]) -> Codes:
        column, stride, widths = np.zeros(len(cuts), int), np.ones(len(cuts), int), []
        for f in sorted(range(len(cuts)), key=lambda f: len(cuts[f])):
            size = len(cuts[f]) + 1
            if not widths or widths[-1] * size > 256:
                widths.append(1)
            column[f], stride[f] = len(widths) - 1, widths[-1]
            widths[-1] *= size
        return Codes(cuts, column, stride, widths)

    def pack(self, lines: np.ndarray) -> np.ndarray:
        out = np.zeros((len(self.widths), len(lines)), np.uint8)
        for f, cuts in enumerate(self.cuts):
            out[self.column[f]] += (np.searchsorted(cuts, lines[:, f]) * self.stride[f]).astype(np.uint8)
        return out

    def by_input(self, sums: np.ndarray) -> np.ndarray:
        """Sums per (column, label, value), in the last three places, as sums per (input, label, range)."""
        out = np.zeros((*sums.shape[:-3], len(self.cuts), 2, max(self.widths)))
        for f, cuts in enumerate(self.cuts):
            size, width = len(cuts) + 1, self.widths[self.column[f]]
            own = sums[..., self.column[f], :, :width]
            if size < width:
                own = own.reshape(*own.shape[:-1], -1, size, self.stride[f]).sum((-3, -1))
            out[..., f, :, :size] = own
        return out


def input_cuts(lines: DataFrame, features: Sequence[str], bins: int) -> tuple[list[np.ndarray], int]:
    """Per input the upper ends of at most ``bins`` ranges, the last one left open, and the number of lines.

    Inputs of few values have a range for each; others are cut at equal shares of
    the lines. Every batch of lines is first reduced to its own quantiles, or to
    its values if they are few, so that a small part of the lines is sorted as one.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for f, column in enumerate(batch.to_numpy(float).T):
                values, counts = np.unique(column, return_counts=True)
                if len(values) > SUMMARY_VALUES:
                    ends = np.unique(np.searchsorted(np.cumsum(counts), np.arange(1, SUMMARY_VALUES + 1) * len(column) / SUMMARY_VALUES))
                    values, counts = values[ends], np.diff(np.cumsum(counts)[ends], prepend=0)
                rows.append((f, values, counts))
            yield pd.DataFrame(rows, columns=["input", "points", "lines"])

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        values, at = np.unique(np.concatenate(parts["points"].tolist()), return_inverse=True)
        upto = np.cumsum(np.bincount(at, np.concatenate(parts["lines"].tolist())))
        if len(values) <= bins:
            cuts = (values[:-1] + values[1:]) / 2
        else:
            cuts = np.unique(values[np.searchsorted(upto, np.arange(1, bins) * upto[-1] / bins)])
        return pd.DataFrame({"input": [parts["input"].iloc[0]], "cuts": [cuts], "lines": [int(upto[-1])]})

    summaries = lines.select(*features).mapInPandas(summarise, "input int, points array<double>, lines array<bigint>")
    found = summaries.groupBy("input").applyInPandas(merge, "input int, cuts array<double>, lines bigint").collect()
    cuts = {row["input"]: np.array(row["cuts"], float) for row in found}
    return [cuts.get(f, np.zeros(0)) for f in range(len(features))], found[0]["lines"] if found else 0


@dataclass
class Tree:
    """A tree over packed lines, parents before children; a leaf is its own child."""

    column: list[int]
    stride: list[int]
    size: list[int]
    cut: list[int]
    feature: list[int]
    left: list[int]
    right: list[int]
    value: list[float]

    @staticmethod
    def root() -> Tree:
        return Tree([0], [1], [1], [0], [-1], [0], [0], [0.0])

    def split(self, node: int, codes: Codes, feature: int, cut: int) -> None:
        """Turn the leaf ``node`` into a test whether the range of ``feature`` is at most ``cut``."""
        self.column[node], self.stride[node] = int(codes.column[feature]), int(codes.stride[feature])
        self.size[node], self.cut[node], self.feature[node] = len(codes.cuts[feature]) + 1, cut, feature
        self.left[node], self.right[node] = len(self.left), len(self.left) + 1
        for _ in range(2):
            here = len(self.left)
            for part, x in zip((self.column, self.stride, self.size, self.cut, self.feature, self.left, self.right, self.value),
                               (0, 1, 1, 0, -1, here, here, 0.0), strict=True):
                part.append(x)

    def places(self, packed: np.ndarray, rows: np.ndarray, nodes: Sequence[int]) -> np.ndarray:
        """1 + the place in ``nodes``, which are leaves, of the one that each line of the mask ``rows`` reaches; 0 for other lines.

        Tests compare whole byte columns, which takes less time than to follow each line down the tree.
        """
        place = {node: number for number, node in enumerate(nodes, 1)}
        out = np.zeros(len(rows), np.min_scalar_type(len(nodes)))
        waiting = [(0, rows)]
        while waiting:
            node, here = waiting.pop()
            if self.left[node] != node:
                column, stride = packed[self.column[node]], self.stride[node]
                if (width := stride * self.size[node]) < 256:
                    column = column - column // width * width
                left = here & (column < stride * (self.cut[node] + 1))
                waiting += [(self.left[node], left), (self.right[node], here ^ left)]
            elif node in place:
                out |= here * out.dtype.type(place[node])
        return out


Block = tuple[int, int, bytes, np.ndarray]  # its number, its lines, their bytes, and a row of margins for each model


def _packed(block: Block) -> np.ndarray:
    return np.frombuffer(block[2], np.uint8).reshape(-1, block[1])


def in_eights(columns: np.ndarray) -> list[np.ndarray]:
    """Eight byte columns after the other as one of 64 bits, so that a line's values are fetched together."""
    out = np.zeros((-(-len(columns) // 8), columns.shape[1], 8), np.uint8)
    for number, column in enumerate(columns):
        out[number // 8, :, number % 8] = column
    return list(out.view(np.uint64)[:, :, 0])


def add_trees(block: Block, grown: list[list[Tree]], first: int, rate: float) -> Block:
    """The block with the results of more trees, the first of which has number ``first``, added to its margins."""
    packed, margins = _packed(block), block[3].copy()
    every = np.ones(block[1], bool)
    for model, trees in enumerate(grown):
        for number, tree in enumerate(trees, first):
            leaves = [node for node, left in enumerate(tree.left) if left == node]
            value = np.array([0.0, *[tree.value[leaf] for leaf in leaves]]) * (rate if number else 1.0)
            margins[model] += value.take(tree.places(packed, every, leaves), mode="clip")
    return (*block[:3], margins)


@dataclass(frozen=True)
class Level:
    """What a pass over the lines sums up for one model: the leaves ``wanted`` of its tree so far."""

    model: int
    label_row: int
    fit: Fit
    tree: Tree
    wanted: list[int]


def level_sums(blocks: Iterable[Block], levels: list[Level], columns: int, number: int, row_share: float, seed: int
               ) -> Iterator[tuple[int, np.ndarray]]:
    """For model * columns + column: lines and residuals, without their sign, per wanted node, label and value.

    For -1 - model: the squares of the residuals per wanted node and label.
    """
    totals = {level.model: np.zeros((columns, 2, len(level.wanted) * 512)) for level in levels}
    squares = {level.model: np.zeros(len(level.wanted) * 2) for level in levels}
    for block in blocks:
        packed = _packed(block)
        drawn = np.frombuffer(np.random.default_rng((seed, number, block[0])).bytes(2 * block[1]), np.uint16) < row_share * 65536
        eights = in_eights(packed[:columns])
        for level in levels:
            label, left_out = packed[level.label_row], 255 if level.fit.without_fold is None else level.fit.without_fold
            seen = drawn & (label != NO_LABEL) & (packed[-1] != left_out)
            slots = level.tree.places(packed, seen, level.wanted)
            rows = np.flatnonzero(slots != 0)
            if not len(rows):
                continue
            agreement = (label * np.float32(4) - np.float32(2)) * block[3][level.model]
            least = agreement.min(where=seen, initial=np.inf)
            residual, most = (4 / (1 + np.exp(x.astype(float))) if number else np.ones(x.shape) for x in (agreement.take(rows), least))
            steps = RESIDUAL_STEPS / max(most, 1e-300)
            whole = np.rint(residual * steps)
            weight = whole + COUNT_UNIT
            begin = 2 * (slots.take(rows).astype(np.int64) - 1) + label.take(rows)
            squares[level.model] += np.bincount(begin, (whole / steps) ** 2, len(level.wanted) * 2)
            begin <<= 8
            sums = np.empty((columns, len(level.wanted) * 512))
            for at, group in enumerate(eights):
                # No row is out of bounds; clipping only spares numpy a slower check.
                values = group.take(rows, mode="clip").view(np.uint8).reshape(-1, 8)
                for column in range(8 * at, min(8 * at + 8, columns)):
                    sums[column] = np.bincount(begin + values[:, column % 8], weight, sums.shape[1])
            lines = np.floor(sums / COUNT_UNIT)
            totals[level.model][:, 0] += lines
            totals[level.model][:, 1] += (sums - lines * COUNT_UNIT) / steps
    for model, total in totals.items():
        for column in range(columns):
            yield model * columns + column, total[column]
        yield -1 - model, squares[model]


def best_splits(sums: np.ndarray, weight: float, allowed: np.ndarray, ranges: np.ndarray, min_lines: int
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per node the gain (0: none), input and last range on the left of the split that lowers the variance most.

    ``sums`` holds lines and residuals per node, input, label and range.
    """
    lines = np.cumsum(sums[0].sum(2), axis=2)
    mass = np.cumsum(sums[0][:, :, 0] + weight * sums[0][:, :, 1], axis=2)
    total = np.cumsum(weight * sums[1][:, :, 1] - sums[1][:, :, 0], axis=2)
    all_lines, all_mass, all_total = lines[..., -1:], mass[..., -1:], total[..., -1:]
    fits = (lines >= min_lines) & (all_lines - lines >= min_lines) & allowed[:, :, None]
    fits &= np.arange(lines.shape[2]) < ranges[:, None] - 1
    with np.errstate(divide="ignore", invalid="ignore"):
        score = total**2 / mass + (all_total - total) ** 2 / (all_mass - mass)
        gain = score - all_total**2 / all_mass
    gain = np.where(fits & (gain > LEAST_GAIN * score), gain, 0.0).reshape(len(lines), -1)
    best = gain.argmax(1)
    return gain[np.arange(len(gain)), best], best // lines.shape[2], best % lines.shape[2]


def pack_lines(lines: DataFrame, features: Sequence[str], labels: Sequence[str], codes: Codes, tasks: int) -> RDD:
    """Blocks of the packed inputs, a row per label and a row of folds, dealt evenly over ``tasks`` tasks."""
    fold = F.col("fold") if "fold" in lines.columns else F.lit(254)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, at = np.zeros((len(codes.widths) + len(labels) + 1, 0), np.uint8), TaskContext.get().partitionId() << 32
        waiting, size = [held], 0
        for batch in batches:
            other = batch.iloc[:, len(features):].fillna(NO_LABEL).to_numpy(np.uint8).T
            waiting.append(np.vstack([codes.pack(batch.iloc[:, :len(features)].to_numpy(float)), other]))
            size += len(batch)
            while size >= BLOCK_LINES:
                whole = np.hstack(waiting)
                yield pd.DataFrame({"at": [at], "lines": [BLOCK_LINES], "packed": [whole[:, :BLOCK_LINES].tobytes()]})
                waiting, size, at = [whole[:, BLOCK_LINES:]], size - BLOCK_LINES, at + 1
        if size:
            yield pd.DataFrame({"at": [at], "lines": [size], "packed": [np.hstack(waiting).tobytes()]})

    packed = lines.select(*features, *labels, fold.alias("fold")).mapInPandas(pack, "at long, lines long, packed binary")
    return packed.repartition(tasks).rdd.map(lambda row: (row["at"], row["lines"], bytes(row["packed"])))


def label_counts(blocks: RDD, fits: Sequence[Fit], labels: Sequence[str]) -> np.ndarray:
    """Lines of label 0 and 1 that each fit learns from."""

    def count(part: Iterable[tuple]) -> Iterator[np.ndarray]:
        seen = np.zeros((len(fits), 2), np.int64)
        for block in part:
            packed = _packed(block)
            for i, fit in enumerate(fits):
                mine = packed[len(packed) - 1 - len(labels) + labels.index(fit.label)][packed[-1] != (255 if fit.without_fold is None else fit.without_fold)]
                seen[i] += np.bincount(mine, minlength=3)[:2]
        yield seen

    return sum(blocks.mapPartitions(count).collect())


def boost(lines: DataFrame, features: Sequence[str], fits: Sequence[Fit], rate: float, row_share: float, input_share: float,
          min_lines: int, bins: int, seed: int) -> list[BoostedTrees]:
    """Fit every model of ``fits`` on ``lines``, which hold the inputs, the labels and, if folds are used, ``fold``.

    Lines of label 1 weigh as much in sum as those of label 0. Each tree sees
    ``row_share`` of the lines and each node ``input_share`` of the inputs.
    """
    labels = list(dict.fromkeys(fit.label for fit in fits))
    cuts, n_lines = input_cuts(lines, features, bins)
    codes = Codes.of(cuts)
    columns, ranges = len(codes.widths), np.array([len(c) + 1 for c in cuts])
    tasks = max(1, min(lines.sparkSession.sparkContext.defaultParallelism, n_lines // TASK_LINES), ceil(n_lines / MOST_TASK_LINES))
    source = pack_lines(lines, features, labels, codes, tasks).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    counts = label_counts(source, fits, labels)
    for fit, (negative, positive) in zip(fits, counts, strict=True):
        if not negative or not positive:
            source.unpersist()
            raise SingleClassError(f"{fit.name}: training labels hold a single class ({negative} negatives, {positive} positives)")
    weights = counts[:, 0] / counts[:, 1]

    grown: list[list[Tree]] = [[] for _ in fits]
    gains = np.zeros((len(fits), len(features)))
    blocks = before = None
    kept = 0  # trees whose results are in the margins of the blocks
    for number in range(max(fit.trees for fit in fits)):
        fresh = number % FRESH_MARGINS == 0
        if fresh:
            kept = 0
        news = [trees[kept:number] for trees in grown]
        base = source.map(lambda b: (*b, np.zeros((len(fits), b[1]), np.float32))) if fresh else blocks
        current = _with_trees(base, news, kept, rate)
        if fresh or max(sum(len(tree.left) for tree in trees) for trees in news) >= KEPT_NODES:
            before, blocks, kept = blocks, current.persist(StorageLevel.MEMORY_AND_DISK_DESER), number
        active = [m for m, fit in enumerate(fits) if number < fit.trees]
        trees = {m: Tree.root() for m in active}
        asked = {m: [(0, None)] for m in active}  # nodes to sum up, each with the sibling that follows from it
        parents: dict[int, dict[int, tuple[np.ndarray, np.ndarray]]] = {m: {} for m in active}
        for depth in range(max(fits[m].depth for m in active)):
            levels = [Level(m, columns + labels.index(fits[m].label), fits[m], trees[m], [n for n, _ in asked[m]])
                      for m in active if asked[m] and depth < fits[m].depth]
            if not levels:
                break
            found = _collect_sums(current, levels, columns, number, row_share, seed, tasks)
            for level in levels:
                m, tree = level.model, trees[level.model]
                whole = np.stack([found[m * columns + c] for c in range(columns)], 1).reshape(2, columns, -1, 2, 256)
                own = np.moveaxis(codes.by_input(np.moveaxis(whole, 2, 1)), 1, 0)
                nodes = {}
                for sums, squares, (node, sibling) in zip(own, found[-1 - m].reshape(-1, 2), asked[m], strict=True):
                    nodes[node] = sums, squares
                    if sibling is not None:
                        nodes[sibling] = parents[m][node][0] - sums, parents[m][node][1] - squares
                asked[m], parents[m] = _grow(tree, nodes, codes, ranges, weights[m], gains[m], min_lines, input_share,
                                             np.random.default_rng((seed, number, depth)))
        for m in active:
            grown[m].append(trees[m])
        if before is not None:
            before.unpersist()
            before = None
    if blocks is not None:
        blocks.unpersist()
    source.unpersist()
    return [BoostedTrees(tuple(features), _flat(trees, cuts, rate), gain / max(gain.sum(), 1e-300))
            for trees, gain in zip(grown, gains, strict=True)]


def _with_trees(blocks: RDD, grown: list[list[Tree]], first: int, rate: float) -> RDD:
    return blocks.map(lambda block: add_trees(block, grown, first, rate))


def _collect_sums(blocks: RDD, levels: list[Level], columns: int, number: int, row_share: float, seed: int, tasks: int
                  ) -> dict[int, np.ndarray]:
    sums = blocks.mapPartitions(lambda part: level_sums(part, levels, columns, number, row_share, seed))
    return dict((sums.reduceByKey(np.add, tasks) if tasks > 1 else sums).collect())


def _grow(tree: Tree, nodes: dict[int, tuple[np.ndarray, np.ndarray]], codes: Codes, ranges: np.ndarray, weight: float, gains: np.ndarray,
          min_lines: int, input_share: float, rng: np.random.Generator) -> tuple[list, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """Split the ``nodes``, given by sums and squares, that gain by it.

    Returns the smaller child of each with its sibling, and what their parents
    were given by; nothing if the lines of each child all have the same residual.
    No split of a child can gain more than the squares that the means leave over.
    """
    sums = np.stack([own for own, _ in nodes.values()], 1)
    n_inputs = len(ranges)
    allowed = rng.random((len(nodes), n_inputs)).argsort(1) < ceil(input_share * n_inputs)
    asked, parents, more = [], {}, False
    for at, (node, gain, feature, cut) in enumerate(zip(nodes, *best_splits(sums, weight, allowed, ranges, min_lines), strict=True)):
        if gain <= 0:
            if node == 0:
                tree.value[0] = _mean(sums[:, at, 0], weight)
            continue
        tree.split(node, codes, int(feature), int(cut))
        gains[feature] += gain
        left, right = sums[:, at, feature, :, :cut + 1], sums[:, at, feature, :, cut + 1:]
        children = tree.left[node], tree.right[node]
        for child, part in zip(children, (left, right), strict=True):
            tree.value[child] = _mean(part, weight)
        (negative, positive), scores = nodes[node][1], [_score(part, weight) for part in (left, right)]
        more |= negative + weight * positive - sum(scores) > LEAST_GAIN * min(scores)
        small, large = children if left[0].sum() <= right[0].sum() else children[::-1]
        asked.append((small, large))
        parents[small] = nodes[node]
    return (asked, parents) if more else ([], {})


def _score(sums: np.ndarray, weight: float) -> float:
    """The part of the weighted squares that the mean of :func:`_mean` accounts for."""
    (negative, positive), _ = sums.sum(-1)
    return _mean(sums, weight) ** 2 * float(negative + weight * positive)


def _mean(sums: np.ndarray, weight: float) -> float:
    """Weighted mean residual of lines and residuals per label and range."""
    (negative, positive), (below, above) = sums.sum(-1)
    return float((weight * above - below) / max(negative + weight * positive, 1e-300))


def _flat(trees: list[Tree], cuts: list[np.ndarray], rate: float) -> Trees:
    """The trees over plain inputs instead of packed ones."""
    roots = np.cumsum([0, *[len(tree.left) for tree in trees[:-1]]])
    threshold = [cuts[f][c] if f >= 0 else 0.0 for tree in trees for f, c in zip(tree.feature, tree.cut, strict=True)]
    value = [(rate if k else 1.0) * v if f < 0 else 0.0 for k, tree in enumerate(trees) for f, v in zip(tree.feature, tree.value, strict=True)]
    left, right = (np.concatenate([np.array(side) + root for root, side in zip(roots, sides, strict=True)])
                   for sides in ([tree.left for tree in trees], [tree.right for tree in trees]))
    return Trees(roots, np.concatenate([tree.feature for tree in trees]), np.array(threshold), left, right, np.array(value))
