"""The trees of a saved churn model as arrays: margins after any number of trees, and Shapley values.

Scoring needs the margin after all trees, choosing their number that after some
of them, and explaining a score needs the paths. The trees are flat arrays, which
Arrow batches of lines are passed through.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lines that are explained together, and most yes-no facts about a line that one look-up depends on.
EXPLAINED_LINES, FACTS = 8192, 8


@dataclass(frozen=True)
class Trees:
    """Nodes of all trees in one row of arrays; a leaf has feature -1 and is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray  # weighted prediction of each leaf

    @staticmethod
    def of(model) -> Trees:
        """The trees of a fitted churn model."""
        return model.trees

    def depth(self) -> int:
        """Most tests on a path."""
        nodes, depth = self.roots, 0
        while len(nodes := nodes[self.feature[nodes] >= 0]):
            nodes, depth = np.concatenate([self.left[nodes], self.right[nodes]]), depth + 1
        return depth

    def leaves(self, lines: np.ndarray) -> Iterator[np.ndarray]:
        """For one tree after the other, the leaf that each of ``lines`` reaches."""
        flat, begins, depth = np.ascontiguousarray(lines).ravel(), np.arange(len(lines)) * lines.shape[1], self.depth()
        feature, after = np.maximum(self.feature, 0), np.column_stack([self.right, self.left]).ravel()
        for root in self.roots:
            node = np.full(len(lines), root)
            for _ in range(depth):
                goes_left = flat.take(feature.take(node) + begins) <= self.threshold.take(node)
                node = after.take(2 * node + goes_left)
            yield node

    def margins(self, lines: np.ndarray, after: Sequence[int]) -> np.ndarray:
        """The margin of each line after each number of trees in ``after``, which ascends."""
        total, out = np.zeros(len(lines)), []
        for number, leaf in enumerate(self.leaves(lines), 1):
            total = total + self.value[leaf]
            if number in after:
                out.append(total)
        return np.column_stack(out)


def tree_margins(trees: Trees, features: Sequence[str], after: Sequence[int]) -> Column:
    """``array<double>`` of the line's margin after each number of trees in ``after``."""

    @F.pandas_udf("array<double>")
    def margins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(trees.margins(batch.to_numpy(float), after)), dtype=object)

    return margins(F.struct(*features))


def tree_probability(trees: Trees, features: Sequence[str]) -> Column:
    """The line's probability after all trees."""

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(1 / (1 + np.exp(-2 * trees.margins(batch.to_numpy(float), [len(trees.roots)])[:, 0])))

    # Marked so that later conditions on the score do not repeat it, with all its inputs, in the plan.
    return probability.asNondeterministic()(F.struct(*features))


def count_leaves(lines: DataFrame, trees: Trees, features: Sequence[str]) -> np.ndarray:
    """How many of ``lines`` reach each node that is a leaf; one row per node reaches the caller."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(len(trees.feature), np.int64)
        for batch in batches:
            for leaf in trees.leaves(batch.to_numpy(float)):
                seen += np.bincount(leaf, minlength=len(seen))
        yield pd.DataFrame({"node": np.flatnonzero(seen), "lines": seen[seen > 0]})

    found = lines.select(*features).mapInPandas(count, "node bigint, lines bigint")
    counts = np.zeros(len(trees.feature), np.int64)
    for row in found.groupBy("node").agg(F.sum("lines").alias("lines")).collect():
        counts[row["node"]] = row["lines"]
    return counts


class TreeExplainer:
    """Shapley values of a model's log odds.

    With some inputs known, a tree's result follows the line where it tests a
    known input, and elsewhere averages both branches by the training lines that
    took each. A leaf then depends only on which inputs of its path the line
    agrees with. Neighbouring leaves share most of these: the values of a small
    subtree, for every outcome of its tests and of those above it, are worked out
    once, so that a line needs one look-up per subtree and input.
    """

    def __init__(self, trees: Trees, leaf_lines: np.ndarray, n_features: int):
        self.n_features = n_features
        reached = leaf_lines.astype(float)
        for node in range(len(reached) - 1, -1, -1):  # children come after their parent
            if trees.feature[node] >= 0:
                reached[node] = reached[trees.left[node]] + reached[trees.right[node]]
        self.base = 0.0
        #: Per subtree: its facts as (input, low, high), the inputs it adds to, and their values for every pattern of facts.
        self.parts: list[tuple[list[tuple[int, float, float]], list[int], np.ndarray]] = []
        waiting = [(int(root), {}) for root in trees.roots]
        while waiting:
            node, path = waiting.pop()
            tests = self._tests(trees, node, FACTS - len(path))
            if tests is None:
                waiting += [(child, path | {f: side}) for child, f, side in self._sides(trees, reached, node, path)]
            else:
                self._add(trees, reached, node, path, tests)

    @staticmethod
    def _tests(trees: Trees, node: int, most: int) -> list[int] | None:
        """The nodes with a test from ``node`` down, or None if there are more than ``most``."""
        found, waiting = [], [node]
        while waiting:
            if trees.feature[here := waiting.pop()] >= 0:
                found.append(here)
                if len(found) > most:
                    return None
                waiting += [int(trees.left[here]), int(trees.right[here])]
        return found

    @staticmethod
    def _sides(trees: Trees, reached: np.ndarray, node: int, path: dict) -> list[tuple[int, int, tuple[float, float, float]]]:
        """Both children with the tested input, its bounds there, and the share of lines that its tests let through."""
        f, cut, all_lines = int(trees.feature[node]), trees.threshold[node], max(reached[node], 1.0)
        low, high, share = path.get(f, (-np.inf, np.inf, 1.0))
        left, right = int(trees.left[node]), int(trees.right[node])
        return [(left, f, (low, min(high, cut), share * reached[left] / all_lines)),
                (right, f, (max(low, cut), high, share * reached[right] / all_lines))]

    def _add(self, trees: Trees, reached: np.ndarray, top: int, above: dict, tests: list[int]) -> None:
        """Add the subtree at ``top``, which is reached by the bounds ``above`` and holds ``tests``."""
        facts = [(f, low, high) for f, (low, high, _) in above.items()]
        facts += [(int(trees.feature[t]), -np.inf, trees.threshold[t]) for t in tests]
        patterns = np.arange(1 << len(facts))
        holds = [(patterns >> bit) & 1 == 1 for bit in range(len(facts))]
        agrees = {f: holds[bit] for bit, f in enumerate(above)}
        passed = {t: holds[len(above) + bit] for bit, t in enumerate(tests)}
        inputs = sorted({f for f, _, _ in facts})
        values = np.zeros((len(inputs), len(patterns)))
        waiting = [(top, above, agrees)]
        while waiting:
            node, path, agrees = waiting.pop()
            if trees.feature[node] >= 0:
                for (child, f, side), here in zip(self._sides(trees, reached, node, path), (passed[node], ~passed[node]), strict=True):
                    waiting.append((child, path | {f: side}, agrees | {f: agrees[f] & here if f in agrees else here}))
                continue
            value, share = 2 * trees.value[node], np.array([part for _, _, part in path.values()])
            self.base += value * np.prod(share)
            if path:
                table = _shapley(value, share)
                pattern = sum(agrees[f].astype(np.int64) << place for place, f in enumerate(path))
                for place, f in enumerate(path):
                    values[inputs.index(f)] += table[place][pattern]
        self.parts.append((facts, inputs, values))

    def explain(self, lines: np.ndarray) -> np.ndarray:
        """The Shapley value of every input of every line."""
        out = np.zeros((self.n_features, len(lines)))
        for at in range(0, len(lines), EXPLAINED_LINES):
            columns, sums = np.ascontiguousarray(lines[at: at + EXPLAINED_LINES].T), out[:, at: at + EXPLAINED_LINES]
            for facts, inputs, values in self.parts:
                pattern = np.zeros(columns.shape[1], np.min_scalar_type(values.shape[1] - 1))
                for bit, (f, low, high) in enumerate(facts):
                    holds = columns[f] <= high
                    if low > -np.inf:
                        holds &= columns[f] > low
                    pattern |= holds * pattern.dtype.type(1 << bit)
                pattern = pattern.astype(np.intp)
                for f, value in zip(inputs, values, strict=True):
                    sums[f] += value.take(pattern, mode="clip")
        return out.T


@cache
def _subsets(width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every set of ``width`` places as a row of 0 and 1, its weight in a Shapley value, and the sets that hold it."""
    member = (np.arange(1 << width)[:, None] >> np.arange(width)) & 1
    weight = [factorial(size) * factorial(width - 1 - size) / factorial(width) for size in range(width)] + [0.0]
    holds = (member[:, None, :] <= member[None, :, :]).all(2)
    return member, np.array(weight)[member.sum(1)], holds.astype(float)


def _shapley(value: float, share: np.ndarray) -> np.ndarray:
    """A leaf's value for each place on its path, for every pattern of places that the line agrees with."""
    # A set of known places counts where the line agrees with all of it; the others have their share.
    member, weight, known = _subsets(len(share))
    out = np.empty((len(share), len(member)))
    for place, part in enumerate(share):
        others = np.where(member == 1, 1.0, share)
        others[:, place] = member[:, place] == 0  # sets that hold the place itself do not count
        out[place] = value * ((weight * others.prod(1)) @ known) * (member[:, place] - part)
    return out
