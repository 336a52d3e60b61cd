"""Learned document quality: a generalised additive model with pairwise terms.

Every measure of a text falls into a bin, and each bin adds a learned value to
the score; chosen pairs of measures add a value per pair of bins. The tables are
boosted in turn by shallow trees on the gradient sums of the bins, so they can
be read and plotted, and scoring is a few lookups and additions per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.tables import slices

#: Labelled documents that the model is fitted on, about: the bound of the sample.
TRAINING_ROWS = 20_000
BINS = 32
COARSE = 8
PAIRS = 6
ROUNDS = 150
RATE = 0.1
LEAF_WEIGHT = 5.0
#: A score from here on predicts good quality.
THRESHOLD = 0.3

# Kinds of bytes, each of which is counted.
_KINDS = ["letter", "capital", "digit", "space", "line", "stop", "comma", "exclamation", "pipe", "symbol", "other",
          "accent"]
_KIND = np.full(256, _KINDS.index("other"), np.int64)
for _name, _bytes in {
    "letter": bytes(range(97, 123)), "capital": bytes(range(65, 91)), "digit": b"0123456789", "space": b" \t\r\v\f",
    "line": b"\n", "stop": b".?:;", "comma": b",-'\"()", "exclamation": b"!", "pipe": b"|", "symbol": b"#*$%&<>@=+{}[]^~\\/_`",
    "accent": bytes(range(128, 256)),
}.items():
    _KIND[list(_bytes)] = _KINDS.index(_name)

MEASURES = ["log_bytes", "bytes_per_word", "words_per_line", "distinct_words", "distinct_lines", "longest_word",
            *(f"{k}_share" for k in _KINDS)]


def measure(texts: list[str]) -> np.ndarray:
    """One row of ``MEASURES`` per whole text; an empty text has zeros."""
    data = [t.encode() for t in texts]
    size = np.fromiter(map(len, data), np.int64, len(data))
    owner = np.repeat(np.arange(len(data)) * len(_KINDS), size)
    kinds = np.bincount(owner + _KIND[np.frombuffer(b"".join(data), np.uint8)], minlength=len(data) * len(_KINDS))
    shares = kinds.reshape(len(data), -1) / np.maximum(size, 1)[:, None]
    told = np.zeros((len(data), 5))
    for row, text in zip(told, data, strict=True):
        words, lines = text.split(), text.split(b"\n")
        if words:
            distinct = set(words)
            row[:] = (len(text) / len(words), len(words) / len(lines), len(distinct) / len(words),
                      len(set(lines)) / len(lines), max(map(len, distinct)))
    return np.column_stack([np.log1p(size), told, shares])


@dataclass(frozen=True)
class QualityModel:
    """Cuts between the bins, and what each bin or pair of bins adds to the log odds."""

    base: float
    cuts: list[np.ndarray]
    coarse_cuts: list[np.ndarray]
    tables: np.ndarray  # measures x BINS
    pairs: dict[tuple[int, int], np.ndarray]  # COARSE x COARSE each

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability of good quality of each row of measures."""
        total = np.full(len(values), self.base)
        for column, cuts, table in zip(values.T, self.cuts, self.tables, strict=True):
            total += table[np.searchsorted(cuts, column, side="right")]
        coarse = _bins(values, self.coarse_cuts)
        for (a, b), table in self.pairs.items():
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def _cuts(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.arange(1, bins) / bins))


def _bins(values: np.ndarray, cuts: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(c, column, side="right") for column, c in zip(values.T, cuts, strict=True)]


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return np.where(weight >= LEAF_WEIGHT, slope**2 / (weight + 1), -np.inf)


def _stump(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Best cut of a row of bins into two leaves: its gain and each bin's step."""
    left, all_left = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    gains = _gain(left, all_left) + _gain(slope.sum() - left, weight.sum() - all_left)
    cut = int(np.argmax(gains)) + 1
    steps = np.empty(len(slope))
    for part in (slice(cut), slice(cut, None)):
        steps[part] = slope[part].sum() / (weight[part].sum() + 1)
    return float(gains[cut - 1]), steps


def _tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Shallow tree over pairs of bins: a cut on the first measure, then one on each side."""
    best = (-np.inf, np.zeros(slope.shape))
    for cut in range(1, len(slope)):
        halves = [_stump(slope[part].sum(axis=0), weight[part].sum(axis=0)) for part in (slice(cut), slice(cut, None))]
        if (gain := halves[0][0] + halves[1][0]) > best[0]:
            best = gain, np.repeat([halves[0][1], halves[1][1]], [cut, len(slope) - cut], axis=0)
    return best


def train_quality_model(values: np.ndarray, good: np.ndarray) -> QualityModel:
    """Fit the tables to rows of measures and their 0/1 labels."""
    rate = np.clip(good.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(rate / (1 - rate)))
    cuts, coarse_cuts = ([_cuts(c, n) for c in values.T] for n in (BINS, COARSE))
    fine, coarse = _bins(values, cuts), _bins(values, coarse_cuts)
    tables, total = np.zeros((values.shape[1], BINS)), np.full(len(good), base)

    def sums(cells: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(cells, good - chance, n), np.bincount(cells, chance * (1 - chance), n)

    for _ in range(ROUNDS):
        for m, cells in enumerate(fine):
            gain, steps = _stump(*sums(cells, BINS))
            if np.isfinite(gain):
                tables[m] += RATE * steps
                total += RATE * steps[cells]
    grids = {(a, b): coarse[a] * COARSE + coarse[b] for a, b in combinations(range(len(coarse)), 2)}
    shaped = lambda cells: (x.reshape(COARSE, COARSE) for x in sums(cells, COARSE**2))
    gains = {pair: _tree(*shaped(cells))[0] for pair, cells in grids.items()}
    pairs = {pair: np.zeros((COARSE, COARSE)) for pair in sorted(gains, key=lambda p: (-gains[p], p))[:PAIRS]
             if np.isfinite(gains[pair])}
    for _ in range(ROUNDS // 3):
        for pair, table in pairs.items():
            gain, steps = _tree(*shaped(grids[pair]))
            if np.isfinite(gain):
                table += RATE * steps
                total += RATE * steps.ravel()[grids[pair]]
    return QualityModel(base, cuts, coarse_cuts, tables, pairs)


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel | None:
    """A model from about ``rows`` labelled documents; None if no document has a label.

    ``labels`` holds doc_id and quality (0 or 1). Its rows are picked by a hash of
    their id; the picked ids are few by that bound and are sent to every task.
    Only the measures of their texts reach the driver.
    """
    labelled = labels.where("quality is not null").select("doc_id", "quality")
    share = rows / max(labelled.count(), 1)
    picked = labelled.where(F.expr("pmod(xxhash64(doc_id, 'train'), 1000000) / 1e6") < share)
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (s for batch in batches for s in slices(batch)):
            yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "quality": part["quality"].to_numpy(),
                                "measures": list(measure(part["text"].fillna("").tolist()))})

    found = texts.mapInPandas(measured, "doc_id bigint, quality int, measures array<double>").toPandas()
    if found.empty:
        return None
    found = found.sort_values("doc_id")
    return train_quality_model(np.stack(found["measures"]), found["quality"].to_numpy(float))


def rate_quality(docs: DataFrame, model: QualityModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of good quality, and ``predicted`` (1 from 0.3 on).

    Whole texts are measured; a null text is rated as an empty one. Equal texts
    get equal scores. Without a model every score is 0.5.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = [model.score(measure(s["text"].tolist())) for s in slices(batch.to_frame("text"))]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    rated = docs.withColumn("score", score(F.coalesce(text, F.lit(""))) if model else F.lit(0.5))
    return rated.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
