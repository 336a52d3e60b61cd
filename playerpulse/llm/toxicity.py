"""Toxic passages: maximum-scoring segments of word log odds.

Words and beginnings of words that are more frequent in toxic texts than chance
explains form a lexicon; beginnings stand for all forms of a stem. An entry's
score is its log odds between toxic passages and ordinary text, both smoothed by
the same Dirichlet prior; every word without an entry lowers the score a little.
One scan of a text, in linear time, finds all segments whose score no longer or
shorter segment beats. Such a score means little in a long text, where high ones
arise by chance, so extreme-value statistics decide which segments count: n words
of ordinary text hold about K * n * exp(-s) segments of score s or more. What
the significant segments exceed that limit by is a text's evidence, and a
logistic curve turns evidence into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.tables import slices, stored

#: Labelled texts that the model is fitted on, about: the bound of the sample.
TRAINING_ROWS = 20_000
#: The lexicon keeps the entries with the most evidence, at most so many.
LEXICON_ENTRIES = 50_000
#: Lengths of the beginnings of words that are entries of their own.
STEMS = range(4, 8)
#: A worker forgets the scores of its words beyond this number and starts anew.
CACHED_WORDS = 500_000
#: Expected number of entries that are in the lexicon by chance.
CHANCE_ENTRIES = 0.01
#: Share of a toxic passage that consists of ordinary words.
ORDINARY = 0.5
#: Weight of the Dirichlet prior, in texts.
PRIOR_TEXTS = 10.0
#: Segments expected by chance more often than this do not count.
MAX_EXPECTED = 0.05
#: A score from here on predicts a toxic text.
THRESHOLD = 0.3

_WORDS = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    """The runs of letters of a text, each in lower case."""
    return [w.lower() for w in _WORDS.findall(text)]


def entries_of(word: str) -> list[str]:
    """What a lexicon may know ``word`` by: the word, and its beginnings with a star behind them."""
    return [word, *(word[:k] + "*" for k in STEMS if k <= len(word))]


def best_segments(places: list[int], scores: list[float], rest: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first place, last place, score), in order.

    ``places`` and ``scores`` hold the words with a positive score; each word
    between them scores ``rest``, which is negative. A segment is kept if every
    part at either end of it has a positive score and no longer segment has this
    property and a higher score. Each word is added once and joined once.
    """
    # Per open segment: first and last place, total before and after it, and the
    # nearest earlier segment with a smaller total before it.
    found: list[tuple[int, int, float, float, int]] = []
    total, read = 0.0, 0
    for place, score in zip(places, scores, strict=True):
        before = total + rest * (place - read)
        total, read = before + score, place + 1
        first = place
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= before:
                at = found[at][4]
            if at < 0 or found[at][3] >= total:
                break
            first, before, at_next = found[at][0], found[at][2], found[at][4]
            del found[at:]
            at = at_next
        found.append((first, place, before, total, at))
    return [(first, last, after - before) for first, last, before, after, _ in found]


class _WordScores(dict):
    """Scores of words by the best of their entries in a lexicon, each looked up once; 0 without an entry."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self._lexicon = lexicon

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = score = max(self._lexicon.get(e, 0.0) for e in entries_of(word))
        return score


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of the lexicon's entries, the chance constant K, and the curve from evidence to probability."""

    lexicon: dict[str, float]
    chance: float = 1.0
    curve: tuple[float, float] = (0.0, 1.0)
    rest: float = math.log(ORDINARY)

    @cached_property
    def _scores(self) -> _WordScores:
        return _WordScores(self.lexicon)

    def segments(self, words: list[str]) -> list[tuple[int, int, float]]:
        """All maximal scoring segments of a text, given as its words."""
        scores = list(map(self._scores.__getitem__, words))
        places = [i for i, s in enumerate(scores) if s]
        return best_segments(places, [scores[i] for i in places], self.rest)

    def passages(self, words: list[str]) -> list[tuple[int, int, float]]:
        """The significant segments, each with what its score exceeds the chance level by."""
        level = self.level(len(words))
        return [(first, last, score - level) for first, last, score in self.segments(words) if score > level]

    def level(self, words: float) -> float:
        """The score that segments of so many ordinary words exceed ``MAX_EXPECTED`` times on average."""
        return math.log(self.chance * max(words, 1) / MAX_EXPECTED)

    def evidence(self, scores: Iterable[float], words: float) -> float:
        """What the significant ones of a text's segment scores exceed the chance level by, in all."""
        level = self.level(words)
        return sum(s - level for s in scores if s > level)

    def probability(self, evidence: float) -> float:
        """The probability that a text with this evidence is toxic."""
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.curve[0] + self.curve[1] * math.log1p(evidence)))))


def word_scores(counts: pd.DataFrame, toxic: int, clean: int, words_per_text: float, tested: int) -> dict[str, float]:
    """Scores of the entries that are more frequent in toxic texts than chance explains.

    ``counts`` holds each entry (``word``) with the numbers of ``toxic`` and of
    ``clean`` texts that have it; ``words_per_text`` is the mean number of distinct
    entries of a clean text, and ``tested`` the number that ``counts`` was chosen from.
    """
    if not toxic or not clean:
        return {}
    t, c = counts["toxic"].to_numpy(float), counts["clean"].to_numpy(float)
    prior = PRIOR_TEXTS * (t + c) / (toxic + clean)
    ordinary = (c + prior) / (clean + PRIOR_TEXTS)
    expected = toxic * np.maximum(ordinary, 1 / clean)
    # What exceeds the ordinary share belongs to toxic passages.
    excess = (t + prior) / (toxic + PRIOR_TEXTS) - ordinary
    # Bound of the Poisson tail: a number this far above the expected one is rarer than exp(-distance).
    distance = np.where(t > expected, t * np.log(np.maximum(t, 1) / expected) - t + expected, 0.0)
    marked = (distance > math.log(max(tested, 1) / CHANCE_ENTRIES)) & (excess > 0)
    share = excess[marked] / excess[marked].sum()
    score = np.log((1 - ORDINARY) * share * max(words_per_text, 1.0) / ordinary[marked] + ORDINARY)
    return {w: s for w, s in zip(counts["word"][marked], score.tolist(), strict=True) if s > 0}


def fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve over log(1 + evidence), by Newton steps."""
    x = np.column_stack([np.ones(len(evidence)), np.log1p(evidence)])
    curve = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-x @ curve))
        # The small constant keeps the slope finite where evidence separates the texts.
        slope = x.T @ (toxic - chance) - 0.01 * curve
        curve += np.linalg.solve(x.T @ (x * (chance * (1 - chance))[:, None]) + 0.01 * np.eye(2), slope)
    return float(curve[0]), float(curve[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model from about ``rows`` labelled texts of ``docs`` (doc_id, text).

    ``labels`` holds doc_id and toxic (0 or 1). Its rows are picked by a hash of
    their id; the picked ids are few by that bound and are sent to every task.
    Equal texts count once and are toxic if one is marked so. The chance constant
    and the curve are fitted on texts scored with the words of the other half of
    the sample. If no text of either kind is labelled, there is no lexicon, and
    every text gets the share of toxic labels (0 without labels).
    """
    labelled = labels.where("toxic is not null").select("doc_id", "toxic")
    share = rows / max(labelled.count(), 1)
    picked = labelled.where(F.expr("pmod(xxhash64(doc_id, 'train'), 1000000) / 1e6") < share)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id")
    sample = stored(texts.groupBy("text").agg(F.max("toxic").cast("int").alias("toxic"), F.min("doc_id").alias("doc_id"))
                    .select("text", "toxic", F.expr("cast(pmod(xxhash64(doc_id, 'half'), 2) as int)").alias("half")), "toxicity-sample")

    def distinct_entries(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (s for batch in batches for s in slices(batch)):
            words = [list({e for w in {*words_of(t)} for e in entries_of(w)}) for t in part["text"]]
            sizes = [len(w) for w in words]
            yield pd.DataFrame({"word": [w for text in words for w in text], "toxic": np.repeat(part["toxic"].to_numpy(), sizes),
                                "half": np.repeat(part["half"].to_numpy(), sizes)})

    kinds = {(kind, half): f"toxic = {int(kind == 'toxic')} and half = {half}" for kind in ("toxic", "clean") for half in (0, 1)}
    texts_of = sample.agg(*[F.count_if(F.expr(rule)).alias(f"{k}{h}") for (k, h), rule in kinds.items()]).first()
    counted = stored(sample.mapInPandas(distinct_entries, "word string, toxic int, half int").groupBy("word").agg(
        *[F.count_if(F.expr(rule)).alias(f"{k}{h}") for (k, h), rule in kinds.items()]), "toxicity-words")
    clean_words, tested = counted.agg(F.sum(F.col("clean0") + F.col("clean1")), F.count(F.lit(1))).first()
    toxic, clean = (texts_of[f"{k}0"] + texts_of[f"{k}1"] for k in ("toxic", "clean"))
    if not toxic or not clean:
        return ToxicityModel({}, curve=(math.log((toxic + 1e-9) / (clean + 1e-9)) if toxic or clean else -500.0, 0.0))
    found = F.col("toxic0") + F.col("toxic1")
    evidence = found * clean - (F.col("clean0") + F.col("clean1")) * toxic
    words = counted.where((found > 1) & (evidence > 0)).orderBy(
        F.desc(evidence), "word").limit(LEXICON_ENTRIES).toArrow().to_pandas()

    def lexicon(halves: tuple[int, ...]) -> dict[str, float]:
        counts = pd.DataFrame({"word": words["word"], **{k: sum(words[f"{k}{h}"] for h in halves) for k in ("toxic", "clean")}})
        return word_scores(counts, sum(texts_of[f"toxic{h}"] for h in halves), sum(texts_of[f"clean{h}"] for h in halves),
                           clean_words / clean, tested)

    others = [ToxicityModel(lexicon((1,))), ToxicityModel(lexicon((0,)))]

    def segment_scores(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (s for batch in batches for s in slices(batch)):
            words = [words_of(t) for t in part["text"]]
            yield pd.DataFrame({"toxic": part["toxic"].to_numpy(), "words": [len(w) for w in words], "scores": [
                [s for _, _, s in others[half].segments(w)] for half, w in zip(part["half"], words, strict=True)]})

    judged = sample.mapInPandas(segment_scores, "toxic int, words int, scores array<double>").toArrow().to_pandas()
    size = np.maximum(judged["words"].to_numpy(float), 1)
    best = np.array([max(s, default=0.0) for s in judged["scores"]])
    ordinary = judged["toxic"].to_numpy() == 0
    # The highest scores s of n ordinary words follow exp(-K n exp(-s)); this K makes those seen likeliest.
    model = ToxicityModel(lexicon((0, 1)), float(ordinary.sum() / (size * np.exp(-best))[ordinary].sum()))
    exceeding = np.array([model.evidence(s, n) for s, n in zip(judged["scores"], size, strict=True)])
    return ToxicityModel(model.lexicon, model.chance, fit_curve(exceeding, judged["toxic"].to_numpy(float)))


def rate_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, ``predicted`` (1 from 0.3 on) and ``passages``, replacing columns of these names.

    ``score`` is the probability that the whole text is toxic. ``passages`` lists
    its significant segments: the first character, the one behind the last, and
    what the score exceeds the chance level by. Null texts are rated as empty
    ones, equal texts get equal results, and an empty table gives an empty one.
    """

    @F.pandas_udf("score double, passages array<struct<begin:int,end:int,excess:double>>")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores, passages = [], []
            for text in batch:
                found = model.passages(words_of(text))
                scores.append(model.probability(sum(excess for _, _, excess in found)))
                places = [m.span() for m in _WORDS.finditer(text)] if found else []
                passages.append([(places[first][0], places[last][1], excess) for first, last, excess in found])
            yield pd.DataFrame({"score": pd.Series(scores, dtype=float), "passages": pd.Series(passages, dtype=object)})

    rated = docs.withColumn("__rated", rate(F.coalesce("text", F.lit(""))))
    return rated.withColumns({"score": F.col("__rated.score"), "passages": F.col("__rated.passages"),
                              "predicted": (F.col("__rated.score") >= THRESHOLD).cast("int")}).drop("__rated")
