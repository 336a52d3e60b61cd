"""Language of each word, and of whole texts, by a linear-chain random field.

Words are scored from hashed features (affixes, character n-grams and the word
itself as a lexicon entry) and linked by learned transitions, so that a text may
switch language midway. Forward-backward gives each word's probabilities; a
text's language is the one with most probability over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.tables import slices

UNKNOWN = "und"
#: A letter of any script; texts without one have no language.
LETTER = "\\p{L}"
#: Feature weights per language; features share a weight where their hashes meet.
TABLE_BITS = 16
#: Training excerpts per language and their words: the bound of the sample.
EXCERPTS = 400
EXCERPT_WORDS = 60
#: Bounds excerpts in scripts that put no space between words.
EXCERPT_CHARACTERS = 1200
EPOCHS = 40
RATE = 0.1
DECAY = 1e-4
#: Words handled in one go; longer texts are linked exactly from such stretches.
STRETCH = 256

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[~_LETTER] = 32
_MIX = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Words:
    """Words of a batch of texts: for each word its features, for each text its number of words."""

    features: np.ndarray  # hashes, one word after the other
    starts: np.ndarray  # first feature of each word
    counts: np.ndarray  # words per text


def _slot(hashed: np.ndarray, kind: int) -> np.ndarray:
    mixed = (hashed ^ np.uint32(kind * 0x85EBCA6B & 0xFFFFFFFF)) * _MIX
    return ((mixed ^ (mixed >> np.uint32(15))) * _MIX) >> np.uint32(32 - TABLE_BITS)


def find_words(texts: list[str]) -> Words:
    """Runs of letters with their features, for all texts at once.

    Any byte outside ASCII counts as part of a letter. Each byte of a word gives
    a bigram and a trigram; a word's first and last three bytes give its affixes
    and a hash of all its bytes its lexicon entry.
    """
    data = [t.encode() for t in texts]
    sizes = np.fromiter(map(len, data), np.int64, len(data)) + 1
    raw = np.frombuffer(b"   " + b" ".join(data) + b"   ", np.uint8)
    byte, letter = _LOWER[raw], _LETTER[raw]
    first = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    last = np.flatnonzero(letter[:-1] & ~letter[1:])
    counts = np.diff(np.searchsorted(first, 3 + np.concatenate([[0], np.cumsum(sizes)])))
    if not len(first):
        return Words(np.zeros(0, np.uint32), np.zeros(0, np.int64), counts)
    pair = (byte[:-1] << np.uint32(8)) | byte[1:]
    triple = (pair[:-1] << np.uint32(8)) | byte[2:]
    at = np.flatnonzero(letter)
    length = last - first + 1
    starts = np.cumsum(length) - length
    # A sum of mixed (byte, place) values is a hash of the whole word.
    place = (np.arange(len(at)) - np.repeat(starts, length)).astype(np.uint32)
    spelled = np.add.reduceat(((byte[at] + np.uint32(1)) * _MIX) ^ (place * np.uint32(0xC2B2AE35)) * (byte[at] | np.uint32(1)),
                              starts, dtype=np.uint32)
    features = np.empty(2 * len(at) + 3 * len(first), np.uint32)
    own = 2 * starts + 3 * np.arange(len(first))
    inner = np.repeat(own + 3, length) + 2 * place.astype(np.int64)
    features[own] = _slot(spelled, 1)
    features[own + 1] = _slot(triple[first], 2)
    features[own + 2] = _slot(triple[last - 2], 3)
    features[inner] = _slot(pair[at - 1], 4)
    features[inner + 1] = _slot(triple[at - 1], 5)
    return Words(features, own, counts)


@dataclass(frozen=True)
class LanguageModel:
    """Learned weights of the field over its languages."""

    languages: list[str]
    weights: np.ndarray  # feature table x languages
    transitions: np.ndarray  # from x to, log scale

    def emissions(self, words: Words) -> np.ndarray:
        if not len(words.starts):
            return np.zeros((0, len(self.languages)), np.float32)
        return np.add.reduceat(self.weights[words.features], words.starts, axis=0)

    def marginals(self, words: Words) -> np.ndarray:
        """Each word's language probabilities given its whole text."""
        ahead, back, _, _ = forward_backward(self.emissions(words), self.transitions, words.counts)
        return _normed(ahead * back)


def _normed(values: np.ndarray) -> np.ndarray:
    """Each row (or matrix) divided by its sum."""
    return values / values.sum(axis=tuple(range(1, values.ndim)), keepdims=True)


def _side_by_side(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by falling size, and how many are longer than 0, 1, 2, ... in that order."""
    order = np.argsort(-sizes, kind="stable")
    return order, np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")


def forward_backward(emissions: np.ndarray, transitions: np.ndarray, counts: np.ndarray):
    """Forward and backward messages of every word of every text.

    Returns (ahead, back, odds, step); ``ahead * back``, normed, are the word
    probabilities. All texts move in step. To keep the number of steps small,
    texts are cut into stretches; a first pass turns each stretch into the
    matrix that carries a message across it, so no message is approximated.
    """
    kinds = len(transitions)
    odds = np.exp(emissions - emissions.max(axis=1, keepdims=True, initial=-1e9)).astype(np.float32) + np.float32(1e-20)
    step = np.exp(transitions - transitions.max()).astype(np.float32)
    per_text = -(-counts // STRETCH)
    text = np.repeat(np.arange(len(counts)), per_text)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    begin = (np.cumsum(counts) - counts)[text] + nth * STRETCH
    size = np.minimum(STRETCH, counts[text] - nth * STRETCH)
    order, live = _side_by_side(size)
    begin_in_order = begin[order]

    enter = np.full((len(text), kinds), 1 / kinds, np.float32)
    leave = np.ones((len(text), kinds), np.float32)
    if per_text.max(initial=0) > 1:
        across = np.tile(np.eye(kinds, dtype=np.float32), (len(text), 1, 1))
        for t, n in enumerate(live):
            moved = (across[:n].reshape(-1, kinds) @ step).reshape(n, kinds, kinds)
            across[:n] = _normed(moved * odds[begin_in_order[:n] + t][:, None, :])
        across[order] = across.copy()
        by_text, long = _side_by_side(per_text)
        first = (np.cumsum(per_text) - per_text)[by_text]
        for c, n in list(enumerate(long))[1:]:
            at = first[:n] + c
            enter[at] = _normed(np.einsum("ni,nij->nj", enter[at - 1], across[at - 1]))
        for c, n in list(enumerate(long))[:0:-1]:
            at = first[:n] + c
            leave[at - 1] = _normed(np.einsum("nij,nj->ni", across[at], leave[at]))

    ahead, back = np.empty_like(odds), np.empty_like(odds)
    state = enter[order]
    for t, n in enumerate(live):
        at = begin_in_order[:n] + t
        ahead[at] = state = _normed((state[:n] @ step) * odds[at])
    back[begin + size - 1] = leave
    for t in range(len(live) - 1, 0, -1):
        at = begin_in_order[: live[t]] + t
        back[at - 1] = _normed((back[at] * odds[at]) @ step.T)
    return ahead, back, odds, step


def train_language_model(excerpts: list[tuple[str, str]], seed: int = 7) -> LanguageModel:
    """Fit the field to (text, language) excerpts by gradient ascent on its likelihood.

    Excerpts are shuffled and strung together, three to a training text, so that
    the transitions learn from texts that switch languages.
    """
    languages = sorted({language for _, language in excerpts})
    shuffled = [excerpts[i] for i in np.random.default_rng(seed).permutation(len(excerpts))]
    words = find_words([text for text, _ in shuffled])
    label = np.repeat([languages.index(language) for _, language in shuffled], words.counts)
    counts = np.add.reduceat(words.counts, np.arange(0, len(shuffled), 3))
    follows = np.ones(len(label), bool)
    follows[(np.cumsum(counts) - counts)[counts > 0]] = False
    later = np.flatnonzero(follows)
    truth = np.eye(len(languages), dtype=np.float32)[label]
    observed = truth[later - 1].T @ truth[later]
    used, slot = np.unique(words.features, return_inverse=True)
    owner = np.repeat(np.arange(len(label)), np.diff(np.append(words.starts, len(words.features))))
    weights, links = np.zeros((len(used), len(languages)), np.float32), np.zeros((len(languages),) * 2, np.float32)
    means = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, links)]
    for epoch in range(1, EPOCHS + 1):
        scores = np.add.reduceat(weights[slot], words.starts, axis=0)
        ahead, back, odds, step = forward_backward(scores, links, counts)
        missed = (truth - _normed(ahead * back))[owner]
        pairs = _normed(np.einsum("ni,nj->nij", ahead[later - 1], (back * odds)[later]) * step)
        slopes = (np.stack([np.bincount(slot, m, len(used)) for m in missed.T], axis=1) - DECAY * len(label) * weights,
                  observed - pairs.sum(axis=0) - DECAY * len(label) * links)
        for value, slope, (mean, square) in zip((weights, links), slopes, means, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value += RATE * (mean / (1 - 0.9**epoch)) / (np.sqrt(square / (1 - 0.99**epoch)) + 1e-8)
    table = np.zeros((1 << TABLE_BITS, len(languages)), np.float32)
    table[used] = weights
    return LanguageModel(languages, table, links)


def sample_excerpts(docs: DataFrame, per_language: int = EXCERPTS, words: int = EXCERPT_WORDS) -> list[tuple[str, str]]:
    """About ``per_language`` excerpts of ``words`` words from documents of each language.

    Documents are picked by a hash of their id and cut at a hashed place; this
    bounded sample is all that the driver receives.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER)).select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    pick = F.expr("pmod(xxhash64(doc_id, 'excerpt'), 1000000) / 1e6") < F.lit(float(per_language)) / F.col("n")
    split = F.split("text", "\\s+")
    start = F.expr(f"1 + pmod(xxhash64(doc_id, 'place'), greatest(size(words) - {words}, 1))").cast("int")
    # One row per language, as many as the model has columns; a shuffle by language would pile whole texts up in a few tasks.
    rows = (labelled.join(F.broadcast(sizes), "lang").where(pick).withColumn("words", split)
            .select(F.substring(F.array_join(F.slice("words", start, words), " "), 1, EXCERPT_CHARACTERS).alias("text"), "lang"))
    return [(r["text"], r["lang"]) for r in sorted(rows.collect())]


def identify_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, judged on the whole text alone.

    The score is the language's share of the probability over all words. A text
    that is null or has no letter is ``und`` with score 0, and so is every text
    if there is no model. Equal texts get equal results; other columns stay.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_predict(model, rows["text"].tolist()) for rows in slices(batch.to_frame("text"))]
            yield pd.concat(found, ignore_index=True) if found else pd.DataFrame({"lang_pred": [], "score": []})

    lettered = F.coalesce(F.col(text).rlike(LETTER), F.lit(False))
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    guess = docs.withColumn("__guess", predict(F.when(lettered, F.col(text)).otherwise("")))
    return guess.withColumns({"lang_pred": F.col("__guess.lang_pred"), "score": F.col("__guess.score")}).drop("__guess")


def _predict(model: LanguageModel, texts: list[str]) -> pd.DataFrame:
    words = find_words(texts)
    sums = np.zeros((len(texts), len(model.languages)))
    spoken = words.counts > 0
    if spoken.any():
        begin = (np.cumsum(words.counts) - words.counts)[spoken]
        sums[spoken] = np.add.reduceat(model.marginals(words), begin, axis=0, dtype=np.float64)
        sums[spoken] /= sums[spoken].sum(axis=1, keepdims=True)
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    return pd.DataFrame({"lang_pred": names[np.where(spoken, sums.argmax(axis=1), -1)], "score": sums.max(axis=1)})


def learn_languages(docs: DataFrame) -> LanguageModel | None:
    """A model of the languages in ``docs`` (doc_id, text, lang); None if no text is labelled."""
    excerpts = sample_excerpts(docs)
    return train_language_model(excerpts) if excerpts else None
