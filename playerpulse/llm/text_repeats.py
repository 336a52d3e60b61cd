"""Removal of long passages that stand earlier in the corpus.

Every string of ``length`` bytes is dealt out by the least hash of the short
grams in it, so equal strings meet in one task wherever their documents lie.
Neighbouring strings with the same least hash travel as one segment, and only
segments whose hash occurs twice travel at all. A run-length index over the
segments of a task then finds what stands earlier. Strings of a passage that very
many documents share are compared by a 128-bit hash instead, of which each batch
passes on only the first place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.linking import whole_groups
from playerpulse.llm.run_index import build_index, join_segments, repeated_places
from playerpulse.llm.tables import slices, stored

MATCH_BYTES = 100
GRAM_BYTES = 16
#: Low bits that hold a place in a batch of texts, which may be one text of 2 GB.
PLACE_MASK = 0xFFFFFFFF
#: Segments of one hash that are indexed together. The strings of more are compared by their hashes.
KEY_ROWS = 20_000
#: Segments that a task indexes at once.
INDEX_ROWS = 8_000

SPOT_SCHEMA = "key bigint, doc_id bigint, start bigint, strings int, inner boolean"


def _gram_hashes(data: bytes) -> np.ndarray:
    """A hash of the 16 bytes at each place."""
    words = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))
    first, second = words[:-8] * np.uint64(0x9E3779B97F4A7C15), words[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = first ^ (second >> np.uint64(29)) ^ second
    mixed *= np.uint64(0xFF51AFD7ED558CCD)
    return mixed ^ (mixed >> np.uint64(32))


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach:]) if reach < width else values


def find_segments(texts: list[bytes], length: int = MATCH_BYTES) -> pd.DataFrame:
    """Runs of strings of ``length`` bytes whose least gram has one hash.

    Columns: key (the hash), text (its number), start (in the text), strings (how
    many) and inner: whether the gram comes twice, so that strings of the run can be
    equal to each other.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    strings = np.maximum(sizes - length + 1, 0)
    if not strings.sum():
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("key", "text", "start", "strings")} | {"inner": np.zeros(0, bool)})
    width = length - GRAM_BYTES + 1
    hashes = _gram_hashes(b"".join(texts))
    text = np.repeat(np.arange(len(texts)), strings)
    start = np.arange(len(text)) - np.repeat(np.cumsum(strings) - strings, strings)
    string = np.repeat(np.cumsum(sizes) - sizes, strings) + start
    # The place in the low bits makes the least value name the first, or the last, of equal grams. As many
    # bits for every batch let equal strings choose the same gram wherever they are.
    places = np.arange(len(hashes), dtype=np.uint64)
    low = np.uint64(PLACE_MASK)
    first = _sliding_least((hashes & ~low) | places, width)[string] & low
    last = low - (_sliding_least((hashes & ~low) | (low - places), width)[string] & low)
    key = hashes[first]
    run = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (text[1:] != text[:-1])]))
    count = np.diff(np.append(run, len(text)))
    return pd.DataFrame({"key": key[run].view(np.int64), "text": text[run], "start": start[run], "strings": count,
                         "inner": np.logical_or.reduceat(first != last, run) | (count > width)})


def _spots(batches: Iterable[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """All segments. Of those with one hash in a batch only the first is dealt by its hash.

    The others are known to repeat; ``dealt`` spreads them, so that a passage in
    every document sends a row per batch to its task, not one per document.
    """
    for batch in batches:
        parts = []
        for rows in slices(batch):
            found = find_segments([t.encode() for t in rows["text"].fillna("")], length)
            parts.append(found.assign(doc_id=rows["doc_id"].to_numpy()[found.pop("text")]))
        if parts:
            found = pd.concat(parts, ignore_index=True)
            again = found["key"].duplicated().to_numpy()
            found["known"] = found["inner"] | found["key"].duplicated(keep=False)
            found["dealt"] = np.where(again, np.arange(len(found)) * 0x9E3779B1 + found["doc_id"], found["key"])
            yield found


def _repeated(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of rows sorted by ``key``, those whose hash occurs again; the last row of a batch waits for the next."""
    held = None
    for batch in batches:
        if batch.empty:
            continue
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        key = rows["key"].to_numpy()
        same = key[1:] == key[:-1]
        twice = rows["known"].to_numpy() | np.append(same, False) | np.append(False, same)
        held = rows.iloc[-1:].assign(known=twice[-1])
        yield rows[twice][: int(twice[:-1].sum())].drop(columns=["known", "dealt"])
    if held is not None:
        yield held[held["known"]].drop(columns=["known", "dealt"])


#: What travels to the tasks that compare: segments (``end`` is 0), and strings of frequent segments
#: (no ``segment``; ``key`` and ``more`` are their hash), of which ``inner`` marks runs known to repeat.
PART_SCHEMA = "key bigint, doc_id bigint, start bigint, inner boolean, segment binary, more bigint, end bigint"


def _cut(batches: Iterable[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        frequent = []
        for rows in slices(batch):
            rows = rows[rows["spots"].notna()]
            out = [(s["key"], doc_id, s["start"], s["inner"], data[s["start"]: s["start"] + s["strings"] + length - 1], s["often"])
                   for doc_id, text, spots in rows[["doc_id", "text", "spots"]].itertuples(index=False)
                   for data in [text.encode()] for s in spots]
            found = pd.DataFrame(out, columns=["key", "doc_id", "start", "inner", "segment", "often"])
            often = found.pop("often").to_numpy(bool)
            yield found[~often].assign(more=0, end=0)
            frequent.append(found.loc[often, ["doc_id", "start", "segment"]])
        if frequent:
            yield from first_places(pd.concat(frequent, ignore_index=True), length)


def mark_repeats(rows: pd.DataFrame, length: int = MATCH_BYTES) -> pd.DataFrame:
    """Byte ranges (doc_id, start, end) of ``rows`` (key, doc_id, start, inner, segment) that stand earlier among them.

    Equal segments enter the index once, at their first place; the others are
    repeats from end to end. A segment that is then alone with its hash can only
    match itself, and is indexed if ``inner`` says that it may. Rows of one place
    come from repeated rows of the input and count once.
    """
    rows = rows.sort_values(["doc_id", "start"])
    rows = rows[~rows.duplicated(["key", "doc_id", "start"])]
    copy = rows["segment"].duplicated().to_numpy()
    doc_id, start, size = rows["doc_id"].to_numpy(), rows["start"].to_numpy(), rows["segment"].str.len().to_numpy()
    indexed = np.flatnonzero(~copy)
    shared = rows["key"].iloc[indexed].duplicated(keep=False).to_numpy()
    indexed = indexed[shared | rows["inner"].to_numpy()[indexed]]
    text, begin = join_segments(rows["segment"].iloc[indexed].tolist())
    place = repeated_places(build_index(text), length)
    first = np.concatenate([[True], place[1:] != place[:-1] + 1]) if len(place) else np.zeros(0, bool)
    last = np.append(first[1:], True) if len(place) else first
    owner = np.searchsorted(begin, place[first], side="right") - 1
    firsts = indexed[owner]
    return pd.DataFrame({
        "doc_id": np.concatenate([doc_id[copy], doc_id[firsts]]),
        "start": np.concatenate([start[copy], start[firsts] + place[first] - begin[owner]]),
        "end": np.concatenate([(start + size)[copy], start[firsts] + place[last] - begin[owner] + length])})


def string_hashes(data: bytes, length: int, seed: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes at each place, put together from hashes of 1, 2, 4, ... bytes."""
    factors = np.random.default_rng(seed).integers(1 << 62, 1 << 63, 2, np.uint64) * np.uint64(2) + np.uint64(1)

    def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = (left * factors[0]) ^ (left >> np.uint64(31))
        mixed = (mixed + right) * factors[1]
        return mixed ^ (mixed >> np.uint64(32))

    count, width, at = len(data) - length + 1, 1, 0
    values = (np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * factors[1]
    hashes = np.zeros(count, np.uint64)
    while width <= length:
        if length & width:
            hashes = joined(hashes, values[at: at + count])
            at += width
        if 2 * width <= length:
            values = joined(values[:-width], values[width:])
        width *= 2
    return hashes


def first_places(segments: pd.DataFrame, length: int = MATCH_BYTES) -> Iterator[pd.DataFrame]:
    """The first place of every string in ``segments``, and the runs of strings that stand earlier among them.

    So a string that stands in every document sends one row per batch to its task,
    and rows grow in proportion to the segments. Runs are spread by their place.
    """
    for rows in slices(segments, "segment"):
        data, sizes = b"".join(rows["segment"]), rows["segment"].str.len().to_numpy()
        strings = sizes - length + 1
        offset = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
        string = np.repeat(np.cumsum(sizes) - sizes, strings) + offset
        found = pd.DataFrame({
            "key": string_hashes(data, length, 1)[string].view(np.int64), "doc_id": np.repeat(rows["doc_id"].to_numpy(), strings),
            "start": np.repeat(rows["start"].to_numpy(), strings) + offset, "inner": False, "segment": b"",
            "more": string_hashes(data, length, 2)[string].view(np.int64)})
        # Rows of one place come from repeated rows of the input.
        found = found.drop_duplicates(["doc_id", "start"]).sort_values(["doc_id", "start"])
        again = found.duplicated(["key", "more"]).to_numpy()
        first, later = found[~again], found[again]
        yield first.assign(end=first["start"] + length)
        new = ((later["doc_id"].diff() != 0) | (later["start"].diff() != 1)).to_numpy()
        ends = later["start"].to_numpy()[np.append(new[1:], True)[: len(new)]] + length
        runs = later[new]
        yield runs.assign(key=runs["doc_id"] * 0x9E3779B1 + runs["start"], inner=True, end=ends)


def mark_later_places(rows: pd.DataFrame) -> pd.DataFrame:
    """Byte ranges of the strings in ``rows``, as :func:`first_places` gives them, that stand earlier among them."""
    strings = rows[~rows["inner"]].drop_duplicates(["doc_id", "start"]).sort_values(["doc_id", "start"])
    later = strings[strings.duplicated(["key", "more"])]
    return pd.concat([rows[rows["inner"]], later])[["doc_id", "start", "end"]]


def find_repeats(docs: DataFrame, length: int = MATCH_BYTES) -> DataFrame:
    """doc_id and ``spans`` (start, end in bytes of the text in UTF-8) of documents with repeats.

    A span covers strings of ``length`` bytes that also start earlier: in a
    document with a smaller doc_id, or before in the same one. Spans may touch or
    overlap. Equal rows are one document, so they do not repeat each other. If rows
    share a doc_id but not the text, it is unknown which came first: they have no
    spans and make nothing else a repeat.
    """
    texts = docs.select("doc_id", "text")
    digest = F.xxhash64("text")
    versions = texts.groupBy("doc_id").agg(F.min(digest).alias("one"), F.max(digest).alias("other"))
    mixed = stored(versions.where("one != other").select("doc_id"), "documents-of-many-texts")
    if not mixed.isEmpty():
        texts = texts.join(mixed, "doc_id", "left_anti")
    spots = texts.mapInPandas(lambda b: _spots(b, length), f"{SPOT_SCHEMA}, known boolean, dealt bigint")
    spots = stored(spots.repartition("dealt").sortWithinPartitions("key").mapInPandas(_repeated, SPOT_SCHEMA), "repeats")
    frequent = spots.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > KEY_ROWS)
    frequent = stored(frequent.select("key", F.lit(True).alias("often")), "frequent-keys")
    if frequent.isEmpty():
        spots = spots.withColumn("often", F.lit(False))
    else:
        spots = spots.join(frequent, "key", "left").withColumn("often", F.coalesce("often", F.lit(False)))
    by_document = spots.groupBy("doc_id").agg(
        F.collect_set(F.struct("key", "start", "strings", "inner", "often")).alias("spots"))
    # An outer join, like the one that later applies the spans, so that Spark deals the texts out once for both.
    parts = texts.join(by_document, "doc_id", "left").mapInPandas(lambda b: _cut(b, length), PART_SCHEMA)

    def marked(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["key"], INDEX_ROWS):
            strings = rows["end"].to_numpy() > 0
            if strings.any():
                yield mark_later_places(rows[strings])
            if not strings.all():
                yield mark_repeats(rows[~strings], length)

    marks = parts.repartition("key").sortWithinPartitions("key").mapInPandas(
        marked, "doc_id bigint, start bigint, end bigint")
    return marks.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def merge_spans(spans) -> list[tuple[int, int]]:
    """The maximal runs that ``spans`` cover, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without its merged ``spans``."""
    bounds = [0, *(place for span in spans for place in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True))


def _whole_characters(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` narrowed to the characters that they cover in full."""
    inner = []
    for start, end in spans:
        while start < end and text[start] & 0xC0 == 0x80:
            start += 1
        while start < end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        inner.append((start, end))
    return inner


def measure_repeats(docs: DataFrame, length: int = MATCH_BYTES) -> DataFrame:
    """What removing repeats leaves of every document of ``docs`` (doc_id, text).

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept_sha256, the digest of the remaining bytes. A null text has no bytes.
    """

    def measured(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, spans in batch[["doc_id", "text", "spans"]].itertuples(index=False):
                data, runs = (text or "").encode(), merge_spans(spans if spans is not None else ())
                kept = without_spans(data, runs)
                out.append((doc_id, len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return docs.select("doc_id", "text").join(find_repeats(docs, length), "doc_id", "left").mapInPandas(
        measured, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def remove_repeats(docs: DataFrame, length: int = MATCH_BYTES) -> DataFrame:
    """``docs`` with the repeats cut out of ``text``; every document and other column stays.

    A character that a repeat covers only in part stays whole. A null text stays null.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, runs in zip(texts, spans, strict=True):
            if text and runs is not None:
                data = text.encode()
                text = without_spans(data, _whole_characters(data, merge_spans(runs))).decode()
            out.append(text)
        return pd.Series(out, dtype=object)

    repeats = find_repeats(docs, length).withColumnRenamed("spans", "__spans")
    joined = docs.join(repeats, "doc_id", "left")
    return joined.withColumn("text", cut("text", "__spans")).select(*docs.columns)
