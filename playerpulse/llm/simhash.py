"""Near duplicates by SimHash fingerprints, found through Golay codes.

A fingerprint of 64 bits has segments of 23, 23 and 18 bits. Two fingerprints
that differ in at most four bits differ in at most two bits over some pair of
segments. The perfect Golay code turns each segment into the indices of all code
words within four bits; segments that differ in up to two bits share one of
them. So each pair of segments gives several short keys, near fingerprints meet
under one of these, and a count of differing bits decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from playerpulse.llm.linking import connected_components, spanning_links, spread_keys, whole_groups
from playerpulse.llm.tables import slices, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
SEGMENTS = ((0, 23), (23, 23), (46, 18))
GOLAY_POLYNOMIAL = 0b101011100011
#: Links held by a task before it reduces them to a spanning set.
HELD_LINKS = 1 << 20


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text in UTF-8: the majority of the bits of its shingles' hashes, repeats included."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    begin = (ends - np.diff(ends, prepend=0)).tolist()
    end = (ends - 1).tolist()[words - 1:] or [len(joined)]
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(begin, end, strict=False)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at: at + 4096].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and ``print``, the fingerprint of the whole text as a signed long; null counts as empty."""

    def compute(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in (s for batch in batches for s in slices(batch)):
            prints = np.array([fingerprint(t.encode(), words) for t in rows["text"].fillna("")], np.uint64)
            yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "print": prints.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(compute, "doc_id bigint, print bigint")


# ---------------------------------------------------------------- Golay keys


def _syndrome(values: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the generator; words of the code have 0."""
    rest = values.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GOLAY_POLYNOMIAL << (bit - 11))
    return rest


@lru_cache(maxsize=1)
def _error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """All patterns of up to four bits, ordered by syndrome, and where each syndrome's begin."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)], np.int64)
    syndromes = _syndrome(patterns)
    return patterns[np.argsort(syndromes, kind="stable")], np.concatenate([[0], np.cumsum(np.bincount(syndromes, minlength=2048))])


def near_codewords(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and 12-bit index of every code word within four bits of each 23-bit segment: one, or six."""
    patterns, starts = _error_patterns()
    syndromes = _syndrome(segments)
    counts = (starts[1:] - starts[:-1])[syndromes]
    row = np.repeat(np.arange(len(segments)), counts)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    return row, (segments[row] ^ patterns[starts[syndromes[row]] + nth]) >> 11


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and key for each combination of near code words of each pair of segments."""
    prints = prints.view(np.uint64)
    cut = [((prints >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    near = [near_codewords(segment) for segment in cut]
    rows, keys = [], []
    for pair, (a, b) in enumerate(combinations(range(3), 2)):
        (row_a, index_a), (row_b, index_b) = near[a], near[b]
        count_b = np.bincount(row_b, minlength=len(prints))
        first_b = np.cumsum(count_b) - count_b
        times = count_b[row_a]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        other = index_b[np.repeat(first_b[row_a], times) + nth]
        rows.append(np.repeat(row_a, times))
        keys.append((pair << 24) | (np.repeat(index_a, times) << 12) | other)
    return np.concatenate(rows), np.concatenate(keys)


def _near_in_groups(group: np.ndarray, prints: np.ndarray, nodes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links of the near rows within each run of equal ``group`` values."""
    links, held = [(nodes[:0], nodes[:0])], 0
    at, lag = np.arange(len(group)), 0
    while True:
        lag += 1
        at = at[at + lag < len(group)]
        at = at[group[at] == group[at + lag]]
        if not len(at):
            break
        near = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= most]
        links.append((nodes[near], nodes[near + lag]))
        held += len(near)
        if held > HELD_LINKS:
            links = [spanning_links(*map(np.concatenate, zip(*links, strict=True)))]
            held = len(links[0][0])
    return spanning_links(*map(np.concatenate, zip(*links, strict=True)))


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``prints`` (doc_id, print) with ``component_id``.

    Fingerprints link at ``max_bits`` (up to 4) or fewer differing bits; a
    component is named by its least doc_id. Equal fingerprints are one node.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits is {max_bits}; the code finds up to {MAX_BITS}")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    # The table is small beside its keys: without this, one task would make them all.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def keyed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values, ids = batch["print"].to_numpy(), batch["first_id"].to_numpy()
            for at in range(0, len(values), 2000):
                row, key = fuzzy_keys(values[at: at + 2000])
                yield pd.DataFrame({"key": key, "print": values[at + row], "first_id": ids[at + row]})

    def linked(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["key", "cell"]):
            group = (rows["key"].diff().ne(0) | rows["cell"].diff().ne(0)).cumsum().to_numpy()
            a, b = _near_in_groups(group, rows["print"].to_numpy().view(np.uint64), rows["first_id"].to_numpy(), max_bits)
            yield pd.DataFrame({"a": a, "b": b})

    keys = distinct.repartition(tasks, "print").mapInPandas(keyed, "key bigint, print bigint, first_id bigint")
    links = spread_keys(keys, keys, "print").select("key", "cell", "print", "first_id").mapInPandas(linked, "a bigint, b bigint")
    components = connected_components(links)
    named = distinct.join(components, F.col("first_id") == F.col("node"), "left")
    return prints.join(named.select("print", F.coalesce("component", "first_id").alias("component_id")), "print")


def group_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of ``docs`` (doc_id, text).

    Texts are lower-cased in A-Z and split at ASCII white space. A text of fewer
    than ``words`` words is one shingle; texts without words, null included, share
    fingerprint zero and so form one group. An empty table gives no row.
    """
    prints = stored(add_fingerprints(docs, words), "document-fingerprints")
    linked = link_fingerprints(prints, max_bits)
    return linked.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
