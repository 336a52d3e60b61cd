"""Alignment of two tokenizers: which tokens of one stand for which of the other.

Both tokenizers spell the same bytes, so every token covers a range of a text's
bytes. An as-of merge within each document gives every token start the other
side's token that covers it; both directions together give all overlaps, and
where two overlapping tokens end at the same byte, a group of tokens ends.
Links are the pairs of tokens, one of each side, in the same group.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.tables import slices, stored
from playerpulse.llm.tokens import WordCache, ragged

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
#: Texts of about so many characters in all are aligned together.
SLICE_CHARACTERS = 1 << 18
#: At most this many id pairs are broadcast: those that make up more than one in as many links.
BROADCAST_PAIRS = 100_000

ALIGNED_SCHEMA = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, "
                  "link_a array<int>, link_b array<int>, link_n array<bigint>")

# Texts in which white space may join its neighbours, or that hold the marks used below.
_RARE_SPACE = re.compile("[\x00\x01\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

#: Marks the ids of side b where those of both sides stand together.
_SIDE_B = 1 << 24

#: Ids of each of many parts of texts.
Encoder = Callable[[list[str]], list[list[int]]]


class _Bytes:
    """Byte strings by number, for looking up many at a time."""

    def __init__(self, strings: Iterable[bytes]):
        strings = list(strings)
        self.sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        self._starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self._data = np.frombuffer(b"".join(strings), np.uint8)

    def joined(self, numbers: np.ndarray) -> bytes:
        return ragged(self._data, self._starts, numbers)[0].tobytes()


def _units(text: str) -> list[str]:
    """Parts of ``text`` that both tokenizers encode by themselves.

    A bare part has a space in front, one marked \\x01 a line end. \\x00 marks a
    text that is not divided.
    """
    spaces = "  " in text or " \n" in text or "\n " in text or "\n\n" in text
    if spaces or text[:1] in " \n" or text[-1:] == " " or _RARE_SPACE.search(text):
        return ["\0" + text]
    return text.replace("\n", " \1").split(" ")


def _spelled(unit: str) -> str:
    return "\n" + unit[1:] if unit[:1] == "\1" else " " + unit.removeprefix("\0")


def byte_side(path: str) -> tuple[Encoder, _Bytes]:
    """Encoder of a byte-level tokenizer file, and the bytes of each id."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # Visible Latin-1 characters stand for their own byte, those from 256 on for the other bytes in order.
    visible = [b for b in range(256) if 32 < b < 127 or 160 < b != 173]
    spelled = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*visible}))}
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    texts = [b""] * (1 + max(tokenizer.get_vocab().values()))
    for token, i in vocabulary.items():
        texts[i] = bytes(spelled.get(c, 0) for c in token)
    return lambda units: [e.ids for e in tokenizer.encode_batch_fast(
        [_spelled(u) for u in units], add_special_tokens=False)], _Bytes(texts)


def piece_side(path: str) -> tuple[Encoder, _Bytes]:
    """Encoder of a SentencePiece model that puts a space in front of texts, and the bytes of each id."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    texts = [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(units: list[str]) -> list[list[int]]:
        ids = model.encode([_spelled(u).removeprefix(" ") for u in units], num_threads=1)
        # A part after a line end has no space of its own.
        return [i[1:] if u[:1] == "\1" else i for u, i in zip(units, ids, strict=True)]

    return encode, _Bytes(texts)


def _ends_in_common(a_ends: np.ndarray, a_docs: np.ndarray, b_ends: np.ndarray, b_docs: np.ndarray) -> np.ndarray:
    """The ends of the groups: bytes at which overlapping tokens of both sides end.

    Ends count the bytes of all documents, one after the other.
    """
    sides = [pd.DataFrame({"start": np.concatenate([[0], ends[:-1]]), "doc": docs, "end": ends})
             for ends, docs in ((a_ends, a_docs), (b_ends, b_docs))]
    found = [pd.merge_asof(own, other, on="start", by="doc", suffixes=("", "_other")) for own, other in (sides, sides[::-1])]
    common = np.sort(np.concatenate([f["end"].to_numpy()[(f["end"] == f["end_other"]).to_numpy()] for f in found]), kind="stable")
    return common[np.diff(common, prepend=-1) > 0]


def _pairs(group: list[np.ndarray], ids: list[np.ndarray], doc_of: np.ndarray) -> tuple[np.ndarray, ...]:
    """Document, two ids and number of links of every id pair; all groups are given by their token ids."""
    distinct = [np.unique(g << 32 | i, return_counts=True) for g, i in zip(group, ids, strict=True)]
    (a, a_times), (b, b_times) = distinct
    per_group = np.bincount(b >> 32, minlength=len(doc_of))
    first = np.cumsum(per_group) - per_group
    times = per_group[a >> 32]
    left = np.repeat(np.arange(len(a)), times)
    right = first[a[left] >> 32] + np.arange(len(left)) - np.repeat(np.cumsum(times) - times, times)
    doc, a_id, b_id = doc_of[a[left] >> 32], a[left] & 0xFFFFFFFF, b[right] & 0xFFFFFFFF
    order = np.lexsort((b_id, a_id, doc))
    doc, a_id, b_id, n = doc[order], a_id[order], b_id[order], (a_times[left] * b_times[right])[order]
    new = np.flatnonzero(np.diff(doc, prepend=-1) | np.diff(a_id, prepend=-1) | np.diff(b_id, prepend=-1))
    return doc[new], a_id[new], b_id[new], np.add.reduceat(n, new) if len(new) else n


@lru_cache(maxsize=1)
def aligner(byte_tokenizer: str, piece_model: str) -> Aligner:
    """The worker's aligner for two tokenizer files."""
    return Aligner(byte_side(byte_tokenizer), piece_side(piece_model))


class Aligner:
    """Aligns texts by two tokenizers, each an encoder with the bytes of its ids."""

    def __init__(self, a: tuple[Encoder, _Bytes], b: tuple[Encoder, _Bytes]):
        self._spelled = a[1], b[1]

        def encode(units: list[str]) -> tuple[np.ndarray, np.ndarray]:
            both = [(left, right) for left, right in zip(a[0](units), b[0](units), strict=True)]
            sizes = np.fromiter((len(left) + len(right) for left, right in both), np.int64, len(both))
            ids = (i for left, right in both for i in chain(left, map(_SIDE_B.__or__, right)))
            return np.fromiter(ids, np.uint32, sizes.sum()), sizes

        self._cache = WordCache(encode)
        # Every id as a decimal number with the mark that can follow it.
        self._numbers = _Bytes(f"{i}{mark}".encode() for i in range(max(len(s.sizes) for s in self._spelled)) for mark in ",|;")

    def align(self, texts: list[str]) -> pd.DataFrame:
        """One row per text: numbers of tokens and groups, the groups as text, and the linked id pairs."""
        encoded, counts = self._cache.joined([_units(t) if t else [] for t in texts])
        owner, of_b = np.repeat(np.arange(len(texts)), counts), encoded >= _SIDE_B
        ids = [encoded[~of_b].astype(np.int64), (encoded[of_b] - _SIDE_B).astype(np.int64)]
        docs = [owner[~of_b], owner[of_b]]
        sizes = [spelled.sizes[i] for spelled, i in zip(self._spelled, ids, strict=True)]
        same = np.array([bool(t) for t in texts], bool)
        for side, spelled in enumerate(self._spelled):
            data, at = spelled.joined(ids[side]), 0
            ends = np.cumsum(np.bincount(docs[side], sizes[side], len(texts)).astype(np.int64)).tolist()
            for row, (text, end) in enumerate(zip(texts, ends, strict=True)):
                same[row] &= data[at:end] == b" " + text.encode()
                at = end
        kept = [same[d] for d in docs]
        ids, docs, sizes = ([part[k] for part, k in zip(parts, kept, strict=True)] for parts in (ids, docs, sizes))
        ends = [np.cumsum(s) for s in sizes]
        common = _ends_in_common(ends[0], docs[0], ends[1], docs[1])
        group = [np.searchsorted(common, e) for e in ends]
        sizes = [np.bincount(g, minlength=len(common)) for g in group]
        doc_of = np.zeros(len(common), np.int64)
        doc_of[group[0]] = docs[0]

        # The tokens of both sides group by group, each with the mark behind it.
        before = [np.cumsum(s) - s for s in sizes]
        text, owner = np.empty(len(ids[0]) + len(ids[1]), np.int64), np.empty(len(ids[0]) + len(ids[1]), np.int64)
        for side, mark in enumerate((1, 2)):
            place = np.arange(len(ids[side])) + (before[1][group[0]] if side == 0 else (before[0] + sizes[0])[group[1]])
            last = np.diff(group[side], append=len(common)) != 0
            text[place], owner[place] = 3 * ids[side] + mark * last, docs[side]
        written = self._numbers.joined(text).decode("ascii")
        stops = np.cumsum(np.bincount(owner, self._numbers.sizes[text], len(texts)).astype(np.int64)).tolist()

        doc, a, b, n = _pairs(group, ids, doc_of)
        bounds = np.searchsorted(doc, np.arange(1, len(texts)))
        return pd.DataFrame({
            "n_a": np.bincount(docs[0], minlength=len(texts)), "n_b": np.bincount(docs[1], minlength=len(texts)),
            "n_groups": np.bincount(doc_of, minlength=len(texts)),
            "groups": [written[s: max(s, e - 1)] for s, e in zip([0, *stops[:-1]], stops, strict=True)],
            **{f"link_{name}": np.split(values, bounds) for name, values in (("a", a), ("b", b), ("n", n))}})


def align_documents(docs: DataFrame, byte_tokenizer: str | None = None, piece_model: str | None = None) -> DataFrame:
    """The alignment of both tokenizers on every whole text of ``docs`` (doc_id, text).

    ``byte_tokenizer`` (side a) and ``piece_model`` (side b) are files on every
    executor, by default those in the folder TOKENIZER_DIR. Both encode the text
    behind a space. n_a and n_b count the tokens, ``groups`` spells the groups as
    ``a1,a2|b1;a3|b2,b3``, and link_a, link_b and link_n hold the distinct id pairs
    with their numbers of links. Null and empty texts, and texts that the tokens
    of a side do not spell again, have no tokens. Repeated rows are aligned each time.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = byte_tokenizer or os.path.join(folder, BYTE_TOKENIZER), piece_model or os.path.join(folder, PIECE_MODEL)

    def align(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in (s for batch in batches for s in slices(batch, characters=SLICE_CHARACTERS)):
            found = aligner(*paths).align(rows["text"].fillna("").tolist())
            found.insert(0, "doc_id", rows["doc_id"].to_numpy())
            yield found

    return docs.select("doc_id", "text").mapInPandas(align, ALIGNED_SCHEMA)


def rate_links(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """``aligned`` without its links, but with n_links, n_best and count_sum.

    ``aligned`` comes from :func:`align_documents` and may lack ``groups``. An id
    pair's count is the number of rows that hold it linked. ``n_best`` counts the
    links whose pair has the highest count of its a id, ties included, and
    ``count_sum`` adds up the counts of all links.
    """
    rows = stored(aligned.withColumn("__row", F.monotonically_increasing_id()), "aligned-documents")
    links = rows.select("__row", F.explode(F.arrays_zip("link_a", "link_b", "link_n")).alias("link")).select(
        "__row", F.col("link.link_a").alias("a"), F.col("link.link_b").alias("b"), F.col("link.link_n").alias("n"))
    counts = stored(links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("rows")), "pair-counts")
    # One row per id of a vocabulary.
    highest = F.broadcast(counts.groupBy("a").agg(F.max("rows").alias("highest")))
    rated = counts.join(highest, "a").select("a", "b", "rows", (F.col("rows") == F.col("highest")).alias("best"))
    # Fewer than ``broadcast_pairs`` pairs can each hold more than that part of all rows. They are sent
    # to every task; the rows of any other pair are few, so that no task gathers many.
    least = (counts.agg(F.sum("rows")).first()[0] or 0) / broadcast_pairs
    frequent = links.join(F.broadcast(rated.where(F.col("rows") > least)), ["a", "b"], "left")
    columns = ["__row", "n", "rows", "best"]
    rare = frequent.where("rows is null").select("__row", "a", "b", "n").join(rated.where(F.col("rows") <= least), ["a", "b"])
    sums = frequent.where("rows is not null").select(*columns).union(rare.select(*columns)).groupBy("__row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("rows")).alias("count_sum"))
    return rows.drop("link_a", "link_b", "link_n").join(sums, "__row", "left").drop("__row").fillna(
        0, ["n_links", "n_best", "count_sum"])
