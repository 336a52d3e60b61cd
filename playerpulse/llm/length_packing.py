"""Best-fit packing planned on the histogram of lengths.

Only how many pieces have each length matters for a packing, so the plan is
made from at most ``capacity`` counts, however many documents there are. Each
piece then takes the slot that the plan holds for its rank within its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.llm.tables import slices, stored
from playerpulse.llm.tokens import word_encoder

SEQUENCE_LENGTH = 2048
END_ID = 0
TOKENIZER_FILE = "word_bpe_49k.json"

PIECE_SCHEMA = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
                "part int, rank_in_part bigint")


@dataclass(frozen=True)
class Slots:
    """``count`` places for pieces of one length, ``per_sequence`` in each sequence from ``offset`` on."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_packing(histogram: dict[int, int], capacity: int = SEQUENCE_LENGTH) -> list[Slots]:
    """Best-fit decreasing over counts: longest first, each into the tightest sequence that holds it.

    Sequences with equal room are kept as ranges. A length fills a sequence with
    as many pieces as fit before it turns to the next one, as best-fit does one
    by one, so each step places a whole range and the plan stays in the order of
    ``capacity`` rows.
    """
    room: dict[int, list[tuple[int, int]]] = {}
    plan, sequences = [], 0

    def leave(free: int, first: int, count: int) -> None:
        if free and count:
            room.setdefault(free, []).append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            free = min((r for r in room if r >= length), default=0)
            if free:
                first, count = room[free].pop()
                if not room[free]:
                    del room[free]
            else:
                free = capacity
                first, count = sequences, -(-left // (capacity // length))
                sequences += count
            fit = free // length
            placed = min(left, count * fit)
            plan.append(Slots(length, rank, placed, first, fit, capacity - free))
            full, rest = divmod(placed, fit)
            leave(free - fit * length, first, full)
            if rest:
                leave(free - rest * length, first + full, 1)
            leave(free, first + full + bool(rest), count - full - bool(rest))
            rank, left = rank + placed, left - placed
    return plan


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """The pieces of every document: its ids, an end id, cut only where it exceeds ``capacity``."""

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for rows in (s for batch in batches for s in slices(batch)):
            out = []
            for doc_id, ids in zip(rows["doc_id"], encode(rows["text"].fillna("")), strict=True):
                ids = np.append(ids, END_ID).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    cut_ids = ids[start: start + capacity]
                    out.append((doc_id, piece, start, len(cut_ids), zlib.crc32(cut_ids), part, seen[len(cut_ids)]))
                    seen[len(cut_ids)] += 1
            yield pd.DataFrame(out, columns=[c.split()[0] for c in PIECE_SCHEMA.split(", ")])

    return docs.select("doc_id", "text").mapInPandas(cut, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Every piece of ``docs`` (doc_id, text) with its sequence and its offset there.

    ``tokenizer`` is the path of a tokenizer file that every executor can read;
    by default the one in the folder TOKENIZER_DIR. A null or empty text is one
    end id. Repeated rows are packed each time, and an empty table gives none.

    The rank of a piece within its length is its rank within the task that cut
    it plus the pieces of that length in earlier tasks, so a length that most
    documents share is never sorted or gathered in one place.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = stored(cut_documents(docs, tokenizer, capacity), "packed-pieces")
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    # One row per length, so at most ``capacity`` rows.
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = docs.sparkSession.createDataFrame(
        [(s.length, s.first_rank, s.first_rank + s.count, s.first_sequence, s.per_sequence, s.offset)
         for s in plan_packing(histogram, capacity)],
        "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, per_sequence bigint, at bigint")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("rank_in_part"))
    slot = F.col("rank") - F.col("first_rank")
    placed = ranked.join(F.broadcast(plan), "length").where("rank >= first_rank and rank < end_rank")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(slot / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("at") + F.col("length") * (slot % F.col("per_sequence"))).alias("offset"))
