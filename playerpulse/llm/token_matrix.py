"""Packed token-id matrices for training.

Each task packs its documents by best-fit decreasing. A segment tree over the
room left in open sequences finds the tightest one that still holds a piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from playerpulse.llm.tables import slices
from playerpulse.llm.tokens import rank_encoder

SEQUENCE_LENGTH = 2048
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
#: The first id after those of the rank file ends each document.
END_ID = 50256
#: Ids packed together; a task holds no more than this and one document.
BLOCK_IDS = 4 << 20

MATRIX_SCHEMA = ("part int, row int, n_ids int, ids binary, cumulative_lengths array<int>, "
                 "positions binary, doc_ids array<bigint>, starts array<bigint>")


class CapacityTree:
    """Open sequences by the room they have left; finds the least room that suffices."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.open[node] += by
            node >>= 1

    def put(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, row) of the tightest sequence that holds ``length``."""
        node = self.leaves + length
        if not self.open[node]:
            # Up to the first right-hand sibling with an open sequence, then down to its least room.
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.open[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return room, self.rows[room].pop()


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing: the indices of ``lengths`` that share each sequence."""
    tree, rows = CapacityTree(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, row = tree.take(lengths[i]) or (capacity, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        if room > lengths[i]:
            tree.put(room - lengths[i], row)
    return rows


def _matrix(pieces: list[tuple[int, int, np.ndarray]], capacity: int, part: int, first_row: int) -> pd.DataFrame:
    rows = []
    for row in pack_lengths([len(ids) for _, _, ids in pieces], capacity):
        held = [pieces[i] for i in row]
        ids, positions = np.zeros(capacity, "<u2"), np.zeros(capacity, "<u2")
        ends = np.cumsum([0] + [len(p[2]) for p in held])
        ids[: ends[-1]] = np.concatenate([p[2] for p in held])
        positions[: ends[-1]] = np.arange(ends[-1]) - np.repeat(ends[:-1], np.diff(ends))
        rows.append((part, first_row + len(rows), ends[-1], ids.tobytes(), ends, positions.tobytes(),
                     [p[0] for p in held], [p[1] for p in held]))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in MATRIX_SCHEMA.split(", ")])


def pack_token_ids(docs: DataFrame, ranks: str | None = None, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row per training sequence over all whole texts of ``docs`` (doc_id, text).

    ``ids`` and ``positions`` are little-endian unsigned 16-bit values, one per
    place of the sequence; places after ``n_ids`` are padding. A position counts
    from 0 at the start of each segment, and ``cumulative_lengths`` holds the
    segments' bounds, from 0 to ``n_ids``. Segment i holds the ids of
    ``doc_ids[i]`` from ``starts[i]`` on. Documents end with one end id; longer
    ones are cut at ``capacity`` and lose nothing (see :func:`unpack_token_ids`).

    ``ranks`` is the path of the rank file, by default the one in the folder
    TOKENIZER_DIR. Null and empty texts are one end id; repeated rows are packed
    each time; an empty table gives no sequence. Other columns are ignored.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part = rank_encoder(ranks), TaskContext.get().partitionId()
        pieces, held, row = [], 0, 0
        for rows in (s for batch in batches for s in slices(batch)):
            for doc_id, ids in zip(rows["doc_id"], encode(rows["text"].fillna("")), strict=True):
                ids = np.append(ids, END_ID).astype("<u2")
                pieces += [(doc_id, at, ids[at: at + capacity]) for at in range(0, len(ids), capacity)]
                held += len(ids)
            if held >= BLOCK_IDS:
                yield (matrix := _matrix(pieces, capacity, part, row))
                pieces, held, row = [], 0, row + len(matrix)
        if pieces:
            yield _matrix(pieces, capacity, part, row)

    return docs.select("doc_id", "text").mapInPandas(pack, MATRIX_SCHEMA)


def unpack_token_ids(rows: Iterable) -> dict[int, np.ndarray]:
    """The ids of each document, joined from the sequences that hold them (for bounded sets of rows)."""
    found: dict[int, dict[int, np.ndarray]] = {}
    for r in rows:
        ids, ends = np.frombuffer(r["ids"], "<u2"), r["cumulative_lengths"]
        for doc_id, start, a, b in zip(r["doc_ids"], r["starts"], ends[:-1], ends[1:], strict=True):
            found.setdefault(doc_id, {})[start] = ids[a:b]
    return {doc_id: np.concatenate([parts[at] for at in sorted(parts)]) for doc_id, parts in found.items()}
