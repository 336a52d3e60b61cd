"""Run-length index of a small repetitive text, and the long matches it holds.

The Burrows-Wheeler transform of the text is kept as runs of equal bytes. Where
a run begins, the index samples the place of the suffix there, the place of the
suffix before it in sorted order and how far both agree. Between two samples
these follow by counting: going one byte on in the text shortens a match by one.
So the matching statistics of the whole text are streamed from its samples, of
which a repetitive text has few.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Symbols packed into the first sort key, nine bits each.
_PACKED = 7


@dataclass(frozen=True)
class RunIndex:
    """Samples at the run starts of the transform, ordered by place in the text."""

    size: int
    runs: int
    places: np.ndarray
    matches: np.ndarray  # place of the preceding suffix in sorted order
    lengths: np.ndarray  # bytes on which both agree

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """For each place another one with the longest match before it in sorted order, and its length."""
        spread = np.diff(np.append(self.places, self.size))
        on = np.arange(self.size) - np.repeat(self.places, spread)
        return np.repeat(self.matches, spread) + on, np.repeat(self.lengths, spread) - on


def join_segments(segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols 1 to 256 of all segments, each closed by a 0, and where each begins."""
    sizes = np.fromiter(map(len, segments), np.int64, len(segments)) + 1
    if not segments:
        return np.zeros(0, np.uint16), np.zeros(0, np.int64)
    text = np.frombuffer(b"\0".join(segments) + b"\0", np.uint8).astype(np.uint16) + np.uint16(1)
    ends = np.cumsum(sizes)
    text[ends - 1] = 0
    return text, ends - sizes


def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Places of all suffixes in order; a suffix ends at its segment's end, and equal ones go by place."""
    size = len(text)
    ends = np.flatnonzero(text == 0)
    left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(size)
    key = text.astype(np.int64)
    for have, more in ((1, 1), (2, 2), (4, 3)):
        # Append the symbols that follow, unless the segment ends before them.
        following = np.append(key, np.zeros(have, np.int64))[have:] >> 9 * (have - more)
        key = key << 9 * more | following * (left >= have)
    order = np.argsort(key)
    slots, in_order = np.arange(size), key[order]
    rank, depth, longest = np.empty(size, np.int64), _PACKED, int(left.max())
    while True:
        # A suffix ranks by the first slot of those equal to it so far; only shared ranks are sorted on.
        new = np.concatenate([[True], in_order[1:] != in_order[:-1]])
        rank[order[slots]] = 1 + slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        slots = slots[~(new & np.append(new[1:], True))]
        if not len(slots):
            return order
        open_ = order[slots]
        if depth >= longest:
            order[slots] = open_[np.argsort(rank[open_] * size + open_)]
            return order
        further = np.where(left[open_] > depth, rank[np.minimum(open_ + depth, size - 1)], 0)
        key = rank[open_] * (size + 1) + further
        by_key = np.argsort(key)
        order[slots], in_order = open_[by_key], key[by_key]
        depth *= 2


def _agreement(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """On how many symbols the suffixes at ``a`` and ``b`` agree before one of them ends."""
    length, live = np.zeros(len(a), np.int64), np.arange(len(a))
    padded = np.concatenate([text, np.zeros(16, np.uint16)])
    wide = np.ndarray(len(padded) - 3, np.uint64, padded.tobytes(), strides=(2,))
    ended = lambda w: ((w - np.uint64(0x0001000100010001)) & ~w & np.uint64(0x8000800080008000)) != 0
    while len(live):
        x, y = wide[a[live] + length[live]], wide[b[live] + length[live]]
        same = (x == y) & ~ended(x)
        length[live[same]] += 4
        rest = live[~same]
        for _ in range(3):
            symbol = padded[a[rest] + length[rest]]
            rest = rest[(symbol == padded[b[rest] + length[rest]]) & (symbol != 0)]
            length[rest] += 1
        live = live[same]
    return length


def build_index(text: np.ndarray) -> RunIndex:
    """The index of a text made by :func:`join_segments`."""
    if not len(text):
        return RunIndex(0, 0, *(np.zeros(0, np.int64) for _ in range(3)))
    order = _sorted_suffixes(text)
    before = text[order - 1]
    # Segment ends count as different symbols, so they never share a run.
    starts = np.flatnonzero(np.concatenate([[True], (before[1:] != before[:-1]) | (before[1:] == 0)]))
    places, matches = order[starts], order[starts - 1]
    lengths = _agreement(text, places, matches)
    lengths[0] = 0  # the first suffix has none before it
    by_place = np.argsort(places)
    return RunIndex(len(text), len(starts), places[by_place], matches[by_place], lengths[by_place])


def repeated_places(index: RunIndex, length: int) -> np.ndarray:
    """Every place whose next ``length`` bytes also stand at an earlier place."""
    match, reach = index.matching_statistics()
    linked = np.flatnonzero(reach >= length)
    # Places with equal strings form a chain; follow it to its end by doubling the steps.
    root = np.arange(index.size)
    root[linked] = match[linked]
    live = linked
    while len(live):
        further = root[root[live]]
        moved = further != root[live]
        root[live] = further
        live = live[moved]
    least = np.arange(index.size)
    np.minimum.at(least, root[linked], linked)
    members = np.unique(np.concatenate([linked, root[linked]]))
    return members[least[root[members]] < members]
