"""SentencePiece ids as the cheapest path through a weighted transducer.

The pieces of a model form a trie of weighted transitions from characters to
ids; its normaliser writes spaces as a mark, and a character without a piece
falls back to its bytes. Composing the transducer with a text gives a lattice
whose path of least total weight (tropical semiring) is the encoding.

Weights are the model's piece scores with the sign turned. For a unigram model
this is the best encoding. A BPE model's scores are merge ranks, and its encoding
is what merging in their order leaves. There, two pieces may follow each other
only if merging their joined text gives the same two; any other step has an
infinite weight. One path then remains at every place, the model's own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from playerpulse.llm.tables import slices
from playerpulse.llm.tokens import WordCache, ragged

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: What a fallback character costs beyond the dearest piece.
FALLBACK_COST = 10.0
_CHARACTER_BITS = 21
#: Marks an id that stands for a character without a piece.
_FALLBACK = 1 << 24
_ID_BITS = 25

ID_SCHEMA = "doc_id bigint, n_ids int, ids array<int>, restored boolean"


#: The start of a word, in the place of a preceding id.
_START = -1
#: Pairs of ids whose verdict a worker remembers.
KNOWN_PAIRS = 2_000_000


class _Neighbours(dict):
    """Whether a piece may follow another, or begin a word, worked out once per pair from the merge ranks."""

    def __init__(self, pieces: dict[int, tuple[str, float]]):
        super().__init__()
        self._texts = {i: text for i, (text, _) in pieces.items()}
        self._ranks = {text: weight for text, weight in pieces.values()}

    def merged(self, text: str) -> list[str]:
        """``text`` after all merges: again and again the two neighbours of least rank, the first of equal ones."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self._ranks.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            least = min(ranks)
            if least == np.inf:
                break
            at = ranks.index(least)
            parts[at: at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _text(self, i: int) -> str:
        return chr(i - _FALLBACK) if i >= _FALLBACK else self._texts[i]

    def __missing__(self, pair: int) -> bool:
        if len(self) >= KNOWN_PAIRS:
            self.clear()
        before, after = (pair >> _ID_BITS) + _START, pair & (1 << _ID_BITS) - 1
        texts = [self._text(i) for i in (before, after) if i != _START]
        self[pair] = fits = self.merged("".join(texts)) == texts
        return fits

    def fit(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The verdict of each pair of ids."""
        pairs, places = np.unique((before - _START) << _ID_BITS | after, return_inverse=True)
        return np.fromiter(map(self.__getitem__, pairs.tolist()), bool, len(pairs))[places]


class PieceTransducer:
    """The compiled model: trie transitions, what each state emits, and the bytes of each id."""

    def __init__(self, pieces: dict[int, tuple[str, float]], byte_ids: list[int], controls: Iterable[int] = (),
                 merges: bool = False):
        """``pieces``: text and weight by id; ``byte_ids``: the ids of bytes 0 to 255; ``merges``: weights are merge ranks."""
        self._neighbours = _Neighbours(pieces) if merges else None
        texts = [text for text, _ in pieces.values()]
        #: Whether every path can be cut before a space that follows another character, and at line ends.
        self.divisible = not any(SPACE in text.lstrip(SPACE) or "\n" in text for text in texts)
        states: dict[tuple[int, str], int] = {}
        emits: dict[int, tuple[int, float]] = {}
        for i, (text, weight) in pieces.items():
            state = 0
            for character in text:
                state = states.setdefault((state, character), len(states) + 1)
            emits[state] = i, weight
        arcs = sorted((state << _CHARACTER_BITS | ord(c), to) for (state, c), to in states.items())
        self.keys, self.targets = np.array(arcs, np.int64).reshape(-1, 2).T.copy()
        self.emitted, self.weight = np.full(len(states) + 1, -1), np.full(len(states) + 1, np.inf)
        for state, (i, weight) in emits.items():
            self.emitted[state], self.weight[state] = i, weight
        self.depth = max((len(text) for text, _ in pieces.values()), default=0)
        self.fallback = max((w for _, w in pieces.values()), default=0.0) + FALLBACK_COST
        self.byte_ids = np.array(byte_ids, np.uint32)
        size = max([*pieces, *byte_ids, *controls]) + 1
        spelled = [b""] * size
        for i, (text, _) in pieces.items():
            spelled[i] = text.replace(SPACE, " ").encode()
        for byte, i in enumerate(byte_ids):
            spelled[i] = bytes([byte])
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_starts = np.concatenate([[0], np.cumsum([len(b) for b in spelled])])

    def _lattice(self, characters: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Edges (from, to, id, weight) of all words; ``ends`` holds the end of the word at each place."""
        at, state = np.arange(len(characters)), np.zeros(len(characters), np.int64)
        covered, edges = np.zeros(len(characters), bool), []
        for step in range(self.depth):
            inside = at + step < ends[at]
            at, state = at[inside], state[inside]
            key = state << _CHARACTER_BITS | characters[at + step]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[arc] == key
            at, state = at[known], self.targets[arc[known]]
            final = self.emitted[state] >= 0
            edges.append((at[final], at[final] + step + 1, self.emitted[state[final]], self.weight[state[final]]))
            if step == 0:
                covered[at[final]] = True
            if not len(at):
                break
        bare = np.flatnonzero(~covered)
        edges.append((bare, bare + 1, _FALLBACK + characters[bare], np.full(len(bare), self.fallback)))
        return tuple(np.concatenate(part) for part in zip(*edges, strict=True))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after the other, and how many each has."""
        characters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        size = np.fromiter(map(len, words), np.int64, len(words))
        end = np.cumsum(size)
        begin = end - size
        source, target, emitted, weight = self._lattice(characters, np.repeat(end, size))
        # All edges that end at place 1 of a word, then those at place 2, ...: each finds its start's final cost.
        place = target - np.repeat(begin, size)[source]
        order = np.argsort(place, kind="stable")
        source, target, emitted, weight = source[order], target[order], emitted[order], weight[order]
        # Words share no place: a word's end is kept apart from the next one's start.
        shift = np.repeat(np.arange(len(words)), size)[source]
        source, target = source + shift, target + shift
        places = len(characters) + len(words)
        cost, edge, last = np.full(places, np.inf), np.zeros(places, np.int64), np.full(places, _START)
        cost[begin + np.arange(len(words))] = 0
        bounds = np.searchsorted(place[order], np.arange(1, size.max(initial=0) + 2))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            a, to = np.arange(a, b), target[a:b]
            through = cost[source[a]] + weight[a]
            open_ = np.flatnonzero(np.isfinite(through))
            if self._neighbours is not None:
                open_ = open_[self._neighbours.fit(last[source[a[open_]]], emitted[a[open_]])]
            by_cost = open_[np.lexsort((through[open_], to[open_]))]
            best = by_cost[np.flatnonzero(np.diff(to[by_cost], prepend=-1))]
            cost[to[best]], edge[to[best]], last[to[best]] = through[best], a[best], emitted[a[best]]
        first, here = begin + np.arange(len(words)), end + np.arange(len(words))
        live, taken = np.flatnonzero(size), []
        here = here[live]
        while len(live):
            step = edge[here]
            taken.append((live, emitted[step]))
            here = source[step]
            more = here > first[live]
            live, here = live[more], here[more]
        if not taken:
            return np.zeros(0, np.uint32), np.zeros(len(words), np.int64)
        owner, ids = (np.concatenate(part)[::-1] for part in zip(*taken, strict=True))
        order = np.argsort(owner, kind="stable")
        return self._with_bytes(ids[order], np.bincount(owner, minlength=len(words)))

    def _with_bytes(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace each fallback character by the ids of its bytes."""
        bare = ids >= _FALLBACK
        if not bare.any():
            return ids.astype(np.uint32), counts
        code = ids[bare] - _FALLBACK
        width = np.ones(len(ids), np.int64)
        width[bare] = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        out = np.repeat(ids, width)
        data = code.astype("<u4").tobytes().decode("utf-32-le").encode()
        out[np.repeat(bare, width)] = self.byte_ids[np.frombuffer(data, np.uint8)]
        ends = np.concatenate([[0], np.cumsum(width)])[np.cumsum(counts)]
        return out.astype(np.uint32), np.diff(ends, prepend=0)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts in front; broken bytes are replaced."""
        data = ragged(self.spelled, self.spelled_starts, ids.astype(np.int64))[0].tobytes()
        return data.removeprefix(b" ").decode(errors="replace")


def compile_model(path: str) -> PieceTransducer:
    """The transducer of a SentencePiece model file that has byte pieces and leaves characters as they are."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    controls = [i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)]
    byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
    probe = "Ａ① é  x"
    if len(byte_ids) != 256 or model.decode(model.encode(probe)) != probe:
        raise ValueError(f"{path}: a model with byte pieces and without character rewriting is needed")
    skipped = {*controls, *byte_ids.values()}
    pieces = {i: (model.id_to_piece(i), -model.get_score(i)) for i in ids if i not in skipped}
    # Only merge ranks are whole numbers throughout.
    merges = all(weight == int(weight) for _, weight in pieces.values())
    return PieceTransducer(pieces, [byte_ids[b] for b in range(256)], controls, merges)


# Texts with more than one space between words, or with the marks used below.
_UNEVEN = re.compile(b"^ |  |[\x01]")
_WORDS = re.compile(b" +[^ ]*")


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> tuple[Callable[[Iterable[str]], list[np.ndarray]], PieceTransducer]:
    """Encoder of whole texts, and the transducer behind it.

    Where no piece reaches from a word into the next, the cheapest path of a text
    is that of its words, so each distinct word is composed once per worker.
    """
    transducer = compile_model(path)

    def spelled(word: bytes) -> str:
        if word[-1:] == b"\xff":
            word = word[:-1]
        else:
            word = b"\n" + word[1:] if word[:1] == b"\x01" else b" " + word
        return word.decode().replace(" ", SPACE)

    cache = WordCache(lambda new: transducer.encode_words([spelled(w) for w in new]))

    def words(text: bytes) -> list[bytes]:
        # \xff, which no text holds, marks a word with its own spaces; \x01 stands for a line end.
        if not text:
            return []
        if not transducer.divisible:
            return [b" " + text + b"\xff"]
        if _UNEVEN.search(text):
            return [w + b"\xff" for w in _WORDS.findall(b" " + text)]
        return text.replace(b"\n", b" \x01").split(b" ")

    return (lambda texts: cache([words(t.encode()) for t in texts])), transducer


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """The piece ids of every whole text of ``docs`` (doc_id, text), decoded again as a check.

    ``model`` is the path of the model file on every executor, by default the one
    in the folder TOKENIZER_DIR. ``restored`` tells whether decoding gives back
    the text; only a text that holds the space mark itself is not restored. Null
    and empty texts have no ids. Repeated rows are encoded each time.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)

    def encode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        to_ids, transducer = piece_encoder(model)
        for rows in (s for batch in batches for s in slices(batch)):
            texts = rows["text"].fillna("").tolist()
            ids = to_ids(texts)
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].to_numpy(), "n_ids": [len(i) for i in ids], "ids": ids,
                "restored": [transducer.decode(i) == t for i, t in zip(ids, texts, strict=True)]})

    return docs.select("doc_id", "text").mapInPandas(encode, ID_SCHEMA)
