"""Token ids of whole texts, encoding each distinct word once per worker."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain

import numpy as np

#: A worker forgets its words beyond these bounds and starts anew.
CACHED_WORDS = 1_000_000
CACHED_BYTES = 64 << 20

#: Split pattern that belongs to the byte-level rank files.
RANKS_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class _Numbers(dict):
    """Numbers words in the order in which they first appear."""

    def __init__(self):
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


def _joined(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))


def ragged(values: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of each of ``rows`` one after the other, and how many each has; row i begins at ``starts[i]``."""
    lengths = starts[rows + 1] - starts[rows]
    first = starts[rows] - np.cumsum(lengths) + lengths
    return values[np.repeat(first, lengths) + np.arange(lengths.sum())], lengths


class WordCache:
    """Encodes texts as the ids of their words, each looked up after its first use.

    ``encode`` takes new words and returns their ids one after the other, and
    how many each has.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._numbers, self._bytes = _Numbers(), 0
        self._ids, self._starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def joined(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each given as its words, and how many each has."""
        if len(self._numbers) > CACHED_WORDS or self._bytes > CACHED_BYTES:
            self._forget()
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        words = np.fromiter(map(self._numbers.__getitem__, chain.from_iterable(texts)), np.int64, counts.sum())
        if new := self._numbers.new:
            self._numbers.new = []
            self._bytes += sum(map(len, new))
            ids, lengths = self._encode(new)
            self._ids = np.concatenate([self._ids, ids])
            self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(lengths)])
        ids, lengths = ragged(self._ids, self._starts, words)
        return ids, np.diff(np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(counts)], prepend=0)

    def __call__(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """The ids of each text."""
        ids, counts = self.joined(texts)
        return np.split(ids, np.cumsum(counts)[:-1]) if texts else []


# Letters and what stands between them: in ASCII the tokenizer joins the two in contractions only.
# Other marks may join those beside them or combine with a letter, so such words stay whole.
_PARTS = re.compile(rb"[a-z]+|[^a-z]+")
_UNDIVIDED = re.compile(rb"['A-Z\x80-\xff]|<\|")
# What keeps a text from being lowered: some letters combine with a mark only when they are small.
_AS_WRITTEN = b"<|", b"\xcc", b"\xcd"


@lru_cache(maxsize=2)
def word_encoder(path: str) -> Callable[[Iterable[str]], list[np.ndarray]]:
    """Encoder for a lower-casing tokenizer file that drops white space.

    White space always ends a token there, so a text's ids are those of its
    words one after the other. Letters A-Z are lowered first, which lets more
    words share an entry, unless the text may spell a special token or has
    combining marks.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    parts = WordCache(lambda new: _joined([e.ids for e in tokenizer.encode_batch_fast(
        [w.decode() for w in new], add_special_tokens=False)]))
    cache = WordCache(lambda new: parts.joined([[w] if _UNDIVIDED.search(w) else _PARTS.findall(w) for w in new]))

    def encode(texts: Iterable[str]) -> list[np.ndarray]:
        data = [t.encode() for t in texts]
        return cache([(t if any(mark in t for mark in _AS_WRITTEN) else t.lower()).split() for t in data])

    return encode


_UNEVEN_SPACE = re.compile(rb"[\s\x1c-\x1f\x85]\s|[\t\r\x0b\x0c\x01]")


@lru_cache(maxsize=2)
def rank_encoder(path: str) -> Callable[[Iterable[str]], list[np.ndarray]]:
    """Encoder for a byte-level rank file; every byte of the text is kept.

    With single spaces and line ends, each space or line end starts a new token,
    so words are encoded by themselves, together with what precedes them. Other
    texts are encoded as a whole.
    """
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=RANKS_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def original(word: bytes) -> str:
        if word[-1:] == b"\xff":
            return word[:-1].decode()
        return ("\n" + word[1:].decode()) if word[:1] == b"\x01" else " " + word.decode()

    cache = WordCache(lambda new: _joined([encoding.encode_ordinary(original(w)) for w in new]))

    def words(text: bytes) -> list[bytes]:
        # \xff, which no text holds, marks what stands without a space; \x01 stands for a line end.
        if _UNEVEN_SPACE.search(text):
            return [text + b"\xff"]
        first, *rest = text.replace(b"\n", b" \x01").split(b" ")
        return [first + b"\xff", *rest]

    return lambda texts: cache([words(t.encode()) for t in texts])
