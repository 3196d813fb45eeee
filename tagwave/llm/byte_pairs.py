"""Byte-level BPE by merge replay: the words of many texts are encoded together, merge by merge.

An index from each possible merge to the places where its pair stands is kept in rank order.  The lowest
merge is applied at its places, and only the pairs beside them are looked up again.  Each distinct word of a
task takes part once, however often it occurs.
"""

from __future__ import annotations

import base64
import functools
from bisect import insort
from heapq import heapify, heappop, heappush
from itertools import pairwise
from operator import neg

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How the vocabulary's texts were split into words: English endings, letters, numbers and other signs, each with a space
#: before them, and white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MOST_WORDS = 150_000
TEXTS_AT_ONCE = 1 << 18


@functools.cache
def token_bytes(path: str) -> dict[int, bytes]:
    """The tokens of a ``.tiktoken`` file by rank, which is also their id."""
    with open(path, "rb") as file:
        return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}


class Merges:
    """The pairs of tokens that make up each token of a vocabulary."""

    def __init__(self, path: str):
        self.ranks = {token: rank for rank, token in token_bytes(path).items()}
        self.end = max(self.ranks.values()) + 1
        self.size = self.end + 1
        get = self.ranks.get
        self.pairs = {
            left * self.size + right: rank
            for token, rank in self.ranks.items() for i in range(1, len(token))
            if (left := get(token[:i])) is not None and (right := get(token[i:])) is not None
        }
        self.single = np.array([get(bytes([b])) for b in range(256)])
        self.bytes_merged = np.array([[get(bytes([a, b]), -1) for b in range(256)] for a in range(256)])

    def replay(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as unsigned 32-bit integers.

        A word's merges happen in the order that the vocabulary's library has: always the one of least rank,
        the leftmost where it stands several times.
        """
        size, end, pair = self.size, self.end, self.pairs.get
        text = np.frombuffer(b"".join(words), dtype=np.uint8)
        starts = np.cumsum([0, *map(len, words)]) + np.arange(1, len(words) + 2)
        inside = np.ones(starts[-1] + 1, dtype=bool)
        inside[starts - 1], inside[-1] = False, False
        symbols = np.full(len(inside), end)
        symbols[inside] = self.single[text]
        ids, after, before = symbols.tolist(), list(range(1, len(inside) + 1)), list(range(-1, len(inside) - 1))

        places = self._first_places(text, np.flatnonzero(inside))
        order, sooner = list(places), []
        heapify(order)
        while order:
            least = heappop(order)
            todo = sorted(places.pop(least), reverse=True)
            while todo or sooner:
                merged, at = heappop(sooner) if sooner else (least, todo.pop())
                right = after[at]
                if pair(ids[at] * size + ids[right]) != merged:
                    continue
                ids[at], ids[right] = merged, end
                after[at] = beyond = after[right]
                before[beyond] = at
                for first in (before[at], at):
                    new = pair(ids[first] * size + ids[after[first]])
                    if new is None:
                        continue
                    if new < least:
                        heappush(sooner, (new, first))
                    elif new == least:
                        insort(todo, first, key=neg)
                    elif new in places:
                        places[new].append(first)
                    else:
                        places[new] = [first]
                        heappush(order, new)
        symbols = np.array(ids, dtype="<u4")
        left = symbols != end
        flat, cuts = symbols[left].tobytes(), (4 * np.r_[0, np.cumsum(left)][starts]).tolist()
        return [flat[a:b] for a, b in pairwise(cuts)]

    def _first_places(self, text: np.ndarray, at: np.ndarray) -> dict[int, list[int]]:
        """Where each merge of two neighbouring bytes of one word could happen."""
        near = np.flatnonzero(np.diff(at) == 1)
        merged = self.bytes_merged[text[near], text[near + 1]]
        near, merged = near[merged >= 0], merged[merged >= 0]
        by_rank = np.argsort(merged, kind="stable")
        ranks, firsts = np.unique(merged[by_rank], return_index=True)
        found = at[near[by_rank]].tolist()
        return {rank: found[a:b] for rank, (a, b) in zip(ranks.tolist(), pairwise([*firsts.tolist(), len(found)]), strict=True)}


class TextEncoder(dict):
    """Ids by word, for texts that are split by ``PATTERN``; the memory starts anew at ``MOST_WORDS`` words."""

    def __init__(self, path: str):
        super().__init__()
        import regex

        self.merges = Merges(path)
        self.split = regex.compile(PATTERN).findall

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if len(self) > MOST_WORDS:
            self.clear()
        split = [self.split(text) for text in texts]
        new = list({word for words in split for word in words if word not in self})
        self.update(zip(new, self.merges.replay([word.encode() for word in new]), strict=True))
        return [b"".join(map(self.__getitem__, words)) for words in split]


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a file, one per process, so that later batches find the words of earlier ones."""
    return TextEncoder(path)


def encoded(text: Column, path: str) -> Column:
    """The token ids of each text as a binary of little-endian unsigned 32-bit integers; none for a null text.

    Strings that other tools treat as special tokens are ordinary text here.  The column is marked as not
    deterministic, so that Spark does not encode again for each use of the ids.
    """

    def of_batch(texts: pa.Array) -> pa.Array:
        encoder, found, waiting, held = text_encoder(path), [], [], 0
        for text in texts:
            waiting.append(text.as_py() or "")
            held += len(waiting[-1])
            if held > TEXTS_AT_ONCE:
                found += encoder.encode(waiting)
                waiting, held = [], 0
        return pa.array(found + encoder.encode(waiting), pa.binary())

    return F.arrow_udf(of_batch, "binary").asNondeterministic()(text)


def decoded(ids: Column, path: str) -> Column:
    """The bytes that token ids stand for; none for null ids."""

    def of_batch(batch: pa.Array) -> pa.Array:
        token = token_bytes(path).__getitem__
        return pa.array([b"".join(map(token, np.frombuffer(x.as_py() or b"", dtype="<u4").tolist())) for x in batch], pa.binary())

    return F.arrow_udf(of_batch, "binary")(ids)
