"""Exact token counts of documents of any length.

A huge document is encoded in overlapping chunks with offsets.  Two neighbouring chunks are joined at a
place inside their overlap where white space meets a word and both have the same tokens on either side,
as no later character can change what stands before it.  If there is no such place the overlap is widened
until there is, at the latest when it holds the whole left chunk.  The next chunk is then as long as all before it,
so that a text without white space is encoded a few times at most, whatever its length.
"""

from __future__ import annotations

import functools
import re
from bisect import bisect_left
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tagwave.llm.tokenizing import WordEncoder, load_tokenizer

AGREE = 3
SPACE = re.compile(r"\s")
BATCH_CHARACTERS = 1 << 20


@functools.cache
def _library(path: str) -> tuple[Callable, Callable]:
    """Two functions of a tokenizer file: token numbers of many texts, and ids with starts of one.

    Nothing is added, cut or padded; starts are code points.
    """
    if path.endswith(".json"):
        tokenizer = load_tokenizer(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def spans(text: str) -> tuple[list[int], list[int]]:
            found = tokenizer.encode(text, add_special_tokens=False)
            return found.ids, [start for start, _ in found.offsets]

        return lambda texts: [len(x) for x in tokenizer.encode_batch(texts, add_special_tokens=False)], spans
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def pieces(text: str) -> tuple[list[int], list[int]]:
        found = model.encode(text, return_type="proto").pieces
        raw = np.frombuffer(text.encode() + b" ", dtype=np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        return [x.id for x in found], character[[x.begin for x in found]].tolist() if found else []

    return lambda texts: [len(x) for x in model.encode(texts, num_threads=1)], pieces


def common_boundary(text: str, left: tuple, right: tuple, least: int = 0) -> tuple[int, int] | None:
    """Token numbers in two overlapping chunks at which the right one can take over, or None.

    A chunk is its first character, its ids and its starts.  The boundary lies between white space and a
    word, AGREE tokens before and after it are the same in both chunks, and the left chunk's token number
    is ``least`` or more.
    """
    (a, ids_a, starts_a), (b, ids_b, starts_b) = left, right
    for j in range(AGREE, len(ids_b) - AGREE):
        place = b + starts_b[j]
        i = bisect_left(starts_a, place - a)
        if i + AGREE > len(ids_a):
            return None
        if i < max(AGREE, least) or starts_a[i] + a != place or text[place].isspace() == text[place - 1].isspace():
            continue
        near_a, near_b = slice(i - AGREE, i + AGREE), slice(j - AGREE, j + AGREE)
        if ids_a[near_a] == ids_b[near_b] and [x + a for x in starts_a[near_a]] == [x + b for x in starts_b[near_b]]:
            return i, j
    return None


def spliced_ids(text: str, path: str, chunk: int = 1 << 16, overlap: int = 512) -> list[int]:
    """The ids of ``text``, encoded ``chunk`` characters at a time with overlaps of ``overlap`` or more."""
    encode, done, skipped = _library(path)[1], [], 0
    left, end = (0, *encode(text[:chunk])), chunk
    while end < len(text):
        wide, cut, start, reach = overlap, None, end, end + chunk
        while cut is None and start > left[0]:
            start, wide = max(left[0], end - wide), wide * 2
            if start == left[0]:
                reach = end + max(chunk, end - start)
            elif not SPACE.search(text, start, end):
                continue
            right = (start, *encode(text[start:reach]))
            cut = common_boundary(text, left, right, skipped)
        if cut:
            done += left[1][skipped:cut[0]]
            skipped = cut[1]
        left, end = right, reach
    return done + left[1][skipped:]


def token_counts(text: Column, tokenizer: str, chunk: int = 1 << 16, overlap: int = 512, by_word: bool = False) -> Column:
    """The number of tokens of each text, as the library counts the whole text; 0 for a null text.

    Texts of at most ``chunk`` characters are encoded at once, longer ones piece by piece.  ``by_word`` lets
    the short ones use a WordEncoder, which is faster for the tokenizers that it is made for.
    """

    def of_batch(texts: pa.Array) -> pa.Array:
        counts, short, held, count = np.zeros(len(texts), dtype=np.int64), [], 0, _library(tokenizer)[0]
        if by_word:
            encoder = WordEncoder(tokenizer)
            count = lambda texts: [len(encoder.encode(x)) // 4 for x in texts]
        for i, value in enumerate(texts):
            whole = value.as_py() or ""
            if len(whole) > chunk:
                counts[i] = len(spliced_ids(whole, tokenizer, chunk, overlap))
            else:
                short.append((i, whole))
                held += len(whole)
            if held > BATCH_CHARACTERS or i == len(texts) - 1 and short:
                counts[[i for i, _ in short]] = count([x for _, x in short])
                short, held = [], 0
        return pa.array(counts)

    return F.arrow_udf(of_batch, "long")(text)
