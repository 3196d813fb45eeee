"""Language identification with piece probabilities summed over all ways to cut a word.

A fixed public vocabulary gives the pieces.  Each language has a probability for every piece; a word's
probability is the sum over all its segmentations, which a forward pass adds up, and a text's is the
product over its words.  The probabilities are fitted by expectation maximisation on words of labelled
documents.
"""

from __future__ import annotations

import functools
import json
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST_WORD = 32
#: Runs of letters; longer ones are scored in parts of LONGEST_WORD letters.
LETTERS = re.compile(r"[^\W\d_]{1,%d}" % LONGEST_WORD)
WORD_START = "▁"
UNKNOWN = 1e-7
BLOCK_WORDS = 100_000
MOST_WORDS = 150_000
LATTICE_WORDS = 8_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Model(NamedTuple):
    """Languages and the probability of each vocabulary piece (rows) in each of them (columns)."""

    vocabulary: str
    languages: list[str]
    pieces: np.ndarray


@functools.cache
def vocabulary(path: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Sorted hashes of the vocabulary's pieces, their numbers in the file, and the longest piece's length."""
    if path.endswith(".json"):
        with open(path) as file:
            names = list(json.load(file)["model"]["vocab"])
    else:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    hashes = np.array([functools.reduce(lambda h, c: (h + ord(c)) * int(_STEP) % 2**64, name, 0) for name in names], dtype=np.uint64)
    order = np.argsort(hashes)
    return hashes[order], order, max(map(len, names))


def lattice(words: list[str], path: str) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray, np.ndarray]]]:
    """Word lengths, and every place where a piece fits: start, end, word numbers and piece numbers.

    ``words`` run from the longest to the shortest and begin with WORD_START.  A character that is no
    piece gets the number -1.
    """
    keys, numbers, longest = vocabulary(path)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    codes = np.zeros((len(words), lengths.max(initial=0)), dtype=np.uint64)
    for i, word in enumerate(words):
        codes[i, :len(word)] = np.frombuffer(word.encode("utf-32-le"), dtype="<u4")
    found = []
    for start in range(codes.shape[1]):
        hashes = np.zeros(len(words), dtype=np.uint64)
        for end in range(start + 1, min(start + longest, codes.shape[1]) + 1):
            active = int(np.searchsorted(-lengths, -end, side="right"))
            hashes = (hashes[:active] + codes[:active, end - 1]) * _STEP
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            rows = np.flatnonzero(keys[at] == hashes)
            pieces = numbers[at[rows]]
            if end == start + 1 and len(rows) < active:
                missing = np.setdiff1d(np.arange(active), rows, assume_unique=True)
                rows, pieces = np.r_[rows, missing], np.r_[pieces, np.full(len(missing), -1)]
            if len(rows):
                found.append((start, end, rows, pieces))
    return lengths, found


def forward(lengths: np.ndarray, found: list, weights: np.ndarray) -> np.ndarray:
    """Summed probability of all segmentations of each word's first n characters: (n, word, language).

    The last row of ``weights`` is the probability of a character that is no piece.
    """
    sums = np.zeros((int(lengths.max(initial=0)) + 1, len(lengths), weights.shape[1]))
    sums[0] = 1
    for start, end, rows, pieces in found:
        sums[end, rows] += sums[start, rows] * weights[pieces]
    return sums


def expected_pieces(words: list[str], counts: np.ndarray, path: str, weights: np.ndarray) -> np.ndarray:
    """How often each piece is used over all segmentations of counted words, by its posterior probability."""
    lengths, found = lattice(words, path)
    before = forward(lengths, found, weights)[:, :, 0]
    after = np.zeros_like(before)
    after[lengths, np.arange(len(words))] = counts / before[lengths, np.arange(len(words))]
    used = np.zeros(len(weights))
    for start, end, rows, pieces in reversed(found):
        weight = weights[pieces, 0] * after[end, rows]
        np.add.at(used, pieces, before[start, rows] * weight)
        after[start, rows] += weight
    return used[:-1]


def _by_length(words: Iterator[str]) -> list[str]:
    return sorted(words, key=len, reverse=True)


def fit(labelled: DataFrame, path: str, documents: int = 1000, rounds: int = 3) -> Model:
    """Fit on ``labelled`` (doc_id, text, lang), using about ``documents`` documents of each language.

    Which documents are used depends on a hash of their id.  The words are counted on the executors; the
    driver gets one number for each piece and language a round, however many documents there are.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    size = len(vocabulary(path)[0])
    if not languages:
        return Model(path, [], np.zeros((size + 1, 0)))
    shares = F.create_map(*[F.lit(x) for k in languages for x in (k, documents / sizes[k])])
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.try_element_at(shares, "lang") * 1_000_003)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter()
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                seen.update((lang, w) for w in LETTERS.findall(text.as_py().lower()))
            rows = [*zip(*((*k, n) for k, n in seen.items()))] or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[0], pa.string()), pa.array(rows[1], pa.string()), pa.array(rows[2], pa.int64())],
                names=["lang", "word", "n"])

    counted = sample.select("lang", "text").mapInArrow(count, "lang string, word string, n long").groupBy(
        "lang", "word").agg(F.sum("n").alias("n")).checkpoint()
    weights = np.full((size + 1, len(languages)), 1 / size)
    weights[-1] = UNKNOWN
    for _ in range(rounds):

        def expect(frames: Iterator[pd.DataFrame], weights: np.ndarray = weights) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for lang, rows in frame.groupby("lang"):
                    own = weights[:, [languages.index(lang)]]
                    rows = rows.assign(word=WORD_START + rows["word"]).sort_values(
                        "word", key=lambda x: x.str.len(), ascending=False)
                    used = expected_pieces(rows["word"].tolist(), rows["n"].to_numpy(), path, own)
                    at = np.flatnonzero(used)
                    yield pd.DataFrame({"lang": lang, "piece": at, "used": used[at]})

        used = np.full((size, len(languages)), 0.01)
        sums = counted.mapInPandas(expect, "lang string, piece long, used double").groupBy("lang", "piece").agg(F.sum("used").alias("used"))
        for row in sums.toLocalIterator():
            used[row["piece"], languages.index(row["lang"])] += row["used"]
        weights = np.vstack([used / used.sum(axis=0), np.full(len(languages), UNKNOWN)])
    return Model(path, languages, weights)


class _Scores(dict):
    """The number of each word met so far; ``table`` has their log probabilities by language.

    The last column is for text of no learned language, in which all pieces are equally likely.
    """

    def __init__(self, model: Model):
        super().__init__()
        self.vocabulary = model.vocabulary
        self.weights = np.c_[model.pieces, np.full(len(model.pieces), 1 / len(model.pieces))]
        self.table = np.zeros((0, self.weights.shape[1]))

    def __missing__(self, word: str) -> int:
        self[word] = len(self)
        return len(self) - 1

    def extend(self) -> None:
        """Score the words added since the last call."""
        new = list(self)[len(self.table):]
        order = np.argsort([-len(w) for w in new], kind="stable")
        parts = [self.table[:0]]
        for first in range(0, len(order), LATTICE_WORDS):
            words = [WORD_START + new[i] for i in order[first:first + LATTICE_WORDS]]
            lengths, found = lattice(words, self.vocabulary)
            parts.append(np.log(forward(lengths, found, self.weights)[lengths, np.arange(len(words))]))
        scored = np.concatenate(parts)
        scored[order] = scored.copy()
        self.table = np.concatenate([self.table, scored])


def predictions(text: Column, model: Model) -> Column:
    """``struct<lang: string, score: double>`` of each text: the likeliest language and its posterior probability.

    The score is near 0 for text in none of the learned languages, such as text in another script.  ``und`` with score 0 for a null text, a text without a letter and a model without languages.
    """

    def of_batch(texts: pa.Array) -> pa.Array:
        best, score = np.full(len(texts), -1), np.zeros(len(texts))
        known, rows, words, count = _Scores(model), [], [], 0
        for i, value in enumerate(texts):
            found = LETTERS.findall((value.as_py() or "").lower()) if model.languages else []
            if any(c.isalpha() for word in found for c in word):  # signs such as ½ are no letters
                rows.append(i)
                words.append(np.fromiter(map(known.__getitem__, found), dtype=np.int64, count=len(found)))
                count += len(found)
            if rows and (count > BLOCK_WORDS or i == len(texts) - 1):
                known.extend()
                total = np.add.reduceat(known.table[np.concatenate(words)], np.r_[0, np.cumsum([len(w) for w in words])[:-1]])
                likely = np.exp(total - total.max(axis=1, keepdims=True))
                best[rows] = total[:, :-1].argmax(axis=1)
                score[rows] = likely[np.arange(len(rows)), best[rows]] / likely.sum(axis=1)
                rows, words, count = [], [], 0
                if len(known) > MOST_WORDS:
                    known = _Scores(model)
        names = np.array([*model.languages, "und"], dtype=object)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], names=["lang", "score"])

    return F.arrow_udf(of_batch, "struct<lang: string, score: double>")(text)
