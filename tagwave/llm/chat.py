"""Chat formatting: one string per conversation, its tokens, and a loss mask over the assistant's turns.

A control token stands before each role, between role and text, and after the last text.  The tokenizer
never joins a control token with its neighbours, so every turn begins and ends at a token boundary.  Inside
roles and texts each run of bars after a ``<`` gets one bar more, so a control string there can't be taken
for a real one, and dropping that bar gives the text back.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwave.llm.tokenizing import load_tokenizer

CONTROL = "<|endoftext|>"
LEARNED_ROLE = "assistant"
FORMATTED = "{key} {kind}, formatted string, token_ids array<int>, token_starts array<int>, token_ends array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    return re.sub(r"<(\|+)", r"<|\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\|(\|+)", r"<\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """A conversation as one string, and the spans of its assistant texts there."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{CONTROL}{escape(role)}{CONTROL}", escape(text)
        parts += [head, body]
        if role == LEARNED_ROLE and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        at += len(head) + len(body)
    return "".join([*parts, CONTROL]), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    fields = [unescape(x) for x in formatted.split(CONTROL)[1:-1]]
    return list(zip(fields[::2], fields[1::2]))


def mask_tokens(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """True for each token that overlaps one of the sorted ``spans``, found by binary search."""
    begins = np.array([a for a, _ in spans] or [0])
    stops = np.array([b for _, b in spans] or [0])
    before = np.searchsorted(begins, ends, side="left") - 1
    return (before >= 0) & (stops[np.maximum(before, 0)] > starts)


def learned_text(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> str:
    """All text under the mask, unescaped; tokens that share a character count it once."""
    out, at = [], np.flatnonzero(mask)
    if len(at):
        runs = np.split(at, np.flatnonzero((np.diff(at) > 1)) + 1)
        out = [unescape(formatted[starts[run[0]]:ends[run].max()]) for run in runs]
    return "".join(out)


@functools.cache
def _tokenizer(path: str):
    from tokenizers import pre_tokenizers

    tokenizer = load_tokenizer(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, trim_offsets=False)
    return tokenizer


def format_conversations(turns: DataFrame, tokenizer: str, key: str = "conv_id") -> DataFrame:
    """One row per conversation of ``turns`` (key, turn, role, text): its string, tokens and loss mask.

    Turns are ordered by number, then role, then text.  Null roles and texts are empty, a null number comes
    first, and each row without a key is a conversation of its own.  ``tokenizer`` is a byte-level BPE file that has
    CONTROL as a special token.  A conversation is put together in one task, as it is one training example.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _tokenizer(tokenizer)
        for batch in batches:
            for first in range(0, len(batch), 100):
                part = batch.slice(first, 100)
                rendered = [render([(t["role"], t["text"]) for t in x]) for x in part.column(1).to_pylist()]
                columns: list[list] = [[], [], [], []]
                for found, (_, spans) in zip(library.encode_batch([s for s, _ in rendered], add_special_tokens=False), rendered):
                    offsets = np.array(found.offsets, dtype=np.int32).reshape(-1, 2)
                    mask = mask_tokens(offsets[:, 0], offsets[:, 1], spans)
                    for column, values in zip(columns, (found.ids, offsets[:, 0], offsets[:, 1], mask)):
                        column.append(values)
                kinds = [pa.int32()] * 3 + [pa.bool_()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([s for s, _ in rendered], pa.string())]
                    + [pa.array(c, pa.list_(k)) for c, k in zip(columns, kinds)],
                    names=[key, "formatted", "token_ids", "token_starts", "token_ends", "loss_mask"])

    empty = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    turn = F.struct("turn", empty("role"), empty("text"))
    whole = turns.where(F.col(key).isNotNull()).groupBy(key).agg(F.sort_array(F.collect_list(turn)).alias("_turns"))
    whole = whole.union(turns.where(F.col(key).isNull()).select(key, F.array(turn)))
    kind = turns.schema[key].dataType.simpleString()
    return whole.mapInArrow(encode, FORMATTED.format(key=key, kind=kind))


def conversation_digests(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """What the output of format_conversations holds, read back from it: a fingerprint of each training example.

    n_turns and turns_sha256 come from the parsed string, loss_chars and loss_sha256 from the masked tokens.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, whole, starts, ends, mask in zip(*batch.columns):
                text = whole.as_py()
                turns = parse(text)
                arrays = (x.values.to_numpy(zero_copy_only=False) for x in (starts, ends, mask))
                learned = learned_text(text, *arrays)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                rows.append((conv.as_py(), len(turns), _sha256(said), len(learned), _sha256(learned), len(text)))
            names = [key, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    kind = formatted.schema[key].dataType.simpleString()
    schema = f"{key} {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select(key, "formatted", "token_starts", "token_ends", "loss_mask").mapInArrow(digest, schema)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
