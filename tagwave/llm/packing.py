"""Sequence packing in bounded space.

Each task keeps a fixed number of open windows.  A piece goes to the fullest window that still has room
for it; when none has, the fullest window is closed and a new one opened.  What is open at the end of a
task is merged with the leftovers of neighbouring tasks by the same rule.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from tagwave.llm.tokenizing import WordEncoder

PIECES = "doc_id {id}, start long, ids binary, doc_tokens long, sequence_id long, offset long"
MERGED_TASKS = 4
ROWS = 500


class OpenWindows:
    """At most ``most`` sequences being filled; ``close`` gets each one's rows when it is finished."""

    def __init__(self, length: int, most: int, close: Callable[[list], None]):
        self.length, self.most, self.close = length, most, close
        self.room: list[tuple[int, int]] = []
        self.rows: dict[int, list] = {}
        self.opened = 0

    def put(self, size: int, rows: list) -> None:
        """Place ``rows``, which together take ``size`` tokens, in the fullest window with room."""
        at = bisect_left(self.room, (size, -1))
        if at < len(self.room):
            left, window = self.room.pop(at)
        else:
            if len(self.room) == self.most:
                self.close(self.rows.pop(self.room.pop(0)[1]))
            left, window = self.length, self.opened
            self.opened += 1
        self.rows.setdefault(window, []).extend(rows)
        if left > size:
            insort(self.room, (left - size, window))
        else:
            self.close(self.rows.pop(window))


def _batches(rows: Iterator[list], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Sequences as Arrow batches with the column ``_route``: where the next step sends them."""
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset", "_route"]
    kinds = [kind, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    held: list = []
    for sequence in rows:
        held += sequence
        if len(held) >= ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names=names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names=names)


def _placed(sequence_id: int, rows: list, route: int) -> list:
    """The pieces of one sequence with their offsets."""
    out, offset = [], 0
    for doc_id, start, ids, doc_tokens in rows:
        out.append((doc_id, start, ids, doc_tokens, sequence_id, offset, route))
        offset += len(ids) // 4
    return out


def pack_documents(
    documents: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, open_windows: int = 64
) -> DataFrame:
    """Token sequences of at most ``length`` tokens, a row for each piece of a document.

    Columns: doc_id, start (of the piece in its document), ids (unsigned little-endian 32-bit tokens),
    doc_tokens, sequence_id and offset (of the piece in its sequence).  Each document ends with
    ``end_id``; one with more than ``length`` tokens is cut into full sequences and a rest.  A null text
    is an empty one.  ``tokenizer`` is a file whose tokenizer works word by word (see WordEncoder).

    Full sequences keep the task that made them; open ones of MERGED_TASKS tasks meet in one group of
    at most MERGED_TASKS * open_windows windows, however large the input is.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    arrow = to_arrow_type(documents.schema["doc_id"].dataType)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = WordEncoder(tokenizer), TaskContext.get().partitionId()
        closed: list[list] = []
        windows = OpenWindows(length, open_windows, closed.append)
        number = task << 36

        def sequences() -> Iterator[list]:
            nonlocal number
            for batch in batches:
                for doc_id, text in zip(batch.column(0), batch.column(1)):
                    ids, doc_id = encoder.encode(text.as_py() or "") + end_id.to_bytes(4, "little"), doc_id.as_py()
                    for start in range(0, len(ids) // 4, length):
                        piece = ids[4 * start:4 * (start + length)]
                        windows.put(len(piece) // 4, [(doc_id, start, piece, len(ids) // 4)])
                    while closed:
                        yield _placed(number, closed.pop(), number)
                        number += 1
            for rows in windows.rows.values():
                yield _placed(number, rows, -1 - task // MERGED_TASKS)
                number += 1

        yield from _batches(sequences(), arrow)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left: dict[tuple[int, int], list] = {}
        for batch in batches:
            is_open = np.asarray(batch.column("_route")) < 0
            yield batch.filter(pa.array(~is_open))
            for row in batch.filter(pa.array(is_open)).to_pylist():
                left.setdefault((row["_route"], row["sequence_id"]), []).append(row)
        done: list[list] = []
        windows, group = OpenWindows(length, len(left) + 1, done.append), None
        finished: list[list] = []

        def flush() -> None:
            finished.extend([*done, *windows.rows.values()])
            done.clear()

        for key in sorted(left, key=lambda k: (k[0], -sum(len(r["ids"]) for r in left[k]), k[1])):
            if key[0] != group:
                flush()
                windows, group = OpenWindows(length, len(left) + 1, done.append), key[0]
            rows = sorted(left[key], key=lambda r: r["offset"])
            windows.put(sum(len(r["ids"]) for r in rows) // 4, [
                (r["doc_id"], r["start"], r["ids"], r["doc_tokens"], key[1]) for r in rows
            ])
        flush()
        yield from _batches((_placed(rows[0][4], [r[:4] for r in rows], 0) for rows in finished), arrow)

    schema = PIECES.format(id=kind)
    filled = documents.select("doc_id", "text").mapInArrow(fill, f"{schema}, _route long")
    return filled.repartition("_route").mapInArrow(merge, f"{schema}, _route long").drop("_route")
