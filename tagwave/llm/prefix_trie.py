"""A trie of conversation prefixes: which openings conversations share, and how many tokens a prefix cache would save.

A node is a distinct sequence of first turns.  Tasks build tables of the nodes in a shard of conversations: every
prefix has a digest, a minimal perfect hash gives each distinct digest a slot, and counts lie in flat arrays that are
added up from slot to parent slot, deepest first.  Spark adds up the shards' sums, so an opening that a third of all
conversations share is one row for each shard.  Texts are read once and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwave.llm.words import mix

WORD = r"[^\x20\x09-\x0D]+"
DIGEST = 16
#: Ids of conversations that end at one node are written out in ranges of this many bits.
RANGE_BITS = 16
NODES = "node binary, parent binary, depth long, words long, n_convs long, n_ends long, conv_id long"
SUMS = "node binary, n_children long, n_leaves long, saved_tokens long"


def perfect_slots(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """A slot for each row of two 64-bit numbers, and the number of slots; equal rows share one and none stays empty.

    Rows are hashed to places again and again.  A place is taken once all rows that fall there are found to be equal.
    """
    slots, count, left, seed = np.zeros(len(keys), dtype=np.int64), 0, np.arange(len(keys)), 1
    while len(left):
        now, places = keys[left], 2 * len(left)
        at = (mix(mix(now[:, 0] + np.uint64(seed)) ^ now[:, 1]) % np.uint64(places)).astype(np.int64)
        holder = np.full(places, -1)
        holder[at] = np.arange(len(left))
        clash = np.zeros(places, dtype=bool)
        clash[at[(now != now[holder[at]]).any(axis=1)]] = True
        taken = (holder >= 0) & ~clash
        numbers = count + np.cumsum(taken) - 1
        done = taken[at]
        slots[left[done]] = numbers[at[done]]
        count, left, seed = count + int(taken.sum()), left[~done], seed + 1
    return slots, count


class NodeTable:
    """The nodes of a shard of conversations, each in a slot of flat arrays."""

    def __init__(self, paths: pa.Array, words: pa.Array):
        whole = paths.to_pylist()
        self.digests = np.frombuffer(b"".join(whole), dtype="<u8").reshape(-1, 2)
        lengths = np.array([len(x) // DIGEST for x in whole])
        self.starts = np.cumsum(lengths) - lengths
        self.ends = self.starts + lengths - 1
        depths = np.arange(len(self.digests)) - np.repeat(self.starts, lengths)
        self.slots, self.count = perfect_slots(self.digests)
        self.holder = np.zeros(self.count, dtype=np.int64)
        self.holder[self.slots] = np.arange(len(self.slots))
        self.depths, self.words = depths[self.holder], words.flatten().to_numpy()[self.holder]
        self.parents = np.where(self.depths > 0, self.slots[self.holder - 1], -1)
        self.deepest_first = np.argsort(-self.depths, kind="stable")
        self.levels = np.flatnonzero(np.diff(self.depths[self.deepest_first], prepend=-1, append=-1)).tolist()

    def add_up(self, values: np.ndarray, into=np.add) -> np.ndarray:
        """``values`` with those of all nodes below each node."""
        for first, last in pairwise(self.levels):
            at = self.deepest_first[first:last]
            if self.depths[at[0]]:
                into.at(values, self.parents[at], values[at])
        return values

    def binary(self, slots: np.ndarray) -> pa.Array:
        """The digests of slots; null for slot -1."""
        data = np.ascontiguousarray(self.digests[self.holder[slots]])
        found = pa.Array.from_buffers(pa.binary(DIGEST), len(slots), [None, pa.py_buffer(data)]).cast(pa.binary())
        return pa.compute.if_else(pa.array(slots >= 0), found, pa.scalar(None, pa.binary()))


def conversation_paths(turns: DataFrame, members: DataFrame) -> DataFrame:
    """``(conv_id, path, words)``: the digests of a conversation's prefixes, the empty one first, and the words of their last turns.

    Only a digest and a number of words for each turn are gathered by conversation.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    turn = F.struct(
        F.col("turn").isNotNull().alias("known"), "turn",
        F.unhex(F.md5(F.concat_ws(":", F.octet_length(role), role, text))).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    nothing = F.lit(None).cast("struct<known:boolean,turn:long,digest:binary,words:long>")
    rows = turns.withColumn("turn", F.col("turn").cast("long")).select("conv_id", turn.alias("_turn"))
    rows = rows.union(members.select("conv_id", nothing)).where("conv_id is not null")
    gathered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("_turn")).alias("_turns"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for digests in batch.column(1).to_pylist():
                path = [bytes(DIGEST)]
                for digest in digests:
                    path.append(hashlib.blake2b(path[-1] + digest, digest_size=DIGEST).digest())
                paths.append(b"".join(path))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.binary()), batch.column(2)], ["conv_id", "path", "words"])

    words = F.concat(F.array(F.lit(0).cast("long")), F.col("_turns.words"))
    return gathered.select("conv_id", "_turns.digest", words.alias("words")).mapInArrow(
        chain, "conv_id long, path binary, words array<long>")


def counted_nodes(paths: DataFrame) -> DataFrame:
    """A row for each distinct prefix: its parent, depth, last words, members, members that end there and least member."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, nodes = batch.column(0).to_numpy(), NodeTable(batch.column(1), batch.column(2))
            last = nodes.slots[nodes.ends]
            ends = np.bincount(last, minlength=nodes.count)
            least = np.full(nodes.count, np.iinfo(np.int64).max)
            np.minimum.at(least, last, ids)
            yield pa.RecordBatch.from_arrays([
                nodes.binary(np.arange(nodes.count)), nodes.binary(nodes.parents), pa.array(nodes.depths), pa.array(nodes.words),
                pa.array(nodes.add_up(ends.copy())), pa.array(ends), pa.array(nodes.add_up(least, np.minimum)),
            ], ["node", "parent", "depth", "words", "n_convs", "n_ends", "conv_id"])

    return paths.mapInArrow(count, NODES).groupBy("node", "parent", "depth", "words").agg(
        F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends"), F.min("conv_id").alias("conv_id"))


def subtree_sums(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Children of each node, and leaves and saved words in its subtree.

    A node's own figures go to the shard that holds its least member, so they count once.  The nodes that have
    a conversation as their least member are the deepest ones of its path.
    """
    own = F.struct("depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), (F.col("n_convs") == F.col("n_ends")).cast("long").alias("leaf"))
    owned = nodes.groupBy("conv_id").agg(F.array_sort(F.collect_list(own)).alias("_own"))
    work = paths.join(owned, "conv_id", "left").select("path", "words", *(
        F.coalesce(F.col(f"_own.{name}"), F.array().cast("array<long>")).alias(name) for name in ("saved", "leaf")))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            nodes = NodeTable(batch.column(0), batch.column(1))
            sizes = batch.column(2).value_lengths().to_numpy()
            first = nodes.ends + 1 - sizes
            at = nodes.slots[np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)]
            saved, leaves, children = (np.zeros(nodes.count, dtype=np.int64) for _ in range(3))
            saved[at], leaves[at] = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy()
            above = nodes.parents[at]
            np.add.at(children, above[above >= 0], 1)
            sums = [children, nodes.add_up(leaves), nodes.add_up(saved)]
            some = np.flatnonzero(np.any(sums, axis=0))
            yield pa.RecordBatch.from_arrays([nodes.binary(some), *(pa.array(x[some]) for x in sums)], ["node", "n_children", "n_leaves", "saved_tokens"])

    return work.mapInArrow(add, SUMS).groupBy("node").agg(
        *(F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")))


def end_hashes(paths: DataFrame) -> DataFrame:
    """``(node, ends_sha256)`` for nodes where conversations end: the SHA-256 of their ids in order, joined by commas.

    Ids are joined by range first, so that one task hashes a few long strings in turn, however many conversations
    are equal.
    """
    span = F.shiftright("conv_id", RANGE_BITS).alias("_range")
    joined = paths.select(F.substring("path", -DIGEST, DIGEST).alias("node"), span, "conv_id").groupBy("node", "_range").agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("_ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = lambda node, state: pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": state.hexdigest()}])
        node, state = None, None
        for batch in batches:
            found = []
            for now, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if now == node:
                    state.update(b",")
                else:
                    if state:
                        found.append(row(node, state))
                    node, state = now, hashlib.sha256()
                state.update(ids.encode())
            yield from found
        if state:
            yield row(node, state)

    return joined.repartition("node").sortWithinPartitions("node", "_range").select("node", "_ids").mapInArrow(
        digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """A row for each distinct sequence of first turns, from the empty one on.

    ``turns`` holds conv_id, turn, role and text.  ``members`` holds the conv_id of each conversation to count, also of
    those without turns; by default all that have turns.  Turns are in order of ``turn``, null first; equal ones in an
    order of their own that is the same in every run.  A null role or text is an empty one, rows without a conv_id take no
    part, and repeated rows are turns of their own.  No conversations give no rows.

    Returns conv_id (least member), depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (words that need
    not be read again, over the subtree) and ends_sha256.
    """
    paths = conversation_paths(turns, turns if members is None else members).checkpoint()
    nodes = counted_nodes(paths).checkpoint()
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(subtree_sums(paths, nodes), "node").join(end_hashes(paths), "node", "left").join(parents, "parent", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
