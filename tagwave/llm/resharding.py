"""Resharding that moves few bytes: a minimum-cost flow from shard sizes to capacities, done in blocks.

Rows of a shard are dealt into blocks by a hash of their key.  The driver sees one size for each block.  There are at
most ALL_BLOCKS of them, however many shards and rows there are (one for each shard, if there are more shards).
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Hashable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The most blocks of one shard and of all.
BLOCKS = 4096
ALL_BLOCKS = 65536
Node = Hashable


def least_cost_flow(sizes: Mapping[Node, int], capacities: Mapping[Node, int], costs: Mapping[tuple[Node, Node], int]) -> dict[tuple[Node, Node], int]:
    """Amounts ``{(from, to): n}`` on the links of ``costs`` that bring ``sizes`` within ``capacities`` at the least cost.

    Each round finds the cheapest paths from nodes with something left to nodes with room, where a path may take back
    what an earlier one sent, and sends as much as fits along all that are equally cheap.
    """
    flow: dict[tuple[Node, Node], int] = defaultdict(int)
    left, room = dict(sizes), dict(capacities)
    while True:
        reach = {node: (0, None) for node, n in left.items() if n}
        steps = [(a, b, price) for (a, b), price in costs.items()] + [(b, a, -costs[a, b]) for (a, b), n in flow.items() if n]
        changed = True
        while changed:
            changed = False
            for a, b, price in steps:
                if a in reach and (b not in reach or reach[a][0] + price < reach[b][0]):
                    reach[b], changed = (reach[a][0] + price, a), True
        ends = [node for node, n in room.items() if n and node in reach]
        if not ends:
            return {link: n for link, n in flow.items() if n}
        least = min(reach[end][0] for end in ends)
        for end in (x for x in ends if reach[x][0] == least):
            path = [end]
            while reach[path[-1]][1] is not None:
                path.append(reach[path[-1]][1])
            moves = list(zip(path[:0:-1], path[-2::-1]))
            amount = min([left[path[-1]], room[end], *(flow[b, a] for a, b in moves if (a, b) not in costs)])
            for a, b in moves if amount else ():
                link, sign = ((a, b), 1) if (a, b) in costs else ((b, a), -1)
                flow[link] += sign * amount
            left[path[-1]] -= amount
            room[end] -= amount


def bytes_staying(totals: list[int], capacities: list[int]) -> list[int]:
    """How much of each old shard stays where it is when the fewest bytes move.

    All moves pass one node in the middle, so that the flow has three links a shard rather than one for each pair.
    """
    costs = {(("old", i), "moving"): 1 for i in range(len(totals))}
    costs |= {("moving", ("new", j)): 0 for j in range(len(capacities))}
    costs |= {(("old", i), ("new", i)): 0 for i in range(min(len(totals), len(capacities)))}
    flow = least_cost_flow({("old", i): n for i, n in enumerate(totals)}, {("new", j): n for j, n in enumerate(capacities)}, costs)
    return [flow.get((("old", i), ("new", i)), 0) for i in range(len(totals))]


def block_moves(sizes: dict[tuple[int, int], int], shards: int) -> dict[tuple[int, int], int]:
    """The new shard of each ``(shard, block)``, for shards of equal size; staying costs nothing.

    The largest blocks are placed first.  One that leaves goes to the shard that lacks most.
    """
    old = max([shards - 1, *(s for s, _ in sizes)]) + 1
    totals = [0] * old
    for (shard, _), n in sizes.items():
        totals[shard] += n
    whole = sum(totals)
    capacities = [whole // shards + (i < whole % shards) for i in range(shards)]
    stays = bytes_staying(totals, capacities)
    leaves = [n - stay for n, stay in zip(totals, stays)]
    out, leaving = {}, []
    for (shard, block), n in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        if shard < shards and stays[shard] >= leaves[shard]:
            out[shard, block] = shard
            stays[shard] -= n
            capacities[shard] -= n
        else:
            leaving.append((shard, block))
            leaves[shard] -= n
    lacking = [(-n, shard) for shard, n in enumerate(capacities)]
    heapq.heapify(lacking)
    for source in leaving:
        lack, to = lacking[0]
        out[source] = to
        heapq.heapreplace(lacking, (lack + sizes[source], to))
    return out


def placed(rows: DataFrame, shard: Column, size: Column, key: str, shards: int = 8) -> tuple[DataFrame, set[int]]:
    """``rows`` with ``shard`` (new) and ``block``, and the shards that gain or lose rows.

    ``shard`` gives each row's present shard, from 0 on, and ``size`` its bytes.  Columns with these two
    names are replaced.
    """
    old = F.coalesce(shard, F.lit(0)).cast("int")
    blocks = max(1, min(BLOCKS, ALL_BLOCKS // ((rows.agg(F.max(old)).first()[0] or 0) + 1)))
    rows = rows.withColumns({"_old": old, "_block": F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")})
    sizes = {(r[0], r[1]): r[2] for r in rows.groupBy("_old", "_block").agg(F.sum(size)).collect()}
    moves = block_moves(sizes, shards)
    affected = {x for (old, _), new in moves.items() if old != new for x in (old, new)}
    table = rows.sparkSession.createDataFrame(
        [(old, block, new) for (old, block), new in moves.items()], "_old int, _block int, _new int")
    found = rows.drop("shard", "block").join(F.broadcast(table), ["_old", "_block"], "left")
    return found.withColumns({"shard": F.col("_new"), "block": F.col("_old") * BLOCKS + F.col("_block")}).drop("_old", "_block", "_new"), affected


def rewrite(rows: DataFrame, affected: set[int], folder: str) -> DataFrame:
    """Write the shards that changed below ``folder``, a directory each, and return all rows as they now lie.

    Shards without a move are read from where they are.  Rows go from the task that reads them straight to
    their shard's directory, without a shuffle.
    """
    if not affected:
        return rows
    changed = F.col("shard").isin(sorted(affected))
    rows.where(changed).write.partitionBy("shard").parquet(folder)
    written = rows.sparkSession.read.schema(rows.schema).parquet(folder).select(rows.columns)
    return written.unionByName(rows.where(~changed))


def with_slots(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``slot``: each row's place in its shard, gapless from 0, by block and ``key``.

    Only one block at a time is sorted in a task.
    """
    counts = rows.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("shard").orderBy("block")) - F.col("_n")
    starts = counts.select("shard", "block", before.alias("_before"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy(key))
    return rows.withColumn("_place", place).join(F.broadcast(starts), ["shard", "block"]).withColumn(
        "slot", F.col("_before") + F.col("_place") - 1).drop("_before", "_place")
