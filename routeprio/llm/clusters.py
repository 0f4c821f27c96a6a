"""Linked groups of similar items: connected components, and comparisons inside large groups.

Items that may be similar form groups.  A group is compared in blocks of bounded
size, so one of any size spreads over many tasks, and only the number of links
and a spanning forest leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeprio.sources.store import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for all nodes of ``edges`` (a, b).

    Every round links each node's larger neighbours, then its smaller ones, to
    the smallest of them, until the edges are stars around their smallest node.
    The number of rounds grows with the logarithm of the longest path.  Each
    round is written to the shared folder, so a lost executor costs one round.
    """
    spark = edges.sparkSession
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    state = materialize(spark, edges.where("a <> b").select(low, high).distinct(), "edges")
    before = None
    while True:
        either = state.select(F.explode(F.array(
            F.struct(F.col("low").alias("at"), F.col("high").alias("to")),
            F.struct(F.col("high").alias("at"), F.col("low").alias("to")))).alias("edge")).select("edge.*")
        least = either.groupBy("at").agg(F.least("at", F.min("to")).alias("least"))
        larger = either.where("to > at").join(least, "at").select(F.col("least").alias("low"), F.col("to").alias("high"))
        larger = larger.distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").select(F.explode(F.array(
            F.struct(F.col("least").alias("low"), F.col("low").alias("high")),
            F.struct(F.col("least").alias("low"), F.col("high")))).alias("edge")).select("edge.*")
        state = materialize(spark, smaller.where("low < high").distinct(), "edges")
        after = tuple(state.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())
        if after == before:
            break
        before = after
    roots = state.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return state.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def in_blocks(members: DataFrame, group: str, node: str, size: str, most: int) -> DataFrame:
    """Deals the rows of every group to pairs of blocks, such that each pair of rows meets once.

    A group of total ``size`` up to ``most`` is one block.  A larger one gets as
    many blocks as needed, and a row goes once to each pair its block is in.
    Adds ``block`` and the pair ``left``, ``right``; sorted by group and pair.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.sum(size) / most).cast("int").alias("blocks"))
    dealt = (members.join(sizes, group)
             .withColumn("block", F.pmod(F.xxhash64(node), F.greatest("blocks", F.lit(1))).cast("int"))
             .withColumn("pair", F.explode(F.expr(
                 "transform(sequence(0, greatest(blocks, 1) - 1), z -> named_struct("
                 "'left', least(block, z), 'right', greatest(block, z)))")))
             .select(*members.columns, "block", "pair.left", "pair.right"))
    return dealt.repartition(group, "left", "right").sortWithinPartitions(group, "left", "right", node)


def whole_groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of sorted rows that end with a group's end, and the bounds of the groups in each."""
    held: pa.RecordBatch | None = None
    for batch in batches:
        if held is not None:
            batch = pa.concat_batches([held, batch])
        if not batch.num_rows:
            continue
        changes = np.zeros(batch.num_rows - 1, bool)
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            changes |= values[1:] != values[:-1]
        starts = np.append(0, np.flatnonzero(changes) + 1)
        if len(starts) > 1:
            yield batch.slice(0, starts[-1]), starts
        held = batch.slice(starts[-1])
    if held is not None:
        yield held, np.array([0, held.num_rows])


def link_counts(nodes: np.ndarray, copies: np.ndarray, blocks: np.ndarray, across: bool,
                linked: Callable[[int], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each node of a pair of blocks, how many items it is linked with there, and a node it is connected with.

    ``linked(i)`` gives the later rows similar to row i.  With ``across``, for a
    pair of two blocks, only pairs across them count, so none if one block is
    empty.  Following the second result, all connected nodes
    meet in one.
    """
    links, label = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    for row in range(len(nodes) - 1):
        found = linked(row)
        if across:
            found = found[blocks[found] != blocks[row]]
        if len(found):
            links[row] += copies[found].sum()
            links[found] += copies[row]
            met = np.unique(np.append(label[found], label[row]))
            if len(met) > 1:
                label[np.isin(label, met)] = met[0]
    return links, nodes[label]


def group_links(compared: DataFrame) -> DataFrame:
    """Adds up comparisons (node, links, near): ``node``, ``links`` and ``component`` of every node compared."""
    compared = materialize(compared.sparkSession, compared, "links")
    components = connected_components(compared.select(F.col("node").alias("a"), F.col("near").alias("b")))
    return (compared.groupBy("node").agg(F.sum("links").alias("links")).join(components, "node", "left")
            .select("node", "links", F.coalesce("component", "node").alias("component")))
