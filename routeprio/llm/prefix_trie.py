"""The trie of shared conversation prefixes, built from fingerprints alone.

Conversations that start alike can share the work on their common turns.  The trie
tells what there is to share: each different sequence of first turns is a node.

A conversation may take its first turns from another one.  Its text is never put
together.  A sequence of turns has a product, the pair of its length and a sum over
its turns' references.  Products combine: that of two sequences in a row follows from
theirs.  So the product of any prefix comes from that of the borrowed head and that
of the own turns behind it.

A turn's reference is the first half of the SHA-256 of its role and text.  Prefixes of
one product count as one node only if they end with the same turn; if any do not,
all is done again with other factors.  Node by node from the root, that makes
their whole sequences equal.

Running products over a conversation are taken in sorted pieces of the whole table,
whose own products are then combined, so a conversation may be of any length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeprio.sources.store import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_TURNS = "conv_id long, place long, reference binary, product binary, words long, words_through long"
_MEMBERS = "conv_id long, depth long, node binary, parent binary, reference binary, words long, words_before long"
_ROOT = bytes(16)


def _pairs(column: pa.Array) -> np.ndarray:
    """A column of 16 bytes each as pairs of 64-bit integers; null counts as zero."""
    return np.frombuffer(b"".join(value or bytes(16) for value in column.to_pylist()), "<u8").reshape(-1, 2)


def _binary(pairs: np.ndarray) -> pa.Array:
    data = pa.py_buffer(np.ascontiguousarray(pairs, "<u8"))
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(pairs), [None, data]).cast(pa.binary())


class Factors:
    """Weights of a sequence's places: the powers of two odd numbers, modulo 2**64."""

    def __init__(self, seed: int = 0) -> None:
        self.bases = [int.from_bytes(sha256(f"{seed} {lane}".encode()).digest()[:8], "little") | 1 for lane in range(2)]

    def powers(self, exponents: np.ndarray) -> np.ndarray:
        """Both factors to each of the exponents, which may be negative."""
        out = np.ones((len(exponents), 2), np.uint64)
        for sign in (1, -1):
            left = np.maximum(sign * exponents, 0)
            factors = np.array([pow(base, sign, 1 << 64) for base in self.bases], np.uint64)
            while left.any():
                out = np.where((left & 1).astype(bool)[:, None], out * factors, out)
                left, factors = left >> 1, factors * factors
        return out


def _running(factors: Factors):
    """Place, product and words of each conversation's turns so far, within one sorted part of the table."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        last, before, summed, counted = None, 0, np.zeros(2, np.uint64), 0
        for batch in batches:
            ids = batch.column("conv_id").to_numpy()
            if not len(ids):
                continue
            starts = np.append(0, np.flatnonzero(ids[1:] != ids[:-1]) + 1)
            run_of = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(ids))))
            place = np.arange(len(ids)) - starts[run_of]
            if ids[0] != last:
                before, summed, counted = 0, np.zeros(2, np.uint64), 0
            first = run_of == 0
            place[first] += before
            terms, words = _pairs(batch.column("reference")) * factors.powers(place), batch.column("words").to_numpy()
            sums = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(terms, axis=0, dtype=np.uint64)])
            totals = np.append(0, np.cumsum(words))
            products, through = sums[1:] - sums[starts[run_of]], totals[1:] - totals[starts[run_of]]
            products[first] += summed
            through[first] += counted
            last, before, summed, counted = ids[-1], place[-1] + 1, products[-1], through[-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(place + 1), batch.column("reference"), _binary(products),
                 pa.array(words), pa.array(through), pa.array(np.full(len(ids), part))],
                ["conv_id", "place", "reference", "product", "words", "words_through", "part"])

    return run


def _carried(ends: list, factors: Factors) -> dict[int, tuple]:
    """What the parts before each part hold of its first conversation: its turns, their product and words."""
    carried, open_id, held = {}, None, (0, np.zeros((1, 2), np.uint64), 0)
    for end in ends:
        if end["first"] == open_id:
            carried[end["part"]] = (open_id, *held)
        if end["last"]["conv_id"] != open_id:
            open_id, held = end["last"]["conv_id"], (0, np.zeros((1, 2), np.uint64), 0)
        last, (place, product, words) = end["last"], held
        own = np.frombuffer(last["product"], "<u8")
        held = (place + last["place"], product + factors.powers(np.array([place])) * own, words + last["words_through"])
    return carried


def running_products(turns: DataFrame, factors: Factors) -> DataFrame:
    """Each turn's ``place`` in its conversation, and the ``product`` and words of all turns up to it."""
    order = ["conv_id", "turn", "reference"]
    parts = materialize(turns.sparkSession, turns.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _running(factors), f"{_TURNS}, part long"), "turns")
    # One row a part of the table.
    ends = parts.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(F.struct(
        "conv_id", "place", "product", "words_through")).alias("last")).orderBy("part").collect()
    carried, names = _carried(ends, factors), parts.columns[:-1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, part = batch.column("conv_id").to_numpy(), batch.column("part").to_numpy()
            place, through = batch.column("place").to_numpy().copy(), batch.column("words_through").to_numpy().copy()
            products = _pairs(batch.column("product")).copy()
            for number in carried.keys() & set(part.tolist()):
                conv_id, turns_before, product, words = carried[number]
                rows = (part == number) & (ids == conv_id)
                products[rows] = product + factors.powers(np.array([turns_before])) * products[rows]
                place[rows] += turns_before
                through[rows] += words
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(place), batch.column("reference"), _binary(products),
                 batch.column("words"), pa.array(through)], names)

    return parts.mapInArrow(run, _TURNS)


def _combine(factors: Factors):
    """Puts own turns behind the borrowed head: depth, product and words of every prefix, and its parent's product."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = {name: batch.column(name).to_numpy() for name in (
                "place", "words", "words_through", "head_turns", "head_words", "cut_turns", "cut_words")}
            depth = number["place"] - number["cut_turns"] + number["head_turns"]
            own = (_pairs(batch.column("product")) - _pairs(batch.column("cut_product"))) * factors.powers(-number["cut_turns"])
            node = _pairs(batch.column("head_product")) + factors.powers(number["head_turns"]) * own
            parent = node - factors.powers(depth - 1) * _pairs(batch.column("reference"))
            before = number["head_words"] + number["words_through"] - number["cut_words"] - number["words"]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(depth), _binary(node), _binary(parent), batch.column("reference"),
                 batch.column("words"), pa.array(before)],
                ["conv_id", "depth", "node", "parent", "reference", "words", "words_before"])

    return run


def prefix_members(turns: DataFrame, heads: DataFrame, factors: Factors) -> DataFrame:
    """One row for each conversation and each of its prefixes, the empty one included."""
    states = running_products(turns, factors)
    whole = [F.lit(0).cast("long").alias(name) for name in ("head_turns", "head_words", "cut_turns", "cut_words")]
    whole += [F.lit(_ROOT).alias("head_product"), F.lit(_ROOT).alias("cut_product")]
    borrowed = heads.join(states.withColumnRenamed("conv_id", "base_id"), "base_id").where("place <= head").select(
        "conv_id", *states.columns[1:])
    head = borrowed.groupBy("conv_id").agg(F.max(F.struct("place", "product", "words_through")).alias("taken"))
    behind = states.join(heads.select("conv_id", "head"), "conv_id")
    cut = behind.where("place = head").select("conv_id", F.struct("product", "words_through").alias("cut"))
    own = (behind.where("place > head").join(head, "conv_id", "left").join(cut, "conv_id", "left").select(
        *states.columns, F.coalesce("taken.place", F.lit(0)).alias("head_turns"),
        F.coalesce("taken.words_through", F.lit(0)).alias("head_words"), F.col("head").alias("cut_turns"),
        F.coalesce("cut.words_through", F.lit(0)).alias("cut_words"), F.col("taken.product").alias("head_product"),
        F.col("cut.product").alias("cut_product")))
    prefixes = borrowed.select("*", *whole).union(own).mapInArrow(_combine(factors), _MEMBERS)
    root = heads.select("conv_id", F.lit(0), F.lit(_ROOT), F.lit(None), F.lit(None), F.lit(0), F.lit(0))
    return prefixes.union(root)


def _joined_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
        starts = [place for place in range(len(ids)) if not place or nodes[place] != nodes[place - 1]]
        texts = [",".join(map(str, ids[start:end])) for start, end in zip(starts, [*starts[1:], len(ids)], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([nodes[start] for start in starts], pa.binary()), pa.array([ids[start] for start in starts], pa.int64()),
             pa.array(texts, pa.string())], ["node", "first", "ids"])


def _hashed_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        done = []
        for found, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if found == node:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                done.append((node, digest.hexdigest()))
            node, digest = found, sha256(ids.encode())
        yield pa.RecordBatch.from_pylist([{"node": a, "ends_sha256": b} for a, b in done],
                                         pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))
    if digest:
        yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [digest.hexdigest()]})


def _ends(last: DataFrame) -> DataFrame:
    """For each node, the hash of the ids of the conversations that end there.

    A hash needs its input in order.  Ids are first sorted and joined in many
    tasks, so that the one that hashes those of a popular node reads few, long rows.
    """
    texts = last.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        _joined_ids, "node binary, first long, ids string")
    return texts.repartition("node").sortWithinPartitions("node", "first").mapInArrow(
        _hashed_ids, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, heads: DataFrame) -> DataFrame:
    """All nodes of the trie of conversations.

    ``turns`` has conv_id, turn, role and text, ordered by turn, null first, and then
    by content; a null role or text counts as empty.  ``heads`` has one row for each
    conversation to put into the trie: conv_id, and how many turns (``head``) of the
    conversation ``base_id`` replace as many of its own.  If the base has fewer or none, so
    many are taken.  Rows with a null conv_id are left out; without ``heads`` there are no nodes.

    One row a node, the root without turns included: ``conv_id``, the smallest
    conversation through it; ``depth``; ``parent_conv_id``; ``n_convs``,
    conversations through it; ``n_children``; ``n_leaves`` below it or itself;
    ``saved_tokens``, the words of its last turn and of all turns below that need no
    second reading, as several conversations share them; ``ends_sha256``, the hash of the ids, in
    ascending order and joined by commas, of the conversations that end with it.
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    turns = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.unhex(F.substring(F.sha2(content, 256), 1, 32)).alias("reference"),
        F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words"))
    heads = heads.where("conv_id is not null").select("conv_id", "base_id", F.col("head").cast("long"))
    seed = 0
    while True:
        members = materialize(spark, prefix_members(turns, heads, Factors(seed)), "prefixes")
        nodes = materialize(spark, members.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("depth").alias("depth"),
            F.min("parent").alias("parent"), F.min("words").alias("words"),
            ((F.min("depth") == F.max("depth")) & F.min("reference").eqNullSafe(F.max("reference"))).alias("alike")), "nodes")
        if nodes.where("not alike").isEmpty():
            break
        seed += 1

    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"])
    # A conversation is the smallest one from some depth on; above, all its words but those are shared.
    own = nodes.groupBy("conv_id").agg(F.min("depth").alias("own_from"), F.sum("words").alias("own_words"),
                                       F.count_if(F.col("n_children") == 0).alias("leaves"))
    last = members.groupBy("conv_id").agg(F.max(F.struct("depth", "node", (F.col("words_before") + F.col("words")).alias("words"))).alias("last"))
    shared = last.join(own, "conv_id", "left").select(
        "conv_id", "own_from", (F.col("last.words") - F.coalesce("own_words", F.lit(0))).alias("shared_words"),
        F.coalesce("leaves", F.lit(0)).alias("leaves"))
    below = members.join(shared, "conv_id").groupBy("node").agg(
        F.sum("leaves").alias("n_leaves"),
        F.sum(F.when(F.col("own_from").isNull() | (F.col("depth") < F.col("own_from")),
                     F.col("shared_words") - F.col("words_before")).otherwise(0)).alias("saved_tokens"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = _ends(last.select("last.node", "conv_id"))
    return (nodes.join(below, "node").join(ends, "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
