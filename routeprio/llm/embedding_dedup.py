"""Near-duplicate embeddings by binary codes and multi-index Hamming tables.

1. Iterative quantisation learns rotations under which the signs of a vector's
   coordinates form balanced bits that keep angles well.
2. The code is cut into substrings, one for each hash table.  Vectors that share
   a substring and are close in the whole code are candidates.
3. Candidates are gathered in groups, within which the original vectors decide.

Bits are taken around the centre of all vectors, so that they stay balanced if
the vectors share a common direction.  Seen from there, the angle of two vectors
at the threshold is the wider, the nearer they are to the centre.  The number and
width of the tables follow from these angles, the number of vectors and the wanted
recall.  Equal vectors are one from the start.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeprio.llm import corpus
from routeprio.llm.clusters import connected_components, group_links, in_blocks, link_counts, whole_groups
from routeprio.sources.store import materialize


_CODE_BITS = 512
_ENTRY_COST = 200
#: A rotation cannot be learned from fewer vectors; these are all compared.
_FEWEST_LEARNED = 100


def learn_rotation(sample: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """A rotation that brings the centred ``sample`` close to the corners of a cube."""
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(sample.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(sample @ rotation >= 0, 1.0, -1.0).T @ sample)
        rotation = (left @ right).T
    return rotation


def differing_share(distances: np.ndarray, threshold: float) -> np.ndarray:
    """The share of bits in which two vectors of cosine ``threshold`` differ, both at a distance from the centre.

    Vectors so near to the centre that this angle exceeds a right one are linked
    with all others there at up to a right angle, so they count as at that.
    """
    cosines = 1 - (1 - threshold) / np.maximum(distances ** 2, 1e-12)
    return np.arccos(np.clip(cosines, 0, 1)) / np.pi


def plan_tables(vectors: int, differ: np.ndarray, recall: float) -> tuple[int, int]:
    """Tables, and bits a table, with which pairs at the threshold share a bucket with probability ``recall``.

    ``differ`` holds the share of differing bits for a sample of such pairs.  Of
    all widths, that of least work is taken: wider tables have smaller buckets,
    but more of them are needed.
    """
    def tables(width: int) -> int:
        apart = 1 - (1 - differ) ** width
        return max(2, bisect_left(range(1 << 20), recall, key=lambda count: np.mean(1 - apart ** count)))

    # An entry of a table takes about as long as the comparison of _ENTRY_COST codes.
    width = min(range(8, max(9, vectors.bit_length() + 1)), key=lambda width: tables(width) * (_ENTRY_COST + vectors / 2 ** width))
    return tables(width), width


def closest_cosines(bits: int) -> np.ndarray:
    """The largest cosine that two vectors may have whose codes differ in 0, 1, ... ``bits`` bits.

    It allows for four standard deviations (the lower end of Wilson's interval).
    """
    share, spread = np.arange(bits + 1) / bits, 16 / bits
    least = (share + spread / 2 - np.sqrt(spread * share * (1 - share) + spread ** 2 / 4)) / (1 + spread)
    return np.cos(np.pi * np.clip(least, 0, 1))


def _rows(column: pa.Array) -> np.ndarray:
    """The vectors of a list column, all of as many components, in double precision and of length 1."""
    found = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    # Squares of very small or large components would vanish or overflow.
    found = found / np.abs(found).max(axis=1, keepdims=True, initial=0)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _bucket_edges(threshold: float):
    """A spanning forest of the pairs of each bucket that by their codes may have a cosine of ``threshold``."""
    cosines, most_apart = closest_cosines(_CODE_BITS), 2 - 2 * threshold + 1e-6

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in whole_groups(batches, "bucket", "left", "right"):
            nodes, blocks, left, right = (batch.column(name).to_numpy() for name in ("node", "block", "left", "right"))
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint64).reshape(len(nodes), -1)
            distances = batch.column("distance").to_numpy()
            found = [np.zeros((0, 2), np.int64)]
            for first, end in zip(bounds, np.append(bounds[1:], len(nodes)), strict=True):
                if end - first < 2:
                    continue
                own, far = codes[first:end], distances[first:end]

                def linked(row: int) -> np.ndarray:
                    differing = np.bitwise_count(own[row + 1:] ^ own[row]).sum(axis=1)
                    apart = far[row] ** 2 + far[row + 1:] ** 2 - 2 * far[row] * far[row + 1:] * cosines[differing]
                    return row + 1 + np.flatnonzero(apart <= most_apart)

                near = link_counts(nodes[first:end], np.ones(end - first, np.int64), blocks[first:end],
                                   left[first] != right[first], linked)[1]
                found.append(np.stack([nodes[first:end], near], 1)[near != nodes[first:end]])
            a, b = np.concatenate(found).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def _compare(threshold: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in whole_groups(batches, "group", "left", "right"):
            nodes, copies, blocks, left, right = (
                batch.column(name).to_numpy() for name in ("node", "copies", "block", "left", "right"))
            for first, end in zip(bounds, np.append(bounds[1:], len(nodes)), strict=True):
                if end <= first:
                    continue
                own = _rows(batch.column("embedding").slice(first, end - first))
                links, near = link_counts(
                    nodes[first:end], copies[first:end], blocks[first:end], left[first] != right[first],
                    lambda row, own=own: row + 1 + np.flatnonzero(own[row + 1:] @ own[row] >= threshold))
                yield pa.RecordBatch.from_arrays([pa.array(nodes[first:end]), pa.array(links), pa.array(near)],
                                                 ["node", "links", "near"])

    return run


def _candidate_groups(classes: DataFrame, threshold: float, recall: float, most_sampled: int, block_rows: int) -> DataFrame:
    """``node`` and ``group`` of vectors of one number of components that may be near another one."""
    sample = corpus.bounded_sample(classes.select("node", "embedding"), "node", most_sampled).toArrow()
    sample = _rows(sample.column("embedding").combine_chunks())
    centre = sample.mean(axis=0)
    tables, width = plan_tables(
        classes.count(), differing_share(np.linalg.norm(sample - centre, axis=1), threshold), recall)
    bits = max(_CODE_BITS, tables * width)
    turns = np.concatenate([learn_rotation(sample - centre, seed) for seed in range(-(-bits // len(centre)))], 1)
    # Neighbouring bits come from different rotations.
    turns = turns[:, np.random.default_rng(0).permutation(turns.shape[1])[:bits]]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = _rows(batch.column("embedding")) - centre
            signs = centred @ turns >= 0
            parts = signs[:, :tables * width].reshape(-1, tables, width) @ (1 << np.arange(width, dtype=np.int64))
            buckets = parts * tables + np.arange(tables)
            packed = np.packbits(signs[:, :_CODE_BITS], axis=1)
            ends = np.arange(0, buckets.size + 1, tables, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(np.linalg.norm(centred, axis=1)),
                 pa.array([row.tobytes() for row in packed], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(buckets.ravel()))], ["node", "distance", "code", "buckets"])

    codes = classes.select("node", "embedding").mapInArrow(encode, "node long, distance double, code binary, buckets array<bigint>")
    filed = codes.select("node", "distance", "code", F.explode("buckets").alias("bucket"), F.lit(1).alias("size"))
    edges = in_blocks(filed, "bucket", "node", "size", block_rows).mapInArrow(_bucket_edges(threshold), "a long, b long")
    return connected_components(edges).select("node", F.col("component").alias("group"))


def near_duplicates(embeddings: DataFrame, threshold: float = 0.9, recall: float = 0.97, most_sampled: int = 20_000,
                    block_rows: int = 2_000) -> DataFrame:
    """Links all of ``embeddings`` (vec_id, embedding) whose cosine is ``threshold`` or more.

    One row a vector: ``vec_id``; ``n_links``, the other vectors it is linked
    with directly; ``component_id``, the smallest vec_id reachable over links,
    itself included; ``kept``, whether that is its own.  A vector that is null or
    zero, or that holds a null or non-finite component links with nothing; others link with
    vectors of as many components.  Repeated rows are linked like any equal vectors.

    Rotations are learned on at most ``most_sampled`` vectors of each number of components; every
    vector is indexed, but for kinds too rare to learn from, whose vectors are all compared.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.coalesce(F.expr(
        "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
        " and exists(embedding, x -> x <> 0)"), F.lit(False))
    rows = rows.withColumn("key", F.when(usable, F.xxhash64("embedding")))
    classes = materialize(spark, rows.where("key is not null").groupBy(F.col("key").alias("node")).agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")), "vectors")

    components = F.size("embedding")
    kinds = classes.groupBy(components.alias("components")).agg(F.count("*").alias("vectors"), F.min("node").alias("group"))
    frequent = [row["components"] for row in kinds.where(F.col("vectors") >= _FEWEST_LEARNED).collect()]
    groups = classes.join(kinds.where(F.col("vectors") < _FEWEST_LEARNED), components == F.col("components")).select("node", "group")
    for kind in frequent:
        groups = groups.union(_candidate_groups(classes.where(components == kind), threshold, recall, most_sampled, block_rows))

    members = classes.join(groups, "node").select("group", "node", "copies", "embedding", F.lit(1).alias("size"))
    compared = in_blocks(members, "group", "node", "size", block_rows).mapInArrow(
        _compare(threshold), "node long, links long, near long")
    found = group_links(compared)
    linked = classes.select("node", "first", "copies").join(found, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    linked = linked.join(linked.groupBy("component").agg(F.min("first").alias("component_id")), "component").select(
        F.col("node").alias("key"), "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    result = rows.select("vec_id", "key").join(linked, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def linked_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """``near_duplicates`` of all embeddings."""
    return near_duplicates(corpus.read(spark, base_dir, "embeddings", "vec_id", "embedding"))
