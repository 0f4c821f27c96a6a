"""Near-duplicate documents: a similarity join on sets of word n-grams.

1. Every text becomes its set of five-word n-grams and a MinHash sketch of one
   byte a hash.  Texts with equal sets are one class from here on.
2. Sketches are cut into bands.  Classes that share a band are candidates;
   the number of bands and their width follow from the wanted recall.
3. Candidates whose whole sketches differ too much are ruled out.  So pages of
   one template, which share bands by the million but are not near copies, form no group.
4. The others are gathered in groups, and all pairs of a group are compared by
   the Jaccard similarity of their full sets.

A third of all texts may be copies or near copies of one: copies collapse before
anything is compared, and a large band or group is compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeprio.llm import corpus
from routeprio.llm.clusters import connected_components, group_links, in_blocks, link_counts, whole_groups
from routeprio.llm.ngrams import SpanHasher, lower_code_points, scatter, word_bounds
from routeprio.sources.store import materialize

_HASHER = SpanHasher()


def choose_bands(threshold: float, recall: float, most_hashes: int = 256) -> tuple[int, int]:
    """Number and width of bands: the widest with which a pair at the threshold shares one with probability ``recall``."""
    best = (1, 1)
    for width in range(1, most_hashes + 1):
        bands = max(1, ceil(log(1 - recall) / log(1 - threshold ** width))) if threshold < 1 else 1
        if bands * width > most_hashes:
            break
        best = (bands, width)
    return best


def fewest_agreeing(hashes: int, threshold: float, missed: float = 1e-4) -> int:
    """The number of equal hashes that a pair at the threshold falls short of with a probability of at most ``missed``."""
    below = 0.0
    for agreeing in range(hashes):
        below += comb(hashes, agreeing) * threshold ** agreeing * (1 - threshold) ** (hashes - agreeing)
        if below > missed:
            return agreeing
    return hashes


def ngram_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The distinct 64-bit n-gram hashes of each text, ascending.

    Words are runs of letters and digits, whatever their case.  A text of fewer
    words than ``length`` has one n-gram of all of them, one without words none.
    """
    for offsets, codes in lower_code_points(texts):
        starts, ends = word_bounds(offsets, codes)
        words = _HASHER.hashes(codes, starts, ends)
        grams = np.zeros(max(0, len(words) - length + 1), np.uint64)
        for place in range(length):
            grams = scatter(grams + words[place:place + len(grams)])
        bounds = np.searchsorted(starts, offsets).tolist()
        for first, end in zip(bounds, bounds[1:], strict=False):
            if end - first >= length:
                yield np.unique(grams[first:end - length + 1])
            else:
                short = np.zeros(min(1, end - first), np.uint64)
                for word in words[first:end]:
                    short = scatter(short + word)
                yield short


class MinHasher:
    """Sketches of n-gram sets, in which two sets agree at about as many places as they are similar."""

    def __init__(self, hashes: int) -> None:
        random = np.random.default_rng(7)
        self._flip = random.integers(0, 1 << 32, (hashes, 1), np.uint32)
        self._factor = random.integers(0, 1 << 32, (hashes, 1), np.uint32) | np.uint32(1)

    def sketch(self, grams: np.ndarray) -> bytes:
        """The last byte of each hash's minimum; nothing for an empty set."""
        if not len(grams):
            return b""
        short = (grams >> np.uint64(32)).astype(np.uint32)
        minima = np.full(len(self._flip), (1 << 32) - 1, np.uint32)
        for at in range(0, len(short), 4096):
            part = short[at:at + 4096]
            np.minimum(minima, ((part ^ self._flip) * self._factor).min(axis=1), out=minima)
        return minima.astype(np.uint8).tobytes()


def signatures(documents: DataFrame, length: int, hashes: int) -> DataFrame:
    """doc_id, text_key, set_key (equal for equal sets), size (n-grams) and sketch of ``documents`` (doc_id, text)."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher(hashes)
        for batch in batches:
            keys, sizes, sketches = [], [], []
            for grams in ngram_sets(batch.column("text"), length):
                keys.append(xxhash.xxh3_64_intdigest(grams.tobytes()))
                sizes.append(len(grams))
                sketches.append(hasher.sketch(grams))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(np.array(keys, np.uint64).view(np.int64)),
                 pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary())],
                ["doc_id", "text_key", "set_key", "size", "sketch"])

    return documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        sign, "doc_id long, text_key long, set_key long, size long, sketch binary")


def _likely(fewest: int):
    """Connects the classes of each pair of blocks whose sketches agree in ``fewest`` places or more."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in whole_groups(batches, "band", "left", "right"):
            nodes = batch.column("node").to_numpy()
            sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(len(nodes), -1)
            found = [np.zeros((2, 0), np.int64)]
            for first, end in zip(bounds, np.append(bounds[1:], len(nodes)), strict=True):
                apart, others = nodes[first:end], sketches[first:end]
                while len(apart) > 1:
                    # All that can be reached from the first one; what is connected is not compared again.
                    reached = [(apart[0], others[0])]
                    apart, others = apart[1:], others[1:]
                    while reached and len(apart):
                        node, sketch = reached.pop()
                        near = np.count_nonzero(others == sketch, axis=1) >= fewest
                        if near.any():
                            found.append(np.stack([np.full(near.sum(), node), apart[near]]))
                            reached += zip(apart[near], others[near], strict=True)
                            apart, others = apart[~near], others[~near]
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def candidate_groups(classes: DataFrame, threshold: float, bands: int, width: int, block_rows: int = 4_000) -> DataFrame:
    """``node`` and ``group`` of the ``classes`` (set_key, size, sketch) that are likely to be similar to another one."""
    keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                       lambda band: F.xxhash64(band, F.substring("sketch", band * width + 1, F.lit(width))))
    banded = classes.where("size > 0").select(F.col("set_key").alias("node"), F.explode(keys).alias("band"))
    # Near copies share many bands, often with nobody else: one band of each set of members will do.
    shared = banded.groupBy("band").agg(
        F.count("*").alias("members"), F.min("node").alias("least"), F.max("node").alias("most"),
        F.bit_xor(F.xxhash64("node")).alias("mixed")).where("members > 1")
    shared = shared.groupBy("members", "least", "most", "mixed").agg(F.min("band").alias("band")).select("band")
    filed = banded.join(shared, "band").join(classes.select(F.col("set_key").alias("node"), "sketch"), "node")
    edges = in_blocks(filed.withColumn("size", F.lit(1)), "band", "node", "size", block_rows).mapInArrow(
        _likely(fewest_agreeing(bands * width, threshold)), "a long, b long")
    return connected_components(edges).select("node", F.col("component").alias("group"))


def _compare(length: int, threshold: float):
    """Counts the links between the texts of each pair of blocks."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in whole_groups(batches, "group", "left", "right"):
            nodes, copies, blocks, left, right = (
                batch.column(name).to_numpy() for name in ("node", "copies", "block", "left", "right"))
            sets = list(ngram_sets(batch.column("text"), length))
            for first, end in zip(bounds, np.append(bounds[1:], batch.num_rows), strict=True):
                if end <= first:
                    continue
                # A repeated row of the corpus brings its class here more than once.
                rows = first + np.unique(nodes[first:end], return_index=True)[1]
                rows = rows[np.argsort([len(sets[row]) for row in rows], kind="stable")]
                sizes = np.array([len(sets[row]) for row in rows])
                distinct, places = np.unique(np.concatenate([sets[row] for row in rows]), return_inverse=True)
                starts = np.append(0, np.cumsum(sizes))
                held = np.zeros(len(distinct), bool)

                def linked(row: int) -> np.ndarray:
                    # Even if it held this whole set, a larger one than these would not be similar enough.
                    later = slice(row + 1, np.searchsorted(threshold * sizes, sizes[row], side="right"))
                    if later.stop <= later.start:
                        return np.zeros(0, np.int64)
                    own = places[starts[row]:starts[row + 1]]
                    held[own] = True
                    shared = np.add.reduceat(held[places[starts[later.start]:starts[later.stop]]],
                                             starts[later] - starts[later.start], dtype=np.int64)
                    held[own] = False
                    return later.start + np.flatnonzero(shared >= threshold * (sizes[row] + sizes[later] - shared))

                links, near = link_counts(nodes[rows], copies[rows], blocks[rows], left[first] != right[first], linked)
                yield pa.RecordBatch.from_arrays([pa.array(nodes[rows]), pa.array(links), pa.array(near)],
                                                 ["node", "links", "near"])

    return run


def _links(documents: DataFrame, threshold: float, length: int, recall: float, block_ngrams: int) -> DataFrame:
    """The columns of ``near_duplicates`` with text_key and component, by which keep_one tells rows and classes apart."""
    spark = documents.sparkSession
    bands, width = choose_bands(threshold, recall)
    signed = materialize(spark, signatures(documents, length, bands * width), "signatures")
    classes = signed.groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("stands"), F.min("doc_id").alias("copy_of"),
        F.count("*").alias("copies"), F.first("size").alias("size"), F.first("sketch").alias("sketch"))
    classes = materialize(spark, classes, "classes")

    groups = candidate_groups(classes, threshold, bands, width).withColumnRenamed("node", "set_key")
    members = (groups.join(classes, "set_key")
               .select("group", F.col("set_key").alias("node"), "copies", "size",
                       F.col("stands.doc_id").alias("doc_id"), F.col("stands.text_key").alias("text_key")))
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text", F.xxhash64("text").alias("key"))
    members = members.join(texts, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id")))
    dealt = in_blocks(members.select("group", "node", "copies", "size", "text"), "group", "node", "size", block_ngrams)
    compared = dealt.mapInArrow(_compare(length, threshold), "node long, links long, near long")
    found = group_links(compared)

    classes = (classes.drop("sketch", "stands", "size")
               .join(found.withColumnRenamed("node", "set_key"), "set_key", "left")
               .withColumn("component", F.coalesce("component", "set_key")))
    first = classes.groupBy("component").agg(F.min("copy_of").alias("class_id"))
    classes = classes.join(first, "component").select(
        "set_key", "component", "class_id", "copy_of", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc_id", "text_key", "set_key").join(classes, "set_key").select(
        "doc_id", "text_key", "component", "class_id", "copy_of", "n_links", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def near_duplicates(documents: DataFrame, threshold: float = 0.8, length: int = 5, recall: float = 0.995,
                    block_ngrams: int = 500_000) -> DataFrame:
    """Links all of ``documents`` (doc_id, text) whose n-gram sets have a Jaccard similarity of ``threshold`` or more.

    One row a document: ``doc_id``; ``class_id``, the smallest doc_id reachable
    over links, itself included; ``copy_of``, the smallest doc_id with an equal
    set; ``n_links``, the other documents it is linked with directly; ``kept``,
    true for the document that stands for its class.  Texts without words are
    copies of each other.  Repeated rows count as documents of their own.
    """
    return _links(documents, threshold, length, recall, block_ngrams).drop("text_key", "component")


def keep_one(documents: DataFrame, threshold: float = 0.8, length: int = 5, recall: float = 0.995,
             block_ngrams: int = 500_000) -> DataFrame:
    """``documents``, with all their columns, but only one row of each class of near-duplicates.

    That of the smallest doc_id stays (null last, ties by a hash of the text).
    """
    links = _links(documents, threshold, length, recall, block_ngrams)
    kept = links.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("stands"))
    kept = materialize(documents.sparkSession, kept.select(
        F.col("stands.doc_id").alias("kept_id"), F.col("stands.text_key").alias("kept_key")), "kept")
    found = documents.join(kept, documents["doc_id"].eqNullSafe(kept["kept_id"])
                           & (F.xxhash64(documents["text"]) == kept["kept_key"]), "left_semi")
    repeated = links.where("kept").groupBy("doc_id", "text_key").count().where("count > 1")
    return found if repeated.isEmpty() else found.dropDuplicates(["doc_id", "text"])


def linked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """``near_duplicates`` of all documents."""
    return near_duplicates(corpus.read(spark, base_dir, "documents", "doc_id", "text"))
