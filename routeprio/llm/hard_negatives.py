"""Hard negatives for contrastive training, mined with exact integer scores.

An anchor's positives are the rows of its own label that score best with it.  A
hard negative is a row of another label that scores close to a positive, but not so
close that its label is in doubt.

Scores are inner products of integer vectors, and every anchor meets every row.
For each eight dimensions, an anchor has a table of the sums of all subsets of its
components there.  A row is stored as bit planes: one byte tells which of eight
components have a given bit set, and so picks the sum for it.  Adding the sums of a
plane and doubling from plane to plane gives the exact score without multiplying.

Rows are dealt to blocks of bounded size, each held by one task, and the anchors
stream past them.  A block returns its best few for each anchor only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeprio.sources.store import materialize

_FOUND = "anchor_id long, positive_id long, positive_score long, other_id long, score long"
#: Anchors scored at once; their tables stay in a processor's cache.
_TOGETHER = 32


def bit_planes(values: np.ndarray) -> list[np.ndarray]:
    """The bits of integers (row, dimension) in two's complement, lowest first, packed by eight dimensions."""
    largest = max(int(values.max(initial=0)), ~int(values.min(initial=0)))
    return [np.packbits((values >> bit & 1).astype(np.uint8), axis=1, bitorder="little")
            for bit in range(largest.bit_length() + 1)]


def subset_sums(anchors: np.ndarray) -> list[np.ndarray]:
    """For each eight dimensions of ``anchors`` (anchor, dimension), the sums of all 256 subsets (subset, anchor)."""
    tables = []
    for first in range(0, anchors.shape[1], 8):
        sums = np.zeros((1, len(anchors)), np.int64)
        for component in anchors[:, first:first + 8].T:
            sums = np.concatenate([sums, sums + component])
        tables.append(sums)
    return tables


def score_planes(tables: list[np.ndarray], planes: list[np.ndarray]) -> np.ndarray:
    """The inner product of every row (behind ``planes``) with every anchor (behind ``tables``)."""
    total = np.zeros((len(planes[0]), tables[0].shape[1]), np.int64)
    for plane in reversed(planes):
        total += total
        for table, subsets in zip(tables, plane.T, strict=True):
            total += table[subsets]
        if plane is planes[-1]:  # the highest bit of a two's complement counts negative
            np.negative(total, out=total)
    return total


def _integers(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


class _Block:
    """The rows of one block, by ascending id; of repeated ids, the first row counts."""

    def __init__(self, number: int, parts: list[pa.RecordBatch]) -> None:
        rows = pa.concat_batches(parts)
        ids = rows.column("vec_id").to_numpy()
        first = np.append(True, ids[1:] != ids[:-1])
        self.number, self.ids, self.labels = number, ids[first], rows.column("label").to_numpy()[first]
        self.planes = bit_planes(_integers(rows.column("numbers"))[first])


def _against_blocks(pick: Callable[[_Block, dict, np.ndarray], Iterator[tuple]]):
    """Runs over rows sorted by block, each block's own rows first, and picks from it for every anchor behind them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block = [], None
        for batch in batches:
            numbers, anchors = batch.column("block").to_numpy(), batch.column("is_anchor").to_numpy(zero_copy_only=False)
            changes = np.flatnonzero((numbers[1:] != numbers[:-1]) | (anchors[1:] != anchors[:-1])) + 1
            for start, end in zip([0, *changes], [*changes, len(numbers)], strict=True):
                if start == end:
                    continue
                part, number = batch.slice(start, end - start), int(numbers[start])
                if not anchors[start]:
                    held = [*(rows for rows in held if rows.column("block")[0].as_py() == number), part]
                    continue
                if held:
                    block, held = _Block(int(held[0].column("block")[0].as_py()), held), []
                if block is None or block.number != number:
                    continue
                for first in range(0, len(part), _TOGETHER):
                    group = part.slice(first, _TOGETHER)
                    scores = score_planes(subset_sums(_integers(group.column("numbers"))), block.planes)
                    asked = group.drop_columns(["numbers"]).to_pylist()
                    found = [row for anchor, own in zip(asked, np.ascontiguousarray(scores.T), strict=True)
                             for row in pick(block, anchor, own)]
                    columns = list(zip(*found, strict=True)) or [[]] * 5
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, pa.int64()) for column in columns],
                        ["anchor_id", "positive_id", "positive_score", "other_id", "score"])

    return run


def _best(ids: np.ndarray, scores: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """The ids of the highest scores; of equal ones, those that come first."""
    for place in np.argsort(-scores, kind="stable")[:most]:
        yield int(ids[place]), int(scores[place])


def mine(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30,
         most_percent: int = 90, scale: int = 256, block_rows: int = 4_096) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    ``embeddings`` has vec_id, label and embedding; ``is_anchor`` is a condition on
    its columns.  Components count as floor(``scale`` * component).  An anchor's positives are
    the ``positives`` other rows of its label with the highest scores.  For each,
    the ``negatives`` highest-scoring rows of other labels are returned whose score
    lies between ``least_percent`` and ``most_percent`` of the positive's.  Equal
    scores are ordered by vec_id.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score.  Rows with a null vec_id, label, vector or component, or with
    one that is not finite, take no part.  Shorter vectors count as if filled up with zeros.  Of
    rows with the same vec_id, the one of smallest label and vector counts.
    Fewer rows than asked for are all returned.  Scores are exact as long as they fit into 64 bits.
    """
    usable = ("vec_id is not null and label is not null and embedding is not null and "
              "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    rows = embeddings.where(usable).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("numbers"))
    size = rows.agg(F.count("*").alias("rows"), F.max(F.size("numbers")).alias("dimensions")).first()
    blocks, dimensions = max(1, -(-size["rows"] // block_rows)), max(1, size["dimensions"] or 0)
    rows = rows.withColumn("numbers", F.concat("numbers", F.array_repeat(F.lit(0).cast("long"), dimensions - F.size("numbers"))))
    filed = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("is_anchor"),
                        "vec_id", "label", "numbers", F.expr("cast(null as array<struct<positive_id: long, positive_score: long>>)").alias("positives"))
    anchors = rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "numbers")).alias("row")).select("vec_id", "row.*")

    def search(asked: DataFrame, pick: Callable[[_Block, dict, np.ndarray], Iterator[tuple]]) -> DataFrame:
        everywhere = asked.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("is_anchor"),
                                  "vec_id", "label", "numbers", "positives")
        return (filed.union(everywhere).repartitionByRange(blocks, "block")
                .sortWithinPartitions("block", "is_anchor", "vec_id", "label", "numbers")
                .mapInArrow(_against_blocks(pick), _FOUND))

    def same_label(block: _Block, anchor: dict, scores: np.ndarray) -> Iterator[tuple]:
        own = np.flatnonzero((block.labels == anchor["label"]) & (block.ids != anchor["vec_id"]))
        for found, score in _best(block.ids[own], scores[own], positives):
            yield anchor["vec_id"], None, None, found, score

    def near_positives(block: _Block, anchor: dict, scores: np.ndarray) -> Iterator[tuple]:
        others = np.flatnonzero(block.labels != anchor["label"])
        ids, scores = block.ids[others], scores[others]
        for positive in anchor["positives"]:
            at = positive["positive_score"]
            hard = np.flatnonzero((100 * scores >= least_percent * at) & (100 * scores <= most_percent * at))
            for found, score in _best(ids[hard], scores[hard], negatives):
                yield anchor["vec_id"], positive["positive_id"], at, found, score

    def ranked(found: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id")
        return found.withColumn("rank", F.row_number().over(order))

    unasked = anchors.withColumn("positives", F.lit(None).cast(filed.schema["positives"].dataType))
    best = ranked(search(unasked, same_label), "anchor_id").where(F.col("rank") <= positives)
    best = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(
        F.struct(F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))).alias("positives"))
    asked = materialize(embeddings.sparkSession, anchors.join(best, "vec_id"), "positives")
    found = search(asked, near_positives)
    return ranked(found, "anchor_id", "positive_id").where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
