"""Packing documents into as few training sequences as possible.

Only lengths decide a packing, and there are no more lengths than tokens in a
sequence.  So the whole instance is a small histogram, however many documents
there are:

1. Documents are encoded and cut into pieces; every piece gets a number within
   its length.
2. The histogram is solved on the driver as a set of patterns (which lengths
   share a sequence, and how many such sequences).  Sets that provably dominate
   every alternative are fixed first; best fit, longest first, packs the rest.
3. Every piece finds its place from its length and number alone.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeprio.llm import corpus
from routeprio.llm.pieces import binary_parts, library_encoder, tokenizer_file
from routeprio.sources.store import materialize


@dataclass
class Pattern:
    """``count`` sequences that each hold the pieces of ``parts`` (length, how many)."""

    count: int
    parts: list[tuple[int, int]]


def fix_dominating(pieces: dict[int, int], capacity: int) -> list[Pattern]:
    """Takes out of ``pieces`` (length to number) sets that some best packing contains.

    A set with piece j dominates when whatever else could share a sequence with
    j fits into the set's other piece (or nothing can).  That holds for j and
    the longest partner k if they fill the sequence, if no two other pieces fit
    beside j, or if at most two do and k is as long as the longest such pair.
    Taking pieces away never ends such a condition, so equal sets are fixed together.
    """
    fixed: list[Pattern] = []

    def smallest(but: int, number: int) -> list[int]:
        found: list[int] = []
        for length in lengths:
            found += [length] * min(number, pieces[length] - (length == but))
            if len(found) >= number:
                break
        return found[:number]

    lengths = sorted(pieces)
    for j in sorted(pieces, reverse=True):
        while pieces.get(j):
            room = capacity - j
            least = smallest(j, 3)
            if not least or least[0] > room:
                fixed.append(Pattern(pieces.pop(j), [(j, 1)]))
                lengths.remove(j)
                break
            place = bisect_left(lengths, room + 1) - 1
            if lengths[place] == j and pieces[j] == 1:
                place -= 1
            k = lengths[place]
            dominates = k == room or len(least) < 2 or least[0] + least[1] > room
            if not dominates and (len(least) < 3 or sum(least) > room):
                dominates = k >= _longest_pair(pieces, lengths, j, room)
            if not dominates:
                break
            count = pieces[j] // 2 if j == k else min(pieces[j], pieces[k])
            fixed.append(Pattern(count, [(j, 2)] if j == k else [(j, 1), (k, 1)]))
            for length in (j, k):
                pieces[length] -= count
            for length in {j, k}:
                if not pieces[length]:
                    del pieces[length]
                    lengths.remove(length)
    return fixed


def _longest_pair(pieces: dict[int, int], lengths: list[int], j: int, room: int) -> int:
    """The greatest sum, within ``room``, of two pieces other than one of length j."""
    best = 0
    for a in lengths:
        left = pieces[a] - (a == j)
        if left < 1 or a > room:
            continue
        place = bisect_left(lengths, room - a + 1) - 1
        while place >= 0:
            b = lengths[place]
            if pieces[b] - (b == j) - (a == b) >= 1:
                best = max(best, a + b)
                break
            place -= 1
    return best


def best_fit(pieces: dict[int, int], capacity: int) -> list[Pattern]:
    """Best fit, longest pieces first; sequences with equal room left are handled together.

    A sequence that takes one piece of a length stays the tightest fit for the
    next, so each is filled with as many as it holds before another is touched.
    """
    open_by_room: dict[int, list[Pattern]] = {}
    rooms: list[int] = []

    def keep(pattern: Pattern, room: int) -> None:
        if room not in open_by_room:
            open_by_room[room] = []
            insort(rooms, room)
        open_by_room[room].append(pattern)

    for length in sorted(pieces, reverse=True):
        left = pieces[length]
        while left:
            place = bisect_left(rooms, length)
            if place < len(rooms):
                room = rooms[place]
                pattern = open_by_room[room].pop()
                if not open_by_room[room]:
                    del open_by_room[room], rooms[place]
            else:
                room, pattern = capacity, Pattern(left, [])
            each = min(room // length, left)
            count = min(pattern.count, left // each)
            keep(Pattern(count, [*pattern.parts, (length, each)]), room - each * length)
            left -= count * each
            if pattern.parts and pattern.count > count:
                keep(Pattern(pattern.count - count, pattern.parts), room)
    return [pattern for room in rooms for pattern in open_by_room[room]]


def pack_lengths(pieces: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that together hold all pieces (length to number; lengths from 1 to ``capacity``)."""
    left = {length: count for length, count in pieces.items() if count}
    return fix_dominating(left, capacity) + best_fit(left, capacity)


def _places(patterns: list[Pattern]) -> tuple[np.ndarray, ...]:
    """Ranges of piece numbers: length, first number, first sequence, offset, pieces a sequence; sorted."""
    numbered: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length, each in pattern.parts:
            rows.append((length, numbered.get(length, 0), sequence, offset, each))
            numbered[length] = numbered.get(length, 0) + pattern.count * each
            offset += length * each
        sequence += pattern.count
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 5).T)


def cut_documents(documents: DataFrame, capacity: int, tokenizer: str, end_id: int) -> DataFrame:
    """The pieces of all documents, each numbered within its task and length.

    Columns: doc_id, piece (from 0), start (ids before it), length, ids_crc32 of
    the little-endian unsigned 32-bit ids, task and number.  A document is its
    ids and ``end_id``; only one longer than ``capacity`` is cut, and only its
    first piece may then be shorter.  A null text is an empty document.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = library_encoder(tokenizer), np.uint32(end_id).tobytes()
        task = TaskContext.get().partitionId()
        numbered = np.zeros(capacity + 1, np.int64)
        for batch in corpus.one_at_a_time(batches):
            at = 0
            for ids in encoder.encode(batch.column("text")):
                rows: list[tuple] = []
                for place, found in enumerate(ids):
                    data = found.as_py() + end
                    total = len(data) // 4
                    bounds = [0, *range(total % capacity or capacity, total + 1, capacity)]
                    rows += [(at + place, piece, a, b - a, zlib.crc32(data[4 * a:4 * b]))
                             for piece, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))]
                at += len(ids)
                row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
                order = np.argsort(length, kind="stable")
                first = np.searchsorted(length[order], length[order])
                number = np.empty(len(order), np.int64)
                number[order] = np.arange(len(order)) - first
                number += numbered[length]
                numbered += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(length), pa.array(crc), pa.array(np.full(len(row), task, np.int32)), pa.array(number)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long")


def pack(documents: DataFrame, capacity: int = 1024, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Packs ``documents`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    One row a piece: doc_id, piece, start, length, ids_crc32, sequence_id and
    offset (its place there; sequences have no gaps).  Repeated rows are packed
    each on their own; an empty table gives no rows.
    """
    spark = documents.sparkSession
    path = tokenizer or tokenizer_file("byte_bpe_50k.json")
    # Written, so that a piece keeps its number whatever happens to executors later.
    pieces = materialize(spark, cut_documents(documents, capacity, path, end_id), "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("pieces").over(before), F.lit(0)))
    histogram = {row["length"]: row["pieces"]
                 for row in pieces.groupBy("length").agg(F.count("*").alias("pieces")).collect()}
    lengths, first, sequences, offsets, each = _places(pack_lengths(histogram, capacity))
    # Numbers restart at every length; after all shorter pieces, they ascend throughout.
    shorter = np.cumsum([0, *(histogram.get(length, 0) for length in range(capacity))])

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = shorter[lengths] + first
        for batch in batches:
            length, number = (batch.column(name).to_numpy() for name in ("length", "number"))
            at = np.searchsorted(bounds, shorter[length] + number, "right") - 1
            ahead = number - first[at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequences[at] + ahead // each[at]),
                 pa.array(offsets[at] + ahead % each[at] * length)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    numbered = pieces.join(counts.drop("pieces"), ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("number") + F.col("before")).alias("number"))
    return numbered.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, packed into sequences of 1024 tokens."""
    return pack(corpus.read(spark, base_dir, "documents", "doc_id", "text"))
