"""A token-id store that reaches any token without decoding what lies before it.

Ids are kept as directly addressable codes.  Each id is split into 8-bit chunks,
lowest first.  Level 0 holds the first chunk of every id and a bitmap of the ids
that go on; level 1 holds the next chunk of those, and so on.  The place of an
id in the next level is the number of set bits before it, which a directory of
counts per 64-bit word gives at once.

A store is a Parquet table, one row a shard of consecutive documents:

======== ============================================================
column   content
======== ============================================================
slice    shards in ascending order of slice, then part, hold the
part     documents in ascending order of doc_id (null first, ties by text)
doc_ids  the documents' ids
starts   for each document, the ids of the shard before it; then their total
levels   chunks, bitmap (little-endian 64-bit words) and directory
         (unsigned 32-bit set bits before each word) of each level
======== ============================================================
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeprio.llm import corpus
from routeprio.llm.pieces import binary_parts, library_encoder, tokenizer_file
from routeprio.sources.store import run_folder

_LEVEL = pa.struct([("chunks", pa.binary()), ("bitmap", pa.binary()), ("directory", pa.binary())])
_STORE = pa.schema([("slice", pa.int32()), ("part", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                    ("starts", pa.list_(pa.int64())), ("levels", pa.list_(_LEVEL))])
_STORE_DDL = ("slice int, part int, doc_ids array<bigint>, starts array<bigint>, "
              "levels array<struct<chunks: binary, bitmap: binary, directory: binary>>")


def to_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Directly addressable codes of unsigned 32-bit ids."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 255
        words = np.zeros(-(-len(rest) // 64) * 8, np.uint8)
        packed = np.packbits(more, bitorder="little")
        words[:len(packed)] = packed
        counts = np.bitwise_count(words.view("<u8")).astype("<u4")
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "bitmap": words.tobytes(),
                       "directory": (np.cumsum(counts, dtype="<u4") - counts).astype("<u4").tobytes()})
        if not more.any():
            return levels
        rest = rest[more] >> 8


class TokenCodes:
    """Reads ids out of the levels of one shard."""

    def __init__(self, levels: list[dict[str, bytes]]) -> None:
        self._levels = [(np.frombuffer(level["chunks"], np.uint8), np.frombuffer(level["bitmap"], "<u8"),
                         np.frombuffer(level["directory"], "<u4")) for level in levels]

    def __len__(self) -> int:
        return len(self._levels[0][0])

    def __getitem__(self, place: int) -> int:
        """The id at ``place``, by at most one step a level."""
        found = 0
        for depth, (chunks, bitmap, directory) in enumerate(self._levels):
            found |= int(chunks[place]) << (8 * depth)
            word, bit = int(bitmap[place >> 6]), place & 63
            if not word >> bit & 1:
                break
            place = int(directory[place >> 6]) + (word & ((1 << bit) - 1)).bit_count()
        return found

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``."""
        found = np.zeros(max(0, end - start), np.uint32)
        places = np.arange(len(found))
        for depth, (chunks, bitmap, directory) in enumerate(self._levels):
            if start >= end:
                break
            found[places] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * depth)
            first = start >> 6
            bits = np.unpackbits(bitmap[first:(end + 63) >> 6].view(np.uint8), bitorder="little").view(bool)
            more = bits[start - 64 * first:end - 64 * first]
            before = int(np.count_nonzero(bits[:start - 64 * first]))
            start = int(directory[first]) + before
            places = places[more]
            end = start + len(places)
        return found


def write_store(documents: DataFrame, path: str, tokenizer: str, end_id: int,
                rows_per_slice: int = 1_000, shard_ids: int = 1_000_000) -> None:
    """Encodes ``documents`` (doc_id, text) and writes their store to the new folder ``path``.

    Every document is its ids, by a file of the ``tokenizers`` library, and
    ``end_id``; a null text is an empty document.  A shard ends with the
    document that brings it to ``shard_ids``.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = library_encoder(tokenizer), np.uint32(end_id).tobytes()
        shard: dict = {"slice": None, "part": 0}
        docs: list[int | None] = []
        parts: list[bytes] = []
        size = 0

        def close() -> Iterator[pa.RecordBatch]:
            if docs:
                starts = np.cumsum([0, *(len(part) // 4 for part in parts)])
                levels = to_levels(np.frombuffer(b"".join(parts), "<u4"))
                yield pa.RecordBatch.from_pylist(
                    [shard | {"doc_ids": list(docs), "starts": starts.tolist(), "levels": levels}], _STORE)

        for batch in batches:
            at = 0
            for ids in encoder.encode(batch.column("text")):
                keys = [batch.column(name).slice(at, len(ids)).to_pylist() for name in ("slice", "doc_id")]
                at += len(ids)
                for piece, doc_id, found in zip(*keys, ids, strict=True):
                    if piece != shard["slice"] or size >= shard_ids:
                        yield from close()
                        shard = {"slice": piece, "part": shard["part"] + 1 if piece == shard["slice"] else 0}
                        docs, parts, size = [], [], 0
                    docs.append(doc_id)
                    parts.append(found.as_py() + end)
                    size += len(parts[-1]) // 4
        yield from close()

    placed = corpus.with_slices(documents.select(F.col("doc_id").cast("long"), "text"), "doc_id", rows_per_slice)
    (placed.repartition("slice").sortWithinPartitions("slice", "doc_id", "text")
     .mapInArrow(encode, _STORE_DDL).write.parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store, from its files: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it in the whole store.
    """
    store = spark.read.parquet(path)
    order = Window.partitionBy(F.lit(0)).orderBy("slice", "part").rowsBetween(Window.unboundedPreceding, -1)
    # A shard holds up to a million ids, so one task can add up the shards of trillions.
    shards = (store.select("slice", "part", F.element_at("starts", -1).alias("ids"))
              .select("slice", "part", F.coalesce(F.sum("ids").over(order), F.lit(0)).alias("before")))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = batch.slice(row, 1).to_pylist()[0]
                starts = shard["starts"]
                data = memoryview(TokenCodes(shard["levels"]).read(0, starts[-1]).astype("<u4")).cast("B")
                crcs = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts, starts[1:], strict=False)]
                number = len(crcs)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard["slice"]] * number, pa.int32()), pa.array([shard["part"]] * number, pa.int32()),
                     pa.array(shard["doc_ids"], pa.int64()), pa.array(starts[:-1], pa.int64()),
                     pa.array(np.diff(starts)), pa.array(crcs, pa.int64())],
                    ["slice", "part", "doc_id", "inside", "n_tokens", "ids_crc32"])

    rows = store.mapInArrow(digest, "slice int, part int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return rows.join(shards, ["slice", "part"]).select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def stored_documents(spark: SparkSession, base_dir: str, end_id: int = 2) -> DataFrame:
    """Writes the store of all documents to the shared folder and reads it back."""
    path = f"{run_folder(spark, 'token_store')}/ids"
    write_store(corpus.read(spark, base_dir, "documents", "doc_id", "text"), path,
                tokenizer_file("word_bpe_49k.json"), end_id)
    return read_documents(spark, path)
