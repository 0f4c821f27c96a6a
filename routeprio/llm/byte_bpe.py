"""Byte-level BPE from a rank file, by a queue of merge ranks.

All parts of many texts lie in one linked list of tokens.  For every rank there
is a bucket of the places whose pair merges to it, and a hierarchy of bitmaps
over the ranks gives the lowest bucket in use by a few find-first-set steps.  A
bucket's places are merged together; entries whose pair has changed since are
skipped.  The work grows with the number of merges, so a part of a million
characters costs no more a character than a word.

Ranks must come from BPE training: then no merge makes a pair of lower rank.
"""

from __future__ import annotations

import base64
import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeprio.llm import corpus
from routeprio.llm.pieces import PieceCache, binary_parts, tokenizer_file

#: The split pattern of the rank files.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class RankQueue:
    """Buckets of places by rank, and the lowest rank in use."""

    def __init__(self, ranks: int) -> None:
        self._buckets: dict[int, list[int]] = defaultdict(list)
        self._levels = []
        while not self._levels or ranks > 1:
            ranks = -(-ranks // 64)
            self._levels.append([0] * ranks)

    def push(self, ranks: list[int], places: list[int]) -> None:
        for rank, place in zip(ranks, places, strict=True):
            bucket = self._buckets[rank]
            if not bucket:
                at = rank
                for words in self._levels:
                    words[at >> 6] |= 1 << (at & 63)
                    at >>= 6
            bucket.append(place)

    def pop(self) -> tuple[int, list[int]] | None:
        """The lowest rank and all places pushed for it."""
        rank = 0
        for words in reversed(self._levels):
            word = words[rank]
            if not word:
                return None
            rank = rank << 6 | (word & -word).bit_length() - 1
        at = rank
        for words in self._levels:
            words[at >> 6] &= ~(1 << (at & 63))
            if words[at >> 6]:
                break
            at >>= 6
        return rank, self._buckets.pop(rank)


class ByteBpe:
    """Encodes parts of text by a file of base64 tokens and their ranks."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.size = max(self.ranks.values()) + 1
        self.tokens = [b""] * self.size
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self._single = np.array([self.ranks[bytes([byte])] for byte in range(256)], np.int64)
        # Two neighbours merge when their bytes together are a token.
        pairs = {(self.ranks[token[:cut]] * self.size + self.ranks[token[cut:]]): rank
                 for token, rank in self.ranks.items() for cut in range(1, len(token))
                 if token[:cut] in self.ranks and token[cut:] in self.ranks}
        self._pairs = np.array(sorted(pairs), np.int64)
        self._merged = np.array([pairs[pair] for pair in self._pairs.tolist()], np.int64)
        self._split = regex.compile(SPLIT).findall

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank each pair merges to, or -1."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pair, self._merged[at], -1)

    def encode_parts(self, parts: list[bytes]) -> list[bytes]:
        """Id bytes (little-endian unsigned 32-bit) of parts that are no tokens themselves."""
        data = np.frombuffer(b"".join(parts), np.uint8)
        ends = np.cumsum([len(part) for part in parts], dtype=np.int64)
        # Place 0 stands before the first token; a token is -1 once merged into the one before.
        token = np.concatenate([[-1], self._single[data], [-1]])
        after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
        last = np.zeros(len(token), bool)
        last[ends] = last[0] = last[-1] = True
        rank = np.full(len(token), -1)
        inner = np.flatnonzero(~last)
        rank[inner] = self._rank_of(token[inner], token[inner + 1])
        queue = RankQueue(self.size)
        inner = inner[rank[inner] >= 0]
        queue.push(rank[inner].tolist(), inner.tolist())
        while found := queue.pop():
            merged, places = found
            left = np.unique(np.array(places))
            left = left[rank[left] == merged]
            if not len(left):
                continue
            right = after[left]
            if len(left) > 1 and (chained := left[1:] == right[:-1]).any():
                # Of overlapping pairs in a row, the first, third and so on merge.
                place = np.arange(len(left))
                run = np.maximum.accumulate(np.where(np.append(False, chained), 0, place))
                left = left[(place - run) % 2 == 0]
                right = after[left]
            token[left], token[right], rank[right] = merged, -1, -1
            last[left] = last[right]
            after[left] = after[right]
            before[after[left]] = left
            ahead = before[left]
            changed = np.concatenate([left, ahead[~last[ahead]]])
            rank[left] = -1
            changed = changed[~last[changed]]
            rank[changed] = self._rank_of(token[changed], token[after[changed]])
            changed = changed[rank[changed] >= 0]
            queue.push(rank[changed].tolist(), changed.tolist())
        kept = token >= 0
        bounds = np.append(0, np.cumsum(kept)[ends]) * 4
        ids = token[kept].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]

    def encode_many(self, pieces: list[str]) -> list[bytes]:
        """Id bytes of texts, each split by the pattern first."""
        split = [[part.encode() for part in self._split(piece)] for piece in pieces]
        distinct = set().union(*split)
        known = {part: self.ranks[part].to_bytes(4, "little") for part in distinct if part in self.ranks}
        other = [part for part in distinct if part not in known]
        if other:
            known.update(zip(other, self.encode_parts(other), strict=True))
        return [b"".join([known[part] for part in parts]) for parts in split]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join([self.tokens[token] for token in ids.tolist()])


@lru_cache(maxsize=2)
def rank_file_encoder(path: str) -> tuple[PieceCache, pa.Array]:
    """An encoder and the bytes of all tokens, one of each in a worker process."""
    bpe = ByteBpe(path)
    return PieceCache(bpe.encode_many, group_bytes=8_000_000), pa.array(bpe.tokens, pa.binary())


def round_trip(documents: DataFrame, ranks: str) -> DataFrame:
    """Encodes ``documents`` (doc_id, text) and decodes the ids again.

    One row a document: doc_id, n_tokens, and SHA-256 digests (lowercase hex) of
    the ids as little-endian unsigned 32-bit integers and of the decoded bytes.
    A null text is an empty one.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens = rank_file_encoder(ranks)
        for batch in batches:
            at = 0
            for ids in encoder.encode(batch.column("text")):
                ends, data = binary_parts(ids)
                lengths, text = binary_parts(tokens.take(pa.array(data.view("<u4"))))
                text_ends = lengths[ends // 4].tolist()
                ends = ends.tolist()
                digests = [[hashlib.sha256(whole[a:b]).hexdigest() for a, b in zip(bounds, bounds[1:], strict=False)]
                           for whole, bounds in ((memoryview(data), ends), (memoryview(text), text_ends))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(ids)), pa.array(np.diff(ends) // 4),
                     *map(pa.array, digests)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
                at += len(ids)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """``round_trip`` of all documents."""
    return round_trip(corpus.read(spark, base_dir, "documents", "doc_id", "text"),
                      tokenizer_file("byte_bpe_50k.tiktoken"))
