"""Document fingerprints that survive insertions and moves: sets of content-defined chunks.

A rolling gear hash over the last 16 bytes proposes chunk boundaries, so an edit
changes only the chunks it touches.  Boundaries are normalised: a strict mask
holds until a chunk has its normal length and a loose one after that, which
keeps lengths close together.  A fingerprint lists the distinct chunks with
their lengths, and the share of a text's length that lies in chunks of another
text measures how far that text contains it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeprio.llm import corpus
from routeprio.llm.ngrams import SpanHasher, scatter

#: No chunk is shorter than the hash's window, so no boundary depends on what lies before a text.
SHORTEST, NORMAL, LONGEST = 16, 32, 128
_STRICT, _LOOSE = np.uint16(0xFC00), np.uint16(0xE000)
_GEAR = (scatter(np.arange(256)) >> np.uint64(48)).astype(np.uint16)
_HASHER = SpanHasher()


def chunk_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of the chunks of all texts in ``data``, by text and place."""
    rolled = _GEAR[data]
    for width in (1, 2, 4, 8):
        # Twice the window: the later half, and the earlier one moved up.
        rolled[width:] += rolled[:-width] << np.uint16(width)
    strict = np.append(np.flatnonzero(rolled & _STRICT == 0) + 1, len(data) + LONGEST)
    loose = np.append(np.flatnonzero(rolled & _LOOSE == 0) + 1, len(data) + LONGEST)
    text = np.flatnonzero(offsets[1:] > offsets[:-1])
    start, stop = offsets[:-1][text], offsets[1:][text]
    found = []
    while len(text):  # one chunk of every text that is not yet done
        early = strict[np.searchsorted(strict, start + SHORTEST)]
        late = loose[np.searchsorted(loose, start + NORMAL)]
        end = np.minimum(np.where(early < start + NORMAL, early, np.minimum(late, start + LONGEST)), stop)
        found.append((start, end, text))
        going = end < stop
        start, stop, text = end[going], stop[going], text[going]
    if not found:
        return (np.zeros(0, np.int64),) * 3
    starts, ends, texts = (np.concatenate(column) for column in zip(*found, strict=True))
    order = np.lexsort((starts, texts))
    return starts[order], ends[order], texts[order]


class Fingerprints:
    """The chunk sets of a list of texts."""

    def __init__(self, texts: list[bytes]) -> None:
        offsets = np.append(0, np.cumsum([len(text) for text in texts])).astype(np.int64)
        data = np.frombuffer(b"".join(texts), np.uint8)
        starts, ends, rows = chunk_bounds(data, offsets)
        digests = _HASHER.hashes(data, starts, ends) >> np.uint64(32)
        keys, first = np.unique(rows.astype(np.uint64) << np.uint64(32) | digests, return_index=True)
        self.keys, self.lengths = keys, (ends - starts)[first]
        self._bounds = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))

    def strings(self) -> list[str]:
        """Each fingerprint as text: 8 hex digits of the digest and 2 of the length of each chunk, by digest."""
        records = np.empty((len(self.keys), 5), np.uint8)
        records[:, :4] = (self.keys & np.uint64(0xFFFFFFFF)).astype(">u4").view(np.uint8).reshape(-1, 4)
        records[:, 4] = self.lengths
        digits = records.tobytes().hex()
        return [digits[10 * a:10 * b] for a, b in zip(self._bounds, self._bounds[1:], strict=False)]

    def contained(self, rows: np.ndarray, other: Fingerprints, others: np.ndarray) -> np.ndarray:
        """For each pair of a text here and one of ``other``: the share of the first that the second contains.

        The share weighs distinct chunks by length.  An empty text is contained in an empty one only.
        """
        counts = (self._bounds[1:] - self._bounds[:-1])[rows]
        pair = np.repeat(np.arange(len(rows)), counts)
        places = np.arange(counts.sum()) + np.repeat(self._bounds[:-1][rows] - np.cumsum(counts) + counts, counts)
        wanted = others[pair].astype(np.uint64) << np.uint64(32) | self.keys[places] & np.uint64(0xFFFFFFFF)
        at = np.searchsorted(other.keys, wanted)
        shared = np.append(other.keys, np.uint64(0))[at] == wanted if len(other.keys) else np.zeros(len(at), bool)
        shared &= at < len(other.keys)
        lengths = self.lengths[places]
        whole = np.bincount(pair, lengths, len(rows))
        both = np.bincount(pair, lengths * shared, len(rows))
        empty = other._bounds[1:][others] == other._bounds[:-1][others]
        return np.where(whole > 0, both / np.maximum(whole, 1), empty.astype(float))


def fingerprint(text: str | None) -> str:
    """The fingerprint of one text; null counts as empty."""
    return Fingerprints([(text or "").encode()]).strings()[0]


def replace_second_half(text: str, other: str) -> str:
    """``text`` with its last half (rounded down) replaced by as many first characters of ``other``, or all it has."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


def against_successors(documents: DataFrame, rows_per_slice: int = 4_000, most_chars: int = 4_000_000) -> DataFrame:
    """Fingerprints ``documents`` (doc_id, text) and measures how they hold against edits.

    Each document is compared with a copy whose second half comes from the next
    document by doc_id, and with that next document; after the last comes the
    first.  Null ids come first, rows of equal id in order of their text, and a
    null text is an empty one.  Columns: doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next.
    """

    def measure(ids: list, texts: list[str]) -> pa.RecordBatch:
        """``texts`` has one more: the successor of the last."""
        edited = [replace_second_half(*pair).encode() for pair in zip(texts, texts[1:], strict=False)]
        own, changed = Fingerprints([text.encode() for text in texts]), Fingerprints(edited)
        rows = np.arange(len(edited))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([len(text) for text in texts[:-1]], pa.int64()),
             pa.array([hashlib.sha256(text).hexdigest() for text in edited]), pa.array(own.strings()[:-1]),
             pa.array(changed.strings()), pa.array(own.contained(rows, changed, rows)),
             pa.array(own.contained(rows, own, rows + 1))],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list = []
        texts: list[str] = []  # as many as ids, or one more behind a slice
        size = 0
        for batch in batches:
            for doc_id, text, own in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "text", "own")), strict=True):
                if len(texts) == len(ids):  # else this row follows a slice that is complete
                    texts.append(text or "")
                    size += len(texts[-1])
                    if ids and (not own or size > most_chars):
                        yield measure(ids, texts)
                        ids, texts, size = [], texts[-1:], len(texts[-1])
                    if own:
                        ids.append(doc_id)
                    else:
                        texts = []

    sliced = corpus.with_slices(documents.select(F.col("doc_id").cast("long"), "text"), "doc_id", rows_per_slice)
    ordered = (corpus.with_next_slice_row(sliced, "doc_id").repartition("slice")
               .sortWithinPartitions("slice", F.desc("own"), "doc_id", "text"))
    return ordered.mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                   "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """``against_successors`` of all documents."""
    return against_successors(corpus.read(spark, base_dir, "documents", "doc_id", "text"))
