"""Personal data in texts: what patterns find, and the words that give it away.

Mail addresses, IP addresses, card and phone numbers have patterns.  Blanking them does
not hide whom they belong to if words that stay name the same person, so the corpus
tells which words do.  An entity (such a number or address) in a share p of all documents
holds -log2(p) bits of information.  A word that turns up near it in many documents
reveals as many of them as their pointwise mutual information; what is left is the
uncertainty of a reader who saw only the word.  Words that leave next to none are
removed, those that leave little are generalised, wherever they stand.

Copies of one text say nothing new about an entity, so co-occurrence counts only if it
comes from texts that differ.  Texts are told apart by the smallest hash of their words,
which near copies mostly share.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeprio.llm import corpus
from routeprio.llm.ngrams import SpanHasher, lower_code_points, word_bounds
from routeprio.sources.store import materialize

#: What spans are, in the order of their numbers: four kinds found by patterns, then words that give them away.
KINDS = ("email", "ip", "card", "phone", "generalised", "removed")
_PATTERN_KINDS = 4
_MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match can start inside a run of digits, as one from its first digit would have been found.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPANS = "array<struct<start: long, kind: int, end: long>>"
_HASHER = SpanHasher()
_FILTER_BITS = 22


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses from their @, so that no text takes longer than its length."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = end + len(text[end:at].rstrip(_MAILBOX))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        end = domain.end() if domain else at + 1
        at = text.find("@", end)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (a place in ``KINDS``) and end of all that the four patterns find, in order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, match[0])) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text the starts, ends and hashes of its lower-case words."""
    for offsets, codes in lower_code_points(texts):
        starts, ends = word_bounds(offsets, codes)
        hashes, bounds = _HASHER.hashes(codes, starts, ends).view(np.int64), np.searchsorted(starts, offsets)
        for first, a, b in zip(offsets, bounds, bounds[1:], strict=False):
            yield starts[a:b] - first, ends[a:b] - first, hashes[a:b]


def _outside(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """Which words touch none of the spans."""
    free = np.ones(len(starts), bool)
    for start, _, end in spans:
        free[np.searchsorted(ends, start, "right"):np.searchsorted(starts, end)] = False
    return free


def _entity(text: str, span: tuple[int, int, int]) -> int:
    """A hash of what a span stands for, however it is written."""
    start, kind, end = span
    written = text[start:end].lower() if kind < 2 else re.sub("[^0-9]", "", text[start:end])
    return int(np.uint64(xxhash.xxh64_intdigest(f"{kind} {written}")).view(np.int64))


def _find(near: int):
    """Spans of the patterns in each text, and for each entity the words up to ``near`` places from it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            spans = [pattern_spans(text) for text in texts]
            holders = [row for row, found in enumerate(spans) if found]
            pairs, voices = [[] for _ in texts], [0] * len(texts)
            for row, (starts, ends, hashes) in zip(holders, _words(pa.array([texts[row] for row in holders], pa.string())), strict=True):
                free = _outside(starts, ends, spans[row])
                starts, hashes = starts[free], hashes[free]
                voices[row] = int(hashes.min(initial=np.iinfo(np.int64).max))
                together = set()
                for span in spans[row]:
                    at, entity = int(np.searchsorted(starts, span[0])), _entity(texts[row], span)
                    together.update((entity, word) for word in hashes[max(0, at - near):at + near].tolist())
                pairs[row] = [{"entity": entity, "word": word} for entity, word in together]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"),
                 pa.array([[{"start": a, "kind": kind, "end": b} for a, kind, b in found] for found in spans],
                          pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))),
                 pa.array(pairs, pa.list_(pa.struct([("entity", pa.int64()), ("word", pa.int64())]))), pa.array(voices, pa.int64())],
                ["doc_id", "text_key", "spans", "pairs", "voice"])

    return run


def _bitmap(words: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which the first bits of every ``word`` are marked."""
    place = F.shiftrightunsigned("word", 64 - _FILTER_BITS)
    rows = words.groupBy(F.shiftright(place, 5).alias("slot")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(word, {64 - _FILTER_BITS}) & 31 as int))")).alias("bits")).collect()
    marked = np.zeros(1 << _FILTER_BITS - 5, np.uint32)
    for slot, bits in rows:
        marked[slot] = bits
    return np.unpackbits(marked.view(np.uint8), bitorder="little").astype(bool)


def _marked(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    return bitmap[hashes.view(np.uint64) >> np.uint64(64 - _FILTER_BITS)]


def _documents_with(texts: DataFrame, words: DataFrame) -> DataFrame:
    """In how many ``documents`` each ``word`` occurs (those that are not in ``words`` may be missing)."""
    shared = texts.sparkSession.sparkContext.broadcast(_bitmap(words))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not shared.value.any():
                continue
            held = [np.zeros(0, np.int64)]
            held += [np.unique(hashes[_marked(hashes, shared.value)]) for _, _, hashes in _words(batch.column("text"))]
            found, counts = np.unique(np.concatenate(held), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["word", "documents"])

    return texts.select("text").mapInArrow(run, "word long, documents long").groupBy("word").agg(F.sum("documents").alias("documents"))


def _places_of(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Where each ``word`` occurs outside the patterns' spans (some more words may be there)."""
    shared = texts.sparkSession.sparkContext.broadcast(_bitmap(words))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not shared.value.any():
                continue
            for row, (starts, ends, hashes) in enumerate(_words(batch.column("text"))):
                marked = _marked(hashes, shared.value)
                if marked.any():
                    marked &= _outside(starts, ends, pattern_spans(batch.column("text")[row].as_py()))
                    key = np.full(marked.sum(), batch.column("text_key")[row].as_py())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values, pa.int64()) for values in (key, hashes[marked], starts[marked], ends[marked])],
                        ["text_key", "word", "start", "end"])

    return texts.select("text_key", "text").mapInArrow(run, "text_key long, word long, start long, end long")


def revealing_words(texts: DataFrame, found: DataFrame, removed_bits: float, generalised_bits: float, least_voices: float) -> DataFrame:
    """``word`` and ``kind`` of the words that give entities away, from the pairs of entity and word in ``found``."""
    total = texts.count()
    each = found.where("size(pairs) > 0").select("voice", F.explode("pairs").alias("pair"))
    voices = each.groupBy("pair", "voice").agg(F.count("*").alias("documents"))
    together = voices.groupBy("pair").agg(
        F.sum("documents").alias("together"),
        # As many equally frequent texts would vary as much.
        (F.pow(F.sum("documents"), 2.0) / F.sum(F.pow("documents", F.lit(2.0)))).alias("voices"))
    together = materialize(texts.sparkSession, together.where(F.col("voices") >= least_voices).select("pair.*", "together"), "pairs")
    holders = found.where("size(pairs) > 0").select(F.explode(F.array_distinct("pairs.entity")).alias("entity"))
    holders = holders.groupBy("entity").agg(F.count("*").alias("holders"))
    known = together.join(holders, "entity").join(_documents_with(texts, together), "word")
    information = F.log2(F.lit(float(max(total, 1))) / F.col("holders"))
    left = F.log2(F.col("documents") / F.col("together"))
    telling = known.where((left <= generalised_bits) & (information - left >= information / 2) & (information > 0))
    return telling.groupBy("word").agg(F.when(F.min(left) <= removed_bits, KINDS.index("removed")).otherwise(
        KINDS.index("generalised")).alias("kind"))


def personal_spans(documents: DataFrame, near: int = 4, removed_bits: float = 1.0, generalised_bits: float = 3.0,
                   least_voices: float = 3.0) -> DataFrame:
    """Personal data in each of ``documents`` (doc_id, text): doc_id, ``text_key`` and ``spans``.

    A span has a ``start``, a ``kind`` (a place in ``KINDS``) and an ``end``, in code points, and spans are sorted.
    Those of the patterns are always there.  A word is added if it occurs up to
    ``near`` words from an entity in texts as varied as ``least_voices`` different
    ones, and leaves a reader at most ``generalised_bits`` bits short of the
    entity; with ``removed_bits`` or fewer, its kind is ``removed``.

    One row for each row of ``documents``; a null text counts as empty and has no spans.  Rows of
    equal id and text have one text_key and the same spans.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("text_key"))
    found = materialize(documents.sparkSession, texts.select("doc_id", "text_key", "text").mapInArrow(
        _find(near), f"doc_id long, text_key long, spans {_SPANS}, pairs array<struct<entity: long, word: long>>, voice long"), "personal_data")
    words = materialize(documents.sparkSession, revealing_words(texts, found, removed_bits, generalised_bits, least_voices), "words")
    places = _places_of(texts, words).join(words, "word").groupBy("text_key").agg(
        F.collect_set(F.struct("start", F.col("kind").cast("int").alias("kind"), "end")).alias("more"))
    spans = F.array_sort(F.concat("spans", F.coalesce("more", F.expr(f"cast(array() as {_SPANS})"))))
    return found.join(places, "text_key", "left").select("doc_id", "text_key", spans.alias("spans"))


def generalise(word: str) -> str:
    """What kind of word it was."""
    return "[NUMBER]" if word.isdigit() else "[NAME]" if word[:1].isupper() else "[WORD]"


def sanitise(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """``documents`` with ``text`` rid of the personal data in ``spans`` (from ``personal_spans``), all other columns as they are.

    Mail addresses and numbers become their kind in brackets, words that give
    them away a coarser word or nothing.  A null text stays null.
    """
    known = spans.where("size(spans) > 0").groupBy(F.col("text_key").alias("_text_key")).agg(F.first("spans").alias("_spans"))
    held = documents.withColumn("_text_key", F.xxhash64(F.col("doc_id").cast("long"), "text")).join(known, "_text_key", "left")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for row, found in enumerate(batch.column("_spans").to_pylist()):
                if not found or texts[row] is None:
                    continue
                kept, at = [], 0
                for span in found:
                    word, kind = texts[row][span["start"]:span["end"]], KINDS[span["kind"]]
                    if span["start"] >= at:
                        kept += [texts[row][at:span["start"]],
                                 "" if kind == "removed" else generalise(word) if kind == "generalised" else f"[{kind.upper()}]"]
                    at = max(at, span["end"])
                texts[row] = "".join([*kept, texts[row][at:]])
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, "text", pa.array(texts, pa.string())).select(names)

    names = documents.columns
    return held.mapInArrow(run, documents.schema)


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and digests of the personal data in all documents.

    ``spans`` lists them as kind:start:end, joined by commas, and ``base_sha256`` is
    the hash of that list with what the patterns found only.
    """
    found = personal_spans(corpus.read(spark, base_dir, "documents", "doc_id", "text"))
    names = F.array(*[F.lit(kind) for kind in KINDS])
    base = F.filter("spans", lambda span: span["kind"] < _PATTERN_KINDS)

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(
            ":", names[span["kind"]], span["start"].cast("string"), span["end"].cast("string"))), ",")

    counts = [F.expr(f"cast(size(filter(spans, span -> span.kind = {kind})) as long)").alias(f"n_{KINDS[kind]}")
              for kind in range(_PATTERN_KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
