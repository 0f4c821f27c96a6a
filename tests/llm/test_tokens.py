"""Tokenizing operators against the tokenizer libraries, and packings against the optimum."""

from __future__ import annotations

import hashlib
import random
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from routeprio.llm import byte_bpe, packing, token_counts, token_store
from routeprio.llm.pieces import tokenizer_file


@pytest.fixture(scope="module")
def library_ids():
    def encode(name: str, text: str | None) -> list[int]:
        if name not in loaded:
            loaded[name] = Tokenizer.from_file(tokenizer_file(name))
            loaded[name].encode_special_tokens = True
        return loaded[name].encode(text or "", add_special_tokens=False).ids

    loaded: dict[str, Tokenizer] = {}
    return encode


def _crc(ids: list[int]) -> int:
    return zlib.crc32(array("I", ids).tobytes())


def test_rank_queue_equals_tiktoken_and_decodes_to_the_text(odd_documents, odd_rows):
    bpe = byte_bpe.ByteBpe(tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT, mergeable_ranks=bpe.ranks, special_tokens={})
    expected = []
    for doc_id, text in odd_rows:
        ids = library.encode_ordinary(text or "")
        expected.append((doc_id, len(ids), hashlib.sha256(array("I", ids).tobytes()).hexdigest(),
                         hashlib.sha256((text or "").encode()).hexdigest()))
        assert bpe.decode(np.array(ids, int)) == (text or "").encode()
    found = byte_bpe.round_trip(odd_documents, tokenizer_file("byte_bpe_50k.tiktoken")).collect()
    assert Counter(map(tuple, found)) == Counter(expected)


def test_rank_queue_on_random_long_parts():
    bpe = byte_bpe.ByteBpe(tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT, mergeable_ranks=bpe.ranks, special_tokens={})
    source = random.Random(5)
    texts = ["".join(source.choices(letters, k=source.randint(1, 3000))) for letters in ("a", "ab", "thein", "é-", "=") * 6]
    assert bpe.encode_many(texts) == [array("I", library.encode_ordinary(text)).tobytes() for text in texts]


def test_token_store_keeps_order_and_ids(spark, tmp_path, odd_documents, odd_rows, library_ids):
    path = str(tmp_path / "store")
    token_store.write_store(odd_documents, path, tokenizer_file("word_bpe_49k.json"), 2, rows_per_slice=4, shard_ids=500)
    ordered = sorted(odd_rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] is not None, (row[1] or "").encode()))
    expected, start = [], 0
    for doc_id, text in ordered:
        ids = [*library_ids("word_bpe_49k.json", text), 2]
        expected.append((doc_id, start, len(ids), _crc(ids)))
        start += len(ids)
    assert Counter(map(tuple, token_store.read_documents(spark, path).collect())) == Counter(expected)


def test_codes_reach_every_token():
    source = random.Random(2)
    ids = np.array([source.choice([0, 255, 256, 65_535, 65_536, 2**32 - 1, source.randrange(2**18)]) for _ in range(700)],
                   np.uint32)
    codes = token_store.TokenCodes(token_store.to_levels(ids))
    assert [codes[place] for place in range(len(codes))] == ids.tolist()
    for start, end in ((0, 0), (0, 700), (63, 65), (64, 128), (1, 699), (700, 700)):
        assert codes.read(start, end).tolist() == ids[start:end].tolist()


def test_empty_tables(spark, tmp_path, no_documents):
    path = str(tmp_path / "store")
    token_store.write_store(no_documents, path, tokenizer_file("word_bpe_49k.json"), 2)
    assert token_store.read_documents(spark, path).count() == 0
    assert packing.pack(no_documents).count() == 0
    lengths = token_counts.token_lengths(no_documents, "text", tokenizer_file("byte_bpe_50k.json"))
    assert token_counts.context_limits(token_counts.length_histogram(lengths)).count() == 0


@pytest.mark.parametrize("capacity", [64, 8192, 32768])
def test_packed_pieces_fill_sequences_without_gaps(odd_documents, odd_rows, library_ids, capacity):
    pieces = packing.pack(odd_documents, capacity=capacity).collect()
    expected = Counter()
    for doc_id, text in odd_rows:
        ids = [*library_ids("byte_bpe_50k.json", text), 2]
        first = len(ids) % capacity or capacity
        for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
            start = max(0, end - capacity) if piece else 0
            expected[doc_id, piece, start, end - start, _crc(ids[start:end])] += 1
    assert Counter(tuple(row)[:5] for row in pieces) == expected
    sequences = defaultdict(list)
    for row in pieces:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= -(-sum(row["length"] for row in pieces) // capacity) * 1.05 + 1


def _fewest(items: list[int], capacity: int) -> int:
    best = len(items)

    def place(at: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(items):
            best = len(rooms)
            return
        for room in {room for room in rooms if room >= items[at]}:
            index = rooms.index(room)
            place(at + 1, [*rooms[:index], room - items[at], *rooms[index + 1:]])
        place(at + 1, [*rooms, capacity - items[at]])

    items = sorted(items, reverse=True)
    place(0, [])
    return best


def test_fixed_sets_never_cost_a_sequence():
    source = random.Random(4)
    for _ in range(400):
        capacity = source.randint(5, 30)
        items = [source.randint(1, capacity) for _ in range(source.randint(1, 8))]
        left = dict(Counter(items))
        fixed = packing.fix_dominating(left, capacity)
        assert sum(pattern.count for pattern in fixed) + _fewest(list(Counter(left).elements()), capacity) \
            == _fewest(items, capacity)
        held = Counter()
        for pattern in packing.pack_lengths(dict(Counter(items)), capacity):
            assert sum(length * each for length, each in pattern.parts) <= capacity
            for length, each in pattern.parts:
                held[length] += each * pattern.count
        assert held == Counter(items)


def test_context_limits_of_a_small_histogram(spark):
    histogram = spark.createDataFrame([(2, 3), (5, 1), (0, 1)], "n_tokens long, documents long")
    rows = [tuple(row) for row in token_counts.context_limits(histogram).orderBy("n_tokens").collect()]
    assert rows == [(0, 1, 4, 0, 0, 0.2), (2, 3, 1, 8, 6, 0.8), (5, 1, 0, 11, 11, 1.0)]


def test_token_lengths_equal_the_library(odd_documents, odd_rows, library_ids):
    found = token_counts.token_lengths(odd_documents, "text", tokenizer_file("byte_bpe_50k.json")).collect()
    assert sorted(row[0] for row in found) == sorted(len(library_ids("byte_bpe_50k.json", text)) for _, text in odd_rows)
