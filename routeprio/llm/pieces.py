"""Encoding texts with a tokenizer that sees each distinct piece of text once.

Byte-pair tokenizers first split a text with a pattern and then merge inside
each part.  A text may therefore be cut wherever the pattern always cuts, its
pieces encoded on their own and the ids joined; the result equals encoding the
text as a whole.  Words repeat, so most pieces come from a bounded cache and
the tokenizer works on the rest in batches.  Cutting, grouping and joining run
on Arrow buffers, a group of texts at a time.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BLANK, _LETTER, _MARK, _INK = 1, 2, 4, 8


def _byte_classes() -> np.ndarray:
    """What each byte is.  Bytes outside ASCII get no class, but for those of Latin letters (see ``cuts``)."""
    table = np.zeros(256, np.uint8)
    for byte in range(33, 127):
        letter = chr(byte).isalpha()
        # An apostrophe may start a contraction together with the letters after it.
        table[byte] = _INK | (_LETTER if letter else 0 if chr(byte).isdigit() or byte == 39 else _MARK)
    table[[9, 10, 11, 12, 13, 32]] = _BLANK
    return table


_CLASSES = _byte_classes()


def cuts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Ascending places in UTF-8 ``data`` at which the texts beginning at ``starts`` may be cut.

    A split pattern of the common kind (white space, then a word with the blank
    before it, numbers, other marks) always cuts

    * before the last white space ahead of a visible character,
    * where white space follows a visible character,
    * after white space other than a blank ahead of a visible character,
    * between a letter and a punctuation mark that is no apostrophe.

    Where a character outside ASCII might be white space or no letter, nothing is cut.
    """
    kind = _CLASSES[data]
    # U+00C0 to U+00FF but for the signs of multiplication and division are letters.
    latin = np.flatnonzero(data[:-1] == 0xC3)
    latin = latin[(data[latin + 1] != 0x97) & (data[latin + 1] != 0xB7)]
    kind[latin] = kind[latin + 1] = _LETTER | _INK
    blank, ink = (kind & _BLANK) != 0, (kind & _INK) != 0
    ahead = np.zeros(len(data), bool)
    ahead[:-1] = ink[1:]
    ahead[starts[starts > 0] - 1] = False
    cut = blank & ahead
    cut[1:] |= ink[:-1] & blank[1:]
    cut[1:] |= blank[:-1] & (data[:-1] != 32) & ink[1:]
    cut[1:] |= ((kind[:-1] & _LETTER) != 0) & ((kind[1:] & _MARK) != 0)
    cut[starts[starts < len(data)]] = True
    return np.flatnonzero(cut)


def binary_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (from 0) and bytes of a string or binary column; null counts as empty."""
    column = column.cast(pa.binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return ends - ends[0], whole[ends[0]:ends[-1]]


def binary_column(offsets: np.ndarray, data: np.ndarray | pa.Buffer) -> pa.Array:
    """The reverse of ``binary_parts``."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def text_groups(column: pa.Array, most_bytes: int) -> Iterator[pa.Array]:
    """The column in slices of about ``most_bytes`` of text, one text at least."""
    if not len(column):
        return
    offsets, _ = binary_parts(column)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        yield column.slice(at, end - at)
        at = end


class PieceCache:
    """Encodes texts to ids as little-endian unsigned 32-bit integers.

    ``encode_many`` takes distinct pieces and gives the id bytes of each; at
    most about ``limit`` pieces are remembered at a time.
    """

    def __init__(self, encode_many: Callable[[list[str]], Iterable[bytes]],
                 limit: int = 250_000, group_bytes: int = 4_000_000) -> None:
        self._encode_many = encode_many
        self._limit = limit
        self._group_bytes = group_bytes
        self._ids: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Binary columns that together hold the ids of every text, in order; null counts as empty."""
        for group in text_groups(texts, self._group_bytes):
            yield self._encode_group(*binary_parts(group))

    def _encode_group(self, offsets: np.ndarray, data: np.ndarray) -> pa.Array:
        if not len(data):
            return binary_column(np.zeros(len(offsets), np.int32), b"")
        starts = cuts(data, offsets[:-1])
        pieces = binary_column(np.append(starts, len(data)), np.ascontiguousarray(data)).dictionary_encode()
        ids = pa.array(self._lookup(pieces.dictionary.to_pylist()), pa.binary()).take(pieces.indices)
        ends, joined = binary_parts(ids)
        return binary_column(ends[np.searchsorted(starts, offsets)], np.ascontiguousarray(joined))

    def _lookup(self, distinct: list[bytes]) -> list[bytes]:
        missing = [piece for piece in distinct if piece not in self._ids]
        if len(self._ids) + len(missing) > self._limit:
            self._ids = {piece: self._ids[piece] for piece in distinct if piece in self._ids}
        self._ids.update(zip(missing, self._encode_many([piece.decode() for piece in missing]), strict=True))
        return [self._ids[piece] for piece in distinct]


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write each byte as a visible character: itself, or the next free one from 256."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(256 + place) for place, byte in enumerate(hidden)}


_BYTE_LETTERS = _byte_letters()


def _word_form(tokenizer) -> Callable[[str], str] | None:
    """How the tokenizer hands a Latin word to its merging model, if in a way known here."""
    byte_level = lambda word: word.encode().decode("latin-1").translate(_BYTE_LETTERS)
    for form in (byte_level, lambda word: byte_level(word.strip().lower())):
        if all([t.id for t in tokenizer.model.tokenize(form(word))]
               == tokenizer.encode(word, add_special_tokens=False).ids for word in (" The", "Word", " ÀéÖüß", "xQz")):
            return form
    return None


@lru_cache(maxsize=4)
def library_encoder(path: str) -> PieceCache:
    """An encoder for a file of the ``tokenizers`` library, without special tokens.

    Strings of special tokens inside a text are ordinary text.  One encoder per
    worker process is kept, so its cache lasts over tasks.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    form, merge = _word_form(tokenizer), tokenizer.model.tokenize

    def encode_many(pieces: list[str]) -> Iterator[bytes]:
        for piece in pieces:
            if form and piece[piece[0] == " ":].isalpha() and max(piece) <= "ÿ":
                yield array("I", [token.id for token in merge(form(piece))]).tobytes()
            else:
                yield array("I", tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    return PieceCache(encode_many)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
