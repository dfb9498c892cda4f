"""Fast exact tokenising of Arrow text batches.

Neither supported vocabulary builds a token across the start of a space-led word, or
across a letter and a stop, so a text can be cut there, and each distinct piece of a batch
is encoded only once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; longer texts are handled alone.
SLICE_BYTES = 8 << 20
#: Distinct pieces whose ids a worker remembers between batches.
REMEMBERED_PIECES = 1 << 21
#: Pieces encoded in one call, with a mark after each.
JOINED_PIECES = 256
#: Marks that a vocabulary may encode as one id which no piece without their characters has.
_MARKS = ("\n", "\n~\n")
#: Pieces that can be followed by a mark: without its characters, and not ending in white space or a joining mark.
_JOINABLE = r"^[^\n~]*[\pL\pN!-}]$"

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER, _STOP = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP[[ord(c) for c in ".,;:!?"]] = True
# First bytes of characters that may themselves be white space: ASCII separators and Unicode spaces.
_MAYBE_SPACE = _SPACE.copy()
_MAYBE_SPACE[[0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]] = True


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield start, stop
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts and ends."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def take_ranges(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``values[start:start + length]``, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]


class Pieces:
    """The texts of a batch cut where ``mark_cuts`` says.

    ``bounds`` are the byte positions of all cuts, both ends included, ``coded`` the
    pieces between them as a dictionary array, and ``first`` the number of the first
    piece of each text, with the number of all pieces at the end."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = data, offsets = text_bytes(texts)
        cut = np.zeros(len(data) + 1, bool)
        if len(data):
            self.mark_cuts(cut)
        cut[offsets] = True
        self.bounds = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(pa.large_string(), len(self.bounds) - 1,
                                       [None, pa.py_buffer(self.bounds.astype(np.int64)), pa.py_buffer(data)])
        self.coded = pieces.dictionary_encode()
        self.first = np.searchsorted(self.bounds, offsets)

    def mark_cuts(self, cut: np.ndarray) -> None:
        """Set the positions of all cuts within texts."""
        raise NotImplementedError

    def join_trailing_space(self, cut: np.ndarray) -> None:
        """White space at the end of a text belongs to the piece before it."""
        inner = self.offsets[1:-1]
        cut[inner[inner > 0] - 1] = False


class TokenPieces(Pieces):
    """Texts cut only where no token can cross: before white space that surely starts a
    word, and between a letter and a stop, so that a word is the same piece wherever it
    stands in a sentence."""

    def mark_cuts(self, cut: np.ndarray) -> None:
        data = self.data
        cut[:-2] = _SPACE[data[:-1]] & ~_MAYBE_SPACE[data[1:]]
        cut[1:-1] |= _LETTER[data[:-1]] & _STOP[data[1:]]
        self.join_trailing_space(cut)


class TextEncoder:
    """Encodes texts with one vocabulary file; special tokens in a text are ordinary text."""

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.encode_special_tokens = True
        marks = {mark: self.tokenizer.encode(mark, add_special_tokens=False).ids for mark in _MARKS}
        self.mark, (self.mark_id,) = next((mark, ids) for mark, ids in marks.items() if len(ids) == 1)
        self.pieces = pa.array([], pa.large_string())
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def _encode_new(self, pieces: pa.Array) -> None:
        joinable = pc.match_substring_regex(pieces, _JOINABLE)
        words, others = pieces.filter(joinable).to_pylist(), pieces.filter(pc.invert(joinable)).to_pylist()
        joined = [self.mark.join(words[i:i + JOINED_PIECES]) + self.mark for i in range(0, len(words), JOINED_PIECES)]
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(joined + others, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.uint32), *found])
        marked = sum(map(len, found[:len(joined)]))
        marks = np.flatnonzero(ids[:marked] == self.mark_id)
        sizes = np.fromiter(map(len, found[len(joined):]), np.int64, len(others))
        joinable = joinable.to_numpy(zero_copy_only=False)
        lengths, ends = np.zeros((2, len(pieces)), np.int64)
        lengths[joinable], ends[joinable] = np.diff(marks, prepend=-1) - 1, marks
        lengths[~joinable], ends[~joinable] = sizes, marked + np.cumsum(sizes)
        self.pieces = pa.concat_arrays([self.pieces, pieces])
        self.starts = np.append(self.starts, len(self.ids) + ends - lengths)
        self.lengths = np.append(self.lengths, lengths)
        self.ids = np.append(self.ids, ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and the number of ids of each text."""
        pieces = TokenPieces(texts)
        coded = pieces.coded
        known = pc.index_in(coded.dictionary, value_set=self.pieces)
        if known.null_count:
            if len(self.pieces) + known.null_count > REMEMBERED_PIECES:  # start afresh: memory stays bounded
                self.pieces, self.ids = self.pieces[:0], self.ids[:0]
                self.starts, self.lengths = self.starts[:0], self.lengths[:0]
                self._encode_new(coded.dictionary)
                known = pa.array(np.arange(len(coded.dictionary)))
            else:
                new = pc.is_null(known)
                first = len(self.pieces)
                self._encode_new(coded.dictionary.filter(new))
                new = new.to_numpy(zero_copy_only=False)
                known = known.fill_null(0).to_numpy().astype(np.int64)
                known[new] = first + np.arange(int(new.sum()))
        piece = np.asarray(known)[coded.indices.to_numpy()]
        lengths = self.lengths[piece]
        ends = np.append(0, np.cumsum(lengths))
        return take_ranges(self.ids, self.starts[piece], lengths), np.diff(ends[pieces.first])


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(vocabulary: str) -> TextEncoder:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    if vocabulary not in _ENCODERS:
        _ENCODERS[vocabulary] = TextEncoder(vocabulary)
    return _ENCODERS[vocabulary]


def with_end_ids(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text's, and the new counts."""
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1
