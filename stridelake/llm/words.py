"""Vectorized word splitting, line splitting and hashing over the UTF-8 bytes of a text batch."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def byte_set(members: bytes) -> bytes:
    """Build a translation table that maps ``members`` to 1 and all other bytes to 0."""
    return bytes(byte in members for byte in range(256))


_WORD_BYTES = bytes(byte not in WHITE_SPACE for byte in range(256))
_WORD_OR_MARK_BYTES = bytes(
    map(sum, zip(_WORD_BYTES, byte_set(string.punctuation.encode())))
)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = offsets_of(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def as_lists(offsets: ArrayLike, values: ArrayLike) -> pa.Array:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def as_binary(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from element offsets and the raw bytes of flat values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Texts:
    """The flat byte buffer and value offsets of a string or binary column."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def classes(self, table: bytes) -> np.ndarray:
        """Classify each byte using a translation table."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def whole(self) -> "Spans":
        return Spans(
            self, self.offsets[:-1], self.offsets[1:], np.arange(len(self) + 1)
        )

    def words(self, split_marks: bool = False) -> "Spans":
        """Split on ASCII whitespace. With ``split_marks``, punctuation runs get their own spans."""
        byte_classes = self.classes(_WORD_OR_MARK_BYTES if split_marks else _WORD_BYTES)
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] > 0)
        starts = boundaries[word_runs]
        return Spans(
            self,
            starts,
            boundaries[word_runs + 1],
            np.searchsorted(starts, self.offsets),
        )

    def lines(self) -> "Spans":
        """Split on line feeds, keeping empty lines."""
        newlines = np.flatnonzero(self.data == ord("\n"))
        starts = np.sort(np.concatenate([self.offsets[:-1], newlines + 1]))
        ends = np.sort(np.concatenate([newlines, self.offsets[1:]]))
        bounds = np.searchsorted(newlines, self.offsets) + np.arange(len(self) + 1)
        return Spans(self, starts, ends, bounds)


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each span."""
        return np.repeat(np.arange(len(self.texts)), self.per_text)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each span, computed over 8-byte blocks."""
        padded = np.concatenate([self.texts.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        heads = blocks[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        hashes = mix(heads - lengths.astype(np.uint64) * GOLDEN_GAMMA)
        long_spans = np.flatnonzero(lengths > 8)
        num_tail_blocks = (lengths[long_spans] - 1) // 8
        block_idx = concat_ranges(np.ones_like(num_tail_blocks), num_tail_blocks)
        pos = np.repeat(self.starts[long_spans], num_tail_blocks) + 8 * block_idx
        sizes = np.minimum(np.repeat(self.ends[long_spans], num_tail_blocks) - pos, 8)
        tails = mix(
            (blocks[pos] & _LOW_BYTES[sizes])
            + block_idx.astype(np.uint64) * GOLDEN_GAMMA
        )
        hashes[long_spans] += np.add.reduceat(tails, offsets_of(num_tail_blocks)[:-1])
        return hashes

    def count(self, table: bytes) -> np.ndarray:
        """Count the bytes in each span that belong to a ``byte_set``."""
        positions = np.flatnonzero(self.texts.classes(table).view(bool))
        return np.searchsorted(positions, self.ends) - np.searchsorted(
            positions, self.starts
        )

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of each window of ``size`` spans that lies within one text."""
        end_text_idx = self.owners[size - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_idx)] == end_text_idx)

    def gram_hashes(self, size: int) -> np.ndarray:
        """Hash each n-gram of ``size`` spans. Use ``windows`` to exclude those that cross texts."""
        num_ngrams = max(len(self) - size + 1, 0)
        ngrams = self.hashes[:num_ngrams].copy()
        for shift in range(1, size):
            ngrams *= GOLDEN_GAMMA
            ngrams += self.hashes[shift : shift + num_ngrams]
        return mix(ngrams)


def shingles(words: Spans, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``size``-word shingles, including duplicates, and per-text offsets.

    A text shorter than ``size`` words yields a single shingle, and one with no words yields none.
    """
    counts = np.maximum(words.per_text - size + 1, words.per_text > 0)
    offsets = offsets_of(counts)
    hashes = np.zeros(offsets[-1], np.uint64)
    hashes[np.repeat(words.per_text >= size, counts)] = words.gram_hashes(size)[
        words.windows(size)
    ]
    for pos in range(size - 1):
        short_texts = np.flatnonzero((pos < words.per_text) & (words.per_text < size))
        word_hashes = words.hashes[words.bounds[short_texts] + pos]
        hashes[offsets[short_texts]] = mix(hashes[offsets[short_texts]] + word_hashes)
    return hashes, offsets


def families(words: Spans) -> np.ndarray:
    """Return each text's MinHash, shared by exact duplicates and most near-duplicates."""
    hashes, offsets = shingles(words, 5)
    min_hashes = np.zeros(len(words.texts), np.uint64)
    has_words = words.per_text > 0
    min_hashes[has_words] = np.minimum.reduceat(hashes, offsets[:-1][has_words])
    return min_hashes.view(np.int64)
