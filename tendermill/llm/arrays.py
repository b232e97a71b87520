"""Ragged array utilities. Tasks process each batch of texts as one flat array with offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class RaggedArray(NamedTuple):
    """Variable-length sequences, where sequence `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array without copying the values."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


class TokenizedTexts(NamedTuple):
    """A tokenized batch, where the words of text `i` are `words[offsets[i]:offsets[i + 1]]`."""

    words: pa.Array
    offsets: np.ndarray


def flatten(strings: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Convert non-null Arrow strings to a ragged array of bytes."""
    strings = strings.cast(pa.large_binary())
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    if not len(strings):
        return RaggedArray(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _validity, offsets, values = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return RaggedArray(
        np.frombuffer(values or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def batch_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized item gets its own batch."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at each byte offset, and at `padding` offsets past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


class WordSplitter:
    """Tokenizer that splits texts on separator bytes and lowercases ASCII letters."""

    def __init__(self, separators: Iterable[int]):
        separators = set(separators)
        self._is_word_byte = bytes(byte not in separators for byte in range(256))

    def __call__(self, texts: pa.Array) -> TokenizedTexts:
        data, offsets = flatten(texts)
        lowercased = data.tobytes().lower()
        in_word = np.frombuffer(lowercased.translate(self._is_word_byte), bool)
        follows_boundary = np.ones(len(in_word) + 1, bool)
        np.logical_not(in_word, out=follows_boundary[1:])
        follows_boundary[offsets] = True
        is_word_start = in_word & follows_boundary[:-1]

        word_bytes = np.frombuffer(lowercased, np.uint8)[in_word]
        words = RaggedArray(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes)),
        )
        return TokenizedTexts(
            words.to_binary(), np.searchsorted(np.flatnonzero(is_word_start), offsets)
        )


# Words consist of ASCII letters, digits and any non-ASCII characters.
split_at_punctuation = WordSplitter(
    byte for byte in range(128) if not chr(byte).isalnum()
)
split_at_whitespace = WordSplitter(b" \t\n\v\f\r")
