"""NumPy views of Arrow text for vectorized processing of document batches, without a loop over words.

A ragged array is a flat array with ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# Bytes of text that a task processes at a time. The working arrays use about twenty times as much memory.
SLICE_BYTES = 2 << 20

# Per-row overhead added to the text size, so that a byte limit also bounds the number of empty texts.
ROW_BYTES = 16


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: each is ``terms[code]`` and begins at byte ``start`` of the concatenated texts."""

    terms: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray


def build_byte_mask(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of the byte values that match ``pattern``."""
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


NOT_SPACE = build_byte_mask(rb"[^\x20\x09-\x0D]")
NOT_SPACE_OR_PUNCTUATION = build_byte_mask(rb"[0-9A-Za-z\x80-\xFF]")


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def iter_bounded_slices(offsets: np.ndarray, max_items: int) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_items`` items. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_items, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_ragged_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array without nulls to a ragged byte array."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per row."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(flat, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Repack rows into batches filled with up to ``max_bytes`` of ``text``. An oversized text gets its own batch."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        offsets = to_ragged_bytes(combined["text"])[1] + ROW_BYTES * np.arange(
            len(combined) + 1
        )
        slices = [
            combined[row_slice] for row_slice in iter_bounded_slices(offsets, max_bytes)
        ]
        yield from slices[:-1]
        pending = slices[-1:]
    yield from pending
    release_memory()


def release_memory() -> None:
    """Release unused Arrow pool memory. Workers outlive their tasks and would otherwise retain peak allocations."""
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array, word_byte_mask: np.ndarray) -> TokenizedTexts:
    """Tokenize each text into maximal runs of the bytes in ``word_byte_mask``, lowercasing A-Z."""
    data, offsets = to_ragged_bytes(texts)
    in_word = word_byte_mask[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = np.frombuffer(data[in_word].tobytes().lower(), np.uint8)
    encoded = to_binary_array(
        word_bytes, lengths_to_offsets(ends + 1 - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts,
        np.searchsorted(starts, offsets),
    )


def hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )
