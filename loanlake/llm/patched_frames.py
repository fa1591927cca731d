"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

Based on Zukowski, Héman, Nes and Boncz (ICDE 2006).

Values are encoded in blocks of 256, as deltas from the block minimum. Each block is packed least significant bit
first, is padded to a byte boundary, and contains:

1. the low ``width`` bits of all 256 deltas, where ``width`` is the bit length of the delta at a chosen percentile;
2. one byte per exception (a delta that needs more bits), giving its position in the block;
3. the remaining ``high_width`` bits of each exception.

The index has one ``INDEX_ENTRY`` per block, so any range of values can be read without decoding the other blocks.
"""

import numpy as np

from loanlake.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 256
PERCENTILE = 90
INDEX_ENTRY = np.dtype(
    [
        ("start", "<u4"),
        ("base", "<u4"),
        ("width", "u1"),
        ("high_width", "u1"),
        ("exceptions", "u1"),
    ]
)


def pack(values: np.ndarray, percentile: int = PERCENTILE) -> tuple[bytes, bytes]:
    """Encode ``values`` as index bytes and block bytes. The last block is padded by repeating the last value."""
    if not len(values):
        return b"", b""
    blocks = np.pad(values, (0, -len(values) % BLOCK_SIZE), "edge").reshape(
        -1, BLOCK_SIZE
    )
    index = np.zeros(len(blocks), INDEX_ENTRY)
    index["base"] = blocks.min(axis=1)
    deltas = blocks - index["base"][:, None]
    rank = max(-(-BLOCK_SIZE * percentile // 100) - 1, 0)
    index["width"] = _bit_length(np.partition(deltas, rank, axis=1)[:, rank])

    widths = index["width"].astype(np.int64)[:, None]
    high_bits = deltas >> widths
    block_ids, slots = np.nonzero(high_bits)
    index["high_width"] = _bit_length(high_bits.max(axis=1))
    index["exceptions"] = np.bincount(block_ids, minlength=len(blocks))
    bits_per_block = BLOCK_SIZE * widths[:, 0] + index["exceptions"] * (
        8 + index["high_width"].astype(np.int64)
    )
    starts = lengths_to_offsets(-(-bits_per_block // 8))
    index["start"] = starts[:-1]

    # Fields never overlap, so addition acts as bitwise OR. Each word holds 32 bits plus overflow for the next word.
    words = np.zeros(starts[-1] // 4 + 2, np.int64)
    for offsets, fields in zip(
        _bit_offsets(index),
        (deltas - (high_bits << widths), slots, high_bits[block_ids, slots]),
    ):
        np.add.at(words, offsets.ravel() >> 5, (fields << (offsets & 31)).ravel())
    words[1:] += words[:-1] >> 32
    return index.tobytes(), words.astype("<u4").tobytes()[: starts[-1]]


def unpack(index_bytes: bytes, block_bytes: bytes, start: int, stop: int) -> np.ndarray:
    """Decode the values from ``start`` (inclusive) to ``stop`` (exclusive)."""
    index = np.frombuffer(index_bytes, INDEX_ENTRY)[
        start // BLOCK_SIZE : -(-stop // BLOCK_SIZE)
    ]
    int64_at_byte = np.ndarray(
        len(block_bytes) + 1, "<i8", block_bytes + bytes(8), strides=(1,)
    )

    def read_bits(offsets: np.ndarray, widths) -> np.ndarray:
        return (int64_at_byte[offsets >> 3] >> (offsets & 7)) & (
            (np.int64(1) << widths) - 1
        )

    low_offsets, slot_offsets, high_offsets = _bit_offsets(index)
    blocks = read_bits(low_offsets, index["width"][:, None]) + index["base"][:, None]
    block_ids = np.repeat(np.arange(len(index)), index["exceptions"])
    blocks[block_ids, read_bits(slot_offsets, 8)] += (
        read_bits(high_offsets, index["high_width"][block_ids])
        << index["width"][block_ids]
    )
    return blocks.ravel()[start % BLOCK_SIZE :][: stop - start].astype("<u4")


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _bit_offsets(index: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bit offsets of the low bits (per block and slot), and of the slots and high bits (per exception)."""
    start, width, count = (
        index[name].astype(np.int64) for name in ("start", "width", "exceptions")
    )
    exception_indexes = concat_ranges(np.zeros_like(count), count)
    slots_start = 8 * start + BLOCK_SIZE * width
    return (
        8 * start[:, None] + width[:, None] * np.arange(BLOCK_SIZE),
        np.repeat(slots_start, count) + 8 * exception_indexes,
        np.repeat(slots_start + 8 * count, count)
        + np.repeat(index["high_width"], count) * exception_indexes,
    )
