"""Pre-tokenization and caching, so that each distinct chunk of text is tokenized once.

A chunk is a span whose boundaries no token crosses, usually a word with its leading spaces. The token ids of a
text are therefore the concatenated token ids of its chunks.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanlake.llm.arrays import to_binary_array, to_ragged_bytes

MAX_CACHE_BYTES = 160 << 20
_ENTRY_OVERHEAD_BYTES = 130


class ChunkedTexts(NamedTuple):
    """Texts encoded as a ragged array of ``codes``, each an index into the dictionary of distinct chunks."""

    codes: pa.Array
    offsets: np.ndarray

    def join_ids(
        self, packed_ids: pa.Array, id_type: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids as a ragged array, given the packed ids of each distinct chunk."""
        data, offsets = to_ragged_bytes(packed_ids.take(self.codes))
        return data.view(id_type), offsets[self.offsets] // id_type.itemsize


def split_into_chunks(
    batches: Iterable[pa.Array], find_boundaries: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, list[ChunkedTexts]]:
    """Split batches of texts into chunks; return the distinct chunks and each dictionary-encoded batch.

    ``find_boundaries`` returns a mask over all bytes but the last, true where no token can extend into the next byte.
    """
    encoded, text_offsets = [], []
    for texts in batches:
        data, offsets = to_ragged_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = find_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded.append(to_binary_array(data, boundaries).dictionary_encode())
        text_offsets.append(np.searchsorted(boundaries, offsets))
    encoded = pa.chunked_array(encoded).unify_dictionaries().chunks
    return encoded[0].dictionary, [
        ChunkedTexts(batch.indices, offsets)
        for batch, offsets in zip(encoded, text_offsets, strict=True)
    ]


class ChunkCache:
    """A per-task cache of packed token ids by chunk. It is cleared when full, which only affects performance."""

    def __init__(
        self,
        tokenize: Callable[[list[bytes]], Iterable[bytes]],
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._tokenize = tokenize
        self._limit = max_bytes
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def look_up(self, distinct_chunks: pa.Array) -> pa.Array:
        if self._size > self._limit:
            self._known, self._size = {}, 0
        keys = distinct_chunks.to_numpy(zero_copy_only=False)
        cached = pa.array(list(map(self._known.get, keys)), pa.binary())
        if not cached.null_count:
            return cached
        misses = keys[cached.is_null().to_numpy(zero_copy_only=False)].tolist()
        packed_ids = list(self._tokenize(misses))
        self._known.update(zip(misses, packed_ids, strict=True))
        self._size += (
            sum(map(len, misses))
            + sum(map(len, packed_ids))
            + _ENTRY_OVERHEAD_BYTES * len(misses)
        )
        return pc.replace_with_mask(
            cached, cached.is_null(), pa.array(packed_ids, pa.binary())
        )
