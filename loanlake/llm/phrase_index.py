"""A positional inverted index of a corpus, for exact phrase and proximity search.

The index is partitioned by document. Each segment covers a bounded range of the corpus, numbers its words from 0,
and stores one posting list per term, so the segment size bounds even the most frequent term's list. The posting list
of the empty term stores the document start positions and document ids.

A search reads only the posting lists of the query terms. Within a segment it shifts the list of a phrase's rarest
term by that term's offset in the phrase, then intersects these candidate start positions with the other lists in
ascending order of term frequency.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lower-cased.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, xxhash64

from loanlake.llm import arrays
from loanlake.llm.corpus import (
    select_texts_with_hash,
    limit_arrow_batch_size,
    count_text_bytes,
    valid_utf8_or_empty,
)
from loanlake.sources.storage import materialize

SEGMENT_BYTES = 4 << 20
QUERY_BLOCK_BYTES = 2 << 20

_CANDIDATE_BATCH_SIZE = 1 << 19
_POSTINGS_SCHEMA = "segment long, term binary, gaps binary, docs array<struct<doc_id: long, text_hash: long, n_words: long>>"
_MATCHES_SCHEMA = "segment long, ordinal long, doc_id long, item_id string, first_word long, last_word long"
_GAP_DTYPE = np.dtype("<u4")
_NO_TERM = -1


class Phrases(NamedTuple):
    """Query phrases: one row of term codes each, padded with ``_NO_TERM``, and its item's index in ``item_ids``."""

    codes: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


class PhraseIndex:
    """An index stored in one directory. Documents are keyed by ``segment`` and ``ordinal``, not by ``doc_id``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(self, docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> None:
        """Index every word of every row, without a shuffle. An existing index is never overwritten."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_segment = TaskContext.get().partitionId() << 32
            for segment, batch in enumerate(
                arrays.rebatch_by_text_size(batches, segment_bytes), first_segment
            ):
                yield from _build_postings(batch, segment)

        limit_arrow_batch_size(select_texts_with_hash(docs)).mapInArrow(
            index_partition, _POSTINGS_SCHEMA
        ).write.parquet(self.path)

    def documents(self) -> DataFrame:
        """Return ``segment``, ``ordinal``, ``doc_id``, ``text_hash`` and ``n_words`` for each indexed row."""
        exploded = (
            self._postings()
            .filter(col("term") == lit(b""))
            .select("segment", posexplode("docs"))
        )
        return exploded.select(
            "segment", col("pos").cast("long").alias("ordinal"), "col.*"
        )

    def search(
        self,
        items: DataFrame,
        window: int,
        slack: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Find passages that contain ``window`` consecutive words of an item, or all words of a shorter item.

        ``slack`` is the total number of intervening words allowed; the matched words must still appear in order.
        Overlapping matches of the same item are merged. Each passage has the ``item_id`` as a string, its document,
        and its zero-based ``first_word`` and ``last_word`` in that document.

        Items need ``item_id`` and ``text``. Items without words match nothing, duplicates are dropped, and a null id
        becomes the empty string. Items are broadcast in blocks of about ``block_bytes``, with one index scan per block.
        """
        distinct_items = items.select(
            valid_utf8_or_empty("item_id").alias("item_id"),
            valid_utf8_or_empty().alias("text"),
        ).distinct()
        block_count = max(1, -(-count_text_bytes(distinct_items) // block_bytes))
        block_id = pmod(xxhash64("item_id", "text"), lit(block_count))
        blocks = (
            distinct_items.filter(block_id == block).toArrow()
            for block in range(block_count)
        )
        return reduce(
            DataFrame.union,
            (self._search_block(block, window, slack) for block in blocks),
        )

    def _postings(self) -> DataFrame:
        return self.spark.read.schema(_POSTINGS_SCHEMA).parquet(self.path)

    def _search_block(self, items: pa.Table, window: int, slack: int) -> DataFrame:
        terms, phrases = _extract_phrases(items, window)
        broadcast_phrases = self.spark.sparkContext.broadcast(tuple(phrases))
        term_count = len(terms)

        def search_segment(postings: pa.Table) -> pa.Table:
            return _Segment(postings, term_count).passages(
                Phrases(*broadcast_phrases.value), slack
            )

        codes = pa.table(
            {
                "term": pa.concat_arrays([pa.array([b""]), terms]),
                "code": np.arange(_NO_TERM, term_count),
            }
        )
        postings = self._postings().join(
            broadcast(self.spark.createDataFrame(codes)), "term"
        )
        segments = postings.select(
            "segment", "code", "gaps", col("docs.doc_id").alias("doc_ids")
        ).groupBy("segment")
        try:
            return materialize(segments.applyInArrow(search_segment, _MATCHES_SCHEMA))
        finally:
            broadcast_phrases.destroy()


def _build_postings(docs: pa.RecordBatch, segment: int) -> Iterator[pa.RecordBatch]:
    def encode_postings(
        terms: pa.Array, positions: np.ndarray, offsets: np.ndarray, doc_lists: pa.Array
    ) -> pa.RecordBatch:
        gaps = np.diff(positions, prepend=0)
        gaps[offsets[:-1]] = positions[offsets[:-1]]
        packed_gaps = arrays.to_binary_array(gaps.astype(_GAP_DTYPE), offsets)
        return pa.record_batch(
            {
                "segment": np.full(len(terms), segment),
                "term": terms,
                "gaps": packed_gaps,
                "docs": doc_lists,
            }
        )

    words = arrays.split_words(docs["text"], arrays.NOT_SPACE_OR_PUNCTUATION)
    doc_metadata = docs.select(["doc_id", "text_hash"]).append_column(
        "n_words", pa.array(np.diff(words.offsets))
    )
    doc_list_offsets = np.array([0, len(docs)])
    doc_lists = arrays.to_list_array(doc_metadata.to_struct_array(), doc_list_offsets)
    yield encode_postings(
        pa.array([b""]), words.offsets[:-1], doc_list_offsets, doc_lists
    )
    positions_by_term = (
        np.sort(words.codes.astype(np.int64) << 32 | np.arange(len(words.codes)))
        & 0xFFFFFFFF
    )
    offsets = arrays.lengths_to_offsets(np.bincount(words.codes))
    yield encode_postings(
        words.terms,
        positions_by_term,
        offsets,
        pa.nulls(len(words.terms), doc_lists.type),
    )


def _extract_phrases(items: pa.Table, window: int) -> tuple[pa.Array, Phrases]:
    """Return the items' distinct terms and each item's distinct sliding windows, encoded as term codes."""
    words = arrays.split_words(
        items["text"].combine_chunks(), arrays.NOT_SPACE_OR_PUNCTUATION
    )
    lengths = np.diff(words.offsets)
    window_counts = np.maximum(lengths - window + 1, lengths > 0)
    item_indices = np.repeat(np.arange(len(items), dtype=np.int32), window_counts)
    starts = arrays.concat_ranges(words.offsets[:-1], window_counts)
    item_ends = words.offsets[1:][item_indices]
    columns = (
        np.where(
            starts + k < item_ends, words.codes.take(starts + k, mode="clip"), _NO_TERM
        )
        for k in range(window)
    )
    distinct = np.unique(np.column_stack([item_indices, *columns]), axis=0)
    return words.terms, Phrases(
        distinct[:, 1:], distinct[:, 0], items["item_id"].combine_chunks()
    )


class _Segment:
    """One segment's posting lists for the query terms, as a single sorted array of ``code << 32 | position``."""

    def __init__(self, postings: pa.Table, term_count: int):
        postings = postings.sort_by("code")
        data, offsets = arrays.to_ragged_bytes(postings["gaps"].combine_chunks())
        offsets = offsets // _GAP_DTYPE.itemsize
        prefix_sums = arrays.lengths_to_offsets(data.view(_GAP_DTYPE))
        sizes = np.diff(offsets)
        codes = postings["code"].to_numpy()
        positions = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], sizes)

        self.number = postings["segment"][0].as_py()
        self.doc_ids = postings["doc_ids"][0].values
        self.doc_starts = positions[: sizes[0]]
        self.keys = np.append(
            np.repeat(codes[1:], sizes[1:]) << 32 | positions[sizes[0] :],
            (term_count + 1) << 32,
        )
        self.sizes = np.zeros(term_count + 1, np.int32)
        self.sizes[codes[1:]] = sizes[1:]
        self.firsts = arrays.lengths_to_offsets(self.sizes)
        self.sizes[_NO_TERM] = len(self.keys)

    def passages(self, phrases: Phrases, slack: int) -> pa.Table:
        min_term_freqs = self.sizes[phrases.codes].min(axis=1)
        candidates = np.flatnonzero(min_term_freqs)
        starts = ends = np.empty(0, np.int64)
        for batch in arrays.iter_bounded_slices(
            arrays.lengths_to_offsets(min_term_freqs[candidates]),
            _CANDIDATE_BATCH_SIZE // (slack + 1),
        ):
            phrase_idx, match_starts, match_ends = self._occurrences(
                phrases.codes[candidates[batch]], slack
            )
            item_prefixes = (
                phrases.items[candidates[batch]][phrase_idx].astype(np.int64) << 32
            )
            starts, ends = _merge_intervals(
                np.append(starts, item_prefixes | match_starts),
                np.append(ends, item_prefixes | match_ends),
            )
        item_indices = starts >> 32
        starts = starts & 0xFFFFFFFF
        ends = ends & 0xFFFFFFFF
        ordinals = self._ordinals(starts)
        return pa.table(
            {
                "segment": np.full(len(item_indices), self.number),
                "ordinal": ordinals,
                "doc_id": self.doc_ids.take(ordinals),
                "item_id": phrases.item_ids.take(item_indices),
                "first_word": starts - self.doc_starts[ordinals],
                "last_word": ends - self.doc_starts[ordinals],
            }
        )

    def _occurrences(
        self, codes: np.ndarray, slack: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the phrase index, start position and inclusive end position of every match."""
        offsets_by_freq = np.argsort(self.sizes[codes], axis=1)
        rarest_codes = codes[np.arange(len(codes)), offsets_by_freq[:, 0]]
        phrase_idx = np.repeat(np.arange(len(codes)), self.sizes[rarest_codes])
        starts = (
            self.keys[
                arrays.concat_ranges(
                    self.firsts[rarest_codes], self.sizes[rarest_codes]
                )
            ]
            & 0xFFFFFFFF
        ) - offsets_by_freq[phrase_idx, 0]
        phrase_idx = np.repeat(phrase_idx, slack + 1)
        starts = (starts[:, None] - np.arange(slack + 1)).ravel()
        phrase_idx = phrase_idx[starts >= 0]
        starts = starts[starts >= 0]

        for offsets in offsets_by_freq.T[1:]:
            code = codes[phrase_idx, offsets[phrase_idx]]
            expected = starts + offsets[phrase_idx]
            within_slack = (code == _NO_TERM) | (
                self._next(code, expected) <= expected + slack
            )
            phrase_idx = phrase_idx[within_slack]
            starts = starts[within_slack]

        # Every term is within slack of its expected position. Scan left to right to check order and find the match end.
        ends = starts
        in_order = self._next(codes[phrase_idx, 0], starts) == starts
        for offset in range(1, codes.shape[1]):
            code = codes[phrase_idx, offset]
            ends = np.where(
                in_order & (code != _NO_TERM), self._next(code, ends + 1), ends
            )
            in_order &= ends <= starts + offset + slack
        is_match = in_order & (self._ordinals(starts) == self._ordinals(ends))
        return phrase_idx[is_match], starts[is_match], ends[is_match]

    def _next(self, codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given position, or 2 ** 32 if there is none."""
        bases = codes.astype(np.int64) << 32
        return np.minimum(
            self.keys[np.searchsorted(self.keys, bases + positions)] - bases, 1 << 32
        )

    def _ordinals(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_starts, positions, "right") - 1


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping closed intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]
