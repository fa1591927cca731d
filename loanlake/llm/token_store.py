"""Store a corpus as a single stream of token ids in patched frame-of-reference (PFOR) blocks.

The stream is split into shards, each a ``doc_id`` range written by one task, and shards into segments of whole
documents. A segment holds its block index, its blocks (see :mod:`patched_frames`) and its documents' ids and
lengths. Segments are stored as rows in uncompressed Parquet files, so Spark's committer makes task retries safe on any
file system. ``manifest.json`` is written last and records each shard's start offset in the stream.
"""

import re
from collections.abc import Callable, Iterator
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer, pre_tokenizers

from loanlake.llm import patched_frames
from loanlake.llm.arrays import (
    to_binary_array,
    build_byte_mask,
    to_list_array,
    lengths_to_offsets,
    iter_bounded_slices,
    rebatch_by_text_size,
)
from loanlake.llm.chunks import ChunkCache, split_into_chunks
from loanlake.llm.corpus import (
    limit_arrow_batch_size,
    estimate_num_partitions,
    select_texts,
)
from loanlake.sources import storage

SHARD_BYTES = 64 << 20
SEGMENT_TOKENS = 1 << 16
ID_TYPE = np.dtype("<u4")

_SEGMENT_SCHEMA = "shard int, place long, size long, doc_ids array<long>, lengths array<long>, index binary, blocks binary"
_SLICE_BYTES = 4 << 20
_CHUNKS_PER_CALL = 256

_LETTER = build_byte_mask(rb"[A-Za-z]")
_VISIBLE = build_byte_mask(rb"[!-~]")
_SPACE = build_byte_mask(rb"[ \t\r\n]")
_NON_LETTER = build_byte_mask(rb"[^A-Za-z\x80-\xFF]")

# UTF-8 continuation bytes that follow 0xC3 in the letters À to ÿ, excluding × and ÷.
_ENDS_LATIN_LETTER = build_byte_mask(rb"[\x80-\x96\x98-\xB6\xB8-\xBF]")

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class TokenStore:
    """Read and write token files in a directory. Ids are read as ``binary``: little-endian unsigned 32-bit integers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._segment_folder = f"{path}/segments"
        self._manifest = f"{path}/manifest.json"

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: Path,
        end_id: int,
        percentile: int = patched_frames.PERCENTILE,
        shard_bytes: int = SHARD_BYTES,
    ) -> None:
        """Tokenize each text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

        A null or empty text produces only ``end_id``. Null document ids sort first, ties are broken by text hash,
        and duplicate rows are preserved. An existing store is never overwritten.
        """
        tokenizer_json = self.spark.sparkContext.broadcast(
            Path(tokenizer_path).read_text(encoding="utf-8")
        )

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encode = _make_encoder(Tokenizer.from_str(tokenizer_json.value))
            shard_offset = 0
            for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
                ids, offsets = encode(batch["text"])
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                for doc_slice in iter_bounded_slices(offsets, SEGMENT_TOKENS):
                    doc_offsets = offsets[doc_slice.start : doc_slice.stop + 1]
                    yield _build_segment(
                        batch[doc_slice],
                        shard_offset + doc_offsets[0],
                        ids[doc_offsets[0] : doc_offsets[-1]],
                        doc_offsets,
                        percentile,
                    )
                shard_offset += len(ids)

        texts = limit_arrow_batch_size(select_texts(docs))
        sort_keys = ("doc_id", xxhash64("text"))
        shards = texts.repartitionByRange(
            estimate_num_partitions(texts, shard_bytes), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        segments = shards.withColumn("shard", spark_partition_id()).mapInArrow(
            encode_shard, _SEGMENT_SCHEMA
        )
        segments.write.option("parquet.block.size", 8 << 20).parquet(
            self._segment_folder, compression="none"
        )

        shard_sizes = dict(self._stored().groupBy("shard").agg(F.sum("size")).collect())
        ordered_sizes = (
            shard_sizes.get(shard, 0)
            for shard in range(max(shard_sizes, default=-1) + 1)
        )
        manifest = {
            "end_id": end_id,
            "shard_starts": list(accumulate(ordered_sizes, initial=0)),
        }
        storage.write_json(self.spark, self._manifest, manifest)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``."""

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for segment in _iter_rows(batches):
                ids = patched_frames.unpack(
                    segment["index"], segment["blocks"], 0, segment["size"]
                )
                offsets = lengths_to_offsets(segment["lengths"])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                        "start": segment["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(ids, offsets),
                    }
                )

        return self._placed().mapInArrow(
            decode, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in ``[start, stop)`` as rows of ``start`` and ``ids``, decoding only that range."""

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for segment in _iter_rows(batches):
                local_start = max(start - segment["start"], 0)
                local_stop = min(stop - segment["start"], segment["size"])
                ids = patched_frames.unpack(
                    segment["index"], segment["blocks"], local_start, local_stop
                )
                yield pa.record_batch(
                    {"start": [segment["start"] + local_start], "ids": [ids.tobytes()]}
                )

        first_shard, last_shard = (
            np.searchsorted(self._shard_starts(), [start, stop], "right") - 1
        ).tolist()
        overlaps = greatest("start", lit(start)) < least(
            col("start") + col("size"), lit(stop)
        )
        segments = self._placed().filter(
            col("shard").between(first_shard, last_shard) & overlaps
        )
        return segments.mapInArrow(decode, "start long, ids binary")

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(_SEGMENT_SCHEMA).parquet(self._segment_folder)

    def _shard_starts(self) -> list[int]:
        if manifest := storage.read_json(self.spark, self._manifest):
            return manifest["shard_starts"]
        raise FileNotFoundError(
            f"{self._manifest} is missing, so the store was never written to its end"
        )

    def _placed(self) -> DataFrame:
        shard_starts = from_json(lit(str(self._shard_starts())), "array<long>")
        return self._stored().withColumn(
            "start", get(shard_starts, col("shard")) + col("place")
        )


def _build_segment(
    docs: pa.RecordBatch,
    shard_offset: int,
    ids: np.ndarray,
    doc_offsets: np.ndarray,
    percentile: int,
) -> pa.RecordBatch:
    index, blocks = patched_frames.pack(ids, percentile)
    list_offsets = np.array([0, len(docs)])
    return pa.record_batch(
        {
            "shard": docs["shard"][:1],
            "place": [shard_offset],
            "size": [len(ids)],
            "doc_ids": to_list_array(docs["doc_id"], list_offsets),
            "lengths": to_list_array(np.diff(doc_offsets), list_offsets),
            "index": [index],
            "blocks": [blocks],
        }
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _make_encoder(tokenizer: Tokenizer) -> Encoder:
    """Build a function that encodes texts as a ragged array of token ids, caching repeated words where possible."""
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_uncached(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in batch.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            list(map(len, ids))
        )

    return (
        _make_chunk_encoder(tokenizer)
        if _is_plain_byte_level(tokenizer)
        else encode_uncached
    )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    added_tokens_are_plain = all(
        token.content.isascii()
        and not (token.lstrip or token.rstrip or token.single_word)
        for token in added_tokens
    )
    return is_byte_level and added_tokens_are_plain and tokenizer.normalizer is None


def _make_chunk_encoder(tokenizer: Tokenizer) -> Encoder:
    # Byte-level tokens have one character per byte, so chunk boundaries can be recovered from token lengths.
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_chunks(chunks: list[bytes]) -> list[int]:
        words = [chunk.decode() for chunk in chunks]
        return tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )[0].ids

    def tokenize(chunks: list[bytes]) -> np.ndarray:
        chunk_batches = (
            chunks[start : start + _CHUNKS_PER_CALL]
            for start in range(0, len(chunks), _CHUNKS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(map(encode_chunks, chunk_batches)), ID_TYPE
        )
        offsets = np.searchsorted(
            lengths_to_offsets(token_lengths[ids]),
            lengths_to_offsets(list(map(len, chunks))),
        )
        return to_binary_array(ids, offsets).to_numpy(zero_copy_only=False)

    def find_safe_boundaries(data: np.ndarray) -> np.ndarray:
        boundaries = _find_byte_level_boundaries(data)
        raw_bytes = data.tobytes()
        for token in tokenizer.get_added_tokens_decoder().values():
            for match in re.finditer(re.escape(token.content.encode()), raw_bytes):
                boundaries[match.start() : match.end() - 1] = False
        return boundaries

    cache = ChunkCache(tokenize)

    def encode(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        distinct_chunks, (chunks,) = split_into_chunks([batch], find_safe_boundaries)
        return chunks.join_ids(cache.look_up(distinct_chunks), ID_TYPE)

    return encode


def _find_byte_level_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark the positions where the byte-level pre-tokenizer always splits: where letters end or whitespace begins."""
    ends_letter = _LETTER[data]
    ends_letter[1:] |= (data[:-1] == 0xC3) & _ENDS_LATIN_LETTER[data[1:]]
    ends_visible = _VISIBLE[data]
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return (ends_letter[:-1] & _NON_LETTER[data[1:]]) | (
        ends_visible[:-1] & _SPACE[data[1:]]
    )
