"""SentencePiece encoding through a lookup table of distinct chunks, and decoding.

SentencePiece marks whitespace with U+2581. If no piece has that marker after another character, no piece spans a
word boundary, and a word's segmentation is independent of its context. Encoding can then be done as a join:

1. Documents are normalised and hash-partitioned into evenly sized blocks.
2. Each block requests only its distinct words, so even the most frequent word costs one request per block.
3. Requests are shuffled by word hash to the lookup table's shards, where each distinct word is segmented once.
4. Responses are cogrouped with their blocks, and each word is replaced by its token ids.

All words that a block sends to one shard are packed into one compressed row, and the response preserves their order.
To keep these rows well filled and the shards small at any corpus size, each group of ``blocks_per_table`` blocks has
its own lookup table.
"""

from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, floor, lit, pmod, xxhash64
from sentencepiece import SentencePieceProcessor

from loanlake.llm import arrays
from loanlake.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    hash_values,
    to_list_array,
    lengths_to_offsets,
    iter_bounded_slices,
    rebatch_by_text_size,
)
from loanlake.llm.chunks import ChunkCache, ChunkedTexts, split_into_chunks
from loanlake.llm.corpus import (
    limit_arrow_batch_size,
    estimate_num_partitions,
    select_texts,
)
from loanlake.operators.joins import source_partition

BLOCK_BYTES = 16 << 20
BLOCKS_PER_TABLE = 1_000
WORD_BOUNDARY_MARKER = "▁"

_MESSAGE_SCHEMA = "block long, digest binary, shard long, cells binary"

# A serialised normaliser spec: no character map, no dummy prefix, no whitespace trimming. Appending it to a model
# overrides the model's own spec, which gives a segmenter for already normalised text.
_IDENTITY_NORMALISER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def encode(
    docs: DataFrame,
    model_path: Path,
    add_end: bool = True,
    decoded: bool = False,
    block_bytes: int = BLOCK_BYTES,
    blocks_per_table: int = BLOCKS_PER_TABLE,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, exactly as SentencePiece encodes the full text without sampling.

    With ``decoded``, a column of that name holds the output of :func:`decode`, without a second Python worker per task.
    Null or empty text encodes to just the EOS id. Rows with null or duplicate ids are encoded like any other.
    Raises ``ValueError`` if the model has pieces that span a word boundary.
    """
    model = Path(model_path).read_bytes()
    processor = _load_validated_processor(model)
    eos_id = processor.eos_id()
    id_dtype = np.min_scalar_type(processor.get_piece_size())
    texts = limit_arrow_batch_size(select_texts(docs))
    num_partitions = estimate_num_partitions(texts, block_bytes)
    shard_count = min(num_partitions, blocks_per_table)

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normaliser = SentencePieceProcessor(model_proto=model)
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in rebatch_by_text_size(batches):
            normalised = (
                normaliser.normalize(text).replace(WORD_BOUNDARY_MARKER, " ")
                for text in batch["text"].to_pylist()
            )
            compressed = pa.array(
                [compressor.compress(text.encode()) for text in normalised], pa.binary()
            )
            yield batch.select(["block", "doc_id"]).append_column("packed", compressed)

    def build_requests(block: pa.Table) -> pa.Table:
        distinct_words, _ = _split_block_into_chunks(block)
        order, shards = _request_order(distinct_words, shard_count)
        target_shards, shard_starts = np.unique(shards[order], return_index=True)
        payloads = [
            _compress(distinct_words.take(indices))
            for indices in np.split(order, shard_starts)[1:]
        ]
        header = {
            "block": block["block"][0],
            "digest": _hash_words(distinct_words.take(order)),
        }
        columns = {
            name: pa.repeat(value, len(target_shards)) for name, value in header.items()
        }
        return pa.table(
            columns | {"shard": target_shards, "cells": pa.array(payloads, pa.binary())}
        )

    def look_up_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = SentencePieceProcessor(
            model_proto=model + _IDENTITY_NORMALISER_SPEC, num_threads=1
        )
        cache = ChunkCache(
            lambda words: (
                array(id_dtype.char, ids).tobytes() for ids in segmenter.encode(words)
            )
        )
        for batch in batches:
            ids = [
                _compress(cache.look_up(_decompress(payload.as_py())))
                for payload in batch["cells"]
            ]
            yield batch.drop_columns("cells").append_column(
                "cells", pa.array(ids, pa.binary())
            )

    def assemble_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        words, slices = _split_block_into_chunks(block)
        order, _ = _request_order(words, shard_count)
        if set(responses["digest"].to_pylist()) - {_hash_words(words.take(order))}:
            raise RuntimeError(
                "the documents changed between two readings; write them to a table first"
            )
        ids_by_shard = [
            _decompress(payload.as_py())
            for payload in responses.sort_by("shard")["cells"]
        ]
        packed_ids = (
            pa.chunked_array(ids_by_shard, pa.binary())
            .combine_chunks()
            .take(np.argsort(order))
        )
        del words, ids_by_shard, order
        arrays.release_memory()

        def build_token_ids(chunks: ChunkedTexts) -> pa.Array:
            ids, offsets = chunks.join_ids(packed_ids, id_dtype)
            if add_end:
                ids = np.insert(ids, offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
            return to_list_array(ids.astype(np.int32), offsets)

        columns = {
            "doc_id": block["doc_id"],
            "ids": pa.chunked_array(map(build_token_ids, slices)),
        }
        if decoded:
            decoder = SentencePieceProcessor(model_proto=model)
            columns["decoded"] = pa.chunked_array(
                _decode_ids(ids, decoder) for ids in columns["ids"].chunks
            )
        return pa.table(columns)

    # Salt the hash with the source partition so that even rows with the same id and text are spread across blocks.
    bucketed = texts.withColumn(
        "block",
        pmod(xxhash64("doc_id", "text", source_partition()), lit(num_partitions)),
    )
    blocks = bucketed.mapInArrow(
        normalise, "block long, doc_id long, packed binary"
    ).groupBy("block")
    requests = blocks.applyInArrow(build_requests, _MESSAGE_SCHEMA)
    responses = requests.repartition(
        num_partitions, floor(col("block") / shard_count), "shard"
    ).mapInArrow(look_up_ids, _MESSAGE_SCHEMA)
    schema = "doc_id long, ids array<int>" + (", decoded string" if decoded else "")
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        assemble_block, schema
    )


def decode(ids: Column, model_path: Path) -> Column:
    """Decode an array of token ids with SentencePiece. Control ids produce no text, and a null array returns null."""
    model = Path(model_path).read_bytes()

    @arrow_udf("string")
    def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = SentencePieceProcessor(model_proto=model)
        return (_decode_ids(batch, decoder) for batch in batches)

    return decode_pieces(ids)


def _load_validated_processor(model: bytes) -> SentencePieceProcessor:
    processor = SentencePieceProcessor(model_proto=model)
    for piece in processor.id_to_piece(list(range(processor.get_piece_size()))):
        if WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER):
            raise ValueError(
                f"the piece {piece!r} crosses a white space marker, so words cannot be segmented alone"
            )
    return processor


def _decode_ids(ids: pa.Array, decoder: SentencePieceProcessor) -> pa.Array:
    texts = [
        decoder.decode(row.values.to_numpy().tolist()) if row.is_valid else None
        for row in ids
    ]
    return pa.array(texts, pa.string())


def _split_block_into_chunks(block: pa.Table) -> tuple[pa.Array, list[ChunkedTexts]]:
    arrays.release_memory()
    compressed = block["packed"].combine_chunks()
    decompress = zstandard.ZstdDecompressor().decompress
    row_ranges = iter_bounded_slices(
        to_ragged_bytes(compressed)[1], arrays.SLICE_BYTES // 8
    )
    slices = (
        pa.array(list(map(decompress, compressed[rows].to_pylist())), pa.binary())
        for rows in row_ranges
    )
    return split_into_chunks(
        slices, lambda data: (data[:-1] != ord(" ")) & (data[1:] == ord(" "))
    )


def _request_order(words: pa.Array, shard_count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort by (shard, word), and each word's shard. Requests thus don't depend on row order."""
    shards = (hash_values(words) % np.uint64(shard_count)).astype(np.int64)
    order = pc.sort_indices(
        pa.table({"shard": shards, "word": words}),
        [("shard", "ascending"), ("word", "ascending")],
    )
    return order.to_numpy(), shards


def _hash_words(words: pa.Array) -> bytes:
    return xxhash.xxh3_64_digest(to_ragged_bytes(words)[0])


def _compress(values: pa.Array) -> bytes:
    data, offsets = to_ragged_bytes(values)
    header = np.concatenate(([len(values)], np.diff(offsets))).astype("<u4")
    return zstandard.compress(header.tobytes() + data.tobytes())


def _decompress(compressed: bytes) -> pa.Array:
    raw = zstandard.decompress(compressed)
    count = int.from_bytes(raw[:4], "little")
    return to_binary_array(
        np.frombuffer(raw, np.uint8)[4 + 4 * count :],
        lengths_to_offsets(np.frombuffer(raw, "<u4", count, 4)),
    )
