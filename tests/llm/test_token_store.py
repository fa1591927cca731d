"""Tests that stored tokens match the tokenizer's output and that block packing round-trips losslessly."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanlake.llm import patched_frames, queries, token_store
from loanlake.llm.corpus import read_table, get_tokenizer_path
from loanlake.llm.token_store import TokenStore
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    make_prose,
)

VOCABULARY = queries.BYTE_VOCABULARY


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(get_tokenizer_path(VOCABULARY)))


def packed_ids(tokenizer: Tokenizer, text: str | None) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    ).tobytes()


@settings(deadline=None, database=None)
@given(
    st.integers(0, 900),
    st.integers(0, 32),
    st.integers(0, 100),
    st.randoms(use_true_random=True),
)
def test_packing_round_trips_arbitrary_values_and_ranges(
    count, typical_bit_width, percentile, rng
):
    values = np.array(
        [
            rng.getrandbits(rng.choice([typical_bit_width] * 9 + [32]))
            for _ in range(count)
        ],
        "<u4",
    )
    packed = patched_frames.pack(values, percentile)
    start, stop = sorted(rng.randint(0, count) for _ in range(2))
    assert patched_frames.unpack(*packed, 0, count).tolist() == values.tolist()
    assert (
        patched_frames.unpack(*packed, start, stop).tolist()
        == values[start:stop].tolist()
    )


def test_outlier_is_stored_as_exception_without_increasing_bit_width():
    values = (1_000_000 + np.arange(512) % 8).astype("<u4")
    values[300] = 2**32 - 1
    index, blocks = patched_frames.pack(values)
    assert np.frombuffer(index, patched_frames.INDEX_ENTRY).tolist() == [
        (0, 10**6, 3, 0, 0),
        (96, 10**6, 3, 29, 1),
    ]
    assert len(blocks) == 2 * 96 + 5


def test_chunked_encoding_matches_full_text_encoding(tokenizer):
    encode = token_store._make_encoder(tokenizer)
    characters = " \t\n\r\x0b\x1c\u00a0\u2003\u0085'sdé×ß1.!_Ж語😀\u0301"
    parts = st.sampled_from([*characters, "ll", "the", "<|endoftext|>", "<|"])

    @settings(deadline=None, database=None, max_examples=500)
    @given(st.lists(st.lists(parts, max_size=25).map("".join), min_size=1, max_size=6))
    def assert_matches_tokenizer(texts):
        ids, offsets = encode(pa.array(texts))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_tokenizer()


def test_edge_case_rows_are_stored_in_order_and_support_range_reads(
    spark, tmp_path, tokenizer
):
    rows = make_edge_case_rows() + [
        (7 * i % 41, make_prose(50 * i, i)) for i in range(41)
    ]
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(
        documents(spark, rows),
        get_tokenizer_path(VOCABULARY),
        end_id=2,
        shard_bytes=100_000,
    )

    stored = store.documents().orderBy("start").collect()
    assert Counter((row.doc_id, bytes(row.ids)) for row in stored) == Counter(
        (doc_id, packed_ids(tokenizer, text)) for doc_id, text in rows
    )
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored] == list(
        accumulate((row.n_tokens for row in stored[:-1]), initial=0)
    )

    stream = b"".join(row.ids for row in stored)
    for start, stop in [
        (0, 1),
        (255, 257),
        (1_000, 150_000),
        (5, 5),
        (len(stream) // 4 - 3, 10**12),
    ]:
        segments = store.tokens(start, stop).collect()
        assert (
            b"".join(segment.ids for segment in sorted(segments))
            == stream[4 * start : 4 * stop]
        )


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark, tmp_path):
    path = get_tokenizer_path("word_bpe_49k.json")
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(documents(spark, list(enumerate(EDGE_CASE_TEXTS))), path, end_id=2)
    word_tokenizer = Tokenizer.from_file(str(path))
    assert [row.ids for row in sorted(store.documents().collect())] == [
        packed_ids(word_tokenizer, text) for text in EDGE_CASE_TEXTS
    ]


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path / "store"))
    with pytest.raises(FileNotFoundError):
        store.documents()
    store.write(documents(spark, []), get_tokenizer_path(VOCABULARY), end_id=2)
    assert store.documents().collect() == store.tokens(0, 10).collect() == []
    with pytest.raises(Exception, match="already exists"):
        store.write(
            documents(spark, [(1, "text")]), get_tokenizer_path(VOCABULARY), end_id=2
        )


def test_query_returns_offset_and_checksum_per_document(spark, data_root, tokenizer):
    docs = sorted(
        read_table(spark, f"{data_root}/sf0.001", "documents")
        .select("doc_id", "text")
        .collect()
    )
    ids = [packed_ids(tokenizer, text) for _, text in docs]
    offsets = accumulate((len(packed) // 4 for packed in ids), initial=0)
    expected = [
        (doc.doc_id, offset, len(packed) // 4, zlib.crc32(packed))
        for doc, offset, packed in zip(docs, offsets, ids)
    ]
    assert (
        sorted(queries.token_blocks(spark, f"{data_root}/sf0.001").collect())
        == expected
    )
