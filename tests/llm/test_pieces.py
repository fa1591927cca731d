"""Tests that chunk-cached encoding matches the SentencePiece library's encoding of full texts."""

from collections import Counter
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from loanlake.llm import pieces, queries
from loanlake.llm.chunks import ChunkCache
from loanlake.llm.corpus import get_tokenizer_path
from tests.llm.samples import documents, make_edge_case_rows, make_prose
from tests.rows import bag, table


@pytest.fixture(scope="module")
def model():
    return get_tokenizer_path(queries.PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(model))


def test_token_ids_match_sentencepiece_across_blocks(spark, model, library):
    rng = Random(3)
    random_texts = [
        "".join(rng.choices("   ▁\n\r\tab.é語", k=rng.randint(1, 40)))
        for _ in range(400)
    ]
    rows = make_edge_case_rows() + list(
        enumerate(
            [*random_texts, " " * 100, *(make_prose(300, seed) for seed in range(20))]
        )
    )
    docs = documents(spark, rows)
    actual = pieces.encode(
        docs, model, add_end=False, block_bytes=30_000, blocks_per_table=7
    ).collect()
    expected = Counter(
        (doc_id, tuple(library.encode(text or ""))) for doc_id, text in rows
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in actual) == expected


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), [(1, None), (2, "")], []],
    ids=["odd", "no_text", "no_rows"],
)
def test_digests_match_sentencepiece_round_trip(spark, library, rows):
    def compute_digests(text: str | None) -> tuple:
        ids = library.encode(text or "", add_eos=True)
        return len(ids), *(
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), library.decode(ids))
        )

    actual_df = queries.encode_with_digests(documents(spark, rows)).drop("ids")
    assert bag(actual_df) == Counter(
        (doc_id, *compute_digests(text)) for doc_id, text in rows
    )


def test_null_ids_decode_to_null_and_control_ids_to_empty_string(spark, model):
    ids_df = table(spark, "ids array<int>", [(None,), ([],), ([1, 2],)])
    assert bag(ids_df.select(pieces.decode(col("ids"), model))) == {
        (None,): 1,
        ("",): 2,
    }


def test_rejects_model_with_pieces_crossing_word_boundaries(spark, tmp_path, model):
    piece = "of▁the".encode()
    invalid_model = tmp_path / "crossing.model"
    invalid_model.write_bytes(
        model.read_bytes() + bytes([0x0A, len(piece) + 2, 0x0A, len(piece)]) + piece
    )
    with pytest.raises(ValueError, match="crosses a white space marker"):
        pieces.encode(documents(spark, []), invalid_model)


@pytest.mark.parametrize(
    ("limit", "tokenized"), [(10**6, [b"a", b"b", b"c"]), (1, [b"a", b"b", b"b", b"c"])]
)
def test_chunk_is_tokenized_once_while_cache_has_capacity(limit, tokenized):
    seen = []
    cache = ChunkCache(
        lambda chunks: seen.extend(chunks) or [chunk.upper() for chunk in chunks], limit
    )
    assert cache.look_up(pa.array([b"a", b"b"])).to_pylist() == [b"A", b"B"]
    assert cache.look_up(pa.array([b"b", b"c"])).to_pylist() == [b"B", b"C"]
    assert seen == tokenized
