"""Tests for the pipeline stages on a synthetic corpus that exercises each stage. The credential is fake."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from loanlake.llm.corpus import get_tokenizer_path
from loanlake.llm.queries import PIECE_VOCABULARY
from loanlake.operators import joins
from loanlake.sources.storage import materialize
from tests.llm.samples import (
    INSULTS,
    documents,
    replace_random_words,
    make_edge_case_rows,
    make_prose,
)
from tests.rows import bag, table

QUESTION = make_prose(40, seed=900)
STORY = make_prose(200, seed=901)
CLEAN_DOCS = [(doc_id, make_prose(150, doc_id)) for doc_id in range(100, 400)]
TOXIC_DOCS = [
    (
        doc_id,
        f"{make_prose(60, doc_id)}. {INSULTS[doc_id % 3]}! {make_prose(9, -doc_id)}",
    )
    for doc_id in range(400, 460)
]
ORIGINAL = (500, STORY)
COPIES = [
    (501, STORY),
    (502, replace_random_words(STORY, 2, seed=1)),
    (None, STORY.upper()),
]
CONTAMINATED_DOCS = [(600, f"{make_prose(100, seed=902)} {QUESTION}")]
LEAKY, MASKED = (
    (700, f'Set token = "{value}" first.')
    for value in ("5be1c07a94d3f8261e0b7c4a9d52f3e8", "[SECRET]")
)
ROWS = [
    *CLEAN_DOCS,
    *TOXIC_DOCS,
    ORIGINAL,
    *COPIES,
    *CONTAMINATED_DOCS,
    LEAKY,
    *make_edge_case_rows(),
]


def write_folder(spark, data_dir, rows: list[tuple]) -> str:
    labels = [
        (row[0], int(row in TOXIC_DOCS))
        for row in rows
        if row in CLEAN_DOCS or row in TOXIC_DOCS
    ]
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(
        spark, "item_id long, text string", [(1, QUESTION)][: len(rows)]
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    data_dir = write_folder(spark, tmp_path_factory.mktemp("corpus"), ROWS)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage_results[name] = docs, (docs := materialize(stage(spark, docs, data_dir)))
    return stage_results


@pytest.mark.parametrize(
    ("stage", "removed", "added"),
    [
        ("toxicity", TOXIC_DOCS, []),
        ("near_dedup", [*COPIES, (-1, make_prose(30, seed=2))], []),
        ("decontamination", CONTAMINATED_DOCS, []),
        ("secret_scan", [LEAKY], [MASKED]),
    ],
)
def test_stage_changes_expected_rows_and_preserves_schema(
    spark, results, stage, removed, added
):
    input_df, output_df = results[stage]
    assert output_df.dtypes == input_df.dtypes
    assert bag(input_df) - bag(output_df) == bag(documents(spark, removed))
    assert bag(output_df) - bag(input_df) == bag(documents(spark, added))


def test_final_stage_encodes_all_remaining_documents(results):
    docs, tokens_df = results["sentencepiece"]
    tokenizer = SentencePieceProcessor(
        model_file=str(get_tokenizer_path(PIECE_VOCABULARY)), add_eos=True
    )
    expected = Counter(
        (doc.doc_id, tuple(tokenizer.encode(doc.text or ""))) for doc in docs.collect()
    )
    assert (
        Counter((row.doc_id, tuple(row.ids)) for row in tokens_df.collect()) == expected
    )


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    tokens_df = corpus_pipeline.run(spark, write_folder(spark, tmp_path, []))
    assert tokens_df.collect() == [] and "ids" in tokens_df.columns


def test_removes_duplicates_when_broadcast_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    unique_rows = [ORIGINAL, (None, QUESTION), (7, None)]
    docs = materialize(
        documents(spark, [*unique_rows, ORIGINAL, (501, STORY), (None, STORY)])
    )
    assert bag(corpus_pipeline.drop_near_duplicates(spark, docs, "")) == bag(
        documents(spark, unique_rows)
    )
