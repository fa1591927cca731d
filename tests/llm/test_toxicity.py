"""Tests for the toxicity model on held-out documents. The insults and surrounding text are synthetic."""

import math
import zlib
from random import Random

import pytest

from loanlake.llm import queries, toxicity
from loanlake.llm.corpus import read_table
from tests.llm.samples import INSULTS, documents, make_edge_case_rows, make_prose
from tests.rows import bag, collect_sorted, table

LABEL_SCHEMA = "doc_id long, toxic int"


def make_text(doc_id: int) -> str:
    """Generate non-toxic text, with one toxic sentence if ``doc_id`` is a multiple of five."""
    addressee = Random(doc_id).choice(INSULTS) if doc_id % 5 == 0 else "neighbour"
    return f"{make_prose(20 + doc_id % 90, doc_id)}. Dear {addressee} of mine! {make_prose(30, -doc_id - 1000)}"


@pytest.fixture(scope="module")
def training(spark):
    docs = documents(
        spark,
        [(doc_id, make_text(doc_id)) for doc_id in range(400)] + make_edge_case_rows(),
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    labels += [
        (10_000, 1),
        (10_001, 0),
        (10_004, None),
        (-1, 0),
        (-1, 0),
        (None, 1),
        (99_999, 1),
    ]
    return docs, table(spark, LABEL_SCHEMA, labels)


@pytest.fixture(scope="module")
def model(training) -> toxicity.ToxicityModel:
    return toxicity.train(*training)


def test_classifies_held_out_documents(spark, model):
    docs = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(400, 600)])
    assert collect_sorted(toxicity.drop_toxic(docs, model), "doc_id") == [
        (doc_id,) for doc_id in range(400, 600) if doc_id % 5
    ]


def test_locates_toxic_sentences_without_sentence_labels(spark, model):
    text = "Héllo 😀 kalomi. You NINCOMPOOP, go!\nMiren sto. Blockhead"
    sentences_df = toxicity.find_toxic_sentences(
        documents(spark, [(1, text), (2, "Kalo."), (3, None)]), model
    )
    assert collect_sorted(sentences_df, "doc_id", "start", "sentence") == [
        (1, 16, "You NINCOMPOOP, go!"),
        (1, 47, "Blockhead"),
    ]


def test_score_increases_with_unseen_inflection_but_not_length(spark, model):
    docs = documents(spark, [(1, "Blockheads"), (2, "Hello. " * 10**5)])
    (_, inflected_score), (_, long_text_score) = collect_sorted(
        toxicity.score_documents(docs, model)
    )
    assert inflected_score > 0.01 and long_text_score == 0


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    docs = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(700, 710)])
    sentences = collect_sorted(
        toxicity.find_toxic_sentences(docs, model, threshold=0), "doc_id", "score"
    )
    for doc_id, score in toxicity.score_documents(docs, model).collect():
        assert score == pytest.approx(
            1
            - math.prod(
                1 - prob
                for sentence_doc_id, prob in sentences
                if sentence_doc_id == doc_id
            )
        )


def test_edge_case_rows_are_scored_and_texts_without_words_score_zero(spark, model):
    scored = collect_sorted(
        toxicity.score_documents(documents(spark, make_edge_case_rows()), model)
    )
    assert len(scored) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scored
    )
    assert [score for doc_id, score in scored if doc_id in range(10_000, 10_004)] == [
        0
    ] * 4


def test_sampled_training_is_independent_of_partitioning(training):
    docs, labels = training
    first, second = (
        toxicity.train(df, labels, max_rows=100)
        for df in (docs, docs.repartition(7, "text"))
    )
    assert (first.bias, first.weights.tolist()) == (
        second.bias,
        second.weights.tolist(),
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 0)], [(2, 1)]],
    ids=["no_labels", "none_toxic", "toxic_without_words"],
)
def test_model_trained_without_toxic_words_keeps_all_documents(spark, labels):
    docs = documents(spark, [(1, "blockhead"), (2, None)])
    assert bag(
        toxicity.drop_toxic(
            docs, toxicity.train(docs, table(spark, LABEL_SCHEMA, labels))
        )
    ) == bag(docs)


def test_query_is_accurate_on_held_out_split(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored = (
        queries.toxicity_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scored.doc_id
    ]
    positive_rate = scored[scored.held_out].groupby("toxic").predicted.mean()
    assert positive_rate[1] > 0.8 and positive_rate[0] < 0.02
