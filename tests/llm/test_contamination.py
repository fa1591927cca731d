"""Test index search against a brute-force scan, and contamination detection against its reference SQL."""

from collections import Counter
from random import Random

import pytest

from loanlake.llm import contamination, queries
from loanlake.llm.phrase_index import PhraseIndex
from loanlake.plain_sql import build_statement
from tests.compare import assert_matches_sql
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    reference_tokenize,
    make_prose,
)
from tests.rows import collect_sorted, table

ITEM_SCHEMA = "item_id long, text string"


def matched_word_positions(
    words: list[str], item: list[str], window: int, slack: int
) -> set[int]:
    matched = set()
    for phrase in {
        tuple(item[start : start + window])
        for start in range(max(len(item) - window + 1, bool(item)))
    }:
        for start in (
            position for position, word in enumerate(words) if word == phrase[0]
        ):
            lookahead = iter(
                enumerate(words[start : start + len(phrase) + slack], start)
            )
            positions = [
                next((position for position, word in lookahead if word == term), None)
                for term in phrase
            ]
            if None not in positions:
                matched.update(range(start, positions[-1] + 1))
    return matched


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = Random(4)
    texts = [" ".join(rng.choices("abcde", k=rng.randint(0, 60))) for _ in range(150)]
    return list(enumerate(texts)) + make_edge_case_rows()


@pytest.fixture(scope="module")
def index(spark, corpus, tmp_path_factory) -> PhraseIndex:
    phrase_index = PhraseIndex(spark, str(tmp_path_factory.mktemp("phrases") / "index"))
    phrase_index.write(documents(spark, corpus), segment_bytes=1_000)
    return phrase_index


@pytest.mark.parametrize(("window", "slack"), [(13, 0), (4, 0), (5, 2), (1, 1)])
def test_search_matches_brute_force_scan(spark, corpus, index, window, slack):
    rng = Random(window)
    texts = [" ".join(rng.choices("abcde", k=rng.randint(2, 9))) for _ in range(11)]
    texts += [
        corpus[7][1].upper(),
        make_prose(40, seed=2),
        "again, " * 20,
        "École",
        "unseen words",
        "?!",
        "",
        None,
    ]
    items = [*enumerate(texts), (0, texts[0]), (0, "e e e"), (None, "x")]

    def reference_overlap(text: str | None) -> tuple:
        words = reference_tokenize(text)
        hits = [
            (
                item_id,
                matched_word_positions(words, reference_tokenize(item), window, slack),
            )
            for item_id, item in items
        ]
        hit_count = len(set().union(*(positions for _, positions in hits)))
        item_ids = sorted(
            {
                "" if item_id is None else str(item_id)
                for item_id, positions in hits
                if positions
            }
        )
        return (
            len(words),
            hit_count,
            tuple(item_ids),
            0 < hit_count and 20 * hit_count >= len(words),
        )

    actual = contamination.compute_overlap(
        index, table(spark, ITEM_SCHEMA, items), window, slack
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in actual
    )
    assert actual == Counter(
        (doc_id, *reference_overlap(text)) for doc_id, text in corpus
    )


def test_search_results_are_independent_of_block_size(spark, index):
    items = table(
        spark, ITEM_SCHEMA, list(enumerate(["a b c d", "e d c", "b b a a", "c a d e"]))
    )
    assert (
        collect_sorted(index.search(items, 3, block_bytes=10))
        == collect_sorted(index.search(items, 3))
        != []
    )


def test_phrase_matches_do_not_cross_document_boundaries(spark):
    docs = table(
        spark,
        "doc_id long, text string",
        [(1, "x red green"), (2, ""), (3, "blue red very green blue")],
    )
    index = contamination.build_temp_index(docs.coalesce(1))
    items = table(spark, ITEM_SCHEMA, [(9, "Red, green, blue")])
    assert index.search(items, 13).isEmpty()
    assert collect_sorted(
        index.search(items, 13, slack=1), "doc_id", "item_id", "first_word", "last_word"
    ) == [(3, "9", 1, 4)]


@pytest.mark.parametrize("items", [[], [(1, None)]], ids=["no_items", "no_words"])
def test_empty_benchmark_produces_no_hits(spark, corpus, index, items):
    assert collect_sorted(
        contamination.compute_overlap(index, table(spark, ITEM_SCHEMA, items)), "n_hit"
    ) == [(0,)] * len(corpus)


def test_contamination_threshold_is_five_percent_inclusive(spark):
    docs = documents(
        spark, [(1, "quoted" + " filler" * 19), (2, "quoted" + " filler" * 20)]
    )
    assert collect_sorted(
        contamination.drop_contaminated(
            docs, table(spark, ITEM_SCHEMA, [(1, "quoted")])
        ),
        "doc_id",
    ) == [(2,)]


def test_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert_matches_sql(
        queries.benchmark_overlap(spark, data_dir),
        build_statement("benchmark_overlap"),
        data_dir,
    )
