"""Tests SpotSigs signatures against a pure-Python reference, and clustering against an all-pairs comparison."""

from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from loanlake.llm import spotsigs
from loanlake.llm.stop_words import ARTICLES_AND_AUXILIARIES, STOP_WORDS
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_edge_case_rows,
    make_prose,
    reference_cluster_ids,
)
from tests.rows import bag, get_executed_plan, table


def spots(text: str | None) -> set[tuple]:
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())

    def build_chain(start: int) -> tuple:
        return tuple(
            [word for word in words[start : start + 60] if word not in STOP_WORDS][:5:2]
        )

    anchored = {
        (word, *build_chain(index))
        for index, word in enumerate(words)
        if word in ARTICLES_AND_AUXILIARIES
    }
    unanchored = {
        build_chain(index) for index, word in enumerate(words) if word not in STOP_WORDS
    }
    return (
        {signature for signature in anchored if len(signature) > 1}
        or unanchored
        or {(text or "",)}
    )


def compute_similarities(spark, pairs: list[tuple], floor_percent: int) -> list[float]:
    pairs_df = table(
        spark,
        "place int, a string, b string",
        [(index, *pair) for index, pair in enumerate(pairs)],
    )
    fingerprints_df = pairs_df.withColumns(
        {
            side: spotsigs.format_fingerprint(spotsigs.spot_signatures(col(side)))
            for side in "ab"
        }
    )
    similarity = spotsigs.jaccard_similarity(
        *(spotsigs.parse_fingerprint(col(side)) for side in "ab"), floor_percent
    )
    return [
        value
        for _, value in sorted(fingerprints_df.select("place", similarity).collect())
    ]


def test_jaccard_similarity_matches_reference(spark):
    base = make_prose(300, seed=1)
    pairs = [
        (base, replace_random_words(base, edits, edits)) for edits in range(0, 90, 6)
    ]
    pairs += [
        (a, b)
        for a in [*EDGE_CASE_TEXTS, "the of the", "of a"]
        for b in EDGE_CASE_TEXTS
    ]
    expected = [len(spots(a) & spots(b)) / len(spots(a) | spots(b)) for a, b in pairs]
    assert compute_similarities(spark, pairs, floor_percent=1) == pytest.approx(
        expected
    )


def test_similarity_ignores_boilerplate_case_and_punctuation(spark):
    story = "The harbour was quiet, and a ferry is leaving early today despite heavy autumn fog"
    assert compute_similarities(
        spark, [(story, f"Home | News | Login\n{story.upper()}!")], floor_percent=75
    ) == [1.0]


def test_sets_of_very_different_sizes_are_pruned(spark):
    pair = (make_prose(400, seed=2), make_prose(100, seed=2))
    assert compute_similarities(spark, [pair], floor_percent=10)[0] > 0.15
    assert compute_similarities(spark, [pair], floor_percent=50) == [0.0]


@pytest.mark.parametrize("percent", [10, 44, 75, 100])
def test_compatible_sizes_map_to_same_or_adjacent_partitions(spark, percent):
    max_size = floor(col("id") * 100 / percent)
    partition_gap = spotsigs.size_partition(
        max_size, percent
    ) - spotsigs.size_partition(col("id"), percent)
    assert spark.range(1, 200_000).agg(F.max(partition_gap)).first()[0] <= 1


def test_clusters_match_all_pairs_reference(spark):
    base = make_prose(250, seed=3)
    texts = [
        base,
        base,
        *(replace_random_words(base, seed % 25, seed) for seed in range(60)),
    ]
    texts += [make_prose(word_count, seed=6) for word_count in range(40, 400, 30)]
    rows = list(enumerate(texts)) + make_edge_case_rows()
    ids = [doc_id for doc_id, _ in rows]
    signature_sets = [spots(text) for _, text in rows]
    expected = Counter(
        zip(
            ids,
            map(len, signature_sets),
            reference_cluster_ids(ids, signature_sets, 75),
        )
    )
    assert bag(spotsigs.cluster_similar_documents(documents(spark, rows))) == expected


def test_empty_input_produces_no_clusters(spark):
    assert spotsigs.cluster_similar_documents(documents(spark, [])).collect() == []


def test_signatures_use_no_python_udfs(spark):
    plan = get_executed_plan(
        spark.range(3).select(spotsigs.spot_signatures(col("id").cast("string")))
    )
    assert "Python" not in plan and "Arrow" not in plan
