"""Test near-duplicate detection against a brute-force pairwise comparison."""

import re
from collections import Counter
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from loanlake.llm import corpus, dense_tiles, minhash, queries, set_links
from loanlake.operators import joins
from loanlake.plain_sql import build_statement
from loanlake.sources.storage import materialize
from tests.compare import assert_matches_sql
from tests.llm.samples import (
    ASCII_LOWER,
    documents,
    replace_random_words,
    make_edge_case_rows,
    make_prose,
    reference_cluster_ids,
)
from tests.rows import bag, collect_sorted, table


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def make_near_duplicate_texts() -> list[str]:
    base_text = make_prose(200, seed=11)
    shared_passage = make_prose(80, seed=12)
    chain_words = [f"w{i}" for i in range(400)]
    numbered_words = [f"n{i}" for i in range(200)]
    return [
        *[base_text] * 30,
        *(replace_random_words(base_text, 1 + seed % 9, seed) for seed in range(120)),
        *(
            f"{shared_passage} {make_prose(8 + seed % 30, seed)}"
            for seed in range(100, 160)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)),
        *(" ".join(numbered_words[:length]) for length in (104, 79, 59)),
        *("Short One", "short\tONE ", "short one more", "É", "é"),
    ]


def test_components_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    Random(1).shuffle(texts)
    rows = list(enumerate(texts)) + make_edge_case_rows()
    ids = [doc_id for doc_id, _ in rows]
    sets = [shingles(text) for _, text in rows]
    components = reference_cluster_ids(ids, sets, 75)
    expected = Counter(
        (doc_id, len(shingle_set), min_id, doc_id == min_id)
        for doc_id, shingle_set, min_id in zip(ids, sets, components)
    )
    assert (
        bag(minhash.find_near_duplicates(documents(spark, rows)).drop("text_hash"))
        == expected
    )


def test_finds_all_links_among_variants_near_similarity_threshold(spark):
    rows = [
        (
            seed,
            replace_random_words(
                make_prose(120, seed=13), 1 if seed < 60 else 3 + seed % 2, seed
            ),
        )
        for seed in range(700)
    ]
    expected = reference_cluster_ids(
        list(range(len(rows))), [shingles(text) for _, text in rows], 75
    )
    actual = minhash.find_near_duplicates(documents(spark, rows))
    assert (
        collect_sorted(actual, "doc_id", "component_id") == list(enumerate(expected))
        and 20 < len(set(expected)) < 600
    )


def test_matrix_and_pairwise_overlaps_sum_to_intersection_sizes():
    rng = Random(6)
    sets = [
        {*rng.sample(range(1_500), 300), *rng.sample(range(10**5), 300)}
        for _ in range(130)
    ]
    left, right = (pa.array(list(map(list, block))) for block in (sets[:70], sets[50:]))
    assert dense_tiles.compute_intersection_sizes(left, right).tolist() == [
        [len(a & b) for b in sets[50:]] for a in sets[:70]
    ]


def test_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert_matches_sql(
        queries.near_duplicate_components(spark, data_dir),
        build_statement("near_duplicate_components"),
        data_dir,
    )


def test_half_key_collision_rate_matches_false_negative_model():
    banding = minhash.Banding()
    words_by_pair = [[f"{pair_id}x{i}" for i in range(104)] for pair_id in range(400)]
    texts = pa.array(
        [" ".join(words[:length]) for words in words_by_pair for length in (104, 79)]
    )
    half_keys = np.array(
        minhash._compute_half_keys(
            *minhash._build_shingle_sets(texts, 5), banding
        ).to_pylist()
    )
    collision_counts = (half_keys[0::2] == half_keys[1::2]).sum(axis=1)
    collision_prob = 0.75**banding.hashes_per_half
    assert collision_counts.mean() == pytest.approx(
        banding.halves * collision_prob, rel=0.04
    )
    assert collision_counts.var() == pytest.approx(
        banding.halves * collision_prob * (1 - collision_prob), rel=0.2
    )
    assert collision_counts.min() >= 2 and banding.miss_chance(0.75) < 5e-6


@pytest.mark.parametrize(
    "tiling",
    [set_links.JOINED_TILES, dense_tiles.MATRIX_TILES],
    ids=["joined", "matrix"],
)
def test_finds_all_links_in_large_bucket_with_dissimilar_leader(spark, tiling):
    def load_sets(nodes):
        return sets_df.join(nodes, "node")

    rng = Random(5)
    sets = [
        set(range(1000, 1010)),
        *(set(rng.sample(range(22), rng.randint(6, 13))) for _ in range(150)),
    ]
    sets_df = table(
        spark,
        "node long, members array<long>",
        [(node, sorted(members)) for node, members in enumerate(sets)],
    )
    buckets = sets_df.selectExpr("0 AS bucket", "node", "int(node = 0) AS weight")
    tiling_spy = set_links.Tiling(block_sets=20, compare=Mock(wraps=tiling.compare))
    component_by_node = dict(
        set_links.find_similarity_components(
            buckets, load_sets, 65, tiling_spy
        ).collect()
    )
    tiling_spy.compare.assert_called_once()
    labels = [component_by_node.get(node, node) for node in range(len(sets))]
    expected = reference_cluster_ids(list(range(len(sets))), sets, 65)
    assert [labels.index(label) for label in labels] == expected and 10 < len(
        set(expected)
    ) < 140


def test_prefix_filter_prunes_sets_that_only_share_a_passage(spark):
    rows = [
        (node, node, [*range(85), *range(100 * node, 100 * node + 15)])
        for node in range(1, 300)
    ]
    sets_df = table(spark, "node long, component long, members array<long>", rows)
    assert set_links._build_prefix_entries(sets_df, 75).isEmpty()


def test_finds_near_duplicates_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    base_text = make_prose(200, seed=14)
    rows = [
        (1, base_text),
        (None, replace_random_words(base_text, 1, seed=1)),
        (3, make_prose(200, seed=15)),
    ]
    actual = minhash.find_near_duplicates(documents(spark, rows))
    assert collect_sorted(actual, "doc_id", "component_id") == [
        (1, 1),
        (3, 3),
        (None, 1),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_unmatched_documents_are_not_shuffled_above_broadcast_threshold(
    spark, monkeypatch, how
):
    docs = documents(
        spark,
        [
            (None, "nameless"),
            (1, None),
            *((doc_id, f"text {doc_id}") for doc_id in range(50)),
        ],
    )
    matched_docs = corpus.select_texts_with_hash(docs).filter(
        "doc_id IS NULL OR doc_id < 3"
    )
    results = materialize(
        matched_docs.selectExpr("doc_id", "text_hash", "length(text) AS verdict")
    )
    expected = bag(corpus.join_document_results(docs, results, how))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "salted_join", Mock(wraps=joins.salted_join))
    assert bag(corpus.join_document_results(docs, results, how)) == expected
    assert joins.salted_join.call_args.args[0].count() == 5
