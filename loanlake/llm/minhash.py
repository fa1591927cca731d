"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk 2006; Christiani 2019).

Standard banding computes separate minhashes for every hash table. Here each document gets a small set of half keys,
and every pair of them forms the key of one table. By default, 28 half keys of 3 minhashes give 378 tables of 6, using
84 minhashes instead of 2,268. Two documents become candidates if any two half keys match. The false negative rate is
5 in a million pairs at a similarity of 0.75 and 1 in 20 million at 0.8. Candidates are verified against their full
sets of 64-bit shingle hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, min_by, to_json, xxhash64

from loanlake.llm import set_links
from loanlake.llm.arrays import (
    NOT_SPACE,
    hash_values,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    rebatch_by_text_size,
)
from loanlake.llm.corpus import (
    select_texts_with_hash,
    limit_arrow_batch_size,
    join_document_results,
    select_texts,
    drop_rejected,
)
from loanlake.llm.dense_tiles import MATRIX_TILES
from loanlake.sources.storage import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75


@dataclass(frozen=True)
class Banding:
    """LSH parameters: the number of half keys per document and of minhashes per half key."""

    halves: int = 28
    hashes_per_half: int = 3

    def miss_chance(self, similarity: float) -> float:
        """Return the false negative probability at this similarity, i.e. that fewer than two half keys match."""
        match_prob = similarity**self.hashes_per_half
        return (1 - match_prob) ** self.halves + self.halves * match_prob * (
            1 - match_prob
        ) ** (self.halves - 1)


def find_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    banding: Banding = Banding(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Each document is represented by its distinct shingles of ``width`` words, split on ASCII whitespace with A-Z
    lowercased. Shorter texts produce one shingle. Null or blank texts produce none and match nothing. Documents are
    linked if their Jaccard similarity is at least ``percent``; choose a ``banding`` with a low ``miss_chance`` at
    that threshold.

    Each connected component is identified by its smallest id, and that document is kept. Null ids sort last, and ties
    are broken by text hash. Rows with the same id and text get the same result.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingles, offsets = _build_shingle_sets(batch["text"], width)
            set_keys = [
                xxhash.xxh3_128_digest(shingles[a:b]) if a < b else None
                for a, b in pairwise(offsets)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": np.diff(offsets),
                    "set_key": pa.array(set_keys, pa.binary()),
                    "halves": _compute_half_keys(shingles, offsets, banding),
                }
            )

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingles, offsets = _build_shingle_sets(batch["text"], width)
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "members": to_list_array(shingles.view(np.int64), offsets),
                }
            )

    def load_sets(node_ids: DataFrame) -> DataFrame:
        representatives = materialize(
            nodes.join(node_ids, "node").select(
                "node", "first.doc_id", "first.text_hash"
            )
        )
        node_texts = (
            join_document_results(select_texts(docs), representatives, "inner")
            .select("node", "doc.text")
            .distinct()
        )
        return node_texts.mapInArrow(compute_shingles, "node long, members array<long>")

    schema = "doc_id long, text_hash long, n_shingles long, set_key binary, halves array<long>"
    signatures = materialize(
        limit_arrow_batch_size(select_texts_with_hash(docs)).mapInArrow(
            compute_signatures, schema
        )
    )
    nodes = set_links.deduplicate_sets(signatures, "halves")
    components = set_links.find_similarity_components(
        _build_lsh_buckets(nodes), load_sets, percent, MATRIX_TILES
    )
    assignments = set_links.assign_component_ids(
        signatures.drop("halves"), nodes, components
    )
    return assignments.select(
        "doc_id", "text_hash", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep one document per component found by :func:`find_near_duplicates`, preserving all columns.

    Rows with the same id and text are deduplicated by keeping the one whose other columns sort first as JSON.
    """
    doc_counts = (
        find_near_duplicates(docs, **kwargs)
        .groupBy("doc_id", "text_hash", "kept")
        .count()
    )
    duplicates = materialize(doc_counts.filter(~col("kept") | (col("count") > 1)))
    unique_docs = drop_rejected(docs, duplicates)
    repeated_keys = duplicates.filter("kept").select("doc_id", "text_hash")
    if repeated_keys.isEmpty():
        return unique_docs
    deduplicated = (
        join_document_results(docs, repeated_keys, "semi")
        .groupBy("key")
        .agg(min_by("doc", to_json("doc")).alias("doc"))
    )
    return unique_docs.union(deduplicated.select("doc.*"))


def _build_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Assign nodes to LSH buckets, skipping half keys unique to one node because they cannot produce a match.

    Nodes are weighted by how widely their half keys are shared. The highest-weight node is the most representative of
    its cluster and makes the best leader.
    """
    shared_halves = set_links.filter_shared_keys(
        nodes.select("node", explode("halves").alias("half")), "half"
    )
    node_halves = shared_halves.groupBy("node").agg(
        collect_list("half").alias("halves"), F.sum("holders").alias("weight")
    )
    pairs = node_halves.withColumn("left", explode("halves")).withColumn(
        "right", explode("halves")
    )
    bucket_key = xxhash64("left", "right").alias("bucket")
    return pairs.filter(col("left") < col("right")).select(bucket_key, "node", "weight")


def _generate_hash_multipliers(count: int, seed: int) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_64_intdigest(b"%d" % i, seed) | 1 for i in range(count)], np.uint64
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for multiplier in _generate_hash_multipliers(2, seed=0):
        values = (values ^ (values >> np.uint64(31))) * multiplier
    return values


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as a ragged array of values and offsets."""
    words = split_words(texts, NOT_SPACE)
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that one shorter than the shingle width still produces a full shingle.
    starts = lengths_to_offsets(lengths + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = hash_values(words.terms)[words.codes]
    rolling_hashes = sum(
        padded[i:][: starts[-1]] * factor
        for i, factor in enumerate(_generate_hash_multipliers(width, seed=1))
    )
    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = _mix_bits(rolling_hashes[concat_ranges(starts[:-1], counts)])
    offsets = lengths_to_offsets(counts)

    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    return shingles[is_new[:-1]], lengths_to_offsets(is_new[:-1])[offsets]


def _compute_half_keys(
    shingles: np.ndarray, offsets: np.ndarray, banding: Banding
) -> pa.Array:
    non_empty = np.diff(offsets) > 0
    factors = _generate_hash_multipliers(
        banding.halves * banding.hashes_per_half, seed=2
    )
    minhashes = np.array(
        [
            np.minimum.reduceat(shingles * factor, offsets[:-1][non_empty])
            for factor in factors
        ]
    )
    half_keys = (
        _mix_bits(minhashes)
        .reshape(banding.halves, banding.hashes_per_half, non_empty.sum())
        .sum(axis=1)
    )
    return to_list_array(
        half_keys.T.ravel().view(np.int64),
        lengths_to_offsets(non_empty * banding.halves),
    )
