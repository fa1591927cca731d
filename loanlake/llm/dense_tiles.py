"""Compare two blocks of highly similar sets by matrix product, in nanoseconds per pair and without listing pairs."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loanlake.llm.arrays import lengths_to_offsets, concat_ranges, iter_bounded_slices
from loanlake.llm.set_links import TILE_KEY, Tiling

# Elements shared by fewer than one in this many pairs are counted pairwise instead of getting a matrix column.
_SPARSE_THRESHOLD = 500
_COLUMN_BATCH_SIZE = 1_024
_PAIR_BATCH_SIZE = 1 << 20


class _Postings(NamedTuple):
    """Inverted index from each element to the rows of a block that contain it."""

    rows: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, sets: pa.Array, codes: np.ndarray, element_count: int) -> Self:
        counts = np.bincount(codes, minlength=element_count)
        return cls(
            pc.list_parent_indices(sets).to_numpy()[np.argsort(codes)],
            lengths_to_offsets(counts),
            counts,
        )

    def holders(self, elements: np.ndarray) -> np.ndarray:
        return self.rows[concat_ranges(self.firsts[elements], self.counts[elements])]

    def matrix(self, elements: np.ndarray, row_count: int) -> np.ndarray:
        incidence = np.zeros((row_count, len(elements)), np.float32)
        incidence[
            self.holders(elements),
            np.repeat(np.arange(len(elements)), self.counts[elements]),
        ] = 1
        return incidence


def compute_intersection_sizes(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the matrix of intersection sizes between each left set and each right set."""
    encoded = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    codes = np.split(encoded.indices.to_numpy(), [len(left.flatten())])
    a, b = (
        _Postings.of(sets, side_codes, len(encoded.dictionary))
        for sets, side_codes in zip((left, right), codes)
    )
    intersections = np.zeros((len(left), len(right)), np.int32)
    pair_counts = a.counts * b.counts
    is_sparse = pair_counts * _SPARSE_THRESHOLD < intersections.size

    dense = np.flatnonzero(~is_sparse)
    for start in range(0, len(dense), _COLUMN_BATCH_SIZE):
        elements = dense[start : start + _COLUMN_BATCH_SIZE]
        intersections += (
            a.matrix(elements, len(left)) @ b.matrix(elements, len(right)).T
        ).astype(np.int32)

    sparse = np.flatnonzero(is_sparse & (pair_counts > 0))
    for batch in iter_bounded_slices(
        lengths_to_offsets(pair_counts[sparse]), _PAIR_BATCH_SIZE
    ):
        elements = np.repeat(sparse[batch], a.counts[sparse[batch]])
        flat_indexes = np.repeat(a.holders(sparse[batch]), b.counts[elements]) * len(
            right
        ) + b.holders(elements)
        np.add.at(intersections.reshape(-1), flat_indexes, np.int32(1))
    return intersections


def _find_spanning_edges(
    is_similar: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Iterator[dict]:
    """Yield a reduced edge set with the same connected components as all row-column pairs in ``is_similar``."""
    unvisited_rows = is_similar.any(axis=1)
    unvisited_columns = np.ones(len(right), bool)
    while unvisited_rows.any():
        rows = np.flatnonzero(unvisited_rows)[:1]
        root, visited = int(left[rows[0]]), set()
        while len(rows):
            unvisited_rows[rows] = False
            columns = np.flatnonzero(is_similar[rows].any(axis=0) & unvisited_columns)
            unvisited_columns[columns] = False
            visited.update(left[rows].tolist(), right[columns].tolist())
            rows = np.flatnonzero(is_similar[:, columns].any(axis=1) & unvisited_rows)
        yield from ({"a": root, "b": node} for node in visited - {root})


def _compare_by_matrix(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    def compare_tile(a: pa.Table, b: pa.Table) -> pa.Table:
        edges = []
        if len(a) and len(b):
            sets = a["members"].combine_chunks(), b["members"].combine_chunks()
            a_sizes, b_sizes = (
                pc.list_value_length(side).to_numpy().astype(np.int64) for side in sets
            )
            rows = zip(compute_intersection_sizes(*sets), a_sizes)
            factor = np.int64(100 + percent)
            is_similar = np.array(
                [
                    overlap * factor >= percent * (size + b_sizes)
                    for overlap, size in rows
                ]
            )
            edges = list(
                _find_spanning_edges(
                    is_similar, a["component"].to_numpy(), b["component"].to_numpy()
                )
            )
        return pa.Table.from_pylist(
            edges, pa.schema({"a": pa.int64(), "b": pa.int64()})
        )

    return (
        left.groupBy(*TILE_KEY)
        .cogroup(right.groupBy(*TILE_KEY))
        .applyInArrow(compare_tile, "a long, b long")
    )


MATRIX_TILES = Tiling(block_sets=3_000, compare=_compare_by_matrix)
