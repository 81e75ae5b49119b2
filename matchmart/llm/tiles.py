"""Compute one tile of a blocked sparse matrix product: overlaps between two bounded blocks of sets."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from matchmart.llm.arrays import RaggedArray, pieces, concat_ranges

# Use dense multiplication for columns that contribute to over 1 / _DENSE_RATIO of the tile's cells.
_DENSE_RATIO = 256
_COLUMNS_PER_STRIP = 1 << 11
_PRODUCTS_AT_ONCE = 1 << 20


def count_overlaps(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return pairwise intersection sizes, computed as the incidence matrix product ``left @ right.T``."""
    values, columns = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    left_index, right_index = (
        _transpose(side, side_columns, len(values))
        for side, side_columns in zip(
            (left, right), np.split(columns, [len(left.values)]), strict=True
        )
    )
    shape = (left.n_rows, right.n_rows)
    pair_counts = left_index.lengths * right_index.lengths
    overlaps = np.zeros(shape, np.int64)
    is_dense = pair_counts * _DENSE_RATIO > overlaps.size

    dense_columns = np.flatnonzero(is_dense)
    for start in range(0, len(dense_columns), _COLUMNS_PER_STRIP):
        strip = dense_columns[start : start + _COLUMNS_PER_STRIP]
        product = _to_dense(left_index.take(strip), shape[0]).T @ _to_dense(
            right_index.take(strip), shape[1]
        )
        overlaps += product.astype(np.int64)

    sparse_columns = np.flatnonzero(~is_dense & (pair_counts > 0))
    for chunk in pieces(pair_counts[sparse_columns], _PRODUCTS_AT_ONCE):
        left_rows = left_index.take(sparse_columns[chunk])
        entry_columns = sparse_columns[chunk][left_rows.owners]
        n_matches = right_index.lengths[entry_columns]
        flat_indices = np.repeat(left_rows.values * shape[1], n_matches)
        flat_indices += right_index.values[
            concat_ranges(right_index.offsets[entry_columns], n_matches)
        ]
        overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(shape)
    return overlaps


def similar_pair_mask(
    left: RaggedArray, right: RaggedArray, threshold: Fraction
) -> np.ndarray:
    """Return a boolean mask of the pairs whose Jaccard similarity is at least ``threshold``."""
    size_sums = left.lengths[:, None] + right.lengths
    scaled_overlaps = count_overlaps(left, right) * (
        threshold.numerator + threshold.denominator
    )
    return scaled_overlaps >= size_sums * threshold.numerator


def label_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node in a tile with the lowest node index in its connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _transpose(sets: RaggedArray, columns: np.ndarray, n_columns: int) -> RaggedArray:
    """Build an inverted index from each column to the rows that contain it."""
    return RaggedArray.of_lengths(
        sets.owners[np.argsort(columns)], np.bincount(columns, None, n_columns)
    )


def _to_dense(strip: RaggedArray, width: int) -> np.ndarray:
    matrix = np.zeros((strip.n_rows, width), np.float32)
    matrix[strip.owners, strip.values] = 1
    return matrix
