"""Per-tile processing for the Jaccard join: filter group pairs, expand them and verify the member pairs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinseg.operators.kernels import register_pickle_by_value

LINKS_SCHEMA = "key long, linked_to long, n_links long"
_SHINGLES_PER_PRODUCT = 2048


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the pairwise intersection sizes of the left and right sets by multiplying incidence matrices."""
    sets = pa.concat_arrays([left, right.cast(left.type)])
    distinct, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    codes_by_side = np.split(codes, [len(left.flatten())])
    on_both_sides = np.logical_and(
        *[np.bincount(side, minlength=len(distinct)) for side in codes_by_side]
    )
    is_shared = on_both_sides[codes]
    rows = pc.list_parent_indices(sets).to_numpy()[is_shared]
    chunk_ids, columns = divmod(
        np.cumsum(on_both_sides)[codes[is_shared]] - 1, _SHINGLES_PER_PRODUCT
    )
    total = np.zeros((len(left), len(right)), dtype=np.int64)
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        in_chunk = chunk_ids == chunk_id
        incidence = np.zeros(
            (len(left) + len(right), columns[in_chunk].max() + 1), dtype=np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk]] = 1
        total += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return total


def _extract_groups(members: pa.Table) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
    """Return each group's prefix and set size, and each member's group index."""
    _, first_indices, groups = np.unique(
        members["group"].to_numpy(), return_index=True, return_inverse=True
    )
    return (
        members["prefix"].combine_chunks().take(first_indices),
        members["size"].to_numpy()[first_indices],
        groups,
    )


def _find_candidate_pairs(left: pa.Table, right: pa.Table, percent: int) -> np.ndarray:
    """Return a mask of member pairs whose groups pass the size and prefix filters. Same-block pairs appear once."""
    (left_prefixes, left_sizes, left_groups), (
        right_prefixes,
        right_sizes,
        right_groups,
    ) = _extract_groups(left), _extract_groups(right)
    size_mask = 100 * np.minimum.outer(
        left_sizes, right_sizes
    ) >= percent * np.maximum.outer(left_sizes, right_sizes)
    group_mask = size_mask & (_intersection_sizes(left_prefixes, right_prefixes) > 0)
    different_block = np.not_equal.outer(
        left["block"].to_numpy(), right["block"].to_numpy()
    )
    in_key_order = np.less.outer(left["key"].to_numpy(), right["key"].to_numpy())
    return group_mask[np.ix_(left_groups, right_groups)] & (
        different_block | in_key_order
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each row, then each column, with the first row of its connected component, or -1 if it has no links."""
    row_roots = np.full(adjacency.shape[0], -1)
    column_roots = np.full(adjacency.shape[1], -1)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [root] if row_roots[root] < 0 else []
        while len(frontier):
            neighbours = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (column_roots < 0)
            )
            row_roots[frontier] = column_roots[neighbours] = root
            frontier = np.flatnonzero(
                adjacency[:, neighbours].any(axis=1) & (row_roots < 0)
            )
    return np.concatenate([row_roots, column_roots])


def verify_tile(left: pa.Table, right: pa.Table, percent: int) -> pa.Table:
    """Return each matched member's component root and number of matching rows within this tile."""
    candidates = _find_candidate_pairs(left, right, percent)
    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    left, right = left.take(rows), right.take(columns)
    overlaps = _intersection_sizes(
        left["shingles"].combine_chunks(), right["shingles"].combine_chunks()
    )
    size_sums = np.add.outer(left["size"].to_numpy(), right["size"].to_numpy())
    adjacency = candidates[np.ix_(rows, columns)] & (
        100 * overlaps >= percent * (size_sums - overlaps)
    )
    keys = np.concatenate([left["key"].to_numpy(), right["key"].to_numpy()])
    n_links = np.concatenate(
        [adjacency @ right["n_rows"].to_numpy(), left["n_rows"].to_numpy() @ adjacency]
    )
    return pa.table(
        {
            "key": keys,
            "linked_to": keys[_find_component_roots(adjacency)],
            "n_links": n_links,
        }
    ).filter(n_links > 0)


register_pickle_by_value(__name__)
