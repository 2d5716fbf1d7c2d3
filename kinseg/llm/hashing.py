"""Tokenisation and 64-bit hashing helpers that run within tasks, on one slice of an Arrow batch at a time."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kinseg.operators.kernels import register_pickle_by_value

SLICE_BYTES = 1 << 20
# Larger slices for operations that access every shard once per slice.
WIDE_SLICE_BYTES = 4 << 20
# Per-row overhead added to the text size, which bounds the number of empty texts in a slice.
_ROW_BYTES = 16


class TokenisedTexts(NamedTuple):
    """Dictionary-encoded words: the ``distinct`` values, each word's index into them, and the word count per text."""

    distinct: pa.Array
    indices: np.ndarray
    counts: np.ndarray


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``target_bytes`` each to bound memory usage. Individual texts are never split."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES)
    total_bytes = int(ends.max(initial=1))
    boundaries = (
        np.flatnonzero(
            np.diff((ends - 1) * round(total_bytes / target_bytes) // total_bytes)
        )
        + 1
    )
    yield from (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )
    # Workers are reused, and Arrow would retain its peak memory while the next task allocates through NumPy.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> TokenisedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace. Texts must be non-null."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    counts = tokens.value_lengths().to_numpy()
    indices = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    empty_positions = np.flatnonzero(indices == encoded.dictionary.index("").as_py())
    n_empty = np.bincount(
        np.searchsorted(np.cumsum(counts), empty_positions, side="right"),
        minlength=len(texts),
    )
    return TokenisedTexts(
        encoded.dictionary, np.delete(indices, empty_positions), counts - n_empty
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.tolist()), np.uint64, len(values)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Hash each row across the given columns. The result depends on column order."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = splitmix64(hashes + column)
    return hashes


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative values to the smallest unsigned dtype that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def approx_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort 64-bit keys by their leading bits. Packing indices into the low bits is faster than ``argsort``."""
    mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= mask
    return packed.view(np.int64)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and their original indices. The sort is stable."""
    order = approx_argsort(hashes)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        exact_order = np.argsort(sorted_hashes, kind="stable")
        return sorted_hashes[exact_order], order[exact_order]
    return sorted_hashes, order


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def list_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


register_pickle_by_value(__name__)
