"""NumPy helpers for executor-side processing. Ragged arrays are stored as flat ``values`` plus ``offsets``."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_list_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each value within its list."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that split an array into runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``values`` found in ``sorted_keys``, and the index of each match in ``sorted_keys``."""
    indices = np.searchsorted(sorted_keys, values)
    found = (
        sorted_keys.take(indices, mode="clip") == values
        if len(sorted_keys)
        else np.zeros(len(values), bool)
    )
    return found, indices[found]


def flat_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow column of numeric lists into values and offsets. The column must not contain nulls."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_arrow_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of :func:`flat_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as a UTF-8 buffer plus offsets, appending a space to each text. Null is treated as empty."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    padded = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, space
    )
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    return np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]), offsets


def chunk_texts(texts: pa.Array, max_bytes: int = 2 << 20) -> list[pa.Array]:
    """Split the array into consecutive chunks of roughly ``max_bytes``. Individual texts are never split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts.cast(pa.large_binary())).fill_null(0).to_numpy()
    )
    return [
        texts[start:end]
        for start, end in pairwise(run_offsets(end_offsets // max_bytes).tolist())
    ]


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per word in the output of :func:`encode_texts`, and each text's offset into the hashes.

    Words are split on ASCII whitespace, lowercased (A-Z only) and hashed in 8-byte blocks.
    """
    in_word = (data != 32) & (data - np.uint8(9) > 4)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    lowercased = np.concatenate(
        [data | (data - np.uint8(65) < 26).view(np.uint8) << 5, np.zeros(8, np.uint8)]
    )
    uint64_view = np.ndarray(len(data), "<u8", lowercased, strides=(1,))

    block_counts = (ends - starts + 7) >> 3
    block_offsets = lengths_to_offsets(block_counts)
    block_starts = np.repeat(starts, block_counts) + 8 * get_list_positions(
        block_offsets
    )
    remaining_bytes = (np.repeat(ends, block_counts) - block_starts).view(np.uint64)
    blocks = uint64_view[block_starts] << 8 * (8 - np.minimum(remaining_bytes, 8))
    hashes = np.add.reduceat(
        mix64(mix64(blocks) + remaining_bytes * GOLDEN_GAMMA), block_offsets[:-1]
    )
    return hashes, np.searchsorted(starts, offsets)
