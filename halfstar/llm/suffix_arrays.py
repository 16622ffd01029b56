"""Suffix array and longest common prefix (LCP) array construction for one shard, and binary search over suffixes."""

from __future__ import annotations

import numpy as np

from halfstar.llm.arrays import changes

# Two ranks and a position must fit into one 63-bit sort key.
MAX_SHARD_BYTES = (1 << 21) - 1

_COMPARE_BATCH_WORDS = 1 << 13


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of ``data`` in lexicographic order.

    Uses the prefix doubling of Larsson and Sadakane ("Faster suffix sorting", 2007). Suffixes that share
    their first ``prefix_length`` bytes form a group, ranked by its index in the array. Each pass sorts every
    group by the rank of the suffix ``prefix_length`` bytes later, which doubles the prefix length. Singleton
    groups are skipped from then on. The first pass sorts by as many bytes as fit into one integer key.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes")
    bits = size.bit_length()
    keys, prefix_length = _encode_prefixes(data, 63 - bits)
    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int32)
    active_indices = suffixes = np.arange(size)
    while len(active_indices):
        packed = np.sort(keys << bits | suffixes)
        suffix_array[active_indices] = suffixes = packed & ((1 << bits) - 1)
        is_group_start = changes(packed >> bits)
        rank[suffixes] = groups = (
            np.maximum.accumulate(active_indices * is_group_start) + 1
        )
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        active_indices = active_indices[unsorted]
        suffixes = suffixes[unsorted]
        keys = groups[unsorted] << bits | rank.take(
            suffixes + prefix_length, mode="clip"
        )
        prefix_length *= 2
    return suffix_array


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each suffix array entry and its predecessor.

    Kasai et al. (2001) scan the text in position order, using the fact that each position's match extends
    at least as far as the previous position's. In this vectorised variant, positions that only continue a
    match inherit its end offset, and all other positions are compared in one batch.
    """
    size = len(data)
    if not size:
        return np.zeros(0, np.int64)
    predecessor = np.empty(size, np.int64)
    predecessor[suffix_array] = np.append(size, suffix_array[:-1])
    continues_match = (predecessor[1:] == predecessor[:-1] + 1) & (
        data[:-1] == data.take(predecessor[:-1], mode="clip")
    )
    match_starts = np.flatnonzero(np.append(True, ~continues_match))
    match_ends = np.zeros(size, np.int64)
    match_ends[match_starts] = match_starts + _match_lengths(
        data, match_starts, predecessor[match_starts]
    )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def search(
    data: np.ndarray,
    sorted_positions: np.ndarray,
    query_positions: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search the suffixes at ``sorted_positions`` for the ``length`` bytes at each of ``query_positions``.

    Returns each query's insertion index and whether an exact match was found there.
    """
    low = np.zeros(len(query_positions), np.int64)
    if not len(sorted_positions):
        return low, np.zeros(len(query_positions), bool)
    windows = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))
    queries = windows[query_positions]
    width = len(sorted_positions)
    while width > 1:
        half = width // 2
        low += half * (windows[sorted_positions[low + half - 1]] < queries)
        width -= half
    candidates = windows[sorted_positions[low]]
    return low + (candidates < queries), candidates == queries


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian 64-bit word at every position up to ``len(data)``, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,)).copy()


def _encode_prefixes(data: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading bytes into an integer key, and return the keys and the prefix length.

    Bytes are mapped to a dense alphabet in which 0 marks the end of the data.
    """
    codes = np.cumsum(np.bincount(data, minlength=256) > 0)
    symbol_bits = max(int(codes[-1]).bit_length(), 1)
    prefix_length = bits // symbol_bits
    symbols = np.concatenate([codes[data], np.zeros(prefix_length, np.int64)])
    keys = np.zeros(len(data), np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= symbols[offset : offset + len(data)]
    return keys, prefix_length


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length for each pair of positions. The stride grows as fewer pairs keep matching."""
    words = sliding_uint64(data)
    max_lengths = len(data) - np.maximum(left, right)
    lengths = _count_trailing_zero_bytes(words[left] ^ words[right])
    active = np.flatnonzero(lengths == 8)
    while len(active):
        n_words = max(1, min(_COMPARE_BATCH_WORDS, len(data)) // len(active))
        offsets = lengths[active, None] + 8 * np.arange(n_words)
        left_words, right_words = (
            words.take(side[active, None] + offsets, mode="clip")
            for side in (left, right)
        )
        diff = left_words ^ right_words
        stop_mask = diff != 0
        stop_mask[:, -1] = True
        stop_index = stop_mask.argmax(axis=1) if n_words > 1 else 0
        n_equal_bytes = _count_trailing_zero_bytes(
            diff[np.arange(len(active)), stop_index]
        )
        lengths[active] += 8 * stop_index + n_equal_bytes
        active = active[(n_equal_bytes == 8) & (lengths[active] < max_lengths[active])]
    return np.minimum(lengths, max_lengths)


def _count_trailing_zero_bytes(words: np.ndarray) -> np.ndarray:
    """Count the low-order zero bytes of each word."""
    return (np.bitwise_count((words - np.uint64(1)) & ~words) >> 3).astype(np.int64)
