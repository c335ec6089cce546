"""Build a generalised suffix array over multiple byte strings using two-stage sorting.

Based on Itoh and Tanaka, "An efficient method for in memory construction of suffix arrays", and
Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array". A suffix is identified by
its offset in the concatenated values, and stops at the end of its own string.
"""

import numpy as np

from pitledger.llm.ragged import Ragged, concat_ranges
from pitledger.llm.words import uint64_windows

# Suffixes are compared by a 64-bit head: the first seven bytes, then the length, capped at eight.
_HEAD_BYTES = 7
_CONTINUATION_MARKER = _HEAD_BYTES + 1
_HEAD_MASKS = np.array(
    [
        (1 << 64) - (1 << 64 - 8 * min(length, _HEAD_BYTES))
        for length in range(_CONTINUATION_MARKER + 1)
    ],
    np.uint64,
)


def build_suffix_array(strings: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each entry's common prefix (LCP) length with the previous one."""
    data = strings.values
    suffix_lengths = strings.room()
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    capped_lengths = np.minimum(suffix_lengths, _CONTINUATION_MARKER)
    heads = uint64_windows(data).copy().byteswap() & _HEAD_MASKS[
        capped_lengths
    ] | capped_lengths.astype(np.uint64)
    is_last = suffix_lengths == 1
    is_s_type = _smaller_than_successor(data, is_last)
    order = _induced_sort(
        data, is_s_type, is_last, _sort_directly(np.flatnonzero(is_s_type), heads)
    )
    return order, _compute_lcp(data, is_last, heads, order)


def _smaller_than_successor(data: np.ndarray, is_last: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, which sort before their successors.

    The type is determined by the first byte that differs from the next. End of string sorts first.
    """
    next_bytes = np.roll(data, -1)
    run_ends = np.flatnonzero((data != next_bytes) | is_last)
    return np.repeat(
        ((data < next_bytes) & ~is_last)[run_ends], np.diff(run_ends, prepend=-1)
    )


def _sort_directly(suffixes: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Stage one: sort suffixes by head, then break ties by comparing at increasing depths."""
    order = suffixes[np.argsort(heads[suffixes], kind="stable")]
    slots = np.arange(len(order))
    keys = heads[order]
    depth = 0
    tied = np.ones(max(len(order) - 1, 0), bool)
    while True:
        tied &= (keys[1:] == keys[:-1]) & (
            keys[1:].astype(np.uint8) == _CONTINUATION_MARKER
        )
        if not tied.any():
            return order
        tied_with_prev = np.r_[False, tied]
        unresolved = tied_with_prev | np.r_[tied, False]
        slots = slots[unresolved]
        tied = tied_with_prev[unresolved][1:]
        depth += _HEAD_BYTES
        keys = heads[order[slots] + depth]

        group_ids = np.r_[0, np.cumsum(~tied)]
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[1:][tied & (keys[1:] < keys[:-1])]] = True
        targets = np.flatnonzero(needs_sort[group_ids])
        sources = targets[np.lexsort((keys[targets], group_ids[targets]))]
        order[slots[targets]], keys[targets] = order[slots[sources]], keys[sources]


def _induced_sort(
    data: np.ndarray,
    is_s_type: np.ndarray,
    is_last: np.ndarray,
    sorted_s_suffixes: np.ndarray,
) -> np.ndarray:
    """Stage two: scan the first-byte buckets in ascending order, inserting L-type predecessors.

    L-type suffixes, which sort after their successors, fill each bucket from the front in
    successor order. The directly sorted S-type suffixes occupy the back.
    """
    bucket_sizes = np.bincount(data, minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    next_free = bucket_ends - bucket_sizes
    order = np.empty(len(data), np.int64)
    s_type_counts = np.bincount(data[is_s_type], minlength=256)
    order[concat_ranges(bucket_ends - s_type_counts, s_type_counts)] = sorted_s_suffixes

    def append_to_buckets(suffixes: np.ndarray) -> None:
        buckets = data[suffixes]
        counts = np.bincount(buckets, minlength=256)
        order[concat_ranges(next_free, counts)] = suffixes[
            np.argsort(buckets, kind="stable")
        ]
        next_free[:] += counts

    append_to_buckets(np.flatnonzero(is_last))
    has_l_type_predecessor = np.roll(~is_s_type & ~is_last, 1)
    for bucket in np.flatnonzero(bucket_sizes):
        cursor = bucket_ends[bucket] - bucket_sizes[bucket]
        while cursor < bucket_ends[bucket]:
            stop = (
                next_free[bucket] if cursor < next_free[bucket] else bucket_ends[bucket]
            )
            successors = order[cursor:stop]
            append_to_buckets(successors[has_l_type_predecessor[successors]] - 1)
            cursor = stop
    return order


def _compute_lcp(
    data: np.ndarray, is_last: np.ndarray, heads: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Compute the LCP array, comparing suffixes only at irreducible positions.

    If a pair of adjacent suffixes is another such pair advanced past one matching byte, its LCP is
    one less than that pair's.
    """
    prev_suffix = np.empty_like(order)
    prev_suffix[order] = np.roll(order, 1)
    can_extend = (data == data[prev_suffix]) & ~is_last & ~is_last[prev_suffix]
    irreducible = np.flatnonzero(
        np.r_[True, ~can_extend[:-1] | (np.diff(prev_suffix) != 1)]
    )

    lcp, may_continue = _compare_heads(
        heads[irreducible], heads[prev_suffix[irreducible]]
    )
    pending = np.flatnonzero(may_continue)
    while len(pending):
        suffixes = irreducible[pending]
        depth = lcp[pending]
        n_matched, may_continue = _compare_heads(
            heads[suffixes + depth], heads[prev_suffix[suffixes] + depth]
        )
        lcp[pending] += n_matched
        pending = pending[may_continue]

    match_ends = np.repeat(irreducible + lcp, np.diff(irreducible, append=len(order)))
    return np.r_[0, match_ends[order[1:]] - order[1:]]


def _compare_heads(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the common prefix length of two heads and whether the match may extend past them."""
    diff_bits = (left ^ right).byteswap()
    equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
    min_length = np.minimum(left.astype(np.uint8), right.astype(np.uint8))
    lcp = np.minimum(equal_bytes, min_length)
    return np.minimum(lcp, _HEAD_BYTES).astype(np.int64), lcp == _CONTINUATION_MARKER
