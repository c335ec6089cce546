"""Build word shingle sets and compare tiles of them by Jaccard similarity.

The bitmap bound follows Sandes, Teodoro and Melo, "Bitmap filter: speeding up exact set
similarity joins with bitwise operations".
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from pitledger.llm.ragged import Ragged
from pitledger.llm.words import hash_ngrams, mix64, hash_words

# Minimum number of signature bits per shingle of the largest set in the compared tiles.
BITS_PER_SHINGLE = 2


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold, in ``percent``, over sets of ``words``-word shingles.

    Only ASCII letters are lower-cased. A text shorter than the shingle width has one shingle, and
    a text with no words has none.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def links(self, overlap, size_sum):
        """Return whether two sets meet the threshold, given their overlap and summed sizes."""
        return 100 * overlap >= self.percent * (size_sum - overlap)


def shingle_sets(texts: Ragged, width: int) -> Ragged:
    """Return the distinct shingles of each UTF-8 text as sorted, signed 64-bit hashes."""
    is_upper = (texts.values >= ord("A")) & (texts.values <= ord("Z"))
    words = hash_words(
        Ragged(texts.values | is_upper.view(np.uint8) << 5, texts.offsets)
    )
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    shingles = hash_ngrams(
        Ragged.of_lengths(padded, words.lengths + pad_lengths), width
    )

    hashes = mix64(shingles.values).view(np.int64)
    for start, end in pairwise(shingles.offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[shingles.offsets] = True
    return Ragged(hashes, shingles.offsets).where(is_first[:-1])


def compare_tiles(
    left: Ragged, right: Ragged | None, similarity: Similarity, spanning: bool
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(left_row, right_row, overlap)`` for similar sets; self-join if ``right`` is None.

    Each bit that differs between two signatures implies a shingle present in only one set, which
    gives an upper bound on the overlap. Only pairs that pass this filter are intersected. With
    ``spanning``, pairs already in the same connected component are skipped.
    """
    is_self_join = right is None
    right = left if is_self_join else right
    left_sizes = left.lengths
    right_sizes = right.lengths
    n_bits = 64 * -(
        -BITS_PER_SHINGLE * int(max(left_sizes.max(), right_sizes.max())) // 64
    )
    left_bitmaps = _bitmap_signatures(left, n_bits)
    right_bitmaps = left_bitmaps if is_self_join else _bitmap_signatures(right, n_bits)
    labels = np.arange(len(left) if is_self_join else len(left) + len(right))
    right_labels = labels[-len(right) :]

    for row in range(len(left)):
        candidates = np.flatnonzero(
            right_labels[: row if is_self_join else None] != labels[row]
        )
        size_sums = left_sizes[row] + right_sizes[candidates]
        hamming = np.bitwise_count(left_bitmaps[row] ^ right_bitmaps[candidates]).sum(
            1, np.int64
        )
        for candidate in candidates[
            similarity.links((size_sums - hamming) // 2, size_sums)
        ].tolist():
            if right_labels[candidate] == labels[row]:
                continue
            overlap = _overlap(left[row], right[candidate])
            if similarity.links(overlap, left_sizes[row] + right_sizes[candidate]):
                yield row, candidate, overlap
                if spanning:
                    labels[labels == right_labels[candidate]] = labels[row]


def _bitmap_signatures(sets: Ragged, n_bits: int) -> np.ndarray:
    """Build an XOR bitmap per set. Each shingle flips one bit, so shared shingles cancel out."""
    flips = np.bincount(
        sets.owners() * n_bits + sets.values % n_bits, minlength=len(sets) * n_bits
    )
    return (
        np.packbits(flips.astype(np.uint8) & 1).view(np.uint64).reshape(len(sets), -1)
    )


def _overlap(one: np.ndarray, other: np.ndarray) -> int:
    return int(
        np.count_nonzero(other.take(other.searchsorted(one), mode="clip") == one)
    )
