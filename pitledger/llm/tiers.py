"""Sequence packing of one document pool into multiple context-length tiers.

Based on Yao et al., "Hierarchical balance packing: towards efficient supervised fine-tuning for
long-context LLM".
"""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple


class Piece(NamedTuple):
    """A span of ``length`` tokens at offset ``start`` in the document with index ``document``."""

    length: int
    document: int
    start: int

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split this piece into its first ``length`` tokens and the remainder."""
        remainder = Piece(self.length - length, self.document, self.start + length)
        return Piece(length, self.document, self.start), remainder


def pack_tiers(
    lengths: Iterable[int], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Pack documents with the given positive token counts into sequences, keyed by tier.

    Each document goes to the smallest tier that fits it; oversized documents are split into full
    windows and a remainder. Tiers are packed longest first using best-fit decreasing, with gaps
    filled from shorter tiers. All sequences are full, except at most one in the shortest tier.
    """
    pool = [Piece(length, doc_idx, 0) for doc_idx, length in enumerate(lengths)]
    sizes = sorted(set(tiers), reverse=True)
    packed = {}
    for size, next_size in zip(sizes, [*sizes[1:], 0]):
        pool = sorted(
            window for piece in pool for window in _split_into_windows(piece, size)
        )
        tier_start = bisect_left(pool, (next_size + 1,))
        tier_pieces, pool = pool[tier_start:], pool[:tier_start]
        packed[size] = _fill_gaps(_pack_best_fit(tier_pieces, size), pool, size)
        if next_size and packed[size] and _count_tokens(packed[size][-1]) < size:
            pool += packed[size].pop()
    if pool:
        packed[sizes[-1]].append(pool)
    return packed


def balance_steps(
    sequences: list[list[Piece]], batch_size: int
) -> Iterator[tuple[list[Piece], ...]]:
    """Batch sequences with similar attention cost to reduce device idle time in a training step."""
    return batched(sorted(sequences, key=attention_cost, reverse=True), batch_size)


def attention_cost(sequence: list[Piece]) -> int:
    """Count the attention token pairs in a sequence, assuming no attention across pieces."""
    return sum(piece.length**2 for piece in sequence)


def _count_tokens(sequence: list[Piece]) -> int:
    return sum(piece.length for piece in sequence)


def _split_into_windows(piece: Piece, size: int) -> Iterator[Piece]:
    while piece.length > size:
        window, piece = piece.cut(size)
        yield window
    yield piece


def _pack_best_fit(sorted_pieces: list[Piece], size: int) -> list[list[Piece]]:
    """Pack pieces (sorted ascending) using best-fit decreasing. Return sequences fullest first."""
    sequences, gaps = [], []
    for piece in reversed(sorted_pieces):
        gap_idx = bisect_left(gaps, (piece.length,))
        if gap_idx == len(gaps):
            gaps.append((size, len(sequences)))
            sequences.append([])
        gap, seq_idx = gaps.pop(gap_idx)
        sequences[seq_idx].append(piece)
        insort(gaps, (gap - piece.length, seq_idx))
    return [sequences[seq_idx] for _, seq_idx in gaps]


def _fill_gaps(
    sequences: list[list[Piece]], pool: list[Piece], size: int
) -> list[list[Piece]]:
    """Fill gaps with the longest pieces that fit from sorted ``pool``, splitting only if none fits.

    When the pool is empty, the least full sequence is unpacked to refill it.
    """
    pending, filled = deque(sequences), []
    while pending:
        sequence = pending.popleft()
        gap = size - _count_tokens(sequence)
        while gap and (pool or pending):
            if not pool:
                pool += sorted(pending.pop())
            piece = pool.pop(max(bisect_left(pool, (gap + 1,)) - 1, 0))
            if piece.length > gap:
                piece, remainder = piece.cut(gap)
                insort(pool, remainder)
            sequence.append(piece)
            gap -= piece.length
        filled.append(sequence)
    return filled
