"""Vectorised tokenisation and hashing of words and n-grams in UTF-8 texts.

A word is a maximal sequence of characters other than ASCII whitespace (space, and tab through
carriage return). Hashes are 64-bit and deterministic across processes.
"""

from collections.abc import Iterator

import numpy as np

from pitledger.llm.ragged import Ragged, span_mask, concat_ranges

SPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_SPACE_PATTERN = r"[^\x20\x09-\x0D]"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection where each output bit depends on every input bit."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def find_word_bounds(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return word offsets into ``texts.values``: the starts per text and a flat array of ends."""
    non_space = ~is_space(texts.values)
    continues_word = np.zeros(len(non_space) + 1, bool)
    continues_word[1:-1] = non_space[:-1] & non_space[1:]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(non_space & ~continues_word[:-1])
    ends = np.flatnonzero(non_space & ~continues_word[1:]) + 1
    return Ragged(starts, np.searchsorted(starts, texts.offsets)), ends


def hash_words(texts: Ragged) -> Ragged:
    """Return the hashes of each text's words, in order."""
    words, ends = find_word_bounds(texts)
    starts = words.values
    lengths = ends - words.values
    windows = uint64_windows(texts.values)

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(mix64(chunks) + remaining_bytes.astype(np.uint64))

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_chunks)
    offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(starts[word_idx] + offsets, lengths[word_idx] - offsets),
    )
    return Ragged(hashes, words.offsets)


def characters(texts: Ragged) -> Ragged:
    """Split each text into characters, packing each one's bytes into a little-endian integer."""
    is_lead_byte = ~is_continuation(texts.values)
    starts = np.flatnonzero(is_lead_byte)
    sizes = np.minimum(np.diff(starts, append=len(is_lead_byte)), 4)
    symbols = uint64_windows(texts.values)[starts] & _LOW_BYTE_MASKS[sizes]
    return Ragged(symbols, np.searchsorted(starts, texts.offsets))


def hash_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` symbols in O(log ``width``) passes."""
    hashes = symbols.astype(np.uint64)
    steps = list(doubling_steps(width))
    for step, multiplier in zip(steps, mix64(np.arange(len(steps))) | 3):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return hashes * _GOLDEN_GAMMA


def hash_ngrams(symbols: Ragged, width: int) -> Ragged:
    """Hash each row's n-grams of ``width`` symbols. Shorter rows produce no hashes."""
    hashes = hash_windows(symbols.values, width)
    counts = np.maximum(symbols.lengths - width + 1, 0)
    starts = symbols.offsets[:-1][counts > 0]
    in_row_mask = span_mask(starts, starts + counts[counts > 0], len(hashes))
    return Ragged.of_lengths(hashes[in_row_mask], counts)


def doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow single-symbol windows to ``width`` by pairwise merging."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        yield step
        current_width += step
