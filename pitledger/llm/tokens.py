"""Encode text to token ids and offsets, and decode it, using a ``tokenizers`` vocabulary file."""

import os
import string
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from pitledger.errors import PitledgerError
from pitledger.llm.ragged import Ragged
from pitledger.llm.words import is_continuation

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Size of the per-worker token id cache for short segments; fits about a million entries.
WORD_CACHE_BYTES = 40 << 20
_MAX_CACHED_WORD_BYTES = 48

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# Split positions for a pair of adjacent bytes: between them, or before the first.
_BETWEEN, _BEFORE = 1, 2


def vocabulary_path(path: str | None = None) -> str:
    """Return ``path`` or the default in ``TOKENIZER_DIR``. The file must exist on executors too."""
    if path:
        return str(path)
    if "TOKENIZER_DIR" not in os.environ:
        raise PitledgerError("pass the path of a vocabulary file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


@lru_cache(maxsize=2)
def load_tokenizer(path: str, special_tokens: tuple[str, ...] = ()) -> Tokenizer:
    """Load a tokenizer from a file with truncation and padding disabled. Cached per process."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens(list(special_tokens))
    return tokenizer


class Encoder:
    """Caching tokenizer wrapper that produces the same ids but encodes each distinct word once.

    A byte-level tokenizer always starts a new token at certain boundaries, such as the space before
    a word and the punctuation after it, and tokenizes each side independently. Texts are split into
    segments at those boundaries. For other tokenizers, each text is a single segment.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._cuts = _build_split_table(tokenizer).ravel()
        self._remembered = pa.schema(
            {"stretch": pa.binary(), "ids": pa.binary()}
        ).empty_table()

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each UTF-8 text as uint32 token ids, without adding special tokens."""
        data = texts.values
        splits = np.zeros(len(data) + 1, np.uint8)
        splits[1:-1] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        splits[texts.offsets] = _BETWEEN
        bounds = np.flatnonzero((splits == _BETWEEN) | (np.roll(splits, -1) == _BEFORE))

        segments = Ragged(texts.values, bounds).to_binary().dictionary_encode()
        ids = Ragged.from_binary(
            self._ids(segments.dictionary).take(segments.indices), "<u4"
        )
        return Ragged(ids.values, ids.offsets[np.searchsorted(bounds, texts.offsets)])

    def encode_with_offsets(self, texts: pa.StringArray) -> tuple[Ragged, np.ndarray]:
        """Return each text's token ids and each token's character span in the concatenated texts.

        A token that covers only part of a multi-byte character spans the whole character.
        """
        if (token_bytes := _get_token_bytes(self._tokenizer)) is None:
            return self._run_with_offsets(texts.to_pylist())
        text_bytes = Ragged.from_binary(texts)
        ids = self.encode(text_bytes)
        sizes = pc.binary_length(token_bytes).to_numpy().take(ids.values)
        ends = np.cumsum(sizes)
        mid_char = np.flatnonzero(is_continuation(text_bytes.values))
        starts = ends - sizes
        spans = starts - mid_char.searchsorted(
            starts, "right"
        ), ends - mid_char.searchsorted(ends)
        return ids, np.column_stack(spans)

    def _run_with_offsets(self, texts: list[str]) -> tuple[Ragged, np.ndarray]:
        ids, spans, lengths, position = [], [], [], 0
        for text in texts:
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids += encoding.ids
            spans += [
                (position + start, position + end) for start, end in encoding.offsets
            ]
            lengths.append(len(encoding))
            position += len(text)
        spans = np.array(spans, np.int64).reshape(-1, 2)
        return Ragged.of_lengths(np.array(ids, "<u4"), lengths), spans

    def _ids(self, unique_segments: pa.Array) -> pa.Array:
        """Encode segments via the cache. It never evicts, since frequent words appear early."""
        indices = pc.index_in(self._remembered["stretch"], unique_segments)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(unique_segments)), hits)
        uncached = unique_segments.take(misses)
        ids = [
            self._run(segment) for segment in uncached.to_numpy(zero_copy_only=False)
        ]
        new_rows = pa.table([uncached, ids], schema=self._remembered.schema)
        encoded = pa.concat_tables(
            [self._remembered.filter(indices.is_valid()), new_rows]
        )

        if self._remembered.nbytes < WORD_CACHE_BYTES:
            cacheable = pc.less_equal(
                pc.binary_length(new_rows["stretch"]), _MAX_CACHED_WORD_BYTES
            )
            cache = pa.concat_tables([self._remembered, new_rows.filter(cacheable)])
            self._remembered = (
                cache.combine_chunks() if cache["ids"].num_chunks > 99 else cache
            )
        return encoded["ids"].combine_chunks().take(np.argsort(np.r_[hits, misses]))

    def _run(self, segment: bytes) -> bytes:
        ids = self._tokenizer.encode(
            segment.decode(errors="replace"), add_special_tokens=False
        ).ids
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def load_encoder(
    path: str, job: str = "", special_tokens: tuple[str, ...] = ()
) -> Encoder:
    """Return the per-process encoder. Its cache is reused across tasks until ``job`` changes."""
    return Encoder(load_tokenizer(path, special_tokens))


def decode(tokenizer: Tokenizer, ids: Ragged) -> list[str]:
    """Decode each row of token ids, keeping special tokens. Invalid UTF-8 becomes U+FFFD."""
    if (token_bytes := _get_token_bytes(tokenizer)) is None:
        return tokenizer.decode_batch(
            ids.to_list().to_pylist(), skip_special_tokens=False
        )
    tokens = Ragged.from_binary(token_bytes.take(ids.values))
    texts = Ragged(tokens.values, tokens.offsets[ids.offsets]).to_binary()
    return [text.decode(errors="replace") for text in texts.to_pylist()]


@lru_cache(maxsize=2)
def _get_token_bytes(tokenizer: Tokenizer) -> pa.Array | None:
    """Return the bytes for each id, or None if the tokenizer is not a lossless byte-level BPE."""
    model = tokenizer.model
    alphabet = set(pre_tokenizers.ByteLevel.alphabet())
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    if (
        not _is_lossless_byte_level(tokenizer)
        or not isinstance(model, models.BPE)
        or model.continuing_subword_prefix
        or model.end_of_word_suffix
        or not alphabet <= vocabulary.keys()
    ):
        return None

    # Byte-level BPE maps printable bytes to themselves and the rest to code points from U+0100.
    unprintable = dict(
        enumerate((byte for byte in range(256) if chr(byte) not in alphabet), 256)
    )
    by_id = {
        id_: word.translate(unprintable).encode("latin-1")
        for word, id_ in vocabulary.items()
    }
    for id_, token in tokenizer.get_added_tokens_decoder().items():
        by_id[id_] = token.content.encode()
    return pa.array([by_id.get(id_, b"") for id_ in range(max(by_id) + 1)], pa.binary())


def _is_lossless_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is byte-level and never adds, changes or drops input bytes."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and not pre_tokenizer.add_prefix_space
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )


def _build_split_table(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table of safe splits per byte pair: ``_BETWEEN``, ``_BEFORE`` or 0 (none)."""
    splits = np.zeros((256, 256), np.uint8)
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        not _is_lossless_byte_level(tokenizer)
        or not tokenizer.pre_tokenizer.use_regex
        or any(token.single_word or " " in token.content for token in added_tokens)
    ):
        return splits

    alphanumeric = string.ascii_letters + string.digits
    punctuation = string.punctuation
    for left, right in (alphanumeric, punctuation), (
        alphanumeric + punctuation,
        string.whitespace,
    ):
        splits[np.ix_(list(left.encode()), list(right.encode()))] = _BETWEEN
    splits[
        0x20,
        [byte for byte in range(0x21, 0x100) if byte not in _WHITESPACE_LEAD_BYTES],
    ] = _BEFORE
    for token in added_tokens:
        token_bytes = list(f" {token.content}".encode())
        splits[token_bytes[:-1], token_bytes[1:]] = 0
    return splits
