"""Remove all occurrences of long duplicate word sequences from a corpus using suffix automata.

The corpus is matched against itself. One suffix automaton is built per shard of
:mod:`pitledger.llm.excerpts`, and each document excerpt is streamed through the only automaton that
can contain its windows. Matching statistics at or above the threshold mark the spans to remove.

The automata are broadcast if the measured reference size is small. Otherwise, the excerpts are
shuffled to the tasks that build the automata, so no machine holds more than one shard. Both
strategies produce the same result.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.llm import documents, excerpts, tasks
from pitledger.llm.ragged import Ragged, span_mask, concat_ranges
from pitledger.llm.suffix_automaton import SuffixAutomaton
from pitledger.llm.words import find_word_bounds, hash_words
from pitledger.storage.scratch import materialise, releasing_steps

MIN_WORDS = 35

# Building an automaton takes about 500 bytes of memory per word in the shard.
SHARD_WORDS = 1 << 16

# Caps the broadcast automata at about 70 MB.
MAX_BROADCAST_WORDS = 1 << 20

_AUTOMATON_SCHEMA = """
    shard bigint, alphabet array<bigint>, move_keys array<bigint>, move_targets array<int>,
    links array<int>, longest array<int>, longest_repeated array<int>
"""


def find_repeated_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    shard_words: int = SHARD_WORDS,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Add ``spans``: the maximal word ranges of each ``text`` covered by repeated windows.

    A window of ``min_words`` words is repeated if the same word sequence, ignoring whitespace
    differences, starts at any other position in any text. All occurrences are marked, including
    the first. Words are compared by 64-bit hash. Spans are sorted, zero-based word index ranges
    from ``start`` (inclusive) to ``end`` (exclusive).

    Each input row is a separate document and produces one output row, even if its ``doc_id`` is
    null or duplicated, so duplicate rows match each other. Null, empty and short texts have no
    spans, and long texts are searched in full. Other columns pass through, but an existing
    ``spans`` column is replaced.
    """
    with tasks.dropping_shuffle_files(docs.sparkSession):
        spans_df = _find_spans(docs, min_words, shard_words, max_broadcast_words)
    return excerpts.with_spans(docs, spans_df)


def remove_repeated_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, **kwargs: int
) -> DataFrame:
    """Run :func:`find_repeated_spans` and remove the words in those spans from ``text``.

    The remaining words are joined by single spaces, and null text stays null. ``n_words`` holds
    the original word count and replaces any existing column of that name.
    """
    docs_with_spans = find_repeated_spans(docs, min_words, **kwargs)
    result_type = "struct<kept: binary, n_words: bigint>"
    result = tasks.apply_text_kernel(
        _remove_spans, result_type, documents.utf8("text"), F.col("spans")
    )
    retained_text = F.when(F.isnotnull("text"), result["kept"].cast("string"))
    return docs_with_spans.withColumns(
        {"text": retained_text, "n_words": result["n_words"]}
    )


@releasing_steps
def _find_spans(
    docs: DataFrame, min_words: int, shard_words: int, max_broadcast_words: int
) -> DataFrame:
    window_config = excerpts.WindowConfig(
        _hash_words, np.int64, min_words, -(-min_words // 5)
    )
    shards = excerpts.shard_excerpts(docs, window_config, shard_words)
    if shards.symbols > max_broadcast_words:
        return excerpts.merge_spans(
            shards.search(partial(_match_shard, length=min_words))
        )

    automata = docs.sparkSession.sparkContext.broadcast(_collect_automata(shards))
    matches_df = shards.scan(
        lambda texts, shard_ids: _match(texts, shard_ids, automata.value, min_words)
    )
    spans_df = materialise(excerpts.merge_spans(matches_df))
    automata.destroy()
    return spans_df


def _hash_words(texts: Ragged) -> Ragged:
    hashes = hash_words(texts)
    return Ragged(hashes.values.view(np.int64), hashes.offsets)


def _collect_automata(shards: excerpts.Shards) -> dict[int, SuffixAutomaton]:
    def build_automaton(shard: pa.Table) -> pa.Table:
        reference = Ragged.from_binary(shard["excerpt"], np.int64)
        automaton = SuffixAutomaton.build(reference, shard["copies"].to_numpy())
        arrays = {name: [array] for name, array in vars(automaton).items()}
        return pa.table({"shard": shard["shard"][:1]} | arrays)

    table = tasks.map_groups(
        shards.distinct(), "shard", build_automaton, _AUTOMATON_SCHEMA
    ).toArrow()
    shard_ids, *fields = table.columns
    return {
        shard_id.as_py(): SuffixAutomaton(
            *(array.values.to_numpy() for array in arrays)
        )
        for shard_id, *arrays in zip(shard_ids, *fields)
    }


def _match(
    texts: Ragged,
    shard_ids: np.ndarray,
    automata: dict[int, SuffixAutomaton],
    length: int,
) -> np.ndarray:
    match_lengths = np.zeros(len(texts.values), np.int64)
    for shard_id in np.unique(shard_ids):
        ranges = (
            texts.offsets[:-1][shard_ids == shard_id],
            texts.lengths[shard_ids == shard_id],
        )
        matches = automata[shard_id].matching_statistics(
            texts.slices(*ranges), repeated_only=True
        )
        match_lengths[concat_ranges(*ranges)] = matches
    return _window_starts(match_lengths, length)


def _match_shard(texts: Ragged, copies: np.ndarray, length: int) -> np.ndarray:
    automaton = SuffixAutomaton.build(texts, copies)
    return _window_starts(
        automaton.matching_statistics(texts, repeated_only=True), length
    )


def _window_starts(match_lengths: np.ndarray, length: int) -> np.ndarray:
    return np.flatnonzero(match_lengths >= length) - length + 1


def _remove_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    texts = Ragged.from_binary(text)
    word_starts, ends = find_word_bounds(texts)
    keep_mask = ~span_mask(*excerpts.span_bounds(spans, word_starts), len(ends))
    starts = word_starts.where(keep_mask)
    ends = ends[keep_mask]
    word_bytes = texts.values[span_mask(starts.values, ends, len(texts.values))]
    retained_words = Ragged.of_lengths(word_bytes, ends - starts.values).to_binary()
    words_by_text = pa.ListArray.from_arrays(
        pa.array(starts.offsets, pa.int32()), retained_words
    )
    retained_text = pc.binary_join(words_by_text, pa.scalar(b" "))
    return pa.StructArray.from_arrays(
        [retained_text, word_starts.lengths], ["kept", "n_words"]
    )
