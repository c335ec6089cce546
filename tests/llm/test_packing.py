from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitledger.llm import packing, tiers
from pitledger.llm.tiers import Piece
from pitledger.llm.tokens import Encoder, load_encoder, vocabulary_path
from pitledger.tables import read_table
from tests.llm.corpus import (
    documents,
    generate_text,
    to_ragged_array,
    with_conflicting_columns,
)
from tests.support.compare import rows
from tests.support.plans import get_physical_plan

EDGE_CASE_FRAGMENTS = [
    *"a7é語я!'\x1c \n\u00a0\u2003",
    "  ",
    "'s",
    "<|",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path())


def unpack_token_ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


def assert_contiguous(pieces: list[tuple[int, int]]) -> int:
    """Assert that the (start, length) pairs are contiguous from 0 and return the end offset."""
    starts, lengths = zip(*sorted(pieces))
    *expected_starts, end = accumulate(lengths, initial=0)
    assert list(starts) == expected_starts and min(lengths) > 0
    return end


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    ids = load_encoder(vocabulary_path()).encode(
        to_ragged_array([text.encode() for text in texts])
    )
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[row].tolist() for row in range(len(texts))] == expected


def test_encoder_falls_back_to_full_text_for_multi_word_tokens():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    tokenizer.add_tokens(["open pit"])
    ids = Encoder(tokenizer).encode(to_ragged_array([b"an open pit"]))
    assert (
        ids[0].tolist() == tokenizer.encode("an open pit", add_special_tokens=False).ids
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 150)))
def test_packs_each_token_once_with_at_most_one_partial_sequence(lengths):
    by_document = defaultdict(list)
    partial_sequences = []
    for size, sequences in tiers.pack_tiers(lengths, [4, 16, 64]).items():
        for sequence in sequences:
            token_count = sum(piece.length for piece in sequence)
            partial_sequences += [(size, token_count < size)] * (token_count != size)
            for length, document, start in sequence:
                by_document[document].append((start, length))
    assert [
        assert_contiguous(by_document[doc_index]) for doc_index in range(len(lengths))
    ] == lengths
    assert partial_sequences in ([], [(4, True)])


def test_fills_gaps_in_long_sequences_with_unsplit_short_documents():
    assert tiers.pack_tiers([13, 9, 5, 3, 2, 2, 2], [4, 16]) == {
        16: [
            [Piece(9, 1, 0), Piece(5, 2, 0), Piece(2, 6, 0)],
            [Piece(13, 0, 0), Piece(3, 3, 0)],
        ],
        4: [[Piece(2, 5, 0), Piece(2, 4, 0)]],
    }


def test_documents_can_be_reconstructed_from_packed_pieces(spark, tokenizer):
    texts = [None, "", "".join(EDGE_CASE_FRAGMENTS), generate_text(30_000)]
    texts += [generate_text(seed * 7 % 300, seed) for seed in range(300)]
    docs = with_conflicting_columns(documents(spark, texts), "ids", "length")
    packed_df = packing.pack(docs, step_tokens=4096, pool_bytes=300_000)
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    costs_by_step = defaultdict(Counter)
    for piece in packed_df.orderBy("start").collect():
        by_document[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id, piece.tier].append((piece.offset, piece.length))
        costs_by_step[piece.step_id, piece.tier][piece.sequence_id] += piece.length**2

    for doc_id, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = by_document[doc_id]
        assert unpack_token_ids(b"".join(piece.ids for piece in pieces)) == expected
        assert assert_contiguous(
            [(piece.start, piece.length) for piece in pieces]
        ) == len(expected)
        assert {piece.doc_tokens for piece in pieces} == {len(expected)}

    padding_lengths = [
        tier - assert_contiguous(pieces) for (_, tier), pieces in by_sequence.items()
    ]
    assert min(padding_lengths) == 0 and np.count_nonzero(padding_lengths) <= 3
    assert {tier for _, tier in by_sequence} >= {512, 2048}
    for ((step, tier), costs), (next_key, next_costs) in pairwise(
        sorted(costs_by_step.items())
    ):
        if next_key == (step + 1, tier):
            assert len(costs) * tier == 4096 and min(costs.values()) >= max(
                next_costs.values()
            )

    rerun_df = packing.pack(docs.coalesce(1), step_tokens=4096, pool_bytes=300_000)
    assert rows(rerun_df) == rows(packed_df)


def test_duplicate_rows_are_all_packed_and_distributed_across_pools(spark):
    docs = documents(spark, ["a b c"] * 300, ids=[None] * 300)
    pieces = packing.pack(docs, tiers=[8], pool_bytes=2000).collect()
    assert sum(piece.length for piece in pieces) == 300 * 4
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 5


def test_sequences_are_assembled_in_order_and_padded(spark):
    packed_df = packing.pack(documents(spark, ["a b", None]), tiers=[6])
    (sequence,) = packing.assemble(packed_df, pad_id=258).collect()
    assert (sequence.lengths, unpack_token_ids(sequence.ids)) == (
        [3, 1],
        [64, 275, 1, 1, 258, 258],
    )


def test_empty_input_returns_no_rows(spark):
    assert packing.pack(documents(spark, [])).collect() == []


def test_pack_shuffles_text_once_and_never_shuffles_token_ids(spark, data_dir):
    packed_df = packing.pack(read_table(spark, data_dir / "sf0.1", "documents"))
    downstream_plan, upstream_plan = get_physical_plan(packed_df).split(
        "FlatMapGroupsInArrow"
    )
    assert (downstream_plan.count("Exchange"), upstream_plan.count("Exchange")) == (
        0,
        1,
    )
