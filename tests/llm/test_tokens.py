"""Compare token offsets and decoding with the reference tokenizer."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitledger.llm import tokens
from pitledger.llm.chat import DEFAULT_TEMPLATE
from pitledger.llm.ragged import Ragged

MARKERS = DEFAULT_TEMPLATE.markers
EDGE_CASE_FRAGMENTS = [
    *"a7é語я𝒵!'\\\0\x1c\x7f\xad \n\xa0\u2003",
    "  ",
    "'s",
    "<|",
    "<|endoftext|>",
    *MARKERS,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join), max_size=4
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def vocabulary(request) -> str:
    """Path to each test vocabulary: one is lossless, the other normalises case and whitespace."""
    return str(Path(tokens.vocabulary_path()).with_name(request.param))


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_ids_and_offsets_match_full_text_encoding(vocabulary, texts):
    tokenizer = tokens.load_tokenizer(vocabulary, MARKERS)
    encoder = tokens.load_encoder(vocabulary, special_tokens=MARKERS)
    ids, spans = encoder.encode_with_offsets(pa.array(texts, pa.string()))

    assert len(ids) == len(texts) and len(spans) == len(ids.values)
    for row, text in enumerate(texts):
        expected = tokenizer.encode(text, add_special_tokens=False)
        row_spans = Ragged(spans, ids.offsets)[row] - sum(map(len, texts[:row]))
        assert ids[row].tolist() == expected.ids
        assert list(map(tuple, row_spans.tolist())) == expected.offsets


@settings(deadline=None)
@given(st.data())
def test_decode_matches_tokenizer_for_arbitrary_ids(vocabulary, data):
    tokenizer = tokens.load_tokenizer(vocabulary, MARKERS)
    max_id = tokenizer.token_to_id(MARKERS[-1])
    id_strategy = (
        st.integers(0, 255) | st.integers(0, max_id) | st.integers(max_id - 4, max_id)
    )
    rows = data.draw(st.lists(st.lists(id_strategy, max_size=8), max_size=4))

    decoded = tokens.decode(
        tokenizer, Ragged.from_list(pa.array(rows, pa.list_(pa.int32())))
    )
    assert decoded == [tokenizer.decode(row, skip_special_tokens=False) for row in rows]
