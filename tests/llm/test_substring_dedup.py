import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitledger.llm import substring_dedup
from pitledger.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    to_ragged_array,
    repeated_spans_by_brute_force,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import rows

STRINGS = st.text("abc", max_size=14).map(str.encode)
REFERENCES = st.lists(st.tuples(STRINGS, st.integers(1, 2)), max_size=4)


@settings(deadline=None, max_examples=300)
@given(REFERENCES, st.lists(STRINGS), st.booleans())
def test_matching_statistics_match_brute_force(reference, texts, repeated_only):
    def count_occurrences(substring: bytes) -> int:
        return sum(
            n
            for row, n in reference
            for start in range(len(row))
            if row.startswith(substring, start)
        )

    def get_longest_match_length(text: bytes) -> int:
        match_lengths = (
            len(text) - start
            for start in range(len(text))
            if count_occurrences(text[start:]) > repeated_only
        )
        return next(match_lengths, 0)

    copy_counts = np.array([n for _, n in reference], np.int64)
    automaton = SuffixAutomaton.build(
        to_ragged_array([row for row, _ in reference]), copy_counts
    )
    expected = [
        get_longest_match_length(text[: end + 1])
        for text in texts
        for end in range(len(text))
    ]
    assert (
        automaton.matching_statistics(to_ragged_array(texts), repeated_only).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "max_broadcast_words", [0, 1 << 20], ids=["routed", "broadcast"]
)
def test_spans_match_brute_force_on_edge_cases(spark, max_broadcast_words):
    passage = generate_text(35, seed=1)
    article = generate_text(400, seed=2)
    below_threshold = generate_text(34, seed=3)
    texts = [
        None,
        "",
        " \n",
        article,
        article,
        replace_random_words(article, 5, seed=4),
        passage.upper(),
        passage.replace(" ", "\t\r\n"),
        f"a {below_threshold} b",
        f"c {below_threshold} d",
        "z " * 35,
        "y " * 36,
        "tick tock " * 300,
        f"{generate_text(40_000, 5)} {passage} {generate_text(5000, 6)}",
        *(
            f"{generate_text(40, n)} {passage} {generate_text(40, n + 100)}"
            for n in range(10, 70)
        ),
    ]
    docs = documents(spark, texts, ids=[None, None, 1, 1, 1, *range(5, len(texts))])
    actual = substring_dedup.find_repeated_spans(
        docs, 35, 1000, max_broadcast_words
    ).collect()
    expected = repeated_spans_by_brute_force([words_of(row.text) for row in actual], 35)
    assert len(actual) == len(texts)
    assert [row.spans for row in actual] == expected


def test_removal_joins_remaining_words_and_preserves_other_columns_and_nulls(spark):
    texts = [" é\ta b  c\nd ", "a b c", None, "x\u00a0y"]
    docs = with_conflicting_columns(documents(spark, texts), "n_words", "spans")
    deduplicated_df = substring_dedup.remove_repeated_spans(docs, 3)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "text", "n_words", "row") == [
        (0, "é d", 5, "mine"),
        (1, "", 3, "mine"),
        (2, None, 0, "mine"),
        (3, "x\u00a0y", 1, "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert substring_dedup.remove_repeated_spans(documents(spark, [])).collect() == []
