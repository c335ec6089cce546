"""Helpers for building small test corpora. All text is synthetic, with deliberate edge cases."""

from collections import Counter
from collections.abc import Sequence
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pitledger.llm.ragged import Ragged

_SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "é", "ßa", "vor", "ni", "語"]

# Names that the operators use for their internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row id_hash text_hash size start end shard anchor node left taken pool running total verdict"
    " document page payload content cell a.`b`"
).split()


def generate_text(n_words: int, seed: int = 0) -> str:
    """Generate random text whose word 5-grams are unlikely to occur anywhere else."""
    rng = Random(seed)
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(n_words))


def replace_random_words(text: str, n_replacements: int, seed: int) -> str:
    """Replace ``n_replacements`` randomly chosen words in ``text`` with new ones."""
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Sequence[str | None], ids=None, **columns
) -> DataFrame:
    """Create a documents DataFrame, with IDs starting at 0 unless ``ids`` is provided."""
    table = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    table |= {name: pa.array(values, pa.string()) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(table)).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal or output columns."""
    names = [
        name
        for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
        if name not in df.columns
    ]
    return df.selectExpr(
        "*", *(f"'mine' AS `{name.replace('`', '``')}`" for name in names)
    )


def to_ragged_array(rows: Sequence[Sequence[int]], dtype=np.uint8) -> Ragged:
    """Convert byte strings or lists of numbers to the ragged array the kernels expect."""
    values = np.array([value for row in rows for value in row], dtype)
    return Ragged.of_lengths(values, np.array([len(row) for row in rows], np.int64))


def words_of(text: str | None) -> tuple[bytes, ...]:
    """Split text into words, encoding it first so that only ASCII whitespace is a delimiter."""
    return tuple((text or "").encode().split())


def repeated_spans_by_brute_force(
    sequences: Sequence[Sequence], length: int
) -> list[list[tuple]]:
    """Return each sequence's maximal spans covered by windows that occur more than once overall."""
    windows = [
        [row[i : i + length] for i in range(len(row) - length + 1)] for row in sequences
    ]
    counts = Counter(window for row in windows for window in row)
    result = []
    for row in windows:
        spans = []
        for start in (i for i, window in enumerate(row) if counts[window] > 1):
            span_start = spans.pop()[0] if spans and spans[-1][1] >= start else start
            spans.append((span_start, start + length))
        result.append(spans)
    return result
