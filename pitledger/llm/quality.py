"""Filter documents by quality using two heuristic rules and a supervised classifier.

The classifier is a logistic regression on the relative frequencies of hashed word and character
n-grams. It is fitted on a bounded sample. Scoring makes a single pass over each full text, in
Arrow batches, and requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.llm import documents, tasks, words
from pitledger.llm.logistic import SparseRows, fit_calibrated, sigmoid
from pitledger.llm.ragged import Ragged, span_mask
from pitledger.storage.scratch import materialise, release

# Base rules: a text fails if it has too few words, or too many of them are in repeated windows.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW_WORDS = 5

SYMBOLS = b"#*$%&|<>"

MIN_PROBABILITY = 0.5
MAX_TRAINING_ROWS = 3000

WORD_NGRAMS = (1, 2)
CHARACTER_NGRAMS = (2, 3)
FEATURE_BITS = 17
PENALTY = 1e-6

_VERDICT_FIELDS = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "base_failed": "boolean",
    "kept": "boolean",
    "probability": "double",
}
VERDICT_COLUMNS = tuple(_VERDICT_FIELDS)

_BLOCK_SCHEMA = """
    block bigint, good array<boolean>, lengths array<int>, features binary, amounts binary
"""


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression weights for ``2 ** FEATURE_BITS`` hashed features, plus a bias (1 MB)."""

    weights: np.ndarray
    bias: float

    def probabilities(self, texts: Ragged, word_hashes: Ragged) -> np.ndarray:
        """Predict the probability that each text is labelled good."""
        margins = np.full(len(texts), self.bias)
        for ngrams in _hash_ngram_features(texts, word_hashes):
            weight_sums = ngrams.sums(self.weights.take(ngrams.values), np.float64)
            margins += weight_sums / np.maximum(ngrams.lengths, 1)
        return sigmoid(margins)


def train(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit the classifier on at most ``max_rows`` documents, sampled by ``doc_id`` hash.

    ``labels`` maps ``doc_id`` to ``quality``: 1 for good and 0 for bad. Labels with a null in
    either column are ignored, and the minimum is used if an id has several. Texts that fail the
    base rules are excluded, since they are rejected regardless of their score. With no labels, the
    classifier accepts every text.
    """
    sampled_labels_df = materialise(
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    sample_df = (
        docs.select("doc_id", documents.utf8("text").alias("text"))
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy(F.xxhash64("doc_id").alias("draw"), "good")
        .agg(F.min("text").alias("text"))
        .withColumn("block", F.pmod("draw", F.lit(max_rows // 256 + 1)))
    )
    table = tasks.map_groups(
        sample_df, "block", _build_training_block, _BLOCK_SCHEMA
    ).toArrow()
    release(sampled_labels_df)

    blocks, targets = [], []
    for row in np.argsort(table["block"].to_numpy()):
        feature_indices = np.frombuffer(table["features"][row].as_buffer(), np.int32)
        feature_values = np.frombuffer(table["amounts"][row].as_buffer(), np.float32)
        lengths = table["lengths"][row].values.to_numpy()
        blocks.append(
            SparseRows(Ragged.of_lengths(feature_indices, lengths), feature_values)
        )
        targets += table["good"][row].as_py()
    return QualityModel(
        *fit_calibrated(blocks, np.array(targets, bool), 1 << FEATURE_BITS, PENALTY)
    )


def score_documents(
    docs: DataFrame, model: QualityModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Score each ``text`` and add the :data:`VERDICT_COLUMNS`, replacing any that already exist.

    The count columns cover words, characters in words, :data:`SYMBOLS`, non-blank lines that
    duplicate an earlier line, and words in windows that repeat within the text. The rest report
    whether the text fails the base rules, whether it is kept, and the ``probability`` that it is
    good. The probability threshold is inclusive. Null text is treated as empty and fails;
    duplicate rows get identical results.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(text: pa.Array) -> pa.Array:
        texts = Ragged.from_binary(text)
        hashes = words.hash_words(texts)
        n_repeated = _count_repeated_words(hashes)
        base_failed = _fails_base_rules(hashes.lengths, n_repeated)
        probabilities = broadcast_model.value.probabilities(texts, hashes)
        columns = [
            hashes.lengths,
            texts.sums(
                ~words.is_space(texts.values) & ~words.is_continuation(texts.values)
            ),
            texts.sums(np.isin(np.arange(256), list(SYMBOLS)).take(texts.values)),
            np.array(
                [_count_duplicate_lines(content) for content in text.to_pylist()],
                np.int64,
            ),
            n_repeated,
            base_failed,
            ~base_failed & (probabilities >= min_probability),
            probabilities,
        ]
        return pa.StructArray.from_arrays(columns, VERDICT_COLUMNS)

    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in _VERDICT_FIELDS.items()
    )
    verdict = tasks.apply_text_kernel(
        score_batch, f"struct<{fields}>", documents.utf8("text")
    )
    scored_df = (
        docs.drop(*VERDICT_COLUMNS)
        .select(F.struct("*"), verdict)
        .toDF("row", "verdict")
    )
    return scored_df.select("row.*", "verdict.*")


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return the rows that :func:`score_documents` marks as kept, with only the input columns."""
    scored_df = score_documents(
        docs.select(F.struct("*").alias("document"), "text"), model, min_probability
    )
    return scored_df.where("kept").select("document.*")


def _fails_base_rules(n_words: np.ndarray, n_repeated: np.ndarray) -> np.ndarray:
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(hashes: Ragged) -> np.ndarray:
    """Count the words covered by windows that repeat within each text.

    Window hashes are salted with the row index, so a single sort handles all texts.
    """
    starts = np.flatnonzero(hashes.room() >= REPEAT_WINDOW_WORDS)
    windows = words.hash_ngrams(hashes, REPEAT_WINDOW_WORDS)
    salted = windows.values + np.repeat(
        words.mix64(np.arange(len(hashes))), windows.lengths
    )
    order = np.argsort(salted)
    duplicates = np.flatnonzero(np.diff(salted[order]) == 0)
    starts = starts[np.union1d(order[duplicates], order[duplicates + 1])]
    return hashes.sums(
        span_mask(starts, starts + REPEAT_WINDOW_WORDS, len(hashes.values))
    )


def _hash_ngram_features(texts: Ragged, word_hashes: Ragged) -> Iterator[Ragged]:
    """Yield the hashed feature indices of every text, one array per n-gram type."""
    for symbols, widths in (word_hashes, WORD_NGRAMS), (
        words.characters(texts),
        CHARACTER_NGRAMS,
    ):
        for width in widths:
            hashes = words.hash_ngrams(symbols, width)
            yield Ragged(
                (hashes.values >> 64 - FEATURE_BITS).view(np.int64), hashes.offsets
            )


def _build_training_block(sample: pa.Table) -> pa.Table:
    """Vectorise a few hundred labelled texts into a single row, in deterministic order."""
    targets = []
    lengths = []
    feature_indices = []
    feature_values = []
    for batch in tasks.split_batch(
        sample.sort_by("draw").combine_chunks().to_batches()[0], "text"
    ):
        hashes = words.hash_words(Ragged.from_binary(batch["text"]))
        batch = batch.filter(
            ~_fails_base_rules(hashes.lengths, _count_repeated_words(hashes))
        )
        texts = Ragged.from_binary(batch["text"])
        ngram_groups = list(_hash_ngram_features(texts, words.hash_words(texts)))
        keys = np.concatenate(
            [g.owners() << FEATURE_BITS | g.values for g in ngram_groups]
        )
        frequencies = np.concatenate(
            [1 / np.repeat(g.lengths, g.lengths) for g in ngram_groups]
        )
        keys, inverse = np.unique(keys, return_inverse=True)
        rows, columns = np.divmod(keys, 1 << FEATURE_BITS)
        targets += batch["good"].to_pylist()
        lengths += np.bincount(rows, minlength=len(batch)).tolist()
        feature_indices.append(columns.astype(np.int32))
        feature_values.append(np.bincount(inverse, frequencies).astype(np.float32))
    return pa.table(
        {
            "block": sample["block"][:1],
            "good": pa.array([targets], pa.list_(pa.bool_())),
            "lengths": pa.array([lengths], pa.list_(pa.int32())),
            "features": [b"".join(feature_indices)],
            "amounts": [b"".join(feature_values)],
        }
    )
