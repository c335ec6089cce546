"""End-to-end pipeline tests with synthetic low-quality text, duplicates and shared passages."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pitledger.storage.scratch import materialise
from pitledger.tables import read_table
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import rows

SHARED_PASSAGE = generate_text(60, seed=1000)
CLEAN_DOCS = {doc_id: generate_text(150, doc_id) for doc_id in range(30)} | {
    30: generate_text(20_000, 30)
}
SHARED_PASSAGE_DOCS = {
    doc_id: f"{generate_text(100, doc_id)} {SHARED_PASSAGE}" for doc_id in range(40, 44)
}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(80, doc_id).replace(" ", "### ") for doc_id in range(50, 62)
}
UNUSABLE_DOCS = {70: None, 71: "", 72: "again " * 100}
DUPLICATE_DOCS = {80: CLEAN_DOCS[1], 81: replace_random_words(CLEAN_DOCS[2], 1, seed=1)}
NULL_ID_TEXT = generate_text(90, seed=2000)


def write_tables(output_dir, records: list[tuple]) -> str:
    schema = {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
    docs = [
        {"doc_id": doc_id, "text": text, "source": ("a", "b", None)[(doc_id or 0) % 3]}
        | {"n_chars": text and len(text) or 0}
        for doc_id, text in records
    ]
    table = pa.Table.from_pylist(docs, pa.schema(schema | {"n_chars": "int64"}))
    labels = {
        "doc_id": [*CLEAN_DOCS, *LOW_QUALITY_DOCS],
        "quality": [1] * len(CLEAN_DOCS) + [0] * len(LOW_QUALITY_DOCS),
    }
    pq.write_table(table, output_dir / "documents.parquet")
    pq.write_table(pa.table(labels), output_dir / "labels.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    records = [
        *(
            CLEAN_DOCS
            | SHARED_PASSAGE_DOCS
            | LOW_QUALITY_DOCS
            | UNUSABLE_DOCS
            | DUPLICATE_DOCS
        ).items(),
        (3, CLEAN_DOCS[3]),
        (None, NULL_ID_TEXT),
    ]
    return write_tables(tmp_path_factory.mktemp("corpus"), records)


@pytest.fixture(scope="module")
def results(spark, tables) -> list:
    """The input DataFrame with extra columns, followed by the output of each of the five stages."""
    stage_dfs = [
        with_conflicting_columns(
            read_table(spark, tables, "documents"), "spans", "kept"
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialise(stage(spark, stage_dfs[-1], tables)))
    return stage_dfs


def test_all_stages_except_the_last_preserve_schema(results):
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    assert rows(results[-2].select("spans", "kept", "size").distinct()) == [
        ("mine",) * 3
    ]


def test_quality_filter_drops_only_low_quality_documents(results):
    retained_id_counts = Counter(doc_id for (doc_id,) in rows(results[1], "doc_id"))
    assert retained_id_counts == Counter(
        [*CLEAN_DOCS, *SHARED_PASSAGE_DOCS, *DUPLICATE_DOCS, 3, None]
    )


def test_deduplication_keeps_one_document_per_cluster(results):
    assert rows(results[2], "doc_id", "text") == [
        *(CLEAN_DOCS | SHARED_PASSAGE_DOCS).items(),
        (None, NULL_ID_TEXT),
    ]


def test_shared_passages_are_removed_and_other_texts_are_unchanged(results):
    texts = dict(rows(results[3], "doc_id", "text"))
    assert all(texts[doc_id] == text for doc_id, text in CLEAN_DOCS.items())
    for doc_id, text in SHARED_PASSAGE_DOCS.items():
        assert text.startswith(texts[doc_id])
        assert (
            len(SHARED_PASSAGE)
            < len(text) - len(texts[doc_id])
            < len(SHARED_PASSAGE) + 10
        )


def test_mix_upsamples_words_by_50_percent_and_n_chars_matches_text(results):
    words_before, words_after = (
        sum(len(words_of(row.text)) for row in results[n].collect()) for n in (3, 4)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    assert all(
        row.n_chars == len(row.text) for n in (3, 4) for row in results[n].collect()
    )


def test_run_packs_every_mixed_row(spark, tables, results):
    packed_df = corpus_pipeline.run(spark, tables)
    assert rows(packed_df) == rows(results[5])
    assert rows(packed_df.where("start = 0"), "doc_id") == rows(results[4], "doc_id")


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []
