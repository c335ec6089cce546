"""Compare each corpus query on the sample tables with a plain Python or DuckDB reference."""

import base64
import hashlib
import html
import re
import struct
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from pitledger.llm import queries, sql
from pitledger.llm.tokens import vocabulary_path
from tests.llm.corpus import repeated_spans_by_brute_force, words_of
from tests.llm.test_jaccard import clusters_by_brute_force
from tests.llm.test_mixing import compute_expected_targets
from tests.llm.test_neighbours import recall_by_brute_force
from tests.llm.test_quality import statistics_by_brute_force
from tests.support.compare import assert_matches_sql, assert_same_rows, rows


@pytest.fixture(scope="module")
def tables(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def texts(tables) -> dict[int, str]:
    return column(tables, "documents", "doc_id", "text")


def column(tables: str, table_name: str, key_col: str, value_col: str) -> dict:
    sorted_table = pq.read_table(f"{tables}/{table_name}.parquet").sort_by(key_col)
    return dict(
        zip(sorted_table[key_col].to_pylist(), sorted_table[value_col].to_pylist())
    )


def remove_spans(sequence, spans: list[tuple]) -> list:
    removed = {position for span in spans for position in range(*span)}
    return [
        symbol for position, symbol in enumerate(sequence) if position not in removed
    ]


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    "name",
    ["similar_document_classes", "archived_pages", "repeated_bytes", "repeated_words"],
)
def test_query_matches_reference_sql_with_nulls_and_duplicates(
    spark, tables, tmp_path, name
):
    for table_name, key_col, content_col in ("documents", "doc_id", "text"), (
        "pages",
        "page_id",
        "html",
    ):
        contents = list(column(tables, table_name, key_col, content_col).values())
        test_data = {
            key_col: range(-4, len(contents)),
            content_col: [None, "", "two words", contents[3], *contents],
        }
        test_data["url"] = ["http://example.org/"] * len(test_data[key_col])
        pq.write_table(pa.table(test_data), tmp_path / f"{table_name}.parquet")
    result_df = getattr(queries, name)(spark, str(tmp_path))
    assert_matches_sql(result_df, getattr(sql, f"{name.upper()}_SQL"), tmp_path)


def test_nearest_neighbours(spark, tables):
    vectors = column(tables, "embeddings", "vec_id", "embedding")
    actual = rows(queries.nearest_neighbours(spark, tables))
    assert {row[0] for row in actual} == {
        vec_id for vec_id in vectors if vec_id % 20 == 0
    }
    assert recall_by_brute_force(actual, vectors, 20) >= 0.9


def test_quality_verdicts(spark, tables, texts):
    actual = rows(queries.quality_verdicts(spark, tables))
    expected = [
        (doc_id, *statistics_by_brute_force(text)) for doc_id, text in texts.items()
    ]
    assert [row[:7] for row in actual] == expected
    assert {row[6:8] for row in actual} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_similar_document_classes(spark, tables, texts):
    actual = rows(queries.similar_document_classes(spark, tables))
    assert [row[:3] for row in actual] == clusters_by_brute_force(
        texts, queries.CLOSE_COPY
    )


def test_source_mix(spark, tables, texts):
    sources = column(tables, "documents", "doc_id", "source")
    sizes = Counter()
    for doc_id, source in sources.items():
        sizes[source] += len(words_of(texts[doc_id]))
    targets = compute_expected_targets(sizes)
    expected = [
        (doc_id, len(words_of(texts[doc_id])), sizes[source], float(targets[source]))
        for doc_id, source in sources.items()
    ]
    assert_same_rows(
        [row[:4] for row in rows(queries.source_mix(spark, tables))], expected
    )


def test_archived_pages(spark, tables):
    first_id_by_html, expected = {}, []
    for page_id, page in column(tables, "pages", "page_id", "html").items():
        first_id = first_id_by_html.setdefault(page, page_id)
        payload = page.encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(payload), digest, *record_fields))
    assert rows(queries.archived_pages(spark, tables)) == expected


def test_page_texts(spark, tables):
    def extract_article_text(page: str) -> str:
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    pages = column(tables, "pages", "page_id", "html")
    expected = [
        (page_id, extract_article_text(page)) for page_id, page in pages.items()
    ]
    assert rows(queries.page_texts(spark, tables), "page_id", "text") == expected


def test_repeated_bytes(spark, tables, texts):
    contents = [text.encode() for text in texts.values()]
    expected = []
    for doc_id, text, spans in zip(
        texts, contents, repeated_spans_by_brute_force(contents, 200)
    ):
        deduplicated = bytes(remove_spans(text, spans))
        expected.append(
            (
                doc_id,
                len(text),
                len(text) - len(deduplicated),
                len(spans),
                sha256(deduplicated),
            )
        )
    assert rows(queries.repeated_bytes(spark, tables)) == expected


def test_repeated_words(spark, tables, texts):
    contents = list(map(words_of, texts.values()))
    expected = []
    for doc_id, words, spans in zip(
        texts, contents, repeated_spans_by_brute_force(contents, 35)
    ):
        deduplicated = remove_spans(words, spans)
        expected.append(
            (
                doc_id,
                len(words),
                len(words) - len(deduplicated),
                sha256(b" ".join(deduplicated)),
            )
        )
    assert rows(queries.repeated_words(spark, tables)) == expected


def test_packed_pieces(spark, tables, texts):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    sequence_lengths = Counter()
    ids = {
        doc_id: [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 1]
        for doc_id in texts
    }
    for piece in queries.packed_pieces(spark, tables).collect():
        expected_ids = ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *expected_ids)
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert sequence_lengths.total() == sum(map(len, ids.values()))
    assert (
        sum(length not in (128, 512, 2048) for length in sequence_lengths.values()) <= 1
    )
