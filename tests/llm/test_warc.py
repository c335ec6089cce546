"""Tests for WARC reading and writing, using synthetic pages and deliberately corrupted archives."""

import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from pitledger.errors import PitledgerError
from pitledger.llm import warc, warc_format
from pitledger.llm.warc_format import CorruptArchive, FrameReader, parse_record
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support.compare import assert_same_rows, rows, values

RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:test:1>\r\n"
    b"WARC-Date: 2026-01-02T03:04:05Z\r\nNote: two\r\n\tlines\r\nContent-Length: 3\r\n"
    b"WARC-Block-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\n\r\nabc\r\n\r\n"
)


def pages(spark, page_rows):
    return spark.createDataFrame(page_rows, "page_id bigint, url string, html string")


def make_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


@pytest.fixture(scope="module")
def dictionary() -> zstandard.ZstdCompressionDict:
    return zstandard.train_dictionary(
        2048, [RECORD + generate_text(20, n).encode() for n in range(100)]
    )


@pytest.mark.parametrize(
    "pack", [bytes, zstandard.compress], ids=["plain", "compressed"]
)
def test_frames_are_decoded_with_the_leading_dictionary(dictionary, pack):
    contents = [RECORD, generate_text(50_000).encode(), RECORD]
    frames = map(zstandard.ZstdCompressor(dict_data=dictionary).compress, contents)
    archive = make_skippable_frame(0x184D2A5D, pack(dictionary.as_bytes()))
    archive += make_skippable_frame(0x184D2A50, b"an extension").join(frames)
    assert list(FrameReader(io.BytesIO(archive))) == contents


def test_rejects_corrupt_frames(dictionary):
    frame = zstandard.compress(RECORD)
    corrupt_archives = {
        "can't be decoded": zstandard.ZstdCompressor(dict_data=dictionary).compress(
            RECORD
        ),
        "ends inside a frame": frame[:-5],
        "ends inside a skippable": make_skippable_frame(
            0x184D2A5D, dictionary.as_bytes()
        )[:20],
        "holds no dictionary": make_skippable_frame(0x184D2A5D, b"something else")
        + frame,
        "no Zstandard frame": frame + b"junk",
    }
    for reason, archive in corrupt_archives.items():
        with pytest.raises(CorruptArchive, match=reason):
            list(FrameReader(io.BytesIO(archive)))


def test_parses_record_from_third_party_writer():
    record = parse_record(RECORD)
    assert (record.fields["note"], record.payload) == ("two lines", b"abc")


@pytest.mark.parametrize(
    ("right", "wrong", "reason"),
    [
        (b"WARC/1.0", b"HTTP/1.1", "version"),
        (b"Note: two", b"Note two", "header line"),
        (b"WARC-Date", b"Date", "lacks warc-date"),
        (b"Length: 3", b"Length: 4", "stated length"),
        (b"Length: 3", b"Length: -3", "stated length"),
        (b"abc\r\n\r\n", b"abc", "stated length"),
        (b"abc\r\n\r\n", b"abc\r\n\r\n" + RECORD, "stated length"),
        (b"abc", b"abd", "digest"),
    ],
)
def test_rejects_corrupt_record(right, wrong, reason):
    with pytest.raises(CorruptArchive, match=reason):
        parse_record(RECORD.replace(right, wrong))


@pytest.mark.parametrize(
    "whole_file_bytes", [0, warc.WHOLE_FILE_BYTES], ids=["streamed", "whole"]
)
def test_edge_case_pages_round_trip(spark, tmp_path, whole_file_bytes):
    duplicate_html = "<p>much copied</p>"
    embedded_record = "é\r\n\r\n" + RECORD.decode()
    page_rows = [
        (9, "http://example.org/a b\r\nWARC-Type: forged", duplicate_html),
        (-3, None, duplicate_html),
        (None, "http://example.org/", duplicate_html),
        (5, "", None),
        (4, "", ""),
        *[(6, "http://example.org/é", embedded_record)] * 2,
        (7, "http://example.org/long", generate_text(300_000)),
        *(
            (
                page_id,
                f"http://example.org/{page_id}",
                f"<html><p>{generate_text(80, page_id)}",
            )
            for page_id in range(100, 300)
        ),
    ]
    archive_dir = tmp_path / "crawl [1] 100%"
    warc.write_archives(
        with_conflicting_columns(pages(spark, page_rows), "response"), archive_dir
    )
    records_df = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, True, whole_file_bytes)
    )

    revisit_targets = {9: -3, None: -3, 5: 4}
    expected = [
        (
            page_id,
            "revisit" if page_id in revisit_targets else "response",
            revisit_targets.get(page_id),
            (html or "").encode(),
        )
        for page_id, _, html in page_rows
    ]
    assert_same_rows(
        rows(records_df, "page_id", "record_type", "refers_to", "payload"), expected
    )
    for content, size, digest in rows(
        records_df, "payload", "payload_bytes", "payload_digest"
    ):
        assert (size, digest) == (len(content), warc_format.digest(content))
    assert all(
        file.read_bytes()[:4] == b"\x5d\x2a\x4d\x18"
        for file in archive_dir.glob("*.warc.zst")
    )


def test_small_payloads_are_not_deduplicated_and_existing_output_is_rejected(
    spark, tmp_path
):
    pages_df = pages(
        spark, [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    )
    warc.write_archives(
        pages_df, tmp_path / "crawl", 4, datetime(2026, 1, 2, tzinfo=UTC)
    )
    records_df = warc.read_archives(spark, tmp_path / "crawl")
    assert rows(
        records_df.where("record_type = 'revisit'"), "page_id", "captured_at"
    ) == [(4, datetime(2026, 1, 2))]
    with pytest.raises(PitledgerError, match="exists"):
        warc.write_archives(pages_df, tmp_path / "crawl")


def test_corruption_fails_in_strict_mode_and_is_otherwise_reported_with_offset(
    spark, tmp_path
):
    valid_frame, corrupt_frame = map(zstandard.compress, (RECORD, RECORD[:-1]))
    (tmp_path / "a.warc.zst").write_bytes(
        valid_frame + corrupt_frame + valid_frame + valid_frame[:9]
    )
    with pytest.raises(PythonException, match=f"a.warc.zst at byte {len(valid_frame)}"):
        warc.read_archives(spark, tmp_path).collect()

    records_df = warc.read_archives(spark, tmp_path, strict=False)
    assert values(records_df, "payload") == [b"abc", b"abc", None, None]
    errors_df = records_df.where("error IS NOT NULL")
    assert values(errors_df, "offset") == [
        len(valid_frame),
        2 * len(valid_frame) + len(corrupt_frame),
    ]


def test_empty_input_returns_no_records(spark, tmp_path):
    warc.write_archives(pages(spark, []), tmp_path / "crawl")
    assert (
        warc.resolve_revisits(warc.read_archives(spark, tmp_path / "crawl")).collect()
        == []
    )
