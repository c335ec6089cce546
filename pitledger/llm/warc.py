"""Read and write folders of Zstandard-compressed web archives (WARC), one file per task."""

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pitledger.errors import PitledgerError
from pitledger.llm import documents, tasks, warc_format
from pitledger.llm.warc_format import CorruptArchive, FrameReader
from pitledger.operators.joins import lookup_join
from pitledger.storage import files

SUFFIX = ".warc.zst"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Spark loads files up to this size fully into memory. Larger files are streamed within the task.
WHOLE_FILE_BYTES = 32 << 20

# The compression dictionary is trained on at most 16 MB of short pages. It only affects file size.
DICTIONARY_BYTES = 64 << 10
DICTIONARY_PAGES = 1000
DICTIONARY_PAGE_BYTES = 16 << 10

_RECORDS = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "captured_at": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_archives(
    spark: SparkSession,
    folder: str,
    strict: bool = True,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read a folder's ``.warc.zst`` files, one row per record. An empty folder returns no rows.

    Each row has the record's ``file`` and ``offset``, its main header fields, and its ``payload``
    with digest and size. Revisit records have no payload, only the digest from their header.

    A corrupt record fails the job. If ``strict`` is false, it produces a row with ``error`` set
    instead, and reading resumes at the next record, or the next file if the frame is corrupt.
    """

    def read_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with (
                io.BytesIO(content.as_py()) if content.is_valid else _open(path)
            ) as stream:
                yield from _to_record_batches(_read_records(path, stream, strict))

    reader = spark.read.format("binaryFile").option("pathGlobFilter", f"*{SUFFIX}")
    archives = reader.load(files.escape_glob(str(folder)))
    is_small = F.col("length") <= whole_file_bytes
    small_df = archives.where(is_small).select("path", "content")
    large_df = archives.where(~is_small).select("path", F.lit(None).cast("binary"))
    records = tasks.map_batches(
        small_df.union(large_df), read_batch, from_arrow_schema(_RECORDS).toDDL()
    )
    casts = {"page_id": "bigint", "captured_at": "timestamp"}
    return records.withColumns(
        {name: F.col(name).try_cast(dtype) for name, dtype in casts.items()}
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join revisits to their responses, copying payload columns and ``page_id`` as ``refers_to``.

    These are null if no response matches on record id and digest. ``records`` is scanned twice and
    shuffled, so materialize it first, and drop ``payload`` unless it is needed.
    """
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    join_keys = ["refers_to_record", "payload_digest"]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = (
        records.where(~is_revisit & F.isnotnull("record_id"))
        .dropDuplicates(["record_id", "payload_digest"])
        .select("record_id", "payload_digest", "page_id", *payload_cols)
        .toDF(*join_keys, "refers_to", *payload_cols)
    )
    records = records.drop("refers_to")
    resolved = lookup_join(
        records.where(is_revisit).drop(*payload_cols), responses, join_keys, "left"
    )
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
    (nulls last) is written as the response and the rest as revisits. Rows that match on all three
    columns produce identical records. Null html is written as empty, a null url as ``about:blank``,
    and other columns are ignored. Each task writes one archive to a temporary file and renames it
    on completion, so a retried task overwrites its own output and readers never see partial files.
    """
    spark = pages.sparkSession
    if files.exists(spark, str(folder)):
        raise PitledgerError(f"{folder} exists already; archives go into a new folder")
    files.make_folder(spark, str(folder))
    pages = pages.select("page_id", "url", documents.utf8("html").alias("payload"))
    write_partition = partial(
        _write_archive,
        url=files.to_arrow_url(files.qualify_path(spark, str(folder))),
        dictionary=_train_dictionary(pages),
        date=f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )
    tasks.ship_package(spark)
    records = _join_revisit_responses(
        tasks.repartition_if_small(pages), min_revisit_bytes
    )
    records.mapInArrow(write_partition, "file string").write.format("noop").mode(
        "append"
    ).save()
    files.write_text(spark, f"{folder}/_SUCCESS")


def _join_revisit_responses(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Find revisits using only payload hashes, then join them back by page to avoid hot keys."""
    page_key = F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "url").alias(
        "page"
    )
    hashed = pages.select(page_key, F.sha2("payload", 256).alias("content"), "payload")
    eligible = (
        hashed.where(F.length("payload") >= min_revisit_bytes)
        .drop("payload")
        .distinct()
    )
    responses = eligible.groupBy("content").agg(F.min("page").alias("response"))
    revisits = lookup_join(eligible, responses, ["content"]).where("page != response")
    return lookup_join(hashed, revisits, ["page", "content"], "left")


def _train_dictionary(pages: DataFrame) -> bytes:
    """Train a Zstandard dictionary. Return ``b""`` (no dictionary) if there are too few samples."""
    short_pages = pages.where(
        F.length("payload").between(1, DICTIONARY_PAGE_BYTES)
    ).select("payload")
    samples = [bytes(row.payload) for row in short_pages.take(DICTIONARY_PAGES)]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_archive(
    batches: Iterator[pa.RecordBatch], url: str, dictionary: bytes, date: str
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk for batch in batches for chunk in tasks.split_batch(batch, "payload")
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    filesystem, folder = fs.FileSystem.from_uri(url)
    filename = f"part-{TaskContext.get().partitionId():06d}{SUFFIX}"
    temp_path = f"{folder}/.{filename}.{uuid.uuid4().hex}"
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(dict_data=zstd_dict, write_checksum=True)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        if dictionary:
            stream.write(warc_format.build_dictionary_frame(dictionary))
        for chunk in chain([first_chunk], chunks):
            for row in chunk.to_pylist():
                stream.write(compressor.compress(_build_page_record(date=date, **row)))
    filesystem.move(temp_path, f"{folder}/{filename}")
    yield pa.record_batch({"file": [filename]})


def _build_page_record(
    page: dict, content: str, payload: bytes, response: dict | None, date: str
) -> bytes:
    def build_record_id(page_key: dict) -> str:
        name = repr((page_key["page_id"], page_key["url"], content, date))
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def build_target_uri(page_key: dict) -> str:
        return quote(page_key["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;=")

    fields = {
        "WARC-Type": "revisit" if response else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{warc_format.digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields["Page-ID"] = page["page_id"]
    if response:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = build_record_id(response)
        fields["WARC-Refers-To-Target-URI"] = build_target_uri(response)
        fields["WARC-Refers-To-Date"] = date
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_header += f"Content-Length: {len(payload)}\r\n\r\n"
    return warc_format.serialize_record(
        fields, http_header.encode() + (b"" if response else payload)
    )


def _open(path: str) -> BinaryIO:
    filesystem, fs_path = fs.FileSystem.from_uri(files.to_arrow_url(path))
    return filesystem.open_input_stream(fs_path, compression=None, buffer_size=1 << 20)


def _read_records(path: str, stream: BinaryIO, strict: bool) -> Iterator[dict]:
    reader = FrameReader(stream)

    def handle_error(error: CorruptArchive) -> dict:
        if strict:
            raise CorruptArchive(f"{path} at byte {reader.offset}: {error}") from error
        return {"file": path, "offset": reader.offset, "error": str(error)}

    frames = iter(reader)
    while True:
        try:
            if (content := next(frames, None)) is None:
                return
            record = warc_format.parse_record(content)
        except CorruptArchive as error:
            yield handle_error(error)
        else:
            yield {"file": path, "offset": reader.offset} | _record_to_row(record)


def _record_to_row(record: warc_format.Record) -> dict:
    fields = record.fields
    metadata = {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "captured_at": fields["warc-date"],
        "page_id": fields.get("page-id"),
        "url": fields.get("warc-target-uri"),
    }
    if fields["warc-type"] == "revisit":
        header_digest = (
            fields.get("warc-payload-digest", "").rpartition(":")[2].upper() or None
        )
        refers_to = fields.get("warc-refers-to")
        return metadata | {
            "refers_to_record": refers_to,
            "payload_digest": header_digest,
        }
    payload = record.payload
    payload_info = {
        "payload_digest": warc_format.digest(payload),
        "payload_bytes": len(payload),
    }
    return metadata | payload_info | {"payload": payload}


def _to_record_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += 1024 + row.get("payload_bytes", 0)
        if buffer_bytes >= 4 * tasks.CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORDS)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _RECORDS)
