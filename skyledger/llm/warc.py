"""Write pages as deduplicated WARC files, and read WARC files with recovery from corruption.

Each task streams its own files, so the folders must be on a file system that all executors can access through PyArrow:
HDFS, S3, GCS or a shared mount.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import count
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.arrays import MAX_CHUNK_BYTES, chunk_batches
from skyledger.llm.storage import materialize
from skyledger.llm.warc_salvage import (
    END_OF_HEADERS,
    Span,
    extract_payload,
    salvage_records,
)
from skyledger.operators.lookup import join_lookup
from skyledger.sources.files import SharedPath

# The WARC standard's revisit profile for a payload whose digest matches that of another record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_GZIP_LEVEL = 3
_SPANS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "member_offset": pa.int64(),
        "fault": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    date: datetime,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one gzip member per page (``page_id``, ``url``, ``html``) to an empty ``folder`` and return a file manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response and the others as revisit records that refer to it and have no payload. The page id is stored in the
    WARC-Page-ID header. Files are renamed to their final path only once complete, and task retries are idempotent.

    Null html becomes an empty payload, long html is not truncated, and a null URL becomes about:blank. Duplicate rows
    are all written, and a page without an id is always a response. Other columns are ignored; empty input writes no file.
    """
    output_dir = SharedPath(pages.sparkSession, folder)
    if output_dir.names():
        raise FileExistsError(f"{folder} is not empty")
    output_dir.make_folder()

    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    originals = (
        hashed_pages.where(
            col("page_id").isNotNull() & (length("payload") >= min_revisit_bytes)
        )
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    sorted_pages = join_lookup(
        hashed_pages, originals, ["content"], "left"
    ).sortWithinPartitions("page_id", "url", "content")
    warc_date = date.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_files,
        folder=output_dir.qualified(),
        date=warc_date,
        max_file_bytes=max_file_bytes,
    )
    return materialize(
        sorted_pages.mapInArrow(
            write_partition, "path string, n_records bigint, n_bytes bigint"
        )
    )


def read_archives(
    spark: SparkSession,
    path: str,
    with_payload: bool = True,
    max_record_bytes: int = 128 << 20,
) -> DataFrame:
    """Read the WARC files in a folder or glob, returning one row per valid record or gap (skipped byte range).

    Every row has ``path``, ``offset`` and ``length``. A record also has its header ``fields`` keyed by lower-case name,
    its ``payload`` if requested, and the payload's computed size and base32 SHA-1. A gap only adds its ``fault``, so
    ``fault IS NOT NULL`` selects the quarantine log. A record whose declared length exceeds ``max_record_bytes`` is
    also reported as a gap. Only *.warc and *.warc.gz files are read; empty files and folders produce no rows.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    read_partition = partial(
        _read_files, with_payload=with_payload, max_record_bytes=max_record_bytes
    )
    return files.select("_metadata.file_path").mapInArrow(
        read_partition, from_arrow_schema(_SPANS_SCHEMA)
    )


def build_page_index(spans: DataFrame) -> DataFrame:
    """Index the response and revisit records in the ``spans`` from ``read_archives`` by ``page_id``.

    For a revisit, ``refers_to`` is the id of the original page, and the payload size and digest come from that page.
    All three are null if the original record is missing.
    """
    fields = col("fields")
    records = materialize(
        spans.where(fields["warc-type"].isin("response", "revisit")).select(
            fields["warc-page-id"].try_cast("long").alias("page_id"),
            fields["warc-type"].alias("record_type"),
            coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response_id"
            ),
            *("payload_bytes", "payload_digest", "path", "offset", "length"),
        )
    )
    responses = (
        records.where("record_type = 'response'")
        .groupBy("response_id")
        .agg(
            F.max(struct("page_id", "payload_bytes", "payload_digest")).alias(
                "response"
            )
        )
    )
    return join_lookup(records, responses, ["response_id"], "left").selectExpr(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        "IF(record_type = 'revisit', response.page_id, NULL) AS refers_to",
        *("path", "offset", "length"),
    )


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, max_file_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, base_path = FileSystem.from_uri(folder)
    task_context = TaskContext.get()
    pages = (
        page
        for batch in chunk_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    members = (
        zlib.compress(_encode_page(page, date), _GZIP_LEVEL, zlib.MAX_WBITS | 16)
        for page in pages
    )
    member = next(members, None)
    file_counter = count()
    while member:
        file_name = (
            f"pages-{task_context.partitionId():05d}-{next(file_counter):03d}.warc.gz"
        )
        temp_path = f"{base_path}/_{file_name}.{task_context.taskAttemptId()}"
        n_records = 0
        n_bytes = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=MAX_CHUNK_BYTES
        ) as file:
            while member and n_bytes < max_file_bytes:
                file.write(member)
                n_records, n_bytes, member = (
                    n_records + 1,
                    n_bytes + len(member),
                    next(members, None),
                )
        fs.move(temp_path, f"{base_path}/{file_name}")
        yield pa.record_batch(
            {
                "path": [f"{folder}/{file_name}"],
                "n_records": [n_records],
                "n_bytes": [n_bytes],
            }
        )


def _encode_page(page: dict, date: str) -> bytes:
    page_id = page["page_id"]
    payload = page["payload"]
    original = page["original"]
    is_revisit = original is not None and page_id not in (None, original["page_id"])
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http_header if is_revisit else http_header + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _deterministic_record_id(page, page["content"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{_sha1_base32(payload)}",
        "WARC-Block-Digest": f"sha1:{_sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _deterministic_record_id(
            original, page["content"], date
        )
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original)
        fields["WARC-Refers-To-Date"] = date
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + END_OF_HEADERS + block + END_OF_HEADERS


def _deterministic_record_id(page: dict, content_hash: bytes, date: str) -> str:
    """Derive the record id from the page, so a revisit can reference its response before that has been written."""
    name = f"{_target_uri(page)} {date} {page['page_id']} {content_hash.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=punctuation)


def _sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _read_files(
    batches: Iterable[pa.RecordBatch], with_payload: bool, max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["file_path"].to_pylist()):
        fs, fs_path = FileSystem.from_uri(path)
        with fs.open_input_file(fs_path) as file:
            rows, batch_bytes = [], 0
            for span in salvage_records(file.read_at, max_record_bytes):
                rows.append(_span_to_row(path, span, with_payload))
                batch_bytes += span.length + len(span.block or b"")
                if batch_bytes >= MAX_CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _SPANS_SCHEMA)
                    rows, batch_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, _SPANS_SCHEMA)


def _span_to_row(path: str, span: Span, with_payload: bool) -> dict:
    row = {"path": path, **span._asdict()}
    if span.fields:
        payload = extract_payload(span.fields, row.pop("block"))
        row.update(
            payload_bytes=len(payload),
            payload_digest=_sha1_base32(payload),
            payload=payload if with_payload else None,
        )
    return row
