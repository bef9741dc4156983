"""Tests for lossless WARC round trips and record recovery from deliberately corrupted synthetic files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime
from itertools import accumulate, pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.queries import archive_round_trip, read
from skyledger.llm.warc import build_page_index, read_archives, write_archives
from skyledger.llm.warc_salvage import salvage_records
from tests.builders import make_df, values
from tests.llm.corpora import make_random_text, with_conflicting_columns

DATE = datetime(2026, 12, 1, tzinfo=UTC)
FALSE_RECORD_MARKERS = [b"\x1f\x8b\x08", b"WARC/1.0\r\n"]
BLOCKS = [
    make_random_text(number, 5 + 7 * number).encode()
    + b"\r\n\r\nWARC/1.1\r\n\x1f\x8b\x08"
    for number in range(6)
]


def sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def record(block: bytes) -> bytes:
    headers = [
        "WARC/1.0",
        "WARC-Type: resource",
        "warc-record-id: <urn:x>",
        "WARC-Date:\r\n 2026-12-01T00:00:00Z",
    ]
    headers += [
        f"WARC-Block-Digest: sha1:{sha1(block)}",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def salvage_spans(data: bytes, max_record_bytes: int = 1 << 24) -> list:
    return list(
        salvage_records(
            lambda size, offset: data[offset : offset + size], max_record_bytes
        )
    )


def pages(spark, rows):
    return make_df(spark, "page_id long, url string, html string", rows)


@pytest.mark.parametrize("pack", [gzip.compress, bytes], ids=["gzip", "plain"])
@settings(deadline=None, max_examples=400, derandomize=True)
@given(
    st.floats(0, 1),
    st.integers(0, 400),
    st.binary(max_size=20) | st.sampled_from(FALSE_RECORD_MARKERS),
)
def test_recovers_all_intact_records_and_spans_cover_entire_file(
    pack, relative_offset, n_deleted, inserted_bytes
):
    encoded_records = [pack(record(block)) for block in BLOCKS]
    original = b"".join(encoded_records)
    splice_offset = int(relative_offset * len(original))
    corrupted = (
        original[:splice_offset]
        + inserted_bytes
        + original[splice_offset + n_deleted :]
    )
    spans = salvage_spans(corrupted)

    bounds = pairwise(accumulate(map(len, encoded_records), initial=0))
    intact_blocks = {
        BLOCKS[i]
        for i, (start, end) in enumerate(bounds)
        if end <= splice_offset or start >= splice_offset + n_deleted
    }
    assert intact_blocks <= {span.block for span in spans if span.fields} <= set(BLOCKS)
    top_level_spans = [span for span in spans if span.member_offset is None]
    assert [*(span.offset for span in top_level_spans), len(corrupted)] == [
        0,
        *(span.offset + span.length for span in top_level_spans),
    ]


def test_unreadable_span_reports_length_and_fault():
    blocks = BLOCKS[0], random.Random(1).randbytes(3 << 20), b""
    first, second, third = (gzip.compress(record(block)) for block in blocks)
    bad_crc_member = second[:-8] + bytes(4) + second[-4:]
    assert [
        (span.length, span.fault)
        for span in salvage_spans(first + bad_crc_member + third + first[:30])
    ] == [
        *[(len(first), None), (len(second), "corrupt_member")],
        *[(len(third), None), (30, "truncated_member")],
    ]
    assert [
        span.fault for span in salvage_spans(second + third, max_record_bytes=100)
    ] == ["oversized_record", None]


def test_reads_multiple_records_from_single_gzip_member():
    spans = salvage_spans(
        gzip.compress(
            record(b"one") + record(b"two").replace(b"two", b"TWO") + record(b"three")
        )
    )
    assert [(span.block, span.fault, span.member_offset) for span in spans] == [
        *[(b"one", None, 0), (None, "wrong_digest", 0), (b"three", None, 0)]
    ]


def test_edge_case_pages_round_trip(spark, tmp_path):
    output_dir = str(tmp_path / "my archives")
    long_html = make_random_text(1, 500_000)
    rows = [
        (1, None, None),
        (2, "http://a.test/é\r\nWARC-Type: forged", ""),
        (3, "u", long_html),
        *[(4, "u", long_html)] * 2,
    ]
    write_archives(
        with_conflicting_columns(pages(spark, [*rows, (None, "u", "")])),
        output_dir,
        DATE,
        max_file_bytes=1000,
    )
    spans_df = read_archives(spark, output_dir)
    empty_payload_info = (0, sha1(b""))
    long_payload_info = (len(long_html.encode()), sha1(long_html.encode()))
    assert values(build_page_index(spans_df).drop("path", "offset", "length")) == [
        *[
            (None, *empty_payload_info, "response", None),
            (1, *empty_payload_info, "revisit", 2),
            (2, *empty_payload_info, "response", None),
        ],
        *[
            (3, *long_payload_info, "revisit", 4),
            (4, *long_payload_info, "response", None),
            (4, *long_payload_info, "response", None),
        ],
    ]
    assert values(spans_df, "payload") == [b""] * 4 + [long_html.encode()] * 2
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, rows), output_dir, DATE)


def test_skips_deduplication_below_min_revisit_bytes_and_handles_empty_input(
    spark, tmp_path
):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    for name, input_rows, expected in [
        ("some", rows, [None, None, None, 4]),
        ("none", [], []),
    ]:
        write_archives(
            pages(spark, input_rows), str(tmp_path / name), DATE, min_revisit_bytes=3
        )
        assert (
            values(
                build_page_index(read_archives(spark, str(tmp_path / name))),
                "refers_to",
            )
            == expected
        )


def test_corruption_is_isolated_to_affected_record(spark, tmp_path):
    rows = [(n, "u", make_random_text(min(n, 8), 50)) for n in range(10)] + [
        (n, "u", make_random_text(n, 50)) for n in range(10, 40)
    ]
    write_archives(pages(spark, rows), str(tmp_path), DATE)
    target_record = (
        build_page_index(read_archives(spark, str(tmp_path)))
        .filter("page_id = 9")
        .first()
    )
    with (tmp_path / Path(target_record.path).name).open("r+b") as file:
        file.seek(target_record.offset + 100)
        file.write(bytes(10))

    spans_df = read_archives(spark, str(tmp_path))
    assert values(spans_df.filter("fault IS NOT NULL"), "path", "offset", "length") == [
        target_record[-3:]
    ]
    digests = dict(values(build_page_index(spans_df), "page_id", "payload_digest"))
    assert digests == {
        n: None if n == 8 else sha1(html.encode()) for n, _, html in rows if n != 9
    }


def test_sample_pages_round_trip(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    payloads = [
        (page_id, html.encode())
        for page_id, html in values(read(spark, data_dir, "pages"), "page_id", "html")
    ]
    expected = [
        (page_id, len(payload), sha1(payload), "response", None)
        for page_id, payload in payloads
    ]
    assert values(archive_round_trip(spark, data_dir)) == expected
