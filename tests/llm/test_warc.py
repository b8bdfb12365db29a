"""Tests for exact WARC round trips and parsing of hand-built archives. The records and their corruption are synthetic."""

import base64
import hashlib
import io
import struct

import pytest
import zstandard

from hearthlog.llm import jobs
from hearthlog.llm.warc import read_archives, write_archives
from hearthlog.llm.warc_format import read_frames
from tests.llm.support import make_df, make_text
from tests.support import assert_rows_equal, collect_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
    b"WARC-Target-URI:\r\n http://a.example/\r\nWARC-Payload-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def read_payloads_or_errors(archive: bytes, max_record_bytes: int = 10**6) -> list:
    frames = read_frames(io.BytesIO(archive), max_record_bytes)
    return [frame.error or frame.record.payload for frame in frames]


def test_pages_round_trip_with_deduplicated_payloads(shuffling_spark, tmp_path):
    regular_pages = [
        (100 + n, f"http://a.example/{n}", f"<p>{make_text(n % 350, 300)}é</p>")
        for n in range(400)
    ]
    edge_case_pages = [
        (1, None, None),
        (2, "", ""),
        (None, "a\r\nb: c", ""),
        (3, "u", "x\r\n\r\n" * 10**6),
    ]
    pages = regular_pages + edge_case_pages + [(4, "u", "twice")] * 2
    archive_dir = tmp_path / "my [archives]"
    write_archives(
        make_df(shuffling_spark, pages, PAGE_SCHEMA),
        str(archive_dir),
        file_bytes=40_000,
    )
    records = read_archives(shuffling_spark, str(archive_dir)).collect()

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        )
        record_fields = (
            ("response", None, payload)
            if canonical_id == page_id
            else ("revisit", canonical_id, None)
        )
        expected.append((page_id, len(payload), digest(html), *record_fields))
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert sorted(
        (tuple(row[column] for column in columns) for row in records), key=repr
    ) == sorted(expected, key=repr)
    assert len({row.record_id for row in records}) == len(pages)
    assert {row.url for row in records if not row.payload_bytes} == {
        "about:blank",
        "a%0D%0Ab:%20c",
    }
    files = list(archive_dir.glob("*.warc.zst"))
    assert len(files) > 3 and all(
        file.read_bytes().startswith(b"\x5d\x2a\x4d\x18") for file in files
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    write_archives(
        make_df(spark, [(1, "u", "ab"), (2, "u", "ab")], PAGE_SCHEMA),
        str(tmp_path / "a"),
        min_revisit_bytes=3,
    )
    assert_rows_equal(
        read_archives(spark, str(tmp_path / "a")).select("record_type"),
        [("response",)] * 2,
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    write_archives(make_df(spark, [], PAGE_SCHEMA), str(tmp_path / "a"))
    assert read_archives(spark, str(tmp_path / "a")).isEmpty()


def test_job_round_trips_all_sample_pages(spark, sample_dir):
    pages = collect_rows(
        jobs.read_table(spark, sample_dir, "pages").select("page_id", "html")
    )
    actual_df = jobs.page_archives(spark, sample_dir).select(
        "page_id", "payload_digest", "error"
    )
    assert_rows_equal(
        actual_df, [(page_id, digest(html), None) for page_id, html in pages]
    )


@pytest.mark.parametrize(
    "pack", [bytes, zstandard.compress], ids=["plain", "compressed"]
)
def test_loads_zstd_dictionary_from_leading_frame(pack):
    dictionary = zstandard.train_dictionary(
        2_000, [RECORD + make_text(n, 20).encode() for n in range(200)]
    )
    dictionary_bytes = pack(dictionary.as_bytes())
    record_frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"any"
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary_bytes)) + dictionary_bytes
    )
    assert (
        read_payloads_or_errors(
            dictionary_frame + record_frame + extension_frame + record_frame
        )
        == [b"hello"] * 2
    )
    assert "ictionary" in read_payloads_or_errors(record_frame)[0]


@pytest.mark.parametrize(
    ("old", "new", "error"),
    [
        (b"WARC/1.0", b"HTTP/1.0", "not a WARC record"),
        (b"WARC-Date:", b"WARC-Date", "malformed header line"),
        (b"WARC-Record-ID", b"Other", "missing warc-record-id"),
        (b"WARC-Target-URI", b"Other", "missing warc-target-uri"),
        (b"2020-01-02T", b"today ", "malformed warc-date"),
        (b"Length: 5", b"Length: 4", "wrong content-length"),
        (b"hello\r\n\r\n", b"hello", "wrong content-length"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "wrong content-length"),
        (b"hello", b"jello", "wrong warc-payload-digest"),
    ],
)
def test_reader_reports_invalid_record_and_continues(old, new, error):
    assert read_payloads_or_errors(
        zstandard.compress(RECORD.replace(old, new)) + zstandard.compress(RECORD)
    ) == [error, b"hello"]


def test_reader_recovers_from_invalid_frames():
    valid_frame = zstandard.compress(RECORD)
    results = read_payloads_or_errors(
        valid_frame
        + b"junk" * 5_000
        + valid_frame
        + zstandard.compress(bytes(2_000))
        + valid_frame
        + valid_frame[:-9],
        1_000,
    )
    assert results[::2] == [b"hello"] * 3
    assert results[3::2] == ["record of more than 1000 bytes", "truncated frame"]
