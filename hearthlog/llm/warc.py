"""Read and write web archives as `.warc.zst` files. Tasks stream each file one record at a time."""

import base64
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthlog.llm import storage
from hearthlog.llm.tasks import slice_batches, text_or_empty
from hearthlog.llm.warc_format import (
    Frame,
    build_dictionary_frame,
    format_record,
    read_frames,
)
from hearthlog.operators.ordering import repartition_for_explode
from hearthlog.sources.files import HadoopPath, escape_glob
from hearthlog.sources.scratch import stage
from hearthlog.workers import map_batches

EXTENSION = ".warc.zst"
RECORD_SCHEMA = """
    file string, offset bigint, length bigint, error string, record_id string, record_type string, date string,
    url string, page_id bigint, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
_UNSAFE_HEADER_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 4 * 2**20
_DICTIONARY_BYTES = 110 * 1024
# Dictionary compression only benefits small records, so train on those alone.
_MAX_SAMPLE_BYTES = 32 * 1024


def read_archives(
    spark: SparkSession,
    folder: str,
    payloads: bool = True,
    max_record_bytes: int = 2**30,
) -> DataFrame:
    """Read all archives under `folder`, returning one `RECORD_SCHEMA` row per record.

    Corrupt records neither fail the job nor get dropped: a frame that cannot be decoded, exceeds `max_record_bytes` or
    fails header, length or digest validation yields a row with its location and an `error`. `page_id` and `refers_to`
    are null in third-party archives. `payload` is null for revisit records, and for all rows if `payloads` is false.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            rows, n_bytes = [], 0
            with io.BufferedReader(storage.open_file(path), _BATCH_BYTES) as stream:
                for frame in read_frames(stream, max_record_bytes):
                    rows.append({"file": path, **_frame_to_row(frame, payloads)})
                    n_bytes += frame.length + len(rows[-1].get("payload") or b"")
                    if n_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, n_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.load(
        escape_glob(folder),
        "binaryFile",
        pathGlobFilter=f"*{EXTENSION}",
        recursiveFileLookup=True,
    )
    return map_batches(
        repartition_for_explode(files.select("path")), read_partition, RECORD_SCHEMA
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = 128 * 2**20,
    dictionary_pages: int = 1_000,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to archives of about `file_bytes` each in a new folder.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the highest ID becomes a response record and the rest become
    revisit records that refer to it. Null IDs rank lowest, and rows tied for the highest ID are all responses.

    A null or empty URL becomes `about:blank`; spaces and control characters in URLs are percent-encoded. Other columns
    are ignored. The compression dictionary is trained on at most `dictionary_pages` pages.
    """
    spark = pages.sparkSession
    folder = storage.resolve_new_output_dir(spark, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed_pages = pages.select(
        F.col("page_id").cast("long"), "url", text_or_empty("html")
    ).withColumns(
        {"digest": F.unhex(F.sha1("text")), "n_bytes": F.octet_length("text")}
    )
    dictionary = _train_dictionary(hashed_pages, dictionary_pages, warc_date)
    originals = (
        hashed_pages.where(F.col("n_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    deduplicated = (
        hashed_pages.join(stage(originals.drop("n_pages")), "digest", "left")
        .withColumn(
            "original_id", F.expr("if(original_id <=> page_id, NULL, original_id)")
        )
        .withColumn("text", F.expr("if(original_id IS NULL, text, '')"))
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compression_dict = (
            zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        )
        compressor = zstandard.ZstdCompressor(
            dict_data=compression_dict, write_checksum=True
        )
        frames = map(
            compressor.compress,
            _records(
                (row for batch in slice_batches(batches) for row in batch.to_pylist()),
                warc_date,
            ),
        )
        header_frames = [build_dictionary_frame(dictionary)] if dictionary else []
        for file_index, first_frame in enumerate(frames):
            content = chain(
                header_frames, _take_frames(chain([first_frame], frames), file_bytes)
            )
            size = storage.publish(
                f"{folder}/{storage.part_file_name(file_index, EXTENSION)}", content
            )
            yield pa.record_batch({"size": [size]})

    # Sort so that task retries are idempotent: a retry produces the same files and overwrites them.
    map_batches(
        deduplicated.sortWithinPartitions("page_id", "digest", "url"),
        write_partition,
        "size bigint",
    ).count()
    HadoopPath(spark, f"{folder}/_SUCCESS").create_text("")


def _train_dictionary(pages: DataFrame, max_pages: int, warc_date: str) -> bytes | None:
    """Train a Zstandard dictionary, or return None if the sample is too small to justify the storage overhead."""
    sample = pages.where(F.col("n_bytes") <= _MAX_SAMPLE_BYTES).take(max_pages)
    records = list(_records((row.asDict() for row in sample), warc_date))
    if sum(map(len, records)) < 4 * _DICTIONARY_BYTES or len(records) < 10:
        return None
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, records, k=1024, d=8
    ).as_bytes()


def _records(pages: Iterable[dict], warc_date: str) -> Iterator[bytes]:
    previous_key, occurrence = None, 0
    for page in pages:
        page_id = page["page_id"]
        original_id = page.get("original_id")
        digest = base64.b32encode(page["digest"]).decode()
        previous_key, occurrence = (page_id, digest), (
            occurrence + 1 if previous_key == (page_id, digest) else 0
        )
        fields = {
            "WARC-Type": "response" if original_id is None else "revisit",
            "WARC-Record-ID": _record_id(page_id, digest, occurrence),
            "WARC-Date": warc_date,
            "WARC-Target-URI": _UNSAFE_HEADER_PATTERN.sub(
                lambda match: quote(match[0]), page["url"] or _PLACEHOLDER_URL
            ),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response",
            "Page-ID": page_id,
        }
        if original_id is not None:
            fields["WARC-Profile"] = _REVISIT_PROFILE
            fields["WARC-Refers-To"] = _record_id(original_id, digest, 0)
            fields["Refers-To-Page-ID"] = original_id
        yield format_record(
            fields,
            (_HTTP_HEADER_TEMPLATE.format(page["n_bytes"]) + page["text"]).encode(),
        )


def _record_id(page_id: int | None, digest: str, occurrence: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}/{occurrence}')}>"


def _take_frames(frames: Iterator[bytes], remaining_bytes: int) -> Iterator[bytes]:
    for frame in frames:
        yield frame
        remaining_bytes -= len(frame)
        if remaining_bytes <= 0:
            return


def _frame_to_row(frame: Frame, payloads: bool) -> dict:
    frame_metadata = {
        "offset": frame.offset,
        "length": frame.length,
        "error": frame.error,
    }
    if frame.record is None:
        return frame_metadata
    fields = frame.record.fields
    return frame_metadata | {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "date": fields["warc-date"],
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_long(fields.get("page-id", "")),
        "refers_to": _parse_long(fields.get("refers-to-page-id", "")),
        "payload_bytes": frame.record.payload_bytes,
        "payload_digest": frame.record.payload_digest,
        "payload": frame.record.payload if payloads else None,
    }


def _parse_long(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
        else None
    )
