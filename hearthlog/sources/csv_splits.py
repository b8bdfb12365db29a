"""Split large CSV files on record boundaries without any task reading an entire file.

A line may start inside a quoted cell, which can only be determined from the preceding text. Each split is therefore
scanned for both initial states (inside and outside quotes), and the actual state is then propagated across splits.
"""

import codecs
import re
from typing import BinaryIO

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthlog.sources.csv_text import QUOTED_PATTERN
from hearthlog.sources.folders import map_files

_COMPLETE_CELL_PATTERN = rf'(?:{QUOTED_PATTERN}|(?! *+"))[^,\n]*+'
_COMPLETE_RECORD_RE = re.compile(
    rf"{_COMPLETE_CELL_PATTERN}(?:,{_COMPLETE_CELL_PATTERN})*+\n".encode()
)
_COMPLETE_RECORDS_RE = re.compile(b"(?:%s)*+" % _COMPLETE_RECORD_RE.pattern)
_QUOTED_RE = re.compile(QUOTED_PATTERN.encode())

_SPLIT_SCAN_SCHEMA = "first_line long, first_record long, closes boolean, open_if_outside boolean, open_if_inside boolean"


def plan_file_splits(files: DataFrame, root: str, split_bytes: int) -> DataFrame:
    """Expand each file's row into one row per record-aligned byte range, from `start` to `stop`."""
    splits = files.selectExpr(
        "*", f"explode(sequence(0L, length - 1, {split_bytes})) AS start"
    ).selectExpr("*", f"start + {split_bytes} AS stop")
    file_window = Window.partitionBy("file_path").orderBy("start")
    reverse_window = Window.partitionBy("file_path").orderBy(F.desc("start"))
    # A split either preserves the quote state, toggles it, or sets it regardless of the previous state.
    flipped = (
        F.count_if(F.expr("open_if_outside AND NOT open_if_inside")).over(file_window)
        % 2
        == 1
    )
    last_reset = F.last(
        F.expr("if(open_if_outside = open_if_inside, open_if_inside != flipped, NULL)"),
        True,
    )
    return (
        map_files(splits, root, _scan_split, _SPLIT_SCAN_SCHEMA)
        .filter("first_line < least(stop, length)")
        .withColumn("flipped", flipped)
        .withColumn(
            "ends_open",
            F.coalesce(last_reset.over(file_window), F.lit(False)) != F.col("flipped"),
        )
        # Treat an unclosed quote as a literal character.
        .withColumn(
            "inside",
            F.lag("ends_open", 1, False).over(file_window)
            & F.bool_or("closes").over(reverse_window),
        )
        .withColumn("cut", F.expr("if(inside, first_record, first_line)"))
        .filter("cut IS NOT NULL")
        # Start later splits at the preceding line break, so that only the first can start with a byte-order mark.
        .select(
            *files.columns,
            F.expr("greatest(cut - 1, 0) AS piece_start"),
            F.coalesce(F.lead("cut").over(file_window), "length").alias("stop"),
        )
        .withColumnRenamed("piece_start", "start")
        .filter("stop - start > 1")
    )


def read_piece(stream: BinaryIO, piece: dict) -> bytes:
    stream.seek(piece["start"])
    return stream.read(piece["stop"] - piece["start"])


def read_header_bytes(stream: BinaryIO) -> bytes:
    """Read enough bytes from the start of a file to include its complete header."""
    buffer = b""
    while not _COMPLETE_RECORD_RE.match(
        buffer.removeprefix(codecs.BOM_UTF8).lstrip(b"\r\n")
    ):
        if not (chunk := stream.read(max(len(buffer), 8_192))):
            break
        buffer += chunk
    return buffer


def _scan_split(
    stream: BinaryIO, split: dict
) -> tuple[int, int | None, bool, bool, bool]:
    """Scan the lines that start within a split and return the offsets and quote states in `_SPLIT_SCAN_SCHEMA`."""
    if split["start"]:
        stream.seek(split["start"] - 1)
        stream.readline()
    first_line = stream.tell()
    lines = stream.read(max(split["stop"] - 1 - first_line, 0)) + stream.readline()
    outside_quotes = lines if first_line else lines.removeprefix(codecs.BOM_UTF8)
    inside_quotes = b'"' + lines
    continuation_match = _COMPLETE_RECORD_RE.match(inside_quotes)
    return (
        first_line,
        first_line + continuation_match.end() - 1 if continuation_match else None,
        _QUOTED_RE.match(inside_quotes) is not None,
        _COMPLETE_RECORDS_RE.fullmatch(outside_quotes) is None,
        _COMPLETE_RECORDS_RE.fullmatch(inside_quotes) is None,
    )
