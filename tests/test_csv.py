"""Tests for CSV parsing (compared with Python's csv module) and folder ingestion. All file contents are synthetic."""

import csv
import io
from random import Random

import pytest
from pyspark.sql import functions as F

from hearthlog.catalog import JOBS
from hearthlog.sources import csv_splits, csv_text, delivery, folders, stacking
from hearthlog.sources.delivery import FolderDelivery, TableDelivery
from hearthlog.sources.outputs import Outputs
from tests import awkward_study
from tests.support import (
    assert_rows_equal,
    run_reference_query,
    collect_rows,
    write_files,
)

FILES_SCHEMA = "file_path string, file_text string"


def parse_clean_records(spark, files):
    records = csv_text.records(spark.createDataFrame(files, FILES_SCHEMA))
    return records.select(
        "file_path", "row_no", F.transform("cells", csv_text.clean_cell)
    )


def test_parser_matches_stdlib_csv_on_random_files(spark):
    rng, files, expected = Random(3), [], []
    for file_no in range(200):
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(("\n", "\r\n")),
            quoting=rng.choice((0, 1)),
        )
        for _ in range(rng.randrange(6)):
            tokens = ("a", " ", ",", '"', "\n", "\r\n", "NA", "é", "\\")
            writer.writerow(
                "".join(rng.choices(tokens, k=rng.randrange(4)))
                for _ in range(rng.randrange(4))
            )
        files.append((str(file_no), buffer.getvalue()))
        records = [
            record
            for record in csv.reader(io.StringIO(buffer.getvalue(), newline=""))
            if record
        ]
        for row_no, record in enumerate(records[1:], 1):
            cells = tuple(
                None if cell.strip(" ") in ("", "NA") else cell.strip(" ")
                for cell in record
            )
            expected.append((str(file_no), row_no, cells))
    assert_rows_equal(parse_clean_records(spark, files), expected)


def test_large_cells_and_files_are_not_truncated(spark):
    note = 'x,"\n' * 100_000
    files = [
        ("note", 'a\n"' + note.replace('"', '""') + '"'),
        ("long", "\n".join(map(str, range(12_001)))),
    ]
    expected = [
        ("note", 1, (note,)),
        *(("long", n, (str(n),)) for n in range(1, 12_001)),
    ]
    assert_rows_equal(parse_clean_records(spark, files), expected)


def test_unbalanced_quote_does_not_consume_later_records(spark):
    records = parse_clean_records(spark, [("f", 'a,b\n5" pipe,1\n2,"open\n3,4\n')])
    assert_rows_equal(
        records,
        [("f", 1, ('5" pipe', "1")), ("f", 2, ("2", '"open')), ("f", 3, ("3", "4"))],
    )


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exports") / "odd [name] 100%"
    tables = awkward_study.tables()
    for name in ("logger_files", "form_files"):
        write_files(export_dir / name, tables[name])
    return export_dir


@pytest.mark.parametrize(
    "name",
    [
        "ingest_logger_export",
        "ingest_event_export",
        "ingest_form_exports",
        "export_manifest_audit",
    ],
)
def test_folder_input_matches_table_input(spark, exports, awkward_dir, name):
    assert_rows_equal(
        JOBS[name](spark, str(exports)), run_reference_query(name, awkward_dir)
    )


@pytest.mark.parametrize("name", ["logger_files", "form_files"])
def test_splitting_files_across_tasks_preserves_records(
    spark, exports, monkeypatch, name
):
    monkeypatch.setattr(delivery, "SPLIT_BYTES", 600)
    table_source = TableDelivery(
        spark.createDataFrame(awkward_study.tables()[name], FILES_SCHEMA)
    )
    assert_rows_equal(
        FolderDelivery(spark, str(exports / name)).records(), table_source.records()
    )


@pytest.mark.parametrize("split_bytes", [1, 7, 10_000])
def test_parsing_is_independent_of_split_size_and_file_name(
    spark, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr(delivery, "SPLIT_BYTES", split_bytes)
    rng = Random(4)
    tokens = ("a", " ", ",", ',"', '"', '""', "\n", "\n", "\r\n", "\r", "é", "\ufeff")
    files = [
        *(
            (f"{n % 3}/{n}.csv", "".join(rng.choices(tokens, k=rng.randrange(40))))
            for n in range(400)
        ),
        ("_pipes.csv", 'a,b,c\n5" pipe,"one\ntwo",6" pipe\n1,2,20\r'),
        (".old/_open.csv", 'a\n"never closed\n' + '"",1\n' * 50),
    ]
    write_files(tmp_path, files)
    actual = FolderDelivery(spark, str(tmp_path))
    expected = TableDelivery(spark.createDataFrame(files, FILES_SCHEMA))
    assert_rows_equal(actual.records(), expected.records())
    assert_rows_equal(actual.headers(), expected.headers())


@pytest.mark.parametrize(
    "text",
    ['"never closed\n' + "1,2\n" * 1_000, '"a\nb\nc\nd",1\n' * 300],
    ids=["stray", "wrapped"],
)
def test_quotes_do_not_prevent_file_splitting(spark, tmp_path, text):
    write_files(tmp_path, [("long.csv", text)])
    splits = csv_splits.plan_file_splits(
        folders.list_files(spark, str(tmp_path)), str(tmp_path), 100
    )
    assert splits.selectExpr("max(stop - start)").first()[0] < 120


def test_only_requested_files_are_opened(spark, tmp_path):
    write_files(tmp_path, ((f"{n}.csv", f"n\n{n}") for n in range(12_000)))
    folder_source = FolderDelivery(spark, str(tmp_path))
    assert folder_source.paths().count() == 12_000
    # Delete the unrequested file so that any attempt to open it fails.
    (tmp_path / "0.csv").unlink()
    requested_paths = spark.range(1, 13_000).selectExpr(
        "concat(id, '.csv') AS file_path"
    )
    assert folder_source.records_of(requested_paths).count() == 11_999
    assert folder_source.records_of(requested_paths.limit(0)).isEmpty()


def test_file_over_column_limit_is_reported_without_failing_ingest(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stacking, "MAX_COLUMNS", 50)
    oversized_row = ",".join(f"c{n}" for n in range(51))
    write_files(
        tmp_path / "form_files",
        [
            ("junk.csv", f"{oversized_row}\n{oversized_row}"),
            ("good.csv", "HHID,zone\nA,1"),
        ],
    )
    outputs = Outputs(spark, str(tmp_path / "out"))
    cells = JOBS["ingest_form_exports"](spark, str(tmp_path), outputs.folder)
    assert_rows_equal(
        cells.groupBy("file_path").count(), [("junk.csv", 51), ("good.csv", 2)]
    )
    assert_rows_equal(outputs.table("unstacked_form_files").read(), [("junk.csv",)])
    wide_df = outputs.table("ingest_form_exports").read()
    assert_rows_equal(wide_df.select("hhid", "zone"), [("A", "1")])
    assert "c0" not in wide_df.columns


def test_ingest_reports_missing_files_and_ragged_records(spark, tmp_path):
    files = {
        "logger_files/a/missions.csv": "id,campaign\n1,Peru\n2,Peru\n3,Other\n",
        "logger_files/a/1.csv": "timestamp,value\nx,1\nx\nx,1,2\n",
        "logger_files/a/events.csv": "mission,start_time\n1,soon\n1,\n",
        "form_files/a.csv": "HHID,size\nA,007\nB\n",
        "form_files/b.csv": "irc,hhid\nhere,C\n",
    }
    write_files(tmp_path, files.items())
    outputs = Outputs(spark, str(tmp_path / "out"))
    for name in ("ingest_logger_export", "ingest_event_export", "ingest_form_exports"):
        JOBS[name](spark, str(tmp_path), outputs.folder)

    def read_sorted_rows(table_name, *columns):
        return sorted(collect_rows(outputs.table(table_name).read().select(*columns)))

    assert read_sorted_rows("missing_logger_files", "file_path") == [("a/2.csv",)]
    assert read_sorted_rows("ragged_logger_records", "row_no", "surplus_cells") == [
        (2, -1),
        (3, 1),
    ]
    assert read_sorted_rows("unreadable_events", "row_no") == [(1,)]
    assert read_sorted_rows("ragged_form_records", "file_path", "row_no") == [
        ("a.csv", 2)
    ]
    assert read_sorted_rows("ingest_form_exports", "hhid", "size", "irc_") == [
        ("A", "007", None),
        ("B", None, None),
        ("C", None, "here"),
    ]
