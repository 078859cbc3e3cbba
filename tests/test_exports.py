"""Tests for reading and auditing export files."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, length, spark_partition_id

from ledgerlake.plans.queries import scan_export_files
from ledgerlake.quality import exports as audits
from ledgerlake.quality import queries
from ledgerlake.schema import HEADERS, RAW_COLUMNS, Table
from ledgerlake.session import settings
from ledgerlake.sources.exports import (
    ExportScan,
    split_archived_files,
    read_exports,
    scan_folder,
)
from ledgerlake.sources.pieces import PIECE_BYTES_SETTING
from ledgerlake.sources.snapshot import Snapshot
from tests.awkward import RECORD
from tests.plain_exports import ReferenceExport, read_file, read_files, flatten_records
from tests.support import (
    assert_same_rows,
    make_export_csv,
    make_df,
    read_rows,
    collect_rows,
)


def expected_report_row(file: ReferenceExport) -> dict:
    short_record_count = sum(len(line) < len(file.header) for line in file.lines)
    counts = {"record_count": len(file.lines), "short_records": short_record_count}
    return {"file_name": file.name, "status": file.status} | (
        counts if file.is_readable else dict.fromkeys(counts)
    )


def test_scan_returns_records_from_readable_files(spark, snapshot):
    assert_same_rows(
        scan_export_files(spark, snapshot), flatten_records(read_files(snapshot))
    )


def test_report_includes_status_for_every_file(spark, snapshot):
    assert_same_rows(
        queries.export_file_report(spark, snapshot),
        [expected_report_row(file) for file in read_files(snapshot)],
    )


def generate_fuzz_files(count: int, max_tokens: int) -> dict[str, bytes]:
    """Generate random CSV files from tokens that affect parsing."""
    rng = random.Random(1)
    tokens = ['"', '"', '""', ";", ";", "\n", "\r\n", "a", "å", " ", "NA"]
    prefixes = [
        "",
        "Konto;Antal;Datum;ISIN\n",
        '\ufeff"Kon\nto";Konto;Antal;Datum;ISIN;;;;\n',
        "\n\r\n\ufeffKonto;ISIN;;;\n",
    ]
    return {
        f"{index}.csv": (
            rng.choice(prefixes)
            + "".join(rng.choices(tokens, k=rng.randrange(max_tokens)))
        ).encode()
        for index in range(count)
    }


def assert_matches_csv_module(scan: ExportScan, contents: dict[str, bytes]) -> None:
    files = [read_file(name, content) for name, content in sorted(contents.items())]
    assert_same_rows(scan.report, [expected_report_row(file) for file in files])
    assert_same_rows(scan.records, flatten_records(files))
    records_with_ids = [
        record | {"id": record_id}
        for record_id, record in enumerate(flatten_records(files), 8)
    ]
    assert_same_rows(scan.numbered_records("id", after=7), records_with_ids)


def make_archive_df(spark, contents: dict[str, bytes]) -> DataFrame:
    rows = [
        {"file_name": name, "content": content} for name, content in contents.items()
    ]
    return make_df(spark, {"file_name": "string", "content": "binary"}, rows)


def test_parsing_matches_csv_module_on_fuzzed_input(spark):
    contents = generate_fuzz_files(8000, 14)
    assert_matches_csv_module(
        ExportScan(split_archived_files(make_archive_df(spark, contents))), contents
    )


@pytest.mark.parametrize("piece_bytes", [1, 5, 23])
def test_parsing_is_independent_of_split_boundaries(spark, landing, piece_bytes):
    contents = generate_fuzz_files(1500, 40) | {
        "late fault.csv": make_export_csv(RECORD, '"open') + b"\xff",
        "blank.csv": b"\r\n" * 40,
    }
    for name, content in contents.items():
        (landing / name).write_bytes(content)
    with settings(spark, {PIECE_BYTES_SETTING: str(piece_bytes)}):
        assert_matches_csv_module(scan_folder(spark, str(landing)), contents)
        assert_matches_csv_module(
            ExportScan(split_archived_files(make_archive_df(spark, contents))), contents
        )


@pytest.mark.parametrize("place", ["folder", "table"])
def test_large_file_is_split_across_tasks(spark, landing, place):
    content = make_export_csv(*['2024-03-01;"three\n;short\nlines"'] * 3000)
    (landing / "large.csv").write_bytes(content)
    archive_df = make_archive_df(spark, {"large.csv": content})
    with settings(spark, {PIECE_BYTES_SETTING: "1000"}):
        splits_df = (
            read_exports(spark, str(landing))
            if place == "folder"
            else split_archived_files(archive_df)
        )
    splits_df = splits_df.withColumn("task", spark_partition_id())
    task_count, max_split_size = splits_df.agg(
        count_distinct("task"), F.max(length("content"))
    ).first()
    assert task_count > 1 and max_split_size < 1300


def test_file_that_grows_after_listing_is_deferred(spark, landing):
    (landing / "growing.csv").write_bytes(make_export_csv(RECORD))
    splits_df = read_exports(spark, str(landing))
    (landing / "growing.csv").write_bytes(make_export_csv(RECORD, RECORD))
    assert [row["status"] for row in collect_rows(ExportScan(splits_df).report)] == [
        "io_error"
    ]


def test_unreadable_files_are_quarantined_with_reason(spark, awkward, warehouse):
    audits.quarantine_files(
        warehouse, split_archived_files(Snapshot(spark, awkward).export_files)
    )
    quarantined_df = warehouse.read(
        Table("ops.quarantined_files", {"file_name": "string", "reason": "string"})
    )
    unreadable_files = [
        file
        for file in read_files(awkward)
        if not file.is_readable and file.status != "not_csv"
    ]
    assert_same_rows(
        quarantined_df,
        [{"file_name": file.name, "reason": file.status} for file in unreadable_files],
    )


def test_scan_reads_only_requested_files_and_reports_missing_ones(spark, landing):
    for name in ("a.csv", "b.csv"):
        (landing / name).write_bytes(make_export_csv(RECORD))
    (landing / "folder.csv").mkdir()
    scan = scan_folder(spark, str(landing), ["b.csv", "gone.csv"])
    assert {row["file_name"]: row["status"] for row in collect_rows(scan.report)} == {
        "b.csv": "ok",
        "gone.csv": "io_error",
    }
    assert scan_folder(spark, str(landing)).summary.files == 2


def test_missing_folder_returns_no_rows(spark, tmp_path):
    assert scan_folder(spark, str(tmp_path / "absent")).records.isEmpty()


def test_header_audit(spark, snapshot):
    headers = {}
    for row in read_rows(snapshot, "export_files"):
        if read_file(row["file_name"], row["content"]).status not in (
            "not_csv",
            "bad_encoding",
            "empty",
        ):
            header_line = next(
                filter(None, re.split("\r?\n", row["content"].decode("utf-8-sig")))
            )
            headers[row["file_name"]] = tuple(
                re.sub(r'^"(.*)"$', r"\1", name) for name in header_line.split(";")
            )
    header_counts = Counter(headers.values())
    expected = [
        {
            "file_name": file_name,
            "missing_columns": ";".join(
                name for name in HEADERS if name not in columns
            ),
            "extra_columns": ";".join(name for name in columns if name not in HEADERS),
            "reordered": [name for name in dict.fromkeys(columns) if name in HEADERS]
            != [name for name in HEADERS if name in columns],
            "same_header_files": header_counts[columns],
            "batch_complete": set(HEADERS) <= set().union(*header_counts),
        }
        for file_name, columns in headers.items()
    ]
    assert_same_rows(queries.export_header_audit(spark, snapshot), expected)


def test_preview_spans_multiple_files(spark, snapshot):
    records = flatten_records(read_files(snapshot))
    totals = {
        "total_rows": len(records),
        "total_files": len({record["source_file"] for record in records}),
    }
    expected = [
        {"preview_no": preview_no}
        | {column: record[column] for column in ("source_file", *RAW_COLUMNS)}
        | totals
        for preview_no, record in enumerate(records[:5], 1)
    ]
    assert_same_rows(queries.preview_export_rows(spark, snapshot), expected)


def infer_type(values: list[str | None]) -> str:
    non_null = [value for value in values if value is not None]
    if not non_null:
        return "empty"
    if non_null == values and all(
        re.fullmatch("-?[0-9]+", value) for value in non_null
    ):
        return "integer"
    return (
        "float"
        if all(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value) for value in non_null)
        else "text"
    )


def test_column_types_are_inferred_per_file(spark, snapshot):
    files_by_column_type = defaultdict(list)
    for file in read_files(snapshot):
        for column in RAW_COLUMNS if (records := file.records) else []:
            files_by_column_type[
                column, infer_type([record[column] for record in records])
            ].append(file)
    expected = [
        {
            "column_name": column,
            "inferred_type": inferred_type,
            "file_count": len(files),
            "record_count": sum(len(file.lines) for file in files),
            "first_file": files[0].name,
            "is_commonest": all(
                len(other_files) <= len(files)
                for (other_column, _), other_files in files_by_column_type.items()
                if other_column == column
            ),
        }
        for (column, inferred_type), files in files_by_column_type.items()
    ]
    assert_same_rows(queries.infer_export_column_types(spark, snapshot), expected)
