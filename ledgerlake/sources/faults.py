"""Diagnose unreadable exports, reporting the line number and cause of each error so the file can be repaired.

The scan only detects that a file is invalid. Invalid files are rare, so they are re-read line by line up to the error.
"""

import io
import sys
from codecs import BOM_UTF8
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerlake.sources.folders import FileSystemClient
from ledgerlake.sources.landing import resolve_filesystem
from ledgerlake.sources.pieces import BALANCED_QUOTES_RE

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _iter_record_start_lines(file: io.BufferedReader) -> Iterator[int]:
    """Yield the starting line number of each record, beginning with the header."""
    in_quotes = False
    for line_no, line in enumerate(file, 1):
        content = line.removeprefix(BOM_UTF8) if line_no == 1 else line
        if not in_quotes and content not in (b"\n", b"\r\n"):
            yield line_no
        in_quotes = not BALANCED_QUOTES_RE.fullmatch(b'"' * in_quotes + content)


def _diagnose_bad_encoding(file: io.BufferedReader, _: dict) -> tuple[int | None, str]:
    for line_no, line in enumerate(file, 1):
        try:
            line.decode()
        except UnicodeDecodeError as error:
            return line_no, str(error)
    return None, "The file was not valid UTF-8 when it was scanned"


def _diagnose_unclosed_quote(
    file: io.BufferedReader, _: dict
) -> tuple[int | None, str]:
    return (
        max(_iter_record_start_lines(file), default=None),
        "The file ends inside a quoted field",
    )


def _diagnose_long_record(
    file: io.BufferedReader, report: dict
) -> tuple[int | None, str]:
    line_no = next(
        islice(_iter_record_start_lines(file), report["long_record_no"], None), None
    )
    return (
        line_no,
        f"Record {report['long_record_no']} has a value beyond the last column of the header",
    )


_DIAGNOSERS_BY_STATUS = {
    "bad_encoding": _diagnose_bad_encoding,
    "open_quote": _diagnose_unclosed_quote,
    "long_record": _diagnose_long_record,
}


def with_error_details(outcomes: DataFrame, folder: str) -> DataFrame:
    """Add ``error_line`` (1-based) and ``error_text`` to a scan's ``outcomes``. Both are null for readable files."""
    filesystem, path = resolve_filesystem(
        FileSystemClient(outcomes.sparkSession).qualify(folder)
    )

    def diagnose_file(report: dict) -> tuple[int | None, str | None]:
        if report["status"] not in _DIAGNOSERS_BY_STATUS:
            return None, (
                "The file has no header line"
                if report["status"] == "empty"
                else report["read_error"]
            )
        try:
            with filesystem.open_input_file(f"{path}/{report['file_name']}") as file:
                return _DIAGNOSERS_BY_STATUS[report["status"]](
                    io.BufferedReader(file), report
                )
        except OSError as error:
            return None, str(error)

    def diagnose_batches(batches):
        for batch in (batch for batch in batches if batch.num_rows):
            error_lines, error_messages = zip(*map(diagnose_file, batch.to_pylist()))
            annotated_batch = batch.append_column(
                "error_line", pa.array(error_lines, pa.int64())
            )
            yield annotated_batch.append_column(
                "error_text", pa.array(error_messages, pa.string())
            )

    error_schema = StructType.fromDDL("error_line bigint, error_text string")
    return outcomes.mapInArrow(
        diagnose_batches, StructType(outcomes.schema.fields + error_schema.fields)
    )
