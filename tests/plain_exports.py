"""Independent reference parser for export files, built on Python's csv module."""

import csv
import io
from dataclasses import dataclass, field
from datetime import datetime

from ledgerlake.schema import EXPORT_FIELDS, NULL_MARKERS
from tests.support import read_rows

csv.field_size_limit(1 << 30)

_END_SENTINEL = "\x00end"


@dataclass
class ReferenceExport:
    name: str
    status: str
    header: list[str] = field(default_factory=list)
    lines: list[list[str]] = field(default_factory=list)
    arrived_at: datetime | None = None
    error_line: int | None = None

    @property
    def is_readable(self) -> bool:
        return self.status in ("ok", "header_only")

    @property
    def records(self) -> list[dict]:
        def get_value(line: list[str], header: str) -> str | None:
            index = self.header.index(header) if header in self.header else len(line)
            return (
                line[index]
                if index < len(line) and line[index] not in NULL_MARKERS
                else None
            )

        return [
            {"source_file": self.name, "record_no": record_no}
            | {column.raw: get_value(line, column.header) for column in EXPORT_FIELDS}
            for record_no, line in enumerate(self.lines, 1)
        ]


def read_file(name: str, content: bytes) -> ReferenceExport:
    if not name.endswith(".csv"):
        return ReferenceExport(name, "not_csv")
    try:
        text = content.decode().removeprefix("\ufeff")
    except UnicodeDecodeError as error:
        return ReferenceExport(
            name, "bad_encoding", error_line=content.count(b"\n", 0, error.start) + 1
        )
    # Append a sentinel line to detect an unclosed quote, which would make it part of the quoted field.
    buffer, rows_by_offset, offset = (
        io.StringIO(f"{text}\n{_END_SENTINEL}", newline=""),
        {},
        0,
    )
    for row in csv.reader(buffer, delimiter=";"):
        rows_by_offset |= {offset: row} if row else {}
        offset = buffer.tell()
    *rows, last_row = rows_by_offset.values()
    if last_row != [_END_SENTINEL]:
        return ReferenceExport(
            name, "open_quote", error_line=text.count("\n", 0, max(rows_by_offset)) + 1
        )
    if not rows:
        return ReferenceExport(name, "empty")
    header, *records = rows
    if long_record_offsets := [
        offset
        for offset, record in rows_by_offset.items()
        if any(record[len(header) :])
    ]:
        return ReferenceExport(
            name,
            "long_record",
            error_line=text.count("\n", 0, long_record_offsets[0]) + 1,
        )
    return ReferenceExport(name, "ok" if records else "header_only", header, records)


def read_files(folder: str) -> list[ReferenceExport]:
    """Parse the snapshot's export files, sorted by file name."""
    files = []
    for row in sorted(
        read_rows(folder, "export_files"), key=lambda row: row["file_name"]
    ):
        files.append(read_file(row["file_name"], row["content"]))
        files[-1].arrived_at = row["arrived_at"]
    return files


def new_files(folder: str) -> list[ReferenceExport]:
    loaded_names = {
        row["source_file"] for row in read_rows(folder, "bronze_transactions")
    }
    return [
        file
        for file in read_files(folder)
        if file.status != "not_csv" and file.name not in loaded_names
    ]


def flatten_records(files: list[ReferenceExport]) -> list[dict]:
    return [record for file in files for record in file.records]
