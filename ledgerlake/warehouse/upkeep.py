"""Warehouse maintenance: small-file compaction and orphan folder detection."""

from ledgerlake.sources.folders import FileSystemClient
from ledgerlake.warehouse.store import Warehouse

SMALL_ROW_COUNT_THRESHOLD = 10_000_000


def compact(warehouse: Warehouse, small_rows: int = SMALL_ROW_COUNT_THRESHOLD) -> None:
    """Compact the folders appended by small loads so that readers open fewer files. The data is unchanged.

    Each table is committed separately, so a concurrent load can conflict on at most one table.
    """
    for table in warehouse.latest().tables:
        with warehouse.transaction() as txn:
            txn.compact(table, small_rows)


def find_orphan_folders(warehouse: Warehouse) -> list[str]:
    """List table folders the latest version does not reference: replaced data and output of failed or running loads.

    Nothing is deleted. Cleanup is left to the operator, who knows when no reader or load still needs them.
    """
    version = warehouse.latest()
    fs = FileSystemClient(warehouse.spark)
    orphans = []
    for table in version.tables:
        table_root = f"{warehouse.root}/{table.folder}"
        referenced = {
            path.removeprefix(f"{table_root}/").partition("/")[0]
            for path in version.parts(table).values()
        }
        orphans += [
            f"{table_root}/{name}"
            for name in fs.names(table_root)
            if name not in referenced
        ]
    return orphans
