"""Restore a snapshot into a scratch warehouse and landing folder so that jobs can be replayed against it."""

from pyspark.sql import DataFrame

from ledgerlake.functions.names import with_name_attributes
from ledgerlake.schema import DIM_INSTRUMENT, Table
from ledgerlake.scratch import new_folder
from ledgerlake.sources.landing import write_files_atomically
from ledgerlake.sources.snapshot import Snapshot
from ledgerlake.warehouse.store import Warehouse


def seed_from_snapshot(
    warehouse: Warehouse, snapshot: Snapshot, *tables: Table
) -> None:
    """Seed empty ``tables`` from the snapshot. Only the dimension is copied; other tables are referenced in place."""
    with warehouse.transaction() as txn:
        for table in tables:
            if txn.parts(table):
                raise ValueError(f"{table.name} holds rows already")
            if table == DIM_INSTRUMENT:
                txn.append(table, with_name_attributes(snapshot.instruments))
            else:
                for path in snapshot.paths(table):
                    txn.adopt(table, path)


def restore_snapshot(snapshot: Snapshot, *tables: Table) -> Warehouse:
    """Create a scratch warehouse seeded with ``tables`` from the snapshot. Writes to it do not modify the snapshot."""
    warehouse = Warehouse.scratch(snapshot.spark)
    seed_from_snapshot(warehouse, snapshot, *tables)
    return warehouse


def create_landing_folder(files_df: DataFrame) -> str:
    """Write the files in ``files_df`` to a new scratch landing folder and return its path."""
    landing_dir = new_folder(files_df.sparkSession, "landing")
    write_files_atomically(files_df, landing_dir)
    return landing_dir
