"""Atomic commits and snapshot isolation for Parquet tables.

Spark cannot safely overwrite a plain Parquet directory: readers see it empty during the write, and
a failure leaves it empty. Jobs therefore always write to a new `segment=` directory. On success, a
job commits the next *release*, a small JSON manifest listing each table's paths. Readers use the
latest release, so an interrupted job has no visible effect and is safe to rerun.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from milepost.operators.frames import create_literal_df
from milepost.sizing import SPLIT_BYTES, bounded_splits, estimated_bytes
from milepost.storage.declaration import Table
from milepost.storage.files import Folder
from milepost.storage.scratch import scratch_scope
from milepost.storage.tables import TABLE_DEPENDENCIES

log = logging.getLogger(__name__)

Release = dict[str, Any]

_PROGRESS = "progress/"
_publish_lock = Lock()


class MissingTable(LookupError):
    """A required table has not been built."""


class ConcurrentWrite(RuntimeError):
    """Another job modified the same table first. Nothing was committed; retry the job."""


class Snapshot:
    """A read-only view of all tables as of one release, unaffected by later commits."""

    def __init__(self, spark: SparkSession, root: str, release: Release):
        self.spark = spark
        self.root = root
        self.release = dict(release)
        self._scans: dict[tuple[Table, tuple[str, ...]], DataFrame] = {}

    @classmethod
    def of_files(
        cls, spark: SparkSession, root: str, paths: Mapping[Table, str]
    ) -> "Snapshot":
        """Create a snapshot that exposes external Parquet data as the given tables."""
        release = {
            table.folder: _manifest_entry(table, [path], True)
            for table, path in paths.items()
        }
        return cls(spark, root, release)

    def holds(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self.release.get(table.folder) is not None

    def paths(self, table: Table) -> list[str]:
        """Return the table's data directories and files, oldest first."""
        return self.release[table.folder]["paths"] if self.holds(table) else []

    def stored_columns(self, table: Table) -> list[str]:
        """Return the table's column names as of its last write."""
        return self.release[table.folder]["columns"] if self.holds(table) else []

    def file_schema(self, table: Table) -> StructType | None:
        """Return the merged schema from the table's Parquet footers, or None if it has no files."""
        if not estimated_bytes(self.read(table)):
            return None
        reader = self.spark.read.options(recursiveFileLookup=True, mergeSchema=True)
        return reader.parquet(*self.paths(table)).schema

    def was_written_as(self, table: Table) -> bool:
        """Return whether the table has its declared columns and was not registered with `adopt`."""
        return self.stored_columns(table) == table.columns and not self._is_adopted(
            table
        )

    def progress(self, job: str) -> Any:
        """Return the job's last recorded progress, or None."""
        return self.release.get(_PROGRESS + job)

    def is_current(self, *tables: Table) -> bool:
        """Return whether the tables and their dependencies are unchanged since `note_current`."""
        return all(
            self.progress(table.folder) == self._versions(table) for table in tables
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table, raising `MissingTable` if it does not exist."""
        if not self.holds(table):
            raise MissingTable(
                f"{table.qualified_name} has not been built in {self.root}"
            )
        return self.read_or_empty(table)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read a table, returning an empty DataFrame if it does not exist yet."""
        if table.part_of:
            (partition_column,) = table.part_of.partition_by
            parent_rows = self.read_or_empty(table.part_of)
            return parent_rows.where(F.col(partition_column) == table.name).drop(
                partition_column
            )
        return self.scan(table, self.paths(table))

    def scan(self, table: Table, paths: Sequence[str]) -> DataFrame:
        """Read the given paths of a table. They are immutable, so the file listing is cached."""
        cache_key = (table, tuple(paths))
        if cache_key not in self._scans:
            self._scans[cache_key] = self._list(table, paths)
        return self._scans[cache_key]

    def _versions(self, table: Table) -> list[list[str]]:
        return [
            self.paths(tracked_table)[-1:]
            for tracked_table in (table, *TABLE_DEPENDENCIES[table])
        ]

    def _is_adopted(self, table: Table) -> bool:
        return self.holds(table) and self.release[table.folder]["adopted"]

    def _list(self, table: Table, paths: Sequence[str]) -> DataFrame:
        schema = table.schema
        if not paths:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema)
        if not table.partition_by:
            return reader.parquet(*paths)
        rows = reader.option("basePath", f"{self.root}/{table.folder}").parquet(*paths)
        # Spark reads empty-string partition values back as null.
        string_partition_columns = [
            name for name in table.partition_by if schema[name].dataType == StringType()
        ]
        return rows.fillna("", string_partition_columns).select(schema.names)


class Transaction(Snapshot):
    """A writable snapshot that reads its own writes. Other readers see them only after commit."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        release: Release,
        run_time: datetime | None,
    ):
        super().__init__(spark, root, release)
        self.run_time = run_time

    def note_current(self, *tables: Table) -> None:
        """Mark the tables as up to date with the current versions of their dependencies."""
        for table in tables:
            self.record_progress(table.folder, self._versions(table))

    def record_progress(self, job: str, progress: Any) -> None:
        """Record a JSON value for the job to resume from, committed atomically with the tables."""
        self.release[_PROGRESS + job] = progress

    def create(self, table: Table) -> None:
        """Create an empty table."""
        self.release[table.folder] = _manifest_entry(table, [], False)

    def adopt(self, table: Table, paths: Sequence[str]) -> None:
        """Register existing Parquet data as the table's content without copying or modifying it."""
        self.release[table.folder] = _manifest_entry(table, paths, True)

    def forget(self, table: Table) -> None:
        """Drop the table from the warehouse without deleting its files."""
        self.release[table.folder] = None

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        keep: Sequence[str] = (),
        *,
        gathered: bool = False,
    ) -> DataFrame:
        """Overwrite the table, retaining the paths in `keep`, and return the written rows.

        Args:
            gathered: Whether the rows are already partitioned as by `Table.gather` (no shuffle).
        """
        path = self._write(table, rows if gathered else table.gather(rows))
        is_adopted = bool(keep) and self._is_adopted(table)
        self.release[table.folder] = _manifest_entry(table, [*keep, path], is_adopted)
        return self.scan(table, [path])

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append to the table and return the written rows."""
        return self.replace(table, rows, keep=self.paths(table))

    def take_appended(self, table: Table, job: str) -> DataFrame | None:
        """Consume the rows appended since the job's last read, or return None if there are none.

        If the table has been overwritten since then, all of its rows are treated as new.
        """
        paths = self.paths(table)
        last_processed_path = self.progress(job)
        new_paths = (
            paths[paths.index(last_processed_path) + 1 :]
            if last_processed_path in paths
            else paths
        )
        if not new_paths:
            return None
        self.record_progress(job, new_paths[-1])
        return self.scan(table, new_paths)

    def _write(self, table: Table, rows: DataFrame) -> str:
        if table.part_of:
            raise ValueError(f"{table.name} is written through {table.part_of.name}")
        rows = table.sort(table.conform(rows, self.run_time))
        path = f"{self.root}/{table.folder}/segment=s{uuid4().hex}"
        log.info("Writing %s to %s", table.qualified_name, path)
        # Row groups are not splittable, so one larger than a split would be read by a single task.
        writer = rows.write.option("parquet.block.size", SPLIT_BYTES)
        writer.partitionBy(*table.partition_by).parquet(path, compression=table.codec)
        return path


class Warehouse:
    """A collection of tables under one root directory, which is created on the first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest release."""
        return Snapshot(self.spark, self.root, self._release(self._release_count()))

    def read(self, table: Table) -> DataFrame:
        """Read a table from the latest release. Use `snapshot` for consistent multi-table reads."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self, run_time: datetime | None = None) -> Iterator[Transaction]:
        """Commit all writes in the block atomically, or none of them if the block fails.

        Args:
            run_time: Audit timestamp for new rows. Defaults to the time of each write.
        """
        base_release = self.snapshot().release
        transaction = Transaction(self.spark, self.root, base_release, run_time)
        with scratch_scope(self.spark), bounded_splits(self.spark):
            yield transaction
        self._publish(base_release, transaction.release)

    def superseded_segments(self) -> list[str]:
        """List the segments not referenced by the latest release, for a retention job to expire.

        They are not deleted here: a reader may still be using an older release, and a running
        job's segments are not committed yet.
        """
        entries = self.snapshot().release.items()
        table_entries = [
            entry for name, entry in entries if entry and not name.startswith(_PROGRESS)
        ]
        referenced_parts = {
            part
            for entry in table_entries
            for path in entry["paths"]
            for part in path.split("/")
        }
        segments = self._folder.glob("*/*/segment=*")
        return [
            path for path in segments if path.rpartition("/")[2] not in referenced_parts
        ]

    def _publish(self, base_release: Release, updated_release: Release) -> None:
        changes = {
            name: entry
            for name, entry in updated_release.items()
            if entry != base_release.get(name)
        }
        if not changes:
            return
        with _publish_lock:
            version = self._release_count()
            latest_release = self._release(version)
            conflicts = [
                name
                for name in changes
                if latest_release.get(name) != base_release.get(name)
            ]
            if conflicts:
                raise ConcurrentWrite(", ".join(conflicts))
            try:
                payload = json.dumps(latest_release | changes).encode()
                self._folder.create(_release_file(version + 1), payload)
            except FileExistsError as error:
                raise ConcurrentWrite(f"release {version + 1}") from error
        log.info("Published release %d: %s", version + 1, ", ".join(sorted(changes)))

    def _release(self, version: int) -> Release:
        return (
            json.loads(self._folder.read_text(_release_file(version)))
            if version
            else {}
        )

    def _release_count(self) -> int:
        """Find the latest release version by binary search, as streams create too many to list."""

        def is_missing(version: int) -> bool:
            return not self._folder.has(_release_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )


def _manifest_entry(
    table: Table, paths: Sequence[str], is_adopted: bool
) -> dict[str, Any]:
    return {"paths": list(paths), "columns": table.columns, "adopted": is_adopted}


def _release_file(version: int) -> str:
    return f"_releases/{version:012d}.json"
