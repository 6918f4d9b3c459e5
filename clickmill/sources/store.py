"""A versioned store of Parquet tables with atomic multi-table commits.

Each commit writes new folders and then publishes a manifest listing the active folders.
Nothing is overwritten in place, so a job that fails midway leaves the last version intact. Appended
folders are compacted as they accumulate, so the manifest grows logarithmically with commit count.
"""

from __future__ import annotations

import bisect
import itertools
import posixpath
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from clickmill.sources import folders
from clickmill.sources.workspace import FAST_WRITE_OPTIONS, cached, run_concurrently

_PARTITION_COLUMN = "_part"
# Number of appended folders in one tier that are compacted into a single folder in the next tier.
FOLDERS_PER_TIER = 8


class NotStoredError(LookupError):
    """Raised when the requested data is missing or only partially written."""


@dataclass(frozen=True)
class TableWrite:
    """Rows to write to a table, optionally partitioned by the SQL expression ``part_by``.

    Rows are rebalanced by partition to avoid small files. For large, short-lived tables, ``bulk``
    optimizes for write speed instead by skipping the rebalance and dictionary encoding.
    """

    rows: DataFrame
    part_by: str | None = None
    bulk: bool = False


class Overwrite(TableWrite):
    """Overwrite the entire table."""


@dataclass(frozen=True)
class OverwritePartitions(TableWrite):
    """Overwrite only the partitions present in ``rows`` or listed in ``emptied``."""

    emptied: Collection = ()


@dataclass(frozen=True)
class Append(TableWrite):
    """Append rows to the table. If set, ``condense`` reduces the rows during compaction."""

    condense: Callable[[DataFrame], DataFrame] | None = None


class _PartitionFolder(NamedTuple):
    """A folder holding one partition of a commit's rows, or all of them if ``part`` is None."""

    part: str | None
    name: str
    tier: int = 0


class Store:
    """A snapshot of the tables under ``path`` at the latest commit or an earlier ``version``."""

    def __init__(
        self, spark: SparkSession, path: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.version = version = self._latest_version() if version is None else version
        manifest = (
            folders.read_json(spark, self._manifest_path(version)) if version else {}
        )
        self.notes: dict = manifest.get("notes", {})
        self._tables: dict = manifest.get("tables", {})
        self._own_folders = folders.ManagedFolders(spark)

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def read(self, table: str, partitions: Collection | None = None) -> DataFrame:
        """Read a stored table, optionally pruned to the given partitions."""
        if table not in self:
            raise NotStoredError(
                f"{self.path} holds no completely written table {table!r}"
            )
        data_folders = self._folders(table)
        if partitions is not None:
            requested = set(map(str, partitions))
            data_folders = [
                folder
                for folder in self._by_part(data_folders)
                if folder.part in requested
            ]
        return self._rows(table, data_folders)

    def new_folder(self) -> str:
        """Return a unique subfolder name for files that the next commit will publish."""
        return f"v{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"

    def commit(self, changes: Mapping[str, TableWrite | None], **notes) -> None:
        """Atomically apply all changes and update the JSON notes; a change of None drops the table.

        A store supports one writer at a time: the commit fails if another writer has committed
        since this instance was created.
        """
        names = [name for name, change in changes.items() if change is not None]
        entries = run_concurrently(
            self.spark, lambda name: self._write(name, changes[name]), names
        )
        unchanged = {
            name: entry for name, entry in self._tables.items() if name not in changes
        }
        self._publish(self.notes | notes, unchanged | dict(zip(names, entries)))

    def revert(self, version: int) -> None:
        """Restore the tables and notes of an earlier version; version 0 is the empty store.

        The version must be its writer's last commit; otherwise its folders may have been deleted.
        """
        if version != self.version:
            snapshot = Store(self.spark, self.path, version)
            self._publish(snapshot.notes, snapshot._tables)

    def discard_superseded(self) -> None:
        """Delete the folders that this instance wrote and has since replaced."""
        active = (
            folder.name for table in self._tables for folder in self._folders(table)
        )
        self._own_folders.discard(
            but={f"{self.path}/{name.split('/')[0]}" for name in active}
        )

    def merge(
        self,
        table: str,
        updates_df: DataFrame,
        part_by: str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        **notes,
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)``."""
        if table not in self:
            self.commit({table: Overwrite(updates_df, part_by)}, **notes)
            return
        with cached(updates_df):
            affected_partitions = (
                updates_df.selectExpr(f"string({part_by})").distinct().collect()
            )
            existing_df = self.read(
                table, [partition for (partition,) in affected_partitions]
            )
            self.commit(
                {
                    table: OverwritePartitions(
                        merge_fn(existing_df, updates_df), part_by
                    )
                },
                **notes,
            )

    def _publish(self, notes: dict, tables: dict) -> None:
        manifest = {"notes": notes, "tables": tables}
        folders.write_json(self.spark, self._manifest_path(self.version + 1), manifest)
        self.version += 1
        self.notes, self._tables = notes, tables

    def _write(self, table: str, change: TableWrite) -> dict:
        df, tier = change.rows, 0
        retained = [] if isinstance(change, Overwrite) else self._folders(table)
        if isinstance(change, Append):
            while (
                sum(folder.tier == tier for folder in retained) >= FOLDERS_PER_TIER - 1
            ):
                tier += 1
            if tier:
                df = self._rows(
                    table, [f for f in retained if f.tier < tier]
                ).unionByName(df)
                df = change.condense(df) if change.condense else df
                retained = [folder for folder in retained if folder.tier >= tier]

        output_path = self._own_folders.new(
            self.path, f"v{self.version + 1:06d}-{table}"
        )
        if change.part_by is None:
            writer = df.write
        else:
            output_df = df.withColumn(
                _PARTITION_COLUMN, expr(f"string({change.part_by})")
            )
            output_df = (
                output_df
                if change.bulk
                else output_df.hint("rebalance", _PARTITION_COLUMN)
            )
            writer = output_df.write.partitionBy(_PARTITION_COLUMN)
        writer.options(**FAST_WRITE_OPTIONS if change.bulk else {}).parquet(output_path)

        written = [_PartitionFolder(None, posixpath.basename(output_path), tier)]
        if isinstance(change, OverwritePartitions):
            written = self._by_part(written)
            replaced = {*(folder.part for folder in written), *map(str, change.emptied)}
            retained = [
                folder
                for folder in self._by_part(retained)
                if folder.part not in replaced
            ]
        return {
            "schema": change.rows.schema.jsonValue(),
            "folders": [*retained, *written],
        }

    def _folders(self, table: str) -> list[_PartitionFolder]:
        return [
            _PartitionFolder(*entry)
            for entry in self._tables.get(table, {}).get("folders", [])
        ]

    def _by_part(
        self, data_folders: Sequence[_PartitionFolder]
    ) -> list[_PartitionFolder]:
        """Return the folders, expanding commit-level ones into their partition subfolders."""
        return [folder for folder in data_folders if folder.part is not None] + [
            _PartitionFolder(
                unquote(child.removeprefix(f"{_PARTITION_COLUMN}=")),
                f"{name}/{child}",
                tier,
            )
            for partition, name, tier in data_folders
            if partition is None
            for child in folders.children(self.spark, f"{self.path}/{name}")
            if child.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def _rows(self, table: str, data_folders: Sequence[_PartitionFolder]) -> DataFrame:
        schema = StructType.fromJson(self._tables[table]["schema"])
        if not data_folders:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = (f"{self.path}/{folder.name}" for folder in data_folders)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, which relies on contiguous versions."""

        def is_missing(version: int) -> bool:
            return not folders.exists(self.spark, self._manifest_path(version))

        upper_bound = next(
            filter(is_missing, (2**power for power in itertools.count()))
        )
        return bisect.bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:06d}.json"
