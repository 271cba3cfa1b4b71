"""A Parquet table store with atomic multi-table commits.

Data directories are immutable. A small JSON manifest lists the directories that make up each
table, and changes become visible to readers only when the next manifest is published. If a job
stops midway, the previous snapshot of all its tables remains readable.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cobuy.errors import RunMismatchError
from cobuy.sources.filesystem import Location

_PARTITION = "partition"

# Compaction fan-in: this many appended directories in one tier merge into one in the next tier.
_MERGED_FOLDERS = 16

# Directories written by this application. The store never deletes any other data.
_own_folders: set[str] = set()


class PendingCommit:
    """The pending changes of one commit. ``notes`` holds small JSON metadata saved with them."""

    def __init__(self, root: Location, manifest: dict[str, Any]) -> None:
        self.manifest = copy.deepcopy(manifest)
        self.notes: dict[str, Any] = self.manifest["notes"]
        self._root = root

    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite a table with ``rows``."""
        self.manifest["tables"].pop(table, None)
        self.append(table, rows)

    def append(
        self,
        table: str,
        rows: DataFrame,
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append ``rows`` to a table.

        Tiered compaction keeps a table of n batches at O(log n) directories and rewrites each row
        at most O(log n) times. The optional ``compact`` function can aggregate or sort the rows
        being compacted.
        """
        parts = self._parts(table, rows)
        entry = self.manifest["tables"][table]
        batch_count = entry["batches"] = entry.get("batches", len(parts)) + 1
        paths_to_compact = []
        while batch_count % _MERGED_FOLDERS == 0:
            paths_to_compact += [
                (self._root / parts.popitem()[1]).path
                for _ in range(_MERGED_FOLDERS - 1)
            ]
            batch_count //= _MERGED_FOLDERS
        if paths_to_compact:
            rows = (
                rows.sparkSession.read.schema(rows.schema)
                .parquet(*paths_to_compact)
                .union(rows)
            )
            rows = compact(rows) if compact else rows.hint("rebalance")
        folder = self._new_folder(table)
        rows.write.parquet((self._root / folder).path)
        parts[folder] = folder

    def replace_partitions(
        self, table: str, rows: DataFrame, partition_expr: Column, labels: Iterable[str]
    ) -> None:
        """Overwrite the partitions in ``labels`` with ``rows``, keyed by ``partition_expr``."""
        folder = self._new_folder(table)
        partitioned = rows.withColumn(_PARTITION, partition_expr).hint(
            "rebalance", _PARTITION
        )
        partitioned.write.partitionBy(_PARTITION).parquet((self._root / folder).path)
        parts = self._parts(table, rows)
        for label in labels:
            parts.pop(label, None)
        for name in (self._root / folder).names(f"{_PARTITION}=*"):
            parts[name.removeprefix(f"{_PARTITION}=")] = f"{folder}/{name}"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table, including this commit's pending changes."""
        entry = self.manifest["tables"][table]
        paths = [(self._root / folder).path for folder in entry["parts"].values()]
        return spark.read.schema(StructType.fromJson(entry["schema"])).parquet(*paths)

    def raise_note(self, name: str, value: int | None) -> int | None:
        """Update and return the running maximum stored in ``notes`` under ``name``."""
        non_null_values = [x for x in (self.notes.get(name), value) if x is not None]
        self.notes[name] = max(non_null_values, default=None)
        return self.notes[name]

    def _new_folder(self, table: str) -> str:
        folder = f"{table}/{uuid.uuid4().hex}"
        _own_folders.add(folder)
        return folder

    def _parts(self, table: str, rows: DataFrame) -> dict[str, str]:
        entry = {"schema": rows.schema.jsonValue(), "parts": {}}
        return self.manifest["tables"].setdefault(table, entry)["parts"]


class TableStore:
    """The tables under a root directory, as of the latest commit. Supports one writer at a time.

    A writer may pass the ``settings`` that its tables depend on. They are saved with the first
    commit, and a later writer with different settings is rejected.
    """

    def __init__(self, spark: SparkSession, path: str, **settings: Any) -> None:
        self._spark = spark
        self._root = Location(spark, path)
        self._commits = self._root / "_commits"
        self._retired: set[str] = set()
        latest_commit = self._commits.last_name("*.json")
        self._manifest = (
            json.loads((self._commits / latest_commit).read_text())
            if latest_commit
            else {"version": 0, "tables": {}, "notes": {}, "settings": settings}
        )
        if settings and settings != self._manifest["settings"]:
            raise RunMismatchError(
                f"{path} was started with {self._manifest['settings']}"
            )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest["version"]

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value saved in the ``notes`` of an earlier commit."""
        return self._manifest["notes"].get(name, default)

    def parts(self, table: str) -> dict[str, str]:
        """Map each partition or appended batch of a table to its directory."""
        return dict(self._manifest["tables"].get(table, {}).get("parts", {}))

    def read(
        self,
        table: str,
        labels: Iterable[str] | None = None,
        *,
        empty: StructType | str | None = None,
    ) -> DataFrame:
        """Read a table, optionally limited to the partitions in ``labels``.

        If the table does not exist, return an empty DataFrame with the schema ``empty``, or raise
        ``KeyError`` if no schema is given.
        """
        entry = self._manifest["tables"].get(table)
        if entry is None and empty is None:
            raise KeyError(f"{self._root.path} has no table {table}")
        schema = StructType.fromJson(entry["schema"]) if entry else empty
        parts = self.parts(table)
        selected_labels = parts.keys() if labels is None else parts.keys() & set(labels)
        paths = [(self._root / parts[label]).path for label in sorted(selected_labels)]
        return self._spark.read.schema(schema).parquet(*paths)

    @contextmanager
    def commit(self) -> Iterator[PendingCommit]:
        """Yield a pending commit and publish it atomically unless the block raises."""
        pending = PendingCommit(self._root, self._manifest)
        yield pending
        pending.manifest["version"] += 1
        manifest_file = self._commits / f"{pending.manifest['version']:012d}.json"
        manifest_file.publish_text(json.dumps(pending.manifest))
        # Delete superseded data one commit later, to give in-flight readers time to finish.
        self._remove_own(self._retired)
        self._retired = _get_referenced_folders(
            self._manifest
        ) - _get_referenced_folders(pending.manifest)
        self._manifest = pending.manifest

    def superseded(self) -> list[str]:
        """Return the data paths that no table references, for a retention job to clean up."""
        unused = (
            folder
            for table in self._manifest["tables"]
            for folder in self._unused(table)
        )
        return [(self._root / folder).path for folder in unused]

    def purge(self, table: str) -> list[str]:
        """Immediately delete a table's superseded data written by this application.

        Returns the superseded paths written by other runs, which their owners must delete.
        """
        self._remove_own(self._unused(table))
        return [(self._root / folder).path for folder in self._unused(table)]

    def _unused(self, table: str) -> list[str]:
        referenced, data_folders = _get_referenced_folders(self._manifest), []
        for name in (self._root / table).names():
            folder = self._root / table / name
            partitions = [f"/{part}" for part in folder.names(f"{_PARTITION}=*")]
            unpartitioned = [""] if folder.names("{part-*,_temporary}") else []
            data_folders += [
                f"{table}/{name}{suffix}" for suffix in partitions or unpartitioned
            ]
        return [folder for folder in data_folders if folder not in referenced]

    def _remove_own(self, folders: Iterable[str]) -> None:
        for folder in folders:
            if folder.partition(f"/{_PARTITION}=")[0] in _own_folders:
                (self._root / folder).remove()


def _get_referenced_folders(manifest: dict[str, Any]) -> set[str]:
    return {
        part
        for table in manifest["tables"].values()
        for part in table["parts"].values()
    }
