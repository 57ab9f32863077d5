"""Incrementally updated Parquet tables with an atomic commit per batch."""

import hashlib
import uuid
import weakref
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from itemgauge.concurrency import run_concurrently
from itemgauge.sources import filesystem

MergeFn = Callable[[DataFrame], DataFrame]

# Number of parts with the same batch count that are compacted into one.
COMPACTION_THRESHOLD = 16

_EMPTY_MANIFEST = {"version": 0, "batch": None, "tables": {}, "facts": {}}


class BatchStore:
    """A single-writer store of Parquet tables.

    Each batch writes its rows to new directories, called *parts*, and then a versioned manifest
    listing the parts of every table. Readers use the latest manifest, so partial output from a
    failed batch is never visible. Data is never modified in place or deleted.

    Tables listed in ``keyed`` are merge-on-read, with one current row per key. Appending one row
    per changed key is an upsert whose cost scales with the batch rather than the table. The table's
    merge function must reduce any set of row versions, in any order, to one row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keyed: Mapping[str, MergeFn] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = str(folder)
        self._keyed = keyed or {}
        self._note: dict[str, Any] | None = None
        self._staged: weakref.WeakKeyDictionary[DataFrame, str] = (
            weakref.WeakKeyDictionary()
        )

    def has(self, batch: str) -> bool:
        """Return whether ``batch`` has been committed.

        The batch marker only records the intended manifest version; the manifest is authoritative.
        """
        marker = filesystem.read_json(self.spark, self._marker_file(batch))
        manifest = marker and filesystem.read_json(
            self.spark, self._note_file(marker["version"])
        )
        return bool(manifest) and manifest["batch"] == batch

    def facts(self) -> dict[str, Any]:
        """Return the metadata committed with the tables."""
        return self._latest()["facts"]

    def parts(self, table: str) -> list[str]:
        """Return the Parquet directories of ``table``, or an empty list before its first commit."""
        return [f"{self.folder}/{part['folder']}" for part in self._parts(table)]

    def read(self, table: str) -> DataFrame:
        """Read the committed rows of ``table``."""
        parts = self._parts(table)
        if not parts:
            raise FileNotFoundError(f"{self.folder} holds no table {table!r} yet")
        return self._read(table, parts)

    def versions(self, table: str, part_slice: slice = slice(None)) -> DataFrame:
        """Read all row versions in the selected parts of an existing table, without merging by key."""
        return self._scan(table, self._parts(table)[part_slice])

    def stage(self, table: str, df: DataFrame) -> DataFrame:
        """Write an uncommitted part of ``table`` and return a DataFrame that reads it back.

        The part becomes visible once that DataFrame is passed to ``commit``, without a rewrite.
        """
        folder = self._new_folder(table)
        df.write.parquet(f"{self.folder}/{folder}")
        staged_df = self.spark.read.schema(df.schema).parquet(f"{self.folder}/{folder}")
        self._staged[staged_df] = folder
        return staged_df

    def commit(
        self,
        batch: str,
        append: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
        facts: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically append to and replace tables. No-op if ``batch`` is already committed."""
        if not self.has(batch):
            changes = {
                name: (self._parts(name), df) for name, df in (append or {}).items()
            }
            changes |= {name: ([], df) for name, df in (replace or {}).items()}
            self._write(changes, batches_per_part=1, batch=batch, facts=facts)

    def compact(self, fold_size: int = COMPACTION_THRESHOLD) -> None:
        """Run size-tiered compaction, merging ``fold_size`` recent parts with equal batch counts.

        After n batches, a table has O(log n) parts and each row has been rewritten O(log n) times.
        The first part, which often holds a full historical load, is never rewritten.
        """
        for table in self._latest()["tables"]:
            while True:
                parts = self._parts(table)
                older = parts[:-fold_size]
                recent = parts[-fold_size:]
                if not older or recent[0]["batches"] != recent[-1]["batches"]:
                    break
                changes = {table: (older, self._read(table, recent))}
                self._write(changes, batches_per_part=fold_size * recent[0]["batches"])

    def _parts(self, table: str) -> list[dict[str, Any]]:
        return self._latest()["tables"].get(table, {"parts": []})["parts"]

    def _scan(self, table: str, parts: list[dict[str, Any]]) -> DataFrame:
        schema = StructType.fromJson(self._latest()["tables"][table]["schema"])
        folders = [f"{self.folder}/{part['folder']}" for part in parts]
        return self.spark.read.schema(schema).parquet(*folders)

    def _read(self, table: str, parts: list[dict[str, Any]]) -> DataFrame:
        df = self._scan(table, parts)
        return self._keyed[table](df) if table in self._keyed and len(parts) > 1 else df

    def _write(
        self,
        changes: Mapping[str, tuple[list[dict[str, Any]], DataFrame]],
        batches_per_part: int,
        batch: str | None = None,
        facts: Mapping[str, Any] | None = None,
    ) -> None:
        """Add one new part to each changed table's retained parts, then commit a new manifest."""
        manifest = self._latest()
        version = manifest["version"] + 1
        tables, writes = dict(manifest["tables"]), []
        for name, (retained_parts, df) in changes.items():
            folder = self._staged.pop(df, None)
            if folder is None:
                folder = self._new_folder(name)
                writes.append(partial(df.write.parquet, f"{self.folder}/{folder}"))
            part = {"folder": folder, "batches": batches_per_part}
            tables[name] = {
                "schema": df.schema.jsonValue(),
                "parts": [*retained_parts, part],
            }
        run_concurrently(self.spark, writes)

        if batch is not None:
            filesystem.write_json(
                self.spark, self._marker_file(batch), {"version": version}
            )
        facts = {**manifest["facts"], **(facts or {})}
        manifest = {
            "version": version,
            "batch": batch,
            "tables": tables,
            "facts": facts,
        }
        filesystem.write_json(self.spark, self._note_file(version), manifest)
        self._note = manifest

    def _new_folder(self, table: str) -> str:
        return f"{table}/{self._latest()['version'] + 1:08d}-{uuid.uuid4().hex[:8]}"

    def _marker_file(self, batch: str) -> str:
        return (
            f"{self.folder}/_batches/{hashlib.sha256(batch.encode()).hexdigest()}.json"
        )

    def _note_file(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:012d}.json"

    def _latest(self) -> dict[str, Any]:
        """Return the latest valid manifest. List the directory once, then probe for newer versions."""
        commits_dir = f"{self.folder}/_commits"
        manifest = (
            self._note
            or filesystem.read_latest_json(self.spark, commits_dir)
            or _EMPTY_MANIFEST
        )
        while next_manifest := filesystem.read_json(
            self.spark, self._note_file(manifest["version"] + 1)
        ):
            manifest = next_manifest
        self._note = manifest
        return manifest
