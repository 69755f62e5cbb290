"""A file-based table store with atomic multi-table commits.

Plain Parquet and CSV folders have no transactions, so every write is staged in a new folder that is invisible
to readers. A commit renames one small manifest that lists the active paths of every table. A failed job
leaves the last commit intact, and a running query keeps reading the snapshot that it started on.

Requires a single writer at a time and a file system with atomic file renames.
"""

import json
import time
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, inline, lit, regexp_extract
from pyspark.sql.types import StructType

from tillhouse.operators.frames import (
    PART_COLUMN,
    PartWriteMetrics,
    WriteMetrics,
    empty_dataframe,
)
from tillhouse.operators.joins import lookup_join, prefilter_by_keys
from tillhouse.sources.files import Location, NewFolder
from tillhouse.sources.part_files import (
    PART_PREFIX,
    get_part_folder,
    find_longest_ranges,
    number_of,
    build_part_glob,
)

_DATA_DIR = "tables"


@dataclass(frozen=True)
class StagedWrite:
    """Rows written for a table, invisible to its readers until they are committed."""

    table: str
    folder: NewFolder
    schema: StructType
    n_rows: int
    seconds: float
    partition: str | None = None

    @property
    def path(self) -> str:
        """The relative path of the staged data, as recorded in a commit."""
        return _relative_path(
            str(self.folder / self.partition if self.partition else self.folder)
        )

    def discard(self) -> None:
        if self.partition:
            self.folder.remove_partition(self.partition)
        else:
            self.folder.remove()


class TableStore:
    """Manages the versioned tables under `root`, all stored in one file format."""

    def __init__(
        self,
        spark: SparkSession,
        root: object,
        file_format: str = "parquet",
        options: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self._format = file_format
        self._options = dict(options or {})
        self._known = self._commit_record(0)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._latest()["version"]

    def has(self, table: str) -> bool:
        return table in self._latest()["tables"]

    def count(self, table: str) -> int:
        """Return a table's row count from commit metadata. Only the first call after a merge runs a Spark job."""
        metadata = self._latest()["tables"].get(table, {"n_rows": 0})
        if metadata["n_rows"] is None:
            metadata["n_rows"] = self.read(table).count()
        return metadata["n_rows"]

    def progress(self, name: str) -> Any:
        """Return a job's last committed progress marker, such as a stream's batch number."""
        return self._latest()["progress"].get(name)

    def rewritten_at(self, table: str) -> int:
        """Return the last version that replaced or updated the table's rows. Later versions only appended."""
        return self._latest()["tables"][table]["rewritten_at"]

    def paths(self, table: str, since: int = 0) -> list[str]:
        """Return the table's active folders and globs, excluding those already present at version `since`."""
        previous_paths = set(self.paths_at(table, since))
        return [
            path
            for path in self._latest()["tables"][table]["paths"]
            if path not in previous_paths
        ]

    def paths_at(self, table: str, version: int) -> list[str]:
        return self._commit_record(version)["tables"].get(table, {}).get("paths", [])

    def split_paths(
        self, table: str, keys_df: DataFrame, key: str
    ) -> tuple[list[str], list[str]]:
        """Return the files to rewrite and the paths to retain when changing the distinct keys in `keys_df`.

        Retained data takes one path per folder regardless of file count: a partly rewritten folder becomes a glob.
        """
        paths = self.paths(table) if self.has(table) else []
        if not paths:
            return [], []
        key_locations = prefilter_by_keys(
            self.read(table).select(key, "_metadata.file_path"), keys_df, key
        )
        folder, part_number = (
            regexp_extract("file_path", rf"(.*){PART_PREFIX}(\d+)", group)
            for group in (1, 2)
        )
        matched_files = (
            lookup_join(key_locations, keys_df.select(key), key, "inner")
            .select("file_path")
            .distinct()
        )
        files_to_rewrite = []
        for uri, matched_numbers in (
            matched_files.groupBy(folder)
            .agg(collect_set(part_number.cast("int")))
            .collect()
        ):
            affected_folder = _relative_path(uri)
            active_files = self.read(
                table,
                paths=[
                    path for path in paths if get_part_folder(path) == affected_folder
                ],
            ).inputFiles()
            retained_ranges = find_longest_ranges(
                set(map(number_of, active_files)).difference(matched_numbers)
            )
            files_to_rewrite += (
                _relative_path(file)
                for file in active_files
                if not any(
                    number_of(file) in part_range for part_range in retained_ranges
                )
            )
            paths = [
                path for path in paths if get_part_folder(path) != affected_folder
            ] + [build_part_glob(affected_folder, retained_ranges)] * bool(
                retained_ranges
            )
        return sorted(files_to_rewrite), sorted(paths)

    def glob(self, table: str) -> str | None:
        """Return one absolute glob matching all of a table's active paths, for external readers."""
        paths = self.paths(table) if self.has(table) else []
        return (
            f"{(self.root / _DATA_DIR).absolute()}/{{{','.join(paths)}}}"
            if paths
            else None
        )

    def unused_folders(self) -> list[str]:
        """List the folders that the latest commit doesn't reference: superseded versions and abandoned writes.

        The library never deletes them, since a running query or load may still need one.
        """
        tables = self._latest()["tables"].values()
        active_folders = {
            tuple(path.split("/")[:2])
            for metadata in tables
            for path in metadata["paths"]
        }
        data_dir = self.root / _DATA_DIR
        all_folders = [
            (table, folder)
            for table in data_dir.names()
            for folder in (data_dir / table).names()
        ]
        return [
            (data_dir / table / folder).path
            for table, folder in all_folders
            if (table, folder) not in active_folders
        ]

    def read(
        self,
        table: str,
        schema: StructType | None = None,
        paths: Sequence[str] | None = None,
        **options: object,
    ) -> DataFrame:
        """Read a table's committed rows, optionally restricted to the given `paths`."""
        if not self.has(table):
            raise LookupError(f"{self.root} has no table {table}")
        metadata = self._known["tables"][table]
        schema = schema or StructType.fromJson(metadata["schema"])
        return self._scan(
            metadata["paths"] if paths is None else paths, schema, options
        )

    def read_staged(self, *staged_writes: StagedWrite) -> DataFrame:
        """Read a table's staged rows as written, for validation and dependent writes before the commit."""
        return self._scan(
            [staged.path for staged in staged_writes if staged.n_rows],
            staged_writes[0].schema,
            {},
        )

    def stage(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> StagedWrite:
        """Write `df` to a new folder for a later commit."""
        start_time = time.monotonic()
        folder = NewFolder(self.root / _DATA_DIR / table, "load")
        metrics = WriteMetrics(n_rows=F.count("*"))
        writer = metrics.watch(df).write.format(self._format).options(**self._options)
        writer.save(folder.path, partitionBy=list(partition_by) or None)
        schema = df.drop(*partition_by).schema
        return StagedWrite(
            table, folder, schema, metrics["n_rows"], time.monotonic() - start_time
        )

    def stage_parts(self, table: str, df: DataFrame, n_parts: int) -> list[StagedWrite]:
        """Stage rows for several commits in one job. The `part_no` column assigns each row to a commit."""
        if n_parts == 1:
            return [self.stage(table, df.drop(PART_COLUMN))]
        part_metrics = PartWriteMetrics(n_parts, n_rows=lit(1))
        staged = self.stage(table, part_metrics.watch(df), partition_by=[PART_COLUMN])
        return [
            StagedWrite(
                table,
                staged.folder,
                staged.schema,
                metrics["n_rows"],
                staged.seconds,
                f"{PART_COLUMN}={part_no}",
            )
            for part_no, metrics in enumerate(part_metrics)
        ]

    def commit(
        self,
        *,
        replace: Iterable[StagedWrite] = (),
        append: Iterable[StagedWrite] = (),
        keep: Mapping[str, Sequence[str]] | None = None,
        empty: Mapping[str, StructType] | None = None,
        progress: Mapping[str, object] | None = None,
        log: Iterable[Mapping[str, object]] = (),
    ) -> int:
        """Atomically commit changes to any number of tables and return the new version.

        Args:
            replace: staged writes that overwrite their table.
            append: staged writes appended to their table, which is created if it doesn't exist.
            keep: per table, the existing paths to retain; all others are dropped from the manifest.
            empty: tables to create or truncate, with their schemas.
            progress: progress markers committed atomically with the data.
            log: log records to store with this commit; see `read_log`.
        """
        latest = self._latest()
        version = latest["version"] + 1
        tables = {name: dict(metadata) for name, metadata in latest["tables"].items()}
        replace = list(replace)
        for name, schema in {
            **(empty or {}),
            **{staged.table: staged.schema for staged in replace},
        }.items():
            tables[name] = _empty_table_metadata(schema, rewritten_at=version)
        for name, paths in (keep or {}).items():
            tables[name].update(paths=list(paths), n_rows=None, rewritten_at=version)
        for staged in (*replace, *append):
            metadata = tables.setdefault(
                staged.table, _empty_table_metadata(staged.schema, rewritten_at=0)
            )
            if metadata["n_rows"] is not None:
                metadata["n_rows"] += staged.n_rows
            if staged.n_rows or (staged in replace and not staged.partition):
                metadata["paths"] = [*metadata["paths"], staged.path]
            else:
                staged.discard()

        merged_progress = {**latest["progress"], **(progress or {})}
        manifest = {
            "version": version,
            "tables": tables,
            "progress": merged_progress,
            "log": list(log),
        }
        temp_file = self.root / f"commits/.draft-{uuid4().hex}"
        temp_file.write_text(json.dumps(manifest, default=str))
        temp_file.publish_as(self._commit_file(version))
        self._known = manifest
        return version

    def create(self, schemas: Mapping[str, StructType]) -> None:
        """Create any missing tables as empty tables."""
        existing_tables = self._latest()["tables"]
        if missing_tables := {
            table: schema
            for table, schema in schemas.items()
            if table not in existing_tables
        }:
            self.commit(empty=missing_tables)

    def overwrite(
        self, table: str, df: DataFrame, progress: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Overwrite one table and return its committed rows. `df` may be derived from the table itself."""
        self.commit(replace=[self.stage(table, df)], progress=progress)
        return self.read(table)

    def read_log(self, schema: StructType) -> DataFrame:
        """Read the log records of all commits, each with its `version`."""
        reader = self.spark.read.schema(
            f"version long, log array<{schema.simpleString()}>"
        )
        return reader.json((self.root / "commits").path).select(
            "version", inline("log")
        )

    def _scan(
        self, paths: Sequence[str], schema: StructType, options: Mapping[str, object]
    ) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.format(self._format).options(
            recursiveFileLookup=True, **self._options, **options
        )
        return reader.schema(schema).load(
            [(self.root / _DATA_DIR / path).path for path in paths]
        )

    def _commit_file(self, version: int) -> Location:
        return self.root / f"commits/{version:010}.json"

    def _commit_record(self, version: int) -> dict:
        if version == 0:
            return {"version": 0, "tables": {}, "progress": {}}
        return json.loads(self._commit_file(version).read_text())

    def _latest(self) -> dict:
        """Return the latest stored commit. Versions are contiguous, so exponential search avoids a directory listing."""
        version, stride = self._known["version"], 1
        while stride:
            if self._commit_file(version + stride).exists():
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version != self._known["version"]:
            self._known = self._commit_record(version)
        return self._known


def _empty_table_metadata(schema: StructType, rewritten_at: int) -> dict:
    return {
        "schema": schema.jsonValue(),
        "paths": [],
        "n_rows": 0,
        "rewritten_at": rewritten_at,
    }


def _relative_path(uri: str) -> str:
    """Convert a data URI to the path recorded in commits. Paths are relative so that a store can be copied."""
    return unquote(uri.rpartition(f"/{_DATA_DIR}/")[2])
