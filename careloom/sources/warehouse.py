"""The target warehouse: Parquet tables with atomic multi-table commits.

Parquet files are immutable, and overwriting a directory deletes the old data before the new data
is committed. Each write therefore goes to a new directory, and a small JSON manifest per release
lists the directories that make up each table::

    <root>/<table>/7-<random name>/part-*.parquet
    <root>/_releases/000000007.json

A job stages changes in a draft and commits by creating the next manifest. Until then, readers see
the previous release. A warehouse supports one writer at a time and never deletes data.
"""

import json
import logging
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from careloom.schemas import LONG, TARGET_SCHEMAS, conform_to_schema, literal_table
from careloom.scratch import COMPRESSION_OPTIONS, new_scratch_path
from careloom.session import run_concurrently
from careloom.sources import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableMetadata:
    """Metadata for one table in a release.

    ``n_added`` is the number of rows this release inserted. ``highest_id`` is the high-water mark
    of the ``<table>_id`` column, stored so that the next load can avoid a table scan.
    """

    schema: str
    folders: Sequence[str] = ()
    n_rows: int = 0
    n_added: int = 0
    highest_id: int = 0


@dataclass
class Release:
    """A point-in-time snapshot of the warehouse tables.

    ``written`` lists the tables this release wrote. For each stream, ``stream_batches`` holds the
    last committed batch id and ``stream_inputs`` holds the last seen version of the source files.
    """

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, TableMetadata] = field(default_factory=dict)
    written: list[str] = field(default_factory=list)
    stream_batches: dict[str, int] = field(default_factory=dict)
    stream_inputs: dict[str, str | None] = field(default_factory=dict)
    _opened: dict[tuple[str, ...], DataFrame] = field(
        default_factory=dict, init=False, repr=False
    )

    def describe(self, table: str) -> TableMetadata:
        """Return a table's metadata. An OMOP table that was never written is treated as empty."""
        if table not in self.tables and table in TARGET_SCHEMAS:
            return TableMetadata(TARGET_SCHEMAS[table].json())
        return self.tables[table]

    def read(self, table: str) -> DataFrame:
        """Read the table as of this release."""
        return self._read(table, self.paths(table))

    def read_written(self, table: str) -> DataFrame:
        """Read only the rows that this release wrote to the table."""
        prefix = files.join(self.root, table, f"{self.number}-")
        return self._read(
            table, [path for path in self.paths(table) if path.startswith(prefix)]
        )

    def paths(self, table: str) -> list[str]:
        """Return the table's Parquet directories, for tools that read them directly."""
        return [
            files.join(self.root, folder) for folder in self.describe(table).folders
        ]

    def _read(self, table: str, paths: Sequence[str]) -> DataFrame:
        schema = _parse_schema(self.describe(table))
        if not paths:
            return literal_table(self.spark, [], schema)
        # Directories are immutable once written, so their file listings can be cached.
        if tuple(paths) not in self._opened:
            self._opened[tuple(paths)] = self.spark.read.schema(schema).parquet(*paths)
        return self._opened[tuple(paths)]

    def _save(self, path: str) -> None:
        manifest = {
            "tables": {
                name: asdict(metadata) for name, metadata in self.tables.items()
            },
            "written": self.written,
            "stream_batches": self.stream_batches,
            "stream_inputs": self.stream_inputs,
        }
        files.create_text_atomically(self.spark, path, json.dumps(manifest, indent=1))

    def _restore(self, path: str) -> None:
        manifest = json.loads(files.read_text(self.spark, path))
        self.tables = {
            name: TableMetadata(**metadata)
            for name, metadata in manifest["tables"].items()
        }
        self.written = manifest["written"]
        self.stream_batches = manifest["stream_batches"]
        self.stream_inputs = manifest.get("stream_inputs", {})


class Draft(Release):
    """An uncommitted release. Threads may write to different tables concurrently.

    With a ``run_key``, the draft checkpoints its progress after each table write. A later draft of
    the same release with the same key resumes from the latest checkpoint.
    """

    def __init__(self, base: Release, run_key: str | None = None):
        tables = {
            name: replace(metadata, n_added=0) for name, metadata in base.tables.items()
        }
        stream_state = dict(base.stream_batches), dict(base.stream_inputs)
        super().__init__(
            base.spark, base.root, base.number + 1, tables, [], *stream_state
        )
        self._lock = threading.Lock()
        self._notes = run_key and files.join(
            self.root, "_drafts", f"{self.number}-{run_key}"
        )
        self._n_notes = (
            _latest_file_number(self.spark, self._notes) if self._notes else 0
        )
        if self._n_notes:
            self._restore(_numbered_file_path(self._notes, self._n_notes))
            log.info(
                "Resuming release %d, which already has %s", self.number, self.written
            )

    def append(self, table: str, rows: DataFrame, **options: int) -> int:
        """Append ``rows``, matching columns by name, and return the number of rows written.

        ``options`` are passed to the Parquet writer.
        """
        return self._write(table, self._stored(table, rows), rows, options)

    def overwrite(
        self, table: str, rows: DataFrame, *, n_kept: int = 0, **options: int
    ) -> int:
        """Overwrite the table with ``rows`` and return the number of rows written.

        ``rows`` may be derived from the table itself. In that case, the ``n_kept`` retained rows
        do not count as added, and the ids of deleted rows are never reused.
        """
        highest_id = self._stored(table, rows).highest_id if n_kept else 0
        base_metadata = replace(
            _empty_table_metadata(rows), n_added=-n_kept, highest_id=highest_id
        )
        return self._write(table, base_metadata, rows, options)

    def merge_small_folders(
        self,
        table: str,
        max_folders: int,
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        **options: int,
    ) -> None:
        """Compact the newest directories into one if the table has more than ``max_folders``.

        ``transform`` is applied to the compacted rows. Older directories are included until one is
        larger than the total selected so far, so a row is rewritten roughly once each time its
        directory doubles in size.
        """
        metadata = self.describe(table)
        paths = self.paths(table)
        if len(paths) <= max_folders:
            return
        sizes = [files.fingerprint(self.spark, path)[-1] for path in paths]
        start = max_folders - 1
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        rows = self._read(table, paths[start:])
        base_metadata = replace(
            metadata,
            folders=metadata.folders[:start],
            n_rows=metadata.n_rows - rows.count(),
        )
        self._write(table, base_metadata, transform(rows), options)
        self.tables[table] = replace(self.tables[table], n_added=metadata.n_added)

    def overwrite_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.overwrite, *entry) for entry in tables.items())
        )

    def clear(self, *tables: str) -> None:
        """Truncate the tables, keeping their schemas and restarting their ids at 1."""
        with self._lock:
            for table in self.tables.keys() & tables:
                self.tables[table] = TableMetadata(self.tables[table].schema)

    def publish(self) -> Release:
        """Commit all changes atomically. Fails if another writer already published this release."""
        for table in [
            name for name, metadata in self.tables.items() if not metadata.folders
        ]:
            self.overwrite(table, self.read(table))
        self._save(_numbered_file_path(files.join(self.root, "_releases"), self.number))
        added_counts = {table: self.tables[table].n_added for table in self.written}
        log.info(
            "Published release %d of %s, adding rows: %s",
            self.number,
            self.root,
            added_counts,
        )
        stream_state = self.stream_batches, self.stream_inputs
        return Release(
            self.spark, self.root, self.number, self.tables, self.written, *stream_state
        )

    def _stored(self, table: str, rows: DataFrame) -> TableMetadata:
        is_known = table in self.tables or table in TARGET_SCHEMAS
        return self.describe(table) if is_known else _empty_table_metadata(rows)

    def _write(
        self, table: str, metadata: TableMetadata, rows: DataFrame, options: Mapping
    ) -> int:
        schema = _parse_schema(metadata)
        id_column = f"{table}_id"
        has_ids = id_column in schema.names and schema[id_column].dataType == LONG
        folder = f"{table}/{self.number}-{uuid.uuid4().hex}"
        observation = Observation()
        conform_to_schema(rows, schema).observe(
            observation,
            count("*").alias("n"),
            F.max(id_column if has_ids else lit(0)).alias("top"),
        ).write.options(**COMPRESSION_OPTIONS | options).parquet(
            files.join(self.root, folder)
        )
        n_rows = observation.get["n"]
        highest_id = observation.get["top"] or 0
        log.info("Wrote %d rows to %s", n_rows, table)
        with self._lock:
            self.tables[table] = replace(
                metadata,
                folders=(
                    [*metadata.folders, folder]
                    if n_rows or not metadata.folders
                    else metadata.folders
                ),
                n_rows=metadata.n_rows + n_rows,
                n_added=metadata.n_added + n_rows,
                highest_id=max(metadata.highest_id, highest_id),
            )
            self.written.append(table)
            if self._notes:
                self._n_notes += 1
                self._save(_numbered_file_path(self._notes, self._n_notes))
        return n_rows


class Warehouse:
    """Versioned tables under ``root``, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = new_scratch_path(spark, "warehouse") if root is None else str(root)
        self._releases = files.join(self.root, "_releases")
        self._last_seen = _latest_file_number(spark, self._releases)

    def latest(self) -> Release:
        """Return the latest release, or an empty one if nothing has been published."""
        while files.exists(
            self.spark, _numbered_file_path(self._releases, self._last_seen + 1)
        ):
            self._last_seen += 1
        return self.release(self._last_seen)

    def release(self, number: int) -> Release:
        """Load a release by number. Release 0 is the empty warehouse."""
        release = Release(self.spark, self.root, number)
        if number:
            release._restore(_numbered_file_path(self._releases, number))
        return release

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest release."""
        return self.latest().read(table)

    def draft(self, run_key: str | None = None) -> Draft:
        """Start the next release, or resume it from an interrupted run with the same key."""
        return Draft(self.latest(), run_key)

    def save(self, **tables: DataFrame) -> Release:
        """Overwrite the given tables and publish them in a single release."""
        draft = self.draft()
        draft.overwrite_all(tables)
        return draft.publish()

    def store(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite and publish one table, then read it back."""
        return self.save(**{table: rows}).read(table)

    def superseded_paths(self, *, keep_releases: int = 2) -> list[str]:
        """List table directories referenced only by older releases, for the site's retention job."""
        latest_number = self.latest().number
        numbers = range(1, latest_number + 1)

        def get_referenced_paths(release_numbers: range) -> set[str]:
            releases = map(self.release, release_numbers)
            return {
                path
                for release in releases
                for table in release.tables
                for path in release.paths(table)
            }

        n_expired = max(latest_number - max(keep_releases, 1), 0)
        return sorted(
            get_referenced_paths(numbers[:n_expired])
            - get_referenced_paths(numbers[n_expired:])
        )


def _empty_table_metadata(rows: DataFrame) -> TableMetadata:
    return TableMetadata(rows.schema.toNullable().json())


def _parse_schema(metadata: TableMetadata) -> StructType:
    return StructType.fromJson(json.loads(metadata.schema))


def _numbered_file_path(folder: str, number: int) -> str:
    return files.join(folder, f"{number:09d}.json")


def _latest_file_number(spark: SparkSession, folder: str) -> int:
    paths = files.list_files(spark, folder) if files.exists(spark, folder) else []
    return max((int(PurePosixPath(path).stem) for path in paths), default=0)
