"""Job output tables: plain Parquet or CSV datasets at fixed paths that contain only current rows.

Spark's overwrite mode deletes the existing data first, so the table is lost if the job fails midway.
Instead, Spark writes to a staging directory next to the output. Once complete, the staged data is
swapped in and the previous version is archived in the output's history. Nothing is ever deleted, and
readers only need the path. Concurrent writes to the same output are not supported.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, split
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.functions.text import percent_decode
from tickerloom.operators.revisions import deduplicate_by_key
from tickerloom.sources import csv_files
from tickerloom.sources.folders import BINARY_FILE_SCHEMA, Folder

# Commit marker for a staged write, and later for the published output. Lists the partitions to remove, one per line.
_COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing layout: ``count`` buckets hashed on ``column`` and sorted by ``column`` and ``then_by``.

    A write uses at least ``min_tasks`` tasks. If that exceeds ``count``, each bucket gets multiple files.
    """

    count: int
    column: str
    then_by: str
    min_tasks: int = 1


@dataclass(frozen=True)
class OutputTable:
    """A ``parquet`` or ``csv`` table at ``path``, with previous versions archived in ``path.history``.

    ``schema`` is required for reads unless the table is unpartitioned Parquet. A DataFrame read
    from the table becomes invalid once its underlying data is overwritten.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    buckets: BucketSpec | None = None

    def replace(self, df: DataFrame, split_by: Sequence[str] = ()) -> None:
        """Overwrite the entire table. The ``split_by`` columns only distribute large partitions across tasks."""
        with self.replacement() as staging_dir:
            self._write(df, staging_dir, split_by)

    @contextmanager
    def replacement(self) -> Iterator[Folder]:
        """Yield an empty staging directory that replaces the table's contents if the block succeeds."""
        staging_dir = self._new_draft("whole")
        yield staging_dir
        self._publish(staging_dir)

    def replace_partitions(
        self, df: DataFrame, split_by: Sequence[str] = (), within: Column | None = None
    ) -> None:
        """Overwrite the partitions present in ``df`` and remove any others that match the ``within`` predicate.

        No other partitions are read, written or moved.
        """
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions")
        self.settle()
        if not self.exists():
            self.replace(df, split_by)
            return
        staging_dir, stale_partitions = self._new_draft("parts"), []
        self._write(df, staging_dir, split_by)
        if within is not None:
            existing_df = self._partitions(self._current).where(within)
            stale_partitions = (
                existing_df.join(self._partitions(staging_dir), "folder", "left_anti")
                .select("folder")
                .collect()
            )
        self._publish(staging_dir, [row["folder"] for row in stale_partitions])

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        self.settle()
        if self.exists():
            self._write(df, self._current)
        else:
            self.replace(df)

    def written_by(self, min_tasks: int) -> OutputTable:
        """Return this table configured to use at least ``min_tasks`` tasks for bucketed writes."""
        return (
            replace(self, buckets=replace(self.buckets, min_tasks=min_tasks))
            if self.buckets
            else self
        )

    def settle(self) -> None:
        """Commit a complete staged write or archive an incomplete one. Call this first to recover an interrupted job.

        Safe to retry: each step moves a directory, so completed steps are skipped.
        """
        staging_dir = self._history.child("draft")
        if not staging_dir.exists():
            return
        staged_table = staging_dir.child("whole")
        staged_partitions = staging_dir.child("parts")
        archive_dir = staging_dir.child("replaced")
        if staged_table.has(_COMPLETE):
            _swap_directories(staged_table, self._current, archive_dir, depth=0)
        elif staged_partitions.has(_COMPLETE):
            self._swap_partitions(staged_partitions, archive_dir)
            for name in staged_partitions.read_text(_COMPLETE).split("\n"):
                if name and self._current.has(name):
                    self._current.child(name).move_to(archive_dir.child(name))
        staging_dir.move_to(
            self._history.child(f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}")
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._current.has(_COMPLETE)

    def read(self) -> DataFrame:
        """Read the current data. Before the first write, a table with a declared schema reads as empty."""
        if self.exists():
            return self._declared(
                self.spark.read.load(
                    self.path, self.file_format, self.schema, **self._read_options
                )
            )
        if self.schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return empty_frame(self.spark, self.schema)

    def partitions(self) -> DataFrame:
        """Return the current partition values without opening any files."""
        return self._partitions(self._current).drop("folder")

    def history(self) -> list[str]:
        """List the archives of overwritten or removed data, oldest first. Each has the table's directory layout."""
        archive_dirs = [
            self._history.child(f"{name}/replaced") for name in self._history.entries()
        ]
        return [folder.path for folder in archive_dirs if folder.exists()]

    def as_table(self, name: str) -> DataFrame:
        """Register the output as an external table in the Spark catalog if needed, sync its partitions and read it.

        This enables catalog-based partition pruning and exposes the bucketing to the planner.
        """
        if not self.spark.catalog.tableExists(name):
            self._create_table(name, self._current)
        elif self._location_of(name) != self._current.path:
            raise ValueError(
                f"The catalog's table {name} is not the one in {self.path}"
            )
        if self.partition_by and self._current.exists():
            self.spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(name)
        return self._declared(self.spark.table(name))

    @property
    def _current(self) -> Folder:
        return Folder(self.spark, self.path)

    @property
    def _history(self) -> Folder:
        return Folder(self.spark, f"{self._current.path}.history")

    @property
    def _read_options(self) -> dict[str, str]:
        return csv_files.READ_OPTIONS if self.file_format == "csv" else {}

    def _new_draft(self, kind: str) -> Folder:
        self.settle()
        if not self.exists() and self._current.entries():
            raise FileExistsError(f"{self.path} holds files that no job has published")
        return self._history.child(f"draft/{kind}")

    def _publish(
        self, staging_dir: Folder, stale_partitions: Sequence[str] = ()
    ) -> None:
        staging_dir.publish_text(_COMPLETE, "\n".join(stale_partitions))
        self.settle()

    def _swap_partitions(self, staging_dir: Folder, archive_dir: Folder) -> None:
        _swap_directories(
            staging_dir, self._current, archive_dir, depth=len(self.partition_by)
        )

    def _write(
        self, df: DataFrame, folder: Folder, split_by: Sequence[str] = ()
    ) -> None:
        df = self._declared(df, *split_by)
        if self.buckets:
            self._write_buckets(df, folder)
            return
        if self.partition_by:
            # Rebalance so that small partitions get one file each and large ones are split across tasks.
            df = df.hint("rebalance", *self.partition_by, *split_by).drop(*split_by)
        options = csv_files.WRITE_OPTIONS if self.file_format == "csv" else {}
        df.write.save(
            folder.path, self.file_format, "append", list(self.partition_by), **options
        )

    def _write_buckets(self, df: DataFrame, folder: Folder) -> None:
        """Write via a temporary external table, as bucketing requires the catalog. Dropping it keeps the files."""
        temp_table = f"bucketed_{uuid.uuid4().hex}"
        self._create_table(temp_table, folder)
        try:
            # Round up to a multiple of the bucket count so that each task writes to a single bucket.
            num_tasks = self.buckets.count * math.ceil(
                self.buckets.min_tasks / self.buckets.count
            )
            repartitioned_df = df.repartition(num_tasks, self.buckets.column)
            repartitioned_df.select(
                *self.spark.table(temp_table).columns
            ).write.insertInto(temp_table)
        finally:
            self.spark.sql(f"DROP TABLE {temp_table}")

    def _create_table(self, name: str, folder: Folder) -> None:
        clauses = [f"CREATE TABLE {name} ({self.schema}) USING {self.file_format}"]
        if self._read_options:
            clauses.append(
                f"OPTIONS ({', '.join(f'{key} = :{key}' for key in self._read_options)})"
            )
        if self.partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(self.partition_by)})")
        if buckets := self.buckets:
            sort_cols = f"{buckets.column}, {buckets.then_by}"
            clauses.append(
                f"CLUSTERED BY ({buckets.column}) SORTED BY ({sort_cols}) INTO {buckets.count} BUCKETS"
            )
        self.spark.sql(
            " ".join([*clauses, "LOCATION :folder"]),
            args={"folder": folder.path, **self._read_options},
        )

    def _location_of(self, table: str) -> str:
        description = json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0]
        )
        return Folder(self.spark, description["location"]).path

    def _partitions(self, root: Folder) -> DataFrame:
        """List the partition values under ``root``, with each partition's relative path in ``folder``."""
        table_schema = StructType.fromDDL(self.schema)
        partition_ddl = StructType(
            [table_schema[name] for name in self.partition_by]
        ).toDDL()
        if not root.subfolders():
            return empty_frame(self.spark, f"{partition_ddl}, folder string")
        files_df = self.spark.read.load(
            root.path, "binaryFile", f"{BINARY_FILE_SCHEMA}, {partition_ddl}"
        )
        segments = F.slice(
            split("_metadata.file_path", "/"),
            -1 - len(self.partition_by),
            len(self.partition_by),
        )
        return files_df.select(
            *self.partition_by,
            percent_decode(array_join(segments, "/")).alias("folder"),
        ).distinct()

    def _declared(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        return (
            df
            if self.schema is None
            else df.select(*StructType.fromDDL(self.schema).names, *extra_cols)
        )


def _swap_directories(
    staging_dir: Folder, target_dir: Folder, archive_dir: Folder, depth: int
) -> None:
    """Move the directories ``depth`` levels below ``staging_dir`` into ``target_dir``, archiving any they replace."""
    if not target_dir.exists():
        staging_dir.move_to(target_dir)
    elif depth == 0:
        target_dir.move_to(archive_dir)
        staging_dir.move_to(target_dir)
    else:
        for name in staging_dir.subfolders():
            _swap_directories(
                staging_dir.child(name),
                target_dir.child(name),
                archive_dir.child(name),
                depth - 1,
            )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table where the current row for each ``key`` is the one with the greatest ``newer_by``.

    Merges are append-only, so their cost depends on batch size rather than table size. They are idempotent
    and order-independent because rows are deduplicated on read. A key must determine its partition.
    """

    output: OutputTable
    key: Sequence[str]
    newer_by: Column

    def merge(self, updates_df: DataFrame, min_tasks: int = 1) -> None:
        """Upsert rows, using at least ``min_tasks`` write tasks if the table is bucketed."""
        self.output.written_by(min_tasks).append(self.newest(updates_df))

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the latest row per key, optionally filtered by a semi join on the key columns in ``among``."""
        revisions_df = self.output.read()
        filtered_df = (
            revisions_df
            if among is None
            else revisions_df.join(among, among.columns, "left_semi")
        )
        return self.newest(filtered_df).select(*revisions_df.columns)

    def compact(self) -> None:
        """Rewrite the table with only the latest row per key to reduce deduplication work on read."""
        self.output.settle()
        self.output.replace(self.read())

    def newest(self, revisions_df: DataFrame) -> DataFrame:
        """Deduplicate the given rows, keeping the latest for each key."""
        return deduplicate_by_key(
            revisions_df,
            list(dict.fromkeys([*self.key, *self.output.partition_by])),
            self.newer_by,
        )


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        to_arrow_schema(struct_type).empty_table(), struct_type
    )
