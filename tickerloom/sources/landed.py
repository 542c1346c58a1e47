"""Read a landing folder as a table of ``folder``, ``file_name``, ``modified_at`` and ``file_bytes``.

Spark's built-in file source skips empty files and names that start with a dot or an underscore,
and a single unreadable file fails the whole read. Landing folders contain all of these, so the
executors list and open files directly through Arrow file systems.
"""

from __future__ import annotations

import io
import posixpath
from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase
from itertools import batched
from typing import IO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    struct,
    substr,
    substring_index,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from tickerloom.runtime import materialize, get_shuffle_partitions
from tickerloom.sources.folders import Folder

LOCATION = pa.struct({"store": pa.string(), "path": pa.string()})

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)

_BATCH_ROWS = 10_000
_BATCH_BYTES = 16 << 20
_RANGE_BYTES = 1 << 20


def list_landed_files(
    spark: SparkSession, folder: str, pattern: str = "*", n_tasks: int | None = None
) -> DataFrame:
    """Recursively list files whose names match the glob pattern, with their ``location`` instead of their content.

    The ``folder`` column is relative to the input folder. Subfolders are listed in parallel across
    ``n_tasks`` tasks, by default one per shuffle partition.
    """
    root = Folder(spark, folder)
    store, root_path = root.store, root.local_part

    def list_children(parents_df: DataFrame, recursive: bool) -> DataFrame:
        def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            children = (
                child for row in rows for child in _list_entries(store, row, recursive)
            )
            matches = (
                row
                for row in children
                if row["is_folder"]
                or fnmatchcase(posixpath.basename(row["path"]), pattern)
            )
            return (
                pa.RecordBatch.from_pylist(list(batch_rows), _ENTRY_SCHEMA)
                for batch_rows in batched(matches, _BATCH_ROWS)
            )

        return parents_df.mapInArrow(map_batches, from_arrow_schema(_ENTRY_SCHEMA))

    root_df = spark.range(0, 1, numPartitions=1).select(
        lit(root_path).alias("path"), lit(True).alias("is_folder")
    )
    top_level_df = list_children(root_df, recursive=False).repartition(
        n_tasks or get_shuffle_partitions(spark), "path"
    )
    entries_df = list_children(top_level_df, recursive=True)
    return materialize(as_listing(entries_df.where(~col("is_folder")), root))


def as_listing(files_df: DataFrame, root: Folder) -> DataFrame:
    """Build listing rows from the ``path`` and ``modified_at`` of files under ``root``."""
    relative_path = substr("path", lit(len(root.local_part.rstrip("/")) + 2))
    return files_df.select(
        regexp_extract(relative_path, r"(?s)(.*)/", 1).alias("folder"),
        substring_index("path", "/", -1).alias("file_name"),
        "modified_at",
        struct(lit(root.store).alias("store"), "path").alias("location"),
    )


def with_content(files_df: DataFrame) -> DataFrame:
    """Read listed files into ``file_bytes``, which is null for unreadable files.

    Filter the listing first to avoid opening unneeded files. A DataFrame that already has
    ``file_bytes`` is returned unchanged.
    """
    if "file_bytes" in files_df.columns:
        return files_df

    def read_contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            locations, contents, buffered_bytes = batch["location"].to_pylist(), [], 0
            filesystems = {
                store: open_filesystem(store)
                for store in {location["store"] for location in locations}
            }
            for n_read, location in enumerate(locations, start=1):
                contents.append(
                    _content(filesystems[location["store"]], location["path"])
                )
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _BATCH_BYTES or n_read == len(locations):
                    rows = batch.slice(
                        n_read - len(contents), len(contents)
                    ).drop_columns("location")
                    yield rows.append_column(
                        "file_bytes", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    schema = StructType(
        [*files_df.drop("location").schema, StructField("file_bytes", BinaryType())]
    )
    return files_df.repartition(
        get_shuffle_partitions(files_df.sparkSession), "location"
    ).mapInArrow(read_contents, schema)


def read_landed_files(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> DataFrame:
    """List files with ``list_landed_files`` and read their content."""
    return with_content(list_landed_files(spark, folder, pattern))


def open_landed(file: dict) -> IO[bytes]:
    """Open a row's ``file_bytes`` as a stream, or the file at its ``location`` for range reads. Used inside tasks."""
    if "file_bytes" in file:
        return io.BytesIO(file["file_bytes"])
    store = file["location"]["store"]
    path = file["location"]["path"]
    return _RangeReader(
        open_filesystem(store).open_input_file(path.lstrip("/")), _RANGE_BYTES
    )


class _RangeReader(io.BufferedReader):
    """Arrow file wrapper that raises ``OSError`` on a seek before the start, as ``zipfile`` expects of regular files."""

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return super().seek(offset, whence)
        except ValueError as error:
            raise OSError(str(error)) from error


def open_filesystem(store: str) -> fs.FileSystem:
    """Return the Arrow file system for a ``Folder.store``. It expects paths without a leading slash."""
    filesystem, base_path = fs.FileSystem.from_uri(store.replace("s3a://", "s3://"))
    return fs.SubTreeFileSystem(base_path or "/", filesystem)


def _list_entries(store: str, entry: dict, recursive: bool) -> Iterator[dict]:
    """Yield a folder's entries, or the entry itself if it is a file."""
    if not entry["is_folder"]:
        yield entry
        return
    for info in open_filesystem(store).get_file_info(
        fs.FileSelector(entry["path"].lstrip("/"), recursive=recursive)
    ):
        is_folder = info.type == fs.FileType.Directory
        yield {
            "path": f"/{info.path}",
            "is_folder": is_folder,
            "modified_at": info.mtime,
        }


def _content(filesystem: fs.FileSystem, path: str) -> bytes | None:
    try:
        with filesystem.open_input_stream(path.lstrip("/"), compression=None) as stream:
            return stream.readall()
    except OSError:
        return None
