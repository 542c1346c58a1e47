"""A streaming source that polls a landing folder for new and modified files.

Spark's file source processes each path only once, and skips empty files and names that start with
a dot or an underscore. This source emits a row whenever any file is added or modified. Offsets are
listing sequence numbers, and the changes found by each listing are recorded in a journal, so a
replayed micro-batch returns the same rows, even after a restart.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.sources.folders import Folder
from tickerloom.sources.landed import as_listing, open_filesystem

_FILE_CHANGE_SCHEMA = pa.schema(
    {"path": pa.string(), "modified_at": pa.timestamp("us", "UTC"), "size": pa.int64()}
)


def stream_landed_files(
    spark: SparkSession,
    folder: str,
    journal_path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream ``list_landed_files`` rows, oldest first, re-emitting a file when its modification time or size changes.

    Landed files are not opened; call ``with_content`` on the ones needed in each micro-batch.
    ``journal_path`` must be outside the monitored folder and should be kept with the stream's checkpoint.
    """
    root = Folder(spark, folder)
    journal_folder = Folder(spark, journal_path)
    if f"{journal_folder.path}/".startswith(f"{root.path}/"):
        raise ValueError("The journal must lie outside the folder that is followed")
    spark.dataSource.register(LandingFolder)
    changes_df = spark.readStream.format(LandingFolder.name()).load(
        store=root.store,
        folder=root.local_part,
        journal_store=journal_folder.store,
        journal=journal_folder.local_part,
        files_per_batch=files_per_batch or 0,
    )
    return as_listing(changes_df, root)


class LandingFolder(DataSource):
    """Data source that emits the ``path``, ``modified_at`` and ``size`` of new and modified files under a folder."""

    @classmethod
    def name(cls) -> str:
        return "landing_folder"

    def schema(self) -> StructType:
        return from_arrow_schema(_FILE_CHANGE_SCHEMA)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return ListingReader(dict(self.options))


class ListingReader(DataSourceStreamReader):
    """Stream reader that lists the folder on the driver and tracks one entry per file, like Spark's file source."""

    def __init__(self, options: dict[str, str]):
        self._options = options
        self._seen: dict[str, dict] | None = None
        self._n_listings = 0

    def initialOffset(self) -> dict:
        return {"listing": 0}

    def latestOffset(self) -> dict:
        """List the folder and write any changes to the journal before a micro-batch can reference them."""
        if self._seen is None:
            self._recall()
        changed_files = (
            file for file in self._list() if self._seen.get(file["path"]) != file
        )
        if changes := list(
            islice(changed_files, int(self._options["files_per_batch"]) or None)
        ):
            self._enter(changes)
        return {"listing": self._n_listings}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        return [
            InputPartition(listing_no)
            for listing_no in range(start["listing"] + 1, end["listing"] + 1)
        ]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is not None:
            yield from self._entry(partition.value).to_batches()

    @property
    def _journal(self) -> fs.FileSystem:
        return open_filesystem(self._options["journal_store"])

    def _entry_path(self, listing_no: int) -> str:
        return posixpath.join(
            self._options["journal"].lstrip("/"), f"{listing_no}.parquet"
        )

    def _entry(self, listing_no: int) -> pa.Table:
        with self._journal.open_input_file(self._entry_path(listing_no)) as stream:
            return pq.ParquetFile(stream).read()

    def _list(self) -> list[dict]:
        selector = fs.FileSelector(self._options["folder"].lstrip("/"), recursive=True)
        files = [
            info
            for info in open_filesystem(self._options["store"]).get_file_info(selector)
            if info.is_file
        ]
        files.sort(key=lambda info: (info.mtime, info.path))
        return [
            {"path": f"/{info.path}", "modified_at": info.mtime, "size": info.size}
            for info in files
        ]

    def _recall(self) -> None:
        self._seen = {}
        while self._journal.get_file_info(
            self._entry_path(self._n_listings + 1)
        ).is_file:
            self._note(self._entry(self._n_listings + 1).to_pylist())

    def _enter(self, changes: list[dict]) -> None:
        """Append a journal entry atomically by writing a temporary file and renaming it."""
        journal_fs = self._journal
        path = self._entry_path(self._n_listings + 1)
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        journal_fs.create_dir(posixpath.dirname(path))
        pq.write_table(
            pa.Table.from_pylist(changes, _FILE_CHANGE_SCHEMA),
            temp_path,
            filesystem=journal_fs,
        )
        journal_fs.move(temp_path, path)
        self._note(changes)

    def _note(self, changes: list[dict]) -> None:
        self._seen.update((file["path"], file) for file in changes)
        self._n_listings += 1
