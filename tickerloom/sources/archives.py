"""Read ZIP archives from rows of ``folder``, ``file_name`` and either ``location`` or ``file_bytes``.

Spark has no ZIP reader, so file content passes through Python here, for decompression only. For each
landed archive, one task reads just the central directory at the end of the file. The members are then
distributed across tasks, each of which reads only its own byte range and decompresses it once. Members
are emitted as line-aligned chunks, so no task has to hold an entire archive or member in memory.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, sort_array, when
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.operators.joins import skew_join
from tickerloom.operators.revisions import deduplicate_by_key
from tickerloom.runtime import materialize, get_shuffle_partitions
from tickerloom.sources.landed import LOCATION, open_landed

ARCHIVE = ("folder", "file_name")
CHUNK_BYTES = 1 << 20

# Approximate size of the batches returned to the JVM, including a fixed per-row overhead.
_BATCH_BYTES = 16 << 20
_ROW_BYTES = 256

# Exceptions the standard library raises for corrupt, encrypted or unsupported archives.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_NAMES = {"folder": pa.string(), "file_name": pa.string()}
_CONTENTS = pa.schema({**_NAMES, "member_names": pa.list_(pa.string())})
_SHARES = pa.schema(
    {
        **_NAMES,
        "location": LOCATION,
        "first": "int32",
        "stop": "int32",
        "directory_digest": "binary",
    }
)
_CHUNKS = pa.schema(
    {
        **_NAMES,
        "member_name": "string",
        "first_line": "binary",
        "chunk_no": "int32",
        "content": "binary",
        # The following fields are set only on a member's last row.
        "status": "string",
        "size_bytes": "int64",
        "digest": "string",
        "n_members": "int32",
    }
)
CHUNK_SCHEMA = from_arrow_schema(_CHUNKS)


def list_contents(archives_df: DataFrame) -> DataFrame:
    """Return each archive's distinct ``member_names``, excluding directories, or null if listing fails.

    Only the central directory is read, so nothing is decompressed and checksums are not verified.
    """

    def list_members(file: dict) -> Iterator[dict]:
        try:
            with _open_archive(file) as (_, entries):
                yield {"member_names": sorted({entry.filename for entry in entries})}
        except _DAMAGE:
            yield {}

    return _flat_map_files(
        _select_archive_columns(archives_df), list_members, _CONTENTS
    )


def extract_chunks(archives_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Extract all archive members as numbered, line-aligned chunks, without filtering out invalid archives.

    Each chunk includes its member's first non-empty line. The last chunk also has its ``status``, size and
    SHA-256 ``digest``. Materialize the result, then filter it with ``select_valid_chunks``.
    """
    files_df = _select_archive_columns(archives_df)
    if "location" in files_df.columns:
        splits_df = _flat_map_files(
            _repartition_round_robin(files_df),
            lambda file: _plan_entry_splits(file, chunk_bytes),
            _SHARES,
        )
        files_df = _repartition_round_robin(splits_df)
    return _flat_map_files(
        files_df, lambda file: _iter_archive_chunks(file, chunk_bytes), _CHUNKS
    )


def get_archive_statuses(chunks_df: DataFrame, *by: str) -> DataFrame:
    """Return each archive's ``status``: successful, with ``member_names``, only if all members are present and valid."""
    is_valid = (F.min("status") == "successful") & (F.count("*") >= F.max("n_members"))
    return (
        chunks_df.dropna(subset="status")
        .groupBy(*ARCHIVE, *by)
        .agg(
            when(is_valid, "successful").otherwise("failed").alias("status"),
            when(is_valid, sort_array(collect_set("member_name")))
            .otherwise(array())
            .alias("member_names"),
        )
    )


def select_valid_chunks(
    chunks_df: DataFrame, attempt_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the chunks of valid archives, plus one row with status ``failed`` per invalid archive.

    If ``attempt_cols`` is given, those columns order an archive's attempts and the latest successful one is kept.
    """
    priority = F.struct(col("status") == "successful", *attempt_cols)
    best_attempts_df = materialize(
        deduplicate_by_key(
            get_archive_statuses(chunks_df, *attempt_cols).drop("member_names"),
            ARCHIVE,
            priority,
        )
    )
    successful_df = best_attempts_df.where(col("status") == "successful").drop("status")
    valid_chunks_df = skew_join(
        chunks_df.dropna(subset="chunk_no"),
        successful_df,
        successful_df.columns,
        ["member_name", "chunk_no"],
        "semi",
    )
    return valid_chunks_df.unionByName(
        best_attempts_df.where(col("status") == "failed"), allowMissingColumns=True
    )


def unpack(archives_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Materialize ``extract_chunks`` and keep the valid archives. For duplicate member names, the last is kept.

    An archive that fails to extract does not affect the others. A valid empty archive produces one row.
    """
    return select_valid_chunks(materialize(extract_chunks(archives_df, chunk_bytes)))


def wrap_plain_files(files_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunk plain files into the same schema as ``unpack``, treating each as a single-member archive."""

    def iter_file_chunks(file: dict) -> Iterator[dict]:
        with open_landed(file) as stream:
            yield from _iter_member_chunks(stream, file["file_name"], 1, chunk_bytes)

    return _flat_map_files(_select_archive_columns(files_df), iter_file_chunks, _CHUNKS)


def members(chunks_df: DataFrame) -> DataFrame:
    """Return one row per extracted member, plus one per empty or failed archive."""
    return chunks_df.dropna(subset="status").select(
        *ARCHIVE, "member_name", "status", "size_bytes", "digest"
    )


def _select_archive_columns(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        *ARCHIVE, "file_bytes" if "file_bytes" in files_df.columns else "location"
    )


def _repartition_round_robin(df: DataFrame) -> DataFrame:
    """Repartition round-robin. The rows are tiny, so AQE would otherwise coalesce them into one task."""
    return df.repartition(get_shuffle_partitions(df.sparkSession))


def _flat_map_files(
    files_df: DataFrame, map_fn: Callable[[dict], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            for row in map_fn(file):
                rows.append(
                    {"folder": file["folder"], "file_name": file["file_name"], **row}
                )
                buffered_bytes += len(row.get("content", b"")) + _ROW_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return files_df.mapInArrow(map_batches, from_arrow_schema(schema))


@contextmanager
def _open_archive(
    file: dict,
) -> Iterator[tuple[zipfile.ZipFile, list[zipfile.ZipInfo]]]:
    """Open an archive and yield it with its non-directory entries."""
    with open_landed(file) as stream, zipfile.ZipFile(stream) as archive:
        yield archive, [
            entry for entry in archive.infolist() if not entry.filename.endswith("/")
        ]


def _directory_digest(entries: list[zipfile.ZipInfo]) -> bytes:
    return hashlib.sha256(
        ascii(
            [(entry.filename, entry.CRC, entry.file_size) for entry in entries]
        ).encode()
    ).digest()


def _plan_entry_splits(file: dict, min_split_bytes: int) -> Iterator[dict]:
    """Yield the ``[first, stop)`` entry range of each split, grouping small members up to ``min_split_bytes``."""
    try:
        with _open_archive(file) as (_, entries):
            base_split = {
                "location": file["location"],
                "directory_digest": _directory_digest(entries),
            }
    except _DAMAGE:
        yield {"location": file["location"], "directory_digest": b""}
        return
    first, split_bytes = 0, 0
    for stop, entry in enumerate(entries[:-1], start=1):
        split_bytes += entry.file_size
        if split_bytes >= min_split_bytes:
            yield {**base_split, "first": first, "stop": stop}
            first, split_bytes = stop, 0
    yield {**base_split, "first": first, "stop": len(entries)}


def _iter_archive_chunks(file: dict, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunks of one archive split, or of the whole archive if no range is given."""
    try:
        with _open_archive(file) as (archive, entries):
            if file.get("directory_digest") not in (None, _directory_digest(entries)):
                raise zipfile.BadZipFile(
                    "The archive was replaced while it was being unpacked"
                )
            if not entries:
                yield {"status": "successful", "chunk_no": 0, "n_members": 0}
            for entry in entries[file.get("first") : file.get("stop")]:
                with archive.open(entry) as member:
                    chunks = _iter_member_chunks(
                        member, entry.filename, len(entries), chunk_bytes
                    )
                    if archive.getinfo(entry.filename) is entry:
                        yield from chunks
                    else:
                        # Superseded by a later member with the same name, but its checksum must still be verified.
                        yield from (
                            {"status": chunk["status"]}
                            for chunk in chunks
                            if "status" in chunk
                        )
    except _DAMAGE:
        yield {"status": "failed"}


def _iter_member_chunks(
    member: IO[bytes], name: str, n_members: int, chunk_bytes: int
) -> Iterator[dict]:
    chunk = member.read(chunk_bytes) + member.readline()
    # Extend the first chunk past any leading empty lines so it contains the first non-empty line.
    while not chunk.strip(b"\r\n") and (
        next_chunk := member.read(chunk_bytes) + member.readline()
    ):
        chunk += next_chunk
    first_line = next(
        (line for line in io.BytesIO(chunk) if line not in (b"\n", b"\r\n")), None
    )
    digest, size_bytes = hashlib.sha256(), 0
    for chunk_no in count():
        digest.update(chunk)
        size_bytes += len(chunk)
        row = {
            "member_name": name,
            "first_line": first_line,
            "chunk_no": chunk_no,
            "content": chunk,
        }
        if not (chunk := member.read(chunk_bytes) + member.readline()):
            break
        yield row
    yield {
        **row,
        "status": "successful",
        "size_bytes": size_bytes,
        "digest": digest.hexdigest(),
        "n_members": n_members,
    }
