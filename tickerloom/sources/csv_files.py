"""Read and write UTF-8 CSV with headers, using options that round-trip every value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif, regexp_extract, to_json
from pyspark.sql.types import StructType

from tickerloom.functions.text import percent_decode

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Preserve leading and trailing whitespace. Values may contain line breaks, so files are not splittable;
# the row limit keeps each file small enough for a single task.
WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "1000000",
}

# Null is written as an empty field and an empty string as "". The reader only distinguishes them when
# nullValue is non-empty, so use a sentinel made of Unicode noncharacters.
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    "pathGlobFilter": "*.csv",
    "nullValue": chr(0xFDD0) * 3,
}


def prepare_for_export(df: DataFrame) -> DataFrame:
    """Convert empty strings to null, since most CSV readers cannot distinguish them, and serialize maps as JSON."""
    string_exprs = {
        name: nullif(col(name), lit(""))
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    return df.withColumns(
        string_exprs
        | {name: to_json(name) for name, dtype in df.dtypes if dtype.startswith("map")}
    )


def read_data_sets(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read all CSV datasets in a folder, adding each row's dataset name as ``stem``.

    A dataset is a single file ``NAME.csv`` or a partition directory ``stem=NAME`` of part files. Other
    file types are ignored.
    """
    df = (
        spark.read.schema(schema)
        .options(**READ_OPTIONS, recursiveFileLookup="true")
        .csv(folder)
    )
    # The path is a URI and partition values are escaped as well, so they must be decoded twice.
    path = percent_decode(col("_metadata.file_path"))
    partition_stem = percent_decode(
        nullif(regexp_extract(path, r"/stem=([^/]+)/[^/]+\z", 1), lit(""))
    )
    file_stem = regexp_extract(path, r"([^/]+)\.csv\z", 1)
    return df.select(coalesce(partition_stem, file_stem).alias("stem"), "*")
