"""Lossless reading and writing of landing CSV files, plus file and table checksums."""

import hashlib
import json
import math
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    sha2,
    xxhash64,
)

# Each landing file is read and checksummed by a single task. These size limits do not affect results.
MIN_FILE_BYTES = 2 << 20
USUAL_FILE_BYTES = 128 << 20
MAX_FILE_BYTES = 1 << 30

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An uncompressed feed is over ten times the size of its Parquet table.
_COMPRESSION = {"compression": "gzip", "zlib.compress.level": "FOUR"}


class ContentStats(NamedTuple):
    """A table's record count, total and maximum record size in bytes of unquoted text, and checksum."""

    records: int
    n_bytes: int
    widest: int
    sha256: str


def measure(table: DataFrame) -> ContentStats:
    """Compute content statistics that are independent of row order and file layout.

    The checksum covers the column names, record count, total size and sum of the record hashes.
    """
    string_cols = [table[f"`{name}`"].cast("string") for name in table.columns]
    lengths = [coalesce(octet_length(column), lit(-1)) for column in string_cols]
    row_stats_df = table.select(
        sum(greatest(length, lit(0)) + 1 for length in lengths).alias("width"),
        xxhash64(*lengths, *string_cols).cast("decimal(19, 0)").alias("hash"),
    )
    count, n_bytes, max_width, hash_sum = row_stats_df.agg(
        F.count("*"), F.sum("width"), F.max("width"), F.sum("hash")
    ).first()
    summary = json.dumps([table.columns, count, n_bytes, str(hash_sum)])
    return ContentStats(
        count,
        n_bytes or 0,
        max_width or 0,
        hashlib.sha256(summary.encode()).hexdigest(),
    )


def write_csv(table: DataFrame, path: str) -> ContentStats:
    """Write a table to a new directory as gzipped CSV files sized for parallel reads, and return its statistics."""
    stats = measure(table)
    bytes_per_core = stats.n_bytes / table.sparkSession.sparkContext.defaultParallelism
    num_files = stats.n_bytes / min(
        max(bytes_per_core, MIN_FILE_BYTES), USUAL_FILE_BYTES
    )
    # Quoting can make a record up to three times as large.
    records_per_file = min(
        math.ceil(stats.records / max(num_files, 1)),
        MAX_FILE_BYTES // max(3 * stats.widest, 1),
    )
    table.write.options(
        **_DIALECT, **_COMPRESSION, maxRecordsPerFile=max(records_per_file, 1)
    ).csv(path)
    return stats


def read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read ``write_csv`` output as string columns. An empty field is null and ``""`` is an empty string."""
    schema = ", ".join(f"`{name}` string" for name in columns)
    # Spark's default null marker is the empty string, which makes nulls and empty strings indistinguishable.
    return spark.read.options(
        **_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex
    ).csv(path, schema)


def fingerprint_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Return the path, size and SHA-256 of each file. ``paths`` may be files or directories."""
    return (
        spark.read.format("binaryFile")
        .load(list(paths))
        .select(
            col("path").alias("landing_path"),
            col("length").alias("bytes_downloaded"),
            sha2("content", 256).alias("sha256"),
        )
    )
