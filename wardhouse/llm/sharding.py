"""Reshard a stored corpus with minimal data movement and without shuffling document text."""

import json
import math
import re
from collections import Counter
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    regexp_replace,
)
from pyspark.sql.types import StructType

from wardhouse.errors import ConfigurationError
from wardhouse.llm.flow import Transfer, plan_transfers
from wardhouse.llm.rows import pack_rows, store, unpack_rows
from wardhouse.sources.folder import Folder
from wardhouse.sources.literals import create_local_dataframe
from wardhouse.sources.scratch import delete_materialized

MANIFEST = "_shards.json"

# Per-document overhead in bytes, in addition to the text.
RECORD_OVERHEAD = 8


class ShardFile(NamedTuple):
    """A data file in a shard. A file without a ``slot`` column holds an entire shard, in row order."""

    uri: str
    shard: int
    has_slots: bool


@dataclass(frozen=True)
class Shards:
    """A corpus stored as numbered shards of Parquet files."""

    spark: SparkSession
    schema: StructType
    files: list[ShardFile]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Shards":
        """Open the output of ``reshard``, or a plain Parquet table as one shard per file, ordered by name."""
        folder = Folder(spark, path)
        if folder.exists(MANIFEST):
            manifest = json.loads(folder.read_text(MANIFEST))
            return cls(
                spark,
                StructType.fromJson(manifest["schema"]),
                [ShardFile(*file) for file in manifest["files"]],
            )
        table = spark.read.parquet(path)
        uris = sorted(table.inputFiles())
        if folder.count("*=*"):
            raise ConfigurationError(
                f"{path} is partitioned by a column; reshard each of its folders"
            )
        files = [ShardFile(uri, shard, False) for shard, uri in enumerate(uris)]
        return cls(spark, table.drop("shard", "slot").schema, files)

    def rows(self) -> DataFrame:
        """Return the documents with their ``shard`` and ``slot`` (contiguous, zero-based position in the shard)."""
        return unpack_rows(self.packed(), shard=col("shard"), slot=col("slot"))

    def packed(self) -> DataFrame:
        """Like ``rows``, with the document columns nested in a ``row`` struct."""
        return self._scan(has_slots=False).union(self._scan(has_slots=True))

    def _scan(self, has_slots: bool) -> DataFrame:
        files = [file for file in self.files if file.has_slots == has_slots]
        schema = (
            StructType([*self.schema, *StructType.fromDDL("slot long")])
            if has_slots
            else self.schema
        )
        scan = self.spark.read.schema(schema).parquet(
            *(unquote(file.uri) for file in files)
        )
        metadata = scan.metadataColumn("_metadata")
        slot = col("slot") if has_slots else metadata["row_index"]
        shard_lookup = create_local_dataframe(
            self.spark, files, "uri string, shard int, has_slots boolean"
        )
        return (
            pack_rows(scan, file=_strip_uri_scheme(metadata["file_path"]), slot=slot)
            .join(
                broadcast(
                    shard_lookup.select(
                        _strip_uri_scheme(col("uri")).alias("file"), "shard"
                    )
                ),
                "file",
            )
            .select(col("row").dropFields("slot").alias("row"), "shard", "slot")
        )


def document_size(text: Column) -> Column:
    """Return a document's size in a shard, in bytes. Null text counts only the record overhead."""
    return coalesce(octet_length(text), lit(0)).cast("long") + RECORD_OVERHEAD


def reshard(
    corpus: Shards,
    capacities: int | Sequence[int],
    out_dir: str,
    get_zone: Callable[[int], Hashable] | None = None,
) -> tuple[Shards, list[Transfer]]:
    """Redistribute a corpus into shards with the given byte capacities, or into a number of equal-sized shards.

    Each transfer is a block of consecutive documents, appended to its target shard. Only shards that
    lose documents are reread and rewritten, into ``out_dir``, which must not exist. The manifest is
    written there last and references the other files in place; the input corpus is unchanged.

    A document is assigned to the block containing its middle byte, so each block boundary can shift
    a shard's size by half a document. Rows are assigned by position, so nulls, duplicate rows and
    duplicate ids need no special handling. ``shard`` and ``slot`` replace existing columns with
    those names. An empty corpus has no files.
    """
    spark = corpus.spark
    doc_sizes = store(
        corpus.packed().select(
            "shard", "slot", document_size(col("row.text")).alias("size")
        )
    )
    shard_bytes = Counter(dict(doc_sizes.groupBy("shard").sum("size").collect()))
    if isinstance(capacities, int):
        capacities = [-(-shard_bytes.total() // capacities) for _ in range(capacities)]
    transfers = plan_transfers(
        [shard_bytes[shard] for shard in range(max(shard_bytes, default=-1) + 1)],
        capacities,
        get_zone,
    )
    blocks = _compute_block_row_ranges(doc_sizes, transfers)
    delete_materialized(doc_sizes)

    affected_shards = {shard for shard, _, _, target, _ in blocks if shard != target}
    packed = Shards(
        spark,
        corpus.schema,
        [file for file in corpus.files if file.shard in affected_shards],
    ).packed()
    assigned = _join_ranges(packed, "slot", blocks, "target int, shift long")
    rewritten = unpack_rows(
        assigned, shard=col("target"), slot=col("slot") + col("shift")
    )
    rewritten.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        out_dir, compression="zstd"
    )

    files = [
        file
        for file in corpus.files
        if file.shard not in affected_shards and shard_bytes[file.shard]
    ]
    for uri in spark.read.schema(corpus.schema).parquet(out_dir).inputFiles():
        files.append(ShardFile(uri, int(re.findall(r"/shard=(\d+)/", uri)[-1]), True))
    Folder(spark, out_dir).create_text(
        MANIFEST, json.dumps({"schema": corpus.schema.jsonValue(), "files": files})
    )
    return Shards(spark, corpus.schema, files), transfers


def _compute_block_row_ranges(
    doc_sizes: DataFrame, transfers: list[Transfer]
) -> list[tuple[int, int, int, int, int]]:
    """Return (source shard, start slot, exclusive end slot, target shard, slot shift) for each block."""
    byte_ranges, source_offsets = [], Counter()
    for source, target, n_bytes in transfers:
        byte_ranges.append(
            (source, source_offsets[source], source_offsets[source] + n_bytes, target)
        )
        source_offsets[source] += n_bytes

    # Two-level prefix sum (within chunks, then across them) limits each window partition to about sqrt(n) rows.
    chunked = doc_sizes.withColumn(
        "run", expr(f"slot DIV {math.isqrt(doc_sizes.count()) + 1}")
    )
    preceding_bytes = F.sum(F.sum("size")).over(
        Window.partitionBy("shard").orderBy("run")
    ) - F.sum("size")
    chunk_offsets = chunked.groupBy("shard", "run").agg(preceding_bytes.alias("offset"))
    end_offset = col("offset") + F.sum("size").over(
        Window.partitionBy("shard", "run").orderBy("slot")
    )
    midpoints = chunked.join(chunk_offsets, ["shard", "run"]).select(
        "shard", "slot", (end_offset - expr("size DIV 2")).alias("middle")
    )
    by_block = _join_ranges(midpoints, "middle", byte_ranges, "target int").groupBy(
        "shard", "target"
    )
    extents = by_block.agg(F.min("slot"), F.count("*")).collect()

    blocks, next_slot = [], Counter()
    for shard, target, start, count in sorted(
        extents, key=lambda block: (block.shard != block.target, block.shard)
    ):
        blocks.append((shard, start, start + count, target, next_slot[target] - start))
        next_slot[target] += count
    return blocks


def _join_ranges(
    df: DataFrame, value_col: str, ranges: list[tuple], payload_schema: str
) -> DataFrame:
    """Join each row to the payload of the half-open range in its shard that contains ``value_col``.

    There are about as many ranges as shards. They are binned, using their mean width as the bin
    size, so each row is compared with only a few nearby ranges.
    """
    bin_size = max(
        sum(stop - start for _, start, stop, *_ in ranges) // max(len(ranges), 1), 1
    )
    range_table = create_local_dataframe(
        df.sparkSession, ranges, f"shard int, start long, stop long, {payload_schema}"
    )
    binned_ranges = range_table.withColumn(
        "cell",
        expr(f"explode(sequence(start DIV {bin_size}, (stop - 1) DIV {bin_size}))"),
    )
    binned_rows = df.withColumn("cell", expr(f"{value_col} DIV {bin_size}"))
    return binned_rows.join(broadcast(binned_ranges), ["shard", "cell"]).filter(
        f"start <= {value_col} AND {value_col} < stop"
    )


def _strip_uri_scheme(uri: Column) -> Column:
    """Strip the scheme from a file URI, since Spark formats it inconsistently."""
    return regexp_replace(uri, r"^[^/]*/+", "")
