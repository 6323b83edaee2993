"""Run a flow on a stream, or replay a stored table through it."""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardhouse.errors import ConflictError
from wardhouse.session import default_settings
from wardhouse.sources.folder import Folder
from wardhouse.sources.scratch import scratch_path
from wardhouse.sources.store import Draft, Store

# Late data is always accepted, so state is never evicted and must be stored on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

QUARANTINE_TABLE = "quarantine"

_BATCHES_PER_HALF = 2

# By default Spark ignores files more than a week older than the newest file it has read.
_UNLIMITED_FILE_AGE = "365000d"

_GLOB_SYNTAX = re.compile(r"[\\*?\[\]{},^]")


@dataclass(frozen=True)
class Flow:
    """Definition of a streaming job.

    ``schema`` is the input schema. ``prepare`` builds the streaming query, which may be stateful.
    ``absorb`` applies one micro-batch of its output to a draft of the store, and ``table`` names
    the target table. ``rejects``, if given, selects the rows to write to a quarantine table.
    """

    table: str
    schema: str
    prepare: Callable[[DataFrame], DataFrame]
    absorb: Callable[[Draft, DataFrame], object]
    output_mode: str = "update"
    rejects: Callable[[DataFrame], DataFrame] | None = None


def read_inbox(
    spark: SparkSession, flow: Flow, inbox: str, files_per_batch: int, **options: str
) -> DataFrame:
    """Read the Parquet files arriving in the ``inbox`` directory as a stream."""
    return (
        spark.readStream.schema(flow.schema)
        .options(maxFilesPerTrigger=files_per_batch, **options)
        .parquet(inbox)
    )


def start(
    flow: Flow,
    lines: DataFrame,
    store: Store,
    state_partitions: int | None = None,
    **trigger,
) -> list[StreamingQuery]:
    """Start a flow's queries, or resume them from their checkpoints. The default trigger is ``availableNow``.

    Each micro-batch is published as one release that records its batch ID, which keeps writes
    idempotent when Spark retries a batch after a failure. ``state_partitions`` applies only if the
    session does not set a shuffle partition count, and cannot be changed after the first start.
    """

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        draft = store.draft()
        last_batch_id = draft.notes.get("batch_id", -1)
        if batch_id == last_batch_id + 1:
            flow.absorb(draft, batch_df)
            draft.publish(batch_id=batch_id)
        elif batch_id == last_batch_id:
            # The batch is already applied, but must still be evaluated for the query's state to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise ConflictError(
                f"the checkpoint is at batch {batch_id}, but the table at batch {last_batch_id}"
            )

    writers = {
        flow.table: flow.prepare(lines)
        .writeStream.outputMode(flow.output_mode)
        .foreachBatch(apply_batch_once)
    }
    if flow.rejects:
        quarantine_writer = flow.rejects(lines).writeStream.format("parquet")
        writers[QUARANTINE_TABLE] = quarantine_writer.option(
            "path", store.folder.path(QUARANTINE_TABLE)
        )
    shuffle_settings = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with default_settings(store.spark, STATE_SETTINGS | shuffle_settings):
        return [
            writer.trigger(**(trigger or {"availableNow": True})).start(
                checkpointLocation=store.folder.path(f"checkpoints/{name}")
            )
            for name, writer in writers.items()
        ]


def process_available_records(
    flow: Flow, lines: DataFrame, store: Store, state_partitions: int | None = None
) -> None:
    """Process the records that have arrived since the flow last ran, then stop."""
    queries = start(flow, lines, store, state_partitions)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def read_quarantine(store: Store) -> DataFrame:
    """Read the rows quarantined by a flow."""
    return store.spark.read.parquet(store.folder.path(QUARANTINE_TABLE))


def replay(
    flow: Flow, log: DataFrame, store: Store, folder: str | None = None
) -> DataFrame:
    """Stream a whole stored log through a flow into an empty store, and return the resulting table.

    The log is split into two halves, each read in several micro-batches. The query stops after the
    first half and restarts from its checkpoint for the second. If the log consists solely of streamable
    Parquet files in ``folder``, they are read in place. Otherwise it is copied to a scratch directory.
    """
    if store.current().version:
        raise ConflictError(
            f"{store.folder.root} is in use; a replay would count its lines twice"
        )
    files = _streamable_files(flow, log, folder) if folder else []
    for stream_df in (
        _stream_halves_in_place(store.spark, flow, folder, files)
        if files
        else _stream_copied_halves(store.spark, flow, log)
    ):
        process_available_records(
            flow, stream_df, store, store.spark.sparkContext.defaultParallelism
        )
    return store.read(flow.table)


def _streamable_files(flow: Flow, log: DataFrame, folder: str) -> list[str]:
    """Return the log's file names if they match the flow's schema and each batch can keep half the cores busy."""
    spark = log.sparkSession
    file_names = sorted(Folder(spark, folder).names("[!._]*.parquet"))
    expected_dtypes = {
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(flow.schema)
    }
    min_files = _BATCHES_PER_HALF * max(spark.sparkContext.defaultParallelism, 2)
    return (
        file_names
        if expected_dtypes <= set(log.dtypes)
        and min_files <= len(file_names) == len(log.inputFiles())
        else []
    )


def _stream_halves_in_place(
    spark: SparkSession, flow: Flow, folder: str, files: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield a stream over half the files, then over all of them. The checkpoint skips files already processed."""
    files_per_batch = math.ceil(len(files) / (2 * _BATCHES_PER_HALF))
    first_half_names = ",".join(
        _GLOB_SYNTAX.sub(r"\\\g<0>", name)
        for name in files[: files_per_batch * _BATCHES_PER_HALF]
    )
    for glob_pattern in (f"{{{first_half_names}}}", "*"):
        yield read_inbox(
            spark,
            flow,
            folder,
            files_per_batch,
            pathGlobFilter=glob_pattern,
            maxFileAge=_UNLIMITED_FILE_AGE,
        )


def _stream_copied_halves(
    spark: SparkSession, flow: Flow, log: DataFrame
) -> Iterator[DataFrame]:
    """Copy the log to a scratch directory in two halves, earlier rows first, yielding a stream after each."""
    inbox = scratch_path(spark)
    row_count, mean_line_no = log.agg(count("*"), avg("line_no")).first()
    is_first_half = col("line_no") <= math.floor(mean_line_no or 0)
    num_cores = spark.sparkContext.defaultParallelism
    total_file_count = 0
    rows_per_file = math.ceil(row_count / (2 * _BATCHES_PER_HALF * num_cores))
    for half_df in (log.filter(is_first_half), log.filter(~is_first_half)):
        writer = half_df.to(StructType.fromDDL(flow.schema)).write.mode("append")
        writer.option("maxRecordsPerFile", rows_per_file).parquet(inbox)
        new_file_count = Folder(spark, inbox).count("part-*") - total_file_count
        total_file_count += new_file_count
        yield read_inbox(
            spark, flow, inbox, math.ceil(new_file_count / _BATCHES_PER_HALF)
        )
