"""The ingestion manifest: a provenance log with one JSON line per source and run."""

import json
import re
import uuid
from collections.abc import Collection, Iterable, Mapping
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    max_by,
    size,
    timestamp_diff,
    when,
)

from wardhouse.errors import MissingTableError
from wardhouse.functions.parsing import parse_number, parse_utc_moment
from wardhouse.functions.periods import timestamp_literal
from wardhouse.operators.columns import evaluate_once
from wardhouse.operators.dedupe import keep_last
from wardhouse.operators.numbering import with_row_number
from wardhouse.operators.parallelism import repartition_if_needed
from wardhouse.operators.sequences import OrderedGroups, exact_medians
from wardhouse.sources.folder import Folder
from wardhouse.sources.literals import create_local_dataframe
from wardhouse.sources.scratch import materialize
from wardhouse.sources.tables import read_table
from wardhouse.sources.workspace import Workspace

INGESTION_RUNS = "meta_ingestion_runs"
MANIFEST_SCHEMA = "line_no bigint, line string"

# The fields of a manifest entry and their Spark SQL types.
FIELDS = {
    "run_id": "string",
    "source_name": "string",
    "url": "string",
    "fetched_at_utc": "timestamp_ntz",
    "landing_path": "string",
    "bytes_downloaded": "bigint",
    "sha256": "string",
    "http_status": "bigint",
    "attempts": "bigint",
    "duration_seconds": "double",
    "content_changed": "boolean",
    "from_cache": "boolean",
}

STALE_AFTER_DAYS = 7

_END_MARKER = "end of line"
_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'",
}
_JSON_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


class Manifest:
    """A workspace's manifest: any lines inherited from ``data_dir``, followed by those its own runs append."""

    def __init__(self, workspace: Workspace, data_dir: str):
        self._spark = workspace.spark
        self._folder = Folder(workspace.spark, workspace.path("manifest"))
        self._data_dir = data_dir

    def lines(self, without_files: DataFrame | None = None) -> DataFrame:
        """Return the current log as ``line_no`` and ``line``, excluding this workspace's lines for ``without_files``."""
        if not self._folder.count("part-*"):
            return self._inherited
        own_lines = (
            self._own()
            if without_files is None
            else self._own().join(without_files, "file_id", "left_anti")
        )
        return self._inherited.union(own_lines.select("line_no", "line"))

    def runs(self, without_files: DataFrame | None = None) -> DataFrame:
        """Return the manifest lines parsed into typed columns."""
        return parse_manifest(
            repartition_if_needed(self.lines(without_files), "line_no")
        )

    def landed_files(self) -> DataFrame:
        """Return the ``file_id`` of every non-cached fetch logged by this workspace."""
        return self._own().filter(~col("from_cache")).select("file_id")

    def latest(self, sources: Collection[str]) -> tuple[int, dict[str, str | None]]:
        """Return the last line number and the latest checksum per source. Intended for a small set of sources."""
        lines = self.lines()
        matching_runs = parse_manifest(
            lines.filter(col("line").rlike("|".join(map(re.escape, sources))))
        )
        line_no_cols = [
            when(col("source_name") == source, col("line_no")) for source in sources
        ]
        last_line_no, *checksums = (
            matching_runs.unionByName(lines.select("line_no"), allowMissingColumns=True)
            .agg(
                F.max("line_no"),
                *(max_by("sha256", line_no_col) for line_no_col in line_no_cols),
            )
            .first()
        )
        return last_line_no or 0, dict(zip(sources, checksums))

    def append_run(self, entries: Iterable[Mapping], last_line_no: int) -> None:
        """Append a small batch of entries in a single write, with a new run id and the current timestamp."""
        run_metadata = {
            "run_id": str(uuid.uuid4()),
            "fetched_at_utc": datetime.now(UTC).isoformat(timespec="microseconds"),
        }
        lines = (
            json.dumps(
                {
                    "line_no": line_no,
                    **{name: entry.get(name) for name in FIELDS},
                    **run_metadata,
                }
            )
            + "\n"
            for line_no, entry in enumerate(entries, last_line_no + 1)
        )
        self._folder.create_text(f"part-{run_metadata['run_id']}.json", "".join(lines))

    def append(self, entries: DataFrame) -> None:
        """Append one line per entry, with its ``file_id``, ordered by fetch time. Missing fields are written as null."""
        last_line_no = self.lines().agg(F.max("line_no")).first()[0] or 0
        numbered = with_row_number(entries, ["fetched_at_utc", "file_id"], "line_no")
        missing_cols = {
            name: lit(None).cast(dtype)
            for name, dtype in FIELDS.items()
            if name not in entries.columns
        }
        new_entries = numbered.withColumns(
            {"line_no": col("line_no") + last_line_no, **missing_cols}
        )
        new_entries.select("line_no", *FIELDS, "file_id").write.options(
            **_JSON_WRITE_OPTIONS
        ).json(self._folder.root, "append")

    @cached_property
    def _inherited(self) -> DataFrame:
        return read_input_manifest(self._spark, self._data_dir)

    def _own(self) -> DataFrame:
        schema = "line_no bigint, file_id bigint, from_cache boolean"
        if not self._folder.count("part-*"):
            return create_local_dataframe(self._spark, [], f"{schema}, line string")
        raw_lines = self._spark.read.text(self._folder.root)
        return raw_lines.withColumn("entry", from_json("value", schema)).select(
            "entry.*", col("value").alias("line")
        )


def read_input_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manifest supplied with the feeds in ``data_dir``, or return an empty DataFrame if there is none."""
    try:
        return read_table(spark, data_dir, "ingestion_manifest").select(
            "line_no", "line"
        )
    except MissingTableError:
        return create_local_dataframe(spark, [], MANIFEST_SCHEMA)


def parse_manifest(lines: DataFrame) -> DataFrame:
    """Parse lines containing exactly one complete JSON object and skip the rest. Supports streaming DataFrames.

    Spark ignores any content after the first object. To detect it, each line is wrapped in an array
    with a trailing sentinel, which parses as the second element only if the line is a single object.
    Fields are read as strings and cast individually, so a malformed field does not invalidate the row.
    """
    string_fields = ", ".join(f"{name}: string" for name in FIELDS)
    schema = f"objects array<struct<{string_fields}>>, damaged string"
    wrapped_json = concat(
        lit('{"objects": ['), "line", lit(f', {{"run_id": "{_END_MARKER}"}}]}}')
    )
    candidates = lines.filter(col("line").rlike(r"\A\s*+\{"))
    parsed = evaluate_once(
        candidates, parsed=from_json(wrapped_json, schema, _JSON_READ_OPTIONS)
    ).select("line_no", "parsed.*")
    entry = get("objects", 0)
    sentinel = get("objects", 1)
    valid_lines = parsed.filter(
        isnull("damaged") & (size("objects") == 2) & (sentinel["run_id"] == _END_MARKER)
    )
    return valid_lines.select(
        "line_no",
        *(
            _cast_field(entry[name], dtype).alias(name)
            for name, dtype in FIELDS.items()
        ),
    )


def get_latest_checksums(runs: DataFrame) -> DataFrame:
    """Return the ``sha256`` from each source's last manifest line."""
    runs_with_source = runs.filter(isnotnull("source_name"))
    return runs_with_source.groupBy("source_name").agg(
        max_by("sha256", "line_no").alias("sha256")
    )


def check_freshness(
    runs: DataFrame,
    registry: DataFrame,
    checked_at: datetime,
    max_age_days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Return the last fetch time and freshness status of each enabled or logged source."""
    last_fetches = (
        runs.filter(isnotnull("source_name"))
        .groupBy("source_name")
        .agg(F.max("fetched_at_utc").alias("last_fetched"))
    )
    now = timestamp_literal(checked_at)
    last_fetched = col("last_fetched")
    is_stale = last_fetched < now - make_dt_interval(lit(max_age_days))
    status = (
        when(last_fetched.isNull(), "never").when(is_stale, "stale").otherwise("fresh")
    )
    return last_fetches.join(
        registry.filter("enabled").select("source_name", "enabled"),
        "source_name",
        "full",
    ).select(
        "source_name",
        isnotnull("enabled").alias("is_enabled"),
        last_fetched,
        timestamp_diff("SECOND", last_fetched, now).alias("age_seconds"),
        status.alias("status"),
    )


def summarize_fetch_health(runs: DataFrame) -> DataFrame:
    """Aggregate fetch metrics per source. A payload under half the previous size counts as possibly truncated."""
    key_cols = ["source_name", "run_id"]
    valid_runs = runs.dropna(subset=key_cols).drop("url", "landing_path", "http_status")
    deduped_runs = materialize(keep_last(valid_runs, key_cols, ["line_no"]))
    ordered_runs = OrderedGroups(
        deduped_runs, ["source_name"], ["fetched_at_utc", "line_no"]
    ).with_neighbours("bytes_downloaded")
    totals = ordered_runs.groupBy("source_name").agg(
        count("*").alias("runs"),
        count_if("content_changed").alias("changed_runs"),
        count_if("from_cache").alias("cached_runs"),
        count_if(col("attempts") > 1).alias("retried_runs"),
        count_distinct("sha256").alias("distinct_payloads"),
        F.sum("bytes_downloaded").alias("total_bytes"),
        count_if(col("bytes_downloaded") < col("previous.bytes_downloaded") / 2).alias(
            "shrunk_runs"
        ),
    )
    median_durations = exact_medians(
        deduped_runs, ["source_name"], "duration_seconds", "median_seconds"
    )
    return totals.join(median_durations, "source_name", "left").select(
        *totals.drop("shrunk_runs").columns, "median_seconds", "shrunk_runs"
    )


def _cast_field(raw_value: Column, dtype: str) -> Column:
    if dtype == "timestamp_ntz":
        return parse_utc_moment(raw_value)
    if dtype == "double":
        return parse_number(raw_value)
    if dtype == "boolean":
        return when(raw_value.isin("true", "false"), raw_value == "true")
    return raw_value.try_cast(dtype)
