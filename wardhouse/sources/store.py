"""Versioned Parquet tables that are published together atomically.

Data is always written to a new folder. A versioned JSON manifest under ``releases/`` lists the
folders of each table, and readers use the highest version. Publishing only creates that
manifest, so a failed or rejected run leaves the previous release in place. Nothing is
overwritten or deleted. A store supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import StructType

from wardhouse.errors import MissingTableError
from wardhouse.operators.changes import DELETED, apply_changes, latest_changes
from wardhouse.operators.dedupe import keep_last
from wardhouse.session import tuned
from wardhouse.sources.folder import Folder
from wardhouse.sources.literals import create_local_dataframe

# A merged table is compacted once it has accumulated this many change sets.
MAX_CHANGE_SETS = 8


@dataclass(frozen=True)
class TableLayout:
    """Storage layout of a table: its data folders and keyed change set folders, oldest first.

    ``generated`` maps generated columns to their SQL expressions. They are computed on read, not stored.
    """

    schema: dict
    folders: list[str]
    key: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    generated: dict[str, str] = field(default_factory=dict)


class Release:
    """A snapshot of a store's tables at one version. Later releases don't affect it."""

    def __init__(
        self, store: "Store", version: int, tables: dict[str, TableLayout], notes: dict
    ):
        self.store = store
        self.version = version
        self.tables = tables
        self.notes = notes

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(
        self, name: str, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read a table and apply its change sets. ``prefilter`` first filters and partitions the rows by key."""
        if name not in self.tables:
            raise MissingTableError(f"{self.store.folder.root} has no table {name}")
        layout = self.tables[name]
        df = self._scan(layout.folders, StructType.fromJson(layout.schema))
        if layout.generated:
            df = df.withColumns(
                {column: expr(sql) for column, sql in layout.generated.items()}
            )
        if not layout.changes:
            return prefilter(df) if prefilter else df
        schema = StructType.fromJson(layout.schema).add(DELETED, "boolean")
        change_sets = [
            self._scan([path], schema).withColumn("_set", lit(n))
            for n, path in enumerate(layout.changes)
        ]
        if prefilter:
            union_df = reduce(
                DataFrame.union,
                change_sets,
                df.withColumns({DELETED: lit(False), "_set": lit(-1)}),
            )
            return (
                latest_changes(prefilter(union_df), layout.key, "_set")
                .filter(~col(DELETED))
                .select(*df.columns)
            )
        if len(change_sets) == 1:
            return apply_changes(df, change_sets[0], layout.key)
        return apply_changes(
            df,
            keep_last(reduce(DataFrame.union, change_sets), layout.key, ["_set"]),
            layout.key,
        )

    def row_counts(self, names: Iterable[str]) -> dict[str, int]:
        """Return each table's row count after applying its change sets."""
        return count_rows({name: self.read(name) for name in names})

    def stored_rows(self, name: str) -> int:
        """Count the rows in a table's files, including superseded ones, without applying change sets."""
        layout = self.tables[name]
        schema = StructType.fromJson(layout.schema)
        return self._scan(layout.folders + layout.changes, schema).count()

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_local_dataframe(self.store.spark, [], schema)
        return self.store.spark.read.schema(schema).parquet(
            *map(self.store.folder.path, folders)
        )


class Draft(Release):
    """The next release, visible only to its writer until ``publish``.

    A draft starts with the tables of the previous release. A named rebuild starts empty
    and checkpoints each completed table, so that a restarted run can resume.
    """

    def __init__(self, previous: Release, rebuild: str | None = None):
        tables = {} if rebuild else dict(previous.tables)
        super().__init__(
            previous.store, previous.version + 1, tables, dict(previous.notes)
        )
        self._progress = f"rebuilds/{self.version}-{rebuild}" if rebuild else None

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored table."""
        self._finish(name, TableLayout(df.schema.jsonValue(), [self._write(name, df)]))
        return self.read(name)

    def replace_split(
        self,
        names: Sequence[str],
        df: DataFrame,
        destination: Column,
        generated: Mapping[str, str] | None = None,
    ) -> None:
        """Replace several tables in one pass; ``destination`` gives each row's target table.

        The ``generated`` columns are not written; they are computed on read from their SQL expressions.
        """
        parent_dir = f"data/{names[0]}/{uuid.uuid4().hex}"
        generated = dict(generated or {})
        output_df = df.withColumn("table", destination).drop(*generated)
        for name, folders in zip(
            names, self._write_split(parent_dir, output_df, names)
        ):
            self._finish(
                name, TableLayout(df.schema.jsonValue(), folders, generated=generated)
            )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append to a table that has no key, and return only the appended rows, read back from storage."""
        existing_folders = self.tables[name].folders if name in self else []
        new_folder = self._write(name, df)
        self._finish(
            name, TableLayout(df.schema.jsonValue(), [*existing_folders, new_folder])
        )
        return self._scan([new_folder], df.schema)

    def merge(self, name: str, changes_df: DataFrame, key: Sequence[str]) -> None:
        """Upsert rows by a unique, non-null key, and delete those marked ``DELETED``.

        Only the changes are written; existing data is not rewritten until compaction.
        """
        if DELETED not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED, lit(False))
        if name not in self:
            self.replace(name, changes_df.filter(~col(DELETED)).drop(DELETED))
            return
        layout = self.tables[name]
        self._finish(
            name,
            replace(
                layout,
                key=list(key),
                changes=[*layout.changes, self._write(name, changes_df)],
            ),
        )
        if len(self.tables[name].changes) >= MAX_CHANGE_SETS:
            self.replace(name, self.read(name))

    def upsert(
        self, name: str, df: DataFrame, key: Sequence[str], is_new: str
    ) -> DataFrame:
        """Upsert like ``merge``, using the ``is_new`` column to identify keys that have never been in the table.

        New rows are appended, so only updates are merged on read. Returns both, read back from storage.
        """
        schema = df.drop(is_new).schema
        parent_dir = f"data/{name}/{uuid.uuid4().hex}"
        tagged_df = df.withColumns(
            {
                DELETED: lit(False),
                "table": when(col(is_new), "new").otherwise("changed"),
            }
        )
        new_dirs, change_dirs = self._write_split(
            parent_dir, tagged_df.drop(is_new), ["new", "changed"]
        )
        layout = self.tables.get(name, TableLayout(schema.jsonValue(), []))
        layout = replace(
            layout,
            folders=layout.folders + new_dirs,
            key=list(key),
            changes=layout.changes + change_dirs,
        )
        self._finish(name, layout)
        if max(len(layout.changes), len(layout.folders) - 1) >= MAX_CHANGE_SETS:
            self.replace(name, self.read(name))
        return self._scan(new_dirs + change_dirs, schema)

    def resume(self, name: str) -> bool:
        """Reuse the table if an earlier attempt at this rebuild completed it. Return whether it was reused."""
        checkpoint_file = f"{self._progress}/{name}.json"
        if self._progress is None or not self.store.folder.exists(checkpoint_file):
            return False
        self.tables[name] = TableLayout(
            **json.loads(self.store.folder.read_text(checkpoint_file))
        )
        return True

    def publish(self, **notes) -> Release:
        """Atomically publish all of the draft's tables, with ``notes`` as release metadata."""
        self.notes.update(notes)
        manifest = {
            "tables": {name: asdict(layout) for name, layout in self.tables.items()},
            "notes": self.notes,
        }
        self.store.folder.create_text(_release_file(self.version), json.dumps(manifest))
        return Release(self.store, self.version, self.tables, self.notes)

    def _write(self, name: str, df: DataFrame) -> str:
        folder = f"data/{name}/{uuid.uuid4().hex}"
        _writer(df).parquet(self.store.folder.path(folder))
        return folder

    def _write_split(
        self, parent_dir: str, df: DataFrame, partitions: Sequence[str]
    ) -> list[list[str]]:
        """Write ``df`` partitioned by ``table``. Each partition gets one folder, or none if it is empty."""
        # Without a concurrent writer for each partition, a task sorts all its rows by partition first.
        with tuned(
            df.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(len(partitions) + 1),
        ):
            _writer(df).partitionBy("table").parquet(self.store.folder.path(parent_dir))
        folders = [f"{parent_dir}/table={partition}" for partition in partitions]
        return [
            [folder] if self.store.folder.exists(folder) else [] for folder in folders
        ]

    def _finish(self, name: str, layout: TableLayout) -> None:
        self.tables[name] = layout
        if self._progress:
            self.store.folder.create_text(
                f"{self._progress}/{name}.json", json.dumps(asdict(layout))
            )


class Store:
    """A versioned table store that keeps its releases under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    def current(self) -> Release:
        """Return the latest release, or an empty version 0 if nothing has been published."""
        name = self.folder.last_name("releases/*.json")
        return (
            self.release(int(name.removesuffix(".json")))
            if name
            else Release(self, 0, {}, {})
        )

    def release(self, version: int) -> Release:
        """Load a published release by version."""
        manifest = json.loads(self.folder.read_text(_release_file(version)))
        tables = {
            table: TableLayout(**layout) for table, layout in manifest["tables"].items()
        }
        return Release(self, version, tables, manifest["notes"])

    def read(self, name: str) -> DataFrame:
        return self.current().read(name)

    def draft(self, rebuild: str | None = None) -> Draft:
        return Draft(self.current(), rebuild)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace one table in a new release, and return the published table."""
        draft = self.draft()
        stored_df = draft.replace(name, df)
        draft.publish()
        return stored_df

    def unused_folders(self, oldest_kept: int) -> list[str]:
        """List data folders that no release from ``oldest_kept`` onwards references. Not safe during a write."""
        retained = [
            self.release(version)
            for version in range(oldest_kept, self.current().version)
        ] + [self.current()]
        layouts = [layout for release in retained for layout in release.tables.values()]
        referenced_paths = {
            path.split("/table=")[0]
            for layout in layouts
            for path in layout.folders + layout.changes
        }
        tables = [f"data/{table}" for table in self.folder.names("data/*")]
        existing_paths = [
            f"{table}/{name}"
            for table in tables
            for name in self.folder.names(f"{table}/*")
        ]
        return [
            self.folder.path(path)
            for path in existing_paths
            if path not in referenced_paths
        ]


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each table in a single query."""
    tagged_dfs = [
        df.select(lit(index).alias("table")) for index, df in enumerate(tables.values())
    ]
    counts = (
        dict(reduce(DataFrame.union, tagged_dfs).groupBy("table").count().collect())
        if tagged_dfs
        else {}
    )
    return {name: counts.get(index, 0) for index, name in enumerate(tables)}


def _writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer with the session's codec, defaulting to zstd because every release is retained."""
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    # Measurements have high cardinality, so dictionary encoding costs time and saves no space.
    encoding_options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    return df.write.options(compression=codec, **encoding_options)


def _release_file(version: int) -> str:
    return f"releases/{version:010d}.json"
