"""Registry of the tables that data quality checks can reference."""

import re
from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from wardhouse.errors import MissingTableError
from wardhouse.plans.star import TABLES, VIEWS, Star
from wardhouse.sources.tables import open_table, table_names


class Subjects:
    """A registry of named tables, each loaded lazily on first use."""

    def __init__(
        self,
        spark: SparkSession,
        openers: Mapping[str, Callable[[], DataFrame]] | None = None,
    ):
        self.spark = spark
        self._openers = dict(openers or {})

    def with_table(self, name: str, df: DataFrame) -> "Subjects":
        return self._with({name: lambda: df})

    def with_folder(self, data_dir: str) -> "Subjects":
        """Return a copy that includes the raw tables in a directory."""
        names = table_names(self.spark, data_dir)
        return self._with(
            {name: partial(open_table, self.spark, data_dir, name) for name in names}
        )

    def with_star(self, star: Star) -> "Subjects":
        """Return a copy that includes the star schema's models and any other tables in its releases."""
        release_openers = {
            name: partial(release.read, name)
            for release in star.releases
            for name in release.tables
        }
        return self._with(
            {name: partial(getattr, star, name) for name in [*VIEWS, *TABLES]}
            | release_openers
        )

    def table(self, name: str) -> DataFrame:
        if name not in self._openers:
            raise MissingTableError(f"there is no model {name}")
        return self._openers[name]()

    def query(self, sql_text: str) -> DataFrame:
        """Run a SQL query against the registered tables.

        Tables are bound as CTEs, so concurrent queries can use the same name for different tables.
        The SQL is wrapped in a subquery, which rules out DDL and DML statements.
        """
        tokens = set(re.findall(r"\w+", sql_text.lower()))
        referenced = {
            f"table{i}": name
            for i, name in enumerate(self._openers)
            if name.lower() in tokens
        }
        ctes = ", ".join(
            f"`{name}` AS (SELECT * FROM {{{placeholder}}})"
            for placeholder, name in referenced.items()
        )
        body = f"SELECT * FROM ({sql_text.strip().rstrip(';')}\n)"
        if not referenced:
            return self.spark.sql(body)
        escaped = body.replace("{", "{{").replace("}", "}}")
        tables = {
            placeholder: self.table(name) for placeholder, name in referenced.items()
        }
        return self.spark.sql(f"WITH {ctes} {escaped}", **tables)

    def _with(self, openers: Mapping[str, Callable[[], DataFrame]]) -> "Subjects":
        return Subjects(
            self.spark,
            {
                **self._openers,
                **{name: cache(opener) for name, opener in openers.items()},
            },
        )
