"""Directory layout for job outputs."""

import uuid

from pyspark.sql import SparkSession

from wardhouse.sources.scratch import get_checkpoint_dir
from wardhouse.sources.store import Store


class Workspace:
    """Storage for one deployment, with a store for each data layer.

    The root defaults to a new folder under the shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/")
            if root
            else f"{get_checkpoint_dir(spark)}/wardhouse-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def store(self, name: str) -> Store:
        return Store(self.spark, self.path(name))

    @property
    def landing(self) -> Store:
        """The raw source data, as delivered by the publishers."""
        return self.store("landing")

    @property
    def staged(self) -> Store:
        """The cleaned, typed feeds."""
        return self.store("staged")

    @property
    def warehouse(self) -> Store:
        """The star schema and its marts."""
        return self.store("warehouse")

    @property
    def audit(self) -> Store:
        """Rejected records, facts that failed checks, revision history and the data dictionary."""
        return self.store("audit")

    @property
    def report(self) -> Store:
        """The datasets used by the report page."""
        return self.store("report")
