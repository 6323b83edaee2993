"""Skew-aware partitioning of the activity feed into tasks of bounded size.

Most locations send most observations once. Pre-aggregating their rows before a shuffle would hold
a whole file split in memory and remove almost nothing, so they are shuffled directly by location.
Only rows from *skewed* locations, which could overload a task, are pre-aggregated.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnull, lit

from wardhouse.functions.text import trim_to_null
from wardhouse.operators import parallelism

LOCATION_COLUMN = "source_location_code"

# A location is skewed if it is among the BUSY_PLACES largest and has more than FEW_LINES rows.
# Every other location therefore has at most FEW_LINES rows, or at most 0.1% of all rows.
FEW_LINES = 50_000
BUSY_PLACES = 1000

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Volume:
    """A feed's row count and skewed locations. These statistics affect partitioning only, never results."""

    size: int = 0
    busy_places: Sequence[str] = ()

    @classmethod
    def of(cls, raw_df: DataFrame) -> "Volume":
        """Compute the statistics of a raw feed in a single scan of its location codes."""
        code_counts_df = (
            raw_df.groupBy("iso_code")
            .count()
            .withColumn(LOCATION_COLUMN, trim_to_null(col("iso_code")))
        )
        sizes_df = (
            code_counts_df.rollup(LOCATION_COLUMN)
            .agg(F.sum("count").alias("size"))
            .filter(col("size") > FEW_LINES)
        )
        largest = (
            sizes_df.orderBy(desc("size"), LOCATION_COLUMN)
            .limit(BUSY_PLACES + 1)
            .collect()
        )
        return cls(
            largest[0].size if largest else 0,
            [code for code, _ in largest if code is not None],
        )

    @property
    def is_small(self) -> bool:
        """Whether a single task could aggregate all rows, making skew handling unnecessary."""
        return self.size <= parallelism.TASK_ROWS

    def gather(self, lines: DataFrame, pre_aggregate: Step, *key: str) -> DataFrame:
        """Partition parsed rows by key, after ``pre_aggregate`` drops redundant rows from skewed locations."""
        return parallelism.gather(self.thin(lines, pre_aggregate), self.size, *key)

    def thin(self, lines: DataFrame, pre_aggregate: Step) -> DataFrame:
        """Apply ``pre_aggregate`` to the parsed rows of skewed locations, or to all rows of a small feed."""
        if self.is_small:
            return pre_aggregate(lines)
        unskewed_df, skewed_df = self._split(lines)
        return unskewed_df.unionByName(pre_aggregate(skewed_df))

    def per_place(
        self,
        lines: DataFrame,
        transform: Step,
        partitioned_transform: Step | None = None,
    ) -> DataFrame:
        """Apply a transform that handles each location independently, shuffling unskewed locations only once."""
        if self.is_small:
            return transform(lines)
        unskewed_df, skewed_df = self._split(lines)
        return (partitioned_transform or transform)(
            parallelism.gather(unskewed_df, self.size, LOCATION_COLUMN)
        ).unionByName(transform(skewed_df))

    def _split(self, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        # A filter re-evaluates the trim for every reference to the location code.
        is_listed = col(LOCATION_COLUMN).isin(list(self.busy_places))
        is_skewed = (
            coalesce(is_listed, lit(True))
            if self.busy_places
            else isnull(LOCATION_COLUMN)
        )
        return lines.filter(~is_skewed), lines.filter(is_skewed)
