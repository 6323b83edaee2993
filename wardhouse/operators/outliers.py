"""Robust outlier detection within series of bounded length.

A value's modified z-score is its distance from the series median, scaled by the median
absolute deviation (MAD). Unlike the standard deviation, the MAD is not inflated by the
outliers themselves. A series with a MAD of 0 has no outliers.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    pandas_udf,
    try_divide,
)

# The MAD of a standard normal distribution, and the score above which a value is an outlier.
NORMAL_MAD = 0.6745
THRESHOLD = 10.0


def score_outliers(
    df: DataFrame, series_key: Sequence[str], column: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``series_median``, ``series_mad``, ``modified_z`` and ``is_statistical_outlier``."""
    series_window = Window.partitionBy(*series_key)
    deviation = F.abs(col(column) - col("series_median"))
    return (
        df.withColumn("series_median", F.median(column).over(series_window))
        .withColumn("series_mad", F.median(deviation).over(series_window))
        .withColumn("modified_z", try_divide(NORMAL_MAD * deviation, col("series_mad")))
        .withColumn(
            "is_statistical_outlier",
            coalesce(col("modified_z") > threshold, lit(False)),
        )
    )


def remove_outliers_iteratively(
    df: DataFrame, series_key: Sequence[str], column: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Iteratively remove outliers until none remain, and return summary statistics per series.

    All iterations for a series run within one task, so only one shuffle is needed.
    """
    result_schema = {
        "series_rows": "bigint",
        "rounds": "int",
        "removed_first": "bigint",
        "removed_total": "bigint",
        "final_median": "double",
        "final_mad": "double",
        "final_max": "double",
    }

    def compute_outlier_stats(values: np.ndarray) -> tuple:
        remaining, removed_counts = values, []
        while True:
            median = np.median(remaining)
            deviations = np.abs(remaining - median)
            mad = np.median(deviations)
            inliers = (
                remaining[~(NORMAL_MAD * deviations / mad > threshold)]
                if mad > 0
                else remaining
            )
            if len(inliers) == len(remaining):
                return (
                    len(values),
                    len(removed_counts),
                    sum(removed_counts[:1]),
                    sum(removed_counts),
                    median,
                    mad,
                    remaining.max(),
                )
            removed_counts.append(len(remaining) - len(inliers))
            remaining = inliers

    @pandas_udf(", ".join(f"{name} {dtype}" for name, dtype in result_schema.items()))
    def outlier_stats_udf(value_lists: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(compute_outlier_stats, value_lists), columns=list(result_schema)
        )

    series_values = df.groupBy(*series_key).agg(collect_list(column).alias("values"))
    return series_values.select(
        *series_key, outlier_stats_udf("values").alias("outcome")
    ).select(*series_key, "outcome.*")
