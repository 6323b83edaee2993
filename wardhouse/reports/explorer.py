"""Explorer views for any measure and locations. Lists are not truncated and are numbered by a distributed sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    isnotnull,
    lit,
)

from wardhouse.functions.labels import MEASURES
from wardhouse.functions.rates import ALIGNED, DEFINITIONAL_MISMATCH
from wardhouse.models.dimensions import with_indicator_attributes
from wardhouse.operators.numbering import with_row_number, top_rows
from wardhouse.sources.scratch import materialize

# Maps each trend scale to its column in the monthly mart.
SCALES = {"per_100k": "monthly_per_100k", "absolute": "monthly_value"}


def filter_options(peaks_df: DataFrame) -> DataFrame:
    """Return the measures and locations that have facts, numbered by label within each kind."""
    location_cols = ["location_key", "source_location_code", "location_name", "region"]
    series_df = materialize(
        peaks_df.select("indicator_key", "indicator_code", *location_cols)
    )
    output_cols = ["member_key", "code", "label", "detail", "aggregation"]
    measures_df = with_indicator_attributes(
        series_df.select("indicator_key", "indicator_code").distinct()
    ).select(
        "indicator_key",
        "indicator_code",
        "indicator_name",
        "measure_semantics",
        "default_time_aggregation",
    )
    locations_df = series_df.select(*location_cols, lit(None).cast("string"))
    order_by = [asc_nulls_last("label"), "member_key"]
    options_by_kind = {
        "measure": top_rows(
            measures_df.toDF(*output_cols), order_by, len(MEASURES), "position"
        ),
        "place": with_row_number(
            locations_df.toDF(*output_cols).distinct(), order_by, "position"
        ),
    }
    return DataFrame.union(
        *(
            df.select(lit(kind).alias("kind"), "*")
            for kind, df in options_by_kind.items()
        )
    )


def monthly_trend(
    monthly_df: DataFrame,
    measure: str,
    location_codes: Sequence[str],
    scales: Sequence[str],
) -> DataFrame:
    """Return one measure's monthly values for the selected locations, unpivoted by scale."""
    filtered_df = monthly_df.filter(
        (col("indicator_code") == measure)
        & col("source_location_code").isin(list(location_codes))
    )
    id_cols = ["source_location_code", "location_name", "month_start_date"]
    value_cols = [col(SCALES[scale]).alias(scale) for scale in scales]
    unpivoted_df = filtered_df.unpivot(
        [*id_cols, "days_observed"], value_cols, "scale", "trend_value"
    )
    return unpivoted_df.select("scale", *id_cols, "trend_value", "days_observed")


def ranked_peaks(
    peaks_df: DataFrame, measure: str, location_codes: Sequence[str]
) -> DataFrame:
    """Rank locations by peak rate for one measure. Selected locations are included even if their rate is null."""
    is_selected = col("source_location_code").isin(list(location_codes))
    filtered_df = peaks_df.filter(
        (col("indicator_code") == measure) & (isnotnull("peak_per_100k") | is_selected)
    ).select(
        "location_key",
        "source_location_code",
        "location_name",
        "region",
        is_selected.alias("is_selected"),
        "peak_per_100k",
        "peak_per_100k_date",
        "peak_value",
        "peak_value_date",
        "days_observed",
        "first_observed_date",
        "last_observed_date",
    )
    return with_row_number(
        filtered_df,
        [desc_nulls_last("peak_per_100k"), "source_location_code", "location_key"],
        "position",
    )


def rate_exceptions(
    reconciliation_df: DataFrame, known_mismatches: Sequence[str]
) -> DataFrame:
    """Rank series whose published and derived rates disagree, largest variance first, flagging new mismatches."""
    grade = col("denominator_agreement")
    is_known = col("source_location_code").isin(list(known_mismatches))
    exceptions_df = reconciliation_df.filter(grade != ALIGNED).select(
        "location_key",
        "indicator_key",
        "location_name",
        "indicator_name",
        grade,
        "publisher_implied_population",
        "reference_population",
        F.round("median_variance_pct", 2).alias("median_variance_pct"),
        "rows_compared",
        ((grade == DEFINITIONAL_MISMATCH) & ~is_known).alias("is_new_mismatch"),
    )
    return with_row_number(
        exceptions_df,
        [F.abs("median_variance_pct").desc(), "location_key", "indicator_key"],
        "position",
    )


def coverage_table(coverage_df: DataFrame, measure: str) -> DataFrame:
    """Rank the locations that report a measure by descending reporting completeness."""
    filtered_df = coverage_df.filter(col("indicator_code") == measure).select(
        "location_key",
        "location_name",
        "indicator_name",
        "first_observed_date",
        "last_observed_date",
        "days_reported",
        "reporting_completeness_pct",
        "coverage_grade",
    )
    return with_row_number(
        filtered_df, [desc("reporting_completeness_pct"), "location_key"], "position"
    )
