"""Report page datasets: headline metrics, focus location, peak ranking and rate reconciliation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    inline,
    isnotnull,
    lit,
    nvl2,
    row_number,
    struct,
    zeroifnull,
)

from wardhouse.functions.formatting import shown_date, format_display_number
from wardhouse.functions.labels import HOSPITAL_OCCUPANCY, ICU_OCCUPANCY
from wardhouse.functions.rates import ALIGNED, rounded_percentage
from wardhouse.models.dimensions import deduplicate_locations
from wardhouse.operators.numbering import top_rows
from wardhouse.plans.star import Star
from wardhouse.session import map_concurrently
from wardhouse.sources.store import Release, Store

MAX_RANKED_LOCATIONS = 14
MAX_DENOMINATOR_GAPS = 6
CELLS_TABLE = "report_cells"

# Maps each absolute variance band to its upper bound in percent.
VARIANCE_BANDS = {"Within 1%": 1, "1% to 5%": 5, "5% to 10%": 10, "Over 10%": None}


def headline_metrics(
    facts_df: DataFrame, locations_df: DataFrame, focus_codes: Sequence[str]
) -> DataFrame:
    """Return overall fact counts and date range, once per focus code. An unmatched code is used as the name."""
    codes = list(dict.fromkeys(focus_codes))
    series_df = facts_df.groupBy("location_key", "indicator_code").agg(
        count("*").alias("facts"),
        F.min("event_date").alias("first"),
        F.max("event_date").alias("last"),
    )
    totals_df = series_df.agg(
        zeroifnull(F.sum("facts")).alias("fact_rows"),
        count_distinct("location_key").alias("locations"),
        count_distinct("indicator_code").alias("indicators"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )
    focus_locations_df = deduplicate_locations(
        locations_df.filter(col("source_location_code").isin(codes)),
        [col("location_key")],
    )
    per_focus_df = totals_df.withColumn("source_location_code", explode(lit(codes)))
    return per_focus_df.join(focus_locations_df, "source_location_code", "left").select(
        col("source_location_code").alias("focus_code"),
        nvl2("location_key", "location_name", "source_location_code").alias(
            "focus_name"
        ),
        col("region").alias("focus_region"),
        *totals_df.columns,
    )


def focus_series(monthly_df: DataFrame, focus_code: str) -> DataFrame:
    """Return one location's monthly ICU and hospital occupancy. Null rates are plotted as 0."""
    occupancy_df = monthly_df.filter(
        (col("source_location_code") == focus_code)
        & col("indicator_code").isin(ICU_OCCUPANCY, HOSPITAL_OCCUPANCY)
    )
    return occupancy_df.select(
        "indicator_code",
        row_number()
        .over(Window.partitionBy("indicator_code").orderBy("year_month"))
        .alias("position"),
        "year_month",
        "monthly_per_100k",
        "max_per_100k",
        "monthly_value",
        "days_observed",
        zeroifnull("monthly_per_100k").alias("plotted_value"),
    )


def focus_peaks(peaks_df: DataFrame, focus_code: str) -> DataFrame:
    """Return one location's peak values and dates for each measure."""
    coverage_cols = ["days_observed", "first_observed_date", "last_observed_date"]
    peak_cols = ["peak_value", "peak_value_date", "peak_per_100k", "peak_per_100k_date"]
    focus_df = peaks_df.filter(col("source_location_code") == focus_code)
    return focus_df.select(
        "indicator_name", "care_setting", *coverage_cols, *peak_cols, "mean_per_100k"
    )


def icu_peaks_with_rates(peaks_df: DataFrame) -> DataFrame:
    """Return the locations with a non-null peak ICU occupancy rate."""
    icu_peaks_df = peaks_df.filter(
        (col("indicator_code") == ICU_OCCUPANCY) & isnotnull("peak_per_100k")
    )
    location_cols = ["location_key", "location_name", "source_location_code", "region"]
    return icu_peaks_df.select(
        *location_cols, "peak_per_100k", "peak_per_100k_date", "days_observed"
    )


def peak_ranking(
    icu_peaks_df: DataFrame, focus_code: str, limit: int = MAX_RANKED_LOCATIONS
) -> DataFrame:
    """Return the top locations by peak ICU rate, plus the focus location regardless of its rank.

    To avoid a global sort, the focus location's rank is the count of rows ordered at or before it.
    """
    sort_key = struct(
        (-col("peak_per_100k")).alias("fall"), "source_location_code", "location_key"
    )
    keyed_df = icu_peaks_df.withColumns(
        {"order": sort_key, "is_focus": col("source_location_code") == focus_code}
    )
    # A code normally identifies one location, but the Unknown member's code could collide with a real one.
    focus_rows = keyed_df.filter("is_focus").agg(collect_list(struct("*"))).scalar()
    pairs_df = keyed_df.select(
        col("order").alias("rival"), focus_rows.alias("own")
    ).select("rival", inline("own"))
    focus_rank_df = pairs_df.groupBy(*keyed_df.columns).agg(
        count_if(col("rival") <= col("order")).alias("peak_rank")
    )
    ranked_df = top_rows(keyed_df, ["order"], limit, "peak_rank").unionByName(
        focus_rank_df.filter(col("peak_rank") > limit)
    )
    total = icu_peaks_df.agg(count("*")).scalar().alias("ranked_total")
    return ranked_df.select("peak_rank", *icu_peaks_df.columns[1:], total, "is_focus")


def variance_bands(facts_df: DataFrame) -> DataFrame:
    """Return the row count and percentage per variance band, for facts with both published and derived rates."""
    abs_variance = F.abs("rate_variance_pct")
    band_order = 1 + sum(
        (abs_variance > upper_bound).cast("int")
        for upper_bound in VARIANCE_BANDS.values()
        if upper_bound
    )
    bands_df = (
        facts_df.filter(abs_variance.isNotNull())
        .groupBy(band_order.alias("band_order"))
        .agg(count("*").alias("rows_in_band"))
    )
    summary_df = bands_df.agg(
        collect_list(struct("*")).alias("bands"), F.sum("rows_in_band").alias("banded")
    )
    return summary_df.select(inline("bands"), "banded").select(
        "band_order",
        element_at(lit(list(VARIANCE_BANDS)), col("band_order")).alias("band"),
        "rows_in_band",
        rounded_percentage(col("rows_in_band"), col("banded")).alias("pct_of_rows"),
    )


def denominator_gaps(
    reconciliation_df: DataFrame, limit: int = MAX_DENOMINATOR_GAPS
) -> DataFrame:
    """Return the locations with the largest gaps between publisher-implied and reference populations."""
    gaps_df = (
        reconciliation_df.filter(col("denominator_agreement") != ALIGNED)
        .groupBy("location_name", "denominator_agreement")
        .agg(
            F.max("publisher_implied_population").alias("publisher_population"),
            F.max("reference_population").alias("reference_population"),
            avg("median_variance_pct").alias("median_variance_pct"),
            F.sum("rows_compared").alias("rows_compared"),
        )
    )
    order_by = [
        F.abs("median_variance_pct").desc(),
        asc_nulls_last("location_name"),
        "denominator_agreement",
    ]
    return top_rows(gaps_df, order_by, limit, "position").withColumn(
        "median_variance_pct", F.round("median_variance_pct", 1)
    )


def text_cells(
    headline_df: DataFrame, peaks_df: DataFrame, focus_code: str
) -> DataFrame:
    """Format the headline tiles and the focus location's peaks table as text, one row per cell."""
    tiles_df = headline_df.select(
        lit("tiles").alias("section"),
        lit("all").alias("item"),
        *(
            format_display_number(col(name)).alias(name)
            for name in ("fact_rows", "locations")
        ),
        *(shown_date(col(name)).alias(name) for name in ("first_date", "last_date")),
    )
    table_df = focus_peaks(peaks_df, focus_code).select(
        lit("peaks").alias("section"),
        col("indicator_name").alias("item"),
        *(
            format_display_number(col(name)).alias(name)
            for name in ("days_observed", "peak_value")
        ),
        shown_date(col("peak_value_date")).alias("peak_value_date"),
        *(
            format_display_number(col(name), 2).alias(name)
            for name in ("peak_per_100k", "mean_per_100k")
        ),
    )
    tiles_df, table_df = (
        wide_df.unpivot(["section", "item"], None, "cell", "shown")
        for wide_df in (tiles_df, table_df)
    )
    return tiles_df.union(table_df)


def publish_page(star: Star, store: Store, focus_code: str) -> Release:
    """Write all report datasets and publish them atomically. The star schema is not modified."""
    draft = store.draft()
    datasets = {
        "report_headline": lambda: headline_metrics(
            star.fct_hospital_activity, star.places, [focus_code]
        ),
        "report_focus_series": lambda: focus_series(
            star.of_places("mart_monthly_activity", [focus_code]), focus_code
        ),
        "report_peak_ranking": lambda: peak_ranking(
            icu_peaks_with_rates(star.mart_peak_pressure), focus_code
        ),
        "report_variance_bands": lambda: variance_bands(star.fct_hospital_activity),
        "report_denominator_gaps": lambda: denominator_gaps(
            star.mart_rate_reconciliation
        ),
    }
    map_concurrently(
        store.spark, lambda name: draft.replace(name, datasets[name]()), datasets
    )
    draft.replace(
        CELLS_TABLE,
        text_cells(draft.read("report_headline"), star.mart_peak_pressure, focus_code),
    )
    return draft.publish(focus=focus_code, warehouse_built_at=star.built_at)
