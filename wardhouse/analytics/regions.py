"""Rollups over the location hierarchy (district, country, region) without double counting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping,
    isnotnull,
    lit,
    trunc,
    try_divide,
    try_element_at,
    when,
    year,
)

from wardhouse.functions.labels import aggregate_over_period
from wardhouse.functions.periods import year_month
from wardhouse.models.facts import FACT_SERIES, with_population_by_year
from wardhouse.operators.dedupe import keep_first
from wardhouse.operators.hierarchy import resolve_ancestors
from wardhouse.operators.parallelism import salted_join
from wardhouse.sources.scratch import materialize

ALL_AREAS = "All"


def get_country_regions(locations_df: DataFrame) -> DataFrame:
    """Return each country's region and sub-region. Districts are excluded, as country values already include them."""
    return locations_df.filter(isnotnull("iso_alpha_3")).select(
        "source_location_code", "region", "sub_region"
    )


def rollup_monthly_by_region(
    readings_df: DataFrame, locations_df: DataFrame, population_df: DataFrame
) -> DataFrame:
    """Aggregate each indicator by month at sub-region, region and world level, with population-weighted rates."""
    monthly_df = readings_df.groupBy(
        *FACT_SERIES, trunc("event_date", "month").alias("month")
    ).agg(
        aggregate_over_period("reported_value").alias("value"),
        aggregate_over_period("reported_per_100k").alias("rate"),
    )
    population = try_element_at("population_by_year", year("month"))
    weighted_df = with_population_by_year(
        monthly_df.join(get_country_regions(locations_df), "source_location_code"),
        population_df,
    )
    weighted_df = weighted_df.withColumn(
        "weight", when(isnotnull("rate") & (population > 0), population)
    )
    group_keys = ["indicator_code", "month", "region", "sub_region"]
    geo_level = when(grouping("region") == 1, "world").when(
        grouping("sub_region") == 1, "region"
    )
    rollup_df = weighted_df.groupingSets(
        [group_keys, group_keys[:3], group_keys[:2]], *group_keys
    ).agg(
        geo_level.otherwise("sub_region").alias("geo_level"),
        count("*").alias("countries"),
        F.sum("value").alias("total_value"),
        F.sum("weight").alias("covered_population"),
        try_divide(F.sum(col("rate") * col("weight")), F.sum("weight")).alias(
            "weighted_per_100k"
        ),
    )
    return rollup_df.fillna(ALL_AREAS, ["region", "sub_region"]).select(
        "geo_level",
        "region",
        "sub_region",
        "indicator_code",
        year_month(col("month")).alias("year_month"),
        "countries",
        "total_value",
        "covered_population",
        "weighted_per_100k",
    )


def compute_regional_population(
    population_df: DataFrame, locations_df: DataFrame, readings_df: DataFrame
) -> DataFrame:
    """Compute each region's population by year and the share in countries that reported that year."""
    join_keys = ["source_location_code", "calendar_year"]
    reporting_df = readings_df.select(
        "source_location_code", year("event_date").alias("calendar_year")
    ).distinct()
    totals_df = (
        population_df.join(get_country_regions(locations_df), "source_location_code")
        .join(reporting_df.withColumn("reports", lit(True)), join_keys, "left")
        .groupBy("region", "calendar_year")
        .agg(
            count("*").alias("countries"),
            F.sum("population").alias("population"),
            count("reports").alias("reporting_countries"),
            F.sum(when(col("reports"), col("population")).otherwise(0)).alias(
                "reporting_population"
            ),
        )
    )
    return totals_df.withColumn(
        "reporting_share_pct",
        try_divide(100.0 * col("reporting_population"), "population"),
    )


def reconcile_districts_with_parents(
    readings_df: DataFrame, locations_df: DataFrame
) -> DataFrame:
    """Compare each parent location's value with the sum of its direct districts, per indicator and day.

    A fact contributes to its parent's district total if its location is a district, and as the parent value
    if its location has districts. One aggregation handles both roles, so the facts are scanned once.
    """
    districts_df = locations_df.filter(
        (col("location_type") == "Sub-national") & isnotnull("parent_iso_alpha_3")
    )
    parent_code = col("parent_iso_alpha_3").alias("parent_code")
    children_df = districts_df.select(
        "source_location_code", parent_code, lit(True).alias("is_child")
    )
    parents_df = districts_df.select(
        "parent_iso_alpha_3", parent_code, lit(False)
    ).distinct()
    is_child = col("is_child")
    value = col("reported_value")
    comparison_df = (
        readings_df.filter(value.isNotNull())
        .join(children_df.union(parents_df), "source_location_code")
        .groupBy("parent_code", "indicator_code", "event_date")
        .agg(
            count_if(is_child).alias("children_reporting"),
            F.sum(when(is_child, value)).alias("children_value"),
            F.max(when(~is_child, value)).alias("parent_value"),
        )
        .filter("children_reporting > 0")
    )
    parent_value = col("parent_value")
    child_sum = col("children_value")
    status = (
        when(parent_value.isNull(), "no_parent_value")
        .when(child_sum > parent_value, "exceeds_parent")
        .otherwise("within_parent")
    )
    return comparison_df.withColumns(
        {"share_pct": try_divide(100 * child_sum, parent_value), "status": status}
    )


def resolve_root_countries(
    overrides_df: DataFrame, countries_df: DataFrame
) -> DataFrame:
    """Resolve each location override to its root country, flagging dangling parent references and cycles."""
    roots_df = materialize(
        countries_df.select(
            col("alpha_3").alias("root_code"), col("region").alias("root_region")
        )
    )
    edges_df = (
        keep_first(
            overrides_df.filter(isnotnull("source_code")), ["source_code"], ["line_no"]
        )
        .select(
            col("source_code").alias("node"), col("parent_iso_alpha_3").alias("parent")
        )
        .join(roots_df, col("node") == col("root_code"), "left_anti")
    )
    is_resolved = isnotnull("root_code")
    root_lookup_df = roots_df.withColumn("ancestor", col("root_code"))
    joined_df = salted_join(
        resolve_ancestors(edges_df), root_lookup_df, "ancestor", "node", "left"
    )
    return joined_df.select(
        col("node").alias("source_code"),
        when(is_resolved, "resolved")
        .when(col("has_ended"), "dangling")
        .otherwise("cycle")
        .alias("status"),
        "root_code",
        "root_region",
        when(is_resolved, col("depth")).cast("int").alias("depth"),
    )
