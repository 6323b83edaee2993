"""Conformed dimensions: date, location and indicator.

Each dimension has an Unknown member. Unmatched facts reference it, so they are still counted
instead of being dropped by a join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_set,
    date_format,
    dayofmonth,
    isnotnull,
    isnull,
    last_day,
    lit,
    month,
    posexplode,
    quarter,
    sort_array,
    struct,
    trunc,
    weekofyear,
    when,
    year,
)

from wardhouse.functions import periods
from wardhouse.functions.labels import COUNT_UNIT, MEASURES, RATE_UNIT
from wardhouse.operators.dedupe import keep_first
from wardhouse.operators.numbering import with_row_number, top_rows
from wardhouse.operators.parallelism import join_skewed_aggregate
from wardhouse.sources.literals import create_local_dataframe

UNKNOWN_KEY = -1
UNKNOWN = "Unknown"
UNKNOWN_LOCATION_CODE = "UNKNOWN"

# Values of classification_source, which records where a location is defined.
SOURCE_COUNTRY_LIST = "ISO 3166-1"
SOURCE_OVERRIDES = "config/location_overrides.csv"
SOURCE_SYSTEM = "system"


def build_date_dimension(activity: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per day of the calendar years the activity spans."""
    year_range = activity.agg(
        year(F.min("event_date")).alias("first"),
        year(F.max("event_date")).alias("last"),
    )
    dates = year_range.selectExpr(
        "explode(sequence(make_date(first, 1, 1), make_date(last, 12, 31))) AS full_date"
    )
    day = col("full_date")
    dimension = dates.select(
        periods.date_key(day).alias("date_key"),
        day,
        year(day).alias("calendar_year"),
        quarter(day).alias("calendar_quarter"),
        periods.quarter_label(day).alias("quarter_label"),
        month(day).alias("calendar_month"),
        date_format(day, "MMMM").alias("month_name"),
        periods.year_month(day).alias("year_month"),
        trunc(day, "month").alias("month_start_date"),
        periods.iso_year(day).alias("iso_year"),
        weekofyear(day).alias("iso_week"),
        periods.iso_week_label(day).alias("iso_week_label"),
        trunc(day, "week").alias("week_start_date"),
        dayofmonth(day).alias("day_of_month"),
        periods.iso_day_of_week(day).alias("iso_day_of_week"),
        date_format(day, "EEEE").alias("day_name"),
        (periods.iso_day_of_week(day) >= 6).alias("is_weekend"),
        (day == last_day(day)).alias("is_month_end"),
    )
    unknown_labels = {
        name: UNKNOWN for name, dtype in dimension.dtypes if dtype == "string"
    }
    return _with_unknown_member(dimension, date_key=UNKNOWN_KEY, **unknown_labels)


def conform_locations(countries: DataFrame, overrides: DataFrame) -> DataFrame:
    """Union the staged countries and manual location overrides under a common schema."""
    country_locations = countries.select(
        "line_no",
        col("alpha_3").alias("source_location_code"),
        col("country_name").alias("location_name"),
        col("alpha_2").alias("iso_alpha_2"),
        col("alpha_3").alias("iso_alpha_3"),
        lit("Country").alias("location_type"),
        col("alpha_3").alias("parent_iso_alpha_3"),
        "region",
        "sub_region",
        "intermediate_region",
        lit(True).alias("has_population_data"),
        lit(SOURCE_COUNTRY_LIST).alias("classification_source"),
    )
    override_locations = overrides.withColumnRenamed(
        "source_code", "source_location_code"
    ).withColumn("classification_source", lit(SOURCE_OVERRIDES))
    return country_locations.unionByName(
        override_locations, allowMissingColumns=True
    ).fillna("Not applicable", ["intermediate_region"])


def location_precedence() -> list[Column]:
    """Return the sort order for locations that share a code: the country first, then overrides in file order."""
    return [isnull("iso_alpha_3"), col("line_no")]


def deduplicate_locations(locations: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Keep one location per code, so that joins on the code cannot fan out."""
    ranked = locations.filter(isnotnull("source_location_code")).withColumn(
        "rank", struct(*order)
    )
    return keep_first(ranked, ["source_location_code"], ["rank"]).drop("rank")


def assign_location_keys(locations: DataFrame) -> DataFrame:
    """Assign consecutive surrogate keys in location code order and add the Unknown member."""
    keyed = with_row_number(
        locations,
        [asc_nulls_last("source_location_code"), *location_precedence()],
        "location_key",
    )
    return _with_unknown_member(
        keyed.withColumn("location_key", col("location_key").cast("int")).drop(
            "line_no"
        ),
        location_key=UNKNOWN_KEY,
        source_location_code=UNKNOWN_LOCATION_CODE,
        has_population_data=False,
        classification_source=SOURCE_SYSTEM,
        **dict.fromkeys(
            [
                "location_name",
                "location_type",
                "region",
                "sub_region",
                "intermediate_region",
            ],
            UNKNOWN,
        ),
    )


def flag_reporting_locations(locations: DataFrame, activity: DataFrame) -> DataFrame:
    """Return the full location dimension with a flag for locations that report hospital activity."""
    reporting_codes = (
        activity.select("source_location_code")
        .distinct()
        .withColumn("is_seen", lit(True))
    )
    is_reporting = isnotnull("is_seen") & (col("location_key") != UNKNOWN_KEY)
    return join_skewed_aggregate(
        locations, reporting_codes, "source_location_code"
    ).select(
        *locations.drop("classification_source").columns,
        is_reporting.alias("reports_hospital_activity"),
        "classification_source",
    )


def build_location_key_lookup(locations: DataFrame) -> DataFrame:
    """Map each location code to its surrogate key. Duplicate codes use the lowest key to avoid join fan-out."""
    known_locations = locations.filter(col("location_key") != UNKNOWN_KEY)
    return known_locations.groupBy("source_location_code").agg(
        F.min("location_key").alias("location_key")
    )


def with_location_key(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``location_key``, defaulting to Unknown. Assumes rows per location are bounded by the date range."""
    return df.join(
        build_location_key_lookup(locations), "source_location_code", "left"
    ).fillna(UNKNOWN_KEY, ["location_key"])


def with_location_attributes(
    df: DataFrame, locations: DataFrame, *attributes: str
) -> DataFrame:
    """Join the given location attributes on ``location_key``."""
    return df.join(
        locations.select("location_key", *attributes), "location_key", "left"
    )


def with_indicator_attributes(df: DataFrame) -> DataFrame:
    """Join indicator attributes on ``indicator_code``. The lookup has only eight rows, so it is broadcast."""
    return df.join(
        broadcast(_indicator_definitions(df.sparkSession)), "indicator_code", "left"
    )


def build_indicator_key_lookup(activity: DataFrame) -> DataFrame:
    """Compute only the keys of ``build_indicator_dimension``, which is cheaper. There are at most eight indicators."""
    codes = activity.agg(sort_array(collect_set("base_indicator_code")).alias("codes"))
    return codes.select(posexplode("codes")).selectExpr(
        "col AS indicator_code", "pos + 1 AS indicator_key"
    )


def build_indicator_dimension(activity: DataFrame) -> DataFrame:
    """Build the dimension of indicators present in the activity, each with one source label per unit."""
    source_labels = activity.select(
        "base_indicator_code", "unit", "source_indicator_label"
    ).distinct()
    label = col("source_indicator_label")
    indicators = source_labels.groupBy(
        col("base_indicator_code").alias("indicator_code")
    ).agg(
        F.max(when(col("unit") == COUNT_UNIT, label)).alias("source_count_label"),
        F.max(when(col("unit") == RATE_UNIT, label)).alias("source_rate_label"),
    )
    dimension = with_indicator_attributes(
        top_rows(indicators, ["indicator_code"], len(MEASURES), "indicator_key")
    ).select(
        "indicator_key",
        *_indicator_definitions(activity.sparkSession).columns,
        "source_count_label",
        "source_rate_label",
    )
    label_columns = [
        "indicator_name",
        "care_setting",
        "metric_type",
        "reporting_frequency",
        "measure_semantics",
    ]
    return _with_unknown_member(
        dimension,
        indicator_key=UNKNOWN_KEY,
        indicator_code="unknown",
        is_additive_over_time=False,
        default_time_aggregation="avg",
        **dict.fromkeys(label_columns, UNKNOWN),
    )


def _indicator_definitions(spark: SparkSession) -> DataFrame:
    return create_local_dataframe(
        spark,
        [
            (
                m.code,
                m.name,
                m.care_setting,
                m.metric_type,
                m.frequency,
                m.semantics,
                m.is_flow,
                m.time_aggregation,
            )
            for m in MEASURES
        ],
        "indicator_code string, indicator_name string, care_setting string, metric_type string, "
        "reporting_frequency string, measure_semantics string, is_additive_over_time boolean, "
        "default_time_aggregation string",
    )


def _with_unknown_member(dimension: DataFrame, **values) -> DataFrame:
    schema = ", ".join(f"{name} {dtype}" for name, dtype in dimension.dtypes)
    unknown_row = [values.get(name) for name in dimension.columns]
    return dimension.union(
        create_local_dataframe(dimension.sparkSession, [unknown_row], schema)
    )
