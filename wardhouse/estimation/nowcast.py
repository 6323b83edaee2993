"""Nowcasting of recent weekly totals, accounting for late-arriving reports and corrections.

Each record has an ingestion timestamp, so any past week can be reconstructed as of any age,
measured in weeks since it began. Estimation has two steps. First, a location's pending reports
for an incomplete week are imputed at its latest level. The imputed total is then scaled by the
growth that finalised weeks showed from the same age, which also gives the prediction interval.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    median,
    percentile,
    posexplode,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from wardhouse.functions.labels import COUNT_UNIT, is_daily, is_flow, label_attributes
from wardhouse.models.facts import FACT_KEY, FACT_SERIES
from wardhouse.operators.dedupe import keep_last
from wardhouse.sources.scratch import materialize
from wardhouse.staging.activity import OBSERVATION_KEY
from wardhouse.staging.volume import LOCATION_COLUMN, Volume

# Ages at which a week is mostly complete, is no longer nowcast, and is treated as final, respectively.
MATURE_WEEKS = 2
RECENT_WEEKS = 8
SETTLED_WEEKS = 26

# Regions with fewer finalised weeks than this use only the statistics pooled across all regions.
MIN_SETTLED_WEEKS = 20

# Cap on the imputed level as a multiple of a mature week's. Higher values are more likely typos than surges.
MAX_RISE = 4

# Lower bound, point estimate and upper bound.
QUANTILES = [0.05, 0.5, 0.95]


def aggregate_weekly_by_place(
    records: DataFrame, as_of: date, volume: Volume | None = None
) -> DataFrame:
    """Aggregate each series' counts by week as of a date, with point-in-time snapshots for earlier ages."""
    current_age = floor(datediff(lit(as_of), trunc("event_date", "week")) / 7).cast(
        "int"
    )
    ingest_age = floor(datediff(lit(as_of), to_date("fetched_at")) / 7)
    indicator = label_attributes(col("meaning_no"))
    arrival_age = least(greatest(current_age - ingest_age, lit(0)), lit(RECENT_WEEKS))
    counts = records.filter(
        (indicator["unit"] == COUNT_UNIT) & (ingest_age >= 0) & (current_age >= 0)
    ).withColumns(
        {"indicator_code": indicator["base_indicator_code"], "arrival_age": arrival_age}
    )
    # Deduplicate per observation and arrival age, since only the latest record can appear in a snapshot.
    dedup_key = [*OBSERVATION_KEY, "indicator_code", "arrival_age"]
    counts = (volume or Volume()).gather(
        counts, lambda df: keep_last(df, dedup_key, ["line_no"]), LOCATION_COLUMN
    )
    past_orders = {
        f"at_{age}": when(col("arrival_age") <= age, col("line_no"))
        for age in range(RECENT_WEEKS)
    }
    snapshot_orders = {**past_orders, "now": col("line_no")}
    observations = counts.groupBy(*OBSERVATION_KEY, "indicator_code").agg(
        *(
            max_by("metric_value", order).alias(name)
            for name, order in snapshot_orders.items()
        )
    )
    valid_values = (
        F.max(when(col(name) >= 0, col(name))).alias(name) for name in snapshot_orders
    )
    facts = observations.groupBy(*FACT_KEY).agg(*valid_values)
    return facts.groupBy(*FACT_SERIES, current_age.alias("age_weeks")).agg(
        F.sum("now").alias("reported"),
        array(*(F.sum(name) for name in past_orders)).alias("sum_at"),
        array(*(count(f"at_{age}") for age in range(MATURE_WEEKS + 1))).alias(
            "reports_at"
        ),
        median(f"at_{MATURE_WEEKS}").alias("usual_value"),
    )


def aggregate_weekly_by_region(
    weekly_counts: DataFrame, regions: DataFrame, as_of: date
) -> DataFrame:
    """Compute the reported total per region, measure and week, and the imputed total at each early age.

    Flows are summed over the week and daily stocks are averaged over its seven days. A week with
    reports expected but none received has a reported total of 0.
    """
    # Replicate each week to the following weeks, which use it as their latest mature week while incomplete.
    exploded = weekly_counts.withColumn(
        "ahead", explode(lit(list(range(MATURE_WEEKS + 1))))
    )
    stats = struct("reported", "sum_at", "reports_at", "usual_value")
    with_lags = exploded.groupBy(
        *FACT_SERIES, (col("age_weeks") - col("ahead")).alias("age_weeks")
    ).agg(
        *(
            any_value(when(col("ahead") == n, stats), True).alias(f"back_{n}")
            for n in range(MATURE_WEEKS + 1)
        )
    )
    measure = col("indicator_code")
    divisor = when(is_daily(measure) & ~is_flow(measure), 7).otherwise(1)
    return (
        with_lags.filter(col("age_weeks") >= 0)
        .join(regions, "source_location_code")
        .groupBy("region", "indicator_code", "age_weeks")
        .agg(
            (F.sum("back_0.reported") / divisor).alias("reported_total"),
            array(
                *(F.sum(_imputed_total(age)) / divisor for age in range(RECENT_WEEKS))
            ).alias("filled_at"),
        )
        .filter(isnotnull("reported_total") | (array_max("filled_at") > 0))
        .fillna(0.0, ["reported_total"])
        .withColumn(
            "week_start", date_sub(trunc(lit(as_of), "week"), 7 * col("age_weeks"))
        )
    )


def nowcast(totals: DataFrame) -> DataFrame:
    """Return each recent week's reported total, estimated final total and 90% prediction interval.

    A region's own history understates its uncertainty because its reporting locations change, so
    the interval covers both the regional and the pooled quantiles. ``weeks_learned`` is the number
    of finalised weeks used for the estimate; if it is 0, the estimate is null.
    """
    snapshots = materialize(totals).select(
        "*", posexplode("filled_at").alias("age", "filled")
    )
    finalised = snapshots.filter(
        (col("age_weeks") >= SETTLED_WEEKS) & (col("filled") > 0)
    )
    # Round to reduce cardinality, since exact percentiles store one count per distinct value.
    growth = percentile(F.round(col("reported_total") / col("filled"), 4), QUANTILES)
    growth_stats = struct(count("*").alias("weeks"), growth.alias("growth"))
    group_keys = ["indicator_code", "age"]
    regional = finalised.groupBy("region", *group_keys).agg(growth_stats.alias("own"))
    # Small enough to broadcast: at most eight measures by eight ages.
    pooled = finalised.groupBy(*group_keys).agg(growth_stats.alias("pooled"))
    return (
        snapshots.filter("age = age_weeks AND (reported_total > 0 OR filled > 0)")
        .join(
            regional.filter(col("own.weeks") >= MIN_SETTLED_WEEKS),
            ["region", *group_keys],
            "left",
        )
        .join(broadcast(pooled), group_keys, "left")
        .selectExpr(
            "region",
            "indicator_code",
            "week_start",
            "age_weeks",
            "reported_total",
            "filled * coalesce(own.growth[1], pooled.growth[1]) AS estimated_total",
            "filled * least(own.growth[0], pooled.growth[0]) AS low_total",
            "filled * greatest(own.growth[2], pooled.growth[2]) AS high_total",
            "coalesce(own.weeks, pooled.weeks, 0) AS weeks_learned",
        )
    )


def _imputed_total(age: int) -> Column:
    """Return a location's reported sum at ``age`` plus imputed values for its expected late reports.

    A location two or more reports behind its usual cadence is treated as inactive and is not imputed.
    """
    reported_sum = zeroifnull(col("back_0.sum_at")[age])
    if age >= MATURE_WEEKS:
        return reported_sum

    def report_count(lag_weeks: int, at_age: int) -> Column:
        return zeroifnull(col(f"back_{lag_weeks}.reports_at")[at_age])

    mature_lag = MATURE_WEEKS - age
    overdue = sum(
        report_count(mature_lag, age + lag) - report_count(lag, age + lag)
        for lag in range(mature_lag)
    )
    pending = report_count(mature_lag, MATURE_WEEKS) - greatest(
        report_count(0, age), report_count(mature_lag, age)
    )
    means = (
        try_divide(col(f"back_{n}.sum_at")[age + n], report_count(n, age + n))
        for n in range(mature_lag)
    )
    baseline = col(f"back_{mature_lag}.usual_value")
    latest_level = least(coalesce(*means, baseline), MAX_RISE * baseline)
    return reported_sum + when(
        (overdue < 2) & (pending > 0), pending * latest_level
    ).otherwise(0)
