"""Version history, restatements and reporting delays of observations."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnull,
    max_by,
    median,
    min_by,
    to_date,
    when,
)

from wardhouse.functions.labels import COUNT_UNIT, RATE_UNIT, label_attributes
from wardhouse.functions.periods import timestamp_literal
from wardhouse.models.facts import FACT_KEY, value_for_unit
from wardhouse.operators.sequences import OrderedGroups
from wardhouse.sources.scratch import materialize
from wardhouse.staging.activity import OBSERVATION_KEY, LATE_AFTER_DAYS


def build_version_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per observation, collapsing consecutive valid records with the same value."""
    records = materialize(
        lines.select(*OBSERVATION_KEY, "line_no", "metric_value", "fetched_at")
    )
    runs = OrderedGroups(records, OBSERVATION_KEY, ["line_no"]).with_runs(
        "metric_value", "fetched_at"
    )
    return (
        runs.groupBy(*OBSERVATION_KEY, col("run_no").alias("version_no"))
        .agg(
            F.min("line_no").alias("first_line_no"),
            min_by("metric_value", "line_no").alias("metric_value"),
            min_by("previous.metric_value", "line_no").alias("previous_value"),
            min_by("fetched_at", "line_no").alias("valid_from"),
            max_by("following.fetched_at", "line_no").alias("valid_to"),
            count("*").alias("times_sent"),
        )
        .withColumn("is_current", isnull("valid_to"))
    )


def find_restatements(lines: DataFrame, cutoff: date) -> DataFrame:
    """Return the facts dated before ``cutoff`` whose current values differ from their values as of ``cutoff``.

    Both snapshots are computed in a single pass over the recognised records, which avoids a join.
    """
    line_no_before_cutoff = when(
        col("fetched_at") < timestamp_literal(cutoff), col("line_no")
    )
    latest_values = {
        "old": max_by("metric_value", line_no_before_cutoff),
        "new": max_by("metric_value", "line_no"),
    }
    observations = (
        lines.filter(col("event_date") < cutoff)
        .groupBy(*OBSERVATION_KEY, "meaning_no")
        .agg(
            *(
                when(value >= 0, value).alias(snapshot)
                for snapshot, value in latest_values.items()
            )
        )
        .withColumns(label_attributes(col("meaning_no")))
    )
    aggregations = {
        f"{snapshot}_{name}": F.max(value_for_unit(unit, snapshot))
        for name, unit in (("value", COUNT_UNIT), ("per_million", RATE_UNIT))
        for snapshot in latest_values
    }
    facts = observations.groupBy(
        "source_location_code",
        "event_date",
        col("base_indicator_code").alias("indicator_code"),
    ).agg(*(expr.alias(name) for name, expr in aggregations.items()))
    change_type = (
        when(isnull("old_value") & isnull("old_per_million"), "added")
        .when(isnull("new_value") & isnull("new_per_million"), "removed")
        .otherwise("changed")
    )
    restated = facts.filter(
        "NOT (old_value <=> new_value AND old_per_million <=> new_per_million)"
    )
    return restated.select(*FACT_KEY, change_type.alias("change"), *aggregations)


def delays(lines: DataFrame) -> DataFrame:
    """Summarise first-report delays and the number of corrected observations per location.

    The exact median keeps one count per distinct delay in days, so its state is bounded by the date range.
    """
    observations = lines.groupBy(*OBSERVATION_KEY).agg(
        count("*").alias("lines"),
        datediff(to_date(F.min("fetched_at")), "event_date").alias("delay"),
        (min_by("metric_value", "line_no") != max_by("metric_value", "line_no")).alias(
            "is_corrected"
        ),
    )
    return observations.groupBy("source_location_code").agg(
        count("*").alias("figures"),
        F.sum("lines").alias("line_count"),
        median("delay").alias("median_delay_days"),
        F.max("delay").alias("max_delay_days"),
        count_if(col("delay") > LATE_AFTER_DAYS).alias("late_figures"),
        count_if("is_corrected").alias("corrected_figures"),
    )
