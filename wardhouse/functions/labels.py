"""Controlled vocabulary and encoding of indicator labels.

A label such as ``Daily ICU bed occupancy per million`` identifies a measure and a unit. The
vocabulary defines sixteen such indicators, so records carry only an integer indicator number
through shuffles, and the string attributes are decoded afterwards.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    get,
    lit,
    lower,
    replace,
    split,
    when,
)

from wardhouse.functions.text import trim_start

# Label keywords mapped to attribute values. If several match, the first one listed takes precedence.
FREQUENCIES = {"daily": "Daily", "weekly": "Weekly"}
CARE_SETTINGS = {"icu": "Intensive care", "hospital": "All hospital"}
METRIC_TYPES = {"occupancy": "Occupancy", "admissions": "New admissions"}
RATE_PHRASE = "per million"
COUNT_UNIT = "Count"
RATE_UNIT = "Per million"

HOSPITAL_OCCUPANCY = "daily_all_hospital_occupancy"
ICU_OCCUPANCY = "daily_intensive_care_occupancy"
WEEKLY_ADMISSIONS = "weekly_all_hospital_new_admissions"


@dataclass(frozen=True)
class Measure:
    """A hospital activity measure, independent of the unit it is published in."""

    frequency: str
    care_setting: str
    metric_type: str

    @property
    def name(self) -> str:
        return f"{self.frequency} {self.care_setting} {self.metric_type}"

    @property
    def code(self) -> str:
        return self.name.lower().replace(" ", "_")

    @property
    def is_flow(self) -> bool:
        """Whether the measure is additive over time. Admissions are; summing occupancy would double-count patients."""
        return self.metric_type == "New admissions"

    @property
    def semantics(self) -> str:
        return "Flow (period total)" if self.is_flow else "Stock (point-in-time)"

    @property
    def time_aggregation(self) -> str:
        return "sum" if self.is_flow else "avg"


MEASURES = [
    Measure(*parts)
    for parts in product(
        FREQUENCIES.values(), CARE_SETTINGS.values(), METRIC_TYPES.values()
    )
]

_INDICATORS = [
    {
        "indicator_code": measure.code + suffix,
        "base_indicator_code": measure.code,
        "reporting_frequency": measure.frequency,
        "care_setting": measure.care_setting,
        "metric_type": measure.metric_type,
        "unit": unit,
        "measure_semantics": measure.semantics,
    }
    for measure in MEASURES
    for unit, suffix in ((COUNT_UNIT, ""), (RATE_UNIT, "_per_million"))
]

LABEL_ATTRIBUTES = list(_INDICATORS[0])
INDICATOR_CODES = [indicator["indicator_code"] for indicator in _INDICATORS]


def meaning_no(label: Column) -> Column:
    """Encode a label as its zero-based indicator number, or null if the label is not recognised."""
    lower_label = lower(label)
    base_label = trim_start(replace(lower_label, lit(RATE_PHRASE)))
    measure_index = _first_match(FREQUENCIES, base_label.startswith)
    for keywords in (CARE_SETTINGS, METRIC_TYPES):
        measure_index = measure_index * len(keywords) + _first_match(
            keywords, base_label.contains
        )
    return measure_index * 2 + lower_label.contains(RATE_PHRASE).cast("int")


def measure_no(indicator_no: Column) -> Column:
    """Map both units of a measure to the same indicator number, a much more compact key than the measure code."""
    return indicator_no.bitwiseOR(1)


def label_attributes(indicator_no: Column) -> dict[str, Column]:
    """Decode an indicator number into its seven attribute columns, keyed by name. All are null for null input."""
    return {
        name: get(
            split(lit("\t".join(indicator[name] for indicator in _INDICATORS)), "\t"),
            indicator_no,
        )
        for name in LABEL_ATTRIBUTES
    }


def label_attributes_sql(indicator_no: str) -> dict[str, str]:
    """Return ``label_attributes`` as SQL expressions that can be stored with a table and survive vocabulary changes."""
    return {
        name: f"get(array({', '.join(repr(indicator[name]) for indicator in _INDICATORS)}), {indicator_no})"
        for name in LABEL_ATTRIBUTES
    }


def indicator_no_from_code(indicator_code: Column) -> Column:
    """Look up the indicator number for an indicator code."""
    return array_position(lit(INDICATOR_CODES), indicator_code).cast("int") - 1


def is_flow(measure_code: Column) -> Column:
    """Return whether the measure is additive over time."""
    return measure_code.isin([measure.code for measure in MEASURES if measure.is_flow])


def is_daily(measure_code: Column) -> Column:
    """Return whether the measure is reported daily rather than weekly."""
    return measure_code.isin(
        [measure.code for measure in MEASURES if measure.frequency == "Daily"]
    )


def aggregate_over_period(
    value_col: str, measure_col: str = "indicator_code"
) -> Column:
    """Aggregate a column over the days of a period: flows are summed, stocks averaged."""
    return when(is_flow(col(measure_col)), F.sum(value_col)).otherwise(avg(value_col))


def _first_match(keywords: Iterable[str], predicate: Callable[[str], Column]) -> Column:
    return coalesce(
        *(when(predicate(keyword), index) for index, keyword in enumerate(keywords))
    )
