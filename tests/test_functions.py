from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col, lit

from wardhouse.functions import formatting, labels, parsing, periods, rates, text
from wardhouse.sources.literals import create_local_dataframe


def assert_maps(spark, transform, cases, input_type="string"):
    input_df = create_local_dataframe(
        spark, [(value,) for value in cases], f"given {input_type}"
    ).repartition(1)
    assert dict(input_df.select("given", transform(col("given"))).collect()) == cases


def test_trim_to_null_handles_unicode_whitespace(spark):
    cases = {f"{space}a b{space}": "a b" for space in text.WHITE_SPACE}
    cases |= {
        None: None,
        "": None,
        text.WHITE_SPACE: None,
        "~é~": "~é~",
        "à": "à",
        "\u200bx\x1f": "\u200bx\x1f",
    }
    assert_maps(spark, text.trim_to_null, cases)


def test_normalizes_headers_to_snake_case(spark):
    cases = {
        " Révision-Note": "revision_note",
        "Stays (№)": "stays_no",
        "Größe": "groe",
        "備考": "",
        "a_1": "a_1",
    }
    assert_maps(spark, lambda header: text.normalize_headers(array(header))[0], cases)


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {"12": 12.0, "+1.2e+03": 1200.0, ".5": 0.5, "5.": 5.0, "-3E-1": -0.3}
    invalid_cases = dict.fromkeys(
        [
            "12d",
            "1f",
            "NaN",
            "Infinity",
            "1e999",
            "-1e999",
            "1,204",
            "0x1p3",
            "٣",
            "1e",
            "5\n",
        ]
    )
    assert_maps(spark, parsing.parse_number, valid_cases | invalid_cases)


def test_parse_date_accepts_only_valid_iso_dates_in_range(spark):
    valid_cases = {
        day: date.fromisoformat(day)
        for day in ("1678-01-01", "2020-02-29", "2261-12-31")
    }
    invalid_cases = dict.fromkeys(
        ["1677-12-31", "2262-01-01", "2021-02-29", "2020", "2020-1-1", "2020-01-01 x"]
    )
    assert_maps(spark, parsing.parse_date, valid_cases | invalid_cases)


@pytest.mark.parametrize("zone", ["UTC", "Australia/Lord_Howe"])
def test_parses_timestamps_to_utc_in_any_session_time_zone(session_with, zone):
    cases = {
        "2024-04-07T01:45:00+10:30": datetime(2024, 4, 6, 15, 15),
        "2024-04-07T01:45:00.25Z": datetime(2024, 4, 7, 1, 45, 0, 250000),
        "2024-04-07T01:45-0200": datetime(2024, 4, 7, 3, 45),
        "2024-04-07T01:45:00": None,
        "2024-02-30T01:45:00Z": None,
    }
    assert_maps(
        session_with({"spark.sql.session.timeZone": zone}),
        parsing.parse_utc_moment,
        cases,
    )


def test_labels_are_classified_by_first_matching_keyword(spark):
    cases = {
        "Daily ICU bed occupancy per million": "daily_intensive_care_occupancy_per_million",
        "WEEKLY HOSPITAL PATIENT ADMISSIONS": "weekly_all_hospital_new_admissions",
        "Weekly admissions and occupancy, hospital ICU": "weekly_intensive_care_occupancy",
        "Per million daily hospital occupancy": "daily_all_hospital_occupancy_per_million",
        "ICU occupancy, daily": None,
        "Daily ventilator use": None,
    }
    assert_maps(
        spark,
        lambda label: labels.label_attributes(labels.meaning_no(label))[
            "indicator_code"
        ],
        cases,
    )


def test_period_labels_at_year_boundaries(spark):
    assert_maps(
        spark,
        periods.iso_week_label,
        {date(2021, 1, 3): "2020-W53", date(2019, 12, 30): "2020-W01"},
        "date",
    )
    financial_year_cases = {date(2000, 6, 30): "1999-00", date(2000, 7, 1): "2000-01"}
    assert_maps(spark, periods.financial_year_label, financial_year_cases, "date")


def test_percentages_round_half_up(spark):
    cases = {201: 1.01, 57: 0.29, 0: 0.0, 20000: 100.0}
    assert_maps(
        spark,
        lambda numerator: rates.rounded_percentage(numerator, lit(20000)),
        cases,
        "bigint",
    )


def test_agreement_grade_upper_bounds_are_inclusive(spark):
    cases = {
        -2.0: "Aligned",
        2.01: "Vintage difference",
        10.0: "Vintage difference",
        -10.01: "Definitional mismatch",
    }
    assert_maps(spark, rates.agreement_grade, cases, "double")


def test_display_formatting_rounds_exact_binary_value(spark):
    cases = {
        12345.6: "12,345.60",
        0.125: "0.12",
        0.375: "0.38",
        1.005: "1.00",
        2.675: "2.67",
        None: "-",
    }
    assert_maps(
        spark,
        lambda number: formatting.format_display_number(number, 2),
        cases,
        "double",
    )
    assert_maps(
        spark,
        formatting.shown_date,
        {date(2021, 3, 5): "5 Mar 2021", None: "-"},
        "date",
    )
