"""Default job parameters. All of them can be overridden per job."""

from datetime import date, datetime

FOCUS_PLACE = "XAV"
HEADLINE_PLACES = ("XAV", "XZZ")
COMPARED_PLACES = ("XAV", "XBR", "XCL")

# Locations whose publisher is known to use a different population denominator.
KNOWN_MISMATCHES = ("XDM",)

FIRST_PLAUSIBLE_DATE = date(2020, 1, 1)
RUN_DATE = date(2024, 8, 31)
FRESHNESS_CHECKED_AT = datetime(2024, 7, 15)

# Ingestion date cutoffs that split the feed into an initial snapshot and incremental batches.
EARLIER_CUTOFF = date(2022, 1, 1)
MERGE_CUTOFFS = (date(2022, 1, 1), date(2024, 8, 1))
REFRESH_CUTOFF = date(2022, 1, 15)
