"""The warehouse's tables by name, read where they are stored and derived where they are not."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import cache, cached_property, partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardhouse.errors import MissingTableError
from wardhouse.functions.labels import indicator_no_from_code
from wardhouse.models import dimensions, facts, marts
from wardhouse.operators.parallelism import gather, repartition_if_needed
from wardhouse.session import map_concurrently
from wardhouse.sources.scratch import materialize
from wardhouse.sources.store import Release
from wardhouse.sources.tables import read_table
from wardhouse.sources.workspace import Workspace
from wardhouse.staging import activity, geography
from wardhouse.staging.volume import LOCATION_COLUMN, Volume

BUILD_TIMESTAMP_COLUMN = "warehouse_built_at"

VIEWS = ["stg_hospital_activity", "stg_location", "stg_population"]
DIMENSIONS = ["dim_date", "dim_location", "dim_indicator"]
FACTS = ["fct_population_annual", "fct_hospital_activity"]
MARTS = [
    "mart_monthly_activity",
    "mart_peak_pressure",
    "mart_location_coverage",
    "mart_rate_reconciliation",
]
TABLES = [*DIMENSIONS, *FACTS, *MARTS]


def model(derive: Callable[["Star"], DataFrame]) -> cached_property:
    """Declare a table of the star. The method runs only if no stored table has its name."""

    @wraps(derive)
    def resolve(star: "Star") -> DataFrame:
        for release in star.releases:
            if derive.__name__ in release:
                return release.read(derive.__name__).drop(BUILD_TIMESTAMP_COLUMN)
        return derive(star)

    return cached_property(resolve)


class Star:
    """The one definition of how each model follows from the others.

    On raw feeds, a model is derived when first asked for, from only the feeds that it needs. On
    a built workspace it is the stored table. Reports and analyses run unchanged on either.
    """

    def __init__(
        self,
        spark: SparkSession,
        releases: Sequence[Release] = (),
        data_dir: str | None = None,
    ):
        self.spark = spark
        self.releases = releases
        self._feed = cache(partial(read_table, spark, data_dir))

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "Star":
        """The star of a built workspace, or else the one that a folder of raw feeds gives."""
        workspace = Workspace(spark, data_dir)
        return (
            cls.published(workspace)
            if workspace.warehouse.current().version
            else cls(spark, data_dir=data_dir)
        )

    @classmethod
    def published(cls, workspace: Workspace) -> "Star":
        """What a reader of the workspace finds now, with the staged tables that it was built from."""
        warehouse = workspace.warehouse.current()
        if not warehouse.version:
            raise MissingTableError(f"no warehouse has been built in {workspace.root}")
        return cls(
            workspace.spark,
            [warehouse, workspace.staged.release(warehouse.notes["staged_version"])],
        )

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    @property
    def built_at(self) -> str:
        """When the warehouse was published; for one that is derived on demand, now."""
        noted = (
            release.notes["built_at"]
            for release in self.releases
            if "built_at" in release.notes
        )
        return next(noted, datetime.now(UTC).isoformat())

    def is_stored(self, name: str) -> bool:
        return any(name in release for release in self.releases)

    def pin(self, name: str) -> "Star":
        """Compute a model now, unless it is stored, because several actions are going to read it."""
        if not self.is_stored(name):
            setattr(
                self,
                name,
                (
                    self._pinned_facts()
                    if name == "fct_hospital_activity"
                    else materialize(self[name])
                ),
            )
        return self

    def _pinned_facts(self) -> DataFrame:
        """The measures are numbered from the copy, because finding them in the feed means staging it once more."""
        derived = self.fct_hospital_activity
        copy = materialize(derived.drop("indicator_key"))
        measures = dimensions.build_indicator_key_lookup(
            copy.select(col("indicator_code").alias("base_indicator_code"))
        )
        return facts.with_indicator_key(copy, materialize(measures)).select(
            *derived.columns
        )

    def with_activity(self, table: str) -> "Star":
        """The star that these places and populations give with another table of the folder as the activity feed."""
        other = Star(self.spark)
        other.places, other.population = self.places, self.population
        other._feed = lambda name: self._feed(
            table if name == "hospital_activity" else name
        )
        return other

    def of_places(self, mart: str, codes: Sequence[str]) -> DataFrame:
        """The monthly or the peak mart for chosen places. When it has to be derived, the choice reaches the scan."""
        is_chosen = col("source_location_code").isin(list(codes))
        if self.is_stored(mart) or dimensions.UNKNOWN_LOCATION_CODE in codes:
            return self[mart].filter(is_chosen)
        derive = {
            "mart_monthly_activity": marts.monthly_activity,
            "mart_peak_pressure": marts.peak_pressure,
        }[mart]
        return derive(self.fct_hospital_activity.filter(is_chosen), self.places).filter(
            is_chosen
        )

    @model
    def staged_activity(self) -> DataFrame:
        return self._labels.restore(activity.score_observations(self._figures)).select(
            *activity.STAGED_COLUMNS
        )

    @model
    def staged_countries(self) -> DataFrame:
        return geography.stage_countries(self._feed("country_codes"))

    @model
    def staged_overrides(self) -> DataFrame:
        return geography.stage_overrides(self._feed("location_overrides"))

    @model
    def staged_population(self) -> DataFrame:
        return geography.stage_estimates(
            self._feed("population_estimates"), self.staged_countries
        )

    @model
    def stg_hospital_activity(self) -> DataFrame:
        return facts.filter_valid_activity(self.staged_activity)

    @model
    def stg_location(self) -> DataFrame:
        return dimensions.conform_locations(
            self.staged_countries, self.staged_overrides
        )

    @model
    def stg_population(self) -> DataFrame:
        return facts.filter_valid_population(self.staged_population)

    @model
    def dim_date(self) -> DataFrame:
        return dimensions.build_date_dimension(self._accepted_figures)

    @model
    def dim_location(self) -> DataFrame:
        return dimensions.flag_reporting_locations(self.places, self._accepted_figures)

    @model
    def dim_indicator(self) -> DataFrame:
        return dimensions.build_indicator_dimension(self._accepted_figures)

    @model
    def fct_population_annual(self) -> DataFrame:
        return facts.build_population_facts(self.population, self.places)

    @model
    def fct_hospital_activity(self) -> DataFrame:
        readings, places, population = map_concurrently(
            self.spark, self.__getitem__, ["readings", "places", "population"]
        )
        return facts.build_activity_facts(
            readings,
            places,
            dimensions.build_indicator_key_lookup(self._accepted_figures),
            population,
        )

    @model
    def mart_monthly_activity(self) -> DataFrame:
        return marts.monthly_activity(self.fct_hospital_activity, self.places)

    @model
    def mart_peak_pressure(self) -> DataFrame:
        return marts.peak_pressure(self.fct_hospital_activity, self.places)

    @model
    def mart_location_coverage(self) -> DataFrame:
        return marts.location_coverage(self.fct_hospital_activity, self.places)

    @model
    def mart_rate_reconciliation(self) -> DataFrame:
        return marts.rate_reconciliation(self.fct_hospital_activity, self.places)

    @cached_property
    def places(self) -> DataFrame:
        """The place dimension without its reporting flag, which alone depends on the activity feed."""
        if self.is_stored("dim_location"):
            return self.dim_location.drop("reports_hospital_activity")
        return dimensions.assign_location_keys(self.stg_location)

    @cached_property
    def places_by_code(self) -> DataFrame:
        """The place that each code leads to, for analyses that need its attributes but not its key."""
        if self.is_stored("dim_location"):
            known = self.places.filter(col("location_key") != dimensions.UNKNOWN_KEY)
            return dimensions.deduplicate_locations(known, [col("location_key")])
        return dimensions.deduplicate_locations(
            self.stg_location, dimensions.location_precedence()
        )

    @cached_property
    def population(self) -> DataFrame:
        """The population facts, for lookups by code."""
        if self.is_stored("fct_population_annual"):
            return self.fct_population_annual
        return facts.yearly_population(self.stg_population)

    @cached_property
    def readings(self) -> DataFrame:
        """The activity facts, for analyses that need neither keys nor population."""
        if self.is_stored("fct_hospital_activity"):
            return self.fct_hospital_activity
        if self.is_stored("staged_activity"):
            accepted = self._stored_figures
            if activity.has_low_label_cardinality(
                self._accepted_figures, *activity.SERIES_KEY
            ):
                # Described again, the figures are shuffled without their attributes.
                accepted = activity.enrich_observations(
                    gather(accepted, self.staged_activity.count(), LOCATION_COLUMN)
                )
            return facts.readings(accepted)
        return facts.readings(
            facts.filter_valid_activity(activity.score_observations(self._figures))
        )

    @cached_property
    def _stored_figures(self) -> DataFrame:
        """The accepted rows of the staged table with ``meaning_no``, which older releases lack."""
        accepted = self.stg_hospital_activity
        if "meaning_no" in accepted.columns:
            return accepted
        return accepted.withColumn(
            "meaning_no", indicator_no_from_code(col("indicator_code"))
        )

    @cached_property
    def _figures(self) -> DataFrame:
        """The current figures, with their usual labels left empty."""
        raw = self._feed("hospital_activity")
        key = (
            [LOCATION_COLUMN]
            if activity.has_low_label_cardinality(raw)
            else activity.SERIES_KEY
        )
        return activity.partition_current_observations(self._lines, self._volume, key)

    @cached_property
    def _labels(self) -> activity.UsualLabels:
        return activity.UsualLabels.of(self._feed("hospital_activity"), self._volume)

    @cached_property
    def _lines(self) -> DataFrame:
        return activity.filter_recognised_records(
            repartition_if_needed(self._feed("hospital_activity"), "line_no"),
            self._labels,
        )

    @cached_property
    def _volume(self) -> Volume:
        return Volume.of(self._feed("hospital_activity"))

    @cached_property
    def _accepted_figures(self) -> DataFrame:
        """The accepted activity as the dimensions need it: without outlier flags and their sort."""
        if self.is_stored("staged_activity"):
            return materialize(facts.get_series_endpoints(self._stored_figures))
        # A small feed's figures are complete before they are gathered, so that shuffle is spared too.
        figures = (
            activity.current_figures(self._lines)
            if self._volume.is_small
            else self._figures
        )
        return facts.filter_valid_activity(
            activity.enrich_observations(self._labels.restore(figures))
        )
