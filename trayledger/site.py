"""A site's input tables and the billing DataFrames derived from them."""

from collections.abc import Collection
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from trayledger.billing.charging import assess_swipes, charge_swipes
from trayledger.billing.swipes import extract_meal_swipes
from trayledger.billing.tariffs import normalize_tariffs
from trayledger.sources.tables import InputTables
from trayledger.storage.scratch import materialize

# Devices whose unlabelled points get no fallback name and are not counted in the usage report.
NO_FALLBACK_DEVICES = ("Orchard Kiosk",)

# The access level that entitles a member to meals.
MEAL_ACCESS_LEVEL = 39


class Site(InputTables):
    """The input tables in a data directory, plus intermediate DataFrames shared across jobs.

    Everything is built lazily, so a job requires only the tables it reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        no_fallback_devices: Collection[str] = NO_FALLBACK_DEVICES,
        **overrides: DataFrame,
    ) -> None:
        super().__init__(spark, data_dir, **overrides)
        self.no_fallback_devices = no_fallback_devices

    def with_tables(self, **tables: DataFrame) -> Self:
        """Return a copy of this site with the given tables overridden."""
        overrides = self.given | tables
        return type(self)(
            self.spark, self.data_dir, self.no_fallback_devices, **overrides
        )

    @cached_property
    def tariffs(self) -> DataFrame:
        """Tariffs from all valid sheets, materialized so that joins can check their size."""
        return materialize(
            normalize_tariffs(self.tariff_sheet, self.readers, self.reader_mirrors)
        )

    @cached_property
    def swipes(self) -> DataFrame:
        """Swipes logged at meal readers, including duplicates."""
        return extract_meal_swipes(self.swipe_log, self.readers)

    @cached_property
    def assessed(self) -> DataFrame:
        """Swipes by named members, enriched with tariffs and exemptions."""
        return assess_swipes(
            self.swipes, self.members, self.tariffs, self.exempt_people
        )

    @cached_property
    def charges(self) -> DataFrame:
        """Charges for all months."""
        return charge_swipes(
            self.swipes, self.members, self.tariffs, self.exempt_people
        )
