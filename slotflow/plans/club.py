"""A catalog of one club's relations, looked up by name as lazy DataFrames."""

import copy
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slotflow.config import DEFAULTS, ClubConfig
from slotflow.plans.graph import MODELS, upstream
from slotflow.plans.schemas import TABLE_CONTRACTS, select_published_columns
from slotflow.sources.raw import is_dated_on_or_after, scan_source
from slotflow.sources.schemas import SOURCES


class Club:
    """A catalog in which ``club["fct_lessons"]`` returns that relation's plan over the raw sources in a directory.

    Plans are lazy; only the validation of the source columns runs eagerly.

    Args:
        loaded_through: Include only data that had landed by the end of this day.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        config: ClubConfig = DEFAULTS,
        loaded_through: date | None = None,
    ) -> None:
        self.spark = spark
        self.source_dir = source_dir
        self.config = config
        self.loaded_through = loaded_through
        self._given: dict[str, DataFrame] = {}
        self._planned: dict[str, DataFrame] = {}
        # Shared with copies of this instance, so that each source's files are validated only once.
        self._scans: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if name not in self._planned:
            self._planned[name] = self._plan(name)
        return self._planned[name]

    def using(self, overrides: Mapping[str, DataFrame]) -> "Club":
        """Return a copy that overrides these relations, usually with stored tables, and derives the rest from them."""
        club = copy.copy(self)
        club._given = {**self._given, **overrides}
        # Copy before iterating, because other build threads may be adding plans.
        cached_plans = self._planned.copy()
        club._planned = {
            name: plan
            for name, plan in cached_plans.items()
            if upstream(name).isdisjoint(overrides)
        }
        return club

    def sources_only(self) -> "Club":
        """Return a copy that keeps the same sources, including overridden ones, and re-derives everything else."""
        club = copy.copy(self)
        club._given, club._planned = {
            name: df for name, df in self._given.items() if name in SOURCES
        }, {}
        return club

    def dated_from(self, source: str, start_date: date) -> "Club":
        """Return a copy with ``source`` (raw bookings or raw weather) filtered to ``start_date`` or later."""
        return self.using(
            {source: self[source].filter(is_dated_on_or_after(source, start_date))}
        )

    def is_given(self, name: str) -> bool:
        return name in self._given

    def _plan(self, name: str) -> DataFrame:
        if name in SOURCES:
            if name not in self._scans:
                self._scans[name] = scan_source(
                    self.spark, self.source_dir, name, self.loaded_through
                )
            return self._scans[name]
        model = MODELS[name]
        inputs = [self[parent] for parent in model.inputs] or [self.spark]
        df = model.build(*inputs, **model.settings(self.config))
        return select_published_columns(df, name) if name in TABLE_CONTRACTS else df
