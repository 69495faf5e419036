"""Skew-aware window functions over each key's time-ordered events.

A shared login or a placeholder LPN can account for a third of all scans, and ``lag`` over a window
partitioned by key would sort them all on one executor. ``SlottedTimeline`` returns the same results
as ``Timeline`` without that skew, at the cost of extra shuffles. ``Timeline.analyse`` selects the
implementation for each key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from floorstats.functions.columns import coalesce_zero
from floorstats.operators.hot_keys import transform_per_key

Function = Callable[[Column], Column]
Combiner = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Timeline:
    """Window operations partitioned by ``key`` and ordered by ``at``, then ``ties``.

    The timestamp column ``at`` must be non-null, and the ordering must be unique within each key.
    """

    key: tuple[str, ...]
    at: str
    ties: tuple[str, ...] = ()

    def analyse(
        self, events: DataFrame, transform: Callable[[DataFrame, Timeline], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to regular keys in one shuffle, and to hot keys per slot."""
        slotted = SlottedTimeline(self.key, self.at, self.ties)
        return transform_per_key(
            events,
            self.key,
            work=lambda df: transform(df, self),
            hot_work=lambda df: transform(df, slotted).drop("_slot"),
        )

    def with_previous(self, events: DataFrame, *columns: str) -> DataFrame:
        """Add a ``previous`` struct with the preceding event's ``columns``, or null if none."""
        return self._with_neighbour(events, "previous", F.lag, F.struct(*columns))

    def with_next(self, events: DataFrame, *columns: str) -> DataFrame:
        """Add a ``next`` struct with the following event's ``columns``, or null if none."""
        return self._with_neighbour(events, "next", F.lead, F.struct(*columns))

    def with_position(self, events: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        return self._with_running(
            events, name, F.lit(1), F.sum, lambda acc, x: coalesce_zero(acc) + x
        )

    def with_running_max(
        self, events: DataFrame, name: str, value: Column
    ) -> DataFrame:
        """Add the running maximum of ``value``, including the current event and ignoring nulls."""
        return self._with_running(events, name, value, F.max, F.greatest)

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.key, *extra_keys).orderBy(self.at, *self.ties)

    def _with_neighbour(
        self, events: DataFrame, name: str, offset_fn: Function, value: Column
    ) -> DataFrame:
        return events.withColumn(name, offset_fn(value).over(self._window()))

    def _with_running(
        self,
        events: DataFrame,
        name: str,
        value: Column,
        aggregate: Function,
        combine: Combiner,
    ) -> DataFrame:
        return events.withColumn(name, aggregate(value).over(self._window()))


class SlottedTimeline(Timeline):
    """A timeline that evaluates windows per key and slot, keeping ``_slot`` for later steps.

    Slots are split at midnight and at range partition boundaries, so they stay small even if all
    events share a timestamp. Only the first and last event of each slot enter the cross-slot
    window, which therefore holds at most two rows per day and range partition for each key.
    """

    _HELPERS = ("_opens", "_closes", "_inner_slot", "_carried")

    def _with_slots(self, events: DataFrame) -> DataFrame:
        if "_slot" in events.columns:
            return events
        # Both terms are non-decreasing within a key, so their sum changes whenever either does.
        slot_id = F.unix_date(F.col(self.at).cast("date")) + F.spark_partition_id()
        return events.repartitionByRange(*self.key, self.at, *self.ties).withColumn(
            "_slot", slot_id
        )

    def _within_slots(
        self, events: DataFrame, name: str, window_expr: Column
    ) -> DataFrame:
        """Evaluate a window function per slot. ``_inner_slot`` is null on slot boundary rows."""
        slot_window = self._window("_slot")
        flagged = self._with_slots(events).withColumns(
            {
                name: window_expr.over(slot_window),
                "_opens": F.lag(self.at).over(slot_window).isNull(),
                "_closes": F.lead(self.at).over(slot_window).isNull(),
            }
        )
        is_interior = ~F.col("_opens") & ~F.col("_closes")
        return flagged.withColumn("_inner_slot", F.when(is_interior, F.col("_slot")))

    def _with_neighbour(
        self, events: DataFrame, name: str, offset_fn: Function, value: Column
    ) -> DataFrame:
        cross_slot_value = offset_fn(value).over(self._window("_inner_slot"))
        slotted = self._within_slots(events, name, offset_fn(value))
        return slotted.withColumn(name, F.coalesce(name, cross_slot_value)).drop(
            *self._HELPERS
        )

    def _with_running(
        self,
        events: DataFrame,
        name: str,
        value: Column,
        aggregate: Function,
        combine: Combiner,
    ) -> DataFrame:
        preceding_window = self._window("_inner_slot").rowsBetween(
            Window.unboundedPreceding, -1
        )
        prior_slots_agg = aggregate(F.when(F.col("_closes"), F.col(name))).over(
            preceding_window
        )
        carry_over = F.first("_carried").over(self._window("_slot"))
        return (
            self._within_slots(events, name, aggregate(value))
            .withColumn("_carried", prior_slots_agg)
            .withColumn(name, combine(carry_over, F.col(name)))
            .drop(*self._HELPERS)
        )
