"""Date ranges that limit which part of a table a job reads or writes."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorstats.functions.columns import ColumnOrName, as_column
from floorstats.rules import RULES, Rules

_EPOCH = date(1970, 1, 1)
# Dates skipped by the Gregorian cutover. Spark can store them, but Parquet filter pushdown
# converts them through the legacy calendar, which shifts them to a different date.
_GREGORIAN_CUTOVER_GAP = date(1582, 10, 5), date(1582, 10, 14)


@dataclass(frozen=True)
class DateRanges:
    """Sorted, inclusive date ranges. Range predicates can be pushed down to Parquet."""

    spans: tuple[tuple[date, date], ...] = ()

    @classmethod
    def between(cls, start: date | None, end: date | None) -> DateRanges:
        """Create a single range. Like SQL BETWEEN, missing or reversed bounds match nothing."""
        if start is None or end is None or start > end:
            return cls()
        return cls(((start, end),))

    @classmethod
    def of(cls, days: Iterable[date]) -> DateRanges:
        return cls._joined((day, day) for day in days)

    @classmethod
    def of_bonus_month(cls, year: int, month: int, rules: Rules = RULES) -> DateRanges:
        """Return the date range of the bonus period starting in the given month."""
        next_start = date(year + month // 12, month % 12 + 1, rules.period_start_day)
        return cls.between(
            date(year, month, rules.period_start_day), next_start - timedelta(1)
        )

    @classmethod
    def parse(cls, text: str) -> DateRanges:
        """Parse the space-separated ``start/end`` pairs produced by ``str``."""
        return cls._joined(
            tuple(map(date.fromisoformat, span.split("/"))) for span in text.split()
        )

    @classmethod
    def found_in(cls, df: DataFrame, time_col: ColumnOrName) -> DateRanges:
        """Collect the distinct dates in a date or timestamp column."""
        return cls.of(count_rows_per_day(df, time_col))

    @classmethod
    def _joined(cls, spans: Iterable[tuple[date, date]]) -> DateRanges:
        merged: list[tuple[date, date]] = []
        for start, end in sorted(spans):
            if merged and (start - merged[-1][1]).days <= 1:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        return cls(tuple(merged))

    def __bool__(self) -> bool:
        return bool(self.spans)

    def __str__(self) -> str:
        return " ".join(f"{start}/{end}" for start, end in self.spans)

    def __or__(self, other: DateRanges) -> DateRanges:
        return DateRanges._joined(self.spans + other.spans)

    def __contains__(self, day: date) -> bool:
        return any(start <= day <= end for start, end in self.spans)

    def first_to_last(self) -> DateRanges:
        """Return a single range from the earliest date to the latest, including any gaps."""
        return DateRanges.between(self.spans[0][0], self.spans[-1][1]) if self else self

    def clip(self, start: date | None = None, end: date | None = None) -> DateRanges:
        """Clip the ranges to the given inclusive bounds."""
        low, high = start or date.min, end or date.max
        clipped = ((max(first, low), min(last, high)) for first, last in self.spans)
        return DateRanges(
            tuple((first, last) for first, last in clipped if first <= last)
        )

    def after(self, day: date) -> DateRanges:
        return self.clip(start=day + timedelta(1)) if day < date.max else DateRanges()

    def extended(self, days: int) -> DateRanges:
        """Extend the end of each range by the given number of days."""
        return DateRanges._joined(
            (start, _add_days_clamped(end, days)) for start, end in self.spans
        )

    def whole_weeks(self) -> DateRanges:
        """Expand each range to full Monday-to-Sunday weeks."""
        return DateRanges._joined(
            (
                start - timedelta(start.weekday()),
                _add_days_clamped(end, 6 - end.weekday()),
            )
            for start, end in self.spans
        )

    def cover(self, column: str) -> Column:
        """Build a predicate that tests whether a date or timestamp column is in these ranges."""
        date_expr = f"CAST({column} AS DATE)"

        def compare(operator: str, bound: date) -> str:
            if _GREGORIAN_CUTOVER_GAP[0] <= bound <= _GREGORIAN_CUTOVER_GAP[1]:
                return f"unix_date({date_expr}) {operator} {(bound - _EPOCH).days}"
            return f"{date_expr} {operator} DATE'{bound}'"

        predicates = [
            f"{compare('>=', start)} AND {compare('<=', end)}"
            for start, end in self.spans
        ]
        return F.expr(" OR ".join(predicates) or "false")


ALL_DATES = DateRanges.between(date.min, date.max)


def count_rows_per_day(df: DataFrame, time_col: ColumnOrName) -> dict[date, int]:
    """Count rows per non-null date. Triggers a Spark job that collects only one row per date."""
    counts = df.groupBy(F.unix_date(as_column(time_col).cast("date"))).count().dropna()
    return {
        _EPOCH + timedelta(epoch_day): count for epoch_day, count in counts.collect()
    }


def _add_days_clamped(day: date, days: int) -> date:
    return day + min(timedelta(days), date.max - day)
