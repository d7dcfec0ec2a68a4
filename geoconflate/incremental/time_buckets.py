"""Hierarchical bucketing of time intervals, so that a query around any timestamp scans only a few buckets."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

# Offset the period indexes so that they are never negative, even before the Unix epoch.
_LEVELS = 48
_EPOCH_PERIOD_INDEX = 2 ** (_LEVELS - 1)
_MAX_PREDICATES = 32

# The inclusive start and end of a time interval, in microseconds.
Span = tuple[int, int]


@dataclass(frozen=True)
class TimeBuckets:
    """Buckets rows by the interval between their `start` and `end` columns. Most fit in a single-`period` bucket.

    A row that crosses a period boundary goes to the smallest aligned block of 2, 4, 8 or more periods containing it.
    Regardless of interval length, the rows covering a timestamp are therefore in its period or in one block per level.
    """

    start: str
    end: str
    period: timedelta

    def period_of(self, timestamp: str) -> str:
        """Build the SQL expression for the index of the period that contains `timestamp`."""
        micros = f"unix_micros({timestamp})"
        return f"(({micros} - pmod({micros}, {self._micros})) DIV {self._micros} + {_EPOCH_PERIOD_INDEX})"

    def expression(self) -> str:
        """Build the SQL expression for a row's bucket id."""
        start_period = self.period_of(self.start)
        end_period = self.period_of(self.end)
        level = f"if({start_period} = {end_period}, 0, length(bin({start_period} ^ {end_period})))"
        return f"shiftleft(2 * shiftright({start_period}, {level}) + 1, {level})"

    def holding(self, spans: Sequence[Span]) -> set[int]:
        """Return the ids of the buckets that may contain rows overlapping any of the spans."""
        periods = {
            period
            for start, end in spans
            for period in range(start // self._micros, end // self._micros + 1)
        }
        blocks = (
            (period + _EPOCH_PERIOD_INDEX >> level, level)
            for period in periods
            for level in range(_LEVELS + 1)
        )
        return {(2 * block + 1) << level for block, level in blocks}

    def overlapping(self, spans: Sequence[Span]) -> str:
        """Build a Parquet pushdown predicate matching all rows that overlap `spans`, merging spans if there are many."""
        sorted_spans = sorted(spans)
        group_size = len(spans) // _MAX_PREDICATES + 1
        groups = (
            sorted_spans[i : i + group_size]
            for i in range(0, len(sorted_spans), group_size)
        )
        template = f"{self.end} >= timestamp_micros({{}}) AND {self.start} <= timestamp_micros({{}})"
        return (
            " OR ".join(
                template.format(group[0][0], max(end for _, end in group))
                for group in groups
            )
            or "false"
        )

    @property
    def _micros(self) -> int:
        return self.period // timedelta(microseconds=1)
