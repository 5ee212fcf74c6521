"""Increment-only word counts, sorted by period so that readers can skip unneeded data."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.literals import to_sql_in_list
from wordtide.sources.folder import Folder
from wordtide.sources.schemas import LONG, STRING, build_schema
from wordtide.sources.segments import Segment, SegmentStore


class PeriodCounts:
    """A table of ``(period, <groups>, word, total)`` rows; rows with the same key are additive.

    ``notes`` names optional string columns. They become null when rows are aggregated.
    """

    def __init__(
        self, folder: Folder, groups: Sequence[str] = (), notes: Sequence[str] = ()
    ):
        key_types = {"period": LONG, **dict.fromkeys(groups, LONG), "word": STRING}
        self.segments = SegmentStore(folder)
        self.schema = build_schema(
            **key_types, total=LONG, **dict.fromkeys(notes, STRING)
        )
        self._keys = list(key_types)

    def add(self, counts: DataFrame, token: str) -> None:
        """Aggregate counts by key and append them, unless ``token`` is already committed."""
        self.append(self._summed(counts), token)

    def append(self, counts: DataFrame, token: str) -> None:
        """Like ``add``, but skip aggregation, avoiding a shuffle and preserving note columns."""
        with self.segments.listed_once():
            self.segments.write(counts.sortWithinPartitions("period"), token)
            self.segments.fold_if_due(self._merged)

    def read(self, periods: Iterable[int]) -> DataFrame:
        """Read the given periods. Files are sorted by period, so the scan skips the others."""
        df = self.segments.read(self.segments.current(), self.schema)
        return df.filter(f"period IN ({to_sql_in_list(periods)})")

    def _merged(self, segments: list[Segment]) -> DataFrame:
        totals = self._summed(self.segments.read(segments, self.schema))
        return totals.sortWithinPartitions("period")

    def _summed(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self._keys).agg(F.sum("total").alias("total"))


def collect_distinct_periods(df: DataFrame, column: str = "period") -> list[int]:
    """Collect distinct period numbers. Result size is bounded by time range, not data volume."""
    return [period for (period,) in df.select(column).distinct().collect()]
