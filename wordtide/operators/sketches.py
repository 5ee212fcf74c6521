"""Word frequency sketches whose size does not grow with the vocabulary."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    nth_value,
    pmod,
    struct,
    when,
    xxhash64,
)

from wordtide.sources.schemas import LONG, STRING, build_schema


@dataclass(frozen=True)
class CountMin:
    """A count-min sketch per period (Cormode and Muthukrishnan, 2005), stored as table rows.

    A word increments one of ``width`` counters in each of ``depth`` layers, and its estimate is
    their minimum. It never underestimates, and the error exceeds a fraction e of the period's total
    with probability at most ``(e * width) ** -depth``. For the defaults and e = 1/10,000 that is
    below 0.05%. Each counter is a row, so no single task has to process an entire sketch.
    """

    depth: int = 3
    width: int = 2**17

    def summarize(self, occurrences: DataFrame, period: str) -> DataFrame:
        """Aggregate ``(period, word)`` occurrences into ``(period, counter, total)`` sketches."""
        increments = occurrences.select(period, self._counters_of("word"))
        return increments.groupBy(period, "counter").agg(count("*").alias("total"))

    def look_up(self, sketches: DataFrame, words: DataFrame, period: str) -> DataFrame:
        """Return ``(period, word, estimate, n_occurrences)`` for each distinct word and period."""
        first_layer = sketches.filter(col("counter") < self.width)
        totals = first_layer.groupBy(period).agg(F.sum("total").alias("n_occurrences"))
        # The array has one entry per period, regardless of data volume.
        periods = totals.agg(collect_list(struct(period, "n_occurrences"))).scalar()
        queries = words.select("word", self._counters_of("word")).select(
            "*", inline(periods)
        )
        return (
            queries.join(sketches, [period, "counter"], "left")
            .groupBy(period, "word", "n_occurrences")
            .agg(F.min(coalesce("total", lit(0))).alias("estimate"))
            .select(period, "word", "estimate", "n_occurrences")
        )

    def _counters_of(self, word_col: str) -> Column:
        counters = [
            pmod(xxhash64(lit(layer), word_col), lit(self.width)) + layer * self.width
            for layer in range(self.depth)
        ]
        return explode(array(*counters)).alias("counter")


@dataclass(frozen=True)
class MisraGriesSummary:
    """A mergeable Misra-Gries summary (Agarwal et al., 2012) for finding heavy-hitter words.

    A summary has at most ``capacity + 2`` rows, including one with a null word that holds the total
    occurrence count, N. A word's count is never overestimated, and is underestimated by at most
    ``N / (capacity + 1)``, regardless of how the input is batched.
    """

    one_in: int = 1000
    capacity: int = 4000

    SCHEMA = build_schema(word=STRING, total=LONG)

    def __post_init__(self) -> None:
        if self.capacity < self.one_in:
            raise ValueError("a capacity below one_in could miss frequent words")

    def merge(self, summary: DataFrame, counts: DataFrame) -> DataFrame:
        """Merge exact ``(word, total)`` counts into a summary and prune it to its size limit."""
        # Emit each count twice: once for its word, and once with a null word to accumulate N.
        exploded = counts.select(
            explode(array("word", lit(None))).alias("word"), "total"
        )
        totals = (
            exploded.unionByName(summary)
            .groupBy("word")
            .agg(F.sum("total").alias("total"))
        )
        order = [desc("total"), asc_nulls_first("word")]
        max_rows = self.capacity + 2
        window = Window.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        decrement = when(
            col("word").isNotNull(), nth_value("total", max_rows).over(window)
        )
        reduced = col("total") - coalesce(decrement, lit(0))
        return (
            totals.orderBy(*order)
            .limit(max_rows)
            .select("word", reduced.alias("total"))
        )

    def report(self, summary: DataFrame) -> DataFrame:
        """Return ``(word, estimate, n_occurrences)`` for words that may exceed ``N / one_in``."""
        n = col("n_occurrences")
        with_total = summary.withColumn(
            "n_occurrences", F.max("total").over(Window.partitionBy())
        )
        may_be_frequent = col("total") + n / (self.capacity + 1) > n / self.one_in
        frequent = with_total.filter(col("word").isNotNull() & may_be_frequent)
        return frequent.withColumnRenamed("total", "estimate")
