"""Data quality checks and statistics for count tables.

``stored_counts`` holds ``(table_name, word, total)`` rows from multiple tables, and ``counts``
holds the ``(word, total)`` rows of a single table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, length, lit, when

from wordtide.functions.spelling import base_form
from wordtide.functions.text import fits_cloud
from wordtide.operators.ordered import (
    SLICE_COLUMN,
    with_slice,
    with_reverse_cumulative_sums,
)
from wordtide.operators.ranking import argmax_term
from wordtide.operators.skew import lookup_join
from wordtide.sources.keyed_table import REVISION
from wordtide.sources.scratch import materialize


def select_count_table(stored_counts: DataFrame, table_name: str) -> DataFrame:
    """Return the ``(word, total)`` rows of the table whose name exactly matches ``table_name``."""
    return stored_counts.filter(col("table_name") == table_name).select("word", "total")


def family(stored_counts: DataFrame, prefix: str) -> DataFrame:
    """Return the rows of all tables whose name starts with a literal, case-sensitive prefix."""
    return stored_counts.filter(col("table_name").startswith(prefix))


def compute_term_metrics(stored_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the max total, summed total and row count per word within the cloud length limit."""
    return (
        stored_counts.filter(fits_cloud("word"))
        .groupBy(*group_cols, "word")
        .agg(
            F.max("total").alias("max_total"),
            F.sum("total").alias("sum_total"),
            count("*").alias("n_rows"),
        )
    )


def check_table_readiness(
    stored_counts: DataFrame, expected_tables: Sequence[str] = ()
) -> DataFrame:
    """Report each table's row count and whether it has data, always listing ``expected_tables``."""
    table_names = explode(lit(list(expected_tables)).cast("array<string>"))
    placeholders = stored_counts.sparkSession.range(0, 1, 1, 1).select(
        table_names.alias("table_name")
    )
    return (
        stored_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            count("word").alias("n_rows"),
            count_if(~fits_cloud("word")).alias("n_too_long"),
            (count("word") > 0).alias("has_data"),
        )
    )


def find_overlong_words(stored_counts: DataFrame) -> DataFrame:
    """Find words that exceed the cloud length limit.

    ``n_higher`` counts the words in the same table that fit the limit and have a higher total.
    """
    histogram = (
        with_slice(stored_counts.filter(col("total").isNotNull()), "total")
        .groupBy("table_name", SLICE_COLUMN, "total")
        .agg(count_if(fits_cloud("word")).alias("n_words"))
    )
    cumulative = with_reverse_cumulative_sums(
        histogram, ["table_name"], "total", {"n_at_least": col("n_words")}
    )
    n_higher = col("n_at_least") - col("n_words")
    rank_lookup = materialize(
        cumulative.select("table_name", "total", n_higher.alias("n_higher"))
    )
    overlong_words = stored_counts.filter(~fits_cloud("word"))
    joined = lookup_join(
        overlong_words,
        rank_lookup,
        ["table_name", "total"],
        spread_by="word",
        how="left",
    )
    n_chars = length("word").alias("n_chars")
    return joined.select("table_name", "word", n_chars, "total", "n_higher")


def compute_frequency_spectrum(counts: DataFrame) -> DataFrame:
    """Count the words with each positive total.

    Also report the number of words at or above that total and their share of all occurrences.
    """
    positive_counts = counts.filter(col("total") > 0)
    histogram = (
        with_slice(positive_counts, "total")
        .groupBy(SLICE_COLUMN, "total")
        .agg(count("*").alias("n_words"))
    )
    decimal_total = col("total").cast("decimal(19, 0)")
    sum_exprs = {
        "n_words_at_least": col("n_words"),
        "covered": decimal_total * col("n_words"),
    }
    grand_total = positive_counts.agg(F.sum(decimal_total).cast("double")).scalar()
    return with_reverse_cumulative_sums(histogram, [], "total", sum_exprs).select(
        "total",
        "n_words",
        "n_words_at_least",
        (col("covered").cast("double") / grand_total).alias("coverage"),
    )


def find_spelling_variants(counts: DataFrame) -> DataFrame:
    """Return normalized words with multiple spellings, their combined total and top spelling."""
    spellings = counts.fillna({"total": 0}).withColumn("base_word", base_form("word"))
    return (
        spellings.filter(col("base_word") != "")
        .groupBy("base_word")
        .agg(
            count("*").alias("n_spellings"),
            F.sum("total").alias("total"),
            argmax_term("word", "total").alias("top_spelling"),
        )
        .filter(col("n_spellings") > 1)
    )


def find_count_mismatches(counts: DataFrame, recomputed_counts: DataFrame) -> DataFrame:
    """Reconcile stored and recomputed totals, returning each mismatch with a ``finding``."""
    stored_total = col("stored_total")
    log_total = col("log_total")
    stored = counts.select(
        "word", col("total").alias("stored_total"), lit(True).alias("found")
    )
    joined = recomputed_counts.withColumnRenamed("total", "log_total").join(
        stored, "word", "full"
    )
    finding = (
        when(col("found").isNull(), "missing")
        .when(stored_total.isNull(), "no_total")
        .when(log_total == 0, "unexpected")
        .when(stored_total < log_total, "too_low")
        .otherwise("too_high")
    )
    mismatches = joined.fillna({"log_total": 0}).filter(
        ~stored_total.eqNullSafe(log_total)
    )
    return mismatches.select(
        "word", "log_total", "stored_total", finding.alias("finding")
    )


def classify_merge_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each word as ``inserted``, ``replaced`` or ``kept`` between two snapshots.

    Both snapshots come from the same count table and include revisions, so a rewrite is detected
    even if the total is unchanged.
    """
    previous = before.select(
        "word",
        col("total").alias("total_before"),
        col(REVISION).alias("revision_before"),
    )
    outcome = (
        when(col("revision_before").isNull(), "inserted")
        .when(col("revision_before") == col(REVISION), "kept")
        .otherwise("replaced")
    )
    joined = after.join(previous, "word", "left")
    return joined.select("word", "total", "total_before", outcome.alias("outcome"))


def flag_stale_words(counts: DataFrame, revision: int) -> DataFrame:
    """Flag words not written after ``revision`` as ``stale``; ``counts`` must include revisions."""
    return counts.select("word", "total", (col(REVISION) <= revision).alias("stale"))
