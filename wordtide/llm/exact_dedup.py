"""Exact deduplication that avoids skew by keeping very frequent texts out of the shuffle.

Misra-Gries summaries identify candidate heavy-hitter digests. These are counted exactly and their
canonical rows are broadcast, so their duplicates are resolved map-side. No other digest accounts
for more than ``1 / (n_counters + 1)`` of the rows, so the remainder shuffles evenly.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
space. Null is treated as empty. Exactly one row per group is kept: one with the smallest
``doc_id``, nulls last.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    sha2,
    struct,
    unhex,
)

from wordtide.llm.batches import as_objects
from wordtide.llm.documents import unique_column_name
from wordtide.sources.scratch import materialize

N_COUNTERS = 4096

# Matches every run of whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[ \x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest() -> Column:
    """Return the binary SHA-256 digest of the normalised ``text``."""
    normalised = regexp_replace(
        coalesce("text", lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    )
    return unhex(sha2(normalised, 256))


def mark_exact_duplicates(docs: DataFrame, n_counters: int = N_COUNTERS) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for each document."""
    digests = _materialize_digests(docs)
    heavy_hitters = broadcast(find_heavy_hitters(digests, n_counters))
    window = Window.partitionBy("digest")
    infrequent = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {"winner": F.min("place").over(window), "group_size": count("*").over(window)}
    )
    return infrequent.unionByName(digests.join(heavy_hitters, "digest")).selectExpr(
        "place.doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "place = winner AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, n_counters: int = N_COUNTERS) -> DataFrame:
    """Deduplicate documents, keeping all columns. Heavy hitters are filtered before the shuffle."""
    digest_col, winner_col, rank_col = (
        unique_column_name(docs, name) for name in ("digest", "winner", "number")
    )
    heavy_hitters = find_heavy_hitters(_materialize_digests(docs), n_counters).select(
        "digest", "winner"
    )
    joined = docs.withColumn(digest_col, text_digest()).join(
        broadcast(heavy_hitters.toDF(digest_col, winner_col)), digest_col, "left"
    )
    candidates = joined.filter(
        f"{winner_col} IS NULL OR {winner_col}.doc_id <=> doc_id"
    )
    window = Window.partitionBy(digest_col).orderBy(asc_nulls_last("doc_id"))
    ranked = candidates.withColumn(rank_col, row_number().over(window))
    return ranked.filter(col(rank_col) == 1).drop(digest_col, winner_col, rank_col)


def find_heavy_hitters(digests: DataFrame, n_counters: int) -> DataFrame:
    """Return up to ``n_counters`` rows of ``(digest, winner, group_size)``, with exact values.

    The result includes every duplicated digest that accounts for more than ``1 / (n_counters + 1)``
    of the ``(digest, place)`` rows. Summaries are merged by summing their counters and keeping the
    largest; see Agarwal et al., "Mergeable Summaries" (2012).
    """
    summarise = partial(_misra_gries, n_counters=n_counters)
    summaries = digests.select("digest").mapInArrow(
        summarise, "digest binary, counter long"
    )
    merged = summaries.groupBy("digest").agg(F.sum("counter").alias("counter"))
    candidates = merged.orderBy(desc("counter"), "digest").limit(n_counters)
    groups = digests.join(broadcast(candidates), "digest", "left_semi").groupBy(
        "digest"
    )
    verified = groups.agg(
        F.min("place").alias("winner"), count("*").alias("group_size")
    )
    return materialize(verified.filter("group_size > 1"))


def _materialize_digests(docs: DataFrame) -> DataFrame:
    """Materialize ``(digest, place)``. The stored ``place`` sorts by id and is unique per row."""
    row_no = monotonically_increasing_id().alias("row_no")
    sort_key = struct(isnull("doc_id").alias("has_no_id"), "doc_id", row_no)
    return materialize(
        docs.select(text_digest().alias("digest"), sort_key.alias("place"))
    )


def _misra_gries(
    batches: Iterator[pa.RecordBatch], n_counters: int
) -> Iterator[pa.RecordBatch]:
    counters: Counter[bytes] = Counter()
    for batch in batches:
        counters.update(as_objects(batch["digest"]))
        if len(counters) > n_counters:
            cutoff = sorted(counters.values())[-n_counters - 1]
            counters = Counter(
                {digest: n - cutoff for digest, n in counters.items() if n > cutoff}
            )
    if counters:
        yield pa.record_batch(
            {"digest": list(counters), "counter": list(counters.values())}
        )
