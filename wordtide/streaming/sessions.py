"""Gap-based sessionization of word usage and channel activity.

Neither job uses the Spark state store. History is stored in tables, and a batch reads only the
spans that end no more than one gap before its earliest event and the word counts of the affected
sessions. Closed sessions therefore add no processing cost, and late events are never dropped.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    last,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    when,
)

from wordtide.functions.clock import DAY, period_number, shift_timestamp
from wordtide.functions.text import word_count
from wordtide.operators.counting import count_words, explode_words
from wordtide.operators.ranking import argmax_term
from wordtide.operators.skew import (
    explode_salts,
    lookup_join,
    assign_salt,
    build_salt_count_expr,
)
from wordtide.operators.spans import compute_span_changes, pre_aggregate_spans
from wordtide.sources.folder import Folder
from wordtide.sources.keyed_table import DELETED, KeyedTable
from wordtide.sources.period_counts import PeriodCounts, collect_distinct_periods
from wordtide.sources.schemas import TIMESTAMP, LONG, STRING, build_schema
from wordtide.streaming.job import MicroBatch, StreamJob, computed_once

# Each task counts a few buckets of at most roughly this many words, so its counts fit in memory.
_WORDS_PER_PART = 2**18
_PARTS_PER_TASK = 4


def spells_table(folder: Folder) -> KeyedTable:
    """Return the output table for ``word_spells``."""
    schema = build_schema(
        word=STRING, first_at=TIMESTAMP, last_at=TIMESTAMP, total=LONG
    )
    return KeyedTable(folder, ["word", "last_at"], schema)


def word_spells(
    texts: DataFrame, table: KeyedTable, checkpoint: Folder, gap: timedelta = DAY
) -> StreamJob:
    """Create a job that counts each word in sessions that close when it is unused for over ``gap``.

    The table holds both open and closed sessions. A late record can extend a session or merge two.
    """

    def merge_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        words = explode_words(batch_df, "logged_at")
        new_spans = pre_aggregate_spans(
            words, ["word"], "logged_at", gap, {"total": lit(1)}
        )
        with table.segments.listed_once(), computed_once(new_spans):
            mergeable = _filter_mergeable_spans(table.read(), new_spans, ["word"], gap)
            table.upsert(
                compute_span_changes(mergeable, new_spans, ["word"], gap), batch.token
            )

    return StreamJob(texts.select("logged_at", "content"), merge_batch, checkpoint)


def filter_closed_word_sessions(spells: DataFrame, gap: timedelta = DAY) -> DataFrame:
    """Return word sessions idle for longer than ``gap``, as of the latest occurrence of any word."""
    return spells.filter(
        shift_timestamp("last_at", gap) < spells.agg(F.max("last_at")).scalar()
    )


def sessions_table(folder: Folder) -> KeyedTable:
    """Return the output table for ``channel_sessions``."""
    schema = build_schema(
        channel_id=LONG,
        first_at=TIMESTAMP,
        last_at=TIMESTAMP,
        n_rows=LONG,
        n_occurrences=LONG,
        top_word=STRING,
    )
    return KeyedTable(folder, ["channel_id", "last_at"], schema)


def channel_sessions(
    messages: DataFrame,
    table: KeyedTable,
    checkpoint: Folder,
    gap: timedelta = timedelta(minutes=30),
) -> StreamJob:
    """Create a job that sessionizes each channel by ``sent_at``, splitting at pauses over ``gap``.

    Each session's word totals are stored in an auxiliary table under the session's start period.
    A batch reads only the start periods of its own sessions. Totals are re-keyed only when a late
    message moves a session's start earlier or merges it with the previous session. When one task
    counts all words of a session, it also ranks them, so only the top word is shuffled.
    """
    totals = PeriodCounts(
        table.folder / "_session-counts", ["channel_id"], notes=["beaten_in"]
    )
    start_period = period_number("first_at", gap).alias("period")
    n_words = word_count("content")
    measures = {"n_rows": lit(1), "n_occurrences": n_words, "n_new": n_words}
    join_keys = ["channel_id", "period"]

    def merge_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with (
            table.segments.listed_once(),
            totals.segments.listed_once(),
            computed_once(
                pre_aggregate_spans(batch_df, ["channel_id"], "sent_at", gap, measures)
            ) as new_spans,
        ):
            stored_spans = table.read().drop("top_word").withColumn("n_new", lit(0))
            mergeable = _filter_mergeable_spans(
                stored_spans, new_spans, ["channel_id"], gap
            )
            with computed_once(
                compute_span_changes(mergeable, new_spans, ["channel_id"], gap)
            ) as changes:
                sessions = changes.filter(~col(DELETED))
                append_counts(batch_df, mergeable, sessions, batch)
                affected_sessions = sessions.select(
                    "channel_id", start_period, "last_at"
                )
                top_words = _get_top_session_words(affected_sessions, totals, batch)
                table.upsert(
                    changes.drop("n_new").join(top_words, table.keys, "left"),
                    batch.token,
                )

    def append_counts(
        batch_df: DataFrame,
        mergeable: DataFrame,
        sessions: DataFrame,
        batch: MicroBatch,
    ) -> None:
        remaps = mergeable.select("channel_id", start_period).join(
            _explode_session_periods(sessions, gap), join_keys
        )
        remaps = remaps.filter("period <> opening")
        counts = _rank_session_word_counts(
            _partition_session_texts(batch_df, sessions, gap), batch
        )
        if old_start_periods := collect_distinct_periods(remaps):
            counts_to_rekey = lookup_join(
                totals.read(old_start_periods), remaps, join_keys, spread_by="word"
            )
            rekeyed_counts = counts_to_rekey.selectExpr(
                "channel_id", "opening AS period", "word", "total"
            )
            counts = counts.unionByName(rekeyed_counts, allowMissingColumns=True)
        totals.append(counts, batch.token)

    return StreamJob(
        messages.select("channel_id", "sent_at", "content"), merge_batch, checkpoint
    )


def _filter_mergeable_spans(
    stored_spans: DataFrame, new_spans: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Return the stored spans that the new spans might extend or merge."""
    recent = stored_spans.filter(
        col("last_at") >= shift_timestamp(_get_min_start_literal(new_spans), -gap)
    )
    return recent.join(new_spans, list(keys), "left_semi")


def _explode_session_periods(
    sessions: DataFrame, gap: timedelta, *extra_columns: str
) -> DataFrame:
    """Return one row per session and ``period``, with the session's start period as ``opening``.

    A period never overlaps two sessions of the same channel.
    """
    start_period = period_number("first_at", gap)
    periods = explode(sequence(start_period, period_number("last_at", gap)))
    return sessions.select(
        "channel_id",
        start_period.alias("opening"),
        periods.alias("period"),
        *extra_columns,
    )


def _partition_session_texts(
    messages: DataFrame, sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Partition texts into buckets and tag each with its session's start period (``opening``).

    ``is_whole`` is true when the bucket holds all of the session's words.

    A low-volume channel is a single bucket. A hot channel is split by session (``stretch``), and a
    large session is salted across several buckets (``part``). Each bucket of a session gets a marker
    row without text, whose session columns are forward-filled onto the texts that follow it in time.
    As a result, only hot channels need a lookup before the shuffle.
    """
    n_buckets = (sessions.agg(F.sum("n_new")).first()[0] or 0) // _WORDS_PER_PART + 1
    n_cores = sessions.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(min(n_buckets, n_cores), n_buckets // _PARTS_PER_TASK)
    sized_sessions = sessions.withColumns(
        {
            "is_busy": F.sum("n_new").over(Window.partitionBy("channel_id"))
            >= _WORDS_PER_PART,
            "n_parts": expr(f"int(n_new div {_WORDS_PER_PART}) + 1"),
        }
    )
    hot_periods = _explode_session_periods(
        sized_sessions.filter("is_busy"), gap, "n_parts"
    )
    texts = messages.select(
        "channel_id", period_number("sent_at", gap).alias("period"), "content"
    )
    salted_texts = lookup_join(
        texts, hot_periods, ["channel_id", "period"], "content", "left"
    ).select(
        *texts.columns,
        col("opening").alias("stretch"),
        assign_salt(col("n_parts"), "content", spark_partition_id()).alias("part"),
    )
    start_period = period_number("first_at", gap)
    session_markers = sized_sessions.select(
        "channel_id",
        start_period.alias("period"),
        when(col("is_busy"), start_period).alias("stretch"),
        explode_salts(col("n_parts")).alias("part"),
        start_period.alias("opening"),
        expr("n_parts = 1 AND n_new = n_occurrences AS is_whole"),
    )
    bucket_keys = ["channel_id", "stretch", "part"]
    texts_with_markers = salted_texts.fillna(0, "part").unionByName(
        session_markers, allowMissingColumns=True
    )
    fill_window = Window.partitionBy(*bucket_keys).orderBy("period")
    return texts_with_markers.repartition(n_tasks, *bucket_keys).withColumns(
        {
            name: last(name, ignorenulls=True).over(fill_window)
            for name in ("opening", "is_whole")
        }
    )


def _rank_session_word_counts(
    partitioned_texts: DataFrame, batch: MicroBatch
) -> DataFrame:
    """Count words per session and bucket, flagging those that cannot rank first after this batch."""
    bucket_keys = ["channel_id", "stretch", "part"]
    counts = count_words(
        partitioned_texts, col("opening").alias("period"), *bucket_keys, "is_whole"
    )
    rank = row_number().over(
        Window.partitionBy("period", *bucket_keys).orderBy(desc("total"), "word")
    )
    outranked_in = when(col("is_whole") & (rank > 1), batch.token).alias("beaten_in")
    return counts.select("period", "channel_id", "word", "total", outranked_in)


def _get_top_session_words(
    sessions: DataFrame, totals: PeriodCounts, batch: MicroBatch
) -> DataFrame:
    """Return the top word of each session, given its start ``period``.

    The join co-locates a session's candidate totals in one task, or salts a very large session by
    word across several. Totals are summed there, and only each task's top word is shuffled again.
    """
    candidates = totals.read(collect_distinct_periods(sessions)).filter(
        ~col("beaten_in").eqNullSafe(batch.token)
    )
    join_keys = ["channel_id", "period"]
    n_salts = build_salt_count_expr(candidates, join_keys)
    return (
        candidates.withColumn("salt", assign_salt(n_salts, "word"))
        .join(sessions.withColumn("salt", explode_salts(n_salts)), [*join_keys, "salt"])
        .groupBy(*join_keys, "salt", "last_at", "word")
        .agg(F.sum("total").alias("total"))
        .groupBy("channel_id", "last_at")
        .agg(argmax_term("word", "total").alias("top_word"))
    )


def _get_min_start_literal(spans: DataFrame) -> Column:
    """Return the minimum ``first_at`` as a literal, so that scans can skip older files."""
    min_start_micros = spans.agg(unix_micros(F.min("first_at"))).first()[0]
    return timestamp_micros(lit(min_start_micros).cast(LONG))
