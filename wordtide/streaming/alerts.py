"""Streaming jobs that emit one-time events for watched words and word count milestones.

Both jobs require input to be ordered across micro-batches, but not within a micro-batch.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    inline_outer,
    length,
    lit,
    pmod,
    substring,
    unix_micros,
    when,
    xxhash64,
)

from wordtide.functions.text import split_words, word_frequencies
from wordtide.operators.counting import count_words, explode_words
from wordtide.operators.ordered import SLICE_COLUMN, with_slice
from wordtide.operators.skew import lookup_join, stream_lookup_join
from wordtide.sources.folder import Folder
from wordtide.sources.schemas import (
    LONG,
    PARTITION,
    STRING,
    add_partition_field,
    build_schema,
)
from wordtide.sources.segments import AppendTable
from wordtide.streaming.job import MicroBatch, StreamJob, computed_once
from wordtide.streaming.tallies import get_first_seen_rows, with_running_counts

_POWERS_OF_TEN = [10**exponent for exponent in range(19)]
_N_HASH_BUCKETS = 2**16
_POSITION_COLUMNS = ["arrival", PARTITION, "log_offset"]


def open_alerts_table(folder: Folder) -> AppendTable:
    """Open the output table for ``create_watched_word_alerts_job``."""
    schema = build_schema(
        message_id=LONG,
        word=STRING,
        seq=LONG,
        n_hits=LONG,
        channel_id=LONG,
        server_id=LONG,
    )
    return AppendTable(folder, schema)


def create_watched_word_alerts_job(
    messages: DataFrame,
    watchlist: DataFrame,
    channels: DataFrame,
    alerts: AppendTable,
    checkpoint: Folder,
) -> StreamJob:
    """Create a job that appends one alert per message and watched word.

    Each alert comes from the first delivery containing the word. State is one counter per alert.
    """
    keys = ["message_id", "word"]
    servers = channels.select("channel_id", "server_id")

    def write_alerts(batch_df: DataFrame, batch: MicroBatch) -> None:
        with computed_once(get_first_seen_rows(batch_df, keys, "seq")) as new_hits:
            enriched = lookup_join(
                new_hits, servers, ["channel_id"], spread_by="seq", how="left"
            )
            alerts.append(enriched.select(*alerts.schema.names), batch.token)

    return StreamJob(
        with_running_counts(find_watched_word_hits(messages, watchlist), keys),
        write_alerts,
        checkpoint,
    )


def find_watched_word_hits(messages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return one row per delivery and matched watched word, with ``n_hits``. Supports streams.

    Words are counted within each row, which keeps text and arrays out of the join.
    """
    candidates = _prefilter_watched_words(split_words("content"), watchlist)
    frequencies = inline_outer(word_frequencies(candidates)).alias("word", "n_hits")
    word_counts = messages.select("message_id", "seq", "channel_id", frequencies)
    hits = stream_lookup_join(
        word_counts, watchlist, ["word"], spread_by="seq", how="left_semi"
    )
    return hits.select(
        "message_id", "word", "seq", col("n_hits").cast(LONG), "channel_id"
    )


def milestones_table(folder: Folder, has_partitions: bool = False) -> AppendTable:
    """Open the ``word_milestones`` output table. Set ``has_partitions`` for partitioned input."""
    schema = build_schema(word=STRING, milestone=LONG, log_offset=LONG, total=LONG)
    return AppendTable(
        folder, add_partition_field(schema) if has_partitions else schema
    )


def word_milestones(
    texts: DataFrame, events: AppendTable, checkpoint: Folder
) -> StreamJob:
    """Create a job that appends an event when a record brings a word's total to 1, 10, 100, ...

    Each micro-batch contains its records plus end-of-batch word totals from a streaming count.
    Offsets are not comparable across partitions, so records from a partitioned log are ordered by
    ``logged_at`` within each batch.
    """

    def write_milestones(batch_df: DataFrame, batch: MicroBatch) -> None:
        with computed_once(batch_df):
            is_total = col("total").isNotNull()
            records = batch_df.filter(~is_total).select(*_POSITION_COLUMNS, "content")
            totals = batch_df.filter(is_total).select("word", "total")
            milestones = _find_crossed_milestones(records, totals)
            events.append(milestones.select(*events.schema.names), batch.token)

    if PARTITION in texts.columns:
        with_arrival = texts.withColumn("arrival", unix_micros("logged_at"))
    else:
        with_arrival = texts.selectExpr(
            "*", "log_offset AS arrival", f"int(NULL) AS {PARTITION}"
        )
    records = with_arrival.select(*_POSITION_COLUMNS, "content")
    records_and_totals = records.unionByName(
        count_words(records), allowMissingColumns=True
    )
    return StreamJob(records_and_totals, write_milestones, checkpoint)


def _prefilter_watched_words(words: Column, watchlist: DataFrame) -> Column:
    """Keep the words that share a hash bucket with a watched word. May include false positives."""

    def hash_bucket(word: Column | str) -> Column:
        return pmod(xxhash64(word), lit(_N_HASH_BUCKETS)).cast("int")

    mask = bytearray(_N_HASH_BUCKETS)
    for (bucket,) in watchlist.select(hash_bucket("word")).distinct().collect():
        mask[bucket] = 1
    return F.filter(
        words, lambda word: substring(lit(mask), hash_bucket(word) + 1, 1) == b"\x01"
    )


def _find_crossed_milestones(records: DataFrame, totals: DataFrame) -> DataFrame:
    """Find the milestones crossed in a batch, given each word's end-of-batch total.

    Per-slice counts identify the few offset slices where a word crosses a milestone. Only those
    slices are sorted, which avoids sorting most occurrences of a frequent word.
    """
    occurrences = explode_words(
        with_slice(records, "arrival"), SLICE_COLUMN, *_POSITION_COLUMNS
    )
    reverse_window = Window.partitionBy("word").orderBy(desc(SLICE_COLUMN))
    milestone_slices = (
        occurrences.groupBy("word", SLICE_COLUMN)
        .count()
        .join(totals, "word")
        .withColumn("before", col("total") - F.sum("count").over(reverse_window))
        .filter(
            _count_milestones_reached(col("before") + col("count"))
            > _count_milestones_reached(col("before"))
        )
        .select("word", SLICE_COLUMN, "before")
    )
    slice_window = Window.partitionBy("word", SLICE_COLUMN).orderBy(*_POSITION_COLUMNS)
    running_totals = (
        occurrences.join(milestone_slices, ["word", SLICE_COLUMN])
        .groupBy("word", SLICE_COLUMN, "before", *_POSITION_COLUMNS)
        .count()
        .withColumn("total", col("before") + F.sum("count").over(slice_window))
    )
    n_previous = _count_milestones_reached(col("total") - col("count"))
    crossed = F.slice(
        lit(_POWERS_OF_TEN),
        n_previous + 1,
        _count_milestones_reached(col("total")) - n_previous,
    )
    milestone = explode(crossed).alias("milestone")
    return running_totals.select("word", milestone, "log_offset", "total", PARTITION)


def _count_milestones_reached(total: Column) -> Column:
    """Count the powers of ten that ``total`` has reached, which equals its number of digits."""
    return when(total > 0, length(total.cast("string"))).otherwise(0)
