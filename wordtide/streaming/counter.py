"""Stage 2: maintain a running total per word and emit the totals changed by each micro-batch."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit

from wordtide.functions.update_format import DEFAULT_FORMAT, UpdateFormat
from wordtide.operators.counting import count_words, explode_words
from wordtide.operators.messages import decode_messages
from wordtide.operators.updates import encode_updates
from wordtide.sources.folder import Folder
from wordtide.sources.keyed_table import KeyedTable
from wordtide.sources.landed import stream_parquet
from wordtide.sources.logs import Log, StartPosition
from wordtide.sources.schemas import COUNT_TABLE_SCHEMA
from wordtide.sources.segments import SegmentStore
from wordtide.streaming.job import MicroBatch, StreamJob, get_or_init_checkpoint_value


def counter(
    message_log: Log,
    update_log: Log,
    checkpoint: Folder,
    start: StartPosition = "latest",
    update_format: UpdateFormat = DEFAULT_FORMAT,
) -> StreamJob:
    """Create a job that counts words in a message log and appends changed totals to an update log.

    ``start`` only applies to a new checkpoint, which counts from zero; ``latest`` means the end of
    the log at the time of this call. A new run uses its start time in epoch milliseconds as its
    run number.
    """
    run_no = get_or_init_checkpoint_value(
        checkpoint, "run_no", lambda: time.time_ns() // 1_000_000
    )

    def publish_updates(totals: DataFrame, batch: MicroBatch) -> None:
        update_log.append(
            encode_updates(totals, run_no, batch.number, update_format), batch.token
        )

    return StreamJob(
        count_words(_stream_texts(message_log, checkpoint, start)),
        publish_updates,
        checkpoint,
    )


def create_table_counter_job(
    message_log: Log,
    table: KeyedTable,
    checkpoint: Folder,
    start: StartPosition = "latest",
    from_stored_totals: bool = False,
) -> StreamJob:
    """Create a job that counts words in a message log and upserts changed totals into a count table.

    A new checkpoint counts from zero and so overwrites stored totals with lower ones. Set
    ``from_stored_totals`` to initialize it from the table's current totals instead.
    """
    texts = _stream_texts(message_log, checkpoint, start)
    if get_or_init_checkpoint_value(
        checkpoint, "from_stored_totals", lambda: from_stored_totals
    ):
        totals = _count_from_initial_totals(
            texts, _stream_initial_totals(table, checkpoint)
        )
    else:
        totals = count_words(texts)
    return create_upsert_job(totals, table, checkpoint)


def create_upsert_job(
    changes: DataFrame, table: KeyedTable, checkpoint: Folder
) -> StreamJob:
    """Create a job that upserts the changed rows of a streaming aggregation into a table."""
    table.create(like=changes)
    return StreamJob(
        changes, lambda batch_df, batch: table.upsert(batch_df, batch.token), checkpoint
    )


def _stream_texts(
    message_log: Log, checkpoint: Folder, start: StartPosition
) -> DataFrame:
    position = get_or_init_checkpoint_value(
        checkpoint, "start", lambda: message_log.position(start)
    )
    return decode_messages(message_log.stream(position))


def _stream_initial_totals(table: KeyedTable, checkpoint: Folder) -> DataFrame:
    """Stream a snapshot of the table taken at first start. Spark reads it exactly once."""
    snapshot = SegmentStore(checkpoint / "starting-totals")
    if not snapshot.all():
        snapshot.write(table.read())
    return stream_parquet(snapshot.folder, COUNT_TABLE_SCHEMA)


def _count_from_initial_totals(
    texts: DataFrame, initial_totals: DataFrame
) -> DataFrame:
    occurrences = explode_words(texts).withColumns(
        {"total": lit(1), "occurs": lit(True)}
    )
    totals = (
        occurrences.unionByName(initial_totals, allowMissingColumns=True)
        .groupBy("word")
        .agg(F.sum("total").alias("total"), bool_or("occurs").alias("occurs"))
    )
    return totals.filter("occurs").drop("occurs")
