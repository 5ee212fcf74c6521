"""The first pipeline stage: ingest chat events into the message log."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wordtide.operators.messages import OWN_ACCOUNT, encode_messages, drop_own_messages
from wordtide.sources.folder import Folder
from wordtide.sources.logs import Log
from wordtide.sources.schemas import LONG, STRING, build_schema
from wordtide.sources.segments import AppendTable
from wordtide.streaming.job import MicroBatch, StreamJob, computed_once
from wordtide.streaming.tallies import get_first_seen_rows, with_running_counts

UNSENT_MESSAGES_SCHEMA = build_schema(seq=LONG, message_id=LONG, reason=STRING)


def collector(
    events: DataFrame,
    message_log: Log,
    dead_letter_dir: Folder,
    checkpoint: Folder,
    own_account: str = OWN_ACCOUNT,
    each_message_once: bool = False,
    cache_events: bool = False,
) -> StreamJob:
    """Create a job that publishes the content of each chat event not sent by ``own_account``.

    Events with null content go to the table in ``dead_letter_dir``. Every delivery is published by
    default. ``each_message_once`` deduplicates by message ID, keeping the first delivery however
    late duplicates arrive. This requires events in ``seq`` order across micro-batches and keeps
    one counter per message in state.

    Use ``cache_events`` when events are expensive to compute, such as the output of a join: each
    batch is then persisted to executor disk between writes. Plain files are cheaper to re-read.
    """
    dead_letter_table = AppendTable(dead_letter_dir, UNSENT_MESSAGES_SCHEMA)
    has_content = col("content").isNotNull()

    def publish(deliveries: DataFrame, batch: MicroBatch) -> None:
        message_log.append(encode_messages(deliveries.filter(has_content)), batch.token)
        failures = deliveries.filter(~has_content).withColumn(
            "reason", lit("no_content")
        )
        if not failures.isEmpty():
            dead_letter_table.append(
                failures.select(*UNSENT_MESSAGES_SCHEMA.names), batch.token
            )

    def publish_cached(deliveries: DataFrame, batch: MicroBatch) -> None:
        deliveries.persist(StorageLevel.DISK_ONLY)
        try:
            publish(deliveries, batch)
        finally:
            deliveries.unpersist()

    def publish_deduplicated(batch_df: DataFrame, batch: MicroBatch) -> None:
        with computed_once(
            get_first_seen_rows(batch_df, ["message_id"], "seq")
        ) as deliveries:
            publish(deliveries, batch)

    messages = drop_own_messages(events, own_account).select(
        "seq", "message_id", "content"
    )
    if each_message_once:
        messages_with_counts = with_running_counts(messages, ["message_id"])
        return StreamJob(messages_with_counts, publish_deduplicated, checkpoint)
    return StreamJob(messages, publish_cached if cache_events else publish, checkpoint)
