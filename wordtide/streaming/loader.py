"""Stage 3: load the update log into the count table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from wordtide.functions.update_format import DEFAULT_FORMAT, UpdateFormat
from wordtide.operators.updates import (
    REJECTED_UPDATES_SCHEMA,
    get_latest_updates,
    filter_rejected_updates,
    parse_updates_compact,
    filter_valid_updates,
)
from wordtide.sources.folder import Folder
from wordtide.sources.keyed_table import REVISION, KeyedTable
from wordtide.sources.logs import Log
from wordtide.sources.schemas import PARTITION
from wordtide.sources.segments import AppendTable
from wordtide.streaming.job import MicroBatch, StreamJob, computed_once

_PARTITION_LATEST_DIR = "partition-winners"
# Columns that order updates across partitions. Only those present in the log are used.
_RECENCY_COLUMNS = ("run_no", "batch_no", "logged_at")


def loader(
    update_log: Log,
    table: KeyedTable,
    rejects: Folder,
    checkpoint: Folder,
    update_format: UpdateFormat = DEFAULT_FORMAT,
    keyed: bool = False,
) -> StreamJob:
    """Create a job that applies an update log, from its earliest offset, to a count table.

    The table is created if missing. A valid update overwrites its word's row, even one loaded from
    another log with higher offsets; invalid records go to the ``rejects`` table. Within the log the
    highest offset wins, so neither batch boundaries nor reprocessing change the result.

    In a partitioned log the highest offset wins per partition, and the most recent of those updates
    is stored. This requires a table in the checkpoint with the latest update per word and partition,
    in which every batch looks up its words. Set ``keyed`` to skip this when all updates for a word
    share a partition.
    """
    table.create()
    rejects_table = AppendTable(rejects, REJECTED_UPDATES_SCHEMA)
    partition_latest = KeyedTable(
        checkpoint / _PARTITION_LATEST_DIR, ["word", PARTITION]
    )

    def apply_updates(parsed: DataFrame, batch: MicroBatch) -> None:
        with computed_once(parsed):
            updates = filter_valid_updates(parsed)
            if keyed or PARTITION not in parsed.columns:
                changes = get_latest_updates(updates).withColumnRenamed(
                    "log_offset", REVISION
                )
            else:
                changes = _merge_partition_updates(updates, partition_latest, batch)
            table.upsert(changes, batch.token, writer=batch.job_id)
            if not (rejected := filter_rejected_updates(parsed)).isEmpty():
                rejects_table.append(rejected, batch.token)

    return StreamJob(
        parse_updates_compact(update_log.stream(), update_format),
        apply_updates,
        checkpoint,
    )


def _merge_partition_updates(
    updates: DataFrame, partition_latest: KeyedTable, batch: MicroBatch
) -> DataFrame:
    """Upsert the latest update per word and partition, and return current totals for those words."""
    recency_columns = [name for name in _RECENCY_COLUMNS if name in updates.columns]
    latest_updates = updates.groupBy(*partition_latest.keys).agg(
        *(
            max_by(name, "log_offset").alias(name)
            for name in ("total", *recency_columns)
        ),
        F.max("log_offset").alias("log_offset"),
    )
    partition_latest.upsert(
        latest_updates.withColumn(REVISION, col("log_offset")), batch.token
    )
    candidates = partition_latest.read().join(
        updates.select("word").distinct(), "word", "left_semi"
    )
    return _get_latest_per_word(candidates).select("word", "total")


def read_stored_positions(checkpoint: Folder) -> DataFrame:
    """Return the source ``(word, partition_no, log_offset)`` of each total loaded from an unkeyed log."""
    partition_latest = KeyedTable.open(checkpoint / _PARTITION_LATEST_DIR)
    return _get_latest_per_word(partition_latest.read()).drop("total")


def _get_latest_per_word(candidates: DataFrame) -> DataFrame:
    sort_key = struct(
        *(name for name in _RECENCY_COLUMNS if name in candidates.columns), PARTITION
    )
    latest_update = max_by(struct(PARTITION, "log_offset", "total"), sort_key).alias(
        "best"
    )
    return candidates.groupBy("word").agg(latest_update).select("word", "best.*")
