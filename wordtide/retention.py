"""Batch jobs that expire old log records and erase the messages of selected accounts.

Both are safe to retry after a failure at any point. Deletes are logical: removed data is excluded
from new reads, and the folders that held it are listed for a retention job to expire.
"""

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wordtide.functions.clock import shift_timestamp
from wordtide.operators.counting import count_words
from wordtide.operators.messages import OWN_ACCOUNT, decode_messages, drop_own_messages
from wordtide.operators.skew import lookup_join
from wordtide.sources.keyed_table import DELETED, KeyedTable
from wordtide.sources.landed import read_parquet
from wordtide.sources.logs import FileLog
from wordtide.sources.schemas import COUNT_TABLE_SCHEMA
from wordtide.sources.scratch import materialize
from wordtide.sources.segments import AppendTable

RETENTION = timedelta(hours=168)

_CUTOFF_OFFSET_KEY = "below"
_ERASURES_DIR = "_erasures"
_APPLIED_ERASURES_FILE = "settled.json"


def expire_records(
    log: FileLog, snapshot: KeyedTable, retention: timedelta = RETENTION
) -> None:
    """Merge the word counts of expired records into a snapshot, then truncate the message log.

    Records expire in offset order, up to the first one logged within ``retention`` of the latest.
    The snapshot's totals and cutoff offset are updated atomically.
    """
    records = log.read()
    cutoff_offset = get_snapshot_cutoff(snapshot)
    cutoff_time = records.agg(shift_timestamp(F.max("logged_at"), -retention)).scalar()
    new_cutoff_offset = (
        records.filter(col("logged_at") >= cutoff_time)
        .agg(F.min("log_offset"))
        .first()[0]
    )
    if new_cutoff_offset is not None and (
        cutoff_offset is None or new_cutoff_offset > cutoff_offset
    ):
        expired = _filter_from_offset(records, cutoff_offset).filter(
            col("log_offset") < new_cutoff_offset
        )
        counts = count_words(decode_messages(expired)).unionByName(snapshot.read())
        totals = counts.groupBy("word").agg(F.sum("total").alias("total"))
        snapshot.replace(totals, token=f"{_CUTOFF_OFFSET_KEY}{new_cutoff_offset}")
        cutoff_offset = new_cutoff_offset
    if cutoff_offset is not None:
        log.truncate(cutoff_offset)


def get_snapshot_cutoff(snapshot: KeyedTable) -> int | None:
    """Return the exclusive end offset of the records a snapshot covers, or None if it has none."""
    tokens = (segment.token for segment in reversed(snapshot.segments.all()))
    return next(
        (
            int(token[len(_CUTOFF_OFFSET_KEY) :])
            for token in tokens
            if token.startswith(_CUTOFF_OFFSET_KEY)
        ),
        None,
    )


def rebuild_totals(log: FileLog, snapshot: KeyedTable) -> DataFrame:
    """Return each word's ``snapshot_total`` and ``retained_total``, which sum to its full count."""
    retained_counts = count_words(
        decode_messages(_filter_from_offset(log.read(), get_snapshot_cutoff(snapshot)))
    )
    snapshot_counts = snapshot.read().toDF("word", "snapshot_total")
    return snapshot_counts.join(
        retained_counts.toDF("word", "retained_total"), "word", "full"
    ).fillna(0)


def find_bot_accounts(messages: DataFrame) -> DataFrame:
    """Return the distinct ``author`` values of messages flagged as coming from a bot."""
    return (
        messages.filter("from_bot AND author IS NOT NULL").select("author").distinct()
    )


def erase_messages(
    accounts: DataFrame,
    messages: AppendTable,
    count_table: KeyedTable,
    own_account: str = OWN_ACCOUNT,
) -> None:
    """Delete all messages of each ``author`` in ``accounts`` and decrement their word counts.

    A word whose total reaches 0 is deleted, and messages with a null author are always retained.
    The decrements are persisted before the messages are deleted, and are applied exactly once
    across retries. A counter that writes to the table must then restart from the stored totals.
    """
    _apply_pending_erasures(messages, count_table)
    target_authors = materialize(
        accounts.select("author", lit(True).alias("is_erased")).distinct()
    )
    flagged = lookup_join(
        messages.read(), target_authors, ["author"], spread_by="seq", how="left"
    )
    to_erase = flagged.filter("is_erased")
    if to_erase.isEmpty():
        return
    erasure_id = uuid.uuid4().hex
    decrements_dir = messages.folder / _ERASURES_DIR / erasure_id / "words"
    count_words(drop_own_messages(to_erase, own_account)).write.parquet(
        decrements_dir.path
    )
    messages.rewrite(
        flagged.filter("is_erased IS NULL").select(*messages.schema.names), erasure_id
    )
    _apply_pending_erasures(messages, count_table)


def _apply_pending_erasures(messages: AppendTable, count_table: KeyedTable) -> None:
    """Apply the pending word count decrements of each message table rewrite."""
    for erasure_id in messages.rewrites():
        erasure_dir = messages.folder / _ERASURES_DIR / erasure_id
        if erasure_dir.exists() and not (erasure_dir / _APPLIED_ERASURES_FILE).exists():
            decrements = read_parquet(erasure_dir / "words", COUNT_TABLE_SCHEMA).toDF(
                "word", "debt"
            )
            updated = (
                count_table.read()
                .join(decrements, "word")
                .selectExpr("word", "total - debt AS total")
            )
            count_table.upsert(
                updated.withColumn(DELETED, col("total") <= 0), token=erasure_id
            )
            erasure_dir.write_note(_APPLIED_ERASURES_FILE, True)


def _filter_from_offset(records: DataFrame, start_offset: int | None) -> DataFrame:
    return (
        records
        if start_offset is None
        else records.filter(col("log_offset") >= start_offset)
    )
