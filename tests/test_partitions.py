"""Partitioned log tests on synthetic records. Offsets are not comparable across partitions."""

from collections import Counter

import pytest

from tests.helpers import (
    collect_as_dict,
    assert_matches_sql,
    run_with_injected_failure,
    create_df,
    collect_sorted_rows,
    run_sql,
)
from tests.made_up_tables import START, at
from wordtide import maintenance
from wordtide.operators.messages import decode_messages
from wordtide.operators.updates import REJECTED_UPDATES_SCHEMA, get_latest_totals
from wordtide.plans import updates
from wordtide.sources.count_store import CountStore
from wordtide.sources.landed import read_parquet, read_table
from wordtide.sources.logs import PartitionedFileLog, open_log, open_ordered_log
from wordtide.sources.schemas import MESSAGE_LOG_SCHEMA, UPDATE_LOG_SCHEMA
from wordtide.streaming import alerts
from wordtide.streaming.counter import counter
from wordtide.streaming.loader import loader, read_stored_positions


@pytest.fixture
def message_log(folder):
    return PartitionedFileLog(
        folder / "message-log", MESSAGE_LOG_SCHEMA, n_partitions=2
    )


@pytest.fixture
def update_log(folder):
    return PartitionedFileLog(folder / "update-log", UPDATE_LOG_SCHEMA, n_partitions=3)


def test_loader_stores_newest_of_latest_updates_per_partition(
    spark, folder, update_log
):
    def publish_update(partition, offset, batch_no, total):
        record = (
            partition,
            offset,
            1,
            batch_no,
            b'{"palavra":"red","count":%s}' % total,
        )
        update_log.append(create_df(spark, update_log.schema, [record]))

    table = CountStore(folder).table()
    job = loader(update_log, table, folder / "rejects", folder / "checkpoint")
    publish_update(0, 900, batch_no=4, total=b"4")
    publish_update(1, 0, batch_no=5, total=b"5")
    publish_update(2, 0, batch_no=6, total=b"")
    run_with_injected_failure(job, after_writing=True)
    assert collect_as_dict(table.read()) == {"red": 5}
    publish_update(1, 1, batch_no=1, total=b"1")
    job.drain()
    assert collect_as_dict(table.read()) == {"red": 4}
    assert collect_sorted_rows(read_stored_positions(job.checkpoint)) == [
        ("red", 0, 900)
    ]
    rejected_df = read_parquet(folder / "rejects", REJECTED_UPDATES_SCHEMA)
    assert collect_sorted_rows(rejected_df.drop("payload")) == [(0, "malformed", 2)]
    with pytest.raises(ValueError, match="must lie above"):
        publish_update(1, 1, batch_no=7, total=b"7")


def test_counter_starts_at_latest_offsets_and_reads_new_partitions_from_earliest(
    spark, folder, message_log, update_log
):
    def publish_messages(*records):
        message_log.append(
            create_df(spark, message_log.schema, [(*r, START) for r in records])
        )

    publish_messages((0, 50, b"backlog"), (1, 3, b"backlog"))
    counter(message_log, update_log, folder / "checkpoint", start="latest").drain()
    for record in [(1, 4, b"red"), (7, 0, b"red new")]:
        publish_messages(record)
        counter(message_log, update_log, folder / "checkpoint", start="latest").drain()
    assert collect_as_dict(get_latest_totals(update_log.read())) == {"red": 2, "new": 1}


def test_milestones_follow_timestamp_order_and_include_partition(
    spark, folder, message_log
):
    records = [(0, 0, b"red " * 9, at(minutes=2)), (1, 70, b"red", at(minutes=1))]
    message_log.append(create_df(spark, message_log.schema, records))
    milestones_table = alerts.milestones_table(
        folder / "milestones", has_partitions=True
    )
    alerts.word_milestones(
        decode_messages(message_log.stream()), milestones_table, folder / "state"
    ).drain()
    assert collect_sorted_rows(milestones_table.read()) == [
        (0, "red", 10, 0, 10),
        (1, "red", 1, 70, 1),
    ]


def test_log_migration_preserves_records_and_order_and_partitions_by_word(
    spark, data_dir
):
    partitioned_rows = collect_sorted_rows(
        updates.partition_update_log(spark, data_dir)
    )
    parsed_rows = collect_sorted_rows(
        run_sql(updates.PARSE_COUNT_UPDATES_SQL, data_dir)
    )
    assert [row[:2] for row in partitioned_rows] == [
        (offset, word) for offset, _, word, _ in parsed_rows
    ]
    next_offsets, partition_by_key = Counter(), {}
    for _, key, partition, offset, _ in partitioned_rows:
        assert offset == next_offsets[partition]
        assert key is None or partition_by_key.setdefault(key, partition) == partition
        next_offsets[partition] += 1
    if len(partition_by_key) >= 1000:
        assert all(
            1 / 16 < n / len(partition_by_key) < 1 / 4
            for n in Counter(partition_by_key.values()).values()
        )


def test_migrated_log_loads_same_totals(spark, awkward_dir, folder, update_log):
    maintenance.partition_log(read_table(spark, awkward_dir, "update_log"), update_log)
    reopened_log = open_log(spark, update_log.folder.path, UPDATE_LOG_SCHEMA)
    table = CountStore(folder).table()
    loader(
        reopened_log, table, folder / "rejects", folder / "checkpoint", keyed=True
    ).drain()
    assert_matches_sql(table.read(), updates.LOAD_COUNT_TABLE_SQL, awkward_dir)
    with pytest.raises(ValueError, match="no partitions"):
        open_ordered_log(spark, update_log.folder.path, UPDATE_LOG_SCHEMA)
