"""Tests for tables, logs, export ingestion and scratch storage. Data and hosts are synthetic."""

import json
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import isnull, lit
from pyspark.sql.streaming import DataStreamReader

from tests.helpers import collect_as_dict, counts, create_df, collect_sorted_rows
from tests.made_up_tables import EDGE_CASE_NAMES, START, at
from wordtide.sources.chat_export import REJECTED_LINES_SCHEMA, ingest_export
from wordtide.sources.count_store import CountStore
from wordtide.sources.folder import Folder
from wordtide.sources.keyed_table import DELETED, REVISION, KeyedTable
from wordtide.sources.landed import read_parquet
from wordtide.sources.logs import FileLog, KafkaLog, open_log
from wordtide.sources.schemas import (
    CHAT_MESSAGES_SCHEMA,
    MESSAGE_LOG_SCHEMA,
    STORED_COUNTS_SCHEMA,
    UPDATE_LOG_SCHEMA,
    SchemaMismatchError,
    add_partition_field,
)
from wordtide.sources.scratch import materialize, get_shared_folder


@pytest.fixture
def table(folder):
    return CountStore(folder).table()


def test_upsert_is_last_write_wins_and_idempotent(spark, table):
    assert collect_as_dict(table.read()) == {}
    table.replace(counts(spark, {"red": 2, "blue": 4, "green": 1}))
    table.upsert(counts(spark, {"red": 5}), token="first")
    snapshot_df = table.read()
    table.upsert(counts(spark, {"red": 1, "green": None, "new": 7}), token="second")
    table.upsert(counts(spark, {"red": 5}), token="first")
    assert collect_as_dict(table.read()) == {
        "red": 1,
        "blue": 4,
        "green": None,
        "new": 7,
    }
    assert collect_as_dict(snapshot_df) == {"red": 5, "blue": 4, "green": 1}


def test_highest_revision_wins_for_out_of_order_upserts_after_compaction(
    spark, folder, table
):
    def upsert(total, revision):
        table.upsert(counts(spark, {"red": total}).withColumn(REVISION, lit(revision)))

    upsert(1, revision=2**40)
    table.compact()
    upsert(9, revision=7)
    assert collect_as_dict(table.read()) == {"red": 1}
    CountStore(folder).table().upsert(counts(spark, {"red": 3}))
    assert collect_as_dict(table.read()) == {"red": 3}


def test_compaction_preserves_upserts_deletes_and_superseded_segments(
    spark, folder, table
):
    expected = {}
    for step in range(26):
        changes_df = counts(
            spark, {f"w{step}": step, "hot": step, f"w{step - 9}": None}
        )
        table.upsert(
            changes_df.withColumn(DELETED, isnull("total")).coalesce(1), token=str(step)
        )
        expected |= {f"w{step}": step, "hot": step}
        expected.pop(f"w{step - 9}", None)
        assert len(table.segments.current()) < 10
        if step % 8 == 1:
            assert collect_as_dict(table.read()) == expected
    table.upsert(counts(spark, {"hot": -1}), token="3")
    assert (
        collect_as_dict(CountStore(folder).read_family("words").drop("table_name"))
        == expected
    )
    assert len(table.segments.superseded()) > 20


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(counts(spark, {"red": 1}))
    failing_df = spark.range(8).selectExpr(
        "string(id) word", "IF(id < 7, id, raise_error('x')) total"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(failing_df)
    assert collect_as_dict(table.read()) == {"red": 1}


@pytest.mark.parametrize(
    "schema",
    ["word string", "word string, total string", "word string, total long, extra long"],
)
def test_writes_reject_schema_mismatch(spark, table, schema):
    for write in (table.upsert, table.replace):
        with pytest.raises(SchemaMismatchError):
            write(create_df(spark, schema, []))


def test_table_without_declared_schema_enforces_schema_of_first_write(spark, folder):
    KeyedTable(folder, ["word"]).upsert(
        create_df(spark, "word string, note string", [("red", "hi")])
    )
    with pytest.raises(SchemaMismatchError):
        KeyedTable(folder, ["word"]).upsert(counts(spark, {"red": 1}))


def test_store_accepts_arbitrary_table_names_and_prunes_reads_by_prefix(spark, folder):
    store = CountStore(folder)
    names = [*EDGE_CASE_NAMES, "..", "a,b", "words", "wordsets", "Words"]
    names += ["@a", "c" * 129, "é" * 50, "語" * 999]
    rows = sorted((name, "red", 1) for name in names)
    store.replace_tables(create_df(spark, STORED_COUNTS_SCHEMA, rows))
    assert collect_sorted_rows(store.read_family("")) == rows
    scanned_tables = {
        Path(path).parents[1].name for path in store.read_family("words").inputFiles()
    }
    assert scanned_tables == {"words.table", "wordsets.table"}


def test_replace_family_truncates_tables_missing_from_input(spark, folder):
    store = CountStore(folder)
    store.replace_tables(
        create_df(
            spark,
            STORED_COUNTS_SCHEMA,
            [(name, "old", 1) for name in ("c-a", "c-b", "x")],
        )
    )
    store.replace_family(
        "c-", create_df(spark, STORED_COUNTS_SCHEMA, [("c-a", "new", 2)])
    )
    assert collect_sorted_rows(store.read_family("")) == [
        ("c-a", "new", 2),
        ("x", "old", 1),
    ]


def test_log_offsets_are_unique_and_increase_across_writes(spark, folder):
    log = FileLog(folder / "log", MESSAGE_LOG_SCHEMA)
    assert log.end_offset() is None
    for payload, n_records in [(b"1", 50), (b"2", 0), (b"3", 50)]:
        records_df = create_df(
            spark, MESSAGE_LOG_SCHEMA[1:], [(payload, START)] * n_records
        )
        log.append(records_df.repartition(3))
    payloads_by_offset = collect_as_dict(log.read().select("log_offset", "payload"))
    assert list(payloads_by_offset.values()) == [b"1"] * 50 + [b"3"] * 50
    assert log.position("latest") == max(payloads_by_offset)


def test_append_rejects_non_increasing_offsets_except_on_retry(spark, folder):
    log = FileLog(folder / "log", MESSAGE_LOG_SCHEMA)
    records_df = create_df(spark, MESSAGE_LOG_SCHEMA, [(5, b"red", START)])
    log.append(records_df, token="first")
    log.append(records_df, token="first")
    with pytest.raises(ValueError, match="must lie above"):
        log.append(records_df)
    assert log.read().count() == 1


def test_each_write_lists_its_folder_once(spark, folder, table, monkeypatch):
    listed_paths, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda self: listed_paths.append(self.path) or original_names(self),
    )
    log = FileLog(folder / "log", MESSAGE_LOG_SCHEMA)
    for step in range(9):
        table.upsert(counts(spark, {"red": step}), token=str(step))
        log.append(
            create_df(spark, MESSAGE_LOG_SCHEMA[1:], [(b"red", START)]), token=str(step)
        )
    assert listed_paths == [table.folder.path, log.folder.path] * 9


def test_write_preserves_entries_listed_by_concurrent_reader(
    spark, folder, monkeypatch
):
    log = FileLog(folder / "log", MESSAGE_LOG_SCHEMA)
    listed_entries = set()
    visible_row_counts = []
    original_move_to = Folder.move_to

    def read_then_move(staging_folder, target):
        listed_entries.update(log.folder.names())
        visible_row_counts.append(log.read().count())
        original_move_to(staging_folder, target)

    monkeypatch.setattr(Folder, "move_to", read_then_move)
    for _ in range(2):
        log.append(create_df(spark, MESSAGE_LOG_SCHEMA[1:], [(b"red", START)]))
    assert listed_entries <= set(log.folder.names())
    assert [*visible_row_counts, log.read().count()] == [0, 1, 2]


def test_table_with_64_bit_revisions_supports_reads_and_upserts(spark, table):
    table.create()
    table.segments.write(
        counts(spark, {"red": 1, "blue": 2}).withColumn(REVISION, lit(2**62))
    )
    table.upsert(counts(spark, {"red": 5}))
    assert collect_as_dict(table.read()) == {"red": 5, "blue": 2}


def test_read_parquet_discovers_partition_columns(spark, folder):
    rows = [("words", "red", 1)]
    create_df(spark, STORED_COUNTS_SCHEMA, rows).write.partitionBy(
        "table_name"
    ).parquet(f"{folder}/table")
    assert (
        collect_sorted_rows(read_parquet(folder / "table", STORED_COUNTS_SCHEMA))
        == rows
    )


def test_kafka_log_subscribes_and_writes_keyed_records(spark, monkeypatch):
    calls = []
    kafka_schema = "partition int, offset long, value binary, timestamp timestamp"
    kafka_df = create_df(spark, kafka_schema, [(2, 7, b"hi", START)])
    monkeypatch.setattr(
        DataStreamReader, "load", lambda _, **kwargs: calls.append(kwargs) or kafka_df
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **kwargs: calls.append((kwargs, writer._df.columns)),
    )
    log = open_log(
        spark, "kafka://a.invalid:9092,b.invalid:9092/counts", UPDATE_LOG_SCHEMA
    )
    assert log == KafkaLog(spark, "a.invalid:9092,b.invalid:9092", "counts")
    assert log.stream(log.position("latest")).schema == add_partition_field(
        MESSAGE_LOG_SCHEMA
    )
    log.append(create_df(spark, "key string, run_no long, payload binary", []))
    connection_options = {"format": "kafka", "kafka.bootstrap.servers": log.servers}
    assert calls == [
        {**connection_options, "subscribe": "counts", "startingOffsets": "latest"},
        ({**connection_options, "topic": "counts"}, ["key", "value"]),
    ]


def test_ingest_export_quarantines_invalid_lines(folder, tmp_path):
    event = {
        "seq": 2**62 + 1,
        "message_id": 2,
        "channel_id": 3,
        "content": 'a\n"b" \x00',
    }
    timestamps = {
        "sent_at": "2025-03-03T00:00:00.000001Z",
        "received_at": "2025-03-03T00:00:00",
    }
    valid_line = json.dumps(event | timestamps, ensure_ascii=False).encode()

    def build_line(**overrides):
        return json.dumps(event | timestamps | overrides).encode()

    edge_case_line = build_line(
        sent_at="2025-03-03t02:00:00.000001+02:00", extra=[10**1200, "\ud800"]
    )
    expected_rejects = {
        valid_line[:-9]: "malformed",
        valid_line.replace(b": 2,", b': "two",'): "malformed",
        valid_line + valid_line: "malformed",
        valid_line + b"]} junk": "malformed",
        b"[1]": "malformed",
        build_line(content={"a": 1}): "malformed",
        build_line(author=[1, 2]): "malformed",
        build_line(author=7): "malformed",
        build_line(author="\ud800"): "malformed",
        build_line(from_bot="true"): "malformed",
        build_line(seq=2**63): "malformed",
        build_line(seq=1.5): "malformed",
        build_line(sent_at=1741000000000): "malformed",
        build_line(sent_at="2025"): "malformed",
        build_line(sent_at="2025-02-30T00:00:00Z"): "malformed",
        valid_line.replace(b'"a', b'"\xff'): "undecodable",
        json.dumps(event).encode(): "missing_field",
    }
    (tmp_path / "export.jsonl").write_bytes(
        b"\n".join([valid_line, *expected_rejects, b"", edge_case_line])
    )
    messages_df = ingest_export(
        folder / "export.jsonl", folder / "messages", folder / "rejects"
    )
    expected_row = (
        2**62 + 1,
        2,
        3,
        None,
        None,
        event["content"],
        None,
        at(microseconds=1),
        START,
    )
    assert collect_sorted_rows(messages_df) == [expected_row, expected_row]
    assert collect_sorted_rows(
        read_parquet(folder / "messages", CHAT_MESSAGES_SCHEMA)
    ) == [expected_row, expected_row]
    assert (
        collect_as_dict(read_parquet(folder / "rejects", REJECTED_LINES_SCHEMA))
        == expected_rejects
    )


def test_materialize_writes_to_shared_folder(spark):
    shared_path = get_shared_folder(spark).path.removeprefix("file://")
    assert all(shared_path in path for path in materialize(spark.range(3)).inputFiles())


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
