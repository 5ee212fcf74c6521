"""Tests for collector, counter and loader stops, crashes and restarts. Data is synthetic."""

import json
import os
import time

import pytest

from tests.helpers import (
    collect_as_dict,
    assert_matches_sql,
    chat,
    counts,
    run_with_injected_failure,
    create_df,
    collect_sorted_rows,
    create_text_df,
)
from tests.made_up_tables import START
from wordtide.operators.messages import encode_messages
from wordtide.operators.updates import REJECTED_UPDATES_SCHEMA, get_latest_totals
from wordtide.plans.counting import COUNT_WORDS_STREAM_SQL
from wordtide.plans.updates import LOAD_COUNT_TABLE_SQL
from wordtide.reports.count_tables import classify_merge_outcomes, flag_stale_words
from wordtide.reports.update_log import get_change_feed, get_changes_since
from wordtide.sources.count_store import CountStore
from wordtide.sources.landed import read_parquet, stream_parquet, get_table_folder
from wordtide.sources.logs import FileLog
from wordtide.sources.schemas import (
    CHAT_MESSAGES_SCHEMA,
    MESSAGE_LOG_SCHEMA,
    UPDATE_LOG_SCHEMA,
)
from wordtide.sources.segments import AppendTable
from wordtide.streaming.collector import UNSENT_MESSAGES_SCHEMA, collector
from wordtide.streaming.counter import counter, create_table_counter_job
from wordtide.streaming.lander import create_ingest_job
from wordtide.streaming.live import DeploymentConfig, LiveCloudPipeline
from wordtide.streaming.loader import loader


@pytest.fixture
def landing(folder):
    return AppendTable((folder / "chat").make(), CHAT_MESSAGES_SCHEMA)


@pytest.fixture
def events(landing):
    return stream_parquet(landing.folder, CHAT_MESSAGES_SCHEMA)


@pytest.fixture
def message_log(folder):
    return FileLog(folder / "message-log", MESSAGE_LOG_SCHEMA)


@pytest.fixture
def update_log(folder):
    return FileLog(folder / "update-log", UPDATE_LOG_SCHEMA)


@pytest.fixture
def table(folder):
    return CountStore(folder / "counts").table()


@pytest.fixture
def say(spark, message_log):
    return lambda *contents: message_log.append(
        encode_messages(create_text_df(spark, *contents))
    )


def read_payloads(log):
    return [payload for (payload,) in collect_sorted_rows(log.read().select("payload"))]


@pytest.mark.parametrize("after_writing", [False, True])
def test_collector_publishes_each_delivery_exactly_once_after_crash(
    spark, folder, landing, events, message_log, after_writing
):
    job = collector(events, message_log, folder / "unsent", folder / "checkpoint")
    duplicate_event = {"seq": 1, "content": "ação", "author": None}
    landing.append(
        chat(spark, duplicate_event, duplicate_event, {"seq": 2, "content": None})
    )
    run_with_injected_failure(job, after_writing)
    own_account_event = {"seq": 3, "content": "x", "author": "bot"}
    landing.append(chat(spark, own_account_event, {"seq": 4, "content": ""}))
    job.drain()
    assert read_payloads(message_log) == [b"", "ação".encode(), "ação".encode()]
    assert collect_sorted_rows(
        read_parquet(folder / "unsent", UNSENT_MESSAGES_SCHEMA)
    ) == [(2, 2, "no_content")]


def test_collector_can_deduplicate_across_batches_and_restarts(
    spark, folder, landing, events, message_log
):
    def append_events(*rows):
        records = (
            dict(zip(("seq", "message_id", "content"), row, strict=True))
            for row in rows
        )
        landing.append(chat(spark, *records))

    job = collector(
        events,
        message_log,
        folder / "unsent",
        folder / "checkpoint",
        each_message_once=True,
    )
    append_events((3, 1, "edited"), (1, 1, "first"), (1, 1, "first"), (2, 2, None))
    run_with_injected_failure(job, after_writing=True)
    append_events((1, 1, "first"), (4, 2, "filled in"), (5, 3, "first"))
    job.drain()
    assert read_payloads(message_log) == [b"first", b"first"]


@pytest.mark.parametrize("after_writing", [False, True])
def test_counter_resumes_and_publishes_only_changed_totals(
    folder, say, message_log, update_log, after_writing
):
    job = counter(message_log, update_log, folder / "checkpoint", start="earliest")
    say("red blue red", None)
    job.drain()
    offset_at_stop = update_log.end_offset()
    say("red green")
    run_with_injected_failure(job, after_writing)
    say("green")
    counter(message_log, update_log, folder / "checkpoint").drain()
    assert collect_sorted_rows(get_change_feed(update_log.read())) == [
        (0, "blue", 1),
        (0, "red", 2),
        (1, "green", 1),
        (1, "red", 3),
        (2, "green", 2),
    ]
    changes_df = get_changes_since(update_log.read(), offset_at_stop)
    assert collect_sorted_rows(changes_df) == [("green", 0, 2), ("red", 2, 3)]
    assert update_log.read().select("run_no").distinct().count() == 1


def test_counter_starting_from_latest_skips_only_initial_backlog(
    folder, say, message_log, update_log
):
    say("backlog")
    counter(message_log, update_log, folder / "checkpoint", start="latest").drain()
    say("meanwhile")
    counter(message_log, update_log, folder / "checkpoint", start="latest").drain()
    assert collect_as_dict(get_latest_totals(update_log.read())) == {"meanwhile": 1}


def test_checkpoint_loss_lowers_totals_and_leaves_stale_words(
    folder, say, message_log, table
):
    say("red red blue")
    create_table_counter_job(
        message_log, table, folder / "lost", start="earliest"
    ).drain()
    revision_at_loss = table.last_revision()
    replacement_job = create_table_counter_job(message_log, table, folder / "new")
    say("red")
    replacement_job.drain()
    assert collect_sorted_rows(
        flag_stale_words(table.read(with_revision=True), revision_at_loss)
    ) == [
        ("blue", 1, True),
        ("red", 1, False),
    ]


def test_stored_totals_are_added_exactly_once_across_restarts(
    spark, folder, say, message_log, table
):
    def create_job():
        checkpoint = folder / "checkpoint"
        return create_table_counter_job(
            message_log, table, checkpoint, "earliest", from_stored_totals=True
        )

    table.replace(counts(spark, {"red": 10, "blue": 20, "unknown": None, "idle": None}))
    say("red unknown")
    run_with_injected_failure(create_job(), after_writing=True)
    say("red blue new")
    create_job().drain()
    assert collect_as_dict(table.read()) == {
        "red": 12,
        "blue": 21,
        "unknown": 1,
        "idle": None,
        "new": 1,
    }


@pytest.mark.parametrize("after_writing", [False, True])
def test_loader_merges_updates_into_table_after_crash(
    spark, folder, update_log, table, after_writing
):
    def publish_updates(payloads_by_offset):
        update_log.append(
            create_df(
                spark,
                UPDATE_LOG_SCHEMA,
                [
                    (offset, 0, 0, payload)
                    for offset, payload in payloads_by_offset.items()
                ],
            )
        )

    table.replace(counts(spark, {"kept": None, "same": 4, "red": 9}))
    before_df = table.read(with_revision=True)
    job = loader(update_log, table, folder / "rejects", folder / "checkpoint")
    publish_updates(
        {
            1: b'{"palavra":"red","count":12}',
            2: b"{",
            3: b'{"palavra":"same","count":4}',
        }
    )
    run_with_injected_failure(job, after_writing)
    publish_updates({4: b'{"palavra":"red","count":1}', 5: b'{"palavra":7,"count":1}'})
    job.drain()
    loader(
        update_log, table, folder / "rejects-again", folder / "whole-log-again"
    ).drain()
    assert collect_sorted_rows(
        classify_merge_outcomes(before_df, table.read(with_revision=True))
    ) == [
        ("7", 1, None, "inserted"),
        ("kept", None, None, "kept"),
        ("red", 1, 9, "replaced"),
        ("same", 4, 4, "replaced"),
    ]
    rejected_df = read_parquet(folder / "rejects", REJECTED_UPDATES_SCHEMA)
    assert collect_sorted_rows(rejected_df) == [(2, b"{", "malformed", None)]


def test_last_loaded_log_wins_regardless_of_offsets(spark, folder, table):
    def publish_and_load(log_name, offset, total):
        log = FileLog(folder / log_name, UPDATE_LOG_SCHEMA)
        payload = b'{"palavra":"red","count":%d}' % total
        log.append(create_df(spark, UPDATE_LOG_SCHEMA, [(offset, 0, 0, payload)]))
        loader(
            log, table, folder / "rejects", folder / f"{log_name}-checkpoint"
        ).drain()
        return collect_as_dict(table.read())

    assert publish_and_load("old", 2**62, 3) == {"red": 3}
    assert publish_and_load("fresh", -(2**62), 99) == {"red": 99}
    assert publish_and_load("old", 2**62 + 1, 4) == {"red": 4}


def test_every_stage_processes_backdated_files_exactly_once(
    tmp_path, folder, landing, events, message_log, update_log, table
):
    stages = [
        create_ingest_job(
            (folder / "exports").make(), landing.folder, folder / "unfit", folder / "a"
        ),
        collector(events, message_log, folder / "unsent", folder / "b"),
        counter(message_log, update_log, folder / "c", start="earliest"),
        loader(update_log, table, folder / "rejects", folder / "d"),
    ]
    default_fields = {
        "channel_id": 1,
        "sent_at": START.isoformat(),
        "received_at": START.isoformat(),
    }
    for seq, age_days in enumerate([0, 30]):
        existing_paths = set(tmp_path.rglob("*"))
        mtime = time.time() - age_days * 86_400
        event = {"seq": seq, "message_id": seq, "content": "red", **default_fields}
        (tmp_path / f"exports/{seq}.jsonl").write_text(json.dumps(event))
        for stage in stages:
            for path in set(tmp_path.rglob("*")) - existing_paths:
                os.utime(path, (mtime, mtime))
            stage.drain()
    for stage in stages:
        stage.drain()
    assert collect_as_dict(table.read()) == {"red": 2}


def test_out_of_order_single_file_batches_match_sql_totals(
    spark, awkward_dir, folder, update_log, table
):
    def open_log_with_single_file_batches(name, schema):
        return FileLog(
            get_table_folder(spark, awkward_dir, name), schema, max_batch_bytes=1
        )

    counter(
        open_log_with_single_file_batches("message_log", MESSAGE_LOG_SCHEMA),
        update_log,
        folder / "a",
        "earliest",
    ).drain()
    assert update_log.read().select("batch_no").distinct().count() == 3
    assert_matches_sql(
        get_latest_totals(update_log.read()), COUNT_WORDS_STREAM_SQL, awkward_dir
    )
    loader(
        open_log_with_single_file_batches("update_log", UPDATE_LOG_SCHEMA),
        table,
        folder / "rejects",
        folder / "b",
    ).drain()
    assert_matches_sql(table.read(), LOAD_COUNT_TABLE_SQL, awkward_dir)


def test_live_cloud_catches_up_after_stage_and_pipeline_restarts(
    spark, folder, landing, events
):
    def ingest_and_read_cloud(pipeline, seq, content):
        landing.append(chat(spark, {"seq": seq, "content": content}))
        pipeline.catch_up()
        return collect_as_dict(pipeline.cloud().select("word", "metric"))

    with LiveCloudPipeline(events, folder / "home") as pipeline:
        assert ingest_and_read_cloud(pipeline, 1, "red blue") == {"red": 1, "blue": 1}
        pipeline.stop("counter")
        assert ingest_and_read_cloud(pipeline, 2, "red") == {"red": 1, "blue": 1}
        pipeline.start("counter")
        assert ingest_and_read_cloud(pipeline, 3, "red") == {"red": 3, "blue": 1}
    with LiveCloudPipeline(events, folder / "home") as restarted_pipeline:
        assert ingest_and_read_cloud(restarted_pipeline, 4, "blue") == {
            "red": 3,
            "blue": 2,
        }
    assert spark.streams.active == []


def test_stopping_one_deployment_does_not_affect_another(
    spark, folder, landing, events
):
    def create_pipeline(name):
        config = DeploymentConfig(
            store=f"{folder}/store", table=name, cloud=name, word_field=name
        )
        return LiveCloudPipeline(events, folder / name, setup=config)

    with create_pipeline("left") as left, create_pipeline("right") as right:
        left.stop()
        landing.append(chat(spark, {"seq": 1, "content": "red"}))
        right.catch_up()
        assert (left.cloud().count(), right.cloud().count()) == (0, 1)
        left.start()
        left.catch_up()
    assert read_payloads(left.update_log) == [b'{"left":"red","count":1}']
    assert collect_sorted_rows(left.store.read_family("")) == [
        ("left", "red", 1),
        ("right", "red", 1),
    ]


def test_counter_uses_rocksdb_state_store_without_changing_session_config(
    spark, folder, say, message_log, table
):
    say("red")
    job = create_table_counter_job(
        message_log, table, folder / "checkpoint", "earliest"
    )
    query = job.start(until_drained=True)
    query.awaitTermination()
    assert "rocksdbGetCount" in query.lastProgress["stateOperators"][0]["customMetrics"]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
