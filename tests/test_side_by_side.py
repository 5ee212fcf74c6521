"""Tests for scans and caching in deployments that share a chat source. Data is synthetic."""

import pytest

from tests.helpers import (
    chat,
    run_with_injected_failure,
    collect_sorted_rows,
    count_scanned_rows,
)
from tests.made_up_tables import START, write_tables
from wordtide.plans.counting import live_clouds_side_by_side
from wordtide.sources.landed import read_parquet, stream_parquet
from wordtide.sources.logs import FileLog
from wordtide.sources.schemas import CHAT_MESSAGES_SCHEMA, MESSAGE_LOG_SCHEMA
from wordtide.sources.segments import AppendTable
from wordtide.streaming.collector import UNSENT_MESSAGES_SCHEMA, collector


def test_each_deployment_scans_chat_messages_once(spark, tmp_path):
    n_messages, actual = 3000, []
    messages = [
        (
            seq,
            seq,
            seq % 2,
            "ana",
            False,
            "red" if seq % 3 else None,
            None,
            START,
            START,
        )
        for seq in range(n_messages)
    ]
    data_dir = write_tables(
        tmp_path, {"chat_messages": messages, "channels": [(1, 7, None, None)]}
    )
    n_scanned = count_scanned_rows(
        spark,
        lambda: actual.extend(
            collect_sorted_rows(live_clouds_side_by_side(spark, data_dir))
        ),
    )
    assert actual == [
        ("words*", "red", 1, 2000),
        ("words-other", "red", 1, 1000),
        ("words-servers", "red", 1, 1000),
    ]
    # Two scans of the chat table, plus one of the two thirds of rows written to the message logs.
    assert 2 * n_messages < n_scanned < 3 * n_messages


@pytest.mark.parametrize("after_writing", [False, True])
def test_cached_batches_are_written_exactly_once_and_unpersisted(
    spark, folder, after_writing
):
    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    landing = AppendTable((folder / "chat").make(), CHAT_MESSAGES_SCHEMA)
    events_df = stream_parquet(landing.folder, CHAT_MESSAGES_SCHEMA)
    initial_rdd_ids = get_cached_rdd_ids()
    log = FileLog(folder / "log", MESSAGE_LOG_SCHEMA)
    job = collector(
        events_df, log, folder / "unsent", folder / "checkpoint", cache_events=True
    )
    valid_event = {"seq": 1, "content": "red", "author": None}
    null_content_event = {"seq": 2, "content": None}
    landing.append(
        chat(
            spark,
            valid_event,
            valid_event,
            null_content_event,
            null_content_event,
            {"seq": 3, "content": ""},
        )
    )
    run_with_injected_failure(job, after_writing)
    landing.append(chat(spark, {"seq": 4, "content": None, "author": "bot"}))
    job.drain()
    assert collect_sorted_rows(log.read().select("payload")) == [
        (b"",),
        (b"red",),
        (b"red",),
    ]
    assert (
        collect_sorted_rows(read_parquet(folder / "unsent", UNSENT_MESSAGES_SCHEMA))
        == [(2, 2, "no_content")] * 2
    )
    assert get_cached_rdd_ids() <= initial_rdd_ids
