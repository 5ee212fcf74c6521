"""Tests for record expiry and account erasure, including failure recovery. Data is synthetic."""

from unittest.mock import patch

import pytest

from tests.helpers import collect_as_dict, chat, create_df, collect_sorted_rows
from tests.made_up_tables import at
from wordtide import maintenance, retention
from wordtide.operators.messages import drop_own_messages
from wordtide.sources.count_store import CountStore
from wordtide.sources.keyed_table import KeyedTable
from wordtide.sources.logs import FileLog
from wordtide.sources.schemas import CHAT_MESSAGES_SCHEMA, MESSAGE_LOG_SCHEMA
from wordtide.sources.segments import AppendTable
from wordtide.streaming.job import StreamJob


def inject_failure(target, method_name, after_call=False):
    """Patch a method to raise ``OSError``, optionally after calling the original."""
    original_method = getattr(target, method_name)

    def fail(*args, **kwargs):
        if after_call:
            original_method(*args, **kwargs)
        raise OSError("made-up outage")

    return patch.object(target, method_name, fail)


def test_expired_records_are_snapshotted_exactly_once(spark, folder):
    def append_records(*records):
        log.append(
            create_df(
                spark,
                MESSAGE_LOG_SCHEMA,
                [(offset, text, at(days=day)) for offset, text, day in records],
            )
        )

    log = FileLog(folder / "log", MESSAGE_LOG_SCHEMA)
    snapshot = CountStore(folder).table()
    retention.expire_records(log, snapshot)
    append_records((1, b"red red", 0), (2, None, 0))
    append_records((3, b"red", 1), (4, b"late", 0), (5, b"blue", 8))
    with inject_failure(FileLog, "truncate"), pytest.raises(OSError):
        retention.expire_records(log, snapshot)
    for _ in range(2):
        totals_df = retention.rebuild_totals(log, snapshot)
        assert collect_sorted_rows(totals_df) == [
            ("blue", 0, 1),
            ("late", 0, 1),
            ("red", 2, 1),
        ]
        retention.expire_records(log, snapshot)
    assert collect_as_dict(log.read().drop("logged_at")) == {
        3: b"red",
        4: b"late",
        5: b"blue",
    }
    assert [segment.number for segment in log.expired()] == [0]
    append_records((6, b"red", 10))
    retention.expire_records(log, snapshot)
    assert collect_as_dict(snapshot.read()) == {"red": 3, "late": 1}
    assert retention.get_snapshot_cutoff(snapshot) == log.first_offset() == 5


@pytest.fixture
def messages(spark, folder):
    rows = [
        ("spam", True, "buy red"),
        ("spam", False, "buy"),
        ("Spam", False, "red"),
        (None, True, "blue"),
        ("bot", True, "blue"),
    ]
    records = (
        dict(zip(("author", "from_bot", "content"), row, strict=True)) for row in rows
    )
    table = AppendTable(folder / "chat", CHAT_MESSAGES_SCHEMA)
    table.append(chat(spark, *({"seq": seq, **row} for seq, row in enumerate(records))))
    return table


@pytest.mark.parametrize(
    "failure",
    [(AppendTable, "rewrite"), (KeyedTable, "upsert"), (KeyedTable, "upsert", True)],
)
def test_erasure_decrements_counts_exactly_once_after_failure(
    folder, messages, failure
):
    def erase_bot_messages():
        retention.erase_messages(
            retention.find_bot_accounts(messages.read()), messages, table
        )

    table = CountStore(folder).table()
    maintenance.rebuild_table(drop_own_messages(messages.read()), table)
    with inject_failure(*failure), pytest.raises(OSError):
        erase_bot_messages()
    for _ in range(2):
        erase_bot_messages()
        assert collect_as_dict(table.read()) == {"red": 1, "blue": 1}
        assert collect_sorted_rows(messages.read().select("author")) == [
            ("Spam",),
            (None,),
        ]


def test_rewrite_emits_no_duplicates_and_new_streams_skip_erased_rows(
    spark, folder, messages
):
    def consume_seqs(checkpoint, position):
        consumed_rows = []
        events_df = messages.stream(position).select("seq")
        StreamJob(
            events_df,
            lambda batch_df, _: consumed_rows.extend(collect_sorted_rows(batch_df)),
            folder / checkpoint,
        ).drain()
        return [seq for (seq,) in consumed_rows]

    start_position = messages.position()
    assert consume_seqs("old", start_position) == [0, 1, 2, 3, 4]
    messages.rewrite(messages.read().filter("seq > 2"), "test")
    messages.append(chat(spark, {"seq": 5, "content": "new"}))
    assert consume_seqs("old", start_position) == [5]
    assert consume_seqs("new", messages.position()) == [3, 4, 5]
