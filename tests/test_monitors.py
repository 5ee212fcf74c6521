"""Tests that windows, sessions and alerts are unaffected by micro-batch boundaries and crashes.

All chat data is synthetic. In the edge-case tables, arrival order is largely unrelated to
event time, so many rows arrive days late.
"""

import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.helpers import (
    LARGE_TABLE_CONF,
    collect_as_dict,
    assert_matches_sql,
    chat,
    run_with_injected_failure,
    executed_plan,
    create_df,
    collect_sorted_rows,
    count_shuffled_rows,
    settings,
)
from tests.made_up_tables import at
from wordtide.operators.counting import count_words, get_word_list
from wordtide.operators.messages import decode_messages, drop_own_messages
from wordtide.plans import monitors
from wordtide.plans.inputs import read_message_log_texts
from wordtide.sources.landed import read_table, stream_parquet
from wordtide.sources.period_counts import PeriodCounts
from wordtide.sources.schemas import (
    CHAT_MESSAGES_SCHEMA,
    TIMESTAMP,
    STRING,
    build_schema,
)
from wordtide.sources.segments import AppendTable
from wordtide.streaming import alerts, sessions, summaries, windows
from wordtide.streaming.job import StreamJob
from wordtide.streaming.replay import Replay


class FaultInjectingJob:
    """Job wrapper that fails once per batch, just after the write, then restarts the job."""

    def __init__(self, job):
        self.job = job

    def drain(self):
        run_with_injected_failure(self.job, after_writing=True)
        self.job.drain()


@pytest.fixture
def chat_replay(spark, awkward_dir, folder):
    return Replay(
        read_table(spark, awkward_dir, "chat_messages"), "seq", folder / "replay", 4
    )


@pytest.fixture
def log_replay(spark, awkward_dir, folder):
    return Replay(
        read_table(spark, awkward_dir, "message_log"),
        "log_offset",
        folder / "replay",
        3,
    )


@pytest.mark.parametrize(
    ("open_table", "job", "sql"),
    [
        (
            windows.hourly_counts_table,
            windows.hourly_counter,
            monitors.STREAM_HOURLY_COUNTS_SQL,
        ),
        (
            sessions.sessions_table,
            sessions.channel_sessions,
            monitors.STREAM_CHANNEL_SESSIONS_SQL,
        ),
    ],
    ids=["hourly counts", "sessions"],
)
def test_chat_monitors_match_sql_across_batches(
    awkward_dir, folder, chat_replay, open_table, job, sql
):
    table = open_table(folder / "output")
    messages_df = drop_own_messages(chat_replay.stream())
    chat_replay.run(FaultInjectingJob(job(messages_df, table, folder / "checkpoint")))
    assert_matches_sql(table.read(), sql, awkward_dir)


@pytest.mark.parametrize(
    ("open_table", "job", "sql"),
    [
        (
            windows.sliding_clouds_table,
            windows.sliding_clouds,
            monitors.STREAM_SLIDING_CLOUD_SQL,
        ),
        (
            sessions.spells_table,
            sessions.word_spells,
            monitors.STREAM_EXPIRING_COUNTS_SQL,
        ),
        (
            alerts.milestones_table,
            alerts.word_milestones,
            monitors.STREAM_WORD_MILESTONES_SQL,
        ),
    ],
    ids=["sliding clouds", "spells", "milestones"],
)
def test_log_monitors_match_sql_across_batches(
    awkward_dir, folder, log_replay, open_table, job, sql
):
    table = open_table(folder / "output")
    texts_df = decode_messages(log_replay.stream())
    log_replay.run(FaultInjectingJob(job(texts_df, table, folder / "checkpoint")))
    assert_matches_sql(table.read(), sql, awkward_dir)


def test_state_is_correct_when_batch_is_recomputed_after_cache_loss(
    awkward_dir, folder, log_replay, monkeypatch
):
    texts_df = decode_messages(log_replay.stream())
    monkeypatch.setattr(type(texts_df), "persist", lambda df: df)
    milestones_table = alerts.milestones_table(folder / "milestones")
    log_replay.run(
        alerts.word_milestones(texts_df, milestones_table, folder / "checkpoint")
    )
    assert_matches_sql(
        milestones_table.read(), monitors.STREAM_WORD_MILESTONES_SQL, awkward_dir
    )


def test_alerts_are_emitted_exactly_once_across_batches(
    spark, awkward_dir, folder, chat_replay
):
    alerts_table = alerts.open_alerts_table(folder / "alerts")
    job = alerts.create_watched_word_alerts_job(
        drop_own_messages(chat_replay.stream()),
        get_word_list(read_table(spark, awkward_dir, "word_lists"), "watched"),
        read_table(spark, awkward_dir, "channels"),
        alerts_table,
        folder / "checkpoint",
    )
    chat_replay.run(FaultInjectingJob(job))
    assert_matches_sql(
        alerts_table.read(), monitors.STREAM_WATCHED_WORDS_SQL, awkward_dir
    )


def test_hits_are_counted_per_delivery(spark):
    messages_df = chat(
        spark, {"seq": 7, "content": "red Red red blue,"}, {"seq": 8, "content": None}
    )
    watchlist_df = create_df(spark, "word string", [("red",), ("blue",)])
    assert collect_sorted_rows(
        alerts.find_watched_word_hits(messages_df, watchlist_df)
    ) == [(7, "red", 7, 2, 1)]


def test_large_watchlist_join_avoids_array_shuffle_and_hot_key_skew(spark):
    id_exprs = [f"id AS {name}" for name in ("seq", "message_id", "channel_id")]
    messages_df = spark.range(8000).selectExpr(*id_exprs, "'w7 other w7' AS content")
    watchlist_df = spark.range(11_000).selectExpr("concat('w', id) AS word")
    with settings(spark, {**LARGE_TABLE_CONF, "spark.sql.shuffle.partitions": "16"}):
        hits_df = alerts.find_watched_word_hits(messages_df, watchlist_df)
        plan = executed_plan(hits_df)
        hits_by_partition = collect_as_dict(
            hits_df.groupBy(spark_partition_id()).sum("n_hits")
        )
    assert "Broadcast" not in plan and not re.search(
        r"Project \[.*(content|words)#\d+[,\]]", plan
    )
    assert (
        sum(hits_by_partition.values()) == 16_000
        and max(hits_by_partition.values()) < 16_000 / 3
    )


@pytest.fixture
def counts_read(monkeypatch):
    """Record the row count of each ``PeriodCounts.read`` call and assert period filter pushdown."""
    row_counts, original_read = [], PeriodCounts.read

    def read_spy(self, periods):
        df = original_read(self, periods)
        row_counts.append(df.count())
        assert re.search(r"PushedFilters: \[.*period", executed_plan(df))
        return df

    monkeypatch.setattr(PeriodCounts, "read", read_spy)
    return row_counts


def test_continuously_active_channel_does_not_reload_closed_sessions(
    spark, folder, counts_read
):
    landing_table = AppendTable((folder / "chat").make(), CHAT_MESSAGES_SCHEMA)
    table = sessions.sessions_table(folder / "sessions")
    job = sessions.channel_sessions(
        landing_table.stream(0), table, folder / "checkpoint"
    )
    for hour in range(4):
        long_session_rows = [(1, minute, "again") for minute in (0, 20, 40)]
        short_session_rows = [
            (100 * hour + n, 40, "one two three") for n in range(2, 52)
        ]
        messages = (
            {
                "seq": 0,
                "channel_id": channel_id,
                "sent_at": at(hours=hour, minutes=minute),
                "content": content,
            }
            for channel_id, minute, content in long_session_rows + short_session_rows
        )
        landing_table.append(chat(spark, *messages))
        job.drain()
    assert counts_read == [151, 152, 153, 154]
    assert table.read().filter("channel_id = 1").first()[3:] == (12, 12, "again")


def test_session_words_are_shuffled_once_for_counting_and_once_for_ranking(
    spark, folder
):
    # Half of the messages form one session in channel 0; each of the rest is its own session.
    messages = [
        {
            "seq": n,
            "channel_id": n * (n % 2),
            "sent_at": at(minutes=n),
            "content": " ".join([*(f"w{n}-{k}" for k in range(49)), "yes"]),
        }
        for n in range(200)
    ]
    landing_table = AppendTable((folder / "chat").make(), CHAT_MESSAGES_SCHEMA)
    landing_table.append(chat(spark, *messages))
    table = sessions.sessions_table(folder / "sessions")
    job = sessions.channel_sessions(
        landing_table.stream(0), table, folder / "checkpoint"
    )
    assert count_shuffled_rows(spark, job.drain) < 2.5 * 200 * 50
    top_words = collect_as_dict(table.read().select("channel_id", "top_word"))
    assert top_words == {0: "yes", **{n: f"w{n}-0" for n in range(1, 200, 2)}}


def test_new_session_words_are_counted_and_ranked_without_shuffle(spark, folder):
    shared_text = " ".join(f"w{k}" for k in range(500))
    messages = [
        {"seq": n, "channel_id": n, "content": f"{shared_text} w{n}"} for n in range(20)
    ] * 2
    landing_table = AppendTable((folder / "chat").make(), CHAT_MESSAGES_SCHEMA)
    landing_table.append(chat(spark, *messages))
    table = sessions.sessions_table(folder / "sessions")
    job = sessions.channel_sessions(
        landing_table.stream(0), table, folder / "checkpoint"
    )
    assert count_shuffled_rows(spark, job.drain) < 0.1 * 20 * 500
    assert collect_as_dict(table.read().select("channel_id", "top_word")) == {
        n: f"w{n}" for n in range(20)
    }


def test_sessions_are_correct_when_split_into_chunks(
    awkward_dir, folder, chat_replay, monkeypatch
):
    monkeypatch.setattr(sessions, "_WORDS_PER_PART", 8)
    monkeypatch.setattr(sessions, "_PARTS_PER_TASK", 10_000)
    table = sessions.sessions_table(folder / "sessions")
    messages_df = drop_own_messages(chat_replay.stream())
    chat_replay.run(
        sessions.channel_sessions(messages_df, table, folder / "checkpoint")
    )
    assert_matches_sql(table.read(), monitors.STREAM_CHANNEL_SESSIONS_SQL, awkward_dir)


def test_sliding_clouds_count_per_pane_and_read_only_affected_windows(
    spark, folder, counts_read
):
    landing_table = AppendTable(
        (folder / "log").make(), build_schema(logged_at=TIMESTAMP, content=STRING)
    )
    table = windows.sliding_clouds_table(folder / "clouds")
    options = {
        "length": timedelta(minutes=30),
        "step": timedelta(minutes=20),
        "size": 1,
    }
    job = windows.sliding_clouds(
        landing_table.stream(0), table, folder / "checkpoint", **options
    )
    for minute, content in [(5, "red red blue"), (615, "far"), (25, "blue blue")]:
        landing_table.append(
            create_df(spark, landing_table.schema, [(at(minutes=minute), content)])
        )
        job.drain()
    assert counts_read == [2, 1, 3]
    top_words = [(-20, "red", 2), (0, "blue", 3), (20, "blue", 2), (600, "far", 1)]
    assert collect_sorted_rows(table.read()) == [
        (at(minutes=start), word, 1, total) for start, word, total in top_words
    ]


def test_summary_below_capacity_is_exact_across_batches(
    spark, awkward_dir, folder, log_replay
):
    table = summaries.summary_table(folder / "summary")
    job = summaries.frequent_words(
        decode_messages(log_replay.stream()), table, folder / "state"
    )
    log_replay.run(FaultInjectingJob(job))
    exact_counts = collect_as_dict(
        count_words(read_message_log_texts(spark, awkward_dir))
    )
    assert collect_as_dict(table.read()) == {
        **exact_counts,
        None: sum(exact_counts.values()),
    }


def test_sessions_are_correct_after_table_compaction(spark, awkward_dir, folder):
    replay = Replay(
        read_table(spark, awkward_dir, "chat_messages"), "seq", folder / "replay", 13
    )
    table = sessions.sessions_table(folder / "sessions")
    replay.run(
        sessions.channel_sessions(
            drop_own_messages(replay.stream()), table, folder / "state"
        )
    )
    assert table.segments.superseded() != []
    assert_matches_sql(table.read(), monitors.STREAM_CHANNEL_SESSIONS_SQL, awkward_dir)


def test_late_record_merges_two_word_sessions(spark, folder):
    landing_table = AppendTable(
        (folder / "log").make(), build_schema(logged_at=TIMESTAMP, content=STRING)
    )
    table = sessions.spells_table(folder / "spells")
    texts_df = stream_parquet(landing_table.folder, landing_table.schema)
    job = sessions.word_spells(texts_df, table, folder / "checkpoint")
    landing_table.append(
        create_df(
            spark, landing_table.schema, [(at(days=0), "red"), (at(days=2), "red red")]
        )
    )
    job.drain()
    assert collect_sorted_rows(sessions.filter_closed_word_sessions(table.read())) == [
        ("red", at(days=0), at(days=0), 1)
    ]
    landing_table.append(create_df(spark, landing_table.schema, [(at(days=1), "red")]))
    job.drain()
    assert collect_sorted_rows(table.read()) == [("red", at(days=0), at(days=2), 4)]


def test_watermark_bounds_state_and_drops_late_events(spark, folder):
    landing_table = AppendTable((folder / "chat").make(), CHAT_MESSAGES_SCHEMA)
    table = windows.hourly_counts_table(folder / "counts")
    events_df = stream_parquet(landing_table.folder, CHAT_MESSAGES_SCHEMA)
    job = windows.hourly_counter(
        events_df, table, folder / "checkpoint", max_delay="1 day"
    )
    for seq, (day, word) in enumerate([(0, "old"), (5, "new"), (1, "late")]):
        landing_table.append(
            chat(spark, {"seq": seq, "content": word, "sent_at": at(days=day)})
        )
        job.drain()
    assert collect_as_dict(table.read().select("word", "total")) == {"old": 1, "new": 1}


def test_replay_preserves_order_and_resumes_after_failure(spark, folder):
    df = spark.range(2**60, 2**60 + 120).repartition(5)
    batches = []

    def record_batch(batch_df, batch):
        batches.append(collect_sorted_rows(batch_df))
        if len(batches) == 2:
            raise OSError("made-up outage")

    def run_replay():
        replay = Replay(df, "id", folder / "replay", n_ranges=12)
        replay.run(StreamJob(replay.stream(), record_batch, folder / "checkpoint"))

    with pytest.raises(Exception, match="made-up outage"):
        run_replay()
    run_replay()
    assert batches.pop(1) == batches[1]
    assert len(batches) == 12
    assert [row for batch in batches for row in batch] == collect_sorted_rows(df)
