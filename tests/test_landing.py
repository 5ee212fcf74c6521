"""Tests for scan counts and invalid-line handling in export ingestion. All lines are synthetic."""

import json

import pytest

from tests.helpers import (
    run_with_injected_failure,
    collect_sorted_rows,
    count_scanned_rows,
)
from tests.made_up_tables import START
from wordtide.sources.chat_export import (
    REJECTED_LINES_SCHEMA,
    ingest_export,
    ingest_lines,
)
from wordtide.sources.landed import read_parquet
from wordtide.sources.schemas import CHAT_MESSAGES_SCHEMA
from wordtide.streaming.lander import create_ingest_job


def line(seq, content="red"):
    timestamps = {"sent_at": START.isoformat(), "received_at": START.isoformat()}
    return json.dumps(
        {"seq": seq, "message_id": 1, "channel_id": 1, "content": content, **timestamps}
    )


@pytest.fixture
def export(folder, tmp_path):
    def write_export(*files):
        exports_dir = (folder / "exports").make()
        for i, lines in enumerate(files):
            (tmp_path / f"exports/{i}.jsonl").write_text("\n".join(lines))
        return exports_dir

    return write_export


@pytest.mark.parametrize(
    ("last_line", "n_passes"), [(line(99), 1), ("{", 2)], ids=["fit", "unfit"]
)
def test_export_is_rescanned_only_to_write_rejects(
    spark, folder, export, last_line, n_passes
):
    dirs = (
        export([*map(line, range(99)), last_line]),
        folder / "messages",
        folder / "rejects",
    )
    assert count_scanned_rows(spark, lambda: ingest_export(*dirs)) == 100 * n_passes
    assert (folder / "rejects").exists() == (n_passes == 2)


@pytest.mark.parametrize("files", [[], [[]], [["", "  "]]])
def test_empty_export_ingests_no_rows(folder, export, files):
    assert (
        ingest_export(export(*files), folder / "messages", folder / "rejects").count()
        == 0
    )
    assert not (folder / "rejects").exists()


def test_retry_writes_missing_rejects_without_duplicating_messages(
    spark, folder, export
):
    lines_df = spark.read.text(export([line(1), "{"]).path)
    ingest_lines(lines_df, folder / "messages", folder / "lost-rejects", token="batch")
    ingest_lines(lines_df, folder / "messages", folder / "rejects", token="batch")
    assert read_parquet(folder / "messages", CHAT_MESSAGES_SCHEMA).count() == 1
    assert collect_sorted_rows(
        read_parquet(folder / "rejects", REJECTED_LINES_SCHEMA)
    ) == [(b"{", "malformed")]


@pytest.mark.parametrize("landed", [[], [(1, ""), (2, None), (2, None)]])
def test_ingest_job_preserves_duplicates_nulls_and_rejects_after_crash(
    folder, export, landed
):
    exports_dir = export([line(*event) for event in landed], [line(None), "{", "{"])
    job = create_ingest_job(
        exports_dir, folder / "messages", folder / "rejects", folder / "checkpoint"
    )
    run_with_injected_failure(job, after_writing=True)
    job.drain()
    messages_df = read_parquet(folder / "messages", CHAT_MESSAGES_SCHEMA)
    assert collect_sorted_rows(messages_df.select("seq", "content")) == landed
    expected_rejects = [
        (b"{", "malformed"),
        (b"{", "malformed"),
        (line(None).encode(), "missing_field"),
    ]
    assert (
        collect_sorted_rows(read_parquet(folder / "rejects", REJECTED_LINES_SCHEMA))
        == expected_rejects
    )
