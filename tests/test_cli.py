"""End-to-end CLI tests using synthetic chat events."""

import json
import os
import signal
import threading
import time

import pytest

from tests.helpers import collect_sorted_rows
from tests.made_up_tables import START
from wordtide.cli import main

CONTENT_BY_AUTHOR = {"ana": "red blue red", "me": "blue blue blue", "bot": "red"}


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns the printed JSON rows."""

    def run_command(line, status=0):
        assert main(line.replace("~", str(tmp_path)).split()) == status
        return [
            json.loads(output_line)
            for output_line in capsys.readouterr().out.splitlines()
        ]

    return run_command


@pytest.fixture
def landed(run, tmp_path):
    defaults = {
        "channel_id": 1,
        "sent_at": START.isoformat(),
        "received_at": START.isoformat(),
    }
    events = [
        {
            "seq": seq,
            "message_id": seq,
            "author": author,
            "content": content,
            **defaults,
        }
        for seq, (author, content) in enumerate(CONTENT_BY_AUTHOR.items())
    ]
    (tmp_path / "exports").mkdir()
    for event in events:
        (tmp_path / f"exports/{event['seq']}.jsonl").write_text(json.dumps(event))
        run(
            "land --exports ~/exports --messages ~/chat --rejects ~/unfit --checkpoint ~/l --drain"
        )


def metrics(cloud):
    return [(row["word"], row["metric"]) for row in cloud]


def test_individual_stages_followed_by_recovery_commands(run, landed):
    run(
        "collect --messages ~/chat --message-log ~/log --unsent ~/unsent --checkpoint ~/a --drain"
    )
    run(
        "count --message-log ~/log --update-log ~/totals --checkpoint ~/b --start earliest --drain"
    )
    run(
        "load --update-log ~/totals --store ~/store --rejects ~/bad --checkpoint ~/c --drain"
    )
    run("set-up --store ~/store --wait-seconds 0")
    assert run("show-cloud --store ~/store") == [
        {"word": "blue", "place": 1, "metric": 4, "weight": 72.0},
        {"word": "red", "place": 2, "metric": 2, "weight": 18.0},
    ]

    run("republish --store ~/store --update-log ~/copy")
    run("compact-log --update-log ~/copy --output ~/short")
    run("recover --update-log ~/short --store ~/store --table words-recovered")
    run(
        "rebuild --messages ~/chat --store ~/store --table words-rebuilt --own-account me"
    )
    run("save-cloud --store ~/store --cloud repairs --prefix words- --metric sum")
    assert metrics(run("show-cloud --store ~/store --cloud repairs")) == [
        ("blue", 5),
        ("red", 5),
    ]


def test_pipeline_and_maintenance_commands_with_custom_config(
    spark, run, landed, tmp_path
):
    table_args = "--store ~/store --table mine"
    field_args = "--word-field term"
    log_args = "--message-log ~/log --update-log ~/totals"
    run(
        f"live --messages ~/chat --home ~/home {log_args} {table_args} {field_args} --drain"
    )
    run(f"recover --update-log ~/totals {table_args}", status=1)
    run(f"rebuild --messages ~/misspelled {table_args}", status=1)
    run(
        f"repair --update-log ~/totals --corrections ~/fixes --output ~/short {table_args} {field_args}"
    )
    run(f"recover --update-log ~/short {table_args} {field_args}")
    run(f"republish --update-log ~/copy {table_args} {field_args}")
    run(
        f"partition-log --update-log ~/copy --output ~/keyed --partitions 2 {field_args}"
    )
    load_command = (
        "load --update-log ~/keyed --keyed --rejects ~/r --checkpoint ~/c --drain"
    )
    run(f"{load_command} {table_args}-2 {field_args}")
    (tmp_path / "accounts.txt").write_text("me\n")
    run(f"erase --messages ~/chat --accounts ~/accounts.txt {table_args}")
    run("expire-log --message-log ~/log --snapshot ~/snapshot")
    assert metrics(run("show-cloud --store ~/store")) == [("blue", 5), ("red", 4)]
    assert run("top-words --messages ~/chat --size 1") == [
        {"word": "red", "place": 1, "total": 2}
    ]


def test_top_words_respects_own_account_and_size_options(run, landed):
    assert run("top-words --messages ~/chat --own-account me --size 1") == [
        {"word": "red", "place": 1, "total": 3}
    ]


def test_live_runs_all_stages_until_sigterm(spark, run, landed, tmp_path):
    def send_sigterm_after_first_commit():
        deadline = time.monotonic() + 120
        commit_file = tmp_path / "home/checkpoints/loader/commits/0"
        while not commit_file.exists() and time.monotonic() < deadline:
            time.sleep(0.1)
        if spark.streams.active:
            os.kill(os.getpid(), signal.SIGTERM)

    threading.Thread(target=send_sigterm_after_first_commit, daemon=True).start()
    run("live --messages ~/chat --home ~/home")
    assert spark.streams.active == []
    assert metrics(run("show-cloud --store ~/home/counts")) == [("blue", 4), ("red", 2)]


@pytest.mark.parametrize(
    "line",
    [
        "monitor-chat --kind hourly-counts --messages @chat_messages --output",
        "monitor-log --kind frequent-words --message-log @message_log --output",
        "count-into-table --message-log @message_log --start earliest --store",
        "watch-words --messages @chat_messages --word-lists @word_lists --channels @channels"
        " --output",
    ],
)
def test_auxiliary_streaming_commands_write_output(
    spark, run, awkward_dir, tmp_path, line
):
    args = [
        f"{awkward_dir}/{arg[1:]}.parquet" if arg[0] == "@" else arg
        for arg in line.split()
    ]
    run(f"{' '.join(args)} ~/output --checkpoint ~/checkpoint --drain")
    assert not spark.read.parquet(
        f"{tmp_path}/output", recursiveFileLookup=True
    ).isEmpty()


def test_compacts_and_exports_table_by_path(spark, run, landed, tmp_path, capsys):
    run("rebuild --messages ~/chat --store ~/store --own-account me")
    run("rebuild --messages ~/chat --store ~/store")
    run("compact-table --folder ~/store/words.table")
    run("export-table --folder ~/store/words.table --output ~/plain")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/plain")) == [
        ("blue", 4),
        ("red", 2),
    ]
    assert main(["list-superseded", "--folder", f"{tmp_path}/store/words.table"]) == 0
    (superseded_path,) = capsys.readouterr().out.splitlines()
    assert collect_sorted_rows(spark.read.parquet(superseded_path)) == [
        ("blue", 1),
        ("red", 3),
    ]


def test_named_query_does_not_overwrite_existing_output(
    spark, run, awkward_dir, tmp_path
):
    command = f"query --name chat_top_words --data-dir {awkward_dir} --output ~/result"
    run(command)
    run(command, status=1)
    assert len(collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result"))) == 50


def test_failures_return_nonzero_exit_code(run, tmp_path):
    (tmp_path / "log").mkdir()
    (tmp_path / "log/broken.parquet").write_text("deliberately not Parquet")
    run(
        "count --message-log ~/log --update-log ~/out --checkpoint ~/a --start earliest",
        status=1,
    )
    run("set-up --store ~/empty --wait-seconds 0", status=1)
    run("query --name unknown --data-dir ~", status=1)
