"""Tests for the tables and logs written by batch jobs, using synthetic, partly invalid input."""

import pytest

from tests.helpers import (
    collect_as_dict,
    counts,
    create_df,
    collect_sorted_rows,
    create_text_df,
)
from wordtide import maintenance
from wordtide.functions.update_format import UpdateFormat
from wordtide.operators.updates import REJECTED_UPDATES_SCHEMA, get_latest_totals
from wordtide.sources.count_store import CountStore
from wordtide.sources.landed import read_parquet, read_table
from wordtide.sources.logs import FileLog
from wordtide.sources.schemas import UPDATE_LOG_SCHEMA


@pytest.fixture
def records(spark, awkward_dir):
    return read_table(spark, awkward_dir, "update_log")


def test_rebuild_overwrites_existing_table(spark, folder):
    table = CountStore(folder).table()
    table.upsert(counts(spark, {"gone": 1, "red": 99}))
    maintenance.rebuild_table(create_text_df(spark, "red blue red"), table)
    assert collect_as_dict(table.read()) == {"red": 2, "blue": 1}


def test_log_compaction_preserves_totals_and_is_idempotent(records, folder):
    compacted_log = FileLog(folder / "once", UPDATE_LOG_SCHEMA)
    maintenance.compact_log(records, compacted_log)
    assert set(collect_sorted_rows(compacted_log.read())) < set(
        collect_sorted_rows(records)
    )
    assert collect_as_dict(get_latest_totals(compacted_log.read())) == collect_as_dict(
        get_latest_totals(records)
    )
    second_report_df = maintenance.compact_log(
        compacted_log.read(), FileLog(folder / "twice", UPDATE_LOG_SCHEMA)
    )
    assert set(collect_sorted_rows(second_report_df.select("n_dropped"))) == {(0,)}
    with pytest.raises(FileExistsError):
        maintenance.compact_log(records, compacted_log)


def test_republished_counts_override_earlier_updates(spark, folder):
    log = FileLog(folder, UPDATE_LOG_SCHEMA)
    maintenance.republish_counts(counts(spark, {"red": 9, "blue": 1}), log)
    maintenance.republish_counts(counts(spark, {"red": 2, "unknown": None}), log)
    assert collect_as_dict(get_latest_totals(log.read())) == {"red": 2, "blue": 1}


def test_invalid_updates_are_quarantined_with_payload_and_reason(records, folder):
    statuses = collect_as_dict(
        maintenance.quarantine_invalid_updates(records, folder).select(
            "log_offset", "status"
        )
    )
    assert collect_sorted_rows(read_parquet(folder, REJECTED_UPDATES_SCHEMA)) == [
        (offset, payload, statuses[offset], None)
        for offset, _, _, payload in collect_sorted_rows(records)
        if statuses[offset] != "ok"
    ]


def test_recovered_totals_are_written_to_count_table(records, folder):
    table = CountStore(folder).table("recovered")
    report_df = maintenance.recover_table(records, table)
    assert collect_as_dict(table.read()) == collect_as_dict(
        report_df.select("word", "recovered_total")
    )


def test_repair_publishes_only_corrections_and_requires_matching_word_field(
    spark, folder
):
    updates = [(500, 1, "red", 5), (501, 1, "blue", 2), (502, 2, "red", 1)]
    rows = [
        (offset, run, 0, f'{{"term":"{word}","count":{total}}}'.encode())
        for offset, run, word, total in updates
    ]
    records_df = create_df(spark, UPDATE_LOG_SCHEMA, rows)
    table = CountStore(folder).table()
    stored_totals = {"red": 1, "blue": 2, "other": 7}
    table.upsert(counts(spark, stored_totals).selectExpr("*", "502 AS revision"))

    def run_repair(log_name, update_format):
        log = FileLog(folder / log_name, UPDATE_LOG_SCHEMA)
        maintenance.repair_table(records_df, table, log, update_format)
        return collect_as_dict(get_latest_totals(log.read(), update_format))

    maintenance.recover_table(records_df, table)
    assert run_repair("wrong", UpdateFormat()) == {}
    assert collect_as_dict(table.read()) == stored_totals
    assert run_repair("first", UpdateFormat("term")) == {"red": 6}
    assert run_repair("again", UpdateFormat("term")) == {}
    assert collect_as_dict(table.read()) == stored_totals | {"red": 6}
