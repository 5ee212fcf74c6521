"""Queries that write, load, compact and analyze update logs."""

from pyspark.sql import DataFrame, SparkSession

from wordtide import maintenance
from wordtide.plans.sql_parts import UPDATES_CTE, top
from wordtide.reports import update_log
from wordtide.sources.count_store import CountStore
from wordtide.sources.landed import read_table
from wordtide.sources.logs import FileLog, PartitionedFileLog, open_landed_log
from wordtide.sources.schemas import MIGRATED_UPDATE_LOG_SCHEMA, UPDATE_LOG_SCHEMA
from wordtide.sources.scratch import create_workspace
from wordtide.streaming.loader import loader


def load_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the update log through the loader into a new count table and return the table."""
    workspace = create_workspace(spark)
    table = CountStore(workspace / "counts").table()
    log = open_landed_log(spark, data_dir, "update_log")
    loader(log, table, workspace / "rejects", workspace / "checkpoint").drain()
    return table.read()


LOAD_COUNT_TABLE_SQL = f"""
WITH {UPDATES_CTE}
SELECT word, arg_max(total, log_offset) AS total FROM updates GROUP BY word
"""


def encode_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every stored total to a new update log and return the JSON payloads."""
    log = FileLog(create_workspace(spark), UPDATE_LOG_SCHEMA)
    published = maintenance.republish_counts(
        read_table(spark, data_dir, "stored_counts"), log
    )
    return published.drop("total")


ENCODE_COUNT_UPDATES_SQL = """
SELECT table_name, word, to_json({'palavra': word, 'count': total})::VARCHAR AS payload
FROM stored_counts WHERE total IS NOT NULL
"""


def parse_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each update's word and total or rejection reason, and quarantine invalid records."""
    return maintenance.quarantine_invalid_updates(
        read_table(spark, data_dir, "update_log"), create_workspace(spark)
    )


PARSE_COUNT_UPDATES_SQL = f"""
WITH {UPDATES_CTE}
SELECT log_offset, status, updates.word, updates.total
FROM update_records LEFT JOIN updates USING (log_offset)
"""


def update_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in update records to detect schema drift."""
    return update_log.profile_json_fields(read_table(spark, data_dir, "update_log"))


UPDATE_FIELD_CENSUS_SQL = f"""
WITH {UPDATES_CTE}
SELECT name AS field_name,
       CASE left(source, 1) WHEN '"' THEN 'string' WHEN '{{' THEN 'object' WHEN '[' THEN 'array'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null'
            ELSE 'number' END AS json_type,
       count(*) AS n_records, min(log_offset) AS first_offset
FROM update_fields GROUP BY ALL
"""


def compact_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each word's latest valid record to a new log and report how many it supersedes."""
    target = FileLog(create_workspace(spark), UPDATE_LOG_SCHEMA)
    return maintenance.compact_log(read_table(spark, data_dir, "update_log"), target)


COMPACT_UPDATE_LOG_SQL = f"""
WITH {UPDATES_CTE}
SELECT word, total, log_offset, run_no, batch_no, count(*) OVER (PARTITION BY word) - 1 AS n_dropped
FROM updates QUALIFY log_offset = max(log_offset) OVER (PARTITION BY word)
"""


def partition_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the log to eight partitions keyed by word; return each record's partition and offset."""
    target = PartitionedFileLog(
        create_workspace(spark), MIGRATED_UPDATE_LOG_SCHEMA, n_partitions=8
    )
    maintenance.partition_log(read_table(spark, data_dir, "update_log"), target)
    return target.read().selectExpr(
        "source_offset AS log_offset",
        "key AS record_key",
        "partition_no",
        "log_offset AS partition_offset",
        "bigint(octet_length(payload)) AS n_bytes",
    )


def count_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates that decrease a total, classified as counter resets or out-of-order records."""
    return update_log.find_count_regressions(read_table(spark, data_dir, "update_log"))


COUNT_REGRESSIONS_SQL = f"""
WITH {UPDATES_CTE}
SELECT log_offset, word, total, lag(total) OVER history AS previous_total,
       CASE WHEN run_no = lag(run_no) OVER history THEN 'out_of_order' ELSE 'new_run' END AS cause
FROM updates WINDOW history AS (PARTITION BY word ORDER BY log_offset)
QUALIFY total < previous_total
"""


def recover_totals_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each word's per-run maximum totals into a count table and flag stale words."""
    table = CountStore(create_workspace(spark)).table()
    return maintenance.recover_table(read_table(spark, data_dir, "update_log"), table)


RECOVER_TOTALS_ACROSS_RUNS_SQL = f"""
WITH {UPDATES_CTE},
per_run AS (SELECT word, run_no, max(total) AS highest FROM updates GROUP BY ALL),
newest AS (SELECT word, arg_max(total, log_offset) AS last_total FROM updates GROUP BY word)
SELECT word, last_total, sum(highest)::BIGINT AS recovered_total, count(*) AS n_runs,
       max(run_no) <> (SELECT max(run_no) FROM update_log) AS stale
FROM per_run JOIN newest USING (word) GROUP BY word, last_total
"""


def update_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert running totals to per-batch increments that can safely be summed."""
    return update_log.compute_increments(read_table(spark, data_dir, "update_log"))


UPDATE_INCREMENTS_SQL = f"""
WITH {UPDATES_CTE}
SELECT *, total - lag(total, 1, 0) OVER (PARTITION BY run_no, word ORDER BY batch_no) AS added
FROM (SELECT run_no, batch_no, word, max(total) AS total FROM updates GROUP BY ALL)
"""


def cloud_at_run_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top words as of the end of each counter run."""
    return update_log.build_clouds_at_run_ends(
        read_table(spark, data_dir, "update_log")
    )


CLOUD_AT_RUN_END_SQL = f"""
WITH {UPDATES_CTE},
runs AS (SELECT run_no, max(log_offset) AS last_offset FROM update_log GROUP BY run_no),
standings AS (
    SELECT runs.run_no, word, arg_max(total, log_offset) AS total,
           arg_max(updates.run_no, log_offset) <> runs.run_no AS stale
    FROM runs JOIN updates ON log_offset <= last_offset GROUP BY runs.run_no, word),
{top("standings", by="run_no")}
SELECT run_no, word, place, total, stale FROM top
"""


def update_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, batches, rejects, replays and distinct words per counter run."""
    return update_log.summarize_run_health(read_table(spark, data_dir, "update_log"))


UPDATE_LOG_HEALTH_SQL = f"""
WITH {UPDATES_CTE}
SELECT run_no, count(*) AS n_records, count(DISTINCT batch_no) AS n_batches,
       count(*) FILTER (status <> 'ok') AS n_rejected,
       count(*) FILTER (status = 'ok')
           - count(DISTINCT (batch_no, word, total)) FILTER (status = 'ok') AS n_replayed,
       count(DISTINCT word) FILTER (status = 'ok') AS n_words
FROM update_records GROUP BY run_no
"""
