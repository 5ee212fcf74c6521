"""CLI commands: each takes a SparkSession and plain arguments such as paths and names.

A log is a directory or ``kafka://<servers>/<topic>``. Streaming commands run until they are stopped
or, with ``drain``, until all input available at startup has been processed.
"""

import json
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from wordtide import dashboards, maintenance, retention
from wordtide.dashboards import MAIN_CLOUD, CloudDefinition, CloudRegistry
from wordtide.functions.update_format import DEFAULT_FORMAT, UpdateFormat
from wordtide.operators.counting import get_word_list
from wordtide.operators.messages import OWN_ACCOUNT, decode_messages, drop_own_messages
from wordtide.operators.ranking import CLOUD_SIZE
from wordtide.plans.catalog import discover_queries
from wordtide.reports import clouds
from wordtide.sources import schemas
from wordtide.sources.count_store import MAIN_TABLE, CountStore
from wordtide.sources.folder import Folder
from wordtide.sources.keyed_table import KeyedTable
from wordtide.sources.landed import MAX_BATCH_BYTES, read_parquet
from wordtide.sources.logs import (
    FileLog,
    PartitionedFileLog,
    StartPosition,
    open_log,
    open_ordered_log,
)
from wordtide.sources.segments import AppendTable, SegmentStore
from wordtide.streaming import alerts, sessions, summaries, windows
from wordtide.streaming.collector import collector
from wordtide.streaming.counter import counter, create_table_counter_job
from wordtide.streaming.job import (
    StreamJob,
    get_or_init_checkpoint_value,
    run_until_stopped,
)
from wordtide.streaming.lander import create_ingest_job
from wordtide.streaming.live import DeploymentConfig, LiveCloudPipeline
from wordtide.streaming.loader import loader

# Without a trigger interval, an idle stream would list its directory a hundred times a second.
_BATCH_INTERVAL = "1 second"

# Monitor name -> (function that opens its output table, factory for the job that updates it).
_CHAT_MONITORS = {
    "hourly-counts": (windows.hourly_counts_table, windows.hourly_counter),
    "sessions": (sessions.sessions_table, sessions.channel_sessions),
}
_LOG_MONITORS = {
    "sliding-clouds": (windows.sliding_clouds_table, windows.sliding_clouds),
    "spells": (sessions.spells_table, sessions.word_spells),
    "milestones": (alerts.milestones_table, alerts.word_milestones),
    "frequent-words": (summaries.summary_table, summaries.frequent_words),
}


def land(
    spark: SparkSession,
    exports: str,
    messages: str,
    rejects: str,
    checkpoint: str,
    drain: bool = False,
) -> None:
    """Stream JSON-lines files of chat events into a message table."""
    _run(
        create_ingest_job(
            *(Folder(spark, path) for path in (exports, messages, rejects, checkpoint))
        ),
        drain,
    )


def collect(
    spark: SparkSession,
    messages: str,
    message_log: str,
    unsent: str,
    checkpoint: str,
    own_account: str = OWN_ACCOUNT,
    each_message_once: bool = False,
    drain: bool = False,
) -> None:
    """Stream chat message bodies to a message log."""
    job = collector(
        _stream_chat(spark, messages, checkpoint, in_order=each_message_once),
        open_log(spark, message_log, schemas.MESSAGE_LOG_SCHEMA),
        Folder(spark, unsent),
        Folder(spark, checkpoint),
        own_account,
        each_message_once,
    )
    _run(job, drain)


def count(
    spark: SparkSession,
    message_log: str,
    update_log: str,
    checkpoint: str,
    start: StartPosition = "latest",
    word_field: str = DEFAULT_FORMAT.word_field,
    drain: bool = False,
) -> None:
    """Stream a message log's running word totals to an update log."""
    source = open_log(spark, message_log, schemas.MESSAGE_LOG_SCHEMA)
    sink = open_log(spark, update_log, schemas.UPDATE_LOG_SCHEMA)
    _run(
        counter(
            source, sink, Folder(spark, checkpoint), start, UpdateFormat(word_field)
        ),
        drain,
    )


def load(
    spark: SparkSession,
    update_log: str,
    store: str,
    rejects: str,
    checkpoint: str,
    table: str = MAIN_TABLE,
    word_field: str = DEFAULT_FORMAT.word_field,
    keyed: bool = False,
    drain: bool = False,
) -> None:
    """Stream an update log into a count table."""
    job = loader(
        open_log(spark, update_log, schemas.UPDATE_LOG_SCHEMA),
        _open_store(spark, store).table(table),
        Folder(spark, rejects),
        Folder(spark, checkpoint),
        UpdateFormat(word_field),
        keyed,
    )
    _run(job, drain)


def count_into_table(
    spark: SparkSession,
    message_log: str,
    store: str,
    checkpoint: str,
    table: str = MAIN_TABLE,
    start: StartPosition = "latest",
    from_stored_totals: bool = False,
    drain: bool = False,
) -> None:
    """Stream a message log's running word totals directly into a count table."""
    source = open_log(spark, message_log, schemas.MESSAGE_LOG_SCHEMA)
    sink = _open_store(spark, store).table(table)
    _run(
        create_table_counter_job(
            source, sink, Folder(spark, checkpoint), start, from_stored_totals
        ),
        drain,
    )


def live(
    spark: SparkSession,
    messages: str,
    home: str,
    own_account: str = OWN_ACCOUNT,
    message_log: str | None = None,
    update_log: str | None = None,
    store: str | None = None,
    checkpoint: str | None = None,
    table: str = MAIN_TABLE,
    cloud: str = MAIN_CLOUD,
    word_field: str = DEFAULT_FORMAT.word_field,
    drain: bool = False,
) -> None:
    """Run the collector, counter and loader together.

    Omitted paths default to subdirectories of HOME: message-log, update-log, counts and checkpoints.
    """
    checkpoint = checkpoint or f"{home}/checkpoints"
    config = DeploymentConfig(
        message_log, update_log, store, checkpoint, table, cloud, word_field
    )
    events = _stream_chat(spark, messages, checkpoint)
    with LiveCloudPipeline(
        events, Folder(spark, home), own_account, _BATCH_INTERVAL, config
    ) as pipeline:
        if drain:
            pipeline.catch_up()
        else:
            run_until_stopped(list(pipeline.queries.values()))


def monitor_chat(
    spark: SparkSession,
    kind: Literal["hourly-counts", "sessions"],
    messages: str,
    output: str,
    checkpoint: str,
    own_account: str = OWN_ACCOUNT,
    drain: bool = False,
) -> None:
    """Keep a table of hourly counts or of channel sessions up to date from the chat."""
    open_table, create_job = _CHAT_MONITORS[kind]
    filtered_messages = drop_own_messages(
        _stream_chat(spark, messages, checkpoint), own_account
    )
    _run(
        create_job(
            filtered_messages,
            open_table(Folder(spark, output)),
            Folder(spark, checkpoint),
        ),
        drain,
    )


def monitor_log(
    spark: SparkSession,
    kind: Literal["sliding-clouds", "spells", "milestones", "frequent-words"],
    message_log: str,
    output: str,
    checkpoint: str,
    drain: bool = False,
) -> None:
    """Keep sliding clouds, spells, milestones or frequent words up to date from a message log."""
    open_table, create_job = _LOG_MONITORS[kind]
    # Milestones depend on log order, which a batch size limit would break by splitting a write.
    max_batch_bytes = None if kind == "milestones" else MAX_BATCH_BYTES
    log = open_log(spark, message_log, schemas.MESSAGE_LOG_SCHEMA, max_batch_bytes)
    messages = decode_messages(log.stream())
    table_options = (
        {"has_partitions": schemas.PARTITION in messages.columns}
        if kind == "milestones"
        else {}
    )
    _run(
        create_job(
            messages,
            open_table(Folder(spark, output), **table_options),
            Folder(spark, checkpoint),
        ),
        drain,
    )


def watch_words(
    spark: SparkSession,
    messages: str,
    word_lists: str,
    channels: str,
    output: str,
    checkpoint: str,
    own_account: str = OWN_ACCOUNT,
    drain: bool = False,
) -> None:
    """Append an alert for every chat message containing a word from the 'watched' list."""
    job = alerts.create_watched_word_alerts_job(
        drop_own_messages(
            _stream_chat(spark, messages, checkpoint, in_order=True), own_account
        ),
        get_word_list(
            read_parquet(Folder(spark, word_lists), schemas.WORD_LISTS_SCHEMA),
            "watched",
        ),
        read_parquet(Folder(spark, channels), schemas.CHANNELS_SCHEMA),
        alerts.open_alerts_table(Folder(spark, output)),
        Folder(spark, checkpoint),
    )
    _run(job, drain)


def set_up(
    spark: SparkSession,
    store: str,
    table: str = MAIN_TABLE,
    cloud: str = MAIN_CLOUD,
    in_advance: bool = False,
    wait_seconds: int = 300,
) -> None:
    """Save the default cloud definition for a count table's family.

    By default, wait for the table's first row, then save a cloud ranked by maximum total,
    overwriting any existing one. With --in-advance, create the empty table and save a cloud ranked
    by summed totals, unless the cloud already exists.
    """
    if in_advance:
        dashboards.set_up_in_advance(_open_store(spark, store), table, cloud)
    elif not dashboards.set_up_when_ready(
        _open_store(spark, store), table, cloud, wait_seconds
    ):
        raise TimeoutError(f"the count table {table!r} is still empty")


def save_cloud(
    spark: SparkSession,
    store: str,
    cloud: str,
    prefix: str = MAIN_TABLE,
    metric: Literal["max", "sum", "count"] = "max",
    size: int = CLOUD_SIZE,
    replace: bool = False,
) -> None:
    """Save a cloud definition for the count tables whose names start with a prefix."""
    CloudRegistry(_open_store(spark, store)).save(
        cloud, CloudDefinition(prefix, metric, size), replace
    )


def show_cloud(spark: SparkSession, store: str, cloud: str = MAIN_CLOUD) -> None:
    """Print a saved cloud's current ranking as JSON lines."""
    _print_ranking(CloudRegistry(_open_store(spark, store)).show(cloud))


def top_words(
    spark: SparkSession,
    messages: str,
    own_account: str = OWN_ACCOUNT,
    size: int = CLOUD_SIZE,
) -> None:
    """Print the most frequent words in a message table as JSON lines."""
    _print_ranking(clouds.top_words(_read_chat(spark, messages, own_account), size))


def rebuild(
    spark: SparkSession,
    messages: str,
    store: str,
    table: str = MAIN_TABLE,
    own_account: str = OWN_ACCOUNT,
) -> None:
    """Overwrite a count table with counts recomputed from a message table."""
    target = _open_store(spark, store).table(table)
    maintenance.rebuild_table(_read_chat(spark, messages, own_account), target)


def rebuild_categories(
    spark: SparkSession,
    messages: str,
    channels: str,
    store: str,
    own_account: str = OWN_ACCOUNT,
) -> None:
    """Overwrite the 'category-*' count tables with counts recomputed per channel category."""
    channels_df = read_parquet(Folder(spark, channels), schemas.CHANNELS_SCHEMA)
    filtered_messages = _read_chat(spark, messages, own_account)
    maintenance.rebuild_category_tables(
        filtered_messages, channels_df, _open_store(spark, store)
    )


def recover(
    spark: SparkSession,
    update_log: str,
    store: str,
    table: str,
    word_field: str = DEFAULT_FORMAT.word_field,
) -> None:
    """Restore a count table from an update log, summing totals across counter runs."""
    records = read_parquet(Folder(spark, update_log), schemas.UPDATE_LOG_SCHEMA)
    target = _open_store(spark, store).table(table)
    if maintenance.recover_table(records, target, UpdateFormat(word_field)).isEmpty():
        raise LookupError(
            f"{update_log} has no valid update with the field {word_field!r}"
        )


def repair(
    spark: SparkSession,
    update_log: str,
    store: str,
    corrections: str,
    output: str | None = None,
    table: str = MAIN_TABLE,
    word_field: str = DEFAULT_FORMAT.word_field,
) -> None:
    """Repair a count table after checkpoint loss, using a new log containing only the corrections.

    With --output, also write a compacted copy of the old log.
    """
    records = _read_updates(spark, update_log)
    update_format = UpdateFormat(word_field)
    corrections_log = open_ordered_log(spark, corrections, schemas.UPDATE_LOG_SCHEMA)
    maintenance.repair_table(
        records, _open_store(spark, store).table(table), corrections_log, update_format
    )
    if output is not None:
        compact_log(spark, update_log, output, word_field)


def republish(
    spark: SparkSession,
    store: str,
    update_log: str,
    table: str = MAIN_TABLE,
    word_field: str = DEFAULT_FORMAT.word_field,
) -> None:
    """Append a count table's totals to an update log."""
    counts = _open_store(spark, store).table(table).read()
    log = open_log(spark, update_log, schemas.UPDATE_LOG_SCHEMA)
    maintenance.republish_counts(counts, log, UpdateFormat(word_field))


def compact_log(
    spark: SparkSession,
    update_log: str,
    output: str,
    word_field: str = DEFAULT_FORMAT.word_field,
) -> None:
    """Write the latest record for each word in an update log to a new log."""
    target = FileLog(Folder(spark, output), schemas.UPDATE_LOG_SCHEMA)
    maintenance.compact_log(
        _read_updates(spark, update_log), target, UpdateFormat(word_field)
    )


def partition_log(
    spark: SparkSession,
    update_log: str,
    output: str,
    partitions: int = 8,
    word_field: str = DEFAULT_FORMAT.word_field,
) -> None:
    """Copy an update log to a new log partitioned by word."""
    target = PartitionedFileLog(
        Folder(spark, output), schemas.MIGRATED_UPDATE_LOG_SCHEMA, partitions
    )
    maintenance.partition_log(
        _read_updates(spark, update_log), target, UpdateFormat(word_field)
    )


def expire_log(
    spark: SparkSession, message_log: str, snapshot: str, retention_hours: int = 168
) -> None:
    """Aggregate a message log's expired records into a count snapshot and remove them from the log.

    Prints the log subdirectories that contain only expired records.
    """
    log = open_ordered_log(spark, message_log, schemas.MESSAGE_LOG_SCHEMA)
    counts = KeyedTable(Folder(spark, snapshot), ["word"], schemas.COUNT_TABLE_SCHEMA)
    retention.expire_records(log, counts, timedelta(hours=retention_hours))
    for path in SegmentStore(log.folder).paths(log.expired()):
        print(path)


def erase(
    spark: SparkSession,
    messages: str,
    store: str,
    accounts: str,
    table: str = MAIN_TABLE,
    own_account: str = OWN_ACCOUNT,
) -> None:
    """Delete the given accounts' messages and subtract their word counts from a count table.

    Stop the writers of both tables first. Afterwards, expire the paths printed by list-superseded.
    """
    authors = spark.read.text(accounts).toDF("author").filter("author <> ''")
    target = _open_store(spark, store).table(table)
    retention.erase_messages(
        authors, _open_chat_table(spark, messages), target, own_account
    )


def export_table(spark: SparkSession, folder: str, output: str) -> None:
    """Write the current rows of a count table or monitor table to a new Parquet directory."""
    KeyedTable.open(Folder(spark, folder)).read().write.parquet(output)


def compact_table(spark: SparkSession, folder: str) -> None:
    """Compact a table's upserts into one segment. Stop the table's writer first."""
    KeyedTable.open(Folder(spark, folder)).compact()


def list_superseded(spark: SparkSession, folder: str) -> None:
    """Print the table subdirectories that new reads no longer use."""
    segments = SegmentStore(Folder(spark, folder))
    for path in segments.paths(segments.superseded()):
        print(path)


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named query on a data directory; write the result to a new path or show its first rows."""
    queries = discover_queries()
    if name not in queries:
        raise KeyError(
            f"no query is named {name!r}; there are: {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, data_dir)
    if output is None:
        result.show()
    else:
        result.write.parquet(output)


COMMANDS = (
    land,
    collect,
    count,
    load,
    count_into_table,
    live,
    monitor_chat,
    monitor_log,
    watch_words,
    set_up,
    save_cloud,
    show_cloud,
    top_words,
    rebuild,
    rebuild_categories,
    recover,
    repair,
    republish,
    compact_log,
    partition_log,
    expire_log,
    erase,
    export_table,
    compact_table,
    list_superseded,
    query,
)


def _open_store(spark: SparkSession, path: str) -> CountStore:
    return CountStore(Folder(spark, path))


def _require_input_folder(spark: SparkSession, path: str) -> Folder:
    """Return an input folder, or raise if missing: treating it as empty would wipe the output."""
    if not (folder := Folder(spark, path)).exists():
        raise FileNotFoundError(f"there is nothing at {path}")
    return folder


def _read_updates(spark: SparkSession, path: str) -> DataFrame:
    return open_ordered_log(
        spark, _require_input_folder(spark, path).path, schemas.UPDATE_LOG_SCHEMA
    ).read()


def _open_chat_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(_require_input_folder(spark, path), schemas.CHAT_MESSAGES_SCHEMA)


def _read_chat(spark: SparkSession, path: str, own_account: str) -> DataFrame:
    return drop_own_messages(_open_chat_table(spark, path).read(), own_account)


def _stream_chat(
    spark: SparkSession, path: str, checkpoint: str, in_order: bool = False
) -> DataFrame:
    """Stream a message table. ``in_order`` disables the batch size limit, which can reorder rows."""
    chat_table = _open_chat_table(spark, path)
    position = get_or_init_checkpoint_value(
        Folder(spark, checkpoint), "chat_start", chat_table.position
    )
    return chat_table.stream(position, None if in_order else MAX_BATCH_BYTES)


def _run(job: StreamJob, drain: bool) -> None:
    run_until_stopped([job.start(until_drained=drain, interval=_BATCH_INTERVAL)])


def _print_ranking(ranking: DataFrame) -> None:
    for row in ranking.orderBy("place").collect():
        print(json.dumps(row.asDict(), ensure_ascii=False))
