"""Streaming and batch queries that write word counts to a log or a count table."""

from pyspark.sql import DataFrame, SparkSession

from wordtide import maintenance
from wordtide.dashboards import CloudDefinition, CloudRegistry
from wordtide.operators.messages import split_by_server, drop_own_messages
from wordtide.operators.updates import get_latest_totals
from wordtide.plans.inputs import read_counted_messages, main_counts
from wordtide.plans.sql_parts import CHAT_CTE, MESSAGE_LOG_CTE, MAIN_COUNTS_CTE, top
from wordtide.sources.count_store import CountStore
from wordtide.sources.keyed_table import KeyedTable
from wordtide.sources.landed import read_table, stream_table
from wordtide.sources.logs import FileLog, open_landed_log
from wordtide.sources.schemas import MESSAGE_LOG_SCHEMA, UPDATE_LOG_SCHEMA
from wordtide.sources.scratch import create_workspace
from wordtide.streaming.collector import collector
from wordtide.streaming.counter import counter, create_table_counter_job
from wordtide.streaming.live import DeploymentConfig, LiveCloudPipeline
from wordtide.streaming.replay import replay_table


def count_words_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log through the counter and return each word's latest published total."""
    workspace = create_workspace(spark)
    update_log = FileLog(workspace / "update-log", UPDATE_LOG_SCHEMA)
    message_log = open_landed_log(spark, data_dir, "message_log")
    counter(message_log, update_log, workspace / "checkpoint", start="earliest").drain()
    return get_latest_totals(update_log.read())


COUNT_WORDS_STREAM_SQL = f"""
WITH {MESSAGE_LOG_CTE}
SELECT word, count(*) AS total FROM log_words GROUP BY word
"""


def live_word_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector, counter and loader concurrently on the chat and return the saved cloud."""
    with LiveCloudPipeline(
        stream_table(spark, data_dir, "chat_messages"), create_workspace(spark)
    ) as pipeline:
        pipeline.catch_up()
    return pipeline.cloud().withColumnRenamed("metric", "total")


LIVE_WORD_CLOUD_SQL = f"""
WITH {CHAT_CTE}, counts AS (SELECT word, count(*) AS total FROM chat_words GROUP BY word),
{top("counts")}
SELECT word, place, total, weight FROM top
"""


def live_clouds_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one pipeline for server channels and one for all other messages, on a shared store.

    Returns each pipeline's cloud and the combined cloud for their table family.
    """
    workspace = create_workspace(spark)
    store = CountStore(workspace / "counts")

    def create_pipeline(
        events_df: DataFrame, table_name: str, word_field: str
    ) -> LiveCloudPipeline:
        config = DeploymentConfig(
            store=store.folder.path,
            table=table_name,
            cloud=table_name,
            word_field=word_field,
        )
        return LiveCloudPipeline(
            events_df, workspace / table_name, setup=config, cache_events=True
        )

    chat_df = stream_table(spark, data_dir, "chat_messages")
    server_events_df, other_events_df = split_by_server(
        chat_df, read_table(spark, data_dir, "channels")
    )
    with (
        create_pipeline(
            server_events_df, "words-servers", "palavra"
        ) as server_pipeline,
        create_pipeline(other_events_df, "words-other", "term") as other_pipeline,
    ):
        server_pipeline.catch_up()
        other_pipeline.catch_up()
    registry = CloudRegistry(store)
    registry.save("words*", CloudDefinition("words", "sum"))
    return registry.show_all().selectExpr(
        "cloud_name", "word", "place", "metric AS total"
    )


LIVE_CLOUDS_SIDE_BY_SIDE_SQL = f"""
WITH {CHAT_CTE},
routed AS (
    SELECT word, unnest([if(server_id IS NULL, 'words-other', 'words-servers'), 'words*'])
               AS cloud_name
    FROM chat_words LEFT JOIN channels USING (channel_id)),
counts AS (SELECT cloud_name, word, count(*) AS total FROM routed GROUP BY ALL),
{top("counts", by="cloud_name")}
SELECT cloud_name, word, place, total FROM top
"""


def stream_from_stored_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a new counter seeded from a copy of the main count table and return the updated copy."""
    workspace = create_workspace(spark)
    table = CountStore(workspace / "counts").table()
    table.replace(main_counts(spark, data_dir))
    message_log = open_landed_log(spark, data_dir, "message_log")
    checkpoint_dir = workspace / "checkpoint"
    create_table_counter_job(
        message_log, table, checkpoint_dir, "earliest", from_stored_totals=True
    ).drain()
    return table.read()


STREAM_FROM_STORED_TOTALS_SQL = f"""
WITH {MESSAGE_LOG_CTE}, {MAIN_COUNTS_CTE}
SELECT word, sum(total)::BIGINT AS total
FROM (SELECT * FROM main_counts UNION ALL SELECT word, 1 FROM log_words) GROUP BY word
"""


def stream_count_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the chat into a count table, deduplicating to the first delivery of each message."""
    workspace = create_workspace(spark)
    message_log = FileLog(workspace / "message-log", MESSAGE_LOG_SCHEMA)
    table = CountStore(workspace / "counts").table()
    columns = ["seq", "message_id", "author", "content"]
    replay = replay_table(
        spark, data_dir, "chat_messages", columns, workspace / "replay"
    )
    unsent_dir = workspace / "unsent"
    checkpoint_dir = workspace / "collector"
    replay.run(
        collector(
            replay.stream(),
            message_log,
            unsent_dir,
            checkpoint_dir,
            each_message_once=True,
        )
    )
    create_table_counter_job(
        message_log, table, workspace / "counter", start="earliest"
    ).drain()
    return table.read()


STREAM_COUNT_ONCE_SQL = f"""
WITH {CHAT_CTE}, firsts AS (SELECT arg_min(words, seq) AS words FROM chat GROUP BY message_id)
SELECT word, count(*) AS total FROM (SELECT unnest(words) AS word FROM firsts) GROUP BY word
"""


def rebuild_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the count table with a full batch recount of the chat and return it."""
    table = CountStore(create_workspace(spark)).table()
    maintenance.rebuild_table(read_counted_messages(spark, data_dir), table)
    return table.read()


REBUILD_COUNT_TABLE_SQL = f"""
WITH {CHAT_CTE}
SELECT word, count(*) AS total FROM chat_words GROUP BY word
"""


def category_count_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one count table per channel category and return their combined rows."""
    store = CountStore(create_workspace(spark))
    channels_df = read_table(spark, data_dir, "channels")
    maintenance.rebuild_category_tables(
        read_counted_messages(spark, data_dir), channels_df, store
    )
    return maintenance.read_category_tables(store)


CATEGORY_COUNT_TABLES_SQL = f"""
WITH {CHAT_CTE}
SELECT coalesce(category, 'unfiled') AS category, word, count(*) AS total
FROM chat_words LEFT JOIN channels USING (channel_id) GROUP BY 1, 2
"""


def import_text_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load document and conversation word counts into one table, excluding assistant turns."""
    conversations_df = drop_own_messages(
        read_table(spark, data_dir, "conversations"), "assistant", "role"
    )
    documents_df = read_table(spark, data_dir, "documents", spread=True)
    table = KeyedTable(create_workspace(spark), ["word"])
    maintenance.import_archives(
        {"document": documents_df, "conversation": conversations_df}, table
    )
    return table.read()


IMPORT_TEXT_ARCHIVES_SQL = """
WITH texts AS (
    SELECT true AS is_document, text FROM documents
    UNION ALL SELECT false, text FROM conversations WHERE role IS DISTINCT FROM 'assistant')
SELECT word, count(*) FILTER (is_document) AS document_total,
       count(*) FILTER (NOT is_document) AS conversation_total, count(*) AS total
FROM (SELECT is_document, unnest(string_split(text, ' ')) AS word FROM texts)
WHERE word <> '' GROUP BY word
"""
