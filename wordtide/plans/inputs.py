"""Input readers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.messages import decode_messages, drop_own_messages
from wordtide.reports.count_tables import select_count_table
from wordtide.sources.count_store import MAIN_TABLE, CountStore
from wordtide.sources.landed import read_table
from wordtide.sources.scratch import create_workspace


def read_counted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed chat deliveries, excluding the collector's own messages."""
    return drop_own_messages(read_table(spark, data_dir, "chat_messages"))


def read_message_log_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed message log and decode its payloads to text."""
    return decode_messages(read_table(spark, data_dir, "message_log"))


def main_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed rows of the main count table."""
    return select_count_table(read_table(spark, data_dir, "stored_counts"), MAIN_TABLE)


def import_count_store(spark: SparkSession, data_dir: str) -> CountStore:
    """Load the landed count tables into a new count store under their original names."""
    store = CountStore(create_workspace(spark))
    store.replace_tables(read_table(spark, data_dir, "stored_counts"))
    return store
