"""Filtering and deduplication of chat messages, and conversion to and from log records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, min_by

from wordtide.functions.text import from_utf8, to_utf8
from wordtide.operators.skew import stream_lookup_join

OWN_ACCOUNT = "bot"


def is_own_message(
    own_account: str = OWN_ACCOUNT, author_col: str = "author"
) -> Column:
    """Return whether the collector's account wrote a message; false for a null author."""
    return col(author_col).eqNullSafe(own_account)


def drop_own_messages(
    messages: DataFrame, own_account: str = OWN_ACCOUNT, author_col: str = "author"
) -> DataFrame:
    """Drop the collector's own messages, keeping those from other bots and null authors."""
    return messages.filter(~is_own_message(own_account, author_col))


def split_by_server(
    messages: DataFrame, channels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split messages into those in server channels and all others. Supports streaming."""
    servers = channels.select("channel_id", "server_id")
    joined = stream_lookup_join(
        messages, servers, ["channel_id"], spread_by="seq", how="left"
    )
    return joined.filter("server_id IS NOT NULL"), joined.filter("server_id IS NULL")


def encode_messages(messages: DataFrame) -> DataFrame:
    """Encode messages as log records containing only the UTF-8 body and the current timestamp."""
    return messages.select(
        to_utf8(col("content")).alias("payload"), current_timestamp().alias("logged_at")
    )


def decode_messages(records: DataFrame) -> DataFrame:
    """Replace ``payload`` with its decoded text, ``content``. Invalid UTF-8 does not raise."""
    return records.withColumn("content", from_utf8(col("payload"))).drop("payload")


def deduplicate_messages(messages: DataFrame, column: str) -> DataFrame:
    """Deduplicate by ``message_id``, keeping the value of ``column`` at the lowest ``seq``.

    Uses an aggregate rather than a window, so duplicates are combined before the shuffle.
    """
    return messages.groupBy("message_id").agg(min_by(column, "seq").alias(column))
