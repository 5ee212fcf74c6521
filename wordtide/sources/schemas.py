"""Schema definitions for the landed tables, logs and count tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()

# In logs with this column, offsets are per partition and are not comparable across partitions.
PARTITION = "partition_no"


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def add_partition_field(log_schema: StructType) -> StructType:
    """Prepend the partition column to a log schema."""
    return StructType([StructField(PARTITION, INT), *log_schema])


CHAT_MESSAGES_SCHEMA = build_schema(
    seq=LONG,
    message_id=LONG,
    channel_id=LONG,
    author=STRING,
    from_bot=BOOLEAN,
    content=STRING,
    reply_to_id=LONG,
    sent_at=TIMESTAMP,
    received_at=TIMESTAMP,
)
MESSAGE_LOG_SCHEMA = build_schema(log_offset=LONG, payload=BINARY, logged_at=TIMESTAMP)
UPDATE_LOG_SCHEMA = build_schema(
    log_offset=LONG, run_no=LONG, batch_no=LONG, payload=BINARY
)
MIGRATED_UPDATE_LOG_SCHEMA = StructType(
    [*UPDATE_LOG_SCHEMA, *build_schema(key=STRING, source_offset=LONG)]
)
COUNT_TABLE_SCHEMA = build_schema(word=STRING, total=LONG)
STORED_COUNTS_SCHEMA = build_schema(table_name=STRING, word=STRING, total=LONG)
CHANNELS_SCHEMA = build_schema(
    channel_id=LONG, server_id=LONG, channel_name=STRING, category=STRING
)
CLOUD_SAVES_SCHEMA = build_schema(
    save_id=LONG,
    cloud_name=STRING,
    table_prefix=STRING,
    metric_name=STRING,
    top_n=INT,
    replaces=BOOLEAN,
)
WORD_LISTS_SCHEMA = build_schema(list_name=STRING, word=STRING)
DOCUMENTS_SCHEMA = build_schema(doc_id=LONG, text=STRING)
CONVERSATIONS_SCHEMA = build_schema(conv_id=LONG, role=STRING, text=STRING)

LANDED_TABLE_SCHEMAS = {
    "chat_messages": CHAT_MESSAGES_SCHEMA,
    "message_log": MESSAGE_LOG_SCHEMA,
    "update_log": UPDATE_LOG_SCHEMA,
    "stored_counts": STORED_COUNTS_SCHEMA,
    "channels": CHANNELS_SCHEMA,
    "cloud_saves": CLOUD_SAVES_SCHEMA,
    "word_lists": WORD_LISTS_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
    "conversations": CONVERSATIONS_SCHEMA,
}


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's schema does not match the target table's."""


def validate_schema(actual: StructType, expected: StructType, target: str) -> None:
    """Raise if the schemas differ in column names or types. Column order is ignored."""
    if _get_sorted_field_types(actual) != _get_sorted_field_types(expected):
        expected_str = expected.simpleString()
        actual_str = actual.simpleString()
        raise SchemaMismatchError(f"{target} takes {expected_str}, not {actual_str}")


def _get_sorted_field_types(schema: StructType) -> list[tuple[str, str]]:
    return sorted((field.name, field.dataType.simpleString()) for field in schema)
