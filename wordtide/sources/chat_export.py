"""Ingestion of chat events exported as JSON Lines."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode_outer,
    expr,
    forall,
    from_json,
    greatest,
    inline_outer,
    is_valid_utf8,
    isnull,
    lit,
    map_from_arrays,
    struct,
    trim,
    upper,
    when,
)
from pyspark.sql.types import DataType

from wordtide.functions.binding import evaluate_once
from wordtide.functions.strict_json import parse_object_fields
from wordtide.sources.folder import Folder
from wordtide.sources.schemas import (
    BINARY,
    CHAT_MESSAGES_SCHEMA,
    BOOLEAN,
    TIMESTAMP,
    LONG,
    STRING,
    build_schema,
)
from wordtide.sources.segments import AppendTable

REJECTED_LINES_SCHEMA = build_schema(line=BINARY, reason=STRING)

_REQUIRED_FIELDS = ("seq", "message_id", "channel_id", "sent_at", "received_at")
# For each column type: the expected JSON type and a regex for its usual serialized form.
_JSON_STRING_PATTERN = (
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u(?![dD][89a-fA-F])\p{XDigit}{4})*+"'
)
_JSON_TYPE_PATTERNS = {
    LONG: ("number", r"0|-?[1-9]\d{0,18}"),
    BOOLEAN: ("boolean", "true|false"),
    STRING: ("string", _JSON_STRING_PATTERN),
    TIMESTAMP: ("string", _JSON_STRING_PATTERN),
}
_LOCAL_TIME_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[-+]\d\d:\d\d)"


def parse_chat_lines(lines: DataFrame) -> DataFrame:
    """Parse text lines (``value``) into chat events with a rejection ``reason``, null if valid.

    Supports batch and streaming input. A line is valid if it is exactly one JSON object in which
    each known field matches its column's type or is null; unknown fields are ignored. Timestamps
    follow RFC 3339 and default to UTC if they have no zone. Rejected rows keep their raw bytes in
    ``line``; blank lines are skipped.
    """
    line = col("value")
    fast_path_map = from_json(line, "map<string, string>")
    field_map = when(line.rlike(_build_fast_path_pattern()), fast_path_map).otherwise(
        evaluate_once(parse_object_fields(line), _extract_field_values)
    )
    # The generators prevent filters on individual fields from each re-parsing the line.
    parsed = lines.filter(trim(line) != "").select(
        line, explode_outer(array(field_map))
    )
    typed_cols = [
        _try_cast(col("col")[f.name], f.dataType).alias(f.name)
        for f in CHAT_MESSAGES_SCHEMA
    ]
    typed = parsed.select("*", inline_outer(array(struct(*typed_cols))))
    cast_failures = [
        col("col")[name].isNotNull() & isnull(name)
        for name in CHAT_MESSAGES_SCHEMA.names
    ]
    reason = (
        when(~is_valid_utf8(line), "undecodable")
        .when(greatest(isnull("col"), *cast_failures), "malformed")
        .when(greatest(*map(isnull, _REQUIRED_FIELDS)), "missing_field")
    )
    rejected_line = when(reason.isNotNull(), line.cast(BINARY))
    return typed.select(
        *CHAT_MESSAGES_SCHEMA.names, rejected_line.alias("line"), reason.alias("reason")
    )


def ingest_lines(
    lines: DataFrame,
    messages_dir: Folder,
    rejects_dir: Folder,
    token: str | None = None,
) -> None:
    """Append valid lines to a message table and quarantine the rest in a rejects table.

    An observation counts the rejects during the write, so input is re-read only if there are any.
    """
    parsed = parse_chat_lines(lines)
    observation = Observation()
    valid = parsed.observe(observation, count("reason").alias("n_unfit")).filter(
        "reason IS NULL"
    )
    AppendTable(messages_dir, CHAT_MESSAGES_SCHEMA).append(
        valid.select(*CHAT_MESSAGES_SCHEMA.names), token
    )
    if observation.get["n_unfit"]:
        rejected = parsed.filter("reason IS NOT NULL")
        AppendTable(rejects_dir, REJECTED_LINES_SCHEMA).append(
            rejected.select(*REJECTED_LINES_SCHEMA.names), token
        )


def ingest_export(
    export: Folder, messages_dir: Folder, rejects_dir: Folder
) -> DataFrame:
    """Ingest an entire export (a file or a folder of files) and return the message table."""
    ingest_lines(export.spark.read.text(export.path), messages_dir, rejects_dir)
    return AppendTable(messages_dir, CHAT_MESSAGES_SCHEMA).read()


def _build_fast_path_pattern() -> str:
    """Build a regex for lines that can skip validation: only known, well-typed fields in order."""
    field_patterns = (
        rf'(?:"{field.name}": ?(?:null|{_JSON_TYPE_PATTERNS[field.dataType][1]})(?:, ?(?=")|(?=\}})))?'
        for field in CHAT_MESSAGES_SCHEMA
    )
    return rf"^\{{{''.join(field_patterns)}\}}\z"


def _extract_field_values(fields: Column) -> Column:
    """Return a map of known field names to values, or null if any has the wrong JSON type."""
    type_entries = (
        f"'{field.name}', '{_JSON_TYPE_PATTERNS[field.dataType][0]}'"
        for field in CHAT_MESSAGES_SCHEMA
    )
    expected_types = expr(f"map({', '.join(type_entries)})")
    known_fields = F.filter(
        fields, lambda f: expected_types[f["name"]].isNotNull() & (f["type"] != "null")
    )
    is_valid = forall(
        known_fields,
        lambda f: (f["type"] == expected_types[f["name"]]) & f["value"].isNotNull(),
    )
    return when(is_valid, map_from_arrays(known_fields["name"], known_fields["value"]))


def _try_cast(text: Column, data_type: DataType) -> Column:
    """Cast a string column to ``data_type``, returning null for invalid values."""
    if data_type == TIMESTAMP:
        text = upper(text)
        text = when(
            text.rlike(rf"{_LOCAL_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text
        ).when(text.rlike(rf"{_LOCAL_TIME_PATTERN}\z"), concat(text, lit("Z")))
    return text.try_cast(data_type)
