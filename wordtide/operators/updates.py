"""Encode and decode update records. Each update holds a running total, not a delta."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, max_by, when

from wordtide.functions.text import to_utf8
from wordtide.functions.update_format import DEFAULT_FORMAT, STATUS_OK, UpdateFormat
from wordtide.sources.schemas import BINARY, INT, LONG, PARTITION, STRING, build_schema

# partition_no is null for unpartitioned logs.
REJECTED_UPDATES_SCHEMA = build_schema(
    log_offset=LONG, payload=BINARY, reason=STRING, partition_no=INT
)


def encode_updates(
    counts_df: DataFrame,
    run_no: int = 0,
    batch_no: int = 0,
    wire: UpdateFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Add update record columns to counts, keyed by word so brokers preserve per-word order."""
    return counts_df.select(
        "*",
        col("word").alias("key"),
        lit(run_no).cast(LONG).alias("run_no"),
        lit(batch_no).cast(LONG).alias("batch_no"),
        to_utf8(wire.encode(col("word"), col("total"))).alias("payload"),
    )


def parse_updates(
    records_df: DataFrame, wire: UpdateFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Add ``status``, ``word`` and ``total`` to every record. Also works on streams."""
    parsed_df = records_df.withColumn("_update", wire.decoded)
    # The generator blocks predicate pushdown, which would reparse the payload for each filter.
    return parsed_df.select(*records_df.columns, inline(array("_update")))


def parse_updates_compact(
    records_df: DataFrame, wire: UpdateFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Parse updates for persisting, keeping log positions, results and only rejected payloads."""
    projected_df = (
        records_df
        if PARTITION in records_df.columns
        else records_df.select("log_offset", "payload")
    )
    parsed_df = parse_updates(projected_df, wire)
    return parsed_df.withColumn(
        "payload", when(col("status") != STATUS_OK, col("payload"))
    )


def filter_valid_updates(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records from ``parse_updates``, without status or payload."""
    return parsed_df.filter(col("status") == STATUS_OK).drop("status", "payload")


def filter_rejected_updates(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid records from ``parse_updates``, with raw payload and rejection reason."""
    rejected_df = parsed_df.filter(col("status") != STATUS_OK)
    partition_expr = (
        PARTITION if PARTITION in parsed_df.columns else f"int(NULL) AS {PARTITION}"
    )
    return rejected_df.selectExpr(
        "log_offset", "payload", "status AS reason", partition_expr
    )


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return each word's total at its latest ``log_offset``, even if an earlier one was higher."""
    return updates_df.groupBy("word").agg(
        max_by("total", "log_offset").alias("total"),
        F.max("log_offset").alias("log_offset"),
    )


def get_latest_totals(
    records_df: DataFrame, wire: UpdateFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Parse raw update records and return the latest valid ``(word, total)`` row per word."""
    return get_latest_updates(
        filter_valid_updates(parse_updates(records_df, wire))
    ).select("word", "total")
