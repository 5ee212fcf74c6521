"""Batch jobs that build, repair and compact count tables and update logs."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, count, count_if, lit, substr

from wordtide.functions.update_format import DEFAULT_FORMAT, UpdateFormat
from wordtide.operators.counting import count_words, explode_words
from wordtide.operators.ordered import with_ordinal
from wordtide.operators.skew import lookup_join
from wordtide.operators.updates import (
    REJECTED_UPDATES_SCHEMA,
    encode_updates,
    parse_updates,
    filter_rejected_updates,
    parse_updates_compact,
)
from wordtide.reports.update_log import recover_totals, get_compacted_records
from wordtide.sources.count_store import CountStore
from wordtide.sources.folder import Folder
from wordtide.sources.keyed_table import KeyedTable
from wordtide.sources.logs import FileLog, Log, PartitionedFileLog
from wordtide.sources.schemas import PARTITION
from wordtide.sources.scratch import materialize, create_workspace
from wordtide.sources.segments import AppendTable
from wordtide.streaming.loader import loader

UNCATEGORIZED = "unfiled"
CATEGORY_PREFIX = "category-"

logger = logging.getLogger(__name__)


def rebuild_table(messages: DataFrame, table: KeyedTable) -> None:
    """Overwrite a count table with word counts recomputed from the messages."""
    table.replace(count_words(messages))


def rebuild_category_tables(
    messages: DataFrame,
    channels: DataFrame,
    store: CountStore,
    prefix: str = CATEGORY_PREFIX,
) -> None:
    """Overwrite a family of count tables with one per channel category, ``<prefix><category>``.

    Messages from unknown or uncategorized channels are counted under ``unfiled``.
    """
    categories = channels.select("channel_id", "category")
    categorized_df = lookup_join(
        messages, categories, ["channel_id"], spread_by="content", how="left"
    )
    table_name = concat(lit(prefix), coalesce("category", lit(UNCATEGORIZED)))
    store.replace_family(
        prefix, count_words(categorized_df, table_name.alias("table_name"))
    )


def read_category_tables(store: CountStore, prefix: str = CATEGORY_PREFIX) -> DataFrame:
    """Read all tables written by ``rebuild_category_tables`` as ``(category, word, total)``."""
    category = substr("table_name", lit(len(prefix) + 1))
    return store.read_family(prefix).select(category.alias("category"), "word", "total")


def import_archives(archives: Mapping[str, DataFrame], table: KeyedTable) -> None:
    """Overwrite a table with the archives' ``text`` word counts: ``<name>_total`` and ``total``."""
    labeled_dfs = [
        archive_df.select(lit(index).alias("archive"), col("text").alias("content"))
        for index, archive_df in enumerate(archives.values())
    ]
    archive_totals = [
        count_if(col("archive") == index).alias(f"{name}_total")
        for index, name in enumerate(archives)
    ]
    words = explode_words(reduce(DataFrame.union, labeled_dfs), "archive")
    table.replace(words.groupBy("word").agg(*archive_totals, count("*").alias("total")))


def republish_counts(
    counts: DataFrame, update_log: Log, wire_format: UpdateFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Append non-null totals to an update log and return those rows with their ``payload``."""
    records = encode_updates(counts.filter(col("total").isNotNull()), wire=wire_format)
    update_log.append(records)
    return records.select(*counts.columns, col("payload").cast("string"))


def quarantine_invalid_updates(
    records: DataFrame, quarantine_folder: Folder
) -> DataFrame:
    """Quarantine invalid update records and return every record's status, word and total."""
    parsed_df = materialize(parse_updates_compact(records))
    AppendTable(quarantine_folder, REJECTED_UPDATES_SCHEMA).append(
        filter_rejected_updates(parsed_df)
    )
    return parsed_df.drop("payload")


def compact_log(
    records: DataFrame, target: FileLog, wire_format: UpdateFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Write each word's latest valid record to a new log and return them with ``n_dropped``."""
    _require_empty(target)
    compacted_df = materialize(get_compacted_records(records, wire_format))
    target.append(compacted_df)
    return compacted_df.drop("payload")


def partition_log(
    records: DataFrame,
    target: PartitionedFileLog,
    wire_format: UpdateFormat = DEFAULT_FORMAT,
) -> None:
    """Copy every record to a new log partitioned by word.

    Each partition gets contiguous offsets from 0, preserving the source order. If present in the
    target schema, ``key`` holds a valid update's word and ``source_offset`` the original offset.
    """
    _require_empty(target)
    keyed_df = parse_updates(records, wire_format).withColumnsRenamed(
        {"word": "key", "log_offset": "source_offset"}
    )
    partition = target.partition_of(col("key"), otherwise=col("source_offset"))
    partitioned_df = materialize(
        keyed_df.withColumn(PARTITION, partition).drop("status", "total")
    )
    target.append(
        with_ordinal(partitioned_df, [PARTITION], "source_offset", "log_offset")
    )


def recover_table(
    records: DataFrame, table: KeyedTable, wire_format: UpdateFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Rebuild a count table from a log's totals summed across runs and return a per-word report.

    The table is left unchanged if the log has no valid updates, e.g. if the word field is wrong.
    """
    recovered_df = materialize(recover_totals(records, wire_format))
    if recovered_df.isEmpty():
        logger.warning(
            "no update has the field %r; %s is unchanged",
            wire_format.word_field,
            table.folder,
        )
    else:
        table.replace(
            recovered_df.select("word", col("recovered_total").alias("total"))
        )
    return recovered_df


def repair_table(
    records: DataFrame,
    table: KeyedTable,
    corrections: FileLog,
    wire_format: UpdateFormat = DEFAULT_FORMAT,
) -> None:
    """Repair a count table after checkpoint loss, leaving correct rows untouched.

    Recovered totals that differ from the stored ones are written to the empty ``corrections`` log,
    which is applied to this table and can be replayed on replicas. Words missing from the source
    log are retained.
    """
    _require_empty(corrections)
    recovered_df = recover_totals(records, wire_format).selectExpr(
        "word", "recovered_total AS total"
    )
    republish_counts(
        recovered_df.join(table.read(), ["word", "total"], "left_anti"),
        corrections,
        wire_format,
    )
    workspace = create_workspace(records.sparkSession)
    loader(
        corrections, table, workspace / "rejects", workspace / "checkpoint", wire_format
    ).drain()


def _require_empty(log: FileLog) -> None:
    if log.end_offset() is not None:
        raise FileExistsError(f"{log.folder} already holds records")
