"""Helpers for building test DataFrames and comparing results."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.made_up_tables import START
from wordtide.sources.schemas import (
    CHAT_MESSAGES_SCHEMA,
    COUNT_TABLE_SCHEMA,
    LANDED_TABLE_SCHEMAS,
)
from wordtide.streaming.job import MicroBatch, StreamJob

# Force large-table execution plans on tiny inputs: many tasks and shuffle joins.
LARGE_TABLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_df(
    spark: SparkSession, schema: StructType | str, rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame from a list of tuples."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_text_df(spark: SparkSession, *contents: str | None) -> DataFrame:
    """Create a DataFrame with a single ``content`` column."""
    return create_df(spark, "content string", [(content,) for content in contents])


def counts(spark: SparkSession, totals: dict[str, int | None]) -> DataFrame:
    """Create a count table DataFrame from per-key totals."""
    return create_df(spark, COUNT_TABLE_SCHEMA, list(totals.items()))


def chat(spark: SparkSession, *messages: dict) -> DataFrame:
    """Create a DataFrame of chat events from dicts with at least ``seq`` and ``content``."""
    defaults = {
        "channel_id": 1,
        "author": "ana",
        "sent_at": START,
        "received_at": START,
    }
    events = [
        {**defaults, "message_id": message["seq"], **message} for message in messages
    ]
    return create_df(
        spark,
        CHAT_MESSAGES_SCHEMA,
        [tuple(map(e.get, CHAT_MESSAGES_SCHEMA.names)) for e in events],
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples with UTC timestamps, sorted by their non-float values."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns), strict=True)
    return sorted(
        rows, key=lambda row: [(v is None, v) for v in row if not isinstance(v, float)]
    )


def collect_as_dict(result: DataFrame) -> dict:
    """Collect a two-column DataFrame into a dict, asserting that the keys are unique."""
    rows = collect_sorted_rows(result)
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the landed tables."""
    with duckdb.connect() as connection:
        for name in LANDED_TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as a DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def executed_plan(result: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` under ``LARGE_TABLE_CONF`` and count the shuffle records written."""
    executor = spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    counter = executor.metricRegistry().counter("shuffleRecordsWritten")
    before = counter.getCount()
    with settings(spark, LARGE_TABLE_CONF):
        action()
    return counter.getCount() - before


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the records read. A batch of cached rows counts as one record."""
    executor = spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    counter = executor.metricRegistry().counter("recordsRead")
    before = counter.getCount()
    action()
    return counter.getCount() - before


def run_with_injected_failure(job: StreamJob, after_writing: bool) -> None:
    """Run a job and fail its next micro-batch, either before or just after the batch is written."""

    def failing_write(df: DataFrame, batch: MicroBatch) -> None:
        if after_writing:
            job.write(df, batch)
        raise OSError("made-up outage")

    with pytest.raises(StreamingQueryException, match="made-up outage"):
        replace(job, write=failing_write).drain()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _values_match(value: object, expected: object) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-9)
    return value == expected
