"""Backfill jobs that require ordered input from tables whose files are unordered."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.ordered import SLICE_COLUMN, with_slice
from wordtide.sources.folder import Folder
from wordtide.sources.landed import (
    MAX_BATCH_BYTES,
    read_table,
    stream_parquet,
    get_table_folder,
)
from wordtide.sources.segments import SegmentStore
from wordtide.streaming.job import StreamJob


class Replay:
    """Range-partitions rows by one column in a single pass and streams the ranges in order.

    Pending ranges are stored in ``folder``, so a new instance on it resumes an interrupted replay.
    """

    def __init__(
        self, df: DataFrame, order_column: str, folder: Folder, n_ranges: int = 2
    ):
        self._schema = df.schema
        self._waiting = folder / "waiting"
        self._released = SegmentStore((folder / "released").make())
        if not self._waiting.exists():
            staging_dir = folder.draft()
            with_slice(df, order_column, n_ranges).write.partitionBy(
                SLICE_COLUMN
            ).parquet(staging_dir.path)
            staging_dir.move_to(self._waiting)

    def stream(self) -> DataFrame:
        """Return the rows as a stream with one micro-batch per range."""
        return stream_parquet(self._released.folder, self._schema)

    def run(self, job: StreamJob) -> None:
        """Publish each range in order and restart ``job``, which must read ``stream()``, to process it."""
        pending_ranges = [
            name
            for name in self._waiting.names()
            if name.startswith(f"{SLICE_COLUMN}=")
        ]
        for name in sorted(
            pending_ranges, key=lambda name: int(name.partition("=")[2])
        ):
            self._released.adopt(self._waiting / name)
            job.drain()
        if not pending_ranges:
            job.drain()


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    columns: Sequence[str],
    folder: Folder,
) -> Replay:
    """Create a replay of the given columns of an ingested table, ordered by the first column.

    Uses enough ranges to bound the micro-batch size, with a minimum of two.
    """
    n_ranges = math.ceil(
        get_table_folder(spark, data_dir, table_name).n_bytes() / MAX_BATCH_BYTES
    )
    df = read_table(spark, data_dir, table_name).select(*columns)
    return Replay(df, columns[0], folder, max(n_ranges, 2))
