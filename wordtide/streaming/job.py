"""Shared streaming job utilities: checkpointing, idempotent writes and query lifecycle."""

import logging
import signal
import threading
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordtide.session import is_local
from wordtide.sources.folder import Folder
from wordtide.sources.landed import create_empty_df

# The vocabulary never shrinks, so state is kept on disk rather than on the heap, and a batch
# uploads only its changes. Values already set on the session take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Let AQE coalesce the partitions of a small cached batch so that it is written as fewer files.
_CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

logger = logging.getLogger(__name__)


class MicroBatch(NamedTuple):
    """A micro-batch, identified by its checkpoint's query ID and its batch number."""

    job_id: str
    number: int

    @property
    def token(self) -> str:
        """Idempotency token: stable across retries and unique per batch and checkpoint."""
        return f"{self.job_id}-{self.number}"


@dataclass(frozen=True)
class StreamJob:
    """A restartable streaming job that calls ``write`` for each micro-batch.

    A failed ``write`` fails the query, and the batch is retried on the next start.
    """

    rows: DataFrame
    write: Callable[[DataFrame, MicroBatch], None]
    checkpoint: Folder

    def start(
        self, until_drained: bool = False, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query in the background. ``until_drained`` stops it after the available input."""
        writer = (
            self.rows.writeStream.outputMode("update")
            .foreachBatch(self._write_batch)
            .option("checkpointLocation", self.checkpoint.path)
        )
        if until_drained:
            writer = writer.trigger(availableNow=True)
        elif interval is not None:
            writer = writer.trigger(processingTime=interval)
        with _temporary_default_settings(
            self.rows.sparkSession, _get_state_settings(self.rows.sparkSession)
        ):
            return writer.start()

    def drain(self) -> None:
        """Process all currently available input, then stop."""
        self.start(until_drained=True).awaitTermination()

    def _write_batch(self, rows: DataFrame, batch_id: int) -> None:
        query_id = self.checkpoint.read_note("metadata")["id"]
        # AQE is disabled in a stateful stream's own session. The union moves the batch to the
        # caller's session, where AQE can size joins and split skewed partitions at runtime.
        batch_df = create_empty_df(self.rows.sparkSession, rows.schema).union(rows)
        self.write(batch_df, MicroBatch(query_id, batch_id))
        logger.info("wrote batch %d of the job at %s", batch_id, self.checkpoint)


def catch_up(query: StreamingQuery) -> None:
    """Block until a running query has processed all currently available input."""
    # The first call may return after a poll that began before the latest input arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def run_until_stopped(
    queries: Sequence[StreamingQuery], poll_seconds: float = 0.2
) -> None:
    """Block until a query terminates or SIGINT/SIGTERM is received, then stop all queries.

    Must be called from the main thread. If a query failed, its error is raised.
    """
    stop_requested = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not stop_requested.is_set() and all(query.isActive for query in queries):
            time.sleep(poll_seconds)
        terminated_queries = [query for query in queries if not query.isActive]
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
        for query in queries:
            query.stop()
    for query in terminated_queries:
        query.awaitTermination()


def get_or_init_checkpoint_value(
    checkpoint: Folder, name: str, initializer: Callable[[], Any]
) -> Any:
    """Return a JSON value from the checkpoint, computing and storing it on the job's first start."""
    filename = f"{name}.json"
    if not (checkpoint / filename).exists():
        checkpoint.write_note(filename, initializer())
    return checkpoint.read_note(filename)


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for reuse within the context. Lost blocks are recomputed."""
    with _temporary_default_settings(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_state_settings(spark: SparkSession) -> dict[str, str]:
    if not is_local(spark):
        return _STATE_SETTINGS
    n_cores = spark.sparkContext.defaultParallelism
    return {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": str(n_cores)}


@contextmanager
def _temporary_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings missing from the session so that Spark can copy them, then unset them on exit."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
