"""Ordered logs of payload records that connect pipeline stages, backed by Parquet or Kafka."""

from dataclasses import dataclass, field
from typing import Any, Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from wordtide.sources.folder import Folder
from wordtide.sources.landed import (
    MAX_BATCH_BYTES,
    read_parquet,
    stream_parquet,
    get_table_folder,
)
from wordtide.sources.schemas import (
    LANDED_TABLE_SCHEMAS,
    PARTITION,
    add_partition_field,
)
from wordtide.sources.segments import Segment, SegmentStore

StartPosition = Literal["earliest", "latest"]

_KAFKA_SCHEME = "kafka://"
_PARTITION_LAYOUT_FILE = "_partitions.json"
_TASK_BITS = 22
# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a task.
_ROW_BITS = 33


class Log(Protocol):
    """The log interface used by the streaming jobs."""

    def position(self, start: StartPosition) -> Any:
        """Resolve ``earliest`` or ``latest`` to a JSON value that can be checkpointed."""

    def stream(self, position: Any = None) -> DataFrame:
        """Stream records after ``position`` (all by default), with ``log_offset`` and ``payload``.

        Partitioned logs also include ``partition_no``.
        """

    def append(self, records: DataFrame, token: str | None = None) -> None:
        """Append records. ``token`` identifies the write across retries."""


class FileLog:
    """A Parquet-backed log. Offsets are unique and increase across writes, but have gaps."""

    def __init__(
        self, folder: Folder, schema: StructType, max_batch_bytes: int | None = None
    ):
        self.folder = folder
        self.schema = schema
        self.max_batch_bytes = max_batch_bytes
        self._segments = SegmentStore(folder)

    def read(self) -> DataFrame:
        """Read all records currently in the log."""
        if not self.folder.exists():
            return self._segments.read([], self.schema)
        return self._retained(read_parquet(self.folder, self.schema))

    def end_offset(self) -> int | None:
        """Return the highest offset, or None if the log is empty."""
        for segment in reversed(self._segments.all()):
            if (
                end := _get_max_offset(self._segments.read([segment], self.schema))
            ) is not None:
                return end
        # Externally written files have no known order, so scan them all.
        return _get_max_offset(self.read()) if self._has_files() else None

    def position(self, start: StartPosition) -> int | None:
        return (
            self.end_offset() if _validate_start_position(start) == "latest" else None
        )

    def stream(self, position: int | None = None) -> DataFrame:
        if not self.folder.exists():
            self.folder.make()
        records = self._retained(
            stream_parquet(self.folder, self.schema, self.max_batch_bytes)
        )
        return (
            records
            if position is None
            else records.filter(col("log_offset") > position)
        )

    def append(self, records: DataFrame, token: str | None = None) -> None:
        """Add records. Offsets that they bring are kept, and must lie above those in the log."""
        with self._segments.listed_once():
            if "log_offset" not in records.columns:
                end = self.end_offset()
                offsets = _generate_offsets(0 if end is None else end + 1)
                records = records.withColumn("log_offset", offsets)
            elif not self._segments.has(token) and self._overlaps(records):
                raise ValueError(f"new offsets must lie above those in {self.folder}")
            self._segments.write(records.select(*self.schema.names), token)

    def first_offset(self) -> int | None:
        """Return the log start offset, or None if the log has never been truncated."""
        markers = (self.folder / "_starts").names()
        return max(
            (int(name) for name in markers if not name.startswith("_")), default=None
        )

    def truncate(self, first_offset: int) -> None:
        """Exclude records below ``first_offset`` from reads and streams started after this call.

        No files are rewritten, so running streams see no duplicates. Use ``expired`` to find the
        segments that can be deleted.
        """
        if (current := self.first_offset()) is None or first_offset > current:
            (self.folder / "_starts").write_note(str(first_offset), first_offset)

    def expired(self) -> list[Segment]:
        """Return the segments before the first retained record, for a retention job to delete."""
        segments = self._segments.all()
        records = self._retained(self._segments.read(segments, self.schema))
        if not segments or records.isEmpty():
            return []
        first_file = (
            records.select("_metadata.file_path").agg(F.min("file_path")).first()[0]
        )
        return [
            segment for segment in segments if segment.name < first_file.split("/")[-2]
        ]

    def _has_files(self) -> bool:
        return self.folder.is_file() or self.folder.has_child("[!_.]*")

    def _retained(self, records: DataFrame) -> DataFrame:
        first = None if self.folder.is_file() else self.first_offset()
        return records if first is None else records.filter(col("log_offset") >= first)

    def _overlaps(self, records: DataFrame) -> bool:
        end = self.end_offset()
        return (
            end is not None and not records.filter(col("log_offset") <= end).isEmpty()
        )


class PartitionedFileLog(FileLog):
    """A partitioned file log with per-partition offsets."""

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        n_partitions: int,
        max_batch_bytes: int | None = None,
    ):
        """Open or create the log. Records without a partition are hashed into ``n_partitions``."""
        super().__init__(folder, add_partition_field(schema), max_batch_bytes)
        if not (folder / _PARTITION_LAYOUT_FILE).exists():
            if self._segments.all():
                raise FileExistsError(f"{folder} is a log without partitions")
            folder.write_note(_PARTITION_LAYOUT_FILE, n_partitions)
        elif (stored_count := folder.read_note(_PARTITION_LAYOUT_FILE)) != n_partitions:
            raise ValueError(
                f"{folder} has {stored_count} partitions, not {n_partitions}"
            )
        self.n_partitions = n_partitions
        self._n_segments_seen = 0
        self._end: int | None = None

    def partition_of(self, key: Column, otherwise: Column) -> Column:
        """Return the hash partition for ``key``, hashing ``otherwise`` when the key is null."""
        key_hash = when(key.isNotNull(), xxhash64(key)).otherwise(xxhash64(otherwise))
        return pmod(key_hash, lit(self.n_partitions)).cast("int")

    def end_offset(self) -> int | None:
        """Return the highest offset across all partitions, scanning each segment only once."""
        new_segments = [
            s for s in self._segments.all() if s.number >= self._n_segments_seen
        ]
        if new_segments:
            end = _get_max_offset(self._segments.read(new_segments, self.schema))
            self._end = max(
                (n for n in (self._end, end) if n is not None), default=None
            )
            self._n_segments_seen = new_segments[-1].number + 1
        return self._end

    def position(self, start: StartPosition) -> list[list[int]]:
        """Return ``[partition, offset]`` pairs to start after; other partitions are read fully."""
        if _validate_start_position(start) == "earliest":
            return []
        return [
            list(row)
            for row in self.read().groupBy(PARTITION).max("log_offset").collect()
        ]

    def stream(self, position: list[list[int]] | None = None) -> DataFrame:
        return super().stream().filter(_is_after_offsets(position or []))

    def append(self, records: DataFrame, token: str | None = None) -> None:
        """Append records, hash-partitioning by ``key`` unless they specify a partition."""
        if PARTITION not in records.columns:
            key = col("key") if "key" in records.columns else lit(None)
            records = records.withColumn(
                PARTITION, self.partition_of(key, col("payload"))
            )
        super().append(records, token)

    def _overlaps(self, records: DataFrame) -> bool:
        end_offsets = self.position("latest")
        return (
            bool(end_offsets)
            and not records.filter(~_is_after_offsets(end_offsets)).isEmpty()
        )


@dataclass(frozen=True)
class KafkaLog:
    """A log backed by a Kafka topic. Requires Spark's Kafka connector; writes are at-least-once."""

    spark: SparkSession
    servers: str
    topic: str
    options: dict[str, str] = field(default_factory=dict)

    def position(self, start: StartPosition) -> StartPosition:
        # The connector resolves and checkpoints the starting offsets on the first run.
        return _validate_start_position(start)

    def stream(self, position: StartPosition | None = None) -> DataFrame:
        records = self.spark.readStream.load(
            **self._connection(),
            subscribe=self.topic,
            startingOffsets=position or "earliest",
        )
        return records.select(
            col("partition").alias(PARTITION),
            col("offset").alias("log_offset"),
            col("value").alias("payload"),
            col("timestamp").alias("logged_at"),
        )

    def append(self, records: DataFrame, token: str | None = None) -> None:
        """Publish records. Those with the same ``key`` share a partition, preserving order."""
        key_columns = ["key"] if "key" in records.columns else []
        writer = records.select(*key_columns, col("payload").alias("value")).write
        writer.save(**self._connection(), topic=self.topic)

    def _connection(self) -> dict[str, str]:
        return {
            "format": "kafka",
            "kafka.bootstrap.servers": self.servers,
            **self.options,
        }


def open_log(
    spark: SparkSession,
    address: str,
    schema: StructType,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
) -> Log:
    """Open the log at a ``kafka://<servers>/<topic>`` URI or a folder path."""
    if address.startswith(_KAFKA_SCHEME):
        servers, _, topic = address.removeprefix(_KAFKA_SCHEME).partition("/")
        if not (servers and topic):
            raise ValueError(
                f"expected {_KAFKA_SCHEME}<servers>/<topic>, not {address!r}"
            )
        return KafkaLog(spark, servers, topic)
    folder = Folder(spark, address)
    if (folder / _PARTITION_LAYOUT_FILE).exists():
        return PartitionedFileLog(
            folder, schema, folder.read_note(_PARTITION_LAYOUT_FILE), max_batch_bytes
        )
    return FileLog(folder, schema, max_batch_bytes)


def open_ordered_log(spark: SparkSession, address: str, schema: StructType) -> FileLog:
    """Open an unpartitioned file log, for jobs that need totally ordered offsets."""
    log = open_log(spark, address, schema)
    if type(log) is not FileLog:
        raise ValueError(
            f"{address} must be a folder with a log that has no partitions"
        )
    return log


def open_landed_log(spark: SparkSession, data_dir: str, name: str) -> FileLog:
    """Open the landed ``message_log`` or ``update_log`` table as a log."""
    return FileLog(
        get_table_folder(spark, data_dir, name),
        LANDED_TABLE_SCHEMAS[name],
        MAX_BATCH_BYTES,
    )


def _validate_start_position(start: StartPosition) -> StartPosition:
    if start not in ("earliest", "latest"):
        raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
    return start


def _is_after_offsets(end_offsets: list[list[int]]) -> Column:
    """Build a predicate for records past their partition's end offset. Unlisted partitions pass."""
    if not end_offsets:
        return lit(True)
    offset_by_partition = create_map(
        *(lit(value) for pair in end_offsets for value in pair)
    )
    return coalesce(col("log_offset") > offset_by_partition[col(PARTITION)], lit(True))


def _get_max_offset(records: DataFrame) -> int | None:
    return records.agg(F.max("log_offset")).first()[0]


def _generate_offsets(start_offset: int) -> Column:
    """Generate unique offsets without a shuffle by interleaving them across tasks."""
    row_in_task = monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    return shiftleft(row_in_task, _TASK_BITS) + spark_partition_id() + start_offset
