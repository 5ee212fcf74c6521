"""Append-only Parquet storage made of numbered segments.

Each segment is written to a hidden staging directory and committed by an atomic rename. Its name
includes the write's idempotency token, so retries can be detected. Segments are never modified or
deleted. Like Spark's own checkpoints, this requires a single writer at a time and a file system
with atomic renames.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract, substring_index
from pyspark.sql.types import StructType

from wordtide.sources.folder import Folder
from wordtide.sources.landed import create_empty_df, read_parquet, stream_parquet
from wordtide.sources.schemas import validate_schema

_SEGMENT_NAME_PATTERN = re.compile(r"(\d{12})-from(\d+)-(.+)")
_COMPACTION_FAN_IN = 8
_REWRITE_PREFIX = "rewrite-"
# Stage writes one level down, where readers never list. On some file systems a running stream fails
# if an entry, even a hidden one, is renamed between being listed and having its status read.
_STAGING_DIR = "_drafts"


class Segment(NamedTuple):
    """The files from one write, superseding earlier segments numbered ``first`` or higher."""

    number: int
    first: int
    token: str

    @property
    def name(self) -> str:
        return f"{self.number:012d}-from{self.first}-{self.token}"

    @property
    def n_writes(self) -> int:
        return self.number - self.first + 1


class SegmentStore:
    """Reads, writes and compacts the segments in a folder."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._listing: list[Segment] | None = None

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache the folder listing for the duration of a write. Safe with a single writer."""
        is_outermost = self._listing is None
        self._listing = self.all()
        try:
            yield
        finally:
            if is_outermost:
                self._listing = None

    def all(self) -> list[Segment]:
        """Return all segments, oldest first."""
        if (listing := self._listing) is not None:
            return listing
        matches = filter(
            None, map(_SEGMENT_NAME_PATTERN.fullmatch, self.folder.names())
        )
        return [Segment(int(match[1]), int(match[2]), match[3]) for match in matches]

    def current(self) -> list[Segment]:
        """Return the active (not superseded) segments, oldest first."""
        active: list[Segment] = []
        for segment in reversed(self.all()):
            if not active or segment.number < active[-1].first:
                active.append(segment)
        return active[::-1]

    def superseded(self) -> list[Segment]:
        """Return the segments that new reads no longer use, for a retention job to delete.

        The newest one is excluded because a restarted job may still check its token.
        """
        segments, active = self.all(), set(self.current())
        return [segment for segment in segments if segment not in active][:-1]

    def paths(self, segments: list[Segment]) -> list[str]:
        return [f"{self.folder}/{segment.name}" for segment in segments]

    def read(self, segments: list[Segment], schema: StructType) -> DataFrame:
        """Read the given segments as a snapshot that is unaffected by later writes."""
        if not segments:
            return create_empty_df(self.folder.spark, schema)
        return self.folder.spark.read.schema(schema).parquet(*self.paths(segments))

    def write(
        self, df: DataFrame, token: str | None = None, first: int | None = None
    ) -> None:
        """Write ``df`` as a new segment, unless ``token`` has already been committed.

        If ``first`` is set, the new segment supersedes all segments from that number onwards.
        """
        with self.listed_once():
            if self.has(token):
                # Force evaluation: a stateful stream commits state only when the batch is computed.
                df.write.format("noop").mode("append").save()
                return
            staging_dir = (self.folder / _STAGING_DIR).draft()
            df.write.parquet(staging_dir.path)
            self.adopt(staging_dir, token, first)

    def has(self, token: str | None) -> bool:
        """Return whether a write with this token has been committed."""
        return any(segment.token == token for segment in self.all())

    def adopt(
        self, staging_dir: Folder, token: str | None = None, first: int | None = None
    ) -> None:
        """Commit a fully written folder of Parquet files as the next segment."""
        number = self.next_number()
        segment = Segment(
            number, number if first is None else first, token or uuid.uuid4().hex
        )
        staging_dir.move_to(self.folder / segment.name)
        if self._listing is not None:
            self._listing = [*self._listing, segment]

    def next_number(self) -> int:
        return max((segment.number for segment in self.all()), default=-1) + 1

    def fold_if_due(self, merge: Callable[[list[Segment]], DataFrame]) -> None:
        """Compact the newest segments once their oldest spans no more writes than the rest combined.

        After n writes, about log n segments are active and no row has more rewrites than that.
        """
        newest = self.current()[-_COMPACTION_FAN_IN:]
        if len(newest) == _COMPACTION_FAN_IN and newest[0].n_writes <= sum(
            s.n_writes for s in newest[1:]
        ):
            self.write(merge(newest), first=newest[0].first)


class AppendTable:
    """A table with idempotent appends.

    Readable by any Parquet reader, unless it was rewritten and still contains superseded segments.
    """

    def __init__(self, folder: Folder, schema: StructType):
        self.folder = folder
        self.schema = schema
        self.segments = SegmentStore(folder)

    def append(self, df: DataFrame, token: str | None = None) -> None:
        validate_schema(df.schema, self.schema, self.folder.path)
        self.segments.write(df, token)

    def rewrite(self, retained_df: DataFrame, label: str) -> None:
        """Atomically overwrite the table with a subset of its rows."""
        validate_schema(retained_df.schema, self.schema, self.folder.path)
        if not self.segments.all():
            raise FileNotFoundError(
                f"{self.folder} has no segments that could be superseded"
            )
        self.segments.write(retained_df, _REWRITE_PREFIX + label, first=0)

    def rewrites(self) -> dict[str, int]:
        """Map each rewrite's label to its segment number, oldest first."""
        matches = (
            segment
            for segment in self.segments.all()
            if segment.token.startswith(_REWRITE_PREFIX)
        )
        return {
            segment.token.removeprefix(_REWRITE_PREFIX): segment.number
            for segment in matches
        }

    def read(self) -> DataFrame:
        """Read the active segments, or all Parquet files if the folder was written externally."""
        active = self.segments.current()
        if not active and self.folder.exists():
            return read_parquet(self.folder, self.schema)
        return self.segments.read(active, self.schema)

    def position(self) -> int:
        """Return the starting segment number for a new stream to store in its checkpoint."""
        return max(self.rewrites().values(), default=0)

    def stream(self, position: int, max_batch_bytes: int | None = None) -> DataFrame:
        """Stream each row once from ``position``, skipping later rewrites as they add no rows."""
        relative_path = substring_index(col("_metadata.file_path"), "/", -2)
        number = regexp_extract(
            relative_path, f"^{_SEGMENT_NAME_PATTERN.pattern}", 1
        ).try_cast("long")
        is_new = (number > position) & ~relative_path.contains(f"-{_REWRITE_PREFIX}")
        df = stream_parquet(self.folder, self.schema, max_batch_bytes)
        return df.filter(number.isNull() | (number == position) | is_new)
