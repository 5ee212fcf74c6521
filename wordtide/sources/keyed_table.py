"""Merge-on-read upserts on Parquet: writes append changes, reads keep the latest row per key."""

from collections.abc import Sequence
from decimal import Decimal
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by
from pyspark.sql.types import DecimalType, StructType

from wordtide.sources.folder import Folder
from wordtide.sources.schemas import BOOLEAN, validate_schema, build_schema
from wordtide.sources.segments import Segment, SegmentStore

REVISION = "revision"
DELETED = "deleted"
# Revision of rows loaded by ``replace``, so that any upsert takes precedence over them.
BASE_REVISION = -(2**63)

_METADATA_FILE = "_table.json"
# A revision combines an epoch, incremented when the writer changes, with a 64-bit sequence number.
_REVISION_TYPE = DecimalType(38, 0)
_EPOCH_SPAN = 2**64


class KeyedTable:
    """A table with one row per key.

    If no ``schema`` is declared, it is inferred from the first write.
    """

    def __init__(
        self, folder: Folder, keys: Sequence[str], schema: StructType | None = None
    ):
        self.folder = folder
        self.keys = list(keys)
        self.segments = SegmentStore(folder)
        self._declared_schema = schema
        self._created_schema: StructType | None = None
        self._epoch = 0

    @classmethod
    def open(cls, folder: Folder) -> Self:
        """Open an existing table using the key columns stored in its metadata."""
        return cls(folder, folder.read_note(_METADATA_FILE)["keys"])

    def exists(self) -> bool:
        if self._created_schema is None and (self.folder / _METADATA_FILE).exists():
            self._created_schema = StructType.fromJson(
                self.folder.read_note(_METADATA_FILE)["schema"]
            )
        return self._created_schema is not None

    @property
    def schema(self) -> StructType:
        """The stored schema, or the declared schema if the table does not exist yet."""
        schema = self._created_schema if self.exists() else self._declared_schema
        if schema is None:
            raise FileNotFoundError(f"no table at {self.folder}")
        return schema

    def create(self, like: DataFrame | None = None) -> None:
        """Create an empty table if none exists. An existing table keeps its schema and rows."""
        if not self.exists():
            infer_schema = like is not None and self._declared_schema is None
            schema = like.schema if infer_schema else self.schema
            self.folder.write_note(
                _METADATA_FILE, {"keys": self.keys, "schema": schema.jsonValue()}
            )

    def read(self, with_revision: bool = False) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        Filters on key columns are pushed down to the Parquet scan, before the merge.
        """
        df = drop_tombstones(self._merged(self.segments.current()))
        return df.select(*self.schema.names, *([REVISION] if with_revision else []))

    def upsert(
        self, df: DataFrame, token: str | None = None, writer: str = "revisions"
    ) -> None:
        """Insert rows, fully replacing any with a matching key. Keys in ``df`` must be unique.

        The last write wins, except among consecutive writes from one ``writer`` that supply a
        ``revision`` column (e.g. log offsets): there the highest revision wins regardless of write
        order. Rows whose optional ``deleted`` column is true delete their key. A write is skipped
        if its ``token`` has already been committed.
        """
        self._admit(df.drop(REVISION, DELETED))
        with self.segments.listed_once():
            if REVISION in df.columns:
                sequence_number = col(REVISION)
            else:
                sequence_number, writer = lit(self.segments.next_number()), ""
            revision = (
                lit(Decimal(self._epoch_of(writer) * _EPOCH_SPAN)) + sequence_number
            )
            self.segments.write(
                df.withColumn(REVISION, revision.cast(_REVISION_TYPE)), token
            )
            self.segments.fold_if_due(self._folded)

    def replace(self, df: DataFrame, token: str | None = None) -> None:
        """Atomically overwrite the table with ``df``, whose keys must be unique."""
        self._admit(df)
        self.segments.write(df, token, first=0)

    def adopt(self, staging_dir: Folder) -> None:
        """Like ``replace``, but commit files already staged on the same file system."""
        self.create()
        self.segments.adopt(staging_dir, first=0)

    def compact(self) -> None:
        """Compact all segments into one, so reads skip the merge until the next upsert."""
        self.segments.write(self.read(with_revision=True), first=0)

    def last_revision(self) -> Decimal:
        """Return the highest stored revision. The next upsert without revisions will exceed it."""
        max_revision = (
            self._stored(self.segments.current()).agg(F.max(REVISION)).first()[0]
        )
        return Decimal(BASE_REVISION) if max_revision is None else max_revision

    def _epoch_of(self, writer: str) -> int:
        """Return the current epoch if ``writer`` owns it; otherwise start and return a new one."""
        epochs_dir = self.folder / "_epochs"
        while (epochs_dir / f"{self._epoch + 1}.json").exists():
            self._epoch += 1
        if self._epoch == 0 or epochs_dir.read_note(f"{self._epoch}.json") != writer:
            epochs_dir.write_note(f"{self._epoch + 1}.json", writer)
            self._epoch += 1
        return self._epoch

    def _admit(self, df: DataFrame) -> None:
        self.create(like=df)
        validate_schema(df.schema, self.schema, self.folder.path)

    def _stored(self, segments: list[Segment]) -> DataFrame:
        df = self.segments.read(segments, build_storage_schema(self.schema))
        return df.withColumn(REVISION, coalesce(REVISION, lit(BASE_REVISION)))

    def _merged(self, segments: list[Segment]) -> DataFrame:
        df = self._stored(segments)
        return get_latest_rows(df, self.keys) if len(segments) > 1 else df

    def _folded(self, segments: list[Segment]) -> DataFrame:
        """Merge segments for compaction, keeping tombstones while older segments remain."""
        df = self._merged(segments)
        return drop_tombstones(df) if segments[0].first == 0 else df


def build_storage_schema(schema: StructType) -> StructType:
    """Return the schema of a table's data files. Columns missing from a file are read as null."""
    return StructType(
        [*schema, *build_schema(**{REVISION: _REVISION_TYPE, DELETED: BOOLEAN})]
    )


def get_latest_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest revision for each key."""
    revision = coalesce(REVISION, lit(BASE_REVISION))
    value_columns = df.drop(*keys).columns
    return df.groupBy(*keys).agg(
        *(max_by(name, revision).alias(name) for name in value_columns)
    )


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Drop rows marked as deleted."""
    return df.filter(f"{DELETED} IS NOT TRUE")
