"""Named count tables under one root folder, grouped into families by name prefix."""

import hashlib
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, create_map, lit, octet_length, sha2, when

from wordtide.sources.folder import Folder
from wordtide.sources.keyed_table import (
    KeyedTable,
    get_latest_rows,
    build_storage_schema,
    drop_tombstones,
)
from wordtide.sources.landed import create_empty_df
from wordtide.sources.schemas import (
    COUNT_TABLE_SCHEMA,
    STORED_COUNTS_SCHEMA,
    validate_schema,
)

MAIN_TABLE = "words"

_TABLE_SUFFIX = ".table"
# URL-encoded names over this limit are too long for a folder name. Such tables use a digest with
# a prefix that no encoded name can contain, and a metadata file stores the original name.
_MAX_LABEL_CHARS = 240
_DIGEST_PREFIX = "@"


class CountStore:
    """A folder of count tables, each of which holds one ``total`` per ``word``."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._long_names = folder / "_long-names"

    def table(self, name: str = MAIN_TABLE) -> KeyedTable:
        """Return the count table for ``name``, which may be any string. It need not exist yet."""
        encoded_name = _encode_table_name(name)
        if (
            encoded_name.startswith(_DIGEST_PREFIX)
            and not (self._long_names / encoded_name).exists()
        ):
            self._long_names.write_note(encoded_name, name)
        return KeyedTable(
            self.folder / (encoded_name + _TABLE_SUFFIX), ["word"], COUNT_TABLE_SCHEMA
        )

    def names(self, prefix: str = "") -> list[str]:
        """List the table names that start with a literal, case-sensitive prefix."""
        entries = (
            entry for entry in self.folder.names() if entry.endswith(_TABLE_SUFFIX)
        )
        names = (self._name(entry.removesuffix(_TABLE_SUFFIX)) for entry in entries)
        return [name for name in names if name.startswith(prefix)]

    def read_family(self, prefix: str) -> DataFrame:
        """Read the tables that currently match a prefix, as ``(table_name, word, total)``.

        Other tables are not opened. A word stored in several tables yields one row per table.
        """
        names = self.names(prefix)
        table_segments = [self.table(name).segments for name in names]
        paths_by_table = [
            segments.paths(segments.current()) for segments in table_segments
        ]
        # Two scans cover any number of tables; single-segment tables need no merge or shuffle.
        single_segment = self._scan(
            [paths[0] for paths in paths_by_table if len(paths) == 1]
        )
        multi_segment = self._scan(
            [path for paths in paths_by_table if len(paths) > 1 for path in paths]
        )
        df = single_segment.unionByName(
            get_latest_rows(multi_segment, ["table_name", "word"])
        )
        name_map_args = [
            lit(text) for name in names for text in (_encode_table_name(name), name)
        ]
        if name_map_args:
            df = df.withColumn(
                "table_name", create_map(*name_map_args)[col("table_name")]
            )
        return drop_tombstones(df).select(*STORED_COUNTS_SCHEMA.names)

    def replace_tables(self, df: DataFrame) -> list[str]:
        """Overwrite each table named in ``(table_name, word, total)`` rows and return the names.

        All tables are staged in a single pass over the input; each is then committed atomically.
        """
        validate_schema(df.schema, STORED_COUNTS_SCHEMA, self.folder.path)
        staging_dir = self.folder.make_scratch("_draft") / "tables"
        # Hex encoding gives a valid folder name for any short table name, even an empty one.
        is_short = octet_length("table_name") <= _MAX_LABEL_CHARS // 2
        hex_name = when(is_short, concat(lit("x"), F.hex("table_name")))
        partition_col = hex_name.otherwise(sha2("table_name", 256)).alias("table")
        df.select(partition_col, "*").write.partitionBy("table").parquet(
            staging_dir.path
        )
        partition_dirs = (
            staging_dir / entry
            for entry in staging_dir.names()
            if entry.startswith("table=")
        )
        staged_tables = {
            _get_staged_table_name(folder): folder for folder in partition_dirs
        }
        for name, folder in staged_tables.items():
            self.table(name).adopt(folder)
        return list(staged_tables)

    def replace_family(self, prefix: str, df: DataFrame) -> None:
        """Run ``replace_tables``, then truncate the family's tables that are absent from ``df``."""
        replaced_names = self.replace_tables(df)
        for name in set(self.names(prefix)).difference(replaced_names):
            self.table(name).replace(
                create_empty_df(self.folder.spark, COUNT_TABLE_SCHEMA)
            )

    def _name(self, encoded_name: str) -> str:
        is_digest = encoded_name.startswith(_DIGEST_PREFIX)
        return (
            self._long_names.read_note(encoded_name)
            if is_digest
            else unquote(encoded_name)
        )

    def _scan(self, segment_paths: list[str]) -> DataFrame:
        """Read the given segments, adding each row's encoded table name as ``table_name``."""
        spark = self.folder.spark
        schema = build_storage_schema(COUNT_TABLE_SCHEMA)
        if not segment_paths:
            return create_empty_df(spark, build_storage_schema(STORED_COUNTS_SCHEMA))
        # The file path is URI-encoded and ends in <encoded_name>.table/<segment>/<file>.
        relative_path_expr = "substring_index(_metadata.file_path, '/', -3)"
        name_expr = (
            f"url_decode(substring_index({relative_path_expr}, '{_TABLE_SUFFIX}/', 1))"
        )
        df = spark.read.schema(schema).parquet(*segment_paths)
        return df.selectExpr(f"{name_expr} AS table_name", "*")


def _encode_table_name(name: str) -> str:
    encoded_name = quote(name, safe="")
    if len(encoded_name) <= _MAX_LABEL_CHARS:
        return encoded_name
    return _DIGEST_PREFIX + hashlib.sha256(name.encode()).hexdigest()


def _get_staged_table_name(partition_dir: Folder) -> str:
    """Return the table name of a ``replace_tables`` partition; long names come from its rows."""
    partition_value = partition_dir.path.rpartition("=")[2]
    if partition_value.startswith("x"):
        return bytes.fromhex(partition_value[1:]).decode()
    return (
        partition_dir.spark.read.schema(STORED_COUNTS_SCHEMA)
        .parquet(partition_dir.path)
        .first()
        .table_name
    )
