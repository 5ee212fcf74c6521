"""Parquet readers with explicit schemas. Landed tables live at ``<data_dir>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wordtide.sources.folder import Folder
from wordtide.sources.schemas import LANDED_TABLE_SCHEMAS

# Cap the micro-batch size when catching up on a backlog, to limit reprocessing after a failure.
MAX_BATCH_BYTES = 256 * 2**30

# By default, Spark silently skips files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "365000d"


def get_table_folder(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return the location of a landed table, which may be a file or a folder."""
    return Folder(spark, f"{data_dir}/{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a landed table.

    Use ``spread`` for tables of long texts: it repartitions a single-file table, which Spark may
    be unable to split, across all cores. A folder of files is never repartitioned.
    """
    folder = get_table_folder(spark, data_dir, name)
    df = read_parquet(folder, LANDED_TABLE_SCHEMAS[name])
    if spread and folder.is_file():
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table as a stream. Row order is not guaranteed."""
    return stream_parquet(
        get_table_folder(spark, data_dir, name),
        LANDED_TABLE_SCHEMAS[name],
        MAX_BATCH_BYTES,
    )


def read_parquet(folder: Folder, schema: StructType) -> DataFrame:
    """Read a Parquet file, or all files in a folder and its sub-folders or partitions."""
    reader = folder.spark.read.schema(schema).option(
        "recursiveFileLookup", _is_plain(folder)
    )
    return reader.parquet(folder.path).select(*schema.names)


def stream_parquet(
    folder: Folder, schema: StructType, max_batch_bytes: int | None = None
) -> DataFrame:
    """Like ``read_parquet``, but return a stream that also picks up new files.

    Without ``max_batch_bytes``, each micro-batch processes all available files.
    """
    reader = create_file_stream_reader(folder.spark, max_batch_bytes).schema(schema)
    reader = reader.option("recursiveFileLookup", _is_plain(folder))
    if folder.is_file():
        # The file source rejects a single file path, so use a glob that matches only that file.
        parent, slash, name = folder.path.rpartition("/")
        return reader.parquet(f"{parent}{slash}{{{name}}}")
    return reader.parquet(folder.path)


def create_file_stream_reader(
    spark: SparkSession, max_batch_bytes: int | None
) -> DataStreamReader:
    """Create a stream reader that processes each file exactly once, regardless of its age."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(nulls)} LIMIT 0")


def _is_plain(folder: Folder) -> bool:
    """Return True if the folder has no Hive-style ``column=value`` partitions."""
    return not folder.has_child("*=*")
