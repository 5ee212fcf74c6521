"""Ingest JSON Lines files into the message table, upstream of stage 1."""

from pyspark.sql import DataFrame

from wordtide.sources.chat_export import ingest_lines
from wordtide.sources.folder import Folder
from wordtide.sources.landed import MAX_BATCH_BYTES, create_file_stream_reader
from wordtide.streaming.job import MicroBatch, StreamJob


def create_ingest_job(
    exports: Folder, messages: Folder, rejects: Folder, checkpoint: Folder
) -> StreamJob:
    """Create a job that ingests each file a chat client writes to ``exports`` exactly once."""

    def ingest_batch(lines: DataFrame, batch: MicroBatch) -> None:
        ingest_lines(lines, messages, rejects, batch.token)

    reader = create_file_stream_reader(exports.spark, MAX_BATCH_BYTES)
    return StreamJob(reader.text(exports.path), ingest_batch, checkpoint)
