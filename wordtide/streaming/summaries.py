"""Track the most frequent words (heavy hitters) with fixed-size state."""

from pyspark.sql import DataFrame

from wordtide.operators.counting import count_words
from wordtide.operators.sketches import MisraGriesSummary
from wordtide.sources.folder import Folder
from wordtide.sources.keyed_table import KeyedTable
from wordtide.streaming.job import MicroBatch, StreamJob


def summary_table(folder: Folder) -> KeyedTable:
    """Return the output table for ``frequent_words``."""
    return KeyedTable(folder, ["word"], MisraGriesSummary.SCHEMA)


def frequent_words(
    texts: DataFrame,
    table: KeyedTable,
    checkpoint: Folder,
    sketch: MisraGriesSummary = MisraGriesSummary(),
) -> StreamJob:
    """Create a job that merges each batch's word counts into a Misra-Gries summary, its only state."""

    def merge_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table.replace(sketch.merge(table.read(), count_words(batch_df)), batch.token)

    return StreamJob(texts.select("content"), merge_batch, checkpoint)
