"""Running counts per key, emitted alongside each micro-batch's rows for streaming deduplication.

The state is one count per key in a built-in aggregation. Unlike ``dropDuplicates`` or a stateful
function, this pre-aggregates before the shuffle, so a hot key does not overload a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by

RUNNING_COUNT = "tally"


def with_running_counts(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append one row for each key in a micro-batch, with the key's running row count in ``tally``."""
    running_counts = stream_df.groupBy(*keys).agg(count("*").alias(RUNNING_COUNT))
    return stream_df.unionByName(running_counts, allowMissingColumns=True)


def get_first_seen_rows(
    batch_df: DataFrame, keys: Sequence[str], order_column: str
) -> DataFrame:
    """Return the first row of each previously unseen key in a ``with_running_counts`` batch."""
    value_columns = batch_df.drop(*keys, RUNNING_COUNT).columns
    first_rows = batch_df.groupBy(*keys).agg(
        *(min_by(name, order_column).alias(name) for name in value_columns),
        (F.max(RUNNING_COUNT) == count(order_column)).alias("_is_new"),
    )
    return first_rows.filter("_is_new").drop("_is_new")
