"""Exact top-N terms and word cloud weights. Ties are always broken by UTF-8 byte order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bitwise_not,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wordtide.functions.text import fits_cloud
from wordtide.session import get_shuffle_partitions

# Number of words in a cloud, and its minimum and maximum font sizes.
CLOUD_SIZE = 50
MIN_WEIGHT = 18
MAX_WEIGHT = 72

# Up to this threshold, Spark applies a window's group limit in each partition before the shuffle.
_GROUP_LIMIT_CONF_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_terms(
    df: DataFrame,
    metric: str = "total",
    size: int | Column = CLOUD_SIZE,
    by: Sequence[str] = (),
    term: str = "word",
) -> DataFrame:
    """Return the top ``size`` terms by ``metric``, overall or per group, ranked in ``place``.

    Terms too long for a cloud are excluded. No task receives a whole group, only each partition's
    top candidates. When grouping, ``size`` may be a column holding a per-group limit.
    """
    order = [desc(metric), asc(term)]
    df = df.filter(fits_cloud(term))
    if not by:
        df = df.orderBy(*order).limit(size)
    elif isinstance(size, Column) or size > int(
        df.sparkSession.conf.get(_GROUP_LIMIT_CONF_KEY)
    ):
        salt = pmod(xxhash64(term), lit(get_shuffle_partitions(df.sparkSession)))
        df = _top_n_per_group(df, [*by, salt], order, size).drop("place")
    return _top_n_per_group(df, by, order, size)


def with_weights(
    cloud: DataFrame,
    metric: str = "total",
    by: Sequence[str] = (),
    min_weight: float = MIN_WEIGHT,
    max_weight: float = MAX_WEIGHT,
) -> DataFrame:
    """Add ``weight`` by min-max scaling the metric. If all values are equal, use ``min_weight``."""
    cloud_window = Window.partitionBy(*by)
    lowest = F.min(metric).over(cloud_window)
    highest = F.max(metric).over(cloud_window)
    scaled = try_divide(
        (col(metric) - lowest) * float(max_weight - min_weight), highest - lowest
    )
    return cloud.withColumn("weight", coalesce(scaled, lit(0.0)) + min_weight)


def word_cloud(
    counts: DataFrame,
    metric: str = "total",
    size: int = CLOUD_SIZE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top words with their ``place``, metric and ``weight``, overall or per group."""
    cloud = with_weights(top_terms(counts, metric, size, by), metric, by)
    return cloud.select(*by, "word", "place", metric, "weight")


def argmax_term(term: str, metric: str) -> Column:
    """Return an aggregate expression for a group's non-null term with the highest metric."""
    sort_key = struct(
        bitwise_not(metric).alias("reversed_metric"), col(term).alias("term")
    )
    return F.min(when(col(term).isNotNull(), sort_key))["term"]


def top_terms_per_step(
    intervals: DataFrame, metric: str = "total", size: int = CLOUD_SIZE
) -> DataFrame:
    """Rank words at every step, given rows valid over the interval ``[first_step, end_step)``.

    Exploding by step would produce vocabulary size times step count rows. Instead, each interval is
    decomposed into aligned power-of-two (dyadic) blocks, at most two per width. A block's rows are
    valid at all of its steps, so only its top terms need to be exploded. Steps are 0-based, and a
    word's intervals must not overlap. Adds ``step`` and ``place``.
    """
    first = col("first_step")
    end = col("end_step")
    width = col("width")
    levels = sequence(lit(0), length(F.bin(end - first)) - 1)
    low = call_function("div", first + width - 1, width)
    high = call_function("div", end, width)
    # At each width, keep the boundary blocks unless they merge into a block twice as wide.
    boundary_blocks = array(when(low % 2 == 1, low), when(high % 2 == 1, high - 1))
    blocks = (
        intervals.withColumn("level", explode(levels))
        .withColumn("width", F.pow(lit(2), "level").cast("long"))
        .filter(low < high)
        .withColumn("block", explode(boundary_blocks))
        .filter(col("block").isNotNull())
    )
    steps = sequence(col("block") * width, (col("block") + 1) * width - 1)
    candidates = (
        top_terms(blocks, metric, size, by=["width", "block"])
        .withColumn("step", explode(steps))
        .drop("first_step", "end_step", "level", "width", "block", "place")
    )
    return top_terms(candidates, metric, size, by=["step"])


def _top_n_per_group(
    df: DataFrame, by: Sequence[Column | str], order: list[Column], size: int | Column
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= size)
