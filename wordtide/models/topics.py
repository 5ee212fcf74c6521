"""Topic discovery by clustering channels with similar word usage.

Channel similarity is based on shared words, each weighted by its rarity (the scaling used in
correspondence analysis). The leading eigenvectors of the similarity matrix are computed by subspace
iteration over the sparse ``(channel, word)`` rows, so the vocabulary is never truncated.
Channels are then clustered in that subspace with k-means.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    lit,
    log,
    posexplode,
)

from wordtide.models.profiles import ChannelProfiles
from wordtide.operators.counting import count_words_repartitioned
from wordtide.operators.ranking import CLOUD_SIZE, top_terms, with_weights
from wordtide.operators.skew import packed_lookup_join
from wordtide.sources.scratch import materialize

N_TOPICS = 8

# Additive smoothing of the masses, to limit the influence of tiny channels and very rare words.
_CHANNEL_PRIOR = 20
_WORD_PRIOR = 5


def channel_topics(messages: DataFrame, n_topics: int = N_TOPICS) -> DataFrame:
    """Assign a ``topic`` to every channel that has at least one word."""
    return cluster_channels(
        materialize(count_words_repartitioned(messages, "channel_id")), n_topics
    )


def topic_clouds(
    messages: DataFrame, n_topics: int = N_TOPICS, size: int = CLOUD_SIZE
) -> DataFrame:
    """Build a weighted cloud of each topic's most distinctive words.

    A word occurs ``total`` times across ``n_channels`` of the topic's channels. Its ``score`` is
    ``n_channels * log(total / expected)``, with the expected count based on the topic's share of
    all occurrences. This downweights both globally common words and words specific to one channel.
    """
    counts = materialize(count_words_repartitioned(messages, "channel_id"))
    topics = materialize(cluster_channels(counts, n_topics))
    topic_counts = materialize(
        packed_lookup_join(counts, topics, "channel_id")
        .groupBy("topic", "word")
        .agg(count("*").alias("n_channels"), F.sum("total").alias("total"))
    )
    topic_sizes = topic_counts.groupBy("topic").agg(F.sum("total").alias("size"))
    share = col("size") / F.sum("size").over(Window.partitionBy())
    expected = col("share") * F.sum("total").over(Window.partitionBy("word"))
    shares = topic_sizes.select("topic", share.alias("share"))
    scored = topic_counts.join(broadcast(shares), "topic").withColumn(
        "score", col("n_channels") * log(col("total") / expected)
    )
    clouds = with_weights(
        top_terms(scored, "score", size, by=["topic"]), "score", by=["topic"]
    )
    return clouds.select(
        "topic", "word", "place", "n_channels", "total", "score", "weight"
    )


def cluster_channels(
    counts: DataFrame,
    n_topics: int = N_TOPICS,
    n_iterations: int = 4,
    n_starts: int = 3,
) -> DataFrame:
    """Assign a 1-based ``topic`` to each channel in materialized ``(channel_id, word, total)`` rows.

    Only fixed-size matrices are collected to the driver. A channel with no shared words goes to the
    least compact cluster. The lowest-cost result of ``n_starts`` k-means runs is used.
    """
    basis = _compute_principal_directions(counts, 2 * n_topics, n_iterations)
    # Skip the leading direction: it is the average profile, which all channels share.
    point = array_to_vector(array(*basis.columns[2 : max(n_topics, 2) + 1])).alias(
        "point"
    )
    normalizer = Normalizer(inputCol="point", outputCol="features")
    normalized = normalizer.transform(basis.select("channel_id", point)).drop("point")
    features = materialize(normalized.sortWithinPartitions("channel_id"))
    if n_topics == 1 or len(features.select("features").distinct().take(2)) < 2:
        return features.select("channel_id", lit(1).alias("topic"))
    models = (
        KMeans(k=n_topics, seed=seed, tol=0.01).fit(features)
        for seed in range(n_starts)
    )
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        features
    )
    return clustered.select("channel_id", (col("prediction") + 1).alias("topic"))


def _compute_principal_directions(
    counts: DataFrame, n_components: int, n_iterations: int
) -> DataFrame:
    """Return channel coordinates on ``n_components`` orthonormal directions, dominant first.

    Each iteration projects the coordinates onto words and back, using square-root counts scaled by
    channel and word mass. Self-similarity is subtracted, or words unique to one channel would form
    a direction of their own. Those words therefore cancel out and are left out of the projection.
    """
    names = [f"x{i}" for i in range(n_components)]
    initial_signs = [
        f"sign(xxhash64(channel_id, '{name}')) AS {name}" for name in names
    ]
    scaled_exprs = [f"scale * {name} AS {name}" for name in names]
    correction_exprs = [f"-own * scale * {name} AS {name}" for name in names]
    sum_exprs = [expr(f"sum({name}) * max(scale) AS {name}") for name in names]
    constants = [F.max(name).alias(name) for name in ("scale", "own")]

    # From here on words are only compared for equality, so replace them with their hashes.
    sqrt_counts = counts.selectExpr(
        "channel_id", "xxhash64(word) AS word", "sqrt(total) AS value"
    )
    entries = sqrt_counts.filter("channel_id IS NOT NULL")
    scale = expr(f"1 / sqrt(sum(value) + {_CHANNEL_PRIOR}) AS scale")
    channels = entries.groupBy("channel_id").agg(scale)
    profiles = ChannelProfiles(entries, materialize(_find_shared_words(sqrt_counts)))
    basis = materialize(
        channels.join(profiles.own_shares(), "channel_id", "left").fillna(0, "own")
    )
    basis = basis.selectExpr("*", *initial_signs)
    with profiles.round_trips() as project:
        for n_remaining in reversed(range(n_iterations)):
            projected = project(basis.selectExpr("channel_id", *scaled_exprs))
            corrections = basis.selectExpr(
                "channel_id", "scale", "own", *correction_exprs
            )
            contributions = projected.unionByName(corrections, allowMissingColumns=True)
            basis = materialize(
                contributions.groupBy("channel_id").agg(*constants, *sum_exprs)
            )
            # Orthonormalizing every other iteration is enough to keep the directions independent.
            if n_remaining % 2 == 0:
                basis = _orthonormalize(basis, names)
    return basis.select("channel_id", *names)


def _find_shared_words(sqrt_counts: DataFrame) -> DataFrame:
    """Return ``(word, mass, n_channels)`` for words used in more than one channel."""
    words = sqrt_counts.groupBy("word").agg(
        (F.sum("value") + _WORD_PRIOR).alias("mass"),
        count("channel_id").alias("n_channels"),
    )
    return words.filter("n_channels > 1")


def _orthonormalize(df: DataFrame, names: list[str]) -> DataFrame:
    """Orthonormalize the named columns, in descending order of their Gram matrix's eigenvalues."""
    vector = array(*names)
    entries = df.select(posexplode(vector).alias("position", "entry"), *names)
    gram_matrix = np.zeros((len(names), len(names)))
    sums = (expr(f"sum(entry * {name})") for name in names)
    for position, *row in entries.groupBy("position").agg(*sums).collect():
        gram_matrix[position] = row
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    is_nonzero = eigenvalues > 1e-12 * max(eigenvalues[-1], 1e-12)
    transform = (
        eigenvectors * is_nonzero / np.sqrt(np.where(is_nonzero, eigenvalues, 1))
    )
    transformed_exprs = [
        " + ".join(f"{weight!r}D * {name}" for weight, name in zip(axis, names))
        + f" AS {new_name}"
        for axis, new_name in zip(transform.T[::-1].tolist(), names)
    ]
    return df.selectExpr(*df.drop(*names).columns, *transformed_exprs)
