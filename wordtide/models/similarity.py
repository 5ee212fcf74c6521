"""Distributional word similarity, based on co-occurrence with adjacent words.

A word's vector holds its positive pointwise mutual information (PPMI) with each neighbour (Levy and
Goldberg, 2014). Vectors are stored as sparse rows, so the search is exact over the full vocabulary.
Low counts are discounted rather than filtered out: there is no minimum word or pair frequency.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    floor,
    least,
    lit,
    log,
    octet_length,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wordtide.functions.literals import to_sql_in_list
from wordtide.functions.text import fits_cloud
from wordtide.operators.counting import count_neighbours
from wordtide.operators.graphs import to_directed_edges
from wordtide.operators.ranking import CLOUD_SIZE, top_terms
from wordtide.operators.skew import (
    assign_salt,
    salted_join,
    build_salt_count_expr,
    tasks_needed,
)
from wordtide.reports.clouds import top_words
from wordtide.sources.scratch import materialize

# Scale factor for storing vector entries as integers, so sums do not depend on row order.
_FIXED_POINT = 1000
# Limits on the number and byte length of the frequent words whose marginals are broadcast.
_COMMON_WORDS = 2**17
_COMMON_WORD_BYTES = 32
# Approximate number of vector entries that a task compares in memory at a time.
_BLOCK_ENTRIES = 2**20
_SUMS = pa.schema(
    {
        "target": pa.int32(),
        "similar_word": pa.binary(),
        "product": pa.float64(),
        "squares": pa.float64(),
        "n_shared": pa.int64(),
    }
)


def word_vectors(texts: DataFrame) -> DataFrame:
    """Return ``(word, context, affinity)`` for adjacent word pairs with positive PMI.

    A single co-occurrence of two rare words would otherwise score highest, so affinities are
    discounted by the co-occurrence count and the rarer word's marginal (Pantel and Lin, 2002).
    """
    pair_counts = materialize(count_neighbours(texts))
    edges = to_directed_edges(pair_counts).toDF("word", "context", "strength")
    marginals = materialize(
        edges.groupBy("word").agg(F.sum("strength").alias("word_strength"))
    )
    # Join the marginals once per pair, before expanding it to a row per direction.
    enriched = _with_marginals(pair_counts, marginals)
    pair_structs = ", ".join(
        f"struct({word} AS word, {context} AS context, "
        f"{word}_strength AS word_strength, {context}_strength AS context_strength)"
        for word, context in ("ab", "ba")
    )
    pairs = enriched.selectExpr(f"inline(array({pair_structs}))", "strength")
    total_strength = marginals.agg(F.sum("word_strength")).scalar()
    expected = col("word_strength") / total_strength * col("context_strength")
    min_marginal = least("word_strength", "context_strength")
    discount = _shrinkage_factor(col("strength"), 1) * _shrinkage_factor(
        min_marginal, 1
    )
    affinity = floor(log(col("strength") / expected) * discount * _FIXED_POINT + 0.5)
    return pairs.select("word", "context", affinity.alias("affinity")).where(
        col("affinity") > 0
    )


def find_nearest_words(
    vectors: DataFrame, words: Sequence[str], size: int = 10, shrinkage: int = 3
) -> DataFrame:
    """Return the top ``size`` other words by ``similarity`` for each of a few query words.

    The score is cosine similarity, shrunk towards zero for words that share few contexts and may
    match by chance. With ``shrinkage`` shared contexts, the score is halved.

    Vectors are partitioned into blocks by word. Each block receives the query entries for its own
    contexts and returns only its top matches, so elementwise products are never shuffled. A word
    with very many contexts is salted across several blocks, whose partial sums are then combined.
    """
    queries = materialize(vectors.where(f"word IN ({to_sql_in_list(words)})"))
    norms = queries.groupBy("word").agg(
        expr("sqrt(sum(affinity * affinity)) AS length")
    )
    targets = materialize(
        norms.selectExpr("row_number() OVER (ORDER BY word) AS target", "*")
    )
    target_rows = targets.selectExpr("target", "binary(word)", "length").collect()
    search_block = _make_block_search(
        [(i, bytes(word), norm) for i, word, norm in target_rows], size, shrinkage
    )

    n_blocks = tasks_needed(vectors, _BLOCK_ENTRIES)
    n_salts = build_salt_count_expr(vectors, ["word"], n_blocks)
    entries = vectors.where(fits_cloud("word")).select(
        assign_salt(lit(n_blocks), "word", assign_salt(n_salts, "context")).alias(
            "block"
        ),
        *(col(name).cast("binary") for name in ("word", "context")),
        "affinity",
        (n_salts > 1).alias("is_split"),
    )
    replicated = _replicate_to_blocks(queries.join(broadcast(targets), "word"), entries)
    blocks, query_blocks = (
        df.repartition(n_blocks, "block").groupBy("block")
        for df in (entries, replicated)
    )
    cosines = (
        blocks.cogroup(query_blocks)
        .applyInArrow(search_block, from_arrow_schema(_SUMS))
        .join(broadcast(targets), "target")
        .groupBy("word", col("similar_word").cast("string").alias("similar_word"))
        .agg(
            expr("sum(product) / (max(length) * sqrt(sum(squares))) AS cosine"),
            F.sum("n_shared").alias("n_shared_contexts"),
        )
        .where("n_shared_contexts > 0")
        .withColumn(
            "similarity",
            col("cosine") * _shrinkage_factor(col("n_shared_contexts"), shrinkage),
        )
    )
    top = top_terms(cosines, "similarity", size, by=["word"], term="similar_word")
    return top.select(
        "word", "similar_word", "place", "similarity", "n_shared_contexts"
    )


def similar_to_cloud_words(
    messages: DataFrame, cloud_size: int = CLOUD_SIZE
) -> DataFrame:
    """Return the most similar words for each word in the cloud."""
    cloud_words = [row.word for row in top_words(messages, cloud_size).collect()]
    return find_nearest_words(materialize(word_vectors(messages)), cloud_words)


def _with_marginals(pair_counts: DataFrame, marginals: DataFrame) -> DataFrame:
    """Add ``a_strength`` and ``b_strength``, shuffling only on words that are not broadcast."""
    short_words = marginals.where(octet_length("word") <= _COMMON_WORD_BYTES)
    frequent = materialize(
        short_words.orderBy(desc("word_strength"), "word").limit(_COMMON_WORDS)
    )
    enriched = pair_counts
    for key, other_key in ("ab", "ba"):
        common = broadcast(frequent.toDF(key, f"{key}_strength"))
        lookup = marginals.toDF(key, f"{key}_strength").hint("merge")
        n_salts = build_salt_count_expr(
            pair_counts.join(common, key, "left_anti"), [key]
        )
        rare = salted_join(
            enriched.join(common, key, "left_anti"), lookup, [key], other_key, n_salts
        )
        enriched = enriched.join(common, key).unionByName(rare)
    return enriched


def _replicate_to_blocks(queries: DataFrame, entries: DataFrame) -> DataFrame:
    """Replicate each context's ``(key, targets, affinities)`` row to the blocks that contain it."""
    by_context = queries.groupBy(col("context").cast("binary").alias("context")).agg(
        collect_list("target").alias("targets"),
        collect_list("affinity").alias("affinities"),
    )
    # Encode block membership as a bitmap, so a context's entries are combined before the shuffle.
    bitmaps = entries.groupBy("context", expr("block - block % 64 AS first_block")).agg(
        expr("bit_or(shiftleft(1L, block % 64)) AS bits")
    )
    set_bits = "explode(filter(sequence(0, 63), bit -> getbit(bits, bit) = 1)) AS bit"
    replicated = bitmaps.join(by_context.hint("merge"), "context").selectExpr(
        "*", set_bits
    )
    return replicated.selectExpr(
        "first_block + bit AS block", "context AS key", "targets", "affinities"
    )


def _make_block_search(
    targets: list[tuple[int, bytes, float]], size: int, shrinkage: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the Arrow function that compares a block with each ``(target, word, norm)``.

    The function returns the sums for the ``size`` nearest words fully contained in the block, plus
    partial sums for all words split across blocks, which cannot be ranked yet.
    """

    def search_block(entries: pa.Table, queries: pa.Table) -> pa.Table:
        # Words are indexed in byte order, so a stable sort breaks ties as the final ranking does.
        words = pc.unique(entries["word"]).sort()
        word_ids = pc.index_in(entries["word"], words).to_numpy()
        context_ids = (
            pc.index_in(entries["context"], queries["key"])
            .fill_null(len(queries))
            .to_numpy()
        )
        affinities = entries["affinity"].to_numpy().astype(float)
        squared_norms = np.bincount(word_ids, affinities**2, len(words))
        is_split = np.bincount(word_ids, entries["is_split"].to_numpy(), len(words)) > 0
        query_contexts = np.repeat(
            np.arange(len(queries)), pc.list_value_length(queries["targets"])
        )
        query_targets = pc.list_flatten(queries["targets"]).to_numpy()
        query_affinities = pc.list_flatten(queries["affinities"]).to_numpy()

        results = []
        for target, word, norm in targets:
            is_target = query_targets == target
            context_counts = np.bincount(
                query_contexts[is_target], minlength=len(queries) + 1
            )
            vector = np.bincount(
                query_contexts[is_target], query_affinities[is_target], len(queries) + 1
            )
            matched = np.flatnonzero((context_counts > 0)[context_ids])
            dot_products = np.bincount(
                word_ids[matched],
                affinities[matched] * vector[context_ids[matched]],
                len(words),
            )
            n_shared = np.bincount(
                word_ids[matched], context_counts[context_ids[matched]], len(words)
            ).astype(int)
            cosines = dot_products / (norm * np.sqrt(squared_norms))
            is_other = pc.not_equal(words, word).to_numpy(zero_copy_only=False)
            candidates = np.flatnonzero(is_other & ~is_split & (n_shared > 0))
            scores = cosines[candidates] * (
                n_shared[candidates] / (n_shared[candidates] + shrinkage)
            )
            top_ids = candidates[np.argsort(-scores, kind="stable")[:size]]
            results += [
                (
                    target,
                    words[i].as_py(),
                    float(dot_products[i]),
                    squared_norms[i],
                    n_shared[i],
                )
                for i in (*top_ids, *np.flatnonzero(is_other & is_split))
            ]
        return pa.Table.from_struct_array(pa.array(results, pa.struct(list(_SUMS))))

    return search_block


def _shrinkage_factor(n_observations: Column, shrinkage: int) -> Column:
    return n_observations / (n_observations + shrinkage)
