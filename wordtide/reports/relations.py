"""Graph reports on reply threads and on the co-occurrence of adjacent words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from wordtide.operators.counting import count_neighbours, count_words
from wordtide.operators.graphs import (
    to_directed_edges,
    connected_components,
    find_roots,
    edge_columns,
    page_rank,
)
from wordtide.operators.messages import (
    OWN_ACCOUNT,
    deduplicate_messages,
    is_own_message,
)
from wordtide.operators.ranking import argmax_term
from wordtide.operators.skew import lookup_join, bitmap_prefilter
from wordtide.sources.scratch import materialize


def summarize_reply_threads(
    messages: DataFrame, own_account: str = OWN_ACCOUNT
) -> DataFrame:
    """Return the size, depth and top word of every thread with at least one reply.

    Messages are deduplicated to their first delivery. A message is a reply only if its parent is an
    earlier message in the input, so there are no cycles. The collector's own messages stay in the
    graph but contribute no words.
    """
    reply_edges = materialize(
        deduplicate_messages(messages, "reply_to_id").toDF("node", "parent")
    )
    known_ids = reply_edges.select(col("node").alias("parent"))
    backward_edges = reply_edges.filter("parent < node")
    replies = find_roots(
        lookup_join(backward_edges, known_ids, ["parent"], spread_by="node")
    )
    threads = replies.groupBy(col("root").alias("root_id")).agg(
        (count("*") + 1).alias("n_messages"), F.max("depth").alias("depth")
    )
    members = (
        replies.select("node", "root")
        .union(threads.select("root_id", "root_id"))
        .toDF("message_id", "root_id")
    )
    candidates = bitmap_prefilter(messages, members, "message_id")
    masked = candidates.withColumn(
        "content", when(~is_own_message(own_account), col("content"))
    )
    word_stats = (
        count_words(
            deduplicate_messages(masked, "content").join(members, "message_id"),
            "root_id",
        )
        .groupBy("root_id")
        .agg(
            F.sum("total").alias("n_occurrences"),
            argmax_term("word", "total").alias("top_word"),
        )
    )
    return threads.join(word_stats, "root_id", "left").fillna({"n_occurrences": 0})


def compute_text_rank(texts: DataFrame, n_iterations: int = 10) -> DataFrame:
    """Compute TextRank: PageRank over adjacent words, weighted by co-occurrence count."""
    return page_rank(count_neighbours(texts), n_iterations).withColumnRenamed(
        "node", "word"
    )


def find_phrase_groups(
    texts: DataFrame, min_pair_count: int = 3, max_ratio: int = 5
) -> DataFrame:
    """Group words that form collocations, as ``(word, group_word, group_size)``.

    Two words are linked if they are adjacent at least ``min_pair_count`` times and neither word's
    total exceeds ``max_ratio`` times that count. Each group is a connected component, labelled with
    its first word in byte order.
    """
    pairs = materialize(
        count_neighbours(texts).filter(col("strength") >= min_pair_count)
    )
    totals = materialize(count_words(texts).withColumnRenamed("word", "node"))
    edges = lookup_join(
        to_directed_edges(pairs), totals, ["node"], spread_by="neighbour"
    )
    strong_edges = edges.filter(col("strength") * max_ratio >= col("total"))
    mutual_edges = (
        strong_edges.groupBy(*edge_columns("node", "neighbour"))
        .count()
        .filter("count = 2")
    )
    members = connected_components(mutual_edges.drop("count")).toDF(
        "word", "group_word"
    )
    group_sizes = members.groupBy("group_word").agg(count("*").alias("group_size"))
    with_sizes = lookup_join(members, group_sizes, ["group_word"], spread_by="word")
    return with_sizes.select("word", "group_word", "group_size")
