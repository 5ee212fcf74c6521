"""Predict a channel's category from its words using multinomial naive Bayes.

The model is a table with one row per observed (word, category) pair, so it may be as large as the
vocabulary. Smoothing is proportional to category size, which makes the terms for unseen pairs equal
across categories, so prediction only needs a join on the word. Weights are fixed-point integers, so
sums and predictions are independent of row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, log1p, when

from wordtide.operators.counting import count_words
from wordtide.operators.ranking import argmax_term
from wordtide.operators.skew import lookup_join
from wordtide.sources.scratch import materialize

_SMOOTHING = 10.0
_FIXED_POINT_SCALE = 1000


def channel_features(messages: DataFrame) -> DataFrame:
    """Return ``(channel_id, word, use)``, log-scaling counts so a spammed word cannot dominate."""
    counts = count_words(messages, "channel_id")
    return counts.select(
        "channel_id", "word", _to_fixed_point(log1p("total")).alias("use")
    )


def train(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a ``(word, category, evidence)`` model using ``(channel_id, category)`` labels."""
    word_totals = materialize(
        lookup_join(features, labels, ["channel_id"], spread_by="word")
        .groupBy("word", "category")
        .agg(F.sum("use").alias("use"))
    )
    category_sizes = materialize(
        word_totals.groupBy("category").agg(F.sum("use").alias("size"))
    )
    category_share = col("size") / category_sizes.agg(F.sum("size")).scalar()
    evidence = log1p(col("use") / (category_share * _SMOOTHING * _FIXED_POINT_SCALE))
    joined_df = lookup_join(word_totals, category_sizes, ["category"], spread_by="word")
    return materialize(
        joined_df.select(
            "word", "category", _to_fixed_point(evidence).alias("evidence")
        )
    )


def predict(features: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``(channel_id, predicted)`` for each channel with a word in the model's vocabulary."""
    return (
        lookup_join(features, model, ["word"], spread_by="channel_id")
        .groupBy("channel_id", "category")
        .agg(F.sum(col("use") * col("evidence")).alias("score"))
        .groupBy("channel_id")
        .agg(argmax_term("category", "score").alias("predicted"))
    )


def suggest_categories(
    messages: DataFrame, channels: DataFrame, test_modulus: int = 4
) -> DataFrame:
    """Return the predicted category and ``split`` for every known channel with words.

    Channels without a category are ``unfiled``. Labeled channels whose id is divisible by
    ``test_modulus`` are held out as ``test``; the model is fit only on the rest, ``train``.
    Channels with only out-of-vocabulary words fall back to the majority training category.
    """
    features = materialize(channel_features(messages))
    split = (
        when(col("category").isNull(), "unfiled")
        .when(col("channel_id") % test_modulus == 0, "test")
        .otherwise("train")
    )
    splits_df = channels.select("channel_id", "category", split.alias("split"))
    model = train(features, splits_df.filter(col("split") == "train").drop("split"))
    active_channels = splits_df.join(
        features.select("channel_id").distinct(), "channel_id"
    )
    suggestions = materialize(
        active_channels.join(predict(features, model), "channel_id", "left")
    )
    return suggestions.withColumn(
        "predicted", coalesce("predicted", _majority_category(suggestions))
    )


def evaluate(suggestions: DataFrame) -> DataFrame:
    """Return one row with the test accuracy and the majority-class baseline accuracy."""
    test_df = suggestions.filter(col("split") == "test").withColumn(
        "guess", _majority_category(suggestions)
    )
    return test_df.selectExpr(
        "count(*) AS n_test",
        "avg(int(predicted = category)) AS accuracy",
        "avg(int(guess = category)) AS baseline_accuracy",
    )


def _majority_category(channels: DataFrame) -> Column:
    category_counts = (
        channels.filter(col("split") == "train").groupBy("category").count()
    )
    return category_counts.agg(argmax_term("category", "count")).scalar()


def _to_fixed_point(value: Column) -> Column:
    return floor(value * _FIXED_POINT_SCALE + 0.5)
