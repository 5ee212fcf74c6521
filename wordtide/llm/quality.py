"""Select high-quality documents by importance resampling.

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams of words and punctuation: one on
the target text and one on the full raw corpus. A document's weight is its likelihood ratio.
Adding Gumbel noise to the log weights and taking the top k samples k documents without replacement
in proportion to their weights. See Xie et al., "Data Selection for Language Models via Importance
Resampling" (2023).

The log ratio is averaged over a document's n-grams to avoid length bias.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    every,
    expr,
    floor,
    lit,
    log,
    pmod,
    rank,
    shiftrightunsigned,
    xxhash64,
)

from wordtide.llm.batches import compute_histogram, unpack, with_computed_columns
from wordtide.llm.documents import join_by_key, row_key, slice_prefix_sum, whole_text
from wordtide.llm.ngrams import hash_words, map_words, ngram_hashes
from wordtide.operators.ordered import SLICE_COLUMN, with_slice
from wordtide.sources.scratch import materialize

# Smoothing pseudocount added to every bucket of both models, so rare buckets have little effect.
_PRIOR_COUNT = 5
_THRESHOLD_STEPS_PER_UNIT = 200


@dataclass(frozen=True)
class ImportanceResampler:
    """Samples the documents most similar to those labelled good.

    ``labels`` has ``doc_id`` and a boolean ``is_good``, which applies to every row with that id.
    Null labels are ignored, and an id with conflicting labels is treated as bad. At most
    ``max_labels`` labels are sampled by hash and broadcast; the raw model, weighting and resampling
    always cover every document.

    ``n_selected`` is the sample size k. It defaults to the number of documents with a weight above
    the threshold that best separates good from bad labels or, if either class is missing, to all
    non-blank documents. ``temperature`` scales the noise: near 0, sampling reduces to top-k.
    The noise is a hash of the row and ``seed``, so task retries are deterministic.

    Null or blank texts have no weight and are never selected. Duplicate rows are kept or dropped
    together, which is the only way the sample can exceed k.
    """

    n_selected: int | None = None
    temperature: float = 0.005
    seed: int = 0
    n_buckets: int = 2**18
    max_labels: int = 200_000

    def classify(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_ngrams, log_weight, draw_rank, kept)`` for each document."""
        ranked = self._draw(docs, labels)
        return ranked.select(
            "key.doc_id", "n_ngrams", "log_weight", "draw_rank", "kept"
        )

    def select(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the sampled documents with all their columns."""
        rejected = materialize(
            self._draw(docs, labels).filter("NOT kept").select("key")
        )
        return join_by_key(docs, rejected, "left_anti")

    def _draw(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        label_sample = broadcast(self._bounded(labels))
        weights = materialize(self._weigh(docs, self._log_ratios(docs, label_sample)))
        scored = weights.filter("log_weight IS NOT NULL")
        k = (
            _count_above_best_threshold(scored, label_sample)
            if self.n_selected is None
            else self.n_selected
        )
        noisy_score = col("log_weight") + self.temperature * _gumbel_noise(self.seed)
        sliced = with_slice(scored.withColumn("order", -noisy_score), "order")
        rank_in_slice = rank().over(
            Window.partitionBy(SLICE_COLUMN).orderBy("order", "key")
        )
        ranked = sliced.withColumn(
            "draw_rank", slice_prefix_sum(sliced, lit(1)) + rank_in_slice
        )
        all_docs = ranked.unionByName(
            weights.filter("log_weight IS NULL"), allowMissingColumns=True
        )
        return all_docs.withColumn("kept", coalesce(col("draw_rank") <= k, lit(False)))

    def _bounded(self, labels: DataFrame) -> DataFrame:
        non_null = labels.select("doc_id", "is_good").dropna()
        id_hash = xxhash64("doc_id")
        sampled = non_null.filter(
            pmod(id_hash, lit(max(non_null.count(), 1))) < self.max_labels
        )
        deduplicated = sampled.groupBy("doc_id").agg(every("is_good").alias("is_good"))
        return materialize(deduplicated.orderBy(id_hash).limit(self.max_labels))

    def _log_ratios(self, docs: DataFrame, labels: DataFrame) -> np.ndarray:
        """Return the log ratio of target to raw probability for each bucket."""
        labelled = docs.select("doc_id", "text").join(labels, "doc_id", "left")
        texts = labelled.select(
            whole_text().alias("text"), expr("is_good IS TRUE AS is_target")
        )
        index_fn = partial(_histogram_indices, n_buckets=self.n_buckets)
        other_counts, target_counts = compute_histogram(
            texts, index_fn, 2 * self.n_buckets
        ).reshape(2, -1)
        raw_counts = other_counts + target_counts
        expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
        return np.log((target_counts + _PRIOR_COUNT) / (expected_counts + _PRIOR_COUNT))

    def _weigh(self, docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
        model = docs.sparkSession.sparkContext.broadcast(log_ratios)
        return with_computed_columns(
            docs.select(row_key().alias("key"), "text"),
            [whole_text()],
            lambda: partial(_mean_log_ratios, log_ratios=model.value),
            "n_ngrams long, log_weight double",
            drop=["text"],
        )


def _count_above_best_threshold(scored: DataFrame, labels: DataFrame) -> int:
    """Count documents above the midpoint threshold that misclassifies the fewest labelled ones."""
    weight_bin = floor(col("log_weight") * _THRESHOLD_STEPS_PER_UNIT)
    labelled = scored.select("key.doc_id", weight_bin.alias("step")).join(
        labels, "doc_id"
    )
    bin_counts = labelled.groupBy("step").agg(
        count_if("is_good"), count_if(~col("is_good"))
    )
    bins, n_good, n_bad = (
        np.array(sorted(bin_counts.collect()), np.int64).reshape(-1, 3).T
    )
    if len(bins) < 2 or not n_good.any() or not n_bad.any():
        return scored.count()
    extra_errors = np.cumsum(n_good - n_bad)[:-1]
    best_idx = np.flatnonzero(extra_errors == extra_errors.min())[0]
    return scored.filter(
        weight_bin > float(bins[best_idx : best_idx + 2].mean())
    ).count()


def _gumbel_noise(seed: int) -> Column:
    uniform = (shiftrightunsigned(xxhash64("key", lit(seed)), 12) + 0.5) / 2.0**52
    return -log(-log(uniform))


def _hash_ngram_features(
    texts: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source row index of every unigram and bigram."""

    def hash_tokens(words: pa.Array) -> pa.BinaryArray:
        return hash_words(pc.replace_substring_regex(words, r"[^\pL\pN\pM]+", r" \0 "))

    tokens, offsets = unpack(map_words(texts, hash_tokens), np.uint64)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    # All repeated-token bigrams share a bucket, so the repetition signal generalizes across words.
    bigrams = np.where(tokens[1:] == tokens[:-1], np.uint64(0), ngram_hashes(tokens, 2))
    is_same_row = rows[1:] == rows[:-1]
    hashes = np.concatenate([tokens, bigrams[is_same_row]])
    return (hashes % n_buckets).view(np.int64), np.concatenate(
        [rows, rows[1:][is_same_row]]
    )


def _histogram_indices(
    texts: pa.Array, is_target: pa.Array, n_buckets: int
) -> np.ndarray:
    buckets, rows = _hash_ngram_features(texts, n_buckets)
    return buckets + n_buckets * is_target.to_numpy(zero_copy_only=False)[rows]


def _mean_log_ratios(texts: pa.Array, log_ratios: np.ndarray) -> list[pa.Array]:
    buckets, rows = _hash_ngram_features(texts, len(log_ratios))
    n_ngrams = np.bincount(rows, minlength=len(texts))
    sums = np.bincount(rows, log_ratios[buckets], minlength=len(texts))
    return [
        pa.array(n_ngrams),
        pa.array(sums / np.maximum(n_ngrams, 1), mask=n_ngrams == 0),
    ]
