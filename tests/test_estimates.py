"""Tests that approximate queries stay within their error bounds of exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.helpers import collect_as_dict, counts, collect_sorted_rows, run_sql
from wordtide.operators.sketches import MisraGriesSummary
from wordtide.plans import ingest, vocabulary
from wordtide.plans.sql_parts import CHAT_CTE, MESSAGE_LOG_CTE


def count_daily_occurrences(data_dir):
    counts_by_day = {}
    sql = f"WITH {MESSAGE_LOG_CTE} SELECT logged_at::DATE, word, count(*) FROM log_words GROUP BY ALL"
    for day, word, total in collect_sorted_rows(run_sql(sql, data_dir)):
        counts_by_day.setdefault(day, Counter())[word] = total
    return counts_by_day


def test_vocabulary_sizes_are_within_five_percent(spark, data_dir):
    counts_by_day = count_daily_occurrences(data_dir)
    actual = collect_sorted_rows(vocabulary.approx_vocabulary_size(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (day, words.total()) for day, words in counts_by_day.items()
    ]
    seen = set()
    for day, _, daily_size, cumulative_size in actual:
        seen.update(counts_by_day[day])
        assert daily_size == pytest.approx(len(counts_by_day[day]), rel=0.05, abs=2)
        assert cumulative_size == pytest.approx(len(seen), rel=0.05, abs=2)


def test_top_words_are_reported_with_bounded_error(spark, data_dir):
    totals = sum(count_daily_occurrences(data_dir).values(), Counter())
    n = totals.total()
    actual = collect_sorted_rows(vocabulary.approx_top_words(spark, data_dir))
    assert {word for word in totals if totals[word] > n / 1000} <= {
        row[0] for row in actual
    }
    for word, estimate, n_occurrences in actual:
        assert n_occurrences == n
        assert totals[word] >= n / 2000 >= abs(estimate - totals[word])


def test_misra_gries_maintains_size_and_error_bounds_across_batches(spark):
    rng = random.Random(0)
    sketch = MisraGriesSummary(one_in=10, capacity=20)
    summary, totals = {}, Counter()
    for batch_no in range(6):
        # Generate synthetic words whose frequency distribution drifts between batches.
        batch = Counter(
            f"w{batch_no // 2 + int(rng.paretovariate(0.6))}" for _ in range(500)
        )
        totals += batch
        summary = collect_as_dict(
            sketch.merge(counts(spark, summary), counts(spark, batch))
        )
        assert len(summary) <= 22
        assert summary[None] == totals.total()
        assert all(
            0 <= totals[w] - summary.get(w, 0) <= totals.total() / 21 for w in totals
        )
    reported = {row.word for row in sketch.report(counts(spark, summary)).collect()}
    assert (
        set()
        < {word for word in totals if totals[word] > totals.total() / 10}
        <= reported
    )


def test_lookups_never_underestimate_and_rarely_exceed_error_bound(spark, data_dir):
    counts_by_day = count_daily_occurrences(data_dir)
    sql = "SELECT DISTINCT word FROM word_lists WHERE list_name = 'watched' AND word <> ''"
    watched = collect_sorted_rows(run_sql(sql, data_dir))
    actual = collect_sorted_rows(vocabulary.approx_word_lookup(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (day, word) for day in counts_by_day for (word,) in watched
    ]
    n_above_bound = 0
    for day, word, estimate, n_occurrences in actual:
        assert n_occurrences == counts_by_day[day].total()
        assert estimate >= counts_by_day[day][word]
        n_above_bound += estimate > counts_by_day[day][word] + math.ceil(
            n_occurrences / 10_000
        )
    assert n_above_bound <= len(actual) / 100


def test_reach_is_within_ten_percent(spark, data_dir):
    sql = f"""
        WITH {CHAT_CTE} SELECT word, count(*), count(DISTINCT author), count(DISTINCT channel_id)
        FROM chat_words WHERE length(word) <= 256 GROUP BY word"""
    actual = collect_sorted_rows(vocabulary.approx_word_reach(spark, data_dir))
    for row, exact in zip(
        actual, collect_sorted_rows(run_sql(sql, data_dir)), strict=True
    ):
        assert row[:2] == exact[:2]
        assert row[2:] == pytest.approx(exact[2:], rel=0.1, abs=2)


def test_percentiles_are_observed_values_within_half_percent_rank_error(
    spark, data_dir
):
    sql = f"""
        WITH {CHAT_CTE} SELECT received_at::DATE, list_sort(list(len(words))),
                           list_sort(list(epoch_us(received_at) - epoch_us(sent_at)))
        FROM chat GROUP BY 1"""
    measures_by_day = {
        day: measures for day, *measures in collect_sorted_rows(run_sql(sql, data_dir))
    }
    actual = collect_sorted_rows(ingest.approx_message_percentiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (day, pct) for day in measures_by_day for pct in (50, 90, 99)
    ]
    for day, pct, n_rows, *estimates in actual:
        for estimate, values in zip(estimates, measures_by_day[day], strict=True):
            assert n_rows == len(values)
            assert estimate in values
            assert bisect_left(values, estimate) <= math.ceil(
                n_rows * (pct + 0.5) / 100
            )
            assert bisect_right(values, estimate) >= math.floor(
                n_rows * (pct - 0.5) / 100
            )
