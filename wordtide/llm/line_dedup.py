"""Removing boilerplate: lines that many different sites have. Only built-in functions touch rows.

A line that one site repeats a million times is not boilerplate here; one that five sites share is.
Each line's sites go into a HyperLogLog sketch, which merges before the shuffle and has a bounded
size. Only lines whose estimate is too near the threshold to trust are counted exactly.

Lines end at ``\\n`` and are compared, without outer ASCII white space, by a 64-bit hash. Blank
lines always stay. A null site is not counted as one, but its documents are cleaned like the others.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from wordtide.llm.documents import row_key, unique_column_name
from wordtide.sources.scratch import materialize

MIN_SITES = 5
SKETCH_BITS = 12

_MARGIN_STANDARD_ERRORS = 6
_MAX_HOT_LINES = 10_000


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
    count_column: str = "n_lines_removed",
) -> DataFrame:
    """Take the lines of at least ``min_sites`` sites out of ``text``, and add how many went.

    Every row comes back, repeated ones too. A null text stays null, and one that was all
    boilerplate becomes empty. With ``keep_first`` each such line stays in the document with the
    smallest id that has it, so that a widely mirrored article does not vanish from the corpus.
    """
    lines = _materialize_line_hashes(docs, site)
    doomed = _join_lines(lines, _find_frequent_lines(lines, min_sites, sketch_bits))
    if keep_first:
        doomed = doomed.filter("key <> first")
    key = unique_column_name(docs, "key")
    gone = unique_column_name(docs, "gone")
    edits = doomed.groupBy("key").agg(collect_set("line_no")).toDF(key, gone)
    edited = {
        "text": when(isnull(gone), col("text")).otherwise(_remove_lines(col(gone))),
        count_column: coalesce(array_size(gone), lit(0)).cast("long"),
    }
    matched = docs.withColumn(key, row_key()).join(edits, key, "left")
    return matched.withColumns(edited).drop(key, gone)


def find_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """``(line_hash, n_uses, n_sites, is_exact)`` for the lines that would be removed."""
    return _find_frequent_lines(
        _materialize_line_hashes(docs, site), min_sites, sketch_bits
    ).drop("first")


def _materialize_line_hashes(docs: DataFrame, site: str) -> DataFrame:
    """``(key, site, line_no, line_hash)`` for every line that is not blank."""
    site_hash = when(isnotnull(site), xxhash64(site)).alias("site")
    keyed = docs.select(row_key().alias("key"), site_hash, "text")
    lines = keyed.select(
        "key", "site", posexplode(_split_lines()).alias("line_no", "line")
    )
    trimmed = lines.withColumn("line_hash", xxhash64(btrim("line", lit(" \t\v\f\r"))))
    return materialize(trimmed.drop("line")).filter(
        col("line_hash") != xxhash64(lit(""))
    )


def _find_frequent_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    if min_sites < 2:
        raise ValueError("a line is shared only if at least two sites have it")
    margin = math.ceil(
        min_sites * _MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    )
    sketched = lines.groupBy("line_hash").agg(
        count("*").alias("n_uses"),
        F.min("key").alias("first"),
        hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("n_sites"),
    )
    possible = f"n_uses >= {min_sites} AND n_sites >= {min_sites - margin}"
    candidates = materialize(sketched.filter(possible))
    candidates = candidates.withColumn("is_exact", col("n_sites") <= min_sites + margin)
    doubtful = candidates.filter("is_exact").drop("n_sites")
    sites = _join_lines(lines, doubtful).groupBy("line_hash")
    exact = sites.agg(count_distinct("site").alias("n_sites")).filter(
        f"n_sites >= {min_sites}"
    )
    confirmed = doubtful.join(exact, "line_hash")
    return materialize(candidates.filter("NOT is_exact").unionByName(confirmed))


def _join_lines(lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """Join every use of a line to its row, if any, in a stored table that has ``n_uses``.

    Fewer than ``_MAX_HOT_LINES`` lines can each have more than that share of all uses. They are
    broadcast, and what is left has no key that could overload a task.
    """
    is_hot = col("n_uses") > lines.count() / _MAX_HOT_LINES
    hot = broadcast(chosen.filter(is_hot))
    cold = lines.join(hot, "line_hash", "left_anti").join(
        chosen.filter(~is_hot), "line_hash"
    )
    return lines.join(hot, "line_hash").unionByName(cold)


def _remove_lines(line_numbers: Column) -> Column:
    def rejoined(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(kept, lambda number: lines[number]), "\n")

    # As the one element of an array the text is split once, not once for each line that is kept.
    return transform(array(_split_lines()), rejoined)[0]


def _split_lines() -> Column:
    return split("text", "\n")
