"""URL allowlists and blocklists, applied with a Bloom filter cascade instead of a join.

Each URL is expanded into lookup keys, one per candidate rule that could match it. The keys of all
pages form the cascade's universe, so lookups are exact for those keys. Pages are never shuffled,
regardless of host skew.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    greatest,
    left,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from wordtide.llm.bloom_cascade import (
    MAX_BYTES_PER_KEY,
    MAX_CASCADE_BYTES,
    build_cascade,
    fingerprint,
)
from wordtide.llm.documents import unique_column_name
from wordtide.sources.scratch import materialize

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    first_error_rate: float | None = None,
    max_cascade_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Match each ``url`` against the rules, adding ``host``, ``path``, ``rule`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased; the path
    runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's; a null path is treated as empty and matches any path. The
    longest rule takes precedence, then the longer host, then ``block``. Unmatched URLs get a null
    ``rule`` and the ``default`` verdict. Duplicate rules are allowed; rules without a host or a
    known verdict are ignored. Rule sets too large for one cascade of ``max_cascade_bytes`` are
    partitioned across several passes, with the same result.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    valid_rules = _get_valid_rules(rules)
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed_df = pages.withColumns({"host": _lower_ascii(host), "path": path})
    candidates_col, matches_col, best_col = (
        unique_column_name(parsed_df, name) for name in ("fitting", "listed", "best")
    )
    parsed_df = parsed_df.withColumns(
        {
            candidates_col: _candidate_rules(_collect_rule_shapes(valid_rules)),
            best_col: lit(None),
        }
    )
    keys = transform(
        candidates_col, lambda rule: _rule_fingerprint(rule["verdict"], rule["rule"])
    )
    universe = parsed_df.select(explode(keys).alias("fingerprint"))
    rule_keys = valid_rules.select(
        _rule_fingerprint(col("verdict"), concat("host", "path")).alias("fingerprint")
    )
    best_match = array_max(
        zip_with(
            matches_col, candidates_col, lambda is_match, rule: when(is_match, rule)
        )
    )
    n_passes = 1 + rule_keys.count() * MAX_BYTES_PER_KEY // max_cascade_bytes
    for pass_index in range(n_passes):
        pass_keys = rule_keys.filter(
            pmod(xxhash64("fingerprint"), lit(n_passes)) == pass_index
        )
        cascade = build_cascade(
            pass_keys, universe, first_error_rate, max_cascade_bytes
        )
        parsed_df = materialize(parsed_df) if pass_index else parsed_df
        probed_df = parsed_df.withColumn(matches_col, cascade.contains(keys))
        parsed_df = probed_df.withColumn(best_col, greatest(best_col, best_match)).drop(
            matches_col
        )
    verdict = coalesce(col(best_col)["verdict"], lit(default))
    classified_df = parsed_df.withColumns(
        {"rule": col(best_col)["rule"], "verdict": verdict}
    )
    return classified_df.drop(candidates_col, best_col)


def _get_valid_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    normalized_df = rules.select(host.alias("host"), path.alias("path"), "verdict")
    can_match = expr("host <> '' AND (path = '' OR startswith(path, '/'))")
    return normalized_df.filter(can_match & col("verdict").isin(*VERDICTS))


def _collect_rule_shapes(rules: DataFrame) -> Column:
    """Collect the distinct (host label count, path length, verdict) shapes into an array literal.

    The number of shapes is bounded by rule length rather than rule count.
    """
    shapes = (
        rules.select(size(_host_labels()), F.length("path"), "verdict")
        .distinct()
        .collect()
    )
    shapes_sql = ", ".join(
        f"({n}, {length}, '{verdict}')" for n, length, verdict in sorted(shapes)
    )
    return expr(f"array({shapes_sql})").cast(
        "array<struct<n_labels int, path_length int, verdict string>>"
    )


def _candidate_rules(shapes: Column) -> Column:
    """Build the URL's candidate rule per applicable shape, as structs that sort by priority."""

    def can_match(shape: Column) -> Column:
        has_enough_labels = shape["n_labels"] <= size(_host_labels())
        return has_enough_labels & (shape["path_length"] <= F.length("path"))

    def build_candidate(shape: Column) -> Column:
        domain = array_join(
            F.slice(_host_labels(), -shape["n_labels"], shape["n_labels"]), "."
        )
        rule = concat(domain, left(col("path"), shape["path_length"]))
        return struct(
            F.length(rule).alias("length"),
            shape["n_labels"].alias("n_labels"),
            shape["verdict"].alias("verdict"),
            rule.alias("rule"),
        )

    return transform(F.filter(shapes, can_match), build_candidate)


def _rule_fingerprint(verdict: Column, rule: Column) -> Column:
    return fingerprint(concat_ws(" ", verdict, rule))


def _host_labels() -> Column:
    return split("host", r"\.")


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
