"""Normalize spelling variants of a word to a single base form."""

import sys
import unicodedata

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, regexp_replace, split
from pyspark.sql.types import StringType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def split_at_white_space(text: Column | str) -> Column:
    """Split text on any Unicode whitespace, including no-break spaces."""
    return split(regexp_replace(text, r"\p{IsWhite_Space}", " "), " ")


def base_form(word: Column | str) -> Column:
    """Normalize a word to NFC, lowercase it and strip leading and trailing punctuation.

    Spark has no Unicode normalization, so this runs as a Python UDF. Apply it to distinct words
    after counting, rather than to every occurrence.
    """
    # Mark as nondeterministic, or the optimizer re-evaluates the UDF for each filter on its result.
    return arrow_udf(_normalize_spellings, StringType()).asNondeterministic()(word)


def _normalize_spellings(spellings: pa.Array) -> pa.Array:
    normalized = [
        spelling and _normalize_spelling(spelling) for spelling in spellings.to_pylist()
    ]
    return pa.array(normalized, spellings.type)


def _normalize_spelling(spelling: str) -> str:
    normalized = unicodedata.normalize("NFC", spelling).lower()
    if normalized.isalnum():
        return normalized
    return normalized.strip(
        "".join(c for c in set(normalized) if unicodedata.category(c).startswith("P"))
    )
