"""The wire format of a count update: a JSON object with a word and its new total."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

from wordtide.functions.binding import evaluate_once
from wordtide.functions.strict_json import get_field, parse_object_fields
from wordtide.functions.text import from_strict_utf8

STATUS_OK = "ok"


@dataclass(frozen=True)
class UpdateFormat:
    """Encodes and decodes updates such as ``{"palavra":"red","count":3}``."""

    # The names of the two JSON fields.
    word_field: str = "palavra"
    total_field: str = "count"

    def encode(self, word: Column, total: Column) -> Column:
        """Serialize an update as compact JSON."""
        return to_json(
            struct(word.alias(self.word_field), total.alias(self.total_field))
        )

    @cached_property
    def decoded(self) -> Column:
        """The ``payload`` decoded to ``struct<status, word, total>``; values are null unless ``ok``.

        The status is the first that applies:

        * ``undecodable``: the payload is null or not UTF-8;
        * ``malformed``: it is not exactly one JSON object, the word is neither an integer nor a
          valid Unicode string, or the total is not a 64-bit integer;
        * ``missing_word``: the word is absent, null or empty;
        * ``missing_count``: the total is absent or null;
        * ``ok``.
        """
        text = from_strict_utf8(col("payload"))
        # In a canonical record, the word ends at the fourth quote and the total follows the last colon.
        raw_text = col("payload").cast("string")
        word = substring_index(substring_index(raw_text, '"', 4), '"', -1)
        total = substring_index(substring_index(raw_text, ":", -1), "}", 1).try_cast(
            "long"
        )
        return (
            when(self._is_plain(text), _valid_result(word, total))
            .when(text.isNull(), _invalid_result("undecodable"))
            .otherwise(
                evaluate_once(
                    evaluate_once(parse_object_fields(text), self._pick), _validate
                )
            )
        )

    @cached_property
    def field_types(self) -> Column:
        """The ``payload`` fields as ``array<struct<name, type>>``; null if it is not a JSON object."""
        text = from_strict_utf8(col("payload"))
        canonical_types = array(
            _typed_field(lit(self.word_field), lit("string")),
            _typed_field(lit(self.total_field), lit("number")),
        )
        parsed_types = transform(
            parse_object_fields(text),
            lambda field: _typed_field(field["name"], field["type"]),
        )
        return when(self._is_plain(text), canonical_types).otherwise(parsed_types)

    def _is_plain(self, text: Column) -> Column:
        """Check whether a record has the canonical ``encode`` layout and can skip JSON parsing."""
        return text.rlike(
            rf'^\{{"\Q{self.word_field}\E":"[^"\\\x00-\x1f]++",'
            rf'"\Q{self.total_field}\E":[1-9][0-9]{{0,17}}\}}\z'
        )

    def _pick(self, fields: Column) -> Column:
        word = get_field(fields, self.word_field).alias("word")
        total = get_field(fields, self.total_field).alias("total")
        return when(fields.isNotNull(), struct(word, total))


DEFAULT_FORMAT = UpdateFormat()


def _validate(picked: Column) -> Column:
    word, total = picked["word"], picked["total"]
    word_value = when(
        (word["type"] == "string") | _is_integer_field(word), word["value"]
    )
    total_value = when(_is_integer_field(total), total["value"].try_cast("long"))
    is_malformed = (
        picked.isNull()
        | ((word["type"] != "null") & word_value.isNull())
        | ((total["type"] != "null") & total_value.isNull())
    )
    return (
        when(is_malformed, _invalid_result("malformed"))
        .when(word_value.isNull() | (word_value == ""), _invalid_result("missing_word"))
        .when(total_value.isNull(), _invalid_result("missing_count"))
        .otherwise(_valid_result(word_value, total_value))
    )


def _is_integer_field(field: Column) -> Column:
    return (field["type"] == "number") & field["value"].rlike(r"^-?[0-9]+\z")


def _typed_field(name: Column, json_type: Column) -> Column:
    return struct(name.alias("name"), json_type.alias("type"))


def _valid_result(word: Column, total: Column) -> Column:
    return struct(
        lit(STATUS_OK).alias("status"), word.alias("word"), total.alias("total")
    )


def _invalid_result(status: str) -> Column:
    return expr(
        f"struct('{status}' AS status, string(NULL) AS word, bigint(NULL) AS total)"
    )
