"""Strict, type-preserving JSON object parsing using only built-in expressions.

``from_json`` alone is too lenient: it ignores trailing text and reads ``7`` and ``"7"`` as the same
string. It also rejects very long numbers. To work around this, every input string gets a tag prefix
and every number becomes a string with a tag suffix. The input is then parsed as the first element
of an array that ends with an untagged sentinel. Input cannot forge the sentinel, so it is the
second element only if the input was exactly one value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    concat,
    from_json,
    get,
    instr,
    lit,
    map_contains_key,
    map_entries,
    map_keys,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from wordtide.functions.binding import evaluate_once

# Group 1 matches a string up to its first lone surrogate, which cannot be encoded as UTF-8.
# Group 2 is the rest of the string, group 3 the "u" of that escape, and group 4 a number.
_TOKEN_PATTERN = (
    r'(?s)"((?:[^"\\]++|\\u(?i:d[89ab]\p{XDigit}{2})\\u(?i:d[c-f])|\\(?!u(?i:d[89a-f])).)*+)'
    r'(\\(u)(?:[^"\\]++|\\.)*+)?"?'
    r"|(?<=[:,\[\s])(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)(?=\s*+[,\]}])"
)
# Strings get the prefix "s" ("us" if they contain a lone surrogate); numbers get the suffix "s".
_TAGGED_TOKEN_REPLACEMENT = '"$4$3s$1$2"'
_ENVELOPE_SCHEMA = "items array<map<string, string>>, damage string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_object_fields(text: Column) -> Column:
    """Parse the top-level fields of a JSON object into ``array<struct<name, type, value>>``.

    ``type`` is ``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``. ``value`` is
    the unescaped text of a string (null if it contains a lone surrogate) or the literal text of a
    number or boolean. For duplicate names, only the last field is kept. Returns null unless the
    text is exactly one standard JSON object, nested fewer than about 1,000 levels deep.
    """
    tagged = regexp_replace(text, _TOKEN_PATTERN, _TAGGED_TOKEN_REPLACEMENT)
    wrapped = concat(lit('{"items":['), tagged, lit(',{"end":""}]}'))
    return evaluate_once(
        from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS), _unwrap_envelope
    )


def get_field(fields: Column, name: str) -> Column:
    """Return the ``parse_object_fields`` entry with this exact name, or null if there is none."""
    return get(F.filter(fields, lambda field: field["name"] == name), 0)


def _unwrap_envelope(envelope: Column) -> Column:
    items = envelope["items"]
    is_valid = (
        envelope["damage"].isNull()
        & (array_size(items) == 2)
        & map_contains_key(get(items, 1), "end")
    )
    members = get(items, 0)
    reversed_keys = reverse(map_keys(members))
    deduplicated_entries = F.filter(
        map_entries(members),
        lambda entry, i: array_position(reversed_keys, entry["key"])
        == size(members) - i,
    )
    return when(is_valid, transform(deduplicated_entries, _parse_field))


def _parse_field(entry: Column) -> Column:
    text = entry["value"]
    json_type = (
        when(text.isNull(), "null")
        .when(text.startswith("s") | text.startswith("us"), "string")
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text.isin("true", "false"), "boolean")
        .otherwise("number")
    )
    value = (
        when(text.startswith("s"), _strip_tag(text))
        .when(text == "-0s", "0")
        .when(json_type == "number", substring_index(text, "s", 1))
        .when(json_type == "boolean", text)
    )
    return struct(
        _strip_tag(entry["key"]).alias("name"),
        json_type.alias("type"),
        value.alias("value"),
    )


def _strip_tag(tagged: Column) -> Column:
    return substr(tagged, instr(tagged, "s") + 1)
