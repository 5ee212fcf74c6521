"""Tests for count update encoding and strict decoding on synthetic, often malformed, payloads."""

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.helpers import collect_as_dict, counts, create_df, collect_sorted_rows
from tests.made_up_tables import EDGE_CASE_UPDATES
from wordtide.functions.update_format import UpdateFormat
from wordtide.operators.updates import encode_updates, parse_updates
from wordtide.reports.update_log import profile_json_fields

DECODE_CASES = {
    b'{"palavra":"a","count":1}': ("ok", "a", 1),
    b'{"palavra":"a:}{,","count":9223372036854775807}': ("ok", "a:}{,", 2**63 - 1),
    b'{"palavra":-5,"count":-1,"x":{"count":"2"}}': ("ok", "-5", -1),
    b'{"palavra":"\\ud83d\\ude00 \\\\ud800","count":0}': ("ok", "😀 \\ud800", 0),
    b'{"palavra":[],"count":1,"palavra":"last"}': ("ok", "last", 1),
    b'{"palavra":"a","count":1,"note":"\\ud83d","\\ude00":2}': ("ok", "a", 1),
    b'{"palavra":"a","count":1,"note":[1%s.5]}' % (b"0" * 1200): ("ok", "a", 1),
    b'{"palavra":%s,"count":1}' % (b"7" * 1200): ("ok", "7" * 1200, 1),
    b'{"palavra":"a","count":1,"note":{1:2}}': ("malformed", None, None),
    b'{"count":3}': ("missing_word", None, None),
    b'{"palavra":null}': ("missing_word", None, None),
    b'{"palavra":"b","Count":1}': ("missing_count", None, None),
    b'{"count":"7"}': ("malformed", None, None),
    b'{"palavra":1.5,"count":1}': ("malformed", None, None),
    b'{"palavra":"a","count":01}': ("malformed", None, None),
    b'{"palavra":"a","count":1e999}': ("malformed", None, None),
    b'{"palavra":"\\ud800","count":1}': ("malformed", None, None),
    b'{"palavra":"a\tb","count":1}': ("malformed", None, None),
    b'{"palavra":"a","count":1},{"end":""}]}': ("malformed", None, None),
    b'\xef\xbb\xbf{"palavra":"a","count":1}': ("malformed", None, None),
    b"": ("malformed", None, None),
    b"a\xffb": ("undecodable", None, None),
    None: ("undecodable", None, None),
}
FRAGMENTS = [bytes([byte]) for byte in b'{}[]",:\\ \n0-.es\xff'] + [
    b'"count":2',
    b',"palavra":7',
    b"null",
    b"\\u00e9",
    b"",
]


def decoded(spark, payloads):
    parsed_df = parse_updates(
        create_df(spark, "payload binary", [(payload,) for payload in payloads])
    )
    return {
        payload: tuple(result) for payload, *result in collect_sorted_rows(parsed_df)
    }


def reference_decode(payload):
    try:
        fields = json.loads(payload.decode(), parse_constant=int)
    except UnicodeDecodeError:
        return ("undecodable", None, None)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return ("malformed", None, None)
    word = fields.get("palavra")
    total = fields.get("count")
    is_valid_word = word is None or type(word) in (str, int)
    is_valid_total = total is None or (type(total) is int and -(2**63) <= total < 2**63)
    if not (is_valid_word and is_valid_total):
        return ("malformed", None, None)
    if word in (None, ""):
        return ("missing_word", None, None)
    return ("missing_count", None, None) if total is None else ("ok", str(word), total)


def test_decoding_returns_expected_status_for_each_payload(spark):
    assert decoded(spark, DECODE_CASES) == DECODE_CASES


def test_profile_json_fields_handles_lone_surrogates_and_oversized_numbers(spark):
    payloads = [b'{"note":"\\ud83d"}', b'{"note":-%se-9}' % (b"9" * 1200)]
    records_df = create_df(
        spark, "log_offset long, payload binary", list(enumerate(payloads))
    )
    assert collect_sorted_rows(profile_json_fields(records_df)) == [
        ("note", "number", 1, 1),
        ("note", "string", 1, 0),
    ]


def test_decoding_matches_python_reference_on_fuzzed_payloads(spark):
    rng = random.Random(0)
    payloads = set()
    for payload in rng.choices(
        EDGE_CASE_UPDATES[1:] + [b'{"palavra":"a","count":12}'] * 9, k=20_000
    ):
        for _ in range(rng.randint(0, 2)):
            position = rng.randint(0, len(payload))
            payload = (
                payload[:position]
                + rng.choice(FRAGMENTS)
                + payload[position + rng.randint(0, 2) :]
            )
        payloads.add(payload)
    actual = decoded(spark, payloads)
    assert [
        payload for payload in payloads if actual[payload] != reference_decode(payload)
    ] == []


def test_encoding_escapes_only_what_json_requires(spark):
    records_df = encode_updates(
        counts(spark, {'é/"\\\b\t\n\f\r\x1f\x7f😀': 3_000_000_000})
    )
    assert collect_sorted_rows(records_df.select(col("payload").cast("string"))) == [
        ('{"palavra":"é/\\"\\\\\\b\\t\\n\\f\\r\\u001F\x7f😀","count":3000000000}',)
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.dictionaries(st.text(min_size=1), st.integers(-(2**63), 2**63 - 1), min_size=30)
)
def test_encoding_round_trips_with_custom_field_names(spark, totals):
    update_format = UpdateFormat(word_field="term.text", total_field="n")
    records_df = encode_updates(counts(spark, totals), wire=update_format).select(
        "payload"
    )
    assert (
        collect_as_dict(
            parse_updates(records_df, update_format).select("word", "total")
        )
        == totals
    )
